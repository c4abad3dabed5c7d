"""Name, adopt and ingest feature tables.

* ``read_table``: one feature table delivered as a Parquet file or folder.
* ``register_features``: publish a DataFrame under a name, lazily or fixed.
* ``adopt_table``: mark any table as features of a type so it can be extracted.
* ``ingest_wkt`` / ``ingest_wkb``: turn user text or raw WKB into filterable
  features with a computed envelope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapframes.functions import udfs
from mapframes.sources.release import read_tag, tag, theme_of

MODES = ("view", "table")

# Feature table file name -> the feature type its rows hold.
TABLE_TYPES = {
    "places": "place",
    "buildings": "building",
    "building_parts": "building_part",
    "segments": "segment",
    "connectors": "connector",
    "addresses": "address",
    "divisions": "division",
    "division_areas": "division_area",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Open ``{folder}/{name}.parquet`` lazily; a feature table carries the tag of its type."""
    import mapframes

    mapframes.ship(spark)
    df = spark.read.parquet(table_path(folder, name))
    type_ = TABLE_TYPES.get(name)
    return tag(df, theme_of(type_), type_) if type_ else df


def register_features(spark: SparkSession, query: str, name: str, mode: str = "view") -> DataFrame:
    """Publish the rows of a SQL query under ``name``, replacing any earlier table of that name.

    ``view`` keeps the query's text: whenever the name is read, the query's
    files are listed again, so files that arrived since take part. ``table``
    fixes the rows once, writing them as a table in the session's checkpoint
    folder (shared storage), so the registration survives the loss of an
    executor. Files are named in the query as ``parquet.`/path```.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    if mode == "table":
        from mapframes.sinks.extract import materialize

        materialize(spark.sql(query), f"registered-{name}").createOrReplaceTempView(name)
    else:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {query}")
    return spark.table(name)


def adopt_table(spark: SparkSession, table, type_: str, theme: str | None = None) -> DataFrame:
    """Mark a table (DataFrame or registered name) as features of ``type_``.

    Adds ``theme`` and ``type`` columns from the arguments (theme from the
    registry unless given) and stamps the tag; columns already present are
    kept as they are.
    """
    df = spark.table(table) if isinstance(table, str) else table
    theme = theme or theme_of(type_)
    if "theme" not in df.columns:
        df = df.withColumn("theme", F.lit(theme))
    if "type" not in df.columns:
        df = df.withColumn("type", F.lit(type_))
    old_theme, old_type = read_tag(df)
    return tag(df, old_theme or theme, old_type or type_)


def ingest_wkt(df: DataFrame, wkt_col: str = "wkt", geom_only: bool = False, name: str | None = None,
               overwrite: bool = False, accept_srids=(4326,)):
    """Parse WKT/EWKT into little-endian WKB plus a computed ``bbox``.

    Returns ``(features, rejected)``. ``features`` keeps the other columns
    (or only ``geometry`` and ``bbox`` with ``geom_only``); ``rejected`` holds
    the input rows that are null, malformed or carry another SRID, with a
    ``reason``. With ``name``, ``features`` is registered as a view; an
    existing name is replaced only with ``overwrite``.
    """
    spark = df.sparkSession
    if name and not overwrite and spark.catalog.tableExists(name):
        raise ValueError(f"a table named '{name}' exists; pass overwrite=True to replace it")
    parsed = df.withColumn("__parsed", udfs.parse_wkt(wkt_col, accept_srids))
    others = [c for c in df.columns if c != wkt_col]
    ok = parsed.where(F.col("__parsed.error").isNull())
    if geom_only:
        features = ok.select(F.col("__parsed.geometry").alias("geometry"), F.col("__parsed.bbox").alias("bbox"))
    else:
        features = ok.select(
            *others, F.col("__parsed.geometry").alias("geometry"), F.col("__parsed.bbox").alias("bbox")
        )
    rejected = parsed.where(F.col("__parsed.error").isNotNull()).select(
        *df.columns, F.col("__parsed.error").alias("reason")
    )
    if name:
        features.createOrReplaceTempView(name)
    return features, rejected


def ingest_wkb(df: DataFrame, geom_col: str = "geometry", env_col: str = "env") -> DataFrame:
    """Add each row's envelope (``env``, doubles) and ``readable`` from its WKB.

    The bytes stay as they are; ``env`` is null for null, empty or
    unreadable geometry.
    """
    with_env = udfs.envelope_or_null(df, geom_col, env_col)
    return with_env.withColumn("readable", F.col(env_col).isNotNull() | udfs.readable(geom_col))
