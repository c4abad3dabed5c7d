"""Attribute queries over a folder of feature tables.

Each job takes the session and the folder holding the feature tables
(``places.parquet``, ``buildings.parquet``, ...) and returns a lazy
DataFrame. None of them reads geometry except where a column passes it
through. Where a job's result can be stated in SQL, the SQL sits beside
it as ``*_SQL`` and is used to check the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapframes.operators.filters import filter_bbox, search_names
from mapframes.operators.measures import stored_extent_by
from mapframes.sources.catalog import TABLE_TYPES, adopt_table, read_table, register_features, table_path

FEATURE_TABLES = (
    "places",
    "buildings",
    "building_parts",
    "segments",
    "connectors",
    "addresses",
    "divisions",
    "division_areas",
)

# Window over the dense city used by the window jobs: xmin, ymin, xmax, ymax.
CITY_WINDOW = (-34.2, 35.8, -33.8, 36.2)


def _first_source(col: str = "sources"):
    return F.try_element_at(F.col(col), F.lit(1))["dataset"]


# ---------------------------------------------------------------- mountains


def mountain_rows(places: DataFrame) -> DataFrame:
    """The mountains query: flatten nested fields, keep confident mountains."""
    return places.where(
        (F.col("categories.primary") == "mountain") & (F.col("confidence") > 0.9)
    ).select(
        "id",
        F.col("names.primary").alias("primary_name"),
        F.col("bbox.xmin").cast("double").alias("x"),
        F.col("bbox.ymin").cast("double").alias("y"),
        F.col("categories.primary").alias("main_category"),
        _first_source().alias("primary_source"),
        "confidence",
        "geometry",
    )


def mountain_places(spark: SparkSession, tables: str) -> DataFrame:
    """Mountains with confidence above 0.9 from every type of the places theme."""
    places = read_table(spark, tables, "places").where(F.col("theme") == "places")
    return mountain_rows(places)


MOUNTAIN_PLACES_SQL = """
SELECT id, struct_extract(names, 'primary') AS primary_name,
       CAST(bbox.xmin AS DOUBLE) AS x, CAST(bbox.ymin AS DOUBLE) AS y,
       struct_extract(categories, 'primary') AS main_category,
       sources[1].dataset AS primary_source, confidence, geometry
FROM places
WHERE theme = 'places' AND struct_extract(categories, 'primary') = 'mountain' AND confidence > 0.9
"""


def preview_limit(spark: SparkSession, tables: str, n: int = 6) -> DataFrame:
    """First ``n`` rows of the mountains query, by id so the preview is repeatable."""
    return mountain_places(spark, tables).orderBy("id").limit(n)


# ---------------------------------------------------------------- filters


def filter_attributes(spark: SparkSession, tables: str) -> DataFrame:
    """Cafes with confidence in [0.5, 0.95] and version at least 1."""
    places = read_table(spark, tables, "places")
    return places.where(
        (F.col("categories.primary") == "cafe")
        & (F.col("confidence") >= 0.5)
        & (F.col("confidence") <= 0.95)
        & (F.col("version") >= 1)
    ).select(
        "id",
        F.col("names.primary").alias("primary"),
        F.col("categories.primary").alias("category"),
        "confidence",
        "version",
    )


FILTER_ATTRIBUTES_SQL = """
SELECT id, struct_extract(names, 'primary') AS "primary", struct_extract(categories, 'primary') AS category,
       confidence, version
FROM places
WHERE struct_extract(categories, 'primary') = 'cafe' AND confidence >= 0.5 AND confidence <= 0.95
  AND NOT isnan(confidence) AND version >= 1
"""


def metro_blue_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Segments whose primary name contains both 'Metro' and 'Blue', case-sensitive."""
    segments = read_table(spark, tables, "segments")
    return search_names(segments, ["Metro", "Blue"]).select(
        "id", F.col("names.primary").alias("primary"), "subtype", "class"
    )


SEARCH_NAMES_SQL = """
SELECT id, struct_extract(names, 'primary') AS "primary", subtype, class
FROM segments
WHERE regexp_matches(struct_extract(names, 'primary'), 'Metro')
  AND regexp_matches(struct_extract(names, 'primary'), 'Blue')
"""


def filter_bbox_places(spark: SparkSession, tables: str, window=CITY_WINDOW) -> DataFrame:
    """Places whose stored box overlaps the window; geometry is never read."""
    return filter_bbox(read_table(spark, tables, "places"), window)


FILTER_BBOX_SQL = """
SELECT * FROM places
WHERE bbox.xmax >= CAST(-34.2 AS FLOAT) AND bbox.xmin <= CAST(-33.8 AS FLOAT)
  AND bbox.ymax >= CAST(35.8 AS FLOAT) AND bbox.ymin <= CAST(36.2 AS FLOAT)
"""


def register_places_window(spark: SparkSession, tables: str, mode: str = "view",
                           name: str = "places_window") -> DataFrame:
    """Publish the box-filtered places under a name and query it back."""
    xmin, ymin, xmax, ymax = (f"CAST({bound!r} AS FLOAT)" for bound in CITY_WINDOW)
    query = (f"SELECT * FROM parquet.`{table_path(tables, 'places')}` WHERE bbox.xmax >= {xmin} AND bbox.xmin <= {xmax} "
             f"AND bbox.ymax >= {ymin} AND bbox.ymin <= {ymax}")
    return register_features(spark, query, name, mode)


# ---------------------------------------------------------------- projections


def project_nested(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten struct fields, a map value and list elements of places (lists from 1)."""
    places = read_table(spark, tables, "places")
    return places.select(
        "id",
        F.col("names.primary").alias("primary_name"),
        F.try_element_at(F.col("names.common"), F.lit("en")).alias("en_name"),
        F.col("bbox.xmin").cast("double").alias("x"),
        F.col("bbox.ymin").cast("double").alias("y"),
        F.col("categories.primary").alias("main_category"),
        F.try_element_at(F.col("categories.alternate"), F.lit(1)).alias("first_alternate"),
        _first_source().alias("primary_source"),
        F.when(F.col("websites").isNotNull(), F.size("websites")).cast("int").alias("website_count"),
    )


PROJECT_NESTED_SQL = """
SELECT id, struct_extract(names, 'primary') AS primary_name,
       struct_extract(names, 'common')['en'] AS en_name,
       CAST(bbox.xmin AS DOUBLE) AS x, CAST(bbox.ymin AS DOUBLE) AS y,
       struct_extract(categories, 'primary') AS main_category,
       struct_extract(categories, 'alternate')[1] AS first_alternate,
       sources[1].dataset AS primary_source,
       CAST(len(websites) AS INTEGER) AS website_count
FROM places
"""


def derive_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Buildings with a height, rounded to a whole number with ties to even."""
    buildings = read_table(spark, tables, "buildings")
    return buildings.where(F.col("height").isNotNull()).select(
        "id", F.bround("height", 0).alias("height_m"), "num_floors"
    )


DERIVE_COLUMNS_SQL = """
SELECT id, round_even(height, 0) AS height_m, num_floors FROM buildings WHERE height IS NOT NULL
"""


def union_features(spark: SparkSession, tables: str) -> DataFrame:
    """Airports and 'Center' buildings stacked by column name, duplicates kept."""
    places = read_table(spark, tables, "places")
    buildings = read_table(spark, tables, "buildings")
    airports = places.where(F.col("categories.primary") == "airport").select(
        "id", "names", "geometry", "confidence", "theme", "type"
    )
    centers = buildings.where(F.col("names.primary").contains("Center")).select(
        "id", "names", "geometry", "height", "theme", "type"
    )
    return airports.unionByName(centers, allowMissingColumns=True).select(
        "id", "names", "geometry", "confidence", "height", "theme", "type"
    )


def name_search_across_types(spark: SparkSession, tables: str, pattern: str = "Halvenna") -> DataFrame:
    """Primary names matching a pattern across five feature types, stacked by name."""
    parts = []
    for name in ("places", "buildings", "segments", "divisions", "division_areas"):
        t = read_table(spark, tables, name)
        parts.append(search_names(t, [pattern]).select("theme", "type", "id", F.col("names.primary").alias("primary")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


NAME_SEARCH_ACROSS_TYPES_SQL = " UNION ALL ".join(
    f"SELECT theme, type, id, struct_extract(names, 'primary') AS \"primary\" FROM {t} "
    f"WHERE regexp_matches(struct_extract(names, 'primary'), 'Halvenna')"
    for t in ("places", "buildings", "segments", "divisions", "division_areas")
)


# ---------------------------------------------------------------- joins


def attribute_join(spark: SparkSession, tables: str) -> DataFrame:
    """Building parts equi-joined to their buildings; parts without one are dropped."""
    parts = read_table(spark, tables, "building_parts")
    buildings = read_table(spark, tables, "buildings")
    p = parts.select(F.col("id").alias("part_id"), "building_id", F.col("height").alias("part_height"))
    b = buildings.select(
        F.col("id").alias("bid"), F.col("height").alias("building_height"), F.col("class").alias("building_class")
    )
    return p.join(b, p.building_id == b.bid).select(
        "part_id", "building_id", "part_height", "building_height", "building_class"
    )


ATTRIBUTE_JOIN_SQL = """
SELECT p.id AS part_id, p.building_id, p.height AS part_height, b.height AS building_height,
       b.class AS building_class
FROM building_parts p JOIN buildings b ON p.building_id = b.id
"""


def building_parts_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Per building with parts: part count and tallest part beside its own height."""
    parts = read_table(spark, tables, "building_parts")
    buildings = read_table(spark, tables, "buildings")
    agg = parts.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("parts"), F.max("height").alias("max_part_height")
    )
    b = buildings.select(F.col("id").alias("bid"), F.col("height").alias("building_height"), "has_parts")
    return agg.join(b, agg.building_id == b.bid).select(
        "building_id", "parts", "max_part_height", "building_height", "has_parts"
    )


BUILDING_PARTS_ROLLUP_SQL = """
SELECT b.id AS building_id, count(*) AS parts, max(p.height) AS max_part_height,
       any_value(b.height) AS building_height, any_value(b.has_parts) AS has_parts
FROM building_parts p JOIN buildings b ON p.building_id = b.id
GROUP BY b.id
"""


def segment_connector_integrity(spark: SparkSession, tables: str) -> DataFrame:
    """Segment references to connectors that do not exist, and segments with no list."""
    segments = read_table(spark, tables, "segments")
    connectors = read_table(spark, tables, "connectors").select(F.col("id").alias("cid"))
    refs = segments.select(F.col("id").alias("segment_id"), F.posexplode_outer("connectors").alias("pos", "c"))
    empty = refs.where(F.col("pos").isNull()).select(
        "segment_id", F.lit(None).cast("string").alias("connector_id"), F.lit(None).cast("double").alias("at")
    )
    listed = refs.where(F.col("pos").isNotNull()).select(
        "segment_id", F.col("c.connector_id").alias("connector_id"), F.col("c.at").alias("at")
    )
    dangling = listed.join(connectors, listed.connector_id == connectors.cid, "left_anti")
    return dangling.unionByName(empty)


SEGMENT_CONNECTOR_INTEGRITY_SQL = """
WITH refs AS (
  SELECT s.id AS segment_id, u.c.connector_id AS connector_id, u.c."at" AS "at"
  FROM segments s, LATERAL (SELECT unnest(s.connectors) AS c) u
)
SELECT segment_id, connector_id, "at" FROM refs
WHERE connector_id IS NULL OR connector_id NOT IN (SELECT id FROM connectors)
UNION ALL
SELECT id, NULL, NULL FROM segments WHERE connectors IS NULL OR len(connectors) = 0
"""


# ---------------------------------------------------------------- counts


def _feature_union(spark: SparkSession, tables: str, cols) -> DataFrame:
    out = None
    for name in FEATURE_TABLES:
        t = read_table(spark, tables, name).select(*cols)
        out = t if out is None else out.unionByName(t)
    return out


def count_features(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and distinct ids of every feature table, by theme and type."""
    rows = _feature_union(spark, tables, ["theme", "type", "id"])
    return rows.groupBy("theme", "type").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("ids")
    )


COUNT_FEATURES_SQL = "SELECT theme, type, count(*) AS rows, count(DISTINCT id) AS ids FROM (" + " UNION ALL ".join(
    f"SELECT theme, type, id FROM {t}" for t in FEATURE_TABLES
) + ") GROUP BY theme, type"


def approx_distinct_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Exact rows and approximate distinct ids (HyperLogLog++, 2% error) per type."""
    rows = _feature_union(spark, tables, ["theme", "type", "id"])
    return rows.groupBy("theme", "type").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("id", rsd=0.01).alias("approx_ids")
    )


def extent_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Stored-box extent of each feature type; geometry is not read."""
    rows = _feature_union(spark, tables, ["theme", "type", "bbox"])
    return stored_extent_by(rows, ["theme", "type"])


EXTENT_BY_TYPE_SQL = """
SELECT theme, type,
       min(CASE WHEN NOT isnan(bbox.xmin) THEN bbox.xmin END) AS xmin,
       min(CASE WHEN NOT isnan(bbox.ymin) THEN bbox.ymin END) AS ymin,
       max(CASE WHEN NOT isnan(bbox.xmax) THEN bbox.xmax END) AS xmax,
       max(CASE WHEN NOT isnan(bbox.ymax) THEN bbox.ymax END) AS ymax
FROM (""" + " UNION ALL ".join(f"SELECT theme, type, bbox FROM {t}" for t in FEATURE_TABLES) + """)
GROUP BY theme, type
"""


def approx_height_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of building height per class.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches, so a huge class costs no more memory than a small one.
    """
    b = read_table(spark, tables, "buildings").where(F.col("height").isNotNull() & ~F.isnan("height"))
    q = F.percentile_approx("height", [0.5, 0.9], 10000)
    return b.groupBy("class").agg(F.count(F.lit(1)).alias("heights"), q.alias("q")).select(
        "class", "heights", F.col("q")[0].alias("median_height"), F.col("q")[1].alias("p90_height")
    )


def places_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Places counted by primary source dataset and category."""
    places = read_table(spark, tables, "places")
    return places.groupBy(
        _first_source().alias("primary_source"), F.col("categories.primary").alias("category")
    ).agg(F.count(F.lit(1)).alias("places"), F.countDistinct("id").alias("distinct_ids"))


PLACES_BY_SOURCE_SQL = """
SELECT sources[1].dataset AS primary_source, struct_extract(categories, 'primary') AS category,
       count(*) AS places, count(DISTINCT id) AS distinct_ids
FROM places GROUP BY ALL
"""


# ---------------------------------------------------------------- versions


def duplicate_feature_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Place ids on more than one row: rows, versions, top version, exact copies.

    The whole-row comparison only runs on rows of repeated ids: those ids
    are found first with a cheap count, then their rows are serialised to
    JSON (maps included) to count distinct whole rows.
    """
    places = read_table(spark, tables, "places").where(F.col("id").isNotNull())
    repeated = places.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    rows = places.join(repeated.select("id"), "id", "left_semi")
    whole = F.to_json(F.struct(*[F.col(c) for c in places.columns]))
    stats = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("version").alias("versions"),
        F.max("version").alias("max_version"),
        F.countDistinct(whole).alias("distinct_rows"),
    )
    return stats.select(
        "id", "rows", "versions", "max_version", (F.col("rows") - F.col("distinct_rows")).alias("exact_copies")
    )


def latest_rows(df: DataFrame, key: str = "id", version: str = "version", tiebreak: str = "update_time") -> DataFrame:
    """One row per key: the highest version, then the latest ``tiebreak`` (null last).

    ``max_by`` is an aggregate with a partial phase, so rows of a hot key
    are reduced on each partition before the shuffle.
    """
    cols = df.columns
    order = F.struct(F.col(version), F.col(tiebreak)) if tiebreak in cols else F.struct(F.col(version))
    best = df.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("__row"))
    return best.select(*[F.col("__row")[c].alias(c) for c in cols])


# ---------------------------------------------------------------- adopt / export


def adopt_buildings_view(spark: SparkSession, tables: str, view: str = "building_heights") -> DataFrame:
    """A bare view of building heights, adopted as buildings features."""
    read_table(spark, tables, "buildings").select("id", "geometry", "height").createOrReplaceTempView(view)
    return adopt_table(spark, view, "building")
