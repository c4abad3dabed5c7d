"""Open feature types and themes of a release laid out as ``theme=/type=``.

A release is a directory (any Hadoop path) of Parquet files under
``{root}/theme={theme}/type={type}/``. Opening a type lists only that
type's folder and reads nothing but file footers until an action runs.
The theme and type become string columns from the path, and every
column carries them as metadata so that a later projection can still be
written back to the right partition.
"""

from __future__ import annotations

from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapframes.sources.alignment import same_shape, union_aligned

# Feature type -> theme of the release's registry.
TYPE_THEMES = {
    "address": "addresses",
    "building": "buildings",
    "building_part": "buildings",
    "division": "divisions",
    "division_area": "divisions",
    "division_boundary": "divisions",
    "place": "places",
    "segment": "transportation",
    "connector": "transportation",
    "infrastructure": "base",
    "land": "base",
    "land_cover": "base",
    "land_use": "base",
    "water": "base",
}

TAG_THEME = "mapframes.theme"
TAG_TYPE = "mapframes.type"


def theme_of(type_: str) -> str:
    """Theme of a known feature type; an unknown type is an error."""
    try:
        return TYPE_THEMES[type_]
    except KeyError:
        known = ", ".join(sorted(TYPE_THEMES))
        raise ValueError(f"unknown feature type '{type_}'; known types: {known}; pass theme= to open others") from None


def _resolve(type_, theme):
    if type_ is None:
        type_ = "*"
    if type_ == "*":
        if not theme:
            raise ValueError("opening every type ('*') needs an explicit theme")
        return "*", theme
    return type_, theme or theme_of(type_)


def tag(df: DataFrame, theme: str | None, type_: str | None) -> DataFrame:
    """Stamp theme and type on every column's metadata.

    The stamp survives filters, projections of whole columns and a Parquet
    round trip, and lets ``write_extract`` restore dropped partition columns.
    """
    meta = {}
    if theme:
        meta[TAG_THEME] = theme
    if type_ and type_ != "*":
        meta[TAG_TYPE] = type_
    if not meta:
        return df
    cols = []
    for field in df.schema.fields:
        merged = dict(field.metadata or {})
        merged.update(meta)
        cols.append(F.col(f"`{field.name}`").alias(field.name, metadata=merged))
    return df.select(*cols)


def read_tag(df: DataFrame) -> tuple:
    """``(theme, type)`` from column metadata, each ``None`` when absent."""
    theme = type_ = None
    for field in df.schema.fields:
        md = field.metadata or {}
        theme = theme or md.get(TAG_THEME)
        type_ = type_ or md.get(TAG_TYPE)
    return theme, type_


def _type_folders(spark: SparkSession, folder: str) -> list[str]:
    """The ``type=`` folders of a theme."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(f.getPath().toString() for f in found if f.isDirectory() and f.getPath().getName().startswith("type="))


def _types_conflict(error: Exception) -> bool:
    """Whether Spark gave up because files hold different types in one column."""
    return "CANNOT_MERGE_SCHEMAS" in str(error)


def _mergeable(read, files: list[str]) -> list[tuple[DataFrame, list[str]]]:
    """The files in groups whose schemas Spark can merge, each with its scan.

    Where types conflict, the files are halved and tried again. Files written
    together lie next to each other, so few attempts are needed.
    """
    try:
        return [(read(files), files)]
    except (PySparkException, Py4JJavaError) as e:
        if len(files) == 1 or not _types_conflict(e):
            raise
    half = len(files) // 2
    return _mergeable(read, files[:half]) + _mergeable(read, files[half:])


def _scan_by_name(read, folder: str) -> list[DataFrame]:
    """Scans that cover a folder, one for every set of files whose columns agree in type."""
    try:
        return [read([folder])]
    except (PySparkException, Py4JJavaError) as e:
        if not _types_conflict(e):
            raise
    files = sorted(map(unquote, read([folder], merge=False).inputFiles()))
    groups: list = []
    for table, some in _mergeable(read, files):
        types = {f.name: f.dataType for f in table.schema}
        for known, held in groups:
            if all(same_shape(known.get(name, kind), kind) for name, kind in types.items()):
                known.update(types)
                held.extend(some)
                break
        else:
            groups.append((types, list(some)))
    return [read(held) for _, held in groups]


def open_release(spark: SparkSession, root: str, type_: str | None, theme: str | None = None,
                 union_by_name: bool = False, filename: bool = False,
                 hive_partitioning: bool = True, options: dict | None = None) -> DataFrame:
    """Lazily open one feature type, or every type of a theme (``type_='*'``).

    * A type's columns come from one of its files, so that opening it reads one
      footer. The types of a theme are aligned by name, with null for what a
      type lacks.
    * ``union_by_name``: read the columns of every file, for types whose files
      differ: gaps are filled with null and numbers widened, so that int and
      bigint files open as bigint. Types that have nothing in common are an error.
    * ``filename``: add each row's source file path as ``filename``.
    * ``hive_partitioning``: when off, the ``theme`` and ``type`` columns are
      not added from the path.
    * ``options``: further Parquet reader options.
    """
    type_, theme = _resolve(type_, theme)
    import mapframes

    mapframes.ship(spark)
    root = root.rstrip("/")
    path = f"{root}/theme={theme}"
    folders = _type_folders(spark, path) if type_ == "*" else [f"{path}/type={type_}"]

    def read(paths: list[str], merge: bool = union_by_name) -> DataFrame:
        reader = spark.read.options(**(options or {})).option("mergeSchema", str(merge).lower())
        if hive_partitioning:
            reader = reader.option("basePath", root)
        df = reader.parquet(*paths)
        if not hive_partitioning:
            df = df.drop(*[c for c in ("theme", "type") if c in df.columns])
        return df.withColumn("filename", F.col("_metadata.file_path")) if filename else df

    tables = [t for folder in folders or [path] for t in (_scan_by_name(read, folder) if union_by_name else [read([folder])])]
    return tag(tables[0] if len(tables) == 1 else union_aligned(tables), theme, type_)


def scan_type(spark: SparkSession, root: str, type_: str, theme: str | None = None, **kwargs) -> DataFrame:
    """One feature type, its theme from the registry unless given."""
    if type_ in (None, "*"):
        raise ValueError("scan_type needs a concrete type; use scan_theme for '*'")
    return open_release(spark, root, type_, theme, **kwargs)


def scan_theme(spark: SparkSession, root: str, theme: str, **kwargs) -> DataFrame:
    """Every type of a theme as one table, columns aligned by name."""
    if not theme:
        raise ValueError("scan_theme needs a theme")
    return open_release(spark, root, "*", theme, **kwargs)
