"""Extract jobs: write query results in the release layout and read them back.

Every job writes from the executors into a folder (a fresh one under the
session's shared scratch folder unless given) and returns a lazy scan of
what was written, so the result is the copy, not the query.
"""

from __future__ import annotations

import argparse
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapframes.functions import udfs
from mapframes.operators import spatial
from mapframes.operators.filters import check_window, filter_bbox
from mapframes.plans.attribute_queries import CITY_WINDOW, latest_rows
from mapframes.plans.geometry_queries import split_quarantine
from mapframes.sinks.extract import (
    _hadoop_fs,
    folder_is_empty,
    in_curve_order,
    new_scratch_folder,
    snapshot,
    write_extract,
    write_partitions,
)
from mapframes.sources.catalog import TABLE_TYPES, read_table
from mapframes.sources.release import TYPE_THEMES, open_release, scan_theme

# A second window, away from the city, for the partition refresh.
EAST_WINDOW = (-30.0, 32.0, -29.0, 33.0)


def _folder(spark: SparkSession, output_dir: str | None, label: str) -> str:
    return output_dir or new_scratch_folder(spark, label)


def building_window_extract(spark: SparkSession, tables: str, window=CITY_WINDOW,
                            output_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Buildings whose stored box meets the window, written and reopened."""
    window = check_window(window)
    out = _folder(spark, output_dir, "buildings-window")
    kept = filter_bbox(read_table(spark, tables, "buildings"), window)
    return write_extract(kept, out, overwrite=overwrite)


def extract_height_rounding(spark: SparkSession, tables: str, window=CITY_WINDOW,
                            output_dir: str | None = None) -> DataFrame:
    """From a fresh building extract: heights rounded half to even beside the raw value."""
    extract = building_window_extract(spark, tables, window, output_dir)
    return extract.where(F.col("height").isNotNull()).select(
        "id", "geometry", F.bround("height", 0).alias("height"), F.col("height").alias("raw_height")
    )


def extract_reconciliation(spark: SparkSession, tables: str, window=CITY_WINDOW,
                           output_dir: str | None = None) -> DataFrame:
    """Per type in the source window of the buildings theme: rows, total area and columns of source and extract."""
    out = _folder(spark, output_dir, "buildings-reconcile")

    def measure(df, prefix):
        return df.select("type", udfs.area_m2("geometry").alias("area")).groupBy("type").agg(
            F.count("*").alias(f"{prefix}_rows"), F.coalesce(F.sum("area"), F.lit(0.0)).alias(f"{prefix}_area_m2"))

    types = []
    for name in ("buildings", "building_parts"):
        source = filter_bbox(read_table(spark, tables, name), window)
        write_partitions(source, out, overwrite=bool(types))
        copy = open_release(spark, out, TABLE_TYPES[name])
        types.append(measure(source, "source").join(measure(copy, "extract"), "type", "left").select(
            "type", "source_rows", F.coalesce("extract_rows", F.lit(0)).alias("extract_rows"), "source_area_m2",
            F.coalesce("extract_area_m2", F.lit(0.0)).alias("extract_area_m2"),
            F.lit(copy.columns == source.columns).alias("same_columns")))
    return types[0].unionByName(types[1])


def refresh_type_partition(spark: SparkSession, tables: str, first_window=CITY_WINDOW,
                           second_window=EAST_WINDOW, output_dir: str | None = None) -> DataFrame:
    """Replace the building partition of a theme extract; building parts stay untouched."""
    out = _folder(spark, output_dir, "buildings-refresh")
    buildings = read_table(spark, tables, "buildings")
    parts = read_table(spark, tables, "building_parts")
    write_extract(filter_bbox(buildings, first_window), out)
    write_extract(filter_bbox(parts, first_window), out, overwrite=True)
    write_extract(filter_bbox(buildings, second_window), out, overwrite=True)
    return scan_theme(spark, out, "buildings").select(*union_column_order([buildings, parts]))


def union_column_order(frames) -> list:
    """Columns of several tables in first-seen order, with theme and type kept last."""
    order = []
    for df in frames:
        for c in df.columns:
            if c not in order and c not in ("theme", "type"):
                order.append(c)
    tail = [c for c in ("theme", "type") if any(c in df.columns for df in frames)]
    first_tail_at = len(frames[0].columns) - len([c for c in frames[0].columns if c in tail])
    return order[:first_tail_at] + tail + order[first_tail_at:]


def write_places_extract(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """All places written as an extract and reopened."""
    return write_extract(read_table(spark, tables, "places"), _folder(spark, output_dir, "places"))


def guarded_overwrite(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Write cafes, refuse parks without overwrite, then replace with parks."""
    out = _folder(spark, output_dir, "places-guard")
    places = read_table(spark, tables, "places")
    write_extract(places.where(F.col("categories.primary") == "cafe"), out)
    parks = places.where(F.col("categories.primary") == "park")
    try:
        write_extract(parks, out)
    except FileExistsError:
        pass
    else:
        raise RuntimeError("writing into a non-empty folder without overwrite must fail")
    return write_extract(parks, out, overwrite=True)


# Writer options of the options job: zstd, 10,000 rows per row group, 50,000 per file.
EXTRACT_OPTIONS = {"compression": "zstd", "row_group_size": 10_000, "max_rows_per_file": 50_000}


def write_with_options(spark: SparkSession, tables: str, output_dir: str | None = None,
                       options: dict | None = None) -> DataFrame:
    """Buildings written with forwarded writer options and reopened."""
    out = _folder(spark, output_dir, "buildings-options")
    return write_extract(read_table(spark, tables, "buildings"), out, options=options or EXTRACT_OPTIONS)


def snapshot_localities(spark: SparkSession, tables: str) -> DataFrame:
    """Localities and neighbourhoods snapshotted to scratch and reopened."""
    d = read_table(spark, tables, "divisions").where(F.col("subtype").isin("locality", "neighborhood"))
    return snapshot(d)


def mask_extract(spark: SparkSession, tables: str, region: str = "XB-02", output_dir: str | None = None,
                 strategy: str | None = None) -> DataFrame:
    """Buildings meeting the land counties of a region, written and reopened."""
    mask = read_table(spark, tables, "division_areas").where(
        (F.col("subtype") == "county") & (F.col("class") == "land") & (F.col("region") == region)
    )
    kept = spatial.spatial_semi_join(read_table(spark, tables, "buildings"), mask, strategy=strategy)
    return write_extract(kept, _folder(spark, output_dir, "buildings-mask"))


def quarantine_places(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Clean places written as an extract; unusable rows written aside with a reason."""
    out = _folder(spark, output_dir, "places-quarantine")
    clean, bad = split_quarantine(read_table(spark, tables, "places"))
    write_extract(clean, f"{out}/clean")
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def latest_version_extract(spark: SparkSession, tables: str, existing: str | None = None,
                           output_dir: str | None = None) -> DataFrame:
    """Upsert places by id into an extract: keep the highest version of each id.

    With ``existing``, rows of that extract take part in the merge, so only
    rows of a lower version are replaced. The merged table is written as a
    new extract and reopened.
    """
    rows = read_table(spark, tables, "places")
    if existing:
        rows = rows.unionByName(open_release(spark, existing, "place", "places"), allowMissingColumns=True)
    merged = latest_rows(rows)
    return write_extract(merged, _folder(spark, output_dir, "places-latest"))


# ---------------------------------------------------------------- batch job


def theme_window_extract(spark: SparkSession, tables: str, theme: str, window, output_dir: str) -> DataFrame:
    """Every type of a theme inside a window, written to one folder and reopened.

    Arguments are checked before any data is read. Files are written to a
    staging folder beside the target and moved into place only when the
    whole write succeeded, so a failure leaves no partial folder. Rows that are
    close on the ground lie close together, for later box filters.
    """
    window = check_window(window)
    if not theme:
        raise ValueError("a theme is required")
    if not folder_is_empty(spark, output_dir):
        raise FileExistsError(f"output folder '{output_dir}' is not empty")
    names = [name for name, type_ in TABLE_TYPES.items() if TYPE_THEMES.get(type_) == theme]
    if not names:
        raise ValueError(f"no feature table belongs to theme '{theme}'")
    parts = [read_table(spark, tables, name) for name in names]
    staging = f"{output_dir.rstrip('/')}.staging-{uuid.uuid4().hex}"
    fs, staging_path = _hadoop_fs(spark, staging)
    try:
        for t in parts:
            kept = filter_bbox(t.where(F.col("theme") == theme), window)
            write_partitions(in_curve_order(kept), staging, overwrite=True)
        _, target_path = _hadoop_fs(spark, output_dir)
        if fs.exists(target_path):
            for status in fs.listStatus(staging_path):
                child = status.getPath()
                dest = spark._jvm.org.apache.hadoop.fs.Path(target_path, child.getName())
                if not fs.rename(child, dest):
                    raise OSError(f"could not move '{child}' into '{output_dir}'")
            fs.delete(staging_path, True)
        elif not fs.rename(staging_path, target_path):
            raise OSError(f"could not move '{staging}' to '{output_dir}'")
    except BaseException:
        if fs.exists(staging_path):
            fs.delete(staging_path, True)
        raise
    return scan_theme(spark, output_dir, theme).select(*union_column_order(parts))


def theme_window_extract_query(spark: SparkSession, tables: str, theme: str = "transportation",
                               window=CITY_WINDOW) -> DataFrame:
    """The batch job on the transportation theme into a fresh scratch folder."""
    return theme_window_extract(spark, tables, theme, window, new_scratch_folder(spark, "theme-window"))


def main(argv=None) -> int:
    """Command line: ``--tables DIR --theme NAME --window XMIN YMIN XMAX YMAX --out DIR``."""
    parser = argparse.ArgumentParser(description="Extract every type of a theme inside a window.")
    parser.add_argument("--tables", required=True, help="folder holding the feature tables")
    parser.add_argument("--theme", required=True)
    parser.add_argument("--window", required=True, nargs=4, type=float, metavar=("XMIN", "YMIN", "XMAX", "YMAX"))
    parser.add_argument("--out", required=True, help="output folder, missing or empty")
    args = parser.parse_args(argv)
    try:
        check_window(args.window)
    except ValueError as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("mapframes-theme-window-extract").getOrCreate()
    import mapframes

    mapframes.ship(spark)
    try:
        out = theme_window_extract(spark, args.tables, args.theme, tuple(args.window), args.out)
        print(f"wrote {out.count()} rows to {args.out}")
        return 0
    except Exception as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
