"""Geometry jobs over whole tables: ingestion, export, areas, validity, audits.

Geometry is read only through the Arrow-batched functions of
``mapframes.functions.udfs``; grouping and counting stay in Spark.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapframes.functions import geometry as G
from mapframes.functions import udfs
from mapframes.operators.measures import TEN_MILES_M, catchment_bbox, extent_agg, union_agg
from mapframes.sinks.export import export_geometry
from mapframes.sinks.extract import materialize
from mapframes.sources.catalog import ingest_wkb, ingest_wkt, read_table

SITE_COLUMNS = ["site_id", "label", "radius_m", "owner", "created_at"]


def parsed_sites(spark: SparkSession, tables: str):
    """User sites with WKB and a computed box, and the rows that did not parse."""
    sites = read_table(spark, tables, "user_sites")
    return ingest_wkt(sites.select(*SITE_COLUMNS, "wkt"), "wkt")


def ingest_sites(spark: SparkSession, tables: str, name: str = "user_sites_geo", overwrite: bool = True) -> DataFrame:
    """Readable user sites as a geometry table, registered under ``name``; a taken name needs ``overwrite``.

    Rows that do not parse or carry another SRID are written apart with the
    reason, and registered under the name with ``_rejected`` added.
    """
    sites = read_table(spark, tables, "user_sites").select(*SITE_COLUMNS, "wkt")
    readable, rejected = ingest_wkt(sites, name=name, overwrite=overwrite)
    materialize(rejected, "rejected-sites").createOrReplaceTempView(f"{name}_rejected")
    return readable


def ingest_building_wkb(spark: SparkSession, tables: str) -> DataFrame:
    """Each building's envelope computed from its WKB, and whether it decodes."""
    b = read_table(spark, tables, "buildings").select("id", "geometry")
    return ingest_wkb(b)


def export_places_geometry(spark: SparkSession, tables: str) -> DataFrame:
    """Places with geometry labelled EPSG:4326, ready to write or stream as Arrow."""
    places = read_table(spark, tables, "places").select(
        "id", F.col("names.primary").alias("primary"), "geometry"
    )
    return export_geometry(places, "geometry", 4326)


def export_places_wkt(spark: SparkSession, tables: str) -> DataFrame:
    """Places with geometry as OGC WKT text."""
    places = read_table(spark, tables, "places")
    return places.select("id", udfs.to_wkt("geometry").alias("wkt"))


def feature_area(spark: SparkSession, tables: str) -> DataFrame:
    """Each building's kind and spherical area."""
    b = read_table(spark, tables, "buildings")
    return b.select("id", udfs.kind("geometry").alias("kind"), udfs.area_m2("geometry").alias("area_m2"))


def validity_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Each building's OGC validity and, when invalid, the reason."""
    b = read_table(spark, tables, "buildings")
    v = b.select("id", udfs.validity("geometry").alias("v"))
    return v.select("id", F.col("v.is_valid").alias("is_valid"), F.col("v.reason").alias("reason"))


def validity_counts(audit: DataFrame) -> DataFrame:
    """Side output of the validity audit: rows per reason (null reason = valid)."""
    return audit.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def total_area(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, readable rows and summed area per type of the buildings theme."""
    out = None
    for name in ("buildings", "building_parts"):
        t = read_table(spark, tables, name).select("type", "geometry")
        out = t if out is None else out.unionByName(t)
    a = out.select("type", udfs.area_m2("geometry").alias("a"))
    return a.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("a").alias("measured"),
        F.coalesce(F.sum("a"), F.lit(0.0)).alias("total_area_m2"),
    )


def building_extent(spark: SparkSession, tables: str) -> DataFrame:
    """Envelope of every readable building geometry, read from the WKB."""
    return extent_agg(read_table(spark, tables, "buildings"))


def county_unions(spark: SparkSession, tables: str) -> DataFrame:
    """Land counties merged per region into one mask geometry."""
    da = read_table(spark, tables, "division_areas").where(
        (F.col("subtype") == "county") & (F.col("class") == "land")
    )
    return union_agg(da, ["region"])


def division_catchments(spark: SparkSession, tables: str, metres: float = TEN_MILES_M) -> DataFrame:
    """Ten-mile catchment box of every division area."""
    return catchment_bbox(read_table(spark, tables, "division_areas"), metres)


def county_area_report(spark: SparkSession, tables: str, country: str = "XB", region: str = "XB-02") -> DataFrame:
    """Counties of one region with spherical area and OGC validity."""
    da = read_table(spark, tables, "division_areas").where(
        (F.col("subtype") == "county") & (F.col("country") == country) & (F.col("region") == region)
    )
    v = udfs.validity("geometry")
    return da.select(
        "id",
        "division_id",
        F.col("names.primary").alias("primary"),
        udfs.area_m2("geometry").alias("area_m2"),
        v["is_valid"].alias("is_valid"),
    )


def bbox_consistency_audit(spark: SparkSession, tables: str, tolerance: float = 1e-5) -> DataFrame:
    """Buildings whose stored box is missing or disagrees with the geometry."""
    b = read_table(spark, tables, "buildings")
    e = F.col("env")
    s = F.col("bbox")
    staged = b.select("id", "bbox", udfs.readable("geometry").alias("ok"), udfs.envelope("geometry").alias("env"))
    missing = s.isNull() | s.xmin.isNull() | s.xmax.isNull() | s.ymin.isNull() | s.ymax.isNull()
    off = (
        e.xmin.isNull()
        | (F.abs(s.xmin.cast("double") - e.xmin) > tolerance)
        | (F.abs(s.xmax.cast("double") - e.xmax) > tolerance)
        | (F.abs(s.ymin.cast("double") - e.ymin) > tolerance)
        | (F.abs(s.ymax.cast("double") - e.ymax) > tolerance)
    )
    status = (
        F.when(~F.col("ok"), "unreadable")
        .when(missing, "missing_bbox")
        .when(F.coalesce(off, F.lit(True)), "mismatch")
    )
    return staged.select("id", status.alias("status")).where(F.col("status").isNotNull())


@F.pandas_udf(T.StringType())
def _quarantine_reason(geoms: pd.Series) -> pd.Series:
    out = []
    for data in geoms:
        if data is None:
            out.append("null_geometry")
            continue
        geom = G.try_decode_wkb(data)
        if geom is None:
            out.append("unreadable")
            continue
        xy = G.coordinates(geom)
        if len(xy) == 0 or pd.isna(xy).any():
            out.append("empty")
            continue
        out.append(None)
    return pd.Series(out, dtype=object)


def quarantine_reason(geom_col: str = "geometry", bbox_col: str = "bbox"):
    """First problem of a row: null_geometry, unreadable, empty, missing_bbox; else null."""
    r = _quarantine_reason(F.col(geom_col))
    return F.when(r.isNotNull(), r).when(F.col(bbox_col).isNull(), F.lit("missing_bbox"))


def split_quarantine(df: DataFrame):
    """``(clean, quarantined)``: quarantined rows keep id, reason and geometry."""
    staged = df.withColumn("__reason", quarantine_reason())
    clean = staged.where(F.col("__reason").isNull()).drop("__reason")
    bad = staged.where(F.col("__reason").isNotNull()).select("id", F.col("__reason").alias("reason"), "geometry")
    return clean, bad


def validity_reason_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Buildings counted by validity reason (null reason for valid geometry)."""
    return validity_counts(validity_audit(spark, tables))
