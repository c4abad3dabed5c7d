"""Deliver results with a labelled geometry column.

A result leaves Spark as Parquet written by the executors, with geometry as
WKB and the coordinate system in the column's metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

CRS_KEY = "crs"


def export_geometry(df: DataFrame, geom_col: str = "geometry", crs: int | str = 4326) -> DataFrame:
    """Label ``geom_col`` (matched exactly) with a coordinate system.

    A table without that column passes through unchanged and unlabelled.
    """
    if geom_col not in df.columns:
        return df
    label = f"EPSG:{crs}" if isinstance(crs, int) or str(crs).isdigit() else str(crs)
    field = df.schema[geom_col]
    meta = dict(field.metadata or {})
    meta[CRS_KEY] = label
    return df.withMetadata(geom_col, meta)


def crs_of(df: DataFrame, geom_col: str = "geometry") -> str | None:
    """The coordinate-system label of a geometry column, if any."""
    if geom_col not in df.columns:
        return None
    return (df.schema[geom_col].metadata or {}).get(CRS_KEY)


def deliver_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the labelled result as Parquet from the executors."""
    df.write.mode(mode).parquet(path)
