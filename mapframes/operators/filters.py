"""Box, geometry and attribute filters over feature tables.

A box filter compares the stored ``bbox`` struct with a window using four
plain comparisons on its fields. Spark pushes them into the Parquet scan,
so row groups whose statistics miss the window are skipped and geometry
is never read. A geometry filter adds the exact test on the rows that
pass the box filter.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_EVEN, Decimal
from functools import reduce

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapframes.functions import geometry as G
from mapframes.functions import udfs

#: WKB bytes of literal geometries that travel inside a UDF at most.
LITERAL_BYTES = 16 * 1024 * 1024


def check_window(window) -> tuple:
    """Validate ``(xmin, ymin, xmax, ymax)``: present, finite, not inverted.

    A window of zero width or height is legal.
    """
    if window is None or len(window) != 4:
        raise ValueError("a window needs four bounds: xmin, ymin, xmax, ymax")
    out = []
    for name, v in zip(("xmin", "ymin", "xmax", "ymax"), window):
        if v is None:
            raise ValueError(f"window bound {name} is missing")
        try:
            fv = float(v)
        except (TypeError, ValueError) as exc:
            raise ValueError(f"window bound {name} is not a number: {v!r}") from exc
        if not math.isfinite(fv):
            raise ValueError(f"window bound {name} is not finite: {v!r}")
        out.append(fv)
    xmin, ymin, xmax, ymax = out
    if xmin > xmax:
        raise ValueError(f"window xmin {xmin} is greater than xmax {xmax}")
    if ymin > ymax:
        raise ValueError(f"window ymin {ymin} is greater than ymax {ymax}")
    return xmin, ymin, xmax, ymax


def _round10(v: float) -> Decimal:
    return Decimal(repr(v)).quantize(Decimal("1e-10"), rounding=ROUND_HALF_EVEN)


def _bound(v: float, dtype: T.DataType) -> Column:
    """A window bound rounded to 10 decimals, typed like the bbox field.

    Casting to the field's own type (float for most releases) means a stored
    float such as 40.76f meets a window edge written as 40.76.
    """
    lit = F.lit(_round10(v)).cast(T.DecimalType(38, 10))
    return lit.cast(dtype)


def bbox_condition(df: DataFrame, window, bbox_col: str = "bbox") -> Column:
    """Overlap test of the stored box with the window, edges included."""
    xmin, ymin, xmax, ymax = check_window(window)
    struct_type = df.schema[bbox_col].dataType
    if not isinstance(struct_type, T.StructType):
        raise ValueError(f"column '{bbox_col}' is not a struct")
    ftype = {f.name: f.dataType for f in struct_type.fields}
    b = F.col(bbox_col)
    return (
        (b["xmax"] >= _bound(xmin, ftype["xmax"]))
        & (b["xmin"] <= _bound(xmax, ftype["xmin"]))
        & (b["ymax"] >= _bound(ymin, ftype["ymax"]))
        & (b["ymin"] <= _bound(ymax, ftype["ymin"]))
    )


def envelope_condition(env: Column, window) -> Column:
    """Overlap test of a computed double envelope with the window."""
    xmin, ymin, xmax, ymax = check_window(window)
    return (env["xmax"] >= xmin) & (env["xmin"] <= xmax) & (env["ymax"] >= ymin) & (env["ymin"] <= ymax)


def filter_bbox(df: DataFrame, window, bbox_col: str = "bbox", geom_col: str = "geometry") -> DataFrame:
    """Rows whose stored box overlaps the window; no exact test, no clipping.

    Several windows may be given as a list; a row then has to overlap one of
    them. A null box fails. When the table has no box column, each row's envelope
    is derived from its WKB instead, and null or unreadable geometry fails.
    """
    several = isinstance(window, list) and all(isinstance(w, (list, tuple)) for w in window)
    windows = [check_window(w) for w in (window if several else [window])]
    if not windows:
        return df.where(F.lit(False))
    if bbox_col in df.columns:
        return df.where(reduce(Column.__or__, [bbox_condition(df, w, bbox_col) for w in windows]))
    if geom_col not in df.columns:
        raise ValueError(f"table has neither '{bbox_col}' nor '{geom_col}'")
    env = udfs.envelope(geom_col)
    return df.where(F.coalesce(reduce(Column.__or__, [envelope_condition(env, w) for w in windows]), F.lit(False)))


def literal_geometries(geoms) -> list:
    """Decode literal geometries given as WKT/EWKT text or WKB bytes."""
    out = []
    for g in geoms:
        if isinstance(g, str):
            srid, geom = G.parse_wkt(g)
            if srid not in (None, 4326):
                raise ValueError(f"literal geometry has SRID {srid}; features are EPSG:4326")
        elif isinstance(g, (bytes, bytearray, memoryview)):
            geom = G.decode_wkb(bytes(g))
        else:
            raise TypeError(f"unsupported literal geometry {type(g).__name__}")
        out.append(geom)
    return out


def filter_geometry(df: DataFrame, geoms, geom_col: str = "geometry", bbox_col: str = "bbox") -> DataFrame:
    """Rows meeting at least one of a few literal geometries.

    The stored box must meet the literals' envelope (pushed to the scan);
    then the exact planar test runs against the literals, which travel to
    executors inside the UDF. Literals of more than ``LITERAL_BYTES`` become
    a table for ``spatial_semi_join``. Repeating a literal changes nothing.
    """
    decoded = literal_geometries(geoms)
    envs = [G.envelope(g) for g in decoded]
    envs = [e for e in envs if e is not None]
    if not envs:
        return df.where(F.lit(False))
    window = (min(e[0] for e in envs), min(e[2] for e in envs), max(e[1] for e in envs), max(e[3] for e in envs))
    wkbs = sorted({G.encode_wkb(g) for g in decoded})
    from mapframes.functions.cover import CoverIndex
    from mapframes.operators.spatial import spatial_semi_join

    if sum(len(w) for w in wkbs) > LITERAL_BYTES:
        mask = df.sparkSession.createDataFrame([(w,) for w in wkbs], "geometry binary")
        return spatial_semi_join(filter_bbox(df, window, bbox_col, geom_col), mask)

    holder: dict = {}

    @F.pandas_udf(T.BooleanType())
    def meets_any(g: pd.Series) -> pd.Series:
        index = holder.get("index")
        if index is None:
            index = holder["index"] = CoverIndex(wkbs)
        hit = np.zeros(len(g), dtype=bool)
        hit[index.pairs(list(g))[0]] = True
        return pd.Series(hit)

    base = filter_bbox(df, window, bbox_col, geom_col)
    return base.where(meets_any(F.col(geom_col)))


def search_names(df: DataFrame, patterns, col: str = "names.primary") -> DataFrame:
    """Rows whose text matches every regular expression, unanchored and case-sensitive.

    A null value never matches.
    """
    if isinstance(patterns, str):
        patterns = [patterns]
    cond = F.lit(True)
    for p in patterns:
        cond = cond & F.col(col).rlike(p)
    return df.where(F.coalesce(cond, F.lit(False)))
