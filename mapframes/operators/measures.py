"""Extents, areas, unions, catchments and validity over whole tables.

Everything that can be expressed with Spark's own functions stays in the
JVM (extents from stored boxes, catchment trigonometry, quantiles); the
UDFs in ``mapframes.functions.udfs`` are used only to read geometry.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapframes.functions import geometry as G
from mapframes.functions import udfs

EARTH_RADIUS_M = G.EARTH_RADIUS_M
TEN_MILES_M = 16_093.4
ONE_MILE_M = 1_609.34


def extent_agg(df: DataFrame, geom_col: str = "geometry") -> DataFrame:
    """One row ``xmin, ymin, xmax, ymax``: envelope of every readable geometry.

    Computed from the WKB (NaN coordinates ignored), with partial
    aggregation on each partition before the single final row.
    """
    env = df.select(udfs.envelope(geom_col).alias("e"))
    return env.agg(
        F.min("e.xmin").alias("xmin"),
        F.min("e.ymin").alias("ymin"),
        F.max("e.xmax").alias("xmax"),
        F.max("e.ymax").alias("ymax"),
    )


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def stored_extent_by(df: DataFrame, keys, bbox_col: str = "bbox") -> DataFrame:
    """Per group, the extent of stored boxes; null fields and NaN skipped, geometry not read."""
    b = F.col(bbox_col)
    return df.groupBy(*keys).agg(
        F.min(_finite(b["xmin"])).alias("xmin"),
        F.min(_finite(b["ymin"])).alias("ymin"),
        F.max(_finite(b["xmax"])).alias("xmax"),
        F.max(_finite(b["ymax"])).alias("ymax"),
    )


def catchment_columns(xmin: Column, ymin: Column, xmax: Column, ymax: Column, metres) -> tuple:
    """Box holding every point within ``metres`` of the box (on a sphere).

    Latitude widens by ``a = metres / R`` (clamped to the poles); longitude by
    ``asin(sin a / cos p)`` with ``p`` the most poleward widened latitude.
    When that is undefined, or the box would cross the antimeridian, the
    longitude range becomes -180 to 180.
    """
    a = F.lit(metres) / F.lit(EARTH_RADIUS_M) if not isinstance(metres, Column) else metres / F.lit(EARTH_RADIUS_M)
    dlat = F.degrees(a)
    y0 = F.greatest(ymin - dlat, F.lit(-90.0))
    y1 = F.least(ymax + dlat, F.lit(90.0))
    p = F.radians(F.greatest(F.abs(y0), F.abs(y1)))
    ratio = F.sin(a) / F.cos(p)
    dlon = F.degrees(F.asin(F.when((F.cos(p) > 0) & (ratio <= 1.0), ratio)))
    x0 = xmin - dlon
    x1 = xmax + dlon
    whole = dlon.isNull() | F.isnan(dlon) | (x0 < -180.0) | (x1 > 180.0)
    return (
        F.when(whole, F.lit(-180.0)).otherwise(x0),
        y0,
        F.when(whole, F.lit(180.0)).otherwise(x1),
        y1,
    )


def catchment_windows(window, metres: float) -> list[tuple]:
    """Windows for ``filter_bbox`` that hold every point within ``metres`` of a fixed box.

    There are two where this crosses the antimeridian, one on either side of it.
    """
    xmin, ymin, xmax, ymax = window
    a = metres / EARTH_RADIUS_M
    dlat = math.degrees(a)
    y0 = max(ymin - dlat, -90.0)
    y1 = min(ymax + dlat, 90.0)
    cosp = math.cos(math.radians(max(abs(y0), abs(y1))))
    ratio = math.sin(a) / cosp if cosp > 0 else float("inf")
    dlon = math.degrees(math.asin(ratio)) if ratio <= 1.0 else 180.0
    x0, x1 = xmin - dlon, xmax + dlon
    if x1 - x0 >= 360.0:
        return [(-180.0, y0, 180.0, y1)]
    if x0 < -180.0:
        return [(-180.0, y0, x1, y1), (x0 + 360.0, y0, 180.0, y1)]
    if x1 > 180.0:
        return [(x0, y0, 180.0, y1), (-180.0, y0, x1 - 360.0, y1)]
    return [(x0, y0, x1, y1)]


def catchment_box(window, metres: float) -> tuple:
    """The catchment of a fixed box as one box, which spans all longitudes if it crosses the antimeridian."""
    windows = catchment_windows(window, metres)
    return windows[0] if len(windows) == 1 else (-180.0, windows[0][1], 180.0, windows[0][3])


def catchment_bbox(df: DataFrame, metres: float, geom_col: str = "geometry", keep=("id",)) -> DataFrame:
    """Per row with readable geometry, the catchment box of its envelope."""
    e = F.col("__env")
    env = df.select(*keep, udfs.envelope(geom_col).alias("__env")).where(e.xmin.isNotNull())
    x0, y0, x1, y1 = catchment_columns(e.xmin, e.ymin, e.xmax, e.ymax, metres)
    return env.select(*keep, x0.alias("xmin"), y0.alias("ymin"), x1.alias("xmax"), y1.alias("ymax"))


def great_circle_m(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Distance in metres on the sphere between two positions in degrees."""
    half = (F.pow(F.sin(F.radians(y2 - y1) / 2), F.lit(2))
            + F.cos(F.radians(y1)) * F.cos(F.radians(y2)) * F.pow(F.sin(F.radians(x2 - x1) / 2), F.lit(2)))
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def envelope_of(df: DataFrame, geom_col: str = "geometry"):
    """Envelope ``(xmin, ymin, xmax, ymax)`` of a table's geometries, or ``None``.

    One aggregate returning four numbers to the driver, for use as a window.
    """
    row = extent_agg(df, geom_col).first()
    if row is None or row["xmin"] is None:
        return None
    return (row["xmin"], row["ymin"], row["xmax"], row["ymax"])


# ---------------------------------------------------------------- union


_PARTS = T.StructType([T.StructField(name, kind) for name, kind in (
    ("polygons", T.LongType()), ("polygon_parts", T.BinaryType()), ("others", T.LongType()), ("other_parts", T.BinaryType()))])


@F.pandas_udf(_PARTS)
def _parts_udf(geoms: pd.Series) -> pd.DataFrame:
    """Each geometry as little-endian WKB of its polygons, or of itself if it has other kinds, with their numbers."""
    rows = []
    for data in geoms:
        geom = G.try_decode_wkb(data)
        polygons = G.polygons_of(geom) if geom is not None else []
        if geom is None:
            rows.append((None,) * 4)
        elif geom[0] in (G.POLYGON, G.MULTIPOLYGON):
            rows.append((len(polygons), b"".join(G.encode_wkb((G.POLYGON, p)) for p in polygons), 0, b""))
        else:
            rows.append((0, b"", 1, G.encode_wkb(geom)))
    return pd.DataFrame(rows, columns=["polygons", "polygon_parts", "others", "other_parts"])


# Spark would otherwise pack a geometry once for every field that is read.
_parts_udf = _parts_udf.asNondeterministic()


def _header(kind: int, members: Column) -> Column:
    """The first nine bytes of a little-endian WKB collection."""
    count = [F.shiftright(members, 8 * n).bitwiseAND(255) for n in range(4)]
    return F.unhex(F.format_string(f"01{kind:02x}000000%02x%02x%02x%02x", *count))


def union_agg(df: DataFrame, keys, geom_col: str = "geometry", parts: int = 32) -> DataFrame:
    """Per group, one geometry covering exactly the points of its members.

    Members are packed into a MultiPolygon (or a GeometryCollection when not
    all polygonal); shared borders are not dissolved, so the result is a
    correct mask but its area counts overlaps twice. ``members`` counts the
    readable member geometries; a group with none gets null geometry.

    Members are merged in two steps: first in up to ``parts`` parts of a group,
    then the parts. Packed geometries merge by joining their bytes, in the JVM.
    """
    p = F.col("__p")
    staged = df.select(*keys, F.pmod(F.xxhash64(geom_col), F.lit(parts)).alias("__part"), _parts_udf(geom_col).alias("__p"))
    merged = lambda c, order: F.coalesce(F.expr(f"listagg({c}) WITHIN GROUP (ORDER BY {order})"), F.lit(b""))
    partial = staged.groupBy(*keys, "__part").agg(
        F.count(p["polygons"]).alias("__members"), F.sum(p["polygons"]).alias("__polygons"), F.sum(p["others"]).alias("__others"),
        merged("__p.polygon_parts", "__p.polygon_parts").alias("__pp"), merged("__p.other_parts", "__p.other_parts").alias("__op"))
    whole = partial.groupBy(*keys).agg(
        F.sum("__members").alias("members"), F.coalesce(F.sum("__polygons"), F.lit(0)).alias("__polygons"), F.coalesce(F.sum("__others"), F.lit(0)).alias("__others"),
        merged("__pp", "__part").alias("__pp"), merged("__op", "__part").alias("__op"))
    polygonal = F.concat(_header(G.MULTIPOLYGON, F.col("__polygons")), "__pp")
    mixed = F.concat(_header(G.COLLECTION, F.col("__polygons") + F.col("__others")), "__pp", "__op")
    return whole.select(*keys, "members", F.when(F.col("members") > 0, F.when(F.col("__others") == 0, polygonal).otherwise(mixed)).alias("geometry"))


# ---------------------------------------------------------------- medians


def _coarse(value: Column) -> Column:
    """The value rounded to nine binary digits, which keeps the order of values."""
    large = value.cast("double") * float(2**44 + 1)
    return F.nanvl(large - (large - value), value.cast("double"))


def lower_median_by(df: DataFrame, keys, value: str) -> DataFrame:
    """Per group: count, the smallest value v with at least half of values <= v, and max.

    Exact, without holding a group's values in one task: rows are first
    counted per distinct value, then per range of values, and only the range
    in which the median falls is ranked. Null values are left out.
    """
    from mapframes.sinks.extract import materialize

    counts = materialize(df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("__n")), "counts")
    counts = counts.withColumn("__range", _coarse(F.col(value)))
    group = Window.partitionBy(*keys)
    ranges = counts.groupBy(*keys, "__range").agg(F.sum("__n").alias("__n"), F.max(value).alias("__max")).select(
        *keys, "__range", "__n", F.sum("__n").over(group.orderBy("__range")).alias("__upto"),
        F.sum("__n").over(group).alias("count"), F.max("__max").over(group).alias("max"))
    half = F.col("count") / 2
    middle = ranges.where((F.col("__upto") >= half) & (F.col("__upto") - F.col("__n") < half)).select(
        *[F.col(k).alias(f"__{k}") for k in keys], F.col("__range").alias("__middle"), (F.col("__upto") - F.col("__n")).alias("__before"), "count", "max")
    same = F.col("__range") == F.col("__middle")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__{k}"))
    ranked = counts.join(middle, same).withColumn("__upto", F.col("__before") + F.sum("__n").over(group.orderBy(value)))
    return ranked.where(F.col("__upto") >= half).groupBy(*keys, "count", "max").agg(F.min(value).alias("median")).select(
        *keys, "count", "median", "max")
