"""Arrow-batched Spark functions over WKB and WKT columns.

Each function here is a ``pandas_udf``: Spark hands it one Arrow batch of a
column at a time, so the per-call overhead is paid once per batch, and the
geometry work runs on executors next to the data. Only the geometry column
(and, for pair tests, the other side's geometry) crosses into Python.
"""

from __future__ import annotations

from collections import OrderedDict

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapframes.functions import geometry as G
from mapframes.functions import predicates as P

ENVELOPE_TYPE = T.StructType(
    [
        T.StructField("xmin", T.DoubleType()),
        T.StructField("xmax", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()),
        T.StructField("ymax", T.DoubleType()),
    ]
)

_SHAPES: OrderedDict = OrderedDict()


def _once(fn):
    """Keep Spark from copying a geometry UDF into pushed-down filters.

    Spark treats the UDF as opaque and, if it were marked deterministic,
    would evaluate it a second time wherever a filter on its result is
    pushed below the projection that computes it. Marking it
    nondeterministic makes every row decode its geometry once.
    """
    return fn.asNondeterministic()
_SHAPE_CACHE_LIMIT = 4096


def shape_of(data):
    """Decoded ``Shape`` for WKB bytes, cached per worker; ``None`` when unreadable."""
    if data is None:
        return None
    key = bytes(data)
    hit = _SHAPES.get(key)
    if hit is not None:
        _SHAPES.move_to_end(key)
        return hit
    geom = G.try_decode_wkb(key)
    shape = P.Shape(geom) if geom is not None else False
    if len(key) > 256:
        _SHAPES[key] = shape
        if len(_SHAPES) > _SHAPE_CACHE_LIMIT:
            _SHAPES.popitem(last=False)
    return shape


# ---------------------------------------------------------------- single column


@F.pandas_udf(ENVELOPE_TYPE)
def _envelope_udf(geoms: pd.Series) -> pd.DataFrame:
    out = G.envelopes(list(geoms))
    frame = pd.DataFrame(out, columns=["xmin", "xmax", "ymin", "ymax"])
    return frame.where(frame.notna(), None)


_envelope_udf = _once(_envelope_udf)


def envelope(col) -> Column:
    """Envelope struct ``xmin, xmax, ymin, ymax`` (double) computed from WKB.

    All four fields are null when the geometry is null, empty or
    unreadable. The struct itself is never null, so the UDF runs once per
    row however many fields a query reads; use ``envelope_or_null`` for a
    null struct in output columns.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _envelope_udf(c)


def envelope_or_null(df, col: str, name: str):
    """Add ``name``: the envelope struct, or null when there is none."""
    staged = df.withColumn(name, envelope(col))
    return staged.withColumn(name, F.when(F.col(name)["xmin"].isNotNull(), F.col(name)))


@F.pandas_udf(T.BooleanType())
def _readable_udf(geoms: pd.Series) -> pd.Series:
    return pd.Series([G.try_decode_wkb(g) is not None for g in geoms], dtype=bool)


_readable_udf = _once(_readable_udf)


def readable(col) -> Column:
    """True when the WKB decodes; false for null or unreadable bytes."""
    return _readable_udf(F.col(col) if isinstance(col, str) else col)


@F.pandas_udf(T.StringType())
def _kind_udf(geoms: pd.Series) -> pd.Series:
    out = []
    for data in geoms:
        geom = G.try_decode_wkb(data)
        out.append(None if geom is None else G.kind_name(geom))
    return pd.Series(out, dtype=object)


_kind_udf = _once(_kind_udf)


def kind(col) -> Column:
    """OGC kind in title case ('Polygon', ...), null when unreadable."""
    return _kind_udf(F.col(col) if isinstance(col, str) else col)


@F.pandas_udf(T.DoubleType())
def _area_udf(geoms: pd.Series) -> pd.Series:
    out = np.full(len(geoms), np.nan)
    ok = np.zeros(len(geoms), dtype=bool)
    for i, data in enumerate(geoms):
        geom = G.try_decode_wkb(data)
        if geom is not None:
            out[i] = G.area_sphere(geom)
            ok[i] = True
    return pd.Series(out).where(ok, None)


_area_udf = _once(_area_udf)


def area_m2(col) -> Column:
    """Area on a sphere of radius 6,371,010 m; null for null or unreadable WKB."""
    return _area_udf(F.col(col) if isinstance(col, str) else col)


@F.pandas_udf(T.DoubleType())
def _length_udf(geoms: pd.Series) -> pd.Series:
    shapes = (G.try_decode_wkb(data) for data in geoms)
    return pd.Series([0.0 if geom is None else G.length_sphere(geom) for geom in shapes], dtype=float)


_length_udf = _once(_length_udf)


def length_m(col) -> Column:
    """Great-circle length of a line in metres; 0 for other, null and unreadable geometry."""
    return _length_udf(F.col(col) if isinstance(col, str) else col)


_FOOTPRINT_TYPE = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("middle", T.BinaryType()),
        T.StructField("area_m2", T.DoubleType()),
    ]
)


@F.pandas_udf(_FOOTPRINT_TYPE)
def _footprint_udf(geoms: pd.Series) -> pd.DataFrame:
    rows = []
    for data in geoms:
        geom = G.try_decode_wkb(data)
        env = None if geom is None else G.envelope(geom)
        if env is None:
            rows.append((None, None, None, None))
        else:
            x, y = (env[0] + env[1]) / 2, (env[2] + env[3]) / 2
            rows.append((x, y, G.encode_wkb((G.POINT, np.array([x, y]))), G.area_sphere(geom)))
    return pd.DataFrame(rows, columns=["x", "y", "middle", "area_m2"])


_footprint_udf = _once(_footprint_udf)


def footprint(col) -> Column:
    """Struct ``x, y, middle, area_m2``: the middle of the envelope, also as a WKB point, and the area.

    All fields are null for null, empty and unreadable geometry.
    """
    return _footprint_udf(F.col(col) if isinstance(col, str) else col)


_VALIDITY_TYPE = T.StructType(
    [T.StructField("is_valid", T.BooleanType()), T.StructField("reason", T.StringType())]
)


@F.pandas_udf(_VALIDITY_TYPE)
def _validity_udf(geoms: pd.Series) -> pd.DataFrame:
    valid, reasons = [], []
    for data in geoms:
        if data is None:
            valid.append(False)
            reasons.append("null geometry")
            continue
        geom = G.try_decode_wkb(data)
        if geom is None:
            valid.append(False)
            reasons.append("unreadable wkb")
            continue
        reason = P.validity_reason(geom)
        valid.append(reason is None)
        reasons.append(reason)
    return pd.DataFrame({"is_valid": valid, "reason": pd.Series(reasons, dtype=object)})


_validity_udf = _once(_validity_udf)


def validity(col) -> Column:
    """Struct ``is_valid, reason``: OGC simple-feature validity of WKB."""
    return _validity_udf(F.col(col) if isinstance(col, str) else col)


@F.pandas_udf(T.StringType())
def _wkt_udf(geoms: pd.Series) -> pd.Series:
    out = []
    for data in geoms:
        geom = G.try_decode_wkb(data)
        out.append(None if geom is None else G.format_wkt(geom))
    return pd.Series(out, dtype=object)


_wkt_udf = _once(_wkt_udf)


def to_wkt(col) -> Column:
    """OGC WKT text of WKB, null when null or unreadable."""
    return _wkt_udf(F.col(col) if isinstance(col, str) else col)


_POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])


@F.pandas_udf(_POINT_TYPE)
def _point_xy_udf(geoms: pd.Series) -> pd.DataFrame:
    xs = np.full(len(geoms), np.nan)
    ys = np.full(len(geoms), np.nan)
    ok = np.zeros(len(geoms), dtype=bool)
    for i, data in enumerate(geoms):
        geom = G.try_decode_wkb(data)
        if geom is not None and geom[0] == G.POINT and geom[1] is not None:
            xs[i], ys[i] = geom[1]
            ok[i] = True
    return pd.DataFrame({"x": pd.Series(xs).where(ok, None), "y": pd.Series(ys).where(ok, None)})


_point_xy_udf = _once(_point_xy_udf)


def point_xy(col) -> Column:
    """Struct ``x, y`` of a point's coordinates; null fields for other input."""
    return _point_xy_udf(F.col(col) if isinstance(col, str) else col)


_PARSED_TYPE = T.StructType(
    [
        T.StructField("geometry", T.BinaryType()),
        T.StructField("bbox", ENVELOPE_TYPE),
        T.StructField("error", T.StringType()),
    ]
)


def _parse_one(text, accept_srids):
    if text is None:
        return None, None, "null wkt"
    try:
        srid, geom = G.parse_wkt(text)
    except (G.GeometryError, ValueError) as exc:
        return None, None, f"malformed: {exc}"
    if srid is not None and srid not in accept_srids:
        return None, None, f"srid {srid}"
    return G.encode_wkb(geom), G.envelope(geom), None


def parse_wkt(col, accept_srids=(4326,)) -> Column:
    """Struct ``geometry`` (little-endian WKB), ``bbox`` and ``error`` from WKT or EWKT."""
    accept = tuple(accept_srids)

    @F.pandas_udf(_PARSED_TYPE)
    def _parse(texts: pd.Series) -> pd.DataFrame:
        geoms, boxes, errors = [], [], []
        for text in texts:
            g, env, err = _parse_one(text, accept)
            geoms.append(g)
            boxes.append(None if env is None else dict(zip(("xmin", "xmax", "ymin", "ymax"), env)))
            errors.append(err)
        return pd.DataFrame(
            {"geometry": pd.Series(geoms, dtype=object), "bbox": boxes, "error": pd.Series(errors, dtype=object)}
        )

    return _once(_parse)(F.col(col) if isinstance(col, str) else col)


# ---------------------------------------------------------------- pairs


def _meets_pairs(a: pd.Series, b: pd.Series) -> np.ndarray:
    """Pairwise meets; pairs sharing one ``b`` geometry test their points together."""
    n = len(a)
    out = np.zeros(n, dtype=bool)
    groups: dict = {}
    for i, data in enumerate(b):
        if data is not None:
            groups.setdefault(bytes(data), []).append(i)
    for key, rows in groups.items():
        sb = shape_of(key)
        if not sb or sb.empty:
            continue
        pts_rows, pxs, pys = [], [], []
        for i in rows:
            da = a.iat[i]
            if da is None:
                continue
            if len(da) == 21:
                geom = G.try_decode_wkb(da)
                if geom is None or geom[0] != G.POINT:
                    sa = shape_of(da)
                    out[i] = bool(sa) and P.shapes_meet(sa, sb)
                    continue
                if geom[1] is None:
                    continue
                pts_rows.append(i)
                pxs.append(geom[1][0])
                pys.append(geom[1][1])
                continue
            sa = shape_of(da)
            if sa:
                out[i] = P.shapes_meet(sa, sb)
        if pts_rows:
            out[np.asarray(pts_rows)] = P.points_meet(np.asarray(pxs), np.asarray(pys), sb)
    return out


@F.pandas_udf(T.BooleanType())
def _meets_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(_meets_pairs(a, b), dtype=bool)


def meets(a, b) -> Column:
    """Planar intersects of two WKB columns, boundaries included; null or unreadable meets nothing."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    return _meets_udf(ca, cb)


@F.pandas_udf(T.BooleanType())
def _overlap_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    out = []
    for da, db in zip(a, b):
        ga = G.try_decode_wkb(da)
        gb = G.try_decode_wkb(db)
        out.append(ga is not None and gb is not None and P.geometries_overlap(ga, gb))
    return pd.Series(out, dtype=bool)


def interiors_overlap(a, b) -> Column:
    """Whether the polygonal parts of two WKB columns share area of positive size."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    return _overlap_udf(ca, cb)
