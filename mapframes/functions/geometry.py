"""Geometry codecs and measures used inside Spark tasks.

Geometries travel through Spark as WKB bytes in a ``BinaryType`` column.
The functions here decode those bytes into a small in-memory form, encode
it back, read and print WKT, and compute envelopes and spherical areas.
They run on executors, one Arrow batch at a time, behind the UDFs in
``mapframes.functions.udfs``.

In-memory form: ``(kind, data)`` where ``kind`` is the OGC type code

* 1 Point: ``data`` is a float64 array of shape (2,), or ``None`` when empty
* 2 LineString: array of shape (n, 2)
* 3 Polygon: list of rings, each an array of shape (n, 2)
* 4, 5, 6, 7 MultiPoint, MultiLineString, MultiPolygon, GeometryCollection:
  list of member geometries in the same form
"""

from __future__ import annotations

import math
import re
import struct

import numpy as np

POINT, LINESTRING, POLYGON, MULTIPOINT, MULTILINESTRING, MULTIPOLYGON, COLLECTION = range(1, 8)

# OGC geometry type names, indexed by type code, as written in WKT and as
# reported in title case.
KIND_NAMES = {
    1: "Point",
    2: "LineString",
    3: "Polygon",
    4: "MultiPoint",
    5: "MultiLineString",
    6: "MultiPolygon",
    7: "GeometryCollection",
}
WKT_KEYWORDS = {name.upper(): code for code, name in KIND_NAMES.items()}

# Mean earth radius in metres used for spherical areas and catchments.
EARTH_RADIUS_M = 6_371_010.0

_EWKB_Z = 0x80000000
_EWKB_M = 0x40000000
_EWKB_SRID = 0x20000000


class GeometryError(ValueError):
    """Raised when WKB or WKT cannot be decoded."""


# ---------------------------------------------------------------- WKB reading


def _read_header(buf: memoryview, pos: int):
    if pos + 5 > len(buf):
        raise GeometryError("truncated header")
    order = buf[pos]
    if order == 1:
        endian = "<"
    elif order == 0:
        endian = ">"
    else:
        raise GeometryError(f"bad byte order {order}")
    (code,) = struct.unpack_from(endian + "I", buf, pos + 1)
    pos += 5
    has_z = bool(code & _EWKB_Z)
    has_m = bool(code & _EWKB_M)
    if code & _EWKB_SRID:
        if pos + 4 > len(buf):
            raise GeometryError("truncated srid")
        pos += 4
    code &= 0x0FFFFFFF
    dim_block, kind = divmod(code, 1000)
    if dim_block == 1:
        has_z = True
    elif dim_block == 2:
        has_m = True
    elif dim_block == 3:
        has_z = has_m = True
    elif dim_block != 0:
        raise GeometryError(f"bad type code {code}")
    if kind < 1 or kind > 7:
        raise GeometryError(f"bad type code {code}")
    ndim = 2 + has_z + has_m
    return endian, kind, ndim, pos


def _read_count(buf: memoryview, pos: int, endian: str):
    if pos + 4 > len(buf):
        raise GeometryError("truncated count")
    (n,) = struct.unpack_from(endian + "I", buf, pos)
    return n, pos + 4


def _read_coords(buf: memoryview, pos: int, endian: str, n: int, ndim: int):
    nbytes = 8 * ndim * n
    if pos + nbytes > len(buf):
        raise GeometryError("truncated coordinates")
    arr = np.frombuffer(buf, dtype=endian + "f8", count=n * ndim, offset=pos).reshape(n, ndim)
    return np.ascontiguousarray(arr[:, :2], dtype=np.float64), pos + nbytes


def _read_geometry(buf: memoryview, pos: int, depth: int = 0):
    if depth > 300:
        raise GeometryError("nesting too deep")
    endian, kind, ndim, pos = _read_header(buf, pos)
    if kind == POINT:
        xy, pos = _read_coords(buf, pos, endian, 1, ndim)
        pt = xy[0]
        if math.isnan(pt[0]) and math.isnan(pt[1]):
            return (POINT, None), pos
        return (POINT, pt), pos
    if kind == LINESTRING:
        n, pos = _read_count(buf, pos, endian)
        xy, pos = _read_coords(buf, pos, endian, n, ndim)
        return (LINESTRING, xy), pos
    if kind == POLYGON:
        nrings, pos = _read_count(buf, pos, endian)
        if nrings * 4 > len(buf) - pos:
            raise GeometryError("truncated polygon")
        rings = []
        for _ in range(nrings):
            n, pos = _read_count(buf, pos, endian)
            xy, pos = _read_coords(buf, pos, endian, n, ndim)
            rings.append(xy)
        return (POLYGON, rings), pos
    nparts, pos = _read_count(buf, pos, endian)
    if nparts * 5 > len(buf) - pos:
        raise GeometryError("truncated collection")
    members = []
    for _ in range(nparts):
        member, pos = _read_geometry(buf, pos, depth + 1)
        if kind != COLLECTION and member[0] != kind - 3:
            raise GeometryError("member of wrong kind in multi geometry")
        members.append(member)
    return (kind, members), pos


def decode_wkb(data):
    """Decode WKB or EWKB bytes in either byte order; Z and M are dropped.

    Raises ``GeometryError`` for truncated input or an unknown type code.
    """
    if data is None:
        raise GeometryError("null geometry")
    buf = memoryview(bytes(data))
    geom, _ = _read_geometry(buf, 0)
    return geom


_PLAIN_POINT = np.dtype([("head", "S5"), ("x", "<f8"), ("y", "<f8")])


#: Where the coordinates begin after the header of a little-endian point, line, or polygon of one ring.
_COORDINATES = {b"\x01\x01\x00\x00\x00": 5, b"\x01\x02\x00\x00\x00": 9, b"\x01\x03\x00\x00\x00": 13}


def plain_points(values: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which values are little-endian WKB points, and their x and y, all read at once; empty points are left out."""
    rows = np.array([i for i, v in enumerate(values) if v is not None and len(v) == 21 and v[:5] == b"\x01\x01\x00\x00\x00"], dtype=np.int64)
    points = np.frombuffer(b"".join([values[i] for i in rows]), dtype=_PLAIN_POINT)
    full = ~(np.isnan(points["x"]) | np.isnan(points["y"]))
    return rows[full], points["x"][full], points["y"][full]


def envelopes(values: list) -> np.ndarray:
    """``xmin, xmax, ymin, ymax`` of many WKB geometries, NaN where null, empty or unreadable.

    Little-endian points, lines and polygons of one ring are read all at once.
    """
    out = np.full((len(values), 4), np.nan)
    rows, parts, others = [], [], []
    for i, data in enumerate(values):
        if data is None:
            continue
        start = _COORDINATES.get(bytes(data[:5]))
        if start == 13 and data[5:9] != b"\x01\x00\x00\x00":
            start = None
        if start and len(data) > start and len(data) - start == 16 * (1 if start == 5 else int.from_bytes(data[start - 4 : start], "little")):
            rows.append(i)
            parts.append(data[start:])
        else:
            others.append(i)
    if rows:
        x, y = np.frombuffer(b"".join(parts), dtype="<f8").reshape(-1, 2).T
        ends = np.cumsum([len(p) // 16 for p in parts])
        starts = np.append(0, ends[:-1])
        out[rows] = np.column_stack([f.reduceat(v, starts) for v in (x, y) for f in (np.minimum, np.maximum)])
        others += [i for i, broken in zip(rows, np.isnan(out[rows]).any(axis=1)) if broken]
    for i in others:
        geom = try_decode_wkb(values[i])
        env = envelope(geom) if geom is not None else None
        out[i] = (np.nan,) * 4 if env is None else env
    return out


def try_decode_wkb(data):
    """Decode WKB, returning ``None`` for null or unreadable input."""
    if data is None:
        return None
    try:
        return decode_wkb(data)
    except (GeometryError, struct.error, ValueError):
        return None


# ---------------------------------------------------------------- WKB writing


def _write(geom, out: list):
    kind, data = geom
    out.append(struct.pack("<BI", 1, kind))
    if kind == POINT:
        if data is None:
            out.append(struct.pack("<dd", math.nan, math.nan))
        else:
            out.append(struct.pack("<dd", float(data[0]), float(data[1])))
    elif kind == LINESTRING:
        out.append(struct.pack("<I", len(data)))
        out.append(np.asarray(data, dtype="<f8").tobytes())
    elif kind == POLYGON:
        out.append(struct.pack("<I", len(data)))
        for ring in data:
            out.append(struct.pack("<I", len(ring)))
            out.append(np.asarray(ring, dtype="<f8").tobytes())
    else:
        out.append(struct.pack("<I", len(data)))
        for member in data:
            _write(member, out)


def encode_wkb(geom) -> bytes:
    """Little-endian ISO WKB for a decoded geometry."""
    out: list = []
    _write(geom, out)
    return b"".join(out)


# ---------------------------------------------------------------- coordinates


def coordinates(geom) -> np.ndarray:
    """All vertices of a geometry as an (n, 2) array."""
    parts: list = []

    def walk(g):
        kind, data = g
        if kind == POINT:
            if data is not None:
                parts.append(np.asarray(data).reshape(1, 2))
        elif kind == LINESTRING:
            parts.append(data)
        elif kind == POLYGON:
            parts.extend(data)
        else:
            for member in data:
                walk(member)

    walk(geom)
    if not parts:
        return np.empty((0, 2))
    return np.concatenate(parts, axis=0)


def envelope(geom):
    """``(xmin, xmax, ymin, ymax)`` over all non-NaN vertices, or ``None``."""
    xy = coordinates(geom)
    if len(xy) == 0:
        return None
    x = xy[:, 0]
    y = xy[:, 1]
    keep = ~(np.isnan(x) | np.isnan(y))
    if not keep.any():
        return None
    x = x[keep]
    y = y[keep]
    return float(x.min()), float(x.max()), float(y.min()), float(y.max())


def kind_name(geom) -> str:
    return KIND_NAMES[geom[0]]


def polygons_of(geom) -> list:
    """Every polygon of a geometry as a list of rings, collections flattened."""
    kind, data = geom
    if kind == POLYGON:
        return [data]
    if kind in (MULTIPOLYGON, COLLECTION):
        out = []
        for member in data:
            out.extend(polygons_of(member))
        return out
    return []


# ---------------------------------------------------------------- area


def ring_area_sphere(ring: np.ndarray, radius: float = EARTH_RADIUS_M) -> float:
    """Absolute area of a ring on a sphere, with great-circle edges.

    Sums, edge by edge, the spherical excess of the triangle the edge forms
    with the pole: ``E = 2 atan2(tan(dlon/2) (t1 + t2), 1 + t1 t2)`` with
    ``t = tan(lat/2)``.
    """
    if len(ring) < 3:
        return 0.0
    pts = ring
    if not (pts[0, 0] == pts[-1, 0] and pts[0, 1] == pts[-1, 1]):
        pts = np.vstack([pts, pts[:1]])
    lon = np.radians(pts[:, 0])
    lat = np.radians(pts[:, 1])
    dlon = np.diff(lon)
    dlon = (dlon + math.pi) % (2 * math.pi) - math.pi
    t = np.tan(lat / 2.0)
    t1 = t[:-1]
    t2 = t[1:]
    excess = 2.0 * np.arctan2(np.tan(dlon / 2.0) * (t1 + t2), 1.0 + t1 * t2)
    return abs(float(excess.sum())) * radius * radius


def length_sphere(geom, radius: float = EARTH_RADIUS_M) -> float:
    """Great-circle length of a line in metres; parts summed without their gaps, 0 for other kinds."""
    kind, data = geom
    if kind == MULTILINESTRING:
        return sum(length_sphere(part, radius) for part in data)
    if kind != LINESTRING or len(data) < 2:
        return 0.0
    lon, lat = np.radians(data[:, 0]), np.radians(data[:, 1])
    half = np.sin(np.diff(lat) / 2) ** 2 + np.cos(lat[:-1]) * np.cos(lat[1:]) * np.sin(np.diff(lon) / 2) ** 2
    return float(2 * radius * np.arcsin(np.sqrt(np.minimum(half, 1.0))).sum())


def area_sphere(geom, radius: float = EARTH_RADIUS_M) -> float:
    """Area in square metres: shells minus holes, parts summed, 0 for points and lines."""
    total = 0.0
    for rings in polygons_of(geom):
        if not rings:
            continue
        shell = ring_area_sphere(rings[0], radius)
        holes = sum(ring_area_sphere(r, radius) for r in rings[1:])
        total += shell - holes
    return total


# ---------------------------------------------------------------- WKT

_TOKEN = re.compile(r"\s*(?:(\()|(\))|(,)|([A-Za-z]+)|([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)(?=[\s(),]|$))")
_SRID = re.compile(r"^\s*SRID\s*=\s*(-?\d+)\s*;", re.IGNORECASE)


class _Tokens:
    def __init__(self, text: str):
        self.items = []
        pos = 0
        text = text.rstrip()
        while pos < len(text):
            m = _TOKEN.match(text, pos)
            if not m or m.end() == pos:
                raise GeometryError(f"unexpected text at {pos}")
            pos = m.end()
            if m.group(1):
                self.items.append(("(", None))
            elif m.group(2):
                self.items.append((")", None))
            elif m.group(3):
                self.items.append((",", None))
            elif m.group(4):
                self.items.append(("word", m.group(4).upper()))
            else:
                self.items.append(("num", float(m.group(5))))
        self.i = 0

    def peek(self):
        return self.items[self.i] if self.i < len(self.items) else (None, None)

    def take(self, kind=None):
        tok = self.peek()
        if tok[0] is None or (kind is not None and tok[0] != kind):
            raise GeometryError(f"expected {kind}, got {tok[0]}")
        self.i += 1
        return tok


def _parse_dims(tokens: _Tokens) -> int:
    kind, word = tokens.peek()
    if kind == "word" and word in ("Z", "M", "ZM"):
        raise GeometryError("only two dimensions are supported")
    return 2


def _is_empty(tokens: _Tokens) -> bool:
    kind, word = tokens.peek()
    if kind == "word" and word == "EMPTY":
        tokens.take()
        return True
    return False


def _parse_point_coords(tokens: _Tokens, ndim: int):
    nums = []
    while tokens.peek()[0] == "num":
        nums.append(tokens.take()[1])
    if len(nums) != ndim:
        raise GeometryError("wrong number of ordinates")
    return nums[:2]


def _parse_coord_list(tokens: _Tokens, ndim: int) -> np.ndarray:
    tokens.take("(")
    pts = [_parse_point_coords(tokens, ndim)]
    while tokens.peek()[0] == ",":
        tokens.take()
        pts.append(_parse_point_coords(tokens, ndim))
    tokens.take(")")
    return np.asarray(pts, dtype=np.float64).reshape(-1, 2)


def _parse_rings(tokens: _Tokens, ndim: int) -> list:
    if _is_empty(tokens):
        return []
    tokens.take("(")
    rings = [_parse_coord_list(tokens, ndim)]
    while tokens.peek()[0] == ",":
        tokens.take()
        rings.append(_parse_coord_list(tokens, ndim))
    tokens.take(")")
    return rings


def _parse_tagged(tokens: _Tokens):
    kind_tok, word = tokens.take("word")
    if word not in WKT_KEYWORDS:
        raise GeometryError(f"unknown geometry keyword {word}")
    kind = WKT_KEYWORDS[word]
    ndim = _parse_dims(tokens)
    if kind == POINT:
        if _is_empty(tokens):
            return (POINT, None)
        tokens.take("(")
        xy = _parse_point_coords(tokens, ndim)
        tokens.take(")")
        return (POINT, np.asarray(xy, dtype=np.float64))
    if kind == LINESTRING:
        if _is_empty(tokens):
            return (LINESTRING, np.empty((0, 2)))
        return (LINESTRING, _parse_coord_list(tokens, ndim))
    if kind == POLYGON:
        return (POLYGON, _parse_rings(tokens, ndim))
    if _is_empty(tokens):
        return (kind, [])
    tokens.take("(")
    members = []
    while True:
        if kind == MULTIPOINT:
            if _is_empty(tokens):
                members.append((POINT, None))
            elif tokens.peek()[0] == "(":
                tokens.take("(")
                members.append((POINT, np.asarray(_parse_point_coords(tokens, ndim), dtype=np.float64)))
                tokens.take(")")
            else:
                members.append((POINT, np.asarray(_parse_point_coords(tokens, ndim), dtype=np.float64)))
        elif kind == MULTILINESTRING:
            if _is_empty(tokens):
                members.append((LINESTRING, np.empty((0, 2))))
            else:
                members.append((LINESTRING, _parse_coord_list(tokens, ndim)))
        elif kind == MULTIPOLYGON:
            members.append((POLYGON, _parse_rings(tokens, ndim)))
        else:
            members.append(_parse_tagged(tokens))
        if tokens.peek()[0] == ",":
            tokens.take()
            continue
        break
    tokens.take(")")
    return (kind, members)


def parse_wkt(text: str):
    """Parse WKT or EWKT into ``(srid, geometry)``; ``srid`` is ``None`` when absent.

    Keywords may be in any letter case and white space is free. Raises
    ``GeometryError`` on malformed text.
    """
    if text is None:
        raise GeometryError("null text")
    srid = None
    m = _SRID.match(text)
    if m:
        srid = int(m.group(1))
        text = text[m.end():]
    tokens = _Tokens(text)
    geom = _parse_tagged(tokens)
    if tokens.peek()[0] is not None:
        raise GeometryError("trailing text")
    return srid, geom


def _num(v: float) -> str:
    if math.isfinite(v) and v == int(v) and abs(v) < 1e15:
        return str(int(v))
    return repr(float(v))


def _coords_text(xy: np.ndarray) -> str:
    return "(" + ", ".join(f"{_num(x)} {_num(y)}" for x, y in xy) + ")"


def _body(geom) -> str:
    kind, data = geom
    if kind == POINT:
        return "EMPTY" if data is None else f"({_num(data[0])} {_num(data[1])})"
    if kind == LINESTRING:
        return "EMPTY" if len(data) == 0 else _coords_text(data)
    if kind == POLYGON:
        return "EMPTY" if not data else "(" + ", ".join(_coords_text(r) for r in data) + ")"
    if not data:
        return "EMPTY"
    if kind == COLLECTION:
        return "(" + ", ".join(format_wkt(m) for m in data) + ")"
    return "(" + ", ".join(_body(m) for m in data) + ")"


def format_wkt(geom) -> str:
    """OGC WKT with upper-case keywords; numbers print with round-trip precision."""
    return f"{KIND_NAMES[geom[0]].upper()} {_body(geom)}"
