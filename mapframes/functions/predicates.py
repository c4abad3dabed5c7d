"""Exact planar predicates over decoded geometries.

"Meets" here is the OGC ``intersects`` relation in the plane: two shapes
meet when they share at least one point, boundaries included. Polygon
insides follow the even-odd rule over all rings, so a point in a hole is
outside and a point on a hole's edge is inside.

Every decision reduces to the sign of a 2x2 determinant (the orientation
of three points). Signs are computed in float64 and checked against a
forward error bound (Shewchuk, "Adaptive Precision Floating-Point
Arithmetic and Fast Robust Geometric Predicates", 1997); the few results
inside the bound are recomputed exactly with rationals, so touching and
collinear cases are decided without rounding error.

All kernels are vectorised over NumPy arrays and chunked so that the
pairwise work stays within a fixed memory budget.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from mapframes.functions import geometry as G

_ERRBOUND = (3.0 + 16.0 * 2.0**-53) * 2.0**-53
_CHUNK = 1 << 21


def orient(ax, ay, bx, by, cx, cy) -> np.ndarray:
    """Exact sign of the turn a -> b -> c: 1 left, -1 right, 0 collinear."""
    vals = [np.asarray(v, dtype=np.float64) for v in (ax, ay, bx, by, cx, cy)]
    shape = vals[0].shape
    if any(v.shape != shape for v in vals):
        vals = np.broadcast_arrays(*vals)
    ax, ay, bx, by, cx, cy = vals
    detleft = (ax - cx) * (by - cy)
    detright = (ay - cy) * (bx - cx)
    det = detleft - detright
    sign = np.sign(det).astype(np.int8)
    bound = _ERRBOUND * (np.abs(detleft) + np.abs(detright))
    unsure = (np.abs(det) <= bound) & ~((detleft == 0) & (detright == 0))
    if unsure.any():
        idx = np.flatnonzero(unsure)
        flat = sign.reshape(-1)
        fa = [a.reshape(-1)[idx] for a in (ax, ay, bx, by, cx, cy)]
        for j, k in enumerate(idx):
            vax, vay, vbx, vby, vcx, vcy = (Fraction(float(v[j])) for v in fa)
            d = (vax - vcx) * (vby - vcy) - (vay - vcy) * (vbx - vcx)
            flat[k] = (d > 0) - (d < 0)
    return sign


# ---------------------------------------------------------------- shapes


class Shape:
    """A geometry flattened for predicates.

    ``points``: isolated points (k, 2); ``segments``: every line and ring
    edge as (m, 4) rows ``x1 y1 x2 y2``; ``polygons``: one edge array per
    polygon, all its rings together; ``probes``: one vertex per line or
    polygon component, used to detect containment without crossings;
    ``lines``: the segments that are no ring edges. ``covers`` and ``whole``
    tell pieces of a shape apart (see ``cover``).
    """

    __slots__ = ("points", "segments", "polygons", "polygon_env", "probes", "env", "vertices", "lines", "covers", "whole", "walls")

    def __init__(self, geom):
        pts, segs, polys, probes, verts, lines = [], [], [], [], [], []

        def ring_edges(xy):
            if len(xy) == 0:
                return np.empty((0, 4))
            if not (xy[0, 0] == xy[-1, 0] and xy[0, 1] == xy[-1, 1]):
                xy = np.vstack([xy, xy[:1]])
            return np.hstack([xy[:-1], xy[1:]])

        def walk(g):
            kind, data = g
            if kind == G.POINT:
                if data is not None and not (np.isnan(data[0]) or np.isnan(data[1])):
                    pts.append(np.asarray(data, dtype=np.float64).reshape(1, 2))
            elif kind == G.LINESTRING:
                xy = data[~np.isnan(data).any(axis=1)] if len(data) else data
                if len(xy) == 1:
                    pts.append(xy)
                elif len(xy) > 1:
                    lines.append(np.hstack([xy[:-1], xy[1:]]))
                    probes.append(xy[:1])
                    verts.append(xy)
            elif kind == G.POLYGON:
                rings = [r[~np.isnan(r).any(axis=1)] for r in data]
                rings = [r for r in rings if len(r) > 0]
                if not rings:
                    return
                edges = np.concatenate([ring_edges(r) for r in rings], axis=0)
                segs.append(edges)
                polys.append(edges)
                probes.append(rings[0][:1])
                verts.extend(rings)
            else:
                for member in data:
                    walk(member)

        walk(geom)
        self.points = np.concatenate(pts, axis=0) if pts else np.empty((0, 2))
        self.lines = np.concatenate(lines, axis=0) if lines else np.empty((0, 4))
        self.segments = np.concatenate([self.lines, *segs], axis=0)
        self.covers, self.whole = False, True
        self.polygons = polys
        self.polygon_env = [
            (
                min(e[:, 0].min(), e[:, 2].min()),
                max(e[:, 0].max(), e[:, 2].max()),
                min(e[:, 1].min(), e[:, 3].min()),
                max(e[:, 1].max(), e[:, 3].max()),
            )
            for e in polys
        ]
        self.probes = np.concatenate(probes, axis=0) if probes else np.empty((0, 2))
        allv = [self.points] + verts
        self.vertices = np.concatenate(allv, axis=0) if allv else np.empty((0, 2))
        if len(self.vertices):
            v = self.vertices
            self.env = (v[:, 0].min(), v[:, 0].max(), v[:, 1].min(), v[:, 1].max())
        else:
            self.env = None

    @property
    def empty(self) -> bool:
        return self.env is None


def _env_overlap(a, b) -> bool:
    return a[0] <= b[1] and b[0] <= a[1] and a[2] <= b[3] and b[2] <= a[3]


# ---------------------------------------------------------------- point tests


def point_polygon_relation(px, py, edges):
    """For points (px, py) and one polygon's edges: (inside by even-odd, on boundary)."""
    px = np.asarray(px, dtype=np.float64)
    py = np.asarray(py, dtype=np.float64)
    n = len(px)
    inside = np.zeros(n, dtype=bool)
    on = np.zeros(n, dtype=bool)
    if n == 0 or len(edges) == 0:
        return inside, on
    ax, ay, bx, by = edges[:, 0], edges[:, 1], edges[:, 2], edges[:, 3]
    exmin, exmax = np.minimum(ax, bx), np.maximum(ax, bx)
    eymin, eymax = np.minimum(ay, by), np.maximum(ay, by)
    step = max(1, _CHUNK // max(1, len(edges)))
    for s in range(0, n, step):
        qx = px[s:s + step, None]
        qy = py[s:s + step, None]
        straddle = (ay > qy) != (by > qy)
        inbox = (exmin <= qx) & (qx <= exmax) & (eymin <= qy) & (qy <= eymax)
        relevant = (straddle & (qx <= exmax)) | inbox
        pi, ei = np.nonzero(relevant)
        if len(pi) == 0:
            continue
        o = orient(ax[ei], ay[ei], bx[ei], by[ei], qx[pi, 0], qy[pi, 0])
        hit_on = (o == 0) & inbox[pi, ei]
        cross = straddle[pi, ei] & (o != 0) & ((o > 0) == (by[ei] > ay[ei]))
        counts = np.bincount(pi[cross], minlength=len(qx))
        inside[s:s + step] = counts % 2 == 1
        on_chunk = np.zeros(len(qx), dtype=bool)
        on_chunk[pi[hit_on]] = True
        on[s:s + step] = on_chunk
    return inside, on


def points_on_segments(px, py, segs) -> np.ndarray:
    """Whether each point lies on any of the closed segments."""
    px = np.asarray(px, dtype=np.float64)
    py = np.asarray(py, dtype=np.float64)
    out = np.zeros(len(px), dtype=bool)
    if len(px) == 0 or len(segs) == 0:
        return out
    ax, ay, bx, by = segs[:, 0], segs[:, 1], segs[:, 2], segs[:, 3]
    exmin, exmax = np.minimum(ax, bx), np.maximum(ax, bx)
    eymin, eymax = np.minimum(ay, by), np.maximum(ay, by)
    step = max(1, _CHUNK // max(1, len(segs)))
    for s in range(0, len(px), step):
        qx = px[s:s + step, None]
        qy = py[s:s + step, None]
        inbox = (exmin <= qx) & (qx <= exmax) & (eymin <= qy) & (qy <= eymax)
        pi, ei = np.nonzero(inbox)
        if len(pi) == 0:
            continue
        o = orient(ax[ei], ay[ei], bx[ei], by[ei], qx[pi, 0], qy[pi, 0])
        hit = np.zeros(len(qx), dtype=bool)
        hit[pi[o == 0]] = True
        out[s:s + step] = hit
    return out


def points_meet(px, py, shape: Shape) -> np.ndarray:
    """Whether each point meets the shape (equal point, on a line, in a polygon)."""
    px = np.asarray(px, dtype=np.float64)
    py = np.asarray(py, dtype=np.float64)
    hit = np.zeros(len(px), dtype=bool)
    valid = ~(np.isnan(px) | np.isnan(py))
    if shape.empty or not valid.any():
        return hit
    xmin, xmax, ymin, ymax = shape.env
    cand = valid & (px >= xmin) & (px <= xmax) & (py >= ymin) & (py <= ymax)
    idx = np.flatnonzero(cand)
    if len(idx) == 0:
        return hit
    qx, qy = px[idx], py[idx]
    res = np.zeros(len(idx), dtype=bool)
    if len(shape.points):
        sp = shape.points
        step = max(1, _CHUNK // len(sp))
        for s in range(0, len(idx), step):
            eq = (qx[s:s + step, None] == sp[None, :, 0]) & (qy[s:s + step, None] == sp[None, :, 1])
            res[s:s + step] |= eq.any(axis=1)
    if len(shape.segments):
        rest = ~res
        if rest.any():
            ri = np.flatnonzero(rest)
            res[ri] |= points_on_segments(qx[ri], qy[ri], shape.segments)
    for edges, penv in zip(shape.polygons, shape.polygon_env):
        rest = ~res & (qx >= penv[0]) & (qx <= penv[1]) & (qy >= penv[2]) & (qy <= penv[3])
        if not rest.any():
            continue
        ri = np.flatnonzero(rest)
        inside, on = point_polygon_relation(qx[ri], qy[ri], edges)
        res[ri] |= inside | on
    hit[idx] = res
    return hit


# ---------------------------------------------------------------- segments


def _starting_within(low, first, last):
    """Pairs (range, value) of values that lie in ranges from ``first`` to before ``last`` of the sorted order of ``low``."""
    order = np.argsort(low, kind="stable")
    sizes = last - first
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner]
    return owner, order[at]


def overlapping_boxes(s1, s2):
    """Index pairs (i, j) of segments, or boxes given by two opposite corners, whose boxes overlap.

    Sorted by their left ends, only those that overlap in x are compared.
    """
    if len(s1) == 0 or len(s2) == 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    a_xmin, a_xmax = np.minimum(s1[:, 0], s1[:, 2]), np.maximum(s1[:, 0], s1[:, 2])
    a_ymin, a_ymax = np.minimum(s1[:, 1], s1[:, 3]), np.maximum(s1[:, 1], s1[:, 3])
    b_xmin, b_xmax = np.minimum(s2[:, 0], s2[:, 2]), np.maximum(s2[:, 0], s2[:, 2])
    b_ymin, b_ymax = np.minimum(s2[:, 1], s2[:, 3]), np.maximum(s2[:, 1], s2[:, 3])
    a_sorted, b_sorted = np.sort(a_xmin), np.sort(b_xmin)
    # Either the second segment begins within the first, or the first within the second.
    i1, j1 = _starting_within(b_xmin, np.searchsorted(b_sorted, a_xmin), np.searchsorted(b_sorted, a_xmax, side="right"))
    j2, i2 = _starting_within(a_xmin, np.searchsorted(a_sorted, b_xmin, side="right"), np.searchsorted(a_sorted, b_xmax, side="right"))
    i, j = np.concatenate([i1, i2]), np.concatenate([j1, j2])
    near = (a_ymin[i] <= b_ymax[j]) & (b_ymin[j] <= a_ymax[i])
    return i[near], j[near]


def _within_box(ax, ay, bx, by, cx, cy):
    return (
        (np.minimum(ax, bx) <= cx) & (cx <= np.maximum(ax, bx))
        & (np.minimum(ay, by) <= cy) & (cy <= np.maximum(ay, by))
    )


def segment_relations(s1, s2, i, j):
    """Orientation signs and flags for segment pairs ``s1[i]`` and ``s2[j]``.

    Returns ``(meets, proper, collinear)``: closed segments share a point;
    they cross at a single interior point of both; all four points lie on
    one line.
    """
    a = s1[i]
    b = s2[j]
    n = len(i)
    # All four orientations in one vectorised call: (p1 p2 q1), (p1 p2 q2), (q1 q2 p1), (q1 q2 p2).
    ox1 = np.concatenate([a[:, 0], a[:, 0], b[:, 0], b[:, 0]])
    oy1 = np.concatenate([a[:, 1], a[:, 1], b[:, 1], b[:, 1]])
    ox2 = np.concatenate([a[:, 2], a[:, 2], b[:, 2], b[:, 2]])
    oy2 = np.concatenate([a[:, 3], a[:, 3], b[:, 3], b[:, 3]])
    px = np.concatenate([b[:, 0], b[:, 2], a[:, 0], a[:, 2]])
    py = np.concatenate([b[:, 1], b[:, 3], a[:, 1], a[:, 3]])
    o = orient(ox1, oy1, ox2, oy2, px, py)
    o1, o2, o3, o4 = o[:n], o[n:2 * n], o[2 * n:3 * n], o[3 * n:]
    inbox = _within_box(ox1, oy1, ox2, oy2, px, py)
    proper = (o1.astype(np.int16) * o2 < 0) & (o3.astype(np.int16) * o4 < 0)
    on = (o == 0) & inbox
    touch = on[:n] | on[n:2 * n] | on[2 * n:3 * n] | on[3 * n:]
    collinear = (o1 == 0) & (o2 == 0) & (o3 == 0) & (o4 == 0)
    return proper | touch, proper, collinear


def segments_meet(s1, s2) -> bool:
    i, j = overlapping_boxes(s1, s2)
    if len(i) == 0:
        return False
    meets, _, _ = segment_relations(s1, s2, i, j)
    return bool(meets.any())


def _collinear_overlap_length(s1, s2, i, j, collinear):
    """Among collinear pairs, whether the overlap has positive length."""
    if not collinear.any():
        return np.zeros(len(i), dtype=bool)
    a = s1[i]
    b = s2[j]
    use_x = np.abs(a[:, 2] - a[:, 0]) + np.abs(b[:, 2] - b[:, 0]) >= np.abs(a[:, 3] - a[:, 1]) + np.abs(b[:, 3] - b[:, 1])
    a_lo = np.where(use_x, np.minimum(a[:, 0], a[:, 2]), np.minimum(a[:, 1], a[:, 3]))
    a_hi = np.where(use_x, np.maximum(a[:, 0], a[:, 2]), np.maximum(a[:, 1], a[:, 3]))
    b_lo = np.where(use_x, np.minimum(b[:, 0], b[:, 2]), np.minimum(b[:, 1], b[:, 3]))
    b_hi = np.where(use_x, np.maximum(b[:, 0], b[:, 2]), np.maximum(b[:, 1], b[:, 3]))
    return collinear & (np.minimum(a_hi, b_hi) > np.maximum(a_lo, b_lo))


# ---------------------------------------------------------------- intersects


def _points_meet_shape(points, shape: Shape) -> bool:
    if len(points) == 0 or shape.empty:
        return False
    return bool(points_meet(points[:, 0], points[:, 1], shape).any())


def _probes_in_polygons(probes, shape: Shape) -> bool:
    if len(probes) == 0 or not shape.polygons:
        return False
    for edges in shape.polygons:
        inside, on = point_polygon_relation(probes[:, 0], probes[:, 1], edges)
        if (inside | on).any():
            return True
    return False


def shapes_meet(a: Shape, b: Shape) -> bool:
    """Planar intersects, boundaries included."""
    if a.empty or b.empty or not _env_overlap(a.env, b.env):
        return False
    if _points_meet_shape(a.points, b) or _points_meet_shape(b.points, a):
        return True
    if segments_meet(a.segments, b.segments):
        return True
    return _probes_in_polygons(a.probes, b) or _probes_in_polygons(b.probes, a)


def geometries_meet(ga, gb) -> bool:
    return shapes_meet(Shape(ga), Shape(gb))


# ---------------------------------------------------------------- overlap


def _strictly_inside(px, py, edges):
    inside, on = point_polygon_relation(px, py, edges)
    return inside & ~on


def _middle_inside(p, q, edges: np.ndarray) -> bool:
    """Whether the exact middle of two points lies strictly inside a polygon, given by its edges."""
    (px, py), (qx, qy) = sorted((p, q))
    low, high = np.minimum(edges[:, 1], edges[:, 3]), np.maximum(edges[:, 1], edges[:, 3])
    right = np.maximum(edges[:, 0], edges[:, 2])
    near = edges[(low <= max(py, qy)) & (high >= min(py, qy)) & (right >= px)]
    mx, my = (Fraction(px) + Fraction(qx)) / 2, (Fraction(py) + Fraction(qy)) / 2
    inside = False
    for edge in near.tolist():
        ax, ay, bx, by = map(Fraction, edge)
        turn = (bx - ax) * (my - ay) - (by - ay) * (mx - ax)
        if turn == 0 and min(ax, bx) <= mx <= max(ax, bx) and min(ay, by) <= my <= max(ay, by):
            return False
        if (ay > my) != (by > my) and (turn > 0) == (by > ay):
            inside = not inside
    return inside


def _enters(edges: np.ndarray, touching: np.ndarray, other: np.ndarray) -> bool:
    """Whether an edge runs through the other polygon between two points where it touches its boundary.

    ``touching`` marks the edges' start points that lie on that boundary. Edges
    do not cross properly here, so all touching points are vertices of either
    polygon, and the edge is wholly inside or outside between two of them.
    """
    i, j = overlapping_boxes(edges, np.hstack([other[:, :2], other[:, :2]]))
    on = orient(*edges[i].T, *other[j, :2].T) == 0
    points: dict = {}
    for edge, vertex in zip(i[on].tolist(), other[j[on], :2].tolist()):
        points.setdefault(edge, set()).add(tuple(vertex))
    boundary = {tuple(v) for v in edges[touching, :2].tolist()}
    for k, (ax, ay, bx, by) in enumerate(edges.tolist()):
        on_edge = sorted(points.get(k, set()) | ({(ax, ay), (bx, by)} & boundary))
        if any(_middle_inside(p, q, other) for p, q in zip(on_edge, on_edge[1:])):
            return True
    return False


def polygons_overlap(ea: np.ndarray, eb: np.ndarray) -> bool:
    """Whether two polygons, given by their edges, share interior area."""
    if len(ea) == 0 or len(eb) == 0:
        return False
    i, j = overlapping_boxes(ea, eb)
    if len(i) == 0:
        return bool(_strictly_inside(ea[:1, 0], ea[:1, 1], eb).any() or _strictly_inside(eb[:1, 0], eb[:1, 1], ea).any())
    _, proper, collinear = segment_relations(ea, eb, i, j)
    if proper.any():
        return True
    inside_b, on_b = point_polygon_relation(ea[:, 0], ea[:, 1], eb)
    inside_a, on_a = point_polygon_relation(eb[:, 0], eb[:, 1], ea)
    if (inside_b & ~on_b).any() or (inside_a & ~on_a).any():
        return True
    if _enters(ea, on_b, eb) or _enters(eb, on_a, ea):
        return True
    # Boundaries coincide everywhere: the two regions are the same.
    shared = _collinear_overlap_length(ea, eb, i, j, collinear)
    same = len(np.unique(i[shared])) == len(ea) and len(np.unique(j[shared])) == len(eb)
    return bool(same and on_a.all() and on_b.all())


def geometries_overlap(ga, gb) -> bool:
    """Whether the polygonal parts of two geometries share interior area."""
    pa = [Shape((G.POLYGON, rings)) for rings in G.polygons_of(ga)]
    pb = [Shape((G.POLYGON, rings)) for rings in G.polygons_of(gb)]
    for sa in pa:
        for sb in pb:
            if sa.polygons and sb.polygons and _env_overlap(sa.env, sb.env):
                if polygons_overlap(sa.polygons[0], sb.polygons[0]):
                    return True
    return False


# ---------------------------------------------------------------- validity


def _dedup_ring(xy: np.ndarray) -> np.ndarray:
    if len(xy) < 2:
        return xy
    keep = np.ones(len(xy), dtype=bool)
    keep[1:] = (xy[1:, 0] != xy[:-1, 0]) | (xy[1:, 1] != xy[:-1, 1])
    return xy[keep]


def _ring_self_intersects(xy: np.ndarray) -> bool:
    edges = np.hstack([xy[:-1], xy[1:]])
    n = len(edges)
    i, j = overlapping_boxes(edges, edges)
    sel = i < j
    i, j = i[sel], j[sel]
    adjacent = (j == i + 1) | ((i == 0) & (j == n - 1))
    meets, _, collinear = segment_relations(edges, edges, i, j)
    if (meets & ~adjacent).any():
        return True
    if adjacent.any():
        spike = _collinear_overlap_length(edges, edges, i, j, collinear) & adjacent
        if spike.any():
            return True
    return False


def _polygon_reason(rings) -> str | None:
    clean = []
    for ring in rings:
        if not np.isfinite(ring).all():
            return "non-finite coordinate"
        if len(ring) == 0:
            continue
        if not (ring[0, 0] == ring[-1, 0] and ring[0, 1] == ring[-1, 1]):
            return "ring not closed"
        if len(ring) < 4:
            return "too few points in ring"
        d = _dedup_ring(ring)
        if len(d) < 4:
            return "too few points in ring"
        if _ring_self_intersects(d):
            return "ring self-intersection"
        clean.append(d)
    if len(clean) < 2:
        return None
    edge_sets = [np.hstack([r[:-1], r[1:]]) for r in clean]
    for a in range(len(clean)):
        for b in range(a + 1, len(clean)):
            i, j = overlapping_boxes(edge_sets[a], edge_sets[b])
            if len(i):
                _, proper, collinear = segment_relations(edge_sets[a], edge_sets[b], i, j)
                if proper.any() or _collinear_overlap_length(edge_sets[a], edge_sets[b], i, j, collinear).any():
                    return "rings cross"
    shell = edge_sets[0]
    for k in range(1, len(clean)):
        hole = clean[k]
        inside, on = point_polygon_relation(hole[:, 0], hole[:, 1], shell)
        if (~inside & ~on).any():
            return "hole outside shell"
        for m in range(1, len(clean)):
            if m != k:
                if _strictly_inside(hole[:, 0], hole[:, 1], edge_sets[m]).any():
                    return "nested holes"
    return None


def validity_reason(geom) -> str | None:
    """``None`` when the geometry is OGC-valid, else a short reason."""
    kind, data = geom
    if kind == G.POINT:
        if data is None:
            return None
        return None if np.isfinite(data).all() else "non-finite coordinate"
    if kind == G.LINESTRING:
        if len(data) == 0:
            return None
        if not np.isfinite(data).all():
            return "non-finite coordinate"
        if len(_dedup_ring(data)) < 2:
            return "too few points"
        return None
    if kind == G.POLYGON:
        return _polygon_reason(data)
    for member in data:
        reason = validity_reason(member)
        if reason:
            return reason
    if kind == G.MULTIPOLYGON and len(data) > 1:
        shapes = [Shape(m) for m in data]
        for a in range(len(shapes)):
            for b in range(a + 1, len(shapes)):
                sa, sb = shapes[a], shapes[b]
                if sa.empty or sb.empty or not _env_overlap(sa.env, sb.env):
                    continue
                ea, eb = sa.polygons[0], sb.polygons[0]
                i, j = overlapping_boxes(ea, eb)
                if len(i):
                    _, _, collinear = segment_relations(ea, eb, i, j)
                    if _collinear_overlap_length(ea, eb, i, j, collinear).any():
                        return "overlapping polygons"
                if polygons_overlap(ea, eb):
                    return "overlapping polygons"
    return None
