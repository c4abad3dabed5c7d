"""Shapes cut into the cells of a square grid, to test only what lies in a cell.

A cell that a polygon covers whole needs no geometry: whatever lies in it meets
the polygon. Any other cell gets the polygon's own edges there and walls at its
right side, which stand for all edges further right: a ray from a point in the
cell crosses as many edges and walls together as it would cross edges of the
whole polygon, up to an even number. Edges keep their coordinates and cells are
powers of two wide, so nothing is rounded and a piece decides every point of its
cell as the whole shape would.

Two shapes meet if and only if their pieces meet in some cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np

from mapframes.functions import geometry as G
from mapframes.functions import predicates as P

#: An index cuts a shape into the more cells the more edges it has, one cell along an axis for so many.
EDGES_PER_CELL = 32
CELLS_PER_AXIS = 16
#: About so many pairs of boxes are compared at a time, however many shapes there are.
PAIRS_AT_ONCE = 1 << 20
#: An index keeps so many small shapes decoded.
DECODED = 1 << 15
_PIECE = b"P"


def cell_side(extent: float, cells: int) -> float:
    """The smallest power of two of which ``cells`` span the extent; 2**-20 degrees at least."""
    return 2.0 ** max(-20, math.ceil(math.log2(extent / cells))) if extent > 0 else 2.0**-20


def _spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of some sizes in a row: the range of each element, and its place in it."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class _Rows:
    """The rows of cells that each edge runs through, and the columns it may touch in each."""

    def __init__(self, edges: np.ndarray, side: float):
        ax, ay, bx, by = edges.T
        low, high = np.minimum(ay, by), np.maximum(ay, by)
        self.first = np.floor(low / side).astype(np.int64)
        sizes = np.floor(high / side).astype(np.int64) - self.first + 1
        self.edge, place = _spread(sizes)
        self.row = self.first[self.edge] + place
        self.offset = np.cumsum(sizes) - sizes
        ax, ay, bx, by, low, high = (v[self.edge] for v in (ax, ay, bx, by, low, high))
        rise = np.where(ay == by, 1.0, by - ay)
        ends = [ax + (np.clip(y, low, high) - ay) / rise * (bx - ax) for y in (self.row * side, (self.row + 1) * side)]
        # A little more than the edge takes up, for the rounding of these two; never more than all of it.
        more = 1e-12 * (np.abs(ax) + np.abs(bx) + np.abs(bx - ax))
        whole = (sizes[self.edge] == 1) | (ay == by)
        left, right = np.minimum(ax, bx), np.maximum(ax, bx)
        self.left = np.floor(np.where(whole, left, np.maximum(left, np.minimum(*ends) - more)) / side).astype(np.int64)
        self.right = np.floor(np.where(whole, right, np.minimum(right, np.maximum(*ends) + more)) / side).astype(np.int64)

    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Edge, column and row of every cell that an edge may touch."""
        entry, place = _spread(self.right - self.left + 1)
        return self.edge[entry], self.left[entry] + place, self.row[entry]


def groups(*columns: np.ndarray) -> Iterator[tuple[tuple, np.ndarray]]:
    """Every different row of some integer columns, and the places that hold it."""
    order = np.lexsort(columns[::-1])
    held = np.column_stack(columns)[order]
    ends = np.flatnonzero(np.append((held[1:] != held[:-1]).any(axis=1), True)[: len(order)]) + 1
    lo = 0
    for hi in ends.tolist():
        yield tuple(held[lo].tolist()), order[lo:hi]
        lo = hi


def _cut_polygon(edges: np.ndarray, side: float) -> tuple[dict, list]:
    """A polygon's edges and walls in every cell that it covers in part, and the cells that it covers whole."""
    rows = _Rows(edges, side)
    edge, column, row = rows.cells()
    x0, y0 = int(column.min()), int(row.min())
    width, height = int(column.max()) - x0 + 1, int(row.max()) - y0 + 1
    # Edges right of a cell that a ray along the lower side of the cell's row crosses.
    base = rows.row * side
    low, high = np.minimum(edges[:, 1], edges[:, 3])[rows.edge], np.maximum(edges[:, 1], edges[:, 3])[rows.edge]
    crossing = (low <= base) & (base < high)
    starts = np.zeros((height, width + 1), dtype=np.int64)
    np.add.at(starts, (rows.row[crossing] - y0, rows.left[crossing] - x0), 1)
    odd = (np.cumsum(starts[:, ::-1], axis=1)[:, ::-1][:, 1:] & 1).astype(bool)
    own = np.zeros((height, width), dtype=bool)
    own[row - y0, column - x0] = True
    inner = [(int(x) + x0, int(y) + y0) for y, x in np.argwhere(odd & ~own)]
    # The number changes at a vertex of which one edge is right of the cell and the other isn't.
    ends = np.append((edges[1:, :2] != edges[:-1, 2:]).any(axis=1), True)
    begins = np.append(True, ends[:-1])
    after = np.arange(1, len(edges) + 1)
    after[ends] = np.flatnonzero(begins)
    y = edges[:, 3]
    level = np.floor(y / side).astype(np.int64)
    one, two = (rows.left[rows.offset[e] + level - rows.first[e]] for e in (np.arange(len(edges)), after))
    sizes = np.where(y > level * side, np.abs(one - two), 0)
    vertex, place = _spread(sizes)
    changes = {cell: np.sort(y[vertex[at]]) for cell, at in groups(np.minimum(one, two)[vertex] + place, level[vertex])}
    parts = {}
    for cell, at in groups(column, row):
        turns = changes.get(cell, np.zeros(0))
        if odd[cell[1] - y0, cell[0] - x0]:
            turns = np.append(cell[1] * side, turns)
        if len(turns) % 2:
            turns = np.append(turns, (cell[1] + 1) * side)
        wall = np.full(len(turns) // 2, (cell[0] + 1) * side)
        parts[cell] = edges[edge[at]], np.column_stack([wall, turns[::2], wall, turns[1::2]])
    return parts, inner


def _piece(env: tuple, points: np.ndarray, lines: np.ndarray, probes: np.ndarray, parts: list) -> P.Shape:
    """A shape of the given edges; each part is a polygon's own edges and its walls."""
    piece = P.Shape.__new__(P.Shape)
    piece.env, piece.points, piece.lines, piece.probes = env, points, lines, probes
    piece.covers, piece.whole = False, False
    piece.segments = np.concatenate([lines, *[own for own, _ in parts]])
    piece.polygons = [np.concatenate(part) for part in parts]
    piece.polygon_env = [env] * len(parts)
    piece.walls = [len(walls) for _, walls in parts]
    piece.vertices = points
    return piece


def full_cell(column: int, row: int, side: float) -> P.Shape:
    """The piece of a shape that covers a whole cell: the cell's own outline."""
    x0, x1, y0, y1 = column * side, (column + 1) * side, row * side, (row + 1) * side
    piece = P.Shape((G.POLYGON, [np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]])]))
    piece.covers, piece.whole = True, False
    return piece


def cut(shape: P.Shape, side: float) -> dict[tuple, P.Shape]:
    """The shape's pieces by the column and row of their cell; cells that it doesn't touch have none."""
    found: dict = {}

    def at(cell: tuple) -> dict:
        return found.setdefault(cell, {"points": [], "probes": [], "lines": [], "parts": []})

    covered: set = set()
    for edges in shape.polygons:
        parts, inner = _cut_polygon(edges, side)
        covered.update(inner)
        for cell, part in parts.items():
            at(cell)["parts"].append(part)
    if len(shape.lines):
        edge, column, row = _Rows(shape.lines, side).cells()
        for cell, some in groups(column, row):
            at(cell)["lines"].append(shape.lines[edge[some]])
    for name, places in (("points", shape.points), ("probes", shape.probes)):
        if len(places):
            for cell, some in groups(*np.floor(places / side).astype(np.int64).T):
                at(cell)[name].append(places[some])
    pieces = {}
    for (x, y), held in found.items():
        if (x, y) not in covered:
            env = (max(shape.env[0], x * side), min(shape.env[1], (x + 1) * side), max(shape.env[2], y * side), min(shape.env[3], (y + 1) * side))
            joined = {name: np.concatenate([np.zeros((0, n)), *held[name]]) for name, n in (("points", 2), ("lines", 4), ("probes", 2))}
            pieces[x, y] = _piece(env, joined["points"], joined["lines"], joined["probes"], held["parts"])
    for x, y in covered:
        pieces[x, y] = full_cell(x, y, side)
    return pieces


# ---------------------------------------------------------------- pieces as bytes


def pack(piece: P.Shape) -> bytes:
    """A piece as bytes that ``read_shape`` tells from WKB."""
    if piece.covers:
        parts, sizes = [piece.env], [-1]
    else:
        parts = [piece.env, piece.points, piece.lines, piece.probes, *piece.polygons]
        sizes = [len(piece.points), len(piece.lines), len(piece.probes), *[n for p in zip(map(len, piece.polygons), piece.walls) for n in p]]
    return b"".join([_PIECE, np.array([len(sizes), *sizes], dtype="<i4").tobytes(), *[np.asarray(p, dtype="<f8").tobytes() for p in parts]])


def read_shape(data: bytes | None) -> P.Shape | None:
    """The shape of WKB or of a packed piece; ``None`` when null, empty or unreadable."""
    if data is None or data[:1] != _PIECE:
        geom = G.try_decode_wkb(data)
        shape = P.Shape(geom) if geom is not None else None
        return None if shape is None or shape.empty else shape
    n = int(np.frombuffer(data, "<i4", 1, 1)[0])
    sizes = np.frombuffer(data, "<i4", n, 5).tolist()
    values = np.frombuffer(data, "<f8", -1, 5 + 4 * n)
    env, values = tuple(values[:4].tolist()), values[4:]
    if sizes[0] < 0:
        side = env[1] - env[0]
        return full_cell(round(env[0] / side), round(env[2] / side), side)
    parts = []
    for size, width in zip([*sizes[:3], *sizes[3::2]], [2, 4, 2] + [4] * len(sizes[3::2])):
        parts.append(values[: size * width].reshape(size, width))
        values = values[size * width :]
    walls = sizes[4::2]
    return _piece(env, parts[0], parts[1], parts[2], [(p[: len(p) - w], p[len(p) - w :]) for p, w in zip(parts[3:], walls)])


# ---------------------------------------------------------------- tests of many shapes


class Batch:
    """Shapes as bytes whose envelopes are read at once and which are decoded only when needed."""

    def __init__(self, values: list):
        self.values = values
        self.env = G.envelopes([None if v is None or v[:1] == _PIECE else v for v in values])
        self.whole = np.ones(len(values), dtype=bool)
        self.shapes: dict = {}
        for i, data in enumerate(values):
            if data is not None and data[:1] == _PIECE:
                self.whole[i] = False
                self.env[i] = self.shape(i).env
        self.x, self.y = self.env[:, 0], self.env[:, 2]
        rows = G.plain_points(values)[0]
        self.is_point = np.zeros(len(values), dtype=bool)
        self.is_point[rows] = True

    def shape(self, i: int) -> P.Shape | None:
        if i not in self.shapes:
            self.shapes[i] = read_shape(self.values[i])
        return self.shapes[i]

    def meet(self, rows: np.ndarray, shape: P.Shape) -> np.ndarray:
        """Which of some rows meet a shape; if the shape is a piece, the rows lie in its cell."""
        hit = np.zeros(len(rows), dtype=bool)
        whole = self.whole[rows]
        if shape.covers:
            hit[whole] = True
        else:
            points = self.is_point[rows]
            hit[points] = P.points_meet(self.x[rows[points]], self.y[rows[points]], shape)
            # Where none of the shape's edges comes near a box, the shape covers all of the box or nothing.
            rest = np.flatnonzero(whole & ~points)
            near = _near_edges(self.env[rows[rest]], shape)
            far = rest[~near]
            hit[far] = P.points_meet(self.x[rows[far]], self.y[rows[far]], shape)
            whole = points
            whole[far] = True
        for i in np.flatnonzero(~whole).tolist():
            own = self.shape(int(rows[i]))
            hit[i] = own is not None and P.shapes_meet(own, shape)
        return hit


def _near_edges(env: np.ndarray, shape: P.Shape) -> np.ndarray:
    """Which boxes meet the box of an edge or an isolated point of the shape."""
    edges = np.concatenate([shape.segments, np.hstack([shape.points, shape.points])])
    near = np.zeros(len(env), dtype=bool)
    left, right = np.minimum(edges[:, 0], edges[:, 2]), np.maximum(edges[:, 0], edges[:, 2])
    low, high = np.minimum(edges[:, 1], edges[:, 3]), np.maximum(edges[:, 1], edges[:, 3])
    step = max(1, (1 << 21) // max(1, len(edges)))
    for lo in range(0, len(env), step):
        x0, x1, y0, y1 = (v[:, None] for v in env[lo : lo + step].T)
        near[lo : lo + step] = ((left <= x1) & (x0 <= right) & (low <= y1) & (y0 <= high)).any(axis=1)
    return near


def _boxes(env: np.ndarray) -> np.ndarray:
    return env[:, [0, 2, 1, 3]]


def _parts(sizes: np.ndarray) -> Iterator[slice]:
    """Ranges of rows, each with about ``PAIRS_AT_ONCE`` of the pairs of which every row has so many."""
    part = np.cumsum(sizes) // PAIRS_AT_ONCE
    ends = np.flatnonzero(np.append(part[1:] != part[:-1], True)[: len(part)]) + 1
    return map(slice, [0, *ends[:-1].tolist()], ends.tolist())


def _near_boxes(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of all envelopes of two lists that overlap, some rows of the first list at a time."""
    beside = np.searchsorted(np.sort(b[:, 0]), a[:, 1], side="right") - np.searchsorted(np.sort(b[:, 1]), a[:, 0])
    for part in _parts(beside):
        i, k = P.overlapping_boxes(_boxes(a[part]), _boxes(b))
        yield i + part.start, k


def meeting_pairs(probe: Batch, shapes: list) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all shapes of a batch and of a list that meet; pieces must be of the same cell."""
    boxes = np.array([s.env if s is not None else (np.nan,) * 4 for s in shapes]).reshape(-1, 4)
    there, known = np.flatnonzero(~np.isnan(probe.env[:, 0])), np.flatnonzero(~np.isnan(boxes[:, 0]))
    found = [_test(probe, there[i], known[k], shapes.__getitem__) for i, k in _near_boxes(probe.env[there], boxes[known])]
    rows, numbers = zip(*found) if found else ([there[:0]], [known[:0]])
    return np.concatenate(rows), np.concatenate(numbers)


def _test(probe: Batch, rows: np.ndarray, numbers: np.ndarray, shape: Callable[[int], P.Shape]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows and shape numbers that meet, shape by shape."""
    order = np.argsort(numbers, kind="stable")
    rows, numbers = rows[order], numbers[order]
    hit = np.zeros(len(rows), dtype=bool)
    starts = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])[: len(numbers)])
    for lo, hi in zip(starts.tolist(), [*starts[1:].tolist(), len(rows)]):
        hit[lo:hi] = probe.meet(rows[lo:hi], shape(int(numbers[lo])))
    return rows[hit], numbers[hit]


class CoverIndex:
    """Shapes to be met by many others, found through the cells that they cover.

    Small shapes stay as WKB, of which a bounded number is kept decoded.
    """

    def __init__(self, wkbs: list):
        self.values = wkbs
        self.shapes: dict = {}
        boxes, owner, cells = G.envelopes(wkbs), [], {}
        small = ~np.isnan(boxes[:, 0])
        for k in np.flatnonzero(small).tolist():
            # An edge takes up 16 bytes at least.
            if len(wkbs[k]) < 16 * 2 * EDGES_PER_CELL:
                continue
            shape = read_shape(wkbs[k])
            wanted = min(CELLS_PER_AXIS, len(shape.segments) // EDGES_PER_CELL)
            if wanted > 1:
                small[k], self.shapes[k] = False, shape
                side = cell_side(max(shape.env[1] - shape.env[0], shape.env[3] - shape.env[2]), wanted)
                for cell, piece in cut(shape, side).items():
                    number = len(wkbs) + len(owner)
                    cells.setdefault(side, []).append([(*cell, number)])
                    self.shapes[number] = piece
                    owner.append(k)
        self.limit = len(self.shapes) + DECODED
        pieces = [self.shapes[number].env for number in range(len(wkbs), len(wkbs) + len(owner))]
        self.boxes = np.concatenate([boxes, np.array(pieces).reshape(-1, 4)])
        self.owner = np.append(np.arange(len(wkbs)), np.array(owner, dtype=np.int64))
        rest = np.flatnonzero(small)
        extent = np.maximum(boxes[rest, 1] - boxes[rest, 0], boxes[rest, 3] - boxes[rest, 2])
        sides = 2.0 ** np.ceil(np.log2(np.maximum(extent, 2.0**-20)))
        for side in np.unique(sides).tolist():
            some = rest[sides == side]
            x0, x1, y0, y1 = np.floor(boxes[some] / side).astype(np.int64).T
            height = y1 - y0 + 1
            row, place = _spread((x1 - x0 + 1) * height)
            cells.setdefault(side, []).append(np.column_stack([x0[row] + place // height[row], y0[row] + place % height[row], some[row]]))
        self.cells = {}
        for side, held in cells.items():
            x, y, number = np.concatenate(held).T
            order = np.lexsort((y, x))
            self.cells[side] = _key(x[order], y[order]), number[order], np.unique(self.owner[number])

    def shape(self, number: int) -> P.Shape:
        shape = self.shapes.get(number)
        if shape is None:
            shape = read_shape(self.values[number])
            if len(self.shapes) < self.limit:
                self.shapes[number] = shape
        return shape

    def _candidates(self, env: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and the numbers of shapes or pieces that they may meet, a bounded number at a time."""
        there = np.flatnonzero(~np.isnan(env[:, 0]))
        for side, (keys, held, own) in self.cells.items():
            cells = np.floor(env[there] / side)
            single = (cells[:, 0] == cells[:, 1]) & (cells[:, 2] == cells[:, 3])
            # Only a shape within one cell is decided by the pieces there; any other is compared with whole shapes.
            some, key = there[single], _key(*cells[single][:, [0, 2]].astype(np.int64).T)
            first, last = np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")
            for part in _parts(last - first):
                match, place = _spread((last - first)[part])
                yield some[part][match], held[first[part][match] + place]
            wide = there[~single]
            for i, k in _near_boxes(env[wide], self.boxes[own]):
                yield wide[i], own[k]

    def pairs(self, values: list) -> tuple[np.ndarray, np.ndarray]:
        """Row and shape numbers of all pairs that meet, by row and shape."""
        probe = Batch(values)
        found = [np.zeros((0, 2), dtype=np.int64)]
        for rows, numbers in self._candidates(probe.env):
            a, b = probe.env[rows], self.boxes[numbers]
            near = (a[:, 0] <= b[:, 1]) & (b[:, 0] <= a[:, 1]) & (a[:, 2] <= b[:, 3]) & (b[:, 2] <= a[:, 3])
            rows, numbers = _test(probe, rows[near], numbers[near], self.shape)
            found.append(np.column_stack([rows, self.owner[numbers]]))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pairs[:, 0], pairs[:, 1]


def _key(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """One number for a cell, in the order of columns and rows."""
    return (x << 32) + y + (1 << 31)
