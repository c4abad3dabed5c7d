"""Pieces of shapes decide like the whole shapes."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from mapframes.functions import cover
from mapframes.functions import geometry as G
from mapframes.functions import predicates as P


def made_up_shape(pick, grid):
    """Polygons that may cross themselves and have holes, lines and points; coordinates often lie on cell borders."""
    def places(n):
        xy = pick.normal(scale=3, size=(n, 2))
        return np.round(xy * grid) / grid

    def ring():
        xy = places(pick.integers(3, 30)) + places(1)
        return np.vstack([xy, xy[:1]])

    kind = pick.integers(4)
    if kind == 0:
        return G.LINESTRING, places(pick.integers(2, 12))
    if kind == 1:
        return G.MULTIPOINT, [(G.POINT, p) for p in places(4)]
    if kind == 2:
        return G.POLYGON, [ring() for _ in range(pick.integers(1, 4))]
    return G.MULTIPOLYGON, [(G.POLYGON, [ring()]) for _ in range(2)]


@pytest.mark.parametrize("seed, grid, side", [(1, 2, 1.0), (2, 4, 0.5), (3, 1000, 2.0), (4, 1, 1.0), (5, 8, 4.0)])
def test_pieces_hold_the_same_points(seed, grid, side):
    pick = np.random.default_rng(seed)
    for _ in range(40):
        shape = P.Shape(made_up_shape(pick, grid))
        points = np.vstack([np.round(pick.normal(scale=4, size=(300, 2)) * grid) / grid, shape.vertices])
        expected = P.points_meet(*points.T, shape)
        pieces = {cell: cover.read_shape(cover.pack(piece)) for cell, piece in cover.cut(shape, side).items()}
        cells = np.floor(points / side).astype(int)
        got = [(x, y) in pieces and bool(pieces[x, y].covers or P.points_meet([px], [py], pieces[x, y])[0])
               for (px, py), (x, y) in zip(points.tolist(), cells.tolist())]
        assert got == expected.tolist()


@pytest.mark.parametrize("seed, grid, side", [(1, 2, 1.0), (2, 100, 2.0), (3, 1, 0.5)])
def test_shapes_meet_where_their_pieces_do(seed, grid, side):
    pick = np.random.default_rng(seed)
    met = 0
    for _ in range(150):
        a, b = (P.Shape((g[0], g[1])) for g in (made_up_shape(pick, grid), made_up_shape(pick, grid)))
        pieces = cover.cut(a, side), cover.cut(b, side)
        got = any(P.shapes_meet(pieces[0][cell], pieces[1][cell]) for cell in set(pieces[0]) & set(pieces[1]))
        assert got == P.shapes_meet(a, b)
        met += got
    assert 20 < met < 150


def test_index_finds_the_same_pairs(monkeypatch):
    monkeypatch.setattr(cover, "EDGES_PER_CELL", 3)
    pick = np.random.default_rng(7)
    masks = [G.encode_wkb(made_up_shape(pick, 4)) for _ in range(40)] + [None, b"\x01", G.encode_wkb((G.POINT, None))]
    probes = [G.encode_wkb((G.POINT, np.round(pick.normal(scale=3, size=2) * 4) / 4)) for _ in range(200)]
    boxes = np.round(pick.normal(scale=3, size=(200, 2)) * 8) / 8
    probes += [G.encode_wkb((G.POLYGON, [b + np.array([[0, 0], [w, 0], [w, w], [0, w], [0, 0]])])) for b, w in zip(boxes, pick.choice([0.125, 0.5, 9.0], 200))]
    probes += masks
    shapes = [cover.read_shape(m) for m in masks]
    expected = [(i, k) for i, data in enumerate(probes) for k, mask in enumerate(shapes)
                if (own := cover.read_shape(data)) is not None and mask is not None and P.shapes_meet(own, mask)]
    assert list(zip(*(v.tolist() for v in cover.CoverIndex(masks).pairs(probes)))) == expected
    assert sorted(zip(*(v.tolist() for v in cover.meeting_pairs(cover.Batch(probes), shapes)))) == expected


def test_a_long_coast_is_held_about_once():
    turn = np.linspace(0, 2 * np.pi, 20_001)
    far = 1 + 0.05 * np.sin(40 * turn)
    coast = P.Shape((G.POLYGON, [np.column_stack([far * np.cos(turn), far * np.sin(turn)])]))
    pieces = cover.cut(coast, cover.cell_side(2.1, 8))
    assert sum(len(cover.pack(p)) for p in pieces.values()) < 1.1 * 32 * 20_000
    assert sum(p.covers for p in pieces.values()) >= 4


def test_memory_stays_small_with_many_places():
    # Squares the size of houses, made up for the test, over some of many points.
    places = np.random.default_rng(3).uniform(-10, 10, (20_000, 2))
    corners = places[:2000] - 0.00005
    square = 0.0001 * np.array([[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]])
    index = cover.CoverIndex([G.encode_wkb((G.POINT, p)) for p in places])
    houses = [G.encode_wkb((G.POLYGON, [c + square])) for c in corners]
    tracemalloc.start()
    rows, numbers = index.pairs(houses)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    inside = ((places[None] >= corners[:, None]) & (places[None] <= corners[:, None] + 0.0001)).all(axis=2)
    assert list(zip(rows, numbers)) == list(zip(*np.nonzero(inside)))
    assert peak < 100e6
