"""Geometry codecs and predicates on hand-made shapes, without Spark."""

from __future__ import annotations

import math
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mapframes.functions import geometry as G
from mapframes.functions import predicates as P


def wkt(text):
    return G.parse_wkt(text)[1]


def meets(a, b):
    return P.geometries_meet(wkt(a), wkt(b))


HOLED = "POLYGON((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 3 1, 3 3, 1 3, 1 1))"


@pytest.mark.parametrize(
    "a, b, expected",
    [
        ("POINT(2 2)", HOLED, False),
        ("POINT(1 2)", HOLED, True),
        ("POINT(0.5 0.5)", HOLED, True),
        ("POLYGON((0 0, 1 0, 1 1, 0 0))", "POLYGON((1 1, 2 1, 2 2, 1 1))", True),
        ("LINESTRING(0 0, 2 0)", "LINESTRING(1 0, 3 0)", True),
        ("LINESTRING(-1 0.5, 2 0.5)", "POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))", True),
        ("POLYGON((0.2 0.2, 0.3 0.2, 0.3 0.3, 0.2 0.2))", "POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))", True),
        ("POLYGON((0 0, 1 0, 0 1, 0 0))", "POLYGON((0.6 0.6, 2 0.6, 2 2, 0.6 0.6))", False),
        ("POINT EMPTY", "POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))", False),
        ("MULTIPOINT((5 5), (0 0))", "POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))", True),
        ("GEOMETRYCOLLECTION(POINT(9 9), LINESTRING(2 -1, 2 5))", HOLED, True),
        ("POLYGON((1.5 1.5, 2.5 1.5, 2.5 2.5, 1.5 2.5, 1.5 1.5))", HOLED, False),
    ],
)
def test_meets_edge_cases(a, b, expected):
    assert meets(a, b) is expected
    assert meets(b, a) is expected


def test_exact_orientation_on_float_edges():
    from fractions import Fraction

    # 0.1, 0.3 and 0.9 are not exact in binary; the sign must match exact arithmetic.
    exact = Fraction(0.3) * Fraction(0.3) - Fraction(0.9) * Fraction(0.1)
    assert P.orient(0, 0, 0.3, 0.9, 0.1, 0.3)[()] == (exact > 0) - (exact < 0)
    pts = np.array([[0.0, 0.0], [1024.0, 1024.0]])
    assert P.orient(pts[0, 0], pts[0, 1], pts[1, 0], pts[1, 1], 512.0, 512.0)[()] == 0


def test_wkb_round_trip_both_byte_orders():
    g = wkt("MULTIPOLYGON(((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5), (5.2 5.1, 5.8 5.1, 5.8 5.5, 5.2 5.1)))")
    little = G.encode_wkb(g)
    assert G.format_wkt(G.decode_wkb(little)) == G.format_wkt(g)
    big = struct.pack(">BIdd", 0, 1, -34.25, 36.5)
    assert G.format_wkt(G.decode_wkb(big)) == "POINT (-34.25 36.5)"


def test_ewkt_and_keywords_any_case():
    srid, g = G.parse_wkt("SRID=4326;point(  -39.1   39.3 )")
    assert srid == 4326 and G.format_wkt(g) == "POINT (-39.1 39.3)"
    srid, g = G.parse_wkt("point empty")
    assert srid is None and g == (G.POINT, None)


@pytest.mark.parametrize(
    "text",
    ["POLYGON ((-25.0166419 40.7745028, -25.0125683 40.7745028", "POINT (a b)", "POINT", "TRIANGLE((0 0,1 0,0 1,0 0))"],
)
def test_malformed_wkt_raises(text):
    # Deliberately broken text, made up for the test.
    with pytest.raises(G.GeometryError):
        G.parse_wkt(text)


def test_truncated_and_bad_code_wkb_are_unreadable():
    good = G.encode_wkb(wkt("POLYGON((0 0, 1 0, 1 1, 0 0))"))
    assert G.try_decode_wkb(good[:-5]) is None
    assert G.try_decode_wkb(struct.pack("<BI", 1, 99) + b"\0" * 16) is None
    assert G.try_decode_wkb(None) is None


def test_octant_area():
    area = G.area_sphere(wkt("POLYGON((0 0, 90 0, 0 90, 0 0))"))
    assert area == pytest.approx(4 * math.pi * G.EARTH_RADIUS_M**2 / 8, rel=1e-12)


def test_hole_is_subtracted_and_orientation_ignored():
    outer = G.area_sphere(wkt("POLYGON((0 0, 4 0, 4 4, 0 4, 0 0))"))
    reversed_outer = G.area_sphere(wkt("POLYGON((0 0, 0 4, 4 4, 4 0, 0 0))"))
    holed = G.area_sphere(wkt(HOLED))
    hole = G.area_sphere(wkt("POLYGON((1 1, 3 1, 3 3, 1 3, 1 1))"))
    assert outer == pytest.approx(reversed_outer)
    assert holed == pytest.approx(outer - hole)
    assert G.area_sphere(wkt("LINESTRING(0 0, 1 1)")) == 0.0


@pytest.mark.parametrize(
    "text, valid",
    [
        ("POLYGON((0 0, 1 1, 1 0, 0 1, 0 0))", False),
        ("POLYGON((0 0, 1 0, 1 1, 0 1))", False),
        ("POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))", True),
        ("MULTIPOLYGON(((0 0, 1 0, 1 1, 0 1, 0 0)), ((0.5 0.5, 2 0.5, 2 2, 0.5 0.5)))", False),
        ("MULTIPOLYGON(((0 0, 1 0, 1 1, 0 1, 0 0)), ((1 1, 2 1, 2 2, 1 2, 1 1)))", True),
        (HOLED, True),
        ("POLYGON((0 0, 10 0, 10 10, 0 10, 0 0), (11 1, 12 1, 12 2, 11 2, 11 1))", False),
        ("LINESTRING(1 1, 1 1)", False),
    ],
)
def test_validity(text, valid):
    assert (P.validity_reason(wkt(text)) is None) is valid


def test_overlap_versus_touch():
    a = wkt("POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))")
    assert not P.geometries_overlap(a, wkt("POLYGON((1 0, 2 0, 2 1, 1 1, 1 0))"))
    assert P.geometries_overlap(a, wkt("POLYGON((0.5 0, 2 0, 2 1, 0.5 1, 0.5 0))"))
    assert P.geometries_overlap(a, a)


coord = st.integers(min_value=0, max_value=8).map(lambda v: v / 4)


@settings(max_examples=200, deadline=None)
@given(x=coord, y=coord, x0=coord, y0=coord, w=st.integers(1, 8), h=st.integers(1, 8))
def test_point_in_rectangle_matches_closed_form(x, y, x0, y0, w, h):
    x1, y1 = x0 + w / 4, y0 + h / 4
    poly = (G.POLYGON, [np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]])])
    expected = x0 <= x <= x1 and y0 <= y <= y1
    assert P.geometries_meet((G.POINT, np.array([x, y])), poly) is expected


@settings(max_examples=200, deadline=None)
@given(a=st.tuples(coord, coord, coord, coord), b=st.tuples(coord, coord, coord, coord))
def test_rectangles_meet_iff_boxes_overlap(a, b):
    def rect(t):
        x0, x1 = sorted((t[0], t[0] + t[2] + 0.25))
        y0, y1 = sorted((t[1], t[1] + t[3] + 0.25))
        return (G.POLYGON, [np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]])]), (x0, x1, y0, y1)

    ga, ea = rect(a)
    gb, eb = rect(b)
    expected = ea[0] <= eb[1] and eb[0] <= ea[1] and ea[2] <= eb[3] and eb[2] <= ea[3]
    assert P.geometries_meet(ga, gb) is expected


def test_wkt_needs_separated_numbers_and_two_dimensions():
    for text in ("POINT(1.2.3)", "POINT(1-2)", "POINT(1 2 3)", "POINT Z (1 2 3)", "LINESTRING(0 0,1 1 1)"):
        with pytest.raises(G.GeometryError):
            G.parse_wkt(text)
