"""Shared ground against the overlay of JTS, which ships with Spark."""

from __future__ import annotations

import math

import pytest

from mapframes.functions import geometry as G
from mapframes.operators.overlaps import overlap_areas
from mapframes.plans import spatial_queries as SQ


def _wkb(text):
    return G.encode_wkb(G.parse_wkt(text)[1])


def test_county_overlaps_agree_with_jts(spark, small):
    counties = {r.id: bytes(r.geometry) for r in SQ.counties(spark, small).collect() if r.geometry is not None}
    reader, writer = spark._jvm.org.locationtech.jts.io.WKBReader(), spark._jvm.org.locationtech.jts.io.WKBWriter()
    shapes = {k: reader.read(bytearray(v)).buffer(0.0) for k, v in counties.items()}
    expected = {}
    for a in sorted(shapes):
        for b in sorted(shapes):
            if a < b and shapes[a].intersects(shapes[b]):
                area = G.area_sphere(G.decode_wkb(bytes(writer.write(shapes[a].intersection(shapes[b])))))
                if area >= 1:
                    expected[a, b] = area
    got = {(r.county_a, r.county_b): r.overlap_m2 for r in SQ.county_overlap_area(spark, small).collect()}
    assert got.keys() == expected.keys() and got
    assert all(math.isclose(got[k], expected[k], rel_tol=2e-3) for k in got)
    assert got.keys() <= {(r.county_a, r.county_b) for r in SQ.county_overlap_check(spark, small).collect()}


def test_shared_ground_of_simple_shapes(spark):
    shapes = {
        "big": "POLYGON((0 0, 8 0, 8 8, 0 8, 0 0), (2 2, 4 2, 4 4, 2 4, 2 2))",
        "copy": "POLYGON((0 0, 8 0, 8 8, 0 8, 0 0), (2 2, 4 2, 4 4, 2 4, 2 2))",
        "in_hole": "POLYGON((2.5 2.5, 3.5 2.5, 3.5 3.5, 2.5 3.5, 2.5 2.5))",
        "over_hole": "POLYGON((1 1, 5 1, 5 5, 1 5, 1 1))",
        "twice": "MULTIPOLYGON(((7 7, 9 7, 9 9, 7 9, 7 7)), ((7.5 7.5, 9 7.5, 9 9, 7.5 9, 7.5 7.5)))",
        "beside": "POLYGON((8 0, 9 0, 9 5, 8 5, 8 0))",
        "line": "LINESTRING(0 0, 8 8)", "empty": "POLYGON EMPTY"}
    table = spark.createDataFrame([(k, bytearray(_wkb(t))) for k, t in shapes.items()] + [("null", None), ("broken", bytearray(b"\x01\x03"))], "id string, geometry binary")
    area = lambda x0, y0, x1, y1: math.radians(x1 - x0) * (math.sin(math.radians(y1)) - math.sin(math.radians(y0))) * G.EARTH_RADIUS_M**2
    whole = area(0, 0, 8, 8) - area(2, 2, 4, 4)
    ring = area(1, 1, 5, 5) - area(2, 2, 4, 4)
    corner = area(7, 7, 8, 8)
    expected = {("big", "copy"): whole, ("big", "over_hole"): ring, ("copy", "over_hole"): ring, ("big", "twice"): corner, ("copy", "twice"): corner,
                ("in_hole", "over_hole"): area(2.5, 2.5, 3.5, 3.5)}
    got = {(r.id_a, r.id_b): r.overlap_m2 for r in overlap_areas(table).collect()}
    assert got == pytest.approx(expected, rel=1e-9)
    assert overlap_areas(table.limit(0)).count() == 0
