"""Release statistics and comparisons, against values worked out by other means."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from mapframes.functions import geometry as G
from mapframes.operators.changes import release_changes
from mapframes.plans import spatial_queries as SQ
from mapframes.plans.addresses import merge_groups
from mapframes.plans import statistics as S
from mapframes.sources.catalog import read_table

DEGREE_M = math.radians(1) * G.EARTH_RADIUS_M


def wkb(text):
    return bytearray(G.encode_wkb(G.parse_wkt(text)[1]))


def test_lengths_of_lines(spark):
    rows = [("road", None, wkb("LINESTRING(0 0, 1 0, 1 1)")), ("road", None, wkb("MULTILINESTRING((0 0, 0 1), (0 5, 0 6))")),
            ("road", None, None), ("rail", "tram", wkb("POINT(1 1)")), ("rail", "tram", bytearray(b"no geometry"))]
    table = spark.createDataFrame(rows, "subtype string, class string, geometry binary")
    got = {(r.subtype, r["class"]): (r.segments, r.length_m) for r in S.length_by_class(table).collect()}
    assert got == {("road", None): (3, pytest.approx(4 * DEGREE_M)), ("rail", "tram"): (2, 0.0)}


def test_density_cells(spark, small):
    rows = [(wkb("POLYGON((0 0, 0.01 0, 0.01 0.01, 0 0.01, 0 0))"),), (wkb("POINT(-0.01 0.01)"),), (None,), (bytearray(b"x"),)]
    got = {(r.cell_x, r.cell_y): (r.buildings, r.footprint_m2) for r in S.density_grid(spark.createDataFrame(rows, "geometry binary")).collect()}
    assert got == {(0, 0): (1, pytest.approx((DEGREE_M / 100) ** 2, rel=1e-6)), (-1, 0): (1, 0.0), (None, None): (2, 0.0)}
    assert S.building_density_grid(spark, small).agg(F.sum("buildings")).first()[0] == read_table(spark, small, "buildings").count()


def test_population_is_shared_by_floor_space(spark, small):
    square = "POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))"
    home = "POLYGON(({0} 0.5, {1} 0.5, {1} 0.501, {0} 0.501, {0} 0.5))"
    areas = spark.createDataFrame([("a", 400, wkb(square)), ("b", None, wkb("POLYGON((2 0, 3 0, 3 1, 2 1, 2 0))"))],
                                  "county_id string, population int, geometry binary")
    homes = spark.createDataFrame(
        [("one", None, wkb(home.format(0.1, 0.101))), ("three", 3, wkb(home.format(0.2, 0.201))), ("unknown", 1, wkb(home.format(2.2, 2.201))),
         ("outside", 1, wkb(home.format(5, 5.001))), ("null", 1, None)], "id string, num_floors int, geometry binary")
    got = {r.id: r.population for r in S.spread_population(homes, areas).collect()}
    assert got == {"one": pytest.approx(100), "three": pytest.approx(300), "unknown": None}


def test_changes_between_releases(spark):
    kind = "id string, height double, names struct<common:map<string,string>>, tags array<string>"
    earlier = spark.createDataFrame([("same", math.nan, ({"a": "1", "b": "2"},), None), ("gone", 1.0, None, []),
                                     ("edited", None, ({"a": "1"},), ["x", "y"])], kind)
    later = spark.createDataFrame([("same", math.nan, ({"b": "2", "a": "1"},), None), ("new", 1.0, None, []),
                                   ("edited", 2.0, ({"a": "1"},), ["y", "x"])], kind)
    got = {r.id: (r.change, r.changed_columns) for r in release_changes(earlier, later).collect()}
    assert got == {"gone": ("removed", None), "new": ("added", None), "edited": ("changed", ["height", "tags"])}
    assert release_changes(earlier, earlier).count() == 0


@pytest.mark.parametrize("sf", ["0.01", "0.1"])
def test_overlapping_counties_match_jts(spark, sf):
    from conftest import table_dir

    jvm = spark._jvm.org.locationtech.jts
    reader = jvm.io.WKBReader()
    shapes = {}
    for r in SQ.counties(spark, table_dir(sf)).select("id", "geometry").collect():
        if G.try_decode_wkb(r.geometry) is not None:
            shapes[r.id] = reader.read(bytes(r.geometry))
    ids = sorted(shapes)
    boxes = {i: shapes[i].getEnvelopeInternal() for i in ids}
    expected = {(a, b) for n, a in enumerate(ids) for b in ids[n + 1:]
                if boxes[a].intersects(boxes[b]) and shapes[a].relate(shapes[b], "T********")}
    assert {(r.county_a, r.county_b) for r in SQ.county_overlap_check(spark, table_dir(sf)).collect()} == expected


def test_addresses_differing_in_spelling_merge(spark):
    rows = [("c", "XB", "XB 2041", "Caf\u00e9 Road", "1", None), ("b", "XB", "xb2041", "CAFE\u0301 ROAD", " 1", " "), ("b", "XB", "xb2041", "CAFE\u0301 ROAD", " 1", " "),
            ("d", "XB", "XB2041", "Cafe Road", "1", None), ("a", "XB", None, "Caf\u00e9 Road", "1", None), ("e", "XB", None, "Caf\u00e9 Road", "1", None)]
    table = spark.createDataFrame(rows, "id string, country string, postcode string, street string, number string, unit string")
    assert sorted(tuple(r) for r in merge_groups(table).collect()) == [("a", "a", 1), ("b", "b", 2), ("c", "b", 2), ("d", "d", 1), ("e", "e", 1)]
