"""Spatial joins: strategies agree, an independent JTS oracle agrees, edge rows behave."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapframes.functions import geometry as G
from mapframes.functions import udfs
from mapframes.operators import spatial
from mapframes.operators.filters import filter_bbox, filter_geometry
from mapframes.plans import spatial_queries as SQ
from mapframes.sources.catalog import read_table


def _jts_meets(spark, a: bytes, b: bytes) -> bool:
    jvm = spark._jvm
    reader = jvm.org.locationtech.jts.io.WKBReader()
    return bool(reader.read(bytearray(a)).intersects(reader.read(bytearray(b))))


def _multiset(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("query, cols", [
    (SQ.places_in_counties, ["place_id", "county_id"]),
    (SQ.buildings_in_localities, ["id"]),
    (SQ.address_county_assignment, ["address_id", "county_id"]),
])
def test_broadcast_and_grid_agree(spark, small, query, cols):
    a = _multiset(query(spark, small, strategy="broadcast"), cols)
    b = _multiset(query(spark, small, strategy="grid"), cols)
    assert a == b and len(a) > 0


def _env_overlap(a, b):
    return a[0] <= b[1] and b[0] <= a[1] and a[2] <= b[3] and b[2] <= a[3]


def _brute_pairs(spark, left, right):
    """Every left x right pair decided by JTS; boxes only skip pairs that cannot meet."""
    reader = spark._jvm.org.locationtech.jts.io.WKBReader()
    rs = []
    for key, wkb in right:
        g = G.try_decode_wkb(wkb)
        if g is not None and G.envelope(g) is not None:
            rs.append((key, G.envelope(g), reader.read(bytearray(wkb))))
    out = set()
    for key, wkb in left:
        g = G.try_decode_wkb(wkb)
        if g is None or G.envelope(g) is None:
            continue
        env = G.envelope(g)
        jg = None
        for rkey, renv, rg in rs:
            if _env_overlap(env, renv):
                jg = jg or reader.read(bytearray(wkb))
                if jg.intersects(rg):
                    out.add((key, rkey))
    return out


def test_pairs_agree_with_jts(spark, small):
    places = read_table(spark, small, "places").select(F.col("id").alias("pid"), F.col("geometry").alias("pg"))
    counties = SQ.counties(spark, small).select(F.col("id").alias("cid"), F.col("geometry").alias("cg"))
    ours = {(r.pid, r.cid) for r in spatial.spatial_join(places, counties, "pg", "cg").collect()}
    brute = _brute_pairs(
        spark,
        [(r.pid, bytes(r.pg)) for r in places.collect() if r.pg is not None],
        [(r.cid, bytes(r.cg)) for r in counties.collect()],
    )
    assert ours == brute and ours


def test_semi_join_agrees_with_jts_on_valid_buildings(spark, small):
    buildings = read_table(spark, small, "buildings").where(udfs.validity("geometry")["is_valid"])
    mask = read_table(spark, small, "division_areas").where(F.col("subtype") == "locality")
    got = {r.id for r in spatial.spatial_semi_join(buildings, mask, bbox_col=None).collect()}
    brute = _brute_pairs(
        spark,
        [(r.id, bytes(r.geometry)) for r in buildings.select("id", "geometry").collect()],
        [(r.id, bytes(r.geometry)) for r in mask.collect() if r.geometry is not None],
    )
    assert got == {k for k, _ in brute} and got


def _odd_tables(spark):
    # Small shapes made up for the test: a holed square mask and probe points
    # inside, in the hole, on the hole's edge, outside, empty, null and unreadable.
    holed = G.encode_wkb(G.parse_wkt("POLYGON((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 3 1, 3 3, 1 3, 1 1))")[1])
    overlap = G.encode_wkb(G.parse_wkt("POLYGON((3 3, 6 3, 6 6, 3 6, 3 3))")[1])
    mask = spark.createDataFrame(
        [("m1", holed), ("m2", overlap), ("m3", overlap)], "mid string, geometry binary"
    )
    pts = [
        ("inside", "POINT(0.5 0.5)"), ("hole", "POINT(2 2)"), ("hole_edge", "POINT(1 2)"),
        ("outside", "POINT(9 9)"), ("both", "POINT(3.5 3.5)"), ("empty", "POINT EMPTY"),
    ]
    rows = [(k, G.encode_wkb(G.parse_wkt(t)[1])) for k, t in pts]
    rows += [("null", None), ("truncated", holed[:9]), ("inside", G.encode_wkb(G.parse_wkt("POINT(0.5 0.5)")[1]))]
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("geometry", T.BinaryType())])
    probe = spark.createDataFrame(rows, schema).withColumn("bbox", udfs.envelope("geometry"))
    return probe, mask


@pytest.mark.parametrize("strategy", ["broadcast", "grid"])
def test_semi_anti_assign_on_odd_rows(spark, strategy):
    probe, mask = _odd_tables(spark)
    semi = sorted(r.id for r in spatial.spatial_semi_join(probe, mask, bbox_col=None, strategy=strategy).collect())
    assert semi == ["both", "hole_edge", "inside", "inside"]
    anti = sorted(r.id for r in spatial.spatial_anti_join(probe, mask, strategy=strategy).collect())
    assert anti == ["empty", "hole", "null", "outside", "truncated"]
    assigned = {
        (r.id, r.mid)
        for r in spatial.assign_first(probe, mask, "mid", [], strategy=strategy).collect()
    }
    assert ("both", "m1") in assigned and ("hole", None) in assigned
    pairs = spatial.spatial_join(
        probe.select("id", F.col("geometry").alias("pg")), mask, "pg", "geometry", strategy=strategy
    )
    assert sorted((r.id, r.mid) for r in pairs.collect()) == [
        ("both", "m1"), ("both", "m2"), ("both", "m3"), ("hole_edge", "m1"), ("inside", "m1"), ("inside", "m1"),
    ]


def test_country_against_buildings_by_grid(spark, small):
    areas = read_table(spark, small, "division_areas").where("subtype in ('country', 'region', 'county')").select(
        F.col("id").alias("aid"), F.col("geometry").alias("ag"))
    buildings = read_table(spark, small, "buildings").select("id", "geometry")
    for left, right, geoms in ((areas, buildings, ("ag", "geometry")), (buildings, areas, ("geometry", "ag"))):
        grid, broadcast = (_multiset(spatial.spatial_join(left, right, *geoms, strategy=s), ["aid", "id"]) for s in ("grid", "broadcast"))
        assert grid == broadcast and grid


def test_left_join_keeps_unmatched_once(spark):
    probe, mask = _odd_tables(spark)
    left = spatial.spatial_join(mask, probe.select("id", F.col("geometry").alias("pg")), "geometry", "pg",
                                how="left", build="left")
    rows = _multiset(left, ["mid", "id"])
    assert ("m2", "both") in rows and ("m3", "both") in rows
    assert len([r for r in rows if r[0] == "m1"]) == 4


def test_empty_mask_and_missing_geometry(spark, small):
    buildings = read_table(spark, small, "buildings")
    empty = read_table(spark, small, "division_areas").where(F.lit(False))
    assert spatial.spatial_semi_join(buildings, empty).count() == 0
    with pytest.raises(ValueError):
        spatial.spatial_semi_join(buildings, spark.createDataFrame([Row(x=1.0, y=2.0)]))
    with pytest.raises(ValueError):
        spatial.spatial_semi_join(buildings, "no_such_view_anywhere")


def test_three_mask_forms_agree(spark, small):
    forms = [
        sorted(r.id for r in SQ.neighbourhoods_in_counties(spark, small, mask_form=f).collect())
        for f in ("table", "view", "literal")
    ]
    assert forms[0] == forms[1] == forms[2]
    assert len(forms[0]) > 0


def test_geometry_filter_is_subset_of_box_filter(spark, small):
    buildings = read_table(spark, small, "buildings")
    exact = {r.id for r in filter_geometry(buildings, [SQ.CITY_SQUARE_WKT]).collect()}
    box = {r.id for r in filter_bbox(buildings, (-34.1, 35.9, -33.9, 36.1)).collect()}
    repeated = {r.id for r in filter_geometry(buildings, [SQ.CITY_SQUARE_WKT, SQ.CITY_SQUARE_WKT]).collect()}
    assert exact <= box and exact == repeated and exact


def test_box_filter_pushes_down_and_has_no_python(spark, small):
    df = filter_bbox(read_table(spark, small, "places"), (-34.2, 35.8, -33.8, 36.2))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "bbox.xmax" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_grid_join_has_no_cartesian_product(spark, small):
    df = SQ.places_in_counties(spark, small, strategy="grid")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_full_cells_are_split_into_blocks(spark, monkeypatch):
    # Many equal points and equal squares, made up for the test, fill one cell far beyond a block.
    monkeypatch.setattr(spatial, "BLOCK_BYTES", 500)
    point = G.encode_wkb(G.parse_wkt("POINT(0.5 0.5)")[1])
    away = G.encode_wkb(G.parse_wkt("POINT(7 7)")[1])
    left = spark.createDataFrame([(i, away if i % 10 == 0 else point) for i in range(60)], "id int, pg binary")
    squares = [(i, G.encode_wkb(G.parse_wkt(f"POLYGON((0 0, {1 + i % 3} 0, 1 1, 0 1, 0 0))")[1])) for i in range(20)]
    right = spark.createDataFrame(squares, "sid int, sg binary")
    pairs = _multiset(spatial.spatial_join(left, right, "pg", "sg", how="left", strategy="grid").fillna(-1, ["sid"]), ["id", "sid"])
    assert pairs == sorted((i, s) for i in range(60) for s in ([-1] if i % 10 == 0 else range(20)))
