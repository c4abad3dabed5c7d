"""Extract round trips and guards, release scans, catchments, medians, graph jobs."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from mapframes.operators.filters import check_window, filter_bbox
from mapframes.operators.measures import catchment_box, catchment_windows, great_circle_m, lower_median_by, union_agg
from mapframes.plans import attribute_queries as AQ
from mapframes.plans import extract_jobs as XJ
from mapframes.plans import geometry_queries as GQ
from mapframes.plans import network_queries as NQ
from mapframes.plans import spatial_queries as SQ
from mapframes.sinks import extract
from mapframes.sinks.export import crs_of, deliver_parquet
from mapframes.sinks.extract import check_write_options, write_extract
from mapframes.sources.catalog import read_table, register_features
from mapframes.sources.release import open_release, scan_theme, scan_type, theme_of
from mapframes.functions import geometry as G
from mapframes.functions import predicates as P


def _rows(df):
    return sorted(repr(r) for r in df.collect())


def test_extract_round_trip_keeps_rows_and_columns(spark, small, scratch):
    places = read_table(spark, small, "places")
    out = write_extract(places, os.path.join(scratch, "x"))
    assert out.columns == places.columns
    assert _rows(out) == _rows(places)
    assert os.path.isdir(os.path.join(scratch, "x", "theme=places", "type=place"))


def test_overwrite_guard_and_sibling_partitions(spark, small, scratch):
    out = os.path.join(scratch, "guard")
    b = filter_bbox(read_table(spark, small, "buildings"), (-34.2, 35.8, -33.8, 36.2))
    p = filter_bbox(read_table(spark, small, "building_parts"), (-34.2, 35.8, -33.8, 36.2))
    write_extract(b, out)
    with pytest.raises(FileExistsError):
        write_extract(p, out)
    write_extract(p, out, overwrite=True)
    b2 = filter_bbox(read_table(spark, small, "buildings"), (-30, 32, -29, 33))
    write_extract(b2, out, overwrite=True)
    assert _rows(scan_type(spark, out, "building_part").drop("theme", "type")) == _rows(p.drop("theme", "type"))
    assert sorted(r.id for r in scan_type(spark, out, "building").collect()) == sorted(r.id for r in b2.collect())


def test_empty_folder_is_accepted_and_empty_result_keeps_schema(spark, small, scratch):
    out = os.path.join(scratch, "empty")
    os.makedirs(out)
    none = read_table(spark, small, "places").where(F.lit(False))
    back = write_extract(none, out)
    assert back.count() == 0 and back.columns == none.columns


def test_write_options_reject_overwrite_and_partitioning():
    for bad in ({"OVERWRITE": "true"}, {"Partition_By": "x"}, {"mode": "Overwrite"}):
        with pytest.raises(ValueError):
            check_write_options(bad)
    assert check_write_options({"compression": "zstd"}) == {"compression": "zstd"}


def test_projection_restores_type_from_tag(spark, small, scratch):
    release = os.path.join(scratch, "release")
    write_extract(read_table(spark, small, "buildings"), release)
    projected = scan_type(spark, release, "building").select("id", F.col("names.primary").alias("primary"))
    back = write_extract(projected, os.path.join(scratch, "proj"))
    assert {(r.theme, r.type) for r in back.collect()} == {("buildings", "building")}
    lost = scan_theme(spark, release, "buildings").select(F.col("names.primary").alias("p"))
    with pytest.raises(ValueError):
        write_extract(lost, os.path.join(scratch, "never"))


def test_registry_and_theme_required(spark, scratch):
    assert theme_of("segment") == "transportation"
    with pytest.raises(ValueError):
        theme_of("not_a_type")
    with pytest.raises(ValueError):
        open_release(spark, scratch, "*")
    with pytest.raises(ValueError):
        open_release(spark, scratch, None)


def test_view_sees_later_files_and_table_does_not(spark, small, scratch):
    places, folder = read_table(spark, small, "places"), os.path.join(scratch, "arriving")
    places.limit(5).write.parquet(folder)
    query = f"SELECT id FROM parquet.`{folder}`"
    assert register_features(spark, query, "live_places", "view").count() == 5
    assert register_features(spark, query, "fixed_places", "table").count() == 5
    places.limit(3).write.mode("append").parquet(folder)
    assert (spark.table("live_places").count(), spark.table("fixed_places").count()) == (8, 5)
    with pytest.raises(ValueError):
        register_features(spark, query, "live_places", "temporary")


def test_coordinate_system_survives_delivery(spark, small, scratch):
    path = os.path.join(scratch, "delivered")
    deliver_parquet(GQ.export_places_geometry(spark, small), path)
    assert crs_of(spark.read.parquet(path)) == "EPSG:4326"


def test_taken_name_is_refused_without_overwrite(spark, small):
    sites = GQ.ingest_sites(spark, small, "ingested_sites")
    assert spark.table("ingested_sites").count() == sites.count() > 0
    with pytest.raises(ValueError):
        GQ.ingest_sites(spark, small, "ingested_sites", overwrite=False)


def test_registered_window_equals_filter(spark, small):
    assert _rows(AQ.register_places_window(spark, small)) == _rows(AQ.filter_bbox_places(spark, small))


def test_empty_overwrite_clears_its_partition_only(spark, small, scratch):
    out = os.path.join(scratch, "cleared")
    buildings, parts = (read_table(spark, small, name).limit(20) for name in ("buildings", "building_parts"))
    write_extract(buildings, out)
    assert write_extract(parts, out, overwrite=True).count() == 20
    back = write_extract(buildings.where("id is null"), out, overwrite=True)
    assert back.count() == 0 and back.columns == buildings.columns
    assert {r.type: r["count"] for r in scan_theme(spark, out, "buildings").groupBy("type").count().collect()} == {"building_part": 20}


def test_theme_window_without_rows_reopens(spark, small, scratch):
    nowhere = (170.0, -80.0, 171.0, -79.0)
    out = XJ.theme_window_extract(spark, small, "transportation", nowhere, os.path.join(scratch, "nowhere"))
    assert out.count() == 0 and {"connectors", "speed_limits", "type"} <= set(out.columns)
    assert XJ.extract_reconciliation(spark, small, nowhere).count() == 0
    kept = XJ.refresh_type_partition(spark, small, nowhere, XJ.CITY_WINDOW)
    assert {r.type for r in kept.select("type").distinct().collect()} == {"building"}


@pytest.mark.parametrize("window", [None, (1, 2, 3), (0, 0, float("nan"), 1), (2, 0, 1, 1), (0, 2, 1, 1), (0, 0, "a", 1)])
def test_bad_windows_fail(window):
    with pytest.raises(ValueError):
        check_window(window)


def test_zero_height_window_and_float_edge(spark):
    df = spark.createDataFrame(
        [("a", (40.0, 41.0, 40.76, 40.76))],
        "id string, bbox struct<xmin:float,xmax:float,ymin:float,ymax:float>",
    )
    assert filter_bbox(df, (40.5, 40.76, 40.6, 40.76)).count() == 1


def test_catchment_contains_buffer_points():
    box = catchment_box((10.0, 50.0, 10.0, 50.0), 16_093.4)
    a = 16_093.4 / G.EARTH_RADIUS_M
    lat0, lon0 = math.radians(50.0), math.radians(10.0)
    for k in range(72):
        brg = 2 * math.pi * k / 72
        lat = math.asin(math.sin(lat0) * math.cos(a) + math.cos(lat0) * math.sin(a) * math.cos(brg))
        lon = lon0 + math.atan2(math.sin(brg) * math.sin(a) * math.cos(lat0), math.cos(a) - math.sin(lat0) * math.sin(lat))
        assert box[0] - 1e-12 <= math.degrees(lon) <= box[2] + 1e-12
        assert box[1] - 1e-12 <= math.degrees(lat) <= box[3] + 1e-12
    assert catchment_box((0, 89.99, 1, 89.99), 16_093.4)[0] == -180.0


@pytest.mark.parametrize("place, metres", [((179.95, 60.0), 20_000), ((-179.9, -10.0), 50_000), ((10.0, 50.0), 16_093.4), ((0.0, 89.9), 50_000)])
def test_catchment_across_the_antimeridian(spark, place, metres):
    """Windows hold every place within reach, and the scan gets them as filters."""
    windows = catchment_windows((*place, *place), metres)
    pick = np.random.default_rng(1)
    near = np.column_stack([place[0] + pick.normal(scale=1.5, size=2000), place[1] + pick.normal(scale=0.5, size=2000).clip(-9, 90 - place[1])])
    near[:, 0] = (near[:, 0] + 180) % 360 - 180
    table = spark.createDataFrame([(x, y, (x, x, y, y)) for x, y in near.tolist()], "x double, y double, bbox struct<xmin:double,xmax:double,ymin:double,ymax:double>")
    reached = great_circle_m(F.lit(place[0]), F.lit(place[1]), F.col("x"), F.col("y")) <= metres
    kept = filter_bbox(table, windows)
    assert kept.where(reached).count() == table.where(reached).count() > 0
    assert len(windows) == 1 + (abs(place[0]) > 179)
    assert len(windows) == 1 or kept.count() < table.count() / 2


def test_a_window_may_be_a_list_of_numbers(spark, small):
    places = read_table(spark, small, "places")
    window = (-34.2, 35.8, -33.8, 36.2)
    inside = filter_bbox(places, window).count()
    assert inside > 0 and filter_bbox(places, list(window)).count() == filter_bbox(places, [window, window]).count() == inside
    assert filter_bbox(places, []).count() == 0


def test_lower_median_matches_sorting(spark):
    values = [1.0, 2.0, 2.0, 3.5, 9.0, 9.0, 10.0, 2.5]
    df = spark.createDataFrame([("k", v) for v in values] + [("j", 4.0)], "k string, v double")
    got = {r.k: (r["count"], r.median, r["max"]) for r in lower_median_by(df, ["k"], "v").collect()}
    s = sorted(values)
    expected = min(h for h in s if sum(1 for v in s if v <= h) * 2 >= len(s))
    assert got["k"] == (len(values), expected, 10.0) and got["j"] == (1, 4.0, 4.0)


def test_union_keeps_envelope(spark, small):
    da = read_table(spark, small, "division_areas").where("subtype = 'county' and class = 'land'")
    u = {r.region: bytes(r.geometry) for r in union_agg(da, ["region"]).collect()}
    for region, wkb in u.items():
        members = [G.envelope(G.decode_wkb(r.geometry)) for r in da.where(F.col("region") == region).collect()]
        env = G.envelope(G.decode_wkb(wkb))
        assert env == (min(m[0] for m in members), max(m[1] for m in members),
                       min(m[2] for m in members), max(m[3] for m in members))


def test_union_covers_what_its_members_cover(spark):
    shapes = {"a": ["POLYGON((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 3 1, 3 3, 1 3, 1 1))", "MULTIPOLYGON(((4 0, 6 0, 6 2, 4 0)), ((9 9, 8 9, 8 8, 9 9)))", "POLYGON((0 0, 1 0, 1 1, 0 0))"],
              "b": ["LINESTRING(0 0, 5 5)", "POLYGON((0 0, 1 0, 1 1, 0 0))", "POINT(3 4)"], None: ["POLYGON EMPTY"], "none": []}
    rows = [(k, bytearray(G.encode_wkb(G.parse_wkt(t)[1]))) for k, texts in shapes.items() for t in texts]
    table = spark.createDataFrame(rows + [("a", None), ("none", None), ("none", bytearray(b"\x01"))], "k string, geometry binary")
    for parts in (1, 2, 32):
        got = {r.k: r for r in union_agg(table, ["k"], parts=parts).collect()}
        assert {k: r.members for k, r in got.items()} == {"a": 3, "b": 3, None: 1, "none": 0} and got["none"].geometry is None
        assert G.decode_wkb(got["a"].geometry)[0] == G.MULTIPOLYGON and len(G.decode_wkb(got["a"].geometry)[1]) == 4
        assert G.decode_wkb(got["b"].geometry)[0] == G.COLLECTION
        pick = np.random.default_rng(0)
        points = np.round(pick.uniform(-1, 10, (400, 2)) * 2) / 2
        for k in ("a", "b"):
            members = [P.points_meet(*points.T, P.Shape(G.parse_wkt(t)[1])) for t in shapes[k]]
            assert (P.points_meet(*points.T, P.Shape(G.decode_wkb(got[k].geometry))) == np.any(members, axis=0)).all()


def test_reconciliation_and_quarantine(spark, small):
    rec = {r.type: r for r in XJ.extract_reconciliation(spark, small).collect()}
    for r in rec.values():
        assert r.source_rows == r.extract_rows and r.same_columns
        assert r.source_area_m2 == pytest.approx(r.extract_area_m2)
    clean, bad = GQ.split_quarantine(read_table(spark, small, "places"))
    assert clean.count() + bad.count() == read_table(spark, small, "places").count()


def test_ancestry_handles_missing_and_cycles(spark):
    nodes = spark.createDataFrame(
        [("a", None), ("b", "a"), ("c", "b"), ("d", "zz"), ("e", "f"), ("f", "e")],
        "id string, parent_division_id string",
    )
    got = {r.id: (r.root_id, r.depth) for r in NQ.resolve_ancestry(nodes).collect()}
    assert got == {"a": ("a", 0), "b": ("a", 1), "c": ("a", 2), "d": (None, None), "e": (None, None),
                   "f": (None, None)}


def test_components_on_a_small_graph(spark):
    nodes = spark.createDataFrame([(c,) for c in "abcdefg"], "node string")
    edges = spark.createDataFrame([("d", "c"), ("c", "b"), ("b", "a"), ("f", "e")], "a string, b string")
    got = {r.node: r.label for r in NQ.connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e", "g": "g"}


def test_road_components_match_union_find(spark, small):
    got = {r.connector_id: (r.component_id, r.component_size)
           for r in NQ.road_network_components(spark, small).collect()}
    con = {r.id for r in read_table(spark, small, "connectors").select("id").collect()}
    parent = {c: c for c in con}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s in read_table(spark, small, "segments").select("connectors").collect():
        ids = [c.connector_id for c in (s.connectors or []) if c.connector_id in con]
        for a, b in zip(ids, ids[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members: dict = {}
    for c in con:
        members.setdefault(find(c), []).append(c)
    expected = {c: (min(ms), len(ms)) for ms in members.values() for c in ms}
    assert got == expected


def test_division_ancestry_matches_walking_parents(spark, small):
    rows = read_table(spark, small, "divisions").select("id", "parent_division_id").collect()
    parent = {r.id: r.parent_division_id for r in rows}
    expected = {}
    for start in parent:
        seen, cur, depth = {start}, start, 0
        while True:
            p = parent.get(cur)
            if cur not in parent:
                expected[start] = (None, None)
                break
            if p is None:
                expected[start] = (cur, depth)
                break
            if p in seen:
                expected[start] = (None, None)
                break
            seen.add(p)
            cur, depth = p, depth + 1
    got = {r.id: (r.root_id, r.depth) for r in NQ.division_ancestry(spark, small).collect()}
    assert got == expected


def test_long_chains_need_few_rounds(spark, monkeypatch):
    """A chain of 10,000 links over 64 partitions, beside a star and a ring."""
    pick = np.random.default_rng(2)
    names = [f"{v:05}" for v in pick.permutation(12_000)]
    chain, star, ring = names[:10_001], names[10_001:11_000], names[11_000:11_900]
    edges = [*zip(chain, chain[1:]), *((star[0], s) for s in star[1:]), *zip(ring, ring[1:] + ring[:1]), (names[-1], names[-1])]
    table = spark.createDataFrame([edges[i] for i in pick.permutation(len(edges))], "a string, b string").repartition(64)
    rounds = []
    kept = NQ._cut
    monkeypatch.setattr(NQ, "_cut", lambda df: rounds.append(df.columns) or kept(df))
    got = {r.node: r.label for r in NQ.connected_components(spark.createDataFrame([(n,) for n in names], "node string"), table, local_edges=50).collect()}
    assert got == {n: min(group) for group in (chain, star, ring, *([n] for n in names[11_900:])) for n in group}
    assert rounds.count(["a", "b"]) <= 20


def test_jobs_leave_only_their_result(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(extract, "ensure_checkpoint_dir", lambda _: scratch)
    names = lambda: sorted(n.split("-")[1] for n in os.listdir(scratch))
    components = NQ.road_network_components(spark, small)
    assert names() == ["components"] and components.count() > 0
    with extract.temporary_tables(spark) as keep:
        pairs = keep(SQ.places_in_counties(spark, small, strategy="grid"), "pairs")
    assert names() == ["components", "pairs"] and pairs.count() > 0
    with pytest.raises(RuntimeError), extract.temporary_tables(spark):
        extract.materialize(pairs, "more")
        raise RuntimeError("made to fail for this test")
    assert names() == ["components", "pairs"]
