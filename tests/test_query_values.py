"""Results of the ready-made jobs against plain Python over the same tables."""

from __future__ import annotations

import glob
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from mapframes.functions import geometry as G
from mapframes.functions import predicates as P
from mapframes.operators.measures import catchment_box
from mapframes.plans import addresses as AD
from mapframes.plans import attribute_queries as AQ
from mapframes.plans import extract_jobs as XJ
from mapframes.plans import geometry_queries as GQ
from mapframes.plans import spatial_queries as SQ
from mapframes.sinks.extract import write_extract
from mapframes.sources.catalog import read_table
from mapframes.sources.release import open_release, read_tag

_TABLES: dict = {}


@pytest.fixture()
def rows(small):
    """The rows of a table as dictionaries, with each geometry's shape."""
    def load(name: str) -> list[dict]:
        if name not in _TABLES:
            table = pq.read_table(f"{small}/{name}.parquet").to_pylist(maps_as_pydicts="lossy")
            for r in table:
                geom = G.try_decode_wkb(r.get("geometry"))
                r["decoded"], r["shape"] = geom, P.Shape(geom) if geom is not None else None
            _TABLES[name] = table
        return _TABLES[name]

    return load


def meeting(left: list[dict], right: list[dict]) -> list[tuple[dict, dict]]:
    """Every pair that meets, tested one by one."""
    return [(a, b) for b in right if b["shape"] is not None and not b["shape"].empty
            for a in left if a["shape"] is not None and P.shapes_meet(a["shape"], b["shape"])]


def areas(rows, subtype: str) -> list[dict]:
    return [r for r in rows("division_areas") if r["subtype"] == subtype and (r["class"] == "land" or subtype == "locality")]


def area(r: dict) -> float:
    return G.area_sphere(r["decoded"]) if r["decoded"] is not None else 0.0


def primary(r: dict):
    return (r["names"] or {}).get("primary")


def test_extent_and_total_area(spark, small, rows):
    boxes = np.array([r["shape"].env for r in rows("buildings") if r["shape"] is not None and not r["shape"].empty])
    assert tuple(GQ.building_extent(spark, small).first()) == (boxes[:, 0].min(), boxes[:, 2].min(), boxes[:, 1].max(), boxes[:, 3].max())
    expected = {}
    for name, type_ in (("buildings", "building"), ("building_parts", "building_part")):
        table = rows(name)
        expected[type_] = (len(table), sum(r["decoded"] is not None for r in table), pytest.approx(sum(map(area, table))))
    assert {r.type: (r.rows, r.measured, r.total_area_m2) for r in GQ.total_area(spark, small).collect()} == expected


def test_preview_and_union(spark, small, rows):
    whole = Counter(r.id for r in AQ.mountain_places(spark, small).collect())
    preview = Counter(r.id for r in AQ.preview_limit(spark, small).collect())
    assert preview.total() == min(6, whole.total()) > 0 and not preview - whole
    expected = [(r["id"], r["confidence"], None, "place") for r in rows("places") if (r["categories"] or {}).get("primary") == "airport"]
    expected += [(r["id"], None, r["height"], "building") for r in rows("buildings") if "Center" in (primary(r) or "")]
    got = [(r.id, r.confidence, r.height, r.type) for r in AQ.union_features(spark, small).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected)) and got


def test_counts_per_area(spark, small, rows):
    found = defaultdict(list)
    for place, county in meeting(rows("places"), areas(rows, "county")):
        found[county["id"]].append(place["id"])
    expected = {c["id"]: (len(found[c["id"]]), len(set(found[c["id"]]))) for c in areas(rows, "county")}
    assert {r.county_id: (r.places, r.distinct_places) for r in SQ.places_per_county(spark, small).collect()} == expected

    category = lambda r: (r["categories"] or {}).get("primary")
    met = {(id(p), a["region"]): p for p, a in meeting(rows("places"), areas(rows, "region"))}
    expected = Counter((region, category(p)) for (_, region), p in met.items())
    assert {(r.region, r.category): r.places for r in SQ.category_counts_by_region(spark, small).collect()} == expected

    found = defaultdict(list)
    for building, locality in meeting(rows("buildings"), areas(rows, "locality")):
        found[locality["id"]].append(area(building))
    expected = {a["id"]: (len(found[a["id"]]), pytest.approx(sum(found[a["id"]]))) for a in areas(rows, "locality")}
    assert {r.locality_id: (r.buildings, r.footprint_m2) for r in SQ.building_footprint_by_locality(spark, small).collect()} == expected


def test_heights_per_county(spark, small, rows):
    tall = [r for r in rows("buildings") if r["height"] is not None and r["height"] == r["height"]]
    found = defaultdict(list)
    for building, county in meeting(tall, areas(rows, "county")):
        found[county["id"]].append(building["height"])
    expected = {}
    for county in areas(rows, "county"):
        heights = sorted(found[county["id"]])
        expected[county["id"]] = (len(heights), heights[(len(heights) - 1) // 2], heights[-1]) if heights else (0, None, None)
    assert {r.county_id: (r.with_height, r.median_height, r.max_height) for r in SQ.county_height_profile(spark, small).collect()} == expected


def test_address_rollup_and_strays(spark, small, rows):
    county_of = {}
    for address, county in meeting(rows("addresses"), areas(rows, "county")):
        county_of[id(address)] = min(county_of.get(id(address), county), county, key=lambda c: c["id"])
    expected = Counter({("all", None, None, None): len(rows("addresses"))})
    for c in county_of.values():
        for key in (("county", c["country"], c["region"], c["id"]), ("region", c["country"], c["region"], None), ("country", c["country"], None, None)):
            expected[key] += 1
    assert {tuple(r)[:4]: r.addresses for r in SQ.division_hierarchy_rollup(spark, small).collect()} == expected
    inside = {id(a) for a, _ in meeting(rows("addresses"), areas(rows, "country"))}
    expected = sorted(r["id"] for r in rows("addresses") if id(r) not in inside)
    assert sorted(r.id for r in SQ.addresses_outside_countries(spark, small).collect()) == expected and expected


def test_parts_without_their_building(spark, small, rows):
    buildings = {r["id"]: r for r in rows("buildings")}
    expected = {}
    for part in rows("building_parts"):
        building = buildings.get(part["building_id"])
        if building is None:
            expected[part["id"]] = "missing_building"
        elif not meeting([part], [building]):
            expected[part["id"]] = "outside_building"
    assert {r.part_id: r.problem for r in SQ.orphan_building_parts(spark, small).collect()} == expected and expected


def test_places_in_the_catchments_of_sites(spark, small, rows):
    expected = Counter()
    boxes = [(p["id"], p["bbox"]) for p in rows("places") if p["bbox"] is not None]
    for site in rows("user_sites"):
        try:
            srid, geom = G.parse_wkt(site["wkt"])
        except G.GeometryError:
            continue
        if srid not in (None, 4326) or (env := G.envelope(geom)) is None:
            continue
        radius = site["radius_m"] if site["radius_m"] is not None else 1609.34
        x0, y0, x1, y1 = map(np.float32, catchment_box((env[0], env[2], env[1], env[3]), radius))
        for place, b in boxes:
            if b["xmax"] >= x0 and b["xmin"] <= x1 and b["ymax"] >= y0 and b["ymin"] <= y1:
                expected[site["site_id"], place] += 1
    assert Counter((r.site_id, r.place_id) for r in SQ.sites_catchment_places(spark, small).collect()) == expected and expected


def test_repeated_ids_and_boxes(spark, small, rows):
    by_id = defaultdict(list)
    for r in rows("places"):
        by_id[r["id"]].append(r)
    plain = lambda r: repr([(k, v) for k, v in r.items() if k not in ("decoded", "shape")])
    expected = {i: (len(rs), len({r["version"] for r in rs}), max(r["version"] for r in rs), len(rs) - len(set(map(plain, rs))))
                for i, rs in by_id.items() if len(rs) > 1}
    assert {r.id: tuple(r)[1:] for r in AQ.duplicate_feature_ids(spark, small).collect()} == expected and expected
    expected = {}
    for r in rows("buildings"):
        box = r["bbox"]
        if r["decoded"] is None:
            expected[r["id"]] = "unreadable"
        elif box is None or None in box.values():
            expected[r["id"]] = "missing_bbox"
        elif any(abs(box[k] - v) > 1e-5 for k, v in zip(("xmin", "xmax", "ymin", "ymax"), r["shape"].env)):
            expected[r["id"]] = "mismatch"
    assert {r.id: r.status for r in GQ.bbox_consistency_audit(spark, small).collect()} == expected and expected


def test_approximate_statistics(spark, small, rows):
    got = {r.type: r for r in AQ.approx_distinct_ids(spark, small).collect()}
    for name, type_ in (("places", "place"), ("addresses", "address")):
        ids = [r["id"] for r in rows(name)]
        assert got[type_].rows == len(ids) and got[type_].approx_ids == pytest.approx(len(set(ids)), rel=0.05)
    heights = defaultdict(list)
    for r in rows("buildings"):
        if r["height"] is not None and r["height"] == r["height"]:
            heights[r["class"]].append(r["height"])
    for r in AQ.approx_height_quantiles(spark, small).collect():
        own = np.array(heights.pop(r["class"]))
        assert r.heights == len(own)
        for q, v in ((0.5, r.median_height), (0.9, r.p90_height)):
            assert v in own and (own < v).mean() <= q + 0.01 and (own <= v).mean() >= q - 0.01
    assert not heights


def test_relocated_addresses(spark, small, rows):
    places = [{r["id"]: tuple(r["decoded"][1]) for r in rows(name) if r["decoded"] is not None and r["decoded"][0] == G.POINT and r["decoded"][1] is not None}
              for name in ("addresses", "addresses_next")]
    distance = lambda a, b: G.length_sphere((G.LINESTRING, np.array([a, b])))
    expected = {i: (pytest.approx(distance(a, places[1][i]), rel=1e-6), *a, *places[1][i])
                for i, a in places[0].items() if i in places[1] and distance(a, places[1][i]) > 50}
    assert {r.address_id: tuple(r)[1:] for r in AD.address_relocation(spark, small).collect()} == expected and expected
    same = read_table(spark, small, "addresses")
    assert AD.relocated_points(same, same, 0.0).count() == 0


def test_rounded_heights_and_rejected_sites(spark, small, rows):
    kept = {r["id"]: r["height"] for r in rows("buildings")}
    got = XJ.extract_height_rounding(spark, small).collect()
    assert got and all(r.raw_height == kept[r.id] and r.height == np.round(r.raw_height) for r in got if r.raw_height == r.raw_height)
    readable = {r.site_id for r in GQ.ingest_sites(spark, small, "sites_for_test").collect()}
    rejected = {r.site_id: r.reason for r in spark.table("sites_for_test_rejected").collect()}
    assert readable | rejected.keys() == {r["site_id"] for r in rows("user_sites")} and not readable & rejected.keys()
    assert rejected and all(rejected.values())


def test_writer_options_reach_the_files(spark, small, scratch):
    got = XJ.write_with_options(spark, small, scratch, {"compression": "zstd", "row_group_rows": 500, "rows_per_file": 900})
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{scratch}/theme=*/type=*/*.parquet")]
    assert got.count() == sum(f.num_rows for f in files) and len(files) > 2
    groups = [f.row_group(g) for f in files for g in range(f.num_row_groups)]
    assert max(f.num_rows for f in files) <= 900 and max(g.num_rows for g in groups) <= 500
    assert {g.column(0).compression for g in groups} == {"ZSTD"}


def test_source_files_and_adopted_tables(spark, small, scratch):
    places = read_table(spark, small, "places")
    write_extract(places.repartition(3), scratch)
    got = open_release(spark, scratch, "place", filename=True, hive_partitioning=False)
    assert got.columns == [c for c in places.columns if c not in ("theme", "type")] + ["filename"]
    counts = {os.path.basename(r.filename): r["count"] for r in got.groupBy("filename").count().collect()}
    assert counts == {os.path.basename(f): pq.ParquetFile(f).metadata.num_rows for f in glob.glob(f"{scratch}/theme=places/type=place/*.parquet")}
    adopted = AQ.adopt_buildings_view(spark, small)
    assert read_tag(adopted) == ("buildings", "building")
    plain = lambda df: sorted((r.id, r.height if r.height is not None else -1) for r in df.select("id", "height").collect())
    assert plain(adopted) == plain(read_table(spark, small, "buildings"))
    assert {(r.theme, r.type) for r in adopted.collect()} == {("buildings", "building")}
