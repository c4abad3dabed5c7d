"""Nearest places and road distances against brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from mapframes.functions import geometry as G
from mapframes.functions.geometry import EARTH_RADIUS_M
from mapframes.operators import nearest
from mapframes.operators.nearest import nearest_places
from mapframes.plans.addresses import site_reverse_geocode
from mapframes.plans.network_queries import road_distance_to_hospital
from mapframes.sources.catalog import read_table


def metres(a, b):
    (x1, y1), (x2, y2) = ([math.radians(v) for v in p] for p in (a, b))
    half = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(half))


def test_nearest_places_match_brute_force(spark):
    pick = random.Random(5)
    # A dense town, scattered places, some at the same position, and sites up to the other side of the earth.
    places = [(f"p{i:03}", -34 + pick.gauss(0, 0.01), 36 + pick.gauss(0, 0.01)) for i in range(200)]
    places += [(f"q{i:03}", pick.uniform(-40, -24), pick.uniform(30, 42)) for i in range(60)]
    places += [("twin", *places[0][1:]), ("edge", 179.9, 0.0), ("nowhere", None, 1.0), ("blank", math.nan, math.nan)]
    sites = [(i, pick.uniform(-40, -24), pick.uniform(30, 42)) for i in range(60)]
    sites += [(100, *places[0][1:]), (101, 146.0, -36.0), (102, -179.9, 0.0), (103, 0.0, 90.0), (104, None, None)]
    got = {r.site_id: (r.id, r.distance_m) for r in nearest_places(
        spark.createDataFrame(sites, "site_id long, x double, y double"),
        spark.createDataFrame(places, "id string, x double, y double"), "site_id").collect()}
    usable = [p for p in places if p[1] is not None and not math.isnan(p[1])]
    expected = {}
    for site in sites[:-1]:
        distance, name = min((metres(site[1:], p[1:]), p[0]) for p in usable)
        expected[site[0]] = (name, pytest.approx(distance, abs=1e-3))
    assert got == expected


@pytest.mark.parametrize("far", [0.0005, 3.0])
def test_sites_beside_a_crowd_meet_few_places(spark, monkeypatch, far):
    """Sites just across a cell border from 20,000 places, or far from them, go through the cells step by step."""
    pick = random.Random(8)
    places = [(i, -32 + pick.random() * 0.05, 32 + pick.random() * 0.05) for i in range(20_000)]
    sites = [(i, -32 - far - pick.random() * 0.001, 32 - far + pick.random() * 0.05) for i in range(50)]
    tables, met = {}, []
    kept = nearest.materialize

    def write(df, label):
        tables[label] = kept(df, label)
        if label == "near":
            held = tables["near"].where("not crowded").join(tables["cells"], ["level", "cx", "cy"])
            met.append(held.agg(F.coalesce(F.sum("places"), F.lit(0))).first()[0])
        return tables[label]

    monkeypatch.setattr(nearest, "materialize", write)
    got = {r.site_id: r.distance_m for r in nearest_places(
        spark.createDataFrame(sites, "site_id long, x double, y double"), spark.createDataFrame(places, "id long, x double, y double"), "site_id").collect()}
    assert got == {s[0]: pytest.approx(min(metres(s[1:], p[1:]) for p in places), abs=1e-3) for s in sites}
    assert 0 < sum(met) <= 50 * nearest.MOST_PLACES


def _point(wkb):
    geom = G.try_decode_wkb(wkb)
    return None if geom is None or geom[0] != G.POINT or geom[1] is None else tuple(geom[1].tolist())


def test_addresses_of_sites(spark, small):
    addresses = [(_point(r.geometry), r.id) for r in read_table(spark, small, "addresses").select("id", "geometry").collect()]
    addresses = [(p, i) for p, i in addresses if p]
    sites = {}
    for r in read_table(spark, small, "user_sites").collect():
        try:
            srid, geom = G.parse_wkt(r.wkt or "")
        except (G.GeometryError, ValueError):
            continue
        if srid in (None, 4326) and (e := G.envelope(geom)):
            sites[r.site_id] = ((e[0] + e[1]) / 2, (e[2] + e[3]) / 2)
    got = {r.site_id: (r.address_id, r.distance_m) for r in site_reverse_geocode(spark, small).collect()}
    assert got.keys() == sites.keys() and got
    for site_id, at in sites.items():
        distance, name = min((metres(at, p), i) for p, i in addresses)
        assert got[site_id] == (name, pytest.approx(distance, abs=1e-3))


@pytest.mark.parametrize("block_nodes", [60, 100_000])
def test_road_distances_match_relaxation(spark, small, block_nodes):
    places = {r.id: _point(r.geometry) for r in read_table(spark, small, "connectors").collect()}
    best = dict.fromkeys(places, math.inf)
    for r in read_table(spark, small, "places").where("categories.primary = 'hospital'").collect():
        if at := _point(r.geometry):
            best[min((metres(at, p), i) for i, p in places.items() if p)[1]] = 0.0
    links = []
    for r in read_table(spark, small, "segments").where("subtype = 'road'").collect():
        geom = G.try_decode_wkb(r.geometry)
        if geom is not None:
            length = sum(metres(a, b) for a, b in zip(geom[1], geom[1][1:]))
            stops = sorted((c.at, c.connector_id) for c in r.connectors if c.connector_id in best and c.at is not None)
            links += [(a, b, (t - s) * length) for (s, a), (t, b) in zip(stops, stops[1:])]
    changed = True
    while changed:
        changed = False
        for a, b, step in links + [(b, a, step) for a, b, step in links]:
            if best[a] + step < best[b] - 1e-9:
                best[b], changed = best[a] + step, True
    got = {r.connector_id: r.distance_m for r in road_distance_to_hospital(spark, small, block_nodes).collect()}
    assert got == {i: None if m == math.inf else pytest.approx(m, abs=1e-3) for i, m in best.items()}
    assert any(m not in (0.0, math.inf) for m in best.values())
