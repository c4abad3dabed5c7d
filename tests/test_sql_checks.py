"""Jobs whose result SQL can state, checked against DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from mapframes.plans import addresses
from mapframes.plans import attribute_queries as AQ

TABLES = ["places", "buildings", "building_parts", "segments", "connectors", "addresses", "divisions",
          "division_areas"]

CASES = [
    (AQ.mountain_places, AQ.MOUNTAIN_PLACES_SQL),
    (AQ.filter_attributes, AQ.FILTER_ATTRIBUTES_SQL),
    (AQ.metro_blue_segments, AQ.SEARCH_NAMES_SQL),
    (AQ.derive_columns, AQ.DERIVE_COLUMNS_SQL),
    (AQ.name_search_across_types, AQ.NAME_SEARCH_ACROSS_TYPES_SQL),
    (AQ.attribute_join, AQ.ATTRIBUTE_JOIN_SQL),
    (AQ.building_parts_rollup, AQ.BUILDING_PARTS_ROLLUP_SQL),
    (AQ.segment_connector_integrity, AQ.SEGMENT_CONNECTOR_INTEGRITY_SQL),
    (AQ.count_features, AQ.COUNT_FEATURES_SQL),
    (AQ.extent_by_type, AQ.EXTENT_BY_TYPE_SQL),
    (AQ.places_by_source, AQ.PLACES_BY_SOURCE_SQL),
    (AQ.project_nested, AQ.PROJECT_NESTED_SQL),
    (addresses.address_merge_groups, addresses.ADDRESS_MERGE_GROUPS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


@pytest.mark.parametrize("sf", ["0.001", "0.01"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, sf):
    from conftest import table_dir

    folder = table_dir(sf)
    df = job(spark, folder)
    cols, expected = _duck(folder, sql)
    assert cols == df.columns
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    assert got == want


def test_box_filter_matches_sql(spark):
    from conftest import table_dir

    folder = table_dir("0.01")
    ids = sorted(r.id for r in AQ.filter_bbox_places(spark, folder).collect())
    _, rows = _duck(folder, AQ.FILTER_BBOX_SQL.replace("SELECT *", "SELECT id"))
    assert ids == sorted(r[0] for r in rows)
