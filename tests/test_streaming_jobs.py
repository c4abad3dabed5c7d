"""Streaming jobs: restarts lose and repeat nothing, results equal the batch jobs."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from mapframes.operators.filters import filter_bbox
from mapframes.plans.attribute_queries import CITY_WINDOW, latest_rows
from mapframes.sources.catalog import read_table
from mapframes.streaming import jobs


def _split(spark, df, scratch, pieces=4):
    staging = os.path.join(scratch, "staging")
    df.repartition(pieces).write.parquet(staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))


def _arrive(files, inbox):
    os.makedirs(inbox, exist_ok=True)
    for f in files:
        shutil.move(f, os.path.join(inbox, os.path.basename(f)))


def test_window_extract_survives_restart(spark, small, scratch):
    buildings = read_table(spark, small, "buildings")
    files = _split(spark, buildings, scratch)
    inbox, out, ckpt = (os.path.join(scratch, n) for n in ("inbox", "out", "ckpt"))
    _arrive(files[:2], inbox)
    jobs.stream_window_extract(spark, inbox, buildings.schema, CITY_WINDOW, out, ckpt)
    jobs.stream_window_extract(spark, inbox, buildings.schema, CITY_WINDOW, out, ckpt)
    _arrive(files[2:], inbox)
    jobs.stream_window_extract(spark, inbox, buildings.schema, CITY_WINDOW, out, ckpt)
    got = sorted(r.id for r in jobs.read_deliveries(spark, out, buildings.schema).collect())
    assert got == sorted(r.id for r in filter_bbox(buildings, CITY_WINDOW).collect())


def test_files_with_other_columns_are_set_aside(spark, small, scratch):
    buildings = read_table(spark, small, "buildings").limit(40)
    inbox, out, ckpt = (os.path.join(scratch, n) for n in ("inbox", "out", "ckpt"))
    run = lambda: jobs.stream_deliveries(spark, inbox, buildings.schema, out, ckpt)
    buildings.write.parquet(f"{inbox}/fitting")
    run()
    # Made up for the test: a supplier that drops one column and retypes another.
    buildings.drop("bbox").withColumn("version", F.col("version").cast("string")).write.parquet(f"{inbox}/other")
    buildings.limit(10).select(*reversed(buildings.columns)).write.mode("append").parquet(f"{inbox}/fitting")
    run()
    run()
    accounts = {r.delivery: tuple(r)[1:] for r in jobs.delivery_accounts(spark, out).collect()}
    assert accounts == {"fitting": (50, 0, [], []), "other": (0, 40, ["bbox"], ["version"])}
    assert jobs.read_deliveries(spark, out, buildings.schema).count() == 50


def test_latest_places_ignores_late_stale_rows(spark, small, scratch):
    places = read_table(spark, small, "places")
    files = _split(spark, places, scratch)
    inbox, out, ckpt = (os.path.join(scratch, n) for n in ("inbox", "out", "ckpt"))
    _arrive(list(reversed(files))[:2], inbox)
    jobs.stream_latest_places(spark, inbox, places.schema, out, ckpt)
    _arrive(list(reversed(files))[2:], inbox)
    jobs.stream_latest_places(spark, inbox, places.schema, out, ckpt)
    got = jobs.read_latest_places(spark, out, places.schema)
    expected = latest_rows(places)
    key = ["id", "version", "update_time"]
    assert sorted(tuple(r) for r in got.select(*key).collect()) == sorted(
        tuple(r) for r in expected.select(*key).collect()
    )
    assert got.count() == places.select("id").distinct().count()


def test_a_failed_upsert_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    schema = "id string, version int, update_time timestamp"
    rows = lambda *r: spark.createDataFrame([(i, v, None) for i, v in r], schema)
    inbox, out, ckpt = (os.path.join(scratch, n) for n in ("inbox", "out", "ckpt"))
    run = lambda: jobs.stream_latest_places(spark, inbox, rows().schema, out, ckpt)
    table = lambda: sorted((r.id, r.version) for r in jobs.read_latest_places(spark, out, rows().schema).collect())
    rows(("a", 1), ("b", 5), ("c", 1)).write.parquet(inbox)
    run()
    rows(("a", 2), ("b", 4), ("d", 1)).write.mode("append").parquet(inbox)
    # Made to fail for this test once the rows are written, before they count.
    kept = jobs._bucket_versions
    monkeypatch.setattr(jobs, "_bucket_versions", lambda *a: {None: "no number", **kept(*a)})
    with pytest.raises(Exception):
        run()
    monkeypatch.undo()
    assert table() == [("a", 1), ("b", 5), ("c", 1)]
    run()
    run()
    assert table() == [("a", 2), ("b", 5), ("c", 1), ("d", 1)]


def test_county_counts_match_batch_assignment(spark, small, scratch):
    from mapframes.plans.spatial_queries import address_county_assignment, counties

    addresses = read_table(spark, small, "addresses")
    files = _split(spark, addresses, scratch)
    inbox, out, ckpt = (os.path.join(scratch, n) for n in ("inbox", "out", "ckpt"))
    cs = counties(spark, small)
    _arrive(files[:1], inbox)
    jobs.stream_county_address_counts(spark, inbox, addresses.schema, cs, out, ckpt)
    _arrive(files[1:], inbox)
    jobs.stream_county_address_counts(spark, inbox, addresses.schema, cs, out, ckpt)
    got = {r.county_id: r.addresses for r in jobs.read_county_counts(spark, out).collect()}
    batch = address_county_assignment(spark, small).where(F.col("county_id").isNotNull())
    expected = {r.county_id: r["count"] for r in batch.groupBy("county_id").count().collect()}
    assert got == expected
