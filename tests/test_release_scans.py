"""Scans of releases whose types and files differ in columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mapframes.sources.release import open_release, scan_theme


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def mixed(spark, scratch):
    """A type whose files hold different number types and columns, written alternately."""
    folder = f"{scratch}/theme=buildings/type=building"
    whole = spark.createDataFrame([("a", 1, 3, (1, 2.5))], "id string, version int, floors int, size struct<w:int,h:double>")
    large = spark.createDataFrame([("b", 2**40, 2.5, (2**35, "x"))], "id string, version bigint, floors double, size struct<w:bigint,unit:string>")
    for n, table in enumerate([whole, large, whole, large]):
        table.coalesce(1).withColumn("id", F.concat("id", F.lit(n))).write.mode("append").parquet(folder)
    return scratch


def test_number_types_are_widened(spark, mixed):
    got = open_release(spark, mixed, "building", union_by_name=True)
    assert {f.name: f.dataType.simpleString() for f in got.schema} == {
        "id": "string", "version": "bigint", "floors": "double", "size": "struct<w:bigint,h:double,unit:string>", "theme": "string", "type": "string"} or \
        got.schema["size"].dataType.simpleString() == "struct<w:bigint,unit:string,h:double>"
    flat = got.select("id", "version", "floors", "size.w", F.coalesce("size.h", F.lit(-1.0)), F.coalesce("size.unit", F.lit("-")), "type")
    assert _rows(flat) == [("a0", 1, 3.0, 1, 2.5, "-", "building"), ("a2", 1, 3.0, 1, 2.5, "-", "building"),
                           ("b1", 2**40, 2.5, 2**35, -1.0, "x", "building"), ("b3", 2**40, 2.5, 2**35, -1.0, "x", "building")]
    assert got.where("version = 1").count() == 2
    files = {os.path.basename(r.filename) for r in open_release(spark, mixed, "building", union_by_name=True, filename=True).collect()}
    assert len(files) == 4


def test_text_beside_numbers_is_an_error(spark, mixed):
    spark.createDataFrame([("c", "seven")], "id string, version string").write.mode("append").parquet(f"{mixed}/theme=buildings/type=building")
    with pytest.raises(TypeError, match="column 'version' is .* in some files and .* in others"):
        open_release(spark, mixed, "building", union_by_name=True)


def test_types_of_a_theme_are_aligned(spark, scratch):
    places = spark.createDataFrame([("p", 1)], "id string, version int")
    parts = spark.createDataFrame([("q", 2**40, 7)], "id string, version bigint, level int")
    for type_, table in (("building", places), ("building_part", parts)):
        for _ in range(3):
            table.coalesce(1).write.mode("append").parquet(f"{scratch}/theme=buildings/type={type_}")
    theme = scan_theme(spark, scratch, "buildings")
    assert theme.columns == ["id", "version", "theme", "type", "level"]
    assert _rows(theme.select("id", "version", F.coalesce("level", F.lit(0)), "type")) == [("p", 1, 0, "building")] * 3 + [("q", 2**40, 7, "building_part")] * 3
    assert scan_theme(spark, scratch, "buildings").where("type = 'building'").count() == 3


def test_opening_a_theme_reads_one_footer_of_each_type(spark, scratch):
    folder = f"{scratch}/theme=places/type=place"
    spark.range(3).repartition(3).write.parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    for name in files[1:]:
        # Made unreadable for this test, with the checksum that goes with the file.
        with open(f"{folder}/{name}", "wb") as f:
            f.write(b"not a Parquet file")
    assert scan_theme(spark, scratch, "places").columns == ["id", "theme", "type"]
    with pytest.raises(Exception):
        open_release(spark, scratch, "*", "places", union_by_name=True)
