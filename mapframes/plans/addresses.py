"""Grouping of address points that state the same address."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapframes.functions import udfs
from mapframes.operators.measures import great_circle_m
from mapframes.operators.nearest import nearest_places
from mapframes.plans.geometry_queries import parsed_sites
from mapframes.sinks.extract import materialize
from mapframes.sources.catalog import read_table

_REQUIRED = ("postcode", "street", "number")


@F.pandas_udf(T.StringType())
def _caseless(texts: pd.Series) -> pd.Series:
    """Texts without case, each accented letter composed; Spark has no function for the latter."""
    return texts.map(lambda t: unicodedata.normalize("NFC", unicodedata.normalize("NFC", t).casefold()), na_action="ignore")


def merge_groups(addresses: DataFrame) -> DataFrame:
    """For each address id, the smallest id that states the same address, and how many ids do.

    Country, postcode, street, number and unit must agree, whatever their case,
    white space and encoding of accents. Blank counts as null, null units are
    equal, and an id without postcode, street or number stays alone. Rows with
    the same id are copies.
    """
    parts = {c: F.regexp_replace(F.coalesce(c, F.lit("")), r"(?U)\s+", "") for c in ("country", *_REQUIRED, "unit")}
    rows = addresses.select("id", *[part.alias(c) for c, part in parts.items()])
    whole = (F.col("postcode") != "") & (F.col("street") != "") & (F.col("number") != "")
    stated = F.when(whole, F.to_json(F.array(*parts)))
    ids = rows.select("id", stated.alias("stated")).groupBy("id").agg(F.min("stated").alias("stated"))
    # Written once, since both the groups and their members read it.
    ids = materialize(ids.select("id", F.coalesce(_caseless("stated"), F.col("id")).alias("stated")), "addresses")
    groups = ids.groupBy("stated").agg(F.min("id").alias("merged_id"), F.count("*").alias("members"))
    return ids.join(groups, "stated").select(F.col("id").alias("address_id"), "merged_id", "members")


def address_merge_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Merge groups of all address points."""
    return merge_groups(read_table(spark, tables, "addresses"))


def site_reverse_geocode(spark: SparkSession, tables: str) -> DataFrame:
    """The address nearest to the middle of each readable user site, and its distance."""
    sites, _ = parsed_sites(spark, tables)
    middles = sites.select("site_id", ((F.col("bbox.xmin") + F.col("bbox.xmax")) / 2).alias("x"), ((F.col("bbox.ymin") + F.col("bbox.ymax")) / 2).alias("y"))
    addresses = read_table(spark, tables, "addresses").select(
        F.col("id").alias("address_id"), "number", "street", "postcode", udfs.point_xy("geometry").alias("p"))
    return nearest_places(middles, addresses.select("address_id", "number", "street", "postcode", "p.x", "p.y"), "site_id")


def relocated_points(earlier: DataFrame, later: DataFrame, metres: float) -> DataFrame:
    """Ids whose point lies more than ``metres`` apart in two releases: ``id``, ``moved_m`` and both positions.

    Rows with the same id in one release are copies. Ids that one release lacks, or has no readable point for, are left out.
    """
    def places(release: DataFrame, prefix: str) -> DataFrame:
        placed = release.select("id", udfs.point_xy("geometry").alias("p")).where("p.x is not null and p.y is not null")
        # The smallest point, so that copies count once whatever their order.
        return placed.groupBy("id").agg(F.min(F.struct("p.x", "p.y")).alias("p")).select(
            "id", F.col("p.x").alias(f"{prefix}_lon"), F.col("p.y").alias(f"{prefix}_lat"))

    both = places(earlier, "old").join(places(later, "new"), "id")
    moved = great_circle_m(*(F.col(c) for c in ("old_lon", "old_lat", "new_lon", "new_lat")))
    return both.select("id", moved.alias("moved_m"), "old_lon", "old_lat", "new_lon", "new_lat").where(F.col("moved_m") > metres)


def address_relocation(spark: SparkSession, tables: str, metres: float = 50.0) -> DataFrame:
    """Addresses that moved by more than 50 m from this release to the next, to review before an upgrade."""
    return relocated_points(*(read_table(spark, tables, t) for t in ("addresses", "addresses_next")), metres).withColumnRenamed("id", "address_id")


ADDRESS_MERGE_GROUPS_SQL = r"""
WITH texts AS (
    UNPIVOT (SELECT DISTINCT id, country, postcode, street, number, unit FROM addresses)
    ON country, postcode, street, number, unit INTO NAME part VALUE text
), plain AS (
    SELECT id, part, nfc_normalize(lower(regexp_replace(text, '[\s\pZ]+', '', 'g'))) AS text FROM texts
), keyed AS (
    SELECT id, list([part, text] ORDER BY part) FILTER (text <> '') AS parts,
           count(*) FILTER (text <> '' AND part IN ('postcode', 'street', 'number')) = 3 AS whole
    FROM plain GROUP BY id
), stated AS (
    SELECT id, CASE WHEN whole THEN parts ELSE [['id', id]] END AS parts FROM keyed
)
SELECT id AS address_id, min(id) OVER (PARTITION BY parts) AS merged_id, count(*) OVER (PARTITION BY parts) AS members
FROM stated
"""
