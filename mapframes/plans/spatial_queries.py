"""Spatial reports over a folder of feature tables.

Masks (counties, localities, regions, user sites) are sized with one
aggregate and then either broadcast to executors or grid-partitioned, as
chosen by ``mapframes.operators.spatial``; the large feature tables are
streamed past them and never shuffled when the mask is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapframes.functions import udfs
from mapframes.operators import spatial
from mapframes.operators.filters import filter_bbox, filter_geometry, search_names
from mapframes.operators.measures import (
    ONE_MILE_M,
    TEN_MILES_M,
    catchment_columns,
    catchment_windows,
    envelope_of,
    lower_median_by,
    union_agg,
)
from mapframes.operators.overlaps import overlap_areas
from mapframes.plans.geometry_queries import parsed_sites
from mapframes.sources.catalog import read_table

# Literal masks of the geometry filter: a square in the dense city and a line.
CITY_SQUARE_WKT = "POLYGON((-34.1 35.9, -33.9 35.9, -33.9 36.1, -34.1 36.1, -34.1 35.9))"
SHORT_LINE_WKT = "LINESTRING(-30 33, -29.5 33.5)"


def _areas(spark: SparkSession, tables: str, subtype: str, land_only: bool = True, region: str | None = None):
    da = read_table(spark, tables, "division_areas").where(F.col("subtype") == subtype)
    if land_only:
        da = da.where(F.col("class") == "land")
    if region is not None:
        da = da.where(F.col("region") == region)
    return da


def counties(spark: SparkSession, tables: str, region: str | None = None) -> DataFrame:
    """Land county outlines, optionally of one region."""
    return _areas(spark, tables, "county", True, region)


# ---------------------------------------------------------------- filters and semi joins


def buildings_meeting_literals(spark: SparkSession, tables: str) -> DataFrame:
    """Buildings meeting a city square or a short line: box test, then exact test."""
    return filter_geometry(read_table(spark, tables, "buildings"), [CITY_SQUARE_WKT, SHORT_LINE_WKT])


def buildings_in_localities(spark: SparkSession, tables: str, strategy: str | None = None) -> DataFrame:
    """Buildings meeting any locality outline, each once, columns unchanged."""
    mask = _areas(spark, tables, "locality", land_only=False)
    return spatial.spatial_semi_join(read_table(spark, tables, "buildings"), mask, strategy=strategy)


def neighbourhoods_in_counties(spark: SparkSession, tables: str, region: str = "XB-02", mask_form: str = "table",
                               strategy: str | None = None) -> DataFrame:
    """Neighbourhood points meeting any land county of a region.

    ``mask_form`` is 'table' (a DataFrame), 'view' (a registered name) or
    'literal' (the counties' WKB passed as literal geometries); all three give
    the same rows.
    """
    divisions = read_table(spark, tables, "divisions").where(F.col("subtype") == "neighborhood")
    mask = counties(spark, tables, region)
    if mask_form == "table":
        kept = spatial.spatial_semi_join(divisions, mask, strategy=strategy)
    elif mask_form == "view":
        mask.createOrReplaceTempView("county_mask")
        kept = spatial.spatial_semi_join(divisions, "county_mask", strategy=strategy)
    elif mask_form == "literal":
        wkbs = [bytes(r[0]) for r in mask.select("geometry").where(F.col("geometry").isNotNull()).collect()]
        readable = [w for w in wkbs if udfs.G.try_decode_wkb(w) is not None]
        kept = filter_geometry(divisions, readable) if readable else divisions.where(F.lit(False))
    else:
        raise ValueError(f"unknown mask form '{mask_form}'")
    return kept.select("id", F.col("names.primary").alias("primary"), "parent_division_id", "geometry")


def addresses_outside_countries(spark: SparkSession, tables: str) -> DataFrame:
    """Address points meeting no land country outline (spatial anti join)."""
    countries = _areas(spark, tables, "country")
    addresses = read_table(spark, tables, "addresses")
    out = spatial.spatial_anti_join(addresses, countries)
    xy = udfs.point_xy("geometry")
    return out.select("id", "country", "postcode", xy["x"].alias("x"), xy["y"].alias("y"))


# ---------------------------------------------------------------- pair joins


def places_in_counties(spark: SparkSession, tables: str, strategy: str | None = None) -> DataFrame:
    """Every (place, land county) pair whose geometries meet, with both sides' attributes."""
    places = read_table(spark, tables, "places").select(
        F.col("id").alias("place_id"),
        F.col("names.primary").alias("place_name"),
        F.col("categories.primary").alias("category"),
        F.col("geometry").alias("place_geometry"),
    )
    cs = counties(spark, tables).select(
        F.col("id").alias("county_id"),
        "division_id",
        F.col("names.primary").alias("county_name"),
        "region",
        F.col("geometry").alias("county_geometry"),
    )
    pairs = spatial.spatial_join(places, cs, "place_geometry", "county_geometry", strategy=strategy)
    return pairs.select("place_id", "place_name", "category", "county_id", "division_id", "county_name", "region")


def sites_with_buildings(spark: SparkSession, tables: str, strategy: str | None = None) -> DataFrame:
    """Every readable user site with each building it meets, or once with nulls."""
    sites, _ = parsed_sites(spark, tables)
    s = sites.select("site_id", "label", F.col("geometry").alias("site_geometry"))
    b = read_table(spark, tables, "buildings").select(
        F.col("id").alias("building_id"), F.col("class").alias("building_class"),
        F.col("geometry").alias("building_geometry"),
    )
    pairs = spatial.spatial_join(s, b, "site_geometry", "building_geometry", how="left", build="left",
                                 strategy=strategy)
    return pairs.select("site_id", "label", "building_id", "building_class")


def sites_with_places(spark: SparkSession, tables: str, strategy: str | None = None) -> DataFrame:
    """Every (readable user site, place) pair whose geometries meet."""
    sites, _ = parsed_sites(spark, tables)
    s = sites.select("site_id", "label", F.col("geometry").alias("site_geometry"))
    p = read_table(spark, tables, "places").select(
        F.col("id").alias("place_id"), F.col("names.primary").alias("place_name"),
        F.col("categories.primary").alias("category"), F.col("geometry").alias("place_geometry"),
    )
    pairs = spatial.spatial_join(s, p, "site_geometry", "place_geometry", build="left", strategy=strategy)
    return pairs.select("site_id", "label", "place_id", "place_name", "category")


def site_parse_report(spark: SparkSession, tables: str) -> DataFrame:
    """User site rows that do not parse or carry another SRID, with the reason."""
    _, rejected = parsed_sites(spark, tables)
    return rejected.select("site_id", "label", "wkt", "reason")


def sites_catchment_places(spark: SparkSession, tables: str, default_radius_m: float = ONE_MILE_M) -> DataFrame:
    """For each readable site, the places whose stored box meets its catchment box."""
    sites, _ = parsed_sites(spark, tables)
    radius = F.coalesce(F.col("radius_m"), F.lit(default_radius_m))
    b = F.col("bbox")
    x0, y0, x1, y1 = catchment_columns(b.xmin, b.ymin, b.xmax, b.ymax, radius)
    catch = sites.where(b.isNotNull()).select(
        "site_id",
        F.struct(
            x0.cast("float").alias("xmin"), x1.cast("float").alias("xmax"),
            y0.cast("float").alias("ymin"), y1.cast("float").alias("ymax"),
        ).alias("catchment"),
    )
    places = read_table(spark, tables, "places").select(
        F.col("id").alias("place_id"), F.col("categories.primary").alias("category"), F.col("bbox").alias("pbox")
    )
    pairs = spatial.box_join(places, catch, F.col("pbox"), F.col("catchment"))
    return pairs.select("site_id", "place_id", "category")


# ---------------------------------------------------------------- per-area reports


def places_per_county(spark: SparkSession, tables: str, strategy: str | None = None) -> DataFrame:
    """Places meeting each land county, with distinct ids; counties with none give 0."""
    pairs = places_in_counties(spark, tables, strategy)
    counts = pairs.groupBy("county_id").agg(
        F.count(F.lit(1)).alias("places"), F.countDistinct("place_id").alias("distinct_places")
    )
    cs = counties(spark, tables).select(
        F.col("id").alias("county_id"), F.col("names.primary").alias("county_name"), "region"
    )
    out = cs.join(counts, "county_id", "left")
    return out.select(
        "county_id", "county_name", "region",
        F.coalesce("places", F.lit(0)).alias("places"),
        F.coalesce("distinct_places", F.lit(0)).alias("distinct_places"),
    )


def assign_counties(spark: SparkSession, tables: str, strategy: str | None = None) -> DataFrame:
    """Every address row with the land county it lies in (smallest id on borders)."""
    addresses = read_table(spark, tables, "addresses").select("id", "postcode", "geometry")
    cs = counties(spark, tables).select("id", "region", "country", "geometry")
    cs = cs.select(
        F.col("id").alias("county_id"), F.col("region").alias("county_region"),
        F.col("country").alias("county_country"), "geometry",
    )
    return spatial.assign_first(addresses, cs, "county_id", ["county_region", "county_country"], strategy=strategy)


def address_county_assignment(spark: SparkSession, tables: str, strategy: str | None = None) -> DataFrame:
    """Address id, postcode and the county (and its region) each address lies in."""
    a = assign_counties(spark, tables, strategy)
    return a.select(F.col("id").alias("address_id"), "postcode", "county_id", "county_region")


def division_hierarchy_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Address counts rolled up county -> region -> country -> all in one aggregate."""
    a = assign_counties(spark, tables)
    rolled = a.rollup("county_country", "county_region", "county_id").agg(
        F.count(F.lit(1)).alias("addresses"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, "county").when(F.col("gid") == 1, "region")
        .when(F.col("gid") == 3, "country").otherwise("all")
    )
    out = rolled.select(
        level.alias("level"),
        F.col("county_country").alias("country"),
        F.col("county_region").alias("region"),
        F.col("county_id"),
        "addresses",
    )
    return out.where((F.col("level") == "all") | F.col("country").isNotNull())


def building_footprint_by_locality(spark: SparkSession, tables: str, strategy: str | None = None) -> DataFrame:
    """Per locality: buildings meeting it and their summed spherical area."""
    loc = _areas(spark, tables, "locality", land_only=False).select(
        F.col("id").alias("locality_id"), F.col("names.primary").alias("locality_name"),
        F.col("geometry").alias("locality_geometry"),
    )
    b = read_table(spark, tables, "buildings").select(F.col("geometry").alias("building_geometry"))
    pairs = spatial.spatial_join(b, loc, "building_geometry", "locality_geometry", strategy=strategy)
    pairs = pairs.withColumn("area_m2", udfs.area_m2("building_geometry"))
    agg = pairs.groupBy("locality_id").agg(
        F.count(F.lit(1)).alias("buildings"), F.sum("area_m2").alias("footprint_m2")
    )
    base = loc.select("locality_id", "locality_name")
    out = base.join(agg, "locality_id", "left")
    return out.select(
        "locality_id", "locality_name",
        F.coalesce("buildings", F.lit(0)).alias("buildings"),
        F.coalesce("footprint_m2", F.lit(0.0)).alias("footprint_m2"),
    )


def category_counts_by_region(spark: SparkSession, tables: str, strategy: str | None = None) -> DataFrame:
    """Places per (region, category); a border place counts in each region it meets, and once in a region of several areas."""
    regions = union_agg(_areas(spark, tables, "region"), ["region"]).select("region", F.col("geometry").alias("region_geometry"))
    places = read_table(spark, tables, "places").select(
        F.col("categories.primary").alias("category"), F.col("geometry").alias("place_geometry")
    )
    pairs = spatial.spatial_join(places, regions, "place_geometry", "region_geometry", strategy=strategy)
    return pairs.groupBy("region", "category").agg(F.count(F.lit(1)).alias("places"))


def county_height_profile(spark: SparkSession, tables: str, strategy: str | None = None) -> DataFrame:
    """Per land county: buildings with a height, their lower median and maximum."""
    cs = counties(spark, tables).select(
        F.col("id").alias("county_id"), "region", F.col("geometry").alias("county_geometry")
    )
    b = read_table(spark, tables, "buildings").where(F.col("height").isNotNull() & ~F.isnan("height")).select(
        "height", F.col("geometry").alias("building_geometry")
    )
    pairs = spatial.spatial_join(b, cs.select("county_id", "county_geometry"), "building_geometry",
                                 "county_geometry", strategy=strategy)
    med = lower_median_by(pairs, ["county_id"], "height")
    out = cs.select("county_id", "region").join(med, "county_id", "left")
    return out.select(
        "county_id", "region",
        F.coalesce(F.col("count"), F.lit(0)).alias("with_height"),
        F.col("median").alias("median_height"),
        F.col("max").alias("max_height"),
    )


def county_overlap_check(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of land counties whose areas overlap (sharing a border is fine)."""
    cs = counties(spark, tables).where(udfs.readable("geometry"))
    a = cs.select(F.col("id").alias("county_a"), F.col("region").alias("region_a"), F.col("geometry").alias("ga"))
    b = cs.select(F.col("id").alias("county_b"), F.col("region").alias("region_b"), F.col("geometry").alias("gb"))
    pairs = spatial.spatial_join(a, b, "ga", "gb")
    pairs = pairs.where(F.col("county_a") < F.col("county_b"))
    return pairs.where(udfs.interiors_overlap("ga", "gb")).select("county_a", "county_b", "region_a", "region_b")


def county_overlap_area(spark: SparkSession, tables: str, least_m2: float = 1.0) -> DataFrame:
    """Square metres that each two land counties share, from 1 m2: less is only rounding along their border."""
    areas = overlap_areas(counties(spark, tables).select(F.col("id").alias("county"), "geometry"), "county")
    return areas.where(F.col("overlap_m2") >= least_m2)


def orphan_building_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Building parts whose building is missing or whose shape misses the building."""
    parts = read_table(spark, tables, "building_parts").select(
        F.col("id").alias("part_id"), "building_id", F.col("geometry").alias("pg")
    )
    b = read_table(spark, tables, "buildings").select(F.col("id").alias("bid"), F.col("geometry").alias("bg"))
    j = parts.join(b, parts.building_id == b.bid, "left")
    j = j.withColumn("met", F.when(F.col("bid").isNotNull(), udfs.meets("pg", "bg")))
    per = j.groupBy("part_id", "building_id").agg(
        F.max(F.col("bid").isNotNull()).alias("found"), F.max(F.coalesce("met", F.lit(False))).alias("meets")
    )
    problem = F.when(~F.col("found"), "missing_building").when(~F.col("meets"), "outside_building")
    return per.select("part_id", "building_id", problem.alias("problem")).where(F.col("problem").isNotNull())


# ---------------------------------------------------------------- the vignette


def region_envelope(spark: SparkSession, tables: str, region: str = "XB-02"):
    """Envelope of a region's outlines, from their WKB: one small aggregate."""
    rows = read_table(spark, tables, "division_areas").where(
        (F.col("subtype") == "region") & (F.col("region") == region)
    )
    return envelope_of(rows)


def airports_in_catchment(spark: SparkSession, tables: str, region: str = "XB-02", name: str | None = None,
                          metres: float = TEN_MILES_M) -> DataFrame:
    """Airports whose stored box meets the ten-mile catchment of a region's box.

    The catchment is computed once, on four numbers, before places are scanned.
    """
    places = read_table(spark, tables, "places")
    env = region_envelope(spark, tables, region)
    if env is None:
        return places.where(F.lit(False)).select(
            "id", F.col("names.primary").alias("primary_name"), "confidence", "geometry"
        )
    kept = filter_bbox(places, catchment_windows(env, metres)).where(F.col("categories.primary") == "airport")
    if name is not None:
        kept = kept.where(F.col("names.primary") == name)
    return kept.select("id", F.col("names.primary").alias("primary_name"), "confidence", "geometry")


def venue_buildings_in_region(spark: SparkSession, tables: str, region: str = "XB-02",
                              pattern: str = "Center") -> DataFrame:
    """Named buildings matching a pattern whose stored box meets a region's box."""
    buildings = read_table(spark, tables, "buildings")
    env = region_envelope(spark, tables, region)
    cols = ["id", F.col("names.primary").alias("primary"), "height", "geometry"]
    if env is None:
        return buildings.where(F.lit(False)).select(*cols)
    return search_names(filter_bbox(buildings, env), [pattern]).select(*cols)


def rail_lines_between_landmarks(spark: SparkSession, tables: str, region: str = "XB-02") -> DataFrame:
    """Metro Blue rail segments within a mile of the airport and venue results."""
    landmarks = airports_in_catchment(spark, tables, region).select("geometry").unionByName(
        venue_buildings_in_region(spark, tables, region).select("geometry")
    )
    segments = read_table(spark, tables, "segments")
    cols = ["id", "names", "geometry"]
    env = envelope_of(landmarks)
    if env is None:
        return segments.where(F.lit(False)).select(*cols)
    rail = filter_bbox(segments, catchment_windows(env, ONE_MILE_M)).where(F.col("subtype") == "rail")
    return search_names(rail, ["Metro", "Blue"]).select(*cols)
