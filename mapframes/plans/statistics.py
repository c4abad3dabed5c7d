"""Statistics over a whole release: network lengths, building density, population of buildings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapframes.functions import udfs
from mapframes.operators import spatial
from mapframes.sinks.extract import materialize
from mapframes.sources.catalog import read_table

#: Cells of the density grid along one degree.
CELLS_PER_DEGREE = 32

#: Buildings of less area than this, in square metres, have an outline that crosses itself.
SMALLEST_FOOTPRINT_M2 = 1.0


def length_by_class(segments: DataFrame) -> DataFrame:
    """Segments and their total great-circle length per subtype and class; a null class is a group."""
    return segments.select("subtype", "class", udfs.length_m("geometry").alias("length")).groupBy("subtype", "class").agg(
        F.count("*").alias("segments"), F.sum("length").alias("length_m"))


def segment_length_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Length of the road, rail and water network by kind."""
    return length_by_class(read_table(spark, tables, "segments"))


def density_grid(buildings: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """Buildings and their footprint per grid cell, each building in the cell of its envelope's middle.

    Coarser maps are sums of these cells. Buildings without usable geometry
    share one row whose cell is null.
    """
    placed = buildings.select(udfs.footprint("geometry").alias("f"))
    cell = lambda axis: F.floor(F.col(f"f.{axis}") * cells_per_degree).alias(f"cell_{axis}")
    area = F.when(F.col("area_m2") >= SMALLEST_FOOTPRINT_M2, F.col("area_m2"))
    return placed.select(cell("x"), cell("y"), "f.area_m2").groupBy("cell_x", "cell_y").agg(
        F.count("*").alias("buildings"), F.coalesce(F.sum(area), F.lit(0.0)).alias("footprint_m2"))


def building_density_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Density of all buildings in cells of 1/32 degree."""
    return density_grid(read_table(spark, tables, "buildings"))


def spread_population(homes: DataFrame, areas: DataFrame) -> DataFrame:
    """Share each area's population among its homes in proportion to their floor space.

    ``homes`` has ``id``, ``geometry`` and ``num_floors`` (null or below 1
    counts as 1); ``areas`` has ``county_id``, ``population`` and ``geometry``.
    A home belongs to the area that the middle of its envelope meets, the
    smallest ``county_id`` on ties. Homes outside all areas are left out.
    """
    placed = homes.select("id", "num_floors", udfs.footprint("geometry").alias("f")).select(
        "id", F.col("f.middle").alias("geometry"),
        (F.col("f.area_m2") * F.greatest(F.coalesce("num_floors", F.lit(1)), F.lit(1))).alias("floor_space"), "f.area_m2")
    placed = placed.where(F.col("area_m2") >= SMALLEST_FOOTPRINT_M2).drop("area_m2")
    located = spatial.assign_first(placed, areas, "county_id", []).where("county_id is not null")
    # Written once, since both the totals and the shares read it.
    located = materialize(located.select("id", "county_id", "floor_space"), "homes")
    totals = located.groupBy("county_id").agg(F.sum("floor_space").alias("total"))
    density = totals.join(areas.select("county_id", "population"), "county_id").select(
        "county_id", (F.col("population") / F.col("total")).alias("density"))
    return located.join(density, "county_id").select("id", "county_id", (F.col("density") * F.col("floor_space")).alias("population"))


def building_population_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Population of each residential building, from that of its county."""
    divisions = read_table(spark, tables, "divisions").select(F.col("id").alias("division_id"), "population")
    areas = read_table(spark, tables, "division_areas").where("subtype = 'county' and class = 'land'")
    areas = areas.select(F.col("id").alias("county_id"), "division_id", "geometry").join(divisions, "division_id", "left")
    return spread_population(read_table(spark, tables, "buildings").where("subtype = 'residential'"), areas)
