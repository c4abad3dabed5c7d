"""Nearest neighbour joins of positions on the sphere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapframes.operators.measures import catchment_columns, great_circle_m
from mapframes.sinks.extract import materialize, temporary_tables

#: Sides of the grid cells, in degrees: from about 27 m to the whole earth.
CELL_SIDES = [4.0**k for k in range(-6, 6)]
#: A site is compared with the places themselves once its cells hold no more than so many.
MOST_PLACES = 64
_HALF = CELL_SIDES[-1] / 2
_CELL = ("level", "cx", "cy")


def _side(level: Column) -> Column:
    return F.pow(F.lit(4.0), level) * CELL_SIDES[0]


def _cells(x: Column, y: Column, levels=range(len(CELL_SIDES))) -> Column:
    """The cell of every size that holds a position."""
    return F.inline(F.array(*[
        F.struct(F.lit(n).alias("level"), F.floor((x + _HALF) / CELL_SIDES[n]).alias("cx"), F.floor((y + _HALF) / CELL_SIDES[n]).alias("cy"))
        for n in levels]))


def _metres_to_cell(x: Column, y: Column) -> Column:
    """Distance from a position to the nearest point of the row's cell.

    That point lies straight north or south, or on the cell's western or eastern side: there, where the
    side comes closest, or at an end.
    """
    border = lambda n, most: F.least(F.lit(most), F.greatest(F.lit(-most), n * _side(F.col("level")) - _HALF))
    west, east = border(F.col("cx"), 180.0), border(F.col("cx") + 1, 180.0)
    south, north = border(F.col("cy"), 90.0), border(F.col("cy") + 1, 90.0)
    nearest = [great_circle_m(x, y, x, F.least(north, F.greatest(south, y)))]
    nearest[0] = F.when((west <= x) & (x <= east), nearest[0])
    for edge in (west, east):
        foot = F.degrees(F.atan2(F.sin(F.radians(y)), F.cos(F.radians(y)) * F.cos(F.radians(edge - x))))
        nearest += [great_circle_m(x, y, edge, lat) for lat in (south, north, F.least(north, F.greatest(south, foot)))]
    return F.least(*nearest)


def nearest_places(sites: DataFrame, places: DataFrame, key: str) -> DataFrame:
    """For every site, the place nearest to it and ``distance_m``.

    Both sides have a position ``x``, ``y`` in degrees; rows without one are left
    out. ``key`` tells the sites apart. Among equally near places the smallest row
    by ``places``' other columns, in their order, is taken. Returns ``key``, these
    columns and ``distance_m``; without any place, the result is empty.

    Places are counted in cells of several sizes, each with one of its places. A
    site starts with the few cells around it that can hold its nearest place. As
    long as these hold many places, it goes on to the smaller cells in them, and
    leaves out those that begin farther away than a place already known. So a
    site meets few places however they crowd. Places at the same position count as one.
    """
    x, y, sx, sy = (F.col(c) for c in ("x", "y", "site_x", "site_y"))
    carried = [c for c in places.columns if c not in ("x", "y")]
    placed = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    with temporary_tables(sites.sparkSession) as keep:
        spots = materialize(places.where(placed).groupBy("x", "y").agg(F.min(F.struct(*carried)).alias("place")), "spots")
        sites = materialize(sites.where(placed).select(F.col(key).alias("site"), x.alias("site_x"), y.alias("site_y")), "sites")
        cells = materialize(spots.select("x", "y", _cells(x, y)).groupBy(*_CELL).agg(
            F.count("*").alias("places"), F.min(F.struct("x", "y")).alias("known")), "cells")
        to_known = great_circle_m(sx, sy, F.col("known.x"), F.col("known.y"))

        shared = sites.select("*", _cells(sx, sy)).join(cells, list(_CELL)).groupBy("site", "site_x", "site_y").agg(F.min(to_known).alias("reach"))
        # A little more than the distance, so that rounding leaves no place out.
        x0, y0, x1, y1 = catchment_columns(sx, sy, sx, sy, F.col("reach") * (1 + 1e-9) + 0.01)
        level = F.ceil(F.log2(F.greatest(x1 - x0, y1 - y0) / 4 / CELL_SIDES[0]) / 2)
        around = shared.withColumn("level", F.greatest(F.lit(0), F.least(F.lit(len(CELL_SIDES) - 1), level)).cast("int"))
        number = lambda v: F.floor((v + _HALF) / _side(F.col("level")))
        around = around.withColumn("cx", F.explode(F.sequence(number(x0), number(x1)))).withColumn("cy", F.explode(F.sequence(number(y0), number(y1))))
        near = around.join(cells, list(_CELL))

        final = []
        of_site = Window.partitionBy("site", "site_x", "site_y")
        while True:
            near = near.withColumn("reach", F.least("reach", F.min(to_known).over(of_site)))
            near = near.where(_metres_to_cell(sx, sy) <= F.col("reach") * (1 + 1e-9) + 0.01)
            crowded = (F.sum("places").over(of_site) > MOST_PLACES) & (F.col("level") > 0)
            near = materialize(near.withColumn("crowded", crowded).select("site", "site_x", "site_y", "reach", *_CELL, "crowded"), "near")
            final.append(near.where("not crowded"))
            near = near.where("crowded")
            if near.isEmpty():
                break
            inner = cells.select((F.col("level") + 1).alias("level"), F.floor(F.col("cx") / 4).alias("cx"), F.floor(F.col("cy") / 4).alias("cy"),
                                 F.struct(*_CELL).alias("inner"), "places", "known")
            near = near.join(inner, list(_CELL)).select("site", "site_x", "site_y", "reach", "inner.*", "places", "known")

        final = reduce(DataFrame.unionAll, final)
        levels = sorted(r[0] for r in final.select("level").distinct().collect()) or [0]
        met = final.join(spots.select("*", _cells(x, y, levels)), list(_CELL))
        best = met.groupBy("site").agg(F.min(F.struct(great_circle_m(sx, sy, x, y).alias("distance_m"), "place")).alias("best"))
        return keep(best.select(F.col("site").alias(key), "best.place.*", "best.distance_m"), "nearest")
