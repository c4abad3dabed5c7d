"""How much ground the shapes of a table share with each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapframes.functions import udfs
from mapframes.functions.cover import cut, pack, read_shape
from mapframes.functions.overlay import shared_area
from mapframes.operators.spatial import mask_stats, shape_key, shape_pairs
from mapframes.sinks.extract import materialize, temporary_tables

#: The larger shape of a pair spans about so many cells along an axis.
CELLS_PER_AXIS = 8


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, side, data in zip(*(batch.column(c).to_pylist() for c in ("key", "side", "shape"))):
            rows = [(key, side, x, y, pack(piece)) for (x, y), piece in cut(read_shape(data), side).items()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["key", "side", "x", "y", "piece"])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        side, x, y = (batch.column(c).to_pylist() for c in ("side", "x", "y"))
        areas = [shared_area(read_shape(a), read_shape(b), (cx * s, (cx + 1) * s, cy * s, (cy + 1) * s))
                 for s, cx, cy, a, b in zip(side, x, y, batch.column("pa").to_pylist(), batch.column("pb").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(np.array(areas))], names=["a", "b", "area"])


def overlap_areas(df: DataFrame, key: str = "id", geom_col: str = "geometry") -> DataFrame:
    """Square metres that every two rows share: ``key_a`` < ``key_b`` and ``overlap_m2``, where it is above 0.

    Only polygons count. Both shapes of a pair are cut into the cells of one grid, the cells are measured
    apart and the sums are added up, so a long coast is neither sent nor swept as a whole. Rows without
    readable geometry take no part.
    """
    with temporary_tables(df.sparkSession) as keep:
        rows = materialize(df.select(F.col(key).alias("id"), shape_key(geom_col).alias("key"), F.col(geom_col).alias("shape"), udfs.envelope(geom_col).alias("env")).where(
            "env.xmin is not null"), "shapes")
        stats = mask_stats(rows, "shape")
        shapes = rows.groupBy("key").agg(F.first("shape").alias("shape"), F.first("env").alias("env"))
        extent = F.greatest(F.col("env.xmax") - F.col("env.xmin"), F.col("env.ymax") - F.col("env.ymin"))
        extents = shapes.select("key", extent.alias("extent"))
        met = shape_pairs(rows, rows, "shape", "shape", stats) if not stats.empty else rows.select(F.col("key").alias("a"), F.col("key").alias("b"))
        side = F.pow(F.lit(2.0), F.greatest(F.lit(-20), F.ceil(F.log2(F.greatest("ea", "eb") / CELLS_PER_AXIS))))
        met = materialize(met.where("a <= b").join(extents.toDF("a", "ea"), "a").join(extents.toDF("b", "eb"), "b").where("ea > 0 and eb > 0").select(
            "a", "b", side.alias("side")), "pairs")
        wanted = met.select(F.col("a").alias("key"), "side").union(met.select("b", "side")).distinct()
        pieces = materialize(wanted.join(shapes, "key").select("key", "side", "shape").mapInArrow(
            _cut, "key binary, side double, x long, y long, piece binary"), "pieces")
        there = met.join(pieces.toDF("a", "side", "x", "y", "pa"), ["a", "side"]).join(pieces.toDF("b", "side", "x", "y", "pb"), ["b", "side", "x", "y"])
        areas = there.select("a", "b", "side", "x", "y", "pa", "pb").mapInArrow(_measure, "a binary, b binary, area double").groupBy("a", "b").agg(
            F.sum("area").alias("overlap_m2")).where("overlap_m2 > 0")
        # Rows with the same shape share a key, and pairs of keys have no order of ids yet.
        ids = rows.select("id", "key")
        pairs = areas.join(ids.toDF("one", "a"), "a").join(ids.toDF("two", "b"), "b").where("one != two")
        return keep(pairs.select(F.least("one", "two").alias(f"{key}_a"), F.greatest("one", "two").alias(f"{key}_b"), "overlap_m2").distinct(), "overlaps")
