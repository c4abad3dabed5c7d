"""Mix the documents of several sources to target weights, measured in words.

Every document has a random but fixed key. Within its source the mix takes
documents in the order of their keys until the source's target is met, after as
many whole passes as the target needs. The cut comes from distributed prefix
sums: word counts are added up by source and key range, and only the range in
which a source's cut falls is sorted. The result for a document then depends on
its own key and its source's cut, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapframes.sinks.extract import materialize

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
#: Key ranges are the first bits of the keys; so many bits are left out.
RANGE_SHIFT = 52
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Weights repeat over the sources in the order of their names, null last. The
    targets share the sum of all sizes by weight. None is above ``most_passes``
    times its source's size; what that cuts off goes to the others by weight.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(names) - 1) % len(weights) + 1)
    limit = F.col("source_size") * F.lit(float(most_passes))
    # Sources fill up in the order of limit / weight. The level is what one unit of weight gets.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(Window.partitionBy()) - full) / F.sum("weight").over(
        filling.rowsBetween(0, Window.unboundedFollowing))
    levels = sizes.withColumns({"weight": weight, "limit": limit}).withColumn("level", level)
    rising = F.when(F.col("limit") > F.col("weight") * F.col("level"), F.col("level"))
    share = F.col("weight") * F.max(rising).over(Window.partitionBy())
    return levels.withColumn("target", F.least("limit", F.coalesce(share, "limit"))).drop("weight", "limit", "level")


def mix_documents(documents: DataFrame, weights: Sequence[float] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Decide how often the mix takes each document.

    ``documents`` has ``doc_id``, ``text`` and ``source``. Returns one row for
    each of its rows: ``document`` (a struct of all its columns), ``size`` (words
    of the text; 0 for null), ``source_size``, ``target`` (words) and ``passes``.
    What a source gives is within half a document of its target. Null is a
    source like others. Rows that repeat a ``doc_id`` in a source are taken
    together. Reruns agree. An empty table gives an empty result.
    """
    rows = documents.select(
        F.struct("*").alias("document"), F.col("source"), F.xxhash64("doc_id").alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size")).withColumn(
        "range", F.shiftright("key", RANGE_SHIFT))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, most_passes)
    whole = F.least(F.lit(most_passes), F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    targets = targets.withColumn("whole", whole.cast("int")).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size"))
    before = F.sum("range_size").over(Window.partitionBy("source").orderBy("range")) - F.col("range_size")
    ranges = ranges.withColumn("before", before).withColumnRenamed("source", "name")
    # Written out, these tables of one row per source have a known size, by which Spark picks the joins.
    cut_range = materialize(targets.join(ranges, F.col("source").eqNullSafe(F.col("name")) & (F.col("before") <= F.col("rest"))).groupBy(
        "source", "source_size", "target", "whole").agg(
        F.max(F.struct("range", (F.col("rest") - F.col("before")).alias("left"))).alias("last")).select(
        F.col("source").alias("name"), "source_size", "target", "whole", F.col("last.range").alias("cut_range"),
        "last.left"), "cuts")
    inside = rows.select("source", "range", "key", "size").join(
        cut_range,
        F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("cut_range")))
    keys = inside.groupBy("source", "left", "key").agg(F.sum("size").alias("size"))
    reached = F.sum("size").over(Window.partitionBy("source").orderBy("key")) - F.col("size") / 2
    cuts = keys.withColumn("reached", reached).where("reached <= left").groupBy("source").agg(F.max("key").alias("cut"))
    plan = materialize(cut_range.join(cuts, F.col("name").eqNullSafe(F.col("source")), "left").drop("source"), "cuts")
    extra = (F.col("range") < F.col("cut_range")) | ((F.col("range") == F.col("cut_range")) & F.coalesce(F.col("key") <= F.col("cut"), F.lit(False)))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("name"))).select(
        "document", "size", "source_size", "target", (F.col("whole") + extra.cast("int")).alias("passes"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of the documents table, the words that the mix takes from it."""
    mix = mix_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return mix.select("document.doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size")).alias("taken"))
