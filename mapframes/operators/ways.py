"""Shortest ways through a network that no task holds whole."""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapframes.functions.curve import along_curve
from mapframes.sinks.extract import materialize, temporary_tables

#: One task searches a block of about so many nodes.
BLOCK_NODES = 100_000


def _in_blocks(nodes: DataFrame, size: int) -> DataFrame:
    """``node`` and ``block``: neighbouring nodes, about ``size`` in each block."""
    placed = materialize(nodes.groupBy("node").agg(F.min(along_curve(F.col("x"), F.col("y")).cast("double")).alias("at")), "nodes")
    count = placed.count() // size
    cuts = placed.approxQuantile("at", [k / (count + 1) for k in range(1, count + 1)], 0.1 / (count + 1)) if count else []
    splits = [float("-inf"), *sorted({c for c in cuts}), float("inf")]
    if len(splits) == 2:
        return placed.select("node", F.lit(0.0).alias("block"))
    return Bucketizer(splits=splits, inputCol="at", outputCol="block", handleInvalid="keep").transform(placed).select("node", "block")


def _search_block(links: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Shortest ways on from the known nodes of a block, up to the first node of other blocks."""
    onward: dict = {}
    for a, b, block, other, metres in zip(links["a"], links["b"], links["block"], links["other"], links["metres"]):
        onward.setdefault(a, []).append((b, other if other != block else None, metres))
    block = known["block"].iat[0] if len(known) else None
    queue = list(zip(known["metres"], known["node"]))
    heapq.heapify(queue)
    settled: dict = {}
    beyond: dict = {}
    while queue:
        metres, node = heapq.heappop(queue)
        if node in settled:
            continue
        settled[node] = metres
        for b, other, step in onward.get(node, ()):
            if other is None:
                if b not in settled:
                    heapq.heappush(queue, (metres + step, b))
            else:
                beyond[other, b] = min(beyond.get((other, b), float("inf")), metres + step)
    rows = [(block, n, m, False) for n, m in settled.items()] + [(o, n, m, True) for (o, n), m in beyond.items()]
    return pd.DataFrame(rows, columns=["block", "node", "metres", "arrived"])


def shortest_ways(nodes: DataFrame, links: DataFrame, starts: DataFrame, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """``node`` and ``metres``: the shortest way from any of the starts to every node that has one.

    ``nodes`` has ``node``, ``x`` and ``y`` (degrees, or null); ``links`` has ``a``,
    ``b`` and ``metres`` and is passable both ways; ``starts`` has ``node``. Links
    and starts whose nodes are unknown are left out.

    Nodes are dealt into blocks of neighbours. A task searches one block and hands
    what it reaches outside to the blocks there; a block is searched again only when
    it was reached by a shorter way. So the number of turns grows with the blocks
    that a way crosses and not with its links.
    """
    with temporary_tables(nodes.sparkSession) as keep:
        blocks = materialize(_in_blocks(nodes, block_nodes), "blocks")
        both = links.select("a", "b", "metres").union(links.select("b", "a", "metres"))
        both = materialize(both.join(blocks.toDF("a", "block"), "a").join(blocks.toDF("b", "other"), "b").where("a <> b").groupBy(
            "block", "other", "a", "b").agg(F.min("metres").alias("metres")), "links")
        known = materialize(starts.select("node").distinct().join(blocks, "node").select("block", "node", F.lit(0.0).alias("metres")), "ways")
        reached = known
        while not reached.isEmpty():
            due = reached.select("block").distinct()
            found = both.join(due, "block", "left_semi").groupBy("block").cogroup(
                known.join(due, "block", "left_semi").groupBy("block")).applyInPandas(
                _search_block, f"block double, node {dict(known.dtypes)['node']}, metres double, arrived boolean")
            ways = materialize(found.union(known.withColumn("arrived", F.lit(False))).groupBy("block", "node").agg(
                F.min("metres").alias("metres"), F.min(F.when(~F.col("arrived"), F.col("metres"))).alias("searched")), "ways")
            known = ways.select("block", "node", "metres")
            reached = ways.where("searched is null or metres < searched")
        return keep(known.select("node", "metres"), "ways")
