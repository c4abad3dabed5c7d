"""Graph jobs over feature tables: division ancestry and road network components.

Both run as a few rounds of DataFrame jobs. Each round's result is
written as a table in the session's checkpoint folder (shared storage) and
read back, so a lost executor never replays earlier rounds.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from mapframes.functions import udfs
from mapframes.operators.nearest import nearest_places
from mapframes.operators.ways import BLOCK_NODES, shortest_ways
from mapframes.sinks.extract import materialize, temporary_tables
from mapframes.sources.catalog import read_table


#: Edges whose components one task finds at a time, in some hundred MB.
LOCAL_EDGES = 1_000_000


def _cut(df: DataFrame) -> DataFrame:
    return materialize(df, "round")


def resolve_ancestry(nodes: DataFrame, key: str = "id", parent: str = "parent_division_id") -> DataFrame:
    """Per node: the root reached by following parents, and the number of steps.

    Pointer jumping: every round each unresolved node jumps to its current
    target's target, doubling the distance covered, so a chain of length d
    resolves in about log2(d) rounds. Chains that reach a missing id, or
    that have not resolved after enough rounds to cover every node (a
    cycle), get null root and depth.
    """
    with temporary_tables(nodes.sparkSession) as keep:
        links = nodes.select(F.col(key).alias("node"), F.col(parent).alias("parent"))
        state = links.select(
            "node",
            F.when(F.col("parent").isNull(), F.col("node")).alias("root"),
            F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("depth"),
            F.col("parent").alias("target"),
            F.col("parent").isNull().alias("done"),
            F.lit(False).alias("broken"),
        )
        state = _cut(state)
        total = state.count()
        rounds = int(math.ceil(math.log2(max(total, 2)))) + 2
        for _ in range(rounds):
            if state.where(~F.col("done") & ~F.col("broken")).limit(1).count() == 0:
                break
            other = state.select(
                F.col("node").alias("o_node"), F.col("root").alias("o_root"), F.col("depth").alias("o_depth"),
                F.col("target").alias("o_target"), F.col("done").alias("o_done"), F.col("broken").alias("o_broken"),
            )
            j = state.join(other, F.col("target") == F.col("o_node"), "left")
            active = ~F.col("done") & ~F.col("broken")
            missing = active & F.col("o_node").isNull()
            jump_done = active & F.col("o_node").isNotNull() & F.col("o_done")
            jump_broken = active & F.col("o_node").isNotNull() & F.col("o_broken")
            jump_on = active & F.col("o_node").isNotNull() & ~F.col("o_done") & ~F.col("o_broken")
            state = j.select(
                "node",
                F.when(jump_done, F.col("o_root")).otherwise(F.col("root")).alias("root"),
                F.when(jump_done | jump_on, F.col("depth") + F.col("o_depth")).otherwise(F.col("depth")).alias("depth"),
                F.when(jump_on, F.col("o_target")).otherwise(F.col("target")).alias("target"),
                (F.col("done") | jump_done).alias("done"),
                (F.col("broken") | missing | jump_broken).alias("broken"),
            )
            state = _cut(state)
        return keep(state.select(
            F.col("node").alias(key),
            F.when(F.col("done"), F.col("root")).alias("root_id"),
            F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
        ), "ancestry")


def division_ancestry(spark: SparkSession, tables: str) -> DataFrame:
    """Each division's top-level ancestor and depth."""
    d = read_table(spark, tables, "divisions").select("id", "subtype", "parent_division_id")
    resolved = resolve_ancestry(d)
    return d.select("id", "subtype").join(resolved, "id", "left").select("id", "subtype", "root_id", "depth")


def _local_roots(batches):
    """Union-find over one partition's edges: each node with its local component's smallest id."""
    parts = [b for b in batches]
    if not parts:
        return
    edges = pd.concat(parts, ignore_index=True)
    codes, names = pd.factorize(pd.concat([edges["a"], edges["b"]], ignore_index=True), sort=True)
    n = len(names)
    parent = np.arange(n)

    def find(x):
        root = x
        while parent[root] != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    half = len(edges)
    for u, v in zip(codes[:half].tolist(), codes[half:].tolist()):
        ru, rv = find(u), find(v)
        if ru != rv:
            if ru < rv:
                parent[rv] = ru
            else:
                parent[ru] = rv
    roots = np.array([find(x) for x in range(n)])
    yield pd.DataFrame({"node": names, "root": names[roots]})


def connected_components(nodes: DataFrame, edges: DataFrame, local_edges: int = LOCAL_EDGES) -> DataFrame:
    """Smallest node id of each node's component.

    In each round every node joins whichever of itself and its neighbours comes
    first in a random order that is new each time (Boegeholz, Brand and Todor, "In-database
    connected component analysis", 2020). What is joined stays connected, and a
    fixed share of the nodes goes on average, in long chains too, so the rounds grow with
    the logarithm of the edges. Once at most ``local_edges`` are left, one task
    finds their components. Every round's output is written to the shared checkpoint folder.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return _cut(pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    with temporary_tables(nodes.sparkSession) as keep:
        current = tidy(edges.select("a", "b"))
        joined = []
        while current.count() > local_edges:
            place = lambda c: F.struct(F.xxhash64(c, F.lit(len(joined))), F.col(c).alias("node"))
            both = current.unionAll(current.select("b", "a"))
            joined.append(_cut(both.groupBy("a").agg(F.min(place("b")).alias("first")).select(
                F.col("a").alias("node"), F.least(place("a"), F.col("first"))["node"].alias("root"))))
            ends = [joined[-1].toDF(c, f"{c}_root") for c in ("a", "b")]
            current = tidy(current.join(ends[0], "a").join(ends[1], "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b")))
        roots = _cut(current.repartition(1).mapInPandas(_local_roots, "node string, root string"))
        for step in reversed(joined):
            later = roots.toDF("root", "last")
            roots = _cut(step.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root")))
        labels = _cut(nodes.select("node").join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root")))
        return keep(labels.join(labels.groupBy("root").agg(F.min("node").alias("label")), "root").select("node", "label"), "components")


def road_network_components(spark: SparkSession, tables: str) -> DataFrame:
    """Connected components of connectors joined by segments."""
    connectors = read_table(spark, tables, "connectors").select(F.col("id").alias("node"))
    segments = read_table(spark, tables, "segments")
    refs = segments.select(F.col("id").alias("sid"), F.posexplode("connectors").alias("pos", "c")).select(
        "sid", "pos", F.col("c.connector_id").alias("cid")
    )
    valid = refs.join(connectors, refs.cid == connectors.node, "left_semi")
    w = Window.partitionBy("sid").orderBy("pos")
    edges = valid.select(F.lag("cid").over(w).alias("a"), F.col("cid").alias("b")).where(F.col("a").isNotNull())
    labels = connected_components(connectors.distinct(), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("connector_id"), F.col("label").alias("component_id"), "component_size"
    )


def road_links(segments: DataFrame, connectors: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``metres`` for successive connectors of every road.

    Entries that name no connector or have no place along the road are skipped;
    the road's length counts by the difference of the places.
    """
    roads = segments.where((F.col("subtype") == "road") & udfs.readable("geometry")).select(
        "id", "connectors", udfs.length_m("geometry").alias("length"))
    stops = roads.select("id", "length", F.explode("connectors").alias("c")).select("id", "length", "c.connector_id", "c.at").where("at is not null")
    stops = stops.join(connectors.select(F.col("id").alias("connector_id")).distinct(), "connector_id")
    along = Window.partitionBy("id").orderBy("at", "connector_id")
    return stops.select(
        F.lag("connector_id").over(along).alias("a"), F.col("connector_id").alias("b"),
        ((F.col("at") - F.lag("at").over(along)) * F.col("length")).alias("metres")).where("a is not null")


def road_distance_to_hospital(spark: SparkSession, tables: str, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """For every connector, the metres by road to the nearest one at a hospital; null when none can be reached."""
    connectors = read_table(spark, tables, "connectors").select("id", udfs.point_xy("geometry").alias("p")).select("id", "p.x", "p.y")
    hospitals = read_table(spark, tables, "places").where("categories.primary = 'hospital'").select(
        udfs.point_xy("geometry").alias("p")).select("p.x", "p.y").distinct()
    joined = nearest_places(hospitals.withColumn("hospital", F.concat_ws(" ", "x", "y")), connectors, "hospital")
    ways = shortest_ways(connectors.withColumnRenamed("id", "node"), road_links(read_table(spark, tables, "segments"), connectors),
                         joined.select(F.col("id").alias("node")), block_nodes)
    return connectors.select(F.col("id").alias("connector_id")).join(
        ways, F.col("connector_id") == F.col("node"), "left").select("connector_id", F.col("metres").alias("distance_m"))
