"""Mine hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

The rows are dealt into blocks, and each block is packed into an R-tree by
sorting and tiling: by label first, then by the coordinates that spread most. The
smallest and largest coordinate of a box bound the inner products of all vectors
in it. Each anchor goes through the boxes of a block from the highest bound
down, and leaves out those outside its score windows and those strictly below the
last of the best rows found so far. The best of all blocks are merged.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

import mapframes
from mapframes.sinks.extract import materialize

BLOCK_ROWS = 8192
#: Vectors in a leaf, and boxes in a larger box.
LEAF, FANOUT = 64, 16
#: Vector components are multiplied by this and rounded down, so that scores are exact integers.
SCALE = 256


def _pack(boxed: np.ndarray, leaf: int) -> np.ndarray:
    """An order of the rows in which every ``leaf`` of them lie close together: sort and tile, one column after another."""
    columns = [0, *(1 + np.argsort(-np.var(boxed[:, 1:].astype(np.float64), axis=0), kind="stable"))]

    def tile(rows: np.ndarray, depth: int) -> np.ndarray:
        leaves = math.ceil(len(rows) / leaf)
        if leaves <= 1 or depth == len(columns):
            return rows
        # Labels part the rows most; each further column halves what is left.
        slabs = math.ceil(math.sqrt(leaves)) if depth == 0 else 2
        size = leaf * math.ceil(leaves / slabs)
        rows = rows[np.argsort(boxed[rows, columns[depth]], kind="stable")]
        return np.concatenate([tile(rows[lo : lo + size], depth + 1) for lo in range(0, len(rows), size)])

    return tile(np.arange(len(boxed)), 0)


class BoxTree:
    """An R-tree over integer vectors, with each label as one more coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, leaf: int = LEAF, fanout: int = FANOUT):
        boxed = np.column_stack([labels, points])
        order = _pack(boxed, leaf)
        self.ids, self.labels, self.points, self.leaf, self.fanout = ids[order], labels[order], points[order], leaf, fanout
        starts = np.arange(0, len(ids), leaf)
        self.levels = [(np.minimum.reduceat(boxed[order], starts), np.maximum.reduceat(boxed[order], starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), fanout)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def best(self, query: np.ndarray, query_id: int, label: int, same: bool, windows: list[tuple], k: int) -> list[tuple]:
        """For each window of scores, ids and scores of the k best rows in it, best first; ties go to the smaller id.

        ``same`` asks for rows of the query's label, else for those of other labels. The query itself is left out.
        """
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        floors = [low for low, _ in windows]
        queue = [(-math.inf, len(self.levels), 0)]
        while queue:
            bound, level, box = heapq.heappop(queue)
            if -bound < min(floors):
                break
            if level:
                # The tree's root stands above its top level, which has one box.
                level -= 1
                width = self.fanout if level < len(self.levels) - 1 else 1
                some = slice(box * width, (box + 1) * width)
                low, high = (side[some] for side in self.levels[level])
                most = high[:, 1:] @ up + low[:, 1:] @ down
                least = low[:, 1:] @ up + high[:, 1:] @ down
                held = (low[:, 0] <= label) & (label <= high[:, 0]) if same else (low[:, 0] != label) | (high[:, 0] != label)
                wanted = np.zeros(len(most), dtype=bool)
                for floor, (_, top) in zip(floors, windows):
                    wanted |= (most >= floor) & (least <= top)
                for n in np.flatnonzero(held & wanted).tolist():
                    heapq.heappush(queue, (-int(most[n]), level, some.start + n))
                continue
            some = slice(box * self.leaf, (box + 1) * self.leaf)
            scores = self.points[some] @ query
            rows = np.flatnonzero(((self.labels[some] == label) == same) & (scores >= min(floors)) & (self.ids[some] != query_id))
            if not len(rows):
                continue
            ids, scores = self.ids[some][rows], scores[rows]
            for n, (low, top) in enumerate(windows):
                hit = (scores >= floors[n]) & (scores <= top)
                if hit.any():
                    near, there = np.append(found[n][0], ids[hit]), np.append(found[n][1], scores[hit])
                    by = np.lexsort((near, -there))[:k]
                    found[n] = near[by], there[by]
                    if len(by) == k:
                        floors[n] = max(low, int(there[by[-1]]))
        return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = pa.concat_arrays(column.chunks)
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _tree(rows: pa.Table) -> BoxTree:
    return BoxTree(rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector")))


def _table(columns: dict[str, list]) -> pa.Table:
    return pa.table({name: np.concatenate([np.zeros(0, np.int64), *parts]) for name, parts in columns.items()})


def _find_positives(k: int):
    everything = [(-(1 << 63), (1 << 63) - 1)]

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "positive_id": [], "positive_score": []}
        if len(anchors) and len(rows):
            tree = _tree(rows)
            for anchor, label, query in zip(anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(), _matrix(anchors.column("vector"))):
                [(ids, scores)] = tree.best(query, anchor, label, True, everything, k)
                for part, values in zip(out.values(), (np.full(len(ids), anchor), ids, scores)):
                    part.append(values)
        return _table(out)

    return search


def _find_negatives(k: int, least_percent: int):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = {name: [] for name in ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")}
        if len(anchors) and len(rows):
            tree = _tree(rows)
            for anchor, label, positives, query in zip(*(anchors.column(c).to_pylist() for c in ("vec_id", "label", "positives")), _matrix(anchors.column("vector"))):
                # A window reaches from the given share of the positive's score, rounded up, to that score.
                windows = [(-(-least_percent * p["positive_score"] // 100), p["positive_score"]) for p in positives]
                for p, (ids, scores) in zip(positives, tree.best(query, anchor, label, False, windows, k)):
                    fixed = (np.full(len(ids), v) for v in (anchor, p["positive_id"], p["positive_score"]))
                    for part, values in zip(out.values(), (*fixed, ids, scores)):
                        part.append(values)
        return _table(out)

    return search


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels that score almost as high.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. A row's score is its
    inner product with the anchor after each component x becomes floor(256 x). An
    anchor's positives are the best rows of its own label; the negatives of a
    positive score at most as high as it and at least ``least_percent`` of that.
    Higher scores come first, and ties go to the smaller ``vec_id``. Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; positives without any negative
    have no row.

    Rows with a null id, label or vector or with null or non-finite components
    take no part. Vectors meet those of their own length only. A repeated
    ``vec_id`` counts once, with its largest label and vector. Scores that 64
    bits can't hold are an error.
    """
    mapframes.ship(vectors.sparkSession)
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = vectors.where("vec_id is not null and label is not null").where(usable).select(
        F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector")).alias("row"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = materialize(rows.groupBy("vec_id").agg(F.max("row").alias("row"), F.max("anchor").alias("anchor")).select(
        "vec_id", "row.*", "anchor", F.size("row.vector").alias("size")), "vectors")
    reach = F.aggregate("vector", F.lit(0.0), lambda most, x: F.greatest(most, F.abs(x.cast("double"))))
    count, anchors, size, largest = rows.agg(F.count("*"), F.count_if("anchor"), F.max("size"), F.max(reach)).first()
    if count and size * largest**2 >= 2.0**62:
        raise ValueError(f"vector components of up to {largest / SCALE:g} give scores beyond 64 bits")
    row_blocks, anchor_blocks = 1 + count // block_rows, 1 + anchors // block_rows
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    blocks = rows.select("vec_id", "label", "vector", "size", every(anchor_blocks).alias("i"), dealt(row_blocks).alias("j")).groupBy("size", "i", "j")

    def search(sought: DataFrame, function, schema: str) -> DataFrame:
        # New names for the same columns tell the two sides apart.
        sought = sought.select("*", dealt(anchor_blocks).alias("i"), every(row_blocks).alias("j"))
        return sought.toDF(*sought.columns).groupBy("size", "i", "j").cogroup(blocks).applyInArrow(function, schema)

    def first(found: DataFrame, keys: list, score: str, other: str, k: int) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other))).where(F.col("rank") <= k)

    anchors = rows.where("anchor").select("vec_id", "label", "vector", "size")
    near = first(search(anchors, _find_positives(positives), "anchor_id long, positive_id long, positive_score long"),
                 ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = search(anchors.join(near, "vec_id"), _find_negatives(negatives, least_percent),
                   "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
