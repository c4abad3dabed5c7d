"""Nearest neighbours by largest inner product, with forests of hash prefixes.

Vectors are dealt into blocks. In a block every tree has its own random
hyperplanes, hashes each vector to a string of 64 bits and sorts the strings. A
query first meets the vectors that share its longest prefix in each tree. Then
all trees shorten the prefix together, bit by bit, until they offer enough
candidates, whose inner products are computed exactly. Every query visits every
block, and its best results of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import mapframes

BLOCK_ROWS = 8192
TREES = 32
#: Candidates that the trees of a block offer together, as a multiple of its rows.
OFFERED = 1.0
_FOUND = "query_id long, vec_id long, score double"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = pa.concat_arrays(column.chunks)
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)


class PrefixForest:
    """Sorted hash strings of a block's vectors, one array for each tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES):
        # One more component gives all vectors the same length, so the largest product has the smallest angle.
        norms = (vectors**2).sum(axis=1)
        longer = np.column_stack([vectors, np.sqrt(np.maximum(0, norms.max() - norms))])
        self.centre = longer.mean(axis=0)
        self.planes = np.random.default_rng(0).normal(size=(trees, longer.shape[1], 64))
        self.order, self.codes = [], []
        for planes in self.planes:
            codes = self._hash(longer, planes)
            order = np.argsort(codes, kind="stable")
            self.order.append(order)
            self.codes.append(codes[order])

    def _hash(self, vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ planes > 0, axis=1).view(">u8").ravel().astype(np.uint64)

    def candidates(self, queries: np.ndarray, wanted: int, least: int) -> list[np.ndarray]:
        """For each query, the vectors that share the longest prefixes offering ``wanted`` in all trees together.

        Where these are fewer than ``least`` different ones, the prefixes are shortened further, down to the whole block.
        """
        queries = np.column_stack([queries, np.zeros(len(queries))])
        own = [self._hash(queries, planes) for planes in self.planes]
        low = np.zeros((len(own), len(queries)), dtype=np.int64)
        high = np.full_like(low, len(self.order[0]))
        open_ = np.ones(len(queries), dtype=bool)
        for bits in range(1, 65):
            rest = np.uint64((1 << (64 - bits)) - 1)
            ranges = [(np.searchsorted(c, q & ~rest), np.searchsorted(c, q | rest, side="right")) for c, q in zip(self.codes, own)]
            a, b = (np.array([r[k] for r in ranges]) for k in (0, 1))
            open_ &= (b - a).sum(axis=0) >= wanted
            if not open_.any():
                break
            low[:, open_], high[:, open_] = a[:, open_], b[:, open_]
        found = [np.unique(np.concatenate([o[a:b] for o, a, b in zip(self.order, low[:, k], high[:, k])])) for k in range(len(queries))]
        few = [k for k, near in enumerate(found) if len(near) < min(least, len(self.order[0]))]
        if few:
            for k, near in zip(few, self.candidates(queries[few, :-1], 2 * wanted, least)):
                found[k] = near
        return found


def _searcher(k: int, offered: float):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(queries) and len(vectors):
            ids, points = vectors.column("vec_id").to_numpy(), _matrix(vectors.column("vector"))
            sought = _matrix(queries.column("vector"))
            forest = PrefixForest(points)
            for query_id, query, near in zip(queries.column("vec_id").to_numpy(), sought, forest.candidates(sought, int(max(offered * len(ids), 2 * k)), k + 1)):
                near = near[ids[near] != query_id]
                scores = (points[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                for part, values in zip(out, (np.full(len(best), query_id), ids[near[best]], scores[best])):
                    part.append(values)
        return pa.table({name: np.concatenate(part) for name, part in zip(("query_id", "vec_id", "score"), out)})

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, block_rows: int = BLOCK_ROWS, offered: float = OFFERED) -> DataFrame:
    """The k vectors with the largest inner product for every query among the rows.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. Null,
    empty and zero vectors and those with null or non-finite components take no
    part, nor do rows without id; vectors meet those of their own length only. A
    repeated ``vec_id`` counts once, with its largest vector. Further columns are
    ignored. An empty table gives an empty result.
    """
    mapframes.ship(vectors.sparkSession)
    vector = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")).where(
        finite & F.exists("vector", lambda x: x != 0)).groupBy("vec_id").agg(F.max("vector").alias("vector"), F.max("is_query").alias("is_query"))
    counts = rows.agg(F.count("*"), F.count_if("is_query")).first()
    row_blocks, query_blocks = (1 + n // block_rows for n in counts)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("vector").alias("size")
    queries = rows.where("is_query").select("vec_id", "vector", size, dealt(query_blocks).alias("i"), every(row_blocks).alias("j"))
    points = rows.select("vec_id", "vector", size, every(query_blocks).alias("i"), dealt(row_blocks).alias("j"))
    keys = ("size", "i", "j")
    found = queries.groupBy(*keys).cogroup(points.groupBy(*keys)).applyInArrow(_searcher(k, offered), _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
