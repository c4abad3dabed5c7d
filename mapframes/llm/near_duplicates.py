"""Near-duplicate documents: similarity sketches, banding and exact checks.

Every document is the set of its runs of four words. Two documents are linked
when the intersection of their sets is at least 80% of the union. The sketch
of a set is filled in rounds: a round throws every element into one of the
sketch's bins, and a bin keeps its smallest element of the earliest round that
reached it; the last rounds visit one bin each, so every bin is filled. Bands
of bins that agree make candidates, and the full sets decide.

Documents with the same set are one candidate, so copies cost one row each and
no pairs. Within a band's bucket the members are first compared with one
centre. That joins most of a large bucket. The members that it leaves apart are
then compared with the centre's other members in blocks of bounded size, which
put out nothing but links. So no bucket produces all its pairs, and no pair that
could join two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import mapframes
from mapframes.llm.words import mix, run_hashes, slices, word_hashes
from mapframes.sinks.extract import materialize

RUN = 4
PERCENT = 80
BANDS = 34
BINS_PER_BAND = 6
#: Members of one centre are compared in blocks of so many.
BLOCK = 500
#: One task joins up so many edges at most.
EDGES_PER_TASK = 1_000_000

_BINS = BANDS * BINS_PER_BAND
_ROUND_SEEDS = mix(np.arange(1, 2 * _BINS + 1, dtype=np.uint64))
_BAND_SEEDS = mix(np.arange(1000, 1000 + _BINS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word runs; a shorter text is one run, an empty one has none."""
    words, counts = word_hashes(texts)
    runs = run_hashes(words, RUN)
    start = 0
    for n in counts.tolist():
        if n >= RUN:
            yield np.unique(runs[start : start + n - RUN + 1])
        elif n:
            yield run_hashes(words[start : start + n], n)
        else:
            yield runs[:0]
        start += n


def sketch(elements: np.ndarray) -> np.ndarray:
    """Fill every bin of the sketch of a set that isn't empty."""
    bins = np.full(_BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    at_once = max(1, int(2 * _BINS * np.log(_BINS) / len(elements)) // 2)
    done = 0
    while done < 2 * _BINS:
        turns = np.arange(done, min(done + at_once, 2 * _BINS), dtype=np.uint64)[:, None]
        thrown = mix(elements[None, :] ^ _ROUND_SEEDS[turns.astype(np.int64)])
        where = np.where(turns < _BINS, (thrown >> np.uint64(32)) % np.uint64(_BINS), turns - np.uint64(_BINS))
        value = (turns << np.uint64(32)) | (thrown & np.uint64(0xFFFFFFFF))
        np.minimum.at(bins, where.ravel().astype(np.int64), value.ravel())
        done += at_once
        if bins.max() < np.iinfo(np.uint64).max:
            break
    return bins


def _bands(bins: np.ndarray) -> np.ndarray:
    parts = mix(bins * _BAND_SEEDS + _BAND_SEEDS).reshape(BANDS, BINS_PER_BAND)
    return mix(parts.sum(axis=1, dtype=np.uint64))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        keys, sizes, bands = [], [], []
        for elements in shingle_sets(batch.column("text")):
            sizes.append(len(elements))
            if len(elements):
                keys.append(int(mix(mix(elements).sum(keepdims=True) + np.uint64(len(elements))).view(np.int64)[0]))
                bands.append(_bands(sketch(elements)).view(np.int64))
            else:
                keys.append(None)
                bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
             pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_key", "bands"])


def _list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = [s for s in shingle_sets(batch.column("text")) if len(s)]
        keys = [int(mix(mix(s).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
            names=["set_key", "elements"])


def _alike(shared: Column, left: Column, right: Column) -> Column:
    return F.lit(100) * shared >= F.lit(PERCENT) * (left + right - shared)


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are alike."""
    left = sets.select(F.col("set_key").alias("a"), F.col("elements").alias("left"))
    right = sets.select(F.col("set_key").alias("b"), F.col("elements").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return (pairs.join(right, "b").join(left, "a")
            .where(_alike(shared, F.size("left"), F.size("right"))).select("a", "b"))


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node of the edges of one task with the smallest node that it is joined to."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (y := above.setdefault(x, x)) != x:
            above[x] = x = above[y]
        return x

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            low, high = sorted((top(a), top(b)))
            above[high] = low
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(above), pa.int64()), pa.array([top(x) for x in list(above)], pa.int64())], names=["node", "root"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the edges ``a``, ``b``; nodes share a root when a path joins them.

    While there are more edges than one task should hold, every turn moves each
    node to a neighbour and drops the edges that this closes. Even turns prefer
    the smallest neighbour, which closes stars at once; odd turns prefer a
    random one, which shortens paths by a constant factor.
    """
    edges = materialize(edges.where("a <> b").distinct(), "edges")
    roots, turn = None, 0
    while edges.count() > EDGES_PER_TASK:
        def rank(c: str, turn: int = turn) -> Column:
            return F.struct((F.xxhash64(F.col(c), F.lit(turn)) if turn % 2 else F.col(c)).alias("rank"), F.col(c).alias("id"))

        both = edges.select("a", "b").union(edges.select("b", "a"))
        moves = materialize(both.groupBy("a").agg(F.min(rank("b")).alias("best"))
                            .select(F.col("a").alias("node"), F.least(rank("a"), "best")["id"].alias("root")), "moves")
        edges = materialize(
            edges.join(moves.toDF("a", "c"), "a").join(moves.toDF("b", "d"), "b").where("c <> d")
            .select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(), "edges")
        roots = _follow(roots, moves)
        turn += 1
    return _follow(roots, edges.coalesce(1).mapInArrow(_join_up, "node long, root long"))


def _follow(roots: DataFrame | None, moves: DataFrame) -> DataFrame:
    """Replace roots that have moved."""
    if roots is None:
        return materialize(moves, "roots")
    return materialize(roots.join(moves.toDF("root", "new"), "root", "left").select(
        "node", F.coalesce("new", "root").alias("root")), "roots")


def _compare_block(group: pa.Table) -> pa.Table:
    """Links between the sets on the left and the right, from what tells them from their common centre."""
    left = group.filter(group.column("on_left"))
    right = group.filter(pc.invert(group.column("on_left")))
    column = lambda t, name: t.column(name).to_numpy()
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    sides = []
    for side in (left, right):
        parts = pa.concat_arrays(side.column("difference").chunks)
        sides.append((np.repeat(np.arange(len(side)), pc.list_value_length(parts).to_numpy()), parts.flatten().to_numpy()))
    both = np.intersect1d(sides[0][1], sides[1][1])
    for start in range(0, len(both), 4096):
        some = both[start : start + 4096]
        tables = []
        for (row, element), size in zip(sides, shared.shape):
            at = np.minimum(np.searchsorted(some, element), len(some) - 1)
            hit = some[at] == element
            table = np.zeros((size, len(some)), dtype=np.float32)
            table[row[hit], at[hit]] = 1
            tables.append(table)
        shared += tables[0] @ tables[1].T
    n, m = column(left, "n")[:, None], column(right, "n")[None, :]
    common = column(left, "kept")[:, None] - column(right, "lost")[None, :] + shared.astype(np.int64)
    alike = (100 * common >= PERCENT * (n + m - common)) & (column(left, "root")[:, None] != column(right, "root")[None, :])
    x, y = np.nonzero(alike)
    return pa.table({"a": column(left, "set_key")[x], "b": column(right, "set_key")[y]})


def _links_past_centres(pairs: DataFrame, roots: DataFrame, elements: DataFrame) -> DataFrame:
    """Links between members of one centre that the links with the centre leave in different components.

    One side of such a link isn't in the centre's component. These members meet
    all others in blocks; a set comes along as its difference from the centre.
    """
    root_of = lambda c: roots.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}"))
    placed = pairs.join(root_of("a"), "a", "left").join(root_of("b"), "b", "left").select(
        "a", "b", F.coalesce("root_b", "b").alias("root"), (F.coalesce("root_b", "b") != F.coalesce("root_a", "a")).alias("apart"))
    groups = placed.groupBy("a").agg(F.count("*").alias("members"), F.count_if("apart").alias("apart_members"))
    placed = placed.join(groups.where("members > 1 and apart_members > 0"), "a")
    left = elements.select(F.col("set_key").alias("a"), F.col("elements").alias("centre"))
    right = elements.select(F.col("set_key").alias("b"), "elements")
    lost = F.array_except("centre", "elements")
    compared = materialize(placed.join(right, "b").join(left, "a").select(
        "a", F.col("b").alias("set_key"), "root", "apart", "members", "apart_members", F.size("elements").cast("long").alias("n"),
        F.size(lost).cast("long").alias("lost"), (F.size("centre") - F.size(lost)).cast("long").alias("kept"),
        F.concat(F.array_except("elements", "centre"), lost).alias("difference")), "differences")

    def blocks(members: str) -> Column:
        return F.ceil(F.col(members) / BLOCK).cast("long")

    def dealt(members: str) -> Column:
        return F.pmod(F.xxhash64("set_key"), blocks(members))

    def each(members: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), blocks(members) - 1))

    few = compared.where("apart").select("*", F.lit(True).alias("on_left"), dealt("apart_members").alias("i"), each("members").alias("j"))
    every = compared.select("*", F.lit(False).alias("on_left"), each("apart_members").alias("i"), dealt("members").alias("j"))
    return few.union(every).groupBy("a", "i", "j").applyInArrow(_compare_block, "a long, b long")


def _links(signed: DataFrame, documents: DataFrame) -> DataFrame:
    """``node`` and ``root`` for the sets that are linked with another set."""
    sets = signed.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    members = sets.select("set_key", F.explode("bands").alias("bucket"))
    centres = members.groupBy("bucket").agg(F.min("set_key").alias("a"), F.max("set_key").alias("last"))
    pairs = materialize(members.join(centres.where("a <> last"), "bucket").where("a <> set_key").select(
        "a", F.col("set_key").alias("b")).distinct(), "pairs")
    needed = materialize(pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
                         .join(sets, "set_key").select("doc_id"), "needed")
    elements = materialize(
        documents.select("doc_id", "text").join(needed, "doc_id", "left_semi").select("text")
        .mapInArrow(_list_sets, "set_key long, elements array<long>").dropDuplicates(["set_key"]), "sets")
    links = materialize(_confirm(pairs, elements), "links")
    roots = connected_components(links)
    return connected_components(links.union(_links_past_centres(pairs, roots, elements)))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Place every document in its component of near-duplicates.

    Returns ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest ``doc_id`` that links lead to) and ``kept`` (whether that is the
    document itself). Documents without words have no runs and no links.
    Repeated rows come back as often as they occur. Rows without ``doc_id``
    take no part: their component is null and they aren't kept. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    mapframes.ship(documents.sparkSession)
    signed = materialize(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _sign, "doc_id long, n_shingles long, set_key long, bands array<long>"), "sketches")
    roots = _links(signed, documents)
    groups = signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("size"))
    groups = groups.join(roots, groups["set_key"] == roots["node"], "left")
    smallest = groups.where("root is not null").groupBy("root").agg(F.min("first_id").alias("root_id"))
    shared = materialize(groups.where("size > 1 or root is not null").join(smallest, "root", "left").select(
        "set_key", F.coalesce("root_id", "first_id").alias("component_id")), "components")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (signed.drop("bands").join(shared, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept")))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of every component, with all columns.

    Documents without words or without id stay. Rows that share a ``doc_id``
    are one document and stay or go together.
    """
    places = near_duplicates(documents)
    gone = materialize(places.where("doc_id is not null and not kept").select("doc_id").distinct(), "dropped")
    return documents.join(gone, "doc_id", "left_anti").select(*documents.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicates over the whole documents table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
