"""Find stretches of text that repeat periodically, and collapse them to one period.

A run is a stretch of words in which every word equals the one a period before
it, for as long as that holds. All texts of a batch share one enhanced suffix
array; words of different texts never match there. Where two suffixes agree in
exactly as many words as they lie apart, a square ends that cannot be moved to
the right: a branching tandem repeat. These are found by going through the
intervals of the suffix array: every suffix in the smaller part of an interval
looks up whether the one a depth before or behind it lies in the other part.
Rotating the squares to the left joins them into runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import mapframes
from mapframes.llm.words import mix, slices, text_bytes, word_hashes, word_starts

#: A run has at least so many words, and its period occurs so many times.
LEAST_WORDS, LEAST_TIMES = 6, 4
_BATCH_BYTES = 1 << 21
_LOOKUPS = 1 << 20
_FOUND = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class SuffixTable:
    """Order of all suffixes, and their ranks by the first 1, 2, 4, ... words."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        _, rank = np.unique(words, return_inverse=True)
        self.order = np.argsort(rank, kind="stable")
        slots = np.arange(n)
        rank, slots = self._ranks(np.zeros(n + 1, dtype=np.int64), slots, rank[self.order])
        self.ranks = [rank]
        step = 1
        while len(slots):
            some = self.order[slots]
            key = rank[some] * (n + 1) + rank[np.minimum(some + step, n)] + 1
            by = np.argsort(key)
            self.order[slots] = some[by]
            rank, slots = self._ranks(rank, slots, key[by])
            self.ranks.append(rank)
            step *= 2

    def _ranks(self, rank: np.ndarray, slots: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks after the suffixes in some slots were sorted by keys, and the slots whose keys still tie."""
        new = np.ones(len(keys) + 1, dtype=bool)
        new[1:-1] = keys[1:] != keys[:-1]
        rank = rank.copy()
        rank[-1] = -1
        rank[self.order[slots]] = np.maximum.accumulate(np.where(new[:-1], slots, 0))
        return rank, slots[~(new[:-1] & new[1:])]

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes at different places a and b have in common."""
        length = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            length += (self.ranks[k][a + length] == self.ranks[k][b + length]).astype(np.int64) << k
        return length

    def depths(self) -> np.ndarray:
        """For every slot, how many words its suffix shares with the one in the slot before."""
        depth = np.zeros(len(self.order) + 1, dtype=np.int64)
        first = self.ranks[0][self.order]
        tied = np.flatnonzero(first[1:] == first[:-1]) + 1
        depth[tied] = self.shared(self.order[tied - 1], self.order[tied])
        return depth


def _parts(depth: np.ndarray, middle: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the interval around each middle slot begins and ends.

    Suffixes before and from the middle share exactly its depth. Of equal depths in an interval the first one is its
    middle, so that two suffixes are parted once.
    """
    lowest = [depth]
    while 1 << len(lowest) <= longest:
        half, last = 1 << (len(lowest) - 1), lowest[-1]
        wider = last.copy()
        wider[:-half] = np.minimum(last[:-half], last[half:])
        wider[-half:] = 0
        lowest.append(wider)
    begin, end = middle.copy(), middle + 1
    for k in range(len(lowest) - 1, -1, -1):
        before = begin - (1 << k)
        begin = np.where((before > 0) & (lowest[k][np.maximum(before, 0)] > depth[middle]), before, begin)
        end += (lowest[k][np.minimum(end, len(depth) - 1)] >= depth[middle]).astype(np.int64) << k
    return begin - 1, end


def _branching_squares(table: SuffixTable, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square whose next word differs from the one a period before."""
    depth = table.depths()
    middle = np.flatnonzero(depth)
    begin, end = _parts(depth, middle, longest)
    first = middle - begin <= end - middle
    own, other = np.where(first, begin, middle), np.where(first, middle, begin)
    size, other_end = np.where(first, middle - begin, end - middle), np.where(first, end, middle)
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    upto = np.cumsum(size)
    lo = 0
    while lo < len(size):
        before = upto[lo] - size[lo]
        hi = max(lo + 1, int(np.searchsorted(upto, before + _LOOKUPS, side="right")))
        which = np.repeat(np.arange(lo, hi), size[lo:hi])
        suffix = table.order[own[which] + np.arange(len(which)) - (upto - size)[which] + before]
        for sign in (1, -1):
            there = suffix + sign * depth[middle[which]]
            slot = table.ranks[-1][np.clip(there, -1, len(table.order))]
            hit = (slot >= other[which]) & (slot < other_end[which]) & (there >= 0)
            starts.append(np.minimum(suffix, there)[hit])
            periods.append(depth[middle[which[hit]]])
        lo = hi
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(words: np.ndarray, counts: np.ndarray, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> np.ndarray:
    """Rows ``text, start, end, period`` of all runs, by start and period; starts and ends count over all texts.

    ``words`` holds a number for every word of all texts, and ``counts`` how many
    words each text has. The period is the smallest that a run has.
    """
    if len(words) == 0:
        return np.zeros((0, 4), dtype=np.int64)
    text = np.repeat(np.arange(len(counts)), counts)
    table = SuffixTable(mix(words + mix(text.astype(np.uint64))))
    start, period = _branching_squares(table, int(counts.max()))
    end = start + 2 * period
    floor = (np.cumsum(counts) - counts)[text[start]]
    start = end - np.maximum(least_words, least_times * period)
    kept = start >= floor
    start, end, period, floor = (a[kept] for a in (start, end, period, floor))

    def repeats(start: np.ndarray) -> np.ndarray:
        return table.shared(start, start + period) >= end - period - start

    kept = repeats(start)
    start, end, period, floor = (a[kept] for a in (start, end, period, floor))
    for k in range(int(counts.max()).bit_length(), -1, -1):
        before = start - (1 << k)
        start = np.where((before >= floor) & repeats(np.maximum(before, floor)), before, start)
    # Multiples of a run's smallest period give the same stretch again.
    by = np.lexsort((period, end, start))
    runs = np.stack([text[start], start, end, period], axis=1)[by]
    runs = runs[np.append(True, (runs[1:, 1:3] != runs[:-1, 1:3]).any(axis=1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 3], runs[:, 1]))]


def _collapse(texts: pa.Array, counts: np.ndarray, runs: np.ndarray) -> pa.Array:
    """The texts with one blank between words and only the first period of each run."""
    data, offsets = text_bytes(texts)
    starts, _ = word_starts(data, offsets)
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, runs[:, 2], -1)
    kept = np.cumsum(change[:-1]) == 0
    # A text's first word is always kept, and every other word has white space before it.
    blanks = np.delete(starts, (np.cumsum(counts) - counts)[counts > 0]) - 1
    blanks = blanks[np.delete(kept, (np.cumsum(counts) - counts)[counts > 0])]
    taken = np.repeat(np.append(False, kept), np.diff(np.concatenate([[0], starts, [len(data)]])))
    taken &= (data != 32) & ((data < 9) | (data > 13))
    taken[blanks] = True
    data = data.copy()
    data[blanks] = 32
    ends = np.append(0, np.cumsum(taken))[offsets]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(data[taken])).cast(pa.string())


def _find(least_words: int, least_times: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _BATCH_BYTES):
            words, counts = word_hashes(batch.column("text"), fold_case=False)
            runs = find_runs(words, counts, least_words, least_times)
            offsets = np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32)
            values = pa.StructArray.from_arrays(
                [pa.array(v) for v in (runs[:, 1] - (np.cumsum(counts) - counts)[runs[:, 0]], runs[:, 2] - runs[:, 1], runs[:, 3])],
                names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), values), _collapse(batch.column("text"), counts, runs)],
                names=["doc_id", "runs", "collapsed"])

    return run


def periodic_runs(documents: DataFrame, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> DataFrame:
    """Every document's periodic runs, and its text with each run cut down to its first period.

    Words are what stands between ASCII white space, exactly as written. Returns
    one row for each of ``documents`` with ``doc_id``; ``runs``, an array of
    ``start`` (the number of its first word, from 0), ``length`` and ``period``
    in words, by start and then period; and ``collapsed``, the words that stay,
    joined by one blank. A word goes if any run holds it after the run's first
    period. Null texts are empty and have no runs; repeated rows each give their
    own row; an empty table gives none. Only ``doc_id`` and ``text`` are read.
    """
    mapframes.ship(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_find(least_words, least_times), _FOUND)


def run_digests(documents: DataFrame) -> DataFrame:
    """For every document: how many runs it has, its longest one, and hashes of all runs and of the collapsed text.

    Of equally long runs the first one counts, then the one with the smaller
    period; without a run, its columns are null. ``exponent_milli`` is a
    thousand times the length over the period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    line = lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))
    return periodic_runs(documents).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
