"""Tell the language of a text by prediction by partial matching.

Every language has a tree of byte contexts, from none up to four bytes, with
counts of the bytes that followed them in its own texts. A byte costs what the
longest context that was seen before predicts for it; if it never followed there,
an escape is paid and the next shorter context predicts it, without the bytes
that the longer one has already ruled out. The language whose frozen tree gives
the whole text the shortest code wins. A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import mapframes
from mapframes.llm.toxicity import held_out
from mapframes.llm.words import slices, text_bytes

#: Each language learns from about so many documents at most.
SAMPLE_ROWS = 4000
#: Bytes in the longest context.
ORDER = 4
UNKNOWN = "und"
_PIECE = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of all texts: each byte with the four before it as one number, and the rows and places where texts begin.

    Contexts begin with zeros at a text's first bytes. A long text spans several pieces.
    """
    data, offsets = text_bytes(texts)
    for lo in range(0, len(data), _PIECE):
        hi = min(len(data), lo + _PIECE)
        back = min(lo, ORDER)
        part = _LOWER[data[lo - back : hi]].astype(np.int64)
        grams = part.copy()
        for k in range(1, ORDER + 1):
            grams[k:] |= part[:-k] << (8 * k)
        grams = grams[back:]
        first, last = np.searchsorted(offsets, lo, side="right") - 1, np.searchsorted(offsets, hi)
        for k in range(ORDER):
            at = offsets[first:last] + k
            inside = (at >= lo) & (at < np.minimum(offsets[first + 1 : last + 1], hi))
            grams[at[inside] - lo] &= (1 << (8 * (k + 1))) - 1
        rows = np.arange(first, last)
        filled = np.minimum(offsets[rows + 1], hi) > np.maximum(offsets[rows], lo)
        yield grams, rows[filled], np.maximum(offsets[rows[filled]], lo) - lo


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        langs = batch.column("lang").dictionary_encode()
        codes = langs.indices.to_numpy()
        for grams, rows, starts in _grams(batch.column("text")):
            lang = np.repeat(codes[rows], np.diff(np.append(starts, len(grams)))).astype(np.int64)
            found, n = np.unique(grams | (lang << 48), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(found >> 48)), pa.array(found & ((1 << 48) - 1)), pa.array(n)], names=["lang", "gram", "n"])


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their values; the keys are sorted already."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(values, first) if len(first) else values


def _find(keys: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the sought numbers in sorted keys, and whether they are there."""
    at = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
    return at, keys[at] == sought


class ContextTree:
    """One language's counts of bytes after contexts of every length."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels = []
        for k in range(ORDER + 1):
            cut = grams & ((1 << (8 * (k + 1))) - 1)
            by = np.argsort(cut, kind="stable")
            seen, n = _sums(cut[by], counts[by])
            contexts, total = _sums(seen >> 8, n)
            _, kinds = _sums(seen >> 8, np.ones(len(seen), dtype=np.int64))
            # What the next shorter context has counted for the same bytes.
            known = np.zeros_like(total)
            if k:
                shorter, shorter_n = self.levels[-1][:2]
                at, _ = _find(shorter, seen & ((1 << (8 * k)) - 1))
                _, known = _sums(seen >> 8, shorter_n[at])
            self.levels.append((seen, n, contexts, total, kinds, known))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Bits for the last byte of each number after the bytes before it."""
        bits = np.zeros(len(grams))
        open_ = np.arange(len(grams))
        ruled_out, kinds_out = np.zeros(len(grams), dtype=np.int64), np.zeros(len(grams), dtype=np.int64)
        for k in range(ORDER, -1, -1):
            seen, n, contexts, total, kinds, known = self.levels[k]
            gram = grams[open_] & ((1 << (8 * (k + 1))) - 1)
            at, there = _find(contexts, gram >> 8)
            left, new = total[at] - ruled_out[open_], kinds[at] - kinds_out[open_]
            # Where nothing new can follow, the escape is certain and free.
            live = there & (new > 0)
            spot, hit = _find(seen, gram)
            hit &= live
            bits[open_[live]] += np.log2((left + new)[live]) - np.log2(np.where(hit, n[spot], new)[live])
            ruled_out[open_[there]], kinds_out[open_[there]] = known[at[there]], kinds[at[there]]
            open_ = open_[~hit]
        bits[open_] += np.log2(np.maximum(1, 256 - kinds_out[open_]))
        return bits


def train(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, ContextTree]:
    """A context tree for every language in ``lang``, each from the whole texts of about ``sample_rows`` documents.

    The documents are chosen by a hash of their ``doc_id``. Rows without text or language are left out.
    """
    mapframes.ship(documents.sparkSession)
    rows = documents.where("text != '' and lang is not null").select("doc_id", "text", "lang")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("rows"))
    # One row per language, of which the driver also keeps a tree.
    sample = rows.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), "rows") < sample_rows)
    counts = sample.select("lang", "text").mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counts.toArrow().sort_by("gram")
    langs = table.column("lang")
    trees = {}
    for lang in sorted(langs.unique().to_pylist()):
        own = table.filter(pc.equal(langs, lang))
        trees[lang] = ContextTree(own.column("gram").to_numpy(), own.column("n").to_numpy())
    return trees


def _identify(trees: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs = pa.array([*trees.value, UNKNOWN], pa.string())
        for batch in slices(batches, "text"):
            bits = np.zeros((batch.num_rows, len(trees.value)))
            for grams, rows, starts in _grams(batch.column("text")):
                different, place = np.unique(grams, return_inverse=True)
                for k, tree in enumerate(trees.value.values()):
                    bits[rows, k] += np.add.reduceat(tree.code_lengths(different)[place], starts)
            known = batch.column("lettered").to_numpy(zero_copy_only=False) & (len(trees.value) > 0)
            best, score = np.full(batch.num_rows, len(trees.value)), np.zeros(batch.num_rows)
            if len(trees.value):
                best = np.where(known, bits.argmin(axis=1), best)
                score = known / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), langs.take(pa.array(best)), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return run


def identify_languages(documents: DataFrame, trees: dict[str, ContextTree]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its whole text alone.

    The score is the language's share of the likelihood of all languages. Null
    and empty texts and those without any letter are ``und`` with a score of 0,
    as is every text if no language was learnt. Of equally likely languages the
    first in order is taken. Repeated rows each give their own row, and an empty
    table gives none.
    """
    spark = documents.sparkSession
    mapframes.ship(spark)
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(_identify(spark.sparkContext.broadcast(trees)), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the documents table, learnt without the held-out quarter."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return identify_languages(documents, train(documents.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
