"""Find benchmark items inside documents, allowing for edits.

An item of m words may differ from a passage by a fifth of m word edits. It is
split into one piece more than that, so a passage within the budget contains at
least one piece unchanged. Documents are searched for all pieces at once; around
every hit, bit-parallel edit distance looks for the whole item.

Items go to the tasks in blocks of bounded size, one pass over the documents for
each, so a benchmark of any size is searched whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import mapframes
from mapframes.llm.words import WITHOUT_SIGNS, mix, slices, word_hashes

EDITS = 0.2
#: Ordinary text contains items that have both fewer words and fewer characters than this.
FEWEST_WORDS, FEWEST_CHARACTERS = 5, 16
#: Characters of scripts without spaces.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
#: Punctuation beyond ASCII, which ``WITHOUT_SIGNS`` blanks.
_SIGNS = r"[\x{2010}-\x{205E}\x{3000}-\x{3004}\x{3008}-\x{3020}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF5B}-\x{FF65}]+"
BLOCK_BYTES = 16 << 20


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts and their number in each, without punctuation.

    A character of a script without spaces is a word.
    """
    plain = pc.replace_substring_regex(texts, _SIGNS, " ")
    return word_hashes(pc.replace_substring_regex(plain, _UNSPACED, r" \1 "), WITHOUT_SIGNS)


def _telling(texts: pa.Array) -> np.ndarray:
    """Which texts are long enough to search for; a character of a script without spaces counts as two."""
    texts = pc.fill_null(texts, "")
    spaced = pc.utf8_trim_whitespace(pc.replace_substring_regex(texts, r"\s+", " "))
    size = pc.add(pc.utf8_length(spaced), pc.count_substring_regex(texts, _UNSPACED)).to_numpy(zero_copy_only=False)
    return (word_hashes(texts)[1] >= FEWEST_WORDS) | (size >= FEWEST_CHARACTERS)


def _runs(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of all runs of 1, 2, ... words."""
    run = words
    for n in range(1, min(longest, len(words)) + 1):
        if n > 1:
            run = mix(run[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[n - 1 :])
        yield n, run


class PieceIndex:
    """The pieces of a block of items, sorted by hash for each piece length."""

    def __init__(self, items: list[tuple[int | None, str | None]]):
        texts = pa.array([text for _, text in items], pa.large_string())
        words, counts = _words(texts)
        self.items, pieces, end = [], {}, 0
        for (item_id, _), m, telling in zip(items, counts.tolist(), _telling(texts).tolist()):
            own, end = words[end : end + m], end + m
            if not telling or not m:
                continue
            edits = int(m * EDITS)
            cuts = [m * k // (edits + 1) for k in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                piece = [run for _, run in _runs(own[a:b], b - a)][-1][0]
                pieces.setdefault(b - a, []).append((int(piece), len(self.items), a))
            where: dict[int, int] = {}
            for k, word in enumerate(own.tolist()):
                where[word] = where.get(word, 0) | 1 << k
            self.items.append((item_id, m, edits, where))
        self.pieces = {}
        for n, rows in pieces.items():
            rows.sort()
            self.pieces[n] = (np.array([r[0] for r in rows], dtype=np.uint64), np.array([r[1:] for r in rows]))

    def search(self, texts: pa.Array) -> list[tuple[int, int, int, int]]:
        """Row, item, distance and last word of the best place of every item found in every text."""
        words, counts = _words(texts)
        ends = np.cumsum(counts)
        windows: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for n, run in _runs(words, max(self.pieces, default=0)):
            if n not in self.pieces:
                continue
            hashes, rows = self.pieces[n]
            first = np.searchsorted(hashes, run)
            hits = np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == run)
            texts_hit = np.searchsorted(ends, hits, side="right")
            whole = hits + n <= ends[texts_hit]
            for at, row in zip(hits[whole].tolist(), texts_hit[whole].tolist()):
                k = int(first[at])
                while k < len(hashes) and hashes[k] == run[at]:
                    item, offset = rows[k].tolist()
                    _, m, edits, _ = self.items[item]
                    low, high = int(ends[row] - counts[row]), int(ends[row])
                    start = at - offset
                    windows.setdefault((row, item), []).append((max(low, start - edits), min(high, start + m + edits)))
                    k += 1
        found = []
        for (row, item), places in windows.items():
            _, m, edits, where = self.items[item]
            best = min(_closest(words, where, m, a, b) for a, b in _merged(places))
            if best[0] <= edits:
                found.append((row, item, best[0], best[1] - int(ends[row] - counts[row])))
        return found


def _merged(places: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    places.sort()
    low, high = places[0]
    for a, b in places[1:]:
        if a > high:
            yield low, high
            low, high = a, b
        high = max(high, b)
    yield low, high


def _closest(words: np.ndarray, where: dict[int, int], m: int, start: int, end: int) -> tuple[int, int]:
    """Least word edits between the item and any passage of the window, and the passage's last word."""
    every, top = (1 << m) - 1, 1 << (m - 1)
    up, down, distance = every, 0, m
    best = (m, start)
    for at in range(start, end):
        same = where.get(int(words[at]), 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right = down | ~(diagonal | up) & every
        left = diagonal & up
        distance += bool(right & top) - bool(left & top)
        right, left = right << 1 & every, left << 1 & every
        up = left | ~(diagonal | right) & every
        down = right & diagonal
        best = min(best, (distance, at))
    return best


def _blocks(benchmark: DataFrame) -> Iterator[PieceIndex]:
    """Items in blocks of about ``BLOCK_BYTES`` of text."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // BLOCK_BYTES
    for k in range(count):
        block = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k)
        yield PieceIndex([tuple(r) for r in block.select(F.col("item_id").cast("long"), "text").distinct().collect()])


def _finder(index: PieceIndex) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids = batch.column("doc_id")
            found = index.search(batch.column("text"))
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array([f[0] for f in found], pa.int64())), pa.array([index.items[f[1]][0] for f in found], pa.int64()),
                pa.array([index.items[f[1]][1] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.int64()),
                pa.array([f[3] for f in found], pa.int64())], names=["doc_id", "item_id", "item_words", "edits", "last_word"])

    return find


def find_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains.

    Returns ``doc_id``, ``item_id``, ``item_words``, ``edits`` (word edits of the
    closest passage) and ``last_word`` (its end, words from 0). Words are runs of
    letters and digits, A-Z as a-z, and single characters in scripts without
    spaces; punctuation counts as white space, so a copy without it is found. Items of fewer than ``FEWEST_WORDS`` words are searched if they have
    ``FEWEST_CHARACTERS`` characters, those of scripts without spaces counting
    twice; ordinary text contains shorter ones. Null texts are empty; repeated
    documents are reported each, repeated items once, and items of signs alone never.
    Without documents or items, nothing is found.
    """
    mapframes.ship(documents.sparkSession)
    rows, found = documents.select(F.col("doc_id").cast("long"), "text"), None
    for index in _blocks(benchmark):
        part = rows.mapInArrow(_finder(index), "doc_id long, item_id long, item_words long, edits long, last_word long")
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    mapframes.ship(documents.sparkSession)
    for index in _blocks(benchmark):
        def clean(batches: Iterator[pa.RecordBatch], index: PieceIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[f[0] for f in index.search(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
