"""Hashes of the words and word runs of many texts at once.

The functions work on whole Arrow columns inside Spark tasks. A word is a run
of bytes other than the ASCII white space characters; A-Z count as a-z. Null
texts are empty. Memory beyond the column itself is a few bytes for each word
and a fixed-size piece of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PIECE = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[_SPACES] = 0
    return codes


_CODES = {fold_case: _byte_codes(fold_case) for fold_case in (True, False)}
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(max(n, _PIECE), base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts (one more entry ends the last)."""
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(offsets), dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte position of every word, and the number of words of each text."""
    word = ~_SPACES[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = word[heads]
    starts = np.flatnonzero(first)
    return starts, np.diff(np.searchsorted(starts, offsets))


#: Bytes as they are, but for ASCII signs, which become blanks.
WITHOUT_SIGNS = np.array([b if chr(b).isalnum() or b >= 128 else 32 for b in range(256)], dtype=np.uint8)


def word_hashes(texts: pa.Array, spelling: np.ndarray | None = None, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of all texts in order, and the number of words of each text.

    ``spelling`` gives the byte to read for each of the 256 bytes. Without
    ``fold_case``, A-Z differ from a-z.
    """
    data, offsets = text_bytes(texts)
    if spelling is not None:
        data = spelling[data]
    starts, counts = word_starts(data, offsets)
    out = np.empty(len(starts), dtype=np.uint64)
    lo = 0
    while lo < len(starts):
        begin = starts[lo]
        hi = int(np.searchsorted(starts, begin + _PIECE))
        end = starts[hi] if hi < len(starts) else len(data)
        at = starts[lo:hi] - begin
        up, down = _power_tables(int(end - begin))
        out[lo:hi] = np.add.reduceat(_CODES[fold_case][data[begin:end]] * up, at) * down[at]
        lo = hi
    return mix(out), counts


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` consecutive words; the caller leaves out runs that cross texts."""
    size = max(0, len(words) - n + 1)
    out = np.full(size, n, dtype=np.uint64)
    for k in range(n):
        out = mix(out * _BASE + words[k : k + size])
    return out


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, or a single longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        lo = 0
        while lo < batch.num_rows:
            before = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(lo, hi - lo)
            lo = hi
