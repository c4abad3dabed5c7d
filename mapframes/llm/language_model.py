"""Score texts with a word n-gram model learned from the same table.

The model is a weighted automaton with failure arcs. A state is a context seen
in training; its arcs are the words seen after it. A word without an arc takes
the failure arc to the next shorter context and pays that arc's weight. With
``c`` for training counts and ``m`` for ``PRIOR``, an arc for word ``v`` from
context ``u`` has probability ``(c(uv) + m * p(v | shorter u)) / (c(u) + m)``,
and the failure arc ``m / (c(u) + m)``. The root knows all training words; a new
word has the share of training words seen once.

The model can be as large as the corpus, so no task holds all of it. Documents
are dealt into blocks of bounded size. Each block sends its distinct n-grams,
sorted and packed by ranges of their hashes, to the task that counts a range
over all blocks, and gets back the counts in the same order. From these it builds
the states and arcs that its own texts can reach. Then all texts move through the
automaton together, a word at each step.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import mapframes
from mapframes.llm.words import mix, word_hashes

ORDER = 3
PRIOR = 300.0
BLOCK_BYTES = 6 << 20
#: Texts are cut into stretches of so many words that move through the automaton side by side.
STRETCH = 512
_END = mix(np.array([0xE0D], dtype=np.uint64))[0]
_COUNTS = "block long, part long, keys binary, counts binary, tokens long, types long, once long"


def _pack(keys: np.ndarray, width: int) -> bytes:
    """Sorted numbers of some bits: the lower bytes as they are, and the rest as steps in a row of bits."""
    spare = width - len(keys).bit_length() - 3
    low = min(7, max(0, -(-spare // 8)))
    steps = (keys >> np.uint64(8 * low)).astype(np.int64) + np.arange(len(keys))
    row = np.zeros(int(steps[-1]) + 1, dtype=np.uint8)
    row[steps] = 1
    lower = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :low]
    return bytes([low]) + lower.T.tobytes() + np.packbits(row).tobytes()


def _unpack(data: bytes, n: int) -> np.ndarray:
    low = data[0]
    keys = np.zeros((n, 8), dtype=np.uint8)
    keys[:, :low] = np.frombuffer(data, np.uint8, n * low, 1).reshape(low, n).T
    steps = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, -1, 1 + n * low))) - np.arange(n)
    return keys.view("<u8").ravel() + (steps.astype(np.uint64) << np.uint64(8 * low))


def _narrow(counts: np.ndarray) -> bytes:
    """Counts compressed with a byte for each; the few that need more follow in full."""
    large = counts[counts >= 255].astype("<u8")
    return zlib.compress(np.minimum(counts, 255).astype(np.uint8).tobytes() + large.tobytes() + np.array([len(large)], "<u8").tobytes(), 1)


def _widen(data: bytes) -> np.ndarray:
    data = zlib.decompress(data)
    large = int(np.frombuffer(data[-8:], "<u8")[0])
    counts = np.frombuffer(data, np.uint8, len(data) - 8 * (large + 1)).astype(np.uint64 if large else np.uint8)
    if large:
        counts[counts == 255] = np.frombuffer(data, "<u8", large, len(counts))
    return counts


class _Block:
    """The n-grams of one block's texts; each text ends with an end token.

    ``keys`` holds the ``width`` first bits of their hashes, ``index`` which key each n-gram has, and ``at`` where
    it ends, for words first and then for longer ones.
    """

    def __init__(self, texts: pa.ChunkedArray, order: int, width: int):
        words, counts = word_hashes(pa.concat_arrays(texts.cast(pa.large_string()).chunks))
        ends = np.cumsum(counts)
        tokens = np.insert(words, ends, _END)
        self.lengths = counts + 1
        self.starts = np.cumsum(self.lengths) - self.lengths
        place = np.arange(len(tokens)) - np.repeat(self.starts, self.lengths)
        # The lowest bit tells words from longer n-grams.
        short = lambda hashes: hashes >> np.uint64(64 - width)
        levels, self.at, run = [short(tokens) | np.uint64(1)], [np.arange(len(tokens))], tokens
        for n in range(1, order):
            run = mix(run[:-1] * np.uint64(0x9E3779B97F4A7C15) + tokens[n:])
            at = np.flatnonzero(place >= n)
            levels.append(short(run[at - n]) & ~np.uint64(1))
            self.at.append(at)
        self.sizes = [len(x) for x in levels]
        self.keys, self.index = np.unique(np.concatenate(levels), return_inverse=True)

    def parts(self, bits: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of hashes that occur, and where each begins in ``keys``."""
        return np.unique(self.keys >> np.uint64(width - bits), return_index=True)


class _Automaton:
    """States and arcs that a block's texts can reach, from the counts of its n-grams.

    A state is the key of a context seen in training, and the last one is the root.
    """

    def __init__(self, block: _Block, totals: np.ndarray, corpus: dict, prior: float):
        root, levels = len(totals), np.split(block.index, np.cumsum(block.sizes)[:-1])
        tokens = corpus["tokens"]
        self.new_word = (corpus["once"] + 1) / (tokens + 2)
        self.failure = np.full(root + 1, root)
        self.miss = np.zeros(root + 1)
        self.miss[:root] = np.log10(prior / (totals + prior))
        chance, arcs = np.zeros(root), []
        ending = np.full(block.sizes[0], root)
        for n, (at, keys) in enumerate(zip(block.at, levels)):
            # Each n-gram once, at any of its places, if training has it.
            places = np.full(root, -1)
            places[keys] = at
            own = np.flatnonzero((places >= 0) & (totals > 0))
            place = places[own]
            if n == 0:
                context = np.full(len(own), root)
                chance[own] = (1 - self.new_word) * totals[own] / max(tokens, 1)
            else:
                context, shorter = ending[place - 1], ending[place]
                chance[own] = (totals[own] + prior * chance[shorter]) / (totals[context] + prior)
                self.failure[own] = shorter
            # The longest n-grams lead to the state of their last words.
            target = own if n < len(levels) - 1 or n == 0 else ending[place]
            arcs.append((context, levels[0][place], np.log10(chance[own]), target))
            ending = np.full(block.sizes[0], root)
            ending[at] = keys
        context, word, weight, target = (np.concatenate(c) for c in zip(*arcs))
        by = np.argsort(context * (root + 1) + word)
        self.word, self.weight, self.target, self.root = word[by], weight[by], target[by], root
        # Where each state's arcs begin; those of the root, which has the most, are also listed by word.
        self.begin = np.append(0, np.cumsum(np.bincount(context, minlength=root + 1)))
        self.from_root = np.full(root, -1)
        self.from_root[self.word[self.begin[root] :]] = np.arange(self.begin[root], len(by))
        if len(levels) == 1:
            self.target = np.full(len(by), root)

    def _arcs(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The arc of each state for a word, -1 without one."""
        first, last = self.begin[state], self.begin[state + 1] - 1
        at_root = np.flatnonzero(state == self.root)
        first[at_root] = last[at_root] = self.from_root[word[at_root]]
        wide = np.flatnonzero(first < last)
        while len(wide):
            middle = (first[wide] + last[wide]) // 2
            after = self.word[middle] < word[wide]
            first[wide[after]] = middle[after] + 1
            last[wide[~after]] = middle[~after]
            wide = wide[first[wide] < last[wide]]
        found = (first == last) & (first >= 0)
        found[found] = self.word[first[found]] == word[found]
        return np.where(found, first, -1)

    def follow(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next state of each text after its next word, and the log10 probability of that word."""
        state, score = state.copy(), np.zeros(len(state))
        waiting = np.arange(len(state))
        while len(waiting):
            arc = self._arcs(state[waiting], word[waiting])
            found = arc >= 0
            score[waiting[found]] += self.weight[arc[found]]
            failed = waiting[~found]
            at_root = state[failed] == self.root
            state[waiting[found]] = self.target[arc[found]]
            score[failed[at_root]] += np.log10(self.new_word)
            waiting = failed[~at_root]
            score[waiting] += self.miss[state[waiting]]
            state[waiting] = self.failure[state[waiting]]
        return state, score

    def traverse(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
        """The log10 probability of every word, in one pass from left to right.

        A state depends on the last ``order`` - 1 words only, so a stretch within a text begins that many words early.
        """
        pieces = -(-lengths // STRETCH)
        text = np.repeat(np.arange(len(lengths)), pieces)
        place = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
        early = np.minimum(place, order - 1)
        begin, end = starts[text] + place - early, starts[text] + np.minimum(place + STRETCH, lengths[text])
        by = np.argsort(begin - end, kind="stable")
        begin, end, early = begin[by], end[by], early[by]
        state, scores = np.full(len(begin), self.root), np.zeros(len(words))
        for step in range(int((end - begin).max())):
            # The longest stretches come first, so those that go on are at the front.
            going = int(np.searchsorted(begin - end, -step))
            at = begin[:going] + step
            state[:going], score = self.follow(state[:going], words[at])
            counted = step >= early[:going]
            scores[at[counted]] = score[counted]
        return scores


def _counter(order: int, bits: int, width: int):
    def count(documents: pa.Table) -> pa.Table:
        block = _Block(documents.column("text"), order, width)
        training = ~np.array(documents.column("held_out").to_pylist(), dtype=bool)
        by_token = np.repeat(training, block.lengths)
        weights = np.concatenate([by_token[at] for at in block.at])
        counts = np.bincount(block.index, weights=weights, minlength=len(block.keys)).astype(np.uint32)
        part, begin = block.parts(bits, width)
        end = [*begin[1:], len(block.keys)]
        number = documents.column("block")[0].as_py()
        n = len(part)
        nothing = pa.nulls(n, pa.int64())
        packed = [_pack(block.keys[a:b] - (p << np.uint64(width - bits)), width - bits) for p, a, b in zip(part, begin, end)]
        return pa.table({
            "block": pa.array([number] * n, pa.int64()), "part": pa.array(part.astype(np.int64)), "keys": pa.array(packed, pa.binary()),
            "counts": pa.array([_narrow(counts[a:b]) for a, b in zip(begin, end)], pa.binary()),
            "tokens": nothing, "types": nothing, "once": nothing})

    return count


def _total(part: pa.Table) -> pa.Table:
    """Add up a range's counts over all blocks and answer each block in its own order."""
    counts = [_widen(x.as_py()) for x in part.column("counts")]
    ends = np.cumsum([len(c) for c in counts])
    keys = np.concatenate([_unpack(x.as_py(), len(c)) for x, c in zip(part.column("keys"), counts)])
    found, index = np.unique(keys, return_inverse=True)
    totals = np.bincount(index, weights=np.concatenate(counts), minlength=len(found)).astype(np.uint64)
    words = totals[(found & np.uint64(1)) == 1]
    answers = [_narrow(x) for x in np.split(totals[index], ends[:-1])]
    n = len(counts)
    number = part.column("part")[0].as_py()
    nothing = pa.nulls(n, pa.binary())
    # The first row also carries what the range adds to the totals of the corpus.
    first = lambda value: pa.array([int(value)] + [0] * (n - 1), pa.int64())
    return pa.table({
        "block": part.column("block"), "part": pa.array([number] * n, pa.int64()), "keys": nothing,
        "counts": pa.array(answers, pa.binary()), "tokens": first(words.sum()), "types": first((words > 0).sum()),
        "once": first((words == 1).sum())})


def _scorer(order: int, width: int, prior: float):
    def score(documents: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(documents.column("text"), order, width)
        rows = sorted(zip(answers.column("part").to_pylist(), answers.column("counts").to_pylist()))
        totals = np.concatenate([_widen(data) for _, data in rows]).astype(np.float64)
        corpus = answers.column("corpus")[0].as_py()
        word = block.index[: block.sizes[0]]
        automaton = _Automaton(block, totals, corpus, prior)
        scores = automaton.traverse(word, block.starts, block.lengths, order)
        words = totals[word]
        add = lambda x: np.add.reduceat(x, block.starts)
        return pa.table({
            "doc_id": documents.column("doc_id"), "held_out": documents.column("held_out"),
            "n_tokens": pa.array(block.lengths.astype(np.int64)),
            "n_known": pa.array(add((words > 0).astype(np.int64))),
            "train_tokens": pa.array([corpus["tokens"]] * len(block.lengths), pa.int64()),
            "base_score": pa.array(add(np.log10((words + 1) / (corpus["tokens"] + corpus["types"] + 1)))),
            "score": pa.array(add(scores))})

    return score


def score_texts(documents: DataFrame, order: int = ORDER, prior: float = PRIOR,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probabilities of all texts under a model of the rows that aren't held out.

    ``documents`` has ``doc_id``, ``text`` and the boolean ``held_out``; null
    counts as false, a null text as empty, and other columns are ignored. Words
    are runs of other than ASCII white space, with A-Z as a-z, and every text
    ends with an end token. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that training has), ``train_tokens``, ``base_score``
    (single words with one added to each count) and ``score``. Repeated rows
    are scored each; an empty table gives an empty result.
    """
    mapframes.ship(documents.sparkSession)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    # A task that counts a range of hashes holds about as many n-grams as two blocks.
    bits = (blocks // 2).bit_length()
    # Of so many bits, one n-gram in a million or fewer shares its hash with another.
    width = min(62, max(bits, int(size).bit_length() + 18))
    dealt = documents.select(
        F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    counted = dealt.groupBy("block").applyInArrow(_counter(order, bits, width), _COUNTS)
    totals = counted.groupBy("part").applyInArrow(_total, _COUNTS)
    corpus = totals.agg(F.struct(*[F.sum(c).alias(c) for c in ("tokens", "types", "once")]).alias("corpus"))
    answers = totals.select("block", "part", "counts").withColumn("corpus", corpus.scalar())
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scorer(order, width, prior),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score the documents table, holding out a seventh of the documents by a checksum of their id."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(documents.withColumn("held_out", held_out))
