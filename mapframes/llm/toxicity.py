"""Score texts for toxicity with a factorization machine over hashed terms.

The machine adds up a weight for every term of a text and, for every pair of its
terms, the product of their factors. So an insult can count for more beside a
word that names a group than either does alone. Terms are words without signs,
hashed into buckets. It learns from a bounded sample of labelled documents, from
terms that go with the label and from common ones that give them context.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import mapframes
from mapframes.llm.words import WITHOUT_SIGNS, slices, word_hashes

#: About so many labelled documents are used at most.
SAMPLE_ROWS = 20_000
BUCKET_BITS = 22
#: Twice the log-likelihood ratio from which a term goes with the label.
LEAST_EVIDENCE = 25.0
MOST_TELLING, MOST_COMMON = 384, 64
FACTORS = 8
THRESHOLD = 0.3


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every distinct term of every text."""
    words, counts = word_hashes(texts, WITHOUT_SIGNS)
    keys = np.unique((np.repeat(np.arange(len(counts)), counts) << BUCKET_BITS) | (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1)


def _list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows, buckets = _terms(batch.column("text"))
        offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("toxic"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(buckets.astype(np.int32)))],
            names=["toxic", "terms"])


def _evidence(with_term: np.ndarray, toxic_with_term: np.ndarray, rows: int, toxic: int) -> np.ndarray:
    """Twice the log-likelihood ratio of each term's 2 x 2 table."""
    total = np.zeros(len(with_term))
    for both, of_term, of_label in (
        (toxic_with_term, with_term, toxic), (with_term - toxic_with_term, with_term, rows - toxic),
        (toxic - toxic_with_term, rows - with_term, toxic), (rows - with_term - toxic + toxic_with_term, rows - with_term, rows - toxic)):
        total += 2 * both * np.log(np.maximum(both, 1e-9) * rows / np.maximum(of_term * float(of_label), 1e-9))
    return total


class FactorizationMachine:
    """Weights and factors of the chosen terms."""

    def __init__(self, terms: np.ndarray, steps: int = 600, rate: float = 0.03, decay: float = 1e-3):
        self.terms, self.steps, self.rate, self.decay = np.sort(terms), steps, rate, decay
        start = np.random.default_rng(0)
        self.values = {"bias": np.zeros(1), "weights": np.zeros(len(terms)), "factors": start.normal(0, 0.05, (len(terms), FACTORS))}

    def table(self, rows: np.ndarray, buckets: np.ndarray, n: int) -> np.ndarray:
        """Which of the chosen terms each of n texts has."""
        x = np.zeros((n, len(self.terms)), dtype=np.float32)
        if len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, buckets), len(self.terms) - 1)
            hit = self.terms[at] == buckets
            x[rows[hit], at[hit]] = 1
        return x

    def chances(self, x: np.ndarray) -> np.ndarray:
        v = self.values
        sums = x @ v["factors"]
        pairs = ((sums**2).sum(1) - x @ (v["factors"] ** 2).sum(1)) / 2
        return 1 / (1 + np.exp(-np.clip(v["bias"] + x @ v["weights"] + pairs, -30, 30)))

    def fit(self, x: np.ndarray, toxic: np.ndarray) -> FactorizationMachine:
        """Gradient steps with Adam's step sizes on random batches."""
        v, pick = self.values, np.random.default_rng(1)
        v["bias"][:] = np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))
        mean, square = ({k: np.zeros_like(a) for k, a in v.items()} for _ in range(2))
        for step in range(1, self.steps + 1):
            some = pick.integers(0, len(x), min(2048, len(x)))
            part = x[some]
            error = (self.chances(part) - toxic[some]) / len(part)
            slope = {"bias": np.array([error.sum()]), "weights": part.T @ error + self.decay * v["weights"],
                     "factors": part.T @ (error[:, None] * (part @ v["factors"])) + (self.decay - part.T @ error)[:, None] * v["factors"]}
            for k, g in slope.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                v[k] -= self.rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        return self


def _choose(rows: np.ndarray, buckets: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The buckets that go with the label most, and the most common ones."""
    found, index = np.unique(buckets, return_inverse=True)
    seen = np.bincount(index, minlength=len(found))
    with_label = np.bincount(index, weights=toxic[rows], minlength=len(found))
    evidence = _evidence(seen, with_label, len(toxic), int(toxic.sum()))
    telling = np.argsort(-evidence, kind="stable")[:MOST_TELLING]
    common = np.argsort(-seen, kind="stable")[:MOST_COMMON]
    return found[np.union1d(telling[evidence[telling] >= LEAST_EVIDENCE], common)]


def _fit(sample: pa.Table) -> pa.Table:
    import pickle

    toxic = sample.column("toxic").to_numpy().astype(np.float64)
    terms = pa.concat_arrays(sample.column("terms").chunks)
    rows = np.repeat(np.arange(len(toxic)), pc.list_value_length(terms).to_numpy())
    buckets = terms.flatten().to_numpy().astype(np.int64)
    machine = FactorizationMachine(_choose(rows, buckets, toxic))
    machine.fit(machine.table(rows, buckets, len(toxic)), toxic)
    return pa.table({"model": pa.array([pickle.dumps(machine)], pa.binary())})


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Learn from the texts of about ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); null labels are left out,
    and of several for one document the largest counts. Without any labelled
    document, every text scores one half.
    """
    import pickle

    mapframes.ship(documents.sparkSession)
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, labels.count())))
    sample = F.broadcast(labels.where(share < sample_rows))
    terms = documents.select("doc_id", "text").join(sample, "doc_id").select("text", F.col("toxic").cast("int")).mapInArrow(
        _list_terms, "toxic int, terms array<int>")
    fitted = terms.groupBy().applyInArrow(_fit, "model binary").collect()
    return pickle.loads(fitted[0].model) if fitted else FactorizationMachine(np.zeros(0, dtype=np.int64))


def _each_batch(machine: FactorizationMachine, result: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield result(batch, machine.chances(machine.table(*_terms(batch.column("text")), batch.num_rows)))

    return run


def score_toxicity(documents: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every document.

    Only the text decides. Null texts are empty; repeated rows score alike, other
    columns are ignored, and an empty table gives an empty result.
    """
    mapframes.ship(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_each_batch(
        machine, lambda batch, score: pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score.astype(np.float64))], names=["doc_id", "score"])),
        "doc_id long, score double")


def drop_toxic(documents: DataFrame, machine: FactorizationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    mapframes.ship(documents.sparkSession)
    return documents.mapInArrow(_each_batch(machine, lambda batch, score: batch.filter(pa.array(score < threshold))), documents.schema)


def held_out() -> Column:
    """A fixed quarter of all documents that the machine never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the documents table, learnt from the labels table without the held-out quarter."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    machine = train(documents, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()))
    return score_toxicity(documents, machine).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
