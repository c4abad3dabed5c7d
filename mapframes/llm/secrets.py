"""Find passwords, tokens and keys in texts with a trigram index.

Every rule is a regular expression. The trigrams that any match must contain are
derived from it as a Boolean query. An inverted index lists, for each of these
trigrams, the texts that hold it; the rules' queries intersect and unite these
lists, and only the texts that remain are searched with the expression itself.
Rules without such trigrams search every text. All of it is DataFrame operations.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapframes.llm.spans import count_kind, find_spans, join_spans, none, redact, spans_text, with_text
from mapframes.sinks.extract import materialize

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: Kind, pattern, and the least length of what stands after the sign in an assignment.
RULES = (
    ("assign", _ASSIGN + "[A-Za-z0-9+/_.=-]+"),
    ("access", "AKIA[A-Z0-9]{14,}"),
    ("hex", "[0-9a-f]{16,}"),
    ("github", "gh[opsur]_[A-Za-z0-9]{36,}"),
    ("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    ("google", "AIza[A-Za-z0-9_-]{35}"),
    ("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    ("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
BASE_KINDS = 3
LEAST_VALUE = 12
KINDS = [kind for kind, _ in RULES]

#: A query: any of its clauses, each a set of trigrams that occur together. None: no trigram is certain.
Query = list[frozenset[str]] | None


def _and(a: Query, b: Query) -> Query:
    return b if a is None else a if b is None else [x | y for x in a for y in b]


def _query(tree) -> Query:
    """The trigrams, lower-cased, that every match of a parsed expression contains."""
    query, run = None, ""

    def close(run: str) -> Query:
        return [frozenset(run[i : i + 3].lower() for i in range(len(run) - 2))] if len(run) > 2 else None

    for op, value in tree:
        name = str(op)
        if name == "LITERAL":
            run += chr(value)
            continue
        query, run = _and(query, close(run)), ""
        if name == "SUBPATTERN":
            query = _and(query, _query(value[-1]))
        elif name == "BRANCH":
            parts = [_query(part) for part in value[1]]
            query = _and(query, None if None in parts else [clause for part in parts for clause in part])
        elif name == "MAX_REPEAT" and value[0]:
            query = _and(query, _query(value[2]))
    return _and(query, close(run))


def trigram_query(pattern: str) -> Query:
    return _query(re._parser.parse(pattern))


def index_trigrams(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram``, ``text_key``: the texts that contain each trigram in any case."""
    low = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in trigrams]))
    return documents.select(_text_key().alias("text_key"), F.explode(held).alias("trigram"))


def _text_key() -> Column:
    return F.xxhash64("text", F.length("text"))


def _candidates(documents: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """``text_key`` and ``rules``: the rules whose trigram query the text meets."""
    trigrams = sorted({t for q in queries.values() for clause in q for t in clause})
    texts = index_trigrams(documents, trigrams).groupBy("text_key").agg(F.collect_set("trigram").alias("held"))

    def meets(clause: frozenset[str]) -> Column:
        return reduce(lambda a, b: a & b, [F.array_contains("held", t) for t in sorted(clause)])

    met = [F.when(reduce(lambda a, b: a | b, [meets(c) for c in q]), F.lit(rule)) for rule, q in queries.items()]
    return materialize(texts.select("text_key", F.array_compact(F.array(*met)).alias("rules")).where("size(rules) > 0"), "candidates")


def _long_enough(hit: Column) -> Column:
    return F.length(F.regexp_replace(hit, F.lit("^" + _ASSIGN), F.lit(""))) >= LEAST_VALUE


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add ``secrets`` to every document: spans with start, kind (index in ``KINDS``), end and the matched text.

    Positions are code points, ends exclusive. Null texts have no secrets.
    Repeated rows are searched each, and all columns stay as they are; a column
    named ``secrets`` is replaced. An empty table gives an empty result.
    """
    queries = {rule: trigram_query(pattern) for rule, (_, pattern) in enumerate(RULES)}
    found = _candidates(documents, {rule: q for rule, q in queries.items() if q})
    rows = documents.select(F.struct("*").alias("document"), F.coalesce("text", F.lit("")).alias("text"), _text_key().alias("text_key"))
    parts = []
    for rule, (kind, pattern) in enumerate(RULES):
        keep: Callable | None = _long_enough if kind == "assign" else None
        reached = F.array_contains("rules", rule) if queries[rule] else F.col("text").rlike(pattern)
        parts.append(F.when(reached, find_spans(F.col("text"), rule, pattern, keep)).otherwise(none()))
    return rows.join(found, "text_key", "left").select(
        *[F.col("document")[c].alias(c) for c in documents.columns if c != "secrets"], join_spans(parts).alias("secrets"))


def redact_secrets(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """All documents, with ``mark`` in place of every secret."""
    found = find_secrets(documents.select("text", F.struct("*").alias("document")))
    return with_text(found, documents.columns, redact(F.col("text"), F.col("secrets"), mark))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document of the documents table."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    secrets = F.col("secrets")
    base = F.filter(secrets, lambda s: s["kind"] < BASE_KINDS)
    return found.select(
        "doc_id", *[count_kind(secrets, k).alias(f"n_{KINDS[k]}") for k in range(BASE_KINDS)],
        F.sha2(spans_text(base, KINDS), 256).alias("base_sha256"), spans_text(secrets, KINDS).alias("spans"))
