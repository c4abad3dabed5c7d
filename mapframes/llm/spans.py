"""Places in texts that match patterns, as column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<start:long,kind:int,end:long,hit:string>>"


def none() -> Column:
    return F.array().cast(SPAN)


def find_spans(text: Column, kind: int, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost matches that don't overlap: start, kind, end (code points, exclusive) and the matched string.

    The pattern has no capturing groups. ``keep`` says which matches stay; one
    that doesn't is dropped and its characters aren't searched again.
    """
    # \\G makes every match begin where the last one ended, so the text before a hit is part of the match.
    search = F.lit(rf"(?s)\G.*?({pattern})")
    pairs = F.arrays_zip(F.regexp_extract_all(text, search, F.lit(0)).alias("all"), F.regexp_extract_all(text, search, F.lit(1)).alias("hit"))
    state = F.struct(F.lit(0).cast("long").alias("at"), none().alias("found"))

    def add(s: Column, pair: Column) -> Column:
        end = s["at"] + F.length(pair["all"])
        span = F.struct((end - F.length(pair["hit"])).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.concat(s["found"], F.array(span)).alias("found"))

    found = F.aggregate(pairs, state, add, lambda s: s["found"])
    return F.filter(found, lambda s: keep(s["hit"])) if keep else found


def spans_text(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def redact(text: Column, spans: Column, mark: str) -> Column:
    """The text with ``mark`` in place of every span; spans that overlap get one mark."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def cut(s: Column, span: Column) -> Column:
        between = F.substring(text, (s["at"] + 1).cast("int"), (span["start"] - s["at"]).cast("int"))
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"),
                        F.when(span["start"] < s["at"], s["out"]).otherwise(F.concat(s["out"], between, F.lit(mark))).alias("out"))

    rest = lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(F.array_sort(spans), start, cut, rest)).otherwise(text)


def join_spans(parts: list[Column]) -> Column:
    return reduce(lambda a, b: F.concat(a, b), parts)


def with_text(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The ``columns`` of each row's ``document``, with another text."""
    return rows.select(*[text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in columns])
