"""Find license wording with templates that have optional and replaceable regions.

In a template, ``[[...]]`` is wording that may be left out and ``{{n}}`` stands
for up to n words of any kind. Each template becomes an automaton over words. It
accepts a place in a text when all mandatory wording stands there exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import mapframes
from mapframes.llm.words import slices

#: Phrases that name a license by themselves.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
#: Statements and opening wording of common licenses.
TEMPLATES = (
    ("mit", "the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software {{12}} to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license [[version]] 2 [[0]]"),
    ("cc-by-nc", "creative commons attribution noncommercial [[{{1}}]] [[4 0]] [[international]] license"),
    ("cc-by", "licensed under [[a]] [[the]] creative commons attribution [[4 0]] [[international]] license"),
    ("gpl-2", "gnu general public license [[as published by the free software foundation either]] version 2"),
    ("gpl-3", "gnu general public license [[as published by the free software foundation either]] version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-2", "subject to the terms of the mozilla public license [[v]] [[version]] 2 0"),
    ("all-rights-reserved", "[[copyright {{6}}]] all rights reserved"),
)
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class Automaton:
    """A template as states joined by words, any word (``None``) or nothing."""

    def __init__(self, template: str):
        self.steps: list[dict[bytes | None, int]] = [{}]
        self.skips: dict[int, list[int]] = {}
        opened, mandatory = [], []
        for token in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|[^\s\[\]{}]+", template):
            here = len(self.steps) - 1
            if token == "[[":
                opened.append(here)
            elif token == "]]":
                self.skips.setdefault(opened.pop(), []).append(here)
            elif token.startswith("{{"):
                most = int(token[2:-2])
                for k in range(most):
                    self.steps[-1][None] = here + k + 1
                    self.skips.setdefault(here + k, []).append(here + most)
                    self.steps.append({})
            else:
                word = token.encode()
                self.steps[-1][word] = here + 1
                self.steps.append({})
                if not opened:
                    mandatory.append(word)
        self.final = len(self.steps) - 1
        #: A word without which no text matches.
        self.anchor = max(mandatory, key=len)
        self.first = self._closed({0})
        self.first_words = {w for s in self.first for w in self.steps[s]}

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.skips.get(todo.pop(), ()):
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states

    def match(self, words: list[bytes], start: int) -> int | None:
        """The end of the shortest match that begins at a word, if any."""
        states = self.first
        for at in range(start, len(words)):
            states = self._closed({n for s in states for w, n in self.steps[s].items() if w is None or w == words[at]})
            if self.final in states:
                return at + 1
            if not states:
                return None
        return None

    def places(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        for start, word in enumerate(words):
            if word in self.first_words and (end := self.match(words, start)):
                yield start, end


_AUTOMATA = [(True, label, Automaton(text)) for label, text in PHRASES.items()] + [
    (False, label, Automaton(text)) for label, text in TEMPLATES]
_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def scan_text(text: str | None) -> tuple:
    """Number of words, of phrase places, their first and last start, both label lists, and the share of words covered."""
    normal = (text or "").encode().translate(_TO_WORDS)
    words = normal.split()
    starts, named, labels, covered = [], set(), set(), set()
    for phrase, label, automaton in _AUTOMATA:
        if automaton.anchor not in normal:
            continue
        for start, end in automaton.places(words):
            labels.add(label)
            covered.update(range(start, end))
            if phrase:
                starts.append(start)
                named.add(label)
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(named)), ",".join(sorted(labels)), len(covered) / max(1, len(words)))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = [scan_text(t.as_py()) for t in batch.column("text")]
        columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(_SCHEMA)[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], schema=_SCHEMA)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """License labels for every document.

    Words are runs of a-z, 0-9 and other than ASCII characters, A-Z as a-z.
    Returns ``doc_id``, ``n_words``; ``n_base`` (places of ``PHRASES``),
    ``first_word`` and ``last_word`` (their smallest and largest start, words
    from 0, or null); ``base_labels`` (from phrases), ``labels`` (also from
    ``TEMPLATES``), sorted and joined by commas; and ``score``, the share of
    words that license wording covers. Null texts are empty. Repeated rows and
    rows without id are scanned like others; further columns are ignored. An
    empty table gives an empty result.
    """
    mapframes.ship(documents.sparkSession)
    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of the documents table."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
