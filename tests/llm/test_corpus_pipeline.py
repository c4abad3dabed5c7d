"""Every stage of the corpus pipeline on odd rows, and the whole chain on small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mapframes.sources.catalog import read_table

# Column names that the stages use inside; a table may have them as well.
CLASHING = ("size", "source_size", "target", "passes", "key", "range", "document", "name", "secrets", "set_key", "component_id",
            "kept", "root", "toxic", "score", "terms", "text_key", "rules", "item_id", "last", "cut", "left", "whole")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    prose = " ".join(f"word{i}" for i in range(60))
    item = "which river runs past the old mill at the northern end of the long valley"
    # Made up for the test: copies, a benchmark item, an invented password, nulls, empty and very long texts.
    texts = [(1, prose), (2, prose), (3, f"before {item} after"), (4, "the setting is password = abcdefgh12345678 for now"), (5, None), (6, ""),
             (7, " ".join(f"long{i}" for i in range(200_000))), (None, "a text without an id"), (9, "one"), (9, "one")]
    rows = [(i, t, None if i == 9 else "en", None if i in (4, 5) else "web", None if i == 7 else len(t or ""), *CLASHING) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (None, ""), (1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, None, 0), (3, 1, 0), (4, 1, None), (None, 0, 1), (1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


EXPECTED = {
    "toxicity": [None, 1, 2, 3, 4, 5, 6, 7, 9, 9],
    "near_duplicates": [None, 1, 3, 4, 5, 6, 7, 9, 9],
    "decontamination": [None, 1, 2, 4, 5, 6, 7, 9, 9],
    "secrets": [None, 1, 2, 3, 4, 5, 6, 7, 9, 9],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[s[0] for s in corpus_pipeline.STAGES])
def test_stage_on_odd_rows(spark, tables, name, stage):
    documents = read_table(spark, tables, "documents")
    out = stage(spark, documents, tables)
    assert out.columns == documents.columns + (["epoch"] if name == "source_mix" else [])
    kept = out.collect()
    if name in EXPECTED:
        assert sorted((r.doc_id for r in kept), key=lambda i: i or 0) == EXPECTED[name]
    assert all(tuple(r[c] for c in CLASHING) == CLASHING for r in kept)
    before = {r.doc_id: r.text for r in documents.collect()}
    changed = {r.doc_id for r in kept if r.text != before[r.doc_id]}
    assert changed == ({4} if name == "secrets" else set())
    assert stage(spark, documents.limit(0), tables).count() == 0


def test_stages_follow_each_other(spark, tables):
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert not {2, 3} & set(out) and 7 in out
    assert all("abcdefgh12345678" not in (r.text or "") for r in out.values())


def test_mix_repeats_a_document_by_epoch(spark, tables):
    documents = spark.range(400).select(
        F.col("id").alias("doc_id"), F.lit("two words").alias("text"), F.when(F.col("id") < 40, "a").otherwise("b").alias("source"))
    taken = corpus_pipeline.mix_sources(spark, documents, tables).groupBy("source").agg(F.count("*").alias("rows"), F.max("epoch").alias("epochs"))
    assert {r.source: (r["rows"], r.epochs) for r in taken.collect()} == {"a": (120, 3), "b": (280, 1)}
