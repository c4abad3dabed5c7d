"""Prepare a training corpus from the documents table, stage by stage.

Toxic documents go; of near-duplicates one stays; documents that contain
benchmark items go; secrets are masked; and the sources are mixed to their
target weights. Every stage takes what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapframes.llm import decontamination, mixing, near_duplicates, secrets, toxicity
from mapframes.sinks.extract import temporary_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn toxicity from the labelled documents and drop those that it rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~toxicity.held_out())
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    masked = secrets.redact_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each time that the mix takes a document; ``epoch`` counts them from 1."""
    taken = mixing.mix_documents(docs).where("passes > 0")
    columns = [F.col("document")[c].alias(c) for c in docs.columns if c != "epoch"]
    return taken.select(*columns, F.explode(F.sequence(F.lit(1), F.col("passes").cast("int"))).alias("epoch"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written as Parquet and read again by the next.

    Only the last stage's table is left.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *earlier, (last, finish) = STAGES
    with temporary_tables(spark) as result:
        for name, stage in earlier:
            with temporary_tables(spark) as kept:
                docs = kept(stage(spark, docs, sf_dir), name)
        return result(finish(spark, docs, sf_dir), last)
