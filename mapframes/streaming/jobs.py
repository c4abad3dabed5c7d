"""Structured Streaming jobs that keep extracts and reports current.

New feature files land in an input folder; each job reads them as a file
stream, records its progress in a checkpoint folder on shared storage, and
can be stopped and restarted at any point without losing or repeating rows:

* ``stream_deliveries`` loads the files that hold the declared columns into a
  ``theme=/type=`` extract, sets the others aside whole and keeps account of
  every file; ``stream_window_extract`` does so for the rows in a window.
* ``stream_latest_places`` upserts rows by id into a table of id buckets,
  keeping the highest version.
* ``stream_county_address_counts`` counts the addresses of each county.

Every micro-batch writes its own ``batch=N`` folders, replaced whole when the
batch is retried, so no feature row stays in state.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapframes.operators import spatial
from mapframes.operators.filters import check_window, filter_bbox
from mapframes.plans.attribute_queries import latest_rows
from mapframes.sinks.extract import ensure_folder, folder_is_empty

#: Files that one micro-batch takes in.
FILES_PER_BATCH = 64
#: Parts of an upserted table that are rewritten apart; fixed for the life of a table.
ID_BUCKETS = 64

_FILE = "path string, modificationTime timestamp, length long, content binary"
_ACCOUNT = "path string, rows long, missing array<string>, retyped array<string>"


def _run(writer, available_now: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def _misfit(declared: T.StructType, found: T.StructType) -> tuple[list, list]:
    """Declared columns that a file lacks, and those it holds in another type; order and nullability do not matter."""
    kinds = {f.name: f.dataType.simpleString() for f in found}
    missing = sorted(f.name for f in declared if f.name not in kinds)
    return missing, sorted(f.name for f in declared if kinds.get(f.name, f.dataType.simpleString()) != f.dataType.simpleString())


def stream_deliveries(spark: SparkSession, input_dir: str, schema: T.StructType, output_dir: str, checkpoint_dir: str,
                      window=None, available_now: bool = True):
    """Load arriving Parquet files that have every column of ``schema`` in its type; set the others aside whole.

    A file set aside stays where it is and none of its rows is loaded.
    ``read_deliveries`` returns the loaded rows and ``delivery_accounts`` what
    became of the files. With ``window``, only rows whose stored box meets it
    are kept. ``input_dir`` may hold one folder per supplier.
    """
    window = window and check_window(window)
    out = output_dir.rstrip("/")
    ensure_folder(spark, out)

    def examine(path: str) -> tuple:
        file = spark.read.parquet(path)
        return (path, file.count(), *_misfit(schema, file.schema))

    def load(batch: DataFrame, batch_id: int) -> None:
        with ThreadPoolExecutor(8) as pool:
            accounts = list(pool.map(examine, [r.path for r in batch.select("path").collect()]))
        fitting = [path for path, _, missing, retyped in accounts if not missing and not retyped]
        if fitting:
            rows = spark.read.schema(schema).parquet(*fitting)
            kept = filter_bbox(rows, window) if window else rows
            kept.withColumn("batch", F.lit(batch_id)).write.partitionBy("theme", "type", "batch").option(
                "partitionOverwriteMode", "dynamic").mode("overwrite").parquet(out)
        spark.createDataFrame(accounts, _ACCOUNT).write.mode("overwrite").parquet(f"{out}/_deliveries/batch={batch_id}")

    # Only the paths are read from this source, never the contents.
    files = spark.readStream.format("binaryFile").schema(_FILE).option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.parquet").option("maxFilesPerTrigger", FILES_PER_BATCH).load(input_dir).select("path")
    return _run(files.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(load), available_now)


def read_deliveries(spark: SparkSession, output_dir: str, schema: T.StructType) -> DataFrame:
    """The rows loaded so far, with the declared columns."""
    return spark.read.schema(schema).parquet(output_dir).select(*schema.names)


def delivery_accounts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per supplier (the folder its files came in): rows loaded and set aside, and the columns at fault."""
    files = spark.read.schema(_ACCOUNT).parquet(f"{output_dir.rstrip('/')}/_deliveries")
    fits = (F.size("missing") == 0) & (F.size("retyped") == 0)
    names = lambda column: F.array_sort(F.array_distinct(F.flatten(F.collect_set(column)))).alias(column)
    return files.groupBy(F.element_at(F.split("path", "/"), -2).alias("delivery")).agg(
        F.sum(F.when(fits, F.col("rows")).otherwise(0)).alias("rows_loaded"),
        F.sum(F.when(fits, 0).otherwise(F.col("rows"))).alias("rows_set_aside"), names("missing"), names("retyped"))


def stream_window_extract(spark: SparkSession, input_dir: str, schema: T.StructType, window, output_dir: str,
                          checkpoint_dir: str, available_now: bool = True):
    """Append the arriving rows whose stored box meets ``window`` to an extract; see ``stream_deliveries``."""
    return stream_deliveries(spark, input_dir, schema, output_dir, checkpoint_dir, check_window(window), available_now)


def _stream_batches(spark: SparkSession, input_dir: str, schema: T.StructType, write, checkpoint_dir: str, available_now: bool):
    """Hand each micro-batch and its number to ``write``."""
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(input_dir)
    return _run(rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write), available_now)


def _bucket_versions(spark: SparkSession, table_dir: str, before: int | None = None) -> dict:
    """The batch that wrote each id bucket last, as of the last batch finished (before a given one)."""
    if folder_is_empty(spark, f"{table_dir}/versions"):
        return {}
    versions = spark.read.schema("bucket int, written long, batch long").parquet(f"{table_dir}/versions")
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    last = versions.agg(F.max("batch")).first()[0]
    return {r.bucket: r.written for r in versions.where(F.col("batch") == last).collect()} if last is not None else {}


def _read_buckets(spark: SparkSession, table_dir: str, schema: T.StructType, versions: dict) -> DataFrame:
    paths = [f"{table_dir}/rows/batch={batch}/bucket={bucket}" for bucket, batch in versions.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def stream_latest_places(spark: SparkSession, input_dir: str, schema: T.StructType, output_dir: str,
                         checkpoint_dir: str, available_now: bool = True):
    """Upsert place rows by id, keeping the highest version, then the latest update time.

    The table is dealt into buckets by id. A batch writes new versions of the
    buckets that it touches, old rows and new ones merged, and then a small list
    of which version of each bucket counts. Readers follow the newest list, so they
    see a batch whole or not at all; a batch that failed starts again from the list before it.
    """
    out = output_dir.rstrip("/")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS)).cast("int")
        batch = batch.persist()
        versions = _bucket_versions(spark, out, batch_id)
        touched = [r[0] for r in batch.select(bucket).distinct().collect()]
        old = _read_buckets(spark, out, schema, {b: versions[b] for b in touched if b in versions})
        latest_rows(old.unionByName(batch)).withColumn("bucket", bucket).write.partitionBy("bucket").mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")
        versions.update(dict.fromkeys(touched, batch_id))
        spark.createDataFrame(list(versions.items()), "bucket int, written long").coalesce(1).write.mode("overwrite").parquet(f"{out}/versions/batch={batch_id}")
        batch.unpersist()

    return _stream_batches(spark, input_dir, schema, upsert, checkpoint_dir, available_now)


def read_latest_places(spark: SparkSession, output_dir: str, schema: T.StructType) -> DataFrame:
    """The upserted table: one row per id."""
    out = output_dir.rstrip("/")
    return _read_buckets(spark, out, schema, _bucket_versions(spark, out))


def stream_county_address_counts(spark: SparkSession, input_dir: str, schema: T.StructType, counties: DataFrame,
                                 output_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Count the addresses of each county as address files arrive.

    Each address is assigned to the county it meets with the smallest id. The
    counties' size decides in each batch whether they are broadcast.
    """
    mask = counties.select(F.col("id").alias("county_id"), "geometry")

    def count(batch: DataFrame, batch_id: int) -> None:
        assigned = spatial.assign_first(batch.select("geometry"), mask, "county_id", [])
        counts = assigned.where("county_id is not null").groupBy("county_id").agg(F.count("*").alias("addresses"))
        counts.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch={batch_id}")

    return _stream_batches(spark, input_dir, schema, count, checkpoint_dir, available_now)


def read_county_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current counts: the sum over all batches."""
    return spark.read.parquet(output_dir).groupBy("county_id").agg(F.sum("addresses").alias("addresses"))
