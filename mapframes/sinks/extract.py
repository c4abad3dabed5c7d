"""Write query results as extracts in the release layout and reopen them.

An extract is itself a release: Parquet files with WKB geometry under
``theme=/type=`` folders. Executors write the files and the driver only
commits them; no feature row passes through the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapframes.functions.curve import along_curve
from mapframes.sources.release import read_tag

SCRATCH_CONF = "mapframes.scratch.dir"

# Parquet writer options forwarded as given, besides any other option a
# caller passes through; these are the ones most releases tune.
_ROW_GROUP_ROWS = "parquet.block.row.count.limit"

# Folder value that Spark gives a partition whose column is null.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def folder_is_empty(spark: SparkSession, path: str) -> bool:
    """True when the folder is missing or holds nothing."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return True
    if not fs.getFileStatus(jpath).isDirectory():
        return False
    return len(fs.listStatus(jpath)) == 0


def ensure_folder(spark: SparkSession, path: str) -> None:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        fs.mkdirs(jpath)


def check_write_options(options: dict | None) -> dict:
    """Forward writer options, rejecting any that would overwrite or repartition.

    The check is case-insensitive and looks at both names and values.
    """
    opts = dict(options or {})
    for k, v in opts.items():
        text = f"{k} {v}".lower().replace("-", "_")
        squeezed = text.replace("_", "")
        if "overwrite" in text or "partition_by" in text or "partitionby" in squeezed:
            raise ValueError(f"write option '{k}' is not allowed: extracts control overwrite and partitioning")
    out = {}
    for k, v in opts.items():
        key = k
        if k.lower() in ("row_group_size", "rows_per_row_group", "row_group_rows"):
            key = _ROW_GROUP_ROWS
        elif k.lower() in ("max_rows_per_file", "rows_per_file"):
            key = "maxRecordsPerFile"
        out[key] = str(v)
    return out


def restore_partition_columns(df: DataFrame, theme: str | None = None, type_: str | None = None) -> DataFrame:
    """Make sure ``theme`` and ``type`` exist, from columns, arguments or the tag.

    A theme-wide scan that lost its ``type`` column cannot be placed and is
    an error, never a folder named ``type=*``.
    """
    tag_theme, tag_type = read_tag(df)
    if "theme" not in df.columns:
        value = theme or tag_theme
        if not value:
            raise ValueError("cannot restore 'theme': no column, argument or tag names it")
        df = df.withColumn("theme", F.lit(value))
    if "type" not in df.columns:
        value = type_ or tag_type
        if not value or value == "*":
            raise ValueError("cannot restore 'type': no column, argument or tag names it")
        df = df.withColumn("type", F.lit(value))
    return df


def curve_position(bbox_col: str = "bbox") -> Column:
    """Where a box's middle lies along a curve over the earth, null without a box."""
    box = F.col(bbox_col)
    return along_curve((box["xmin"] + box["xmax"]) / 2, (box["ymin"] + box["ymax"]) / 2)


def in_curve_order(df: DataFrame, bbox_col: str = "bbox") -> DataFrame:
    """The rows dealt to partitions by ranges of the curve, and sorted along it in each."""
    keys = [F.col(c) for c in ("theme", "type") if c in df.columns]
    return df.repartitionByRange(*keys, curve_position(bbox_col)).sortWithinPartitions(*keys, curve_position(bbox_col))


def write_extract(df: DataFrame, output_dir: str, overwrite: bool = False, options: dict | None = None,
                  theme: str | None = None, type_: str | None = None, curve_order: bool = False) -> DataFrame:
    """Write ``df`` partitioned by theme and type, then return a lazy scan of the copy.

    * The folder is created when missing. A non-empty folder is refused
      unless ``overwrite`` is set; then only the partitions being written are
      replaced whole and every other partition stays as it is.
    * Geometry stays WKB bytes, unchanged.
    * An input with no rows counts as the partition that its tag names: with
      ``overwrite`` the old rows of that partition go, and a file without rows
      keeps the columns.
    * The scan holds the partitions just written, not their neighbours.
    * With ``curve_order``, rows that are close on the ground are written close
      together, at the price of one shuffle: a box filter on the copy then skips
      most of its row groups. It needs a stored ``bbox``.
    """
    df = restore_partition_columns(df, theme, type_)
    if curve_order:
        df = in_curve_order(df)
    written = write_partitions(df, output_dir, overwrite, options)
    reader = df.sparkSession.read.schema(df.schema).option("basePath", output_dir)
    return reader.parquet(*written).select(*[F.col(f"`{c}`") for c in df.columns])


def write_partitions(df: DataFrame, output_dir: str, overwrite: bool = False, options: dict | None = None) -> list[str]:
    """The writing half of ``write_extract``; returns the partition folders written."""
    spark = df.sparkSession
    opts = check_write_options(options)
    df = restore_partition_columns(df)
    if not overwrite and not folder_is_empty(spark, output_dir):
        raise FileExistsError(f"output folder '{output_dir}' is not empty; pass overwrite=True to replace partitions")
    ensure_folder(spark, output_dir)
    before = _partition_files(spark, output_dir)
    writer = df.write.options(**opts).partitionBy("theme", "type")
    if overwrite:
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(output_dir)
    else:
        writer.mode("append").parquet(output_dir)
    fs, _ = _hadoop_fs(spark, output_dir)
    # Overwriting replaces every file of a partition, so one old file tells whether it was written.
    written = [folder for folder in _partition_files(spark, output_dir)
               if before.get(folder) is None or not fs.exists(before[folder])]
    return written or [_write_no_rows(df, output_dir, opts)]


def _partition_files(spark: SparkSession, output_dir: str) -> dict:
    """Each ``theme=/type=`` folder with the path of one of its files, ``None`` without any."""
    fs, root = _hadoop_fs(spark, output_dir)
    found = {}
    for theme in fs.listStatus(root):
        if theme.isDirectory() and theme.getPath().getName().startswith("theme="):
            for type_ in fs.listStatus(theme.getPath()):
                if type_.isDirectory():
                    files = fs.listStatusIterator(type_.getPath())
                    found[type_.getPath().toString()] = files.next().getPath() if files.hasNext() else None
    return found


def _write_no_rows(df: DataFrame, output_dir: str, opts: dict) -> str:
    """Replace the partition that the tag names with one file that holds only the columns."""
    theme, type_ = read_tag(df)
    target = f"{output_dir.rstrip('/')}/theme={theme or _NO_VALUE}/type={type_ or _NO_VALUE}"
    data = df.drop("theme", "type").limit(0).coalesce(1)
    data.write.options(**opts).mode("overwrite").parquet(target)
    return target


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which must be shared by all executors.

    Uses the folder the session already names (``spark.checkpoint.dir``).
    Only a local-mode session, whose executors share one machine, gets a
    fresh folder of its own when none is set; a cluster session without
    one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage every executor can reach")
    import tempfile

    folder = tempfile.mkdtemp(prefix="mapframes-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


_TEMPORARY: ContextVar = ContextVar("temporary tables of the running job", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable]:
    """Delete the tables that ``materialize`` writes in this block once it ends, also if it fails.

    The block gets a function that writes its result as ``materialize`` does,
    but leaves it to whoever called the job: to the block around this one, if any.
    """
    outer, own = _TEMPORARY.get(), []
    token = _TEMPORARY.set(own)

    def keep(df: DataFrame, label: str = "result") -> DataFrame:
        inner = _TEMPORARY.set(outer)
        try:
            return materialize(df, label)
        finally:
            _TEMPORARY.reset(inner)

    try:
        yield keep
    finally:
        _TEMPORARY.reset(token)
        for path in own:
            fs, folder = _hadoop_fs(spark, path)
            fs.delete(folder, True)


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The written table ends the lineage: later steps, and tasks retried after
    an executor is lost, read the files rather than recomputing the plan. It
    stays until the ``temporary_tables`` block around the call ends, if there is one.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/mapframes-{label}-{uuid.uuid4().hex}"
    if _TEMPORARY.get() is not None:
        _TEMPORARY.get().append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def scratch_root(spark: SparkSession) -> str:
    """Shared scratch folder: ``mapframes.scratch.dir``, else the checkpoint folder."""
    root = spark.conf.get(SCRATCH_CONF, None)
    if root:
        return root.rstrip("/")
    return ensure_checkpoint_dir(spark)


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the scratch root."""
    return f"{scratch_root(spark)}/mapframes-{label}-{uuid.uuid4().hex}"


def snapshot(df: DataFrame, output_dir: str | None = None, overwrite: bool = True,
             options: dict | None = None) -> DataFrame:
    """``write_extract`` into a scratch folder with overwrite on; returns a scan of the copy."""
    target = output_dir or new_scratch_folder(df.sparkSession, "snapshot")
    return write_extract(df, target, overwrite=overwrite, options=options)
