"""Helpers the text operators share: picking columns, row numbers, checkpoints, text bytes."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import job_dir, shared_dir

# Bytes of one Arrow batch sent to a Python worker, so that very long texts travel few at a time.
BATCH_BYTES = 16 * 1024 * 1024
# Where this library is installed: Python workers on this machine import it from there too.
LIBRARY = str(Path(__file__).resolve().parents[2])


def _by_position(df: DataFrame) -> DataFrame:
    """``df`` with columns named c0, c1, ...: names that clash or differ in case do no harm.

    Rows are numbered by their place in the read, and Spark cuts small files by the number of cores it
    sees. That number is fixed for the session here, so that jobs agree on row numbers while executors
    come and go.
    """
    conf = df.sparkSession.conf
    if not conf.get("spark.sql.files.minPartitionNum", None):
        conf.set("spark.sql.files.minPartitionNum", str(df.sparkSession.sparkContext.defaultParallelism))
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))])


def pick(df: DataFrame, **columns: str) -> DataFrame:
    """``row_id`` and the named columns of ``df`` under new names (``new="old"``)."""
    missing = [old for old in columns.values() if old not in df.columns]
    if missing:
        raise ValueError(f"no column {', '.join(missing)} in {df.columns}")
    return _by_position(df).select(
        F.monotonically_increasing_id().alias("row_id"),
        *[F.col(f"c{df.columns.index(old)}").alias(new) for new, old in columns.items()])


def keep_rows(df: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``df``, all columns, whose ``row_id`` is in ``kept``."""
    rows = _by_position(df).withColumn("row_id", F.monotonically_increasing_id())
    return rows.join(kept.select("row_id"), "row_id", "left_semi").drop("row_id").toDF(*df.columns)


def prepare(spark: SparkSession) -> None:
    """Readies the session for the operators: a checkpoint folder and bounded Arrow batches."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    spark.sparkContext.environment.setdefault("PYTHONPATH", LIBRARY)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, which a lost executor
    does not take along.

    Sums are stored before they are joined back to the rows they were made of: adaptive
    execution can then split a key that very many rows share, which it cannot while the sums
    are part of the join's own stage.
    """
    prepare(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame) -> DataFrame:
    """Like :func:`stored`, but as Parquet, whose compressed columns take far less room where rows are
    many and narrow. ``df`` must not have columns whose names differ in case alone."""
    return saved_at(df, job_dir(df.sparkSession, f"table-{uuid.uuid4().hex}"))


def saved_at(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path``, a new folder, and read back."""
    spark = df.sparkSession
    prepare(spark)
    # Spark drops shuffle files once its driver collects what refers to them: ask it to. Right after a
    # table is written something may still refer to its shuffles, so they are asked for before the next one too.
    spark.sparkContext._jvm.System.gc()
    df.write.parquet(path)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Removes a table that :func:`saved_at` wrote in this run and that no later one is made from."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def text_bytes(column: str = "text") -> F.Column:
    """The text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")
