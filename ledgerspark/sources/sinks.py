"""Writing reports: to a folder in a file format, or to a table of the session's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_report(df: DataFrame, target: str, mode: str = "overwrite", fmt: str = "parquet",
                 partition_by=(), as_table: bool = False) -> DataFrame:
    """Stores ``df`` and returns the stored rows, read back.

    ``target`` is a folder, or a table name when ``as_table``. With ``partition_by`` and
    ``mode='overwrite'`` only the partitions present in ``df`` are replaced, so one report date
    can be rewritten without touching the others. Reading back gives callers a plan that no
    longer depends on the inputs.
    """
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    spark = df.sparkSession
    if as_table:
        writer.saveAsTable(target)
        return spark.table(target)
    writer.save(target)
    return spark.read.format(fmt).load(target)
