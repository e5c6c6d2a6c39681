"""Writing a corpus in random order as shards with equally many documents.

A corpus does not fit the memory of one task, so it is shuffled in two passes. The first scatters
documents by seeded hashes over buckets that do fit. The second shuffles each bucket in memory and
writes it. The buckets laid end to end are the whole corpus in random order, which is cut into
shards. The order depends on the documents and the seed alone, not on how the table is split.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import pick, prepare, stored
from ledgerspark.operators.sizing import broadcast_if_small

BUCKET_BYTES = 32 * 1024 * 1024
COPIES = 1000  # of one row that may share a bucket


def _bucketed(rows: DataFrame, seed: int, bucket_bytes: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` with a mark and a bucket, and the number of rows per bucket.

    Rows with one id and text have one hash. Where there are very many, they are counted and made
    anew from their number, each copy with a bucket of its own.
    """
    rows = rows.withColumn("mark", F.xxhash64(F.lit(seed), "doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    marks = stored(rows.select("mark", size.alias("size")).groupBy("mark")
                   .agg(F.sum("size").alias("size"), F.count("*").alias("times")))
    whole = marks.agg(F.sum("size").alias("size"), F.max("times").alias("times")).first()
    buckets = 1 + (whole["size"] or 0) // bucket_bytes
    bucket = lambda mark: F.pmod(mark, F.lit(buckets)).alias("bucket")
    counted = marks.where(F.col("times") <= COPIES).select(bucket(F.col("mark")), "times")
    placed = rows.select("*", bucket(F.col("mark")))
    if (whole["times"] or 0) > COPIES:
        many = broadcast_if_small(marks.where(F.col("times") > COPIES).select("mark"))
        copies = (rows.join(many, "mark", "left_semi").groupBy("doc_id", "text", "mark").agg(F.count("*").alias("times"))
                  .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times"))))
                  .withColumn("mark", F.xxhash64("mark", "copy")).select("doc_id", "text", "mark", bucket(F.col("mark"))))
        placed = placed.join(many, "mark", "left_anti").select(*copies.columns).unionByName(copies)
        counted = counted.unionByName(copies.select("bucket", F.lit(1).cast("long").alias("times")))
    return placed, counted.groupBy("bucket").agg(F.sum("times").alias("rows"))


def write_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = 0, id_col: str = "doc_id",
                 text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Writes ids and texts below ``path`` in random order, a folder per shard, and reads them back.

    Columns: shard (0 to ``shards`` - 1), slot (place in the shard, from 0), doc_id, text. Shards
    differ by at most one document. Nulls stay null, repeated rows are all written, and an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    prepare(spark)
    rows = pick(docs, doc_id=id_col, text=text_col).drop("row_id")
    kind = rows.schema["doc_id"].dataType.simpleString()
    placed, counts = _bucketed(rows, seed, bucket_bytes)
    # One row per bucket: few even where the corpus is very large.
    counts = stored(counts.withColumn("upto", F.sum("rows").over(Window.orderBy("bucket"))))
    total, buckets = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.count("*")).first()
    starts = -(-np.arange(shards + 1, dtype=np.int64) * total // shards)

    def shuffled(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        """One bucket in random order, each row with its shard and slot."""
        bucket = pa.Table.from_batches(held).combine_chunks()
        order = np.arange(len(bucket))
        np.random.default_rng([seed, bucket["bucket"][0].as_py()]).shuffle(order)  # Fisher-Yates
        place = bucket["before"][0].as_py() + np.arange(len(bucket))
        shard = np.searchsorted(starts, place, side="right") - 1
        taken = bucket.select(["doc_id", "text"]).take(pa.array(order))
        return (taken.append_column("slot", pa.array(place - starts[shard]))
                .append_column("shard", pa.array(shard.astype(np.int32))))

    def task(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            ends = np.flatnonzero(np.diff(batch.column("bucket").to_numpy(), append=-1)) + 1
            for low, high in zip([0, *ends], ends):
                part = batch.slice(low, high - low)
                if held and held[0].column("bucket")[0] != part.column("bucket")[0]:
                    yield from shuffled(held).to_batches(1000)
                    held = []
                held.append(part)
        if held:
            yield from shuffled(held).to_batches(1000)

    # Neighbouring buckets share a task, so that each task writes to few shards.
    tasks = max(1, min(buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    offsets = counts.select("bucket", (F.col("upto") - F.col("rows")).alias("before"))
    target = (F.col("before") * tasks / max(total, 1)).cast("int")
    (placed.join(broadcast_if_small(offsets), "bucket").repartitionById(tasks, target)
     .sortWithinPartitions("bucket", "mark").select("bucket", "before", "doc_id", "text")
     .mapInArrow(task, f"doc_id {kind}, text string, slot long, shard int")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
    return (spark.read.schema(f"doc_id {kind}, text string, slot long, shard int").parquet(path)
            .select("shard", "slot", "doc_id", "text"))
