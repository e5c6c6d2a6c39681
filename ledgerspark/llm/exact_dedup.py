"""Equal texts, found without hashing: equal blocks get equal integer names, then pairs of
names get names, until each document has one.

Only what occurs more than once can belong to equal documents, so each step names repeated
blocks (or pairs) alone and a document with any other block leaves as unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.common import pick, stored, text_bytes

BLOCK_BYTES = 2048


def _blocks(rows: DataFrame, block_bytes: int) -> DataFrame:
    """(row_id, n, place, block): the text's bytes in blocks of one size, the last one shorter."""
    last = F.floor(F.greatest(F.octet_length("text") - 1, F.lit(0)) / block_bytes).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last),
                      lambda i: F.substring(F.col("text"), i * block_bytes + 1, F.lit(block_bytes)))
    return (rows.select("row_id", (last + 1).alias("n"), F.posexplode(cut).alias("place", "block")))


def _named(parts: DataFrame, keys: list[str]) -> DataFrame:
    """(row_id, n, place, name) of the documents all of whose parts occur more than once.

    Grouping leaves each repeated part in one partition once; sorted there, the parts are
    numbered, so equal parts, and only those, share a name.
    """
    repeated = parts.groupBy(*keys).agg(F.count("*").alias("times")).where("times > 1")
    names = stored(repeated.select(*keys).sortWithinPartitions(*keys)
                   .withColumn("name", F.monotonically_increasing_id()))
    found = stored(parts.join(names, keys).select("row_id", "n", "place", "name"))
    whole = found.groupBy("row_id").agg(F.count("*").alias("named"), F.first("n").alias("n"))
    return found.join(whole.where("named = n").select("row_id"), "row_id", "left_semi")


def _identities(rows: DataFrame, block_bytes: int) -> DataFrame:
    """(row_id, level, name) of every row that may have an equal; equal texts agree in both."""
    parts, level = stored(_named(_blocks(rows, block_bytes), ["block"])), 0
    done = parts.where("n = 1").select("row_id", F.lit(level).alias("level"), "name")
    longest = parts.agg(F.max("n")).first()[0] or 1
    while longest > 1:
        level, longest = level + 1, (longest + 1) // 2
        odd = F.col("place") % 2 == 1
        pairs = (parts.where("n > 1")
                 .groupBy("row_id", F.expr("(n + 1) div 2").cast("int").alias("n"),
                          F.expr("place div 2").cast("int").alias("place"))
                 .agg(F.max(F.when(~odd, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-1)).alias("right")))
        parts = stored(_named(pairs, ["left", "right"]))
        done = done.unionByName(
            parts.where("n = 1").select("row_id", F.lit(level).alias("level"), "name"))
    return done


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(row_id, doc_id, keep_id, group_size, kept, text_sha256) of every row.

    Of rows with equal texts the one with the largest doc_id is kept; of several such rows, one.
    Null texts count as empty, and a null doc_id as smaller than any other. The hash is of the
    whole text and plays no part in the comparison. An empty table gives an empty result.
    """
    rows = pick(docs, doc_id=id_col, text=text_col).withColumn("text", text_bytes())
    named = _identities(rows, block_bytes)
    hashed = stored(rows.select("row_id", "doc_id", F.sha2("text", 256).alias("text_sha256")))
    members = stored(hashed.select("row_id", "doc_id").join(named, "row_id"))
    groups = stored(members.groupBy("level", "name")
                    .agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row_id")).alias("best"))
                    .where("group_size > 1"))
    copies = members.join(groups, ["level", "name"]).select("row_id", "group_size", "best")
    return (hashed.join(copies, "row_id", "left")
            .select("row_id", "doc_id",
                    F.when(F.col("best").isNull(), F.col("doc_id"))
                    .otherwise(F.col("best.doc_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("best.row_id") == F.col("row_id"), F.lit(True)).alias("kept"),
                    "text_sha256"))
