"""Near duplicates by SimHash: fingerprints within a few bits are linked exactly.

Two fingerprints differ in at most ``2r`` bits exactly when some value lies within ``r`` bits of
both. So every distinct fingerprint emits all values of its ball of radius ``r``, rows meet on
those values, and whatever meets is linked. A ball value is shared by few distinct fingerprints
whatever the size of the corpus, so no group of copies makes a large group here.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import pick, prepare, stored, text_bytes
from ledgerspark.llm.components import components

# Shingles whose bits are counted at a time, which bounds memory on very long texts.
CHUNK = 1 << 16


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """64-bit fingerprint: a bit is set when more than half of the shingle hashes set it.

    Words are runs of anything but ASCII white space, A-Z lower-cased. Fewer words than a
    shingle make one shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    span = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - span + 1].tolist(), ends[span - 1:].tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for low in range(0, len(starts), CHUNK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in
                           zip(starts[low:low + CHUNK], ends[low:low + CHUNK])], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(votes * 2 > len(starts), bitorder="little")
    return int(packed.view("<u8")[0])


def simhashes(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """(row_id, doc_id, fingerprint bigint) of every row."""
    prepare(docs.sparkSession)
    rows = pick(docs, doc_id=id_col, text=text_col).withColumn("text", text_bytes())

    def hashed(batches):
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")],
                              dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), batch.column("doc_id"), pa.array(prints)],
                names=["row_id", "doc_id", "fingerprint"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"row_id long, doc_id {kind}, fingerprint long")


def ball(radius: int) -> list[int]:
    """Every 64-bit pattern of at most ``radius`` set bits, as signed integers."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1)
             for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links_within(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (node, other) that connect all distinct values of ``prints`` (fingerprint bigint)
    differing in at most ``max_bits`` bits (an even number).

    All fingerprints on one ball value lie within ``max_bits`` of each other, so a chain through
    them in order connects them with one link each rather than one per pair.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: the balls have half of it as their radius")
    masks = F.array(*[F.lit(m).cast("long") for m in ball(max_bits // 2)])
    variants = (prints.select("fingerprint").distinct()
                .withColumn("mask", F.explode(masks))
                .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value")))
    previous = F.lag("fingerprint").over(Window.partitionBy("value").orderBy("fingerprint"))
    return (variants.select(F.col("fingerprint").alias("node"), previous.alias("other"))
            .where("other is not null").distinct()
            .where(F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row_id, doc_id, fingerprint, component_id, first_row) of every row.

    Rows are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id that links lead to, and ``first_row`` the row_id of
    one row that has it. Rows without words share fingerprint 0 and are linked like any other.
    A null doc_id counts as larger than any other. An empty table gives an empty result.
    """
    rows = stored(simhashes(docs, shingle_words, id_col, text_col))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_id"))
    prints = stored(rows.groupBy("fingerprint").agg(first.alias("first")))
    roots = stored(components(links_within(prints, max_bits)))
    grouped = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = grouped.groupBy("root").agg(F.min("first").alias("first"))
    found = (grouped.select("fingerprint", "root").join(lowest, "root")
             .select("fingerprint", F.col("first.doc_id").alias("component_id"),
                     F.col("first.row_id").alias("first_row")))
    return rows.join(found, "fingerprint").select("row_id", "doc_id", "fingerprint",
                                                  "component_id", "first_row")
