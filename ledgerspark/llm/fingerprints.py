"""SimHash over weighted terms, and a search for fingerprints within a Hamming radius."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.common import pick, prepare, stored

BITS = 128
CHUNK = 1 << 15


def fingerprint(text: str) -> np.ndarray:
    """The text's 128 bits as 16 bytes.

    Terms are words, lower-cased. Each votes with its hash on every bit, for or against, and
    weighs the root of its count times its length: long words say more about a text than the
    short ones that all texts share. A bit is set when the votes for it prevail. A text without
    words has no bits set.
    """
    counts = Counter(text.encode("utf-8", "surrogatepass").lower().split())
    votes, words = np.zeros(BITS), list(counts)
    for low in range(0, len(words), CHUNK):
        part = words[low:low + CHUNK]
        digests = b"".join([xxhash.xxh3_128_digest(w) for w in part])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, BITS // 8), axis=1)
        weights = (np.sqrt(np.fromiter((counts[w] for w in part), float, len(part)))
                   * np.minimum(np.fromiter(map(len, part), float, len(part)), 12))
        votes += weights @ (bits * 2.0 - 1.0)
    return np.packbits(votes > 0)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated cosine (0 to 1) of the weighted terms behind two fingerprints."""
    apart = int(np.bitwise_count(one ^ other).sum())
    return 1.0 if not apart else max(0.0, float(np.cos(np.pi * apart / BITS)))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the start of ``following``."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


RESULT = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, " \
         "near_edited double, near_next double"


def fingerprints_under_edit(docs: DataFrame, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """How each document's fingerprint holds up when its last quarter is replaced.

    Returns (row_id, doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next) of every row: the quarter comes from the next document in doc_id
    order (after the last, the first; nulls first), and the likenesses are those of its
    fingerprint to the edited text's and to the next document's. Null texts count as empty. A
    single row is its own next; an empty table gives an empty result.

    Texts are shuffled once, into ranges of doc_id. Each task works through its range and hands
    on its first and last text. A second step brings each range's last text together with the
    first of the next range, so that no task receives the texts of all ranges.
    """
    prepare(docs.sparkSession)
    rows = pick(docs, doc_id=id_col, text=text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"row_id long, doc_id {kind}, role string, text string, part int, {RESULT}"
    kinds = [rows.schema["doc_id"].dataType]

    def compared(row: tuple, following: tuple) -> tuple:
        row_id, doc_id, text, own = row
        changed = edited(text, following[2])
        other = own if changed == text else fingerprint(changed)
        return (row_id, doc_id, None, None, None, len(text),
                hashlib.sha256(changed.encode()).hexdigest(), own.tobytes().hex(),
                other.tobytes().hex(), likeness(own, other), likeness(own, following[3]))

    def read(batches, with_role: bool = False) -> Iterator[tuple]:
        for batch in batches:
            for row_id, doc_id, text, *role in zip(*[batch.column(i) for i in range(3 + with_role)]):
                text = text.as_py() or ""
                yield (row_id.as_py(), doc_id.as_py(), text, fingerprint(text), *[r.as_py() for r in role])

    def end(row: tuple, role: str) -> tuple:
        return (row[0], row[1], role, row[2], TaskContext.get().partitionId(), *[None] * 6)

    def within(batches):
        def found():
            row = None
            for following in read(batches):
                yield end(following, "first") if row is None else compared(row, following)
                row = following
            if row is not None:
                yield end(row, "last")
        return _batches(found(), doc_type)

    def across(batches):
        def found():
            row = None
            for following in read(batches, with_role=True):
                if following[4] == "first":
                    yield compared(row, following)
                row = following[:4]
        return _batches(found(), doc_type)

    from pyspark.sql.pandas.types import to_arrow_type
    doc_type = to_arrow_type(kinds[0])
    ranges = rows.repartitionByRange("doc_id", "row_id").sortWithinPartitions("doc_id", "row_id")
    done = stored(ranges.mapInArrow(within, schema))
    ends = done.where("role is not null").select("row_id", "doc_id", "text", "role", "part")
    parts = [r.part for r in ends.where("role = 'last'").select("part").orderBy("part").collect()]
    # The first text of a range goes to the range before it, that of the first range to the last.
    before = docs.sparkSession.createDataFrame(
        [("last", p, p) for p in parts] + [("first", p, parts[i - 1]) for i, p in enumerate(parts)],
        "role string, part int, meets int")
    met = (ends.join(F.broadcast(before), ["role", "part"])  # two rows per range
           .select("row_id", "doc_id", "text", "role", "meets")
           .repartition("meets").sortWithinPartitions("meets", F.desc("role")))
    return (done.where("role is null").unionByName(met.mapInArrow(across, schema))
            .drop("role", "text", "part"))


def _batches(found: Iterator[tuple], doc_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Rows of :func:`fingerprints_under_edit` in batches."""
    fields = [("row_id", pa.int64()), ("doc_id", doc_type), ("role", pa.string()),
              ("text", pa.string()), ("part", pa.int32()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
              ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
              ("near_edited", pa.float64()), ("near_next", pa.float64())]
    held: list[tuple] = []

    def batch():
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*held), fields)],
                                          names=[name for name, _ in fields])
    for row in found:
        held.append(row)
        if len(held) == 1000:
            yield batch()
            held = []
    if held:
        yield batch()


def _bits_apart(one: F.Column, other: F.Column) -> F.Column:
    """Differing bits of two fingerprints in hex, eight digits at a time."""
    part = lambda c, i: F.conv(F.substring(c, i, 8), 16, 10).cast("long")
    return sum((F.bit_count(part(one, i).bitwiseXOR(part(other, i)))
                for i in range(1, BITS // 4 + 1, 8)), F.lit(0))


def find_within(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """(fingerprint, found, bits) for each distinct fingerprint of ``queries`` and each distinct
    one of ``prints`` within ``radius`` bits of it; both have a column ``fingerprint`` (hex).

    Fingerprints are cut into ``radius + 1`` blocks, of which two that close must agree in one.
    There is a table per block, led by that block, and queries meet candidates on the lead. Those
    that agree in several blocks count in the first of them, so finds need no shuffle of their own.
    The radius is at most 15, so that blocks keep two hex digits; null fingerprints find nothing.
    """
    if not 0 <= radius <= 15:
        raise ValueError("radius must be from 0 to 15")
    digits = BITS // 4
    cuts = [digits * i // (radius + 1) for i in range(radius + 2)]

    def block(name: str, i: int) -> F.Column:
        return F.substring(name, cuts[i] + 1, cuts[i + 1] - cuts[i])

    def tables(df: DataFrame, name: str) -> DataFrame:
        leads = [F.struct(F.lit(i).alias("block"), block("fingerprint", i).alias("lead"))
                 for i in range(radius + 1)]
        return (df.select("fingerprint").where("fingerprint is not null").distinct()
                .select(F.col("fingerprint").alias(name), F.explode(F.array(*leads)).alias("at"))
                .select(name, "at.block", "at.lead"))

    first = F.coalesce(*[F.when(block("query", i) == block("found", i), i) for i in range(radius + 1)])
    met = tables(queries, "query").join(tables(prints, "found"), ["block", "lead"])
    return (met.withColumn("bits", _bits_apart(F.col("query"), F.col("found")))
            .where((F.col("bits") <= radius) & (F.col("block") == first))
            .select(F.col("query").alias("fingerprint"), "found", "bits"))
