"""Best-fit packing of documents into sequences of a fixed number of tokens.

Packing is planned on the histogram of piece lengths, which has one entry per possible length
whatever the size of the corpus. The plan says, for each length, which ranks go to which
sequences; pieces then take their places by joining on length and rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import pick, prepare, stored
from ledgerspark.llm.tokens import WordTokens

CAPACITY = 4096
END_ID = 1
PLAN_SCHEMA = "length long, first long, last long, sequence long, each long, offset long"


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple]:
    """Places for ``histogram`` (length: count), longest first, each in the fullest open
    sequence that has room.

    Each entry (length, first, last, sequence, each, offset) places the pieces of that length
    with ranks first..last: ``each`` of them side by side from ``offset`` on in every sequence
    from ``sequence`` on. Sequences with equal room are handled together, so the work depends
    on the number of lengths, not of pieces.
    """
    plan: list[tuple] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: runs (sequence, number)
    rooms: list[int] = []  # the keys of room, ascending
    opened = 0

    def leave(left: int, start: int, number: int) -> None:
        if left and number:
            if not room[left]:
                rooms.insert(bisect_left(rooms, left), left)
            room[left].append((start, number))

    for length in sorted(histogram, reverse=True):
        rank, count = 0, histogram[length]
        while count:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                free = rooms[at]
                start, number = room[free].pop()
                if not room[free]:
                    rooms.pop(at)
            else:
                free, start, number = capacity, opened, -(-count // (capacity // length))
                opened += number
            each = free // length
            full = min(number, count // each)
            if full:
                plan.append((length, rank, rank + full * each - 1, start, each, capacity - free))
                leave(free - each * length, start, full)
                rank, count = rank + full * each, count - full * each
            if full < number:
                if count and count < each:
                    plan.append((length, rank, rank + count - 1, start + full, count, capacity - free))
                    leave(free - count * length, start + full, 1)
                    full, count = full + 1, 0
                leave(free, start + full, number - full)
    return plan


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row_id, doc_id, piece, start, length, ids_crc32) of every document's tokens and end id,
    cut into pieces only where they exceed ``capacity``."""
    prepare(docs.sparkSession)
    rows = pick(docs, doc_id=id_col, text=text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]):
        tokens = WordTokens.load(tokenizer)
        for batch in batches:
            place, piece, start, length, crc = [], [], [], [], []
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for i, ids in enumerate(tokens.ids(texts)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for number, low in enumerate(range(0, len(ids), capacity)):
                    part = ids[low:low + capacity]
                    place.append(i)
                    piece.append(number)
                    start.append(low)
                    length.append(len(part))
                    crc.append(zlib.crc32(part.tobytes()))
            at = pa.array(place, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id").take(at), batch.column("doc_id").take(at),
                 pa.array(piece, pa.int32()), *[pa.array(c, pa.int64()) for c in (start, length, crc)]],
                names=["row_id", "doc_id", "piece", "start", "length", "ids_crc32"])

    return rows.mapInArrow(cut, f"row_id long, doc_id {kind}, piece int, start long, "
                                "length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: (row_id, doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    ``tokenizer`` is the path of a tokenizer file. Null and empty texts are one end id long.
    Pieces of a sequence lie side by side from offset 0. The histogram (at most ``capacity``
    rows) reaches the driver and the plan, which is bounded by it too, goes to every task. An
    empty table gives an empty result.
    """
    cut = stored(pieces(docs, tokenizer, capacity, end_id, id_col, text_col))
    # Ranks within a length are counted per slice of the table, so that a length that very many
    # documents share is not ranked by one task.
    cut = cut.withColumn("slice", F.shiftright("row_id", 33))
    counts = stored(cut.groupBy("length", "slice").agg(F.count("*").alias("number")))
    before = (Window.partitionBy("length").orderBy("slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("length", "slice", F.coalesce(F.sum("number").over(before), F.lit(0)).alias("before"))
    histogram = {r["length"]: r["number"] for r in
                 counts.groupBy("length").agg(F.sum("number").alias("number")).collect()}
    plan = cut.sparkSession.createDataFrame(plan_packing(histogram, capacity), PLAN_SCHEMA)
    within = F.row_number().over(Window.partitionBy("length", "slice").orderBy("row_id", "piece"))
    ranked = (cut.withColumn("within", within).join(starts, ["length", "slice"])
              .withColumn("rank", F.col("before") + F.col("within") - 1))
    placed = F.broadcast(plan.withColumnRenamed("length", "planned"))
    here = (F.col("length") == F.col("planned")) & F.col("rank").between(F.col("first"), F.col("last"))
    nth = F.col("rank") - F.col("first")
    return ranked.join(placed, here).select(
        "row_id", "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("offset") + nth % F.col("each") * F.col("length")).cast("long").alias("offset"))
