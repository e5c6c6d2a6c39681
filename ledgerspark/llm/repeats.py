"""Removing passages that occur twice anywhere in a corpus, found with suffix arrays.

A suffix array needs the texts it compares in one place. Every window of the wanted length
names an anchor: the smallest hash of a short run of bytes inside it. Equal windows name equal
anchors, so windows that share one are brought together as segments of text, and each task
sorts its segments' suffixes. Anchors that occur once, most of them, need no text moved, nor do
those with the same segment each time: all its windows are repeated.

The edge of a very common passage is an anchor with as many different segments as there are texts
around it. Such a group does not fit one task. As equal windows hold their anchor at the same place,
its segments are cut into blocks of windows by that place, and only blocks whose windows share
the same bytes are brought together; where these are still too many, into single windows.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.common import pick, prepare, saved, stored, text_bytes
from ledgerspark.llm.suffixes import repeated_windows

WINDOW = 200
RUN = 32  # bytes of an anchor
CHUNK = 1 << 19  # window starts handled at a time
PLACE = np.uint64((1 << 20) - 1)
SHARD_BYTES = 1 << 20  # text whose suffixes are sorted together, at least
GROUP_BYTES = 1 << 22  # segments of one anchor that may be sorted together, copies counted
BLOCKS = (16, 1)  # windows in a block where an anchor has more
KEY = ["anchor", "content", "length"]


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 to the 64."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.full(1 << 20, b, dtype=np.uint64)) for b in (base, pow(base, -1, 1 << 64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    span = 1
    while span * 2 <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    return np.minimum(keys[:len(keys) - (width - span)], keys[width - span:]) if width > span else keys


def segments(data: np.ndarray, window: int = WINDOW) -> list[np.ndarray]:
    """Anchor, hash, start, length and place of the anchor of the segments that hold the windows of ``data``.

    A segment runs from the first to the last of neighbouring windows with one anchor. Every
    window lies in exactly one.
    """
    power, inverse = _powers()
    out = []
    for low in range(0, len(data) - window + 1, CHUNK):
        part = data[low:low + CHUNK + window - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=sums[1:])
        runs = _mixed((sums[RUN:] - sums[:-RUN]) * inverse[:len(part) - RUN + 1])
        keys = (runs & ~PLACE) | np.arange(len(runs), dtype=np.uint64)
        anchor = (_least(keys, window - RUN + 1) & PLACE).astype(np.int64)
        start = np.flatnonzero(np.diff(anchor, prepend=-1))
        end = np.append(start[1:], len(anchor)) + window - 1
        content = _mixed((sums[end] - sums[start]) * inverse[start])
        out.append((runs[anchor[start]].view(np.int64), content.view(np.int64), start + low, end - start,
                    anchor[start] - start))
    return [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 5


def blocks_of_windows(segment: bytes, place: int, block: int, window: int = WINDOW) -> list[tuple]:
    """The windows of a segment in blocks of ``block``, described like :func:`segments`.

    ``place`` is where the segment's anchor lies. A block takes windows that hold the anchor at
    neighbouring places, and is named by the bytes that all of them share.
    """
    last, out = len(segment) - window, []
    for number in range((place - last) // block, place // block + 1):
        high = place - number * block
        low = high - block + 1
        part = segment[max(low, 0):min(high, last) + window]
        out.append((xxhash.xxh3_64_intdigest(segment[high:low + window], number), xxhash.xxh3_64_intdigest(part),
                    max(low, 0), len(part), place - max(low, 0)))
    return out


def _spans(flags: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the bytes under the windows whose starts are flagged."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2] - 1 + window


def repeated_spans(texts: list[bytes], copies: list[int], window: int = WINDOW) -> list[list[tuple]]:
    """For each of ``texts`` the spans under windows that occur elsewhere: at another place in
    any of the texts, or in a copy when a text has several."""
    # Bytes of UTF-8 end at 0xF4: one more leaves 0 for the end and 0xFF to part the texts.
    joined = np.frombuffer(b"\xfe".join(texts) + b"\xff", np.uint8) + np.uint8(1)
    repeated, out, low = repeated_windows(joined, window), [], 0
    for text, number in zip(texts, copies):
        flags = repeated[low:low + len(text) - window + 1] | (number > 1)
        out.append([(int(a), int(b)) for a, b in zip(*_spans(flags, window))])
        low += len(text) + 1
    return out


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the bytes in any of ``spans``, and the number of runs they make."""
    kept, runs, at = [], 0, -1
    for low, high in sorted(spans):
        if low > at:
            kept.append(text[max(at, 0):low])
            runs += 1
        at = max(at, high)
    return b"".join(kept) + text[max(at, 0):], runs


def _repeated(texts: DataFrame, window: int, group_bytes: int, blocks: tuple[int, ...],
              block: int | None = None) -> DataFrame:
    """(row_id, low, high) of spans under windows that occur more than once in ``texts`` (row_id,
    copies, place, text), which are whole texts, or segments to be cut into blocks of ``block`` windows."""

    def anchored(batches):
        names = ["row_id", "copies", *KEY[:2], "start", "length", "place"]
        for batch in batches:
            if block is None:
                found = [segments(np.frombuffer(t.as_buffer(), np.uint8), window) if len(t.as_buffer()) >= window
                         else [np.zeros(0, np.int64)] * 5 for t in batch.column("text")]
            else:
                found = [np.array(blocks_of_windows(t.as_py(), place, block, window), np.uint64).view(np.int64).T
                         for t, place in zip(batch.column("text"), batch.column("place").to_pylist())]
            sizes = [len(f[0]) for f in found]
            columns = [np.repeat(batch.column(c).to_numpy(), sizes) for c in names[:2]]
            columns += map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    found = texts.mapInArrow(anchored, "row_id long, copies long, anchor long, content long, start long, "
                                       "length long, place long")
    same = [F.min(c) == F.max(c) for c in KEY[1:]]
    again = stored(found.groupBy("anchor").agg(F.sum("copies").alias("times"), F.sum("length").alias("bytes"),
                                               (same[0] & same[1]).alias("alike"))
                   .where("times > 1").select("anchor", "alike", (F.col("bytes") > group_bytes).alias("crowded")))
    found = stored(found.join(again, "anchor"))
    whole = found.where("alike").select("row_id", F.col("start").alias("low"), (F.col("start") + F.col("length")).alias("high"))
    found = found.where("not alike")

    # One of each set of equal segments is read from the text it lies in.
    one = found.groupBy(*KEY, "crowded").agg(F.sum("copies").alias("copies"), F.min(F.struct("row_id", "start", "place")).alias("at"))

    def cut(batches):
        for batch in batches:
            out = [(*[w[c] for c in names[:6]], text[w["start"]:w["start"] + w["length"]])
                   for text, wanted in zip((t.as_py() for t in batch.column("text")), batch.column("wanted"))
                   for w in wanted.as_py()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 5 + [pa.bool_(), pa.binary()])], names=names)

    names = [*KEY, "copies", "place", "crowded", "text"]
    wanted = one.groupBy(F.col("at.row_id").alias("row_id")).agg(
        F.collect_list(F.struct(*KEY, "copies", "crowded", "at.start", "at.place")).alias("wanted"))
    own = saved(texts.select("row_id", "text").join(wanted, "row_id").mapInArrow(
        cut, "anchor long, content long, length long, copies long, place long, crowded boolean, text binary"))

    def matched(batches):
        held: list[tuple] = []
        size = 0

        def batch():
            spans = repeated_spans([h[4] for h in held], [h[3] for h in held], window)
            out = [(*h[:3], a, b) for h, own in zip(held, spans) for a, b in own]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 5)], names=[*KEY, "low", "high"])

        for incoming in batches:
            for row in zip(*[c.to_pylist() for c in incoming.columns]):
                if size >= SHARD_BYTES and row[0] != held[-1][0]:
                    yield batch()
                    held, size = [], 0
                held.append(row)
                size += row[2]
        if held:
            yield batch()

    few = own if not blocks else own.where("not crowded")
    spans = (few.select(*KEY, "copies", "text").repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(matched, "anchor long, content long, length long, low long, high long"))
    if blocks and not own.where("crowded").isEmpty():
        many = stored(own.where("crowded").withColumn("row_id", F.monotonically_increasing_id()))
        inner = _repeated(many.select("row_id", "copies", "place", "text"), window, group_bytes, blocks[1:], blocks[0])
        spans = spans.unionByName(inner.join(many.select("row_id", *KEY), "row_id").drop("row_id"))
    return whole.unionByName(found.join(spans, KEY).select(
        "row_id", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")))


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                   text_col: str = "text", group_bytes: int = GROUP_BYTES) -> DataFrame:
    """(row_id, doc_id, text, n_bytes, n_removed, n_spans) of every row: ``text`` is the UTF-8
    text (binary) without each byte that lies in a ``window``-byte string occurring anywhere
    else, in this text or another.

    Strings are compared as they were before any removal and never reach over the end of a
    text. ``n_spans`` counts the removed runs. Copies of a text are all removed. Null texts
    count as empty, texts shorter than the window stay whole, and an empty table gives an empty
    result. At most ``group_bytes`` of segments with one anchor are compared in one task.
    """
    if window < 2 * RUN:
        raise ValueError(f"window must be at least {2 * RUN} bytes")
    prepare(docs.sparkSession)
    rows = pick(docs, doc_id=id_col, text=text_col).withColumn("text", text_bytes())
    kind = rows.schema["doc_id"].dataType.simpleString()

    one = F.lit(1).cast("long")
    spans = _repeated(rows.select("row_id", one.alias("copies"), one.alias("place"), "text"), window, group_bytes, BLOCKS)
    removed = spans.groupBy("row_id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))

    def kept(batches):
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                text = text.as_py()
                rest, runs = without_spans(text, [(s["low"], s["high"]) for s in spans.as_py() or ()])
                out.append((rest, len(text), len(text) - len(rest), runs))
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), batch.column("doc_id"),
                 *[pa.array(c, t) for c, t in zip(columns, [pa.binary()] + [pa.int64()] * 3)]],
                names=["row_id", "doc_id", "text", "n_bytes", "n_removed", "n_spans"])

    return rows.join(removed, "row_id", "left").mapInArrow(
        kept, f"row_id long, doc_id {kind}, text binary, n_bytes long, n_removed long, n_spans long")
