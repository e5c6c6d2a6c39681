"""Phrases whose words occur together far more often than chance would have it.

Frequent words get numbers. Each block of texts counts its phrases in counting quotient filters, per
language and length, cut into parts by the first bits of the scattered phrases. Parts of all blocks
are merged, which gives exact counts. However common a phrase is, a block sends it once.

On large corpora a block's filter has fewer phrases than there are parts. Filters are then merged
in several steps, each cutting finer, so that messages stay large and grow in line with the corpus.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm import counting_filters as filters
from ledgerspark.llm.common import discard, pick, prepare, saved, saved_at, stored, text_bytes
from ledgerspark.session import job_dir

LONGEST = 5  # words of a phrase
PART_WORDS = 1 << 22  # words of text behind one part of a filter
STEP_BITS = 8  # by which parts get finer in one step
MERGE_ENTRIES = 1 << 22  # held before they are merged
TOP_PARTS = 64  # tasks that one language's phrases are ranked in at first

BREAK = b"\xff"  # between pieces of text; no UTF-8 text holds this byte
_TABLE = bytearray(bytes(range(256)).lower())
for _mark in b".,;:!?\n\x0b\x0c\r":
    _TABLE[_mark] = BREAK[0]


def words_and_breaks(text: bytes) -> list[bytes]:
    """Words of ``text``, A-Z lower-cased, with a break for each punctuation mark or line end."""
    return text.translate(_TABLE).replace(BREAK, b" " + BREAK + b" ").split()


def _squeezed(numbers: np.ndarray) -> bytes:
    """32-bit numbers compressed, first bytes first: the higher ones are nearly all zero."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes())


def _restored(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.uint32).ravel()


def _blocks(rows: DataFrame) -> DataFrame:
    """Texts read together, per language: their distinct words with counts, and all words by number
    (from 1; 0 is a break)."""
    def read(batches):
        for batch in batches:
            found: dict[str, tuple[int, dict[bytes, int], list[np.ndarray]]] = {}
            for row, lang, text in zip(*[batch.column(c) for c in ("row_id", "lang", "text")]):
                _, numbers, places = found.setdefault(lang.as_py(), (row.as_py(), {BREAK: 0}, []))
                text = words_and_breaks(text.as_py())
                places.append(np.array([numbers.setdefault(w, len(numbers)) for w in text] + [0], np.uint32))
            for lang, (block, numbers, places) in found.items():
                places = np.concatenate(places)
                times = np.bincount(places, minlength=len(numbers))[1:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.int64()), pa.array([lang], pa.string()),
                     pa.array([list(numbers)[1:]], pa.list_(pa.binary())), pa.array([times], pa.list_(pa.int64())),
                     pa.array([_squeezed(places)], pa.binary())],
                    names=["block", "lang", "words", "times", "places"])

    return rows.select("row_id", "lang", "text").mapInArrow(
        read, "block long, lang string, words array<binary>, times array<long>, places binary")


def _windows(numbers: np.ndarray, longest: int):
    """Word numbers by place of all windows of 3, 5, ... words in ``numbers``, where 0 parts phrases.

    A window's last word may be 0, so it stands for two phrases, with and without that word.
    """
    whole = numbers > 0
    for length in range(3, longest + 2, 2):
        for more in ([1] if length == 3 else [length - 3, length - 2]):
            whole = whole[:-1] & (numbers[more:] > 0)
        at = np.flatnonzero(whole)
        if len(at):
            last = numbers[at + length - 1] if length <= longest else np.zeros(len(at), np.int64)
            yield [*[numbers[at + i] for i in range(length - 1)], last]


FILTERS = "lang string, length int, part long, block long, filter binary"


def _message(lang: str, length: int, part: int, block: int, data: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([v], t) for v, t in zip((lang, length, part, block, data),
                                          (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
        names=["lang", "length", "part", "block", "filter"])


def _cut(entries, lang: str, length: int, block: int, bits: int, step: int):
    """A filter per part that holds any of ``entries``."""
    sizes, step = filters.widths(length, bits), min(step, filters.leading(length, bits))
    for part, own in filters.split(entries, sizes, step):
        yield _message(lang, length, part, block, filters.encode(own, sizes, step))


def _merged(batches, bits: int, step: int, whole: bool):
    """(lang, length, block, entries) of neighbouring filters of one part: of all of them if ``whole``,
    else of as many as fit the memory."""
    key, held, size, block = None, [], 0, 0
    for batch in batches:
        for lang, length, part, number, data in zip(*[c.to_pylist() for c in batch.columns]):
            if key != (lang, length, part):
                if held:
                    yield *key[:2], block, filters.merge(held)
                key, held, size, block = (lang, length, part), [], 0, number
            held.append(filters.decode(data, filters.widths(length, bits), min(step, filters.leading(length, bits))))
            size += len(held[-1][1])
            if len(held) > 1 and size > MERGE_ENTRIES + len(held[0][1]):
                held = [filters.merge(held)]
                size = len(held[0][1])
                if not whole:
                    yield lang, length, block, held[0]
                    held, size, block = [], 0, number
    if held:
        yield *key[:2], block, filters.merge(held)


def number_words(each: DataFrame, min_count: int) -> DataFrame:
    """(block, place, id, lang, word, times): the number of each block's words, 0 for words with fewer
    than ``min_count`` occurrences. Only one row of each frequent word has its text and count.

    Equal words meet in one task, which numbers its words in order. Numbers of different tasks
    interleave, so they stay small.
    """
    tasks = int(each.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def numbered(batches):
        number, before = 0, (None, None)
        for batch in batches:
            if not batch.num_rows:
                continue
            lang, word = batch.column("lang"), batch.column("word")
            new = np.ones(len(word), bool)
            new[0] = (lang[0].as_py(), word[0].as_py()) != before
            for column in (lang, word) if len(word) > 1 else ():
                same = pc.equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False)
                new[1:] = ~same if column is lang else new[1:] | ~same
            before = (lang[-1].as_py(), word[-1].as_py())
            often = batch.column("total").to_numpy() >= min_count
            new &= often
            ids = number + np.cumsum(new)
            number = int(ids[-1])
            ids = np.where(often, (ids - 1) * tasks + TaskContext.get().partitionId() + 1, 0)
            blank = lambda column: pc.if_else(pa.array(new), column, pa.scalar(None, column.type))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("place"), pa.array(ids), blank(lang), blank(word),
                 blank(batch.column("total"))], names=["block", "place", "id", "lang", "word", "times"])

    total = F.sum("times").over(Window.partitionBy("lang", "word"))
    return (each.repartition(tasks, "lang", "word").select("block", "place", "lang", "word", total.alias("total"))
            .sortWithinPartitions("lang", "word")
            .mapInArrow(numbered, "block long, place int, id long, lang string, word binary, times long"))


def count_phrases(blocks: DataFrame, words: int, bits: int, longest: int, min_count: int) -> DataFrame:
    """(lang, words, a): all phrases of 2 to ``longest`` words with at least ``min_count`` occurrences.

    ``blocks`` have in ``known`` the number (of up to ``bits`` bits) of each of their words, 0 for
    rare ones; ``words`` is how many words all texts have.
    """
    finest = max(0, int(words // PART_WORDS)).bit_length()
    steps = [*range(STEP_BITS, finest, STEP_BITS), finest]

    def counted(batches):
        for batch in batches:
            for block, lang, places, known in zip(*[batch.column(c) for c in ("block", "lang", "places", "known")]):
                places = _restored(places.as_py())
                numbers = np.zeros(int(places.max()) + 1, np.int64)
                numbers[known.values.field("place").to_numpy() + 1] = known.values.field("id").to_numpy()
                for window in _windows(numbers[places], longest):
                    yield from _cut(filters.count(filters.pack(window, bits)), lang.as_py(), len(window),
                                    block.as_py(), bits, steps[0])

    def finer(step: int, following: int):
        def task(batches):
            for lang, length, block, entries in _merged(batches, bits, step, whole=False):
                yield from _cut(entries, lang, length, block, bits, following)
        return task

    def final(batches):
        for lang, length, _, entries in _merged(batches, bits, steps[-1], whole=True):
            for size, (columns, counts) in ((length - 1, filters.shorter(entries, bits)), (length, entries)):
                often = counts >= min_count
                found, counts = filters.unpack([c[often] for c in columns], length, bits)[:, :size], counts[often]
                found, counts = found[found[:, -1] > 0], counts[found[:, -1] > 0]
                offsets = np.arange(len(found) + 1, dtype=np.int32) * size
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.ListArray.from_arrays(offsets, found.ravel()),
                     pa.array(counts)], names=["lang", "words", "a"])

    key = ["lang", "length", "part"]
    parts = blocks.select("block", "lang", "places", "known").mapInArrow(counted, FILTERS)
    for step, following in zip(steps, steps[1:]):
        # Any of a part's filters can be merged at first, so a part is spread over tasks.
        parts = (parts.repartition(*key, F.pmod(F.xxhash64("block"), F.lit(1 << STEP_BITS)))
                 .sortWithinPartitions(*key).mapInArrow(finer(step, following), FILTERS))
    return (parts.repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(final, "lang string, words array<long>, a long"))


def mine_phrases(docs: DataFrame, min_count: int = 100, longest: int = LONGEST, top: int = 2000,
                 share: int = 100, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of 2 to ``longest`` words.

    ``a`` counts the phrase, ``n`` all words of the language. Cut in two, a phrase would by chance
    occur l * r / n times, from the counts of its parts; the score is 1000 times how often it occurs
    for each time it would, rounded down, at the cut where that is least. Phrases never reach over
    punctuation or line ends. Those inside a longer phrase with at least ``share`` percent of their
    occurrences are left out, as are those with fewer than ``min_count``.

    Null texts count as empty, a null language as ``und``; repeated rows count each time. A table
    without a frequent phrase gives an empty result.
    """
    spark = docs.sparkSession
    prepare(spark)
    rows = (pick(docs, text=text_col, lang=lang_col).withColumn("text", text_bytes())
            .withColumn("lang", F.coalesce(F.col("lang").cast("string"), F.lit("und"))))
    folder = job_dir(spark, f"phrases-{uuid.uuid4().hex}")
    blocks = saved_at(_blocks(rows), f"{folder}/blocks")
    each = (blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "times")).alias("place", "word"))
            .select("block", "lang", "place", F.col("word.words").alias("word"), F.col("word.times").alias("times")))
    counts = blocks.select("lang", F.aggregate("times", F.lit(0).cast("long"), lambda a, b: a + b).alias("times"))
    sizes = stored(counts.groupBy("lang").agg(F.sum("times").alias("n")))
    numbered = saved_at(number_words(each, min_count), f"{folder}/numbers")
    frequent = saved(numbered.where(F.col("word").isNotNull()).select("lang", "word", "id", "times"))
    known = numbered.groupBy("block").agg(F.collect_list(F.struct("place", "id")).alias("known"))
    # Stored, so that words and their numbers are gone before the filters, the largest part, are shuffled.
    ready = saved_at(blocks.select("block", "lang", "places").join(known, "block"), f"{folder}/ready")
    for part in ("blocks", "numbers"):
        discard(spark, f"{folder}/{part}")
    words, most = sizes.agg(F.sum("n")).first()[0] or 0, frequent.agg(F.max("id")).first()[0] or 1
    phrases = stored(count_phrases(ready, words, int(most).bit_length(), longest, min_count))
    discard(spark, f"{folder}/ready")

    # If a longer phrase holds a phrase's occurrences, so does one with a single word more.
    length = F.size("words")
    inner = F.explode(F.array(F.slice("words", F.lit(1), length - 1), F.slice("words", F.lit(2), length - 1)))
    longer = (phrases.where(length > 2).select("lang", "a", inner.alias("words"))
              .groupBy("lang", "words").agg(F.max("a").alias("longer")))
    kept = (phrases.join(longer, ["lang", "words"], "left")
            .where(F.coalesce(F.col("longer") * 100 < F.col("a") * share, F.lit(True))).select("lang", "words", "a"))

    single = frequent.select("lang", F.array("id").alias("words"), F.col("times").alias("a"))
    known_counts = stored(phrases.unionByName(single))
    cuts = (kept.join(sizes, "lang").withColumn("cut", F.explode(F.sequence(F.lit(1), length - 1)))
            .select("*", F.slice("words", F.lit(1), F.col("cut")).alias("first"),
                    F.slice("words", F.col("cut") + 1, length - F.col("cut")).alias("rest")))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known_counts.select("lang", F.col("words").alias(part), F.col("a").alias(name)), ["lang", part])
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = (cuts.withColumn("above", (F.lit(1000).cast("decimal(4,0)") * whole("a") * whole("n")).cast("decimal(38,0)"))
            .withColumn("below", (whole("l") * whole("r")).cast("decimal(38,0)")))
    scored = (cuts.groupBy("lang", "words", "a", "n")
              .agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("best"))
              .select("lang", "words", "a", "n", "best.score", "best.l", "best.r"))

    # A language may have most of the phrases: they are ranked in parts first, ties kept.
    order = [F.col("score").desc(), F.col("a").desc()]
    part = F.pmod(F.xxhash64("words"), F.lit(TOP_PARTS))
    best = stored(scored.withColumn("part", part)
                  .withColumn("place", F.rank().over(Window.partitionBy("lang", "part").orderBy(*order)))
                  .where(F.col("place") <= top).drop("part", "place"))
    text = (best.select("lang", "words", F.posexplode("words").alias("place", "id"))
            .join(frequent.select("lang", "id", F.col("word").cast("string").alias("word")), ["lang", "id"])
            .groupBy("lang", "words").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("text"))
            .select("lang", "words", F.array_join("text.word", " ").alias("phrase")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return (best.join(text, ["lang", "words"]).withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
