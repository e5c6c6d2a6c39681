"""Mixing sources to target weights with Sainte-Laguë apportionment.

The mix is made of blocks of equal length. Sources get blocks by highest quotients of their
targets, then each source's shards get blocks by highest quotients of their sizes, and each
shard takes its blocks from its documents in a seeded order, going round again when it has to
repeat them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import pick, stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS, BLOCKS_PER_SOURCE = 64, 16  # words in a block at most, and blocks for a source at least
ROWS_PER_SHARD = 20_000


def sainte_lague(votes, seats: int) -> np.ndarray:
    """Seats per party by highest quotients votes/1, votes/3, votes/5, ...; ties go to the first.

    Rather than handing out one seat at a time, a divisor is searched that gives nearly all
    seats at once, so the work does not grow with their number.
    """
    votes = np.asarray(votes, dtype=float)
    if seats <= 0 or votes.sum() <= 0:
        return np.zeros(len(votes), dtype=np.int64)
    low, high = 0.0, 2.0 * (seats + len(votes)) / votes.sum()
    given = lambda scale: np.floor(votes * scale + 0.5).astype(np.int64)
    for _ in range(200):
        middle = (low + high) / 2
        if given(middle).sum() <= seats:
            low = middle
        else:
            high = middle
        if high - low <= 1e-15 * high:
            break
    out = given(low * (1 - 1e-12))  # just short of quotients that tie
    for _ in range(int(seats - out.sum())):  # few: those ties
        out[int(np.argmax(votes / (2 * out + 1)))] += 1
    return out


def repeating_weights(sources: list) -> list[float]:
    """Weights 1, 2, 3, 1, 2, 3, ... in the order given."""
    return [1.0 + i % 3 for i in range(len(sources))]


def capped_targets(sizes, weights, total: float, max_repeats: float) -> np.ndarray:
    """``total`` shared by weight, none above ``max_repeats`` times its size: what one source
    cannot take is shared again among the others."""
    sizes, weights = np.asarray(sizes, dtype=float), np.asarray(weights, dtype=float)
    targets, free = np.zeros(len(sizes)), weights > 0
    limits = sizes * max_repeats
    while free.any():
        left = max(0.0, total - targets[~free].sum())
        shares = left * weights / weights[free].sum()
        over = free & (shares > limits)
        if not over.any():
            targets[free] = shares[free]
            break
        targets[over] = limits[over]
        free &= ~over
    return targets


def capped_quotas(sizes, words: int, block_words: int, max_repeats: int) -> np.ndarray:
    """``words`` shared among shards in blocks by highest quotients of their sizes, none above
    ``max_repeats`` times its size: what full shards cannot take is shared again among the
    others. The last words, less than a block, go where most room is left."""
    sizes = np.asarray(sizes, dtype=np.int64)
    limits, quotas = sizes * max_repeats, np.zeros(len(sizes), dtype=np.int64)
    words = min(words, int(limits.sum()))
    while blocks := (words - int(quotas.sum())) // block_words:
        given = sainte_lague(np.where(quotas < limits, sizes, 0), blocks) * block_words
        quotas = np.minimum(quotas + given, limits)
    order = np.argsort(quotas - limits, kind="stable")
    room = (limits - quotas)[order]
    quotas[order] += np.clip(words - quotas.sum() - (np.cumsum(room) - room), 0, room)
    return quotas


def mix_sources(docs: DataFrame, weigh: Callable[[list], list[float]] = repeating_weights,
                max_repeats: int = 3, block_words: int = BLOCK_WORDS, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """(row_id, doc_id, size, source_size, target, taken) of every row.

    ``size`` counts the text's words and ``taken`` the words the mix takes of it, repeats
    counted: each document whole as many times as its shard goes round, and one document of a
    shard in part. ``weigh`` gives the weights of the sources, which it gets in code point
    order with null last; one row per source reaches the driver. The mix is as long as the
    corpus. The same table and seed give the same mix. Null and empty texts have size 0 and an
    empty table gives an empty result.
    """
    rows = pick(docs, doc_id=id_col, text=text_col, source=source_col)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = stored(rows.select("row_id", "doc_id", "source", size.alias("size")))
    spark = rows.sparkSession
    sums = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    # Python compares strings by code point, as wanted.
    sources = sorted(sums.collect(), key=lambda r: (r.source is None, r.source or ""))
    sizes, total = [r["size"] for r in sources], sum(r["size"] for r in sources)
    targets = capped_targets(sizes, weigh([r.source for r in sources]), total, max_repeats)
    # Blocks are smaller where a source would get few of them, so that it comes near its target too.
    least = min((t for t in targets if t > 0), default=0)
    block_words = int(max(1, min(block_words, least // BLOCKS_PER_SOURCE)))
    seats = sainte_lague(targets, round(total / block_words))
    shards = 1 + sum(r["rows"] for r in sources) // ROWS_PER_SHARD
    plan = spark.createDataFrame(
        [(r.source, r["size"], float(t), int(s)) for r, t, s in zip(sources, targets, seats)],
        "source string, source_size long, target double, seats long")

    mark = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"),
                                              F.col("row_id").cast("string")))
    rows = rows.withColumn("mark", mark).withColumn("shard", F.pmod("mark", F.lit(shards)))

    def apportion(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("shard", ignore_index=True)
        words = int(frame["seats"].iloc[0]) * block_words
        frame["quota"] = capped_quotas(frame["shard_size"], words, block_words, max_repeats)
        return frame.drop(columns="seats")

    same = F.col("s.source").eqNullSafe(F.col("p.source"))
    quotas = (rows.groupBy("source", "shard").agg(F.sum("size").alias("shard_size")).alias("s")
              .join(plan.alias("p"), same)
              .select("s.source", "shard", "shard_size", "source_size", "target", "seats")
              .groupBy("source").applyInPandas(
                  apportion, "source string, shard long, shard_size long, source_size long, "
                             "target double, quota long"))
    order = (Window.partitionBy("source", "shard").orderBy("mark", "doc_id", "size", "row_id")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rows.withColumn("upto", F.sum("size").over(order))
    both = (F.col("r.source").eqNullSafe(F.col("q.source"))) & (F.col("r.shard") == F.col("q.shard"))
    rounds = F.coalesce(F.expr("quota div shard_size"), F.lit(0))
    part = F.col("quota") - rounds * F.col("shard_size") - (F.col("upto") - F.col("size"))
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), part))
    return (placed.alias("r").join(quotas.alias("q"), both)
            .select("row_id", "doc_id", "size", "source_size", "target",
                    taken.cast("long").alias("taken")))


def take_mix(docs: DataFrame, mix: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, as ``mix`` (from :func:`mix_sources`) takes them: a row
    per whole copy, and a row with the text's first words where a copy is taken in part."""
    names = docs.columns
    text = f"c{names.index(text_col)}"
    rows = (docs.toDF(*[f"c{i}" for i in range(len(names))])
            .withColumn("row_id", F.monotonically_increasing_id())
            .join(mix.where("taken > 0").select("row_id", F.expr("taken div size").alias("copies"),
                                                F.expr("taken % size").cast("int").alias("words")), "row_id"))
    whole = (rows.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
             .drop("copy"))

    @F.pandas_udf("string")
    def first_words(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        def cut(value: str, number: int) -> str:
            end = next(islice(re.finditer(WORD, value), number - 1, None)).end()
            return value[:end]
        return pd.Series([cut(t, n) for t, n in zip(texts, numbers)], dtype=object)

    part = rows.where("words > 0").withColumn(text, first_words(text, "words"))
    return whole.unionByName(part).drop("row_id", "copies", "words").toDF(*names)
