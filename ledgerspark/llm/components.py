"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.common import stored


def _attached(links: DataFrame) -> DataFrame:
    """``links`` (node, other) with ``low``, the smallest of the node and its neighbours."""
    lows = stored(links.groupBy("node").agg(F.least("node", F.min("other")).alias("low")))
    return links.join(lows, "node")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))"),
                           F.expr("bit_xor(xxhash64(other, node, 7))")).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (node, other; bigint): ``root`` is the smallest
    node that can be reached.

    Links are re-hung until every node hangs on its root. Each step joins on the node, so a
    node with very many links is split over tasks by adaptive execution, and nothing but a
    count and two checksums reaches the driver. Chains shorten by a constant factor per round.
    Links of a node to itself are ignored; an empty table gives an empty one.
    """
    links = stored(links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct())
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("other").alias("node"),
                                              F.col("node").alias("other")))
        large = (_attached(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        hung = _attached(large)
        small = (hung.select(F.explode(F.array("node", "other")).alias("node"),
                             F.col("low").alias("other")).where("node <> other").distinct())
        links = stored(small)
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    return links.select("node", F.col("other").alias("root")).unionByName(roots)
