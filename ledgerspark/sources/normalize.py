"""Ledger tables from a host database that keeps headers and entries apart, a pair per kind."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.sources.schemas import SCHEMAS

# A table's pairs: the values that name a pair, with its header table and its entry table.
Pairs = dict[tuple[str, ...], tuple[DataFrame, DataFrame]]


def join_pairs(pairs: Pairs, key: str, names: list[str]) -> DataFrame:
    """Each pair's header and entry tables joined on ``key`` and stacked; rows without a partner
    drop out. ``names`` are the columns that hold the values naming a pair."""
    parts = []
    for values, (headers, entries) in pairs.items():
        named = [F.lit(value).alias(name) for name, value in zip(names, values)]
        parts.append(headers.join(entries, key).select("*", *named))
    return reduce(DataFrame.unionByName, parts)


def normalize_ledger(bills: Pairs, settlements: Pairs, cash_links: Pairs, target: str) -> DataFrame:
    """Writes the three joined tables below ``target`` as extracts that the reports read.

    Bills and links are paired per side and kind, matches per log. Returns what was written: per
    table, side and kind the number of rows and their amount (table_name, side, kind, row_count,
    amount).
    """
    joined = {"bills": join_pairs(bills, "bill_id", ["side", "kind"]),
              "settlements": join_pairs(settlements, "match_id", ["log_side"]),
              "cash_links": join_pairs(cash_links, "link_id", ["side", "cash_kind"])}
    counts = []
    for name, rows in joined.items():
        path = os.path.join(target, f"{name}.parquet")
        rows.select(SCHEMAS[name].names).write.mode("overwrite").parquet(path)
        kind = "cash_kind" if name == "cash_links" else "kind"
        counts.append(rows.sparkSession.read.schema(SCHEMAS[name]).parquet(path)
                      .groupBy(F.lit(name).alias("table_name"), "side", F.col(kind).alias("kind"))
                      .agg(F.count("*").alias("row_count"),
                           F.sum("amount").cast("decimal(38,10)").alias("amount")))
    return reduce(DataFrame.unionByName, counts)
