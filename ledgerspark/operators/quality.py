"""Data quality: dangling references, exact repeats and quarantine of unusable rows."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.sources.schemas import SCHEMAS


def _bill_keys(bills: DataFrame, kinds=None, with_kind: bool = True) -> DataFrame:
    rows = bills if kinds is None else bills.where(F.col("kind").isin(list(kinds)))
    cols = ["side", "kind", "bill_id"] if with_kind else ["side", "bill_id"]
    return rows.select(*cols).distinct()


def _orphans(rows: DataFrame, keys: DataFrame, left_on, right_on) -> DataFrame:
    cond = reduce(lambda a, b: a & b,
                  [rows[lk] == keys[rk] for lk, rk in zip(left_on, right_on)])
    return rows.join(keys, cond, "left_anti")


def _orphan_count(rows: DataFrame, keys: DataFrame, left_on, right_on, table: str,
                  column: str) -> DataFrame:
    """Rows of ``rows`` whose reference ``left_on`` matches no ``right_on`` in ``keys``, counted.

    Rows are first counted per reference, combined on the map side, so a reference shared by a
    great many rows is one row in the anti join, not a skewed join partition.
    """
    per_ref = rows.groupBy(*left_on).agg(F.count(F.lit(1)).alias("_n"))
    missing = _orphans(per_ref, keys, left_on, right_on)
    total = F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint")
    return missing.agg(total.alias("orphan_rows")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "orphan_rows")


def ledger_orphans(ledger) -> DataFrame:
    """Counts distinct rows whose references point at no existing row, one row per check.

    Columns: table_name, column_name, orphan_rows (0 included).
    """
    bills = ledger.unique("bills")
    all_keys = _bill_keys(bills)
    invoices = _bill_keys(bills, ["invoice"], with_kind=False)
    checks = [
        _orphan_count(ledger.instalments.distinct(), invoices, ["side", "bill_id"],
                      ["side", "bill_id"], "instalments", "bill_id"),
        _orphan_count(ledger.cash_lines.distinct(), all_keys, ["side", "kind", "bill_id"],
                      ["side", "kind", "bill_id"], "cash_lines", "bill_id"),
        _orphan_count(ledger.unique("settlements"), all_keys, ["side", "kind", "bill_id"],
                      ["side", "kind", "bill_id"], "settlements", "bill_id"),
        _orphan_count(ledger.cash_links.distinct(), all_keys,
                      ["side", "cash_kind", "cash_bill_id"], ["side", "kind", "bill_id"],
                      "cash_links", "cash_bill_id"),
        _orphan_count(ledger.cash_links.distinct(), all_keys,
                      ["side", "target_kind", "target_bill_id"], ["side", "kind", "bill_id"],
                      "cash_links", "target_bill_id"),
        _orphan_count(bills, ledger.parties.select("party_type", "party_id").distinct(),
                      ["party_type", "party_id"], ["party_type", "party_id"], "bills",
                      "party_id"),
        _orphan_count(ledger.unique("deliveries").where(F.col("contract_id").isNotNull()),
                      ledger.contracts.select("contract_id").distinct(), ["contract_id"],
                      ["contract_id"], "deliveries", "contract_id"),
    ]
    return reduce(DataFrame.unionByName, checks)


INGEST_TABLES = ("bills", "instalments", "cash_lines", "settlements", "cash_links", "deliveries")


def _with_reason(name: str, rows: DataFrame, bills: DataFrame) -> DataFrame:
    """Adds ``reason``: why a distinct row is quarantined, NULL when it is kept."""
    def missing(left_on, right_on, keys):
        k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in right_on]).withColumn(
            "_hit", F.lit(True))
        cond = reduce(lambda a, b: a & b,
                      [rows[lc] == k[f"_k_{rc}"] for lc, rc in zip(left_on, right_on)])
        return rows.join(k, cond, "left").drop(*[f"_k_{c}" for c in right_on])

    all_keys = _bill_keys(bills)
    if name == "bills" or name == "deliveries":
        return rows.withColumn("reason", F.when(F.col("amount").isNull(), "null amount"))
    if name == "instalments":
        out = missing(["side", "bill_id"], ["side", "bill_id"],
                      _bill_keys(bills, ["invoice"], with_kind=False))
        return out.withColumn("reason", F.when(F.col("_hit").isNull(), "no invoice bill")) \
            .drop("_hit")
    if name == "cash_lines":
        out = missing(["side", "kind", "bill_id"], ["side", "kind", "bill_id"], all_keys)
        reason = (F.when(F.col("written_off").isNull(), "null written_off")
                  .when(F.col("_hit").isNull(), "no bill"))
        return out.withColumn("reason", reason).drop("_hit")
    if name == "settlements":
        out = missing(["side", "kind", "bill_id"], ["side", "kind", "bill_id"], all_keys)
        reason = (F.when(F.col("amount").isNull(), "null amount")
                  .when(F.col("_hit").isNull(), "no bill"))
        return out.withColumn("reason", reason).drop("_hit")
    if name == "cash_links":
        out = missing(["side", "cash_kind", "cash_bill_id"], ["side", "kind", "bill_id"],
                      all_keys)
        return out.withColumn("reason", F.when(F.col("_hit").isNull(), "no cash bill")) \
            .drop("_hit")
    raise ValueError(name)


def ingest_table(ledger, name: str) -> DataFrame:
    """Rows of one extract, copies included, with ``reason``: why a row is quarantined, or NULL."""
    cols = [f.name for f in SCHEMAS[name].fields]
    return _with_reason(name, ledger.table(name).select(*cols), ledger.table("bills"))


def ingest_counts(name: str, raw: DataFrame, kept: DataFrame, quarantined: DataFrame) -> DataFrame:
    """rows_read, repeats, quarantined and kept of one table, from its extract and what was written.

    Spark counts stored Parquet rows without reading their columns.
    """
    sizes = reduce(DataFrame.unionByName, [
        rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(what).alias("what"), "n")
        for what, rows in (("read", raw), ("kept", kept), ("quarantined", quarantined))])
    n = {what: F.max(F.when(F.col("what") == what, F.col("n"))) for what in ("read", "kept", "quarantined")}
    return sizes.agg(n["read"].alias("rows_read"), (n["read"] - n["kept"] - n["quarantined"]).alias("repeats"),
                     n["quarantined"].alias("quarantined"), n["kept"].alias("kept")
                     ).select(F.lit(name).alias("table_name"), "rows_read", "repeats", "quarantined", "kept")


def ingest_ledger(ledger, target: str, tables=INGEST_TABLES) -> DataFrame:
    """Writes clean and quarantined rows of each extract under ``target`` and returns counts.

    ``<target>/clean/<table>.parquet`` holds kept rows in the declared schema, so
    ``<target>/clean`` opens as a ledger folder for these tables;
    ``<target>/quarantine/<table>.parquet`` holds quarantined rows with their ``reason``.
    Clean tables with a ledger side are partitioned by it, so a report of one side reads only its
    files. Every row is written once, to one of the two, and a rerun overwrites both with the same
    result. The counts are those of the written tables, so ``target`` must not be a folder that the
    ledger itself is read from.
    """
    counts = []
    for name in tables:
        cols = [f.name for f in SCHEMAS[name].fields]
        by = ["side"] if "side" in cols else []
        flagged = ingest_table(ledger, name)
        clean, quarantine = (os.path.join(target, kind, f"{name}.parquet") for kind in ("clean", "quarantine"))
        flagged.where(F.col("reason").isNull()).select(*cols).distinct() \
            .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(clean)
        # Not partitioned, so that a table without rows still has a file with its columns.
        flagged.where(F.col("reason").isNotNull()).select(*cols, "reason").distinct() \
            .write.mode("overwrite").parquet(quarantine)
        stored = ledger.spark.read.schema(SCHEMAS[name])
        counts.append(ingest_counts(name, ledger.table(name), stored.parquet(clean), stored.parquet(quarantine)))
    return reduce(DataFrame.unionByName, counts)
