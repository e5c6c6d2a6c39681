"""Ledger-wide views built on open items: balances by currency, intercompany differences,
top overdue parties, approximate age quantiles and party counts.

All of them aggregate with map-side combining, so a party or organisation holding a large share
of the items costs one partial row per task, never one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.money import money, zero_if_null


def open_balance_by_currency(items: DataFrame) -> DataFrame:
    """Per side, bill currency and base currency: item count and both balance totals."""
    return items.groupBy("side", "currency_id", "base_currency_id").agg(
        F.count(F.lit(1)).alias("items"),
        money(F.sum("balance")).alias("balance"),
        money(F.sum("balance_base")).alias("balance_base"))


def intercompany_mismatch(items: DataFrame, parties: DataFrame) -> DataFrame:
    """What receivables say an affiliated organisation owes against its own payables.

    Items of both sides whose party is an organisation of the group (internal_org_id set and
    not 0). AR items read creditor = settlement organisation, debtor = party's organisation;
    AP items the other way round. Items are first summed per side, party, organisation and
    currency (combined on the map side), so the join to parties sees one row per group rather
    than every item of a busy party. One aggregation over both sides, no outer join.
    """
    orgs = (parties.dropDuplicates(["party_type", "party_id"])
            .where(F.col("internal_org_id").isNotNull() & (F.col("internal_org_id") != 0))
            .select("party_type", "party_id", "internal_org_id"))
    per_party = (items.groupBy("side", "party_type", "party_id", "settle_org_id", "currency_id")
                 .agg(money(F.sum("balance")).alias("balance")))
    rows = per_party.join(orgs, ["party_type", "party_id"], "inner")
    is_ar = F.col("side") == "AR"
    creditor = F.when(is_ar, F.col("settle_org_id")).otherwise(F.col("internal_org_id"))
    debtor = F.when(is_ar, F.col("internal_org_id")).otherwise(F.col("settle_org_id"))
    sums = (rows.groupBy(creditor.alias("creditor_org_id"), debtor.alias("debtor_org_id"),
                         "currency_id")
            .agg(money(F.sum(F.when(is_ar, F.col("balance")))).alias("ar_balance"),
                 money(F.sum(F.when(~is_ar, F.col("balance")))).alias("ap_balance")))
    ar = zero_if_null("ar_balance")
    ap = zero_if_null("ap_balance")
    return sums.select("creditor_org_id", "debtor_org_id", "currency_id",
                       ar.alias("ar_balance"), ap.alias("ap_balance"),
                       money(ar - ap).alias("difference"))


def overdue_top_parties(aged: DataFrame, band: int, top: int = 100) -> DataFrame:
    """The ``top`` parties with the largest base balance in ``band``.

    Ties go to party type, then party id. Spark takes the top rows per partition and merges
    them, so only ``top`` rows per task travel; ranking the final ``top`` rows is one tiny task.
    """
    per_party = (aged.where(F.col("band") == band)
                 .groupBy("party_type", "party_id")
                 .agg(money(F.sum("balance_base")).alias("overdue")))
    order = [F.col("overdue").desc_nulls_last(), F.col("party_type").asc_nulls_first(),
             F.col("party_id").asc_nulls_first()]
    best = per_party.orderBy(*order).limit(top)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.select(rank.alias("rank"), "party_type", "party_id", "overdue")


def age_days_quantiles(aged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of item age per side and settlement organisation.

    ``percentile_approx`` keeps a bounded sketch per group; an accuracy of 10000 gives a rank
    error of at most 1/10000 of the group.
    """
    rows = aged.where(F.col("age_days").isNotNull())
    q = F.percentile_approx("age_days", [0.5, 0.9], accuracy)
    return (rows.groupBy("side", "settle_org_id")
            .agg(F.count(F.lit(1)).alias("items"), q.alias("_q"))
            .select("side", "settle_org_id", "items",
                    F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def approx_open_parties(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (party_type, party_id) per side and settlement organisation.

    HyperLogLog++ with a relative standard deviation of ``rsd``.
    """
    party = F.concat_ws("\u0001", F.col("party_type"), F.col("party_id").cast("string"))
    return (items.groupBy("side", "settle_org_id")
            .agg(F.approx_count_distinct(party, rsd).cast("double").alias("parties")))
