"""The dated sums that roll a balance to the report date.

Debts roll forward from their face amount: what was matched by the cut, and cash earmarked but
not yet approved, are taken off. Cash and refunds roll backward from today's unmatched amount:
matches recorded after the cut are added back.

Every sum here is a ``groupBy().agg(sum)``, so Spark combines rows on the map side before the
shuffle and a bill or party holding a large share of rows costs one partial row per task.
Exact repeats are dropped on the promised key first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import cut_literal
from ledgerspark.functions.money import money
from ledgerspark.operators.sizing import broadcast_if_small


def _sum_money(col: str, alias: str):
    return money(F.sum(col)).alias(alias)


def unique_settlements(settlements: DataFrame) -> DataFrame:
    """One row per (log_side, match_id); rows equal in that key are copies."""
    return settlements.dropDuplicates(["log_side", "match_id"])


def distinct_matches_sum(settlements: DataFrame, keys, alias: str) -> DataFrame:
    """Sum of ``amount`` per ``keys`` over settlement rows counted once per (log_side, match_id).

    Copies of a row agree on ``keys``, so grouping by ``keys`` plus the match key removes the
    copies; that shuffle is spread by the match key, and copies combine on the map side. The
    sum per ``keys`` is a second aggregation, also combined on the map side, so one bill
    matched a great many times moves one partial row per task instead of all its matches
    into one task.
    """
    keys = list(keys)
    once = (settlements.groupBy(*keys, "log_side", "match_id")
            .agg(F.first("amount").alias("_amount")))
    return once.groupBy(*keys).agg(_sum_money("_amount", alias))


def _matched_by_cut(settlements: DataFrame, kind: str, as_of: dt.date) -> DataFrame:
    cut = cut_literal(as_of)
    return settlements.where((F.col("kind") == kind) & (F.col("report_date") < cut)
                             & (F.col("source_date") < cut))


def settled_by_instalment(settlements: DataFrame, as_of: dt.date) -> DataFrame:
    """Per invoice instalment, what both ledgers' logs matched against it by the cut.

    Both the report date and the source date must precede the cut; a NULL source date fails.
    Columns: side, bill_id, line_id, settled.
    """
    rows = _matched_by_cut(settlements, "invoice", as_of)
    return distinct_matches_sum(rows, ["side", "bill_id", "line_id"], "settled")


def settled_by_bill(settlements: DataFrame, as_of: dt.date) -> DataFrame:
    """Per sundry bill, what both logs matched against it by the cut, all lines together.

    Columns: side, bill_id, settled.
    """
    rows = _matched_by_cut(settlements, "other", as_of)
    return distinct_matches_sum(rows, ["side", "bill_id"], "settled")


def settled_after_cut(settlements: DataFrame, as_of: dt.date) -> DataFrame:
    """Per cash or refund bill, matches its own ledger's log recorded at or after the cut.

    These are added back to today's unmatched amount. The source date is not tested.
    Columns: side, kind, bill_id, settled_after.
    """
    picked = settlements.where(F.col("kind").isin("cash", "refund")
                               & (F.col("log_side") == F.col("side"))
                               & (F.col("report_date") >= cut_literal(as_of)))
    return distinct_matches_sum(picked, ["side", "kind", "bill_id"], "settled_after")


def dated_match_sums(settlements: DataFrame, as_of: dt.date) -> DataFrame:
    """Every dated match sum open items need, from one pass over the settlement log.

    Per item (side, kind, bill_id, line_id): for invoice instalments and sundry bills, matches
    of both logs whose report and source dates precede the cut (the sundry bill's line_id is
    NULL and its lines count together); for cash and refund bills (line_id NULL), matches their
    own ledger's log recorded at or after the cut. Each match counts once.
    Columns: side, kind, bill_id, line_id, matched.
    """
    cut = cut_literal(as_of)
    debt = (F.col("kind").isin("invoice", "other") & (F.col("report_date") < cut)
            & (F.col("source_date") < cut))
    cash = (F.col("kind").isin("cash", "refund") & (F.col("log_side") == F.col("side"))
            & (F.col("report_date") >= cut))
    rows = settlements.where(debt | cash).select(
        "side", "kind", "bill_id",
        F.when(F.col("kind") == "invoice", F.col("line_id")).alias("line_id"),
        "log_side", "match_id", "amount")
    return distinct_matches_sum(rows, ["side", "kind", "bill_id", "line_id"], "matched")


def unique_bills(bills: DataFrame, kinds=None) -> DataFrame:
    """Bills once per (side, kind, bill_id), optionally of some kinds only."""
    if kinds is not None:
        bills = bills.where(F.col("kind").isin(list(kinds)))
    return bills.dropDuplicates(["side", "kind", "bill_id"])


def _pending_links(cash_links: DataFrame, bills: DataFrame, as_of: dt.date, target_kind: str,
                   test_status: bool) -> DataFrame:
    cut = cut_literal(as_of)
    cond = ((F.col("cancel_status") == "A") & (F.col("bill_date") < cut)
            & (F.col("approved_at").isNull() | (F.col("approved_at") >= cut)))
    if test_status:
        cond = cond & ~F.col("doc_status").isin("C", "Z")
    linking = (unique_bills(bills.where(cond), ["cash", "refund"])
               .select("side", F.col("kind").alias("cash_kind"),
                       F.col("bill_id").alias("cash_bill_id")))
    links = cash_links.where(F.col("target_kind") == target_kind)
    joined = links.join(linking, ["side", "cash_kind", "cash_bill_id"], "left_semi")
    signed = F.when(F.col("cash_kind") == "refund", -F.col("amount")).otherwise(F.col("amount"))
    return joined.withColumn("_signed", signed)


def pending_applied_instalment(cash_links: DataFrame, bills: DataFrame,
                               as_of: dt.date) -> DataFrame:
    """Per invoice instalment, cash earmarked for it by bills dated by the cut but not approved.

    The linking bill is live, neither approved nor a draft, dated before the cut and approved
    after it or not at all. Cash adds, refunds subtract. Scope filters never apply to the
    linking bills. Columns: side, target_bill_id, target_line_id, pending.
    """
    rows = _pending_links(cash_links, bills, as_of, "invoice", test_status=True)
    return (rows.groupBy("side", "target_bill_id", "target_line_id")
            .agg(_sum_money("_signed", "pending")))


def pending_applied_bill(cash_links: DataFrame, bills: DataFrame, as_of: dt.date) -> DataFrame:
    """Per sundry bill, cash earmarked for it by bills dated by the cut and not approved then.

    Unlike instalments, the linking bill's status is not tested, so drafts and bills approved
    after the cut count. Columns: side, target_bill_id, pending.
    """
    rows = _pending_links(cash_links, bills, as_of, "other", test_status=False)
    return rows.groupBy("side", "target_bill_id").agg(_sum_money("_signed", "pending"))


def unapplied_cash(cash_lines: DataFrame, purposes: DataFrame) -> DataFrame:
    """Per cash or refund bill, today's unmatched amount over lines that count for parties.

    Only purposes with ``party_managed`` true count; a line with a NULL term adds nothing and
    a bill whose lines are all NULL gets NULL. Columns: side, kind, bill_id, unapplied.
    """
    managed = purposes.where(F.col("party_managed")).select("purpose_id")
    # Broadcast when few, so cash lines are not shuffled by a handful of purposes.
    managed = broadcast_if_small(managed, derived_from=(("managed purposes",), purposes))
    lines = cash_lines.join(managed, "purpose_id", "left_semi")
    return (lines.groupBy("side", "kind", "bill_id")
            .agg(money(F.sum(F.col("amount") - F.col("written_off"))).alias("unapplied")))


def earmarked_cash(cash_links: DataFrame, bills: DataFrame) -> DataFrame:
    """Per live, unapproved cash or refund bill, all it has earmarked for debts, at any date.

    Links are summed first and then kept for qualifying bills, so the join sees one row per
    bill. Columns: side, kind, bill_id, earmarked.
    """
    sums = (cash_links.groupBy("side", F.col("cash_kind").alias("kind"),
                               F.col("cash_bill_id").alias("bill_id"))
            .agg(_sum_money("amount", "earmarked")))
    unapproved = (bills.where(F.col("kind").isin("cash", "refund")
                              & (F.col("cancel_status") == "A")
                              & F.col("doc_status").isin("A", "B", "D"))
                  .select("side", "kind", "bill_id"))
    return sums.join(unapproved, ["side", "kind", "bill_id"], "left_semi")
