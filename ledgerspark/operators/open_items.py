"""Open items: what each instalment, sundry bill, receipt or refund still stood at on a date.

| kind    | balance                         | balance_base                               |
| ------- | ------------------------------- | ------------------------------------------ |
| invoice | amount - settled - pending      | amount_base - (settled + pending) * fx     |
| other   | amount - settled - pending      | amount_base - (settled + pending) * fx     |
| cash    | -(unapplied + after_cut - earm) | balance * fx                               |
| refund  | unapplied + after_cut - earm    | balance * fx                               |

Pending and earmarked cash count only when unapproved bills are admitted. Base balances are
rounded half-up to 10 places once; the bill's own rate is used and nothing is revalued.

One pipeline builds all kinds: bills are read and freed of copies once, every dated sum is
aggregated before it is joined, and the sums are unique per item key, so no join multiplies
rows and a party holding a large share of the bills never concentrates in one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import parse_setting_date
from ledgerspark.functions.money import (minus_times_rate_rounded, money, times_rate_rounded,
                                         zero_if_null)
from ledgerspark.operators import balances as B
from ledgerspark.operators.filters import dated_by, live_bills
from ledgerspark.operators.sizing import broadcast_if_small
from ledgerspark.spec import KIND_RANK

# Header columns every open item carries from its bill, for names, scope and grouping.
HEADER = ["bill_no", "bill_type_id", "bill_date", "party_type", "party_id", "currency_id",
          "base_currency_id", "fx_rate", "settle_org_id", "pay_org_id", "trade_org_id",
          "dept_id", "group_id", "agent_id", "account_system_id"]

# The open-item columns reports show.
ITEM_COLUMNS = ["side", "kind", "kind_rank", "bill_id", "line_id", "bill_no", "bill_date",
                "due_date", "party_type", "party_id", "currency_id", "balance", "balance_base"]

# The open-item columns plus the header ids used for names, scope and grouping.
WIDE_COLUMNS = ITEM_COLUMNS + [c for c in HEADER if c not in ITEM_COLUMNS]


def org_start_dates(org_settings: DataFrame) -> DataFrame:
    """Each organisation's ledger start date for receivables and payables, read from text.

    Columns: org_id, category, setting_value, start_date, valid.
    """
    rows = org_settings.where(
        ((F.col("setting_key") == "ARStartDate") & (F.col("category") == "AR"))
        | ((F.col("setting_key") == "APStartDate") & (F.col("category") == "AP")))
    start = parse_setting_date("setting_value")
    return (rows.select("org_id", "category", "setting_value", start.alias("start_date"))
            .withColumn("valid", F.col("start_date").isNotNull()))


def ledger_start_window(bills: DataFrame, org_settings: DataFrame) -> DataFrame:
    """Cash and refund bills inside their paying organisation's ledger start rule.

    Ordinary bills must be dated on or after the start, opening bills on or before it. No
    readable start, or no paying organisation, drops the bill. Adds ``start_date``. The start
    dates (one row per organisation and ledger) are broadcast when small, so bills are never
    shuffled by organisation.
    """
    starts = broadcast_if_small(
        org_start_dates(org_settings).where(F.col("valid"))
        .select(F.col("org_id").alias("_start_org"), F.col("category").alias("_start_side"),
                "start_date"),
        derived_from=(("start dates",), org_settings))
    cash = bills.where(F.col("kind").isin("cash", "refund"))
    joined = cash.join(starts, (cash["pay_org_id"] == starts["_start_org"])
                       & (cash["side"] == starts["_start_side"]), "inner")
    inside = ((~F.col("is_opening") & (F.col("bill_date") >= F.col("start_date")))
              | (F.col("is_opening") & (F.col("bill_date") <= F.col("start_date"))))
    return joined.where(inside).drop("_start_org", "_start_side")


def instalment_lines(bills: DataFrame, instalments: DataFrame) -> DataFrame:
    """One row per instalment of an invoice, with the bill's header; plan-less invoices drop out.

    Columns: side, bill_id, line_id, bill_no, bill_date, due_date, amount, amount_base,
    fx_rate, currency_id (due date and amounts are the instalment's).
    """
    heads = (bills.where(F.col("kind") == "invoice")
             .select("side", "bill_id", "bill_no", "bill_date", "fx_rate", "currency_id")
             .dropDuplicates(["side", "bill_id"]))
    lines = instalments.select("side", "bill_id", "line_id", "due_date", "amount", "amount_base")
    return (lines.join(heads, ["side", "bill_id"], "inner")
            .select("side", "bill_id", "line_id", "bill_no", "bill_date", "due_date", "amount",
                    "amount_base", "fx_rate", "currency_id"))


def _sides(side) -> list:
    """A side name, or several, as a list: the builders run for one or both ledgers at once."""
    return [side] if isinstance(side, str) else list(side)


def _on_sides(side):
    return F.col("side").isin(_sides(side))


def _pending_sums(ledger, side, as_of: dt.date, kinds) -> DataFrame:
    """Cash earmarked while unapproved, per item key (side, kind, bill_id, line_id).

    Instalments and sundry bills take the links of bills dated by the cut and approved after
    it or not at all; cash and refund bills take everything they earmarked while unapproved.
    The linking bills are judged against the whole ledger, never the report's scope.
    """
    links = ledger.cash_links.where(_on_sides(side))
    bills = ledger.bills.where(_on_sides(side))
    none = F.lit(None).cast("bigint")
    parts = []
    if "invoice" in kinds:
        parts.append(B.pending_applied_instalment(links, bills, as_of).select(
            "side", F.lit("invoice").alias("kind"), F.col("target_bill_id").alias("bill_id"),
            F.col("target_line_id").alias("line_id"), "pending"))
    if "other" in kinds:
        parts.append(B.pending_applied_bill(links, bills, as_of).select(
            "side", F.lit("other").alias("kind"), F.col("target_bill_id").alias("bill_id"),
            none.alias("line_id"), "pending"))
    cash_kinds = [k for k in kinds if k in ("cash", "refund")]
    if cash_kinds:
        parts.append(B.earmarked_cash(links.where(F.col("cash_kind").isin(cash_kinds)),
                                      bills.where(F.col("kind").isin(cash_kinds)))
                     .select("side", "kind", "bill_id", none.alias("line_id"),
                             F.col("earmarked").alias("pending")))
    return reduce(DataFrame.unionByName, parts)


def _join_by_item(items: DataFrame, sums: DataFrame, value: str) -> DataFrame:
    """Left-joins one value per item key; a NULL line id matches a NULL line id."""
    s = sums.select(F.col("side").alias("_k_side"), F.col("kind").alias("_k_kind"),
                    F.col("bill_id").alias("_k_bill"), F.col("line_id").alias("_k_line"), value)
    cond = ((items["side"] == s["_k_side"]) & (items["kind"] == s["_k_kind"])
            & (items["bill_id"] == s["_k_bill"]) & items["line_id"].eqNullSafe(s["_k_line"]))
    return items.join(s, cond, "left").drop("_k_side", "_k_kind", "_k_bill", "_k_line")


def unsettled_items(ledger, side, heads: DataFrame, kinds=tuple(KIND_RANK)) -> DataFrame:
    """The items of the bills ``heads`` before any match: what a balance at any date starts from.

    Invoices expand into their instalments, whose amounts and due dates they take; plan-less ones
    drop out. Receipts and refunds must pass the ledger start rule and have a line that counts for
    parties; ``unapplied`` is what is unmatched of them today. ``kinds`` are those in ``heads``.
    """
    kind = F.col("kind")
    cash_kinds = [k for k in kinds if k in ("cash", "refund")]
    items = (heads.select("side", "kind", "bill_id", "due_date", "amount", "amount_base",
                          "is_opening", *[c for c in HEADER if c != "due_date"])
             # Copies agree in every column: a distinct row is hashed, not sorted like a first row.
             .repartition("side", "kind", "bill_id").distinct())

    # Bill-level inputs are joined first, on the key the bills were freed of copies by, so
    # they reuse that partitioning; instalments follow on the same key.
    is_cash = kind.isin(cash_kinds) if cash_kinds else F.lit(False)
    if cash_kinds:
        starts = (org_start_dates(ledger.org_settings.where(F.col("category").isin(_sides(side))))
                  .where(F.col("valid"))
                  .select(F.col("org_id").alias("_st_org"), F.col("category").alias("_st_side"),
                          "start_date"))
        # One row per organisation and ledger: broadcast when small, so the bills are never
        # shuffled by organisation.
        starts = broadcast_if_small(
            starts, derived_from=(("start dates", tuple(_sides(side))), ledger.org_settings))
        items = items.join(starts, (items["pay_org_id"] == starts["_st_org"])
                           & (items["side"] == starts["_st_side"]) & is_cash, "left")
        inside = ((~F.col("is_opening") & (F.col("bill_date") >= F.col("start_date")))
                  | (F.col("is_opening") & (F.col("bill_date") <= F.col("start_date"))))
        items = items.where(~is_cash | F.coalesce(inside, F.lit(False)))
        lines = ledger.cash_lines.where(_on_sides(side) & kind.isin(cash_kinds))
        unapplied = B.unapplied_cash(lines, ledger.purposes).withColumn("_lines", F.lit(True))
        items = items.join(unapplied, ["side", "kind", "bill_id"], "left")
        items = items.where(~is_cash | F.col("_lines").isNotNull())
    else:
        items = items.withColumn("unapplied", F.lit(None).cast("decimal(23,10)"))

    is_invoice = kind == "invoice"
    if "invoice" in kinds:
        # Every plan line belongs to an invoice. The kind is written as an expression of the
        # line rather than a constant so that it stays a join key and the join keeps the bills'
        # partitioning by (side, kind, bill_id).
        line_kind = F.when(F.col("line_id").isNotNull(), F.lit("invoice"))
        lines = ledger.instalments.where(_on_sides(side)).select(
            "side", line_kind.alias("kind"), "bill_id", "line_id",
            F.col("due_date").alias("_line_due"), F.col("amount").alias("_line_amount"),
            F.col("amount_base").alias("_line_base"))
        only_invoices = list(kinds) == ["invoice"]
        items = items.join(lines, ["side", "kind", "bill_id"],
                           "inner" if only_invoices else "left")
        if not only_invoices:
            items = items.where(~is_invoice | F.col("line_id").isNotNull())
        items = items.select(
            *[c for c in items.columns if c not in ("due_date", "amount", "amount_base")
              and not c.startswith("_line")],
            F.when(is_invoice, F.col("_line_due")).otherwise(F.col("due_date")).alias("due_date"),
            F.when(is_invoice, F.col("_line_amount")).otherwise(F.col("amount")).alias("amount"),
            F.when(is_invoice, F.col("_line_base")).otherwise(F.col("amount_base"))
            .alias("amount_base"))
    else:
        items = items.withColumn("line_id", F.lit(None).cast("bigint"))
    return items


def open_items(ledger, side, as_of: dt.date, include_unapproved: bool = False,
               kinds=("invoice", "other", "cash", "refund"),
               bills: DataFrame | None = None) -> DataFrame:
    """Open items of one or both ledger sides at the cut, for the requested kinds.

    One pipeline for all kinds: the qualifying bills are read and freed of copies once, the
    settlement log is summed once (:func:`dated_match_sums`), and each further input is one
    join keyed by item, so a report reads each extract once however many kinds it covers.
    Invoices expand into their instalments (plan-less invoices drop out); receipts and
    refunds must pass the ledger start rule and have a line that counts for parties.

    ``bills`` is the (possibly scoped) bill table; pending cash is always judged against the
    whole ledger. Nothing is merged across kinds, so a bill id may occur under two kinds.
    """
    kinds = [k for k in KIND_RANK if k in kinds]
    if not kinds:
        raise ValueError(f"kinds must name at least one of {list(KIND_RANK)}")
    cash_kinds = [k for k in kinds if k in ("cash", "refund")]
    bills = ledger.bills if bills is None else bills
    kind = F.col("kind")
    heads = bills.where(_on_sides(side) & kind.isin(kinds))
    heads = dated_by(live_bills(heads, include_unapproved), as_of)
    items = unsettled_items(ledger, side, heads, kinds)
    is_cash = kind.isin(cash_kinds) if cash_kinds else F.lit(False)

    logs = ledger.settlements.where(_on_sides(side) & kind.isin(kinds))
    items = _join_by_item(items, B.dated_match_sums(logs, as_of), "matched")
    matched = zero_if_null("matched")
    if include_unapproved:
        items = _join_by_item(items, _pending_sums(ledger, side, as_of, kinds), "pending")
        taken = money(matched + zero_if_null("pending"))
        cash_total = F.col("unapplied") + matched - zero_if_null("pending")
    else:
        taken = matched
        cash_total = F.col("unapplied") + matched
    cash_balance = money(F.when(kind == "cash", -cash_total).otherwise(cash_total))
    balance = F.when(is_cash, cash_balance).otherwise(money(F.col("amount") - taken))
    balance_base = F.when(is_cash, times_rate_rounded(cash_balance, "fx_rate")).otherwise(
        minus_times_rate_rounded("amount_base", taken, "fx_rate"))
    rank = reduce(lambda acc, k: acc.when(kind == k, F.lit(KIND_RANK[k])),
                  kinds[1:], F.when(kind == kinds[0], F.lit(KIND_RANK[kinds[0]])))
    due = F.when(is_cash, F.col("bill_date")).otherwise(F.col("due_date"))
    out = items.select(*[c for c in items.columns if c != "due_date"], due.alias("due_date"),
                       rank.alias("kind_rank"), balance.alias("balance"),
                       balance_base.alias("balance_base"))
    return out.select(WIDE_COLUMNS)


def open_instalments(ledger, side, as_of: dt.date, include_unapproved: bool = False,
                     bills: DataFrame | None = None) -> DataFrame:
    """Each invoice instalment of ``side`` with what was still owed on it at the cut."""
    return open_items(ledger, side, as_of, include_unapproved, ("invoice",), bills)


def open_other(ledger, side, as_of: dt.date, include_unapproved: bool = False,
               bills: DataFrame | None = None) -> DataFrame:
    """Each sundry bill of ``side`` with its balance at the cut; due date is the bill's own."""
    return open_items(ledger, side, as_of, include_unapproved, ("other",), bills)


def open_cash(ledger, side, kind: str, as_of: dt.date, include_unapproved: bool = False,
              bills: DataFrame | None = None) -> DataFrame:
    """Each cash (negative) or refund (positive) bill of ``side`` with its unmatched part.

    Today's unapplied amount, plus matches its own log recorded after the cut, less what it
    earmarked while unapproved (only when unapproved bills are admitted). Bills without a line
    that counts for parties vanish. The due date is the bill date.
    """
    if kind not in ("cash", "refund"):
        raise ValueError("kind is 'cash' or 'refund'")
    return open_items(ledger, side, as_of, include_unapproved, (kind,), bills)


def open_items_both_sides(ledger, as_of: dt.date, include_unapproved: bool = False,
                          bills: DataFrame | None = None) -> DataFrame:
    """Open items of both ledgers, built in one pass."""
    return open_items(ledger, ("AR", "AP"), as_of, include_unapproved, bills=bills)
