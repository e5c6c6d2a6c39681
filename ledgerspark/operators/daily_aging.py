"""What each party owed by age band, on every day on which that changed.

A day's state has one row per item: whose it is, when it is due and what it stood at. From there the
following days need only bills and matches dated after it, so a history is extended without reading
what went into it before. Each item gives spans of days with one balance and one band. A balance is added
on its first day, moved on in one step when the item enters the next band, and taken away after its last.
Steps are summed per account, day and kind of step, and only running sums have a column for every band.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import cut_literal
from ledgerspark.functions.money import money, zero_if_null
from ledgerspark.operators import balances as B
from ledgerspark.operators.aging import band_spans
from ledgerspark.operators.filters import dated_by, live_bills
from ledgerspark.operators.open_items import ledger_start_window
from ledgerspark.session import shared_dir
from ledgerspark.spec import validate_bands

ITEM_KEY = ["side", "kind", "bill_id", "line_id"]
ACCOUNT = ["side", "party_type", "party_id", "currency_id"]


def _is_cash() -> Column:
    return F.col("kind").isin("cash", "refund")


def _day(column: str | Column) -> Column:
    return F.unix_date(F.to_date(column))


def _number(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days


def _after(column: str, after: dt.date | None) -> Column:
    return F.lit(True) if after is None else F.col(column) >= cut_literal(after)


def new_items(ledger, after: dt.date | None, last: dt.date) -> DataFrame:
    """Items of bills dated after ``after`` and up to ``last``: ITEM_KEY, day, amount, header.

    ``amount`` is what an item stands at before the matches in :func:`match_changes` are taken off.
    """
    bills = (dated_by(live_bills(ledger.bills), last).where(_after("bill_date", after))
             .select("side", "kind", "bill_id", "party_type", "party_id", "currency_id", "bill_date",
                     "due_date", "amount", "pay_org_id", "is_opening").distinct())
    none, key = F.lit(None).cast("bigint"), ["side", "kind", "bill_id"]
    lines = ledger.instalments.select(
        "side", F.when(F.col("line_id").isNotNull(), F.lit("invoice")).alias("kind"), "bill_id", "line_id",
        "due_date", "amount")
    invoices = bills.where("kind = 'invoice'").drop("due_date", "amount").join(lines, key)
    other = bills.where("kind = 'other'").withColumn("line_id", none)
    # Matches up to ``after`` are part of today's unapplied amount and stay so on all later days.
    log = ledger.settlements.where(_is_cash() & (F.col("log_side") == F.col("side")) & _after("report_date", after))
    unapplied = F.col("unapplied") + zero_if_null("matched")
    cash = (ledger_start_window(bills, ledger.org_settings)
            .join(B.unapplied_cash(ledger.cash_lines, ledger.purposes), key)
            .join(B.distinct_matches_sum(log, key, "matched"), key, "left")
            .withColumn("line_id", none).withColumn("due_date", F.col("bill_date"))
            .withColumn("amount", F.when(F.col("kind") == "cash", -unapplied).otherwise(unapplied)))
    header = F.struct("party_type", "party_id", "currency_id", _day("due_date").alias("due"),
                      _day("bill_date").alias("since"))
    return reduce(DataFrame.unionByName, [
        items.select(*ITEM_KEY, _day("bill_date").alias("day"), money("amount").alias("amount"), header.alias("header"))
        for items in (invoices, other, cash)]).where(F.col("amount").isNotNull())


def match_changes(ledger, after: dt.date | None, last: dt.date) -> DataFrame:
    """How matches that count from a day after ``after`` and up to ``last`` change items: ITEM_KEY, day, amount."""
    cut, report, source = cut_literal(last), F.col("report_date"), F.col("source_date")
    debt = (~_is_cash() & (report < cut) & (source < cut) & (_after("report_date", after) | _after("source_date", after)))
    cash = _is_cash() & (F.col("log_side") == F.col("side")) & (report < cut) & _after("report_date", after)
    rows = ledger.settlements.where(F.col("amount").isNotNull() & (debt | cash)).select(
        "side", "kind", "bill_id", F.when(F.col("kind") == "invoice", F.col("line_id")).alias("line_id"),
        _day(F.when(_is_cash(), report).otherwise(F.greatest(report, source))).alias("day"), "log_side", "match_id", "amount")
    matched = F.when(F.col("kind") == "cash", F.col("matched")).otherwise(-F.col("matched"))
    return (B.distinct_matches_sum(rows, [*ITEM_KEY, "day"], "matched")
            .select(*ITEM_KEY, "day", money(matched).alias("amount")))


def advance(ledger, state: DataFrame | None, after: dt.date | None, first: dt.date, last: dt.date,
            bands) -> tuple[DataFrame, DataFrame]:
    """The changes after the day ``after``, which left ``state``, up to ``last``, and the state then.

    Without a state the history begins on ``first`` from nothing.
    """
    changes = match_changes(ledger, after, last).withColumn("header", F.lit(None))
    rows = new_items(ledger, after, last).unionByName(changes)
    if state is not None:
        rows = rows.unionByName(state.withColumn("day", F.lit(_number(after))))
    shared_dir(ledger.spark)
    rows = rows.checkpoint()

    low, high = F.lit(_number(first if after is None else after)), F.lit(_number(last))
    by_item = Window.partitionBy(*ITEM_KEY)
    ordered = by_item.orderBy("day")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Of several rows of one day only the last, with all of them summed, has a span that isn't empty.
    runs = rows.select("side", "day", F.sum("amount").over(upto).alias("balance"), F.lead("day").over(ordered).alias("next"),
                       F.max("header").over(by_item).alias("header")).where("header is not null and balance <> 0")
    due = F.col("header.due")
    spans = band_spans(due, F.greatest("day", "header.since", low), F.least(F.coalesce(F.col("next") - 1, high), high),
                       lambda days: due + days + 1, bands)
    # A span begins with a new balance, or as the item moves on from the band before; the last one ends with the balance.
    runs = (runs.select("side", "header.*", "balance", F.filter(spans, lambda s: s["a"] <= s["b"]).alias("spans"))
            .select(*ACCOUNT, "balance", F.size("spans").alias("count"), F.posexplode("spans").alias("i", "s")))
    begins = F.struct(F.col("s.a").alias("day"), (F.col("i") > 0).alias("moved"), F.col("balance").alias("step"))
    ends = F.struct((F.col("s.b") + 1).alias("day"), F.lit(False).alias("moved"), money(-F.col("balance")).alias("step"))
    steps = (runs.select(*ACCOUNT, "s.band", F.explode(
                F.when(F.col("i") == F.col("count") - 1, F.array(begins, ends)).otherwise(F.array(begins))).alias("e"))
             .select(*ACCOUNT, "band", "e.*").where(F.col("day") <= high)
             .groupBy(*ACCOUNT, "day", "band", "moved").agg(money(F.sum("step")).alias("step")).where("step <> 0"))
    names = [*[f"band{i}_balance" for i in range(1, len(validate_bands(bands)) + 1)], "undated_balance"]
    inside = [*[F.col("band") == i for i in range(1, len(names))], F.col("band").isNull()]
    by_day = Window.partitionBy(*ACCOUNT).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # What moves into a band leaves the one before it.
    levels = steps.select(*ACCOUNT, "day", F.lead("day").over(by_day).alias("next"), *[
        F.sum(F.when(hit, F.col("step")).when(F.col("moved") & left, -F.col("step"))).over(so_far).alias(name)
        for name, hit, left in zip(names, inside, [*inside[1:], F.lit(False)])])
    # The last row of a day has all of its steps.
    levels = levels.where("next is null or next > day").select(*ACCOUNT, "day", *[zero_if_null(money(n)).alias(n) for n in names])
    changed = reduce(Column.__or__, [F.col(n) != F.lag(n, 1, 0).over(by_day) for n in names])
    levels = levels.withColumn("changed", changed).where("changed" if after is None else F.col("changed") & (F.col("day") > low))

    # Matches can be dated before their debt's bill; those of cash are part of what is unapplied.
    state = (rows.groupBy(*ITEM_KEY).agg(money(F.sum("amount")).alias("amount"), F.max("header").alias("header"))
             .where(~_is_cash() | F.col("header").isNotNull()))
    return levels.select(*ACCOUNT, F.date_from_unix_date("day").alias("changed_on"), *names), state
