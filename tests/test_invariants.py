"""Properties the reports must keep whatever the data: plan shape, totals that agree across
reports, independence from partitioning, late matches, and mirrored ledgers."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import aging as A
from ledgerspark.operators import enrich as E
from ledgerspark.operators import filters as FL
from ledgerspark.plans import aging, enrichment, open_items, scope
from ledgerspark.sources.ledger import Ledger, load_ledger
from ledgerspark.sources.schemas import SCHEMAS
from ledgerspark.spec import AgingSpec, Band
from tests.compare import as_bag
from tests.conftest import data_dir

LEDGERS = ["odd", "sf0.01"]
SPEC = AgingSpec(as_of=dt.date(2024, 6, 30))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _joins(df) -> int:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return len(re.findall(r"\bJoin\b", plan))


def test_joins_do_not_grow_with_the_number_of_bands(spark):
    ledger = load_ledger(spark, data_dir("sf0.01"))
    many = tuple(Band(f"b{i}", 15 * i, Decimal("0.01")) for i in range(1, 12)) + (
        Band("rest", None, Decimal("0.02")),)
    few = A.aging_summary(ledger, SPEC, "AR")
    more = A.aging_summary(ledger, AgingSpec(as_of=SPEC.as_of, bands=many), "AR")
    assert _joins(few) == _joins(more)
    assert _joins(A.aging_detail(ledger, SPEC, "AR")) == _joins(
        A.aging_detail(ledger, AgingSpec(as_of=SPEC.as_of, bands=many), "AR"))


def _total(rows, column):
    values = [r[column] for r in rows if r[column] is not None]
    return sum(values, Decimal(0))


@pytest.mark.parametrize("ledger", LEDGERS)
@pytest.mark.parametrize("side", ["AR", "AP"])
def test_detail_sums_to_summary_and_bands_to_balance(spark, ledger, side):
    source = load_ledger(spark, data_dir(ledger))
    detail = A.aging_detail(source, SPEC, side).collect()
    summary = A.aging_summary(source, SPEC, side).collect()
    columns = ["balance", "balance_base"] + [f"band{i}_{p}" for i in range(1, 5)
                                             for p in ("balance", "balance_base")]
    for column in columns:
        assert _total(detail, column) == _total(summary, column), column
    # Detail interest is rounded per item to 10 places, summary interest per group.
    for i in range(1, 5):
        gap = abs(_total(detail, f"band{i}_interest") - _total(summary, f"band{i}_interest"))
        assert gap <= Decimal("1e-10") * len(detail)
    for row in detail:
        placed = [row[f"band{i}_balance"] for i in range(1, 5)
                  if row[f"band{i}_balance"] is not None]
        assert placed == ([] if row.band is None else [row.balance])


@pytest.mark.parametrize("ledger", LEDGERS)
def test_results_do_not_depend_on_partitioning(spark, ledger):
    source = load_ledger(spark, data_dir(ledger))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("3", "29"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(as_bag(A.aging_summary(source, SPEC, "AR").collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def _frames(spark, folder):
    ledger = load_ledger(spark, folder)
    return {name: ledger.table(name) for name in SCHEMAS}


def test_a_late_match_leaves_the_report_unchanged(spark):
    """Matching an open instalment and an open receipt after the report date (and raising
    the receipt's written-off amount, as matching does) must not move the report."""
    folder = data_dir("sf0.01")
    frames = _frames(spark, folder)
    items = open_items.outstanding_items(spark, folder)
    instalment = items.where((F.col("kind") == "invoice") & (F.col("balance") > 0)).first()
    receipt = items.where(F.col("kind") == "cash").first()
    line = (frames["cash_lines"].join(
        frames["purposes"].where(F.col("party_managed")).select("purpose_id"), "purpose_id")
        .where((F.col("side") == "AR") & (F.col("kind") == "cash")
               & (F.col("bill_id") == receipt.bill_id) & F.col("written_off").isNotNull())
        .first())
    assert instalment is not None and receipt is not None and line is not None
    late = dt.datetime(2024, 7, 15, 9, 30)
    amount = Decimal("10.5000000000")
    # Two matches dated after the report date, made up for this test.
    extra = spark.createDataFrame(
        [(9_000_000_001, "AR", "AR", "invoice", instalment.bill_id, instalment.line_id, late,
          late, amount),
         (9_000_000_002, "AR", "AR", "cash", receipt.bill_id, None, late, late, amount)],
        SCHEMAS["settlements"])
    raised = frames["cash_lines"].withColumn(
        "written_off",
        F.when((F.col("side") == "AR") & (F.col("kind") == "cash")
               & (F.col("line_id") == line.line_id),
               (F.col("written_off") + F.lit(amount)).cast("decimal(23,10)"))
        .otherwise(F.col("written_off")))
    changed = dict(frames, settlements=frames["settlements"].unionByName(extra),
                   cash_lines=raised)
    base = as_bag(A.aging_summary(Ledger.from_frames(spark, frames), SPEC, "AR").collect())
    moved = as_bag(A.aging_summary(Ledger.from_frames(spark, changed), SPEC, "AR").collect())
    assert base == moved
    # The same matches dated before the report date do move it.
    early = dt.datetime(2024, 6, 1)
    sooner = extra.withColumn("report_date", F.lit(early).cast("timestamp_ntz")) \
        .withColumn("source_date", F.lit(early).cast("timestamp_ntz"))
    moved_early = dict(frames, settlements=frames["settlements"].unionByName(sooner))
    assert as_bag(A.aging_summary(Ledger.from_frames(spark, moved_early), SPEC, "AR")
                  .collect()) != base


def _mirror(frames):
    """The receivables rows of a ledger relabelled as payables, and nothing else."""
    def flip(df, *cols):
        for c in cols:
            df = df.withColumn(c, F.when(F.col(c) == "AR", F.lit("AP"))
                               .when(F.col(c) == "AP", F.lit("AR")).otherwise(F.col(c)))
        return df
    out = dict(frames)
    for name in ("bills", "instalments", "cash_lines", "cash_links"):
        out[name] = flip(frames[name].where(F.col("side") == "AR"), "side")
    out["settlements"] = flip(frames["settlements"].where(F.col("side") == "AR"),
                              "side", "log_side")
    settings = frames["org_settings"].where(F.col("category") == "AR")
    out["org_settings"] = flip(settings, "category").withColumn(
        "setting_key", F.regexp_replace("setting_key", "^AR", "AP"))
    return out


@pytest.mark.parametrize("ledger", LEDGERS)
def test_mirrored_ledgers_agree(spark, ledger):
    frames = _frames(spark, data_dir(ledger))
    receivable = A.aging_summary(Ledger.from_frames(spark, frames), SPEC, "AR").collect()
    payable = A.aging_summary(Ledger.from_frames(spark, _mirror(frames)), SPEC, "AP").collect()
    assert receivable and as_bag(receivable) == as_bag(payable)


def test_items_are_never_shuffled_by_a_coarse_key(spark):
    """With broadcasts left to Spark's estimates switched off, as for tables too large to
    estimate as small, the detail report still moves no rows by organisation, currency,
    department, group, agent, bill type or cash purpose, and moves the bills once."""
    ledger = load_ledger(spark, data_dir("sf0.01"))
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                            "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = _plan(A.aging_detail(ledger, SPEC, "AR"))
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    coarse = ("org_id", "currency_id", "dept_id", "group_id", "agent_id", "bill_type_id",
              "purpose_id", "_st_org", "_name_id", "_cur", "_bcur")
    assert keys and not [k for k in keys if any(c in k for c in coarse)], keys
    # Keyed by bill: the bills once (the dedup), the cash lines and the instalments.
    by_bill = [k for k in keys
               if re.sub(r"#\d+L?", "", k).rsplit(",", 1)[0] == "side, kind, bill_id"]
    assert len(by_bill) == 3, keys


@pytest.mark.parametrize("scope", ["number", "internal", "enriched"])
def test_a_busy_party_is_spread_over_tasks(spark, monkeypatch, scope):
    """With parties too many to broadcast, half the bills on one party still go to several tasks."""
    folder = data_dir("sf0.01")
    ledger = load_ledger(spark, folder)
    bills = ledger.bills.withColumn("party_id", F.when(F.col("bill_id") % 2 == 0, F.lit(100001)).otherwise(F.col("party_id")))
    bills = bills.withColumn("party_type", F.when(F.col("bill_id") % 2 == 0, F.lit("BD_Customer")).otherwise(F.col("party_type")))
    jobs = {"number": lambda: FL.with_party_number(bills, ledger.parties),
            "internal": lambda: FL.in_settlement_scope(bills, ledger.parties, True, True),
            "enriched": lambda: E.with_party(bills, ledger.parties, ledger.display_names, name=False)}
    want = jobs[scope]()
    monkeypatch.setattr(FL, "is_small", lambda *_, **__: False)
    got = jobs[scope]()
    assert got.columns == want.columns and as_bag(got.collect()) == as_bag(want.collect())
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        busy = jobs[scope]().where("party_id = 100001").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(busy) >= 6 and max(r["count"] for r in busy) < 0.4 * sum(r["count"] for r in busy)


def test_names_over_the_bound_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(FL, "is_small", lambda *_, **__: False)
    monkeypatch.setattr(E, "BROADCAST_ROWS", 0)
    assert "BroadcastHashJoin" not in _plan(enrichment.party_enrich(spark, data_dir("odd")))


def test_summary_shows_chosen_columns(spark, scratch):
    shown = ["party_name", "balance", "band4_interest"]
    report = aging.ar_aging_summary(spark, data_dir("odd"), target=scratch, columns=shown)
    whole = A.aging_summary(load_ledger(spark, data_dir("odd")), SPEC, "AR")
    assert report.columns == shown and as_bag(report.collect()) == as_bag(whole.select(*shown).collect())
