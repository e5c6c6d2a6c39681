"""Report variants checked against the reports they are built from, computed in Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import aging, scope, views
from ledgerspark.plans.aging import DETAIL_COLUMNS
from tests.compare import as_bag, duckdb_rows
from tests.conftest import data_dir

LEDGERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("ledger", LEDGERS)
def test_detail_has_one_row_per_aged_item(spark, scratch, ledger):
    folder = data_dir(ledger)
    detail = aging.ar_aging_detail(spark, folder, target=scratch)
    assert detail.columns[:len(DETAIL_COLUMNS)] == DETAIL_COLUMNS
    aged = {(r.kind, r.bill_id, r.line_id): r for r in aging.age_items(spark, folder).collect()}
    rows = detail.collect()
    assert len(rows) == len(aged)
    for r in rows:
        item = aged[(r.kind, r.bill_id, r.line_id)]
        assert (r.balance, r.age_days) == (item.balance, item.age_days)
        for i, rate in enumerate(("0.01", "0.02", "0.03", "0.05"), start=1):
            inside = item.band == i
            assert r[f"band{i}_balance"] == (item.balance if inside else None)
            assert r[f"band{i}_rate"] == Decimal(rate)
            want = (Decimal(rate) * item.balance).quantize(Decimal("1e-10")) if inside else None
            assert r[f"band{i}_interest"] == want
        if r.kind == "other":
            assert r.dept_name == " "


@pytest.mark.parametrize("ledger", LEDGERS)
def test_subtotals_add_up(spark, ledger):
    folder = data_dir(ledger)
    summary = aging.aging_summary_report(spark, folder, aging._spec(), "AR").collect()
    totals = aging.aging_subtotals(spark, folder).collect()
    level0 = [r for r in totals if r.level == 0]
    assert len(level0) == len(summary)
    measures = ["balance", "balance_base"] + [f"band{i}_{p}" for i in range(1, 5)
                                              for p in ("balance", "interest")]
    by_party = defaultdict(lambda: defaultdict(list))
    for r in summary:
        for m in measures:
            by_party[r.party_name][m].append(r[m])

    def total(values):
        kept = [v for v in values if v is not None]
        return sum(kept, Decimal(0)) if kept else None

    subtotals = {r.party_name: r for r in totals if r.level == 1}
    assert set(subtotals) == set(by_party)
    for party, sums in by_party.items():
        for m in measures:
            assert subtotals[party][m] == total(sums[m]), (party, m)
    grand = [r for r in totals if r.level == 2]
    assert len(grand) == 1
    assert grand[0].balance == total([r.balance for r in summary])
    assert "band1_rate" not in aging.aging_subtotals(spark, folder).columns


@pytest.mark.parametrize("ledger", LEDGERS)
def test_rounding_to_currency_places(spark, scratch, ledger):
    folder = data_dir(ledger)
    detail = {(r.kind, r.bill_id, r.line_id): r
              for r in aging.ar_aging_detail(spark, folder, target=scratch).collect()}
    bases = {(r[0], r[1]): r[2] for r in duckdb_rows(folder, """
        SELECT DISTINCT b.kind, b.bill_id, COALESCE(c.places, 2) FROM bills b
        LEFT JOIN currencies c ON c.currency_id = b.base_currency_id WHERE b.side = 'AR'""")[1]}

    def rounded(value, places):
        if value is None:
            return None
        return value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)

    for r in aging.aging_rounding(spark, folder).collect():
        raw = detail[(r.kind, r.bill_id, r.line_id)]
        assert r.base_places == bases[(r.kind, r.bill_id)]
        assert r.balance == rounded(raw.balance, raw.places)
        assert r.balance_base == rounded(raw.balance_base, r.base_places)
        for i in range(1, 5):
            assert r[f"band{i}_balance"] == rounded(raw[f"band{i}_balance"], raw.places)
            assert r[f"band{i}_interest"] == rounded(raw[f"band{i}_interest"], raw.places)
            assert r[f"band{i}_balance_base"] == rounded(raw[f"band{i}_balance_base"],
                                                         r.base_places)
            assert r[f"band{i}_rate"] == raw[f"band{i}_rate"]


def _sort_key(r):
    def nulls_first(v):
        return (v is not None, v if v is not None else 0)
    party = None if r.party_name is None else r.party_name.encode("utf-8")
    return (party is not None, party or b"", nulls_first(r.bill_date), r.kind_rank,
            nulls_first(r.bill_id), nulls_first(r.line_id))


@pytest.mark.parametrize("ledger", LEDGERS)
def test_numbered_detail_order(spark, scratch, ledger):
    folder = data_dir(ledger)
    numbered = aging.numbered_detail(spark, folder).collect()
    rank = {"invoice": 1, "other": 2, "cash": 3, "refund": 4}
    assert sorted(r.seq for r in numbered) == list(range(1, len(numbered) + 1))
    by_seq = sorted(numbered, key=lambda r: r.seq)

    class Keyed:
        def __init__(self, r):
            self.party_name, self.bill_date, self.kind_rank = r.party_name, r.bill_date, rank[r.kind]
            self.bill_id, self.line_id = r.bill_id, r.line_id

    keys = [_sort_key(Keyed(r)) for r in by_seq]
    assert keys == sorted(keys)
    detail = aging.ar_aging_detail(spark, folder, target=scratch)
    assert len(numbered) == detail.count()


@pytest.mark.parametrize("ledger", LEDGERS)
def test_base_currency_summary_regroups_the_summary(spark, ledger):
    folder = data_dir(ledger)
    base = aging.aging_summary_base_currency(spark, folder).collect()
    plain = aging.aging_summary_report(spark, folder, aging._spec(), "AR").collect()
    keys = ["party_name", "currency_name", "settle_org_name", "pay_org_name", "places"]
    folded = defaultdict(Decimal)
    for r in base:
        folded[tuple(r[k] for k in keys)] += r.balance
    assert folded == {tuple(r[k] for k in keys): r.balance for r in plain}


@pytest.mark.parametrize("ledger", LEDGERS)
def test_age_quantiles_within_one_percent_of_rank(spark, ledger):
    folder = data_dir(ledger)
    detail = aging.A.aged_items(aging.ledger_of(spark, folder), ("AR", "AP"), aging._spec(),
                                scoped=False).select("side", "settle_org_id", "age_days")
    groups = defaultdict(list)
    for r in detail.collect():
        if r.age_days is not None:
            groups[(r.side, r.settle_org_id)].append(r.age_days)
    out = views.age_days_quantiles(spark, folder).collect()
    assert {(r.side, r.settle_org_id) for r in out} == set(groups)
    for r in out:
        values = sorted(groups[(r.side, r.settle_org_id)])
        n = len(values)
        assert r.items == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks, (r, q)
            slack = max(0.01 * n, 1)
            assert min(abs(i + 1 - q * n) for i in range(ranks[0], ranks[-1] + 1)) <= slack + 1


@pytest.mark.parametrize("ledger", LEDGERS)
def test_open_party_counts_within_five_percent(spark, ledger):
    folder = data_dir(ledger)
    exact = defaultdict(set)
    for side in ("AR", "AP"):
        items = aging.A.outstanding_items(aging.ledger_of(spark, folder), side, aging._spec())
        for r in items.select("side", "settle_org_id", "party_type", "party_id").collect():
            exact[(r.side, r.settle_org_id)].add((r.party_type, r.party_id))
    out = views.approx_open_parties_by_org(spark, folder).collect()
    assert {(r.side, r.settle_org_id) for r in out} == set(exact)
    for r in out:
        n = len(exact[(r.side, r.settle_org_id)])
        assert abs(r.parties - n) <= 0.05 * n, (r, n)


@pytest.mark.parametrize("ledger", LEDGERS)
def test_department_filter_by_name_and_blank(spark, ledger):
    folder = data_dir(ledger)
    name = scope.department_name(spark, folder, 100005)
    cases = [" "] + ([name] if name is not None else [])
    for wanted in cases:
        got = as_bag(scope.bills_in_department(spark, folder, department=wanted).collect())
        want = as_bag(duckdb_rows(folder, f"""
            SELECT DISTINCT b.side, b.kind, b.bill_id, b.dept_id FROM bills b
            LEFT JOIN display_names n ON n.dimension = 'department' AND n.locale = 2052
              AND n.id = CAST(b.dept_id AS VARCHAR)
            WHERE b.side = 'AR' AND COALESCE(n.name, ' ') = $${wanted}$$""")[1])
        assert got == want, wanted


def test_reports_show_only_what_the_caller_may_see(spark):
    folder = data_dir("sf0.001")
    items = lambda **kw: aging.aging_detail_report(
        spark, folder, aging._spec(**kw), columns=["kind", "bill_id", "line_id"]).count()
    bills = spark.read.parquet(f"{folder}/bills.parquet").where("side = 'AR'")
    party = bills.groupBy("party_type", "party_id").count().orderBy(F.desc("count")).drop("count").limit(1)
    everyone = items(party_grants=None)
    assert 0 < items(party_grants=party) < everyone
    assert items(party_grants=party.where("false")) == 0
    orgs = bills.select(F.col("settle_org_id").alias("org_id")).distinct()
    assert items(org_grants=orgs) == everyone and items(org_grants=orgs.where("false")) == 0
    assert items(multi_org=False) == items(internal=True, external=True)


def test_numbered_report_takes_the_callers_order(spark):
    rows = aging.numbered_detail(spark, data_dir("sf0.001"), order_by=[F.col("balance").desc()]).collect()
    balances = [r.balance for r in sorted(rows, key=lambda r: r.seq)]
    assert balances == sorted(balances, reverse=True) and len(balances) > 1
