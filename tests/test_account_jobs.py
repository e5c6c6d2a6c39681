"""Histories, forecasts, matching and netting on small inputs made up for the test, against plain Python."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import daily_aging, duplicates, forecasts, matching, netting
from ledgerspark.plans import daily, views
from ledgerspark.sources.ledger import Ledger
from ledgerspark.spec import Band
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_worked_cases import day, frame


def test_daily_changes_are_extended(spark, scratch):
    """In three steps as in one, and without writing earlier days again."""
    folder = data_dir("odd")
    for last in (dt.date(2021, 3, 31), dt.date(2021, 4, 1)):
        early = daily.aging_daily_changes(spark, folder, scratch, last=last).collect()
        assert early and max(r.changed_on for r in early) <= last
    whole = daily.aging_daily_changes(spark, folder, scratch)
    assert_same_rows(whole, folder, daily.AGING_DAILY_CHANGES_SQL)
    again = daily.aging_daily_changes(spark, folder, scratch, last=dt.date(2021, 4, 1))
    assert Counter(again.collect()) == Counter(early)


def test_extending_reads_no_earlier_bills(spark, scratch):
    """With the bills and matches up to the last day written gone, the days after it are the same."""
    folder, middle = data_dir("odd"), dt.date(2022, 6, 30)
    daily.aging_daily_changes(spark, folder, scratch, last=middle)
    tables = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in (
        "bills", "instalments", "settlements", "cash_lines", "purposes", "org_settings")}
    tables["bills"] = tables["bills"].where("bill_date >= '2022-07-01'")
    tables["settlements"] = tables["settlements"].where("report_date >= '2022-07-01' or source_date >= '2022-07-01'")
    later = daily.aging_daily_changes(spark, Ledger.from_frames(spark, tables), scratch)
    assert_same_rows(later, folder, daily.AGING_DAILY_CHANGES_SQL)


@pytest.mark.parametrize("last_upper", [None, 90])
def test_a_day_that_evens_out_is_no_change(spark, last_upper):
    """100 grow older than 30 days as 100 of that age are paid and 100 are billed: the bands stay as they were."""
    start = dt.date(2021, 1, 1)
    # Items by the day of their bill, which is that they are due on too, with the day on which each is paid.
    items = [(0, None), (-20, 31), (31, None), (None, 40)]
    at = lambda n: dt.datetime.combine(start, dt.time()) + dt.timedelta(n)
    same = dict(side="AR", kind="other")
    bills = frame(spark, "bills", [
        {"bill_id": i, "bill_date": at(n or 0), "due_date": None if n is None else at(n)} for i, (n, _) in enumerate(items)],
        amount=D(100), party_type="BD_Customer", party_id=1, currency_id=1, doc_status="C", cancel_status="A", **same)
    matches = frame(spark, "settlements", [
        {"match_id": i, "bill_id": i, "report_date": at(n), "source_date": at(n)} for i, (_, n) in enumerate(items) if n],
        amount=D(100), log_side="AR", **same)
    ledger = Ledger.from_frames(spark, {"bills": bills, "settlements": matches})
    bands = [Band("new", 30), Band("late", 60), Band("old", last_upper)]
    changes, _ = daily_aging.advance(ledger, None, None, start - dt.timedelta(30), start + dt.timedelta(200), bands)
    got = {(r.changed_on - start).days: [int(v) for v in r[5:]] for r in changes.collect()}

    want, before = {}, [0, 0, 0, 0]
    for today in range(-30, 201):
        sums = [0, 0, 0, 0]
        for born, paid in items:
            if today >= (born or 0) and (paid is None or today < paid):
                age = None if born is None else today - born
                sums[3 if age is None or last_upper and age > 90 else 0 if age <= 30 else 1 if age <= 60 else 2] += 100
        if sums != before:
            want[today] = before = sums
    assert got == want and 31 not in got and len(got) > 5
    # One sum per step, however many bands there are: wider rows fill a task's memory sooner.
    assert changes._jdf.queryExecution().sparkPlan().toString().count("partial_sum(") == 1


def slip_apart(a: str, b: str) -> bool:
    """Whether one insertion, deletion, replacement or swap of neighbours at most turns a into b."""
    slips = {a} | {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return (b in slips or any(b[:i] + b[i + 1:] == a for i in range(len(b)))
            or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def test_duplicate_invoices(spark):
    rng = random.Random(3)
    numbers = ["".join(rng.choices("AB1", k=rng.randint(0, 5))) for _ in range(120)]
    amounts = [D(rng.choice(["0", "100", "104.99", "105", "106", "-100", "95", "1e9", "0.0000000001"])) for _ in numbers]
    written = [rng.choice([n, n.lower(), f" {n}\t", n.replace("1", "１"), " ".join(n)]) for n in numbers]
    bills = frame(spark, "bills", [
        {"bill_id": i, "bill_no": n, "amount": a, "party_id": i % 2, "bill_date": day(1, 1 + i % 9)}
        for i, (n, a) in enumerate(zip(written, amounts))] + [{"bill_id": 900, "bill_no": "A", "party_id": 0, "bill_date": day(1, 1)}],
        side="AR", kind="invoice", cancel_status="A", party_type="BD_Customer", currency_id=1)
    got = duplicates.duplicate_invoices(bills.unionByName(bills)).collect()
    want = {(a, b) for a, b in itertools.combinations(range(120), 2)
            if a % 2 == b % 2 and slip_apart(numbers[a], numbers[b])
            and abs(amounts[a] - amounts[b]) <= D("0.05") * max(abs(amounts[a]), abs(amounts[b]))}
    assert len(got) == len(want) > 50 and {(r.bill_id, r.other_bill_id) for r in got} == want
    assert all(r.days_apart == abs(r.bill_id % 9 - r.other_bill_id % 9) for r in got)
    with pytest.raises(ValueError):
        duplicates.duplicate_invoices(bills, D(1))


def test_odd_invoices_have_duplicates_only_where_known(spark):
    """Rows without a party, id or number meet none; an id with two numbers is compared under both."""
    rows = [(1, 7, "X100"), (2, 7, "X101"), (2, 7, "Y555"), (3, 7, "Y55"), (4, None, "X100"), (5, None, "X100"),
            (None, 7, "X100"), (6, 7, None), (8, 7, None), (9, 7, ""), (10, 7, " "), (11, 7, "ZZZZ")]
    bills = frame(spark, "bills", [{"bill_id": i, "party_id": p, "bill_no": n} for i, p, n in rows], amount=D(50),
                  side="AR", kind="invoice", cancel_status="A", party_type="BD_Customer", currency_id=1, bill_date=day(1, 1))
    got = {(r.bill_id, r.other_bill_id, r.bill_no, r.other_bill_no) for r in duplicates.duplicate_invoices(bills).collect()}
    assert got == {(1, 2, "X100", "X101"), (2, 3, "Y555", "Y55"), (9, 10, "", " ")}
    assert duplicates.duplicate_invoices(bills.where("false")).count() == 0


def test_only_invoices_in_company_are_shuffled_whole(spark):
    """Of many unlike invoices and two alike, only the two go through the join by number."""
    bills = frame(spark, "bills", [{"bill_id": i, "bill_no": f"{i * 1111}", "amount": D(2) ** (i % 40)} for i in range(1, 10)]
                  + [{"bill_id": 20, "bill_no": "A-17", "amount": D(100)}, {"bill_id": 21, "bill_no": "A-71", "amount": D(104)}],
                  side="AR", kind="invoice", cancel_status="A", party_type="BD_Customer", party_id=1, currency_id=1, bill_date=day(1, 1))
    steps = F.log(F.col("amount").cast("double")) / 0.05
    assert [r.bill_id for r in duplicates.in_company(bills.withColumn("number", F.col("bill_no")), steps).orderBy("bill_id").collect()] == [20, 21]
    found = duplicates.duplicate_invoices(bills)
    assert [(r.bill_id, r.other_bill_id) for r in found.collect()] == [(20, 21)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "BroadcastExchange" not in plan
    assert plan.count("ReusedExchange") == 2  # the invoices, and those in company for the other side of the join


@pytest.mark.parametrize("block, lot", [(matching.BLOCK, matching.LOT), (3, 2)])
def test_exact_matches(spark, monkeypatch, block, lot):
    """Also where a group has more balances than a task takes."""
    monkeypatch.setattr(matching, "BLOCK", block)
    monkeypatch.setattr(matching, "LOT", lot)
    rng = random.Random(4)
    debts = [(g, i, D(rng.choice([1, 1, 2, 5, 9, 20, 41, 300_000_000, 700_000_001])) + D(rng.randint(0, 3)) / 4)
             for g in (1, 2) for i in range(14 * g)]
    receipts = [(g, 1000 * g + i, D(a)) for g in (1, 2, 3) for i, a in enumerate(
        ["1", "3", "7.5", "10.25", "26", "61.75", "300000001", "1000000002.25", "900000000.5", "0.01", "99"])]
    rows = [("cash", 3, i, None, -a, g) for g, i, a in receipts] + [("invoice", 1, i, 10 * i, a, g) for g, i, a in debts]
    items = spark.createDataFrame(
        [(*r, "BD_Customer", 1, 1) for r in rows], "kind string, kind_rank int, bill_id long, line_id long, "
        "balance decimal(23,10), settle_org_id long, party_type string, party_id long, currency_id long")
    seen = set()
    for r in matching.receipt_exact_matches(items).collect():
        own = [(i, a) for g, i, a in debts if g == r.settle_org_id]
        for size in (1, 2, 3):
            fits = [s for s in itertools.combinations(own, size) if sum(a for _, a in s) == r.amount]
            if fits:
                break
        assert (r["size"], r.solutions) == ((size, len(fits)) if fits else (None, 0))
        assert r.debts == (None if len(fits) != 1 else [("invoice", i, 10 * i) for i, _ in sorted(fits[0])])
        seen.add((r["size"], min(r.solutions, 2)))
    assert {(None, 0), (1, 1), (2, 2), (3, 2)} <= seen


def test_equal_balances_are_different_debts():
    values, times = np.array([1, 2, 3]), np.array([4, 1, 2])
    debts = [v for v, n in zip(values, times) for _ in range(n)]
    for size in (1, 2, 3):
        for total in range(1, 10):
            count, places = matching.solutions(total, [values] * size, [times] * size, [True] * (size - 1))
            assert count == sum(sum(s) == total for s in itertools.combinations(debts, size))
            assert not count or sum(values[places]) == total


def test_few_debts_are_tried_for_a_large_receipt(monkeypatch):
    """Only the largest can be most of it, so not every pair of thousands is looked at."""
    search, searched = np.searchsorted, []

    def counted(values, wanted, **kw):
        searched.append(np.size(wanted))
        return search(values, wanted, **kw)

    monkeypatch.setattr(np, "searchsorted", counted)
    values = np.append(np.arange(1, 3001), [50_000, 60_000])
    count, places = matching.solutions(65_999, [values] * 3, [np.ones(3002, np.int64)] * 3, [True, True])
    assert count == 1 and list(values[places]) == [2999, 3000, 60_000]
    assert sum(searched) < 10_000


def test_circles_cancel():
    rng = random.Random(5)
    for _ in range(200):
        debts = {(rng.randint(1, 6), rng.randint(1, 6)): D(rng.randint(1, 9)) for _ in range(rng.randint(0, 20))}
        left = netting.cancel_circles(debts)
        assert left.keys() == debts.keys() and all(0 <= left[p] <= debts[p] for p in debts)
        net = Counter()
        for (debtor, creditor), amount in debts.items():
            net[debtor] += amount - left[debtor, creditor]
            net[creditor] -= amount - left[debtor, creditor]
        assert not any(net.values())
        owed = defaultdict(set)
        for (debtor, creditor), amount in left.items():
            if amount:
                owed[debtor].add(creditor)
        while ends := [d for d in owed if not any(c in owed for c in owed[d])]:
            for debtor in ends:
                del owed[debtor]
        assert not owed  # taking away who owes only those who owe nobody leaves nothing: no circle


def test_netting_keeps_what_is_owed(spark):
    folder = data_dir("sf0.01")
    want = Counter()
    for r in views.intercompany_mismatch(spark, folder).collect():
        pair = (r.debtor_org_id, r.creditor_org_id) if r.ar_balance > 0 else (r.creditor_org_id, r.debtor_org_id)
        if r.ar_balance:
            want[*pair, r.currency_id] += abs(r.ar_balance)
    rows = views.intercompany_netting(spark, folder).collect()
    assert {(r.debtor_org_id, r.creditor_org_id, r.currency_id): r.owed for r in rows} == want
    assert any(r.remaining < r.owed for r in rows) and any(r.remaining for r in rows)


def test_collection_forecast(spark):
    """Four instalments of 1 January: paid after 10 and 40 days, open, and billed 20 days before the date."""
    bills = frame(spark, "bills", [{"bill_id": i, "bill_date": day(1, 1) if i < 4 else day(2, 20)} for i in range(1, 5)],
                  side="AR", kind="invoice", cancel_status="A", doc_status="C", settle_org_id=1, currency_id=1)
    lines = frame(spark, "instalments", [{"bill_id": i, "line_id": i, "amount": D(10)} for i in range(1, 5)], side="AR")
    log = frame(spark, "settlements", [{"bill_id": i, "line_id": i, "match_id": i, "report_date": d, "source_date": d}
                                       for i, d in ((1, day(1, 11)), (2, day(2, 10)))], side="AR", kind="invoice",
                log_side="AR", amount=D(10))
    ledger = Ledger.from_frames(spark, {"bills": bills, "instalments": lines, "settlements": log})
    rows = {r.bill_id: r for r in forecasts.collection_forecast(ledger, dt.date(2024, 3, 11)).collect()}
    assert rows.keys() == {3, 4} and rows[3].age_days == 70 and rows[4].age_days == 20
    # At 40 days one of the two instalments that got so old was paid.
    assert [rows[4][f"open_{h}"] for h in (30, 60, 90)] == [0.5] * 3 and rows[3].open_90 == 1
