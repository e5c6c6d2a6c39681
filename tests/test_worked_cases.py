"""Small ledgers worked out by hand, with the expected figures written in."""

import datetime as dt
from decimal import Decimal as D

import pytest
from ledgerspark.operators.aging import aging_summary
from ledgerspark.operators.documents import stale_documents
from ledgerspark.sources.ledger import Ledger
from ledgerspark.sources.schemas import SCHEMAS
from ledgerspark.spec import AgingSpec


def frame(spark, table, rows, **common):
    """Rows of ``table`` from dictionaries; columns not given are null."""
    names = SCHEMAS[table].names
    return spark.createDataFrame([tuple((common | r).get(n) for n in names) for r in rows], SCHEMAS[table])


def day(month, number, *clock):
    return dt.datetime(2024, month, number, *clock)


@pytest.fixture(scope="module")
def ledger(spark):
    """One outside customer, one currency, ledger start on 1 January 2024 (made up for the test)."""
    def bill(number, kind, status, dated, amount=None, due=None, cancel="A"):
        return {"bill_id": number, "kind": kind, "doc_status": status, "bill_date": dated, "due_date": due,
                "amount": amount, "amount_base": amount, "cancel_status": cancel,
                "approved_at": dated if status == "C" else None}

    def match(number, log, kind, of, line, reported, amount, dated):
        return {"match_id": number, "log_side": log, "kind": kind, "bill_id": of, "line_id": line,
                "report_date": reported, "source_date": dated, "amount": D(amount)}

    bills = [bill(1, "invoice", "C", day(3, 1), D(1700)), bill(2, "other", "C", day(4, 1), D(400), day(5, 1)),
             bill(3, "cash", "C", day(5, 30)), bill(4, "refund", "C", day(4, 1)), bill(5, "cash", "B", day(6, 20)),
             bill(6, "other", "C", day(4, 1), D(900), day(5, 1), "B"), bill(7, "other", "Z", day(4, 1), D(900), day(5, 1)),
             bill(8, "other", "C", day(7, 1), D(900), day(8, 1))]
    lines = [(11, D(1000), day(3, 31)), (12, D(500), day(5, 31)), (13, D(200), day(7, 31))]
    cash = [(31, "cash", 3, 1, 380, 350), (32, "cash", 3, 2, 999, 0), (41, "refund", 4, 1, 60, 25), (51, "cash", 5, 1, 120, 0)]
    return Ledger.from_frames(spark, {
        "bills": frame(spark, "bills", bills, side="AR", bill_no="B", bill_type_id="T", party_type="BD_Customer",
                       party_id=1, currency_id=1, base_currency_id=1, fx_rate=D(1), settle_org_id=1, pay_org_id=1,
                       account_system_id=0, is_opening=False, modified_at=day(1, 1)),
        "instalments": frame(spark, "instalments", [
            {"line_id": i, "seq": i, "amount": a, "amount_base": a, "due_date": due} for i, a, due in lines],
            side="AR", bill_id=1),
        "settlements": frame(spark, "settlements", [
            match(1, "AR", "invoice", 1, 11, day(6, 1), 300, day(3, 1)), match(2, "AP", "invoice", 1, 11, day(5, 5), 100, day(3, 1)),
            match(3, "AR", "invoice", 1, 11, day(7, 5), 50, day(3, 1)),
            match(4, "AR", "other", 2, None, day(6, 30, 23, 59, 59), 150, day(4, 1)),
            match(5, "AR", "cash", 3, None, day(6, 1), 300, day(5, 30)), match(6, "AR", "cash", 3, None, day(7, 5), 50, day(5, 30)),
            match(7, "AR", "refund", 4, None, day(7, 2), 25, day(4, 1))], side="AR"),
        "cash_lines": frame(spark, "cash_lines", [
            {"line_id": i, "kind": k, "bill_id": b, "purpose_id": p, "amount": D(a), "written_off": D(w)}
            for i, k, b, p, a, w in cash], side="AR"),
        "purposes": frame(spark, "purposes", [{"purpose_id": 1, "code": "P", "party_managed": True},
                                              {"purpose_id": 2, "code": "Q", "party_managed": False}]),
        "cash_links": frame(spark, "cash_links", [
            {"link_id": 1, "side": "AR", "cash_kind": "cash", "cash_bill_id": 5, "target_kind": "invoice",
             "target_bill_id": 1, "target_line_id": 12, "amount": D(70)}]),
        "org_settings": frame(spark, "org_settings", [
            {"org_id": 1, "category": "AR", "setting_key": "ARStartDate", "setting_value": "2024-01-01"}])})


@pytest.mark.parametrize("options, balance, bands, interest", [
    ({}, 1530, (700, 170, 60, 600), ("7", "3.4", "1.8", "30")),
    ({"include_unapproved": True}, 1410, (580, 170, 60, 600), ("5.8", "3.4", "1.8", "30")),
    ({"basis": "bill"}, 1530, (None, -80, 310, 1300), (None, "-1.6", "9.3", "65"))])
def test_aging(ledger, options, balance, bands, interest):
    row, = aging_summary(ledger, AgingSpec(as_of="2024-06-30", **options), "AR").collect()
    assert row.balance == balance
    assert tuple(row[f"band{i}_balance"] for i in range(1, 5)) == bands
    assert tuple(row[f"band{i}_interest"] for i in range(1, 5)) == tuple(i and D(i) for i in interest)


def test_alert(spark):
    at = [day(5, 2, 10, 59), day(5, 2, 9), day(5, 2, 11), day(5, 2, 8, 59), None]
    bills = frame(spark, "bills", [{"bill_id": i, "modified_at": t} for i, t in enumerate(at)],
                  side="AR", kind="other", doc_status="B", cancel_status="A")
    found = stale_documents(bills, now=day(5, 2, 11, 1), min_hours=1, max_hours=2)
    assert {r.bill_id for r in found.collect()} == {0, 1}
