"""Jobs that judge open customer debts by past payments, and find invoices entered twice."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import duplicates, forecasts
from ledgerspark.plans.common import as_date, ledger_of
from ledgerspark.plans.open_items import AR_OPEN_ITEMS_SQL


def duplicate_invoices(spark: SparkSession, source, amount_gap: Decimal = Decimal("0.05")) -> DataFrame:
    """Pairs of invoices of one party with similar numbers and nearly the same amount."""
    return duplicates.duplicate_invoices(ledger_of(spark, source).bills, amount_gap)


def collection_forecast(spark: SparkSession, source, as_of=None) -> DataFrame:
    """How likely each unpaid customer instalment is to be unpaid still in 30, 60 and 90 days."""
    return forecasts.collection_forecast(ledger_of(spark, source), as_date(as_of))


def bad_debt_provision(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per customer, the provision for open debts by the share that past debts of their age lost."""
    return forecasts.bad_debt_provision(ledger_of(spark, source), as_date(as_of))


# DuckDB statements for the jobs over the extracts registered as views. Tests compare the jobs
# with them.

COLLECTION_FORECAST_SQL = f"""
WITH paid AS (
  SELECT bill_id, line_id, MAX(report_date) AS paid_on FROM settlements
  WHERE side = 'AR' AND kind = 'invoice' AND amount IS NOT NULL AND report_date < TIMESTAMP '2024-07-01'
    AND source_date < TIMESTAMP '2024-07-01' GROUP BY bill_id, line_id),
lines AS (
  SELECT o.bill_id, o.line_id, o.settle_org_id, o.currency_id, o.balance, o.balance <= 0 AS paid,
         CASE WHEN o.balance > 0 THEN date_diff('day', o.bill_date::DATE, DATE '2024-06-30')
              ELSE GREATEST(0, date_diff('day', o.bill_date::DATE, p.paid_on::DATE)) END AS age_days
  FROM ({AR_OPEN_ITEMS_SQL}) o JOIN instalments i ON i.side = 'AR' AND i.line_id = o.line_id
  LEFT JOIN paid p ON p.bill_id = o.bill_id AND p.line_id = o.line_id WHERE o.kind = 'invoice' AND i.amount > 0),
ages AS (SELECT DISTINCT settle_org_id, age_days FROM lines),
factors AS (
  SELECT a.settle_org_id, a.age_days, 1 - COUNT(*) FILTER (l.paid AND l.age_days = a.age_days) / COUNT(*) AS stays
  FROM ages a JOIN lines l ON l.settle_org_id = a.settle_org_id AND l.age_days >= a.age_days GROUP BY ALL)
SELECT l.bill_id, l.line_id, l.settle_org_id, l.currency_id, l.balance, l.age_days,
       COALESCE(PRODUCT(stays) FILTER (f.age_days <= l.age_days + 30), 1) AS open_30,
       COALESCE(PRODUCT(stays) FILTER (f.age_days <= l.age_days + 60), 1) AS open_60,
       COALESCE(PRODUCT(stays), 1) AS open_90
FROM lines l LEFT JOIN factors f ON f.settle_org_id = l.settle_org_id AND f.age_days > l.age_days
     AND f.age_days <= l.age_days + 90
WHERE NOT l.paid GROUP BY ALL
"""

_DEBTS_SQL = """
  SELECT *, CASE WHEN due_date IS NULL THEN 0 WHEN age <= 30 THEN 1 WHEN age <= 60 THEN 2 WHEN age <= 90 THEN 3 ELSE 4 END AS band
  FROM (SELECT *, date_diff('day', due_date::DATE, DATE '{day}') AS age FROM ({items}))
  WHERE kind IN ('invoice', 'other') AND balance <> 0"""

BAD_DEBT_PROVISION_SQL = f"""
WITH today AS ({_DEBTS_SQL.format(day="2024-06-30", items=AR_OPEN_ITEMS_SQL)}),
before AS ({_DEBTS_SQL.format(day="2023-06-30", items=AR_OPEN_ITEMS_SQL.replace("2024-07-01", "2023-07-01"))}),
rates AS (
  SELECT b.base_currency_id, b.band, COALESCE(SUM(t.balance_base), 0)::DOUBLE / SUM(b.balance_base)::DOUBLE AS rate
  FROM before b LEFT JOIN today t ON t.kind = b.kind AND t.bill_id = b.bill_id AND t.line_id IS NOT DISTINCT FROM b.line_id
  WHERE b.balance > 0 AND b.balance_base > 0 GROUP BY ALL)
SELECT party_type, party_id, t.base_currency_id, SUM(balance_base) AS balance_base,
       COALESCE(SUM(balance_base::DOUBLE * rate), 0) AS provision,
       COALESCE(SUM(balance_base) FILTER (rate IS NULL), 0) AS unrated_base
FROM today t LEFT JOIN rates r ON r.base_currency_id = t.base_currency_id AND r.band = t.band
WHERE balance > 0 AND balance_base > 0 GROUP BY ALL
"""

# Numbers are compared without white space, upper-cased and with full-width characters made plain.
DUPLICATE_INVOICES_SQL = """
WITH invoices AS (
  SELECT *, UPPER(regexp_replace(translate(bill_no, '０１２３４５６７８９－　', '0123456789- '), '\\s', '', 'g')) AS number
  FROM (SELECT DISTINCT side, bill_id, party_type, party_id, currency_id, bill_no, amount, bill_date FROM bills
        WHERE kind = 'invoice' AND cancel_status = 'A'))
SELECT a.side, a.bill_id, b.bill_id AS other_bill_id, a.party_type, a.party_id, a.currency_id, a.bill_no,
       b.bill_no AS other_bill_no, a.amount, b.amount AS other_amount,
       ABS(date_diff('day', a.bill_date::DATE, b.bill_date::DATE)) AS days_apart
FROM invoices a JOIN invoices b ON a.side = b.side AND a.party_type = b.party_type AND a.party_id = b.party_id
     AND a.currency_id = b.currency_id AND a.bill_id < b.bill_id
WHERE damerau_levenshtein(a.number, b.number) <= 1
  AND ABS(a.amount - b.amount) <= 0.05 * GREATEST(ABS(a.amount), ABS(b.amount))
"""
