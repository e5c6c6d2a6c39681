"""Jobs for the dated sums that roll a balance to a report date, and their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import balances as B
from ledgerspark.operators import open_items as O
from ledgerspark.plans.common import as_date, ledger_of


def settled_by_instalment(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per invoice instalment, what both logs matched against it by the end of ``as_of``."""
    return B.settled_by_instalment(ledger_of(spark, source).settlements, as_date(as_of))


def settled_by_bill(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per sundry bill, what both logs matched against it by the end of ``as_of``."""
    return B.settled_by_bill(ledger_of(spark, source).settlements, as_date(as_of))


def settled_after_cut(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per cash or refund bill, matches its own log recorded after ``as_of``, to add back."""
    return B.settled_after_cut(ledger_of(spark, source).settlements, as_date(as_of))


def pending_applied_instalment(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per invoice instalment, cash earmarked by bills dated by ``as_of`` but unapproved then."""
    ledger = ledger_of(spark, source)
    return B.pending_applied_instalment(ledger.cash_links, ledger.bills, as_date(as_of))


def pending_applied_bill(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per sundry bill, cash earmarked by bills dated by ``as_of`` and unapproved then."""
    ledger = ledger_of(spark, source)
    return B.pending_applied_bill(ledger.cash_links, ledger.bills, as_date(as_of))


def unapplied_cash(spark: SparkSession, source) -> DataFrame:
    """Per cash or refund bill, today's unmatched amount over party-managed lines."""
    ledger = ledger_of(spark, source)
    return B.unapplied_cash(ledger.cash_lines, ledger.purposes)


def earmarked_cash(spark: SparkSession, source) -> DataFrame:
    """Per live unapproved cash or refund bill, the total it has earmarked for debts."""
    ledger = ledger_of(spark, source)
    return B.earmarked_cash(ledger.cash_links, ledger.bills)


def org_start_dates(spark: SparkSession, source) -> DataFrame:
    """Each organisation's receivables and payables start date, parsed from its settings."""
    return O.org_start_dates(ledger_of(spark, source).org_settings)


def ledger_start_window(spark: SparkSession, source) -> DataFrame:
    """Cash and refund bills inside their paying organisation's ledger start rule."""
    ledger = ledger_of(spark, source)
    bills = B.unique_bills(ledger.bills, ["cash", "refund"])
    return (O.ledger_start_window(bills, ledger.org_settings)
            .select("side", "kind", "bill_id", "start_date"))


def instalment_lines(spark: SparkSession, source) -> DataFrame:
    """Every instalment of every invoice with the invoice's header."""
    ledger = ledger_of(spark, source)
    return O.instalment_lines(ledger.bills, ledger.instalments)


# DuckDB statements stating the same results over the extracts registered as views under their
# table names, at the default report date (cut 2024-07-01 00:00). Tests compare the jobs with them.

SETTLED_BY_INSTALMENT_SQL = """
SELECT side, bill_id, line_id, CAST(SUM(amount) AS DECIMAL(23,10)) AS settled
FROM (SELECT DISTINCT * FROM settlements)
WHERE kind = 'invoice' AND report_date < TIMESTAMP '2024-07-01'
  AND source_date < TIMESTAMP '2024-07-01'
GROUP BY side, bill_id, line_id
"""

SETTLED_BY_BILL_SQL = """
SELECT side, bill_id, CAST(SUM(amount) AS DECIMAL(23,10)) AS settled
FROM (SELECT DISTINCT * FROM settlements)
WHERE kind = 'other' AND report_date < TIMESTAMP '2024-07-01'
  AND source_date < TIMESTAMP '2024-07-01'
GROUP BY side, bill_id
"""

SETTLED_AFTER_CUT_SQL = """
SELECT side, kind, bill_id, CAST(SUM(amount) AS DECIMAL(23,10)) AS settled_after
FROM (SELECT DISTINCT * FROM settlements)
WHERE kind IN ('cash', 'refund') AND log_side = side AND report_date >= TIMESTAMP '2024-07-01'
GROUP BY side, kind, bill_id
"""

PENDING_APPLIED_INSTALMENT_SQL = """
SELECT l.side, l.target_bill_id, l.target_line_id,
       CAST(SUM(CASE WHEN l.cash_kind = 'refund' THEN -l.amount ELSE l.amount END)
            AS DECIMAL(23,10)) AS pending
FROM cash_links l
JOIN (SELECT DISTINCT side, kind, bill_id, cancel_status, doc_status, bill_date, approved_at
      FROM bills) b
  ON b.side = l.side AND b.kind = l.cash_kind AND b.bill_id = l.cash_bill_id
WHERE l.target_kind = 'invoice' AND b.kind IN ('cash', 'refund') AND b.cancel_status = 'A'
  AND b.doc_status NOT IN ('C', 'Z') AND b.bill_date < TIMESTAMP '2024-07-01'
  AND (b.approved_at IS NULL OR b.approved_at >= TIMESTAMP '2024-07-01')
GROUP BY l.side, l.target_bill_id, l.target_line_id
"""

PENDING_APPLIED_BILL_SQL = """
SELECT l.side, l.target_bill_id,
       CAST(SUM(CASE WHEN l.cash_kind = 'refund' THEN -l.amount ELSE l.amount END)
            AS DECIMAL(23,10)) AS pending
FROM cash_links l
JOIN (SELECT DISTINCT side, kind, bill_id, cancel_status, bill_date, approved_at FROM bills) b
  ON b.side = l.side AND b.kind = l.cash_kind AND b.bill_id = l.cash_bill_id
WHERE l.target_kind = 'other' AND b.kind IN ('cash', 'refund') AND b.cancel_status = 'A'
  AND b.bill_date < TIMESTAMP '2024-07-01'
  AND (b.approved_at IS NULL OR b.approved_at >= TIMESTAMP '2024-07-01')
GROUP BY l.side, l.target_bill_id
"""

UNAPPLIED_CASH_SQL = """
SELECT side, kind, bill_id, CAST(SUM(amount - written_off) AS DECIMAL(23,10)) AS unapplied
FROM cash_lines
WHERE purpose_id IN (SELECT purpose_id FROM purposes WHERE party_managed)
GROUP BY side, kind, bill_id
"""

EARMARKED_CASH_SQL = """
SELECT b.side, b.kind, b.bill_id, CAST(SUM(l.amount) AS DECIMAL(23,10)) AS earmarked
FROM (SELECT DISTINCT side, kind, bill_id FROM bills
      WHERE kind IN ('cash', 'refund') AND cancel_status = 'A'
        AND doc_status IN ('A', 'B', 'D')) b
JOIN cash_links l ON l.side = b.side AND l.cash_kind = b.kind AND l.cash_bill_id = b.bill_id
GROUP BY b.side, b.kind, b.bill_id
"""

# A setting's text with surrounding white space removed, and the two shapes a start date may
# take, in DuckDB's SQL.
TRIMMED_SETTING_SQL = r"regexp_replace(setting_value, '^\s+|\s+$', '', 'g')"
START_DATE_SHAPE_SQL = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?'"

ORG_START_DATES_SQL = f"""
SELECT org_id, category, setting_value,
       CASE WHEN regexp_full_match({TRIMMED_SETTING_SQL}, {START_DATE_SHAPE_SQL})
            THEN TRY_CAST({TRIMMED_SETTING_SQL} AS TIMESTAMP) END AS start_date,
       start_date IS NOT NULL AS valid
FROM org_settings
WHERE (setting_key = 'ARStartDate' AND category = 'AR')
   OR (setting_key = 'APStartDate' AND category = 'AP')
"""

LEDGER_START_WINDOW_SQL = f"""
SELECT b.side, b.kind, b.bill_id, s.start_date
FROM (SELECT DISTINCT side, kind, bill_id, pay_org_id, is_opening, bill_date FROM bills
      WHERE kind IN ('cash', 'refund')) b
JOIN ({ORG_START_DATES_SQL}) s ON s.org_id = b.pay_org_id AND s.category = b.side
WHERE s.valid AND ((NOT b.is_opening AND b.bill_date >= s.start_date)
                   OR (b.is_opening AND b.bill_date <= s.start_date))
"""

INSTALMENT_LINES_SQL = """
SELECT i.side, i.bill_id, i.line_id, b.bill_no, b.bill_date, i.due_date, i.amount,
       i.amount_base, b.fx_rate, b.currency_id
FROM (SELECT DISTINCT side, bill_id, bill_no, bill_date, fx_rate, currency_id FROM bills
      WHERE kind = 'invoice') b
JOIN instalments i ON i.side = b.side AND i.bill_id = b.bill_id
"""
