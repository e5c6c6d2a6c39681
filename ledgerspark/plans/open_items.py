"""Jobs for open items: what each debt, receipt or refund still stood at on a report date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import filters as FL
from ledgerspark.operators import open_items as O
from ledgerspark.operators.open_items import ITEM_COLUMNS
from ledgerspark.plans.common import as_date, ledger_of

_DEBT = ["bill_id", "bill_no", "bill_date", "due_date", "party_type", "party_id", "currency_id",
         "balance", "balance_base"]
_INSTALMENT = ["bill_id", "line_id"] + _DEBT[1:]


def _open_instalments(spark, source, side, as_of, include_unapproved) -> DataFrame:
    items = O.open_instalments(ledger_of(spark, source), side, as_date(as_of), include_unapproved)
    return items.select(_INSTALMENT)


def _open_other(spark, source, side, as_of, include_unapproved) -> DataFrame:
    items = O.open_other(ledger_of(spark, source), side, as_date(as_of), include_unapproved)
    return items.select(_DEBT)


def _open_cash(spark, source, side, kind, as_of, include_unapproved) -> DataFrame:
    items = O.open_cash(ledger_of(spark, source), side, kind, as_date(as_of), include_unapproved)
    return items.select(_DEBT)


def open_receivable_instalments(spark: SparkSession, source, as_of=None,
                                include_unapproved: bool = False) -> DataFrame:
    """Each customer invoice instalment with what was still owed on it at ``as_of``."""
    return _open_instalments(spark, source, "AR", as_of, include_unapproved)


def open_other_receivables(spark: SparkSession, source, as_of=None,
                           include_unapproved: bool = False) -> DataFrame:
    """Each sundry receivable with its balance at ``as_of``."""
    return _open_other(spark, source, "AR", as_of, include_unapproved)


def open_receipts(spark: SparkSession, source, as_of=None,
                  include_unapproved: bool = False) -> DataFrame:
    """Each customer receipt with its unmatched part at ``as_of``, as a negative balance."""
    return _open_cash(spark, source, "AR", "cash", as_of, include_unapproved)


def open_customer_refunds(spark: SparkSession, source, as_of=None,
                          include_unapproved: bool = False) -> DataFrame:
    """Each refund paid to a customer with its unmatched part at ``as_of``."""
    return _open_cash(spark, source, "AR", "refund", as_of, include_unapproved)


def open_payable_instalments(spark: SparkSession, source, as_of=None,
                             include_unapproved: bool = False) -> DataFrame:
    """Each supplier invoice instalment with what was still owed on it at ``as_of``."""
    return _open_instalments(spark, source, "AP", as_of, include_unapproved)


def open_other_payables(spark: SparkSession, source, as_of=None,
                        include_unapproved: bool = False) -> DataFrame:
    """Each sundry payable with its balance at ``as_of``."""
    return _open_other(spark, source, "AP", as_of, include_unapproved)


def open_payments(spark: SparkSession, source, as_of=None,
                  include_unapproved: bool = False) -> DataFrame:
    """Each supplier payment with its unmatched part at ``as_of``, as a negative balance."""
    return _open_cash(spark, source, "AP", "cash", as_of, include_unapproved)


def open_supplier_refunds(spark: SparkSession, source, as_of=None,
                          include_unapproved: bool = False) -> DataFrame:
    """Each refund received from a supplier with its unmatched part at ``as_of``."""
    return _open_cash(spark, source, "AP", "refund", as_of, include_unapproved)


def open_items_ledger(spark: SparkSession, source, side: str = "AR", as_of=None,
                      include_unapproved: bool = False) -> DataFrame:
    """All open items of one ledger side: instalments, sundry bills, cash and refunds."""
    items = O.open_items(ledger_of(spark, source), side, as_date(as_of), include_unapproved)
    return items.select(ITEM_COLUMNS)


def outstanding_items(spark: SparkSession, source, side: str = "AR", as_of=None,
                      include_unapproved: bool = False) -> DataFrame:
    """Open items of one side whose bill-currency balance is neither zero nor NULL."""
    return FL.outstanding(open_items_ledger(spark, source, side, as_of, include_unapproved))


# DuckDB statements for the open items of one side at the default report date (cut
# 2024-07-01 00:00), over the extracts registered as views: approved bills only, or with
# unapproved bills admitted and their pending and earmarked cash netted.

def _open_items_sql(side: str, unapproved: bool = False, scope: str = "") -> str:
    from ledgerspark.plans.rollforward import (EARMARKED_CASH_SQL, PENDING_APPLIED_BILL_SQL,
                                               PENDING_APPLIED_INSTALMENT_SQL,
                                               START_DATE_SHAPE_SQL, TRIMMED_SETTING_SQL)
    status = "doc_status <> 'Z'" if unapproved else "doc_status = 'C'"
    if unapproved:
        pend = (f"p_line AS ({PENDING_APPLIED_INSTALMENT_SQL}),\n"
                f"p_bill AS ({PENDING_APPLIED_BILL_SQL}),\n"
                f"earm AS ({EARMARKED_CASH_SQL}),")
        inv_join = ("LEFT JOIN p_line p ON p.side = i.side AND p.target_bill_id = i.bill_id "
                    "AND p.target_line_id = i.line_id")
        oth_join = "LEFT JOIN p_bill p ON p.side = l.side AND p.target_bill_id = l.bill_id"
        csh_join = ("LEFT JOIN earm e ON e.side = l.side AND e.kind = l.kind "
                    "AND e.bill_id = l.bill_id")
        taken = "(COALESCE(s.settled, 0) + COALESCE(p.pending, 0))"
        earmarked = " - COALESCE(e.earmarked, 0)"
    else:
        pend, inv_join, oth_join, csh_join = "", "", "", ""
        taken = "COALESCE(s.settled, 0)"
        earmarked = ""
    return f"""
WITH b AS (SELECT DISTINCT * FROM bills),
st AS (SELECT DISTINCT * FROM settlements),
{pend}
live AS (SELECT * FROM b WHERE side = '{side}' AND cancel_status = 'A' AND {status}
         AND bill_date < TIMESTAMP '2024-07-01' {scope}),
s_line AS (SELECT side, bill_id, line_id, CAST(SUM(amount) AS DECIMAL(23,10)) AS settled
           FROM st WHERE kind = 'invoice' AND report_date < TIMESTAMP '2024-07-01'
           AND source_date < TIMESTAMP '2024-07-01' GROUP BY side, bill_id, line_id),
s_bill AS (SELECT side, bill_id, CAST(SUM(amount) AS DECIMAL(23,10)) AS settled
           FROM st WHERE kind = 'other' AND report_date < TIMESTAMP '2024-07-01'
           AND source_date < TIMESTAMP '2024-07-01' GROUP BY side, bill_id),
s_after AS (SELECT side, kind, bill_id, CAST(SUM(amount) AS DECIMAL(23,10)) AS settled_after
            FROM st WHERE kind IN ('cash', 'refund') AND log_side = side
            AND report_date >= TIMESTAMP '2024-07-01' GROUP BY side, kind, bill_id),
unap AS (SELECT side, kind, bill_id, CAST(SUM(amount - written_off) AS DECIMAL(23,10)) AS u
         FROM cash_lines WHERE purpose_id IN (SELECT purpose_id FROM purposes WHERE party_managed)
         GROUP BY side, kind, bill_id),
starts AS (SELECT org_id, category,
                  CASE WHEN regexp_full_match({TRIMMED_SETTING_SQL}, {START_DATE_SHAPE_SQL})
                       THEN TRY_CAST({TRIMMED_SETTING_SQL} AS TIMESTAMP) END AS start_date
           FROM org_settings WHERE setting_key = category || 'StartDate'
           AND category IN ('AR', 'AP')),
inv AS (
  SELECT l.side, 'invoice' AS kind, 1 AS kind_rank, l.bill_id, i.line_id, l.bill_no, l.bill_date,
         i.due_date, l.party_type, l.party_id, l.currency_id, l.base_currency_id,
         l.settle_org_id, l.pay_org_id, l.bill_type_id, l.dept_id,
         CAST(i.amount - {taken} AS DECIMAL(23,10)) AS balance,
         CAST(ROUND(i.amount_base - {taken} * l.fx_rate, 10) AS DECIMAL(23,10))
           AS balance_base
  FROM live l JOIN instalments i ON i.side = l.side AND i.bill_id = l.bill_id
  LEFT JOIN s_line s ON s.side = i.side AND s.bill_id = i.bill_id AND s.line_id = i.line_id
  {inv_join}
  WHERE l.kind = 'invoice'),
oth AS (
  SELECT l.side, 'other' AS kind, 2 AS kind_rank, l.bill_id, CAST(NULL AS BIGINT) AS line_id,
         l.bill_no, l.bill_date, l.due_date, l.party_type, l.party_id, l.currency_id,
         l.base_currency_id, l.settle_org_id, l.pay_org_id, l.bill_type_id, l.dept_id,
         CAST(l.amount - {taken} AS DECIMAL(23,10)) AS balance,
         CAST(ROUND(l.amount_base - {taken} * l.fx_rate, 10) AS DECIMAL(23,10))
           AS balance_base
  FROM live l LEFT JOIN s_bill s ON s.side = l.side AND s.bill_id = l.bill_id
  {oth_join}
  WHERE l.kind = 'other'),
csh0 AS (
  SELECT l.*, CASE WHEN l.kind = 'cash' THEN 3 ELSE 4 END AS kind_rank,
         CAST(CASE WHEN l.kind = 'cash' THEN -1 ELSE 1 END
              * (u.u + COALESCE(a.settled_after, 0){earmarked}) AS DECIMAL(23,10)) AS bal
  FROM live l
  JOIN starts sd ON sd.org_id = l.pay_org_id AND sd.category = l.side
  JOIN unap u ON u.side = l.side AND u.kind = l.kind AND u.bill_id = l.bill_id
  LEFT JOIN s_after a ON a.side = l.side AND a.kind = l.kind AND a.bill_id = l.bill_id
  {csh_join}
  WHERE l.kind IN ('cash', 'refund') AND sd.start_date IS NOT NULL
    AND ((NOT l.is_opening AND l.bill_date >= sd.start_date)
         OR (l.is_opening AND l.bill_date <= sd.start_date))),
csh AS (
  SELECT side, kind, kind_rank, bill_id, CAST(NULL AS BIGINT) AS line_id, bill_no, bill_date,
         bill_date AS due_date, party_type, party_id, currency_id, base_currency_id,
         settle_org_id, pay_org_id, bill_type_id, dept_id, bal AS balance,
         CAST(ROUND(bal * fx_rate, 10) AS DECIMAL(23,10)) AS balance_base
  FROM csh0)
SELECT * FROM inv UNION ALL SELECT * FROM oth UNION ALL SELECT * FROM csh
"""


AR_OPEN_ITEMS_SQL = _open_items_sql("AR")
AP_OPEN_ITEMS_SQL = _open_items_sql("AP")
AR_OPEN_ITEMS_UNAPPROVED_SQL = _open_items_sql("AR", unapproved=True)
AP_OPEN_ITEMS_UNAPPROVED_SQL = _open_items_sql("AP", unapproved=True)

_DEBT_SQL_COLUMNS = ("bill_id, bill_no, bill_date, due_date, party_type, party_id, currency_id, "
                     "balance, balance_base")
_INSTALMENT_SQL_COLUMNS = ("bill_id, line_id, bill_no, bill_date, due_date, party_type, "
                           "party_id, currency_id, balance, balance_base")

OPEN_RECEIVABLE_INSTALMENTS_SQL = (f"SELECT {_INSTALMENT_SQL_COLUMNS} FROM ({AR_OPEN_ITEMS_SQL}) "
                                   "WHERE kind = 'invoice'")
OPEN_OTHER_RECEIVABLES_SQL = f"SELECT {_DEBT_SQL_COLUMNS} FROM ({AR_OPEN_ITEMS_SQL}) WHERE kind = 'other'"
OPEN_RECEIPTS_SQL = f"SELECT {_DEBT_SQL_COLUMNS} FROM ({AR_OPEN_ITEMS_SQL}) WHERE kind = 'cash'"
OPEN_CUSTOMER_REFUNDS_SQL = f"SELECT {_DEBT_SQL_COLUMNS} FROM ({AR_OPEN_ITEMS_SQL}) WHERE kind = 'refund'"
OPEN_PAYABLE_INSTALMENTS_SQL = (f"SELECT {_INSTALMENT_SQL_COLUMNS} FROM ({AP_OPEN_ITEMS_SQL}) "
                                "WHERE kind = 'invoice'")
OPEN_OTHER_PAYABLES_SQL = f"SELECT {_DEBT_SQL_COLUMNS} FROM ({AP_OPEN_ITEMS_SQL}) WHERE kind = 'other'"
OPEN_PAYMENTS_SQL = f"SELECT {_DEBT_SQL_COLUMNS} FROM ({AP_OPEN_ITEMS_SQL}) WHERE kind = 'cash'"
OPEN_SUPPLIER_REFUNDS_SQL = f"SELECT {_DEBT_SQL_COLUMNS} FROM ({AP_OPEN_ITEMS_SQL}) WHERE kind = 'refund'"

_ITEM_SQL_COLUMNS = ("side, kind, kind_rank, bill_id, line_id, bill_no, bill_date, due_date, "
                     "party_type, party_id, currency_id, balance, balance_base")
OPEN_ITEMS_LEDGER_SQL = f"SELECT {_ITEM_SQL_COLUMNS} FROM ({AR_OPEN_ITEMS_SQL})"
OPEN_ITEMS_LEDGER_UNAPPROVED_SQL = {
    side: f"SELECT {_ITEM_SQL_COLUMNS} FROM ({sql})"
    for side, sql in (("AR", AR_OPEN_ITEMS_UNAPPROVED_SQL), ("AP", AP_OPEN_ITEMS_UNAPPROVED_SQL))}
OUTSTANDING_ITEMS_SQL = (f"SELECT {_ITEM_SQL_COLUMNS} FROM ({AR_OPEN_ITEMS_SQL}) "
                         "WHERE balance IS NOT NULL AND balance <> 0")

# Outstanding items of both sides with their header ids, for the views built on them.
OUTSTANDING_BOTH_SIDES_SQL = (f"SELECT * FROM ({AR_OPEN_ITEMS_SQL}) UNION ALL "
                              f"SELECT * FROM ({AP_OPEN_ITEMS_SQL})")
OUTSTANDING_BOTH_SIDES_SQL = (f"SELECT * FROM ({OUTSTANDING_BOTH_SIDES_SQL}) "
                              "WHERE balance IS NOT NULL AND balance <> 0")
