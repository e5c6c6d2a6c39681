"""Ledger-wide views over open items: currencies, intercompany gaps, top debtors, age spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import aging as A
from ledgerspark.operators import analytics as AN
from ledgerspark.operators.netting import intercompany_netting as net_debts
from ledgerspark.operators.open_items import WIDE_COLUMNS
from ledgerspark.plans.common import as_date, ledger_of
from ledgerspark.spec import AgingSpec

BOTH = ("AR", "AP")


def _outstanding(spark, source, as_of, include_unapproved=False) -> DataFrame:
    spec = AgingSpec(as_of=as_date(as_of), include_unapproved=include_unapproved)
    return A.outstanding_items(ledger_of(spark, source), BOTH, spec).select(WIDE_COLUMNS)


def open_balance_by_currency(spark: SparkSession, source, as_of=None,
                             include_unapproved: bool = False) -> DataFrame:
    """Per side, bill currency and base currency: outstanding item count and balances."""
    return AN.open_balance_by_currency(_outstanding(spark, source, as_of, include_unapproved))


def intercompany_mismatch(spark: SparkSession, source, as_of=None,
                          include_unapproved: bool = False) -> DataFrame:
    """Receivables between group organisations against the matching payables."""
    items = _outstanding(spark, source, as_of, include_unapproved)
    return AN.intercompany_mismatch(items, ledger_of(spark, source).parties)


def intercompany_netting(spark: SparkSession, source, as_of=None,
                         include_unapproved: bool = False) -> DataFrame:
    """Debts between group organisations, and what remains once those running in circles cancel."""
    return net_debts(intercompany_mismatch(spark, source, as_of, include_unapproved))


def overdue_top_parties(spark: SparkSession, source, as_of=None, top: int = 100,
                        basis: str = "due") -> DataFrame:
    """The ``top`` customers with the largest base-currency receivables in the oldest band."""
    spec = AgingSpec(as_of=as_date(as_of), basis=basis)
    aged = A.aged_items(ledger_of(spark, source), "AR", spec, scoped=False)
    return AN.overdue_top_parties(aged, len(spec.bands), top)


def age_days_quantiles(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Approximate median and 90th percentile of item age per side and organisation."""
    spec = AgingSpec(as_of=as_date(as_of))
    aged = A.aged_items(ledger_of(spark, source), BOTH, spec, scoped=False)
    return AN.age_days_quantiles(aged)


def approx_open_parties_by_org(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Approximate count of parties with outstanding items per side and organisation."""
    return AN.approx_open_parties(_outstanding(spark, source, as_of))


# DuckDB statements for the views at the default report date, over the extracts registered as
# views. Tests compare the jobs with them.

def _outstanding_sql() -> str:
    from ledgerspark.plans.open_items import OUTSTANDING_BOTH_SIDES_SQL
    return OUTSTANDING_BOTH_SIDES_SQL


OPEN_BALANCE_BY_CURRENCY_SQL = f"""
SELECT side, currency_id, base_currency_id, COUNT(*) AS items,
       CAST(SUM(balance) AS DECIMAL(23,10)) AS balance,
       CAST(SUM(balance_base) AS DECIMAL(23,10)) AS balance_base
FROM ({_outstanding_sql()}) GROUP BY side, currency_id, base_currency_id
"""

INTERCOMPANY_MISMATCH_SQL = f"""
WITH p AS (SELECT DISTINCT party_type, party_id, internal_org_id FROM parties
           WHERE internal_org_id IS NOT NULL AND internal_org_id <> 0),
r AS (SELECT CASE WHEN i.side = 'AR' THEN i.settle_org_id ELSE p.internal_org_id END AS creditor,
             CASE WHEN i.side = 'AR' THEN p.internal_org_id ELSE i.settle_org_id END AS debtor,
             i.currency_id, i.side, i.balance
      FROM ({_outstanding_sql()}) i
      JOIN p ON p.party_type = i.party_type AND p.party_id = i.party_id)
SELECT creditor AS creditor_org_id, debtor AS debtor_org_id, currency_id,
       CAST(COALESCE(SUM(CASE WHEN side = 'AR' THEN balance END), 0) AS DECIMAL(23,10))
         AS ar_balance,
       CAST(COALESCE(SUM(CASE WHEN side = 'AP' THEN balance END), 0) AS DECIMAL(23,10))
         AS ap_balance,
       CAST(ar_balance - ap_balance AS DECIMAL(23,10)) AS difference
FROM r GROUP BY creditor, debtor, currency_id
"""


def _overdue_sql() -> str:
    from ledgerspark.plans.aging import AR_AGED_ITEMS_SQL
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY overdue DESC, party_type, party_id) AS INTEGER) AS rank,
       party_type, party_id, overdue
FROM (SELECT party_type, party_id, CAST(SUM(balance_base) AS DECIMAL(23,10)) AS overdue
      FROM ({AR_AGED_ITEMS_SQL}) WHERE band = 4 GROUP BY party_type, party_id)
QUALIFY rank <= 100
"""


OVERDUE_TOP_PARTIES_SQL = _overdue_sql()
