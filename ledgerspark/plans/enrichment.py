"""Jobs that add display names, party numbers and currency places to every bill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import enrich as E
from ledgerspark.plans.common import ledger_of


def party_enrich(spark: SparkSession, source, locale: int = 2052) -> DataFrame:
    """Each bill with its party's number, intercompany organisation and display name."""
    ledger = ledger_of(spark, source)
    return E.party_enrich(ledger.bills, ledger.parties, ledger.display_names, locale)


def bill_names_enrich(spark: SparkSession, source, locale: int = 2052) -> DataFrame:
    """Each bill with the names of its type, department, group, agent and organisations."""
    ledger = ledger_of(spark, source)
    return E.bill_names_enrich(ledger.bills, ledger.display_names, locale)


def currency_enrich(spark: SparkSession, source, locale: int = 2052) -> DataFrame:
    """Each bill with names and decimal places of its bill and base currencies."""
    ledger = ledger_of(spark, source)
    return E.currency_enrich(ledger.bills, ledger.currencies, ledger.display_names, locale)


# DuckDB statements for the enrichment jobs at locale 2052, over the extracts registered as
# views. Tests compare the jobs with them.

PARTY_ENRICH_SQL = """
SELECT b.side, b.kind, b.bill_id, b.party_type, b.party_id, p.party_number, p.internal_org_id,
       n.name AS party_name
FROM (SELECT DISTINCT side, kind, bill_id, party_type, party_id FROM bills) b
LEFT JOIN (SELECT DISTINCT party_type, party_id, party_number, internal_org_id FROM parties) p
  ON p.party_type = b.party_type AND p.party_id = b.party_id
LEFT JOIN display_names n ON n.locale = 2052 AND n.dimension = b.party_type
  AND n.id = CAST(b.party_id AS VARCHAR)
"""

CURRENCY_ENRICH_SQL = """
SELECT b.side, b.kind, b.bill_id, n1.name AS currency_name, n2.name AS base_currency_name,
       COALESCE(c1.places, 2) AS places, COALESCE(c2.places, 2) AS base_places
FROM (SELECT DISTINCT side, kind, bill_id, currency_id, base_currency_id FROM bills) b
LEFT JOIN display_names n1 ON n1.locale = 2052 AND n1.dimension = 'currency'
  AND n1.id = CAST(b.currency_id AS VARCHAR)
LEFT JOIN display_names n2 ON n2.locale = 2052 AND n2.dimension = 'currency'
  AND n2.id = CAST(b.base_currency_id AS VARCHAR)
LEFT JOIN currencies c1 ON c1.currency_id = b.currency_id
LEFT JOIN currencies c2 ON c2.currency_id = b.base_currency_id
"""

BILL_NAMES_ENRICH_SQL = """
WITH n AS (SELECT * FROM display_names WHERE locale = 2052)
SELECT b.side, b.kind, b.bill_id, t.name AS bill_type_name,
       CASE WHEN b.kind = 'other' THEN ' ' ELSE COALESCE(d.name, ' ') END AS dept_name,
       CASE WHEN b.kind = 'other' THEN ' ' ELSE COALESCE(g.name, ' ') END AS group_name,
       CASE WHEN b.kind = 'other' THEN ' ' ELSE COALESCE(a.name, ' ') END AS agent_name,
       so.name AS settle_org_name,
       CASE WHEN b.side = 'AP' THEN COALESCE(po.name, ' ') ELSE po.name END AS pay_org_name,
       CASE WHEN b.kind = 'other' THEN ' ' ELSE COALESCE(tr.name, ' ') END AS trade_org_name
FROM (SELECT DISTINCT side, kind, bill_id, bill_type_id, dept_id, group_id, agent_id,
             settle_org_id, pay_org_id, trade_org_id FROM bills) b
LEFT JOIN n t ON t.dimension = 'bill_type' AND t.id = b.bill_type_id
LEFT JOIN n d ON d.dimension = 'department' AND d.id = CAST(b.dept_id AS VARCHAR)
LEFT JOIN n g ON g.dimension = 'group' AND g.id = CAST(b.group_id AS VARCHAR)
LEFT JOIN n a ON a.dimension = 'agent' AND a.id = CAST(b.agent_id AS VARCHAR)
LEFT JOIN n so ON so.dimension = 'org' AND so.id = CAST(b.settle_org_id AS VARCHAR)
LEFT JOIN n po ON po.dimension = 'org' AND po.id = CAST(b.pay_org_id AS VARCHAR)
LEFT JOIN n tr ON tr.dimension = 'org' AND tr.id = CAST(b.trade_org_id AS VARCHAR)
"""
