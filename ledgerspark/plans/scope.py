"""Jobs for the scope filters a report can apply to bills, each over every bill of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import filters as FL
from ledgerspark.operators.balances import unique_bills
from ledgerspark.plans.common import as_date, ledger_of


def _bills(spark, source) -> DataFrame:
    return ledger_of(spark, source).bills


# Each job filters the raw bills first and frees only the survivors of copies: copies agree in
# every column, so the result is the same, and only the kept bills are shuffled.


def live_bills(spark: SparkSession, source, include_unapproved: bool = False) -> DataFrame:
    """Bills not cancelled and approved (or merely not drafts with unapproved bills)."""
    return (unique_bills(FL.live_bills(_bills(spark, source), include_unapproved))
            .select("side", "kind", "bill_id", "doc_status"))


def bills_dated_by(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Bills dated on or before ``as_of``, the whole day included."""
    return (unique_bills(FL.dated_by(_bills(spark, source), as_date(as_of)))
            .select("side", "kind", "bill_id", "bill_date"))


def bills_in_orgs(spark: SparkSession, source, settle_orgs=(100001, 100003, 100012)) -> DataFrame:
    """Bills of listed settlement organisations that exist; an empty list keeps all bills."""
    ledger = ledger_of(spark, source)
    kept = FL.in_orgs(ledger.bills, ledger.display_names, settle_orgs)
    return unique_bills(kept).select("side", "kind", "bill_id", "settle_org_id")


def bills_in_affiliation(bills: DataFrame, affiliations: DataFrame, org_grants: DataFrame,
                         affiliation_id: int, root_org: int) -> DataFrame:
    """Bills of organisations under an affiliation root that the caller is also granted.

    ``affiliations`` has (affiliation_id, root_org_id, org_id); ``org_grants`` has (org_id).
    """
    kept = FL.in_affiliation(bills, affiliations, org_grants, affiliation_id, root_org)
    return unique_bills(kept).select("side", "kind", "bill_id", "settle_org_id")


def bills_in_party_range(spark: SparkSession, source, party_type: str | None = None,
                         lo: str | None = "CUST.00000100",
                         hi: str | None = "CUST.00000999") -> DataFrame:
    """Bills by party type and an inclusive range of party numbers, each optional."""
    ledger = ledger_of(spark, source)
    numbered = FL.with_party_number(ledger.bills, ledger.parties)
    return (unique_bills(FL.in_party_range(numbered, party_type, lo, hi))
            .select("side", "kind", "bill_id", "party_number"))


def bills_in_currency(spark: SparkSession, source, currency_id: int | None = 2) -> DataFrame:
    """Bills in one currency; ``None`` keeps all."""
    return (unique_bills(FL.in_currency(_bills(spark, source), currency_id))
            .select("side", "kind", "bill_id", "currency_id"))


def department_name(spark: SparkSession, source, dept_id: int, locale: int = 2052) -> str | None:
    """The display name of one department at one locale, or None."""
    names = ledger_of(spark, source).display_names
    row = (names.where((F.col("dimension") == "department") & (F.col("id") == str(dept_id))
                       & (F.col("locale") == locale))
           .select("name").limit(1).collect())
    return row[0]["name"] if row else None


def bills_in_department(spark: SparkSession, source, department: str | None = None,
                        locale: int = 2052, dept_id: int = 100005) -> DataFrame:
    """Receivable bills whose department's display name equals ``department`` exactly.

    Without a name, the name of department ``dept_id`` is used.
    """
    ledger = ledger_of(spark, source)
    if department is None:
        department = department_name(spark, ledger, dept_id, locale)
        if department is None:
            department = " "
    bills = ledger.bills.where(F.col("side") == "AR")
    return (unique_bills(FL.in_department(bills, ledger.display_names, department, locale))
            .select("side", "kind", "bill_id", "dept_id"))


def settlement_scope_internal(spark: SparkSession, source, account_system: int = 1) -> DataFrame:
    """Bills with an intercompany party inside the chosen accounting system (or none)."""
    ledger = ledger_of(spark, source)
    kept = FL.in_settlement_scope(ledger.bills, ledger.parties, internal=True,
                                  account_system=account_system, keep_org="internal_org_id")
    return unique_bills(kept).select("side", "kind", "bill_id", "internal_org_id")


def settlement_scope_external(spark: SparkSession, source) -> DataFrame:
    """Bills with an outside party and no accounting system."""
    ledger = ledger_of(spark, source)
    kept = FL.in_settlement_scope(ledger.bills, ledger.parties, external=True)
    return unique_bills(kept).select("side", "kind", "bill_id")


def permitted_receivables(bills: DataFrame, party_grants: DataFrame | None) -> DataFrame:
    """Receivable bills whose (party_type, party_id) is in ``party_grants``.

    ``None`` means no access rules: every receivable bill passes.
    """
    ar = bills.where(F.col("side") == "AR")
    return unique_bills(FL.permitted_parties(ar, party_grants)).select("side", "kind", "bill_id")



# DuckDB statements for the scope filters with their default parameters, over the extracts
# registered as views. Tests compare the jobs with them.

LIVE_BILLS_SQL = """
SELECT DISTINCT side, kind, bill_id, doc_status FROM bills
WHERE cancel_status = 'A' AND doc_status = 'C'
"""

BILLS_DATED_BY_SQL = """
SELECT DISTINCT side, kind, bill_id, bill_date FROM bills
WHERE bill_date < TIMESTAMP '2024-07-01'
"""

BILLS_IN_ORGS_SQL = """
SELECT DISTINCT side, kind, bill_id, settle_org_id FROM bills
WHERE settle_org_id IN (100001, 100003, 100012)
  AND CAST(settle_org_id AS VARCHAR) IN (SELECT id FROM display_names WHERE dimension = 'org')
"""

BILLS_IN_PARTY_RANGE_SQL = """
SELECT b.side, b.kind, b.bill_id, p.party_number
FROM (SELECT DISTINCT side, kind, bill_id, party_type, party_id FROM bills) b
LEFT JOIN (SELECT DISTINCT party_type, party_id, party_number FROM parties) p
  ON p.party_type = b.party_type AND p.party_id = b.party_id
WHERE b.kind = 'invoice'
   OR (p.party_number >= 'CUST.00000100' AND p.party_number <= 'CUST.00000999')
"""

BILLS_IN_CURRENCY_SQL = """
SELECT DISTINCT side, kind, bill_id, currency_id FROM bills WHERE currency_id = 2
"""

SETTLEMENT_SCOPE_INTERNAL_SQL = """
SELECT b.side, b.kind, b.bill_id, p.internal_org_id
FROM (SELECT DISTINCT side, kind, bill_id, party_type, party_id, account_system_id FROM bills) b
JOIN (SELECT DISTINCT party_type, party_id, internal_org_id FROM parties) p
  ON p.party_type = b.party_type AND p.party_id = b.party_id
WHERE p.internal_org_id IS NOT NULL AND p.internal_org_id <> 0
  AND b.account_system_id IN (1, 0)
"""

SETTLEMENT_SCOPE_EXTERNAL_SQL = """
SELECT b.side, b.kind, b.bill_id
FROM (SELECT DISTINCT side, kind, bill_id, party_type, party_id, account_system_id FROM bills) b
JOIN (SELECT DISTINCT party_type, party_id, internal_org_id FROM parties) p
  ON p.party_type = b.party_type AND p.party_id = b.party_id
WHERE p.internal_org_id = 0 AND b.account_system_id = 0
"""

BILLS_IN_DEPARTMENT_SQL = """
WITH wanted AS (SELECT COALESCE((SELECT name FROM display_names
                                 WHERE dimension = 'department' AND id = '100005'
                                   AND locale = 2052), ' ') AS name),
b AS (SELECT DISTINCT side, kind, bill_id, dept_id FROM bills WHERE side = 'AR')
SELECT b.side, b.kind, b.bill_id, b.dept_id
FROM b LEFT JOIN display_names n ON n.dimension = 'department' AND n.locale = 2052
                               AND n.id = CAST(b.dept_id AS VARCHAR)
WHERE COALESCE(n.name, ' ') = (SELECT name FROM wanted)
"""
