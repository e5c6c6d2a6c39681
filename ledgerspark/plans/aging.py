"""Aging jobs: ages and bands, interest, summary and detail reports and their variants."""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import aging as A
from ledgerspark.operators import enrich as E
from ledgerspark.operators.sizing import broadcast_if_small
from ledgerspark.plans.common import as_date, ledger_of, publish
from ledgerspark.session import job_dir
from ledgerspark.spec import DEFAULT_BANDS, AgingSpec, Band

# Columns of the detail report, before the four columns of each band.
DETAIL_COLUMNS = ["kind", "bill_id", "line_id", "bill_no", "bill_type_name", "bill_date",
                  "due_date", "party_name", "currency_name", "places", "settle_org_name",
                  "pay_org_name", "dept_name", "age_days", "balance", "balance_base"]


def _spec(as_of=None, **kw) -> AgingSpec:
    return AgingSpec(as_of=as_date(as_of), **kw)


def age_items(spark: SparkSession, source, side: str = "AR", as_of=None, basis: str = "due",
              include_unapproved: bool = False, bands=DEFAULT_BANDS) -> DataFrame:
    """Each outstanding item of ``side`` with its age in days and its band."""
    spec = _spec(as_of, basis=basis, include_unapproved=include_unapproved, bands=bands)
    aged = A.aged_items(ledger_of(spark, source), side, spec, scoped=False)
    return aged.select("side", "kind", "bill_id", "line_id", "balance", "balance_base",
                       "age_days", "band")


def band_interest(spark: SparkSession, source, side: str = "AR", as_of=None,
                  basis: str = "due", include_unapproved: bool = False,
                  bands=DEFAULT_BANDS) -> DataFrame:
    """Interest per outstanding item: its band's rate times its bill-currency balance."""
    spec = _spec(as_of, basis=basis, include_unapproved=include_unapproved, bands=bands)
    aged = A.aged_items(ledger_of(spark, source), side, spec, scoped=False)
    return (A.band_interest(aged, spec.bands)
            .select("kind", "bill_id", "line_id", "band", "balance", "rate", "interest"))


def aging_summary_report(spark: SparkSession, source, spec: AgingSpec,
                         side: str = "AR", columns=None) -> DataFrame:
    """The summary report of ``side`` for any :class:`AgingSpec`, not written anywhere.

    ``columns`` are those the caller wants to see; by default all.
    """
    report = A.aging_summary(ledger_of(spark, source), spec, side)
    return report.select(*columns) if columns else report


def aging_detail_report(spark: SparkSession, source, spec: AgingSpec,
                        side: str = "AR", columns=None) -> DataFrame:
    """The detail report of ``side`` for any :class:`AgingSpec`, not written anywhere.

    ``columns`` are those the caller wants to see; by default all.
    """
    detail = A.aging_detail(ledger_of(spark, source), spec, side)
    return detail.select(*(columns or DETAIL_COLUMNS + A.band_names(spec.bands)))


# Columns of the users' reports, after the user and the row's number.
USER_COLUMNS = ["kind", "bill_id", "line_id", "party_name", "currency_name", "bill_type_name",
                "bill_no", "bill_date", "due_date", "balance", "band1_balance", "band2_balance",
                "band3_balance", "band4_balance"]


def report_order(order_by) -> list:
    """Sort columns with the ties of every detail report after them: kind, bill and line."""
    columns = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    return columns + [F.col(c).asc_nulls_first() for c in ("kind_rank", "bill_id", "line_id")]


def ar_aging_user_reports(spark: SparkSession, source, as_of=None, affiliation=(1, 100001),
                          account_system: int | None = 1, order_by=None, columns=USER_COLUMNS,
                          target: str | None = None, **kw) -> DataFrame:
    """The receivables detail report of every user at once, each in a folder of its own.

    A user sees the items of granted parties in granted organisations of ``affiliation``. The
    items are built once for all users; each user's rows are numbered in the order of
    ``order_by`` (by default the earliest due first, then the largest balance).
    """
    ledger = ledger_of(spark, source)
    spec = _spec(as_of, affiliation=affiliation, account_system=account_system, multi_org=False, **kw)
    detail = A.aging_detail(ledger, spec, "AR")
    parties = broadcast_if_small(ledger.party_grants.distinct())
    orgs = broadcast_if_small(ledger.org_grants.withColumnRenamed("org_id", "settle_org_id"))
    seen = (detail.join(parties, ["party_type", "party_id"])
            .join(orgs, ["user_id", "settle_org_id"], "left_semi"))
    order = report_order(order_by or ["due_date", F.col("balance").desc()])
    report = A.number_rows(seen, order, by=["user_id"]).select("user_id", "seq", *columns)
    path = target or job_dir(spark, f"ar_aging_user_reports/run-{uuid.uuid4().hex}")
    report.write.mode("overwrite").partitionBy("user_id").parquet(path)
    return spark.read.schema(report.schema).parquet(path).select(report.columns)


def _summary_job(spark, source, side, as_of, target, columns=None, **kw) -> DataFrame:
    spec = _spec(as_of, **kw)
    report = aging_summary_report(spark, source, spec, side, columns)
    name = f"{side.lower()}_aging_summary"
    return publish(report, spark, name, target,
                   partition=f"as_of={spec.as_of.isoformat()}")


def _detail_job(spark, source, side, as_of, target, columns=None, **kw) -> DataFrame:
    spec = _spec(as_of, **kw)
    report = aging_detail_report(spark, source, spec, side, columns)
    name = f"{side.lower()}_aging_detail"
    return publish(report, spark, name, target,
                   partition=f"as_of={spec.as_of.isoformat()}")


def ar_aging_summary(spark: SparkSession, source, as_of=None, target: str | None = None,
                     **kw) -> DataFrame:
    """Receivables aging summary for ``as_of``, written as that date's partition of a table.

    Further keywords are ``columns``, those to show, and :class:`AgingSpec` fields (basis,
    include_unapproved, locale, bands, scope filters, ``where`` on groups).
    """
    return _summary_job(spark, source, "AR", as_of, target, **kw)


def ap_aging_summary(spark: SparkSession, source, as_of=None, target: str | None = None,
                     **kw) -> DataFrame:
    """Payables aging summary for ``as_of``, written as that date's partition of a table."""
    return _summary_job(spark, source, "AP", as_of, target, **kw)


def ar_aging_detail(spark: SparkSession, source, as_of=None, target: str | None = None,
                    **kw) -> DataFrame:
    """Receivables aging detail for ``as_of``, written as that date's partition of a table."""
    return _detail_job(spark, source, "AR", as_of, target, **kw)


def ap_aging_detail(spark: SparkSession, source, as_of=None, target: str | None = None,
                    **kw) -> DataFrame:
    """Payables aging detail for ``as_of``, written as that date's partition of a table."""
    return _detail_job(spark, source, "AP", as_of, target, **kw)


def aging_summary_base_currency(spark: SparkSession, source, as_of=None, **kw) -> DataFrame:
    """Receivables summary grouped by base currency as well; totals and band balances only."""
    spec = _spec(as_of, by_base_currency=True, **kw)
    report = aging_summary_report(spark, source, spec, "AR")
    bands = [f"band{i}_balance" for i in range(1, len(spec.bands) + 1)]
    return report.select("party_name", "currency_name", "base_currency_name",
                         "settle_org_name", "pay_org_name", "places", "base_places",
                         "balance", "balance_base", *bands)


def aging_subtotals(spark: SparkSession, source, as_of=None, by=("party_name",),
                    **kw) -> DataFrame:
    """Receivables summary rows (level 0), a subtotal per party (1) and a grand total (2)."""
    spec = _spec(as_of, **kw)
    report = aging_summary_report(spark, source, spec, "AR")
    return A.with_totals(report, A.SUMMARY_KEYS, by=by, interest=True, bands=spec.bands)


def aging_rounding(spark: SparkSession, source, as_of=None, **kw) -> DataFrame:
    """Receivables detail with money rounded half away from zero to each currency's places.

    Balances and interest take the bill currency's places, base balances the base currency's.
    """
    spec = _spec(as_of, **kw)
    detail = A.aging_detail(ledger_of(spark, source), spec, "AR")
    rounded = A.round_to_currency(detail, spec.bands)
    return rounded.select("kind", "bill_id", "line_id", "places", "base_places", "balance",
                          "balance_base", *A.band_names(spec.bands))


def _numbered(spark, source, side: str, as_of, keep_rank: bool,
              order_by=("party_name", "bill_date"), **kw) -> DataFrame:
    spec = _spec(as_of, **kw)
    ledger = ledger_of(spark, source)
    items = A.aged_items(ledger, side, spec)
    items = A._apply_where(items, spec.where)
    named = E.with_party(items, ledger.parties, ledger.display_names, spec.locale,
                         number=False)
    rows = named.select("kind", "kind_rank", "bill_id", "line_id", "party_name", "bill_date",
                        "balance")
    numbered = A.number_rows(rows, report_order(order_by))
    shown = ["seq", "kind"] + (["kind_rank"] if keep_rank else [])
    return numbered.select(*shown, "bill_id", "line_id", "party_name", "bill_date", "balance")


def numbered_detail(spark: SparkSession, source, as_of=None, **kw) -> DataFrame:
    """Receivables detail in report order (party name, bill date, kind, bill, line), numbered.

    Strings order by code point, NULLs first. ``order_by`` replaces party name and bill date.
    """
    return _numbered(spark, source, "AR", as_of, keep_rank=False, **kw)


def ap_numbered_detail(spark: SparkSession, source, as_of=None, **kw) -> DataFrame:
    """Payables detail in the same report order, numbered; the payables report also shows
    each item's kind rank (invoice 1, sundry 2, payment 3, refund 4)."""
    return _numbered(spark, source, "AP", as_of, keep_rank=True, **kw)


def aging_detail_where(spark: SparkSession, source, as_of=None,
                       where="balance > 1000", **kw) -> DataFrame:
    """Receivables detail keeping items that satisfy ``where`` before they are aged."""
    spec = _spec(as_of, where=where, **kw)
    detail = aging_detail_report(spark, source, spec, "AR")
    return detail.select("kind", "bill_id", "line_id", "balance",
                         *[f"band{i}_balance" for i in range(1, len(spec.bands) + 1)])


def aging_summary_having(spark: SparkSession, source, as_of=None,
                         where="balance > 100000", **kw) -> DataFrame:
    """Receivables summary keeping groups whose totals satisfy ``where``."""
    spec = _spec(as_of, where=where, **kw)
    report = aging_summary_report(spark, source, spec, "AR")
    return report.select(*A.SUMMARY_KEYS, "balance",
                         *[f"band{i}_balance" for i in range(1, len(spec.bands) + 1)])


def aging_summary_unapproved(spark: SparkSession, source, as_of=None, **kw) -> DataFrame:
    """Receivables summary with unapproved bills admitted.

    Bills that are not drafts count, debts are reduced by cash earmarked for them by bills not
    yet approved at the report date, and unapproved receipts and refunds by what they earmarked.
    """
    spec = _spec(as_of, include_unapproved=True, **kw)
    return aging_summary_report(spark, source, spec, "AR")


def ap_aging_subtotals(spark: SparkSession, source, as_of=None, by=("party_name",),
                       **kw) -> DataFrame:
    """Payables summary rows (level 0), a subtotal per party (1) and a grand total (2).

    Balances are summed; payables totals leave interest out, and rates are never summed.
    """
    spec = _spec(as_of, **kw)
    report = aging_summary_report(spark, source, spec, "AP")
    return A.with_totals(report, A.SUMMARY_KEYS, by=by, interest=False, bands=spec.bands)


# The scope of the scoped summary: three settlement organisations, party numbers from
# CUST.00000100 to CUST.00000999 (no party type, so invoices skip the range), outside parties.
SCOPE_ORGS = (100001, 100003, 100012)
SCOPE_PARTIES = ("CUST.00000100", "CUST.00000999")


def aging_summary_scoped(spark: SparkSession, source, as_of=None, settle_orgs=SCOPE_ORGS,
                         party_from=SCOPE_PARTIES[0], party_to=SCOPE_PARTIES[1],
                         external: bool = True, **kw) -> DataFrame:
    """Receivables summary over the bills of a scope: listed settlement organisations that
    exist, a range of party numbers, and outside parties without an accounting system.

    The scope selects the report's bills; matches and pending cash still come from the whole
    ledger, so a receipt outside the scope still settles an invoice inside it.
    """
    spec = _spec(as_of, settle_orgs=tuple(settle_orgs), party_from=party_from,
                 party_to=party_to, external=external, **kw)
    report = aging_summary_report(spark, source, spec, "AR")
    return report.select(*A.SUMMARY_KEYS, "balance", "balance_base",
                         *[f"band{i}_balance" for i in range(1, len(spec.bands) + 1)])


# A caller's scheme: 45, 120 and 365 days with rising rates, the last band closed, so items
# older than a year count in the balance but in no band.
CUSTOM_BANDS = (Band("0-45", 45, Decimal("0.01")), Band("46-120", 120, Decimal("0.02")),
                Band("121-365", 365, Decimal("0.04")))


def aging_detail_custom_bands(spark: SparkSession, source, as_of=None, bands=CUSTOM_BANDS,
                              basis: str = "bill", **kw) -> DataFrame:
    """Receivables detail aged from the bill date under a caller's band scheme.

    With a closed last band, an item older than its bound has band NULL and every band column
    NULL, yet keeps its balance.
    """
    spec = _spec(as_of, basis=basis, bands=bands, **kw)
    detail = A.aging_detail(ledger_of(spark, source), spec, "AR")
    n = len(spec.bands)
    return detail.select("kind", "bill_id", "line_id", "age_days", "band", "balance",
                         *[f"band{i}_balance" for i in range(1, n + 1)],
                         *[f"band{i}_interest" for i in range(1, n + 1)])


# DuckDB statements for the default receivables and payables reports (report date 2024-06-30,
# age from the due date, bands 30/60/90/open at 0.01/0.02/0.03/0.05), over the extracts
# registered as views. Tests compare the jobs with them.

def _aged_sql(side: str, unapproved: bool = False, scope: str = "") -> str:
    from ledgerspark.plans.open_items import _open_items_sql
    items = _open_items_sql(side, unapproved, scope)
    return f"""
SELECT *, CASE WHEN age_days <= 30 THEN 1 WHEN age_days <= 60 THEN 2 WHEN age_days <= 90 THEN 3
               WHEN age_days IS NOT NULL THEN 4 END AS band
FROM (SELECT *, CAST(date_diff('day', CAST(due_date AS DATE), DATE '2024-06-30') AS INTEGER)
                  AS age_days
      FROM ({items}) WHERE balance IS NOT NULL AND balance <> 0)
"""


AR_AGED_ITEMS_SQL = _aged_sql("AR")

AGE_ITEMS_SQL = (f"SELECT side, kind, bill_id, line_id, balance, balance_base, age_days, band "
                 f"FROM ({AR_AGED_ITEMS_SQL})")

BAND_INTEREST_SQL = f"""
SELECT kind, bill_id, line_id, band, balance, rate,
       CAST(rate * balance AS DECIMAL(23,10)) AS interest
FROM (SELECT *, CAST(CASE band WHEN 1 THEN 0.01 WHEN 2 THEN 0.02 WHEN 3 THEN 0.03
                               WHEN 4 THEN 0.05 END AS DECIMAL(14,10)) AS rate
      FROM ({AR_AGED_ITEMS_SQL}))
"""

AGING_DETAIL_WHERE_SQL = f"""
SELECT kind, bill_id, line_id, balance,
       CASE WHEN band = 1 THEN balance END AS band1_balance,
       CASE WHEN band = 2 THEN balance END AS band2_balance,
       CASE WHEN band = 3 THEN balance END AS band3_balance,
       CASE WHEN band = 4 THEN balance END AS band4_balance
FROM ({AR_AGED_ITEMS_SQL}) WHERE balance > 1000
"""


def _summary_sql(side: str, unapproved: bool = False, scope: str = "") -> str:
    bands = []
    for i, rate in enumerate(("0.01", "0.02", "0.03", "0.05"), start=1):
        bands.append(f"""
       CAST(SUM(CASE WHEN band = {i} THEN balance END) AS DECIMAL(23,10)) AS band{i}_balance,
       CAST(SUM(CASE WHEN band = {i} THEN balance_base END) AS DECIMAL(23,10))
         AS band{i}_balance_base,
       CAST({rate} AS DECIMAL(14,10)) AS band{i}_rate,
       CAST(CAST({rate} AS DECIMAL(14,10))
            * CAST(SUM(CASE WHEN band = {i} THEN balance END) AS DECIMAL(23,10))
            AS DECIMAL(23,10)) AS band{i}_interest""")
    return f"""
SELECT pn.name AS party_name, cn.name AS currency_name, so.name AS settle_org_name,
       po.name AS pay_org_name, COALESCE(c.places, 2) AS places,
       CAST(SUM(a.balance) AS DECIMAL(23,10)) AS balance,
       CAST(SUM(a.balance_base) AS DECIMAL(23,10)) AS balance_base,{','.join(bands)}
FROM ({_aged_sql(side, unapproved, scope)}) a
LEFT JOIN display_names pn ON pn.locale = 2052 AND pn.dimension = a.party_type
     AND pn.id = CAST(a.party_id AS VARCHAR)
LEFT JOIN display_names cn ON cn.locale = 2052 AND cn.dimension = 'currency'
     AND cn.id = CAST(a.currency_id AS VARCHAR)
LEFT JOIN display_names so ON so.locale = 2052 AND so.dimension = 'org'
     AND so.id = CAST(a.settle_org_id AS VARCHAR)
LEFT JOIN display_names po ON po.locale = 2052 AND po.dimension = 'org'
     AND po.id = CAST(a.pay_org_id AS VARCHAR)
LEFT JOIN currencies c ON c.currency_id = a.currency_id
GROUP BY ALL
"""


AR_AGING_SUMMARY_SQL = _summary_sql("AR")
AP_AGING_SUMMARY_SQL = _summary_sql("AP")

AGING_SUMMARY_HAVING_SQL = f"""
SELECT party_name, currency_name, settle_org_name, pay_org_name, places, balance,
       band1_balance, band2_balance, band3_balance, band4_balance
FROM ({AR_AGING_SUMMARY_SQL}) WHERE balance > 100000
"""

AGING_SUMMARY_UNAPPROVED_SQL = _summary_sql("AR", unapproved=True)

AP_AGING_SUBTOTALS_SQL = f"""
SELECT CAST(CASE WHEN GROUPING(currency_name, settle_org_name, pay_org_name, places) = 0 THEN 0
                 WHEN GROUPING(party_name) = 0 THEN 1 ELSE 2 END AS INTEGER) AS level,
       party_name, currency_name, settle_org_name, pay_org_name, places,
       CAST(SUM(balance) AS DECIMAL(23,10)) AS balance,
       CAST(SUM(balance_base) AS DECIMAL(23,10)) AS balance_base,
       CAST(SUM(band1_balance) AS DECIMAL(23,10)) AS band1_balance,
       CAST(SUM(band2_balance) AS DECIMAL(23,10)) AS band2_balance,
       CAST(SUM(band3_balance) AS DECIMAL(23,10)) AS band3_balance,
       CAST(SUM(band4_balance) AS DECIMAL(23,10)) AS band4_balance
FROM ({AP_AGING_SUMMARY_SQL})
GROUP BY GROUPING SETS ((party_name, currency_name, settle_org_name, pay_org_name, places),
                        (party_name), ())
HAVING COUNT(*) > 0
"""

def _open_items_sql_for(side: str) -> str:
    from ledgerspark.plans.open_items import _open_items_sql
    return _open_items_sql(side)


AGING_DETAIL_CUSTOM_BANDS_SQL = f"""
WITH aged AS (
  SELECT kind, bill_id, line_id, balance,
         CAST(date_diff('day', CAST(bill_date AS DATE), DATE '2024-06-30') AS INTEGER)
           AS age_days
  FROM ({_open_items_sql_for("AR")}) WHERE balance IS NOT NULL AND balance <> 0),
banded AS (
  SELECT *, CASE WHEN age_days <= 45 THEN 1 WHEN age_days <= 120 THEN 2
                 WHEN age_days <= 365 THEN 3 END AS band
  FROM aged)
SELECT kind, bill_id, line_id, age_days, band, balance,
       CASE WHEN band = 1 THEN balance END AS band1_balance,
       CASE WHEN band = 2 THEN balance END AS band2_balance,
       CASE WHEN band = 3 THEN balance END AS band3_balance,
       CAST(CAST(0.01 AS DECIMAL(14,10)) * CASE WHEN band = 1 THEN balance END
            AS DECIMAL(23,10)) AS band1_interest,
       CAST(CAST(0.02 AS DECIMAL(14,10)) * CASE WHEN band = 2 THEN balance END
            AS DECIMAL(23,10)) AS band2_interest,
       CAST(CAST(0.04 AS DECIMAL(14,10)) * CASE WHEN band = 3 THEN balance END
            AS DECIMAL(23,10)) AS band3_interest
FROM banded
"""


def _detail_sql(side: str, extra: str = "") -> str:
    bands = []
    for i, rate in enumerate(("0.01", "0.02", "0.03", "0.05"), start=1):
        bands.append(f"""
       CASE WHEN a.band = {i} THEN a.balance END AS band{i}_balance,
       CASE WHEN a.band = {i} THEN a.balance_base END AS band{i}_balance_base,
       CAST({rate} AS DECIMAL(14,10)) AS band{i}_rate,
       CAST(CAST({rate} AS DECIMAL(14,10)) * CASE WHEN a.band = {i} THEN a.balance END
            AS DECIMAL(23,10)) AS band{i}_interest""")
    pay_org = "po.name" if side == "AR" else "COALESCE(po.name, ' ')"
    return f"""
SELECT a.kind, a.bill_id, a.line_id, a.bill_no, bt.name AS bill_type_name, a.bill_date,
       a.due_date, pn.name AS party_name, cn.name AS currency_name,
       COALESCE(c.places, 2) AS places, so.name AS settle_org_name, {pay_org} AS pay_org_name,
       CASE WHEN a.kind = 'other' THEN ' ' ELSE COALESCE(dn.name, ' ') END AS dept_name,
       a.age_days, a.balance, a.balance_base,{','.join(bands)}{extra}
FROM ({_aged_sql(side)}) a
LEFT JOIN display_names bt ON bt.locale = 2052 AND bt.dimension = 'bill_type'
     AND bt.id = a.bill_type_id
LEFT JOIN display_names pn ON pn.locale = 2052 AND pn.dimension = a.party_type
     AND pn.id = CAST(a.party_id AS VARCHAR)
LEFT JOIN display_names cn ON cn.locale = 2052 AND cn.dimension = 'currency'
     AND cn.id = CAST(a.currency_id AS VARCHAR)
LEFT JOIN currencies c ON c.currency_id = a.currency_id
LEFT JOIN display_names so ON so.locale = 2052 AND so.dimension = 'org'
     AND so.id = CAST(a.settle_org_id AS VARCHAR)
LEFT JOIN display_names po ON po.locale = 2052 AND po.dimension = 'org'
     AND po.id = CAST(a.pay_org_id AS VARCHAR)
LEFT JOIN display_names dn ON dn.locale = 2052 AND dn.dimension = 'department'
     AND dn.id = CAST(a.dept_id AS VARCHAR)
"""


AR_AGING_DETAIL_SQL = _detail_sql("AR")
AP_AGING_DETAIL_SQL = _detail_sql("AP")

AR_AGING_USER_REPORTS_SQL = f"""
SELECT u.user_id,
       ROW_NUMBER() OVER (PARTITION BY u.user_id ORDER BY d.due_date NULLS FIRST, d.balance DESC,
         CASE d.kind WHEN 'invoice' THEN 1 WHEN 'other' THEN 2 WHEN 'cash' THEN 3 ELSE 4 END,
         d.bill_id, d.line_id NULLS FIRST) AS seq,
       {", ".join(f"d.{c}" for c in USER_COLUMNS)}
FROM ({AR_AGING_DETAIL_SQL}) d
JOIN (SELECT DISTINCT kind, bill_id, party_type, party_id, settle_org_id, account_system_id
      FROM bills WHERE side = 'AR') b ON b.kind = d.kind AND b.bill_id = d.bill_id
JOIN parties p ON p.party_type = b.party_type AND p.party_id = b.party_id
JOIN (SELECT DISTINCT * FROM party_grants) u ON u.party_type = b.party_type AND u.party_id = b.party_id
JOIN (SELECT DISTINCT * FROM org_grants) o ON o.user_id = u.user_id AND o.org_id = b.settle_org_id
JOIN (SELECT DISTINCT * FROM affiliations) a ON a.affiliation_id = 1 AND a.root_org_id = 100001 AND a.org_id = o.org_id
WHERE (p.internal_org_id <> 0 AND b.account_system_id IN (0, 1))
   OR (p.internal_org_id = 0 AND b.account_system_id = 0)
"""


def _band_measures(parts) -> str:
    return ",\n".join(f"       CAST(SUM(band{i}_{p}) AS DECIMAL(23,10)) AS band{i}_{p}"
                       for i in range(1, 5) for p in parts)


AGING_SUBTOTALS_SQL = f"""
SELECT CAST(CASE WHEN GROUPING(currency_name, settle_org_name, pay_org_name, places) = 0 THEN 0
                 WHEN GROUPING(party_name) = 0 THEN 1 ELSE 2 END AS INTEGER) AS level,
       party_name, currency_name, settle_org_name, pay_org_name, places,
       CAST(SUM(balance) AS DECIMAL(23,10)) AS balance,
       CAST(SUM(balance_base) AS DECIMAL(23,10)) AS balance_base,
{_band_measures(("balance", "interest"))}
FROM ({AR_AGING_SUMMARY_SQL})
GROUP BY GROUPING SETS ((party_name, currency_name, settle_org_name, pay_org_name, places),
                        (party_name), ())
HAVING COUNT(*) > 0
"""


def _base_currency_summary_sql() -> str:
    bands = ",\n".join(
        f"       CAST(SUM(CASE WHEN a.band = {i} THEN a.balance END) AS DECIMAL(23,10))"
        f" AS band{i}_balance" for i in range(1, 5))
    return f"""
SELECT pn.name AS party_name, cn.name AS currency_name, bn.name AS base_currency_name,
       so.name AS settle_org_name, po.name AS pay_org_name, COALESCE(c.places, 2) AS places,
       COALESCE(bc.places, 2) AS base_places,
       CAST(SUM(a.balance) AS DECIMAL(23,10)) AS balance,
       CAST(SUM(a.balance_base) AS DECIMAL(23,10)) AS balance_base,
{bands}
FROM ({AR_AGED_ITEMS_SQL}) a
LEFT JOIN display_names pn ON pn.locale = 2052 AND pn.dimension = a.party_type
     AND pn.id = CAST(a.party_id AS VARCHAR)
LEFT JOIN display_names cn ON cn.locale = 2052 AND cn.dimension = 'currency'
     AND cn.id = CAST(a.currency_id AS VARCHAR)
LEFT JOIN display_names bn ON bn.locale = 2052 AND bn.dimension = 'currency'
     AND bn.id = CAST(a.base_currency_id AS VARCHAR)
LEFT JOIN display_names so ON so.locale = 2052 AND so.dimension = 'org'
     AND so.id = CAST(a.settle_org_id AS VARCHAR)
LEFT JOIN display_names po ON po.locale = 2052 AND po.dimension = 'org'
     AND po.id = CAST(a.pay_org_id AS VARCHAR)
LEFT JOIN currencies c ON c.currency_id = a.currency_id
LEFT JOIN currencies bc ON bc.currency_id = a.base_currency_id
GROUP BY ALL
"""


AGING_SUMMARY_BASE_CURRENCY_SQL = _base_currency_summary_sql()

def _numbered_sql(side: str, keep_rank: bool) -> str:
    rank = "a.kind_rank, " if keep_rank else ""
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY pn.name ASC NULLS FIRST, a.bill_date ASC NULLS FIRST,
                                        a.kind_rank, a.bill_id, a.line_id ASC NULLS FIRST)
            AS BIGINT) AS seq,
       a.kind, {rank}a.bill_id, a.line_id, pn.name AS party_name, a.bill_date, a.balance
FROM ({_aged_sql(side)}) a
LEFT JOIN display_names pn ON pn.locale = 2052 AND pn.dimension = a.party_type
     AND pn.id = CAST(a.party_id AS VARCHAR)
"""


NUMBERED_DETAIL_SQL = _numbered_sql("AR", keep_rank=False)
AP_NUMBERED_DETAIL_SQL = _numbered_sql("AP", keep_rank=True)


def _rounded(column: str, places: str) -> str:
    """A money column rounded half away from zero to a per-row number of places (0 to 10)."""
    cases = " ".join(f"WHEN {n} THEN ROUND({column}, {n})" for n in range(11))
    return f"CAST(CASE {places} {cases} ELSE {column} END AS DECIMAL(23,10))"


def _rounding_sql() -> str:
    cols = [_rounded("d.balance", "d.places") + " AS balance",
            _rounded("d.balance_base", "COALESCE(bc.places, 2)") + " AS balance_base"]
    for i in range(1, 5):
        cols += [_rounded(f"d.band{i}_balance", "d.places") + f" AS band{i}_balance",
                 _rounded(f"d.band{i}_balance_base", "COALESCE(bc.places, 2)")
                 + f" AS band{i}_balance_base",
                 f"d.band{i}_rate",
                 _rounded(f"d.band{i}_interest", "d.places") + f" AS band{i}_interest"]
    body = ",\n       ".join(cols)
    return f"""
SELECT d.kind, d.bill_id, d.line_id, d.places, COALESCE(bc.places, 2) AS base_places,
       {body}
FROM ({_detail_sql("AR", extra=", a.base_currency_id")}) d
LEFT JOIN currencies bc ON bc.currency_id = d.base_currency_id
"""


AGING_ROUNDING_SQL = _rounding_sql()


_SCOPE_SQL = f"""
AND settle_org_id IN {SCOPE_ORGS}
AND CAST(settle_org_id AS VARCHAR) IN (SELECT id FROM display_names WHERE dimension = 'org')
AND (kind = 'invoice' OR EXISTS (
      SELECT 1 FROM parties p WHERE p.party_type = b.party_type AND p.party_id = b.party_id
      AND p.party_number >= '{SCOPE_PARTIES[0]}' AND p.party_number <= '{SCOPE_PARTIES[1]}'))
AND account_system_id = 0
AND EXISTS (SELECT 1 FROM parties p WHERE p.party_type = b.party_type
            AND p.party_id = b.party_id AND p.internal_org_id = 0)
"""

AGING_SUMMARY_SCOPED_SQL = f"""
SELECT party_name, currency_name, settle_org_name, pay_org_name, places, balance, balance_base,
       band1_balance, band2_balance, band3_balance, band4_balance
FROM ({_summary_sql("AR", scope=_SCOPE_SQL)})
"""
