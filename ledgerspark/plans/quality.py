"""Data-quality jobs: ingest with quarantine, dangling references and the approval alert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import documents as D
from ledgerspark.operators import quality as Q
from ledgerspark.operators.balances import unique_bills
from ledgerspark.plans.common import job_target, ledger_of

# Clock the approval alert reads when no ``now`` is given, so reruns agree.
DEFAULT_NOW = dt.datetime(2024, 12, 31, 12, 0, 0)


def ledger_ingest(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Writes clean and quarantined copies of the extracts and returns counts per table."""
    ledger = ledger_of(spark, source)
    counts = Q.ingest_ledger(ledger, target or job_target(spark, "ingest", source))
    return counts.checkpoint(eager=True)


def ledger_orphans(spark: SparkSession, source) -> DataFrame:
    """Counts rows whose references point at no existing row, per table and reference."""
    return Q.ledger_orphans(ledger_of(spark, source))


def stale_document_alert(spark: SparkSession, source, now: dt.datetime | None = DEFAULT_NOW,
                         min_hours: int = 24, max_hours: int = 72,
                         where="doc_status IN ('A', 'B', 'D')") -> DataFrame:
    """Bills last modified between ``min_hours`` and ``max_hours`` hours before ``now``.

    ``where`` is the caller's extra condition (SQL text or a Column), combined by AND.
    """
    # The window is applied to the raw bills and only the matches are freed of copies.
    stale = unique_bills(D.stale_documents(ledger_of(spark, source).bills, now, min_hours,
                                           max_hours, where))
    return stale.select("side", "kind", "bill_id", "bill_no", "doc_status", "modified_at",
                        "hours")


# DuckDB statements for the quality jobs with their default parameters, over the extracts
# registered as views. Tests compare the jobs with them.

LEDGER_ORPHANS_SQL = """
WITH b AS (SELECT DISTINCT side, kind, bill_id FROM bills)
SELECT 'instalments' AS table_name, 'bill_id' AS column_name, COUNT(*) AS orphan_rows
FROM (SELECT DISTINCT * FROM instalments) x
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.kind = 'invoice' AND b.side = x.side
                  AND b.bill_id = x.bill_id)
UNION ALL
SELECT 'cash_lines', 'bill_id', COUNT(*) FROM (SELECT DISTINCT * FROM cash_lines) x
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.side = x.side AND b.kind = x.kind
                  AND b.bill_id = x.bill_id)
UNION ALL
SELECT 'settlements', 'bill_id', COUNT(*) FROM (SELECT DISTINCT * FROM settlements) x
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.side = x.side AND b.kind = x.kind
                  AND b.bill_id = x.bill_id)
UNION ALL
SELECT 'cash_links', 'cash_bill_id', COUNT(*) FROM (SELECT DISTINCT * FROM cash_links) x
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.side = x.side AND b.kind = x.cash_kind
                  AND b.bill_id = x.cash_bill_id)
UNION ALL
SELECT 'cash_links', 'target_bill_id', COUNT(*) FROM (SELECT DISTINCT * FROM cash_links) x
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.side = x.side AND b.kind = x.target_kind
                  AND b.bill_id = x.target_bill_id)
UNION ALL
SELECT 'bills', 'party_id', COUNT(*) FROM (SELECT DISTINCT * FROM bills) x
WHERE NOT EXISTS (SELECT 1 FROM parties p WHERE p.party_type = x.party_type
                  AND p.party_id = x.party_id)
UNION ALL
SELECT 'deliveries', 'contract_id', COUNT(*) FROM (SELECT DISTINCT * FROM deliveries) x
WHERE x.contract_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM contracts c WHERE c.contract_id = x.contract_id)
"""

STALE_DOCUMENT_ALERT_SQL = """
SELECT * FROM (
  SELECT DISTINCT side, kind, bill_id, bill_no, doc_status, modified_at,
         CAST(date_diff('day', CAST(modified_at AS DATE), DATE '2024-12-31') * 24
              + 12 - hour(modified_at) AS BIGINT) AS hours
  FROM bills WHERE doc_status IN ('A', 'B', 'D'))
WHERE hours BETWEEN 24 AND 72
"""

LEDGER_INGEST_SQL = """
WITH b AS (SELECT DISTINCT side, kind, bill_id FROM bills),
t AS (
  SELECT 'bills' AS table_name, (SELECT COUNT(*) FROM bills) AS rows_read,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bills)) AS distinct_rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bills) WHERE amount IS NULL)
           AS quarantined
  UNION ALL
  SELECT 'instalments', (SELECT COUNT(*) FROM instalments),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM instalments)),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM instalments) x
          WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.kind = 'invoice' AND b.side = x.side
                            AND b.bill_id = x.bill_id))
  UNION ALL
  SELECT 'cash_lines', (SELECT COUNT(*) FROM cash_lines),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cash_lines)),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cash_lines) x
          WHERE x.written_off IS NULL
             OR NOT EXISTS (SELECT 1 FROM b WHERE b.side = x.side AND b.kind = x.kind
                            AND b.bill_id = x.bill_id))
  UNION ALL
  SELECT 'settlements', (SELECT COUNT(*) FROM settlements),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM settlements)),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM settlements) x
          WHERE x.amount IS NULL
             OR NOT EXISTS (SELECT 1 FROM b WHERE b.side = x.side AND b.kind = x.kind
                            AND b.bill_id = x.bill_id))
  UNION ALL
  SELECT 'cash_links', (SELECT COUNT(*) FROM cash_links),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cash_links)),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cash_links) x
          WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.side = x.side AND b.kind = x.cash_kind
                            AND b.bill_id = x.cash_bill_id))
  UNION ALL
  SELECT 'deliveries', (SELECT COUNT(*) FROM deliveries),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM deliveries)),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM deliveries) WHERE amount IS NULL))
SELECT table_name, rows_read, rows_read - distinct_rows AS repeats, quarantined,
       distinct_rows - quarantined AS kept
FROM t
"""
