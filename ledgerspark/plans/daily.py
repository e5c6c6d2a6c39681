"""The aging of every party kept from day to day."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators.daily_aging import advance
from ledgerspark.plans.common import bands_tag, job_target, ledger_of
from ledgerspark.plans.history import _banded_items_sql
from ledgerspark.sources.tables import complete_parts
from ledgerspark.spec import DEFAULT_BANDS


def aging_daily_changes(spark: SparkSession, source, target: str | None = None, first: dt.date = dt.date(2019, 1, 1),
                        last: dt.date = dt.date(2024, 12, 31), bands=DEFAULT_BANDS) -> DataFrame:
    """Every party's balance by age band on each day from ``first`` to ``last`` on which it changed.

    An account's latest row on or before a day is its aging on that day. The changes are a table at
    ``target``, which has one writer. A call with a later ``last`` reads only bills and matches dated
    after the last day written and adds the days since; days already written stay as they are, also
    where bills dated by then are approved or matched later.
    """
    target = target or job_target(spark, f"aging_daily_changes-{first}{bands_tag(bands)}", source)
    parts = complete_parts(spark, target, "state")
    after = dt.date.fromisoformat(parts[-1][:10]) if parts else None
    if after is None or after < last:
        state = spark.read.parquet(f"{target}/{parts[-1]}/state") if parts else None
        changes, state = advance(ledger_of(spark, source), state, after, first, last, bands)
        parts.append(f"{last}-{uuid.uuid4().hex}")
        changes.write.parquet(f"{target}/{parts[-1]}/changes")
        state.write.parquet(f"{target}/{parts[-1]}/state")
    changes = spark.read.parquet(*[f"{target}/{part}/changes" for part in parts])
    return changes.where(changes["changed_on"] <= last)


# The same in DuckDB SQL over the extracts registered as views: the aging of both ledgers on every
# day, compared with that of the day before. Tests compare the job with it.

_BAND_SUMS_SQL = ", ".join(f"COALESCE(SUM(balance) FILTER ({test}), 0) AS b{i}" for i, test in enumerate(
    ["band = 1", "band = 2", "band = 3", "band = 4", "band IS NULL"]))

AGING_DAILY_CHANGES_SQL = f"""{_banded_items_sql("2019-01-01", "DAY")},
sums AS (SELECT side, party_type, party_id, currency_id, as_of, {_BAND_SUMS_SQL} FROM banded GROUP BY ALL),
both_days AS (
  SELECT *, 0 AS p0, 0 AS p1, 0 AS p2, 0 AS p3, 0 AS p4 FROM sums UNION ALL
  SELECT side, party_type, party_id, currency_id, CAST(as_of + INTERVAL 1 DAY AS DATE), 0, 0, 0, 0, 0, b0, b1, b2, b3, b4
  FROM sums)
SELECT side, party_type, party_id, currency_id, as_of AS changed_on, SUM(b0) AS band1_balance, SUM(b1) AS band2_balance,
       SUM(b2) AS band3_balance, SUM(b3) AS band4_balance, SUM(b4) AS undated_balance
FROM both_days WHERE as_of <= DATE '2024-12-31' GROUP BY side, party_type, party_id, currency_id, as_of
HAVING SUM(b0) <> SUM(p0) OR SUM(b1) <> SUM(p1) OR SUM(b2) <> SUM(p2) OR SUM(b3) <> SUM(p3) OR SUM(b4) <> SUM(p4)
"""
