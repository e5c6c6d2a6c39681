"""Approval alert: documents left untouched for a while."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import hours_crossed, ntz_literal


def stale_documents(docs: DataFrame, now: dt.datetime | None = None, min_hours: int = 24,
                    max_hours: int = 72, where=None, modified: str = "modified_at") -> DataFrame:
    """Documents whose hours since modification lie in ``[min_hours, max_hours]``.

    Hours are hour boundaries crossed from the modification time to ``now`` (default: the
    session's local time). The caller's ``where`` (a Column or SQL text) is combined by AND.
    A NULL modification time never matches. Adds ``hours``.
    """
    if now is None:
        now = docs.sparkSession.sql("SELECT CAST(localtimestamp() AS STRING)").first()[0]
        now = dt.datetime.fromisoformat(now)
    hour = now.replace(minute=0, second=0, microsecond=0)
    # The same range as two bounds on the stored column, which a scan can skip files by.
    cond = ((F.col(modified) >= ntz_literal(hour - dt.timedelta(hours=max_hours)))
            & (F.col(modified) < ntz_literal(hour - dt.timedelta(hours=min_hours - 1))))
    out = docs.where(cond).withColumn("hours", hours_crossed(F.col(modified), ntz_literal(now)))
    cond = F.col("hours").between(min_hours, max_hours)
    if where is not None:
        cond = cond & (F.expr(where) if isinstance(where, str) else where)
    return out.where(F.coalesce(cond, F.lit(False)))
