"""Date and time columns: the report cut, ages in days and hours crossed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime) -> Column:
    """A naive timestamp as a timestamp_ntz literal, exactly as written.

    Built from text: a Python datetime literal would pass through the Python process's and the
    session's time zones and move by their difference.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def cut_literal(as_of: dt.date) -> Column:
    """Midnight after ``as_of`` as a timestamp_ntz literal; the whole last day lies before it."""
    return ntz_literal(dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time()))


def before_cut(col, as_of: dt.date) -> Column:
    """``col < midnight after as_of``; comparing the raw column lets Parquet skip row groups."""
    return F.col(col) < cut_literal(as_of) if isinstance(col, str) else col < cut_literal(as_of)


def as_of_literal(as_of) -> Column:
    return F.lit(as_of).cast("date")


def age_in_days(basis_date, as_of) -> Column:
    """Calendar days from the basis date's day to ``as_of``; negative when not yet reached.

    ``as_of`` is a date or a date column.
    """
    basis = F.col(basis_date) if isinstance(basis_date, str) else basis_date
    target = as_of if isinstance(as_of, Column) else as_of_literal(as_of)
    return F.datediff(target, F.to_date(basis))


def hours_crossed(start, end) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``: 10:59 to 11:01 is one hour.

    Whole days between the two dates times 24, plus the hour of ``end`` minus the hour of
    ``start``. Both are naive timestamps, so no time zone shifts the count.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.datediff(F.to_date(e), F.to_date(s)).cast("bigint") * 24
            + F.hour(e).cast("bigint") - F.hour(s).cast("bigint"))


def parse_setting_date(text) -> Column:
    """Read a setting as ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` once surrounding white space
    (spaces, tabs, line breaks) is trimmed; any other text gives NULL."""
    raw = F.col(text) if isinstance(text, str) else text
    value = F.regexp_replace(raw, r"^\s+|\s+$", "")
    # The whole text must have one of the two shapes: a shorter one such as 2019/7/1 stays NULL.
    shaped = value.rlike(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$")
    return F.when(shaped, value.try_cast("timestamp_ntz"))
