"""Decimal money arithmetic that stays exact, and rounding for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(23,10)"
MAX_PLACES = 10


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """Cast back to decimal(23,10): sums and differences widen, and products must not."""
    return _col(c).cast(MONEY_TYPE)


def zero_if_null(c) -> Column:
    return F.coalesce(_col(c), F.lit(0).cast(MONEY_TYPE))


def times_rate_rounded(amount, fx_rate) -> Column:
    """``amount * fx_rate`` rounded half-up to 10 places, as decimal(23,10).

    amount is decimal(23,10) and fx_rate decimal(14,8), so the product is exact in
    decimal(38,18) before the single rounding.
    """
    product = money(amount) * _col(fx_rate).cast("decimal(14,8)")
    return F.round(product, 10).cast(MONEY_TYPE)


def minus_times_rate_rounded(base, amount, fx_rate) -> Column:
    """``base - amount * fx_rate`` rounded half-up to 10 places, with one rounding only.

    The product fits decimal(37,18) exactly and base fits decimal(31,18), so their difference
    is exact in decimal(38,18).
    """
    product = (money(amount) * _col(fx_rate).cast("decimal(14,8)")).cast("decimal(37,18)")
    exact = _col(base).cast("decimal(31,18)") - product
    return F.round(exact, 10).cast(MONEY_TYPE)


def round_half_up_to_places(c, places, default: int = 2) -> Column:
    """Round a money column half away from zero to a per-row number of places (0 to 10).

    Spark's ``round`` takes a constant scale only, so one branch per possible scale is
    chosen by ``places``; the type stays decimal(23,10).
    """
    value = _col(c)
    p = F.coalesce(_col(places), F.lit(default))
    expr = None
    for n in range(MAX_PLACES + 1):
        branch = F.round(value, n).cast(MONEY_TYPE)
        expr = F.when(p == n, branch) if expr is None else expr.when(p == n, branch)
    return expr.otherwise(value.cast(MONEY_TYPE))
