"""Aging: ages and bands of open items, detail and summary reports, totals, rounding, numbering.

Bands are one ``when`` chain over the age, so the plan has the same joins however many bands a
scheme has. The summary sums by ids first, on the map side of the shuffle, and only then looks
up names on the already small result, grouping a second time because names can merge.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import age_in_days
from ledgerspark.functions.money import money, round_half_up_to_places
from ledgerspark.operators import enrich as E
from ledgerspark.operators import filters as FL
from ledgerspark.operators.open_items import open_items
from ledgerspark.operators.sizing import broadcast_if_small
from ledgerspark.session import shared_dir
from ledgerspark.spec import AgingSpec, Band, validate_bands

RATE_TYPE = "decimal(14,10)"


def rate_literal(band: Band) -> Column:
    return F.lit(band.rate).cast(RATE_TYPE)


def band_of(age: Column, bands) -> Column:
    """1-based band number: the first band whose upper bound the age does not exceed.

    The first band takes every age up to its bound, items not yet due included; an open last
    band takes the rest. With a closed last band older items get NULL, as does a NULL age.
    """
    expr = F.when(age.isNull(), F.lit(None).cast("int"))
    for i, band in enumerate(bands, start=1):
        cond = F.lit(True) if band.upper is None else age <= band.upper
        expr = expr.when(cond, F.lit(i))
    return expr


def age_items(items: DataFrame, as_of: dt.date, basis: str = "due", bands=None) -> DataFrame:
    """Adds ``age_days`` (calendar days from the basis date to ``as_of``) and ``band``."""
    from ledgerspark.spec import DEFAULT_BANDS
    bands = validate_bands(bands or DEFAULT_BANDS)
    basis_col = "due_date" if basis == "due" else "bill_date"
    aged = items.withColumn("age_days", age_in_days(basis_col, as_of))
    return aged.withColumn("band", band_of(F.col("age_days"), bands))


def band_spans(due: Column, lo: Column, hi: Column, older_than, bands) -> Column:
    """The time from ``lo`` to ``hi`` split where an item due on ``due`` changes its band.

    Time is a number (of a day, or a month) and ``older_than(days)`` the first at which the item is
    older than ``days``. As ages only grow, there is at most one span per band and, after a closed
    last band, one without; without a due date the whole time has no band. An array of structs
    (band, a, b), inclusive; spans with a > b are empty.
    """
    no_band = F.lit(None).cast("int")
    spans, start = [], lo
    for i, band in enumerate(validate_bands(bands), start=1):
        ends = None if band.upper is None else older_than(band.upper)
        spans.append(F.struct(F.lit(i).alias("band"), start.alias("a"),
                              (hi if ends is None else F.least(hi, ends - 1)).alias("b")))
        start = None if ends is None else F.greatest(lo, ends)
    if start is not None:
        spans.append(F.struct(no_band.alias("band"), start.alias("a"), hi.alias("b")))
    return F.when(due.isNotNull(), F.array(*spans)).otherwise(
        F.array(F.struct(no_band.alias("band"), lo.alias("a"), hi.alias("b"))))


def band_rate(bands) -> Column:
    """The rate of the row's band, NULL when the band is NULL."""
    expr = None
    for i, band in enumerate(bands, start=1):
        cond = F.col("band") == i
        expr = (F.when(cond, rate_literal(band)) if expr is None
                else expr.when(cond, rate_literal(band)))
    return expr


def band_interest(aged: DataFrame, bands) -> DataFrame:
    """Adds ``rate`` and ``interest`` = rate * balance: flat, no day count or compounding."""
    bands = validate_bands(bands)
    with_rate = aged.withColumn("rate", band_rate(bands))
    return with_rate.withColumn("interest", money(F.col("rate") * F.col("balance")))


def band_columns(df: DataFrame, bands) -> DataFrame:
    """Places each row's balances under its band; every band also shows rate and interest."""
    cols = []
    for i, band in enumerate(bands, start=1):
        hit = F.col("band") == i
        cols += [F.when(hit, F.col("balance")).alias(f"band{i}_balance"),
                 F.when(hit, F.col("balance_base")).alias(f"band{i}_balance_base"),
                 rate_literal(band).alias(f"band{i}_rate"),
                 money(rate_literal(band) * F.when(hit, F.col("balance")))
                 .alias(f"band{i}_interest")]
    return df.select("*", *cols)


def band_names(bands, parts=("balance", "balance_base", "rate", "interest")) -> list[str]:
    return [f"band{i}_{p}" for i in range(1, len(bands) + 1) for p in parts]


def scoped_bills(ledger, spec: AgingSpec, side) -> DataFrame:
    """The bills a report may use: organisation, party, currency, department and intercompany
    scope. Filters that are not set cost nothing."""
    bills = ledger.bills
    if spec.settle_orgs:
        bills = FL.in_orgs(bills, ledger.display_names, spec.settle_orgs)
    if spec.party_type is not None or spec.party_from is not None or spec.party_to is not None:
        bills = FL.in_party_range(FL.with_party_number(bills, ledger.parties), spec.party_type,
                                  spec.party_from, spec.party_to).drop("party_number")
    if spec.affiliation is not None:
        bills = FL.in_affiliation(bills, ledger.affiliations, spec.org_grants, *spec.affiliation)
    else:
        bills = FL.in_granted_orgs(bills, spec.org_grants)
    bills = FL.permitted_parties(bills, spec.party_grants)
    bills = FL.in_currency(bills, spec.currency_id)
    if spec.department is not None and side == "AR":
        bills = FL.in_department(bills, ledger.display_names, spec.department, spec.locale)
    if spec.internal or spec.external or not spec.multi_org:
        bills = FL.in_settlement_scope(bills, ledger.parties, spec.internal, spec.external,
                                       spec.account_system, spec.multi_org)
    return bills


def _apply_where(df: DataFrame, where) -> DataFrame:
    if where is None:
        return df
    cond = F.expr(where) if isinstance(where, str) else where
    # A NULL outcome removes the row, as in SQL.
    return df.where(F.coalesce(cond, F.lit(False)))


def outstanding_items(ledger, side, spec: AgingSpec, bills: DataFrame | None = None) -> DataFrame:
    """Open items of ``side`` whose bill-currency balance is neither zero nor NULL."""
    items = open_items(ledger, side, spec.as_of, spec.include_unapproved, bills=bills)
    return FL.outstanding(items)


def aged_items(ledger, side, spec: AgingSpec, scoped: bool = True) -> DataFrame:
    bills = scoped_bills(ledger, spec, side) if scoped else None
    items = outstanding_items(ledger, side, spec, bills)
    return age_items(items, spec.as_of, spec.basis, spec.bands)


DETAIL_NAMES = ["bill_type_name", "party_name", "currency_name", "base_currency_name",
                "places", "base_places", "settle_org_name", "pay_org_name", "trade_org_name",
                "dept_name", "group_name", "agent_name"]


def aging_detail(ledger, spec: AgingSpec, side: str = "AR") -> DataFrame:
    """One row per open item with its names, age, and its balances under its band.

    The caller's ``spec.where`` applies to the items before aging. Columns: side, kind,
    kind_rank, bill_id, line_id, bill_no, bill_date, due_date, the names, age_days, band,
    balance, balance_base and four columns per band.
    """
    items = _apply_where(aged_items(ledger, side, spec), spec.where)
    named = E.with_party(items, ledger.parties, ledger.display_names, spec.locale, number=False)
    named = E.with_currency(named, ledger.currencies, ledger.display_names, spec.locale)
    named = E.with_bill_names(named, ledger.display_names, spec.locale)
    base = named.select("side", "kind", "kind_rank", "bill_id", "line_id", "bill_no",
                        "bill_date", "due_date", "party_type", "party_id", "settle_org_id",
                        *DETAIL_NAMES, "age_days", "band", "balance", "balance_base")
    return band_columns(base, spec.bands)


SUMMARY_KEYS = ["party_name", "currency_name", "settle_org_name", "pay_org_name", "places"]


def _band_sums(bands, prefix: str = "") -> list[Column]:
    aggs = []
    for i in range(1, len(bands) + 1):
        if prefix:
            aggs += [money(F.sum(f"band{i}_balance")).alias(f"band{i}_balance"),
                     money(F.sum(f"band{i}_balance_base")).alias(f"band{i}_balance_base")]
        else:
            hit = F.col("band") == i
            aggs += [money(F.sum(F.when(hit, F.col("balance")))).alias(f"band{i}_balance"),
                     money(F.sum(F.when(hit, F.col("balance_base"))))
                     .alias(f"band{i}_balance_base")]
    return aggs


def aging_summary(ledger, spec: AgingSpec, side: str = "AR") -> DataFrame:
    """Total and per-band balances per party, currency and organisation names, with interest.

    Groups by names, so namesakes merge and NULL names group together. An empty band has NULL
    balances and interest but always shows its rate. ``spec.where`` applies to the groups
    after summing. With ``spec.by_base_currency`` the base currency name and places are keys.
    """
    items = aged_items(ledger, side, spec)
    id_keys = ["party_type", "party_id", "currency_id", "settle_org_id", "pay_org_id"]
    if spec.by_base_currency:
        id_keys.append("base_currency_id")
    partial = items.groupBy(*id_keys).agg(
        money(F.sum("balance")).alias("balance"),
        money(F.sum("balance_base")).alias("balance_base"),
        F.count(F.lit(1)).alias("items"),
        *_band_sums(spec.bands))
    if not spec.by_base_currency:
        partial = partial.withColumn("base_currency_id", F.lit(None).cast("bigint"))
    named = E.with_party(partial, ledger.parties, ledger.display_names, spec.locale,
                         number=False)
    named = E.with_currency(named, ledger.currencies, ledger.display_names, spec.locale)
    named = E.with_name(named, ledger.display_names, "org", "settle_org_id", "settle_org_name",
                        spec.locale)
    named = E.with_name(named, ledger.display_names, "org", "pay_org_id", "pay_org_name",
                        spec.locale)
    keys = list(SUMMARY_KEYS)
    if spec.by_base_currency:
        keys = ["party_name", "currency_name", "base_currency_name", "settle_org_name",
                "pay_org_name", "places", "base_places"]
    grouped = named.groupBy(*keys).agg(
        money(F.sum("balance")).alias("balance"),
        money(F.sum("balance_base")).alias("balance_base"),
        F.sum("items").alias("items"),
        *_band_sums(spec.bands, prefix="band"))
    cols = [F.col(k) for k in keys] + [F.col("balance"), F.col("balance_base")]
    for i, band in enumerate(spec.bands, start=1):
        cols += [F.col(f"band{i}_balance"), F.col(f"band{i}_balance_base"),
                 rate_literal(band).alias(f"band{i}_rate"),
                 money(rate_literal(band) * F.col(f"band{i}_balance")).alias(f"band{i}_interest")]
    report = grouped.select(*cols)
    return _apply_where(report, spec.where)


def with_totals(report: DataFrame, keys, by=("party_name",), interest: bool = True,
                bands=None) -> DataFrame:
    """Adds subtotals over ``by`` and a grand total to a summary.

    ``level`` is 0 for report rows, 1 for subtotals (other keys NULL) and 2 for the grand total.
    Balances are summed; interest only when ``interest``; rates never. A NULL ``by`` value forms
    its own subtotal. Built as one aggregation over grouping sets, so the report is read once.
    """
    keys = list(keys)
    by = list(by)
    rest = [k for k in keys if k not in by]
    n_bands = len(bands) if bands is not None else len(
        [c for c in report.columns if c.startswith("band") and c.endswith("_balance")])
    measures = ["balance", "balance_base"]
    for i in range(1, n_bands + 1):
        measures.append(f"band{i}_balance")
        if interest:
            measures.append(f"band{i}_interest")
    # Spark's rollup over (by..., rest...) yields every prefix; the three levels kept here are
    # the full key, the `by` prefix and the empty set. A marker column makes each report row its
    # own group, so duplicate key tuples (none in a summary) would still stay separate.
    rolled = (report.rollup(*by, F.struct(*rest).alias("_rest"))
              .agg(*[money(F.sum(m)).alias(m) for m in measures],
                   F.grouping_id().alias("_gid")))
    n_by = len(by)
    full_gid, by_gid, grand_gid = 0, 1, (1 << (n_by + 1)) - 1
    kept = rolled.where(F.col("_gid").isin(full_gid, by_gid, grand_gid))
    level = (F.when(F.col("_gid") == full_gid, 0).when(F.col("_gid") == by_gid, 1)
             .otherwise(2))
    out = kept.select(level.alias("level"), *by,
                      *[F.col(f"_rest.{k}").alias(k) for k in rest], *measures)
    return out.select("level", *keys, *measures)


def round_to_currency(report: DataFrame, bands, places: str = "places",
                      base_places: str = "base_places") -> DataFrame:
    """Rounds money half away from zero to each row's currency places, for display.

    Balances and interest use ``places``; base balances use ``base_places``. Rates are never
    rounded; NULLs stay NULL; types do not change.
    """
    out = report
    to_places = ["balance"] + [f"band{i}_{p}" for i in range(1, len(bands) + 1)
                               for p in ("balance", "interest")]
    to_base = ["balance_base"] + [f"band{i}_balance_base" for i in range(1, len(bands) + 1)]
    for c in to_places:
        if c in out.columns:
            out = out.withColumn(c, round_half_up_to_places(c, F.col(places)))
    for c in to_base:
        if c in out.columns:
            out = out.withColumn(c, round_half_up_to_places(c, F.col(base_places)))
    return out


def number_rows(df: DataFrame, order_by, seq: str = "seq", by=(),
                totals: dict[str, str] | None = None) -> DataFrame:
    """Numbers rows 1, 2, 3 ... in the given order, without moving all rows to one task.

    With ``by``, each group of these columns (never NULL) is numbered for itself, and however
    many rows one group has, they are spread over tasks. ``totals`` (new column: money column)
    adds running sums in the same order.

    The rows are range-partitioned and sorted, tagged with their position, and checkpointed to
    the session's checkpoint folder so the order is fixed. One row per partition and group gives
    what lies before it. ``order_by`` must be a total order for the numbering to be repeatable.
    """
    by, totals = list(by), totals or {}
    shared_dir(df.sparkSession)
    fixed = (df.orderBy(*by, *order_by).withColumn("_mid", F.monotonically_increasing_id())
             .checkpoint(eager=True).withColumn("_part", F.shiftright("_mid", 33)))
    sums = {f"_before_{new}": F.sum(old) for new, old in totals.items()}
    parts = fixed.groupBy("_part", *by).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_before"),
        *[total.alias(name) for name, total in sums.items()])
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", *by, "_first", *[
        F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ["_before", *sums]])
    # Without groups there is one row per partition, safe to broadcast uncounted.
    offsets = broadcast_if_small(offsets) if by else F.broadcast(offsets)
    here = (Window.partitionBy("_part", *by).orderBy("_mid")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for new, old in totals.items():
        fixed = fixed.withColumn(new, F.coalesce(F.sum(old).over(here), F.lit(0)))
    out = fixed.join(offsets, ["_part", *by])
    for new in totals:
        out = out.withColumn(new, money(F.col(new) + F.col(f"_before_{new}")))
    place = F.col("_before") + F.col("_mid") - F.col("_first") + 1
    return out.withColumn(seq, place.cast("bigint")).drop("_mid", "_part", "_first", "_before", *sums)


def union_all(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
