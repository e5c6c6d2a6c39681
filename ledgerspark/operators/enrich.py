"""Display names, party numbers and currency places.

Names are looked up by dimension, id as text and locale, exactly and with no fallback to
another locale. The rows of each dimension are counted first (one job per names table): a
lookup under the broadcast bound is broadcast, so the facts are not shuffled by a coarse key
such as an organisation; a larger one (party names can grow with the data) is a shuffle join,
with runtime skew splitting for a party that holds a large share of the rows.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.balances import unique_bills
from ledgerspark.operators.filters import join_parties
from ledgerspark.operators.sizing import BROADCAST_ROWS, broadcast_if_small
from ledgerspark.sources.ledger import origin_of

# Rows per (locale, dimension) of a names table, counted once per table and locale; for an
# extract read from a file, once per unchanged file.
_SIZES: "weakref.WeakKeyDictionary[DataFrame, dict]" = weakref.WeakKeyDictionary()
_SIZES_BY_ORIGIN: dict[tuple, dict] = {}


def dimension_sizes(names: DataFrame, locale: int) -> dict:
    """Rows per dimension at ``locale``, counted in one job; one row per dimension returns.

    Lookups are broadcast by these counts, so a report never shuffles its items by an
    organisation, currency or department id, whatever Spark estimates for a filtered table.
    """
    origin = origin_of(names)
    cached = (_SIZES_BY_ORIGIN.setdefault(origin, {}) if origin is not None
              else _SIZES.setdefault(names, {}))
    if locale not in cached:
        rows = names.where(F.col("locale") == locale).groupBy("dimension").count().collect()
        cached[locale] = {r["dimension"]: r["count"] for r in rows}
    return cached[locale]


def _sized(lookup: DataFrame, rows: int) -> DataFrame:
    """``lookup`` marked for broadcast or, beyond the bound, for a shuffle join, whatever Spark estimates."""
    return F.broadcast(lookup) if rows <= BROADCAST_ROWS else lookup.hint("merge")


def names_of(names: DataFrame, dimension: str, locale: int, id_alias: str,
             name_alias: str) -> DataFrame:
    """The (id text, name) pairs of one dimension at one locale."""
    return (names.where((F.col("dimension") == dimension) & (F.col("locale") == locale))
            .select(F.col("id").alias(id_alias), F.col("name").alias(name_alias)))


def with_name(df: DataFrame, names: DataFrame, dimension: str, id_col: str, out: str,
              locale: int, as_text: bool = True) -> DataFrame:
    """Left-join one display name onto ``df`` by ``id_col``; missing names are NULL."""
    key = f"_{out}_id"
    lookup = _sized(names_of(names, dimension, locale, key, out),
                    dimension_sizes(names, locale).get(dimension, 0))
    left_key = df[id_col].cast("string") if as_text else df[id_col]
    return df.join(lookup, left_key == lookup[key], "left").drop(key)


def with_party(df: DataFrame, parties: DataFrame, names: DataFrame, locale: int = 2052,
               number: bool = True, name: bool = True) -> DataFrame:
    """Adds party_number and internal_org_id (parties on type and id) and party_name.

    The party name is the display name whose dimension is the party type and whose id is the
    party id as text. Unknown parties or names give NULLs.
    """
    out = df
    if number:
        out = join_parties(out, parties, ["party_number", "internal_org_id"])
    if name:
        pn = (names.where(F.col("locale") == locale)
              .select(F.col("dimension").alias("_pn_type"), F.col("id").alias("_pn_id"),
                      F.col("name").alias("party_name")))
        pn = _sized(pn, sum(dimension_sizes(names, locale).values()))
        out = (out.join(pn, (out["party_type"] == pn["_pn_type"])
                        & (out["party_id"].cast("string") == pn["_pn_id"]), "left")
               .drop("_pn_type", "_pn_id"))
    return out


def with_bill_names(df: DataFrame, names: DataFrame, locale: int = 2052) -> DataFrame:
    """Adds names of bill type, department, group, agent and the three organisations.

    A missing department, group, agent or trading organisation name reads ``' '``; a missing
    paying organisation is ``' '`` on payables and NULL on receivables. Sundry bills show
    ``' '`` for department, group, agent and trading organisation.
    """
    out = with_name(df, names, "bill_type", "bill_type_id", "bill_type_name", locale,
                    as_text=False)
    for dimension, id_col, alias in (("department", "dept_id", "dept_name"),
                                     ("group", "group_id", "group_name"),
                                     ("agent", "agent_id", "agent_name"),
                                     ("org", "settle_org_id", "settle_org_name"),
                                     ("org", "pay_org_id", "pay_org_name"),
                                     ("org", "trade_org_id", "trade_org_name")):
        out = with_name(out, names, dimension, id_col, alias, locale)
    blank = F.lit(" ")
    sundry = F.col("kind") == "other"
    for alias in ("dept_name", "group_name", "agent_name", "trade_org_name"):
        out = out.withColumn(alias, F.when(sundry, blank).otherwise(F.coalesce(alias, blank)))
    return out.withColumn(
        "pay_org_name",
        F.when(F.col("side") == "AP", F.coalesce("pay_org_name", blank))
        .otherwise(F.col("pay_org_name")))


def with_currency(df: DataFrame, currencies: DataFrame, names: DataFrame,
                  locale: int = 2052) -> DataFrame:
    """Adds names and decimal places of the bill and base currencies; places default to 2."""
    out = with_name(df, names, "currency", "currency_id", "currency_name", locale)
    out = with_name(out, names, "currency", "base_currency_id", "base_currency_name", locale)
    currencies = broadcast_if_small(currencies)
    places = currencies.select(F.col("currency_id").alias("_cur"), F.col("places").alias("_pl"))
    base = currencies.select(F.col("currency_id").alias("_bcur"),
                             F.col("places").alias("_bpl"))
    out = out.join(places, out["currency_id"] == places["_cur"], "left")
    out = out.join(base, out["base_currency_id"] == base["_bcur"], "left")
    return (out.withColumn("places", F.coalesce(F.col("_pl"), F.lit(2)))
            .withColumn("base_places", F.coalesce(F.col("_bpl"), F.lit(2)))
            .drop("_cur", "_pl", "_bcur", "_bpl"))


def party_enrich(bills: DataFrame, parties: DataFrame, names: DataFrame,
                 locale: int = 2052) -> DataFrame:
    """Each bill once, with party number, intercompany organisation and display name."""
    heads = unique_bills(bills).select("side", "kind", "bill_id", "party_type", "party_id")
    return (with_party(heads, parties, names, locale)
            .select("side", "kind", "bill_id", "party_type", "party_id", "party_number",
                    "internal_org_id", "party_name"))


def bill_names_enrich(bills: DataFrame, names: DataFrame, locale: int = 2052) -> DataFrame:
    """Each bill once, with the display names of its type, staff and organisations."""
    heads = unique_bills(bills).select("side", "kind", "bill_id", "bill_type_id", "dept_id",
                                       "group_id", "agent_id", "settle_org_id", "pay_org_id",
                                       "trade_org_id")
    return (with_bill_names(heads, names, locale)
            .select("side", "kind", "bill_id", "bill_type_name", "dept_name", "group_name",
                    "agent_name", "settle_org_name", "pay_org_name", "trade_org_name"))


def currency_enrich(bills: DataFrame, currencies: DataFrame, names: DataFrame,
                    locale: int = 2052) -> DataFrame:
    """Each bill once, with currency names and places of its bill and base currencies."""
    heads = unique_bills(bills).select("side", "kind", "bill_id", "currency_id",
                                       "base_currency_id")
    return (with_currency(heads, currencies, names, locale)
            .select("side", "kind", "bill_id", "currency_name", "base_currency_name", "places",
                    "base_places"))
