"""Scope filters on bills and open items.

Every filter is a ``where`` or a semi join that Catalyst pushes as close to the scan as it can;
none collects rows to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import cut_literal
from ledgerspark.operators.sizing import broadcast_if_small, is_small, join_lookup


def live_bills(bills: DataFrame, include_unapproved: bool = False) -> DataFrame:
    """Not cancelled, and approved; or merely not a draft when unapproved bills are admitted.

    Status letters compare exactly: ``'c'`` or ``'C '`` is not approved.
    """
    approved = F.col("doc_status") == "C"
    if include_unapproved:
        approved = F.col("doc_status") != "Z"
    return bills.where((F.col("cancel_status") == "A") & approved)


def dated_by(bills: DataFrame, as_of: dt.date, column: str = "bill_date") -> DataFrame:
    """Bills dated before the midnight after ``as_of``, so the whole report day counts."""
    return bills.where(F.col(column) < cut_literal(as_of))


def org_ids_as_text(names: DataFrame, ids) -> DataFrame:
    """Ids among ``ids`` that name an organisation in the display names (any locale)."""
    wanted = [str(int(i)) for i in ids]
    return (names.where((F.col("dimension") == "org") & F.col("id").isin(wanted))
            .select(F.col("id").alias("_org_text")).distinct())


def in_orgs(bills: DataFrame, names: DataFrame, ids, column: str = "settle_org_id") -> DataFrame:
    """Bills whose organisation is listed and exists; an empty list keeps every bill.

    The existing organisations are at most ``len(ids)`` rows, so broadcasting them is safe.
    """
    ids = list(ids or [])
    if not ids:
        return bills
    known = F.broadcast(org_ids_as_text(names, ids))
    listed = bills.where(F.col(column).isin(ids))
    return listed.join(known, listed[column].cast("string") == known["_org_text"], "left_semi")


def in_granted_orgs(bills: DataFrame, org_grants: DataFrame | None,
                    column: str = "settle_org_id") -> DataFrame:
    """Bills of organisations the caller is granted; None means no access rules."""
    if org_grants is None:
        return bills
    allowed = broadcast_if_small(org_grants.select(F.col("org_id").alias("_granted")).distinct())
    return bills.join(allowed, bills[column] == allowed["_granted"], "left_semi")


def in_affiliation(bills: DataFrame, affiliations: DataFrame, org_grants: DataFrame | None,
                   affiliation_id: int, root_org: int, column: str = "settle_org_id") -> DataFrame:
    """Bills of organisations under one affiliation root that the caller is also granted.

    ``affiliations`` has (affiliation_id, root_org_id, org_id) and ``org_grants`` (org_id). An
    unknown affiliation or an empty intersection keeps nothing; None means no access rules.
    """
    members = (affiliations.where((F.col("affiliation_id") == affiliation_id)
                                  & (F.col("root_org_id") == root_org))
               .select("org_id"))
    allowed = members if org_grants is None else members.intersect(org_grants.select("org_id"))
    allowed = broadcast_if_small(allowed)
    return bills.join(allowed, bills[column] == allowed["org_id"], "left_semi")


def join_parties(rows: DataFrame, parties: DataFrame, columns: list, how: str = "left") -> DataFrame:
    """``rows`` of bills with ``columns`` of their parties. A party with very many bills is spread over
    tasks, however many parties there are."""
    key = ["party_type", "party_id"]
    return join_lookup(rows, parties.dropDuplicates(key).select(*key, *columns), key, is_small(parties), "bill_id", how)


def with_party_number(bills: DataFrame, parties: DataFrame) -> DataFrame:
    """Adds ``party_number`` from parties matched on both type and id; NULL when unknown."""
    return join_parties(bills, parties, ["party_number"])


def in_party_range(bills: DataFrame, party_type: str | None = None, lo: str | None = None,
                   hi: str | None = None) -> DataFrame:
    """Party type equality and an inclusive range of party numbers, each optional.

    Expects ``party_number`` (see :func:`with_party_number`). Numbers compare by code point.
    With no type given, invoices skip the range test while the other kinds take it.
    """
    cond = F.lit(True)
    if party_type is not None:
        cond = cond & (F.col("party_type") == party_type)
    if lo is not None or hi is not None:
        rng = F.col("party_number").isNotNull()
        if lo is not None:
            rng = rng & (F.col("party_number") >= lo)
        if hi is not None:
            rng = rng & (F.col("party_number") <= hi)
        if party_type is None:
            rng = (F.col("kind") == "invoice") | rng
        cond = cond & rng
    return bills.where(cond)


def in_currency(bills: DataFrame, currency_id: int | None) -> DataFrame:
    """Bills in one currency; no currency keeps all."""
    if currency_id is None:
        return bills
    return bills.where(F.col("currency_id") == currency_id)


def in_department(bills: DataFrame, names: DataFrame, department: str | None,
                  locale: int = 2052) -> DataFrame:
    """Bills whose department's display name equals ``department`` exactly.

    A missing department or name reads as a single space, so ``' '`` selects those.
    """
    if department is None:
        return bills
    dept = broadcast_if_small(
        names.where((F.col("dimension") == "department") & (F.col("locale") == locale))
        .select(F.col("id").alias("_dept_text"), F.col("name").alias("_dept_name")),
        derived_from=(("department names", locale), names))
    joined = bills.join(dept, bills["dept_id"].cast("string") == dept["_dept_text"], "left")
    return (joined.where(F.coalesce(F.col("_dept_name"), F.lit(" ")) == department)
            .drop("_dept_text", "_dept_name"))


def in_settlement_scope(bills: DataFrame, parties: DataFrame, internal: bool = False,
                        external: bool = False, account_system: int | None = None,
                        multi_org: bool = True, keep_org: str | None = None) -> DataFrame:
    """Intercompany scope.

    Internal: the party maps to an organisation (not NULL, not 0) and the bill's accounting
    system is the chosen one or 0. External: the party's organisation and the bill's system are
    both 0. Both flags: either holds. Neither: no filter. Single-organisation mode sets both.
    Unknown parties drop out whenever a flag is on. ``keep_org`` names a column that keeps the
    party's organisation.
    """
    if not multi_org:
        internal = external = True
    if not internal and not external:
        return bills
    joined = join_parties(bills, parties, [F.col("internal_org_id").alias("_party_org")], "inner")
    system = F.col("account_system_id")
    org = F.col("_party_org")
    conds = []
    if internal:
        chosen = system == 0 if account_system is None else system.isin(account_system, 0)
        conds.append(org.isNotNull() & (org != 0) & chosen)
    if external:
        conds.append((org == 0) & (system == 0))
    cond = conds[0] if len(conds) == 1 else (conds[0] | conds[1])
    kept = joined.where(F.coalesce(cond, F.lit(False)))
    return kept.withColumnRenamed("_party_org", keep_org) if keep_org else kept.drop("_party_org")


def permitted_parties(df: DataFrame, party_grants: DataFrame | None) -> DataFrame:
    """Rows whose (party_type, party_id) the caller may see.

    ``None`` means no access rules and keeps everything; an empty grant table keeps nothing.
    """
    if party_grants is None:
        return df
    grants = party_grants.select("party_type", "party_id")
    return df.join(grants, ["party_type", "party_id"], "left_semi")


def outstanding(items: DataFrame) -> DataFrame:
    """Items whose balance in the bill's currency is neither zero nor NULL.

    A base-currency residue alone does not keep an item; negative balances stay.
    """
    return items.where(F.col("balance").isNotNull() & (F.col("balance") != 0))
