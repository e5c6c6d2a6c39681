"""Declared schemas of the ledger extracts and their keys."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(23, 10)
RATE = T.DecimalType(14, 10)
FX = T.DecimalType(14, 8)
TS = T.TimestampNTZType()
ID = T.LongType()
STR = T.StringType()
INT = T.IntegerType()
BOOL = T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "bills": _schema(
        ("bill_id", ID), ("side", STR), ("kind", STR), ("bill_no", STR), ("bill_type_id", STR),
        ("bill_date", TS), ("due_date", TS), ("party_type", STR), ("party_id", ID),
        ("currency_id", ID), ("base_currency_id", ID), ("fx_rate", FX), ("amount", MONEY),
        ("amount_base", MONEY), ("settle_org_id", ID), ("pay_org_id", ID), ("trade_org_id", ID),
        ("dept_id", ID), ("group_id", ID), ("agent_id", ID), ("account_system_id", ID),
        ("doc_status", STR), ("cancel_status", STR), ("approved_at", TS), ("is_opening", BOOL),
        ("modified_at", TS), ("remark", STR)),
    "instalments": _schema(
        ("line_id", ID), ("side", STR), ("bill_id", ID), ("seq", INT), ("due_date", TS),
        ("amount", MONEY), ("amount_base", MONEY)),
    "cash_lines": _schema(
        ("line_id", ID), ("side", STR), ("kind", STR), ("bill_id", ID), ("purpose_id", ID),
        ("amount", MONEY), ("written_off", MONEY)),
    "settlements": _schema(
        ("match_id", ID), ("log_side", STR), ("side", STR), ("kind", STR), ("bill_id", ID),
        ("line_id", ID), ("report_date", TS), ("source_date", TS), ("amount", MONEY)),
    "cash_links": _schema(
        ("link_id", ID), ("side", STR), ("cash_kind", STR), ("cash_bill_id", ID),
        ("target_kind", STR), ("target_bill_id", ID), ("target_line_id", ID), ("amount", MONEY)),
    "parties": _schema(
        ("party_id", ID), ("party_type", STR), ("party_number", STR), ("internal_org_id", ID),
        ("created_at", TS)),
    "display_names": _schema(("dimension", STR), ("id", STR), ("locale", INT), ("name", STR)),
    "currencies": _schema(("currency_id", ID), ("code", STR), ("places", INT)),
    "purposes": _schema(("purpose_id", ID), ("code", STR), ("party_managed", BOOL)),
    "org_settings": _schema(
        ("org_id", ID), ("category", STR), ("setting_key", STR), ("setting_value", STR)),
    "contracts": _schema(
        ("contract_id", ID), ("contract_no", STR), ("party_id", ID), ("signed_on", TS),
        ("cap", MONEY), ("credit_flag", STR)),
    "deliveries": _schema(
        ("delivery_id", ID), ("delivery_no", STR), ("contract_id", ID), ("doc_status", STR),
        ("amount", MONEY), ("bill_date", TS), ("modified_at", TS)),
}

# Columns that identify a row. Rows equal in their key are copies of one another, so
# dropping duplicates on the key is the same as dropping exact repeats.
KEYS: dict[str, tuple[str, ...]] = {
    "bills": ("side", "kind", "bill_id"),
    "instalments": ("side", "line_id"),
    "cash_lines": ("side", "kind", "line_id"),
    "settlements": ("log_side", "match_id"),
    "cash_links": ("side", "link_id"),
    "parties": ("party_type", "party_id"),
    "display_names": ("dimension", "id", "locale"),
    "currencies": ("currency_id",),
    "purposes": ("purpose_id",),
    "org_settings": ("org_id", "category", "setting_key"),
    "contracts": ("contract_id",),
    "deliveries": ("delivery_id", "modified_at"),
}

LEDGER_TABLES = tuple(SCHEMAS)

# Which line was made from which, and who may see what: read by some reports, not ingested.
SCHEMAS |= {
    "line_links": _schema(
        ("link_id", ID), ("source_type", STR), ("source_line_id", ID), ("target_type", STR),
        ("target_line_id", ID), ("contract_id", ID), ("delivery_id", ID)),
    "party_grants": _schema(("user_id", ID), ("party_type", STR), ("party_id", ID)),
    "org_grants": _schema(("user_id", ID), ("org_id", ID)),
    "affiliations": _schema(("affiliation_id", ID), ("root_org_id", ID), ("org_id", ID)),
}
KEYS |= {"line_links": ("link_id",), "party_grants": ("user_id", "party_type", "party_id"),
         "org_grants": ("user_id", "org_id"),
         "affiliations": ("affiliation_id", "root_org_id", "org_id")}
