"""Every job that SQL can state checked against DuckDB on the sample ledgers.

The ``odd`` ledger holds NULLs, repeats and repeated keys; sf0.01 is a regular sample.
"""

from __future__ import annotations

import pytest

from ledgerspark.plans import  open_items, quality
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("ledger", ["odd", "sf0.01"])
@pytest.mark.parametrize("side", ["AR", "AP"])
def test_open_items_with_unapproved_bills(spark, ledger, side):
    """Admitting unapproved bills nets pending cash off debts and earmarked cash off receipts."""
    folder = data_dir(ledger)
    df = open_items.open_items_ledger(spark, folder, side=side, include_unapproved=True)
    assert_same_rows(df, folder, open_items.OPEN_ITEMS_LEDGER_UNAPPROVED_SQL[side])


FILTERS = ["live_bills", "bills_dated_by", "bills_in_orgs", "bills_in_party_range",
           "bills_in_currency", "bills_in_department", "settlement_scope_internal",
           "settlement_scope_external"]


def test_stale_alert_where_the_window_holds_bills(spark):
    folder = data_dir("sf0.1")
    df = quality.stale_document_alert(spark, folder)
    assert df.count() > 0
    assert_same_rows(df, folder, quality.STALE_DOCUMENT_ALERT_SQL)
