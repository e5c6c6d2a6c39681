"""Receivables, payables and contract-credit analytics on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``sources``   read the ledger extracts with declared schemas, clean them and write reports;
* ``functions`` column helpers for dates, money and display rounding;
* ``operators`` filters, balance roll-forwards, open items, aging, enrichment, credit checks,
  document lineage and data-quality checks;
* ``plans``     named jobs that wire a ledger folder through the operators to one report;
* ``streaming`` the same rules applied to tables read as streams.
"""

from ledgerspark.spec import AgingSpec, Band, DEFAULT_BANDS

__all__ = ["AgingSpec", "Band", "DEFAULT_BANDS"]
