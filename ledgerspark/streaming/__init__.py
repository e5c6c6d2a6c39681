"""The ledger rules applied to extracts that arrive as streams of files.

* :func:`run_current_deliveries` keeps the current delivery table up to date;
* :func:`run_open_balances` keeps matched totals per bill from the settlement log;
* :func:`run_credit_violations` appends credit-check failures as delivery versions arrive.

Each runs a Structured Streaming query with its own checkpoint folder, so a stopped run
restarts where it left off; sinks are keyed upserts or Spark's exactly-once file sink.
"""

__all__ = [
           ]
