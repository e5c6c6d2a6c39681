"""Named jobs: each reads a ledger folder, runs the operators and returns one report.

Every job takes ``(spark, source)`` first, where ``source`` is the folder holding the ledger
extracts, followed by keyword parameters with the report defaults. Jobs that publish a table
write it below ``target`` (default: a folder under the session's ``spark.checkpoint.dir``)
and return the written table read back.
"""
