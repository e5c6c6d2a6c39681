"""Shared plumbing for the jobs: report dates, the ledger handle and table publication."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.session import job_dir
from ledgerspark.sources.ledger import Ledger, load_ledger
from ledgerspark.sources.sinks import write_report
from ledgerspark.sources.tables import source_tag
from ledgerspark.spec import validate_bands

# Report date the jobs use when the caller gives none.
DEFAULT_AS_OF = dt.date(2024, 6, 30)


def as_date(value) -> dt.date:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ledger_of(spark: SparkSession, source) -> Ledger:
    """``source`` is a folder of extracts or an already opened :class:`Ledger`."""
    if isinstance(source, Ledger):
        return source
    return load_ledger(spark, source)


def job_target(spark: SparkSession, name: str, source) -> str:
    """Default folder of a job's table: under the shared folder, per job and input folder."""
    return job_dir(spark, f"{name}-{source_tag(source)}")


def bands_tag(bands) -> str:
    """What the default folder of a table by age band is named after, so that other bands get another."""
    return "".join(f"-{'open' if band.upper is None else band.upper}" for band in validate_bands(bands))


def publish(df: DataFrame, spark: SparkSession, name: str, target: str | None = None,
            partition: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Writes ``df`` as a table and returns the table read back.

    ``partition`` names a sub-folder such as ``as_of=2024-06-30``: a rerun for the same
    partition of a given ``target`` replaces only it. Without a target each run gets a folder
    of its own, so runs with other parameters and results still in use stay whole. Reading the
    written files back gives callers a short plan with no dependence on the inputs.
    """
    base = target or job_dir(spark, os.path.join(name, f"run-{uuid.uuid4().hex}"))
    path = os.path.join(base, partition) if partition else base
    return write_report(df, path, fmt=fmt)
