"""Tables the jobs write: reruns, other parameters and changed extracts leave the rest right."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.dates import parse_setting_date
from ledgerspark.operators.documents import stale_documents
from ledgerspark.operators.quality import ingest_ledger
from ledgerspark.plans import aging
from ledgerspark.sources.ledger import Ledger, SchemaMismatch, load_ledger, read_extract
from tests.conftest import data_dir


def test_scoped_report_leaves_the_full_one(spark):
    folder = data_dir("sf0.001")
    full = aging.ar_aging_summary(spark, folder)
    rows = full.count()
    assert aging.ar_aging_summary(spark, folder, currency_id=2).count() < rows
    assert full.count() == rows


def test_repaired_rows_leave_quarantine(spark, tmp_path):
    ledger, target = load_ledger(spark, data_dir("odd")), str(tmp_path)
    bills = ledger.table("bills")
    ingest_ledger(ledger, target, tables=["bills"])
    assert spark.read.parquet(f"{target}/quarantine/bills.parquet").count() > 0
    good = spark.read.parquet(f"{target}/clean/bills.parquet").select(*bills.columns).checkpoint()
    repaired = Ledger.from_frames(spark, {"bills": good.where("side = 'AR'")})
    assert ingest_ledger(repaired, target, tables=["bills"]).first().quarantined == 0
    assert spark.read.parquet(f"{target}/quarantine/bills.parquet").count() == 0
    assert spark.read.parquet(f"{target}/clean/bills.parquet").where("side = 'AP'").count() == 0


def test_changed_type_in_a_folder_is_a_mismatch(spark, tmp_path):
    bills = load_ledger(spark, data_dir("sf0.001")).table("contracts")
    path = os.path.join(str(tmp_path), "contracts.parquet")
    bills.write.parquet(path)
    assert read_extract(spark, str(tmp_path), "contracts").count() == bills.count()
    bills.withColumn("party_id", F.col("party_id").cast("string")).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_extract(spark, str(tmp_path), "contracts")


def test_setting_dates_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(parse_setting_date(F.lit("2024-03-10 02:30:00")).cast("string").alias("at")).first()
        assert row.at == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_alert_bounds_reach_the_scan(spark):
    bills = spark.read.parquet(os.path.join(data_dir("sf0.001"), "bills.parquet"))
    plan = stale_documents(bills, now=dt.datetime(2024, 12, 31, 12))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(modified_at" in plan and "LessThan(modified_at" in plan
