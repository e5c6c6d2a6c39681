"""Column helpers and operators on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.dates import age_in_days, hours_crossed, parse_setting_date
from ledgerspark.functions.money import round_half_up_to_places
from ledgerspark.operators import aging as A
from ledgerspark.operators import filters as FL
from ledgerspark.operators import quality as Q
from ledgerspark.sources.ledger import Ledger, SchemaMismatch, check_schema, read_extract
from ledgerspark.sources.schemas import SCHEMAS
from ledgerspark.sources.sinks import write_report
from ledgerspark.spec import Band, validate_bands
from tests.conftest import data_dir

TS = dt.datetime


def test_hours_crossed_counts_hour_boundaries(spark):
    rows = [(TS(2024, 1, 1, 10, 59), TS(2024, 1, 1, 11, 1), 1),
            (TS(2024, 1, 1, 11, 1), TS(2024, 1, 1, 11, 59), 0),
            (TS(2024, 1, 1, 23, 30), TS(2024, 1, 2, 0, 10), 1),
            (TS(2024, 2, 28, 12, 0), TS(2024, 3, 1, 12, 0), 48),
            (None, TS(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, want int")
    for r in df.select(hours_crossed("a", "b").alias("h"), "want").collect():
        assert r.h == r.want


def test_setting_dates_read_two_shapes_only(spark):
    texts = ["2019-07-01", " 2019-07-01 ", "2019-07-01 08:30:00", "2019/7/1", "n/a", "",
             "2019-7-1", "2019-07-01T00:00:00", "2019-13-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_setting_date("t").alias("d")).collect()]
    assert got == [TS(2019, 7, 1), TS(2019, 7, 1), TS(2019, 7, 1, 8, 30), None, None, None,
                   None, None, None]


def test_age_in_days_is_calendar_days(spark):
    df = spark.createDataFrame([(TS(2024, 6, 30, 23, 59),), (TS(2024, 7, 2),), (None,)],
                               "due timestamp_ntz")
    got = [r.a for r in df.select(age_in_days("due", dt.date(2024, 6, 30)).alias("a")).collect()]
    assert got == [0, -2, None]


def test_round_half_up_to_places(spark):
    rows = [(Decimal("2.5000000000"), 0), (Decimal("-2.5000000000"), 0),
            (Decimal("1.0050000000"), 2), (Decimal("1.2345000000"), 3), (None, 2),
            (Decimal("7.1250000000"), None)]
    df = spark.createDataFrame(rows, "v decimal(23,10), p int")
    got = [r.r for r in df.select(round_half_up_to_places("v", "p").alias("r")).collect()]
    assert got == [Decimal(3), Decimal(-3), Decimal("1.01"), Decimal("1.235"), None,
                   Decimal("7.13")]


def test_bands_validate_and_place_ages(spark):
    with pytest.raises(ValueError):
        validate_bands([Band("a", None), Band("b", 30)])
    with pytest.raises(ValueError):
        validate_bands([Band("a", 60), Band("b", 30)])
    with pytest.raises(ValueError):
        Band("a", 30, Decimal("0.123456789012"))
    bands = validate_bands([Band("", 10), Band("a", 30), Band("b", 60), Band("c", None)])
    assert [b.upper for b in bands] == [30, 60, None]
    df = spark.createDataFrame([(-5,), (30,), (31,), (60,), (61,), (10 ** 6,), (None,)],
                               "age int")
    got = [r.b for r in df.select(A.band_of(F.col("age"), bands).alias("b")).collect()]
    assert got == [1, 1, 2, 2, 3, 3, None]
    closed = validate_bands([Band("a", 30), Band("b", 60)])
    got = [r.b for r in df.select(A.band_of(F.col("age"), closed).alias("b")).collect()]
    assert got == [1, 1, 2, 2, None, None, None]


def _bills(spark, rows):
    base = {f.name: None for f in SCHEMAS["bills"].fields}
    full = []
    for r in rows:
        row = dict(base)
        row.update(r)
        full.append(tuple(row[f.name] for f in SCHEMAS["bills"].fields))
    return spark.createDataFrame(full, SCHEMAS["bills"])


def test_live_bills_compare_status_letters_exactly(spark):
    bills = _bills(spark, [
        {"bill_id": 1, "doc_status": "C", "cancel_status": "A"},
        {"bill_id": 2, "doc_status": "c", "cancel_status": "A"},
        {"bill_id": 3, "doc_status": "C ", "cancel_status": "A"},
        {"bill_id": 4, "doc_status": "B", "cancel_status": "A"},
        {"bill_id": 5, "doc_status": "Z", "cancel_status": "A"},
        {"bill_id": 6, "doc_status": "C", "cancel_status": "B"},
        {"bill_id": 7, "doc_status": None, "cancel_status": "A"}])
    assert {r.bill_id for r in FL.live_bills(bills).collect()} == {1}
    assert {r.bill_id for r in FL.live_bills(bills, True).collect()} == {1, 2, 3, 4}


def test_party_range_by_code_point_and_invoice_exemption(spark):
    bills = _bills(spark, [
        {"bill_id": 1, "kind": "invoice", "party_number": None},
        {"bill_id": 2, "kind": "cash", "party_number": "CUST.00000100"},
        {"bill_id": 3, "kind": "cash", "party_number": "cust.00000200"},
        {"bill_id": 4, "kind": "cash", "party_number": " CUST.00000300"},
        {"bill_id": 5, "kind": "cash", "party_number": "CUST.00000999"},
        {"bill_id": 6, "kind": "other", "party_number": None}]
        ).withColumn("party_number", F.lit(None).cast("string"))
    numbers = {1: None, 2: "CUST.00000100", 3: "cust.00000200", 4: " CUST.00000300",
               5: "CUST.00000999", 6: None}
    mapping = spark.createDataFrame(list(numbers.items()), "bill_id bigint, pn string")
    bills = bills.drop("party_number").join(mapping, "bill_id").withColumnRenamed("pn",
                                                                                "party_number")
    kept = FL.in_party_range(bills, None, "CUST.00000100", "CUST.00000999")
    assert {r.bill_id for r in kept.collect()} == {1, 2, 5}
    typed = FL.in_party_range(bills.withColumn("party_type", F.lit("BD_Customer")),
                              "BD_Customer", "CUST.00000100", "CUST.00000999")
    assert {r.bill_id for r in typed.collect()} == {2, 5}


def test_permitted_parties_none_all_empty_nothing(spark):
    bills = _bills(spark, [{"bill_id": 1, "party_type": "BD_Customer", "party_id": 7},
                           {"bill_id": 2, "party_type": "BD_Supplier", "party_id": 7}])
    grants = spark.createDataFrame([("BD_Customer", 7)], "party_type string, party_id bigint")
    empty = spark.createDataFrame([], "party_type string, party_id bigint")
    assert FL.permitted_parties(bills, None).count() == 2
    assert {r.bill_id for r in FL.permitted_parties(bills, grants).collect()} == {1}
    assert FL.permitted_parties(bills, empty).count() == 0


def test_schema_is_checked_on_read(spark, tmp_path):
    good = spark.read.parquet(f"{data_dir('odd')}/currencies.parquet")
    check_schema("currencies", good)
    bad = good.withColumn("places", F.col("places").cast("string"))
    with pytest.raises(SchemaMismatch):
        check_schema("currencies", bad)
    bad.write.parquet(str(tmp_path / "currencies.parquet"))
    with pytest.raises(SchemaMismatch):
        read_extract(spark, str(tmp_path), "currencies")


def test_ingest_writes_clean_and_quarantine_and_reruns_the_same(spark, scratch):
    folder = data_dir("odd")
    ledger = Ledger.from_folder(spark, folder)
    first = {r.table_name: r for r in Q.ingest_ledger(ledger, scratch).collect()}
    # The clean tables open as a ledger folder, checked against the declared schemas.
    clean = Ledger.from_folder(spark, f"{scratch}/clean")
    for name in Q.INGEST_TABLES:
        table = clean.table(name)
        assert table.columns == [f.name for f in SCHEMAS[name].fields]
        assert table.count() == first[name].kept
        assert table.distinct().count() == first[name].kept
    quarantined = spark.read.parquet(f"{scratch}/quarantine/settlements.parquet")
    assert quarantined.count() == first["settlements"].quarantined
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    again = {r.table_name: r for r in Q.ingest_ledger(ledger, scratch).collect()}
    assert again == first
    assert Ledger.from_folder(spark, f"{scratch}/clean").table("bills").count() \
        == first["bills"].kept


def test_write_report_round_trips_to_folders_and_tables(spark, scratch):
    rows = [(1, "AR", Decimal("1.5000000000"), "2024-06-30"),
            (2, "AP", None, "2024-06-30"),
            (3, "AR", Decimal("-2.2500000000"), "2024-07-31")]
    df = spark.createDataFrame(rows, "id bigint, side string, balance decimal(23,10), "
                                     "as_of string")
    folder = write_report(df, f"{scratch}/report")
    assert sorted(folder.collect()) == sorted(df.collect())
    table = write_report(df, "report_round_trip", as_table=True)
    assert sorted(table.collect()) == sorted(df.collect())
    # Rewriting one report date replaces that partition only.
    write_report(df, f"{scratch}/dated", partition_by=["as_of"])
    again = df.where(F.col("as_of") == "2024-07-31").withColumn(
        "balance", F.lit(Decimal("9.0000000000")).cast("decimal(23,10)"))
    stored = write_report(again, f"{scratch}/dated", partition_by=["as_of"])
    got = sorted((r.id, r.balance) for r in stored.collect())
    assert got == [(1, Decimal("1.5000000000")), (2, None), (3, Decimal("9.0000000000"))]


def test_report_cut_does_not_move_with_the_process_time_zone(tmp_path):
    """The cut and the alert clock are naive timestamps; they stay as written when the Python
    process runs in another zone than the session."""
    import os
    import subprocess
    import sys
    import textwrap

    script = tmp_path / "cut.py"
    script.write_text(textwrap.dedent("""
        import datetime as dt
        from pyspark.sql import SparkSession
        from ledgerspark.functions.dates import cut_literal, ntz_literal
        spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
                 .config("spark.sql.session.timeZone", "UTC").getOrCreate())
        row = spark.range(1).select(cut_literal(dt.date(2024, 6, 30)).alias("cut"),
                                    ntz_literal(dt.datetime(2024, 12, 31, 12)).alias("now")).first()
        print(row.cut.isoformat(), row.now.isoformat())
        spark.stop()
    """))
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, TZ="America/New_York", PYTHONPATH=root)
    out = subprocess.run([sys.executable, str(script)], env=env, capture_output=True, text=True,
                         timeout=300)
    assert "2024-07-01T00:00:00 2024-12-31T12:00:00" in out.stdout, out.stderr[-2000:]


def test_lookups_are_broadcast_only_under_their_counted_size(spark):
    from ledgerspark.operators.sizing import broadcast_if_small, is_small

    lookup = spark.range(10).withColumnRenamed("id", "key")
    facts = spark.range(1000).withColumn("key", F.col("id") % 10)
    assert is_small(lookup, max_rows=10) and not is_small(lookup, max_rows=9)
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = facts.join(broadcast_if_small(lookup, max_rows=10), "key")
        large = facts.join(broadcast_if_small(lookup, max_rows=9), "key")
        small_plan = small._jdf.queryExecution().executedPlan().toString()
        large_plan = large._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    assert "BroadcastHashJoin" in small_plan
    assert "BroadcastHashJoin" not in large_plan and "SortMergeJoin" in large_plan
    assert small.count() == large.count() == 1000
