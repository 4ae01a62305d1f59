"""Stored-table behaviour: day replacement, re-runs, inserts and CSV round trips."""

import os

from pyspark.sql import functions as F

from txnaudit.operators.normalize import normalize
from txnaudit.plans import pipelines as P
from txnaudit.plans.validation import validate_run_dates
from txnaudit.schemas import RAW_TRANSACTIONS
from txnaudit.sources.warehouse import Warehouse


def _rows(spark, days):
    rows = []
    for d in days:
        for i in range(3):
            rows.append((f"{d}-{i}", d, "V1", 10.0 + i, "CAD", "CC1", "600100", f"I{i}",
                         "APPROVED", "SAP", f"{d}T01:00:00", d))
    return spark.createDataFrame(rows, RAW_TRANSACTIONS)


def test_replace_days_keeps_other_days_and_clears_empty_ones(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.ensure_tables(["validated_transactions"])
    wh.replace_days("validated_transactions",
                    normalize(_rows(spark, ["2026-01-01", "2026-01-02", "2026-01-03"])))
    fresh = normalize(_rows(spark, ["2026-01-02"])).where(F.col("transaction_id").endswith("-0"))
    for _ in range(2):
        out = wh.replace_days("validated_transactions", fresh, ["2026-01-02", "2026-01-03"])
    assert out["cleared"] == [] or out["cleared"] == ["2026-01-03"]
    counts = {str(r[0]): r[1] for r in
              wh.read("validated_transactions").groupBy("ingested_date").count().collect()}
    assert counts == {"2026-01-01": 3, "2026-01-02": 1}


def test_insert_absent_never_updates_and_is_idempotent(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.ensure_tables(["vendor_master"])
    wh.append("vendor_master", spark.createDataFrame(
        [("V00001", "Existing", "INACTIVE"), (None, "No code", None)],
        "vendor_id string, vendor_name string, status string"))
    first = P.setup_control_tables(wh).where(F.col("kind") == "VENDOR").collect()
    second = P.setup_control_tables(wh).where(F.col("kind") == "VENDOR").collect()
    assert sorted(map(str, first)) == sorted(map(str, second))
    names = {r.code: r.name for r in first if r.code}
    assert names["V00001"] == "Existing" and names["V00004"] == "Vendor Four"
    assert len(first) == 5


def test_feed_merge_takes_earliest_proposal_once(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.ensure_tables(["vendor_master", "cost_center_master"])
    wh.append("vendor_master", spark.createDataFrame(
        [("V1", "Known", "ACTIVE")], "vendor_id string, vendor_name string, status string"))
    feed = spark.createDataFrame(
        [("VENDOR", "V1", "Changed", "ACTIVE", "2026-01-01 00:00:00"),
         ("VENDOR", "V2", "Later", "ACTIVE", "2026-01-03 00:00:00"),
         ("VENDOR", "V2", "Beta", "ACTIVE", "2026-01-02 00:00:00"),
         ("VENDOR", "V2", "Alpha", None, "2026-01-02 00:00:00"),
         ("VENDOR", None, "Nobody", "ACTIVE", "2026-01-01 00:00:00"),
         ("COST_CENTER", "CC7", "Dept", "ACTIVE", "2026-01-01 00:00:00")],
        "record_type string, code string, name string, status string, received_at string"
    ).withColumn("received_at", F.col("received_at").cast("timestamp"))
    inserted = {(r.record_type, r.code): (r.name, r.status)
                for r in P.merge_feed(wh, feed).collect()}
    assert inserted == {("VENDOR", "V2"): ("Alpha", None), ("COST_CENTER", "CC7"): ("Dept", "ACTIVE")}
    assert P.merge_feed(wh, feed).count() == 0
    assert {r.vendor_id: r.vendor_name for r in wh.read("vendor_master").collect()}["V1"] == "Known"


def test_rerun_equals_single_run(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(f"{folder}/raw_transactions.parquet")
    vendors = spark.read.parquet(f"{folder}/vendor_master.parquet")
    ccs = spark.read.parquet(f"{folder}/cost_center_master.parquet")
    once = Warehouse(spark, f"{scratch}/once")
    twice = Warehouse(spark, f"{scratch}/twice")
    days = ["2026-01-05", "2026-03-31", "2026-04-30"]
    validate_run_dates(once, raw, vendors, ccs, days)
    for _ in range(2):
        validate_run_dates(twice, raw, vendors, ccs, days)
    for table in ("validated_transactions", "transaction_exceptions"):
        a = once.read(table).drop("detected_at").collect()
        b = twice.read(table).drop("detected_at").collect()
        assert sorted(map(str, a)) == sorted(map(str, b))
    a = once.read("daily_validation_summary").drop("created_at").collect()
    b = twice.read("daily_validation_summary").drop("created_at").collect()
    assert sorted(map(str, a)) == sorted(map(str, b)) and len(a) == 3


def test_backfill_equals_day_by_day(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(f"{folder}/raw_transactions.parquet")
    vendors = spark.read.parquet(f"{folder}/vendor_master.parquet")
    ccs = spark.read.parquet(f"{folder}/cost_center_master.parquet")
    days = ["2026-01-04", "2026-02-20"]
    raw = raw.where(F.trim("ingested_date").isin(days + ["2026-1-4"]))
    backfill = validate_run_dates(Warehouse(spark, f"{scratch}/all"), raw, vendors, ccs)
    by_day = []
    for d in days:
        by_day += validate_run_dates(Warehouse(spark, f"{scratch}/{d}"), raw, vendors, ccs,
                                     [d]).drop("created_at").collect()
    assert sorted(map(str, backfill.drop("created_at").collect())) == sorted(map(str, by_day))
