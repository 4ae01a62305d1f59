"""Plan shape: the fused controls stay JVM-side, small masters are broadcast,
and reading stored days prunes partitions."""

import os

from pyspark.sql import functions as F

from txnaudit.operators import rules as R
from txnaudit.operators.normalize import normalize, raw_of_dates
from txnaudit.plans.validation import validate_run_dates
from txnaudit.sources.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _inputs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(f"{folder}/raw_transactions.parquet")
    vendors = spark.read.parquet(f"{folder}/vendor_master.parquet")
    ccs = spark.read.parquet(f"{folder}/cost_center_master.parquet")
    return raw, vendors, ccs


def test_fused_suite_is_jvm_side_with_broadcast_masters(spark, data_root):
    raw, vendors, ccs = _inputs(spark, data_root)
    ex = R.validate(normalize(raw), R.builtin_rules(), vendors, ccs)
    plan = _plan(ex)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "BatchEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan
    assert plan.count("BroadcastExchange") >= 2


def test_masters_beyond_the_bound_use_a_shuffle_join(spark, data_root):
    raw, vendors, _ = _inputs(spark, data_root)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        joined = R.attach_membership(normalize(raw), vendors, "vendor_id", "_known",
                                     max_broadcast_keys=0)
        plan = _plan(joined)
        assert "BroadcastExchange" not in plan and "SortMergeJoin" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_stored_days_are_partition_pruned(spark, data_root, scratch):
    raw, vendors, ccs = _inputs(spark, data_root)
    wh = Warehouse(spark, scratch)
    validate_run_dates(wh, raw, vendors, ccs, ["2026-01-05"])
    day = wh.read("validated_transactions").where(F.col("ingested_date") == "2026-01-05")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingested_date" in plan


def test_row_level_controls_scan_once(spark, data_root):
    raw, vendors, ccs = _inputs(spark, data_root)
    typed = normalize(raw)
    flagged = R.flag_rows(typed, [R.required(), R.positive(), R.approval()], vendors, ccs)
    plan = _plan(flagged)
    assert plan.count("FileScan parquet") == 1


def test_days_of_raw_are_filtered_in_the_scan(spark, scratch):
    rows = [(str(k), day) for k, day in enumerate(["2026-04-01", "2026-4-1", " 2026-04-01", "2026-04-02", None])]
    spark.createDataFrame(rows, "transaction_id string, ingested_date string").write.parquet(f"{scratch}/raw")
    found = raw_of_dates(spark.read.parquet(f"{scratch}/raw"), ["2026-04-01"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "In(ingested_date" in plan.split("PushedFilters")[1]
    assert sorted(r.transaction_id for r in found.collect()) == ["0", "1", "2"]


def test_only_candidates_for_recurring_pairs_are_joined(spark, monkeypatch):
    day = "date'2026-01-05'"
    rows = spark.range(1000).selectExpr(f"{day} AS ingested_date", "'V1' AS vendor_id", "string(greatest(id, 2)) AS invoice_id")
    rows = rows.unionByName(spark.sql(f"SELECT {day} AS ingested_date, 'V1' AS vendor_id, string(NULL) AS invoice_id FROM range(2)"))
    columns = ["ingested_date", "vendor_id", "invoice_id"]
    marked = R._with_candidates(rows, R.duplicate_groups(rows), columns, "_may")
    assert 3 <= marked.where("_may").count() < 10
    # with so few bits, most rows share one with the recurring pair
    for bits in (R.FILTER_BITS, 2):
        monkeypatch.setattr(R, "FILTER_BITS", bits)
        flagged = R.attach_duplicate_flag(rows)
        assert flagged.count() == 1002
        assert [r.invoice_id for r in flagged.where(R.DUP_FLAG).collect()] == ["2"] * 3


def test_recurring_pairs_are_counted_once(spark):
    day = "date'2026-01-05'"
    rows = spark.range(1000).selectExpr(f"{day} AS ingested_date", "if(id = 5, NULL, 'V1') AS vendor_id", "string(greatest(id, 2)) AS invoice_id")
    flagged = R.attach_duplicate_flag(rows)
    assert sum(r[R.DUP_FLAG] for r in flagged.collect()) == 3
    ran = _plan(flagged).split("Initial Plan")[0]
    assert "isFinalPlan=true" in ran and ran.count("partial_count(1)") == 1
