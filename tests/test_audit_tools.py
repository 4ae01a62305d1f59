"""Audit samples, planted faults, full-query controls, master merges and repairs."""

import math
import os

import pytest
from pyspark.sql import functions as F

from txnaudit.operators import rules as R
from txnaudit.operators.normalize import normalize
from txnaudit.operators.sampling import monetary_unit_sample
from txnaudit.operators.synthetic import FAULTS
from txnaudit.plans import pipelines as P
from txnaudit.plans import query_controls as QC
from txnaudit.plans import queries as Q
from txnaudit.plans import repairs
from txnaudit.schemas import RAW_TRANSACTIONS
from txnaudit.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return Q.Inputs(spark, os.path.join(data_root, "sf0.001"))


def _validated(spark, inputs, scratch):
    wh = Warehouse(spark, scratch)
    wh.ensure_tables()
    P.load_masters(wh, inputs.vendors, inputs.cost_centers)
    P.run_validation(wh, inputs.raw, inputs.vendors, inputs.cost_centers, None, None)
    return wh


def test_sample_follows_amounts_and_ignores_input_order(inputs):
    typed = inputs.typed.unionAll(inputs.typed)
    sample = sorted(map(tuple, monetary_unit_sample(typed, 100, 3).collect()), key=str)
    shuffled = typed.repartition(5, "invoice_id").orderBy(F.desc("amount"))
    assert sample == sorted(map(tuple, monetary_unit_sample(shuffled, 100, 3).collect()), key=str)
    amounts = [float(r[0]) for r in typed.where("amount > 0").select("amount").collect()]
    chances = [min(1.0, a * 100 / sum(amounts)) for a in amounts]
    assert abs(len(sample) - sum(chances)) <= 5 * math.sqrt(sum(p * (1 - p) for p in chances)) + 1
    assert monetary_unit_sample(typed.where("false")).count() == 0


def test_controls_catch_the_faults_meant_for_them(spark, data_root):
    rows = Q.control_effectiveness_test(spark, os.path.join(data_root, "sf0.001")).collect()
    planted = {r.fault: r.planted for r in rows}
    caught = {(r.fault, r.rule_name): r.caught for r in rows if r.caught}
    assert len(rows) == 48 and set(planted) == {*FAULTS, "none"}
    for fault, rule in (("missing_vendor", R.REQUIRED_FIELDS), ("missing_invoice", R.REQUIRED_FIELDS),
                        ("negative_amount", R.POSITIVE_AMOUNT), ("bad_cost_center", R.VALID_COST_CENTER)):
        assert caught.pop((fault, rule[0])) == planted[fault] > 0
    assert set(caught) <= {("duplicate_invoice", "DUPLICATE_INVOICE"), ("missing_approval", "APPROVAL_REQUIRED")}


def test_query_controls_log_exceptions_and_report_those_that_cannot_run(spark, inputs, scratch):
    wh = _validated(spark, inputs, scratch)
    before = wh.read("transaction_exceptions").count()
    daily = QC.QueryControl("OF_DAY", "LOW", "One day's rows",
                            "SELECT * FROM {transactions} WHERE ingested_date = date(:run_date)")
    broken = QC.QueryControl("BROKEN", "LOW", "", "SELECT nothing FROM {transactions}")
    failed = QC.log_query_exceptions(wh, [QC.VENDOR_DAY_TOTAL, broken, QC.INACTIVE_COST_CENTER, daily],
                                     ["2026-01-05", "2026-02-14"], 500, R.run_timestamp())
    assert list(failed) == ["BROKEN"]
    rows = inputs.typed.where("ingested_date in (date'2026-01-05', date'2026-02-14')").toPandas()
    paid = rows[(rows.amount > 0) & rows.vendor_id.notna()]
    totals = paid.groupby(["ingested_date", "vendor_id"]).amount.transform("sum")
    inactive = {r.cost_center for r in inputs.cost_centers.where("status = 'INACTIVE'").collect()} - {None}
    expected = {"VENDOR_DAY_TOTAL": int((totals >= 5000).sum()), "OF_DAY": len(rows),
                "INACTIVE_COST_CENTER": int(rows.cost_center.isin(inactive).sum())}
    log = wh.read("transaction_exceptions")
    counts = {r.rule_name: r["count"] for r in log.groupBy("rule_name").count().collect()}
    assert {k: counts.get(k, 0) for k in expected} == expected
    assert log.count() == before + sum(expected.values())


def test_merge_resolves_master_exceptions_and_only_once(spark, inputs, scratch):
    wh = _validated(spark, inputs, scratch)
    feed = inputs.table("master_feed").unionByName(spark.createDataFrame(
        [("VENDOR", r[0], "Made up for the test", "ACTIVE") for r in
         wh.read("transaction_exceptions").where("rule_name = 'VALID_VENDOR'").select("vendor_id").distinct().collect()],
        "record_type string, code string, name string, status string").withColumn("received_at", F.current_timestamp()))
    report = repairs.revalidate_after_merge(wh, feed).toPandas()
    log = wh.read("transaction_exceptions")
    assert report.vendor_resolved.sum() > 0 and log.where("rule_name = 'VALID_VENDOR'").count() == 0
    assert (report.flagged_after <= report.flagged_before).all()
    masters = wh.read("vendor_master"), wh.read("cost_center_master")
    assert repairs.broken_days(wh, inputs.raw, *masters).count() == 0
    again = repairs.revalidate_after_merge(wh, feed).toPandas()
    assert again.vendor_resolved.sum() == again.cost_center_resolved.sum() == 0


def test_repair_finds_damaged_days_and_mends_them(spark, inputs, scratch):
    wh = _validated(spark, inputs, scratch)
    days = sorted(str(r[0]) for r in normalize(inputs.raw).select("ingested_date").distinct().collect())[:3]
    for table, day in zip(("validated_transactions", "transaction_exceptions", "daily_validation_summary"), days):
        wh.replace_days(table, wh.read(table).where("false"), [day])
    masters = inputs.vendors, inputs.cost_centers
    found = {str(r.run_date): r for r in repairs.repair_broken_days(wh, inputs.raw, *masters).collect()}
    assert sorted(found) == days
    assert found[days[0]].typed_stored == 0 < found[days[0]].typed_expected
    assert [found[d].summary_ok for d in days] == [True, True, False]
    assert repairs.broken_days(wh, inputs.raw, *masters).count() == 0


def test_broken_days_runs_the_controls_once(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.ensure_tables()
    row = ("T1", "2026-01-05", "V1", -1.0, "CAD", "C1", "G1", "I1", "APPROVED", "SAP", None, "2026-01-05")
    raw = spark.createDataFrame([row], RAW_TRANSACTIONS)
    found = repairs.broken_days(wh, raw, wh.read("vendor_master"), wh.read("cost_center_master"))
    assert any("fresh-exceptions" in f for f in found.inputFiles())
    assert [(r.typed_expected, r.exceptions_expected, r.summary_ok) for r in found.collect()] == [(1, 3, False)]


def test_broken_days_compares_stored_results_alone(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/tables")
    wh.ensure_tables()
    rows = [(t, None, "V1", -1.0, "CAD", "C1", "G1", "I1", None, "SAP", None, day) for t, day in
            [("T1", "2026-01-05"), ("T1", "2026-1-5"), (None, " 2026-01-06"), ("T2", "no day"), ("T3", None)]]
    spark.createDataFrame(rows, RAW_TRANSACTIONS).write.parquet(f"{scratch}/raw")
    raw, masters = spark.read.parquet(f"{scratch}/raw"), (wh.read("vendor_master"), wh.read("cost_center_master"))
    found = repairs.broken_days(wh, raw, *masters)
    # the rows were typed, counted and judged before: what is left compares stored results
    assert not any(f"{scratch}/raw" in f for f in found.inputFiles())
    assert sorted((str(r.run_date), r.typed_stored, r.typed_expected) for r in found.collect()) == [("2026-01-05", 0, 2), ("2026-01-06", 0, 1)]
    P.run_validation(wh, raw, *masters, None, None)
    assert repairs.broken_days(wh, raw, *masters).count() == 0
