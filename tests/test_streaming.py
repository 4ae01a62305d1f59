"""Streaming jobs survive a restart and end equal to their batch versions."""

import os

from pyspark.sql import functions as F
from txnaudit.operators import rules as R
from txnaudit.operators import summary as S
from txnaudit.operators.normalize import normalize
from txnaudit.plans import validation as V
from txnaudit.plans.validation import validate_run_dates
from txnaudit.schemas import RAW_TRANSACTIONS
from txnaudit.sources.warehouse import Warehouse
from txnaudit.streaming import jobs as SJ


def test_day_validation_stream_equals_backfill(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(f"{folder}/raw_transactions.parquet").where(
        F.trim("ingested_date").isin("2026-01-04", "2026-1-4", "2026-01-05", "2026-01-06"))
    vendors = spark.read.parquet(f"{folder}/vendor_master.parquet")
    ccs = spark.read.parquet(f"{folder}/cost_center_master.parquet")
    parts = raw.randomSplit([0.5, 0.5], seed=3)
    os.makedirs(f"{scratch}/watch", exist_ok=True)
    wh = Warehouse(spark, f"{scratch}/stream")

    def start():
        stream = (spark.readStream.schema(RAW_TRANSACTIONS).option("maxFilesPerTrigger", 1)
                  .parquet(f"{scratch}/watch/*"))
        return SJ.start_day_validation(spark, stream, wh, vendors, ccs, None,
                                       f"{scratch}/landed", f"{scratch}/ck")

    q = start()
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{scratch}/watch/p{i}")
        q.processAllAvailable()
        if i == 0:
            q.stop()
            q = start()
    q.stop()
    streamed = wh.read("daily_validation_summary").drop("created_at")
    whole = validate_run_dates(Warehouse(spark, f"{scratch}/batch"), raw, vendors, ccs)
    assert sorted(map(str, streamed.collect())) == \
        sorted(map(str, whole.drop("created_at").collect()))


def test_a_batch_validates_its_days_without_searching_for_them(spark, scratch, monkeypatch):
    columns = ["transaction_id", "vendor_id", "invoice_id", "ingested_date"]
    batches = [[("T1", "V1", "I1", "2026-01-04"), ("T2", "V1", "I2", "2026-01-05"), (None, None, None, "2026-01-05")],
               [("T3", "V1", "I1", " 2026-1-4"), ("T3", "V1", "I1", " 2026-1-4"), ("T4", "V1", "I2", "no day"), ("T5", None, "I2", None)]]
    searched = []
    monkeypatch.setattr(V, "raw_of_dates", lambda raw, days, search=V.raw_of_dates: searched.append(days) or search(raw, days))
    wh = Warehouse(spark, f"{scratch}/stream")
    wh.ensure_tables()
    os.makedirs(f"{scratch}/watch")
    stream = spark.readStream.schema(RAW_TRANSACTIONS).parquet(f"{scratch}/watch/*")
    q = SJ.start_day_validation(spark, stream, wh, wh.read("vendor_master"), wh.read("cost_center_master"), None,
                                f"{scratch}/landed", f"{scratch}/ck")
    for k, rows in enumerate(batches):
        _raw(spark, rows, columns).coalesce(1).write.parquet(f"{scratch}/watch/p{k}")
        q.processAllAvailable()
    q.stop()
    summary = {str(r.run_date): (r.total_transactions, r.high_severity_count) for r in wh.read("daily_validation_summary").collect()}
    assert summary == {"2026-01-04": (3, 3), "2026-01-05": (2, 0)} and not searched


def test_exception_count_stream_equals_batch_counts(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(f"{folder}/raw_transactions.parquet").where(
        F.trim("ingested_date").isin("2026-01-04", "2026-1-4", "2026-02-20"))
    vendors = spark.read.parquet(f"{folder}/vendor_master.parquet")
    ccs = spark.read.parquet(f"{folder}/cost_center_master.parquet")
    parts = raw.randomSplit([0.4, 0.6], seed=11)
    os.makedirs(f"{scratch}/watch", exist_ok=True)

    def start():
        stream = (spark.readStream.schema(RAW_TRANSACTIONS).option("maxFilesPerTrigger", 1)
                  .parquet(f"{scratch}/watch/*"))
        return SJ.start_exception_counts(spark, stream, f"{scratch}/counts", vendors, ccs,
                                         f"{scratch}/landed", f"{scratch}/ck")

    q = start()
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{scratch}/watch/p{i}")
        q.processAllAvailable()
        if i == 0:
            q.stop()
            q = start()
    q.stop()
    streamed = SJ.read_counts(spark, f"{scratch}/counts")
    batch = S.issue_counts(R.validate(normalize(raw), R.builtin_rules(), vendors, ccs))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_a_replayed_batch_replaces_itself_and_days_are_read_alone(spark, scratch):
    stamps = ["2026-01-04", "2026-1-4", " 2026-01-05", "no day", None]
    rows = spark.createDataFrame([(f"T{k}", stamp) for k, stamp in enumerate(stamps)], "transaction_id string, ingested_date string")
    batch = rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_TRANSACTIONS))
    path = f"{scratch}/landed"
    for number, part in [(0, batch), (0, batch), (1, batch.where("transaction_id = 'T2'")), (2, batch.limit(0))]:
        days = SJ._land(part, path, number)
        assert days == {0: ["2026-01-04", "2026-01-05"], 1: ["2026-01-05"], 2: []}[number]
    ids = lambda df: sorted(r.transaction_id for r in df.collect())
    assert ids(SJ.landed_raw(spark, path)) == ["T0", "T1", "T2", "T2", "T3", "T4"]
    one = SJ.landed_raw(spark, path, ["2026-01-04"])
    assert ids(one) == ["T0", "T1"] and all("day=2026-01-04" in f for f in one.inputFiles())
    assert {r.ingested_date for r in SJ.landed_raw(spark, path).collect()} == set(stamps)


def _raw(spark, rows, columns):
    """Raw rows with the given text columns; the others are null."""
    given = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    return given.select(*(F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_TRANSACTIONS))


def test_a_batch_lands_few_files_however_many_tasks_read_it(spark, scratch):
    days = [f"2026-01-0{d}" for d in range(1, 7)]
    rows = [(f"T{k}", days[k % 6]) for k in range(240)]
    batch = _raw(spark, rows, ["transaction_id", "ingested_date"]).repartition(8)
    assert SJ._land(batch, f"{scratch}/landed", 0) == days
    landed = SJ.landed_raw(spark, f"{scratch}/landed")
    assert len(landed.inputFiles()) == len(days)
    assert sorted((r.transaction_id, r.ingested_date) for r in landed.collect()) == sorted(rows)


def test_counts_by_groups_equal_counts_of_all_exceptions(spark):
    columns = ["transaction_id", "vendor_id", "invoice_id", "cost_center", "amount", "approval_status", "ingested_date"]
    rows = [("T1", "V1", "I1", "C1", "10", "APPROVED", "2026-01-01"), ("T2", "V1", "I1", "C1", "-1", None, "2026-1-1"),
            ("T3", "V1", "I1", "C9", "9000", "PENDING", "2026-01-02"), ("T4", None, "I1", "C1", "x", None, "2026-01-01"),
            ("T5", None, "I1", "C1", "5", None, "2026-01-01"), ("T6", "V9", None, None, "5000", "", "2026-01-02"),
            ("T7", "V9", None, None, "5000", None, "2026-01-02"), ("T3", "V1", "I1", "C9", "9000", "PENDING", "2026-01-02"),
            ("T3", "V1", "I1", "C9", "9000", "PENDING", "2026-01-02"), ("T8", "V1", "I2", "C1", "1", None, "no day")]
    typed = normalize(_raw(spark, rows, columns))
    vendors = spark.createDataFrame([("V1",), ("V1",), (None,)], "vendor_id string")
    ccs = spark.createDataFrame([("C1",)], "cost_center string")
    whole = S.issue_counts(R.validate(typed, R.builtin_rules(), vendors, ccs))
    found = SJ._issue_counts(typed, vendors, ccs, 5000).select(*whole.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.collect()))
    assert {(str(r.run_date), r.cnt) for r in found.where("rule_name = 'DUPLICATE_INVOICE'").collect()} == {("2026-01-01", 2), ("2026-01-02", 3)}
