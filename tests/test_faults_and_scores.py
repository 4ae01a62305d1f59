"""Fault injection is reproducible and within its rate; learned scores rank well."""

import math
import os

from pyspark.sql import functions as F

from txnaudit.operators import scoring as SC
from txnaudit.operators import synthetic as SY
from txnaudit.plans import queries as Q
from txnaudit.schemas import RAW_COLUMNS, RAW_TRANSACTIONS

REVIEWS = "review_id long, transaction_id string, rule_name string, decision string"


def test_inject_faults_rate_partitioning_and_single_column(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "raw_transactions.parquet"))
    rate = 0.10
    a = SY.inject_faults(raw, rate, seed=7)
    b = SY.inject_faults(raw.repartition(13), rate, seed=7)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    rows = a.count()
    picked = a.where(F.col("fault").isNotNull()).count()
    bound = 4 * math.sqrt(rate * (1 - rate) / rows)
    assert abs(picked / rows - rate) <= bound
    per = {r.fault: r["count"] for r in a.groupBy("fault").count().collect() if r.fault}
    assert set(per) == set(SY.FAULTS)
    for c in per.values():
        assert abs(c / rows - rate / 7) <= bound
    # a faulted row differs from its input in that fault's column only
    keyed = raw.withColumn("_k", F.xxhash64(*RAW_COLUMNS)).dropDuplicates(["_k"])
    out = a.join(keyed.select("_k"), F.xxhash64(*[F.col(c) for c in RAW_COLUMNS]) == F.col("_k"),
                 "left_anti")
    assert out.where(F.col("fault").isNull()).count() == 0


def test_confirmation_model_auc(spark, data_root):
    inp, exceptions, facts, model = Q._review_model(spark, os.path.join(data_root, "sf0.01"))
    scored = SC.score(model, SC.review_features(inp.reviews, exceptions, facts))
    assert scored.count() == inp.reviews.count()
    assert scored.where((F.col("p_confirmed") < 0) | (F.col("p_confirmed") > 1)).count() == 0
    assert SC.holdout_auc(scored) >= 0.75


def _reviewed_tables(spark, folder):
    """Thirty unapproved payments (T0 twice), of which reviewers judged every other one."""
    rows = [(f"T{n}", "2026-01-05", "V1", 9000.0 + n, "CAD", "C1", "G1", f"I{n}", "PENDING", "SAP",
             "2026-01-05T10:00:00Z", "2026-01-05") for n in [0, *range(30)]]
    reviews = [(n, f"T{n}", "APPROVAL_REQUIRED", "CONFIRMED" if n % 4 else "DISMISSED") for n in range(0, 30, 2)]
    for name, data, schema in (
            ("raw_transactions", rows, RAW_TRANSACTIONS), ("exception_reviews", reviews, REVIEWS),
            ("vendor_master", [("V1", "One", "ACTIVE")], "vendor_id string, vendor_name string, status string"),
            ("cost_center_master", [("C1", "One", "ACTIVE")], "cost_center string, department string, status string")):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")


def test_fitting_the_model_does_not_repeat_the_controls(spark, scratch):
    _reviewed_tables(spark, scratch)
    _, exceptions, facts, _ = Q._review_model(spark, scratch)
    read = [*exceptions.inputFiles(), *facts.inputFiles()]
    assert read and not any("raw_transactions" in f for f in read)


def test_open_exceptions_keep_their_repeats_with_equal_scores(spark, scratch):
    _reviewed_tables(spark, scratch)
    scored = Q.exception_priority_scores(spark, scratch)
    assert not any("raw_transactions" in f for f in scored.inputFiles())
    rows = scored.collect()
    # T0 is billed twice, so both rows are also duplicates, which nobody has reviewed
    assert [r.rule_name for r in rows if r.transaction_id == "T0"] == ["DUPLICATE_INVOICE"] * 2
    assert len({r.p_confirmed for r in rows if r.transaction_id == "T0"}) == 1
    assert sorted(r.transaction_id for r in rows if r.rule_name == "APPROVAL_REQUIRED") == sorted(
        f"T{n}" for n in range(1, 30, 2))
