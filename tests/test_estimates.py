"""Sketch-based reports stay inside their stated error bounds."""

import os

from pyspark.sql import functions as F

from txnaudit.operators import sketches as SK
from txnaudit.plans import queries as Q


def test_distinct_vendors_within_five_percent(spark, data_root):
    inp = Q.Inputs(spark, os.path.join(data_root, "sf0.01"))
    est = {r.run_date: r for r in SK.approx_distinct_vendors_daily(inp.typed).collect()}
    exact = {r[0]: (r[1], r[2]) for r in inp.typed.groupBy("ingested_date").agg(
        F.count_distinct("vendor_id"), F.count(F.lit(1))).collect()}
    assert set(est) == set(exact)
    for day, (n, rows) in exact.items():
        assert abs(est[day].vendors_estimate - n) <= 0.05 * n
        assert est[day].exact_rows == rows


def test_quantiles_within_rank_error(spark, data_root):
    inp = Q.Inputs(spark, os.path.join(data_root, "sf0.01"))
    q = {r.cost_center: r for r in SK.approx_amount_quantiles(inp.typed).collect()}
    pdf = inp.typed.where(F.col("amount") > 0).select(
        "cost_center", F.col("amount").cast("double").alias("a")).toPandas()
    for cc, g in pdf.groupby("cost_center", dropna=False):
        vals = sorted(g.a)
        n = len(vals)
        row = q[None if cc != cc else cc]
        assert row.n == n
        for p, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, data_root):
    inp = Q.Inputs(spark, os.path.join(data_root, "sf0.01"))
    support = 0.001
    n = inp.typed.count()
    exact = {r[0]: r[1] for r in inp.typed.where(F.col("invoice_id").isNotNull())
             .groupBy("invoice_id").count().collect()}
    got = {r.invoice_id: r.est_rows for r in SK.heavy_hitters(inp.typed, "invoice_id",
                                                               support).collect()}
    must = {k for k, c in exact.items() if c >= support * n}
    assert must <= set(got)
    for k, est in got.items():
        assert exact[k] >= support * n / 2
        assert abs(est - exact[k]) <= support * n / 2
