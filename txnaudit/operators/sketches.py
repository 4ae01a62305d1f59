"""Approximate reports with stated error bounds, built on mergeable sketches.

HyperLogLog++ (distinct counts) and Greenwald-Khanna (quantiles) summaries are
combined map-side, so each group's state is a fixed-size sketch whatever its
row count; heavy hitters use a bounded candidate pass before exact counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of HyperLogLog++: 1% keeps a 5% error
# bound more than four standard deviations away.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_vendors_daily(typed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day: estimated distinct non-NULL vendor codes and the exact row count."""
    return typed.groupBy(F.col("ingested_date").alias("run_date")).agg(
        F.approx_count_distinct("vendor_id", rsd).cast("double").alias("vendors_estimate"),
        F.count(F.lit(1)).alias("exact_rows"))


def approx_amount_quantiles(typed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per cost center: exact count and estimated p50 / p90 / p99 of positive amounts."""
    pos = typed.where(F.col("amount") > 0).select("cost_center",
                                                   F.col("amount").cast("double").alias("a"))
    g = pos.groupBy("cost_center").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("a", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("cost_center", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def heavy_hitters(typed: DataFrame, column: str = "invoice_id",
                  support: float = 0.001) -> DataFrame:
    """Values held by at least ``support`` of all rows, with their counts.

    Pass 1 finds candidates with Spark's frequent-items sketch at half the
    support: every value at or above the support is among them, and there
    are at most 2 / support of them, so they may be broadcast. Pass 2 counts
    only the candidates exactly (map-side, against the broadcast set).
    """
    rows = typed.select(column)
    n = rows.count()
    candidates = rows.where(F.col(column).isNotNull()).stat.freqItems([column], support / 2)
    cand = candidates.select(F.explode(f"{column}_freqItems").alias("_c"))
    counted = rows.join(F.broadcast(cand), rows[column] == cand["_c"], "left_semi").groupBy(
        column).agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
    return counted.where(F.col("est_rows") >= F.lit(support * n))
