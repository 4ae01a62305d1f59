"""Unsupervised scores for unusual vendor spending days.

Each vendor-day's spend is compared with that vendor's own typical day by a
robust z-score: (spend - median) / (1.4826 * MAD), with median and MAD taken
from Greenwald-Khanna sketches, so a vendor with a very long history costs a
fixed-size summary rather than a sorted list in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnaudit.schemas import AMOUNT_TYPE

# Scale making the MAD comparable to a standard deviation under normality.
MAD_TO_SIGMA = 1.4826
ANOMALY_Z = 3.5
MIN_DAYS = 5


def vendor_anomaly_scores(typed: DataFrame, min_days: int = MIN_DAYS,
                          threshold: float = ANOMALY_Z) -> DataFrame:
    """(vendor_id, run_date, day_rows, day_amount, median_day, mad_day, score,
    anomalous) per vendor-day; vendors with fewer than ``min_days`` days get no
    score (NULL) since their typical day is not yet known."""
    daily = typed.where(F.col("vendor_id").isNotNull()).groupBy(
        "vendor_id", F.col("ingested_date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("day_rows"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT_TYPE).alias("day_amount"))
    x = F.col("day_amount").cast("double")
    med = daily.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("days"), F.percentile_approx(x, 0.5, 10000).alias("median_day"))
    dev = daily.join(med, "vendor_id").withColumn("_d", F.abs(x - F.col("median_day")))
    mad = dev.groupBy("vendor_id").agg(F.percentile_approx("_d", 0.5, 10000).alias("mad_day"))
    stats = med.join(mad, "vendor_id")
    out = daily.join(stats, "vendor_id")
    z = (x - F.col("median_day")) / (F.lit(MAD_TO_SIGMA) * F.col("mad_day"))
    score = F.when((F.col("days") >= min_days) & (F.col("mad_day") > 0), z)
    return out.select("vendor_id", "run_date", "day_rows", "day_amount", "median_day", "mad_day",
                      score.alias("score"),
                      F.coalesce(F.abs(score) > threshold, F.lit(False)).alias("anomalous"))
