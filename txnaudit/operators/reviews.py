"""Reviewer decisions on exceptions: coverage and precision per control."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_decisions(reviews: DataFrame) -> DataFrame:
    """(transaction_id, rule_name, decision, reviewed_at): per pair, its latest
    decided review by reviewed_at, ties to the larger review_id. An aggregate
    (max_by) rather than a window, so it combines map-side."""
    decided = reviews.where(F.col("decision").isNotNull())
    latest = decided.groupBy("transaction_id", "rule_name").agg(
        F.max_by(F.struct("decision", "reviewed_at"),
                 F.struct("reviewed_at", "review_id")).alias("_d"))
    return latest.select("transaction_id", "rule_name", F.col("_d.decision").alias("decision"),
                         F.col("_d.reviewed_at").alias("reviewed_at"))


def review_coverage(exceptions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per rule: exceptions, decided ones, confirmed and dismissed."""
    d = pair_decisions(reviews).select(F.col("transaction_id").alias("_t"),
                                       F.col("rule_name").alias("_r"), "decision")
    j = exceptions.join(d, (exceptions["transaction_id"] == d["_t"])
                        & (exceptions["rule_name"] == d["_r"]), "left")
    return j.groupBy("rule_name").agg(
        F.count(F.lit(1)).alias("exception_rows"),
        F.count_if(F.col("decision").isNotNull()).alias("decided"),
        F.count_if(F.col("decision") == "CONFIRMED").alias("confirmed"),
        F.count_if(F.col("decision") == "DISMISSED").alias("dismissed"))


def rule_precision(reviews: DataFrame) -> DataFrame:
    """Per rule and UTC month of the deciding review: confirmed share of pairs."""
    d = pair_decisions(reviews).withColumn(
        "month", F.trunc(F.to_date(F.col("reviewed_at")), "month"))
    g = d.groupBy("rule_name", "month").agg(
        F.count_if(F.col("decision") == "CONFIRMED").alias("confirmed"),
        F.count_if(F.col("decision") == "DISMISSED").alias("dismissed"))
    return g.withColumn("precision", F.try_divide(
        F.col("confirmed"), F.col("confirmed") + F.col("dismissed")))
