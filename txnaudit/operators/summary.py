"""Daily summaries and per-day issue rankings built from the exception log."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnaudit.functions.typing import date_literal
from txnaudit.schemas import SUMMARY_COLUMNS

SEVERITY_RANK = {"HIGH": 1, "MEDIUM": 2, "LOW": 3}


def day_totals(typed: DataFrame, day: str = "ingested_date") -> DataFrame:
    """(run_date, total_transactions): typed rows per day, repeats and NULL ids included."""
    return typed.groupBy(F.col(day).alias("run_date")).agg(
        F.count(F.lit(1)).alias("total_transactions"))


def exception_counts(exceptions: DataFrame) -> DataFrame:
    """Per run_date: distinct non-NULL flagged ids and exception rows per severity.

    One aggregate: the exact distinct count and the three conditional counts
    share a single shuffle of (run_date, transaction_id).
    """
    return exceptions.groupBy("run_date").agg(
        F.count_distinct("transaction_id").alias("flagged_transactions"),
        F.count_if(F.col("severity") == "HIGH").alias("high_severity_count"),
        F.count_if(F.col("severity") == "MEDIUM").alias("medium_severity_count"),
        F.count_if(F.col("severity") == "LOW").alias("low_severity_count"),
    )


def daily_summary(typed: DataFrame, exceptions: DataFrame, created_at: Column,
                  dates: Iterable | None = None, null_counts: bool = False,
                  totals: DataFrame | None = None) -> DataFrame:
    """One summary row per day.

    Without ``dates`` the days are those with typed rows. With ``dates`` every
    requested day gets a row, an empty day included (total 0, percent NULL).
    Severity counts are 0 when a day has no exceptions; ``null_counts`` keeps
    them NULL instead, as a summary built by a cross join of empty aggregates
    would. ``totals`` are the :func:`day_totals` of the typed rows, if these
    were counted before, which saves a pass over them.
    """
    totals = day_totals(typed) if totals is None else totals
    counts = exception_counts(exceptions)
    if dates is not None:
        spark = typed.sparkSession
        days = spark.createDataFrame([(str(d),) for d in dates], "d string").select(
            F.col("d").cast("date").alias("run_date"))
        base = days.join(totals, "run_date", "left")
        base = base.withColumn("total_transactions",
                               F.coalesce("total_transactions", F.lit(0).cast("bigint")))
    else:
        base = totals
    out = base.join(counts, "run_date", "left")
    zero = F.lit(0).cast("bigint")
    out = out.withColumn("flagged_transactions", F.coalesce("flagged_transactions", zero))
    if not null_counts:
        for c in ("high_severity_count", "medium_severity_count", "low_severity_count"):
            out = out.withColumn(c, F.coalesce(c, zero))
    out = out.withColumn(
        "flagged_percent",
        F.try_divide(F.col("flagged_transactions"), F.col("total_transactions")) * 100)
    out = out.withColumn("created_at", created_at)
    return out.select(*SUMMARY_COLUMNS)


def issue_counts(exceptions: DataFrame) -> DataFrame:
    """(run_date, rule_name, severity, cnt): exception rows per day, rule and severity."""
    return exceptions.groupBy("run_date", "rule_name", "severity").agg(
        F.count(F.lit(1)).alias("cnt"))


def severity_rank(c: Column | str = "severity", order: str = "ranked") -> Column:
    """Sort key for severities: HIGH, MEDIUM, LOW (``ranked``), or descending text."""
    c = F.col(c) if isinstance(c, str) else c
    if order == "text":
        return c.desc()
    rank = F.lit(len(SEVERITY_RANK) + 1)
    for name, r in reversed(SEVERITY_RANK.items()):
        rank = F.when(c == name, F.lit(r)).otherwise(rank)
    return rank.asc()


def top_issues(counts: DataFrame, k: int = 8, order: str = "ranked") -> DataFrame:
    """Rank each day's rule counts (severity, then count descending, then rule
    name) and keep ranks up to k. Each day holds at most one row per rule, so
    the per-day window is small whatever the data volume."""
    w = Window.partitionBy("run_date").orderBy(
        severity_rank("severity", order), F.col("cnt").desc(), F.col("rule_name").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("run_date", "rank", "rule_name", "severity",
                                                   "cnt")


def summary_for(summary: DataFrame, run_date) -> DataFrame:
    """The summary row of one run date; no row when the day has none."""
    return summary.where(F.col("run_date") == date_literal(run_date))


def summary_from_flags(flagged: DataFrame, created_at: Column) -> DataFrame:
    """The daily summary in one pass over typed rows carrying their violation
    lists (see rules.flag_rows): totals, distinct flagged ids and per-severity
    exception rows come from one aggregate, with no exploded exception rows
    and no second scan for the totals. Same result as :func:`daily_summary`."""
    from txnaudit.operators.rules import VIOLATIONS

    v = F.col(VIOLATIONS)

    def severity_rows(name: str) -> Column:
        return F.sum(F.size(F.filter(v, lambda x: x["severity"] == name))).cast("bigint")

    out = flagged.groupBy(F.col("ingested_date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct(F.when(F.size(v) > 0, F.col("transaction_id")))
        .alias("flagged_transactions"),
        severity_rows("HIGH").alias("high_severity_count"),
        severity_rows("MEDIUM").alias("medium_severity_count"),
        severity_rows("LOW").alias("low_severity_count"))
    out = out.withColumn(
        "flagged_percent",
        F.try_divide(F.col("flagged_transactions"), F.col("total_transactions")) * 100)
    return out.withColumn("created_at", created_at).select(*SUMMARY_COLUMNS)
