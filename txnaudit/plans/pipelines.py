"""Stored-table jobs: setup, validation runs, master merges and alert runs."""

from __future__ import annotations

from collections.abc import Iterable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnaudit.functions.typing import date_literal
from txnaudit.operators import alerts as A
from txnaudit.operators import summary as S
from txnaudit.operators.reports import master_entries
from txnaudit.plans.validation import validate_run_dates
from txnaudit.sources.warehouse import Warehouse

# Starter rows for the masters: (code, name), all ACTIVE.
SEED_VENDORS = [("V00001", "Vendor One"), ("V00002", "Vendor Two"), ("V00003", "Vendor Three"),
                ("V00004", "Vendor Four")]
SEED_COST_CENTERS = [("CC0100", "Operations"), ("CC0101", "Procurement"), ("CC0102", "Finance"),
                     ("CC0103", "IT")]

MASTER_KEYS = {"vendor_master": ("vendor_id", "vendor_name"),
               "cost_center_master": ("cost_center", "department")}
FEED_TARGET = {"VENDOR": "vendor_master", "COST_CENTER": "cost_center_master"}


def load_masters(wh: Warehouse, vendors: DataFrame, cost_centers: DataFrame) -> None:
    """Store the given masters as the warehouse's master tables."""
    wh.overwrite("vendor_master", vendors)
    wh.overwrite("cost_center_master", cost_centers)


def setup_control_tables(wh: Warehouse) -> DataFrame:
    """Create missing control tables and insert the seed rows whose code no
    master row holds; existing rows never change. Returns both masters."""
    spark = wh.spark
    wh.ensure_tables()
    seeds = {
        "vendor_master": spark.createDataFrame(
            [(c, n, "ACTIVE") for c, n in SEED_VENDORS], "vendor_id string, vendor_name string, "
                                                         "status string"),
        "cost_center_master": spark.createDataFrame(
            [(c, n, "ACTIVE") for c, n in SEED_COST_CENTERS],
            "cost_center string, department string, status string"),
    }
    for table, rows in seeds.items():
        wh.insert_absent(table, rows, MASTER_KEYS[table][0])
    return master_entries(wh.read("vendor_master"), wh.read("cost_center_master"))


def feed_proposals(feed: DataFrame) -> DataFrame:
    """(record_type, code, name, status): one proposal per non-NULL code, the
    earliest received, ties to the smallest name then status, NULLs last.
    min_by over a sort key is an aggregate, combined map-side."""
    key = F.struct(F.col("received_at"), F.col("name").isNull(), F.col("name"),
                   F.col("status").isNull(), F.col("status"))
    picked = feed.where(F.col("code").isNotNull()).groupBy("record_type", "code").agg(
        F.min_by(F.struct("name", "status"), key).alias("_p"))
    return picked.select("record_type", "code", F.col("_p.name").alias("name"),
                         F.col("_p.status").alias("status"))


def merge_feed(wh: Warehouse, feed: DataFrame, record_types=("VENDOR", "COST_CENTER")) -> DataFrame:
    """Insert proposals whose code is absent from their master; returns the
    inserted rows (record_type, code, name, status)."""
    proposals = feed_proposals(feed)
    inserted = []
    for record_type in record_types:
        table = FEED_TARGET[record_type]
        code_col, name_col = MASTER_KEYS[table]
        rows = proposals.where(F.col("record_type") == record_type).select(
            F.col("code").alias(code_col), F.col("name").alias(name_col), "status")
        new = wh.insert_absent(table, rows, code_col)
        inserted.append(new.select(F.lit(record_type).alias("record_type"),
                                   F.col(code_col).alias("code"),
                                   F.col(name_col).alias("name"), "status"))
    out = inserted[0]
    for other in inserted[1:]:
        out = out.unionByName(other)
    return out


def run_validation(wh: Warehouse, raw: DataFrame, vendors: DataFrame, cost_centers: DataFrame,
                   control_rules: DataFrame | None, dates: Iterable | None,
                   exception_mode: str = "replace", threshold=5000) -> DataFrame:
    """Validate the days (every raw day when None) and return their summaries."""
    return validate_run_dates(wh, raw, vendors, cost_centers, dates, control_rules, threshold,
                              exception_mode=exception_mode)


def alert_run(wh: Warehouse, days: Iterable | None = None, percent: float = 5.0,
              k: int = 8) -> DataFrame:
    """Decide and compose alerts from the stored summary and exception log,
    write them to the alerts table (replacing those days) and return them."""
    summary = wh.read("daily_validation_summary")
    exceptions = wh.read("transaction_exceptions")
    if days is not None:
        days = [str(d) for d in days]
        summary = summary.where(F.col("run_date").isin([date_literal(d) for d in days]))
        exceptions = exceptions.where(F.col("run_date").isin([date_literal(d) for d in days]))
    gate = A.alert_gate(summary, percent)
    top = S.top_issues(S.issue_counts(exceptions), k)
    alerts = A.alert_messages(summary, gate, top)
    wh.ensure_tables(["alerts"])
    judged = days if days is not None else [r[0] for r in summary.select("run_date").distinct().collect()]
    wh.replace_days("alerts", alerts, judged)
    stored = wh.read("alerts")
    if days is not None:
        stored = stored.where(F.col("run_date").isin([date_literal(d) for d in days]))
    return stored

