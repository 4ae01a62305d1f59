"""End-to-end validation of run dates against stored control tables.

Order of work for the requested days (the days of the raw table when none are
named): type the raw rows and replace those days of the validated table; run
the built-in and active user-defined controls over the stored validated rows
and replace those days of the exception log; then summarize from the stored
tables and write the summary last. Each step reads back what the previous one
wrote, which cuts the lineage (a lost executor recomputes from the written
table, not from raw) and lets a re-run after a failure simply rewrite the
days in full.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnaudit.functions.typing import date_literal
from txnaudit.operators import rules as R
from txnaudit.operators.normalize import normalize, raw_of_dates
from txnaudit.operators.summary import daily_summary
from txnaudit.plans.query_controls import QueryControl, log_query_exceptions
from txnaudit.sources.warehouse import Warehouse


def _days_filter(df: DataFrame, column: str, days: list[str]) -> DataFrame:
    return df.where(F.col(column).isin([date_literal(d) for d in days]))


def write_validated(wh: Warehouse, raw: DataFrame, dates: Iterable | None = None) -> list[str]:
    """Step 1: replace the days of the validated table; returns the days handled
    (the requested ones, or every day the raw table has)."""
    if dates is not None:
        days = sorted({str(d) for d in dates})
        typed = normalize(raw_of_dates(raw, days))
        wh.replace_days("validated_transactions", typed, days)
        return days
    result = wh.replace_days("validated_transactions", normalize(raw))
    return sorted(result.get("days") or [])


def write_exceptions(wh: Warehouse, days: list[str], vendors: DataFrame, cost_centers: DataFrame,
                     rules: list[R.Rule], detected_at, mode: str = "replace") -> dict:
    """Step 2: run the rule suite over the stored validated rows of the days and
    replace (or, with mode='append', append to) those days of the exception log."""
    typed = _days_filter(wh.read("validated_transactions"), "ingested_date", days)
    exceptions = R.validate(typed, rules, vendors, cost_centers, detected_at)
    if mode == "append":
        return wh.append("transaction_exceptions", exceptions)
    return wh.replace_days("transaction_exceptions", exceptions, days)


def write_summary(wh: Warehouse, days: list[str], created_at, null_counts: bool = False) -> dict:
    """Step 3, written last: one summary row per requested day from the stored
    validated rows and exception log."""
    typed = _days_filter(wh.read("validated_transactions"), "ingested_date", days)
    exceptions = _days_filter(wh.read("transaction_exceptions"), "run_date", days)
    summary = daily_summary(typed, exceptions, created_at, dates=days, null_counts=null_counts)
    return wh.replace_days("daily_validation_summary", summary, days)


def suite(threshold=5000, control_rules: DataFrame | None = None) -> list[R.Rule]:
    """The built-in controls plus the runnable user-defined ones."""
    rules = R.builtin_rules(threshold)
    if control_rules is not None:
        rules += R.rules_from_table(control_rules)
    return rules


def validate_run_dates(wh: Warehouse, raw: DataFrame, vendors: DataFrame,
                       cost_centers: DataFrame, dates: Iterable | None = None,
                       control_rules: DataFrame | None = None, threshold=5000,
                       run_at: datetime | None = None, exception_mode: str = "replace",
                       null_counts: bool = False,
                       query_controls: list[QueryControl] | None = None) -> DataFrame:
    """Validate the requested days (every raw day when ``dates`` is None) and
    return their stored summary rows. Other days of every table are untouched;
    a requested day without rows gets a summary row with total 0 and its stale
    validated and exception rows cleared."""
    run_at = run_at or datetime.now(timezone.utc)
    stamp = R.run_timestamp(run_at)
    wh.ensure_tables()
    days = write_validated(wh, raw, dates)
    rules = suite(threshold, control_rules)
    write_exceptions(wh, days, vendors, cost_centers, rules, stamp, exception_mode)
    if query_controls:
        log_query_exceptions(wh, query_controls, days, threshold, stamp)
    write_summary(wh, days, stamp, null_counts)
    return _days_filter(wh.read("daily_validation_summary"), "run_date", days)
