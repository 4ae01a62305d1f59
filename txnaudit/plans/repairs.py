"""Bringing stored validations up to date: after master data changed, and after runs that broke off."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnaudit.operators import rules as R
from txnaudit.operators import summary as S
from txnaudit.operators.normalize import normalize
from txnaudit.plans import pipelines as P
from txnaudit.plans import validation as V
from txnaudit.schemas import EXCEPTION_COLUMNS, SUMMARY_COLUMNS, VALIDATED_COLUMNS
from txnaudit.session import shared_dir, stored
from txnaudit.sources.warehouse import Warehouse

MASTER_RULES = {"vendor": R.VALID_VENDOR[0], "cost_center": R.VALID_COST_CENTER[0]}


def _standing(wh: Warehouse, suffix: str) -> DataFrame:
    """Per summarized day: exceptions of the master controls, flagged rows and percent."""
    counts = wh.read("transaction_exceptions").groupBy("run_date").agg(
        *[F.count_if(F.col("rule_name") == rule).alias(f"{name}_{suffix}") for name, rule in MASTER_RULES.items()])
    summary = wh.read("daily_validation_summary").select(
        "run_date", F.col("flagged_transactions").alias(f"flagged_{suffix}"),
        F.col("flagged_percent").alias(f"percent_{suffix}"))
    return summary.join(counts, "run_date", "left").fillna(0, [f"{name}_{suffix}" for name in MASTER_RULES])


def revalidate_after_merge(wh: Warehouse, feed: DataFrame, threshold=5000,
                           control_rules: DataFrame | None = None) -> DataFrame:
    """Add the proposed codes that the masters lack, and validate again the days that use one.

    Only those days are rewritten in the exception log and the summary. Returns, per
    summarized day, the exceptions resolved and the flagged rows before and after.
    """
    shared_dir(wh.spark)
    before = _standing(wh, "before").checkpoint()
    added = P.merge_feed(wh, feed)
    typed = wh.read("validated_transactions")
    touched = [typed.join(added.where(F.col("record_type") == kind), typed[column] == added["code"], "left_semi")
               .select("ingested_date") for kind, column in (("VENDOR", "vendor_id"), ("COST_CENTER", "cost_center"))]
    days = sorted(str(r[0]) for r in reduce(DataFrame.union, touched).distinct().collect())
    if days:
        stamp = R.run_timestamp()
        V.write_exceptions(wh, days, wh.read("vendor_master"), wh.read("cost_center_master"),
                           V.suite(threshold, control_rules), stamp)
        V.write_summary(wh, days, stamp)
    resolved = [(F.col(f"{name}_before") - F.col(f"{name}_after")).alias(f"{name}_resolved") for name in MASTER_RULES]
    return before.join(_standing(wh, "after"), "run_date").select(
        "run_date", *resolved, "flagged_before", "flagged_after", "percent_before", "percent_after")


def _day_prints(df: DataFrame, day: str, columns: list[str], name: str) -> DataFrame:
    """Per day: the number of rows and two sums of row hashes, whatever their order."""
    values = [*columns, *[F.col(c).isNull() for c in columns]]

    def total(salt: int) -> Column:
        return F.sum(F.xxhash64(F.lit(salt), *values).cast("decimal(38,0)"))

    return df.groupBy(F.col(day).alias("run_date")).agg(
        F.count(F.lit(1)).alias(name), F.struct(total(1), total(2)).alias(f"{name}_print"))


def broken_days(wh: Warehouse, raw: DataFrame, vendors: DataFrame, cost_centers: DataFrame, threshold=5000,
                control_rules: DataFrame | None = None) -> DataFrame:
    """Days on which a stored table differs from a fresh validation of the raw rows, run times aside."""
    typed = normalize(raw)
    exceptions = stored(R.validate(typed, V.suite(threshold, control_rules), vendors, cost_centers), "fresh-exceptions")
    fresh = stored(_day_prints(typed, "ingested_date", VALIDATED_COLUMNS, "typed_expected"), "fresh-days")
    totals = fresh.select("run_date", F.col("typed_expected").alias("total_transactions"))
    logged = [c for c in EXCEPTION_COLUMNS if c != "detected_at"]
    facts = F.struct(*[c for c in SUMMARY_COLUMNS if c != "created_at"])
    tables = [
        _day_prints(wh.read("validated_transactions"), "ingested_date", VALIDATED_COLUMNS, "typed_stored"),
        fresh,
        _day_prints(wh.read("transaction_exceptions"), "run_date", logged, "exceptions_stored"),
        _day_prints(exceptions, "run_date", logged, "exceptions_expected"),
        # a stored row of an empty day stands for the same as no row
        wh.read("daily_validation_summary").where("total_transactions > 0").groupBy("run_date").agg(F.collect_list(facts).alias("summary_stored")),
        S.daily_summary(typed, exceptions, R.run_timestamp(), totals=totals).select("run_date", F.array(facts).alias("summary_expected"))]
    days = reduce(lambda a, b: a.join(b, "run_date", "full"), tables)
    same = [F.col(f"{t}_stored_print").eqNullSafe(F.col(f"{t}_expected_print")) for t in ("typed", "exceptions")]
    summary_ok = F.col("summary_stored").eqNullSafe(F.col("summary_expected"))
    counts = ["typed_stored", "typed_expected", "exceptions_stored", "exceptions_expected"]
    return days.where(~(same[0] & same[1] & summary_ok)).select(
        "run_date", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts], summary_ok.alias("summary_ok"))


def repair_broken_days(wh: Warehouse, raw: DataFrame, vendors: DataFrame, cost_centers: DataFrame, threshold=5000,
                       control_rules: DataFrame | None = None) -> DataFrame:
    """Validate the broken days again, leave all others untouched, and return what was found before."""
    shared_dir(wh.spark)
    found = broken_days(wh, raw, vendors, cost_centers, threshold, control_rules).checkpoint()
    days = [str(r[0]) for r in found.select("run_date").collect()]
    if days:
        V.validate_run_dates(wh, raw, vendors, cost_centers, days, control_rules, threshold)
    return found
