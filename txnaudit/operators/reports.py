"""Reports over typed transactions, exceptions and masters.

All are aggregations with map-side partial aggregation before the shuffle, so
a hot vendor or cost center costs one partial row per task rather than one
task holding all its rows. Exact distinct counts use Spark's two-level
distinct aggregation, which spreads a hot group over the (group, id) shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnaudit.functions.typing import decimal_literal, safe_amount, safe_date, safe_timestamp
from txnaudit.operators import rules as R
from txnaudit.schemas import AMOUNT_TYPE, RAW_COLUMNS

RULE_ORDER = ["REQUIRED_FIELDS", "POSITIVE_AMOUNT", "DUPLICATE_INVOICE", "VALID_VENDOR",
              "VALID_COST_CENTER", "APPROVAL_REQUIRED"]


def _sum_amount(c: str = "amount") -> Column:
    return F.sum(c).cast(AMOUNT_TYPE)


# ------------------------------------------------------------------ exceptions


def exceptions_by_vendor(exceptions: DataFrame) -> DataFrame:
    """Exception rows, distinct flagged ids and flagged spend per vendor and rule."""
    return exceptions.groupBy("vendor_id", "rule_name").agg(
        F.count(F.lit(1)).alias("exception_rows"),
        F.count_distinct("transaction_id").alias("flagged"),
        _sum_amount().alias("amount_total"))


def exceptions_by_cost_center(exceptions: DataFrame, cost_centers: DataFrame) -> DataFrame:
    """Exceptions per cost center (of the flagged row) and severity, with the
    smallest non-NULL department the master gives that code."""
    counts = exceptions.groupBy("cost_center", "severity").agg(
        F.count(F.lit(1)).alias("exception_rows"),
        F.count_distinct("transaction_id").alias("flagged"))
    departments = cost_centers.where(F.col("cost_center").isNotNull()).groupBy(
        F.col("cost_center").alias("_cc")).agg(F.min("department").alias("department"))
    joined = counts.join(departments, counts["cost_center"] == departments["_cc"], "left")
    return joined.select("cost_center", "severity", "department", "exception_rows", "flagged")


def top_vendors(exceptions: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the k vendors with most exception rows (ties by vendor code)."""
    per = exceptions.where(F.col("vendor_id").isNotNull()).groupBy("run_date", "vendor_id").agg(
        F.count(F.lit(1)).alias("exception_rows"),
        F.count_distinct("transaction_id").alias("flagged"))
    w = Window.partitionBy("run_date").orderBy(F.col("exception_rows").desc(),
                                               F.col("vendor_id").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("run_date", "rank", "vendor_id", "exception_rows", "flagged"))


def rule_overlap(flagged: DataFrame) -> DataFrame:
    """(rule_a, rule_b, rows): typed rows breaking both rules, rule_a < rule_b.
    Pairs are formed within one row's own violation list (at most a handful)."""
    names = F.array_sort(F.transform(R.VIOLATIONS, lambda v: v["rule_name"]))
    multi = flagged.select(names.alias("n")).where(F.size("n") >= 2)
    a = multi.select("n", F.posexplode("n").alias("i", "rule_a"))
    b = a.select("rule_a", "i", F.posexplode("n").alias("j", "rule_b")).where(
        F.col("j") > F.col("i"))
    return b.groupBy("rule_a", "rule_b").agg(F.count(F.lit(1)).alias("rows"))


def exception_cube(exceptions: DataFrame) -> DataFrame:
    """Exceptions over every grouping of rule and source system, with subtotals."""
    cube = exceptions.cube("rule_name", "source_system").agg(
        F.grouping("rule_name").alias("_gr"), F.grouping("source_system").alias("_gs"),
        F.count(F.lit(1)).alias("exception_rows"),
        F.count_distinct("transaction_id").alias("flagged"))
    return cube.select("rule_name", "source_system", (F.col("_gr") == 0).alias("by_rule"),
                       (F.col("_gs") == 0).alias("by_source"), "exception_rows", "flagged")


def source_system_quality(flagged: DataFrame) -> DataFrame:
    """Per day and source system: typed rows, exception rows and distinct
    flagged ids, in one pass over the row-level violation lists."""
    n = F.size(R.VIOLATIONS)
    out = flagged.groupBy("ingested_date", "source_system").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(n).cast("bigint").alias("exception_rows"),
        F.count_distinct(F.when(n > 0, F.col("transaction_id"))).alias("flagged"))
    return out.withColumn("flagged_percent",
                          F.try_divide(F.col("flagged"), F.col("total")) * 100)


def weekly_rule_pivot(typed: DataFrame, exceptions: DataFrame) -> DataFrame:
    """One row per week (Monday start): typed rows and one count per built-in rule."""
    week = F.date_trunc("week", F.col("d")).cast("date")
    totals = typed.select(F.col("ingested_date").alias("d")).groupBy(week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("total"))
    pivot = (exceptions.select(F.col("run_date").alias("d"), "rule_name")
             .groupBy(week.alias("week_start")).pivot("rule_name", RULE_ORDER)
             .agg(F.count(F.lit(1))))
    out = totals.join(pivot, "week_start", "left")
    cols = [F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias(r.lower()) for r in RULE_ORDER]
    return out.select("week_start", "total", *cols)


def flagged_rate_trend(summary: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day totals per summary day.

    Each day's counts are sent to the windows ending on it and the next
    days-1 days (a bounded fan-out), then summed per window end; no global
    window puts all days in one task.
    """
    fan = summary.select(
        F.explode(F.sequence(F.col("run_date"), F.date_add("run_date", days - 1))).alias("end"),
        "total_transactions", "flagged_transactions")
    agg = fan.groupBy("end").agg(
        F.count(F.lit(1)).cast("int").alias("days_7d"),
        F.sum("total_transactions").cast("bigint").alias("total_7d"),
        F.sum("flagged_transactions").cast("bigint").alias("flagged_7d"))
    ends = summary.select(F.col("run_date").alias("end"))
    out = ends.join(agg, "end", "inner")
    return out.select(F.col("end").alias("run_date"), "days_7d", "total_7d", "flagged_7d",
                      (F.try_divide(F.col("flagged_7d"), F.col("total_7d")) * 100)
                      .alias("percent_7d"))


# ------------------------------------------------------------------ typed rows


def pending_high_value_backlog(typed: DataFrame, threshold=5000) -> DataFrame:
    """Per vendor: high-value rows lacking an exact APPROVED status (NULL included)."""
    status = F.col("approval_status")
    backlog = typed.where((F.col("amount") >= decimal_literal(threshold))
                          & (status.isNull() | (status != "APPROVED")))
    return backlog.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("rows"), _sum_amount().alias("amount_total"),
        F.count_if(status.isNull()).alias("null_status"),
        F.min("posting_date").alias("oldest_posting"), F.max("ingested_date").alias("last_day"))


def spend_rollup(typed: DataFrame) -> DataFrame:
    """Spend by cost center and account, with cost center subtotals and a total.
    grouping_id tells a subtotal's NULL from a NULL group value."""
    r = typed.rollup("cost_center", "gl_account").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("rows"),
        _sum_amount().alias("amount_total"))
    level = (F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "cost_center")
             .otherwise("total"))
    return r.select(level.alias("level"), "cost_center", "gl_account", "rows", "amount_total")


def late_postings(typed: DataFrame) -> DataFrame:
    """Per ingestion day: rows posted before (late) or after (ahead) arrival."""
    lag = F.datediff("ingested_date", "posting_date")
    return typed.groupBy("ingested_date").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(lag > 0).alias("late"),
        F.count_if(lag > 30).alias("late_over_30"),
        F.max(F.when(lag > 0, lag)).cast("int").alias("max_lag_days"),
        F.count_if(lag < 0).alias("ahead"),
        F.count_if(F.col("posting_date").isNull()).alias("unparsed"))


def vendor_spend(typed: DataFrame, vendor_keys: DataFrame | None, want: str) -> DataFrame:
    """Spend per vendor code that is unknown to (``want='unknown'``) the master."""
    rows = typed.where(F.col("vendor_id").isNotNull())
    if want == "unknown":
        rows = rows.join(vendor_keys, rows["vendor_id"] == vendor_keys["_k"], "left_anti")
    return rows.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("rows"), _sum_amount().alias("amount_total"),
        F.count_distinct("ingested_date").alias("days"),
        F.min("ingested_date").alias("first_day"), F.max("ingested_date").alias("last_day"))


def unknown_vendor_spend(typed: DataFrame, vendors: DataFrame) -> DataFrame:
    """Spend per non-NULL vendor code equal to no master code (exact text)."""
    keys = vendors.select(F.col("vendor_id").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return vendor_spend(typed, keys, "unknown")


def inactive_vendor_spend(typed: DataFrame, vendors: DataFrame) -> DataFrame:
    """Spend on codes the master marks INACTIVE and never ACTIVE."""
    status = vendors.where(F.col("vendor_id").isNotNull()).groupBy(
        F.col("vendor_id").alias("_k")).agg(
        F.max(F.col("status") == "INACTIVE").alias("_inactive"),
        F.max(F.col("status") == "ACTIVE").alias("_active"))
    inactive = status.where(F.col("_inactive") & ~F.coalesce(F.col("_active"), F.lit(False)))
    rows = typed.join(inactive.select("_k"), typed["vendor_id"] == inactive["_k"], "left_semi")
    return rows.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("rows"), _sum_amount().alias("amount_total"),
        F.min("ingested_date").alias("first_day"), F.max("ingested_date").alias("last_day"))


def split_purchase_candidates(typed: DataFrame, threshold=5000) -> DataFrame:
    """Per day and vendor: at least two under-threshold positive rows that
    together reach the threshold."""
    t = decimal_literal(threshold)
    parts = typed.where(F.col("vendor_id").isNotNull() & (F.col("amount") > 0)
                        & (F.col("amount") < t))
    g = parts.groupBy(F.col("ingested_date").alias("run_date"), "vendor_id").agg(
        F.count(F.lit(1)).alias("parts"), _sum_amount().alias("amount_total"),
        F.max("amount").alias("max_amount"))
    return g.where((F.col("parts") >= 2) & (F.col("amount_total") >= t))


def cross_day_duplicates(typed: DataFrame) -> DataFrame:
    """(vendor, invoice) pairs billed on two or more ingestion days."""
    pairs = typed.where(F.col("vendor_id").isNotNull() & F.col("invoice_id").isNotNull())
    g = pairs.groupBy("vendor_id", "invoice_id").agg(
        F.count_distinct("ingested_date").alias("days"), F.count(F.lit(1)).alias("rows"),
        F.min("ingested_date").alias("first_day"), F.max("ingested_date").alias("last_day"),
        _sum_amount().alias("amount_total"))
    return g.where(F.col("days") >= 2)


def vendor_daily_spend_running(typed: DataFrame) -> DataFrame:
    """Daily spend per vendor and its running total across its days. The
    window holds one row per vendor and day, bounded by the calendar."""
    daily = typed.where(F.col("vendor_id").isNotNull()).groupBy(
        "vendor_id", F.col("ingested_date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("day_rows"),
        F.coalesce(_sum_amount(), decimal_literal(0)).alias("day_amount"))
    w = Window.partitionBy("vendor_id").orderBy("run_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_amount", F.sum("day_amount").over(w).cast(AMOUNT_TYPE))


def benford_first_digit(typed: DataFrame) -> DataFrame:
    """Leading-digit counts per source system against Benford's law; digits
    with no rows are included with 0."""
    digit = F.regexp_extract(F.abs("amount").cast("string"), r"([1-9])", 1).cast("int")
    rows = typed.where(F.col("amount").isNotNull() & (F.col("amount") != 0)).select(
        "source_system", digit.alias("digit"))
    counts = rows.groupBy("source_system").agg(
        *[F.count_if(F.col("digit") == d).alias(f"d{d}") for d in range(1, 10)])
    stacked = counts.select(
        "source_system",
        F.explode(F.array(*[F.struct(F.lit(d).alias("digit"), F.col(f"d{d}").alias("rows"))
                            for d in range(1, 10)])).alias("x"))
    out = stacked.select("source_system", F.col("x.digit").alias("digit"),
                         F.col("x.rows").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("source_system"))
    return out.select("source_system", "digit", "rows", (F.col("rows") / total).alias("share"),
                      F.log10(1 + 1 / F.col("digit")).alias("expected"))


def near_duplicate_invoices(typed: DataFrame) -> DataFrame:
    """Same-day invoices equal only after upper-casing and dropping white space
    and dashes, held by two or more exact spellings."""
    def key(c):
        return F.upper(F.regexp_replace(F.col(c), r"(?U)[\s\-]", ""))
    rows = typed.where(F.col("vendor_id").isNotNull() & F.col("invoice_id").isNotNull())
    g = rows.groupBy(F.col("ingested_date").alias("run_date"), key("vendor_id").alias("vendor_key"),
                     key("invoice_id").alias("invoice_key")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("vendor_id", "invoice_id").alias("spellings"))
    return g.where((F.col("rows") > 1) & (F.col("spellings") >= 2))


# ------------------------------------------------------------------ raw rows


def normalization_failures(raw: DataFrame) -> DataFrame:
    """Per raw stamp and field: present values that type to NULL."""
    checks = [
        ("posting_date", F.col("posting_date").isNotNull() & safe_date("posting_date").isNull()),
        ("amount", F.col("amount").isNotNull() & safe_amount("amount").isNull()),
        ("created_at", F.col("created_at").isNotNull() & safe_timestamp("created_at").isNull()),
        ("ingested_date", F.col("ingested_date").isNotNull()
         & safe_date("ingested_date").isNull()),
    ]
    counts = raw.groupBy("ingested_date").agg(
        *[F.count_if(cond).alias(f"_f_{name}") for name, cond in checks])
    stacked = counts.select("ingested_date", F.explode(F.array(
        *[F.struct(F.lit(name).alias("field"), F.col(f"_f_{name}").alias("failures"))
          for name, _ in checks])).alias("x"))
    return stacked.select("ingested_date", "x.field", "x.failures").where(F.col("failures") > 0)


def _copies(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with their copy counts; grouping treats NULL as equal
    to NULL and NaN as equal to NaN."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))


def raw_repeated_loads(raw: DataFrame) -> DataFrame:
    """Stamps whose rows were loaded more than once, with the extra copies."""
    g = _copies(raw).groupBy("ingested_date").agg(
        F.sum("_n").cast("bigint").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    g = g.withColumn("extra_copies", F.col("total_rows") - F.col("distinct_rows"))
    return g.where(F.col("extra_copies") > 0)


def reused_transaction_ids(raw: DataFrame) -> DataFrame:
    """Ids carried by raw rows that are not all copies of each other."""
    g = _copies(raw).where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("ingested_date").alias("days"))
    return g.where(F.col("distinct_rows") >= 2)


# ------------------------------------------------------------------ masters


def master_entries(vendors: DataFrame, cost_centers: DataFrame) -> DataFrame:
    """Both masters in one layout: kind, code, name, status."""
    v = vendors.select(F.lit("VENDOR").alias("kind"), F.col("vendor_id").alias("code"),
                       F.col("vendor_name").alias("name"), "status")
    c = cost_centers.select(F.lit("COST_CENTER").alias("kind"), F.col("cost_center").alias("code"),
                            F.col("department").alias("name"), "status")
    return v.unionByName(c)


def master_key_conflicts(vendors: DataFrame, cost_centers: DataFrame) -> DataFrame:
    """Codes stored more than once, and whether the copies disagree."""
    entries = master_entries(vendors, cost_centers).where(F.col("code").isNotNull())
    versions = entries.groupBy("kind", "code", "name", "status").agg(F.count(F.lit(1)).alias("_n"))
    g = versions.groupBy("kind", "code").agg(F.sum("_n").cast("bigint").alias("rows"),
                                             F.count(F.lit(1)).alias("versions"))
    return g.where(F.col("rows") > 1).withColumn("conflicting", F.col("versions") > 1)


def threshold_proximity(typed: DataFrame, threshold=5000, band: float = 0.05) -> DataFrame:
    """Per day and vendor: positive amounts just under the approval threshold
    (within ``band`` of it), a common sign of approval avoidance.

    (run_date, vendor_id, near_rows, positive_rows, near_share, near_amount)
    for vendor-days with at least one such row.
    """
    t = decimal_literal(threshold)
    low = decimal_literal(float(threshold) * (1 - band))
    amount = F.col("amount")
    near = (amount >= low) & (amount < t)
    g = typed.where(F.col("vendor_id").isNotNull() & (amount > 0)).groupBy(
        F.col("ingested_date").alias("run_date"), "vendor_id").agg(
        F.count_if(near).alias("near_rows"), F.count(F.lit(1)).alias("positive_rows"),
        F.sum(F.when(near, amount)).cast(AMOUNT_TYPE).alias("near_amount"))
    g = g.where(F.col("near_rows") > 0)
    return g.select("run_date", "vendor_id", "near_rows", "positive_rows",
                    (F.col("near_rows") / F.col("positive_rows")).alias("near_share"),
                    "near_amount")


def duplicate_amount_payments(typed: DataFrame, days: int = 3) -> DataFrame:
    """Same vendor and same positive amount billed on different invoice numbers
    within ``days`` consecutive ingestion days.

    Rows are first reduced to one summary per (vendor, amount, day) with its
    smallest and largest invoice number, so a busy vendor costs one row per
    day; a window of ``days`` days then holds two different invoices exactly
    when its smallest and largest invoice differ. One row per (vendor_id,
    amount) with such a window: windows (their count), rows (all rows of the
    pair), first_day, last_day.
    """
    rows = typed.where(F.col("vendor_id").isNotNull() & F.col("invoice_id").isNotNull()
                       & (F.col("amount") > 0))
    per_day = rows.groupBy("vendor_id", "amount", F.col("ingested_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("invoice_id").alias("lo"),
        F.max("invoice_id").alias("hi"))
    w = (Window.partitionBy("vendor_id", "amount").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    flagged = per_day.withColumn("_hit", F.min("lo").over(w) < F.max("hi").over(w))
    g = flagged.groupBy("vendor_id", "amount").agg(
        F.count_if("_hit").alias("windows"), F.sum("n").cast("bigint").alias("rows"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return g.where(F.col("windows") > 0).withColumn("amount", F.col("amount").cast(AMOUNT_TYPE))


def weekend_postings(typed: DataFrame) -> DataFrame:
    """Per ingestion day and source system: rows posted on a Saturday or
    Sunday, and rows created (UTC) on one."""
    def weekend(c):
        return F.dayofweek(c).isin(1, 7)
    g = typed.groupBy("ingested_date", "source_system").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(weekend(F.col("posting_date"))).alias("weekend_posted"),
        F.count_if(weekend(F.to_date(F.col("created_at")))).alias("weekend_created"))
    return g.where((F.col("weekend_posted") > 0) | (F.col("weekend_created") > 0))


def exception_aging(exceptions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per open (transaction id, rule) pair, how long it has been raised: first
    and last run date, distinct days raised and whether it recurred. A pair is
    open while no review has decided it; NULL ids are left out."""
    open_ex = exceptions.where(F.col("transaction_id").isNotNull()).join(
        decisions.select("transaction_id", "rule_name"), ["transaction_id", "rule_name"],
        "left_anti")
    g = open_ex.groupBy("transaction_id", "rule_name").agg(
        F.min("run_date").alias("first_day"), F.max("run_date").alias("last_day"),
        F.count_distinct("run_date").alias("days_raised"))
    return g.withColumn("recurring", F.col("days_raised") > 1)
