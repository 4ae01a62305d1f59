"""Named jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the input Parquet
tables (``raw_transactions.parquet`` and friends) and returns a DataFrame.
Jobs whose purpose includes writing the control tables do so under a fresh
folder inside the cluster's shared checkpoint folder and return what they
stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnaudit.operators import alerts as A
from txnaudit.operators import anomaly as AN
from txnaudit.operators import investigations as IV
from txnaudit.operators import masters as MA
from txnaudit.operators import matching as M
from txnaudit.operators import patterns as PA
from txnaudit.operators import payments as PY
from txnaudit.operators import reports as RP
from txnaudit.operators import reviews as RV
from txnaudit.operators import rules as R
from txnaudit.operators import sampling as SA
from txnaudit.operators import scoring as SC
from txnaudit.operators import sketches as SK
from txnaudit.operators import summary as S
from txnaudit.operators import synthetic as SY
from txnaudit.operators.normalize import normalize, typed_for_dates
from txnaudit.plans import pipelines as P
from txnaudit.plans import repairs as RE
from txnaudit.session import new_work_dir, stored
from txnaudit.sources import tables as T
from txnaudit.sources.warehouse import Warehouse

DEFAULT_THRESHOLD = 5000
DEFAULT_CURRENCY = "CAD"
DEFAULT_ALERT_PERCENT = 5.0


class Inputs:
    """Lazy readers for the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return T.read_table(self.spark, self.dir, name)

    @property
    def raw(self) -> DataFrame:
        return self.table(T.RAW)

    @property
    def typed(self) -> DataFrame:
        return normalize(self.raw)

    @property
    def vendors(self) -> DataFrame:
        return self.table(T.VENDORS)

    @property
    def cost_centers(self) -> DataFrame:
        return self.table(T.COST_CENTERS)

    @property
    def control_rules(self) -> DataFrame:
        return self.table(T.CONTROL_RULES)

    @property
    def reviews(self) -> DataFrame:
        return self.table(T.REVIEWS)

    def exceptions(self, threshold=DEFAULT_THRESHOLD, carry: tuple[str, ...] = (),
                   detected_at=None) -> DataFrame:
        """Exceptions of the six built-in controls over every typed row."""
        return R.validate(self.typed, R.builtin_rules(threshold), self.vendors,
                          self.cost_centers, detected_at, carry)

    def flagged(self, threshold=DEFAULT_THRESHOLD) -> DataFrame:
        """Typed rows with the list of built-in controls each one breaks."""
        return R.flag_rows(self.typed, R.builtin_rules(threshold), self.vendors,
                           self.cost_centers)

    def summary(self, threshold=DEFAULT_THRESHOLD) -> DataFrame:
        """One summary row per day, from a single pass over the flagged rows."""
        return S.summary_from_flags(self.flagged(threshold), R.run_timestamp())


def _one_rule(spark, tables_dir, rule: R.Rule) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return R.validate(inp.typed, [rule], inp.vendors, inp.cost_centers)


# ------------------------------------------------------------------ typing


def normalize_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type every raw row and store it in the day-partitioned validated table
    (replacing those days); returns the stored rows."""
    wh = Warehouse(spark, new_work_dir(spark, "validated"))
    wh.ensure_tables(["validated_transactions"])
    wh.replace_days("validated_transactions", Inputs(spark, tables_dir).typed)
    return wh.read("validated_transactions")


def day_scan(spark: SparkSession, tables_dir: str,
             dates=("2026-01-05", "2026-02-14")) -> DataFrame:
    """Typed rows of the requested ingestion days only."""
    return typed_for_dates(Inputs(spark, tables_dir).raw, dates)


# ------------------------------------------------------------------ single controls


def required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows missing an id, vendor, amount, invoice or cost center."""
    return _one_rule(spark, tables_dir, R.required())


def positive_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose typed amount is zero or negative."""
    return _one_rule(spark, tables_dir, R.positive())


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-day (vendor, invoice) pairs held by more than one typed row."""
    groups = R.duplicate_groups(Inputs(spark, tables_dir).typed)
    return groups.select(F.col("ingested_date").alias("run_date"), "vendor_id", "invoice_id",
                         "cnt")


def duplicate_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every copy of a same-day (vendor, invoice) pair that recurs."""
    return _one_rule(spark, tables_dir, R.unique_pair())


def valid_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose vendor code is absent from the vendor master."""
    return _one_rule(spark, tables_dir, R.known_vendor())


def valid_cost_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose cost center is absent from the cost center master."""
    return _one_rule(spark, tables_dir, R.known_cost_center())


def approval_required(spark: SparkSession, tables_dir: str,
                      threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """High-value rows whose status is not exactly APPROVED."""
    return _one_rule(spark, tables_dir, R.approval(threshold))


def currency_mismatch(spark: SparkSession, tables_dir: str,
                      currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Rows whose currency is not the default currency (no built-in control
    catches this planted fault)."""
    return _one_rule(spark, tables_dir, R.currency(currency))


def all_exceptions(spark: SparkSession, tables_dir: str,
                   threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """The six built-in controls over every typed row, written to the exception
    log (replacing the days covered) and returned as stored."""
    wh = Warehouse(spark, new_work_dir(spark, "exceptions"))
    wh.ensure_tables(["transaction_exceptions"])
    wh.replace_days("transaction_exceptions", Inputs(spark, tables_dir).exceptions(threshold))
    return wh.read("transaction_exceptions")


def custom_rule_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exceptions of every active, well-formed user-defined control."""
    inp = Inputs(spark, tables_dir)
    return R.validate(inp.typed, R.rules_from_table(inp.control_rules))


def control_rule_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user-defined control: allowed severity, valid boolean predicate, runs."""
    return R.check_rules_frame(Inputs(spark, tables_dir).control_rules)


# ------------------------------------------------------------------ summaries


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per ingestion day from the six built-in controls."""
    return Inputs(spark, tables_dir).summary()


def issue_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exception rows per day, rule and severity."""
    return S.issue_counts(Inputs(spark, tables_dir).exceptions())


def top_issues(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Each day's rule counts ranked most severe first, top k kept."""
    return S.top_issues(S.issue_counts(Inputs(spark, tables_dir).exceptions()), k)


def summary_lookup(spark: SparkSession, tables_dir: str, run_date="2026-03-02") -> DataFrame:
    """The summary row of one run date, or nothing."""
    return S.summary_for(Inputs(spark, tables_dir).summary(), run_date)


def _alert_inputs(spark, tables_dir, percent=DEFAULT_ALERT_PERCENT, k: int = 8):
    """Summary, gate and ranked issues. Both day tables are small and stored, so reports read them instead of judging rows again."""
    stamp = R.run_timestamp()
    flagged = stored(Inputs(spark, tables_dir).flagged().select(
        "ingested_date", "transaction_id", "amount", "vendor_id", "invoice_id", R.VIOLATIONS), "flagged-rows")
    summary = stored(S.summary_from_flags(flagged, stamp), "day-summary")
    gate = A.alert_gate(summary, percent)
    top = S.top_issues(stored(S.issue_counts(R.as_exceptions(flagged, stamp)), "day-issues"), k)
    return summary, gate, top


def alert_gate(spark: SparkSession, tables_dir: str,
               percent=DEFAULT_ALERT_PERCENT) -> DataFrame:
    """Whether each summarized day alerts, and why."""
    return A.alert_gate(Inputs(spark, tables_dir).summary(), percent)


def issue_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alerting day's ranked issues as text lines."""
    _, gate, top = _alert_inputs(spark, tables_dir)
    return A.issue_digest(gate, top)


def alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject and body of the alert of each alerting day."""
    summary, gate, top = _alert_inputs(spark, tables_dir)
    return A.alert_messages(summary, gate, top).drop("reason")


def alert_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-text report of each alerting day."""
    return A.alert_report_text(*_alert_inputs(spark, tables_dir))


def alert_report_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTML report of each alerting day, values escaped."""
    return A.alert_report_html(*_alert_inputs(spark, tables_dir))


# ------------------------------------------------------------------ reports


def exceptions_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exceptions and flagged spend per vendor and rule over all days."""
    return RP.exceptions_by_vendor(Inputs(spark, tables_dir).exceptions())


def exceptions_by_cost_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exceptions per cost center and severity, with the department."""
    inp = Inputs(spark, tables_dir)
    return RP.exceptions_by_cost_center(inp.exceptions(carry=("cost_center",)), inp.cost_centers)


def top_vendors_by_exceptions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per day, the vendors with most exceptions, top k."""
    return RP.top_vendors(Inputs(spark, tables_dir).exceptions(), k)


def rule_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two built-in controls fire on the same typed row."""
    inp = Inputs(spark, tables_dir)
    return RP.rule_overlap(R.flag_rows(inp.typed, R.builtin_rules(DEFAULT_THRESHOLD), inp.vendors,
                                       inp.cost_centers))


def exception_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exceptions over all groupings of rule and source system."""
    return RP.exception_cube(Inputs(spark, tables_dir).exceptions(carry=("source_system",)))


def source_system_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exception rates of the source systems per day."""
    inp = Inputs(spark, tables_dir)
    return RP.source_system_quality(R.flag_rows(inp.typed, R.builtin_rules(DEFAULT_THRESHOLD),
                                                inp.vendors, inp.cost_centers))


def weekly_rule_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per week with one exception count per built-in control."""
    inp = Inputs(spark, tables_dir)
    return RP.weekly_rule_pivot(inp.typed, inp.exceptions())


def flagged_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day flagged rate per summary day."""
    return RP.flagged_rate_trend(Inputs(spark, tables_dir).summary())


def pending_high_value_backlog(spark: SparkSession, tables_dir: str,
                               threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """High-value rows lacking an exact APPROVED status, per vendor."""
    return RP.pending_high_value_backlog(Inputs(spark, tables_dir).typed, threshold)


def spend_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend by cost center and account with subtotals and a grand total."""
    return RP.spend_rollup(Inputs(spark, tables_dir).typed)


def late_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, rows posted before or after they arrived."""
    return RP.late_postings(Inputs(spark, tables_dir).typed)


def unknown_vendor_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per vendor code absent from the vendor master."""
    inp = Inputs(spark, tables_dir)
    return RP.unknown_vendor_spend(inp.typed, inp.vendors)


def inactive_vendor_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend on vendors the master marks inactive."""
    inp = Inputs(spark, tables_dir)
    return RP.inactive_vendor_spend(inp.typed, inp.vendors)


def split_purchase_candidates(spark: SparkSession, tables_dir: str,
                              threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Vendors whose same-day parts stay under the threshold but reach it together."""
    return RP.split_purchase_candidates(Inputs(spark, tables_dir).typed, threshold)


def cross_day_duplicate_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor and invoice pairs billed on more than one day."""
    return RP.cross_day_duplicates(Inputs(spark, tables_dir).typed)


def vendor_daily_spend_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily spend per vendor with its running total."""
    return RP.vendor_daily_spend_running(Inputs(spark, tables_dir).typed)


def benford_first_digit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading-digit distribution per source system against Benford's law."""
    return RP.benford_first_digit(Inputs(spark, tables_dir).typed)


def near_duplicate_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-day invoices matching only after ignoring case, spaces and dashes."""
    return RP.near_duplicate_invoices(Inputs(spark, tables_dir).typed)


def normalization_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present raw values that silently type to NULL, per stamp and field."""
    return RP.normalization_failures(Inputs(spark, tables_dir).raw)


def raw_repeated_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw stamps loaded more than once, with the extra copies."""
    return RP.raw_repeated_loads(Inputs(spark, tables_dir).raw)


def reused_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids carried by raw rows that differ from each other."""
    return RP.reused_transaction_ids(Inputs(spark, tables_dir).raw)


def master_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master codes stored more than once, and whether the copies disagree."""
    inp = Inputs(spark, tables_dir)
    return RP.master_key_conflicts(inp.vendors, inp.cost_centers)


def review_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per control: exceptions decided, confirmed and dismissed by reviewers."""
    inp = Inputs(spark, tables_dir)
    return RV.review_coverage(inp.exceptions(), inp.reviews)


def rule_precision_from_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed share of decided pairs per rule and month."""
    return RV.rule_precision(Inputs(spark, tables_dir).reviews)


def approx_distinct_vendors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vendors per day (within 5%)."""
    return SK.approx_distinct_vendors_daily(Inputs(spark, tables_dir).typed)


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 of positive amounts per cost center."""
    return SK.approx_amount_quantiles(Inputs(spark, tables_dir).typed)


def heavy_hitter_invoices(spark: SparkSession, tables_dir: str,
                          support: float = 0.001) -> DataFrame:
    """Invoice numbers held by an unusually large share of all rows."""
    return SK.heavy_hitters(Inputs(spark, tables_dir).typed, "invoice_id", support)


# ------------------------------------------------------------------ stored-table jobs


def _warehouse_with_masters(spark: SparkSession, inp: Inputs, purpose: str) -> Warehouse:
    wh = Warehouse(spark, new_work_dir(spark, purpose))
    wh.ensure_tables()
    P.load_masters(wh, inp.vendors, inp.cost_centers)
    return wh


def validate_run_dates(spark: SparkSession, tables_dir: str,
                       run_dates=("2026-01-05", "2026-03-31", "2026-04-30"),
                       threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Validate the requested days: typed rows, built-in and user-defined
    controls, exception log and one summary row per date (empty dates too)."""
    inp = Inputs(spark, tables_dir)
    wh = _warehouse_with_masters(spark, inp, "validate")
    return P.run_validation(wh, inp.raw, wh.read("vendor_master"), wh.read("cost_center_master"),
                            inp.control_rules, run_dates, threshold=threshold)


def backfill_validation(spark: SparkSession, tables_dir: str,
                        threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Validate every ingestion day of the raw table in one job."""
    inp = Inputs(spark, tables_dir)
    wh = _warehouse_with_masters(spark, inp, "backfill")
    return P.run_validation(wh, inp.raw, wh.read("vendor_master"), wh.read("cost_center_master"),
                            inp.control_rules, None, threshold=threshold)


def exception_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate all days twice with the exception log in append mode (the
    log is never cleared) and summarize from the doubled log."""
    inp = Inputs(spark, tables_dir)
    wh = _warehouse_with_masters(spark, inp, "append-log")
    for _ in range(2):
        out = P.run_validation(wh, inp.raw, wh.read("vendor_master"),
                               wh.read("cost_center_master"), None, None, exception_mode="append")
    return out


def daily_alert_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every day, then decide and compose alerts from the stored
    summary and exception log; the alerts table is written and returned."""
    inp = Inputs(spark, tables_dir)
    wh = _warehouse_with_masters(spark, inp, "alerts")
    P.run_validation(wh, inp.raw, wh.read("vendor_master"), wh.read("cost_center_master"),
                     inp.control_rules, None)
    return P.alert_run(wh)


def setup_control_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the control tables and seed both masters with absent starter codes."""
    inp = Inputs(spark, tables_dir)
    wh = _warehouse_with_masters(spark, inp, "setup")
    return P.setup_control_tables(wh)


def master_feed_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert proposed master rows whose codes are absent; returns the inserted rows."""
    inp = Inputs(spark, tables_dir)
    wh = _warehouse_with_masters(spark, inp, "feed")
    return P.merge_feed(wh, inp.table(T.MASTER_FEED))


def merge_vendor_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor master after adding proposed absent vendors."""
    inp = Inputs(spark, tables_dir)
    wh = _warehouse_with_masters(spark, inp, "vendor-merge")
    P.merge_feed(wh, inp.table(T.MASTER_FEED), ("VENDOR",))
    return wh.read("vendor_master")


def merge_cost_center_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cost center master after adding proposed absent cost centers."""
    inp = Inputs(spark, tables_dir)
    wh = _warehouse_with_masters(spark, inp, "cc-merge")
    P.merge_feed(wh, inp.table(T.MASTER_FEED), ("COST_CENTER",))
    return wh.read("cost_center_master")


# ------------------------------------------------------------------ landing lines


# ------------------------------------------------------------------ matching


def invoice_edit_distance_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-day invoice spellings of one vendor one character edit apart."""
    return M.edit_distance_pairs(Inputs(spark, tables_dir).typed)


def vendor_invoice_clusters(spark: SparkSession, tables_dir: str,
                            max_vendors: int = 20) -> DataFrame:
    """Vendor codes linked, directly or through chains, by shared invoice numbers."""
    return M.vendor_clusters(Inputs(spark, tables_dir).typed, max_vendors)


def vendor_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different vendor codes whose names match after light normalization."""
    return M.vendor_name_collisions(Inputs(spark, tables_dir).vendors)


def amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows far above their vendor's median, in median absolute deviations."""
    return M.amount_outliers(Inputs(spark, tables_dir).typed)


def vendor_spend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from which on a vendor's daily spend had another level."""
    return PA.vendor_spend_changes(Inputs(spark, tables_dir).typed)


def unusual_code_combinations(spark: SparkSession, tables_dir: str, min_expected=5, max_ratio=0.25) -> DataFrame:
    """Vendors, accounts and cost centers booked together far less often than expected."""
    return PA.unusual_code_combinations(Inputs(spark, tables_dir).typed, min_expected, max_ratio)


def small_then_large_payments(spark: SparkSession, tables_dir: str, small=500, large=5000,
                              min_run: int = 3) -> DataFrame:
    """Large payments that directly follow a run of small ones to the same vendor."""
    return PY.small_then_large(Inputs(spark, tables_dir).typed, small, large, min_run)


def exception_case_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flagged transaction with its broken controls, decisions so far, other bills and the vendor's standing."""
    inp = Inputs(spark, tables_dir)
    return IV.exception_case_files(inp.exceptions(), inp.typed, inp.table(T.VENDOR_LOADS), inp.reviews)


def control_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every user-defined control, active or not, would flag in the whole history."""
    inp = Inputs(spark, tables_dir)
    return IV.control_backtest(inp.flagged(), R.check_rules(inp.control_rules), inp.reviews)


def vendor_risk_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors by their ties, over invoices and cost centers, to vendors with confirmed exceptions."""
    inp = Inputs(spark, tables_dir)
    return IV.vendor_risk_rank(inp.typed, inp.reviews)


# ------------------------------------------------------------------ learned scores


def _review_model(spark: SparkSession, tables_dir: str):
    """The model with what its features come from. Fitting reads its rows many times, so the controls run and
    the facts are gathered once, the latter only for transactions that were flagged or reviewed."""
    inp = Inputs(spark, tables_dir)
    exceptions = stored(inp.exceptions().select("run_date", "transaction_id", "rule_name"), "exceptions")
    ids = inp.reviews.select("transaction_id").union(exceptions.select("transaction_id"))
    facts = stored(SC.row_facts(inp.typed.join(ids, "transaction_id", "left_semi"), inp.vendors, inp.cost_centers),
                   "transaction-facts")
    features = stored(SC.review_features(inp.reviews, exceptions, facts), "review-features")
    model = SC.fit(features, new_work_dir(spark, "confirmation-model"))
    return inp, exceptions, facts, model


def confirmation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the confirmation model on decided reviews (holdout kept out), store
    it, and score every review with a confirmation probability."""
    inp, exceptions, facts, model = _review_model(spark, tables_dir)
    scored = SC.score(model, SC.review_features(inp.reviews, exceptions, facts))
    return scored.select("review_id", "p_confirmed")


def exception_priority_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open exceptions (no decided review for their id and rule), ranked by the
    learned chance that a reviewer confirms them."""
    inp, exceptions, facts, model = _review_model(spark, tables_dir)
    decided = inp.reviews.where(F.col("decision").isNotNull()).select(
        "transaction_id", "rule_name").distinct()
    open_ex = exceptions.where(F.col("transaction_id").isNotNull()).join(
        decided, ["transaction_id", "rule_name"], "left_anti")
    undecided = open_ex.withColumn("decision", F.lit(None).cast("string"))
    return SC.score(model, SC.review_features(undecided, exceptions, facts)).select(
        "run_date", "transaction_id", "rule_name", "p_confirmed")


# ------------------------------------------------------------------ faults and anomalies


def inject_faults(spark: SparkSession, tables_dir: str, rate: float = 0.10,
                  seed: int = 42) -> DataFrame:
    """Raw rows with seeded planted faults, each row recording its fault."""
    return SY.inject_faults(Inputs(spark, tables_dir).raw, rate, seed)


def vendor_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust z-scores of each vendor's daily spend against its typical day."""
    return AN.vendor_anomaly_scores(Inputs(spark, tables_dir).typed)


def threshold_proximity(spark: SparkSession, tables_dir: str,
                        threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Vendor-days with amounts just under the approval threshold."""
    return RP.threshold_proximity(Inputs(spark, tables_dir).typed, threshold)


def duplicate_amount_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same vendor and amount on different invoice numbers within three days."""
    return RP.duplicate_amount_payments(Inputs(spark, tables_dir).typed)


def weekend_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows posted or created on weekends, per day and source system."""
    return RP.weekend_postings(Inputs(spark, tables_dir).typed)


def exception_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each undecided exception has been raised, and whether it recurs."""
    inp = Inputs(spark, tables_dir)
    return RP.exception_aging(inp.exceptions(), RV.pair_decisions(inp.reviews))


def control_effectiveness_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planted faults per kind, and how many of them each built-in control catches."""
    inp = Inputs(spark, tables_dir)
    return SY.control_effectiveness(inp.typed, inp.vendors, inp.cost_centers)


# ------------------------------------------------------------------ masters over time, audit samples


def vendor_master_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor codes added, removed or changed from one load of the master to the next."""
    return MA.vendor_master_drift(Inputs(spark, tables_dir).table(T.VENDOR_LOADS))


def vendor_check_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend with vendors that were unknown or inactive on the day itself."""
    inp = Inputs(spark, tables_dir)
    return MA.vendor_check_as_of(inp.typed, inp.table(T.VENDOR_LOADS))


def vendor_master_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly loads of the vendor master as validity intervals with the spend in each, stored as a table."""
    inp = Inputs(spark, tables_dir)
    wh = Warehouse(spark, new_work_dir(spark, "vendor-history"))
    wh.overwrite("vendor_master_history", MA.vendor_master_history(inp.typed, inp.table(T.VENDOR_LOADS)))
    return wh.read("vendor_master_history")


def master_code_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master codes that unknown codes miss only by case or white space."""
    inp = Inputs(spark, tables_dir)
    return MA.master_code_suggestions(inp.typed, inp.vendors, inp.cost_centers)


def monetary_unit_sample(spark: SparkSession, tables_dir: str, sample_size: int = 500,
                         seed: int = 0) -> DataFrame:
    """An audit sample in which every unit of money has the same chance."""
    return SA.monetary_unit_sample(Inputs(spark, tables_dir).typed, sample_size, seed)


def revalidate_after_master_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every day, merge the proposed master rows, and report per day what that resolves."""
    inp = Inputs(spark, tables_dir)
    wh = _warehouse_with_masters(spark, inp, "merge-effect")
    P.run_validation(wh, inp.raw, wh.read("vendor_master"), wh.read("cost_center_master"), None, None)
    return RE.revalidate_after_merge(wh, inp.table(T.MASTER_FEED))
