"""Controls over typed transactions and the exception records they produce.

A control is a :class:`Rule`: a name, a severity, a description and a boolean
Column that is true when a row violates it (false or NULL pass). Lookup-based
controls also declare which helper column they need; helpers are attached by
joins before the rules are evaluated.

All rules run in one fused pass (:func:`flag_rows`): every rule becomes a
``when(violated, struct(...))`` element of one array, NULLs are dropped, and
:func:`as_exceptions` explodes the array into one exception row per violated
rule. The transactions are scanned once for the row-level rules; the only
shuffles are the duplicate-key aggregation/join and, for large masters, the
master joins.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from txnaudit.functions.typing import decimal_literal
from txnaudit.schemas import VALIDATED_TRANSACTIONS

log = logging.getLogger(__name__)

DUP_FLAG = "_dup_pair"
VENDOR_KNOWN = "_vendor_known"
COST_CENTER_KNOWN = "_cost_center_known"
VIOLATIONS = "_violations"

SEVERITIES = ("HIGH", "MEDIUM", "LOW")

# Masters with at most this many distinct keys are broadcast to the scan;
# larger ones are joined with a shuffle. The count is taken before planning.
MAX_BROADCAST_KEYS = 2_000_000

# Bits of the filter that finds candidates for recurring pairs, a power of two: a million words at most.
FILTER_BITS = 2 ** 26


@dataclass(frozen=True)
class Rule:
    """One control: the row violates it where ``violated`` is true."""

    name: str
    severity: str
    description: str
    violated: Column
    needs: tuple[str, ...] = field(default=())


# Built-in controls: rule name, severity and the description written into
# every exception row.
REQUIRED_FIELDS = ("REQUIRED_FIELDS", "MEDIUM", "Missing one or more required fields")
POSITIVE_AMOUNT = ("POSITIVE_AMOUNT", "HIGH", "Amount must be positive")
DUPLICATE_INVOICE = ("DUPLICATE_INVOICE", "HIGH", "Duplicate invoice_id for same vendor detected")
VALID_VENDOR = ("VALID_VENDOR", "MEDIUM", "Vendor does not exist in vendor master list")
VALID_COST_CENTER = ("VALID_COST_CENTER", "MEDIUM", "Cost center not recognized")
APPROVAL_REQUIRED = ("APPROVAL_REQUIRED", "HIGH", "High-value transaction is not approved")
CURRENCY_MISMATCH = ("CURRENCY_MISMATCH", "LOW", "Currency differs from the default currency")

REQUIRED_COLUMNS = ("transaction_id", "vendor_id", "amount", "invoice_id", "cost_center")


def required(columns=REQUIRED_COLUMNS) -> Rule:
    """Flag a row once when any listed column is NULL (empty strings pass)."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return Rule(*REQUIRED_FIELDS, violated=cond)


def positive(column: str = "amount") -> Rule:
    """Flag amounts at or below zero; NULL passes."""
    return Rule(*POSITIVE_AMOUNT, violated=F.col(column) <= 0)


def unique_pair() -> Rule:
    """Flag every copy of a (day, vendor, invoice) pair seen more than once."""
    return Rule(*DUPLICATE_INVOICE, violated=F.col(DUP_FLAG), needs=(DUP_FLAG,))


def known_vendor() -> Rule:
    """Flag non-NULL vendor codes absent from the vendor master (exact text)."""
    return Rule(*VALID_VENDOR, violated=F.col("vendor_id").isNotNull() & ~F.col(VENDOR_KNOWN),
                needs=(VENDOR_KNOWN,))


def known_cost_center() -> Rule:
    """Flag non-NULL cost centers absent from the cost center master."""
    return Rule(*VALID_COST_CENTER,
                violated=F.col("cost_center").isNotNull() & ~F.col(COST_CENTER_KNOWN),
                needs=(COST_CENTER_KNOWN,))


def approval(threshold=5000, null_is_unapproved: bool = False) -> Rule:
    """Flag amounts at or above the threshold whose status is not exactly
    APPROVED. A NULL status passes unless ``null_is_unapproved``."""
    status = F.col("approval_status")
    not_approved = status != "APPROVED"
    if null_is_unapproved:
        not_approved = F.coalesce(not_approved, F.lit(True))
    return Rule(*APPROVAL_REQUIRED,
                violated=(F.col("amount") >= decimal_literal(threshold)) & not_approved)


def currency(default: str = "CAD") -> Rule:
    """Flag non-NULL currencies that are not exactly the default currency."""
    return Rule(*CURRENCY_MISMATCH, violated=F.col("currency") != F.lit(default))


def builtin_rules(threshold=5000) -> list[Rule]:
    """The six built-in controls, in their canonical order."""
    return [required(), positive(), unique_pair(), known_vendor(), known_cost_center(),
            approval(threshold)]


def custom(name: str, severity: str, description: str, predicate: str) -> Rule:
    """A user-defined control from a SQL boolean expression over typed columns."""
    return Rule(name, severity, description, violated=F.expr(predicate))


# ---------------------------------------------------------------- helpers


def _distinct_keys(master: DataFrame, column: str, alias: str) -> DataFrame:
    return master.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def attach_membership(df: DataFrame, master: DataFrame, column: str, flag: str,
                      max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Add boolean ``flag``: whether ``column`` equals some master key exactly.

    The master is reduced to its distinct non-NULL keys, so repeated master
    rows cannot multiply transactions. Its size is counted first: within the
    bound it is broadcast (no shuffle of the transactions), beyond it a
    shuffle join is used.
    """
    key = f"{flag}_key"
    keys = _distinct_keys(master, column, key)
    if keys.count() <= max_broadcast_keys:
        keys = F.broadcast(keys)
    joined = df.join(keys, df[column] == keys[key], "left")
    return joined.withColumn(flag, F.col(key).isNotNull()).drop(key)


def duplicate_groups(typed: DataFrame, keys=("vendor_id", "invoice_id"),
                     day: str = "ingested_date") -> DataFrame:
    """(day, vendor, invoice, cnt) for non-NULL pairs occurring more than once
    on the same day. Partial aggregation runs before the shuffle, so a hot
    pair costs one row per map task, not one per transaction."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (typed.where(cond).groupBy(day, *keys).agg(F.count(F.lit(1)).alias("cnt"))
            .where(F.col("cnt") > 1))


def _with_candidates(rows: DataFrame, groups: DataFrame, columns: list[str], flag: str) -> DataFrame:
    """rows plus boolean ``flag``, which is false only where no group has the row's values in ``columns``.

    Each group sets one of FILTER_BITS bits, chosen by a hash of its values. The bits are
    broadcast in words of 64, so their size is bounded however many groups there are.
    Places and words come from bit operations, which are never null: a division would make Spark
    filter the groups' rows for null words, and count the groups anew wherever else they are used.
    """
    place = F.xxhash64(*columns).bitwiseAND(F.lit(FILTER_BITS - 1))
    word = F.shiftright("_place", 6)
    bits = groups.select(place.alias("_place")).groupBy(word.alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(_place % 64))")).alias("_bits"))
    placed = rows.withColumn("_place", place)
    joined = placed.join(F.broadcast(bits), word == F.col("_word"), "left")
    found = F.getbit("_bits", F.expr("int(_place % 64)")) == 1
    return joined.withColumn(flag, F.coalesce(found, F.lit(False))).drop("_place", "_word", "_bits")


def attach_duplicate_flag(typed: DataFrame, keys=("vendor_id", "invoice_id"),
                          day: str = "ingested_date") -> DataFrame:
    """Add boolean DUP_FLAG: the row's non-NULL pair recurs on its day.

    Aggregate-then-join rather than a window count: the aggregate drops NULL
    keys and combines map-side, and the join back is split by adaptive skew
    handling when one pair holds a large share of the rows. Only rows that may
    belong to a recurring pair are joined; all others skip that shuffle.
    """
    columns = [day, *keys]
    groups = duplicate_groups(typed.where(F.col(day).isNotNull()), keys, day)
    marked = _with_candidates(typed, groups, columns, DUP_FLAG)
    candidates = marked.where(DUP_FLAG).drop(DUP_FLAG)
    pairs = groups.select(*[F.col(c).alias(f"_dg_{c}") for c in columns])
    same = [candidates[c] == pairs[f"_dg_{c}"] for c in columns]
    judged = candidates.join(pairs, same, "left").withColumn(DUP_FLAG, F.col(f"_dg_{day}").isNotNull())
    return marked.where(~F.col(DUP_FLAG)).unionByName(judged.drop(*pairs.columns))


def attach_helpers(typed: DataFrame, rules: list[Rule], vendors: DataFrame | None = None,
                   cost_centers: DataFrame | None = None) -> DataFrame:
    """Attach the helper columns the rules need, each once."""
    needs = {n for r in rules for n in r.needs}
    df = typed
    if DUP_FLAG in needs:
        df = attach_duplicate_flag(df)
    if VENDOR_KNOWN in needs:
        if vendors is None:
            raise ValueError("the vendor rule needs the vendor master")
        df = attach_membership(df, vendors, "vendor_id", VENDOR_KNOWN)
    if COST_CENTER_KNOWN in needs:
        if cost_centers is None:
            raise ValueError("the cost center rule needs the cost center master")
        df = attach_membership(df, cost_centers, "cost_center", COST_CENTER_KNOWN)
    return df


def flag_rows(typed: DataFrame, rules: list[Rule], vendors: DataFrame | None = None,
              cost_centers: DataFrame | None = None) -> DataFrame:
    """Typed rows plus VIOLATIONS: array<struct<rule_name, severity, description>>
    of the rules each row breaks (empty when clean), in rule order."""
    df = attach_helpers(typed, rules, vendors, cost_centers)
    hits = [F.when(r.violated, F.struct(F.lit(r.name).alias("rule_name"),
                                        F.lit(r.severity).alias("severity"),
                                        F.lit(r.description).alias("description")))
            for r in rules]
    helper_cols = [c for c in df.columns if c.startswith("_")]
    arr = F.filter(F.array(*hits), lambda x: x.isNotNull()) if hits else F.array()
    return df.withColumn(VIOLATIONS, arr).drop(*helper_cols)


def run_timestamp(at: datetime | None = None) -> Column:
    """One detection time for a whole run, fixed on the driver."""
    at = at or datetime.now(timezone.utc)
    return F.lit(at).cast("timestamp")


def as_exceptions(flagged: DataFrame, detected_at: Column | None = None,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """One exception row per (row, violated rule), in the exception-log layout.

    ``carry`` keeps extra typed columns (for example source_system) next to the
    exception columns, for reports that tie exceptions to their rows.
    """
    detected_at = detected_at if detected_at is not None else run_timestamp()
    exploded = flagged.select(
        F.col("ingested_date").alias("run_date"), "transaction_id", "amount", "vendor_id",
        "invoice_id", *carry, F.explode(VIOLATIONS).alias("_v"))
    return exploded.select(
        "run_date", "transaction_id", F.col("_v.rule_name").alias("rule_name"),
        F.col("_v.severity").alias("severity"), F.col("_v.description").alias("description"),
        "amount", "vendor_id", "invoice_id", detected_at.alias("detected_at"), *carry)


def validate(typed: DataFrame, rules: list[Rule], vendors: DataFrame | None = None,
             cost_centers: DataFrame | None = None, detected_at: Column | None = None,
             carry: tuple[str, ...] = ()) -> DataFrame:
    """Run a rule suite and return the bag union of its exception rows."""
    return as_exceptions(flag_rows(typed, rules, vendors, cost_centers), detected_at, carry)


def rules_from_table(control_rules: DataFrame) -> list[Rule]:
    """Compile the ACTIVE, well-formed user-defined controls into rules.

    The control table is configuration (one row per control), so it is read
    on the driver to build the plan; transactions never are.
    """
    checked = check_rules(control_rules)
    for r in checked:
        if r["status"] == "ACTIVE" and not r["runs"]:
            log.warning("control %s cannot run: unknown severity or invalid predicate", r["rule_name"])
    return [custom(r["rule_name"], r["severity"], r["description"], r["predicate"])
            for r in checked if r["runs"]]


def predicate_is_valid(spark, predicate: str) -> bool:
    """True when the text parses as a SQL expression over the twelve typed
    transaction columns only, has boolean type and is a row-level condition
    (no aggregate or window function). Checked by analyzing it against an
    empty frame of that schema; no data is read."""
    probe = spark.createDataFrame([], VALIDATED_TRANSACTIONS)
    try:
        dtype = probe.select(F.expr(predicate).alias("p")).schema["p"].dataType
        probe.where(F.expr(predicate)).schema
    except (ParseException, AnalysisException):
        return False
    return isinstance(dtype, BooleanType)


def check_rules(control_rules: DataFrame) -> list[dict]:
    """Per control row: severity_ok, predicate_ok and runs (ACTIVE and both ok)."""
    spark = control_rules.sparkSession
    out = []
    for r in control_rules.select("rule_name", "severity", "description", "predicate",
                                  "status").collect():
        severity_ok = r["severity"] in SEVERITIES
        predicate_ok = r["predicate"] is not None and predicate_is_valid(spark, r["predicate"])
        out.append({**r.asDict(), "severity_ok": severity_ok, "predicate_ok": predicate_ok,
                    "runs": r["status"] == "ACTIVE" and severity_ok and predicate_ok})
    return out


def check_rules_frame(control_rules: DataFrame) -> DataFrame:
    """:func:`check_rules` as a DataFrame (rule_name, severity_ok, predicate_ok, runs)."""
    spark = control_rules.sparkSession
    rows = [(r["rule_name"], r["severity_ok"], r["predicate_ok"], r["runs"])
            for r in check_rules(control_rules)]
    return spark.createDataFrame(
        rows, "rule_name string, severity_ok boolean, predicate_ok boolean, runs boolean")

