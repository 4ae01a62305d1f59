"""Planting data faults in transactions, reproducibly.

Draws come from 64-bit hashes of the seed and the row's own values, so the
same seed gives the same faults whatever the partitioning or task order, and
no random state is shared between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnaudit.operators import rules as R
from txnaudit.schemas import RAW_COLUMNS

# The seven planted faults, in the order their draw selects them.
FAULTS = ["missing_vendor", "negative_amount", "duplicate_invoice", "bad_cost_center",
          "missing_invoice", "wrong_currency", "missing_approval"]
PLACEHOLDER_INVOICE = "INV-DUPLICATE"
UNKNOWN_COST_CENTER = "CC9999"
FOREIGN_CURRENCIES = ["USD", "EUR"]
PENDING = "PENDING"

_SCALE = 1 << 30


def _uniform(seed: int, salt: str, cols) -> Column:
    """A uniform draw in [0, 1) from the hash of (seed, salt, row values)."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return F.pmod(h, F.lit(_SCALE)).cast("double") / _SCALE


def inject_faults(raw: DataFrame, rate: float = 0.10, seed: int = 0) -> DataFrame:
    """All raw columns plus ``fault``: with chance ``rate`` a row gets one of the
    seven equally likely faults, changing only that fault's column."""
    cols = [F.col(c) for c in raw.columns]
    picked = _uniform(seed, "pick", cols) < rate
    kind = F.floor(_uniform(seed, "kind", cols) * len(FAULTS)).cast("int")
    fault = F.when(picked, F.element_at(F.array(*[F.lit(f) for f in FAULTS]), kind + 1))
    currency = F.element_at(F.array(*[F.lit(c) for c in FOREIGN_CURRENCIES]),
                            (F.floor(_uniform(seed, "currency", cols) * 2) + 1).cast("int"))
    df = raw.withColumn("fault", fault)
    f = F.col("fault")
    changes = {
        "vendor_id": F.when(f == "missing_vendor", F.lit(None).cast("string")),
        "amount": F.when(f == "negative_amount", -F.abs(F.col("amount"))),
        "invoice_id": F.when(f == "duplicate_invoice", F.lit(PLACEHOLDER_INVOICE))
        .when(f == "missing_invoice", F.lit(None).cast("string")),
        "cost_center": F.when(f == "bad_cost_center", F.lit(UNKNOWN_COST_CENTER)),
        "currency": F.when(f == "wrong_currency", currency),
        "approval_status": F.when(f == "missing_approval", F.lit(PENDING)),
    }
    faulted = {
        "vendor_id": f == "missing_vendor",
        "amount": f == "negative_amount",
        "invoice_id": f.isin("duplicate_invoice", "missing_invoice"),
        "cost_center": f == "bad_cost_center",
        "currency": f == "wrong_currency",
        "approval_status": f == "missing_approval",
    }
    out = [F.when(F.coalesce(faulted[c], F.lit(False)), changes[c]).otherwise(F.col(c)).alias(c)
           if c in changes else F.col(c) for c in RAW_COLUMNS]
    return df.select(*out, "fault")


def control_effectiveness(typed: DataFrame, vendors: DataFrame, cost_centers: DataFrame, rate: float = 0.10,
                          seed: int = 0, threshold=5000) -> DataFrame:
    """How many planted faults each built-in control catches.

    Faults are planted in the typed rows that break no control, and the controls run
    on these rows alone. One row per fault ('none' for rows left as they were) and
    control, zeros included.
    """
    rules = R.builtin_rules(threshold)
    clean = R.flag_rows(typed, rules, vendors, cost_centers).where(
        (F.size(R.VIOLATIONS) == 0) & (F.col("invoice_id") != PLACEHOLDER_INVOICE)).drop(R.VIOLATIONS)
    judged = R.flag_rows(inject_faults(clean, rate, seed), rules, vendors, cost_centers)
    broken = F.col(R.VIOLATIONS)["rule_name"]
    counts = judged.groupBy(F.coalesce("fault", F.lit("none")).alias("fault")).agg(
        F.count(F.lit(1)).alias("planted"),
        *[F.count_if(F.array_contains(broken, r.name)).alias(r.name) for r in rules])
    pairs = typed.sparkSession.createDataFrame(
        [(f, r.name) for f in [*FAULTS, "none"] for r in rules], "fault string, rule_name string")
    caught = counts.unpivot(["fault", "planted"], [r.name for r in rules], "rule_name", "caught")
    zero = F.lit(0).cast("bigint")
    return pairs.join(caught, ["fault", "rule_name"], "left").select(
        "fault", "rule_name", F.coalesce("planted", zero).alias("planted"), F.coalesce("caught", zero).alias("caught"))
