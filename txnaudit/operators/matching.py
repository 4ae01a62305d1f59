"""Fuzzy and graph matching of invoices and vendors.

None of these forms all pairs within a group. One-edit invoice pairs are
found through shared deletion keys (every string and its one-character
deletions), which two spellings at edit distance 1 always share, and are then
verified exactly. Vendor clusters are connected components over star edges (each invoice links its vendors
to one root vendor, not to each other).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnaudit.functions.text import name_key
from txnaudit.operators.components import connected_components
from txnaudit.schemas import AMOUNT_TYPE
from txnaudit.session import stored


def edit_distance_pairs(typed: DataFrame) -> DataFrame:
    """Same-day invoice spellings of one vendor at edit distance exactly 1.

    Each spelling is dealt out once by every key. Only the place of the character left out
    travels with it, as the key can be made again from that.
    """
    spellings = (typed.where(F.col("vendor_id").isNotNull() & F.col("invoice_id").isNotNull())
                 .groupBy(F.col("ingested_date").alias("run_date"), "vendor_id", "invoice_id")
                 .agg(F.count(F.lit(1)).alias("rows")))
    invoice, place = F.col("invoice_id"), F.col("place")
    # place 0 leaves out nothing; in a run of equal characters each place gives the same key, so the last one does
    places = spellings.withColumn("place", F.explode(F.sequence(F.lit(0), F.length(invoice)))).where(
        (place == 0) | (invoice.substr(place, F.lit(1)) != invoice.substr(place + 1, F.lit(1))))
    key = F.xxhash64("run_date", "vendor_id", F.overlay(invoice, F.lit(""), place, F.lit(1)))
    keyed = places.repartition(key).select(
        "run_date", "vendor_id", key.alias("key"), F.struct("invoice_id", "rows").alias("a"))
    later = Window.partitionBy("key", "run_date", "vendor_id").orderBy("a").rowsBetween(1, Window.unboundedFollowing)
    pairs = keyed.withColumn("others", F.collect_list("a").over(later)).withColumn("b", F.explode("others")).select(
        "run_date", "vendor_id", F.col("a.invoice_id").alias("invoice_a"), F.col("b.invoice_id").alias("invoice_b"),
        F.col("a.rows").alias("rows_a"), F.col("b.rows").alias("rows_b"))
    return pairs.where(F.levenshtein("invoice_a", "invoice_b", 1) == 1).dropDuplicates(
        ["run_date", "vendor_id", "invoice_a", "invoice_b"])


def vendor_clusters(typed: DataFrame, max_vendors: int = 20) -> DataFrame:
    """(vendor_id, cluster_id, cluster_size) for vendors linked through shared
    invoice numbers; invoices used by more than ``max_vendors`` codes are
    ignored as placeholders. cluster_id is the smallest code of the cluster."""
    pairs = typed.where(F.col("vendor_id").isNotNull() & F.col("invoice_id").isNotNull()).select(
        "vendor_id", "invoice_id").distinct()
    per_invoice = pairs.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("nv"), F.min("vendor_id").alias("root"))
    linked = per_invoice.where((F.col("nv") >= 2) & (F.col("nv") <= max_vendors))
    star = pairs.join(linked, "invoice_id").where(F.col("vendor_id") != F.col("root")).select(
        F.col("vendor_id").alias("src"), F.col("root").alias("dst"))
    labels = connected_components(star, "src", "dst")
    size = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(size, "component").select(F.col("node").alias("vendor_id"),
                                                 F.col("component").alias("cluster_id"), "cluster_size")


def vendor_name_collisions(vendors: DataFrame) -> DataFrame:
    """Name keys held by two or more distinct vendor codes."""
    keyed = vendors.where(F.col("vendor_id").isNotNull() & F.col("vendor_name").isNotNull()).select(
        "vendor_id", name_key("vendor_name").alias("name_key")).distinct()
    g = keyed.groupBy("name_key").agg(F.array_sort(F.collect_list("vendor_id")).alias("codes"))
    g = g.withColumn("code_count", F.size("codes").cast("bigint"))
    return g.where(F.col("code_count") >= 2)


# ------------------------------------------------------------------ robust statistics


# Greenwald-Khanna accuracy used to bracket the middle ranks: the bracket
# holds about 4 / accuracy of a group's rows, and the sketch a small multiple of accuracy.
MEDIAN_BRACKET_ACCURACY = 10_000
# Room for ten decimals in sums and differences, which a full-width decimal would cut.
EXACT, EXACT_LIMIT = "decimal(34,10)", "1e22"


def exact_median(rows: DataFrame, key: str, value: str,
                 accuracy: int = MEDIAN_BRACKET_ACCURACY) -> DataFrame:
    """(key, n, median) per group: the middle value, or the mean of the two
    middle values for an even count, computed exactly without sorting a
    whole group in one task.

    A Greenwald-Khanna sketch (mergeable, combined map-side) brackets the two
    middle ranks: its values at 0.5 -/+ 2 / accuracy lie within n / accuracy
    ranks of their targets, so both middle values fall inside the bracket.
    One further pass counts the rows below the bracket as one, and those inside by
    value; only these few counts are ordered. ``rows`` is read twice.
    """
    eps = 2.0 / accuracy
    stats = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy)
        .alias("_b"))
    stats = stats.select(key, "n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    known = F.when(F.col(value) >= F.col("_lo"), F.col(value))
    counts = rows.select(key, value).join(stats, key).where(F.col(value) <= F.col("_hi")).groupBy(
        key, known.alias("_v")).agg(F.count(F.lit(1)).alias("_c"), F.first("n").alias("n"))
    w = Window.partitionBy(key).orderBy(F.col("_v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_c").over(w))
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    agg = cum.groupBy(key).agg(
        F.first("n").alias("n"),
        F.min(F.when(F.col("_cum") >= lo, F.col("_v"))).alias("_m1"),
        F.min(F.when(F.col("_cum") >= hi, F.col("_v"))).alias("_m2"))
    return agg.select(key, "n", ((F.col("_m1") + F.col("_m2")) / 2).alias("median"))


def amount_outliers(typed: DataFrame, min_rows: int = 20, k: int = 10) -> DataFrame:
    """Rows far above their vendor's usual amount: amount > median + k * MAD,
    for vendors with at least ``min_rows`` positive amounts and MAD > 0.
    Median and MAD are exact to all nine decimals (see :func:`exact_median`);
    for them, amounts above 1e22 count as 1e22. The typed amounts and the medians
    are stored, as several passes read them."""
    rows = stored(typed.where(F.col("vendor_id").isNotNull() & (F.col("amount") > 0)).select(
        "ingested_date", "transaction_id", "vendor_id", "amount",
        F.least("amount", F.lit(EXACT_LIMIT).cast(AMOUNT_TYPE)).cast(EXACT).alias("_exact")), "outlier-amounts")
    med = stored(exact_median(rows, "vendor_id", "_exact").where(F.col("n") >= min_rows).withColumn(
        "median", F.col("median").cast(EXACT)), "outlier-medians")
    dev = rows.join(med.select("vendor_id", F.col("median").alias("_m")), "vendor_id").select(
        "vendor_id", F.abs(F.col("_exact") - F.col("_m")).alias("d"))
    mad = exact_median(dev, "vendor_id", "d").select("vendor_id", F.col("median").cast("decimal(34,11)").alias("mad"))
    stats = med.join(mad, "vendor_id").where(F.col("mad") > 0)
    flagged = rows.join(stats, "vendor_id").where(
        F.col("_exact") > F.col("median") + F.lit(k) * F.col("mad"))
    return flagged.select(F.col("ingested_date").alias("run_date"), "transaction_id",
                          "vendor_id", F.col("amount").cast(AMOUNT_TYPE).alias("amount"),
                          F.col("median").cast("double").alias("vendor_median"),
                          F.col("mad").cast("double").alias("vendor_mad"))
