"""What is usual for a vendor, and what isn't: lasting changes of its spend, and codes that
are hardly ever booked together."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnaudit.functions.levels import level_changes

CODES = ("vendor_id", "gl_account", "cost_center")


def vendor_spend_changes(typed: DataFrame) -> DataFrame:
    """(vendor_id, change_date, mean_before, mean_after): days from which on a vendor's daily spend had another level.

    A vendor's series has the sum of its positive amounts for every calendar day from the first to the last day
    of all rows. It is split by cumulative sums of the deviations from its mean, and each part again (see
    :func:`txnaudit.functions.levels.change_points`). Rows are summed by day first, so a
    vendor's series has one number a day, however many rows it has.
    """
    first, last = typed.agg(F.min("ingested_date"), F.max("ingested_date")).first()
    days = (last - first).days + 1 if first else 0
    number = F.datediff("ingested_date", F.lit(first).cast("date"))
    daily = typed.where(F.col("vendor_id").isNotNull() & (F.col("amount") > 0)).groupBy(
        "vendor_id", number.alias("day")).agg(F.sum("amount").alias("amount"))
    series = daily.groupBy("vendor_id").agg(F.collect_list(F.struct("day", "amount")).alias("amounts"))
    found = series.mapInArrow(level_changes(days), "vendor_id string, day int, mean_before double, mean_after double")
    return found.select("vendor_id", F.date_add(F.lit(first).cast("date"), F.col("day")).alias("change_date"),
                        "mean_before", "mean_after")


def unusual_code_combinations(typed: DataFrame, min_expected=5, max_ratio=0.25) -> DataFrame:
    """Pairs and triples of vendor, account and cost center that occur together far less often than their single codes suggest.

    With N rows, a combination is expected N times the product of its codes' shares. Returned are those expected at least
    ``min_expected`` times that occur at most ``max_ratio`` times as often. Rows without all three codes are left out.
    Both limits are compared in whole numbers. All counts come from one table of distinct triples.
    """
    triples = typed.where(" AND ".join(f"{c} IS NOT NULL" for c in CODES)).groupBy(*CODES).agg(F.count(F.lit(1)).alias("rows"))
    total = triples.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    whole = lambda number: F.lit(Decimal(number))
    least, ratio, out = Fraction(str(min_expected)), Fraction(str(max_ratio)), None
    for codes in [*combinations(CODES, 2), CODES]:
        found = triples.groupBy(*codes).agg(F.sum("rows").alias("rows"))
        product, scale = whole(1), total ** (len(codes) - 1)
        for c in codes:
            found = found.join(triples.groupBy(c).agg(F.sum("rows").alias(f"{c}_rows")), c)
            product = product * F.col(f"{c}_rows").cast("decimal(12,0)")
        found = found.withColumn("product", product.cast("decimal(38,0)")).where(
            (F.col("product") * least.denominator >= whole(scale * least.numerator))
            & (F.col("rows").cast("decimal(12,0)") * whole(scale * ratio.denominator) <= F.col("product") * ratio.numerator))
        found = found.select(*(F.col(c) if c in codes else F.lit(None).cast("string").alias(c) for c in CODES),
                             "rows", (F.col("product").cast("double") / float(scale or 1)).alias("expected_rows"))
        out = found if out is None else out.unionByName(found)
    return out
