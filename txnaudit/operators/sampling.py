"""Audit samples of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Equal rows are numbered in blocks of this many, so that no array grows with their number.
COPIES_PER_BLOCK = 10_000


def monetary_unit_sample(typed: DataFrame, sample_size: int = 500, seed: int = 0) -> DataFrame:
    """Draw transactions with a chance in proportion to their amount.

    The sampling interval is the total of all positive amounts divided by
    ``sample_size``; amounts of at least the interval are always drawn. ``weight`` is
    one over the chance, so amount * weight adds up to an estimate of the total. A row's draw is a
    hash of the seed, its values and its number among equal rows: splits and order of
    the input play no part.
    """
    population = typed.where(F.col("amount") > 0)
    total = population.agg(F.sum("amount").cast("double")).first()[0]
    chance = F.col("amount").cast("double") / F.lit(total).cast("double") * sample_size
    counted = population.groupBy(*typed.columns).agg(F.count(F.lit(1)).alias("_n"))
    blocks = counted.withColumn("_first", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"),
                                                              F.lit(COPIES_PER_BLOCK).cast("bigint"))))
    copies = blocks.withColumn("_copy", F.explode(F.sequence(
        F.col("_first"), F.least(F.col("_n"), F.col("_first") + (COPIES_PER_BLOCK - 1)))))
    nulls = [F.col(c).isNull() for c in typed.columns]
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_copy", *typed.columns, *nulls), 11) / F.lit(2.0 ** 53)
    return copies.withColumn("_p", F.least(chance, F.lit(1.0))).where(draw < F.col("_p")).select(
        F.col("ingested_date").alias("run_date"), "transaction_id", "vendor_id", "invoice_id", "amount",
        (1 / F.col("_p")).alias("weight"))
