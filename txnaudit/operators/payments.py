"""Payments seen together with others: credits and what they cancel, small payments
before a large one, and invoices that the history already holds.

All of them depend on the order of a vendor's rows. None sorts a vendor's whole history in one
task: what earlier days contribute is counted by day first, so only the rows of one day
are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnaudit.operators.rules import MAX_BROADCAST_KEYS
from txnaudit.schemas import AMOUNT_TYPE


def match_reversals(typed: DataFrame) -> DataFrame:
    """Each credit (negative amount) with the payment it cancels.

    A credit can cancel a payment of its vendor with exactly the opposite amount, of the same or an earlier
    day. Credits choose by day, then transaction id (NULL first), and take the last payment in that order
    that is still unused. Without one, payment_date and payment_id are NULL. Rows without a vendor take no part.

    Payments of one vendor and amount pile up and credits take from the top. How high the pile is
    before a day follows from daily counts. A payment's place in the pile is its level; at each level,
    payments and the credits that take them alternate, at most one of each a day.
    """
    pile = ["vendor_id", "size"]
    rows = typed.where(F.col("vendor_id").isNotNull() & (F.col("amount") != 0)).select(
        "vendor_id", F.abs("amount").alias("size"), (F.col("amount") < 0).alias("credit"),
        F.col("ingested_date").alias("day"), "transaction_id")
    rows = rows.join(rows.where("credit").select(*pile).distinct(), pile, "left_semi")

    days = rows.groupBy(*pile, "day").agg(
        F.count_if(~F.col("credit")).alias("paid"), F.count_if("credit").alias("credited"))
    by_day = Window.partitionBy(*pile).orderBy("day")
    days = days.withColumn("sum", F.sum(F.col("paid") - F.col("credited")).over(by_day))
    days = days.withColumn("height", F.col("sum") - F.least(F.lit(0), F.min("sum").over(by_day)))
    days = days.select(*pile, "day", "paid", F.lag("height", 1, 0).over(by_day).alias("before"))

    nth = F.row_number().over(Window.partitionBy(*pile, "day", "credit").orderBy("transaction_id"))
    level = F.col("before") + F.when(F.col("credit"), F.col("paid") - F.col("nth") + 1).otherwise(F.col("nth"))
    rows = rows.withColumn("nth", nth).join(days, [*pile, "day"]).withColumn("level", level)
    last = F.lag(F.struct("day", "transaction_id")).over(
        Window.partitionBy(*pile, "level").orderBy("day", "credit"))
    paired = rows.withColumn("payment", F.when(F.col("level") > 0, last))
    return paired.where("credit").select(
        F.col("day").alias("run_date"), "transaction_id", "vendor_id", (-F.col("size")).cast(AMOUNT_TYPE).alias("amount"),
        F.col("payment.day").alias("payment_date"), F.col("payment.transaction_id").alias("payment_id"))


def small_then_large(typed: DataFrame, small=500, large=5000, min_run: int = 3) -> DataFrame:
    """Large payments that directly follow a run of small ones to the same vendor.

    A run is what was created since the vendor's last payment that wasn't small. Payments created at the same
    moment don't precede each other; repeated rows count once. Runs are numbered by the payments that end
    them: those of earlier days are counted by day, those of the same day in order.
    """
    rows = typed.where(F.col("vendor_id").isNotNull() & F.col("created_at").isNotNull() & (F.col("amount") > 0)).select(
        "vendor_id", "transaction_id", "created_at", "amount").distinct()
    is_small = F.col("amount") < small
    moments = rows.groupBy("vendor_id", "created_at").agg(
        F.count_if(is_small).alias("small_rows"), F.sum(F.when(is_small, F.col("amount"))).alias("small_total"),
        F.max(~is_small).alias("ends")).withColumn("day", F.to_date("created_at"))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("vendor_id", "day").agg(F.count_if("ends").alias("ended"))
    days = days.select("vendor_id", "day", F.coalesce(F.sum("ended").over(before("vendor_id").orderBy("day")), F.lit(0)).alias("earlier"))
    today = F.coalesce(F.count_if("ends").over(before("vendor_id", "day").orderBy("created_at")), F.lit(0))
    moments = moments.withColumn("today", today).join(days, ["vendor_id", "day"]).withColumn("run", F.col("earlier") + F.col("today"))
    runs = moments.where("not ends").groupBy("vendor_id", "run").agg(
        F.sum("small_rows").alias("small_rows"), F.sum("small_total").cast(AMOUNT_TYPE).alias("small_total"),
        F.min("created_at").alias("run_start")).where(F.col("small_rows") >= min_run)
    ends = moments.where("ends").select("vendor_id", "created_at", "run").join(runs, ["vendor_id", "run"])
    return rows.where(F.col("amount") >= large).join(ends, ["vendor_id", "created_at"]).select(
        "vendor_id", "transaction_id", "created_at", "amount", "small_rows", "small_total", "run_start")


def billed_before(delivered: DataFrame, typed: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Delivered rows whose vendor and invoice the history already holds, exactly as written.

    delivered has file_name, line_no, transaction_id, vendor_id and invoice_id. A delivery is small beside the
    history, so its distinct pairs filter the history before anything is shuffled; more than
    ``max_broadcast_keys`` of them are joined by a shuffle instead.
    """
    pair = ["vendor_id", "invoice_id"]
    rows = delivered.where(F.col("vendor_id").isNotNull() & F.col("invoice_id").isNotNull()).select(
        "file_name", "line_no", "transaction_id", *pair)
    pairs = rows.select(*pair).distinct()
    if pairs.count() <= max_broadcast_keys:
        pairs = F.broadcast(pairs)
    billed = typed.select(*pair, "ingested_date").join(pairs, pair, "left_semi").groupBy(*pair).agg(
        F.count(F.lit(1)).alias("billed_rows"), F.min("ingested_date").alias("first_billed"),
        F.max("ingested_date").alias("last_billed"))
    return rows.join(billed, pair).select(
        "file_name", "line_no", "transaction_id", *pair, "billed_rows", "first_billed", "last_billed")
