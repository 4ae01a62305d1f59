"""Reports on the history of the vendor master and on codes it does not know.

The history is a table of complete loads: all rows with one ``loaded_at``.
Loads are few (one a week, say), so their times are read to the driver; their
rows are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnaudit.schemas import AMOUNT_TYPE

MICROS_PER_DAY = 86_400_000_000


def _load_times(loads: DataFrame) -> list[int]:
    """The times of the loads in microseconds since 1970, in order."""
    return sorted(r[0] for r in loads.select(F.unix_micros("loaded_at")).distinct().collect())


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("bigint") for v in values]).cast("array<bigint>")


def _load_of(day: str, times: list[int]) -> Column:
    """The latest load of that UTC day or earlier; NULL before the first one."""
    day_end = (F.unix_date(day).cast("bigint") + 1) * MICROS_PER_DAY
    return F.array_max(F.filter(_longs(times), lambda t: t < day_end))


def _standings(loads: DataFrame) -> DataFrame:
    """(load, vendor_id, standing): INACTIVE where a load has the code as inactive and never as active, else GOOD."""
    active, inactive = (F.max(F.coalesce(F.col("status") == s, F.lit(False))) for s in ("ACTIVE", "INACTIVE"))
    return loads.where(F.col("vendor_id").isNotNull()).groupBy(
        F.unix_micros("loaded_at").alias("load"), "vendor_id").agg(
        F.when(inactive & ~active, "INACTIVE").otherwise("GOOD").alias("standing"))


def with_standing(df: DataFrame, loads: DataFrame, day: str) -> DataFrame:
    """Add ``standing``, the vendor's in the master of the row's day: UNKNOWN, INACTIVE or GOOD, and NULL before the first load."""
    dated = df.withColumn("load", _load_of(day, _load_times(loads)))
    return dated.join(_standings(loads), ["load", "vendor_id"], "left").withColumn(
        "standing", F.when(F.col("load").isNotNull(), F.coalesce("standing", F.lit("UNKNOWN")))).drop("load")


def vendor_master_drift(loads: DataFrame) -> DataFrame:
    """Codes that joined, left or changed name or status from one load to the next.

    Every row counts twice, as the state after its own load and as the state before
    the next one, so a single aggregation by load and code compares both. NULL codes
    are left out; a code absent from one load is REMOVED, then ADDED.
    """
    times = _load_times(loads)
    number = F.array_position(_longs(times), F.unix_micros("loaded_at"))
    sides = loads.where(F.col("vendor_id").isNotNull()).select(
        "vendor_id", "vendor_name", "status",
        F.explode(F.array(F.struct(number.alias("load"), F.lit(True).alias("now")),
                          F.struct((number + 1).alias("load"), F.lit(False).alias("now")))).alias("side"))
    now = F.col("side.now")

    def texts(column: str, side: Column) -> Column:
        return F.array_sort(F.collect_set(F.when(side, F.col(column))))

    states = sides.where(F.col("side.load").between(2, len(times))).groupBy("side.load", "vendor_id").agg(
        F.max(now).alias("_now"), F.max(~now).alias("_before"),
        texts("vendor_name", ~now).alias("names_before"), texts("vendor_name", now).alias("names_after"),
        texts("status", ~now).alias("statuses_before"), texts("status", now).alias("statuses_after"))
    differs = (F.col("names_before") != F.col("names_after")) | (F.col("statuses_before") != F.col("statuses_after"))
    change = (F.when(~F.col("_before"), "ADDED").when(~F.col("_now"), "REMOVED").when(differs, "CHANGED"))
    return states.withColumn("change", change).where(F.col("change").isNotNull()).select(
        F.timestamp_micros(F.get(_longs(times), F.col("load").cast("int") - 1)).alias("loaded_at"),
        "vendor_id", "change", "names_before", "names_after", "statuses_before", "statuses_after")


def vendor_check_as_of(typed: DataFrame, loads: DataFrame) -> DataFrame:
    """Spend per day and vendor that the master of that day did not hold as active.

    A day's master is the latest load of that UTC day or earlier; days before the
    first load are left out. Transactions are summed first, so the joins see one row
    per day and vendor.
    """
    times = _load_times(loads)
    spend = typed.where(F.col("vendor_id").isNotNull()).groupBy("ingested_date", "vendor_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount_total"))
    spend = spend.withColumn("load", _load_of("ingested_date", times)).where(F.col("load").isNotNull())
    held = _standings(loads)
    latest = held.where(F.col("load") == F.lit(times[-1] if times else None)).select(
        "vendor_id", F.col("standing").alias("standing_now"))
    unknown = F.lit("UNKNOWN")
    return (spend.join(held, ["load", "vendor_id"], "left")
            .withColumn("standing", F.coalesce("standing", unknown)).where(F.col("standing") != "GOOD")
            .join(latest, "vendor_id", "left")
            .select(F.col("ingested_date").alias("run_date"), "vendor_id", "standing",
                    F.coalesce("standing_now", unknown).alias("standing_now"), "rows", "amount_total"))


def vendor_master_history(typed: DataFrame, loads: DataFrame) -> DataFrame:
    """The loads of the master as one table of intervals, with the spend booked in each.

    A vendor's interval covers successive loads with the same names and statuses, as many as there are. It ends with the
    first load that differs or lacks the code; the last one is open (valid_to is NULL). rows and
    amount_total count the transactions on days whose master (see :func:`vendor_check_as_of`) is a load of the interval.
    """
    times = _load_times(loads)
    texts = lambda column: F.array_sort(F.collect_set(column))
    held = loads.where(F.col("vendor_id").isNotNull()).groupBy(
        F.array_position(_longs(times), F.unix_micros("loaded_at")).alias("load"), "vendor_id").agg(
        texts("vendor_name").alias("names"), texts("status").alias("statuses"))
    in_order = Window.partitionBy("vendor_id").orderBy("load")
    goes_on = F.lag(F.struct(F.col("load") + 1, "names", "statuses")).over(in_order) == F.struct("load", "names", "statuses")
    held = held.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("interval", F.sum("starts").over(in_order))

    day_end = (F.unix_date("ingested_date").cast("bigint") + 1) * MICROS_PER_DAY
    spend = typed.where(F.col("vendor_id").isNotNull()).groupBy(
        F.size(F.filter(_longs(times), lambda t: t < day_end)).cast("bigint").alias("load"), "vendor_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount_total"))
    at = lambda number: F.timestamp_micros(F.get(_longs(times), number.cast("int") - 1))
    return held.join(spend, ["load", "vendor_id"], "left").groupBy("vendor_id", "interval").agg(
        at(F.min("load")).alias("valid_from"), at(F.max("load") + 1).alias("valid_to"),
        F.min("names").alias("names"), F.min("statuses").alias("statuses"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.sum("amount_total").cast(AMOUNT_TYPE).alias("amount_total")).drop("interval")


def _code_key(code: str) -> Column:
    """Upper case without any white space."""
    return F.upper(F.regexp_replace(code, r"(?U)\s", ""))


def master_code_suggestions(typed: DataFrame, vendors: DataFrame, cost_centers: DataFrame) -> DataFrame:
    """The master code that an unknown code differs from only in case or white space.

    With several such master codes there is no suggestion, only their number. Both
    kinds of codes are counted in one pass over the transactions.
    """
    codes = typed.select("amount", F.explode(F.array(
        F.struct(F.lit("VENDOR").alias("kind"), F.col("vendor_id").alias("code")),
        F.struct(F.lit("COST_CENTER").alias("kind"), F.col("cost_center").alias("code")))).alias("c"))
    used = codes.where(F.col("c.code").isNotNull()).groupBy("c.kind", "c.code").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount_total"))
    known = vendors.select(F.lit("VENDOR").alias("kind"), F.col("vendor_id").alias("code")).union(
        cost_centers.select(F.lit("COST_CENTER"), "cost_center")).where(F.col("code").isNotNull()).distinct()
    by_key = known.groupBy("kind", _code_key("code").alias("key")).agg(
        F.count(F.lit(1)).alias("candidates"), F.min("code").alias("first"))
    return (used.join(known, ["kind", "code"], "left_anti").withColumn("key", _code_key("code"))
            .where(F.col("key") != "").join(by_key, ["kind", "key"])
            .select("kind", "code", F.when(F.col("candidates") == 1, F.col("first")).alias("suggestion"),
                    "candidates", "rows", "amount_total"))
