"""Typing raw transactions (raw -> validated) and restricting to run dates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnaudit.functions.typing import date_literal, safe_amount, safe_date, safe_timestamp
from txnaudit.schemas import VALIDATED_COLUMNS


def normalize(raw: DataFrame) -> DataFrame:
    """Type every raw row.

    posting_date and created_at become DATE / TIMESTAMP or NULL when they do not
    parse; amount becomes DECIMAL(38,9) or NULL; the other eight text columns
    pass through untouched. ingested_date is the raw stamp parsed as a date, so
    an unpadded stamp joins its ISO day; rows whose stamp does not parse are
    dropped. Repeated rows are kept.

    This is a projection and a filter, no shuffle.
    """
    stamped = raw.withColumn("ingested_date", safe_date("ingested_date")).where(
        F.col("ingested_date").isNotNull())
    typed = stamped.select(
        F.col("transaction_id"),
        safe_date("posting_date").alias("posting_date"),
        F.col("vendor_id"),
        safe_amount("amount").alias("amount"),
        F.col("currency"),
        F.col("cost_center"),
        F.col("gl_account"),
        F.col("invoice_id"),
        F.col("approval_status"),
        F.col("source_system"),
        safe_timestamp("created_at").alias("created_at"),
        F.col("ingested_date"),
    )
    return typed.select(*VALIDATED_COLUMNS)


def for_dates(df: DataFrame, column: str, dates: Iterable) -> DataFrame:
    """Keep rows whose date column is one of the requested dates."""
    return df.where(F.col(column).isin([date_literal(d) for d in dates]))


def raw_of_dates(raw: DataFrame, dates: Iterable) -> DataFrame:
    """Raw rows of the requested ingestion days, by a filter that reaches the scan.

    The stamp column is read first; the spellings that parse to a requested day (few:
    one per day and way to write it) then select the rows.
    """
    stamps = raw.select(F.col("ingested_date").alias("stamp")).distinct().withColumn("day", safe_date("stamp"))
    spellings = [r["stamp"] for r in for_dates(stamps, "day", dates).select("stamp").collect()]
    return raw.where(F.col("ingested_date").isin(spellings))


def typed_for_dates(raw: DataFrame, dates: Iterable) -> DataFrame:
    """Typed rows of the requested ingestion days only.

    Membership is decided on the parsed stamp, so an unpadded or space-padded
    stamp belongs to its ISO day. Stored tables are partitioned by the typed
    day, so reads of them prune partitions instead.
    """
    return normalize(raw_of_dates(raw, [str(d) for d in dates]))
