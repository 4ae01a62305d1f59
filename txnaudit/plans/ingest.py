"""Loading landing CSV files into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnaudit.sources import landing as L
from txnaudit.sources.warehouse import Warehouse


def load_lines(wh: Warehouse, lines: DataFrame, mode: str = "append",
               null_tokens: tuple[str, ...] = ("",)) -> dict:
    """Load numbered landing lines into the raw table.

    Well-formed lines bind by header name and are stamped with their file's
    day. Blank and malformed lines go to the landing_quarantine table, and
    landing_loads reports per file the rows loaded or the identical file it was
    skipped for. ``mode='append'`` appends to all three tables (a file delivered
    twice under two names loads twice); ``mode='replace'`` replaces the days being
    loaded in each, and skips a file identical to a smaller-named file of the same day.
    Returns {'rows': n, 'days': [...]}.
    """
    day = L.file_day().alias("ingested_date")
    classified = L.classify(lines)
    files = lines.select("file_name").distinct().withColumn("skipped_for", F.lit(None).cast("string"))
    if mode == "replace":
        files = L.kept_files(lines)
        classified = classified.join(files.where(F.col("skipped_for").isNull()).select("file_name"),
                                     "file_name", "left_semi")
    wh.ensure_tables(["raw_transactions", "landing_quarantine", "landing_loads"])
    days = [r[0] for r in lines.select(day).distinct().collect() if r[0]] if mode == "replace" else None

    def store(table: str, rows: DataFrame) -> dict:
        return wh.append(table, rows) if days is None else wh.replace_days(table, rows, days)

    store("landing_quarantine", L.malformed(classified).withColumn("ingested_date", day))
    loaded = classified.groupBy("file_name").agg(F.count_if(F.col("kind") == "DATA").alias("rows_loaded"))
    report = files.join(loaded, "file_name", "left").fillna(0, ["rows_loaded"]).withColumn("ingested_date", day)
    result = store("raw_transactions", L.to_raw(L.bind_columns(classified, null_tokens=null_tokens)))
    store("landing_loads", report)
    return result


def ingest_folder(spark: SparkSession, wh: Warehouse, landing_root: str,
                  mode: str = "append", day: str | None = None,
                  null_tokens: tuple[str, ...] = ("",)) -> dict:
    """Read the CSV files under ``landing_root`` and load them (see load_lines):
    all, or those whose own name carries the day (yyyy-MM-dd)."""
    lines = L.read_lines(spark, landing_root, f"*{day}*.csv" if day else "*.csv")
    if day:
        lines = lines.where(L.file_day() == day)
    return load_lines(wh, lines, mode, null_tokens)
