"""Structured Streaming jobs: file-arrival ingest and incremental validation.

Each job uses ``foreachBatch`` with a checkpoint. A micro-batch lands its rows
by day, in folders named for its batch id that it overwrites, so a batch
replayed after a failure or restart replaces its own output instead of
adding to it: progress is exactly-once without a transactional table format.

Validation cannot be judged per batch (a later row can turn an earlier row of
the same day into a duplicate), so each batch recomputes every day it
touches from all rows landed so far and replaces those days downstream. It
lists and reads the folders of these days alone, however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from txnaudit.functions.typing import safe_date
from txnaudit.operators import rules as R
from txnaudit.operators import summary as S
from txnaudit.operators.normalize import normalize
from txnaudit.plans.validation import validate_run_dates
from txnaudit.schemas import RAW_COLUMNS, RAW_TRANSACTIONS
from txnaudit.sources import landing as L
from txnaudit.sources.warehouse import Warehouse

ISSUE_COUNTS_SCHEMA = "rule_name string, severity string, cnt bigint, run_date date"
VENDOR_DAYS_SCHEMA = "vendor_id string, rule_name string, exceptions bigint, run_date date"
VENDOR_ALERTS_SCHEMA = "vendor_id string, rule_name string, first_day date, alerted_day date, batch bigint"


def landed_raw(spark: SparkSession, path: str, days: list[str] | None = None) -> DataFrame:
    """Raw rows landed by a streaming job: all of them, or those of days that have some."""
    schema = StructType(RAW_TRANSACTIONS.fields + [StructField("day", DateType()), StructField("batch", LongType())])
    folders = [path] if days is None else [f"{path}/day={d}" for d in days]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*RAW_COLUMNS)


def _land(df: DataFrame, path: str, batch_id: int) -> list[str]:
    """Store a batch's raw rows by typed day, and return these days: a short list (days, not rows).

    Rows are brought together by day first, else every task would write a small file for every day.
    """
    landed = Observation()
    dated = df.select(*RAW_COLUMNS, safe_date("ingested_date").alias("day"), F.lit(batch_id).alias("batch"))
    (dated.hint("rebalance", "day").observe(landed, F.collect_set(F.col("day").cast("string")).alias("days"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy("day", "batch").parquet(path))
    return sorted(landed.get["days"])


def start_landing_ingest(spark: SparkSession, files_glob: str, landing_root: str,
                         raw_path: str, quarantine_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load landing CSV files as they arrive, each file exactly once.

    ``files_glob`` selects the files (for example ``<root>/landing/*/*.csv``);
    file names are reported relative to ``landing_root``. Well-formed lines are
    landed under ``raw_path`` (read them with :func:`landed_raw`), blank and
    malformed lines under ``quarantine_path``.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.text(files_glob).select("value", "_metadata")

    def load(batch: DataFrame, batch_id: int) -> None:
        classified = L.classify(L.number_lines(batch, landing_root))
        (L.malformed(classified).write.mode("overwrite")
         .parquet(f"{quarantine_path}/batch={batch_id}"))
        _land(L.to_raw(L.bind_columns(classified)), raw_path, batch_id)

    return (stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
            .start())


def start_day_validation(spark: SparkSession, raw_stream: DataFrame, wh: Warehouse,
                         vendors: DataFrame, cost_centers: DataFrame,
                         control_rules: DataFrame | None, landed_path: str, checkpoint: str,
                         threshold=5000) -> StreamingQuery:
    """Validate raw rows as they stream in: each batch is landed idempotently,
    then every day it touches is validated in full from all landed rows
    (validated rows, exception log and summary replaced for those days)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        days = _land(batch, landed_path, batch_id)
        if days:
            # their folders hold no other days, so all that is landed there is validated, without looking for its days
            validate_run_dates(wh, landed_raw(spark, landed_path, days), vendors, cost_centers,
                               control_rules=control_rules, threshold=threshold)

    return (raw_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .start())


def _replace_days(counts: DataFrame, days: list[str], path: str) -> None:
    """Replace the day partitions (run_date) of a table of counts; a day without any keeps no stale ones."""
    written = Observation()
    (counts.observe(written, F.collect_set(F.col("run_date").cast("string")).alias("days"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(path))
    for d in set(days) - set(written.get["days"]):
        counts.drop("run_date").limit(0).write.mode("overwrite").parquet(f"{path}/run_date={d}")


def _issue_counts(typed: DataFrame, vendors: DataFrame, cost_centers: DataFrame, threshold) -> DataFrame:
    """Exceptions of the built-in controls per day, rule and severity. Copies of an invoice are counted
    by their groups: a count needn't mark each copy, which would join the rows with the groups."""
    by_row = [r for r in R.builtin_rules(threshold) if R.DUP_FLAG not in r.needs]
    counts = S.issue_counts(R.validate(typed, by_row, vendors, cost_centers))
    name, severity, _ = R.DUPLICATE_INVOICE
    copies = R.duplicate_groups(typed).groupBy(F.col("ingested_date").alias("run_date")).agg(F.sum("cnt").alias("cnt"))
    return counts.unionByName(copies.withColumns({"rule_name": F.lit(name), "severity": F.lit(severity)}))


def start_exception_counts(spark: SparkSession, raw_stream: DataFrame, counts_path: str,
                           vendors: DataFrame, cost_centers: DataFrame, landed_path: str,
                           checkpoint: str, threshold=5000) -> StreamingQuery:
    """Maintain per-day, per-rule exception counts of the built-in controls.
    Each batch recounts the days it touches from all landed rows and replaces
    those day partitions of the counts table (read with read_counts)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        days = _land(batch, landed_path, batch_id)
        if not days:
            return
        typed = normalize(landed_raw(spark, landed_path, days))
        counts = _issue_counts(typed, vendors, cost_centers, threshold)
        _replace_days(counts.select("rule_name", "severity", "cnt", "run_date"), days, counts_path)

    return (raw_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .start())


def read_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The counts table kept by :func:`start_exception_counts`."""
    return spark.read.schema(ISSUE_COUNTS_SCHEMA).parquet(counts_path).select(
        "run_date", "rule_name", "severity", "cnt")


def vendor_episodes(vendor_days: DataFrame, quiet_days: int = 7) -> DataFrame:
    """Exceptions of one vendor and control as episodes: (vendor_id, rule_name, first_day, last_day, exceptions).

    An episode lasts as long as each day with exceptions is at most ``quiet_days`` after the one before.
    vendor_days has one row per vendor, control and day. Exceptions without a vendor form episodes of their own.
    """
    in_order = Window.partitionBy("vendor_id", "rule_name").orderBy("run_date")
    opens = F.coalesce(F.datediff("run_date", F.lag("run_date").over(in_order)) > quiet_days, F.lit(True))
    numbered = vendor_days.withColumn("_opens", opens.cast("int")).withColumn("_episode", F.sum("_opens").over(in_order))
    return numbered.groupBy("vendor_id", "rule_name", "_episode").agg(
        F.min("run_date").alias("first_day"), F.max("run_date").alias("last_day"),
        F.sum("exceptions").alias("exceptions")).drop("_episode")


def start_vendor_alerts(spark: SparkSession, raw_stream: DataFrame, days_path: str, alerts_path: str,
                        landed_path: str, checkpoint: str, quiet_days: int = 7, threshold=5000) -> StreamingQuery:
    """Alert on a vendor's severe exceptions when an episode opens, and not again while it lasts.

    Each batch judges the days it touches on all their landed rows and replaces their counts (read them with
    :func:`read_vendor_days`). An episode of a vendor and control it touched raises an alert (:func:`read_vendor_alerts`) unless an
    earlier batch alerted on one of its days. A batch overwrites its own alerts and looks at those of earlier
    ones alone, so a replay after a restart neither loses nor repeats any. A late row that joins two
    episodes raises none; one that was alerted and turns out clean keeps its alert.
    """
    severe = [R.positive(), R.unique_pair(), R.approval(threshold)]
    key = ["vendor_id", "rule_name"]

    def run(batch: DataFrame, batch_id: int) -> None:
        days = _land(batch, landed_path, batch_id)
        if not days:
            return
        exceptions = R.validate(normalize(landed_raw(spark, landed_path, days)), severe)
        _replace_days(exceptions.groupBy(*key, "run_date").agg(F.count(F.lit(1)).alias("exceptions")).select(
            *key, "exceptions", "run_date"), days, days_path)

        known = read_vendor_days(spark, days_path)
        same = lambda a, b: a["vendor_id"].eqNullSafe(b["vendor_id"]) & (a["rule_name"] == b["rule_name"])
        now = known.where(F.col("run_date").isin([F.lit(d).cast("date") for d in days])).groupBy(*key).agg(
            F.max("run_date").alias("alerted_day"))
        episodes = vendor_episodes(known.join(now, same(known, now), "left_semi"), quiet_days)
        told = read_vendor_alerts(spark, alerts_path).where(F.col("batch") < batch_id)
        new = episodes.join(told, same(episodes, told) & told["alerted_day"].between(
            episodes["first_day"], episodes["last_day"]), "left_anti")
        add(new.select(*key, "first_day", F.col("last_day").alias("alerted_day"), F.lit(batch_id).alias("batch")))

    def add(alerts: DataFrame) -> None:
        """Batches without alerts leave no folder."""
        (alerts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("alerted_day", "batch").parquet(alerts_path))

    add(spark.createDataFrame([], VENDOR_ALERTS_SCHEMA))
    return (raw_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .start())


def read_vendor_days(spark: SparkSession, days_path: str) -> DataFrame:
    """Severe exceptions per vendor, control and day, as kept by :func:`start_vendor_alerts`."""
    return spark.read.schema(VENDOR_DAYS_SCHEMA).parquet(days_path)


def read_vendor_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts raised by :func:`start_vendor_alerts`, with the batch that raised each."""
    return spark.read.schema(VENDOR_ALERTS_SCHEMA).parquet(alerts_path)
