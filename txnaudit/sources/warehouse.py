"""Day-partitioned control tables on a shared file system.

Each table is a Parquet dataset under one root folder. Raw and validated rows
are partitioned by ingestion day, exceptions, summaries and alerts by run
date, so a day is replaced by overwriting its partition and every read of a
day prunes the others.

Writes assume one writer per table at a time; Parquet offers no transactions,
so a validation writes its summary last and a re-run rewrites whole days.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnaudit import schemas

# table name -> (schema, partition column)
TABLES: dict[str, tuple[StructType, str | None]] = {
    "raw_transactions": (schemas.RAW_TRANSACTIONS, "ingested_date"),
    "validated_transactions": (schemas.VALIDATED_TRANSACTIONS, "ingested_date"),
    "transaction_exceptions": (schemas.TRANSACTION_EXCEPTIONS, "run_date"),
    "daily_validation_summary": (schemas.DAILY_SUMMARY, "run_date"),
    "vendor_master": (schemas.VENDOR_MASTER, None),
    "cost_center_master": (schemas.COST_CENTER_MASTER, None),
    "vendor_master_history": (schemas.VENDOR_MASTER_HISTORY, None),
    "alerts": (schemas.ALERTS, "run_date"),
    "landing_quarantine": (schemas.LANDING_QUARANTINE, "ingested_date"),
    "landing_loads": (schemas.LANDING_LOADS, "ingested_date"),
}

# Tables holding a bounded number of rows per day (one summary or alert row),
# written with a fixed spread over tasks instead of an adaptive rebalance.
DAY_SIZED = {"daily_validation_summary", "alerts"}

CONTROL_TABLES = ("raw_transactions", "validated_transactions", "transaction_exceptions",
                  "daily_validation_summary", "vendor_master", "cost_center_master")


def _rebalanced(df: DataFrame, part: str | None, day_sized: bool = False) -> DataFrame:
    """Cluster rows by day before a partitioned write so each day lands in few
    files. Data-sized tables use the rebalance hint: adaptive execution splits
    a very large day into several tasks and merges small ones, so no single
    task owns a day. Tables with one row per day are hash-spread over the
    session's shuffle partitions, keeping many small files written in parallel."""
    if not part:
        return df
    if day_sized:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(n, part)
    return df.hint("rebalance", part)


class Warehouse:
    """Path-based control tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ layout
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, jpath

    def exists(self, table: str) -> bool:
        fs, p = self._fs_path(self.path(table))
        return bool(fs.exists(p))

    def _partition_exists(self, table: str, value: str) -> bool:
        _, part = TABLES[table]
        fs, p = self._fs_path(f"{self.path(table)}/{part}={value}")
        return bool(fs.exists(p))

    # ------------------------------------------------------------ create / read
    def ensure_tables(self, tables: Iterable[str] = CONTROL_TABLES) -> list[str]:
        """Create each table that is missing, empty, with its fixed schema and
        partitioning. Returns the names created; existing tables are untouched."""
        created = []
        for t in tables:
            if self.exists(t):
                continue
            schema, part = TABLES[t]
            empty = self.spark.createDataFrame([], schema)
            writer = empty.write.mode("errorifexists")
            if part:
                writer = writer.partitionBy(part)
            writer.parquet(self.path(t))
            created.append(t)
        return created

    def read(self, table: str) -> DataFrame:
        """The stored rows, columns in the table's declared order."""
        schema, _ = TABLES[table]
        return self.spark.read.schema(schema).parquet(self.path(table)).select(
            *[f.name for f in schema.fields])

    # ------------------------------------------------------------ writes
    def append(self, table: str, df: DataFrame) -> dict:
        """Append rows; returns {'rows': n, 'days': [...]} observed during the write."""
        schema, part = TABLES[table]
        obs = Observation(f"append_{table}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if part:
            metrics.append(F.collect_set(F.col(part).cast("string")).alias("days"))
        out = _rebalanced(df.select(*[f.name for f in schema.fields]), part,
                          table in DAY_SIZED).observe(obs, *metrics)
        writer = out.write.option("compression", "zstd").mode("append")
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(self.path(table))
        return dict(obs.get)

    def replace_days(self, table: str, df: DataFrame, days: Iterable | None = None) -> dict:
        """Replace whole day partitions with the rows of ``df``.

        Partitions present in ``df`` are overwritten dynamically in one job;
        other partitions are untouched. A requested day for which ``df`` has
        no rows is cleared by overwriting just that partition with nothing, so
        a day whose exceptions were all fixed does not keep stale rows.
        Returns {'rows': n, 'days': [days written], 'cleared': [...]}.
        """
        schema, part = TABLES[table]
        if part is None:
            raise ValueError(f"{table} is not partitioned by day")
        obs = Observation(f"replace_{table}")
        out = _rebalanced(df.select(*[f.name for f in schema.fields]), part,
                          table in DAY_SIZED).observe(
            obs, F.count(F.lit(1)).alias("rows"),
            F.collect_set(F.col(part).cast("string")).alias("days"))
        (out.write.option("compression", "zstd").mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(part).parquet(self.path(table)))
        result = dict(obs.get)
        written = set(result.get("days") or [])
        cleared = []
        for d in sorted({str(x) for x in (days or [])} - written):
            if self._partition_exists(table, d):
                self._clear_partition(table, d)
                cleared.append(d)
        result["cleared"] = cleared
        return result

    def _clear_partition(self, table: str, value: str) -> None:
        schema, part = TABLES[table]
        data_schema = StructType([f for f in schema.fields if f.name != part])
        empty = self.spark.createDataFrame([], data_schema)
        empty.write.mode("overwrite").parquet(f"{self.path(table)}/{part}={value}")

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace a whole table (used for new tables and unpartitioned ones)."""
        schema, part = TABLES[table]
        writer = df.select(*[f.name for f in schema.fields]).write.mode("overwrite")
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(self.path(table))

    def insert_absent(self, table: str, rows: DataFrame, key: str) -> DataFrame:
        """Append the rows whose ``key`` no stored row holds (exact match).

        Existing rows are never changed, so running it again inserts nothing.
        The inserted rows are pinned with a reliable checkpoint (in the shared
        checkpoint folder) before the append, because re-evaluating the anti
        join afterwards would find them already stored.
        """
        from txnaudit.session import shared_dir

        shared_dir(self.spark)
        stored_keys = self.read(table).select(F.col(key).alias("_k")).where(
            F.col("_k").isNotNull()).distinct()
        new_rows = rows.join(stored_keys, rows[key] == stored_keys["_k"], "left_anti")
        new_rows = new_rows.checkpoint(eager=True)
        self.append(table, new_rows)
        return new_rows
