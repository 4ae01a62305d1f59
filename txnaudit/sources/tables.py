"""Reading the input tables of a deployment.

Tables are Parquet datasets named ``<folder>/<table>.parquet``. Reads are
lazy: column pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW = "raw_transactions"
LANDING = "landing_lines"
VENDORS = "vendor_master"
VENDOR_LOADS = "vendor_master_loads"
COST_CENTERS = "cost_center_master"
MASTER_FEED = "master_feed"
CONTROL_RULES = "control_rules"
REVIEWS = "exception_reviews"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named input table from a folder of Parquet datasets."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
