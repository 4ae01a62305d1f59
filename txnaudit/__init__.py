"""Transaction controls on Spark.

Types daily transaction loads, runs financial controls over them, keeps an
auditable exception log with day-partitioned storage, summarizes each day and
decides which days need an alert. Every operator is a DataFrame -> DataFrame
function, so one plan serves a single day or a multi-month backfill.
"""

__all__ = ["schemas", "session"]
