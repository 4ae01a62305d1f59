"""User-defined controls written as full SQL queries.

A control's query returns the transactions that break it. It may join and
aggregate, and names its inputs in braces: {transactions} (typed rows of the days
under validation), {vendors}, {cost_centers} and {exceptions} (the stored log).
:threshold is the approval threshold. The day of a row is its ingested_date; a query
that names :run_date instead runs once for each day, on that day's rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnaudit.functions.typing import date_literal
from txnaudit.schemas import EXCEPTION_COLUMNS
from txnaudit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QueryControl:
    name: str
    severity: str
    description: str
    query: str


VENDOR_DAY_TOTAL = QueryControl(
    "VENDOR_DAY_TOTAL", "HIGH", "Vendor's total of the day is ten times the approval threshold or more", """
    SELECT t.* FROM {transactions} t JOIN (
        SELECT ingested_date, vendor_id FROM {transactions} WHERE amount > 0
        GROUP BY ingested_date, vendor_id HAVING sum(amount) >= 10 * :threshold) large
      ON t.ingested_date = large.ingested_date AND t.vendor_id = large.vendor_id
    WHERE t.amount > 0""")

INACTIVE_COST_CENTER = QueryControl(
    "INACTIVE_COST_CENTER", "MEDIUM", "Cost center is inactive", """
    SELECT t.* FROM {transactions} t LEFT SEMI JOIN {cost_centers} c
      ON t.cost_center = c.cost_center AND c.status = 'INACTIVE'""")


def _exceptions(control: QueryControl, inputs: dict[str, DataFrame], days: list[str], threshold,
                detected_at) -> DataFrame:
    typed = inputs["transactions"]
    spark = typed.sparkSession
    if ":run_date" in control.query:
        found = reduce(DataFrame.unionByName, [
            spark.sql(control.query, {"threshold": threshold, "run_date": d},
                      **inputs | {"transactions": typed.where(F.col("ingested_date") == date_literal(d))})
            for d in days])
    else:
        found = spark.sql(control.query, {"threshold": threshold}, **inputs)
    return found.select(
        F.col("ingested_date").alias("run_date"), "transaction_id", F.lit(control.name).alias("rule_name"),
        F.lit(control.severity).alias("severity"), F.lit(control.description).alias("description"),
        "amount", "vendor_id", "invoice_id", detected_at.alias("detected_at")).select(*EXCEPTION_COLUMNS)


def log_query_exceptions(wh: Warehouse, controls: list[QueryControl], days: list[str], threshold,
                         detected_at) -> dict[str, str]:
    """Append the controls' exceptions on the stored days to the exception log.

    Returns {control: error} of those that cannot run, such as a query that names an
    unknown column or returns no transactions; they are also logged as warnings, and
    stop no other control.
    """
    typed = wh.read("validated_transactions").where(F.col("ingested_date").isin([date_literal(d) for d in days]))
    inputs = {"transactions": typed, "vendors": wh.read("vendor_master"),
              "cost_centers": wh.read("cost_center_master"), "exceptions": wh.read("transaction_exceptions")}
    found, failed = [], {}
    for control in controls if days else []:
        try:
            found.append(_exceptions(control, inputs, days, threshold, detected_at))
        except (ParseException, AnalysisException) as error:
            failed[control.name] = str(error).split("\n")[0]
            log.warning("control %s cannot run: %s", control.name, failed[control.name])
    if found:
        wh.append("transaction_exceptions", reduce(DataFrame.unionByName, found))
    return failed
