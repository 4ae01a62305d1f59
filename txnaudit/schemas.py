"""Fixed schemas of the control tables.

Every column is nullable and no key is declared; columns are always bound by
name, and the order below is the order tables are written in.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, DateType, DecimalType, DoubleType, LongType, StringType, StructField,
    StructType, TimestampType,
)

_TYPES: dict[str, DataType] = {
    "STRING": StringType(), "DOUBLE": DoubleType(), "DATE": DateType(),
    "TIMESTAMP": TimestampType(), "BIGINT": LongType(), "BOOLEAN": BooleanType(),
    "DECIMAL(38,9)": DecimalType(38, 9),
}


def _schema(spec: str) -> StructType:
    """A nullable schema from 'name TYPE, ...' using the few types above."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

TRANSACTION_COLUMNS = [
    "transaction_id", "posting_date", "vendor_id", "amount", "currency", "cost_center",
    "gl_account", "invoice_id", "approval_status", "source_system", "created_at",
]

RAW_TRANSACTIONS = _schema(
    "transaction_id STRING, posting_date STRING, vendor_id STRING, amount DOUBLE, "
    "currency STRING, cost_center STRING, gl_account STRING, invoice_id STRING, "
    "approval_status STRING, source_system STRING, created_at STRING, ingested_date STRING")

VALIDATED_TRANSACTIONS = _schema(
    "transaction_id STRING, posting_date DATE, vendor_id STRING, amount DECIMAL(38,9), "
    "currency STRING, cost_center STRING, gl_account STRING, invoice_id STRING, "
    "approval_status STRING, source_system STRING, created_at TIMESTAMP, ingested_date DATE")

TRANSACTION_EXCEPTIONS = _schema(
    "run_date DATE, transaction_id STRING, rule_name STRING, severity STRING, "
    "description STRING, amount DECIMAL(38,9), vendor_id STRING, invoice_id STRING, "
    "detected_at TIMESTAMP")

DAILY_SUMMARY = _schema(
    "run_date DATE, total_transactions BIGINT, flagged_transactions BIGINT, "
    "high_severity_count BIGINT, medium_severity_count BIGINT, low_severity_count BIGINT, "
    "flagged_percent DOUBLE, created_at TIMESTAMP")

VENDOR_MASTER = _schema("vendor_id STRING, vendor_name STRING, status STRING")

COST_CENTER_MASTER = _schema("cost_center STRING, department STRING, status STRING")

VENDOR_MASTER_HISTORY = StructType([
    StructField("vendor_id", StringType()), StructField("valid_from", TimestampType()), StructField("valid_to", TimestampType()),
    StructField("names", ArrayType(StringType())), StructField("statuses", ArrayType(StringType())),
    StructField("rows", LongType()), StructField("amount_total", DecimalType(38, 9))])

ALERTS = _schema(
    "run_date DATE, reason STRING, subject STRING, body STRING")

# Lines set aside while loading landing files, and what became of each file.
LANDING_QUARANTINE = _schema(
    "file_name STRING, line_no BIGINT, reason STRING, field_count BIGINT, expected BIGINT, ingested_date STRING")

LANDING_LOADS = _schema("file_name STRING, rows_loaded BIGINT, skipped_for STRING, ingested_date STRING")

EXCEPTION_COLUMNS = [f.name for f in TRANSACTION_EXCEPTIONS.fields]
SUMMARY_COLUMNS = [f.name for f in DAILY_SUMMARY.fields]
VALIDATED_COLUMNS = [f.name for f in VALIDATED_TRANSACTIONS.fields]
RAW_COLUMNS = [f.name for f in RAW_TRANSACTIONS.fields]

AMOUNT_TYPE = "decimal(38,9)"
