"""Table layouts and the fixed vocabulary of the audit.

The ledger has thirteen columns; the first ten are the typed business record
and the last three carry the fault label and the posting/load timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(14, 2)
PRICE = DecimalType(10, 2)
# Sums of money keep two places and widen by ten digits, as Spark's sum does.
MONEY_SUM = DecimalType(24, 2)

LEDGER_CORE_COLUMNS = [
    "record_id",
    "month",
    "region",
    "product",
    "channel",
    "units_sold",
    "unit_price",
    "revenue",
    "cost",
    "profit",
]
LEDGER_COLUMNS = LEDGER_CORE_COLUMNS + ["anomaly_type", "posted_at", "loaded_at"]

LEDGER_SCHEMA = StructType(
    [
        StructField("record_id", StringType()),
        StructField("month", StringType()),
        StructField("region", StringType()),
        StructField("product", StringType()),
        StructField("channel", StringType()),
        StructField("units_sold", IntegerType()),
        StructField("unit_price", PRICE),
        StructField("revenue", MONEY),
        StructField("cost", MONEY),
        StructField("profit", MONEY),
        StructField("anomaly_type", StringType()),
        StructField("posted_at", TimestampNTZType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

# Raw delivered lines: every ledger field as the text that was written.
FEED_TEXT_FIELDS = ["record_id", "month", "region", "product", "channel", "anomaly_type"]
FEED_NUMBER_FIELDS = ["units_sold", "unit_price", "revenue", "cost", "profit"]
FEED_FIELDS = LEDGER_CORE_COLUMNS + ["anomaly_type"]

FEED_LINE_SCHEMA = StructType(
    [StructField("load_id", LongType(), False), StructField("line_no", LongType(), False)]
    + [StructField(name, StringType()) for name in FEED_FIELDS]
)

FEED_FILE_SCHEMA = StructType(
    [
        StructField("load_id", LongType(), False),
        StructField("file_name", StringType(), False),
        StructField("source_system", StringType(), False),
        StructField("period", StringType(), False),
        StructField("received_at", TimestampNTZType(), False),
        StructField("declared_rows", LongType()),
        StructField("header", StringType(), False),
    ]
)

# Column names of a delivered CSV header, in canonical order, and the optional label column.
CSV_REQUIRED_HEADER = [
    "Record_ID",
    "Month",
    "Region",
    "Product",
    "Channel",
    "Units_Sold",
    "Unit_Price",
    "Revenue",
    "Cost",
    "Profit",
]
CSV_LABEL_HEADER = "Anomaly_Type"

# Text length limits of the typed ledger table, in characters.
TEXT_LIMITS = {"record_id": 10, "month": 7, "region": 20, "product": 20, "channel": 20}

# Audit rules and their weights, in weight order (also the order of the flag columns).
RULE_WEIGHTS = {
    "negative_revenue": 5,
    "revenue_spike": 4,
    "cost_exceeds_revenue": 3,
    "severe_loss": 3,
    "units_zero_revenue_exists": 2,
    "zero_revenue": 2,
    "missing_region": 1,
}
RULE_NAMES = list(RULE_WEIGHTS)
# The rules that need nothing but the row itself (no product baseline).
ROW_RULE_NAMES = [name for name in RULE_NAMES if name != "revenue_spike"]

# Severity bands: a score of at least CRITICAL_SCORE is critical, at least HIGH_SCORE high.
CRITICAL_SCORE = 5
HIGH_SCORE = 3
SEVERITIES = ["CRITICAL", "HIGH", "MEDIUM", "CLEAN"]

# Ground-truth fault labels and the rule that is meant to catch each of them.
FAULT_RULES = {
    "Negative Revenue": "negative_revenue",
    "Revenue Spike": "revenue_spike",
    "Zero Revenue": "zero_revenue",
    "Cost Exceeds Revenue": "cost_exceeds_revenue",
    "Units Zero but Revenue Non-Zero": "units_zero_revenue_exists",
    "Missing Region": "missing_region",
}
FAULT_LABELS = list(FAULT_RULES)

AUDIT_COLUMNS = RULE_NAMES + ["anomaly_score", "is_anomaly", "severity", "flag_count"]
