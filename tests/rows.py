"""Small hand-made ledgers for unit tests (made up for the tests, not real records)."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schema import LEDGER_SCHEMA

POSTED = datetime.datetime(2023, 1, 15, 9, 30, 0, 123456)
LOADED = datetime.datetime(2023, 1, 16, 10, 0, 0, 654321)


def ledger_row(record_id, month, region, product, units, revenue, cost, profit, channel="Online", price="100.00",
               label="", posted=POSTED, loaded=LOADED):
    def money(value):
        return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))

    return (record_id, month, region, product, channel, units, money(price), money(revenue), money(cost),
            money(profit), label, posted, loaded)


def ledger(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


# Edge rows: every rule, the severity band edges, the exact -20% margin, NULL amounts and regions.
EDGE_ROWS = [
    ledger_row("E01", "2023-01", "North", "Product_A", 10, 1000, 600, 400),
    ledger_row("E02", "2023-01", "North", "Product_A", 10, -1000, 600, 400),
    ledger_row("E03", "2023-01", "South", "Product_A", 10, 0, 600, 400),
    ledger_row("E04", "2023-01", "South", "Product_A", 10, 1000, 1500, -500),
    ledger_row("E05", "2023-02", "North", "Product_A", 0, 1000, 600, 400),
    ledger_row("E06", "2023-02", "", "Product_A", 10, 1000, 600, 400),
    ledger_row("E07", "2023-02", None, "Product_A", 0, 1000, 600, 400),
    ledger_row("E08", "2023-02", "South", "Product_B", 10, 1000, 1200, -200),
    ledger_row("E09", "2023-02", "South", "Product_B", 10, 1000, "1200.01", "-200.01"),
    ledger_row("E10", "2023-03", "East", "Product_B", 0, 0, 0, 0),
    ledger_row("E11", "2023-03", "North", "Product_B", 10, None, 600, None),
    ledger_row("E12", "2023-03", "North", "Product_B", 10, -1000, 600, -1600),
    ledger_row("E13", "2023-03", " ", "Product_C", 10, 1000, 1000, 0),
    ledger_row("E14", "2023-03", "North", None, 10, 1000, 500, 500),
]

# (record_id, fired rules, score, severity) expected for EDGE_ROWS.
EDGE_EXPECTED = {
    "E01": (set(), 0, "CLEAN"),
    "E02": ({"negative_revenue", "cost_exceeds_revenue", "severe_loss"}, 11, "CRITICAL"),
    "E03": ({"cost_exceeds_revenue", "zero_revenue"}, 5, "CRITICAL"),
    "E04": ({"cost_exceeds_revenue", "severe_loss"}, 6, "CRITICAL"),
    "E05": ({"units_zero_revenue_exists"}, 2, "MEDIUM"),
    "E06": ({"missing_region"}, 1, "MEDIUM"),
    "E07": ({"units_zero_revenue_exists", "missing_region"}, 3, "HIGH"),
    "E08": ({"cost_exceeds_revenue"}, 3, "HIGH"),
    "E09": ({"cost_exceeds_revenue", "severe_loss"}, 6, "CRITICAL"),
    "E10": (set(), 0, "CLEAN"),
    "E11": (set(), 0, "CLEAN"),
    "E12": ({"negative_revenue", "cost_exceeds_revenue"}, 8, "CRITICAL"),
    "E13": (set(), 0, "CLEAN"),
    "E14": (set(), 0, "CLEAN"),
}


def spike_group(product: str, revenues: list) -> list[tuple]:
    return [
        ledger_row(f"{product}-{i:02d}", "2023-01", "North", product, 10, revenue, 1, 1)
        for i, revenue in enumerate(revenues)
    ]


# Groups whose last row separates the sample-deviation rule from the population-deviation query.
SPIKE_GROUPS = {
    "P1": ([90] * 5 + [110] * 5 + [300], False, True),
    "P2": ([100] * 11 + [1000], True, True),
    "P3": ([1000] * 11 + [100], False, False),
    "P4": ([100] * 12, False, False),
    "P5": ([100], False, False),
}
