"""Booked revenue that disagrees with units times price, traced to its likely data-entry cause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schema import MONEY_SUM
from ledgerlens.session import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast


def revenue_discrepancy_causes(
    ledger: DataFrame, catalog: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Disagreeing rows and amounts per region, product line and cause.

    Prices are stored rounded to cents, so an amount agrees when it is off by half a cent per unit
    and half a cent more at most.  The ledger is reduced per product before it meets the catalog.
    """
    expected = F.col("units_sold").cast("decimal(10,0)") * F.col("unit_price")
    tolerance = (F.abs(F.col("units_sold").cast("decimal(10,0)")) + 1) * F.lit("0.005").cast("decimal(4,3)")

    def agrees(amount: Column, times: int = 1) -> Column:
        return F.abs(amount - expected * times) <= tolerance * times

    revenue = F.col("revenue")
    cause = (
        F.when(F.col("units_sold") == 0, "zero_units")
        .when(revenue == 0, "zero_revenue")
        .when(agrees(-revenue), "sign")
        .when(agrees(revenue, times=10), "tenfold")
        .otherwise("other")
    )
    per_product = (
        ledger.where(~agrees(revenue))
        .groupBy(F.when(F.col("region") != "", F.col("region")).alias("region"), "product", cause.alias("cause"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum(revenue).alias("booked"), F.sum(expected).alias("expected"))
    )
    lines = bounded_broadcast(catalog.select(F.col("product").alias("_code"), "product_line"), max_broadcast_rows)
    booked, wanted = F.sum("booked").cast(MONEY_SUM), F.sum("expected").cast(MONEY_SUM)
    return (
        per_product.join(lines, F.col("product") == F.col("_code"), "left")
        .groupBy("region", "product_line", "cause")
        .agg(
            F.sum("records").alias("records"),
            booked.alias("booked_revenue"),
            wanted.alias("expected_revenue"),
            (booked - wanted).cast("decimal(25,2)").alias("gap"),
        )
    )


REVENUE_DISCREPANCY_CAUSES_SQL = """
WITH e AS (
  SELECT nullif(region, '') AS region, product, units_sold, revenue,
    units_sold::DECIMAL(10,0) * unit_price AS expected, (abs(units_sold::BIGINT) + 1)::DECIMAL(12,0) * 0.005 AS tolerance
  FROM ledger WHERE units_sold IS NOT NULL AND unit_price IS NOT NULL AND revenue IS NOT NULL
), c AS (
  SELECT *, CASE WHEN units_sold = 0 THEN 'zero_units' WHEN revenue = 0 THEN 'zero_revenue'
    WHEN abs(-revenue - expected) <= tolerance THEN 'sign'
    WHEN abs(revenue - 10 * expected) <= 10 * tolerance THEN 'tenfold' ELSE 'other' END AS cause
  FROM e WHERE abs(revenue - expected) > tolerance
)
SELECT c.region, p.product_line, c.cause, count(*)::BIGINT AS records, sum(c.revenue)::DECIMAL(24,2) AS booked_revenue,
  sum(c.expected)::DECIMAL(24,2) AS expected_revenue, (sum(c.revenue) - sum(c.expected))::DECIMAL(25,2) AS gap
FROM c LEFT JOIN product_catalog p USING (product)
GROUP BY ALL
"""
