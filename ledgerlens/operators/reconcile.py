"""The seven reconciliation queries and the drill-downs built on them.

They read the typed ledger directly (no audit, no spike baseline) and keep
SQL's conventions: a NULL group key is a group of its own, signed amounts are
summed, and a sum over nothing is NULL.  Each query has a reference SQL text
beside it, written for any SQL engine over a ``ledger`` table, that states
the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import sort_spread
from ledgerlens.functions.rules import (
    cost_exceeds_revenue,
    cost_exceeds_revenue_condition,
    has_region,
    margin_pct,
    negative_revenue,
    negative_revenue_condition,
    units_zero_revenue_exists,
    units_zero_revenue_exists_condition,
)
from ledgerlens.functions.text import is_month_label, month_index
from ledgerlens.operators.baseline import product_baseline_population, with_product_stats
from ledgerlens.schema import MONEY_SUM
from ledgerlens.session import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast


def _signed_totals():
    return [
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("profit").cast(MONEY_SUM).alias("total_profit"),
    ]


def _with_margin(grouped: DataFrame) -> DataFrame:
    return grouped.withColumn("margin_pct", margin_pct(F.col("total_profit"), F.col("total_revenue")))


REGION_RECONCILIATION_SQL = """
SELECT region,
       count(*)::BIGINT AS records,
       sum(revenue)::DECIMAL(24,2) AS total_revenue,
       sum(profit)::DECIMAL(24,2) AS total_profit,
       round(sum(profit) * 100 / nullif(sum(revenue), 0), 2)::DOUBLE AS margin_pct
FROM ledger
WHERE region IS NOT NULL AND region <> ''
GROUP BY region
ORDER BY total_revenue DESC NULLS LAST, region
"""


def region_reconciliation(ledger: DataFrame) -> DataFrame:
    """Per known region, all rows: row count, signed revenue and profit, margin."""
    grouped = ledger.where(has_region()).groupBy("region").agg(F.count(F.lit(1)).alias("records"), *_signed_totals())
    return _with_margin(grouped).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("region"))


NEGATIVE_REVENUE_RECORDS_SQL = """
SELECT record_id, month, region, product, revenue
FROM ledger
WHERE revenue < 0
ORDER BY revenue, record_id NULLS LAST
"""


def negative_revenue_records(ledger: DataFrame) -> DataFrame:
    """Rows with revenue below zero, most negative first."""
    rows = ledger.where(negative_revenue_condition()).select("record_id", "month", "region", "product", "revenue")
    return sort_spread(rows, F.col("revenue"), F.col("record_id").asc_nulls_last())


COST_OVERRUNS_SQL = """
SELECT record_id, month, region, product, revenue, cost,
       (cost - revenue)::DECIMAL(15,2) AS excess_cost
FROM ledger
WHERE cost > revenue
ORDER BY excess_cost DESC, record_id NULLS LAST
"""


def cost_overruns(ledger: DataFrame) -> DataFrame:
    """Rows whose cost exceeds revenue, with the exact excess, largest first."""
    rows = ledger.where(cost_exceeds_revenue_condition()).select(
        "record_id",
        "month",
        "region",
        "product",
        "revenue",
        "cost",
        (F.col("cost") - F.col("revenue")).cast("decimal(15,2)").alias("excess_cost"),
    )
    return sort_spread(rows, F.col("excess_cost").desc(), F.col("record_id").asc_nulls_last())


def zscore_outliers(
    ledger: DataFrame, k: float = 3.0, with_stats: bool = False, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Rows more than ``k`` population deviations above their product's mean revenue.

    The product statistics are an aggregate joined back (inner: NULL products
    drop out) through a size-checked broadcast.  The filter is unrounded; the
    z-score is rounded half up to 2 places.
    """
    joined = with_product_stats(ledger, product_baseline_population(ledger), "inner", max_broadcast_rows)
    revenue = F.col("revenue").cast("double")
    outliers = joined.where(revenue > F.col("avg_rev") + F.lit(k) * F.col("std_rev"))
    z = F.round(F.try_divide(revenue - F.col("avg_rev"), F.nullif(F.col("std_rev"), F.lit(0.0))), 2)
    stats = ["avg_rev", "std_rev"] if with_stats else []
    rows = outliers.select("record_id", "region", "product", "revenue", *stats, z.alias("z_score"))
    return sort_spread(rows, F.col("z_score").desc(), F.col("record_id"))


ZERO_UNIT_SALES_SQL = """
SELECT record_id, month, region, product, units_sold, revenue
FROM ledger
WHERE units_sold = 0 AND revenue > 0
"""


def zero_unit_sales(ledger: DataFrame) -> DataFrame:
    """Rows that sold no units yet booked positive revenue, in no particular order."""
    return ledger.where(units_zero_revenue_exists_condition()).select(
        "record_id", "month", "region", "product", "units_sold", "revenue"
    )


MONTHLY_RECONCILIATION_SQL = """
SELECT month,
       sum(revenue)::DECIMAL(24,2) AS total_revenue,
       sum(profit)::DECIMAL(24,2) AS total_profit,
       round(sum(profit) * 100 / nullif(sum(revenue), 0), 2)::DOUBLE AS margin_pct
FROM ledger
GROUP BY month
ORDER BY month NULLS FIRST
"""

MONTHLY_RECONCILIATION_WITH_COUNT_SQL = """
SELECT month,
       sum(revenue)::DECIMAL(24,2) AS total_revenue,
       sum(profit)::DECIMAL(24,2) AS total_profit,
       count(*)::BIGINT AS transactions,
       round(sum(profit) * 100 / nullif(sum(revenue), 0), 2)::DOUBLE AS margin_pct
FROM ledger
GROUP BY month
ORDER BY month NULLS FIRST
"""


def monthly_reconciliation(ledger: DataFrame, with_count: bool = False) -> DataFrame:
    """Per month label (NULL its own group), signed totals and margin; optionally the row count."""
    count = [F.count(F.lit(1)).alias("transactions")] if with_count else []
    grouped = ledger.groupBy("month").agg(*_signed_totals(), *count)
    return _with_margin(grouped).orderBy(F.col("month").asc_nulls_first())


def product_issue_counts(ledger: DataFrame) -> DataFrame:
    """Per product (NULL its own group): rows and the three row-rule hit counts."""
    grouped = ledger.groupBy("product").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(negative_revenue()).alias("neg_revenue"),
        F.count_if(cost_exceeds_revenue()).alias("cost_exceeds"),
        F.count_if(units_zero_revenue_exists()).alias("units_zero"),
    )
    issues = F.col("neg_revenue") + F.col("cost_exceeds") + F.col("units_zero")
    return grouped.orderBy(issues.desc(), F.col("product").asc_nulls_last())


REGION_MONTH_RECONCILIATION_SQL = """
SELECT region, month,
       count(*)::BIGINT AS records,
       sum(revenue)::DECIMAL(24,2) AS total_revenue,
       sum(profit)::DECIMAL(24,2) AS total_profit,
       round(sum(profit) * 100 / nullif(sum(revenue), 0), 2)::DOUBLE AS margin_pct
FROM ledger
WHERE region IS NOT NULL AND region <> ''
GROUP BY region, month
ORDER BY region, month NULLS FIRST
"""


def region_month_reconciliation(ledger: DataFrame) -> DataFrame:
    """Signed totals and margin per known region and month label."""
    grouped = (
        ledger.where(has_region())
        .groupBy("region", "month")
        .agg(F.count(F.lit(1)).alias("records"), *_signed_totals())
    )
    return _with_margin(grouped).orderBy("region", F.col("month").asc_nulls_first())


STALE_PROFIT_RECORDS_SQL = """
SELECT record_id, month, product, revenue, cost, profit,
       (revenue - cost)::DECIMAL(15,2) AS expected_profit,
       (profit - (revenue - cost))::DECIMAL(16,2) AS gap
FROM ledger
WHERE revenue IS NOT NULL AND cost IS NOT NULL AND profit IS NOT NULL
  AND profit <> revenue - cost
"""


def stale_profit_records(ledger: DataFrame) -> DataFrame:
    """Rows whose stored profit differs from revenue minus cost, with the gap."""
    expected = (F.col("revenue") - F.col("cost")).cast("decimal(15,2)")
    return (
        ledger.where(F.col("profit") != F.col("revenue") - F.col("cost"))
        .select(
            "record_id",
            "month",
            "product",
            "revenue",
            "cost",
            "profit",
            expected.alias("expected_profit"),
            (F.col("profit") - expected).cast("decimal(16,2)").alias("gap"),
        )
    )


PRODUCT_LINE_SUMMARY_SQL = """
SELECT c.product_line,
       count(*)::BIGINT AS records,
       sum(l.revenue)::DECIMAL(24,2) AS total_revenue,
       sum(l.profit)::DECIMAL(24,2) AS total_profit,
       round(sum(l.profit) * 100 / nullif(sum(l.revenue), 0), 2)::DOUBLE AS margin_pct
FROM ledger l LEFT JOIN product_catalog c ON l.product = c.product
GROUP BY c.product_line
ORDER BY c.product_line NULLS LAST
"""


def product_line_summary(
    ledger: DataFrame, catalog: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Signed totals and margin per catalog product line; unknown products form a NULL line.

    The ledger is first reduced to one row per product value (combined
    map-side, so a hot product costs nothing extra), and only those rows meet
    the catalog.
    """
    per_product = ledger.groupBy("product").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
    )
    lines = bounded_broadcast(catalog.select("product", "product_line"), max_broadcast_rows)
    joined = per_product.join(lines, "product", "left")
    grouped = joined.groupBy("product_line").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("profit").cast(MONEY_SUM).alias("total_profit"),
    )
    return _with_margin(grouped).orderBy(F.col("product_line").asc_nulls_last())



MONTH_OVER_MONTH_REVENUE_SQL = """
WITH m AS (
  SELECT month, sum(revenue) AS revenue,
         CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) - 1 AS idx
  FROM ledger
  WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
  GROUP BY month
)
SELECT m.month, m.revenue::DECIMAL(24,2) AS total_revenue, p.revenue::DECIMAL(24,2) AS previous_revenue,
       (m.revenue - p.revenue)::DECIMAL(25,2) AS change,
       round((m.revenue - p.revenue) * 100 / nullif(abs(p.revenue), 0), 2)::DOUBLE AS change_pct
FROM m LEFT JOIN m p ON p.idx = m.idx - 1
ORDER BY m.month
"""


def month_over_month_revenue(ledger: DataFrame) -> DataFrame:
    """Per valid month label: signed revenue, the previous calendar month's, the change and its percentage.

    Months are totalled first; only those few rows are joined to themselves
    (month to month - 1), so a gap in the calendar gives a NULL previous
    month rather than comparing with an older one.  Malformed labels are
    left out (see ``malformed_months``).
    """
    months = (
        ledger.where(is_month_label(F.col("month")))
        .groupBy("month")
        .agg(F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"))
        .withColumn("_idx", month_index(F.col("month")))
    )
    previous = months.select(
        (F.col("_idx") + 1).alias("_idx"), F.col("total_revenue").alias("previous_revenue")
    )
    joined = months.join(previous, "_idx", "left")
    change = (F.col("total_revenue") - F.col("previous_revenue")).cast("decimal(25,2)")
    change_pct = F.round(F.try_divide(change * 100, F.abs(F.col("previous_revenue"))), 2).cast("double")
    return joined.select(
        "month", "total_revenue", "previous_revenue", change.alias("change"), change_pct.alias("change_pct")
    ).orderBy("month")
