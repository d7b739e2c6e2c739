"""Where the figures come from: all subtotals at once, combinations full of faults, and months of change."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rules import margin_pct
from ledgerlens.functions.text import is_month_label, month_index
from ledgerlens.operators.audit_sql import audit_sql_over
from ledgerlens.schema import MONEY_SUM
from ledgerlens.session import bounded_broadcast, stored

HOTSPOT_COLUMNS = ("month", "region", "product", "channel")


def _level(columns: tuple[str, ...], none: str = "") -> Column:
    """The names of the grouped columns of a cube row, joined with '+'."""
    kept = F.concat_ws("+", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in columns])
    return F.when(kept == "", none).otherwise(kept)


def kpi_cube(audited: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows, anomalies, revenue, profit and margin for every subset of region, product line and month.

    ``level`` names the grouped columns, so a missing value (NULL) and a subtotal are told apart.  An
    empty region is missing, and so is the line of a product that the catalog lacks.  The
    ledger is reduced once to its finest groups, and the subtotals are taken over those.
    """
    sums = [F.sum(name).cast(MONEY_SUM).alias(name) for name in ("revenue", "profit")]
    counts = [F.count(F.lit(1)).alias("records"), F.count_if("is_anomaly").alias("anomalies")]
    region = F.when(F.col("region") != "", F.col("region")).alias("region")
    by_product = audited.groupBy(region, "product", "month").agg(*counts, *sums)
    lines = bounded_broadcast(catalog.select("product", "product_line"))
    columns = ("region", "product_line", "month")
    cube = by_product.join(lines, "product", "left").cube(*columns)
    totals = cube.agg(_level(columns, "total").alias("level"), *[F.sum(x).alias(x) for x in ("records", "anomalies")], *sums)
    margin = margin_pct(F.col("profit"), F.col("revenue")).alias("margin_pct")
    return totals.select("level", *columns, "records", "anomalies", "revenue", "profit", margin)


KPI_CUBE_SQL = f"""
WITH a AS (
  SELECT nullif(a.region, '') AS region, c.product_line, a.month, a.revenue, a.profit, a.is_anomaly
  FROM ({audit_sql_over("ledger")}) a LEFT JOIN product_catalog c USING (product)
)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(region) = 0 THEN 'region' END,
    CASE WHEN grouping(product_line) = 0 THEN 'product_line' END, CASE WHEN grouping(month) = 0 THEN 'month' END), ''), 'total') AS level,
  region, product_line, month, count(*)::BIGINT AS records, count_if(is_anomaly)::BIGINT AS anomalies,
  sum(revenue)::DECIMAL(24,2) AS revenue, sum(profit)::DECIMAL(24,2) AS profit,
  round(sum(profit) * 100 / nullif(sum(revenue), 0), 2)::DOUBLE AS margin_pct
FROM a GROUP BY CUBE (region, product_line, month) HAVING count(*) > 0
"""


def fault_hotspots(audited: DataFrame, min_share: float = 0.01, min_lift: float = 1.5) -> DataFrame:
    """Combinations of month, region, product and channel values in which flagged rows concentrate.

    One holds at least ``min_share`` of all flagged rows, has ``min_lift`` times the ledger's rate of flagged
    rows or more, and a higher rate than without any one of its values.

    Dropping a value never loses flagged rows, so every combination is compared with others that pass
    ``min_share`` too.  Of each choice of columns, 1 / ``min_share`` combinations can do so.
    """
    exact = lambda x: F.col(x).cast("decimal(19,0)")
    limit = lambda x: F.lit(str(x)).cast("decimal(9,6)")
    counts = [F.count(F.lit(1)).alias("records"), F.count_if("is_anomaly").alias("flagged")]
    finest = stored(audited.groupBy(*HOTSPOT_COLUMNS).agg(*counts))
    total = finest.agg(F.sum("records").alias("_records"), F.sum("flagged").alias("_flagged"))
    kept = [F.when(F.grouping(name) == 0, F.lit(name)) for name in HOTSPOT_COLUMNS]
    cube = finest.cube(*HOTSPOT_COLUMNS).agg(F.array_compact(F.array(*kept)).alias("_kept"), F.sum("records").alias("records"), F.sum("flagged").alias("flagged"))
    large = cube.join(F.broadcast(total)).where((exact("flagged") >= exact("_flagged") * limit(min_share)) & (F.col("flagged") > 0))
    large = stored(large.withColumn("_key", F.struct("_kept", *HOTSPOT_COLUMNS)))

    # The same combination without one of its values.
    without = lambda name: F.struct(
        F.array_remove("_kept", name).alias("_kept"), *[(F.lit(None).cast("string") if x == name else F.col(x)).alias(x) for x in HOTSPOT_COLUMNS]
    )
    parents = F.explode(F.array_compact(F.array(*[F.when(F.array_contains("_kept", name), without(name)) for name in HOTSPOT_COLUMNS])))
    wider = large.select(F.to_json("_key").alias("_wider"), F.col("records").alias("_wide_records"), F.col("flagged").alias("_wide_flagged"))
    pairs = large.select("_key", "records", "flagged", parents.alias("_parent")).join(F.broadcast(wider), F.to_json("_parent") == F.col("_wider"))
    no_better = exact("flagged") * exact("_wide_records") <= exact("_wide_flagged") * exact("records")
    dull = pairs.where(no_better).select(F.to_json("_key").alias("_dull")).distinct()
    found = large.where(F.size("_kept") > 0).where(
        exact("flagged") * exact("_records") >= (exact("_flagged") * exact("records")).cast("decimal(30,0)") * limit(min_lift)
    )
    lift = (F.col("flagged") / F.col("records")) / (F.col("_flagged") / F.col("_records"))
    return found.join(F.broadcast(dull), F.to_json("_key") == F.col("_dull"), "left_anti").select(
        F.array_join("_kept", "+").alias("combination"), *HOTSPOT_COLUMNS, "records", "flagged", lift.alias("lift")
    )


def best_break(values: list[int], least: int) -> tuple[int, Fraction, Fraction, Fraction] | None:
    """Where to cut a series so that both runs deviate least from their means: place, means and share explained.

    Sums are exact, so equally good cuts are told from nearly equal ones; the first of them counts.
    """
    n, total = len(values), sum(values)
    whole = sum(x * x for x in values) - Fraction(total * total, n)
    if n < 2 * least or not whole:
        return None
    best, place, before, left = Fraction(-1), 0, 0, 0
    for k in range(1, n - least + 1):
        before += values[k - 1]
        # What the cut takes off the deviations from the common mean.
        gain = Fraction((before * n - total * k) ** 2, n * k * (n - k))
        if k >= least and gain > best:
            best, place, left = gain, k, before
    return place, Fraction(left, place), Fraction(total - left, n - place), best / whole


def product_revenue_breaks(ledger: DataFrame, min_months: int = 3) -> DataFrame:
    """The month in which each product's monthly revenue moved most to another level.

    A series runs from a product's first month to its last, with 0 for months without revenue.
    Products with fewer than twice ``min_months`` months, or the same revenue in all, have no row.  The
    ledger is reduced to a row per product and month first.
    """
    rows = ledger.where(F.col("product").isNotNull() & is_month_label(F.col("month")))
    cents = F.coalesce(F.sum("revenue"), F.lit(0)) * 100
    monthly = rows.groupBy("product", month_index(F.col("month")).alias("at")).agg(cents.cast("decimal(28,0)").cast("string").alias("cents"))
    series = monthly.groupBy("product").agg(F.array_sort(F.collect_list(F.struct("at", "cents"))).alias("months"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for product, months in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                first = months[0]["at"]
                values = [0] * (months[-1]["at"] - first + 1)
                for month in months:
                    values[month["at"] - first] = int(month["cents"])
                best = best_break(values, min_months)
                if best:
                    at = first + best[0]
                    means = [float(x / 100) for x in best[1:3]]
                    found.append((product, len(values), f"{at // 12:04d}-{at % 12 + 1:02d}", *means, float(best[3])))
            columns = zip(*found, strict=True) if found else [[]] * 6
            types = (pa.string(), pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.float64())
            names = ["product", "months", "break_month", "mean_before", "mean_after", "explained"]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names=names)

    return series.mapInArrow(cut, "product string, months int, break_month string, mean_before double, mean_after double, explained double")
