"""Per-product revenue statistics, the baselines of the spike rule and the z-score query.

The spike rule compares a row with its product's mean and *sample* standard
deviation; the reconciliation z-score query uses the *population* deviation.
Both are computed over every non-NULL revenue of the product, outliers and
repeated rows included, in double precision.

The baseline is an aggregate (one row per product), so it is joined back to
the rows instead of evaluated with a window: a window partitioned by product
would put a hot product -- one product can hold a tenth of the ledger -- into
a single task, while the aggregate combines map-side and the join broadcasts
a table whose size is checked first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast


def _mean_and_deviation(revenue: Column, deviation: Callable[[Column], Column]) -> tuple[Column, Column]:
    """Mean and deviation; of equal revenues their common value and 0.

    Summing equal doubles can land just below their value, which would put all of them
    above a baseline whose deviation is 0.
    """
    equal = F.min(revenue) == F.max(revenue)
    exact = F.when(deviation(revenue).isNotNull(), F.lit(0.0))
    return F.when(equal, F.min(revenue)).otherwise(F.avg(revenue)), F.when(equal, exact).otherwise(deviation(revenue))


def product_baseline_sample(ledger: DataFrame) -> DataFrame:
    """(product, rev_mean, rev_std): mean and sample deviation (divisor n-1) per non-NULL product."""
    mean, deviation = _mean_and_deviation(F.col("revenue").cast("double"), F.stddev_samp)
    return (
        ledger.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(mean.alias("rev_mean"), deviation.alias("rev_std"))
    )


def product_baseline_population(ledger: DataFrame) -> DataFrame:
    """(product, avg_rev, std_rev): mean and population deviation (divisor n); NULL product is a group."""
    mean, deviation = _mean_and_deviation(F.col("revenue").cast("double"), F.stddev_pop)
    return ledger.groupBy("product").agg(mean.alias("avg_rev"), deviation.alias("std_rev"))


def with_product_stats(
    rows: DataFrame,
    stats: DataFrame,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Attach per-product statistics to every row, keeping the rows' own column order first.

    ``stats`` has one row per product, so the join is many-to-one and a left
    join keeps every input row (a NULL or unknown product gets NULL statistics).
    """
    stat_columns = [c for c in stats.columns if c != "product"]
    side = bounded_broadcast(stats.withColumnRenamed("product", "_stat_product"), max_broadcast_rows)
    joined = rows.join(side, rows["product"] == side["_stat_product"], how)
    return joined.select(*[rows[c] for c in rows.columns], *[side[c] for c in stat_columns])


def revenue_moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Partial revenue moments per group: n, mean, m2 (sum of squared deviations), least and greatest non-NULL revenue.

    Moments of disjoint parts merge exactly (see :func:`merge_revenue_moments`),
    so a baseline can be kept up to date part by part.
    """
    revenue = F.col("revenue").cast("double")
    return (
        rows.where(F.col("revenue").isNotNull() & F.col("product").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(revenue).alias("n"),
            F.avg(revenue).alias("mean"),
            (F.var_pop(revenue) * F.count(revenue)).alias("m2"),
            F.min(revenue).alias("low"),
            F.max(revenue).alias("high"),
        )
    )


def merge_revenue_moments(moments: DataFrame) -> DataFrame:
    """(product, rev_mean, rev_std) from partial moments, combined with the parallel variance formula."""
    equal = F.min("low") == F.max("high")
    mean = F.sum(F.col("n") * F.col("mean")) / F.sum("n")
    totals = moments.groupBy("product").agg(
        F.sum("n").alias("_n"), F.when(equal, F.min("low")).otherwise(mean).alias("rev_mean"), equal.alias("_equal")
    )
    spread = moments.join(totals, "product").groupBy("product", "_n", "rev_mean", "_equal").agg(
        F.sum(F.col("m2") + F.col("n") * (F.col("mean") - F.col("rev_mean")) ** 2).alias("_m2")
    )
    spread_out = F.when(F.col("_equal"), F.lit(0.0)).otherwise(F.sqrt(F.col("_m2") / F.greatest(F.lit(1), F.col("_n") - 1)))
    deviation = F.when(F.col("_n") > 1, spread_out)
    return spread.select("product", "rev_mean", deviation.alias("rev_std"))
