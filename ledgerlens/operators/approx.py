"""One-pass approximate statistics for sizing and skew planning at scale.

All three are aggregates that merge partial results from every task, so no
group -- however hot -- is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.schema import MONEY
from ledgerlens.session import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast, stored


def approx_revenue_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per product: exact count of non-NULL revenues and approximate p50, p90, p99.

    ``percentile_approx`` keeps a mergeable quantile summary per group; with
    ``accuracy`` 10,000 each returned value is one of the product's own
    revenues whose rank lies within 0.01% of the requested one.
    """
    quantiles = F.percentile_approx(F.col("revenue"), [0.5, 0.9, 0.99], accuracy)
    per_product = (
        ledger.where(F.col("product").isNotNull() & F.col("revenue").isNotNull())
        .groupBy("product")
        .agg(F.count("revenue").alias("n"), quantiles.alias("_q"))
    )
    return per_product.select(
        "product",
        "n",
        *[F.col("_q")[i].cast(MONEY).alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_distinct_records(
    ledger: DataFrame,
    lg_config_k: int = 16,
    exact_below: int = 1000,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Per month label (NULL its own group): exact row count and estimated distinct record ids.

    A HyperLogLog sketch per month (relative standard error about
    ``1.04 / sqrt(2 ** lg_config_k)``, 0.4% by default) estimates large
    groups in one pass.  Months whose estimate falls below ``exact_below``
    are counted exactly in a second, small aggregation, so small groups are
    never off by a hash collision.
    """
    sketched = ledger.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("record_id"), lg_config_k)).alias("_estimate"),
    )
    sketched = stored(sketched)  # a row for each month, used twice
    small_months = bounded_broadcast(
        sketched.where(F.col("_estimate") < exact_below).select(F.col("month").alias("_month")), max_broadcast_rows
    )
    small = ledger.join(small_months, ledger["month"].eqNullSafe(small_months["_month"]), "left_semi")
    exact = small.groupBy(F.col("month").alias("_month")).agg(F.count_distinct("record_id").alias("_exact"))
    joined = sketched.join(exact, sketched["month"].eqNullSafe(exact["_month"]), "left")
    return joined.select(
        "month", "rows", F.coalesce(F.col("_exact"), F.col("_estimate")).cast("double").alias("distinct_ids")
    )


def approx_heavy_products(ledger: DataFrame, share: float = 0.01, tolerance: float = 0.001) -> DataFrame:
    """Products holding at least ``share`` of all ledger rows, with approximate row counts.

    One aggregate counts the rows and keeps a mergeable sketch of the most frequent
    products, NULL left out.  With ``4 / tolerance`` tracked products a count is exact or too
    high by less than ``tolerance`` x N, so the result holds every heavy product and none
    lighter than ``(share - tolerance)`` x N.
    """
    tracked = int(4 / tolerance)
    most = int(1 / (share - tolerance)) + 1
    heavy = F.expr(f"approx_top_k(product, {most}, {tracked}) FILTER (WHERE product IS NOT NULL)")
    found = ledger.agg(F.count(F.lit(1)).alias("_rows"), heavy.alias("_top"))
    items = found.select("_rows", F.inline("_top").alias("product", "est_rows"))
    return items.where(F.col("est_rows") >= F.col("_rows") * share).select("product", "est_rows")
