"""Headline figures and grouped reports over an audited ledger.

Each report is one aggregation; conditional counts and sums are written into
a single ``agg`` so the audit is scanned once per report.  The revenue totals
differ on purpose -- see :func:`revenue_total_variants`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.rules import has_positive_revenue, has_region, margin_pct
from ledgerlens.schema import MONEY_SUM, RULE_NAMES, SEVERITIES
from ledgerlens.session import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast


def _money_sum(column, zero_if_none: bool = True):
    total = F.sum(column)
    if zero_if_none:
        total = F.coalesce(total, F.lit(0))
    return total.cast(MONEY_SUM)


def clean_revenue_sum():
    """Revenue above zero on rows that are not spikes; other rules do not exclude a row."""
    return _money_sum(F.when((F.col("revenue") > 0) & ~F.col("revenue_spike"), F.col("revenue")))


def kpi_summary(audited: DataFrame) -> DataFrame:
    """One row: total_records, clean_records, anomalies, critical, high, clean_revenue."""
    return audited.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(~F.col("is_anomaly")).alias("clean_records"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical"),
        F.count_if(F.col("severity") == "HIGH").alias("high"),
        clean_revenue_sum().alias("clean_revenue"),
    )


def region_summary(audited: DataFrame) -> DataFrame:
    """Per known region: non-NULL ids, positive revenue, all profit, anomalies, signed-revenue margin."""
    return (
        audited.where(has_region())
        .groupBy("region")
        .agg(
            F.count("record_id").alias("total_records"),
            _money_sum(F.when(F.col("revenue") > 0, F.col("revenue"))).alias("total_revenue"),
            _money_sum(F.col("profit")).alias("total_profit"),
            F.count_if(F.col("is_anomaly")).alias("anomalies"),
            margin_pct(F.sum("profit"), F.sum("revenue")).alias("avg_margin"),
        )
        .orderBy("region")
    )


def monthly_summary(audited: DataFrame) -> DataFrame:
    """Per month label, over rows with revenue above zero: revenue, profit, anomalies."""
    return (
        audited.where(has_positive_revenue() & F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            _money_sum(F.col("revenue")).alias("revenue"),
            _money_sum(F.col("profit")).alias("profit"),
            F.count_if(F.col("is_anomaly")).alias("anomalies"),
        )
        .orderBy("month")
    )


def product_summary(audited: DataFrame) -> DataFrame:
    """Per product, over rows with revenue above zero: revenue, units, anomalies."""
    return (
        audited.where(has_positive_revenue() & F.col("product").isNotNull())
        .groupBy("product")
        .agg(
            _money_sum(F.col("revenue")).alias("revenue"),
            F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("units"),
            F.count_if(F.col("is_anomaly")).alias("anomalies"),
        )
        .orderBy("product")
    )


def _rule_hits_wide(audited: DataFrame) -> DataFrame:
    """One row: the number of rows each rule flagged, plus the row count."""
    return audited.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(name)).alias(name) for name in RULE_NAMES],
    )


def issue_counts(audited: DataFrame) -> DataFrame:
    """(issue_type, count) per rule with at least one hit, most frequent first.

    The seven counts come from one aggregate and only that one row is
    unpivoted, never the audited rows themselves.
    """
    wide = _rule_hits_wide(audited).drop("_rows")
    return (
        wide.unpivot([], RULE_NAMES, "issue_type", "count")
        .where(F.col("count") > 0)
        .orderBy(F.col("count").desc(), F.col("issue_type"))
    )


def issue_counts_with_total(audited: DataFrame) -> DataFrame:
    """issue_counts plus the audited row count on every row (for shares of all records)."""
    wide = _rule_hits_wide(audited)
    return (
        wide.unpivot(["_rows"], RULE_NAMES, "issue_type", "count")
        .where(F.col("count") > 0)
        .orderBy(F.col("count").desc(), F.col("issue_type"))
    )


def severity_counts(audited: DataFrame) -> DataFrame:
    """(severity, rows, share): all four grades, each present even when 0."""
    counts = audited.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col("severity") == grade).alias(grade) for grade in SEVERITIES],
    )
    long = counts.unpivot(["_total"], SEVERITIES, "severity", "rows")
    share = F.when(F.col("_total") > 0, F.col("rows") / F.col("_total")).otherwise(F.lit(0.0))
    return long.select("severity", "rows", share.cast("double").alias("share"))


def revenue_total_variants(audited: DataFrame) -> DataFrame:
    """The five revenue totals the reports use, side by side in one row.

    clean_revenue (positive, not a spike), positive_known_region, positive_revenue,
    signed_known_region and signed_total.  They disagree by construction.
    """
    positive = F.col("revenue") > 0
    return audited.agg(
        clean_revenue_sum().alias("clean_revenue"),
        _money_sum(F.when(positive & has_region(), F.col("revenue"))).alias("positive_known_region"),
        _money_sum(F.when(positive, F.col("revenue"))).alias("positive_revenue"),
        _money_sum(F.when(has_region(), F.col("revenue"))).alias("signed_known_region"),
        _money_sum(F.col("revenue")).alias("signed_total"),
    )


def top_flagged_products(audited: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the most flagged rows, with their anomaly rate and rank.

    The per-product counts combine map-side; ``orderBy().limit(k)`` runs as a
    distributed top-k, so only k rows ever reach the final ranking.
    """
    per_product = (
        audited.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("is_anomaly")).alias("anomalies"))
    )
    top = per_product.orderBy(F.col("anomalies").desc(), F.col("product")).limit(k)
    order = Window.orderBy(F.col("anomalies").desc(), F.col("product"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "product",
        "records",
        "anomalies",
        (F.col("anomalies") / F.col("records")).cast("double").alias("anomaly_rate"),
    ).orderBy("rank")


def channel_summary(audited: DataFrame) -> DataFrame:
    """Per known sales channel: rows, positive revenue, all profit, anomalies and signed-revenue margin.

    The channel counterpart of :func:`region_summary`; rows with a NULL or
    empty channel are left out.
    """
    known = F.col("channel").isNotNull() & (F.col("channel") != "")
    return (
        audited.where(known)
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("records"),
            _money_sum(F.when(F.col("revenue") > 0, F.col("revenue"))).alias("positive_revenue"),
            _money_sum(F.col("profit")).alias("total_profit"),
            F.count_if(F.col("is_anomaly")).alias("anomalies"),
            margin_pct(F.sum("profit"), F.sum("revenue")).alias("margin_pct"),
        )
        .orderBy("channel")
    )


def region_product_line_anomalies(
    audited: DataFrame, catalog: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Rows, anomalies and anomaly rate per known region and catalog product line.

    Products missing from the catalog (or NULL) form a NULL product line.
    The audit is first reduced to one row per (region, product) -- combined
    map-side -- and only those rows meet the catalog.
    """
    per_product = (
        audited.where(has_region())
        .groupBy("region", "product")
        .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("is_anomaly")).alias("_anomalies"))
    )
    lines = bounded_broadcast(catalog.select("product", "product_line"), max_broadcast_rows)
    grouped = (
        per_product.join(lines, "product", "left")
        .groupBy("region", "product_line")
        .agg(F.sum("_rows").cast("bigint").alias("records"), F.sum("_anomalies").cast("bigint").alias("anomalies"))
    )
    return grouped.withColumn("anomaly_rate", (F.col("anomalies") / F.col("records")).cast("double")).orderBy(
        "region", F.col("product_line").asc_nulls_last()
    )


def monthly_rule_hits(audited: DataFrame) -> DataFrame:
    """Per month label (NULL its own group): rows, flagged rows and the hits of each rule.

    One aggregate per month; shows which rule drives a change in the anomaly
    count from one month to the next.
    """
    return (
        audited.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("is_anomaly")).alias("anomalies"),
            *[F.count_if(F.col(name)).alias(name) for name in RULE_NAMES],
        )
        .orderBy(F.col("month").asc_nulls_first())
    )
