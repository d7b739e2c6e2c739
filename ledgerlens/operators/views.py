"""Report tables: the audit's figures with the display text a report shows.

Each table is what one report page shows: its numbers stay in typed
columns and ``*_text`` columns add the presentation text, so any reporting
tool can render them without recomputing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.display import count_text, currency_text, flag_mark, percent_text, readable_label
from ledgerlens.operators.audit import anomaly_log
from ledgerlens.operators.summaries import issue_counts_with_total, kpi_summary, monthly_summary, region_summary
from ledgerlens.schema import MONEY_SUM, RULE_NAMES

# The five headline cards, in display order: (figure of kpi_summary, card label).
KPI_CARDS = [
    ("total_records", "Total Records"),
    ("clean_records", "✅ Clean Records"),
    ("anomalies", "🚨 Anomalies"),
    ("critical", "🔴 Critical"),
    ("clean_revenue", "💰 Clean Revenue"),
]


def kpi_cards(audited: DataFrame) -> DataFrame:
    """(position, label, value, value_text) for the five headline cards; 'high' is not shown."""
    kpis = kpi_summary(audited)
    cards = F.array(
        *[
            F.struct(
                F.lit(position).alias("position"),
                F.lit(label).alias("label"),
                F.col(figure).cast(MONEY_SUM).alias("value"),
                (currency_text(F.col(figure)) if figure == "clean_revenue" else count_text(F.col(figure))).alias(
                    "value_text"
                ),
            )
            for position, (figure, label) in enumerate(KPI_CARDS, start=1)
        ]
    )
    return kpis.select(F.inline(cards)).select(
        F.col("position").cast("int"), "label", "value", "value_text"
    )


def issue_breakdown(audited: DataFrame) -> DataFrame:
    """(position, label, count, pct_of_total, pct_text): rule hits with their share of all rows."""
    counts = issue_counts_with_total(audited)
    order = Window.orderBy(F.col("count").desc(), F.col("issue_type"))
    pct = (F.col("count") * 100.0 / F.col("_rows")).cast("double")
    return (
        counts.select(
            F.row_number().over(order).cast("int").alias("position"),
            readable_label(F.col("issue_type")).alias("label"),
            "count",
            pct.alias("pct_of_total"),
        )
        .withColumn("pct_text", percent_text(F.col("pct_of_total")))
        .orderBy("position")
    )


def region_performance(audited: DataFrame) -> DataFrame:
    """region_summary with currency text for revenue and profit and the margin to one place."""
    return region_summary(audited).select(
        "*",
        currency_text(F.col("total_revenue")).alias("revenue_text"),
        currency_text(F.col("total_profit")).alias("profit_text"),
        percent_text(F.col("avg_margin")).alias("margin_text"),
    )


def monthly_trend(audited: DataFrame) -> DataFrame:
    """monthly_summary plus the margin over positive revenue and display text; (month, revenue) is the chart."""
    margin = F.when(
        F.col("revenue") > 0, F.col("profit").cast("double") * 100 / F.col("revenue").cast("double")
    )
    return (
        monthly_summary(audited)
        .withColumn("margin_pct", margin)
        .select(
            "*",
            currency_text(F.col("revenue")).alias("revenue_text"),
            currency_text(F.col("profit")).alias("profit_text"),
            F.coalesce(percent_text(F.col("margin_pct")), F.lit("N/A")).alias("margin_text"),
        )
    )


def anomaly_log_view(audited: DataFrame) -> DataFrame:
    """anomaly_log with every rule flag shown as '⚠ FLAG' or '✓'."""
    log = anomaly_log(audited)
    return log.select(
        *[flag_mark(F.col(c)).alias(c) if c in RULE_NAMES else F.col(c) for c in log.columns]
    )
