"""Labelled fault injection and how well the audit finds the injected faults.

``inject_faults`` corrupts any ledger at fixed rates so the rules can be
tested at any size.  Each row's draw hashes the seed with the row's own
values, so it does not depend on partitioning or on the order of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.schema import FAULT_RULES, LEDGER_COLUMNS, MONEY, RULE_NAMES

# Upper ends of the draw intervals, in order, and the fault each interval injects.
FAULT_RATES = [
    (0.02, "Negative Revenue"),
    (0.04, "Revenue Spike"),
    (0.05, "Zero Revenue"),
    (0.06, "Cost Exceeds Revenue"),
    (0.07, "Units Zero but Revenue Non-Zero"),
    (0.08, "Missing Region"),
]

_MANTISSA = (1 << 53) - 1


def row_draw(seed: int, columns: list[str]) -> F.Column:
    """A uniform number in [0, 1) fixed by ``seed`` and the row's values."""
    hashed = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return hashed.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def _labelled(name: str) -> F.Column:
    return F.col("anomaly_type") == name


def inject_faults(ledger: DataFrame, seed: int = 99, rates: list[tuple[float, str]] = FAULT_RATES) -> DataFrame:
    """The ledger with at most one labelled fault per row; the label replaces anomaly_type.

    ``rates`` lists (upper end of the draw interval, fault) in increasing
    order; a row whose draw falls below no upper end keeps its values and
    gets the empty label.
    """
    draw = row_draw(seed, LEDGER_COLUMNS)
    label = F.lit("")
    for upper, name in reversed(rates):
        label = F.when(F.col("_draw") < upper, F.lit(name)).otherwise(label)
    revenue = (
        F.when(_labelled("Negative Revenue"), -F.abs(F.col("revenue")))
        .when(_labelled("Revenue Spike"), (F.col("revenue") * 10).try_cast(MONEY))
        .when(_labelled("Zero Revenue"), F.lit(0).cast(MONEY))
        .otherwise(F.col("revenue"))
    )
    overrun_cost = F.round(F.col("revenue") * F.lit(1.5).cast("decimal(2,1)"), 2).try_cast(MONEY)
    cost = F.when(_labelled("Cost Exceeds Revenue"), overrun_cost).otherwise(F.col("cost"))
    profit = F.when(_labelled("Cost Exceeds Revenue"), (F.col("revenue") - cost).try_cast(MONEY)).otherwise(F.col("profit"))
    units = F.when(_labelled("Units Zero but Revenue Non-Zero"), F.lit(0)).otherwise(F.col("units_sold"))
    region = F.when(_labelled("Missing Region"), F.lit("")).otherwise(F.col("region"))
    labelled = ledger.select(*LEDGER_COLUMNS).withColumn("_draw", draw).withColumn("anomaly_type", label)
    return labelled.select(
        "record_id",
        "month",
        region.alias("region"),
        "product",
        "channel",
        units.cast("int").alias("units_sold"),
        "unit_price",
        revenue.alias("revenue"),
        cost.alias("cost"),
        profit.alias("profit"),
        "anomaly_type",
        "posted_at",
        "loaded_at",
    )


def _is_labelled() -> F.Column:
    return F.col("anomaly_type").isNotNull() & (F.col("anomaly_type") != "")


INJECTION_TOTALS_SQL = """
SELECT count(*)::BIGINT AS total_records,
       count_if(anomaly_type IS NOT NULL AND anomaly_type <> '')::BIGINT AS injected,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE round(count_if(anomaly_type IS NOT NULL AND anomaly_type <> '') * 100.0 / count(*), 1) END::DOUBLE
         AS injected_pct
FROM ledger
"""


def injection_totals(ledger: DataFrame) -> DataFrame:
    """One row: total_records, injected (labelled rows) and injected_pct to one place."""
    totals = ledger.agg(F.count(F.lit(1)).alias("total_records"), F.count_if(_is_labelled()).alias("injected"))
    pct = F.round(F.try_divide(F.col("injected").cast("decimal(20,0)") * 100, F.col("total_records")), 1)
    return totals.withColumn("injected_pct", F.coalesce(pct.cast("double"), F.lit(0.0)))


INJECTION_COUNTS_SQL = """
SELECT anomaly_type, count(*)::BIGINT AS count
FROM ledger WHERE anomaly_type IS NOT NULL AND anomaly_type <> ''
GROUP BY anomaly_type ORDER BY count DESC, anomaly_type
"""


def injection_counts(ledger: DataFrame) -> DataFrame:
    """(anomaly_type, count) for every non-empty label, most frequent first."""
    return (
        ledger.where(_is_labelled())
        .groupBy("anomaly_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("anomaly_type"))
    )


def injection_detection_matrix(audited: DataFrame) -> DataFrame:
    """(anomaly_type, issue_type, labelled_rows, hits): each label crossed with each rule.

    One aggregate per label yields all seven hit counts; only those rows are unpivoted.
    """
    per_label = (
        audited.where(F.col("anomaly_type").isNotNull())
        .groupBy("anomaly_type")
        .agg(F.count(F.lit(1)).alias("labelled_rows"), *[F.count_if(F.col(n)).alias(n) for n in RULE_NAMES])
    )
    return per_label.unpivot(["anomaly_type", "labelled_rows"], RULE_NAMES, "issue_type", "hits").select(
        "anomaly_type", "issue_type", "labelled_rows", "hits"
    )


def detection_recall_by_label(audited: DataFrame) -> DataFrame:
    """Per label: rows, rows the audit flags at all, rows caught by the label's own rule, recall."""
    own_rule = F.lit(None).cast("boolean")
    for label, rule in reversed(list(FAULT_RULES.items())):
        own_rule = F.when(F.col("anomaly_type") == label, F.col(rule)).otherwise(own_rule)
    known = F.col("anomaly_type").isin(list(FAULT_RULES))
    per_label = (
        audited.where(F.col("anomaly_type").isNotNull())
        .groupBy("anomaly_type")
        .agg(
            F.count(F.lit(1)).alias("labelled_rows"),
            F.count_if(F.col("is_anomaly")).alias("detected"),
            F.count_if(F.coalesce(own_rule, F.lit(False))).alias("_own"),
        )
    )
    own_hits = F.when(known, F.col("_own"))
    return per_label.select(
        "anomaly_type",
        "labelled_rows",
        "detected",
        own_hits.alias("own_rule_hits"),
        (own_hits / F.col("labelled_rows")).cast("double").alias("recall"),
    )
