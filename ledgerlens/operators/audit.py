"""The audit: seven rule flags, weighted score, verdict, severity and hit count on every row.

``audit`` keeps every input row and column (repeats, NULL ids and NULL
products included) and appends, in this order: the seven flags in weight
order, ``anomaly_score``, ``is_anomaly``, ``severity`` and ``flag_count``.
The spike baseline always covers the whole input, so filters belong after
the audit, never before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import rules
from ledgerlens.functions.ordering import sort_spread
from ledgerlens.operators.baseline import product_baseline_sample, with_product_stats
from ledgerlens.schema import LEDGER_CORE_COLUMNS, ROW_RULE_NAMES, RULE_NAMES
from ledgerlens.session import DEFAULT_MAX_BROADCAST_ROWS

ANOMALY_LOG_COLUMNS = [
    "record_id",
    "month",
    "region",
    "product",
    "channel",
    "units_sold",
    "revenue",
    "cost",
    "profit",
    "anomaly_score",
    "severity",
] + RULE_NAMES


def flag_rows(
    ledger: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    baseline: DataFrame | None = None,
) -> DataFrame:
    """Input rows plus the seven rule flags.

    The spike baseline (product, rev_mean, rev_std) is taken over all of
    ``ledger`` unless a ``baseline`` computed elsewhere is given.
    """
    if baseline is None:
        baseline = product_baseline_sample(ledger)
    stats = with_product_stats(ledger, baseline, "left", max_broadcast_rows)
    row_rules = rules.row_rule_columns()
    flags = {name: row_rules[name] for name in ROW_RULE_NAMES}
    flags["revenue_spike"] = rules.revenue_spike(F.col("rev_mean"), F.col("rev_std"))
    return stats.select(*[F.col(c) for c in ledger.columns], *[flags[name].alias(name) for name in RULE_NAMES])


def score_flags(flagged: DataFrame, flag_names: list[str] = RULE_NAMES) -> DataFrame:
    """Append anomaly_score, is_anomaly, severity and flag_count to rows that carry the flags."""
    scored = flagged.select("*", rules.weighted_score(flag_names).alias("anomaly_score"))
    return scored.select(
        "*",
        (F.col("anomaly_score") > 0).alias("is_anomaly"),
        rules.severity(F.col("anomaly_score")).alias("severity"),
        rules.hit_count(flag_names).alias("flag_count"),
    )


def audit(
    ledger: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS, baseline: DataFrame | None = None
) -> DataFrame:
    """Every ledger row with its flags, score, verdict, severity and hit count."""
    return score_flags(flag_rows(ledger, max_broadcast_rows, baseline))


def rule_flag(ledger: DataFrame, rule_name: str) -> DataFrame:
    """(record_id, <rule_name>) for every ledger row: one rule evaluated on its own."""
    if rule_name == "revenue_spike":
        return flag_rows(ledger).select("record_id", "revenue_spike")
    return ledger.select("record_id", rules.row_rule_columns()[rule_name].alias(rule_name))


def row_margin(ledger: DataFrame) -> DataFrame:
    """(record_id, revenue, profit, row_margin): the margin the severe-loss rule tests."""
    return ledger.select("record_id", "revenue", "profit", rules.row_margin().alias("row_margin"))


def anomaly_log(audited: DataFrame) -> DataFrame:
    """Flagged rows, worst first: score descending, then record_id with NULL ids last."""
    flagged = audited.where(F.col("is_anomaly")).select(*ANOMALY_LOG_COLUMNS)
    return sort_spread(flagged, F.col("anomaly_score").desc(), F.col("record_id").asc_nulls_last())


def clean_records(audited: DataFrame) -> DataFrame:
    """Rows that passed every rule, with the ten ledger columns, in no particular order."""
    return audited.where(~F.col("is_anomaly")).select(*LEDGER_CORE_COLUMNS)
