"""Audit findings put to use: routed back to their delivery, and compared between two ledger states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schema import RULE_NAMES, SEVERITIES
from ledgerlens.sources.feed import current_deliveries


def delivery_findings(audited_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per current delivery: audited lines, and flagged ones by severity and by rule.

    ``audited_lines`` are the audited accepted lines of current deliveries.  A delivery without
    any has a row of zeros.
    """
    severities = [name for name in SEVERITIES if name != "CLEAN"]
    counts = {"lines": F.count(F.lit(1)), "flagged": F.count_if("is_anomaly")}
    counts |= {name.lower(): F.count_if(F.col("severity") == name) for name in severities}
    counts |= {name: F.count_if(name) for name in RULE_NAMES}
    found = audited_lines.groupBy("load_id").agg(*[count.alias(name) for name, count in counts.items()])
    current = feed_files.join(current_deliveries(feed_files).select("load_id"), "load_id", "left_semi")
    return current.join(found, "load_id", "left").select(
        "load_id", "file_name", "source_system", "period", *[F.coalesce(name, F.lit(0)).alias(name) for name in counts]
    )


def changed_findings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Records whose set of true flags differs between two audits that hold each record once.

    ``after`` holds every record of ``before``.  ``change`` is new, changed or cleared.
    """

    def flags() -> Column:
        return F.array_compact(F.array(*[F.when(F.col(name), F.lit(name)) for name in sorted(RULE_NAMES)]))

    old = before.select("record_id", flags().alias("_old"), F.col("severity").alias("severity_before"))
    new = after.select("record_id", flags().alias("_new"), F.col("severity").alias("severity_after"))
    both = new.join(old, "record_id", "left").withColumn("_old", F.coalesce("_old", F.array().cast("array<string>")))
    change = F.when(F.size("_old") == 0, "new").when(F.size("_new") == 0, "cleared").otherwise("changed")
    return both.where(F.col("_old") != F.col("_new")).select(
        "record_id",
        change.alias("change"),
        "severity_before",
        "severity_after",
        F.array_except("_new", "_old").alias("added"),
        F.array_except("_old", "_new").alias("removed"),
    )


def delivery_findings_sql(audited_lines_sql: str) -> str:
    """Reference SQL, given SQL for the audited accepted lines."""
    counted = [f"count(*) FILTER (WHERE a.{name})::BIGINT AS {name}" for name in RULE_NAMES]
    return f"""
SELECT f.load_id, f.file_name, f.source_system, f.period, count(a.load_id)::BIGINT AS lines,
  count(*) FILTER (WHERE a.is_anomaly)::BIGINT AS flagged,
  count(*) FILTER (WHERE a.severity = 'CRITICAL')::BIGINT AS critical,
  count(*) FILTER (WHERE a.severity = 'HIGH')::BIGINT AS high,
  count(*) FILTER (WHERE a.severity = 'MEDIUM')::BIGINT AS medium,
  {", ".join(counted)}
FROM feed_files f LEFT JOIN ({audited_lines_sql}) a USING (load_id)
WHERE f.load_id IN (SELECT arg_max(load_id, (received_at, load_id)) FROM feed_files GROUP BY file_name)
GROUP BY ALL
"""
