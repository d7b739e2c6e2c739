"""Audit samples in which every unit of booked money has the same chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.audit_sql import audit_sql_over
from ledgerlens.operators.matching import LATEST_SQL
from ledgerlens.session import stored


def monetary_unit_sample(audited: DataFrame, sample_size: int = 100) -> DataFrame:
    """The records hit by ``sample_size`` evenly spaced points on the line of all booked amounts.

    ``audited`` has one row per record_id.  Records lie end to end in the order of their ids, each as long as
    its revenue is large, so one worth an interval or more is always drawn and one without revenue
    never.

    The records are sorted over many tasks.  Each task adds up its own stretch, and only the
    stretches' totals, one for each task, are added up in one place.
    """
    cents = F.coalesce(F.abs("revenue") * 100, F.lit(0)).cast("decimal(16,0)")
    rows = audited.select("record_id", "revenue", "severity", cents.alias("_cents")).repartitionByRange("record_id")
    rows = stored(rows.withColumn("_stretch", F.spark_partition_id()))
    stretches = rows.groupBy("_stretch").agg(F.sum("_cents").alias("_total"))
    before = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(
        "_stretch",
        F.coalesce(F.sum("_total").over(before), F.lit(0)).cast("decimal(30,0)").alias("_before"),
        F.sum("_total").over(Window.partitionBy()).cast("decimal(30,0)").alias("_all"),
    )
    own = Window.partitionBy("_stretch").orderBy("record_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("_end", F.sum("_cents").over(own)).join(F.broadcast(stretches), "_stretch").where("_all > 0")
    # Point i lies at (2 i - 1) / (2 n) of the total, so this many points lie at or before an amount.
    points = lambda end: f"CAST(({2 * sample_size} * CAST(_before + {end} AS decimal(30,0)) + _all) DIV (2 * _all) AS bigint)"
    hits = F.expr(f"{points('_end')} - {points('_end - _cents')}")
    return placed.select("record_id", "revenue", "severity", hits.alias("hits")).where("hits > 0")


MONETARY_UNIT_SAMPLE_SQL = f"""
WITH w AS (SELECT record_id, revenue, severity, coalesce(abs(revenue) * 100, 0)::HUGEINT AS cents FROM ({audit_sql_over(f"({LATEST_SQL})")})),
e AS (SELECT *, sum(cents) OVER (ORDER BY record_id) AS till, sum(cents) OVER () AS total FROM w)
SELECT record_id, revenue, severity, count(*)::BIGINT AS hits
FROM e JOIN range(1, 101) AS p(i) ON (2 * i - 1) * total > 200 * (till - cents) AND (2 * i - 1) * total <= 200 * till
GROUP BY ALL
"""
