"""Monthly revenue as it stood at every month end, restatements and late postings included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.schema import MONEY_SUM


def monthly_revenue_history(ledger: DataFrame) -> DataFrame:
    """(as_of, month, records, revenue, revenue_change) per month end and month label known by then.

    A record counts with the version loaded last before ``as_of``.  Its versions become changes:
    it enters its label when a version gets known, and leaves it when the next one does.
    The changes per label are few, and running totals over them give every month end.
    """
    as_of = F.add_months(F.trunc(F.col("loaded_at").cast("date"), "month"), 1)
    version = F.struct("loaded_at", "revenue", "month")
    versions = (
        ledger.where(F.col("record_id").isNotNull())
        .groupBy("record_id", as_of.alias("as_of"))
        .agg(F.max(version).alias("v"))
        .select("record_id", "as_of", "v.month", F.coalesce("v.revenue", F.lit(0)).cast("decimal(14,2)").alias("revenue"))
    )
    # At most one version per record and month is left, however often a record was loaded.
    until = F.lead("as_of").over(Window.partitionBy("record_id").orderBy("as_of"))
    enters = F.struct(F.col("as_of"), F.lit(1).alias("n"), F.col("revenue").alias("amount"))
    leaves = F.struct(F.col("until").alias("as_of"), F.lit(-1).alias("n"), (-F.col("revenue")).alias("amount"))
    changes = (
        versions.withColumn("until", until)
        .select("month", F.explode(F.array(enters, leaves)).alias("c"))
        .where("c.as_of IS NOT NULL")
        .groupBy("month", "c.as_of")
        .agg(F.sum("c.n").alias("n"), F.sum("c.amount").alias("amount"))
    )
    by_label = Window.partitionBy("month").orderBy("as_of")
    end = ledger.agg(F.add_months(F.max(as_of), 1)).scalar()
    totals = changes.select(
        "month",
        F.sum("n").over(by_label).alias("records"),
        F.sum("amount").over(by_label).cast(MONEY_SUM).alias("revenue"),
        F.col("as_of").alias("since"),
        F.lead("as_of").over(by_label).alias("until"),
    ).where("records > 0")
    month_ends = F.sequence("since", F.add_months(F.coalesce(F.col("until"), end), -1), F.expr("INTERVAL 1 MONTH"))
    known = totals.select(F.explode(month_ends).alias("as_of"), "month", "records", "revenue")
    adjoining = F.lag("as_of").over(by_label) == F.add_months("as_of", -1)
    before = F.when(adjoining, F.lag("revenue").over(by_label)).otherwise(F.lit(0))
    return known.withColumn("revenue_change", (F.col("revenue") - before).cast("decimal(25,2)"))


MONTHLY_REVENUE_HISTORY_SQL = """
WITH ends AS (
  SELECT unnest(generate_series(
    date_trunc('month', min(loaded_at)) + INTERVAL 1 MONTH, date_trunc('month', max(loaded_at)) + INTERVAL 1 MONTH,
    INTERVAL 1 MONTH))::DATE AS as_of
  FROM ledger
), known AS (
  SELECT as_of, month, revenue FROM ends JOIN ledger ON loaded_at < as_of
  WHERE record_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY as_of, record_id ORDER BY loaded_at DESC, revenue DESC NULLS LAST, month DESC NULLS LAST) = 1
), totals AS (
  SELECT as_of, month, count(*)::BIGINT AS records, coalesce(sum(revenue), 0)::DECIMAL(24,2) AS revenue
  FROM known GROUP BY as_of, month
)
SELECT t.as_of, t.month, t.records, t.revenue, (t.revenue - coalesce(b.revenue, 0))::DECIMAL(25,2) AS revenue_change
FROM totals t LEFT JOIN totals b ON b.as_of = t.as_of - INTERVAL 1 MONTH AND b.month IS NOT DISTINCT FROM t.month
"""
