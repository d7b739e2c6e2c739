"""Monthly totals by posting month over the delivery stream, with a lateness limit.

Spark's stateful aggregation keeps one running total per delivery and month in the
checkpointed state store; the watermark trails the latest posting month seen by
``lateness``, and the state of months behind it is released.  Lines for months
older than the watermark are dropped as too late -- Spark checks arriving lines
against the watermark the previous micro-batch ended with, so a line is dropped
from the second batch after the watermark passed its month.

A month later than the period its delivery covers can only be a mistake.  Such lines
count at their delivery's period for the watermark, which one wrong month thus
cannot move, and appear in a result of their own.  Each batch's changed totals are appended to
the sink with the batch id.  A re-sent file replaces its earlier delivery when
results are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.text import is_month_label
from ledgerlens.schema import MONEY_SUM
from ledgerlens.sources.feed import current_deliveries, rejection_reasons, typed_fields
from ledgerlens.streaming.deliveries import delivery_lines_stream, read_manifest


def watermarked_month_totals_stream(lines: DataFrame, manifest: DataFrame, lateness: str = "62 days") -> DataFrame:
    """Streaming running totals per delivery and posting month; lines later than ``lateness`` are dropped."""
    typed = lines.select("load_id", *typed_fields(), rejection_reasons().alias("_reasons"))
    accepted = typed.where((F.size("_reasons") == 0) & is_month_label(F.col("month")))
    periods = manifest.select("load_id", F.when(is_month_label(F.col("period")), F.col("period")).alias("_period"))
    month = F.least("month", "_period")  # without a period, the month itself
    stamped = accepted.join(periods, "load_id", "left").withColumn(
        "event_month", F.to_timestamp(F.concat(month, F.lit("-01")), "yyyy-MM-dd")
    )
    return (
        stamped.withWatermark("event_month", lateness)
        .groupBy("event_month", "load_id", "month")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def start_watermarked_month_totals(
    spark: SparkSession,
    landing_dir: str,
    manifest_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    lateness: str = "62 days",
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Run the watermarked totals over what has landed, appending each batch's updates to ``sink_dir``."""

    def write_updates(updates: DataFrame, batch_id: int) -> None:
        updates.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(sink_dir, f"batch={batch_id}")
        )

    lines = delivery_lines_stream(spark, landing_dir, max_files_per_trigger)
    totals = watermarked_month_totals_stream(lines, read_manifest(spark, manifest_dir), lateness)
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _month_totals(spark: SparkSession, sink_dir: str, manifest_dir: str, ahead: bool) -> DataFrame:
    """The latest totals of current deliveries, summed per month."""
    updates = spark.read.parquet(sink_dir)
    latest = updates.groupBy("event_month", "load_id", "month").agg(
        F.max_by(F.struct("total_revenue", "total_profit", "lines"), F.col("batch_id")).alias("_t")
    )
    is_ahead = F.col("month") > F.date_format("event_month", "yyyy-MM")
    current = current_deliveries(read_manifest(spark, manifest_dir)).select("load_id")
    return (
        latest.where(is_ahead if ahead else ~is_ahead)
        .join(current, "load_id", "left_semi")
        .groupBy("month")
        .agg(
            F.sum("_t.total_revenue").cast(MONEY_SUM).alias("total_revenue"),
            F.sum("_t.total_profit").cast(MONEY_SUM).alias("total_profit"),
            F.sum("_t.lines").cast("bigint").alias("lines"),
        )
        .orderBy("month")
    )


def watermarked_month_totals_result(spark: SparkSession, sink_dir: str, manifest_dir: str) -> DataFrame:
    """(month, total_revenue, total_profit, lines): the latest total of every month that was kept."""
    return _month_totals(spark, sink_dir, manifest_dir, ahead=False)


def months_ahead_result(spark: SparkSession, sink_dir: str, manifest_dir: str) -> DataFrame:
    """The same totals for lines whose month lies after the period of their delivery."""
    return _month_totals(spark, sink_dir, manifest_dir, ahead=True)
