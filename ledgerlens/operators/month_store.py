"""A ledger stored by month, of which a delivery rewrites only the months that it touches.

Each month label is a partition of its own, the missing and the empty one too.  The new lines
are matched with the stored records by id; the months that these hold before or after are
written beside the old ones and then replaced together, so a stopped run can be repeated.
A rewritten month also gets one row without record id, which readers skip, so that a
month that loses its last record is replaced too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.upsert import MERGED_COLUMNS
from ledgerlens.schema import LEDGER_CORE_COLUMNS, LEDGER_SCHEMA, MONEY_SUM
from ledgerlens.session import bounded_broadcast, stored
from ledgerlens.sources.sinks import replace_dataset

_FIELDS = ", ".join(f"{c} {LEDGER_SCHEMA[c].dataType.simpleString()}" for c in LEDGER_CORE_COLUMNS)
_STORED = f"{_FIELDS}, updated_at timestamp_ntz, origin string, part string"

# Rows that one task holds while the months are written.
ROWS_PER_TASK = 1_000_000


def _with_part(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part", F.coalesce(F.concat(F.lit("m"), "month"), F.lit("none")))


def _greatest_by_id(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Of the rows that share ``keys``, the record id among them, the greatest in ``order``.

    The rows are shuffled once, for this choice and for the files of each month: every task
    writes a file a month, so there are no more tasks than the rows need.
    """
    total = rows.count()
    tasks = max(min(16, total // 100_000), total // ROWS_PER_TASK) + 1
    greatest = rows.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_row"))
    return greatest.select(*keys, "_row.*").coalesce(tasks)


def _write(rows: DataFrame, path: str, mode: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("part").parquet(path)


def store_by_month(ledger: DataFrame, path: str) -> None:
    """Store the latest version of every record at ``path``, divided by month."""
    rows = ledger.where("record_id IS NOT NULL").withColumnRenamed("loaded_at", "updated_at")
    latest = _greatest_by_id(rows.select("updated_at", *LEDGER_CORE_COLUMNS), ["record_id"], ["updated_at", *LEDGER_CORE_COLUMNS[1:]])
    _write(_with_part(latest.withColumn("origin", F.lit("ledger")).select(*MERGED_COLUMNS)), path, "static")


def _all_months(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(path).where("record_id IS NOT NULL")


def read_by_month(spark: SparkSession, path: str) -> DataFrame:
    """The stored ledger, with the time and origin of every record's version."""
    return _all_months(spark, path).select(*MERGED_COLUMNS)


def refresh_months(path: str, accepted: DataFrame, feed_files: DataFrame, staging_path: str) -> DataFrame:
    """Merge accepted lines into the ledger at ``path``; returns each touched month's figures before and after.

    A line replaces a stored version that is not later than its delivery.  The lines that do so,
    or are new, are staged at ``staging_path``.
    """
    spark = accepted.sparkSession
    line = F.struct(F.struct("received_at", "load_id", "line_no").alias("order"), F.struct(*LEDGER_CORE_COLUMNS).alias("row"))
    lines = accepted.where("record_id IS NOT NULL").join(feed_files.select("load_id", "received_at"), "load_id")
    newest = lines.groupBy("record_id").agg(F.max(line).alias("v"))
    newest = newest.select("v.row.*", F.col("v.order.received_at").alias("updated_at"), F.lit("feed").alias("origin"))
    newest = bounded_broadcast(_with_part(newest))
    # The ledger's rows stay where they are if the lines are few enough to go to them.
    replaced = _all_months(spark, path).select("record_id", F.col("updated_at").alias("_at"), F.col("part").alias("_part"))
    replaced = replaced.join(newest.select("record_id"), "record_id").groupBy("record_id")
    replaced = replaced.agg(F.max("_at").alias("_at"), F.collect_set("_part").alias("_parts"))
    merged = newest.join(replaced, "record_id", "left").where("_at IS NULL OR updated_at >= _at")
    merged = merged.withColumn("_parts", F.array_union(F.coalesce("_parts", F.array().cast("array<string>")), F.array("part")))
    replace_dataset(merged, staging_path)
    merged = spark.read.parquet(staging_path)
    touched = bounded_broadcast(merged.select(F.explode("_parts").alias("part")).distinct())

    def figures(name: str) -> DataFrame:
        sums = [F.sum(c).cast(MONEY_SUM).alias(f"{c}_{name}") for c in ("revenue", "profit")]
        months = _all_months(spark, path).join(touched, "part").groupBy("part")
        return stored(months.agg(F.count(F.lit(1)).alias(f"records_{name}"), *sums))

    before = figures("before")
    # In each month a new version outranks the mark that its record leaves, and the mark outranks the old version.
    old = _all_months(spark, path).join(touched, "part").withColumn("_rank", F.lit(0))
    marks = merged.select("record_id", F.explode("_parts").alias("part")).withColumn("_rank", F.lit(1))
    new = merged.drop("_parts", "_at").withColumn("_rank", F.lit(2)).unionByName(touched.withColumn("_rank", F.lit(2)), True)
    rows = old.unionByName(marks, True).unionByName(new, True)
    after = _greatest_by_id(rows, ["part", "record_id"], ["_rank", *MERGED_COLUMNS[1:]]).where("_rank != 1")
    _write(after.select(*MERGED_COLUMNS, "part"), path, "dynamic")

    label = F.when(F.col("part") != "none", F.substr("part", F.lit(2))).alias("month")
    both = touched.select("part", label).join(before, "part", "left").join(figures("after"), "part", "left")
    numbers = [f"{c}_{name}" for c in ("records", "revenue", "profit") for name in ("before", "after")]
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long" if c.startswith("records") else MONEY_SUM)).alias(c)
    return both.select("month", *map(zero, numbers))


def month_refresh_sql(accepted_lines_sql: str, merged_sql: str) -> str:
    """Reference SQL for the figures, given SQL for the accepted feed lines and for the merged ledger."""
    return f"""
WITH before AS (
  SELECT * FROM ledger WHERE record_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC,
    {", ".join(f"{c} DESC NULLS LAST" for c in LEDGER_CORE_COLUMNS)}) = 1
), merged AS ({merged_sql}),
after AS (
  SELECT record_id, month, revenue, profit FROM merged WHERE origin = 'feed'
  UNION ALL SELECT record_id, month, revenue, profit FROM before
  WHERE record_id NOT IN (SELECT record_id FROM merged WHERE origin = 'feed')
), both_states AS (
  SELECT record_id, month, revenue, profit, true AS old FROM before
  UNION ALL SELECT record_id, month, revenue, profit, false FROM after
)
SELECT month, count(*) FILTER (WHERE old)::BIGINT AS records_before, count(*) FILTER (WHERE NOT old)::BIGINT AS records_after,
  coalesce(sum(revenue) FILTER (WHERE old), 0)::DECIMAL(24,2) AS revenue_before,
  coalesce(sum(revenue) FILTER (WHERE NOT old), 0)::DECIMAL(24,2) AS revenue_after,
  coalesce(sum(profit) FILTER (WHERE old), 0)::DECIMAL(24,2) AS profit_before,
  coalesce(sum(profit) FILTER (WHERE NOT old), 0)::DECIMAL(24,2) AS profit_after
FROM both_states GROUP BY month
HAVING bool_or(record_id IN (SELECT record_id FROM merged WHERE origin = 'feed'))
"""
