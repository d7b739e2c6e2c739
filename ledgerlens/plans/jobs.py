"""End-to-end jobs: each reads its inputs, does its work once and writes every output dataset.

Jobs take input and output locations as arguments.  Outputs are replaced on
every run, never appended to, so a rerun -- also one after a stop part way --
leaves the same datasets.  Intermediate results that several outputs share
(the audit, the accepted feed lines) are written once and read back, which
cuts the lineage and lets every report start from stored rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import audit as audit_ops
from ledgerlens.operators import audit_sql, month_store, reconcile, summaries, views
from ledgerlens.operators.dependencies import column_dependencies, dependency_breaks
from ledgerlens.operators.findings import changed_findings
from ledgerlens.operators.quality import ledger_deduplicated, ledger_latest_version
from ledgerlens.operators.repair import repair_ledger
from ledgerlens.operators.upsert import merge_latest
from ledgerlens.operators.versions import ledger_history
from ledgerlens.schema import LEDGER_CORE_COLUMNS
from ledgerlens.sources.catalog import read_ledger_table, save_ledger_table
from ledgerlens.sources.csv import read_ledger_csv, write_ledger_csv
from ledgerlens.sources.ledger_files import ledger_file_records, with_record_rejection
from ledgerlens.sources.sinks import replace_dataset as _replace
from ledgerlens.sources.sinks import replace_datasets as _replace_all
from ledgerlens.sources.feed import (
    ACCEPTED_LINES_SQL,
    TYPED_FEED_COLUMNS,
    accepted_lines,
    current_lines,
    typed_fields,
    with_rejection,
)

# The report datasets of an audit, in the order they are written.
REPORT_TABLES = {
    "anomaly_log": audit_ops.anomaly_log,
    "clean_records": audit_ops.clean_records,
    "kpi_cards": views.kpi_cards,
    "issue_breakdown": views.issue_breakdown,
    "region_performance": views.region_performance,
    "monthly_trend": views.monthly_trend,
    "product_summary": summaries.product_summary,
}

# The seven reconciliation result sets, in their conventional order.
RECONCILIATION_QUERIES = {
    "region_reconciliation": reconcile.region_reconciliation,
    "negative_revenue_records": reconcile.negative_revenue_records,
    "cost_overruns": reconcile.cost_overruns,
    "zscore_outliers": reconcile.zscore_outliers,
    "zero_unit_sales": reconcile.zero_unit_sales,
    "monthly_reconciliation": reconcile.monthly_reconciliation,
    "product_issue_counts": reconcile.product_issue_counts,
}


def _row_counts(spark: SparkSession, paths: dict[str, str], name_column: str) -> DataFrame:
    """(name, rows) for written datasets: one small job over the datasets' own files."""
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(name_column), "rows")
        for name, path in paths.items()
    ]
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def write_reports(audited: DataFrame, output_dir: str, data_format: str = "parquet") -> dict[str, str]:
    """Write every report table of an audit as its own dataset (Parquet, or headed CSV); returns name -> path."""
    paths = {name: os.path.join(output_dir, name) for name in REPORT_TABLES}
    _replace_all({name: build(audited) for name, build in REPORT_TABLES.items()}, paths, data_format)
    return paths


def report_bundle_write(ledger: DataFrame, output_dir: str) -> DataFrame:
    """Audit the ledger once, write the seven report datasets under ``output_dir``; (table_name, rows)."""
    spark = ledger.sparkSession
    audit_path = os.path.join(output_dir, "_audit")
    _replace(audit_ops.audit(ledger), audit_path)
    paths = write_reports(spark.read.parquet(audit_path), output_dir)
    return _row_counts(spark, paths, "table_name")


def audit_report_job(
    spark: SparkSession, ledger_path: str, output_dir: str, data_format: str = "parquet"
) -> DataFrame:
    """Read the ledger, audit every row once, write the audit and every report; returns the audit.

    With ``data_format`` ``csv`` the ledger is one or more headed CSV files, whose text may hold line breaks.
    """
    if data_format == "csv":
        ledger = read_ledger_csv(spark, ledger_path, multi_line=True)
    else:
        ledger = spark.read.parquet(ledger_path)
    audit_path = os.path.join(output_dir, "audit")
    _replace(audit_ops.audit(ledger), audit_path)
    audited = spark.read.parquet(audit_path)
    write_reports(audited, output_dir)
    return audited


def reconciliation_job(
    spark: SparkSession,
    ledger_path: str,
    output_dir: str,
    database: str = "ledger_audit",
    table: str = "ledger",
    database_location: str | None = None,
) -> DataFrame:
    """Recreate the typed ledger table from the input, then write the seven reconciliation result sets.

    Returns (query_name, rows) for the result sets as written.
    """
    full_name = save_ledger_table(spark.read.parquet(ledger_path), table, database, database_location)
    table_rows = read_ledger_table(spark, full_name)
    paths = {name: os.path.join(output_dir, name) for name in RECONCILIATION_QUERIES}
    _replace_all({name: query(table_rows) for name, query in RECONCILIATION_QUERIES.items()}, paths)
    return _row_counts(spark, paths, "query_name")


def feed_ingest_job(spark: SparkSession, feed_lines_path: str, feed_files_path: str, output_dir: str) -> DataFrame:
    """Load the current deliveries into the typed ledger table and their rejected lines into quarantine.

    Fields are bound by header name (the feed lines carry one column per
    ledger field), typed, and validated.  Both outputs are replaced, so a
    rerun yields the same tables and never holds a line twice.  Returns the
    accepted typed lines as written.
    """
    feed_lines = spark.read.parquet(feed_lines_path)
    feed_files = spark.read.parquet(feed_files_path)
    checked = with_rejection(current_lines(feed_lines, feed_files)).select(
        "load_id", "line_no", *typed_fields(), F.col("record_id").alias("_raw_record_id"), "_reasons"
    )
    # Lines are typed and checked once and held while both outputs are written.
    checked = checked.persist()
    try:
        accepted_path = os.path.join(output_dir, "ledger_feed")
        accepted = checked.where(F.size("_reasons") == 0).select(*TYPED_FEED_COLUMNS)
        rejected = checked.where(F.size("_reasons") > 0).select(
            "load_id", "line_no", F.col("_raw_record_id").alias("record_id"), F.col("_reasons").alias("reasons")
        )
        checked.count()  # fill the held rows once, before both writes read them concurrently
        _replace_all(
            {"accepted": accepted, "quarantine": rejected},
            {"accepted": accepted_path, "quarantine": os.path.join(output_dir, "quarantine")},
        )
    finally:
        checked.unpersist()
    return spark.read.parquet(accepted_path)


def feed_audit_report_job(spark: SparkSession, feed_lines_path: str, feed_files_path: str, output_dir: str) -> DataFrame:
    """Ingest the current deliveries, audit the accepted lines once and write every report.

    Spike baselines cover all accepted lines.  Returns the audited lines.
    """
    accepted = feed_ingest_job(spark, feed_lines_path, feed_files_path, os.path.join(output_dir, "ingest"))
    audit_path = os.path.join(output_dir, "audit")
    _replace(audit_ops.audit(accepted), audit_path)
    audited = spark.read.parquet(audit_path)
    write_reports(audited, os.path.join(output_dir, "reports"))
    return audited


def ledger_upsert_job(
    spark: SparkSession, ledger_path: str, feed_lines_path: str, feed_files_path: str, output_path: str
) -> DataFrame:
    """Merge the accepted feed lines into the ledger by record id and write the merged table.

    The merge is a pure function of its inputs, so a rerun writes the same table.
    """
    feed_files = spark.read.parquet(feed_files_path)
    accepted = accepted_lines(spark.read.parquet(feed_lines_path), feed_files)
    _replace(merge_latest(spark.read.parquet(ledger_path), accepted, feed_files), output_path)
    return spark.read.parquet(output_path)


def csv_ledger_audit_job(spark: SparkSession, ledger_files_path: str, output_dir: str) -> DataFrame:
    """Audit ledgers kept as whole CSV texts and write every report; returns the audited records.

    Records that don't fit their file's header or the typed ledger, or lack an id, go to
    ``quarantine`` with their reasons.  Spike baselines cover the remaining records of all files.
    """
    checked_path = os.path.join(output_dir, "_checked")
    records = with_record_rejection(ledger_file_records(spark.read.parquet(ledger_files_path)))
    typed = records.select(
        "file_id", "record_no", *typed_fields(), F.col("record_id").alias("_raw_record_id"), F.col("_reasons").alias("reasons")
    )
    _replace(typed, checked_path)
    checked = spark.read.parquet(checked_path)
    rejected = checked.where(F.size("reasons") > 0)
    _replace(
        rejected.select("file_id", "record_no", F.col("_raw_record_id").alias("record_id"), "reasons"),
        os.path.join(output_dir, "quarantine"),
    )
    accepted = checked.where(F.size("reasons") == 0).drop("_raw_record_id", "reasons")
    audit_path = os.path.join(output_dir, "audit")
    _replace(audit_ops.audit(accepted), audit_path)
    audited = spark.read.parquet(audit_path)
    write_reports(audited, os.path.join(output_dir, "reports"))
    return audited


def ledger_refresh_audit_job(
    spark: SparkSession, ledger_path: str, feed_lines_path: str, feed_files_path: str, output_dir: str
) -> DataFrame:
    """Merge new deliveries into the ledger, audit it before and after, and write what changed.

    Writes the merged ledger to ``ledger`` and the records whose flags differ to ``changed_findings``,
    which is returned.  Records that no delivery touches can change too, since baselines move.
    """
    before_path = os.path.join(output_dir, "_before")
    _replace(ledger_latest_version(spark.read.parquet(ledger_path)), before_path)
    merged = ledger_upsert_job(spark, ledger_path, feed_lines_path, feed_files_path, os.path.join(output_dir, "ledger"))
    changed_path = os.path.join(output_dir, "changed_findings")
    _replace(changed_findings(audit_ops.audit(spark.read.parquet(before_path)), audit_ops.audit(merged)), changed_path)
    return spark.read.parquet(changed_path)


def ledger_history_job(
    spark: SparkSession, ledger_path: str, feed_lines_path: str, feed_files_path: str, output_path: str
) -> DataFrame:
    """Write every version of each record, with the span in which it was valid, as a table of its own."""
    feed_files = spark.read.parquet(feed_files_path)
    accepted = accepted_lines(spark.read.parquet(feed_lines_path), feed_files)
    _replace(ledger_history(spark.read.parquet(ledger_path), accepted, feed_files), output_path)
    return spark.read.parquet(output_path)


def month_refresh_job(
    spark: SparkSession, ledger_path: str, feed_lines_path: str, feed_files_path: str, output_dir: str
) -> DataFrame:
    """Store the ledger by month, merge the deliveries into the months they touch, and write those months' figures."""
    by_month, figures_path = os.path.join(output_dir, "ledger"), os.path.join(output_dir, "touched_months")
    month_store.store_by_month(spark.read.parquet(ledger_path), by_month)
    feed_files = spark.read.parquet(feed_files_path)
    accepted = accepted_lines(spark.read.parquet(feed_lines_path), feed_files)
    _replace(month_store.refresh_months(by_month, accepted, feed_files, os.path.join(output_dir, "_staged")), figures_path)
    return spark.read.parquet(figures_path)


def column_dependencies_job(spark: SparkSession, ledger_path: str, output_dir: str) -> DataFrame:
    """Write the columns that determine others, and as a second dataset the rows that break each such rule."""
    rows_path = os.path.join(output_dir, "_rows")
    ledger_deduplicated(spark.read.parquet(ledger_path)).select(*LEDGER_CORE_COLUMNS).write.parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    found_path = os.path.join(output_dir, "dependencies")
    column_dependencies(rows).write.parquet(found_path)
    found = spark.read.parquet(found_path)
    dependency_breaks(rows, found).write.parquet(os.path.join(output_dir, "breaks"))
    return found


def ledger_repair_job(spark: SparkSession, ledger_path: str, output_path: str) -> DataFrame:
    """Write the ledger with repaired dimension texts as a table of its own, and return it."""
    _replace(repair_ledger(spark.read.parquet(ledger_path)), output_path)
    return spark.read.parquet(output_path)


def ledger_csv_roundtrip(ledger: DataFrame, path: str) -> DataFrame:
    """Write the ledger as a headed CSV folder at ``path`` and read it back by column name."""
    write_ledger_csv(ledger, path)
    return read_ledger_csv(ledger.sparkSession, path, multi_line=True)


def ledger_table_roundtrip(
    ledger: DataFrame, table: str, database: str, database_location: str | None = None
) -> DataFrame:
    """Save the ledger as a named typed table (dropping any earlier one) and scan it back."""
    return read_ledger_table(ledger.sparkSession, save_ledger_table(ledger, table, database, database_location))


# Reference SQL for the jobs' returned tables, over ledger, feed_lines and feed_files tables.
AUDIT_REPORT_JOB_SQL = audit_sql.AUDIT_SQL

FEED_AUDIT_REPORT_JOB_SQL = audit_sql.audit_sql_over(
    f"({ACCEPTED_LINES_SQL})",
    "load_id, line_no, record_id, month, region, product, channel, units_sold, unit_price, revenue, cost, profit, "
    "anomaly_type",
)


def _counts_sql(name_column: str, queries: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {name_column}, (SELECT count(*) FROM ({sql}))::BIGINT AS rows" for name, sql in queries.items()
    )


REPORT_BUNDLE_WRITE_SQL = _counts_sql(
    "table_name",
    {
        "anomaly_log": audit_sql.ANOMALY_LOG_SQL,
        "clean_records": audit_sql.CLEAN_RECORDS_SQL,
        "kpi_cards": audit_sql.KPI_CARDS_SQL,
        "issue_breakdown": audit_sql.ISSUE_BREAKDOWN_SQL,
        "region_performance": audit_sql.REGION_PERFORMANCE_SQL,
        "monthly_trend": audit_sql.MONTHLY_TREND_SQL,
        "product_summary": audit_sql.PRODUCT_SUMMARY_SQL,
    },
)

LEDGER_TABLE_ROUNDTRIP_SQL = """
SELECT record_id, month, region, product, channel, units_sold, unit_price, revenue, cost, profit,
  anomaly_type, posted_at, loaded_at
FROM ledger
"""

LEDGER_CSV_ROUNDTRIP_SQL = """
SELECT nullif(record_id, '') AS record_id, nullif(month, '') AS month, nullif(region, '') AS region,
  nullif(product, '') AS product, nullif(channel, '') AS channel, units_sold, unit_price, revenue, cost, profit,
  nullif(anomaly_type, '') AS anomaly_type, posted_at, loaded_at
FROM ledger
"""
