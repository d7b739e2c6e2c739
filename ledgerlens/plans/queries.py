"""Named queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet dataset per table (see
:mod:`ledgerlens.sources.tables`).  Each query reads what it needs and
applies its operator lazily; nothing is collected to the driver.  The job
functions at the end run the end-to-end jobs of :mod:`ledgerlens.plans.jobs`,
writing their outputs to a fresh folder below the session's shared folder
(``spark.checkpoint.dir``), and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import audit as audit_ops
from ledgerlens.operators import (
    approx,
    baseline,
    classifier,
    derive,
    discrepancies,
    drilldown,
    feed_checks,
    findings,
    history,
    injection,
    iterative,
    matching,
    quality,
    reconcile,
    sampling,
    summaries,
    views,
)
from ledgerlens.plans import jobs
from ledgerlens.session import scratch_dir
from ledgerlens.sources import feed
from ledgerlens.sources.tables import (
    read_feed_files,
    read_feed_lines,
    read_ledger,
    read_product_catalog,
    read_table,
    table_path,
)


def _audited(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_ops.audit(read_ledger(spark, data_dir))


# -- rules and the audit -------------------------------------------------------


def rule_negative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_ops.rule_flag(read_ledger(spark, data_dir), "negative_revenue")


def rule_revenue_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_ops.rule_flag(read_ledger(spark, data_dir), "revenue_spike")


def rule_cost_exceeds_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_ops.rule_flag(read_ledger(spark, data_dir), "cost_exceeds_revenue")


def rule_severe_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_ops.rule_flag(read_ledger(spark, data_dir), "severe_loss")


def rule_units_zero_revenue_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_ops.rule_flag(read_ledger(spark, data_dir), "units_zero_revenue_exists")


def rule_zero_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_ops.rule_flag(read_ledger(spark, data_dir), "zero_revenue")


def rule_missing_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_ops.rule_flag(read_ledger(spark, data_dir), "missing_region")


def row_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_ops.row_margin(read_ledger(spark, data_dir))


def product_baseline_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline.product_baseline_sample(read_ledger(spark, data_dir))


def product_baseline_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline.product_baseline_population(read_ledger(spark, data_dir))


def audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _audited(spark, data_dir)


def anomaly_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_ops.anomaly_log(_audited(spark, data_dir))


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_ops.clean_records(_audited(spark, data_dir))


# -- reports -------------------------------------------------------------------


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.kpi_summary(_audited(spark, data_dir))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.region_summary(_audited(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_summary(_audited(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.product_summary(_audited(spark, data_dir))


def issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.issue_counts(_audited(spark, data_dir))


def severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.severity_counts(_audited(spark, data_dir))


def revenue_total_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.revenue_total_variants(_audited(spark, data_dir))


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.channel_summary(_audited(spark, data_dir))


def region_product_line_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.region_product_line_anomalies(_audited(spark, data_dir), read_product_catalog(spark, data_dir))


def monthly_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_rule_hits(_audited(spark, data_dir))


def top_flagged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_flagged_products(_audited(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.kpi_cards(_audited(spark, data_dir))


def issue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.issue_breakdown(_audited(spark, data_dir))


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.region_performance(_audited(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.monthly_trend(_audited(spark, data_dir))


def anomaly_log_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.anomaly_log_view(_audited(spark, data_dir))


# -- reconciliation ------------------------------------------------------------


def region_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.region_reconciliation(read_ledger(spark, data_dir))


def negative_revenue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.negative_revenue_records(read_ledger(spark, data_dir))


def cost_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.cost_overruns(read_ledger(spark, data_dir))


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.zscore_outliers(read_ledger(spark, data_dir))


def zscore_outliers_with_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.zscore_outliers(read_ledger(spark, data_dir), with_stats=True)


def zero_unit_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.zero_unit_sales(read_ledger(spark, data_dir))


def monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.monthly_reconciliation(read_ledger(spark, data_dir))


def monthly_reconciliation_with_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.monthly_reconciliation(read_ledger(spark, data_dir), with_count=True)


def product_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.product_issue_counts(read_ledger(spark, data_dir))


def region_month_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.region_month_reconciliation(read_ledger(spark, data_dir))


def month_over_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.month_over_month_revenue(read_ledger(spark, data_dir))


def stale_profit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.stale_profit_records(read_ledger(spark, data_dir))


def product_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.product_line_summary(read_ledger(spark, data_dir), read_product_catalog(spark, data_dir))


# -- stored-ledger quality ------------------------------------------------------


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_violations(read_ledger(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.exact_duplicate_rows(read_ledger(spark, data_dir))


def ledger_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ledger_deduplicated(read_ledger(spark, data_dir))


def ledger_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ledger_latest_version(read_ledger(spark, data_dir))


def current_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of each record, stored once as Parquet, then audited (baseline over those rows)."""
    path = scratch_dir(spark, "current_ledger")
    quality.ledger_latest_version(read_ledger(spark, data_dir)).write.parquet(path)
    return audit_ops.audit(spark.read.parquet(path))


def restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.restatement_changes(read_ledger(spark, data_dir))


def monthly_revenue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_revenue_history(read_ledger(spark, data_dir))


def revenue_discrepancy_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return discrepancies.revenue_discrepancy_causes(read_ledger(spark, data_dir), read_product_catalog(spark, data_dir))


def late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_postings(read_ledger(spark, data_dir))


def late_posting_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_posting_summary(read_ledger(spark, data_dir))


def malformed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.malformed_months(read_ledger(spark, data_dir))


def orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_products(read_ledger(spark, data_dir), read_product_catalog(spark, data_dir))


def dimension_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dimension_spelling_variants(read_ledger(spark, data_dir))


# -- fault injection and detection ---------------------------------------------


def inject_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    return injection.inject_faults(read_ledger(spark, data_dir))


def injection_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return injection.injection_totals(read_ledger(spark, data_dir))


def injection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return injection.injection_counts(read_ledger(spark, data_dir))


def injection_detection_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return injection.injection_detection_matrix(_audited(spark, data_dir))


def detection_recall_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return injection.detection_recall_by_label(_audited(spark, data_dir))


def derived_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {name: read_table(spark, data_dir, name) for name in ["lineitem", "orders", "customer", "nation", "region", "part"]}
    return derive.derived_ledger(**tables)


# -- delivered feeds -------------------------------------------------------------


def read_ledger_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.read_ledger_feed(read_feed_lines(spark, data_dir))


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.type_violations(read_feed_lines(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_quarantine(read_feed_lines(spark, data_dir), read_feed_files(spark, data_dir))


def feed_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_checks.feed_file_reconciliation(read_feed_files(spark, data_dir), read_feed_lines(spark, data_dir))


def feed_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_checks.feed_header_check(read_feed_files(spark, data_dir))


def delivery_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings per current delivery; the accepted lines are stored once, then audited."""
    feed_files = read_feed_files(spark, data_dir)
    path = scratch_dir(spark, "delivery_findings")
    feed.accepted_lines(read_feed_lines(spark, data_dir), feed_files).write.parquet(path)
    return findings.delivery_findings(audit_ops.audit(spark.read.parquet(path)), feed_files)


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_checks.resent_files(read_feed_files(spark, data_dir))


def feed_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_checks.feed_quality_scorecard(read_feed_files(spark, data_dir), read_feed_lines(spark, data_dir))


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.ledger_upsert_job(
        spark,
        table_path(data_dir, "ledger"),
        table_path(data_dir, "feed_lines"),
        table_path(data_dir, "feed_files"),
        scratch_dir(spark, "ledger_upsert"),
    )


# -- related bookings, samples and drill-downs ---------------------------------------


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ledger_latest_version(read_ledger(spark, data_dir))


def reversal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.reversal_matches(_latest(spark, data_dir))


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.double_bookings(_latest(spark, data_dir))


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.monetary_unit_sample(audit_ops.audit(_latest(spark, data_dir)))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return drilldown.kpi_cube(_audited(spark, data_dir), read_product_catalog(spark, data_dir))


def fault_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return drilldown.fault_hotspots(_audited(spark, data_dir))


def product_revenue_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return drilldown.product_revenue_breaks(read_ledger(spark, data_dir))


# -- jobs, writing below the session's shared folder -------------------------------


def feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.feed_ingest_job(
        spark, table_path(data_dir, "feed_lines"), table_path(data_dir, "feed_files"), scratch_dir(spark, "feed_ingest")
    )


def audit_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.audit_report_job(spark, table_path(data_dir, "ledger"), scratch_dir(spark, "audit_report"))


def feed_audit_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.feed_audit_report_job(
        spark, table_path(data_dir, "feed_lines"), table_path(data_dir, "feed_files"), scratch_dir(spark, "feed_audit_report")
    )


def reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = scratch_dir(spark, "reconciliation")
    return jobs.reconciliation_job(
        spark, table_path(data_dir, "ledger"), run_dir + "/results", database_location=run_dir + "/warehouse"
    )


def report_bundle_write(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.report_bundle_write(read_ledger(spark, data_dir), scratch_dir(spark, "report_bundle"))


def ledger_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.ledger_csv_roundtrip(read_ledger(spark, data_dir), scratch_dir(spark, "ledger_csv"))


def ledger_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = scratch_dir(spark, "ledger_table")
    return jobs.ledger_table_roundtrip(read_ledger(spark, data_dir), "ledger", "ledger_audit", run_dir)


def csv_ledger_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.csv_ledger_audit_job(spark, table_path(data_dir, "ledger_files"), scratch_dir(spark, "csv_ledger_audit"))


def ledger_refresh_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [table_path(data_dir, name) for name in ("ledger", "feed_lines", "feed_files")]
    return jobs.ledger_refresh_audit_job(spark, *tables, scratch_dir(spark, "ledger_refresh"))


def ledger_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [table_path(data_dir, name) for name in ("ledger", "feed_lines", "feed_files")]
    return jobs.ledger_history_job(spark, *tables, scratch_dir(spark, "ledger_history"))


def month_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [table_path(data_dir, name) for name in ("ledger", "feed_lines", "feed_files")]
    return jobs.month_refresh_job(spark, *tables, scratch_dir(spark, "month_refresh"))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.column_dependencies_job(spark, table_path(data_dir, "ledger"), scratch_dir(spark, "column_dependencies"))


def ledger_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.ledger_repair_job(spark, table_path(data_dir, "ledger"), scratch_dir(spark, "ledger_repair"))


# -- approximate statistics, robust spikes and the label classifier ----------------


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_revenue_quantiles(read_ledger(spark, data_dir))


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_records(read_ledger(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_heavy_products(read_ledger(spark, data_dir))


def iterative_spike_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return iterative.iterative_spike_baseline(read_ledger(spark, data_dir))


def anomaly_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted = feed.accepted_lines(read_feed_lines(spark, data_dir), read_feed_files(spark, data_dir), keep_empty_text=True)
    return classifier.anomaly_type_classifier(read_ledger(spark, data_dir), accepted)
