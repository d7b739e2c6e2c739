"""Every query with reference SQL agrees with it in DuckDB, on the small sample and on the odd tables."""

from __future__ import annotations

import os

import pytest

from ledgerlens.operators import audit_sql, injection, quality, reconcile
from ledgerlens.operators import feed_checks
from ledgerlens.operators.derive import DERIVED_LEDGER_SQL
from ledgerlens.sources import feed
from ledgerlens.plans import queries as q
from tests.oracle import assert_same_rows

CASES = [
    ("audit", q.audit, audit_sql.AUDIT_SQL, None),
    ("anomaly_log", q.anomaly_log, audit_sql.ANOMALY_LOG_SQL, ["anomaly_score", "record_id"]),
    ("clean_records", q.clean_records, audit_sql.CLEAN_RECORDS_SQL, None),
    ("kpi_summary", q.kpi_summary, audit_sql.KPI_SUMMARY_SQL, None),
    ("region_summary", q.region_summary, audit_sql.REGION_SUMMARY_SQL, ["region"]),
    ("monthly_summary", q.monthly_summary, audit_sql.MONTHLY_SUMMARY_SQL, ["month"]),
    ("product_summary", q.product_summary, audit_sql.PRODUCT_SUMMARY_SQL, ["product"]),
    ("issue_counts", q.issue_counts, audit_sql.ISSUE_COUNTS_SQL, ["issue_type", "count"]),
    ("severity_counts", q.severity_counts, audit_sql.SEVERITY_COUNTS_SQL, None),
    ("revenue_total_variants", q.revenue_total_variants, audit_sql.REVENUE_TOTAL_VARIANTS_SQL, None),
    ("top_flagged_products", q.top_flagged_products, audit_sql.TOP_FLAGGED_PRODUCTS_SQL, ["rank", "product"]),
    ("row_margin", q.row_margin, audit_sql.ROW_MARGIN_SQL, None),
    ("kpi_cards", q.kpi_cards, audit_sql.KPI_CARDS_SQL, ["position"]),
    ("issue_breakdown", q.issue_breakdown, audit_sql.ISSUE_BREAKDOWN_SQL, ["position", "label"]),
    ("region_performance", q.region_performance, audit_sql.REGION_PERFORMANCE_SQL, ["region"]),
    ("monthly_trend", q.monthly_trend, audit_sql.MONTHLY_TREND_SQL, ["month"]),
    ("anomaly_log_view", q.anomaly_log_view, audit_sql.ANOMALY_LOG_VIEW_SQL, ["anomaly_score", "record_id"]),
    ("channel_summary", q.channel_summary, audit_sql.CHANNEL_SUMMARY_SQL, ["channel"]),
    ("monthly_rule_hits", q.monthly_rule_hits, audit_sql.MONTHLY_RULE_HITS_SQL, ["month"]),
    ("late_posting_summary", q.late_posting_summary, quality.LATE_POSTING_SUMMARY_SQL, ["month"]),
    (
        "region_product_line_anomalies",
        q.region_product_line_anomalies,
        audit_sql.REGION_PRODUCT_LINE_ANOMALIES_SQL,
        ["region", "product_line"],
    ),
    ("month_over_month_revenue", q.month_over_month_revenue, reconcile.MONTH_OVER_MONTH_REVENUE_SQL, ["month"]),
    ("product_baseline_sample", q.product_baseline_sample, audit_sql.PRODUCT_BASELINE_SAMPLE_SQL, None),
    ("product_baseline_population", q.product_baseline_population, audit_sql.PRODUCT_BASELINE_POPULATION_SQL, None),
    ("rule_negative_revenue", q.rule_negative_revenue, audit_sql.rule_sql("negative_revenue"), None),
    ("rule_revenue_spike", q.rule_revenue_spike, audit_sql.rule_sql("revenue_spike"), None),
    ("rule_cost_exceeds_revenue", q.rule_cost_exceeds_revenue, audit_sql.rule_sql("cost_exceeds_revenue"), None),
    ("rule_severe_loss", q.rule_severe_loss, audit_sql.rule_sql("severe_loss"), None),
    ("rule_units_zero_revenue_exists", q.rule_units_zero_revenue_exists, audit_sql.rule_sql("units_zero_revenue_exists"), None),
    ("rule_zero_revenue", q.rule_zero_revenue, audit_sql.rule_sql("zero_revenue"), None),
    ("rule_missing_region", q.rule_missing_region, audit_sql.rule_sql("missing_region"), None),
    ("region_reconciliation", q.region_reconciliation, reconcile.REGION_RECONCILIATION_SQL, ["region"]),
    ("negative_revenue_records", q.negative_revenue_records, reconcile.NEGATIVE_REVENUE_RECORDS_SQL, ["revenue"]),
    ("cost_overruns", q.cost_overruns, reconcile.COST_OVERRUNS_SQL, ["excess_cost"]),
    ("zero_unit_sales", q.zero_unit_sales, reconcile.ZERO_UNIT_SALES_SQL, None),
    ("monthly_reconciliation", q.monthly_reconciliation, reconcile.MONTHLY_RECONCILIATION_SQL, ["month"]),
    (
        "monthly_reconciliation_with_count",
        q.monthly_reconciliation_with_count,
        reconcile.MONTHLY_RECONCILIATION_WITH_COUNT_SQL,
        ["month"],
    ),
    ("region_month_reconciliation", q.region_month_reconciliation, reconcile.REGION_MONTH_RECONCILIATION_SQL, ["region", "month"]),
    ("stale_profit_records", q.stale_profit_records, reconcile.STALE_PROFIT_RECORDS_SQL, None),
    ("product_line_summary", q.product_line_summary, reconcile.PRODUCT_LINE_SUMMARY_SQL, ["product_line"]),
    ("injection_detection_matrix", q.injection_detection_matrix, audit_sql.INJECTION_DETECTION_MATRIX_SQL, None),
    ("detection_recall_by_label", q.detection_recall_by_label, audit_sql.DETECTION_RECALL_BY_LABEL_SQL, None),
    ("key_violations", q.key_violations, quality.KEY_VIOLATIONS_SQL, None),
    ("exact_duplicate_rows", q.exact_duplicate_rows, quality.EXACT_DUPLICATE_ROWS_SQL, None),
    ("ledger_deduplicated", q.ledger_deduplicated, quality.LEDGER_DEDUPLICATED_SQL, None),
    ("late_postings", q.late_postings, quality.LATE_POSTINGS_SQL, None),
    ("malformed_months", q.malformed_months, quality.MALFORMED_MONTHS_SQL, ["rows", "month"]),
    ("orphan_products", q.orphan_products, quality.ORPHAN_PRODUCTS_SQL, ["rows", "product"]),
    ("dimension_spelling_variants", q.dimension_spelling_variants, quality.DIMENSION_SPELLING_VARIANTS_SQL, None),
    ("injection_totals", q.injection_totals, injection.INJECTION_TOTALS_SQL, None),
    ("injection_counts", q.injection_counts, injection.INJECTION_COUNTS_SQL, ["count", "anomaly_type"]),
    ("derived_ledger", q.derived_ledger, DERIVED_LEDGER_SQL, None),
    ("read_ledger_feed", q.read_ledger_feed, feed.READ_LEDGER_FEED_SQL, None),
    ("type_violations", q.type_violations, feed.TYPE_VIOLATIONS_SQL, None),
    ("feed_quarantine", q.feed_quarantine, feed.FEED_QUARANTINE_SQL, None),
    ("feed_ingest_job", q.feed_ingest_job, feed.ACCEPTED_LINES_SQL, None),
    ("feed_file_reconciliation", q.feed_file_reconciliation, feed_checks.FEED_FILE_RECONCILIATION_SQL, None),
    ("resent_files", q.resent_files, feed_checks.RESENT_FILES_SQL, None),
    ("feed_quality_scorecard", q.feed_quality_scorecard, feed_checks.FEED_QUALITY_SCORECARD_SQL, None),
    ("feed_header_check", q.feed_header_check, feed_checks.FEED_HEADER_CHECK_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql,ordered_by", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, name, query, sql, ordered_by):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql, ordered_by)


def test_latest_version_keeps_the_last_load_of_each_record(spark, data_root):
    """Rows of one id that tie on loaded_at may be kept either way, so only the key and time are compared."""
    for folder in ["sf0.001", "odd"]:
        data_dir = os.path.join(data_root, folder)
        latest = q.ledger_latest_version(spark, data_dir).select("record_id", "loaded_at")
        sql = f"SELECT record_id, loaded_at FROM ({quality.LEDGER_LATEST_VERSION_SQL})"
        assert_same_rows(latest, data_dir, sql)


def test_restatement_changes_agree_where_versions_do_not_tie(spark, data_root):
    columns = "record_id, versions, first_loaded_at, last_loaded_at"
    for folder in ["sf0.001", "odd"]:
        data_dir = os.path.join(data_root, folder)
        changes = q.restatement_changes(spark, data_dir).select(*columns.split(", "))
        assert_same_rows(changes, data_dir, f"SELECT {columns} FROM ({quality.RESTATEMENT_CHANGES_SQL})")
    data_dir = os.path.join(data_root, "sf0.001")
    assert_same_rows(q.restatement_changes(spark, data_dir), data_dir, quality.RESTATEMENT_CHANGES_SQL)
