"""Rules, scoring and reports on hand-made edge rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators import audit as audit_ops
from ledgerlens.operators import reconcile, summaries
from ledgerlens.schema import AUDIT_COLUMNS, LEDGER_COLUMNS, RULE_NAMES
from tests.rows import EDGE_EXPECTED, EDGE_ROWS, SPIKE_GROUPS, ledger, spike_group


def test_each_edge_row_fires_exactly_its_rules(spark):
    audited = audit_ops.audit(ledger(spark, EDGE_ROWS))
    assert audited.columns == LEDGER_COLUMNS + AUDIT_COLUMNS
    for row in audited.collect():
        fired, score, grade = EDGE_EXPECTED[row.record_id]
        assert {name for name in RULE_NAMES if row[name]} == fired, row.record_id
        assert row.anomaly_score == score, row.record_id
        assert row.severity == grade, row.record_id
        assert row.flag_count == len(fired)
        assert row.is_anomaly == (score > 0)


def test_no_flag_is_ever_null(spark):
    audited = audit_ops.audit(ledger(spark, EDGE_ROWS))
    for name in AUDIT_COLUMNS:
        assert audited.where(F.col(name).isNull()).isEmpty(), name


def test_kpi_summary_of_edge_rows(spark):
    kpis = summaries.kpi_summary(audit_ops.audit(ledger(spark, EDGE_ROWS))).first()
    assert tuple(kpis) == (14, 5, 9, 5, 2, Decimal("9000.00"))


def test_region_summary_of_edge_rows(spark):
    rows = summaries.region_summary(audit_ops.audit(ledger(spark, EDGE_ROWS))).collect()
    assert [tuple(r) for r in rows] == [
        (" ", 1, Decimal("1000.00"), Decimal("0.00"), 0, 0.0),
        ("East", 1, Decimal("0.00"), Decimal("0.00"), 0, None),
        ("North", 6, Decimal("3000.00"), Decimal("100.00"), 3, 10.0),
        ("South", 4, Decimal("3000.00"), Decimal("-500.01"), 4, -16.67),
    ]


def test_monthly_summary_counts_only_positive_revenue(spark):
    rows = summaries.monthly_summary(audit_ops.audit(ledger(spark, EDGE_ROWS))).collect()
    assert [tuple(r) for r in rows] == [
        ("2023-01", Decimal("2000.00"), Decimal("-100.00"), 1),
        ("2023-02", Decimal("5000.00"), Decimal("799.99"), 5),
        ("2023-03", Decimal("2000.00"), Decimal("500.00"), 0),
    ]


def test_issue_counts_of_edge_rows(spark):
    rows = summaries.issue_counts(audit_ops.audit(ledger(spark, EDGE_ROWS))).collect()
    assert [tuple(r) for r in rows] == [
        ("cost_exceeds_revenue", 6),
        ("severe_loss", 3),
        ("missing_region", 2),
        ("negative_revenue", 2),
        ("units_zero_revenue_exists", 2),
        ("zero_revenue", 1),
    ]


def test_region_reconciliation_sums_signed_revenue(spark):
    rows = {r.region: r for r in reconcile.region_reconciliation(ledger(spark, EDGE_ROWS)).collect()}
    assert rows["North"].total_revenue == Decimal("1000.00")
    assert rows["North"].records == 6
    assert rows["East"].margin_pct is None


def test_severity_counts_always_have_four_grades(spark):
    empty = ledger(spark, [])
    rows = {r.severity: (r.rows, r.share) for r in summaries.severity_counts(audit_ops.audit(empty)).collect()}
    assert rows == {"CRITICAL": (0, 0.0), "HIGH": (0, 0.0), "MEDIUM": (0, 0.0), "CLEAN": (0, 0.0)}
    kpis = summaries.kpi_summary(audit_ops.audit(empty)).first()
    assert tuple(kpis) == (0, 0, 0, 0, 0, Decimal("0.00"))


def test_sample_and_population_deviation_differ_on_spikes(spark):
    rows = []
    for product, (revenues, _, _) in SPIKE_GROUPS.items():
        rows += spike_group(product, revenues)
    data = ledger(spark, rows)
    spikes = {r.record_id for r in audit_ops.rule_flag(data, "revenue_spike").where("revenue_spike").collect()}
    outliers = {r.record_id for r in reconcile.zscore_outliers(data).collect()}
    for product, (revenues, in_rule, in_query) in SPIKE_GROUPS.items():
        last = f"{product}-{len(revenues) - 1:02d}"
        assert (last in spikes) == in_rule, product
        assert (last in outliers) == in_query, product
    assert spikes <= outliers


def test_anomaly_log_is_worst_first_with_null_ids_last(spark):
    rows = EDGE_ROWS + [tuple([None] + list(EDGE_ROWS[1][1:]))]
    log = audit_ops.anomaly_log(audit_ops.audit(ledger(spark, rows))).collect()
    scores = [r.anomaly_score for r in log]
    assert scores == sorted(scores, reverse=True)
    assert log[0].anomaly_score == 11 and log[1].anomaly_score == 11
    assert log[0].record_id == "E02" and log[1].record_id is None


def test_severe_loss_edges_are_exact(spark):
    flags = {r.record_id: r.severe_loss for r in audit_ops.rule_flag(ledger(spark, EDGE_ROWS), "severe_loss").collect()}
    assert flags["E08"] is False
    assert flags["E09"] is True
    assert flags["E12"] is False
    assert flags["E02"] is True


def test_header_check_handles_order_case_and_extra_names(spark):
    import datetime

    from ledgerlens.operators.feed_checks import feed_header_check
    from ledgerlens.schema import FEED_FILE_SCHEMA

    received = datetime.datetime(2023, 2, 1)
    # Made-up delivery headers: reordered, without label, with spaces, case changes and an extra column.
    headers = [
        "Channel,Month,Record_ID,Region,Unit_Price,Anomaly_Type,Product,Profit,Revenue,Cost,Units_Sold",
        "Unit_Price,Record_ID,Units_Sold,Revenue,Product,Channel,Cost,Month,Profit,Region",
        "record_id, month ,Region,Product,Channel,Units_Sold,Unit_Price,Revenue,Cost,Notes",
        "Record_ID,Month,Region,Product,Channel,Units_Sold,Unit_Price,Revenue,Cost,Profit,Anomaly_Type",
    ]
    files = spark.createDataFrame(
        [(i, f"f{i}.csv", "erp-export", "2023-01", received, 1, h) for i, h in enumerate(headers)], FEED_FILE_SCHEMA
    )
    rows = {r.load_id: r for r in feed_header_check(files).collect()}
    assert (rows[0].missing, rows[0].unknown, rows[0].has_label, rows[0].in_order) == ([], [], True, False)
    assert (rows[1].missing, rows[1].unknown, rows[1].has_label, rows[1].in_order) == ([], [], False, False)
    assert (rows[2].missing, rows[2].unknown, rows[2].has_label, rows[2].in_order) == (["Profit"], ["Notes"], False, True)
    assert (rows[3].missing, rows[3].unknown, rows[3].has_label, rows[3].in_order) == ([], [], True, True)
