"""The physical plans have the shape that scales: pruned scans, pushed filters, no windows, no Python rows."""

from __future__ import annotations

import contextlib
import io
import os

from ledgerlens.plans import queries as q


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_audit_broadcasts_the_checked_baseline_and_runs_no_python(spark, data_root):
    plan = plan_text(q.anomaly_log(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "Window" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_row_extracts_push_their_filter_into_the_scan(spark, data_root):
    plan = plan_text(q.negative_revenue_records(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(revenue), LessThan(revenue," in plan
    assert "ReadSchema: struct<record_id:string,month:string,region:string,product:string,revenue:decimal(14,2)>" in plan


def test_reconciliation_reads_only_its_columns(spark, data_root):
    plan = plan_text(q.region_reconciliation(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<region:string,revenue:decimal(14,2),profit:decimal(14,2)>" in plan


def test_product_line_summary_aggregates_before_joining_the_catalog(spark, data_root):
    plan = plan_text(q.product_line_summary(spark, os.path.join(data_root, "sf0.001")))
    join_at = plan.index("BroadcastHashJoin")
    assert "partial_sum" in plan[join_at:] or "partial_count" in plan[join_at:]


def test_spelling_variants_run_python_only_on_distinct_values(spark, data_root):
    plan = plan_text(q.dimension_spelling_variants(spark, os.path.join(data_root, "sf0.001")))
    python_at = plan.index("ArrowEvalPython")
    assert "HashAggregate" in plan[python_at:]


def test_oversized_baseline_falls_back_to_a_shuffle_join_with_the_same_result(spark, data_root):
    from ledgerlens.operators.audit import audit
    from ledgerlens.sources.tables import read_ledger

    ledger = read_ledger(spark, os.path.join(data_root, "odd"))
    broadcast = audit(ledger)
    expected = broadcast.collect()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = audit(ledger, max_broadcast_rows=0)
        plan = plan_text(shuffled)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert sorted(map(str, shuffled.collect())) == sorted(map(str, expected))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
