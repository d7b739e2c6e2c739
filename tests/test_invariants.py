"""Laws that hold for any ledger, checked on generated ledgers and on the odd tables."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators import audit as audit_ops
from ledgerlens.operators import summaries
from ledgerlens.plans import queries as q
from tests.rows import ledger, ledger_row

money = st.one_of(st.none(), st.integers(-3000, 3000), st.sampled_from([0, 100, 1000]))
rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "a", None]),
        st.sampled_from(["North", "", " ", None, "NA"]),
        st.one_of(st.none(), st.integers(0, 20)),
        money,
        money,
        money,
    ),
    max_size=40,
)


def _ledger_from(spark, drawn):
    rows = [
        ledger_row(f"R{i}", "2023-01", region, product, units, revenue, cost, profit)
        for i, (product, region, units, revenue, cost, profit) in enumerate(drawn)
    ]
    return ledger(spark, rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(drawn=rows_strategy)
def test_audit_laws_hold_for_generated_ledgers(spark, drawn):
    data = _ledger_from(spark, drawn)
    audited = audit_ops.audit(data)
    assert audited.count() == len(drawn)
    log = audit_ops.anomaly_log(audited).count()
    clean = audit_ops.clean_records(audited).count()
    assert log + clean == len(drawn)
    kpis = summaries.kpi_summary(audited).first()
    assert kpis.clean_records + kpis.anomalies == kpis.total_records == len(drawn)
    hits = summaries.issue_counts(audited).agg(F.sum("count")).first()[0] or 0
    assert hits == (audited.agg(F.sum("flag_count")).first()[0] or 0)
    law = audited.where((F.col("is_anomaly") != (F.col("severity") != "CLEAN")) | (F.col("is_anomaly") != (F.col("flag_count") > 0)))
    assert law.isEmpty()


def test_audit_does_not_depend_on_partitioning(spark, data_root):
    data = spark.read.parquet(os.path.join(data_root, "odd", "ledger.parquet"))
    one = audit_ops.audit(data.coalesce(1))
    many = audit_ops.audit(data.repartition(13))
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_reports_agree_with_each_other_on_odd_tables(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    audited = q.audit(spark, data_dir)
    total = audited.count()
    assert total == spark.read.parquet(os.path.join(data_dir, "ledger.parquet")).count()
    severities = q.severity_counts(spark, data_dir)
    assert severities.agg(F.sum("rows")).first()[0] == total
    variants = q.revenue_total_variants(spark, data_dir).first()
    assert variants.clean_revenue <= variants.positive_revenue
    assert variants.positive_known_region <= variants.positive_revenue
    dedup = q.ledger_deduplicated(spark, data_dir).count()
    extra = q.exact_duplicate_rows(spark, data_dir).agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert dedup == total - extra
    by_month = q.region_month_reconciliation(spark, data_dir).groupBy("region").agg(F.sum("records").alias("records"))
    by_region = q.region_reconciliation(spark, data_dir).select("region", "records")
    assert by_month.exceptAll(by_region).isEmpty()
    lines = q.product_line_summary(spark, data_dir).agg(F.sum("records")).first()[0]
    assert lines == total
