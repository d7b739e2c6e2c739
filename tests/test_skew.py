"""Hot keys: many rows sharing one sort key, one id or one product stay spread over tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators import audit as audit_ops
from ledgerlens.operators import quality
from tests.rows import ledger, ledger_row


def _hot_ledger(spark, rows=6000):
    # Made-up rows: a third have no record id and the same negative revenue (one score),
    # and most belong to one product.
    data = []
    for i in range(rows):
        record_id = None if i % 3 == 0 else f"R{i}"
        product = "HOT" if i % 4 else f"P{i % 17}"
        revenue = -100 if i % 3 == 0 else 100 + i % 50
        data.append(ledger_row(record_id, "2023-01", "North", product, 5, revenue, 60, 40))
    return ledger(spark, data).repartition(8)


def test_tied_rows_of_a_global_sort_spread_over_all_partitions(spark):
    previous = {k: spark.conf.get(k) for k in ["spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions"]}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    try:
        log = audit_ops.anomaly_log(audit_ops.audit(_hot_ledger(spark)))
        sizes = log.rdd.glom().map(len).collect()
        assert sum(sizes) == 2000
        assert max(sizes) <= 2 * sum(sizes) / len(sizes)
        scores = [r.anomaly_score for r in log.select("anomaly_score").collect()]
        assert scores == sorted(scores, reverse=True)
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def test_hot_id_and_hot_product_give_whole_results(spark):
    data = _hot_ledger(spark)
    violations = {r.record_id: r.n_rows for r in quality.key_violations(data).collect()}
    assert violations == {None: 2000}
    latest = quality.ledger_latest_version(data)
    assert latest.count() == 4000 and latest.where(F.col("record_id").isNull()).isEmpty()
    audited = audit_ops.audit(data)
    assert audited.count() == 6000
    assert audited.where(F.col("product") == "HOT").count() == 4500
