"""Derived test ledger, fault injection and the iterative spike baseline."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators import audit as audit_ops
from ledgerlens.operators import injection, iterative, summaries
from ledgerlens.plans import queries as q
from ledgerlens.schema import FAULT_LABELS, LEDGER_COLUMNS


def test_derived_ledger_gives_the_known_audit_figures(spark, data_root):
    derived = q.derived_ledger(spark, os.path.join(data_root, "sf0.001"))
    assert derived.count() == derived.select("record_id").distinct().count() == 6000
    full = derived.select(
        "*",
        F.lit("").alias("anomaly_type"),
        F.lit(None).cast("timestamp_ntz").alias("posted_at"),
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
    )
    audited = audit_ops.audit(full)
    counts = {r.issue_type: r["count"] for r in summaries.issue_counts(audited).collect()}
    assert counts == {
        "negative_revenue": 129,
        "revenue_spike": 86,
        "cost_exceeds_revenue": 259,
        "severe_loss": 183,
        "units_zero_revenue_exists": 59,
        "zero_revenue": 76,
        "missing_region": 69,
    }
    kpis = summaries.kpi_summary(audited).first()
    assert (kpis.anomalies, kpis.critical, kpis.high) == (473, 259, 86)
    assert kpis.clean_revenue == Decimal("133538092.50")
    sums = derived.agg(F.sum("revenue"), F.sum("cost"), F.sum("profit")).first()
    assert tuple(sums) == (Decimal("157734049.20"), Decimal("77826684.49"), Decimal("60691790.61"))


def test_injected_faults_follow_their_rates_and_do_not_depend_on_partitioning(spark, data_root):
    ledger = spark.read.parquet(os.path.join(data_root, "sf0.1", "ledger.parquet")).select(*LEDGER_COLUMNS)
    injected = injection.inject_faults(ledger, seed=99)
    total = ledger.count()
    counts = {r.anomaly_type: r["count"] for r in injected.groupBy("anomaly_type").count().collect()}
    assert set(counts) <= set(FAULT_LABELS) | {""}
    expected = {"Negative Revenue": 0.02, "Revenue Spike": 0.02, "Zero Revenue": 0.01, "Cost Exceeds Revenue": 0.01,
                "Units Zero but Revenue Non-Zero": 0.01, "Missing Region": 0.01}
    for label, rate in expected.items():
        assert abs(counts[label] / total - rate) < 0.15 * rate, label
    again = injection.inject_faults(ledger.repartition(7), seed=99)
    assert injected.exceptAll(again).isEmpty()
    other_seed = injection.inject_faults(ledger, seed=100)
    assert not injected.exceptAll(other_seed).isEmpty()


def test_injected_faults_change_only_what_their_label_says(spark, data_root):
    ledger = spark.read.parquet(os.path.join(data_root, "sf0.01", "ledger.parquet")).select(*LEDGER_COLUMNS)
    injected = injection.inject_faults(ledger)
    assert injected.count() == ledger.count()
    negatives = injected.where(F.col("anomaly_type") == "Negative Revenue")
    assert negatives.where(F.col("revenue") > 0).isEmpty()
    zeros = injected.where(F.col("anomaly_type") == "Zero Revenue")
    assert zeros.where(F.col("revenue") != 0).isEmpty()
    no_units = injected.where(F.col("anomaly_type") == "Units Zero but Revenue Non-Zero")
    assert no_units.where(F.col("units_sold") != 0).isEmpty()
    overruns = injected.where((F.col("anomaly_type") == "Cost Exceeds Revenue") & F.col("revenue").isNotNull())
    assert overruns.where(F.col("profit") != F.col("revenue") - F.col("cost")).isEmpty()
    missing = injected.where(F.col("anomaly_type") == "Missing Region")
    assert missing.where(F.col("region") != "").isEmpty()
    totals = injection.injection_totals(injected).first()
    assert totals.total_records == ledger.count()
    assert 6.5 < totals.injected_pct < 9.5


def test_every_spike_is_flagged_in_round_one(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    robust = iterative.iterative_spike_baseline(spark.read.parquet(os.path.join(data_dir, "ledger.parquet")))
    spikes = q.rule_revenue_spike(spark, data_dir)
    assert robust.count() == spikes.count()
    assert robust.where(F.col("robust_spike") != F.col("flagged_round").isNotNull()).isEmpty()
    round_one = robust.where(F.col("flagged_round") == 1).count()
    assert round_one == spikes.where("revenue_spike").count()
    assert robust.where(F.col("product").isNull() & F.col("robust_spike")).isEmpty()


def test_generated_ledger_has_one_row_per_combination_and_gapless_ids(spark):
    from ledgerlens.operators.synth import generate_ledger, month_labels

    months = month_labels("2023-11", 3)
    assert months == ["2023-11", "2023-12", "2024-01"]
    ledger = generate_ledger(spark, months, ["North", "South"], ["P1", "P2", "P3"], ["Web", "Store"], replicas=2)
    rows = ledger.collect()
    assert len(rows) == 3 * 2 * 3 * 2 * 2
    assert [r.record_id for r in rows] == [f"TXN{i:05d}" for i in range(1, len(rows) + 1)]
    assert rows[0].month == "2023-11" and rows[0].region == "North" and rows[0].product == "P1"
    assert rows[-1].month == "2024-01" and rows[-1].channel == "Store"
    for r in rows:
        assert 100 <= r.units_sold <= 1000
        assert Decimal("50") <= r.unit_price <= Decimal("500")
        assert r.revenue == (r.units_sold * r.unit_price).quantize(Decimal("0.01"))
        assert Decimal("0.39") * r.revenue <= r.cost <= Decimal("0.71") * r.revenue
        assert r.profit == r.revenue - r.cost
    again = generate_ledger(spark, months, ["North", "South"], ["P1", "P2", "P3"], ["Web", "Store"], replicas=2)
    assert again.repartition(5).exceptAll(ledger).isEmpty()
    faulty = injection.inject_faults(ledger)
    assert faulty.count() == len(rows)


def _iterative_by_hand(frame, max_rounds=20, k=3.0):
    """The cleaned-baseline spike rounds computed row by row in pandas, for comparison."""
    import pandas as pd

    frame = frame.copy()
    frame["rev"] = frame["revenue"].astype("float64")
    frame["flagged_round"] = pd.NA
    eligible = frame["product"].notna() & frame["rev"].notna()
    for round_no in range(1, max_rounds + 1):
        open_rows = eligible & frame["flagged_round"].isna()
        stats = frame[open_rows].groupby("product")["rev"].agg(["mean", "std"])
        joined = frame[open_rows].join(stats, on="product")
        hits = joined.index[joined["rev"] > joined["mean"] + k * joined["std"]]
        if len(hits) == 0:
            break
        frame.loc[hits, "flagged_round"] = round_no
    return frame


def test_iterative_baseline_matches_a_row_by_row_computation(spark, data_root):
    path = os.path.join(data_root, "odd", "ledger.parquet")
    by_hand = _iterative_by_hand(spark.read.parquet(path).select("record_id", "product", "revenue").toPandas())
    expected = sorted(
        (r.record_id or "", r.product or "", str(r.revenue), -1 if r.flagged_round is None or str(r.flagged_round) == "<NA>" else int(r.flagged_round))
        for r in by_hand.itertuples()
    )
    robust = iterative.iterative_spike_baseline(spark.read.parquet(path)).collect()
    actual = sorted(
        (r.record_id or "", r.product or "", str(r.revenue), -1 if r.flagged_round is None else r.flagged_round)
        for r in robust
    )
    assert actual == expected


def test_each_injected_fault_fires_its_own_rule_on_a_clean_ledger(spark):
    from ledgerlens.operators.synth import generate_ledger, month_labels
    from ledgerlens.schema import FAULT_RULES

    clean = generate_ledger(
        spark, month_labels("2023-01", 12), ["Coast", "Hills", "Lakes"],
        ["Lamp", "Desk", "Chair", "Shelf"], ["Phone", "Kiosk"], replicas=13,
    )
    audited = audit_ops.audit(injection.inject_faults(clean))
    own_rule = F.lit(None).cast("boolean")
    for label, rule in FAULT_RULES.items():
        own_rule = F.when(F.col("anomaly_type") == label, F.col(rule)).otherwise(own_rule)
    stats = {
        r.anomaly_type: r
        for r in audited.groupBy("anomaly_type")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(~own_rule).alias("missed"), F.count_if("is_anomaly").alias("flagged"))
        .collect()
    }
    assert stats[""].flagged == 0
    for label in FAULT_RULES:
        assert stats[label].rows > 0, label
        if label == "Revenue Spike":
            assert stats[label].missed < stats[label].rows / 2
        else:
            assert stats[label].missed == 0, label
