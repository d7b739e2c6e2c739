"""Approximate statistics against exact answers, and the label classifier's accuracy on delivered lines."""

from __future__ import annotations

import os

import duckdb
import pytest

from ledgerlens.plans import queries as q


@pytest.fixture(scope="module")
def sample(data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    for name in ["ledger", "feed_lines"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return data_dir, con


def test_heavy_products_hold_every_heavy_and_no_light_product(spark, sample):
    data_dir, con = sample
    found = {r.product: r.est_rows for r in q.approx_heavy_products(spark, data_dir).collect()}
    total = con.execute("SELECT count(*) FROM ledger").fetchall()[0][0]
    exact = dict(con.execute("SELECT product, count(*) FROM ledger WHERE product IS NOT NULL GROUP BY 1").fetchall())
    assert all(p in found for p, c in exact.items() if c >= 0.01 * total)
    assert all(exact[p] >= 0.009 * total for p in found)
    assert all(abs(found[p] - exact[p]) <= 0.001 * total for p in found)


def test_distinct_ids_within_two_percent_and_exact_when_small(spark, sample):
    data_dir, con = sample
    exact = {m: n for m, n in con.execute("SELECT month, count(DISTINCT record_id) FROM ledger GROUP BY 1").fetchall()}
    rows = q.approx_distinct_records(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for r in rows:
        want = exact[r.month]
        if want < 100:
            assert r.distinct_ids == want
        else:
            assert abs(r.distinct_ids - want) <= 0.02 * want


def test_quantiles_are_own_values_of_the_right_rank(spark, sample):
    data_dir, con = sample
    values: dict[str, list] = {}
    for product, revenue in con.execute(
        "SELECT product, revenue FROM ledger WHERE product IS NOT NULL AND revenue IS NOT NULL"
    ).fetchall():
        values.setdefault(product, []).append(revenue)
    rows = q.approx_revenue_quantiles(spark, data_dir).collect()
    assert len(rows) == len(values)
    for r in rows:
        own = values[r.product]
        assert r.n == len(own)
        for target, value in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert value in own
            below = sum(v < value for v in own) / len(own)
            upto = sum(v <= value for v in own) / len(own)
            assert upto >= target - 0.01 and below <= target + 0.01


def test_classifier_labels_delivered_lines_accurately(spark, sample):
    data_dir, con = sample
    predicted = q.anomaly_type_classifier(spark, data_dir).toPandas()
    truth = con.execute("SELECT load_id, line_no, anomaly_type FROM feed_lines").df()
    scored = predicted.merge(truth, on=["load_id", "line_no"])
    scored = scored[scored["anomaly_type"].notna()]
    assert (scored["predicted"] == scored["anomaly_type"]).mean() >= 0.97
    for label, group in scored.groupby("anomaly_type"):
        if label and len(group) >= 50:
            assert (group["predicted"] == label).mean() >= 0.8, label
    again = q.anomaly_type_classifier(spark, data_dir).toPandas()
    assert again.sort_values(["load_id", "line_no"]).equals(predicted.sort_values(["load_id", "line_no"]))
