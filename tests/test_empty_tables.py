"""Every query runs on tables that hold no rows at all (schemas only)."""

from __future__ import annotations

import inspect
import os
import tempfile

import pytest

from ledgerlens.plans import queries as q

TABLES = ["ledger", "feed_lines", "feed_files", "product_catalog", "ledger_files", "lineitem", "orders", "customer", "nation", "region", "part"]
# Learning needs labelled rows to learn from.
NEEDS_ROWS = {"anomaly_type_classifier"}
QUERIES = sorted(
    name
    for name, fn in inspect.getmembers(q, inspect.isfunction)
    if fn.__module__ == q.__name__ and not name.startswith("_") and name not in NEEDS_ROWS
)


@pytest.fixture(scope="module")
def empty_dir(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-")
    for name in TABLES:
        source = os.path.join(data_root, "sf0.001", f"{name}.parquet")
        spark.read.parquet(source).limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    rows = getattr(q, name)(spark, empty_dir).collect()
    if name in {"kpi_summary", "revenue_total_variants", "injection_totals"}:
        assert len(rows) == 1
    elif name == "severity_counts":
        assert len(rows) == 4
    elif name == "kpi_cards":
        assert len(rows) == 5
    elif name in {"reconciliation_job", "report_bundle_write"}:
        assert len(rows) == 7 and all(r.rows == (5 if r[0] == "kpi_cards" else 0) for r in rows)
    else:
        assert rows == []
