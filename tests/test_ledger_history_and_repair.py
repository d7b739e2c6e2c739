"""Repair, revenue history, discrepancy causes, delivery findings, refreshed findings and CSV files."""

import os

import pytest

from ledgerlens.operators import discrepancies, findings, history, repair
from ledgerlens.operators.repair import repair_ledger
from ledgerlens.plans import jobs
from ledgerlens.plans import queries as q
from ledgerlens.sources.ledger_files import parse_records
from tests.oracle import assert_same_rows
from tests.rows import ledger, ledger_row

CASES = [
    (q.ledger_repair_job, repair.REPAIR_LEDGER_SQL),
    (q.monthly_revenue_history, history.MONTHLY_REVENUE_HISTORY_SQL),
    (q.revenue_discrepancy_causes, discrepancies.REVENUE_DISCREPANCY_CAUSES_SQL),
    (q.delivery_findings, findings.delivery_findings_sql(jobs.FEED_AUDIT_REPORT_JOB_SQL)),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def test_repairing_twice_changes_nothing(spark):
    rows = [
        ledger_row("A", "2023-1", "North", "P1", 1, 10, 5, 5),
        ledger_row("B", None, "north ", "P1", 1, 10, 5, 5),
        ledger_row("C", "2023-02", "North", " p1", 1, 10, 5, 5),
        ledger_row("D", "2023-02", " ", None, 1, 10, 5, 5, posted=None),
        ledger_row("E", "x", None, "P2", 1, 10, 5, 5, posted=None),
    ]
    once = repair_ledger(ledger(spark, rows))
    found = {r.record_id: (r.month, r.region, r["product"], r.repaired) for r in once.collect()}
    assert found == {
        "A": ("2023-01", "North", "P1", ["month"]),
        "B": ("2023-01", "North", "P1", ["month", "region"]),
        "C": ("2023-02", "North", "P1", ["product"]),
        "D": ("2023-02", " ", None, []),
        "E": ("x", None, "P2", []),
    }
    assert all(r.repaired == [] for r in repair_ledger(once.drop("repaired")).collect())


def test_records_of_a_csv_text():
    text = '\ufeff revenue ,RECORD_ID,Notes\r\n5,A,"x, ""y""\r\nz"\r\n\r\n6,"B\\",n,more\n7,C,'
    found = [(number, fits, fields[0], fields[7], fields[1]) for number, fits, *fields in parse_records(text)]
    assert found == [(1, True, "A", "5", None), (2, False, None, "", None), (3, False, "B\\", "6", None), (4, True, "C", "7", None)]
    assert list(parse_records("")) == []


def test_csv_ledger_audit_writes_reports_and_quarantine(spark, tmp_path):
    # Both files are made up for the test.
    files = [
        (1, "Record_ID,Revenue,Cost,Units_Sold,Region\nA,10,5,1,North\nB,-10,5,1,North\n,1,1,1,North\nD,abc,1,1,North\n"),
        (2, "region,record_id,profit\nSouth,E,1\nSouth\n"),
    ]
    spark.createDataFrame(files, "file_id long, content string").write.parquet(f"{tmp_path}/files")
    audited = jobs.csv_ledger_audit_job(spark, f"{tmp_path}/files", f"{tmp_path}/out")
    rows = {(r.file_id, r.record_no): r for r in audited.collect()}
    assert sorted(rows) == [(1, 1), (1, 2), (2, 1)]
    assert rows[1, 2].negative_revenue and not rows[1, 1].is_anomaly
    quarantined = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert {(r.file_id, r.record_no): r.reasons for r in quarantined} == {
        (1, 3): ["record_id_missing"], (1, 4): ["revenue"], (2, 2): ["field_count", "record_id_missing"],
    }
    assert spark.read.parquet(f"{tmp_path}/out/reports/anomaly_log").count() == 1


def test_refreshed_findings(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    changed = q.ledger_refresh_audit_job(spark, data_dir)
    rows = changed.collect()
    assert rows and len({r.record_id for r in rows}) == len(rows)
    for r in rows:
        assert r.added or r.removed
        assert (r.change == "new") <= (r.removed == []) and (r.change == "cleared") == (r.severity_after == "CLEAN")
        assert r.severity_before is not None or r.change == "new"
    # Without accepted lines nothing changes.
    no_lines = f"{tmp_path}/lines"
    spark.read.parquet(f"{data_dir}/feed_lines.parquet").limit(0).write.parquet(no_lines)
    args = (f"{data_dir}/ledger.parquet", no_lines, f"{data_dir}/feed_files.parquet", f"{tmp_path}/out")
    assert jobs.ledger_refresh_audit_job(spark, *args).isEmpty()
