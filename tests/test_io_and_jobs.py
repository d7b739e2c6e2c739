"""Round trips through CSV and catalog tables, and jobs that replace their outputs on rerun."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerlens.plans import jobs
from ledgerlens.plans import queries as q
from ledgerlens.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from ledgerlens.sources.csv import read_ledger_csv
from ledgerlens.sources.tables import read_ledger, table_path


def _empty_text_as_null(df):
    return df.select(
        *[
            F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
            for f in LEDGER_SCHEMA.fields
        ]
    )


def test_csv_round_trip_keeps_spaces_decimals_and_microseconds(spark, data_root):
    ledger = read_ledger(spark, os.path.join(data_root, "odd"))
    back = jobs.ledger_csv_roundtrip(ledger, tempfile.mkdtemp(prefix="run-") + "/csv")
    assert back.schema == LEDGER_SCHEMA
    expected = _empty_text_as_null(ledger)
    assert back.count() == ledger.count()
    assert back.exceptAll(expected).isEmpty() and expected.exceptAll(back).isEmpty()


def test_csv_reader_binds_columns_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as out:
        # A made-up delivery with reordered columns, no label column and an unknown one.
        out.write("Revenue,Record_ID,Notes,Units_Sold,Region\n")
        out.write("12.50,TX1,hello,3,NA\n")
        out.write("abc,TX2,,4, West \n")
    rows = read_ledger_csv(spark, folder).orderBy("record_id").collect()
    assert rows[0].record_id == "TX1" and rows[0].units_sold == 3 and str(rows[0].revenue) == "12.50"
    assert rows[0].region == "NA" and rows[0].anomaly_type is None
    assert rows[1].revenue is None and rows[1].region == " West "


def test_table_round_trip_returns_the_input(spark, data_root):
    ledger = read_ledger(spark, os.path.join(data_root, "odd"))
    back = jobs.ledger_table_roundtrip(ledger, "ledger", "ledger_audit_test", tempfile.mkdtemp(prefix="run-") + "/db")
    assert back.columns == LEDGER_COLUMNS
    assert back.exceptAll(ledger).isEmpty() and ledger.exceptAll(back).isEmpty()


def test_audit_report_job_replaces_its_outputs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-") + "/reports"
    first = jobs.audit_report_job(spark, table_path(data_dir, "ledger"), out).count()
    second = jobs.audit_report_job(spark, table_path(data_dir, "ledger"), out).count()
    assert first == second == read_ledger(spark, data_dir).count()
    log = spark.read.parquet(os.path.join(out, "anomaly_log"))
    assert log.count() == q.anomaly_log(spark, data_dir).count()
    for name in jobs.REPORT_TABLES:
        assert os.path.isdir(os.path.join(out, name)), name


def test_report_bundle_counts_match_the_queries(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    counts = {r.table_name: r.rows for r in q.report_bundle_write(spark, data_dir).collect()}
    assert counts["anomaly_log"] == q.anomaly_log(spark, data_dir).count()
    assert counts["clean_records"] == q.clean_records(spark, data_dir).count()
    assert counts["kpi_cards"] == 5


def test_ingest_and_upsert_reruns_give_the_same_tables(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="run-")
    lines, files = table_path(data_dir, "feed_lines"), table_path(data_dir, "feed_files")
    first = jobs.feed_ingest_job(spark, lines, files, out + "/ingest").collect()
    second = jobs.feed_ingest_job(spark, lines, files, out + "/ingest")
    assert second.count() == len(first)
    assert second.groupBy("load_id", "line_no").count().where("count > 1").isEmpty()
    quarantine = spark.read.parquet(out + "/ingest/quarantine")
    current_lines = q.feed_quarantine(spark, data_dir).count() + len(first)
    assert quarantine.count() + len(first) == current_lines
    merged_a = jobs.ledger_upsert_job(spark, table_path(data_dir, "ledger"), lines, files, out + "/merged")
    rows_a = merged_a.collect()
    merged_b = jobs.ledger_upsert_job(spark, table_path(data_dir, "ledger"), lines, files, out + "/merged")
    assert merged_b.count() == len(rows_a)
    assert merged_b.select("record_id").distinct().count() == len(rows_a)


def test_reconciliation_job_writes_seven_result_sets(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    run = tempfile.mkdtemp(prefix="run-")
    counts = {r.query_name: r.rows for r in jobs.reconciliation_job(
        spark, table_path(data_dir, "ledger"), run + "/results", database_location=run + "/warehouse"
    ).collect()}
    assert len(counts) == 7
    assert counts["negative_revenue_records"] == q.negative_revenue_records(spark, data_dir).count()
    assert counts["monthly_reconciliation"] == q.monthly_reconciliation(spark, data_dir).count()


def test_header_only_and_three_decimal_csv_files(spark):
    from decimal import Decimal

    from ledgerlens.operators.audit import audit
    from ledgerlens.operators.summaries import kpi_summary, monthly_summary, region_summary

    empty_dir = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(empty_dir, "part.csv"), "w", encoding="utf-8") as out:
        out.write("Record_ID,Month,Region,Product,Channel,Units_Sold,Unit_Price,Revenue,Cost,Profit\n")
    audited = audit(read_ledger_csv(spark, empty_dir))
    assert tuple(kpi_summary(audited).first()) == (0, 0, 0, 0, 0, Decimal("0.00"))
    assert region_summary(audited).isEmpty() and monthly_summary(audited).isEmpty()

    odd_dir = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(odd_dir, "part.csv"), "w", encoding="utf-8") as out:
        # A made-up line whose cost carries an unrounded third decimal place.
        out.write("Month,Record_ID,Revenue,Cost,Profit,Units_Sold\n")
        out.write("2023-01,TXN00001,100.00,150.005,-50.00,2\n")
    row = read_ledger_csv(spark, odd_dir).first()
    assert row.cost == Decimal("150.01") and row.region is None and row.units_sold == 2


def test_command_line_runs_the_jobs(spark, data_root):
    from ledgerlens.plans.cli import run

    data_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-")
    summary = run(["audit-report", "--ledger", table_path(data_dir, "ledger"), "--output", out + "/audit"], spark)
    assert summary.startswith(f"audited {read_ledger(spark, data_dir).count()} rows")
    summary = run(
        ["feed-ingest", "--feed-lines", table_path(data_dir, "feed_lines"), "--feed-files",
         table_path(data_dir, "feed_files"), "--output", out + "/ingest"],
        spark,
    )
    assert summary.startswith(f"loaded {q.feed_ingest_job(spark, data_dir).count()} accepted lines")
    summary = run(["report-bundle", "--ledger", table_path(data_dir, "ledger"), "--output", out + "/csv", "--format", "csv"], spark)
    assert summary.startswith("wrote 7 report tables")
    assert spark.read.option("header", "true").csv(out + "/csv/kpi_cards").count() == 5
