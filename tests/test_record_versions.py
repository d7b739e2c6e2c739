"""Version spans, ids used twice and the ledger stored by month, against reference SQL and by their laws."""

import datetime
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from ledgerlens.operators import month_store
from ledgerlens.sources import feed
from ledgerlens.sources.feed import ACCEPTED_LINES_SQL
from ledgerlens.sources.tables import read_feed_files, read_feed_lines, read_ledger
from tests.rows import ledger, ledger_row


def _files(path):
    return {os.path.join(at, name) for at, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_ledger_rows_are_shuffled_once_for_each_write(spark, data_root, tmp_path, monkeypatch):
    data_dir, path = os.path.join(data_root, "odd"), str(tmp_path / "ledger")
    feed_files = read_feed_files(spark, data_dir)
    accepted = feed.accepted_lines(read_feed_lines(spark, data_dir), feed_files)
    plans, write = [], DataFrameWriter.parquet

    def noted(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    month_store.store_by_month(read_ledger(spark, data_dir), path)
    month_store.refresh_months(path, accepted, feed_files, str(tmp_path / "staged"))
    assert [plan.count(" Exchange ") for plan in plans] == [1, 1]


def test_a_month_that_loses_its_last_record_is_emptied(spark, tmp_path):
    path, day = str(tmp_path / "ledger"), datetime.datetime(2030, 1, 1)
    month_store.store_by_month(ledger(spark, [ledger_row("a", "2024-01", "North", "P", 1, 5, 1, 4)]), path)
    accepted = month_store.read_by_month(spark, path).selectExpr("1L AS load_id", "1L AS line_no", "*").withColumn("month", F.lit("2024-02"))
    files = spark.createDataFrame([(1, day)], "load_id long, received_at timestamp_ntz")
    figures = month_store.refresh_months(path, accepted, files, str(tmp_path / "staged"))
    assert sorted((r["month"], r["records_before"], r["records_after"]) for r in figures.collect()) == [("2024-01", 1, 0), ("2024-02", 0, 1)]
    assert [r["month"] for r in month_store.read_by_month(spark, path).collect()] == ["2024-02"]
