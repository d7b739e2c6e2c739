"""The delivery stream on hand-made deliveries: re-sends, header-only files, late lines and a restart."""

from __future__ import annotations

import datetime
import os
import tempfile
from decimal import Decimal

from ledgerlens.schema import FEED_FILE_SCHEMA, FEED_LINE_SCHEMA
from ledgerlens.streaming.watermark import (
    months_ahead_result,
    start_watermarked_month_totals,
    watermarked_month_totals_result,
)


def _line(load_id, line_no, record_id, month, revenue, cost="40.00", profit="60.00", units="2", region="North"):
    return (load_id, line_no, record_id, month, region, "P1", "Web", units, "50.00", revenue, cost, profit, "")


# Made-up deliveries: file a.csv is sent twice (the second copy changes one line),
# b.csv has a line posted two months before its period and a rejected line,
# c.csv is header-only.
DELIVERIES = {
    1: [_line(1, 1, "TX1", "2023-01", "100.00"), _line(1, 2, "TX2", "2023-01", "-5.00")],
    2: [_line(2, 1, "TX3", "2022-12", "80.00"), _line(2, 2, "TX4", "2023-02", "1,000"), _line(2, 3, "", "2023-02", "9.00")],
    3: [_line(3, 1, "TX1", "2023-01", "120.00"), _line(3, 2, "TX2", "2023-01", "-5.00")],
}
MANIFEST = [
    (1, "a.csv", "pos-gateway", "2023-01", datetime.datetime(2023, 2, 1), 2, "Record_ID,Month"),
    (2, "b.csv", "erp-export", "2023-02", datetime.datetime(2023, 3, 1), 3, "Record_ID,Month"),
    (3, "a.csv", "pos-gateway", "2023-01", datetime.datetime(2023, 3, 5), 2, "Record_ID,Month"),
    (4, "c.csv", "manual-upload", "2023-03", datetime.datetime(2023, 4, 1), 0, "Record_ID,Month"),
]


def _land(spark, landing, load_id, position):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(DELIVERIES[load_id], FEED_LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)
    part = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
    target = os.path.join(landing, f"delivery-{position}.parquet")
    with open(os.path.join(folder, part), "rb") as source, open(target, "wb") as out:
        out.write(source.read())
    stamp = 1_700_000_000 + position
    os.utime(target, (stamp, stamp))


def _month_totals(spark, deliveries, manifest):
    """Totals, and those of months ahead of their period, after one micro-batch per delivery."""
    run = tempfile.mkdtemp(prefix="run-")
    landing, sink = os.path.join(run, "landing"), os.path.join(run, "sink")
    os.makedirs(landing)
    DELIVERIES.update(deliveries)
    for position, load_id in enumerate(deliveries):
        _land(spark, landing, load_id, position)
    spark.createDataFrame(manifest, FEED_FILE_SCHEMA).write.parquet(os.path.join(run, "manifest"))
    start_watermarked_month_totals(
        spark, landing, os.path.join(run, "manifest"), sink, os.path.join(run, "checkpoint"), lateness="45 days"
    ).awaitTermination()
    read = lambda result: {r.month: r for r in result(spark, sink, os.path.join(run, "manifest")).collect()}
    return read(watermarked_month_totals_result), read(months_ahead_result)


def _file(load_id, name, period, day):
    return (load_id, name, "pos-gateway", period, datetime.datetime(2023, 9, day), 1, "Record_ID,Month")


def test_watermark_drops_lines_that_arrive_too_late(spark):
    # Made-up deliveries, one per micro-batch: 2023-06, 2023-06, then 2023-01 (five months
    # late, arriving after the watermark has passed it), then 2023-05 (within the limit).
    deliveries = {
        10: [_line(10, 1, "TW1", "2023-06", "10.00")],
        11: [_line(11, 1, "TW2", "2023-06", "30.00")],
        12: [_line(12, 1, "TW3", "2023-01", "20.00")],
        13: [_line(13, 1, "TW4", "2023-05", "5.00")],
    }
    totals, ahead = _month_totals(spark, deliveries, [_file(k, f"{k}.csv", "2023-06", k) for k in deliveries])
    assert "2023-01" not in totals and not ahead
    assert totals["2023-06"].lines == 2 and totals["2023-06"].total_revenue == Decimal("40.00")
    assert totals["2023-05"].lines == 1


def test_one_wrong_future_month_drops_nothing_and_a_resent_file_counts_once(spark):
    # Made-up deliveries: the first has a line for 2099, the last is the second one sent again.
    deliveries = {
        20: [_line(20, 1, "TF1", "2099-01", "10.00"), _line(20, 2, "TF2", "2023-07", "1.00")],
        21: [_line(21, 1, "TF3", "2023-07", "2.00")],
        22: [_line(22, 1, "TF4", "2023-08", "4.00")],
        23: [_line(23, 1, "TF3", "2023-07", "2.00")],
    }
    manifest = [_file(20, "a", "2023-07", 1), _file(21, "b", "2023-07", 2), _file(22, "c", "2023-08", 3), _file(23, "b", "2023-07", 4)]
    totals, ahead = _month_totals(spark, deliveries, manifest)
    assert {m: r.lines for m, r in totals.items()} == {"2023-07": 2, "2023-08": 1}
    assert totals["2023-07"].total_revenue == Decimal("3.00")
    assert {m: r.lines for m, r in ahead.items()} == {"2099-01": 1}
