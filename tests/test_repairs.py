"""Edge cases of the audit, typing, storage and stream state, each with hand-worked answers."""

import datetime
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import typed_money, typed_units
from ledgerlens.operators import approx, quality, reconcile
from ledgerlens.operators.audit import audit
from ledgerlens.operators.baseline import merge_revenue_moments, revenue_moments
from ledgerlens.operators.iterative import iterative_spike_baseline
from ledgerlens.plans import cli, jobs
from ledgerlens.schema import LEDGER_SCHEMA


def _rows(spark, revenues, product="P1", region="North"):
    day = datetime.datetime(2023, 1, 1)
    money = Decimal("1.00")
    return spark.createDataFrame(
        [
            (f"T{product}{i}", "2023-01", region, product, "Web", 1, money, Decimal(r), Decimal("0.01"), money, "", day, day)
            for i, r in enumerate(revenues)
        ],
        LEDGER_SCHEMA,
    )


@pytest.mark.parametrize("amount,n", [("0.10", 10), ("1234.56", 9), ("0.10", 1)])
def test_equal_revenues_are_never_spikes(spark, amount, n):
    ledger = _rows(spark, [amount] * n)
    assert audit(ledger).where("revenue_spike").isEmpty()
    assert reconcile.zscore_outliers(ledger).isEmpty()
    assert iterative_spike_baseline(ledger).where("robust_spike").isEmpty()
    parts = revenue_moments(ledger.withColumn("part", F.substring("record_id", -1, 1)), ["part", "product"])
    assert audit(ledger, baseline=merge_revenue_moments(parts)).where("revenue_spike").isEmpty()


def test_a_number_is_rounded_once_and_ends_with_its_text(spark):
    raw = spark.createDataFrame([("0.0049999999999999999999",), ("0.005",), ("12\u0085",), ("-1e3",)], "x string")
    got = raw.select(typed_money(F.col("x")), typed_units(F.col("x"))).collect()
    assert [r[0] for r in got] == [Decimal("0.00"), Decimal("0.01"), None, Decimal("-1000.00")]
    assert got[2][1] is None


def test_late_days_do_not_depend_on_the_time_zone(spark):
    posted, loaded = datetime.datetime(2023, 2, 20, 2, 30), datetime.datetime(2023, 3, 23, 2, 30)
    ledger = _rows(spark, ["1.00"]).withColumns({"posted_at": F.lit(posted).cast("timestamp_ntz"), "loaded_at": F.lit(loaded).cast("timestamp_ntz")})
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ledger = spark.createDataFrame([("T", "2023-01", posted, loaded)], "record_id string, month string, posted_at timestamp_ntz, loaded_at timestamp_ntz")
        assert [r.days_late for r in quality.late_postings(ledger).collect()] == [31]
        assert quality.late_posting_summary(ledger).first().late_rows == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_text_with_line_breaks_quotes_and_spaces_survives_csv(spark):
    regions = ["a\nb", ' "West" ', " ", "x,y\\"]
    ledger = _rows(spark, ["1.00"], region=regions[0])
    for k, region in enumerate(regions[1:]):
        ledger = ledger.union(_rows(spark, ["1.00"], f"P{k + 2}", region))
    folder = tempfile.mkdtemp(prefix="run-")
    back = jobs.ledger_csv_roundtrip(ledger, os.path.join(folder, "csv"))
    assert sorted(r.region for r in back.collect()) == sorted(regions)
    line = cli.run(
        ["audit-report", "--ledger", os.path.join(folder, "csv"), "--input-format", "csv", "--output", os.path.join(folder, "out")], spark
    )
    assert line.startswith("audited 4 rows")


def test_saved_tables_can_be_replaced_and_earlier_results_stay_readable(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    first = jobs.ledger_table_roundtrip(_rows(spark, ["1.00", "2.00"]), "ledger", "repairs", folder)
    second = jobs.ledger_table_roundtrip(_rows(spark, ["3.00"]), "ledger", "repairs", folder)
    assert (first.count(), second.count()) == (2, 1)


def test_heavy_products_among_more_products_than_are_tracked(spark):
    # 20,000 rows of one product, 60,000 products with one row each, and 20,000 rows without a product.
    rows = spark.range(100_000).select(
        F.when(F.col("id") < 20_000, F.lit("hot")).when(F.col("id") < 80_000, F.concat(F.lit("p"), "id")).alias("product")
    )
    found = {r.product: r.est_rows for r in approx.approx_heavy_products(rows).collect()}
    assert set(found) == {"hot"} and abs(found["hot"] - 20_000) <= 100
