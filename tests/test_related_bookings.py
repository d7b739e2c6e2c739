"""Reversals, double bookings, verdicts as of a delivery, money samples and drill-downs against SQL or plain Python."""

import os
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import drilldown, matching
from ledgerlens.plans import queries as q
from ledgerlens.sources.feed import ACCEPTED_LINES_SQL
from tests.oracle import duckdb_rows
from tests.rows import POSTED, ledger, ledger_row


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_reversal_takes_the_last_free_sale(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    names, rows = duckdb_rows(data_dir, f"SELECT record_id, product, unit_price, revenue, posted_at FROM ({matching.LATEST_SQL})")
    sales = defaultdict(list)
    for record_id, product, price, revenue, posted in rows:
        if revenue and revenue > 0 and None not in (product, price, posted):
            sales[product, price].append((posted, record_id, revenue))
    want = {}
    reversals = [r for r in rows if r[3] is not None and r[3] < 0]
    for record_id, product, price, revenue, posted in sorted(reversals, key=lambda r: (r[4] is None, r[4] or POSTED, r[0])):
        own = sales[product, price] if posted else []
        sale = max((s for s in own if s[0] <= posted and s[2] >= -revenue), default=None)
        if sale:
            own.remove(sale)
        want[record_id] = (product, revenue, posted, *((sale[1], sale[2], sale[2] + revenue) if sale else (None, None, None)))
    got = {r.record_id: tuple(r)[1:] for r in q.reversal_matches(spark, data_dir).collect()}
    assert got == want and any(x[3] for x in got.values())


def test_reversals_pass_over_sales_that_are_taken_or_too_small(spark):
    at = lambda hours: POSTED + timedelta(hours=hours)
    rows = [("S1", 50, 0), ("S2", 900, 1), ("S3", 60, 2), ("R1", -55, 3), ("R2", -55, 3), ("R3", -55, 4), ("S4", 70, 5), ("R4", -40, 5), ("S5", 40, 6)]
    table = ledger(spark, [ledger_row(i, "2023-01", "North", "P", 1, x, 1, 1, posted=at(h)) for i, x, h in rows])
    got = {r.record_id: r.sale_id for r in matching.reversal_matches(table).collect()}
    assert got == {"R1": "S3", "R2": "S2", "R3": None, "R4": "S4"}


def test_double_bookings_at_the_edges(spark):
    row = lambda i, revenue, days, region="North", **more: ledger_row(i, "2023-01", region, "P", 1, revenue, 1, 1, posted=POSTED + timedelta(days=days), **more)
    rows = [row("A", 100, 0), row("B", 99, 7, " north "), row("C", "98.99", 7), row("D", -99, 0), row("E", 0, 1), row("F", 0, 1), row("G", 100, 14.1)]
    got = {r.record_id: (r.twin_id, r.earlier_twins) for r in matching.double_bookings(ledger(spark, rows)).collect()}
    assert got == {"B": ("A", 1), "C": ("B", 1), "F": ("E", 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hotspots_equal_a_count_of_all_combinations(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    columns = drilldown.HOTSPOT_COLUMNS
    records, flagged = Counter(), Counter()
    for *values, anomaly in q.audit(spark, data_dir).select(*columns, "is_anomaly").collect():
        for size in range(5):
            for kept in combinations(range(4), size):
                key = tuple((columns[k], values[k]) for k in kept)
                records[key] += 1
                flagged[key] += anomaly
    rate = lambda key: Fraction(flagged[key], records[key])
    want = {}
    for key, n in flagged.items():
        wider = [key[:k] + key[k + 1 :] for k in range(len(key))]
        if key and n and 100 * n >= flagged[()] and 2 * rate(key) >= 3 * rate(()) and all(rate(key) > rate(x) for x in wider):
            want[key] = (records[key], n, float(rate(key) / rate(())))
    got = {}
    for r in q.fault_hotspots(spark, data_dir).collect():
        got[tuple((name, r[name]) for name in r.combination.split("+"))] = (r.records, r.flagged, r.lift)
    assert got.keys() == want.keys() and want
    assert all(got[k][:2] == want[k][:2] and got[k][2] == pytest.approx(want[k][2]) for k in want)


def test_revenue_breaks_equal_trying_every_cut(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    sums = defaultdict(lambda: defaultdict(int))
    valid = q.read_ledger(spark, data_dir).where("product IS NOT NULL AND month RLIKE '^[0-9]{4}-(0[1-9]|1[0-2])$'")
    for product, month, revenue in valid.select("product", "month", F.coalesce("revenue", F.lit(0))).collect():
        sums[product][int(month[:4]) * 12 + int(month[5:]) - 1] += Fraction(revenue)
    want = {}
    deviation = lambda x: sum((v - sum(x) / len(x)) ** 2 for v in x)
    for product, months in sums.items():
        series = [months.get(k, Fraction(0)) for k in range(min(months), max(months) + 1)]
        if len(series) >= 6 and deviation(series):
            least, k = min((deviation(series[:k]) + deviation(series[k:]), k) for k in range(3, len(series) - 2))
            at = min(months) + k
            want[product] = (len(series), f"{at // 12:04d}-{at % 12 + 1:02d}", pytest.approx(float(sum(series[:k]) / k)),
                             pytest.approx(float(sum(series[k:]) / (len(series) - k))), pytest.approx(float(1 - least / deviation(series))))
    assert {r["product"]: tuple(r)[1:] for r in q.product_revenue_breaks(spark, data_dir).collect()} == want
    assert drilldown.best_break([0, 0, 0, 5, 5, 5, 0, 0, 0], 3)[0] == 3 and drilldown.best_break([7] * 9, 3) is None
