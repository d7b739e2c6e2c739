"""CSV files of one folder with headers of their own; all records are made up for the test."""

import pytest

from ledgerlens.operators import reconcile
from ledgerlens.sources.csv import read_ledger_csv
from ledgerlens.sources.ledger_files import parse_records
from tests.rows import ledger, ledger_row


@pytest.mark.parametrize("multi_line", [False, True])
def test_each_file_is_bound_by_its_own_header(spark, tmp_path, multi_line):
    region = '"No\nrth"' if multi_line else "North"
    (tmp_path / "a 1+.csv").write_text(f"record_id,region,revenue,cost\nA,{region},100,50\nB,South,7,3\n")
    (tmp_path / "b.csv").write_text("Cost,REVENUE,note,Region,Record_ID\n60,200,x,East,C\n")
    (tmp_path / "c.csv").write_text("record_id,region,revenue,cost\nD,West,1,2\n")
    rows = read_ledger_csv(spark, str(tmp_path), multi_line=multi_line).collect()
    got = {r.record_id: (r.region, int(r.revenue), int(r.cost)) for r in rows}
    assert got == {"A": (region.strip('"'), 100, 50), "B": ("South", 7, 3), "C": ("East", 200, 60), "D": ("West", 1, 2)}


def test_a_lone_carriage_return_stays_in_its_field():
    found = [(number, fits, fields[0], fields[2]) for number, fits, *fields in parse_records('record_id,region\r\nA,No\rrth\r\n"B\r","x\r\ny"\nC,\r')]
    assert found == [(1, True, "A", "No\rrth"), (2, True, "B\r", "x\r\ny"), (3, True, "C", "\r")]


def test_product_issue_counts_and_outliers_by_hand(spark):
    rows = [ledger_row(f"N{k}", "2023-01", "North", "P", 1, 100, 50, 50) for k in range(11)]
    rows += [ledger_row("X", "2023-01", "North", "P", 0, 1000, 50, 50), ledger_row("Y", "2023-01", None, "Q", 1, -5, 1, -6), ledger_row("Z", "2023-01", None, None, 1, None, 1, 1)]
    table = ledger(spark, rows)
    got = [tuple(r) for r in reconcile.product_issue_counts(table).collect()]
    assert got == [("Q", 1, 1, 1, 0), ("P", 12, 0, 0, 1), (None, 1, 0, 0, 0)]
    # Mean 175 and population deviation 248.75: only the 1,000 lies above 921.24.
    (outlier,) = reconcile.zscore_outliers(table, with_stats=True).collect()
    assert (outlier.record_id, outlier.avg_rev, round(outlier.std_rev, 2), outlier.z_score) == ("X", 175.0, 248.75, 3.32)
