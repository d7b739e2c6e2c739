"""Columns that determine others, against a search of every column set in plain Python."""

import os
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from ledgerlens.operators.quality import ledger_deduplicated
from ledgerlens.plans import jobs
from ledgerlens.schema import LEDGER_CORE_COLUMNS


def all_dependencies(rows: list[tuple], columns: list[str], support: float, limit: float) -> dict:
    found = {}
    for size in range(1, len(columns)):
        for own in combinations(range(len(columns)), size):
            for other in set(range(len(columns))) - set(own):
                if any((part, other) in found for n in range(1, size) for part in combinations(own, n)):
                    continue
                groups = defaultdict(Counter)
                for row in rows:
                    key = tuple(row[k] for k in own)
                    if None not in key and row[other] is not None:
                        groups[key][row[other]] += 1
                shared = [g for g in groups.values() if g.total() > 1]
                total = sum(g.total() for g in shared)
                broken = total - sum(max(g.values()) for g in shared)
                if total and total >= Fraction(str(support)) * len(rows) and broken <= Fraction(str(limit)) * total:
                    found[own, other] = (total, broken)
    return {("+".join(columns[k] for k in own), columns[other]): x for (own, other), x in found.items()}


def test_job_writes_as_many_breaks_as_exceptions(spark, data_root, tmp_path):
    found = jobs.column_dependencies_job(spark, os.path.join(data_root, "sf0.001", "ledger.parquet"), str(tmp_path / "out"))
    breaks = spark.read.parquet(str(tmp_path / "out" / "breaks"))
    assert breaks.columns == ["determinant", "dependent", "expected", *LEDGER_CORE_COLUMNS]
    counts = {(r.determinant, r.dependent): r["count"] for r in breaks.groupBy("determinant", "dependent").count().collect()}
    assert counts == {(r.determinant, r.dependent): r.exceptions for r in found.collect() if r.exceptions}
