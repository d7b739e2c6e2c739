"""Spike detection with a baseline that is cleaned round by round.

Round 1 is the plain spike rule.  Every later round recomputes the baseline
of each product without the rows flagged so far and flags what now stands
out, until a round flags nothing or ``max_rounds`` is reached.

A row is flagged as soon as its revenue exceeds a round's bound, so the rounds only have to
keep one number for each product: the rows left are those up to its least bound.  A
product whose row count no longer falls is settled.  No ledger row is ever stored; the
bounds are joined to the rows once, at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.baseline import product_baseline_sample, with_product_stats
from ledgerlens.session import DEFAULT_MAX_BROADCAST_ROWS, checked_side

OUTPUT_COLUMNS = ["record_id", "product", "revenue", "flagged_round"]


def _spike_bounds(ledger: DataFrame, max_rounds: int, k: float, max_broadcast_rows: int) -> DataFrame:
    """(product, bounds): the revenue above which each round flags a product's rows."""
    rows = ledger.select("product", "revenue").where("product IS NOT NULL AND revenue IS NOT NULL")
    left, rounds = rows, []
    for number in range(1, max_rounds + 1):
        counts = left.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
        bounds = product_baseline_sample(left).join(counts, "product")
        bounds = bounds.select("product", "n", (F.col("rev_mean") + k * F.col("rev_std")).alias("bound"))
        if rounds:
            before = rounds[-1].select("product", F.col("n").alias("_before"), F.col("bound").alias("_least"))
            bounds = bounds.join(before, "product").where(F.col("n") < F.col("_before"))
            bounds = bounds.select("product", "n", F.least("bound", "_least").alias("bound"))
        bounds, active = checked_side(bounds.where("bound IS NOT NULL"), max_broadcast_rows)
        if not active:
            break
        rounds.append(bounds.withColumn("round", F.lit(number)))
        left = rows.join(bounds.select("product", "bound"), "product").where(F.col("revenue").cast("double") <= F.col("bound"))
    if not rounds:
        return rows.select("product", F.array().cast("array<double>").alias("bounds")).limit(0)
    every = reduce(DataFrame.unionByName, rounds)
    in_order = F.sort_array(F.collect_list(F.struct("round", "bound")))
    return every.groupBy("product").agg(F.transform(in_order, lambda x: x["bound"]).alias("bounds"))


def iterative_spike_baseline(
    ledger: DataFrame, max_rounds: int = 20, k: float = 3.0, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """(record_id, product, revenue, robust_spike, flagged_round) for every ledger row."""
    bounds = _spike_bounds(ledger, max_rounds, k, max_broadcast_rows)
    rows = with_product_stats(ledger.select("record_id", "product", "revenue"), bounds, "left", max_broadcast_rows)
    above = F.transform("bounds", lambda bound: F.col("revenue").cast("double") > bound)
    rows = rows.withColumn("flagged_round", F.nullif(F.array_position(above, F.lit(True)), F.lit(0)).cast("int"))
    return rows.select("record_id", "product", "revenue", F.col("flagged_round").isNotNull().alias("robust_spike"), "flagged_round")
