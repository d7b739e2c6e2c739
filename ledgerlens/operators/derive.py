"""A faulted test ledger derived from the shared order tables, reproducible at any size.

Every ``lineitem`` row becomes one ledger row.  A fault bucket ``k`` in
0..99, computed from the line's keys, injects negative, ten-fold and zero
revenue, cost overruns, zero units and missing regions at known rates, so
audit results can be checked on data of any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.schema import LEDGER_CORE_COLUMNS, MONEY, PRICE
from ledgerlens.session import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast


def fault_bucket() -> F.Column:
    """k in 0..99 from the line's order, part, supplier and line numbers."""
    mixed = (
        F.col("l_orderkey") * 7919
        + F.col("l_partkey") * 104729
        + F.col("l_suppkey") * 1299709
        + F.col("l_linenumber").cast("bigint") * 15485863
    )
    return F.pmod(F.pmod(mixed, F.lit(1000003)), F.lit(100))


def derived_ledger(
    lineitem: DataFrame,
    orders: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
    region: DataFrame,
    part: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """The ten typed ledger columns, one row per line item, with bucket-driven faults."""
    regions = bounded_broadcast(
        nation.join(region, nation["n_regionkey"] == region["r_regionkey"]).select("n_nationkey", "r_name"),
        max_broadcast_rows,
    )
    customers = customer.select("c_custkey", "c_nationkey", "c_mktsegment").join(
        regions, customer["c_nationkey"] == regions["n_nationkey"]
    )
    lines = (
        lineitem.select(
            "l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_discount", "l_shipdate"
        )
        .join(orders.select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey"))
        .join(customers, F.col("o_custkey") == F.col("c_custkey"))
        .join(part.select("p_partkey", "p_type", "p_retailprice"), F.col("l_partkey") == F.col("p_partkey"))
    )
    u = F.col("l_quantity").cast("int")
    unit_price = F.col("p_retailprice").cast(PRICE)
    base = (u * unit_price).cast(MONEY)
    k = F.col("_k")
    cost_rate = F.lit(0.40).cast("decimal(3,2)") + F.col("l_discount").cast("decimal(3,2)") * 3
    cost = F.round(
        F.when(k == 5, F.col("_base") * F.lit(1.5).cast("decimal(2,1)")).otherwise(F.col("_base") * cost_rate), 2
    ).cast(MONEY)
    revenue = (
        F.when(k.isin(0, 1), -F.col("_base"))
        .when(k.isin(2, 3), F.col("_base") * 10)
        .when(k == 4, F.lit(0))
        .otherwise(F.col("_base"))
        .cast(MONEY)
    )
    region_name = F.when(k == 7, F.when(F.col("_u") % 2 == 0, F.lit(""))).otherwise(F.col("r_name"))
    staged = lines.select(
        "*", u.alias("_u"), unit_price.alias("_price"), base.alias("_base"), fault_bucket().alias("_k")
    )
    derived = staged.select(
        F.concat_ws("-", "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "_u").alias("record_id"),
        F.date_format("l_shipdate", "yyyy-MM").alias("month"),
        region_name.alias("region"),
        F.col("p_type").alias("product"),
        F.col("c_mktsegment").alias("channel"),
        F.when(k == 6, F.lit(0)).otherwise(F.col("_u")).alias("units_sold"),
        F.col("_price").alias("unit_price"),
        revenue.alias("revenue"),
        cost.alias("cost"),
        (F.col("_base") - cost).cast(MONEY).alias("profit"),
    )
    return derived.select(*LEDGER_CORE_COLUMNS)


DERIVED_LEDGER_SQL = """
WITH l AS (
  SELECT li.*, p.p_type, p.p_retailprice, c.c_mktsegment, r.r_name,
    li.l_quantity::INT AS u,
    p.p_retailprice::DECIMAL(10,2) AS price,
    ((li.l_orderkey * 7919 + li.l_partkey * 104729 + li.l_suppkey * 1299709
      + li.l_linenumber::BIGINT * 15485863) % 1000003) % 100 AS k
  FROM lineitem li
  JOIN orders o ON li.l_orderkey = o.o_orderkey
  JOIN customer c ON o.o_custkey = c.c_custkey
  JOIN nation n ON c.c_nationkey = n.n_nationkey
  JOIN region r ON n.n_regionkey = r.r_regionkey
  JOIN part p ON li.l_partkey = p.p_partkey
), b AS (
  SELECT *, (u * price)::DECIMAL(14,2) AS base,
    round(CASE WHEN k = 5 THEN (u * price)::DECIMAL(14,2) * 1.5
               ELSE (u * price)::DECIMAL(14,2) * (0.40 + 3 * l_discount::DECIMAL(3,2)) END, 2)::DECIMAL(14,2) AS c
  FROM l
)
SELECT concat_ws('-', l_orderkey, l_linenumber, l_partkey, l_suppkey, u) AS record_id,
  strftime(l_shipdate, '%Y-%m') AS month,
  CASE WHEN k = 7 THEN CASE WHEN u % 2 = 0 THEN '' END ELSE r_name END AS region,
  p_type AS product, c_mktsegment AS channel,
  CASE WHEN k = 6 THEN 0 ELSE u END AS units_sold,
  price AS unit_price,
  (CASE WHEN k IN (0, 1) THEN -base WHEN k IN (2, 3) THEN base * 10 WHEN k = 4 THEN 0 ELSE base END)::DECIMAL(14,2)
    AS revenue,
  c AS cost,
  (base - c)::DECIMAL(14,2) AS profit
FROM b
"""
