"""Distributed generation of labelled demo ledgers of any size.

One row per combination of month, region, product and channel, repeated
``replicas`` times, made from ``spark.range`` with index arithmetic (no join
of the dimension lists).  Every random draw hashes the seed, the row number
and the draw's name, so the result does not depend on partitioning.  Chain
with :func:`ledgerlens.operators.injection.inject_faults` for labelled faults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import LEDGER_COLUMNS, MONEY, PRICE

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, key: Column, draw: str) -> Column:
    """A number in [0, 1) fixed by the seed, the row key and the draw's name."""
    hashed = F.xxhash64(F.lit(seed), key, F.lit(draw))
    return hashed.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def uniform_int(seed: int, key: Column, draw: str, low: int, high: int) -> Column:
    """An integer in [low, high], both ends included."""
    return (F.lit(low) + F.floor(uniform(seed, key, draw) * (high - low + 1))).cast("int")


def generate_ledger(
    spark: SparkSession,
    months: list[str],
    regions: list[str],
    products: list[str],
    channels: list[str],
    replicas: int = 1,
    seed: int = 99,
    units_range: tuple[int, int] = (100, 1000),
    price_range: tuple[float, float] = (50.0, 500.0),
    cost_share_range: tuple[float, float] = (0.4, 0.7),
) -> DataFrame:
    """A clean ledger: units, price, revenue = units x price, cost a share of revenue, profit the rest.

    Rows come in month, region, product, channel order (replicas innermost),
    and record ids ``TXN00001``, ``TXN00002``, ... follow that order without gaps.
    """
    sizes = [len(months), len(regions), len(products), len(channels), replicas]
    total = 1
    for size in sizes:
        total *= size
    key = F.col("id") + 1

    def digit(position: int) -> Column:
        inner = 1
        for size in sizes[position + 1 :]:
            inner *= size
        return (F.expr(f"id div {inner}") % sizes[position]).cast("int") + 1

    units = uniform_int(seed, key, "units", *units_range)
    price = (F.lit(price_range[0]) + uniform(seed, key, "price") * (price_range[1] - price_range[0])).cast(PRICE)
    share = F.lit(cost_share_range[0]) + uniform(seed, key, "cost") * (cost_share_range[1] - cost_share_range[0])
    staged = spark.range(total).select(
        F.format_string("TXN%05d", key).alias("record_id"),
        F.element_at(F.array(*[F.lit(m) for m in months]), digit(0)).alias("month"),
        F.element_at(F.array(*[F.lit(r) for r in regions]), digit(1)).alias("region"),
        F.element_at(F.array(*[F.lit(p) for p in products]), digit(2)).alias("product"),
        F.element_at(F.array(*[F.lit(c) for c in channels]), digit(3)).alias("channel"),
        units.alias("units_sold"),
        price.alias("unit_price"),
        share.alias("_share"),
    )
    revenue = (F.col("units_sold") * F.col("unit_price")).cast(MONEY)
    with_revenue = staged.withColumn("revenue", revenue)
    cost = F.round(F.col("revenue") * F.col("_share").cast("decimal(17,16)"), 2).cast(MONEY)
    posted = F.to_timestamp_ntz(F.concat(F.col("month"), F.lit("-01 00:00:00")))
    return (
        with_revenue.withColumn("cost", cost)
        .withColumn("profit", (F.col("revenue") - F.col("cost")).cast(MONEY))
        .withColumn("anomaly_type", F.lit(""))
        .withColumn("posted_at", posted)
        .withColumn("loaded_at", posted)
        .select(*LEDGER_COLUMNS)
    )


def month_labels(first_month: str, count: int) -> list[str]:
    """``count`` consecutive YYYY-MM labels starting at ``first_month``."""
    year, month = (int(part) for part in first_month.split("-"))
    labels = []
    for step in range(count):
        index = year * 12 + month - 1 + step
        labels.append(f"{index // 12:04d}-{index % 12 + 1:02d}")
    return labels
