"""Bookings that belong together: reversals with the sale they cancel, and transactions booked twice.

Both take the ledger reduced to one row per record id (``ledger_latest_version``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import canonical_spelling
from ledgerlens.schema import LEDGER_COLUMNS, MONEY
from ledgerlens.session import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast

# SQL for the ledger reduced to one row per record id; of rows that tie the greater one stays.
LATEST_SQL = f"""
SELECT * FROM ledger WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC,
  {", ".join(f"{name} DESC NULLS LAST" for name in LEDGER_COLUMNS[1:-1])}) = 1
"""


class FreeSales:
    """Sales of one product and price that no reversal has taken yet, the last one on top.

    They lie on one stack for each binary length of their amount.  Every sale on a stack of greater
    lengths covers an amount, so only the tops of those and the amount's own stack are looked at.
    """

    def __init__(self) -> None:
        self.stacks: dict[int, list[tuple[int, int, str]]] = {}
        self.added = 0

    def add(self, cents: int, record_id: str) -> None:
        self.added += 1
        self.stacks.setdefault(cents.bit_length(), []).append((self.added, cents, record_id))

    def take(self, cents: int) -> tuple[str | None, int | None]:
        """The last free sale of at least ``cents``, and its amount."""
        length, best, where = cents.bit_length(), 0, None
        for own, stack in self.stacks.items():
            if own > length and stack and stack[-1][0] > best:
                best, where = stack[-1][0], (own, len(stack) - 1)
        stack = self.stacks.get(length, [])
        for at in range(len(stack) - 1, -1, -1):
            if stack[at][0] < best:
                break
            if stack[at][1] >= cents:
                where = (length, at)
                break
        if where is None:
            return None, None
        _, amount, record_id = self.stacks[where[0]].pop(where[1])
        return record_id, amount


def _cancel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reversals with their sale, from bookings sorted by product, price and time."""
    group, free = None, FreeSales()
    for batch in batches:
        reversals, sales = [], []
        columns = (batch.column(name).to_pylist() for name in ("product", "unit_price", "cents", "record_id"))
        for at, (product, price, cents, record_id) in enumerate(zip(*columns, strict=True)):
            if (product, price) != group:
                group, free = (product, price), FreeSales()
            if cents > 0:
                free.add(cents, record_id)
            else:
                reversals.append(at)
                sales.append(free.take(-cents))
        own = batch.select(["record_id", "product", "revenue", "posted_at"]).take(pa.array(reversals, pa.int64()))
        found = [pa.array([s[k] for s in sales], t) for k, t in ((0, pa.string()), (1, pa.int64()))]
        yield pa.RecordBatch.from_arrays([*own.columns, *found], names=[*own.schema.names, "sale_id", "sale_cents"])


def reversal_matches(latest: DataFrame) -> DataFrame:
    """Every booking with negative revenue, and the earlier sale that it cancels.

    A reversal can cancel a sale of the same product and unit price, posted no later, that brought in at
    least as much.  A sale is cancelled once at most.  Reversals choose in the order of ``posted_at``
    and ``record_id``, and each takes the last sale still free.  Without product, price or time
    there is no sale.

    Only products and prices with a reversal are looked at.  They are sorted by time and stream through
    their task; the sales that are still free are all it holds.
    """
    keys = ["product", "unit_price"]
    known = F.col("product").isNotNull() & F.col("unit_price").isNotNull() & F.col("posted_at").isNotNull()
    bookings = latest.where(F.col("revenue") != 0).select("record_id", *keys, "revenue", "posted_at")
    reversals = bookings.where(F.col("revenue") < 0)
    rows = bookings.where(known).join(reversals.where(known).select(*keys).distinct(), keys, "left_semi")
    rows = rows.withColumn("cents", (F.col("revenue") * 100).cast("long"))
    dealt = rows.repartition(*keys).sortWithinPartitions(*keys, "posted_at", F.col("cents") < 0, "record_id")
    schema = "record_id string, product string, revenue decimal(14,2), posted_at timestamp_ntz, sale_id string, sale_cents long"
    matched = dealt.mapInArrow(_cancel, schema)
    alone = reversals.where(~known).select(
        "record_id", "product", "revenue", "posted_at", F.lit(None).cast("string").alias("sale_id"), F.lit(None).cast("long").alias("sale_cents")
    )
    sale = (F.col("sale_cents").cast("decimal(16,0)") / 100).cast(MONEY)
    found = matched.unionByName(alone).withColumn("sale_revenue", sale).drop("sale_cents")
    return found.withColumn("remaining", (F.col("sale_revenue") + F.col("revenue")).cast("decimal(15,2)"))


def canonical_columns(rows: DataFrame, names: list[str], max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``rows`` with ``_<name>``, the canonical spelling, for each dimension; distinct values are converted in one pass."""
    values = rows.select(F.explode(F.array(*names)).alias("_value")).where("_value IS NOT NULL").distinct()
    side = bounded_broadcast(values.select("_value", canonical_spelling("_value").alias("_form")), max_broadcast_rows)
    for name in names:
        forms = side.select(F.col("_value").alias("_written"), F.col("_form").alias(f"_{name}"))
        rows = rows.join(forms, F.col(name) == F.col("_written"), "left").drop("_written")
    return rows.fillna("", [f"_{name}" for name in names])


def double_bookings(latest: DataFrame, max_days: int = 7, max_difference: float = 0.01) -> DataFrame:
    """Records that repeat an earlier booking under another id, with the latest such booking.

    Twins agree in units and, but for case and outer spaces, in product, region and channel (a missing
    region or channel is empty).  Their revenues differ by ``max_difference`` of the larger amount at
    most, and their times by ``max_days`` days at most.

    Time and amount are cut into stretches of some tolerances' length, and a record is repeated only for those
    that its twins can lie in.  So the join needs equal keys only, and most records go to few stretches.
    """
    rows = latest.where("units_sold IS NOT NULL AND product IS NOT NULL AND revenue IS NOT NULL AND posted_at IS NOT NULL")
    rows = rows.select("record_id", "product", "region", "channel", "units_sold", "revenue", "posted_at")
    rows = canonical_columns(rows, ["product", "region", "channel"])
    keys = ["units_sold", "_product", "_region", "_channel", "_sign", "_time", "_amount"]
    width = -math.log1p(-max_difference) * (1 + 1e-9) if max_difference else 1e-9
    amount = F.coalesce(F.ln(F.abs(F.col("revenue").cast("double"))), F.lit(0.0)) / width
    day, days = F.datediff(F.col("posted_at"), F.lit("1970-01-01")), 2 * max(max_days, 1)
    stretch = lambda value, length: F.floor(value / length)
    rows = rows.withColumns(
        {
            "_sign": F.signum(F.col("revenue").cast("double")).cast("int"),
            "_time": stretch(day, days),
            "_amount": stretch(amount, 4),
        }
    )
    later = rows.withColumn("_time", F.explode(F.sequence(stretch(day - max_days, days), "_time")))
    later = later.withColumn("_amount", F.explode(F.sequence(stretch(amount - 1, 4), stretch(amount + 1, 4))))
    earlier = rows.select(
        *keys, F.col("record_id").alias("twin_id"), F.col("revenue").alias("twin_revenue"), F.col("posted_at").alias("twin_posted_at")
    )
    first: Column = (F.col("twin_posted_at") < F.col("posted_at")) | (
        (F.col("twin_posted_at") == F.col("posted_at")) & (F.col("twin_id") < F.col("record_id"))
    )
    largest = F.greatest(F.abs("revenue"), F.abs("twin_revenue"))
    alike = F.abs(F.col("revenue") - F.col("twin_revenue")) <= largest * F.lit(str(max_difference)).cast("decimal(10,6)")
    recent = F.col("posted_at") - F.col("twin_posted_at") <= F.expr(f"INTERVAL '{max_days}' DAY")
    twins = later.join(earlier, keys).where(first & alike & recent)
    last = F.max(F.struct("twin_posted_at", "twin_id", "twin_revenue"))
    own = [F.first(name).alias(name) for name in ("product", "revenue", "posted_at")]
    found = twins.groupBy("record_id").agg(*own, last.alias("_last"), F.count(F.lit(1)).alias("earlier_twins"))
    return found.select(
        "record_id", "product", "revenue", "posted_at", "_last.twin_id", "_last.twin_revenue", "_last.twin_posted_at", "earlier_twins"
    )


DOUBLE_BOOKINGS_SQL = f"""
WITH r AS (
  SELECT record_id, product, revenue, posted_at, units_sold, lower(trim(nfc_normalize(product))) AS p,
    lower(trim(nfc_normalize(coalesce(region, '')))) AS g, lower(trim(nfc_normalize(coalesce(channel, '')))) AS c
  FROM ({LATEST_SQL}) WHERE product IS NOT NULL AND revenue IS NOT NULL AND posted_at IS NOT NULL
), t AS (
  SELECT a.record_id, a.product, a.revenue, a.posted_at, b.record_id AS twin_id, b.revenue AS twin_revenue, b.posted_at AS twin_posted_at
  FROM r a JOIN r b ON a.units_sold = b.units_sold AND a.p = b.p AND a.g = b.g AND a.c = b.c
  WHERE (b.posted_at, b.record_id) < (a.posted_at, a.record_id) AND a.posted_at - b.posted_at <= INTERVAL 168 HOUR
    AND 100 * abs(a.revenue - b.revenue) <= greatest(abs(a.revenue), abs(b.revenue))
)
SELECT record_id, product, revenue, posted_at, twin_id, twin_revenue, twin_posted_at,
  (count(*) OVER (PARTITION BY record_id))::BIGINT AS earlier_twins
FROM t QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY twin_posted_at DESC, twin_id DESC) = 1
"""
