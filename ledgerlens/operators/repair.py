"""Repairing the ledger's dimension texts, so that one business value forms one group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import is_month_label
from ledgerlens.operators.quality import canonical_values
from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.session import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast, stored

DIMENSIONS = ("region", "product", "channel")


def preferred_spellings(ledger: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """(dimension, variant, preferred) for every spelling that is not its value's most frequent one.

    Spellings with one canonical form are one value; of equally frequent ones the smallest is preferred.
    """
    values = stored(canonical_values(ledger, dimensions))
    preferred = values.groupBy("dimension", "canonical").agg(
        F.min_by("variant", F.struct(-F.col("rows"), F.col("variant"))).alias("preferred")
    )
    return (
        values.join(preferred, ["dimension", "canonical"])
        .where(F.col("variant") != F.col("preferred"))
        .select("dimension", "variant", "preferred")
    )


def repair_ledger(ledger: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Every ledger row with repaired region, product, channel and month, and ``repaired``, the changed columns.

    A missing or malformed month becomes the month of ``posted_at`` where that is known.  NULL
    and blank dimension values stay as they are.  Repairing the result again changes nothing.
    """
    spellings = stored(preferred_spellings(ledger))
    rows = ledger.select(*LEDGER_COLUMNS)
    new = {}
    for name in DIMENSIONS:
        own = spellings.where(F.col("dimension") == name).select(
            F.col("variant").alias(f"_{name}_from"), F.col("preferred").alias(f"_{name}_to")
        )
        rows = rows.join(bounded_broadcast(own, max_broadcast_rows), F.col(name) == F.col(f"_{name}_from"), "left")
        new[name] = F.coalesce(f"_{name}_to", name)
    valid = F.coalesce(is_month_label(F.col("month")), F.lit(False))
    posted = F.substring(F.col("posted_at").cast("string"), 1, 7)
    new["month"] = F.when(valid, F.col("month")).otherwise(F.coalesce(posted, F.col("month")))
    changed = [F.when(~new[name].eqNullSafe(F.col(name)), F.lit(name)) for name in sorted(new)]
    return rows.select(
        *[new[name].alias(name) if name in new else F.col(name) for name in LEDGER_COLUMNS],
        F.array_compact(F.array(*changed)).alias("repaired"),
    )


REPAIR_LEDGER_SQL = """
WITH v AS (
  SELECT 'region' AS dimension, region AS variant, count(*) AS rows FROM ledger WHERE region IS NOT NULL GROUP BY region
  UNION ALL SELECT 'product', product, count(*) FROM ledger WHERE product IS NOT NULL GROUP BY product
  UNION ALL SELECT 'channel', channel, count(*) FROM ledger WHERE channel IS NOT NULL GROUP BY channel
), p AS (
  SELECT dimension, variant,
    first_value(variant) OVER (
      PARTITION BY dimension, lower(trim(nfc_normalize(variant))) ORDER BY rows DESC, variant
    ) AS preferred
  FROM v WHERE trim(variant) <> ''
), r AS (
  SELECT l.*,
    CASE WHEN regexp_full_match(coalesce(l.month, ''), '[0-9]{4}-(0[1-9]|1[0-2])') THEN l.month
      ELSE coalesce(strftime(l.posted_at, '%Y-%m'), l.month) END AS new_month,
    coalesce(a.preferred, l.region) AS new_region, coalesce(b.preferred, l.product) AS new_product,
    coalesce(c.preferred, l.channel) AS new_channel
  FROM ledger l
  LEFT JOIN p a ON a.dimension = 'region' AND a.variant = l.region
  LEFT JOIN p b ON b.dimension = 'product' AND b.variant = l.product
  LEFT JOIN p c ON c.dimension = 'channel' AND c.variant = l.channel
)
SELECT record_id, new_month AS month, new_region AS region, new_product AS product, new_channel AS channel, units_sold,
  unit_price, revenue, cost, profit, anomaly_type, posted_at, loaded_at,
  list_filter([
    CASE WHEN new_channel IS DISTINCT FROM channel THEN 'channel' END,
    CASE WHEN new_month IS DISTINCT FROM month THEN 'month' END,
    CASE WHEN new_product IS DISTINCT FROM product THEN 'product' END,
    CASE WHEN new_region IS DISTINCT FROM region THEN 'region' END
  ], lambda x: x IS NOT NULL) AS repaired
FROM r
"""
