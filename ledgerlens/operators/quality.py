"""Data-quality checks on the stored ledger: keys, repeats, versions, timing and spellings.

Per-key questions ("the latest version of each record", "the first and last
revenue of a record") are answered with aggregates such as ``max_by`` and
``min_by`` rather than ranking windows: aggregates combine map-side, so a
record id or product that holds a third of all rows never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import canonical_spelling, is_month_label, strip_space
from ledgerlens.schema import LEDGER_COLUMNS, MONEY_SUM
from ledgerlens.session import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast


def key_violations(ledger: DataFrame) -> DataFrame:
    """(record_id, n_rows): ids held by two or more rows, plus one NULL-id row if any id is NULL."""
    counts = ledger.groupBy("record_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("record_id").isNull() | (F.col("n_rows") > 1))


def exact_duplicate_rows(ledger: DataFrame) -> DataFrame:
    """Distinct rows (all thirteen columns, NULL equal to NULL) that occur more than once, with copies."""
    return (
        ledger.groupBy(*LEDGER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def ledger_deduplicated(ledger: DataFrame) -> DataFrame:
    """The ledger with exact repeats collapsed to one copy; restatements stay separate rows."""
    return ledger.select(*LEDGER_COLUMNS).dropDuplicates()


def ledger_latest_version(ledger: DataFrame) -> DataFrame:
    """One row per non-NULL record_id: the row with the greatest loaded_at.

    Of differing rows that tie, the greater one stays, compared column by column with NULL lowest.
    """
    version = F.struct(F.col("loaded_at").alias("at"), F.struct(*LEDGER_COLUMNS).alias("row"))
    latest = ledger.where(F.col("record_id").isNotNull()).groupBy("record_id").agg(F.max(version).alias("_latest"))
    return latest.select(*[F.col("_latest.row")[c].alias(c) for c in LEDGER_COLUMNS])


def restatement_changes(ledger: DataFrame) -> DataFrame:
    """Records with two or more distinct versions: how the first and latest loaded versions differ."""
    versions = ledger_deduplicated(ledger).where(F.col("record_id").isNotNull())
    per_record = versions.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("revenue", "loaded_at").alias("first_revenue"),
        F.max_by("revenue", "loaded_at").alias("last_revenue"),
    )
    return per_record.where(F.col("versions") > 1).withColumn(
        "revenue_change", (F.col("last_revenue") - F.col("first_revenue")).cast("decimal(15,2)")
    )


def _whole_days_late() -> Column:
    """Days in loaded_at - posted_at, independent of the session's time zone."""
    return F.extract(F.lit("DAY"), F.col("loaded_at") - F.col("posted_at"))


def late_postings(ledger: DataFrame, max_days: int = 30) -> DataFrame:
    """Rows loaded more than ``max_days`` whole days after they were posted."""
    days_late = _whole_days_late().cast("int")
    return (
        ledger.where(F.col("posted_at").isNotNull())
        .select("record_id", "month", "posted_at", "loaded_at", days_late.alias("days_late"))
        .where(F.col("days_late") > max_days)
    )


def late_posting_summary(ledger: DataFrame, max_days: int = 30) -> DataFrame:
    """Per month label (NULL its own group): rows with a posting time, late rows, late share and delays.

    A row is late when it reached the ledger more than ``max_days`` whole days
    after it was posted, as in :func:`late_postings`.
    """
    days_late = _whole_days_late()
    late = days_late > max_days
    return (
        ledger.where(F.col("posted_at").isNotNull())
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.avg(F.when(late, days_late)).alias("avg_days_late"),
            F.max(F.when(late, days_late)).cast("int").alias("max_days_late"),
        )
        .withColumn("late_share", (F.col("late_rows") / F.col("rows")).cast("double"))
        .select("month", "rows", "late_rows", "late_share", "avg_days_late", "max_days_late")
        .orderBy(F.col("month").asc_nulls_first())
    )


def malformed_months(ledger: DataFrame) -> DataFrame:
    """(month, rows) for every non-NULL month text that is not a valid YYYY-MM label."""
    return (
        ledger.where(F.col("month").isNotNull() & ~is_month_label(F.col("month")))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("month"))
    )


def orphan_products(
    ledger: DataFrame, catalog: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Ledger product values missing from the catalog, with weight and the code they probably mean.

    The ledger is reduced to one row per product value first; only those rows
    meet the catalog.  ``catalog_match`` is the catalog code equal to the value
    after trimming white space and upper-casing both.
    """
    per_product = (
        ledger.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    )
    codes = bounded_broadcast(catalog.select(F.col("product").alias("_code")).distinct(), max_broadcast_rows)
    unknown = per_product.join(codes, per_product["product"] == codes["_code"], "left_anti")
    by_spelling = bounded_broadcast(
        catalog.groupBy(F.upper(strip_space(F.col("product"))).alias("_spelling")).agg(
            F.min("product").alias("catalog_match")
        ),
        max_broadcast_rows,
    )
    matched = unknown.join(by_spelling, F.upper(strip_space(unknown["product"])) == by_spelling["_spelling"], "left")
    return matched.select("product", "rows", "revenue", "catalog_match").orderBy(
        F.col("rows").desc(), F.col("product")
    )


def canonical_values(ledger: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """(dimension, variant, rows, canonical) of every exact value whose canonical form is not empty.

    Only the distinct values with their row counts are canonicalised, so the
    Python step sees one row per spelling, not one per ledger row.
    """
    per_value = None
    for dimension in dimensions:
        counts = (
            ledger.where(F.col(dimension).isNotNull())
            .groupBy(F.col(dimension).alias("variant"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(dimension).alias("dimension"), "variant", "rows")
        )
        per_value = counts if per_value is None else per_value.unionByName(counts)
    return per_value.withColumn("canonical", canonical_spelling(F.col("variant"))).where(F.col("canonical") != "")


def dimension_spelling_variants(ledger: DataFrame, dimensions: tuple[str, ...] = ("region", "product", "channel")) -> DataFrame:
    """Values of a dimension that differ as text but share a canonical form (NFC, trimmed, lower case)."""
    canonical = canonical_values(ledger, dimensions)
    shared = (
        canonical.groupBy("dimension", "canonical")
        .agg(F.count(F.lit(1)).alias("_spellings"))
        .where(F.col("_spellings") > 1)
        .drop("_spellings")
    )
    return canonical.join(shared, ["dimension", "canonical"]).select("dimension", "canonical", "variant", "rows")


_LEDGER_COLUMN_LIST = ", ".join(LEDGER_COLUMNS)

KEY_VIOLATIONS_SQL = """
SELECT record_id, count(*)::BIGINT AS n_rows
FROM ledger GROUP BY record_id
HAVING record_id IS NULL OR count(*) > 1
"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {_LEDGER_COLUMN_LIST}, count(*)::BIGINT AS copies
FROM ledger GROUP BY {_LEDGER_COLUMN_LIST}
HAVING count(*) > 1
"""

LEDGER_DEDUPLICATED_SQL = f"SELECT DISTINCT {_LEDGER_COLUMN_LIST} FROM ledger"

LEDGER_LATEST_VERSION_SQL = f"""
SELECT {_LEDGER_COLUMN_LIST} FROM ledger
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1
"""

RESTATEMENT_CHANGES_SQL = f"""
WITH v AS (SELECT DISTINCT {_LEDGER_COLUMN_LIST} FROM ledger WHERE record_id IS NOT NULL)
SELECT record_id, count(*)::BIGINT AS versions,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
  arg_min_null(revenue, loaded_at) AS first_revenue, arg_max_null(revenue, loaded_at) AS last_revenue,
  (arg_max_null(revenue, loaded_at) - arg_min_null(revenue, loaded_at))::DECIMAL(15,2) AS revenue_change
FROM v GROUP BY record_id HAVING count(*) > 1
"""

LATE_POSTINGS_SQL = """
SELECT record_id, month, posted_at, loaded_at,
  ((epoch_us(loaded_at) - epoch_us(posted_at)) // 86400000000)::INT AS days_late
FROM ledger
WHERE posted_at IS NOT NULL AND (epoch_us(loaded_at) - epoch_us(posted_at)) // 86400000000 > 30
"""

MALFORMED_MONTHS_SQL = """
SELECT month, count(*)::BIGINT AS rows
FROM ledger
WHERE month IS NOT NULL AND NOT regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY month ORDER BY rows DESC, month
"""

ORPHAN_PRODUCTS_SQL = """
WITH p AS (
  SELECT product, count(*)::BIGINT AS rows, sum(revenue)::DECIMAL(24,2) AS revenue
  FROM ledger WHERE product IS NOT NULL GROUP BY product
)
SELECT p.product, p.rows, p.revenue,
  (SELECT min(c.product) FROM product_catalog c WHERE upper(trim(c.product)) = upper(trim(p.product))) AS catalog_match
FROM p
WHERE p.product NOT IN (SELECT product FROM product_catalog)
ORDER BY rows DESC, product
"""

DIMENSION_SPELLING_VARIANTS_SQL = """
WITH v AS (
  SELECT 'region' AS dimension, region AS variant, count(*)::BIGINT AS rows FROM ledger WHERE region IS NOT NULL GROUP BY region
  UNION ALL
  SELECT 'product', product, count(*)::BIGINT FROM ledger WHERE product IS NOT NULL GROUP BY product
  UNION ALL
  SELECT 'channel', channel, count(*)::BIGINT FROM ledger WHERE channel IS NOT NULL GROUP BY channel
), c AS (
  SELECT dimension, lower(trim(nfc_normalize(variant))) AS canonical, variant, rows FROM v
)
SELECT dimension, canonical, variant, rows FROM c
WHERE canonical <> ''
  AND (dimension, canonical) IN (SELECT dimension, canonical FROM c GROUP BY ALL HAVING count(*) > 1)
"""

LATE_POSTING_SUMMARY_SQL = """
WITH d AS (
  SELECT month, (epoch_us(loaded_at) - epoch_us(posted_at)) // 86400000000 AS days
  FROM ledger WHERE posted_at IS NOT NULL
)
SELECT month, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE days > 30))::BIGINT AS late_rows,
  (count(*) FILTER (WHERE days > 30))::DOUBLE / count(*) AS late_share,
  avg(days) FILTER (WHERE days > 30) AS avg_days_late,
  (max(days) FILTER (WHERE days > 30))::INT AS max_days_late
FROM d GROUP BY month ORDER BY month NULLS FIRST
"""
