"""Checks on deliveries: declared versus received lines, headers, re-sends and a quality scorecard.

Per-delivery figures are computed by aggregating the lines per ``load_id``
first (map-side combined, so a very large delivery does not overload one
task) and only then joined to the manifest, which has one row per delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import is_month_label, month_index
from ledgerlens.schema import CSV_LABEL_HEADER, CSV_REQUIRED_HEADER, TEXT_LIMITS
from ledgerlens.sources.feed import TYPE_VIOLATIONS_SQL, record_id_missing, violated_columns


def feed_file_reconciliation(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Per delivery: declared_rows against the lines actually received, with a status."""
    received = feed_lines.groupBy("load_id").agg(F.count(F.lit(1)).alias("_received"))
    joined = feed_files.join(received, "load_id", "left")
    actual = F.coalesce(F.col("_received"), F.lit(0)).cast("bigint")
    difference = actual - F.col("declared_rows")
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(difference == 0, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "load_id", "file_name", "declared_rows", actual.alias("actual_rows"), difference.alias("difference"), status.alias("status")
    )


def feed_header_check(feed_files: DataFrame) -> DataFrame:
    """Per delivery: missing required names, unknown names, label column present, canonical order kept.

    Header names are compared ignoring case and surrounding white space.
    """
    canonical = CSV_REQUIRED_HEADER + [CSV_LABEL_HEADER]
    canonical_keys = F.array(*[F.lit(name.lower()) for name in canonical])
    names = F.split(F.col("header"), ",")

    def key(name):
        return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))

    keys = F.transform(names, key)
    missing = F.filter(F.array(*[F.lit(n) for n in CSV_REQUIRED_HEADER]), lambda n: ~F.array_contains(keys, F.lower(n)))
    unknown = F.filter(names, lambda n: ~F.array_contains(canonical_keys, key(n)))
    positions = F.transform(
        F.filter(keys, lambda k: F.array_contains(canonical_keys, k)), lambda k: F.array_position(canonical_keys, k)
    )
    return feed_files.select(
        "load_id",
        "file_name",
        missing.alias("missing"),
        unknown.alias("unknown"),
        F.array_contains(keys, CSV_LABEL_HEADER.lower()).alias("has_label"),
        (F.array_sort(positions) == positions).alias("in_order"),
    )


def resent_files(feed_files: DataFrame) -> DataFrame:
    """File names delivered two or more times, with the current delivery's load_id."""
    return (
        feed_files.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.max_by(F.col("load_id"), F.struct(F.col("received_at"), F.col("load_id"))).alias("current_load_id"),
        )
        .where(F.col("deliveries") > 1)
    )


def feed_quality_scorecard(
    feed_files: DataFrame, feed_lines: DataFrame, limits: dict[str, int] = TEXT_LIMITS
) -> DataFrame:
    """Per delivery: lines, type violations, rejected lines, repeated record ids, lines of earlier months."""
    violations = violated_columns(limits)
    per_line = feed_lines.select(
        "load_id", F.size(violations).alias("_violations"), (F.size(violations) > 0) | record_id_missing()
    ).toDF("load_id", "_violations", "_rejected")
    line_stats = per_line.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_violations").cast("bigint").alias("violations"),
        F.count_if(F.col("_rejected")).alias("rejected"),
    )
    repeated = (
        feed_lines.where(~record_id_missing())
        .groupBy("load_id", "record_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy("load_id")
        .agg(F.count(F.lit(1)).alias("repeated_ids"))
    )
    months = feed_lines.where(is_month_label(F.col("month"))).groupBy("load_id", "month").agg(
        F.count(F.lit(1)).alias("_n")
    )
    periods = feed_files.select("load_id", "period")
    early = (
        months.join(periods, "load_id")
        .where(month_index(F.col("month")) < month_index(F.col("period")))
        .groupBy("load_id")
        .agg(F.sum("_n").cast("bigint").alias("early_month_lines"))
    )
    card = feed_files.select("load_id", "file_name").join(line_stats, "load_id", "left")
    card = card.join(repeated, "load_id", "left").join(early, "load_id", "left")
    return card.select(
        "load_id",
        "file_name",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ["lines", "violations", "rejected", "repeated_ids", "early_month_lines"]
        ],
    )


FEED_FILE_RECONCILIATION_SQL = """
SELECT f.load_id, f.file_name, f.declared_rows, coalesce(n.actual, 0)::BIGINT AS actual_rows,
  (coalesce(n.actual, 0) - f.declared_rows)::BIGINT AS difference,
  CASE WHEN f.declared_rows IS NULL THEN 'undeclared'
       WHEN coalesce(n.actual, 0) = f.declared_rows THEN 'match' ELSE 'mismatch' END AS status
FROM feed_files f
LEFT JOIN (SELECT load_id, count(*) AS actual FROM feed_lines GROUP BY load_id) n USING (load_id)
"""

RESENT_FILES_SQL = """
SELECT file_name, count(*)::BIGINT AS deliveries, min(received_at) AS first_received_at,
  max(received_at) AS last_received_at, arg_max(load_id, (received_at, load_id)) AS current_load_id
FROM feed_files GROUP BY file_name HAVING count(*) > 1
"""

FEED_QUALITY_SCORECARD_SQL = f"""
WITH v AS ({TYPE_VIOLATIONS_SQL}),
per_line AS (SELECT load_id, line_no, count(*) AS n FROM v GROUP BY load_id, line_no),
line_stats AS (
  SELECT l.load_id, count(*) AS lines, coalesce(sum(p.n), 0) AS violations,
    count_if(p.n IS NOT NULL OR l.record_id IS NULL OR l.record_id = '') AS rejected
  FROM feed_lines l LEFT JOIN per_line p USING (load_id, line_no)
  GROUP BY l.load_id
),
repeated AS (
  SELECT load_id, count(*) AS repeated_ids FROM (
    SELECT load_id, record_id FROM feed_lines
    WHERE record_id IS NOT NULL AND record_id <> ''
    GROUP BY load_id, record_id HAVING count(*) > 1
  ) GROUP BY load_id
),
early AS (
  SELECT l.load_id, count(*) AS early_month_lines
  FROM feed_lines l JOIN feed_files f USING (load_id)
  WHERE regexp_full_match(l.month, '[0-9]{{4}}-(0[1-9]|1[0-2])') AND l.month < f.period
  GROUP BY l.load_id
)
SELECT f.load_id, f.file_name,
  coalesce(s.lines, 0)::BIGINT AS lines, coalesce(s.violations, 0)::BIGINT AS violations,
  coalesce(s.rejected, 0)::BIGINT AS rejected, coalesce(r.repeated_ids, 0)::BIGINT AS repeated_ids,
  coalesce(e.early_month_lines, 0)::BIGINT AS early_month_lines
FROM feed_files f
LEFT JOIN line_stats s USING (load_id) LEFT JOIN repeated r USING (load_id) LEFT JOIN early e USING (load_id)
"""

_CANONICAL_KEYS_SQL = "[" + ", ".join(f"'{name.lower()}'" for name in CSV_REQUIRED_HEADER + [CSV_LABEL_HEADER]) + "]"
_REQUIRED_SQL = "[" + ", ".join(f"'{name}'" for name in CSV_REQUIRED_HEADER) + "]"

FEED_HEADER_CHECK_SQL = f"""
SELECT load_id, file_name,
  list_filter({_REQUIRED_SQL}, lambda r: NOT list_contains(keys, lower(r))) AS missing,
  list_filter(names, lambda n: NOT list_contains({_CANONICAL_KEYS_SQL}, lower(trim(n)))) AS unknown,
  list_contains(keys, 'anomaly_type') AS has_label,
  positions = list_sort(positions) AS in_order
FROM (
  SELECT load_id, file_name, names, keys,
    list_transform(list_filter(keys, lambda k: list_contains({_CANONICAL_KEYS_SQL}, k)),
                   lambda k: list_position({_CANONICAL_KEYS_SQL}, k)) AS positions
  FROM (
    SELECT load_id, file_name, string_split(header, ',') AS names,
      list_transform(string_split(header, ','), lambda n: lower(trim(n))) AS keys
    FROM feed_files
  )
)
"""
