"""Delivered ledger files: typing raw lines, violations, and which delivery of a file is current.

A delivery is one CSV file: its manifest row (``feed_files``) and its data
lines (``feed_lines``, one row per line, every field as text, bound to the
ledger columns by header name).  A file name delivered again is a re-send;
only the latest delivery of a name -- greatest ``received_at``, ties to the
larger ``load_id`` -- is current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import number_violation, text_violation, typed_number, typed_text
from ledgerlens.schema import FEED_FIELDS, FEED_NUMBER_FIELDS, TEXT_LIMITS
from ledgerlens.session import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast

TYPED_FEED_COLUMNS = ["load_id", "line_no"] + FEED_FIELDS


def typed_fields(keep_empty_text: bool = False) -> list[Column]:
    """The eleven ledger fields typed from their raw text, in ledger order.

    Text fields turn the empty string into NULL unless ``keep_empty_text``.
    """

    def text(name: str) -> Column:
        return F.col(name) if keep_empty_text else typed_text(F.col(name))

    return [
        (typed_number(name, F.col(name)) if name in FEED_NUMBER_FIELDS else text(name)).alias(name)
        for name in FEED_FIELDS
    ]


def read_ledger_feed(feed_lines: DataFrame) -> DataFrame:
    """Every raw line typed into the ledger schema; unusable fields become NULL, nothing is dropped."""
    return feed_lines.select("load_id", "line_no", *typed_fields())


def _violations(limits: dict[str, int]) -> dict[str, Column]:
    """By field name, whether a raw line's text would not fit the typed ledger table."""
    checks = {name: text_violation(name, F.col(name), limits) for name in limits}
    return checks | {name: number_violation(name, F.col(name)) for name in FEED_NUMBER_FIELDS}


def _names_where(checks: dict[str, Column]) -> Column:
    """Array of the names whose check is true, in the order given.

    Array functions that take a lambda would keep the checks out of the compiled code that types the fields.
    """
    names = F.concat_ws(",", *[F.when(check, F.lit(name)) for name, check in checks.items()])
    return F.when(names != "", F.split(names, ",")).otherwise(F.array().cast("array<string>"))


def violated_columns(limits: dict[str, int] = TEXT_LIMITS) -> Column:
    """Array of the field names of a raw line that would not fit the typed ledger table, in field order."""
    checks = _violations(limits)
    return _names_where({name: checks[name] for name in sorted(checks, key=FEED_FIELDS.index)})


def record_id_missing() -> Column:
    return F.col("record_id").isNull() | (F.col("record_id") == "")


def rejection_reasons(limits: dict[str, int] = TEXT_LIMITS) -> Column:
    """Sorted, distinct reasons a line is rejected: violated field names and 'record_id_missing'."""
    checks = _violations(limits) | {"record_id_missing": record_id_missing()}
    return _names_where({name: checks[name] for name in sorted(checks)})


def type_violations(feed_lines: DataFrame, limits: dict[str, int] = TEXT_LIMITS) -> DataFrame:
    """(load_id, line_no, record_id, column, value): one row per field that would not fit."""
    checks = [
        F.when(text_violation(name, F.col(name), limits), F.struct(F.lit(name).alias("column"), F.col(name).alias("value")))
        for name in limits
    ] + [
        F.when(number_violation(name, F.col(name)), F.struct(F.lit(name).alias("column"), F.col(name).alias("value")))
        for name in FEED_NUMBER_FIELDS
    ]
    found = feed_lines.select("load_id", "line_no", "record_id", F.explode(F.array_compact(F.array(*checks))).alias("_v"))
    return found.select("load_id", "line_no", "record_id", F.col("_v.column").alias("column"), F.col("_v.value").alias("value"))


def current_deliveries(feed_files: DataFrame) -> DataFrame:
    """(file_name, load_id) of the current delivery of every file name."""
    return feed_files.groupBy("file_name").agg(
        F.max_by(F.col("load_id"), F.struct(F.col("received_at"), F.col("load_id"))).alias("load_id")
    )


def current_lines(
    feed_lines: DataFrame, feed_files: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """The raw lines of current deliveries only; lines of superseded deliveries are skipped."""
    current = bounded_broadcast(current_deliveries(feed_files).select("load_id"), max_broadcast_rows)
    return feed_lines.join(current, "load_id", "left_semi")


def with_rejection(lines: DataFrame, limits: dict[str, int] = TEXT_LIMITS) -> DataFrame:
    """Raw lines plus ``_reasons``: why each would be rejected (empty when it is accepted)."""
    return lines.withColumn("_reasons", rejection_reasons(limits))


def accepted_lines(
    feed_lines: DataFrame,
    feed_files: DataFrame,
    limits: dict[str, int] = TEXT_LIMITS,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Typed lines of current deliveries that have no violation and a record id."""
    checked = with_rejection(current_lines(feed_lines, feed_files), limits)
    return checked.where(F.size("_reasons") == 0).select("load_id", "line_no", *typed_fields(keep_empty_text))


def feed_quarantine(feed_lines: DataFrame, feed_files: DataFrame, limits: dict[str, int] = TEXT_LIMITS) -> DataFrame:
    """(load_id, line_no, record_id, reasons): rejected lines of current deliveries, raw record id."""
    checked = with_rejection(current_lines(feed_lines, feed_files), limits)
    return checked.where(F.size("_reasons") > 0).select(
        "load_id", "line_no", "record_id", F.col("_reasons").alias("reasons")
    )


# Reference SQL for the feed typing and checks, over ``feed_lines`` and ``feed_files`` tables.
_INTEGER_TEXT_SQL = r"'^[+-]?[0-9]+(\.0*)?$'"
_DECIMAL_TEXT_SQL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _money_sql(field: str, decimal_type: str) -> str:
    text = f"trim({field}, ' \t\n\r')"
    return (
        f"CASE WHEN regexp_matches({text}, {_DECIMAL_TEXT_SQL}) "
        f"THEN TRY_CAST(round(TRY_CAST({text} AS DECIMAL(38,18)), 2) AS {decimal_type}) END"
    )


_UNITS_SQL = (
    "CASE WHEN regexp_matches(trim(units_sold, ' \t\n\r'), " + _INTEGER_TEXT_SQL + ") "
    "THEN TRY_CAST(regexp_extract(trim(units_sold, ' \t\n\r'), '^([+-]?[0-9]+)', 1) AS INTEGER) END"
)

TYPED_FEED_SQL = f"""
SELECT load_id, line_no,
  nullif(record_id, '') AS record_id, nullif(month, '') AS month, nullif(region, '') AS region,
  nullif(product, '') AS product, nullif(channel, '') AS channel,
  {_UNITS_SQL} AS units_sold,
  {_money_sql('unit_price', 'DECIMAL(10,2)')} AS unit_price,
  {_money_sql('revenue', 'DECIMAL(14,2)')} AS revenue,
  {_money_sql('cost', 'DECIMAL(14,2)')} AS cost,
  {_money_sql('profit', 'DECIMAL(14,2)')} AS profit,
  nullif(anomaly_type, '') AS anomaly_type
FROM feed_lines
"""

READ_LEDGER_FEED_SQL = TYPED_FEED_SQL

TYPE_VIOLATIONS_SQL = f"""
WITH t AS ({TYPED_FEED_SQL}), r AS (SELECT * FROM feed_lines)
SELECT r.load_id, r.line_no, r.record_id, v."column", v.value
FROM r JOIN t USING (load_id, line_no),
LATERAL (
  SELECT 'record_id' AS "column", r.record_id AS value WHERE length(r.record_id) > 10
  UNION ALL SELECT 'month', r.month WHERE length(r.month) > 7
  UNION ALL SELECT 'region', r.region WHERE length(r.region) > 20
  UNION ALL SELECT 'product', r.product WHERE length(r.product) > 20
  UNION ALL SELECT 'channel', r.channel WHERE length(r.channel) > 20
  UNION ALL SELECT 'units_sold', r.units_sold WHERE trim(r.units_sold, ' \t\n\r') <> '' AND t.units_sold IS NULL
  UNION ALL SELECT 'unit_price', r.unit_price WHERE trim(r.unit_price, ' \t\n\r') <> '' AND t.unit_price IS NULL
  UNION ALL SELECT 'revenue', r.revenue WHERE trim(r.revenue, ' \t\n\r') <> '' AND t.revenue IS NULL
  UNION ALL SELECT 'cost', r.cost WHERE trim(r.cost, ' \t\n\r') <> '' AND t.cost IS NULL
  UNION ALL SELECT 'profit', r.profit WHERE trim(r.profit, ' \t\n\r') <> '' AND t.profit IS NULL
) v
"""

_CURRENT_LOADS_SQL = """
SELECT arg_max(load_id, (received_at, load_id)) AS load_id FROM feed_files GROUP BY file_name
"""

FEED_QUARANTINE_SQL = f"""
WITH v AS ({TYPE_VIOLATIONS_SQL}),
cur AS (SELECT * FROM feed_lines WHERE load_id IN ({_CURRENT_LOADS_SQL})),
reasons AS (
  SELECT load_id, line_no, "column" AS reason FROM v
  UNION SELECT load_id, line_no, 'record_id_missing' FROM feed_lines WHERE record_id IS NULL OR record_id = ''
)
SELECT cur.load_id, cur.line_no, cur.record_id, list_sort(list_distinct(list(reasons.reason))) AS reasons
FROM cur JOIN reasons USING (load_id, line_no)
GROUP BY cur.load_id, cur.line_no, cur.record_id
"""

ACCEPTED_LINES_SQL = f"""
WITH t AS ({TYPED_FEED_SQL}), q AS ({FEED_QUARANTINE_SQL})
SELECT t.* FROM t
WHERE t.load_id IN ({_CURRENT_LOADS_SQL})
  AND NOT EXISTS (SELECT 1 FROM q WHERE q.load_id = t.load_id AND q.line_no = t.line_no)
"""
