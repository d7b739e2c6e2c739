"""Headed CSV files of a ledger: written with text kept exactly, read back by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import LEDGER_SCHEMA

# ISO 8601 with microseconds, which a cast back to timestamp_ntz reads without a pattern.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_ledger_csv(ledger: DataFrame, path: str) -> None:
    """Write a headed CSV folder (no index column), replacing earlier output at ``path``.

    Leading and trailing spaces of text are written as they are (Spark trims
    them by default when writing CSV); decimals keep two places and
    timestamps keep microseconds.
    """
    ledger.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_ledger_csv(
    spark: SparkSession, path: str, null_tokens: tuple[str, ...] = ("",), multi_line: bool = False
) -> DataFrame:
    """Read a headed ledger CSV, binding columns by header name, not position.

    Every field is read as text and typed by name.  Each file is bound by its own header, so files
    with reordered, extra or missing columns can share a folder; a missing column
    becomes NULL.  Text equal to one of ``null_tokens`` becomes NULL; numbers
    or timestamps that do not parse become NULL.  ``multi_line`` allows
    quoted line breaks inside fields, at the price of reading each file in a
    single task; leave it off so large files split across tasks.
    """
    groups = [_typed(spark.read.options(**CSV_OPTIONS, multiLine=str(multi_line).lower()).csv(files), null_tokens) for files in _files_by_header(spark, path)]
    found = groups[0]
    for more in groups[1:]:
        found = found.unionByName(more)
    return found


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files at ``path``, those with the same header line together; a folder has few different headers."""
    place = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("place")
    lines = spark.read.text(path).select("value", place).where("place.file_block_start = 0").withColumn("at", F.monotonically_increasing_id())
    headers = lines.groupBy("place.file_path").agg(F.min_by("value", "at").alias("header"))
    # Paths come as addresses, in which a plus sign stands for itself.
    file = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    groups = [sorted(r.files) for r in headers.groupBy("header").agg(F.collect_list(file).alias("files")).orderBy("header").collect()]
    return groups if len(groups) > 1 else [[path]]


def _typed(raw: DataFrame, null_tokens: tuple[str, ...]) -> DataFrame:
    """The ledger columns of raw text columns, found by name."""
    by_lower = {name.strip().lower(): name for name in raw.columns}
    columns = []
    for field in LEDGER_SCHEMA.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.col(f"`{source}`")
        text = F.when(~text.isin(*null_tokens), text)
        if field.dataType.typeName() == "string":
            value = text
        elif field.dataType.typeName() == "timestamp_ntz":
            value = text.try_cast("timestamp_ntz")
        else:
            value = text.try_cast(field.dataType)
        columns.append(value.alias(field.name))
    return raw.select(*columns)
