"""Ledger files kept as whole CSV texts, one row per file.

Every file has its own header, so its fields are bound by the names found there.  Files are
parsed where Spark reads them, record by record; typing and checks are those of delivered
feed lines (:mod:`ledgerlens.sources.feed`).
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.schema import FEED_FIELDS
from ledgerlens.sources.feed import rejection_reasons

RECORDS_PER_BATCH = 5000
RECORD_SCHEMA = "file_id long, record_no long, fits_header boolean, " + ", ".join(f"{name} string" for name in FEED_FIELDS)


def parse_records(content: str) -> Iterator[tuple]:
    """(record_no, fits_header, ledger fields as text) of each data record of one CSV text.

    Names match in any case and with outer white space; a field the header lacks is None.  An
    empty line is a record of one empty field.  Records end with a line feed, also after a carriage
    return; a carriage return alone is part of its field.
    """
    csv.field_size_limit(2**31 - 1)
    # The reader would end a record at a lone carriage return, so another character stands in for it.
    mark = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in content) if "\r" in content else ""
    text = re.sub(r"\r(?!\n)", mark, content.removeprefix("\ufeff"))
    records = csv.reader(io.StringIO(text, newline=""))
    if mark:
        records = ([field.replace(mark, "\r") for field in record] for record in records)
    header = [name.strip().lower() for name in next(records, [])]
    places = [header.index(name) if name in header else None for name in FEED_FIELDS]
    for number, record in enumerate(records, 1):
        record = record or [""]
        fields = [record[at] if at is not None and at < len(record) else None for at in places]
        yield number, len(record) == len(header), *fields


def ledger_file_records(ledger_files: DataFrame) -> DataFrame:
    """Every data record of every file: file_id, record_no, fits_header and the raw ledger fields."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file_id", "record_no", "fits_header", *FEED_FIELDS]
        types = [pa.int64(), pa.int64(), pa.bool_(), *[pa.string()] * len(FEED_FIELDS)]
        held: list[tuple] = []

        def batch() -> pa.RecordBatch:
            columns = zip(*held, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names=names)

        for files in batches:
            for file_id, content in zip(files.column(0), files.column(1), strict=True):
                for record in parse_records(content.as_py() or ""):
                    held.append((file_id.as_py(), *record))
                    if len(held) == RECORDS_PER_BATCH:
                        yield batch()
                        held.clear()
        if held:
            yield batch()

    return ledger_files.select("file_id", "content").mapInArrow(parse, RECORD_SCHEMA)


def with_record_rejection(records: DataFrame) -> DataFrame:
    """Raw records plus ``_reasons``: those of feed lines, and 'field_count' where the header doesn't fit."""
    count = F.when(~F.col("fits_header"), F.array(F.lit("field_count"))).otherwise(F.array().cast("array<string>"))
    return records.withColumn("_reasons", F.array_sort(F.concat(rejection_reasons(), count)))
