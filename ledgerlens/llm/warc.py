"""WARC archives written and read in parallel, driven by an index.

Each writing task makes one archive of separately compressed records and reports, for every
record, its file, offset, length, address and payload digest; Spark commits these rows as the
index, so archives of failed attempts are never referred to.  Readers select records
in the index, sort them by place and fetch near neighbours with one ranged read.
Pages with equal payloads are stored once; the others are revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import bounded_broadcast

# Records closer than this are read together, up to the most bytes of one read.
GAP = 64 << 10
MOST_READ = 8 << 20

INDEX_SCHEMA = "page_id long, url string, payload_digest string, file string, offset long, length long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> tuple[bytes, str]:
    """One compressed record and the payload's digest."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush(), digest


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None, min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) below ``folder``; returns the stored index.

    ``folder`` must be reachable for every executor.  A null html is an empty payload.  Of
    equal payloads of ``min_revisit_bytes`` or more, the row with the largest page_id is
    the response (rows that repeat it in full are too), the others revisit it.
    """
    spark = pages.sparkSession
    when = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    shared = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
    shared = shared.agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1 AND kept IS NOT NULL")
    rows = rows.join(bounded_broadcast(shared.select("digest", "kept")), "digest", "left")
    rows = rows.withColumn("revisit", F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                index = []
                for row in batch.to_pylist():
                    out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                    data, digest = _record(row["page_id"], row["url"], row["html"].encode(), row["kept"], row["revisit"], when)
                    out.write(data)
                    index.append((row["page_id"], row["url"], digest, name, at, len(data)))
                    at += len(data)
                if index:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*index, strict=True), INDEX_TYPES, strict=True)], names=INDEX_NAMES
                    )
        finally:
            if out:
                out.close()

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    rows.select("page_id", "url", "html", "kept", "revisit").mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


INDEX_NAMES = ["page_id", "url", "payload_digest", "file", "offset", "length"]
INDEX_TYPES = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]


def _parse(data: bytes) -> tuple:
    """The fields of one compressed record, its payload checked against its digest."""
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(x) if (x := fields.get(name, "")[len("<urn:page:") : -1]) else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']}: its payload doesn't have its digest")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return (
        number("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], number("WARC-Refers-To"), digest, size,
        None if revisit else payload,
    )


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records that ``selected`` rows of the index name, read from the archives below ``folder``.

    A revisit record has the size and digest of the full payload, and a null ``payload``.
    """
    stretch = F.floor(F.col("offset") / F.lit(8 * MOST_READ))
    # An explicit number, since these few bytes stand for much reading and must not be joined into one task.
    tasks = int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = selected.select("file", "offset", "length").repartition(tasks, "file", stretch).sortWithinPartitions("file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            group: list[tuple[int, int]] = []
            rows = list(zip(*[batch.column(k).to_pylist() for k in range(3)], strict=True))
            for i, (file, offset, length) in enumerate(rows):
                if file != name:
                    name, source = file, store.open_input_file(f"{root}/{file}")
                group.append((offset, length))
                after = rows[i + 1] if i + 1 < len(rows) else None
                if after and after[0] == file and after[1] - offset - length <= GAP and after[1] + after[2] - group[0][0] <= MOST_READ:
                    continue
                first = group[0][0]
                data = source.read_at(offset + length - first, first)
                found = [_parse(data[a - first : a - first + n]) for a, n in group]
                group = []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*found, strict=True), RECORD_TYPES, strict=True)], names=RECORD_NAMES
                )

    return places.mapInArrow(read, RECORD_SCHEMA)


RECORD_NAMES = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
RECORD_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
