"""SimHash fingerprints, linked by covering locality-sensitive hashing.

1. A fingerprint bit is set when more than half of the hashes of a text's three-word
   shingles have it set.  Documents with equal fingerprints form a class.
2. Each of the 15 masks of a cover keeps about half of the bits.  Whatever ``RADIUS`` bits two
   fingerprints differ in, some mask keeps none of them, so every pair within the radius
   falls into one bucket of some mask.  No pair is missed.
3. A bucket with more than ``CROWDED`` fingerprints is covered again by further masks, which
   leave fewer and fewer bits free, until it is small or has ``FREE`` free bits at most, and so
   2 to the power of ``FREE`` fingerprints.
4. Within small buckets the differing bits are counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlens.llm.graph import connected_components, merge_labels, spread_join, written

SHINGLE = 3
SEED = 42
BITS = 64
RADIUS = 3
# Fingerprints that a bucket may hold before it is covered again.
CROWDED = 1000
FREE = 10
PIECE = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """XXH64 of every shingle, repeats included, for about a megabyte of text at a time."""
    at, words, before = 0, [], 0
    while at < len(text):
        gap = _SPACE.search(text, at + PIECE)
        end = gap.start() if gap else len(text)
        words = words[-(SHINGLE - 1) :] + text[at:end].split()
        at, before = end, before + max(len(words) - SHINGLE + 1, 0)
        if len(words) >= SHINGLE:
            shingles = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE)), strict=False))
            yield np.array([xxh64_intdigest(x, SEED) for x in shingles], "<u8")
    if words and not before:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], "<u8")


def fingerprint(text: str | None) -> int:
    """The SimHash of a text with A-Z lower-cased, as a signed number; zero without words."""
    ones, n = np.zeros(BITS, np.int64), 0
    for hashes in _shingle_hashes((text or "").encode().lower()):
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(x.as_py()) for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])


def cover(level: int = 0) -> list[int]:
    """Masks such that, for any ``RADIUS`` bits, one mask keeps none of them.

    Bit i has a code of RADIUS + 1 binary digits, and mask v keeps the bits whose code has an odd
    number of digits in common with v.  RADIUS codes never span all the digits, so some v
    has an even number in common with each of them.  Codes are dealt evenly, anew for each level.
    """
    codes = 1 + np.random.default_rng(level).permutation(BITS) % (2 ** (RADIUS + 1) - 1)
    kept = np.bitwise_count(codes[None, :] & np.arange(1, 2 ** (RADIUS + 1))[:, None]) % 2
    return np.packbits(kept.astype(np.uint8), axis=1, bitorder="little").view("<i8").ravel().tolist()


def _close(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints of each list, as a spanning forest of those within ``radius`` bits."""
    for batch in batches:
        lists = batch.column(0)
        values, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        end = np.repeat(np.cumsum(sizes), sizes)
        labels, rows, step = np.arange(len(values)), np.arange(len(values)), 1
        while len(rows := rows[rows + step < end[rows]]):
            near = rows[np.bitwise_count((values[rows] ^ values[rows + step]).view(np.uint64)) <= radius]
            if len(near):
                labels = merge_labels(labels, near, near + step)
            step += 1
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[labels[linked]])], names=["u", "v"])


def close_links(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links (u, v) that join all distinct ``fingerprint`` values within ``RADIUS`` bits of each other."""
    links, level = [], 0
    rest = prints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while level == 0 or not rest.isEmpty():
        masks = F.explode(F.array(*[F.col("mask").bitwiseOR(F.lit(m)) for m in cover(level)]))
        dealt = rest.select("fingerprint", masks.alias("mask")).withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))
        shared = dealt.groupBy("mask", "bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        members = written(dealt.join(shared, ["mask", "bucket"]), "buckets")
        small = (F.col("members") <= crowded) | (F.bit_count("mask") >= BITS - FREE)
        lists = members.where(small).groupBy("mask", "bucket").agg(F.collect_list("fingerprint").alias("members")).select("members")
        links.append(lists.mapInArrow(partial(_close, radius=RADIUS), "u long, v long"))
        rest = members.where(~small).select("fingerprint", "mask").distinct()
        level += 1
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    return found


def simhash_duplicates(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (a long) and component_id.

    Two documents are linked when their fingerprints differ in ``RADIUS`` bits at most;
    ``component_id`` is the least doc_id that links lead to.  Null, empty and blank texts have
    fingerprint zero and are linked like any other.  Repeated rows each have a result.  A row
    without doc_id links others, and its component is null only if no row of it has an id.
    Other columns of ``docs`` are not read.
    """
    rows = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    classes = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "classes")
    groups = connected_components(close_links(classes, crowded)).withColumnRenamed("node", "fingerprint")
    joined = classes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    labelled = joined.select("fingerprint", "component").join(least, "component").select("fingerprint", "component_id")
    return spread_join(rows, labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_text(fingerprints: Column) -> Column:
    """Fingerprints as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprints), 16, "0"))
