"""Lempel-Ziv phrase fingerprints: how similar two texts would look to a compressor.

A text is parsed from the left into the phrases of a growing dictionary: each phrase is the
shortest run of symbols that has not been a phrase before.  Texts with much material in
common share phrases, and a fixed number of least hashes of the phrase set estimates how
many.  Symbols are up to ``SYMBOL`` bytes of a word together with the white space behind it,
so that texts that differ in one place fall back into step at the next word.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import mix

SIGNATURE = 128
SYMBOL = 3
_SYMBOLS = re.compile(rb"[^\x20\x09-\x0d]{1,%d}[\x20\x09-\x0d]*|[\x20\x09-\x0d]+" % SYMBOL)


def parse(symbols: list[bytes], phrases: set[bytes], phrase: bytes = b"") -> bytes:
    """Add the phrases of ``symbols`` to ``phrases``; returns the unfinished last phrase."""
    add = phrases.add
    for symbol in symbols:
        phrase += symbol
        if phrase not in phrases:
            add(phrase)
            phrase = b""
    return phrase


def signature(phrases: set[bytes]) -> np.ndarray:
    """The ``SIGNATURE`` least hashes of the phrases, in order (fewer for short texts)."""
    hashes = mix(np.fromiter(map(crc32, phrases), np.uint64, len(phrases))) >> np.uint64(32)
    if len(hashes) > 2 * SIGNATURE:
        hashes = np.partition(hashes, 2 * SIGNATURE)[: 2 * SIGNATURE]
    return np.unique(hashes.astype("<u4"))[:SIGNATURE]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, from 0 to 1; two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    least = np.union1d(a, b)[:SIGNATURE]
    return float(np.isin(least, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean())


def encode(sig: np.ndarray) -> str:
    return base64.b64encode(sig.tobytes()).decode()


def fingerprint(text: str | None) -> np.ndarray:
    """The signature of one text; a null is empty."""
    phrases: set[bytes] = set()
    phrases.add(parse(_SYMBOLS.findall((text or "").encode()), phrases))
    phrases.discard(b"")
    return signature(phrases)


def _with_edit(text: str, following: str) -> tuple[np.ndarray, str, np.ndarray]:
    """Signature of ``text``, its edited text and that text's signature.

    Both texts begin alike, so their common symbols are parsed once.
    """
    cut = len(text) - len(text) // 2
    edited = text[:cut] + following[: len(text) // 2]
    own, other = _SYMBOLS.findall(text.encode()), _SYMBOLS.findall(edited.encode())
    same = max(0, len(_SYMBOLS.findall(text[:cut].encode())) - 1)
    phrases: set[bytes] = set()
    begun = parse(own[:same], phrases)
    out = []
    for rest in (own, other):
        own_phrases = set(phrases)
        own_phrases.add(parse(rest[same:], own_phrases, begun))
        own_phrases.discard(b"")
        out.append(signature(own_phrases))
    return out[0], edited, out[1]


def fingerprint_neighbours(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fingerprints of every text, of its edited text, and their likeness to each other and the next text.

    The next document is the one with the next lower doc_id (null ids last), and the first
    one again after the last.  The edited text is the text with its last half replaced by
    the beginning of the next document's text.  Documents are dealt into ranges of ids; a
    range's first document is also sent, as a guest, to the end of the range before it.
    A null text is empty; rows with equal ids follow each other by text.
    """
    spark = docs.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    key = F.coalesce("doc_id", F.lit(-(2**63)))
    # Bounds of the ranges: a few numbers for each partition.
    ranges = 8 * partitions  # several for each task, which evens out their sizes
    shares = [k / ranges for k in range(1, ranges)]
    found = rows.select(key.cast("double").alias("k")).agg(F.percentile_approx("k", shares, 10_000)).first()[0]
    bucketizer = Bucketizer(splits=[-math.inf, *sorted(set(found or [0.0])), math.inf], inputCol="key", outputCol="range")
    placed = bucketizer.transform(rows.withColumn("key", key.cast("double"))).withColumn("guest", F.lit(False))
    heads = sorted(placed.groupBy("range").agg(F.max(key).alias("k")).collect())
    before = [(head["k"], heads[i + 1 if i + 1 < len(heads) else 0]["range"]) for i, head in enumerate(heads)]
    before = spark.createDataFrame(before, "k long, before double")
    # Of several rows with a head's id, the guest is the one that comes first by text.
    guests = placed.join(F.broadcast(before), key == F.col("k")).groupBy("before").agg(F.min(F.struct("text", "doc_id")).alias("g"))
    guests = guests.select("g.doc_id", "g.text", F.col("before").alias("range"), F.lit(True).alias("guest"))
    dealt = placed.drop("key").unionByName(guests).repartition(partitions, "range")
    dealt = dealt.sortWithinPartitions("range", "guest", F.desc_nulls_last("doc_id"), "text")
    return dealt.select("guest", "doc_id", "text").mapInPandas(_compare_neighbours, SCHEMA)


def _compare_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each row against the one behind it; a guest ends a range and is only compared with."""
    row, done = None, None  # the row whose successor is awaited; the result that lacks its likeness to the next text
    for batch in batches:
        out = []
        for guest, doc_id, text in zip(batch["guest"], batch["doc_id"], batch["text"], strict=True):
            if row is not None:
                sig, edited, edited_sig = _with_edit(row[1], text)
                if done is not None:
                    out.append((*done[0], likeness(done[1], sig)))
                digest = hashlib.sha256(edited.encode()).hexdigest()
                first = (row[0], len(row[1]), digest, encode(sig), encode(edited_sig), likeness(sig, edited_sig))
                done = (first, sig)
            row = (None if pd.isna(doc_id) else int(doc_id), text)
            if guest:
                out.append((*done[0], likeness(done[1], fingerprint(text))))
                row, done = None, None
        frame = pd.DataFrame(out, columns=COLUMNS)
        yield frame.astype({"doc_id": "Int64", "n_chars": "int64", "near_edited": "float64", "near_next": "float64"})


COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
