"""Passages repeated anywhere in the corpus, found by seed and extend, and removed.

1. Seeds: of the hashed ``GRAM``-word runs inside every window of ``window`` words, the least is the
   window's anchor.  Equal windows have equal anchors, and few runs are anchors.
2. Documents join on anchors that occur more than once.
3. Extend: around each such anchor, the windows on both sides that contain it are compared
   with those around its other occurrences.  Equal surroundings are counted first, so a passage
   in a third of all documents costs one comparison.
4. Windows found more than once overlap into the maximal repeats, and their words go.

Windows are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import ROW_KEY, with_row_key
from ledgerlens.llm.graph import written
from ledgerlens.llm.words import Words, gram_hashes, portions, split_words, word_hashes

WINDOW = 35
GRAM = 12


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every run of ``width`` values."""
    n, done = len(values) - width + 1, 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[:n], values[width - done : width - done + n])


def _anchors(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, each one's anchor, and the hash of every ``GRAM``-word run."""
    counts = np.diff(words.first)
    starts = np.ones(max(len(hashes) - window + 1, 0), bool)
    for last in words.first[1:][counts > 0]:
        starts[max(last - window + 1, 0) : last] = False
    grams = gram_hashes(hashes, GRAM)
    starts = np.flatnonzero(starts)
    return starts, _slide(grams, window - GRAM + 1, np.minimum)[starts] if len(starts) else grams[:0], grams


def _seeds(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 2):
            words = split_words(batch.column(2))
            starts, anchors, grams = _anchors(words, word_hashes(words), window)
            # A run is an occurrence if it equals the anchor of some window around it.
            width = window - GRAM + 1
            of = np.zeros(len(grams) + width - 1, np.uint64)
            of[starts + width - 1] = anchors
            at = np.flatnonzero((_slide(of, width, np.maximum) == grams) & (grams > 0)) if len(starts) else starts
            doc = np.searchsorted(words.first, at, side="right") - 1
            order = np.lexsort((grams[at], doc))
            doc, value = doc[order], grams[at][order]
            first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])]) if len(doc) else doc
            n = np.diff(np.r_[first, len(doc)])
            rows = pa.array(doc[first])
            columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(value[first].astype(np.int64)), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, names=[*ROW_KEY, "anchor", "n"])

    return find


def _surroundings(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs of neighbouring windows with one repeated anchor: their start, hashes and a hash of these."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 2, 1 << 20):
            words = split_words(batch.column(2))
            hashes = word_hashes(words)
            starts, anchors, _ = _anchors(words, hashes, window)
            doc = np.searchsorted(words.first, starts, side="right") - 1
            sought = batch.column(3)
            owner = np.repeat(np.arange(len(batch)), sought.value_lengths().to_numpy())
            sought = sought.flatten().to_numpy().astype(np.uint64)
            # Anchors are 64-bit hashes: mixing in the document keeps the pairs apart.
            tag = lambda value, of: value * np.uint64(0x9E3779B97F4A7C15) + of.astype(np.uint64)
            use = np.isin(tag(anchors, doc), tag(sought, owner))
            starts, anchors, doc = starts[use], anchors[use], doc[use]
            new = np.ones(len(starts), bool)
            new[1:] = (np.diff(starts) != 1) | (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])
            first = np.flatnonzero(new)
            # Long runs, as in text that repeats one word, are cut.
            place = np.arange(len(starts)) - np.repeat(first, np.diff(np.r_[first, len(starts)]))
            first = np.flatnonzero(place % (2 * window) == 0)
            full = gram_hashes(hashes, window)[starts] if len(starts) else anchors
            bounds = np.r_[first, len(starts)]
            factor = (place % (2 * window)).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03) | np.uint64(1)
            context = np.add.reduceat(full * factor, first) if len(first) else full
            rows = pa.array(doc[first])
            columns = [
                batch.column(0).take(rows), batch.column(1).take(rows),
                pa.array((starts[first] - words.first[doc[first]]).astype(np.int32)), pa.array(context.astype(np.int64)),
                pa.ListArray.from_arrays(bounds.astype(np.int32), full.astype(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[*ROW_KEY, "start", "context", "windows"])

    return find


def _keep(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The words outside repeated windows, joined by one space."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            words = split_words(batch.column(1))
            n, total = np.diff(words.first), len(words.start)
            repeated = batch.column(2)
            owner = np.repeat(np.arange(len(batch)), repeated.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            starts = repeated.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + words.first[owner]
            depth = np.bincount(starts, minlength=total + 1) - np.bincount(starts + window, minlength=total + 1)[: total + 1]
            keep = np.cumsum(depth)[:total] == 0
            kept = np.flatnonzero(keep)
            doc = np.searchsorted(words.first, kept, side="right") - 1
            more = np.r_[doc[1:] == doc[:-1], False][: len(kept)]
            # Behind a word that another follows stands white space: its first byte becomes the space.
            raw = np.r_[words.raw, np.uint8(0)]
            raw[words.end[kept[more]]] = 32
            sizes = words.end[kept] - words.start[kept] + more
            ends = np.cumsum(sizes)
            at = np.repeat(words.start[kept] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
            offsets = np.r_[0, ends][np.searchsorted(doc, np.arange(len(batch) + 1))].astype(np.int32)
            text = pa.StringArray.from_buffers(len(batch), pa.py_buffer(offsets.tobytes()), pa.py_buffer(raw[at].tobytes()))
            removed = n - np.bincount(doc, minlength=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(removed), text], names=["doc_id", "n_words", "n_removed", "kept_text"])

    return cut


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed and ``kept_text``.

    A word is removed if it lies in a run of ``window`` words that also starts at another place
    of any document, its own included; all copies go, the first as well.  Repeated rows are
    each other's copies.  A null text has no words and an empty ``kept_text``.
    """
    keyed = with_row_key(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")))
    texts = keyed.select(*ROW_KEY, "text")
    anchors = texts.mapInArrow(_seeds(window), "_id long, _digest long, anchor long, n long")
    shared = anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")
    # A document's own anchors are no more than its words.
    sought = anchors.join(shared, "anchor").groupBy(*ROW_KEY).agg(F.collect_set("anchor").alias("anchors"))
    around = texts.join(sought, ROW_KEY).mapInArrow(
        _surroundings(window), "_id long, _digest long, start int, context long, windows array<long>"
    )
    around = written(around, "repeats")
    contexts = around.groupBy("context").agg(F.count(F.lit(1)).alias("n"), F.first("windows").alias("windows"))
    windows = contexts.select("context", "n", F.posexplode("windows").alias("at", "window"))
    windows = written(windows, "repeats")
    twice = windows.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window")
    found = windows.join(twice, "window").groupBy("context").agg(F.collect_set("at").alias("at"))
    starts = around.select(*ROW_KEY, "start", "context").join(found, "context")
    starts = starts.select(*ROW_KEY, F.transform("at", lambda k: k + F.col("start")).alias("at"))
    starts = starts.groupBy(*ROW_KEY).agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("repeated"))
    return keyed.join(starts, ROW_KEY, "left").select("doc_id", "text", "repeated").mapInArrow(
        _keep(window), "doc_id long, n_words long, n_removed long, kept_text string"
    )
