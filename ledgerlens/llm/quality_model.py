"""Learned quality score: random-indexing word vectors, pooled per text, and a small network.

Every word (a run of letters, of digits or of other symbols) has a fixed sparse random
index vector; a word's vector is the sum of the index vectors of its neighbours over the
whole corpus.  A text is the mean of its words' vectors.  A two-layer network is fitted to
a bounded sample of labelled texts, and a temperature fitted on texts it has not seen
turns its outputs into probabilities.  Word vectors and network have a fixed size, so they
travel to every task whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import Words, mix, portions, runs, text_bytes, word_hashes

# Words share 2^14 slots of 32 numbers: 2 MB in all.
SLOTS = 1 << 14
WIDTH = 32
# Most labelled texts used to fit the network; the corpus statistics always cover all texts.
MAX_LABELLED = 6000

_KINDS = np.full(256, 3, np.uint8)
_KINDS[list(b"\x20\x09\x0a\x0b\x0c\x0d")] = 0
_KINDS[48:58] = 2
_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def _slots(column: pa.Array) -> tuple[np.ndarray, Words]:
    words = runs(*text_bytes(column), _KINDS)
    return (word_hashes(words) % np.uint64(SLOTS)).astype(np.int64), words


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two places and signs of each slot's sparse index vector."""
    draw = mix(np.arange(2 * SLOTS, dtype=np.uint64) + np.uint64(7)).reshape(2, SLOTS)
    return (draw % np.uint64(WIDTH)).astype(np.int64), np.where(draw >> np.uint64(63), 1.0, -1.0)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector of every word slot, from the neighbours of all words of all texts."""
    places, signs = _index_vectors()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS * WIDTH)
        for batch in portions(batches, 0):
            slot, words = _slots(batch.column(0))
            joined = np.ones(max(len(slot) - 1, 0), bool)
            ends = words.first[(words.first > 0) & (words.first < len(slot))]
            joined[ends - 1] = False
            left, right = slot[:-1][joined], slot[1:][joined]
            for a, b in ((left, right), (right, left)):
                for place, sign in zip(places, signs, strict=True):
                    total += np.bincount(a * WIDTH + place[b], sign[b], SLOTS * WIDTH)
        rows = total.reshape(SLOTS, WIDTH)
        used = np.flatnonzero(rows.any(axis=1))
        columns = [pa.array(used)] + [pa.array(rows[used, k].astype(np.int64)) for k in range(WIDTH)]
        yield pa.RecordBatch.from_arrays(columns, names=["slot", *(f"v{k}" for k in range(WIDTH))])

    schema = "slot long, " + ", ".join(f"v{k} long" for k in range(WIDTH))
    sums = docs.select("text").mapInArrow(gather, schema).groupBy("slot").agg(*[F.sum(f"v{k}") for k in range(WIDTH)])
    out = np.zeros((SLOTS, WIDTH), np.float32)
    for row in sums.collect():  # at most SLOTS rows
        out[row[0]] = row[1:]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per text: its mean word vector, that vector's length, and log word count."""
    slot, words = _slots(column)
    counts = np.diff(words.first)
    sums = np.zeros((len(counts), WIDTH), np.float64)
    some = np.flatnonzero(counts)
    if len(some):
        for k in range(WIDTH):
            sums[some, k] = np.add.reduceat(vectors[slot, k], words.first[:-1][some], dtype=np.float64)
    mean = sums / np.maximum(counts, 1)[:, None]
    return np.hstack([mean, np.linalg.norm(mean, axis=1, keepdims=True), np.log1p(counts)[:, None] / 10])


@dataclass
class Network:
    """Two layers, input scaling and the temperature of the probabilities."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 1500, seed: int = 0) -> Network:
    """Fit on four fifths of the rows by Adam, then the temperature on the last fifth.

    Without rows, or with labels of one kind only, every text scores that kind's smoothed share.
    """
    draw = np.random.default_rng(seed)
    width = WIDTH + 2
    if len(np.unique(y)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        zeros = np.zeros(width)
        return Network(zeros, zeros + 1, np.zeros((width, 1)), np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))))
    order = draw.permutation(len(y))
    held, used = np.split(order, [len(y) // 5])
    net = Network(x[used].mean(0), x[used].std(0) + 1e-6, draw.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), np.zeros(hidden), 0.0)
    z = (x - net.mean) / net.scale
    params = [net.w1, net.b1, net.w2, np.zeros(1)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        rows = draw.choice(used, min(256, len(used)), replace=False)
        h = np.tanh(z[rows] @ params[0] + params[1])
        error = (1 / (1 + np.exp(-np.clip(h @ params[2] + params[3], -30, 30))) - y[rows]) / len(rows)
        back = np.outer(error, params[2]) * (1 - h * h)
        slopes = [z[rows].T @ back + 1e-4 * params[0], back.sum(0), h.T @ error + 1e-4 * params[2], error.sum(keepdims=True)]
        for p, g, m, v in zip(params, slopes, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net.b2 = float(params[3][0])
    if len(held):
        raw = net.logits(x[held])
        options = np.geomspace(0.25, 8, 50)
        loss = [np.logaddexp(0, np.where(y[held] == 1, -raw, raw) / t).mean() for t in options]
        net.temperature = float(options[int(np.argmin(loss))])
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn word vectors from all ``docs`` and the network from labelled ones.

    ``labels`` (doc_id, quality) decides what is learned from; of more than ``max_labelled``
    labelled documents those with the least hash of their id are used.  Rows without an
    id, a text or a label are left out of the fit.
    """
    vectors = word_vectors(docs)
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(chosen, "doc_id").select("quality", "text")

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            x = pooled(batch.column(1), vectors)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int32()), pa.array(list(x), pa.list_(pa.float64()))], names=["y", "x"]
            )

    # At most max_labelled short rows, in an order of their own, so that a fit can be repeated.
    sample = rows.mapInArrow(pool, "y int, x array<double>").toPandas()
    x = np.array(sample["x"].tolist(), float).reshape(len(sample), WIDTH + 2)
    order = np.lexsort(x.T)
    return QualityModel(vectors, fit_network(x[order], sample["y"].to_numpy()[order]))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality, and ``predicted``, 1 from ``threshold``.

    Only the text counts; a null text scores as an empty one.  Existing columns of these
    two names are replaced.
    """
    names = [x for x in docs.columns if x not in ("score", "predicted")]
    at = names.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, at):
            p = model.network.probabilities(pooled(batch.column(at), model.vectors))
            columns = [*batch.columns, pa.array(p), pa.array((p >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "score", "predicted"])

    schema = docs.select(*names).schema.add("score", "double").add("predicted", "integer")
    return docs.select(*names).mapInArrow(score, schema)
