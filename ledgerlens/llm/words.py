"""Vectorised splitting and hashing of the words of whole Arrow batches.

A word is a maximal run of characters other than space and the control characters
tab to carriage return.  These are single bytes that never occur inside another
UTF-8 character, so a batch is split on its bytes, without a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_U = np.uint64
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# _LEADING[n] keeps the first n bytes of a little-endian 8-byte load.
_LEADING = np.array([(1 << (8 * n)) - 1 for n in range(9)], _U)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over the whole result."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit multipliers fixed by ``seed``."""
    return mix(np.arange(1, n + 1, dtype=_U) * _U(0x9E3779B97F4A7C15) + _U(seed)) | _U(1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a string column, and the n + 1 offsets of the texts; a null is empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and len(column) else np.empty(0, np.uint8)
    return raw, at - at[0]


def portions(batches: Iterable[pa.RecordBatch], column: int, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most_bytes`` of text, which bounds what a step holds in memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)] if len(batch) else [0]
        for a, b in pairwise(cuts):
            yield batch.slice(a, b - a)


@dataclass
class Words:
    """The words of a batch: byte ranges in ``raw``; text i holds words ``first[i]`` to ``first[i + 1]``."""

    raw: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def runs(raw: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> Words:
    """Maximal runs of bytes of one kind within each text; bytes of kind 0 separate them."""
    if not len(raw):
        none = np.empty(0, np.int64)
        return Words(raw, none, none, np.zeros(len(offsets), np.int64))
    kind = kinds[raw]
    edge = np.ones(len(raw) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[offsets] = True
    inside = kind != 0
    start = np.flatnonzero(edge[:-1] & inside)
    end = np.flatnonzero(edge[1:] & inside) + 1
    return Words(raw, start, end, np.searchsorted(start, offsets))


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """The words of every text of a string column, with A-Z lower-cased on request."""
    raw, offsets = text_bytes(column)
    return runs(LOWER[raw] if lower else raw, offsets, (~_IS_SPACE).astype(np.uint8))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, read eight at a time."""
    padded = np.concatenate([words.raw, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(words.raw) + 1,), "<u8", padded, strides=(1,))
    length = words.end - words.start
    out = mix(length.astype(_U) * _U(0x9E3779B97F4A7C15) ^ (eight[words.start] & _LEADING[np.minimum(length, 8)]))
    rest, done = np.flatnonzero(length > 8), 8
    while len(rest):
        part = eight[words.start[rest] + done] & _LEADING[np.minimum(length[rest] - done, 8)]
        out[rest] = mix(out[rest] * _U(0x9E3779B97F4A7C15) + part)
        done += 8
        rest = rest[length[rest] > done]
    return out


def grams_by_text(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed ``size``-word runs of each text, sorted, and the n + 1 bounds of the texts.

    A text of fewer words has one run, its whole sequence; a text without words has none.
    """
    grams, sets, counts = gram_hashes(hashes, size), [], []
    for a, b in pairwise(words.first.tolist()):
        if b - a >= size:
            own = np.unique(grams[a : b - size + 1])
        elif b > a:
            own = mix(np.atleast_1d((hashes[a:b] * constants(size, size)[: b - a]).sum() + _U(b - a)))
        else:
            own = hashes[:0]
        sets.append(own)
        counts.append(len(own))
    return np.concatenate([hashes[:0], *sets]), np.cumsum([0, *counts])


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; positions near the end are left out."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, _U)
    total = np.zeros(n, _U)
    for k, factor in enumerate(constants(size, size)):
        total += hashes[k : k + n] * factor
    return mix(total)
