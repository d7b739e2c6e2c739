"""Byte-level BPE over a whole corpus, encoding every distinct word once.

1. Texts are split into pre-tokens.  A block of texts becomes its distinct words and the
   sequence of their numbers.
2. The blocks' words are shuffled by word, so that equal words of all blocks meet in one
   task, which encodes each of them once.
3. The ids join their blocks, and every text is put together again by position.

``decode_documents`` looks the ids up in the table of token bytes.  A vocabulary has a fixed
size and is read on the driver.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from ledgerlens.llm.graph import written
from ledgerlens.llm.words import Words, portions, text_bytes, word_hashes

# The split that the published ranks were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Bytes of text in a block.
BLOCK = 40 << 20
# Bytes by which words are dealt to buckets.
BEGINNING = 4
# Texts of a block that are put together at a time.
TEXTS_AT_ONCE = 200
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_PART = "block long, kind int, bucket int, data binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


@functools.cache
def _classes() -> np.ndarray:
    """Space, letter, number or other, for every code point."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    out = np.full(0x110000, _OTHER, np.uint8)
    for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, every):
            out[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
    return out


def pretokens(column: pa.Array) -> Words:
    """The matches of ``PATTERN`` in every text, as byte ranges.

    A token begins where the kind of character changes, with three exceptions: the last
    character of white space before other text stands alone, or joins that text if it is
    a space; and a lone apostrophe takes a listed suffix along.
    """
    raw, offsets = text_bytes(column)
    if not len(raw):
        return Words(raw, offsets[:0], offsets[:0], np.zeros(len(offsets), np.int64))
    place = np.flatnonzero((raw & 0xC0) != 0x80)
    points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
    kind = _classes()[points]
    first = np.zeros(len(points) + 1, bool)
    first[np.searchsorted(place, offsets)] = True
    first[-1] = True
    cut = first[:-1].copy()
    cut[1:] |= kind[1:] != kind[:-1]
    space = kind == _SPACE
    # The last of a run of white space with text behind it.
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:-1])
    cut[last] = True
    joined = last[points[last] == 32] + 1
    cut[joined] = False
    alone = np.flatnonzero((points == 39) & cut & np.r_[cut[1:], True])
    letters = [np.r_[points[k:], np.zeros(k, np.uint32)][alone] for k in (1, 2)]
    same = [~np.r_[first[k:-1], np.ones(k, bool)][alone] for k in (1, 2)]
    size = np.zeros(len(alone), np.int64)
    for suffix in SUFFIXES:
        fits = (letters[0] == ord(suffix[0])) & same[0]
        if len(suffix) == 2:
            fits &= (letters[1] == ord(suffix[1])) & same[0] & same[1]
        size[fits & (size == 0)] = len(suffix)
    alone, size = alone[size > 0], size[size > 0]
    cut[alone + 1] = False
    behind = alone + 1 + size
    behind = behind[behind < len(cut)]
    cut[behind] = True
    start = place[cut]
    return Words(raw, start, np.r_[start[1:], len(raw)], np.searchsorted(start, offsets))


def gather(values: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``values[bounds[r]:bounds[r + 1]]`` of all ``rows`` in a row, and where each ends."""
    sizes = bounds[rows + 1] - bounds[rows]
    ends = np.cumsum(sizes)
    at = np.repeat(bounds[rows] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
    return values[at], ends


def _packed(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers as one compressed value; equal bytes of the numbers lie together."""
    out = []
    for x in arrays:
        planes = np.ascontiguousarray(x, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
        data = pa.compress(planes, "zstd", asbytes=True)
        out += [np.array([len(x), len(data)], "<u8").tobytes(), data]
    return b"".join(out)


def _unpacked(data: bytes) -> list[np.ndarray]:
    out, at = [], 0
    while at < len(data):
        n, size = np.frombuffer(data, "<u8", 2, at).tolist()
        planes = pa.decompress(data[at + 16 : at + 16 + size], 4 * n, "zstd", asbytes=True)
        out.append(np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64))
        at += 16 + size
    return out


def _split_ids(ids: np.ndarray) -> list[np.ndarray]:
    """64-bit numbers as two of 32 bits."""
    ids = ids.astype(np.int64).view(np.uint64)
    return [ids & np.uint64(0xFFFFFFFF), ids >> np.uint64(32)]


def numbered_words(uses: np.ndarray) -> np.ndarray:
    """Places of a block's words in the order of their numbers: frequent words have small ones, which pack well."""
    return np.argsort(-uses, kind="stable")


def _blocks(buckets: int):
    """Rows of a block: its words (kind 0) by bucket, and its texts (kind 1) as sequences of word numbers."""

    def flush(parts: list, block: int) -> pa.RecordBatch:
        hashes, where = np.unique(np.concatenate([p[0] for p in parts]), return_index=True)
        uses = np.zeros(len(hashes), np.int64)
        for own, _, _, sequence, _, _ in parts:
            uses[np.searchsorted(hashes, own)] += np.bincount(sequence, minlength=len(own))
        texts = np.concatenate([p[1] for p in parts]).tobytes()
        starts = np.cumsum([0, *(len(p[1]) for p in parts)])
        bounds = np.concatenate([[0], *(p[2][1:] + s for p, s in zip(parts, starts, strict=False))])
        words = [texts[a:b] for a, b in zip(bounds[where].tolist(), bounds[where + 1].tolist(), strict=True)]
        # Words that begin alike share a bucket and lie side by side, which packs well.
        bucket = [zlib.crc32(word[:BEGINNING]) % buckets for word in words]
        order = np.array(sorted(range(len(words)), key=lambda k: (bucket[k], words[k])), np.int64)
        number = np.empty(len(words), np.int64)
        number[order[numbered_words(uses[order])]] = np.arange(len(words))
        rows = []
        for key, own in itertools.groupby(order.tolist(), bucket.__getitem__):
            own = [*own]
            found = [words[k] for k in own]
            sizes, data = _packed(uses[own], np.array([*map(len, found)])), b"".join(found)
            packed = pa.Codec("zstd", 9).compress(data, asbytes=True)
            rows.append((block, 0, key, len(sizes).to_bytes(8, "little") + sizes + packed + len(data).to_bytes(8, "little")))
        for own, _, _, sequence, ids, lengths in parts:
            known = number[np.searchsorted(hashes, own)]
            rows.append((block, 1, -1, _packed(known[sequence], lengths, *_split_ids(ids))))
        return pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int32(), pa.binary()), strict=True)],
            names=["block", "kind", "bucket", "data"],
        )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        draw = np.random.SeedSequence()
        new = lambda: int(draw.spawn(1)[0].generate_state(1, np.uint64)[0] >> np.uint64(1))
        for batch in portions(batches, 1):
            tokens = pretokens(batch.column(1))
            own, where, sequence = np.unique(word_hashes(tokens), return_index=True, return_inverse=True)
            data, ends = gather(tokens.raw, np.r_[tokens.start, len(tokens.raw)], where)
            parts.append((own, data, np.r_[0, ends], sequence, batch.column(0).to_numpy(), np.diff(tokens.first)))
            size += len(tokens.raw)
            if size >= BLOCK:
                yield flush(parts, new())
                parts, size = [], 0
        if parts:
            yield flush(parts, new())

    return split


def _encode(ranks: dict[bytes, int]):
    """Ids of the words of each bucket; a word that several blocks have is encoded once."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        bucket, known = None, {}
        for batch in batches:
            rows = []
            for block, own, data in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3)), strict=True):
                if own != bucket:
                    bucket, known = own, {}
                size = int.from_bytes(data[:8], "little")
                uses, sizes = _unpacked(data[8 : 8 + size])
                texts = pa.decompress(data[8 + size : -8], int.from_bytes(data[-8:], "little"), "zstd", asbytes=True)
                ends = np.cumsum(sizes).tolist()
                found = [texts[a:b] for a, b in zip([0, *ends], ends, strict=False)]
                for word in found:
                    if word not in known:
                        known[word] = coder.encode_ordinary(word.decode())
                ids = [known[word] for word in found]
                flat = np.array([x for y in ids for x in y], np.int64)
                rows.append((block, 0, own, _packed(uses, np.array([*map(len, ids)], np.int64), flat)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int32(), pa.binary()), strict=True)] if rows else [pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int32(), pa.binary())],
                names=["block", "kind", "bucket", "data"],
            )

    return encode


def _reassembler(tables: dict[str, tuple[np.ndarray, np.ndarray]]):
    """Texts of a block from its words' ids, which come first, with the ids looked up in each of ``tables``."""

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, words, table = None, [], None
        for batch in batches:
            for at in range(len(batch)):
                own, kind, data = (batch.column(k)[at].as_py() for k in (0, 1, 3))
                if own != block:
                    block, words, table = own, [], None
                if kind == 0:
                    words.append(_unpacked(data))
                    continue
                if table is None:
                    uses, sizes, flat = (np.concatenate([w[k] for w in words]) if words else np.empty(0, np.int64) for k in range(3))
                    flat, ends = gather(flat.astype(np.int32), np.r_[0, np.cumsum(sizes)], numbered_words(uses))
                    table, words = (flat, np.r_[0, ends]), []
                sequence, lengths, low, high = _unpacked(data)
                rows, ends = low | high << 32, np.r_[0, np.cumsum(lengths)]
                for first in range(0, len(rows), TEXTS_AT_ONCE):
                    bounds = ends[first : first + TEXTS_AT_ONCE + 1]
                    ids, till = gather(*table, sequence[bounds[0] : bounds[-1]])
                    till = np.r_[0, till][bounds - bounds[0]]
                    found = [pa.ListArray.from_arrays(till.astype(np.int32), ids), *(_looked_up(ids, till, x) for x in tables.values())]
                    yield pa.RecordBatch.from_arrays([pa.array(rows[first : first + TEXTS_AT_ONCE]), *found], names=["row", "ids", *tables])

    return reassemble


def encode_documents(
    docs: DataFrame, ranks: dict[bytes, int], buckets: int | None = None, decoded: bool = False, numbered: bool = False
) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``, as the tokenizer's own library would encode each text.

    ``decoded`` adds ``bytes``, the ids joined with the table of token bytes, and ``numbered`` adds ``id_text``,
    the decimal ids, each followed by a space.  Both are made as a text is put together, in the same
    Python process.  A null text is empty and has no ids; so has the row of a null doc_id its ids.  Repeated
    rows each have a result.  ``buckets`` are the parts into which distinct words are dealt.
    """
    spark = docs.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    missing = -(2**63)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(missing)).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = written(rows.mapInArrow(_blocks(buckets), _PART), "tokens")
    words = blocks.where("kind = 0").repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_encode(ranks), _PART)
    parts = words.union(blocks.where("kind = 1")).repartition("block").sortWithinPartitions("block", "kind", "bucket")
    tables = ({"bytes": token_bytes(ranks)} if decoded else {}) | ({"id_text": token_numbers(ranks)} if numbered else {})
    schema = ", ".join(["row long, ids array<int>", *(f"{name} binary" for name in tables)])
    tokens = parts.mapInArrow(_reassembler(tables), schema)
    return tokens.select(F.when(F.col("row") != missing, F.col("row")).alias("doc_id"), "ids", *tables)


def _joined(table: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(table), np.uint8), np.cumsum([0, *map(len, table)])


def token_bytes(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, and their bounds by id."""
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for data, rank in ranks.items():
        table[rank] = data
    return _joined(table)


def token_numbers(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The decimal ids, each followed by a space, and their bounds."""
    return _joined([b"%d " % k for k in range(max(ranks.values(), default=-1) + 1)])


def _looked_up(ids: np.ndarray, bounds: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    """For each text, whose ids lie between ``bounds``, the table's bytes of its ids."""
    data, ends = gather(*table, ids)
    offsets = np.r_[0, ends][bounds].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())])


def decode_documents(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Stored ``tokens`` (doc_id, ids) with ``bytes``, the ids joined with the table of token bytes."""
    table = token_bytes(ranks)
    names = [*tokens.columns, "bytes"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.slice(first, TEXTS_AT_ONCE)
                ids = batch.column(names.index("ids"))
                found = _looked_up(ids.flatten().to_numpy(), np.r_[0, np.cumsum(ids.value_lengths().to_numpy())], table)
                yield pa.RecordBatch.from_arrays([*batch.columns, found], names=names)

    return tokens.mapInArrow(look_up, StructType([*tokens.schema.fields, StructField("bytes", BinaryType())]))


def ranks_path(folder: str | None = None) -> str:
    """The ranks' file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)
