"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

1. Each text is encoded by both tokenizers.  An interval of tokens is cut at an end that both have
   near its middle, found by bisection, and both halves are cut again; an interval without a
   common end is a group.  All intervals of some texts are cut side by side.
2. Every A token of a group is linked with every B token of it.  A block of texts becomes its distinct
   groups and the sequence of their numbers, and lists its linked id pairs with the number of
   texts that have them, so the corpus-wide counts shuffle one row per block and pair.
3. The counts go back to the blocks, which rate each distinct group once and add up the texts.

Vocabularies have a fixed size and are read on the driver.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.byte_bpe import PATTERN, _packed, _unpacked, gather
from ledgerlens.llm.graph import written
from ledgerlens.llm.words import mix, portions

# Bytes of text in a block.
BLOCK = 1 << 20
_BLOCKS = "block long, doc_id array<long>, tokens binary, pairs array<struct<a:int,b:int,texts:long>>"
RATED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE tokenizer from the JSON text of its file; ids have to follow the order of the merges."""

    def __init__(self, model: bytes):
        content = json.loads(model)
        letters = byte_letters()
        special = {x["id"] for x in content["added_tokens"]}
        tokens = {k: bytes(map(letters.__getitem__, x)) for x, k in content["model"]["vocab"].items() if k not in special}
        self.bytes = [tokens.get(k, b"") for k in range(max(tokens) + 1)]
        self.coder = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks={x: k for k, x in tokens.items()}, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self.coder.encode_ordinary(" " + text)


class PieceTokens:
    """A sentence-piece tokenizer, which puts a space before the text itself."""

    def __init__(self, model: bytes):
        self.coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.coder.id_to_piece(k) for k in range(len(self.coder))]
        self.bytes = [bytes([int(x[3:5], 16)]) if self.coder.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(pieces)]

    def encode(self, text: str) -> list[int]:
        return self.coder.encode(text)


@functools.cache
def _tokenizers(a: bytes, b: bytes) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(a), PieceTokens(b)


def common_ends(a: np.ndarray, b: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Indexes of the ends in ``a`` that ``b`` has too, for texts whose ends lie between ``bounds`` in ``a``.

    Ends are ascending byte offsets, and the last one of each text is common to both.
    """
    low, high = bounds[:-1], bounds[1:] - 1
    found = [high[low <= high]]
    low, high = low[low < high], high[low < high]
    tries = np.zeros(len(low), np.int64)
    while len(low):
        # The middle, then the ends next to it on either side, farther and farther out.
        at = (low + high) // 2 + np.where(tries % 2, (tries + 1) // 2, -(tries // 2))
        inside = (low <= at) & (at < high)
        at = np.where(inside, at, low)
        common = inside & (b[np.searchsorted(b, a[at])] == a[at])
        found.append(at[common])
        rest = ~common & (tries <= high - low)
        low, high, tries = (
            np.concatenate([low[common], at[common] + 1, low[rest]]),
            np.concatenate([at[common], high[common], high[rest]]),
            np.concatenate([np.zeros(2 * common.sum(), np.int64), tries[rest] + 1]),
        )
        some = low < high
        low, high, tries = low[some], high[some], tries[some]
    return np.sort(np.concatenate(found))


@dataclass
class Groups:
    """The groups of a block of texts: the ids of all A tokens and all B tokens, and how many each group has.

    ``sequence`` holds the groups' numbers in the order of the texts, each of which has ``by_text`` of them.
    """

    a: np.ndarray
    a_sizes: np.ndarray
    b: np.ndarray
    b_sizes: np.ndarray
    sequence: np.ndarray
    by_text: np.ndarray


def totals(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of as many ``values`` as each of the ``sizes`` says, one after another."""
    so_far, ends = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)]), np.cumsum(sizes)
    return so_far[ends] - so_far[ends - sizes]


def align_texts(texts: list[str], coders: tuple[ByteTokens, PieceTokens]) -> Groups:
    """The groups of several texts.  Texts that a tokenizer doesn't give back have none."""
    found = []
    for text in texts:
        pair = [coder.encode(text) if text else [] for coder in coders]
        want = (" " + text).encode()
        whole = all(b"".join(map(coder.bytes.__getitem__, ids)) == want for coder, ids in zip(coders, pair, strict=True))
        found.append(pair if whole else [[], []])
    ids = [np.array([k for pair in found for k in pair[side]], np.int64) for side in (0, 1)]
    bounds = np.cumsum([0, *(len(pair[0]) for pair in found)])
    ends = [np.cumsum(np.array([*map(len, coder.bytes)])[own]) for coder, own in zip(coders, ids, strict=True)]
    cut = common_ends(*ends, bounds)
    sizes = [np.diff(np.r_[-1, at]) for at in (cut, np.searchsorted(ends[1], ends[0][cut]))]
    return Groups(ids[0], sizes[0], ids[1], sizes[1], np.arange(len(cut)), np.diff(np.searchsorted(cut, bounds)))


def distinct_groups(parts: list[Groups]) -> Groups:
    """Groups of several parts in one, each distinct one once, the most frequent first."""
    a, a_sizes, b, b_sizes, _, by_text = (np.concatenate([getattr(p, x.name) for p in parts]) for x in fields(Groups))
    digest = np.zeros(len(a_sizes), np.uint64)
    for side, (ids, sizes) in enumerate(((a, a_sizes), (b, b_sizes))):
        place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        digest += totals(mix((ids << 32 | 2 * place + side + 1).astype(np.uint64)), sizes)
    _, first, sequence, uses = np.unique(digest, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-uses, kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    first = first[order]
    own = [gather(ids, np.r_[0, np.cumsum(sizes)], first)[0] for ids, sizes in ((a, a_sizes), (b, b_sizes))]
    return Groups(own[0], a_sizes[first], own[1], b_sizes[first], number[sequence], by_text)


def linked_pairs(groups: Groups) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The linked ids of each group: how many distinct pairs it has, the pairs (a << 32 | b), and how often each is linked."""
    sides = []
    for ids, sizes in ((groups.a, groups.a_sizes), (groups.b, groups.b_sizes)):
        # Equal tokens of a group are taken together, so that a long group stays small.
        key, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) << 32 | ids, return_counts=True)
        sides.append((key >> 32, key & 0xFFFFFFFF, times))
    (group, left, times), (others, right, more) = sides
    first, last = np.searchsorted(others, group), np.searchsorted(others, group, side="right")
    index = np.repeat(np.arange(len(group)), last - first)
    partner = np.arange(len(index)) - np.repeat(np.cumsum(last - first) - last, last - first)
    sizes = np.bincount(group[index], minlength=len(groups.a_sizes))
    return sizes, left[index] << 32 | right[partner], times[index] * more[partner]


def texts_by_pair(groups: Groups) -> tuple[np.ndarray, np.ndarray]:
    """The distinct linked pairs of a block, and how many texts have each."""
    sizes, pairs, _ = linked_pairs(groups)
    pairs, number = np.unique(pairs, return_inverse=True)
    text = np.repeat(np.arange(len(groups.by_text)), groups.by_text)
    text, used = np.divmod(np.unique(text * len(sizes) + groups.sequence), max(len(sizes), 1))
    found, ends = gather(number, np.r_[0, np.cumsum(sizes)], used)
    once = np.unique(np.repeat(text, np.diff(np.r_[0, ends])) * len(pairs) + found)
    return pairs, np.bincount(once % max(len(pairs), 1), minlength=len(pairs))


def group_texts(groups: Groups) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
    a, b = ([*map(str, x.tolist())] for x in (groups.a, groups.b))
    ends = np.cumsum(groups.a_sizes).tolist(), np.cumsum(groups.b_sizes).tolist()
    starts = [0, *ends[0]], [0, *ends[1]]
    own = [f"{','.join(a[i:j])}|{','.join(b[k:m])}".encode() for i, j, k, m in zip(starts[0], ends[0], starts[1], ends[1], strict=False)]
    # Each group with a semicolon, and without one for the end of a text.
    table = [x for text in own for x in (text + b";", text)]
    index = 2 * groups.sequence
    index[np.cumsum(groups.by_text)[groups.by_text > 0] - 1] += 1
    data, ends = gather(np.frombuffer(b"".join(table), np.uint8), np.cumsum([0, *map(len, table)]), index)
    offsets = np.r_[0, ends][np.r_[0, np.cumsum(groups.by_text)]].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())])


def _encoder(a: bytes, b: bytes):
    """Blocks of texts, with their groups and linked pairs."""

    def flush(ids: list[int | None], parts: list[Groups], block: int) -> pa.RecordBatch:
        groups = distinct_groups(parts)
        pairs, texts = texts_by_pair(groups)
        columns = [pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(texts)]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([block], pa.int64()),
                pa.array([ids], pa.list_(pa.int64())),
                pa.array([_packed(*(getattr(groups, x.name) for x in fields(Groups)))], pa.binary()),
                pa.ListArray.from_arrays(np.array([0, len(pairs)], np.int32), pa.StructArray.from_arrays(columns, ["a", "b", "texts"])),
            ],
            names=["block", "doc_id", "tokens", "pairs"],
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.SeedSequence()
        new = lambda: int(draw.spawn(1)[0].generate_state(1, np.uint64)[0] >> np.uint64(1))
        ids, parts, size = [], [], 0
        # Few texts at a time, so that their ends stay in the processor's cache.
        for batch in portions(batches, 1, BLOCK // 8):
            ids += batch.column(0).to_pylist()
            parts.append(align_texts(batch.column(1).to_pylist(), _tokenizers(a, b)))
            size += batch.column(1).nbytes
            if size >= BLOCK:
                yield flush(ids, parts, new())
                ids, parts, size = [], [], 0
        if ids:
            yield flush(ids, parts, new())

    return encode


def _rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text of each block, with its links rated by the corpus-wide counts of their pairs."""
    for batch in batches:
        for row in range(len(batch)):
            doc_ids, tokens, counts = (batch.column(k)[row] for k in range(3))
            groups = Groups(*_unpacked(tokens.as_py()))
            sizes, pairs, times = linked_pairs(groups)
            known = counts.values.flatten() if counts.is_valid else [np.empty(0, np.int64)] * 4
            a, b, texts, best = (np.asarray(x).astype(np.int64) for x in known)
            order = np.argsort(a << 32 | b)
            at = order[np.searchsorted(a << 32 | b, pairs, sorter=order)]
            by_group = (
                groups.a_sizes, groups.b_sizes, np.ones_like(groups.a_sizes), groups.a_sizes * groups.b_sizes,
                totals(times * best[at], sizes), totals(times * texts[at], sizes),
            )
            columns = [doc_ids.values, *(pa.array(totals(x[groups.sequence], groups.by_text)) for x in by_group), group_texts(groups)]
            yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in RATED.split(", ")])


def align_tokenizers(docs: DataFrame, byte_model: bytes, piece_model: bytes) -> DataFrame:
    """Groups and links of the tokens of every row of ``docs`` (doc_id, text) in two tokenizers, A and B.

    ``byte_model`` is the JSON file of a byte-level BPE tokenizer (A) and ``piece_model`` that of a
    sentence-piece tokenizer (B).  Both encode a space and the text; special tokens in a text are
    plain text.  Per row: doc_id, the numbers of tokens (n_a, n_b), groups and links (pairs of an A
    and a B token of one group), n_best links whose id pair occurs in as many documents as any
    pair of their A id, count_sum, the sum of those document counts over all links, and the groups
    as text.  Null and empty texts, and those that a tokenizer doesn't give back byte by byte,
    have no tokens.  Repeated rows count as documents of their own; other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = written(rows.mapInArrow(_encoder(byte_model, piece_model), _BLOCKS), "aligned")
    pairs = blocks.select("block", F.inline("pairs"))
    counts = pairs.groupBy("a", "b").agg(F.sum("texts").alias("texts"))
    # One row per id of A's vocabulary at most.
    most = F.broadcast(counts.groupBy("a").agg(F.max("texts").alias("most")))
    rated = counts.join(most, "a").select("a", "b", "texts", (F.col("texts") == F.col("most")).cast("int").alias("best"))
    by_block = pairs.select("block", "a", "b").join(rated, ["a", "b"]).groupBy("block")
    found = by_block.agg(F.collect_list(F.struct("a", "b", "texts", "best")).alias("counts"))
    return blocks.select("block", "doc_id", "tokens").join(found, "block", "left").select("doc_id", "tokens", "counts").mapInArrow(_rate, RATED)
