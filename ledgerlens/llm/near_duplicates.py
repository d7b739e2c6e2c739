"""Near-duplicate documents by b-bit MinHash, with every link confirmed on full shingle sets.

1. Each text becomes its set of distinct five-word shingles.  Texts with equal sets form a
   class, and only the class's least document goes on.
2. ``MINIMA`` minimum hashes of the set give band keys, of as many minima each as the threshold
   allows; of each minimum, only the two low bits are kept, packed into a 32-byte signature.
3. Documents that share a band key are candidates.  Counting equal bits estimates their
   similarity, corrected for chance agreement; pairs clearly below the threshold go.
   What is left joins documents into clusters.
4. Within each cluster the full sets are intersected, and exact links give the components.

Large buckets and clusters are cut into blocks that hold a few members in common.  What these
leave unlinked is compared with all blocks, so the work on a group of near copies grows with its size.
A task reports a spanning forest of its links, never all pairs.  A pair at the threshold shares no
band with a probability of ``MISSED`` at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import ROW_KEY, with_row_key
from ledgerlens.llm.graph import connected_components, merge_labels, written
from ledgerlens.llm.words import constants, grams_by_text, mix, portions, split_words, word_hashes

SHINGLE = 5
MINIMA = 128
MISSED = 1e-6
# Members of a block, for signatures and for full sets.
SIGNATURE_BLOCK = 4096
SET_BLOCK = 512
# Members that all blocks of a large group hold, on average.
IN_COMMON = 8

_U = np.uint64
_FACTORS, _MASKS = constants(MINIMA, 11), constants(MINIMA, 12)
FEATURES = "_id long, _digest long, n_shingles long, set_id binary, signature binary, bands array<long>"
LINKS = "u long, v long"


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingle set of every text, A-Z lower-cased, as one array and the texts' bounds in it."""
    words = split_words(column, lower=True)
    return grams_by_text(words, word_hashes(words), SHINGLE)


def minima(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The ``MINIMA`` minimum hashes of each set; an empty set has the greatest value throughout."""
    out = np.full((len(bounds) - 1, MINIMA), ~_U(0))
    some = np.flatnonzero(np.diff(bounds))
    # Sets are taken a few at a time, so that the permuted values stay in the processor's cache.
    for part in np.split(some, np.flatnonzero(np.diff(bounds[some] >> 14)) + 1) if len(some) else []:
        a, b = bounds[part[0]], bounds[part[-1] + 1]
        own, starts = shingles[a:b], bounds[part] - a
        for k in range(MINIMA):
            out[part, k] = np.minimum.reduceat((own ^ _MASKS[k]) * _FACTORS[k], starts)
    return out


def pack(least: np.ndarray) -> np.ndarray:
    """The two low bits of each (mixed) minimum, 32 to a 64-bit number."""
    bits = (mix(least) & _U(3)).reshape(len(least), MINIMA // 32, 32)
    return np.bitwise_or.reduce(bits << (_U(2) * np.arange(32, dtype=_U)), axis=2)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity by counting equal minima, less the quarter that two random bits agree on."""
    other = a ^ b
    differ = np.bitwise_count((other | other >> _U(1)) & _U(0x5555555555555555)).sum(axis=-1)
    return 1 - differ / MINIMA / 0.75


def band_shape(percent: int) -> tuple[int, int]:
    """Bands and minima per band: the longest bands that miss a pair at the threshold with ``MISSED`` at most."""
    missed = lambda rows: (1 - (percent / 100) ** rows) ** (MINIMA // rows)
    rows = max((n for n in range(1, MINIMA + 1) if missed(n) <= MISSED), default=1)
    return MINIMA // rows, rows


def least_estimate(percent: int) -> float:
    """The threshold less five deviations of the estimate of a pair that is just at it."""
    differ = 0.75 * (1 - percent / 100)
    return percent / 100 - 5 * (differ * (1 - differ) / MINIMA) ** 0.5 / 0.75


def _features(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    bands, rows = band_shape(percent)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 2):
            shingles, bounds = shingle_sets(batch.column(2))
            least = minima(shingles, bounds)
            keys = least[:, : bands * rows].reshape(-1, bands, rows)
            keys = mix((keys * constants(rows, 13)).sum(axis=2) + constants(bands, 14)).astype(np.int64)
            sets = [hashlib.blake2b(shingles[a:b].tobytes(), digest_size=16).digest() for a, b in pairwise(bounds)]
            columns = [
                batch.column(0), batch.column(1), pa.array(np.diff(bounds)), pa.array(sets, pa.binary()),
                pa.array([x.tobytes() for x in pack(least)], pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * bands, keys.ravel()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["_id", "_digest", "n_shingles", "set_id", "signature", "bands"])

    return find


def _linked(members: DataFrame, key: str, size: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (u, v) that join all members of each group of ``members`` which ``compare`` would link in any way.

    A group of up to ``size`` is one task.  A larger one is first compared in blocks, all of which also hold a few
    members in common.  That joins most of a group of near copies; only what stays outside its largest
    part is then compared with every block.
    """
    counts = written(members.groupBy(key).agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "groups")
    blocks = lambda n: F.ceil(n / size).cast("int")
    upto = lambda n: F.sequence(F.lit(0), n - 1)
    block = lambda n, seed: F.pmod(F.xxhash64("_id", F.lit(seed)), n).cast("int")
    n = blocks(F.col("members"))
    common = (n > 1) & (block(F.col("members"), 4) < IN_COMMON)
    tasks = F.transform(F.when(common, upto(n)).otherwise(F.array(block(n, 3))), lambda own: F.xxhash64(key, own))
    links = compare(members.join(counts, key).withColumn("task", F.explode(tasks)))
    crowded = counts.where(F.col("members") > size)
    if crowded.isEmpty():
        return links

    parts = connected_components(links).toDF("_id", "_part")
    labelled = members.join(crowded, key).join(parts, "_id", "left").withColumn("_part", F.coalesce("_part", "_id"))
    largest = labelled.groupBy(key, "members", "_part").agg(F.count(F.lit(1)).alias("_n")).groupBy(key, "members")
    largest = largest.agg(F.max(F.struct("_n", "_part")).alias("_largest")).where("members > _largest._n").drop("members")
    inner, outer = blocks(F.col("_largest._n")), blocks(F.col("members") - F.col("_largest._n"))
    own = block(outer, 5)
    across = lambda outside, inside: F.xxhash64(key, F.lit(1), outside, inside)
    outside = F.concat(
        F.transform(upto(inner), lambda other: across(own, other)),
        F.transform(F.filter(upto(outer), lambda x: x != own), lambda x: F.xxhash64(key, F.lit(2), F.least(own, x), F.greatest(own, x))),
    )
    inside = F.transform(upto(outer), lambda other: across(other, block(inner, 5)))
    tasks = F.when(F.col("_part") == F.col("_largest._part"), inside).otherwise(outside)
    rest = compare(labelled.join(largest, key).withColumn("task", F.explode(tasks)))
    return parts.toDF("u", "v").union(rest)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole task groups (column 0) of a sorted partition, several small ones at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        task = batch.column(0).to_numpy()
        last = int(np.searchsorted(task, task[-1]))
        if held and task[0] != held[-1].column(0)[-1].as_py():
            yield pa.Table.from_batches(held)
            held = []
        if task[0] != task[-1]:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _links(ids: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Each row that isn't first in its component, linked to the one that is."""
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[labels[linked]])], names=["u", "v"])


def _similar(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            task, ids = table["task"].to_numpy(), table["_id"].to_numpy()
            signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), _U).reshape(len(task), -1)
            starts = np.flatnonzero(np.r_[True, task[1:] != task[:-1]])
            sizes = np.diff(np.r_[starts, len(task)])
            labels = np.arange(len(task))
            # Small groups side by side: row i against row i + step of its group.
            end = np.repeat(np.where(sizes <= 64, starts + sizes, 0), sizes)
            rows = np.flatnonzero(end)
            step = 1
            while len(rows := rows[rows + step < end[rows]]):
                near = rows[estimate(signatures[rows], signatures[rows + step]) >= least]
                if len(near):
                    labels = merge_labels(labels, near, near + step)
                step += 1
            for a, n in zip(starts[sizes > 64], sizes[sizes > 64], strict=True):
                own, mine = np.arange(n), signatures[a : a + n]
                for i in range(n - 1):
                    others = np.flatnonzero(own[i + 1 :] != own[i]) + i + 1
                    near = others[estimate(mine[others], mine[i]) >= least]
                    if len(near):
                        joined = np.unique(np.r_[own[i], own[near]])
                        own[np.isin(own, joined)] = joined[0]
                labels[a : a + n] = own + a
            yield _links(ids, labels)

    return find


def exact_components(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Component labels of sets linked by 100 * intersection >= percent * union."""
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size)
    labels = np.arange(len(size))
    alive = size > 0
    # What only one set holds is in no intersection; a set with too much of it has no link.
    while True:
        use = alive[owner]
        _, column, count = np.unique(shingles[use], return_inverse=True, return_counts=True)
        shared = count[column] > 1
        common = np.bincount(owner[use][shared], minlength=len(size))
        still = alive & (100 * common >= percent * size)
        if np.array_equal(still, alive):
            break
        alive = still
    if not alive.any():
        return labels
    rows = np.flatnonzero(alive)
    place = np.cumsum(alive) - 1
    _, column = np.unique(column[shared], return_inverse=True)
    row = place[owner[use][shared]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    both = np.zeros((len(rows), len(rows)), np.float32)
    for first in range(0, int(column[-1]) + 1, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        held = np.zeros((len(rows), 4096), np.float32)
        held[row[a:b], column[a:b] - first] = 1
        both += held @ held.T
    both = both.astype(np.int64)
    union = size[rows][:, None] + size[rows][None, :] - both
    a, b = np.nonzero(np.triu(100 * both >= percent * union, 1))
    return merge_labels(labels, rows[a], rows[b]) if len(a) else labels


def _confirmed(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            task = table["task"].to_numpy()
            starts = np.flatnonzero(np.r_[True, task[1:] != task[:-1]])
            for a, b in pairwise([*starts.tolist(), len(task)]):
                group = table.slice(a, b - a)
                parts = [shingle_sets(x.column("text")) for x in portions(group.to_batches(), 2)]
                sizes = np.concatenate([np.diff(x[1]) for x in parts])
                labels = exact_components(np.concatenate([x[0] for x in parts]), np.cumsum(np.r_[0, sizes]), percent)
                yield _links(group["_id"].to_numpy(), labels)

    return find


def _by_task(rows: DataFrame) -> DataFrame:
    return rows.repartition("task").sortWithinPartitions("task")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Two documents are linked when 100 * intersection >= ``percent`` * union of their shingle
    sets.  ``component_id`` is the least doc_id that links lead to, and ``kept`` marks the
    document that has it.  A document without words is linked with nothing.  Rows that share
    a doc_id count as one document; a row without doc_id is linked with nothing and kept.
    """
    keyed = with_row_key(docs)
    features = written(keyed.select(*ROW_KEY, F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_features(percent), FEATURES), "shingles")
    linkable = features.where((F.col("n_shingles") > 0) & (F.col("_id") > -(2**63)))
    classes = linkable.groupBy("set_id").agg(F.min("_id").alias("_id"))
    first = linkable.join(classes, ["set_id", "_id"]).dropDuplicates(["set_id", "_id"])

    buckets = first.select("_id", "signature", F.explode("bands").alias("band"))
    similar = lambda dealt: _by_task(dealt.select("task", "_id", "signature")).mapInArrow(_similar(least_estimate(percent)), LINKS)
    clusters = connected_components(_linked(buckets, "band", SIGNATURE_BLOCK, similar))

    members = first.select(*ROW_KEY).join(clusters.withColumnRenamed("node", "_id"), "_id")
    # Only texts of clusters are shuffled again.
    texts = written(keyed.select(*ROW_KEY, "text").join(members.select(*ROW_KEY), ROW_KEY), "members")
    with_text = lambda dealt: texts.join(dealt.select(*ROW_KEY, "task"), ROW_KEY).select("task", "_id", "text")
    links = _linked(members, "component", SET_BLOCK, lambda dealt: _by_task(with_text(dealt)).mapInArrow(_confirmed(percent), LINKS))

    # Equal sets, and rows that share an id, link classes too.
    same = linkable.join(classes.withColumnRenamed("_id", "v"), "set_id").select(F.col("_id").alias("u"), "v")
    components = connected_components(links.union(same))
    found = features.join(components.withColumnRenamed("node", "_id"), "_id", "left")
    own = F.when(F.col("_id") > -(2**63), F.col("_id"))
    component = F.coalesce("component", own)
    return found.select(
        own.alias("doc_id"), "n_shingles", component.alias("component_id"), component.eqNullSafe(own).alias("kept")
    )
