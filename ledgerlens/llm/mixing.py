"""Mixing documents to target weights over a tree of groups, such as domain, language and source.

The token budget flows from the root down.  Siblings share their parent's budget by weight;
what a group cannot fill goes to its siblings first, and only what a whole subtree lacks
goes to the siblings of its ancestors.  A group may repeat its documents for several
epochs; each epoch has its own seeded order, and the last one takes the documents up to
the group's remaining tokens.  Everything is aggregation per group and one projection over
the documents, which are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import bounded_broadcast, stored

# Stands for all groups of a level that its weights don't name.
OTHERS = "*"
EVEN = {OTHERS: 1.0}
# Rows of one group that share a slot of its seeded order, on average.
ROWS_PER_SLOT = 1000
# Bits of the slot that one running total tells apart, so that a group has at most 1,024 sums to add up in order.
BITS_AT_ONCE = 10


def _path(levels: Sequence[str]) -> Column:
    """One never-null text for a node of the tree; a null level value is a group of its own."""
    return F.to_json(F.struct(*[F.col(x).cast("string").alias(x) for x in levels]))


def allocate(
    leaves: DataFrame, levels: Sequence[str], budget: float, weights: Mapping[str, Mapping[str, float]], temper: float
) -> DataFrame:
    """``leaves`` (levels, supply, capacity) with the ``target`` tokens of each.

    Siblings with capacities c and weights w receive min(c, level * w), the level being
    the one at which they use up their parent's budget or are all full.  In order of
    c / w, the level that would follow from filling all earlier siblings rises while
    siblings are full and falls afterwards, so its maximum is the answer.
    """
    parents = None
    for depth in range(1, len(levels) + 1):
        own = leaves.groupBy(
            _path(levels[: depth - 1]).alias("parent") if depth > 1 else F.lit("").alias("parent"),
            _path(levels[:depth]).alias("node"),
            F.col(levels[depth - 1]).cast("string").alias("value"),
        ).agg(F.sum("capacity").alias("capacity"), F.sum("supply").alias("supply"))
        given = weights.get(levels[depth - 1], {})
        weight = F.lit(float(given[OTHERS])) if OTHERS in given else F.pow("supply", F.lit(temper))
        for value, w in given.items():
            weight = F.when(F.col("value") == value, F.lit(float(w))).otherwise(weight)
        own = own.withColumn("weight", weight).where("weight > 0 AND capacity > 0")
        own = own.withColumn("total", F.lit(float(budget))) if parents is None else own.join(parents, "parent")
        order = Window.partitionBy("parent").orderBy(F.col("capacity") / F.col("weight"), "node")
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        level = (F.col("total") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
        own = own.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy("parent")))
        parents = own.select(
            F.col("node").alias("parent"),
            F.least(F.col("capacity"), F.greatest(F.lit(0.0), F.col("weight") * F.col("level"))).alias("total"),
        )
    return leaves.join(parents.select(F.col("parent").alias("leaf"), F.col("total").alias("target")), "leaf")


def _edge(slots: DataFrame, bits: int) -> DataFrame:
    """(_leaf, _slot, _before): the slot in which each group's tokens pass ``_rest``, and the tokens before it.

    ``slots`` holds ``n`` tokens for each slot, a number whose top bits of ``bits`` are settled
    first.  Only slots that share them are told apart by the next ones, so no group is summed up in one task.
    """
    so_far = Window.partitionBy("_leaf").orderBy("_part")
    edge = None
    for known in [*range(BITS_AT_ONCE, bits, BITS_AT_ONCE), bits]:
        own = slots.withColumn("_before", F.lit(0))
        if edge is not None:
            own = slots.withColumn("_above", F.shiftright("_slot", above)).join(edge, ["_leaf", "_above"])
        parts = own.withColumn("_part", F.shiftright("_slot", bits - known)).groupBy("_leaf", "_part", "_rest", "_before")
        parts = parts.agg(F.sum("n").alias("n")).withColumn("_upto", F.col("_before") + F.sum("n").over(so_far))
        first = F.min_by(F.struct("_part", (F.col("_upto") - F.col("n")).alias("_before")), "_part")
        found = parts.where("_upto > _rest").groupBy("_leaf").agg(first.alias("first"))
        above = bits - known
        edge = bounded_broadcast(found.select("_leaf", F.col("first._part").alias("_above"), F.col("first._before").alias("_before")))
    return edge.withColumnRenamed("_above", "_slot")


def mix_sources(
    docs: DataFrame,
    levels: Sequence[str] = ("domain", "lang", "source"),
    weights: Mapping[str, Mapping[str, float]] | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 4,
    temper: float = 0.7,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``mix_tokens`` and ``mix_copies``, how often each document is taken.

    ``weights`` maps a level to the weights of its values, with that of all others under
    ``OTHERS``; without it, they weigh their supply to the power ``temper``.  The budget is ``budget_share`` of all tokens.  ``tokens``
    defaults to a quarter of the text's bytes, at least 1 (null texts too).  Rows equal in
    id and text are taken together or not at all.  An empty table gives an empty result.
    """
    tokens = tokens if tokens is not None else F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / 4)
    measured = docs.withColumns(
        {"mix_tokens": F.greatest(F.lit(1), F.coalesce(tokens, F.lit(1))).cast("long"), "_leaf": _path(levels)}
    )
    draw = lambda epoch: F.xxhash64(F.col("doc_id"), F.length("text"), F.lit(seed), epoch)
    leaves = stored(
        measured.groupBy("_leaf", *levels)
        .agg(F.sum("mix_tokens").cast("double").alias("supply"), F.count(F.lit(1)).alias("rows"))
        .withColumnRenamed("_leaf", "leaf")
        .withColumn("capacity", F.col("supply") * max_epochs)
    )
    total, most = leaves.agg(F.sum("supply"), F.max("rows")).first()
    plan = allocate(leaves, levels, (total or 0.0) * budget_share, weights or {}, temper).select(
        F.col("leaf").alias("_leaf"),
        F.floor(F.col("target") / F.col("supply") + F.lit(1e-9)).cast("int").alias("_epochs"),
        (F.col("target") - F.floor(F.col("target") / F.col("supply") + F.lit(1e-9)) * F.col("supply")).alias("_rest"),
    )
    plan = bounded_broadcast(plan)

    # The last epoch's cut, narrowed first to a slot of the seeded order and then to a document.
    bits = max(1, ((most or 1) // ROWS_PER_SLOT).bit_length())
    drawn = measured.select("_leaf", "mix_tokens", "doc_id", F.col("text")).join(plan, "_leaf").select(
        "_leaf", "mix_tokens", "_rest", draw(F.col("_epochs")).alias("_draw")
    )
    slotted = drawn.withColumn("_slot", F.shiftright("_draw", 64 - bits))
    slots = stored(slotted.groupBy("_leaf", "_slot", "_rest").agg(F.sum("mix_tokens").alias("n")))
    edge = _edge(slots, bits)
    inside = slotted.join(edge, ["_leaf", "_slot"]).withColumn(
        "_upto", F.col("_before") + F.sum("mix_tokens").over(Window.partitionBy("_leaf").orderBy("_draw"))
    )
    # A document on the edge is in when at least half of it fits.
    last_in = F.max(F.when(F.col("_upto") - F.col("mix_tokens") / 2 <= F.col("_rest"), F.col("_draw")))
    cuts = inside.groupBy("_leaf", "_slot").agg(last_in.alias("_cut"))
    cuts = bounded_broadcast(plan.select("_leaf", "_epochs").join(cuts, "_leaf", "left"))
    own = draw(F.col("_epochs"))
    slot = F.shiftright(own, 64 - bits)
    taken = F.col("_slot").isNull() | (slot < F.col("_slot")) | ((slot == F.col("_slot")) & (own <= F.coalesce("_cut", F.lit(-(2**63)))))
    last = taken & (F.col("_epochs") < max_epochs)
    return (
        measured.join(cuts, "_leaf")
        .withColumn("mix_copies", F.col("_epochs") + last.cast("int"))
        .where("mix_copies > 0")
        .drop("_leaf", "_epochs", "_slot", "_cut")
    )
