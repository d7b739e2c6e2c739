"""Repair of conversations whose turns are out of order, blank, repeated or cut off.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  The cheapest edits that lead there are found by a Viterbi search over what
the last turn so far was.  The survivors, one path for each such state, form a tree of back
pointers with reference counts.  As soon as all survivors share an ancestor, the edits up to
it are final and leave the tree, so memory holds only the stretch that is still open, however
long a conversation is.  Equal costs are settled by comparing the kinds of all open edits, which
each survivor keeps as a short string that sorts as they do.  A stretch stays open while later
turns can still change its edits, as in a long run of turns of one role.

Rows are dealt by conversation and sorted by Spark, which spills to disk; a conversation then
streams through one task, as the digest of its text has to be taken in order.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
ROLES = {"u": "user", "a": "assistant"}
START, SYSTEM, USER, ASSISTANT = range(4)
# By what came last: the role initials that may follow, and what then came last.
FOLLOW = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
LEGAL = ("su", "ua", "au")
# From any state, an insertion and a deletion are enough to follow any other state's future.
CATCH_UP = COST[INSERT] + COST[DELETE]
# Letters after which a survivor's path is shortened.
LONG_PATH = 64
SPACES = " \t\n\v\f\r"

REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)
EDITS = "conv_id long, place long, edit string, turn long, role string, text string"


class Edit:
    """A node of the tree: one edit after those of its parents."""

    __slots__ = ("kind", "parent", "place", "refs", "role", "text", "turn")

    def __init__(self, parent: Edit | None, kind: str, turn: int | None = None, role: str | None = None, text: str | None = None):
        self.parent, self.kind, self.turn, self.role, self.text = parent, kind, turn, role, text
        self.refs, self.place = 0, parent.place + 1 if parent else 0

    def hold(self) -> None:
        """Count one more reference; the first one also counts as the parent's."""
        node = self
        while node:
            node.refs += 1
            node = node.parent if node.refs == 1 else None

    def release(self) -> None:
        node = self
        while node:
            node.refs -= 1
            node = node.parent if node.refs == 0 else None


def shortened(paths: list[str]) -> list[str]:
    """Short strings that compare like ``paths``, whatever edits follow; only letters that tell them apart stay."""
    shared = len(os.path.commonprefix(paths))
    paths = [x[shared:] for x in paths]
    out = [x[:1] for x in paths]
    for letter in set(out) - {""}:
        same = [k for k, x in enumerate(paths) if x[:1] == letter]
        if len(same) > 1:
            for k, rest in zip(same, shortened([paths[k][1:] for k in same]), strict=True):
                out[k] += rest
    return out


class Repair:
    """The cheapest edits of one conversation, given turn by turn; ``emit`` gets each as soon as it is final.

    A survivor is its cost, the kinds of its open edits in short form, and its last edit.
    """

    def __init__(self, emit: Callable[[Edit], None]):
        self.emit = emit
        self.root = Edit(None, "")
        self.root.hold()
        self.survivors = {START: (0, "", self.root)}
        self._advance(dict(self.survivors))

    @staticmethod
    def _offer(found: dict[int, tuple[int, str, Edit]], state: int, cost: int, path: str, edit: Edit) -> None:
        old = found.get(state)
        if old is None or (cost, path) < old[:2]:
            found[state] = (cost, path, edit)

    def add(self, turn: int | None, role: str, text: str, deleted: bool, truncated: bool) -> None:
        """Take the next turn; ``deleted`` turns have to go."""
        found: dict[int, tuple[int, str, Edit]] = {}
        more = TRUNCATED_COST if truncated else 0
        for state, (cost, path, last) in self.survivors.items():
            self._offer(found, state, cost + COST[DELETE], path + DELETE, Edit(last, DELETE, turn))
            if deleted:
                continue
            for initial, then in FOLLOW[state].items():
                if initial == role[:1]:
                    self._offer(found, then, cost + COST[KEEP] + more, path + KEEP, Edit(last, KEEP, turn, role, text))
                elif initial in ROLES:
                    self._offer(found, then, cost + COST[REROLE] + more, path + REROLE, Edit(last, REROLE, turn, ROLES[initial], text))
        self._advance(found)

    def _advance(self, found: dict[int, tuple[int, str, Edit]]) -> None:
        """Try insertions, drop hopeless states, and emit what all survivors share."""
        for state in range(4):
            if state in found:
                cost, path, last = found[state]
                for initial, then in FOLLOW[state].items():
                    if initial in ROLES:
                        self._offer(found, then, cost + COST[INSERT], path + INSERT, Edit(last, INSERT, None, ROLES[initial], ""))
        least = min(cost for cost, _, _ in found.values())
        found = {state: x for state, x in found.items() if x[0] <= least + CATCH_UP}
        for _, _, last in found.values():
            last.hold()
        for _, _, last in self.survivors.values():
            last.release()
        if max(len(path) for _, path, _ in found.values()) > LONG_PATH:
            paths = shortened([path for _, path, _ in found.values()])
            found = {state: (x[0], path, x[2]) for (state, x), path in zip(found.items(), paths, strict=True)}
        self.survivors = found
        self._settle(next(iter(found.values()))[2])

    def _settle(self, last: Edit) -> None:
        if self.root.refs > 1:
            return
        path = []
        while last is not self.root:
            path.append(last)
            last = last.parent
        while path and self.root.refs == 1:
            self.root = path.pop()
            self.root.parent = None
            self.emit(self.root)

    def finish(self) -> int:
        """Emit the edits still open and return the cost of all."""
        cost, _, last = min((self.survivors[x] for x in COMPLETE if x in self.survivors), key=lambda x: x[:2])
        last.hold()
        for _, _, other in self.survivors.values():
            other.release()
        self._settle(last)
        return cost


class _Report:
    """Faults of one conversation and the outcome of its repair."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.repair = conv_id, Repair(self._take)
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = self.role = None
        self.kinds, self.digest, self.between = [], hashlib.sha256(), ""

    def _take(self, edit: Edit) -> None:
        self.kinds.append(edit.kind)
        if edit.kind != DELETE:
            self.digest.update(f"{self.between}{edit.role}:{edit.text}".encode())
            self.between = "\n"

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        if self.role is not None:
            self.illegal += self.role[:1] + role[:1] not in LEGAL
        self.role = role
        blank, truncated = faults(text)
        self.blank += blank
        self.duplicate += repeated and not blank
        truncated = truncated and not repeated
        self.truncated += truncated
        self.repair.add(turn, role, text, blank or repeated, truncated)

    def finish(self) -> tuple:
        cost = self.repair.finish()
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        counts = (gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost)
        return (self.conv_id, *counts, "".join(self.kinds), self.digest.hexdigest())


class _Rows:
    """Edits of one conversation as rows."""

    def __init__(self, conv_id: int | None, out: list[tuple]):
        self.repair = Repair(lambda e: out.append((conv_id, e.place, e.kind, e.turn, e.role, e.text)))

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        blank, truncated = faults(text)
        self.repair.add(turn, role, text, blank or repeated, truncated)

    def finish(self) -> None:
        self.repair.finish()


def faults(text: str) -> tuple[bool, bool]:
    """Whether a text is blank, and whether it stops before the end of a sentence."""
    text = text.rstrip(SPACES)
    return not text, bool(text) and text[-1] not in ".!?"


def _ordered(turns: DataFrame) -> DataFrame:
    """Whole conversations in order, with ``repeated`` turns marked; both sorts can spill."""
    space = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), space("role"), space("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = rows.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
    return marked.sortWithinPartitions("conv_id", "turn", "role", "text")


def _conversations(batches: Iterable[pa.RecordBatch], begin: Callable, end: Callable) -> Iterator[None]:
    """Feed every turn to its conversation's state; yields after each batch."""
    state, current = None, None
    for batch in batches:
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if state is None or conv_id != current:
                if state is not None:
                    end(state)
                state, current = begin(conv_id), conv_id
            state.add(*turn)
        yield
    if state is not None:
        end(state)
        yield


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names=names)


def _named(schema: str) -> tuple[list[pa.DataType], list[str]]:
    fields = [x.split() for x in schema.split(", ")]
    return [pa.int64() if kind == "long" else pa.string() for _, kind in fields], [name for name, _ in fields]


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    for _ in _conversations(batches, _Report, lambda state: out.append(state.finish())):
        yield _batch(out, *_named(REPORT))
        out.clear()


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    for _ in _conversations(batches, lambda conv_id: _Rows(conv_id, out), _Rows.finish):
        yield _batch(out, *_named(EDITS))
        out.clear()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation: conv_id, place, edit, turn, role and text.

    ``turns`` has conv_id, turn, role and text; other columns are not read.  Rows are taken by turn,
    nulls first, then by role and text.  A null role or text is one space, so such a text is blank
    and such a role has to change.  Turns without text, and those whose role and text came
    before, are deleted (``D``); others are kept (``K``), given another role (``R``) or deleted, and
    turns without text are inserted (``I``).  Role and text are those after the edit, null for
    deleted turns.  Rows without conv_id form one conversation.
    """
    return _ordered(turns).mapInArrow(_edits, EDITS)


def conversation_report(turns: DataFrame) -> DataFrame:
    """Faults and repair of each conversation that has rows, ordered as in ``repair_conversations``.

    ``gaps`` are turn numbers missing between the least and the greatest; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault; ``illegal`` counts neighbouring roles that may
    not follow each other.  ``cost`` and ``audit`` are those of the cheapest edits, of equal ones the
    least in alphabetical order; ``repaired_sha256`` digests the repaired turns as ``role:text`` lines.
    """
    return _ordered(turns).mapInArrow(_reports, REPORT)
