"""Which trigrams a text must hold for a regular expression to match it.

A query is a trigram, ``("and", parts)``, ``("or", parts)`` or ``None`` where the
expression has no mandatory trigram.  Trigrams are lower case, to be looked up in
lower-cased text, so one index serves expressions with and without regard to case.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser as parser

# Alternatives followed side by side before a literal run is closed.
MAX_STRINGS = 16


def _join(kind: str, parts: list):
    """``parts`` under one and/or; None means "any text" and absorbs an or, but not an and."""
    if kind == "or" and None in parts:
        return None
    parts = list(dict.fromkeys(x for x in parts if x is not None))
    return None if not parts else parts[0] if len(parts) == 1 else (kind, tuple(parts))


def _trigrams(strings: set[str]):
    return _join("or", [_join("and", [s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def _strings(item) -> set[str] | None:
    """All strings that a short piece of an expression can match, if they are few."""
    kind, value = item
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _sequence_strings(value[-1])
    if kind is op.BRANCH:
        options = [_sequence_strings(x) for x in value[1]]
        return None if None in options else set().union(*options)
    if kind is op.MAX_REPEAT and value[1] == 1:
        inner = _sequence_strings(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _sequence_strings(items) -> set[str] | None:
    found = {""}
    for item in items:
        more = _strings(item)
        if more is None or len(found) * len(more) > MAX_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def _query(items):
    parts, run = [], {""}
    for item in items:
        more = _strings(item)
        if more is not None and len(run) * len(more) <= MAX_STRINGS:
            run = {a + b for a in run for b in more}
            continue
        parts.append(_trigrams(run))
        run = more if more is not None and len(more) <= MAX_STRINGS else {""}
        kind, value = item
        if more is None and kind is op.SUBPATTERN:
            parts.append(_query(value[-1]))
        elif more is None and kind is op.BRANCH:
            parts.append(_join("or", [_query(x) for x in value[1]]))
        elif more is None and kind is op.MAX_REPEAT and value[0] > 0:
            parts.append(_query(value[2]))
    return _join("and", [*parts, _trigrams(run)])


def trigram_query(pattern: str):
    """The Boolean trigram query that every text matching ``pattern`` satisfies."""
    return _query(parser.parse(pattern))


def trigrams_of(query) -> set[str]:
    if query is None:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(trigrams_of, query[1]))
