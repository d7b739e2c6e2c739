"""Secrets in whole texts, found through an inverted index of trigrams.

Each rule's regular expression is turned into a Boolean query over the trigrams a match
must hold.  The index keeps one posting per text for each trigram that some rule asks
for; intersecting the postings leaves the texts a rule can match, and only these are
verified with the expression.  Rules without mandatory trigrams scan every text.
All steps are built-in Spark expressions and joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import ROW_KEY, let, running, with_row_key
from ledgerlens.llm.trigram_query import trigram_query, trigrams_of

SPAN = "struct<start:int,order:int,kind:string,end:int>"
# Code points of a portion of a text that is read by position.
PORTION = 1024


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# A shorter run of the last two patterns can hold no later match, so the length is part of them.
BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# A private key runs from its BEGIN line to its END line.  Where the next such line is no END of a
# key, or none follows, it runs to the end of its base64 lines, which may be quoted, escaped or
# joined by spaces and may have header fields of any length before them.  Loops over lines are possessive, as
# others take stack for each turn.
_BETWEEN = r"""(?:[\s"'>#*+,;|/]|\\[nrt])*+"""
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:"
    r"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:{_BETWEEN}[A-Za-z0-9+/=]{{16,}}+|(?:(?!-----|[A-Za-z0-9+/=]{{40}})[\s\S])*+[A-Za-z0-9+/=]{{40,}}+)"
    rf"(?:{_BETWEEN}[A-Za-z0-9+/=]{{16,}}+)*+"
    rf"""(?:{_BETWEEN}[A-Za-z0-9+/=]++(?:(?<==)|(?=[ \t]*(?:[\r\n"'\\]|$)))){{0,2}}+"""
    r")?"
)
MORE_RULES = (
    Rule("private_key", _PRIVATE_KEY),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Postings (trigram, row key) of ``docs`` for the given trigrams."""
    lowered = F.lower(F.coalesce(F.col("text"), F.lit("")))
    found = let(lowered, lambda t: F.filter(F.array(*map(F.lit, trigrams)), lambda x: F.contains(t, x)))
    return with_row_key(docs).select(*ROW_KEY, F.explode(found).alias("trigram"))


def _holds(query, found: Column) -> Column:
    if isinstance(query, str):
        return F.array_contains(found, query)
    parts = [_holds(x, found) for x in query[1]]
    out = parts[0]
    for part in parts[1:]:
        out = (out & part) if query[0] == "and" else (out | part)
    return out


def candidates(index: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per row key, the kinds of the rules whose trigram query its postings satisfy."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    kinds = [F.when(_holds(q, F.col("found")), F.lit(k)) for k, q in queries.items() if q is not None]
    return (
        index.groupBy(*ROW_KEY)
        .agg(F.collect_set("trigram").alias("found"))
        .select(*ROW_KEY, F.array_compact(F.array(*kinds)).alias("_kinds"))
        .where(F.size("_kinds") > 0)
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches as structs (start, order, kind, end) in code points.

    The text between matches and the matches themselves alternate, so their lengths add
    up to the positions.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    pieces = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"), matches.alias("match"), judged.alias("judged")
    )

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["before"])
        end = begin + F.length(x["match"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        more = F.when(F.length(x["judged"]) >= rule.least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(F.coalesce(end, begin).alias("at"), more.alias("found"))

    return running(pieces, SPAN, step)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``docs`` with ``secrets``: every match as (start, order, kind, end), by start and rule order.

    Positions are code points, the end is exclusive.  A null text is empty and has none.
    Repeated rows each get the same answer; existing columns stay, save one named ``secrets``.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted(set().union(*map(trigrams_of, queries.values())))
    none = F.array().cast(f"array<{SPAN}>")
    keyed = with_row_key(docs)
    if trigrams:
        keyed = keyed.join(candidates(trigram_index(docs, trigrams), rules), ROW_KEY, "left")
    text = F.coalesce(F.col("text"), F.lit(""))
    found = []
    for order, rule in enumerate(rules):
        may_match = F.lit(True) if queries[rule.kind] is None else F.array_contains("_kinds", rule.kind)
        found.append(F.when(may_match & F.rlike(text, F.lit(rule.pattern)), _spans(text, rule, order)).otherwise(none))
    return keyed.withColumn("secrets", F.sort_array(F.concat(*found))).drop(*ROW_KEY, "_kinds")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping matches share one mask.

    A null text stays null.
    """

    def step(state: Column, s: Column) -> Column:
        gap = F.array(F.struct(state["at"].alias("begin"), s["start"].alias("end")))
        more = F.when(s["start"] < state["at"], state["found"]).otherwise(F.concat(state["found"], gap))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), more.alias("found"))

    def masked(portions: Column) -> Column:
        # Finding a position means reading all text before it, so only the portions that hold it are read.
        def between(begin: Column, end: Column) -> Column:
            first = F.floor(begin / PORTION).cast("int")
            held = F.slice(portions, first + 1, F.floor(end / PORTION).cast("int") - first + 1)
            return F.substring(F.array_join(held, ""), begin % PORTION + 1, end - begin)

        gaps = running(F.col("secrets"), "struct<begin:int,end:int>", step)
        kept = F.transform(gaps, lambda gap: F.concat(between(gap["begin"], gap["end"]), F.lit(mask)))
        last = F.array_max(F.transform("secrets", lambda s: s["end"]))
        return F.concat(F.array_join(kept, ""), between(last, F.length("text")))

    portions = F.regexp_extract_all("text", F.lit(rf"(?s).{{1,{PORTION}}}"), F.lit(0))
    found = find_secrets(docs, rules)
    return found.withColumn("text", F.when(F.size("secrets") > 0, let(portions, masked)).otherwise(F.col("text"))).select(*docs.columns)
