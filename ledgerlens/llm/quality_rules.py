"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

Each measure is a built-in Spark expression over the whole text, each rule one row of
``RULES`` (measure, least, greatest), and ``compile_rules`` turns the table into a single
boolean column, so the whole filter is one projection without shuffle or user function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import let

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "as", "be", "by", "on", "are", "this",
    "der", "die", "das", "und", "ist", "von", "zu", "den", "mit", "ein", "eine", "nicht", "für", "auf", "im",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "en", "du", "que", "qui", "dans", "pour", "pas", "sur",
    "el", "los", "las", "y", "una", "es", "por", "con", "no", "se", "del", "al", "para",
)

# (measure, least allowed, greatest allowed); None leaves a side open.
Rule = tuple[str, float | None, float | None]
RULES: tuple[Rule, ...] = (
    ("mean_word_chars", 2.0, 15.0),
    ("symbol_ratio", None, 0.10),
    ("stop_word_ratio", 0.02, None),
    ("dup_line_ratio", None, 0.30),
)


MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "mean_word_chars", "symbol_ratio", "stop_word_ratio", "dup_line_ratio",
)


def _repeat_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur at least twice in the text.

    Only texts with a repeated window hash sort their (hash, position) pairs; equal
    neighbours there give the repeated positions, and each covers the words up to the
    next one, ``WINDOW`` at most.
    """
    none = F.lit(0).cast("long")
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
    )

    def repeated_at(pairs: Column) -> Column:
        same = lambda x, i: (F.get(pairs, i - 1)["h"] == x["h"]) | (F.get(pairs, i + 1)["h"] == x["h"])
        return F.sort_array(F.transform(F.filter(pairs, same), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        until_next = lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))
        return F.aggregate(F.transform(at, until_next), none, lambda total, x: total + x)

    def count(h: Column) -> Column:
        order = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), let(let(order, repeated_at), covered)).otherwise(none)

    return F.when(F.size(words) > WINDOW, let(hashes, count)).otherwise(none)


def measures(text: Column) -> Column:
    """A struct of every measure of ``text``; a null counts as empty, with all measures 0."""
    text = F.coalesce(text, F.lit(""))
    ratio = lambda a, b: F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != "")

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("own"))).alias("lines"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
            _repeat_words(words).alias("n_repeat_words"),
        )

    def with_ratios(m: Column) -> Column:
        again = m["lines"]["all"] - m["lines"]["own"]
        return F.struct(
            *[m[x].alias(x) for x in ("n_words", "word_chars", "n_symbols", "n_repeat_words")],
            again.cast("long").alias("n_dup_lines"),
            ratio(m["word_chars"], m["n_words"]).alias("mean_word_chars"),
            ratio(m["n_symbols"], m["word_chars"]).alias("symbol_ratio"),
            ratio(m["n_stop_words"], m["n_words"]).alias("stop_word_ratio"),
            ratio(again, m["lines"]["all"]).alias("dup_line_ratio"),
        )

    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+", -1))
    return let(let(words, of_words), with_ratios)


def compile_rules(measured: Column, rules: Sequence[Rule] = RULES) -> Column:
    """One boolean column that is true when every measure lies within its limits."""
    passed = F.lit(True)
    for measure, least, greatest in rules:
        if least is not None:
            passed = passed & (measured[measure] >= least)
        if greatest is not None:
            passed = passed & (measured[measure] <= greatest)
    return passed


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_words: int = 10, max_repeat_percent: int = 20
) -> DataFrame:
    """``docs`` with a struct ``quality_rules``: every measure, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts of fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` percent of their words in repeated windows; such texts are
    never kept.  Null and empty texts fail.  The verdict is part of the same expression
    as the measures, so a filter on it costs no more than the measures themselves.
    """

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
        return F.struct(
            *[m[x].alias(x) for x in MEASURES], failed.alias("base_failed"), (~failed & compile_rules(m, rules)).alias("kept")
        )

    return docs.withColumn("quality_rules", let(measures(F.col("text")), verdict))
