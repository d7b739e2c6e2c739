"""Language of web pages by fusing evidence: text, declared markup language and address.

The text's likelihood under each language comes from counts of byte trigrams over labelled
documents.  How far a declared language can be trusted, and which languages a host usually
has, is learned from the pages themselves by grouped aggregation; host priors lean on
their domain, its suffix and the whole table where a host has few pages.  Bayes' rule
multiplies the parts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ledgerlens.llm.words import LOWER, portions, text_bytes
from ledgerlens.session import stored

SLOTS = 1 << 16
# Neighbouring trigrams depend on each other: a text weighs as at most so many independent ones.
MOST_EVIDENCE = 40
FOUND = ("host", "declared", "text_lang", "lang", "confidence")
UNDETERMINED = "und"
# Pages of its parent's average that a host, domain or suffix starts from.
PRIOR_PAGES = 4.0


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each byte trigram, and the number of the text it lies in."""
    raw, offsets = text_bytes(column)
    low = LOWER[raw].astype(np.int64)
    slots = ((low[:-2] * 961 + low[1:-1]) * 961 + low[2:]) * 0x9E3779B1 >> 7 & (SLOTS - 1)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = owner[:-2] == owner[2:]
    return slots[inside], owner[:-2][inside]


@dataclass
class TextModel:
    """``table[slot, k]``: log probability of a trigram in language ``languages[k]``."""

    languages: list[str]
    table: np.ndarray


def fit_text_model(docs: DataFrame, languages: Sequence[str] | None = None) -> TextModel:
    """Trigram counts per language over all ``docs`` that have a ``lang``.

    The model has one column for each of ``languages``, by default all that occur.  Without any,
    every text is in the undetermined language, ``und``.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    names = sorted(languages or [r[0] for r in known.select("lang").distinct().collect()] or [UNDETERMINED])
    index = {x: k for k, x in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS * len(names), np.int64)
        for batch in portions(batches, 1):
            lang = np.array([index.get(x, -1) for x in batch.column(0).to_pylist()], np.int64)
            slots, owner = _trigrams(batch.column(1))
            of = lang[owner] if len(owner) else owner
            total += np.bincount((slots * len(names) + of)[of >= 0], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["cell", "n"])

    counts = np.zeros(SLOTS * len(names))
    for cell, n in known.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = n  # at most SLOTS cells for each language
    counts = counts.reshape(SLOTS, len(names)) + 0.1
    return TextModel(names, np.log(counts / counts.sum(axis=0)))


def _page_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """``page`` (the row's own columns), ``host``, ``domain``, ``suffix``, ``declared`` and ``text``,
    the languages' posterior by text alone."""
    html = F.coalesce("html", F.lit(""))
    visible = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[#\w]+;", " ")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    own = [name for name in pages.columns if name not in ("html", *FOUND)]
    rows = pages.select(
        F.struct(*own).alias("page") if own else F.struct(F.lit(1)).alias("page"),
        host.alias("host"),
        F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]{2,3})""", 1)).alias("declared"),
        visible.alias("visible"),
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 3):
            slots, owner = _trigrams(batch.column(3))
            n = np.bincount(owner, minlength=len(batch))
            weight = np.minimum(1, MOST_EVIDENCE / np.maximum(n, 1))
            logs = np.stack([np.bincount(owner, t[slots], len(batch)) for t in model.table.T], 1) * weight[:, None]
            p = np.exp(logs - logs.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(list(p), pa.list_(pa.float64()))], names=["page", "host", "declared", "text"]
            )

    schema = rows.select("page", "host", "declared").schema.add("text", ArrayType(DoubleType()))
    return rows.mapInArrow(score, schema).withColumns(
        {"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)}
    )


def _sums(k: int) -> list[Column]:
    return [F.sum(F.get("text", F.lit(i))).alias(f"n{i}") for i in range(k)]


def _array(k: int) -> Column:
    return F.array(*[F.col(f"n{i}") for i in range(k)])


def identify_language(pages: DataFrame, model: TextModel) -> DataFrame:
    """``pages`` without ``html``, with ``host``, ``declared``, ``text_lang``, ``lang`` and ``confidence``.

    A page without text, address or markup is judged by what remains, in the end by the
    whole table's languages.  Ties go to the language that comes first by name.  Columns of ``pages`` with
    one of the new names are replaced.
    """
    k = len(model.languages)
    evidence = stored(_page_evidence(pages, model))
    hosts = evidence.groupBy("host", "domain", "suffix").agg(*_sums(k))
    total = hosts.agg(*[F.coalesce(F.sum(f"n{i}"), F.lit(0.0)) for i in range(k)]).first()
    prior = F.array(*[F.lit((n + 1.0) / (sum(total) + k)) for n in total])

    def smoothed(own: Column, parent: Column) -> Column:
        size = reduce(lambda a, b: a + b, [F.get(own, F.lit(i)) for i in range(k)])
        return F.zip_with(own, parent, lambda n, p: (n + PRIOR_PAGES * p) / (size + PRIOR_PAGES))

    level = lambda key: hosts.groupBy(key).agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(k)])
    suffixes = level("suffix").select("suffix", smoothed(_array(k), prior).alias("of_suffix"))
    domains = level("domain").withColumn("suffix", F.substring_index("domain", ".", -1)).join(suffixes, "suffix")
    domains = domains.select("domain", smoothed(_array(k), F.col("of_suffix")).alias("of_domain"))
    hosts = hosts.join(domains, "domain").select("host", _array(k).alias("of_host"), "of_domain")
    # The declared value is two or three letters, so its table is small whatever the input.
    declared = evidence.groupBy("declared").agg(*_sums(k))
    trust = F.array(*[(F.col(f"n{i}") + 0.5) / (total[i] + 10.0) for i in range(k)])
    fused = evidence.join(hosts, "host").join(F.broadcast(declared.select("declared", trust.alias("trust"))), "declared")
    # A page doesn't vote for its own prior.
    others = F.zip_with("of_host", "text", lambda n, own: F.greatest(n - own, F.lit(0.0)))
    posterior = F.zip_with(
        F.zip_with("text", "trust", lambda a, b: a * b), smoothed(others, F.col("of_domain")), lambda a, b: a * b
    )
    names = F.array(*map(F.lit, model.languages))
    best = lambda x: F.get(names, (F.array_position(x, F.array_max(x)) - 1).cast("int"))
    fused = fused.withColumn("posterior", posterior)
    mass = F.aggregate("posterior", F.lit(0.0), lambda a, b: a + b)
    return fused.select(
        "page.*",
        F.nullif("host", F.lit("")).alias("host"),
        F.nullif("declared", F.lit("")).alias("declared"),
        best(F.col("text")).alias("text_lang"),
        best(F.col("posterior")).alias("lang"),
        (F.array_max("posterior") / mass).alias("confidence"),
    )
