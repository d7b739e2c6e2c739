"""The text operators applied to whole tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.  ``data_dir`` holds one
Parquet dataset per table: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    alignment,
    byte_bpe,
    fingerprint,
    language,
    mixing,
    near_duplicates,
    quality_model,
    quality_rules,
    repeats,
    secret_scan,
    simhash,
    warc,
)
from ledgerlens.session import scratch_dir
from ledgerlens.sources.tables import read_table


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprint.fingerprint_neighbours(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality of every document; a quarter of the labels is held out from the fit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality_model.fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return quality_model.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, with a text model counted over all documents."""
    model = language.fit_text_model(read_table(spark, data_dir, "documents"))
    return language.identify_language(read_table(spark, data_dir, "pages"), model)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = [r.kind for r in secret_scan.BASE_RULES]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("secrets")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicate documents for every document."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(byte_bpe.ranks_path())
    tokens = byte_bpe.encode_documents(read_table(spark, data_dir, "documents"), ranks, decoded=True, numbered=True)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.rtrim(F.col("id_text").cast("string")), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages found elsewhere too, and a digest of the others."""
    found = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page written to archives below the shared folder and read back."""
    folder = scratch_dir(spark, "warc")
    index = warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken, up to twice, so that text forms and languages weigh the same.

    What a language lacks for its share goes to the others of its text form.
    """
    docs = read_table(spark, data_dir, "documents").withColumn("domain", text_form())
    mixed = mixing.mix_sources(docs, weights={"domain": mixing.EVEN, "lang": mixing.EVEN}, max_epochs=2)
    return mixed.select("doc_id", "domain", "lang", "source", "mix_tokens", "mix_copies")


def text_form() -> Column:
    """Long and short texts as the top level of a mixture."""
    return F.when(F.length("text") >= 4000, "long form").otherwise("short form")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and the verdict of the quality rules."""
    rated = quality_rules.apply_rules(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return rated.select("doc_id", *[F.col(f"quality_rules.{x}") for x in names])


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group that fingerprints within three bits join it to."""
    found = simhash.simhash_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", simhash.hex_text(F.col("fingerprint")))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document, with a digest of the groups."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    models = [(folder / name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = alignment.align_tokenizers(read_table(spark, data_dir, "documents"), *models)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
