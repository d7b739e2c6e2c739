"""A training corpus from raw documents: filter, deduplicate, mask, mix and encode.

``run(spark, data_dir)`` applies ``STAGES`` in order to the ``documents`` table.  Each stage
takes ``(spark, docs, data_dir)`` and returns a DataFrame that is stored before the next
stage reads it.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, mixing, near_duplicates, quality_model, secret_scan
from ledgerlens.llm.graph import written
from ledgerlens.llm.queries import text_form
from ledgerlens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the learned quality score accepts."""
    model = quality_model.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return quality_model.score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its shingles, the one with the least doc_id.

    Of rows that share a doc_id one stays.  A row without doc_id stays only if no other has its exact text.
    """
    found = near_duplicates.near_duplicates(docs, percent=80)
    dropped = found.where("NOT kept").select("doc_id").distinct()
    repeated = found.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    named = docs.where("doc_id IS NOT NULL").join(dropped, "doc_id", "left_anti")
    once = named.join(repeated, "doc_id", "left_anti").unionByName(named.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    texts = docs.where("doc_id IS NOT NULL").select(digest.alias("_digest"))
    nameless = docs.where("doc_id IS NULL").withColumn("_digest", digest).dropDuplicates(["_digest"])
    return once.unionByName(nameless.join(texts, "_digest", "left_anti").drop("_digest")).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mask in place of every secret and ``n_chars`` counted anew."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents taken up to twice so that text forms and languages weigh the same, within as many tokens."""
    even = {"_form": mixing.EVEN, "lang": mixing.EVEN}
    mixed = mixing.mix_sources(docs.withColumn("_form", text_form()), ("_form", "lang", "source"), even, max_epochs=2, temper=0.9)
    return mixed.withColumn("_epoch", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with a digest of the text decoded from them."""
    ranks = byte_bpe.read_ranks(byte_bpe.ranks_path())
    tokens = byte_bpe.encode_documents(docs, ranks, decoded=True)
    return tokens.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.sha2("bytes", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mixture", mix_to_weights),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded corpus; each stage's result is stored in the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "corpus")
    return docs
