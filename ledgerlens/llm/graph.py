"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import scratch_dir

FREQUENT = 1000


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, as Parquet in the shared folder, with its lineage cut."""
    path = f"{scratch_dir(df.sparkSession, purpose)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread_join(rows: DataFrame, side: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined with ``side``, which has one row per key, without one task for a frequent key.

    Fewer than ``FREQUENT`` keys can hold more than one ``FREQUENT``-th of the rows each, so their
    part of ``side`` is small at any size and is broadcast.  Null keys match nothing.
    """
    total = rows.count()
    frequent = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    frequent = written(frequent.where(F.col("_n") * FREQUENT > total).select(key), "frequent")
    known = side.join(F.broadcast(frequent), key, "left_semi")
    rest = rows.where(F.col(key).isNotNull()).join(F.broadcast(frequent), key, "left_anti").join(side, key, "left")
    easy = rows.join(F.broadcast(frequent.withColumn("_frequent", F.lit(True))), key, "left")
    easy = easy.where(F.col("_frequent") | F.col(key).isNull()).drop("_frequent").join(F.broadcast(known), key, "left")
    return easy.unionByName(rest)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (u, v); the component is its least node.

    Each round links every node's larger neighbours, then its smaller ones, to the least
    neighbour, until every component is a star around its least node.  Edges never
    outnumber the original ones.  The hub of a star is a frequent join key, which adaptive
    execution splits over tasks.
    """
    edges = written(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links"
    )
    while True:
        ends = edges.select(F.col("u").alias("x"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            edges.select("v", F.lit(0), F.lit(1))
        )
        inner = ends.groupBy("x").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if inner.where("up > 1 OR (up > 0 AND down > 0)").isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(small.union(least).distinct(), "links")


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels (each the least index of its component) after linking a[i] with b[i]."""
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, labels[a], low)
        np.minimum.at(new, labels[b], low)
        new = new[new]
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new[a], new[b]):
            return new
        labels = new
