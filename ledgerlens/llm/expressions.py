"""Small building blocks of Spark expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, kind: str, step: Callable[[Column, Column], Column]) -> Column:
    """What ``step`` finds in ``values``, read in order with a running position.

    ``step`` takes a struct (at, found) and a value, and returns the struct with the position
    after it and ``found``, an array of ``kind``, extended.  An array is copied each time that it
    grows, so values are read in portions of the square root of their number.
    """
    none = F.array().cast(f"array<{kind}>")

    def read(v: Column) -> Column:
        portion = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(v))).cast("int"))
        firsts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(v)), portion)
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("found"))

        def advance(state: Column, first: Column) -> Column:
            own = F.aggregate(F.slice(v, first, portion), F.struct(state["at"].alias("at"), none.alias("found")), step)
            return let(own, lambda s: F.struct(s["at"].alias("at"), F.concat(state["found"], F.array(s["found"])).alias("found")))

        return F.aggregate(firsts, begin, advance, lambda state: F.flatten(state["found"]))

    return let(values, read)


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_id`` and ``_digest``, which tell rows apart by id and text.

    Neither is ever null, so they join rows that lack an id; rows equal in both are
    copies, for which every text operator has the same answer.
    """
    return docs.withColumns(
        {
            "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))),
            "_digest": F.xxhash64(F.coalesce(F.col("text"), F.lit("")), F.lit(1)),
        }
    )


ROW_KEY = ["_id", "_digest"]
