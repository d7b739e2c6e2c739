"""Global ordering of row-level outputs that stays balanced when many rows tie.

A global sort range-partitions rows by their sort keys, and rows with equal
keys always land in the same range.  When a large share of the rows tie --
NULL record ids, one hot revenue value, many copies of one row -- that range
becomes one huge task.  Where the order among tied rows is free, a unique
per-row number as the last key lets the ranges split anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_spread(df: DataFrame, *keys: Column) -> DataFrame:
    """``df`` sorted by ``keys``; rows equal in all keys follow in an arbitrary but balanced order."""
    return df.withColumn("_tie", F.monotonically_increasing_id()).orderBy(*keys, F.col("_tie")).drop("_tie")
