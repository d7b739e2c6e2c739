"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side table may have and still be broadcast to every task.
# A product baseline row is about 60 bytes, so the default stays near 60 MB.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the folder that ``spark.checkpoint.dir`` names (or the one set with
    ``SparkContext.setCheckpointDir``).  Jobs that must cut lineage or keep
    state write below it, never to a machine-local temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir on the session (a folder every executor can reach)."
    )


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/ledgerlens/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder when it is not set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed to the shared folder, with its lineage cut.

    The rows are held in memory only while the checkpoint is written (so they
    are not computed twice) and released right after; the stored copy
    survives the loss of an executor.  Unlike a cached plan, it can never be
    picked up by a later query after the underlying files changed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    held = df.persist()
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def checked_side(small: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """A side table stored once, with its row count; marked for broadcast when at most ``max_rows`` rows.

    Beyond the bound the stored table is returned unmarked and the planner
    decides on its own size estimate (``spark.sql.autoBroadcastJoinThreshold``):
    a shuffle join, where adaptive execution splits skewed keys, unless Spark
    itself finds the table small enough to broadcast.
    """
    side = stored(small)
    rows = side.count()
    return (F.broadcast(side) if rows <= max_rows else side), rows


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` stored once and marked for broadcast if it holds at most ``max_rows`` rows."""
    return checked_side(small, max_rows)[0]
