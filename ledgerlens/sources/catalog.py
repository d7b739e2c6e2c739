"""Named, typed ledger tables in the session catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.session import scratch_dir


def save_ledger_table(ledger: DataFrame, table: str, database: str, database_location: str | None = None) -> str:
    """Create ``database`` if needed, drop ``table`` and recreate it from the ledger; returns the full name.

    Every run stores the rows in a folder of its own, below ``database_location`` or the
    shared folder.  Dropping a table then removes its catalog entry only: results that
    were read from an earlier run stay readable, and another process can run at the
    same location.
    """
    spark = ledger.sparkSession
    location = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
    path = f"{database_location}/{table}-{uuid.uuid4().hex}" if database_location else scratch_dir(spark, table)
    full_name = f"`{database}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {full_name}")
    ledger.select(*LEDGER_COLUMNS).write.format("parquet").option("path", path).saveAsTable(full_name)
    return full_name


def read_ledger_table(spark: SparkSession, full_name: str) -> DataFrame:
    """Scan a saved ledger table."""
    return spark.table(full_name)
