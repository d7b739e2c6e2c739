"""Parquet tables of a ledger audit, read from one data folder.

A data folder holds one Parquet dataset per table: ``ledger``,
``feed_lines``, ``feed_files`` and ``product_catalog`` (plus the order
tables used to derive test ledgers).  Reads are lazy scans, so Catalyst
prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schema import LEDGER_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir`` (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed ledger, its thirteen columns in their canonical order."""
    return read_table(spark, data_dir, "ledger").select(*LEDGER_COLUMNS)


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files")


def read_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")
