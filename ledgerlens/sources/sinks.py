"""Writing datasets: replace one, or several independent ones side by side."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from ledgerlens.sources.csv import CSV_OPTIONS


def replace_dataset(df: DataFrame, path: str, data_format: str = "parquet") -> None:
    """Write ``df`` at ``path``, replacing what an earlier run wrote there (headed CSV when ``csv``)."""
    writer = df.write.mode("overwrite").format(data_format)
    if data_format == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.save(path)


def replace_datasets(outputs: dict[str, DataFrame], paths: dict[str, str], data_format: str = "parquet") -> None:
    """Write independent outputs as concurrent Spark jobs, each replacing its dataset.

    Spark runs jobs submitted from several threads side by side, so small
    outputs share the cluster instead of waiting for each other.  Inputs the
    outputs share should be materialised (persisted and counted) first.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(outputs))) as pool:
        futures = [pool.submit(replace_dataset, df, paths[name], data_format) for name, df in outputs.items()]
        for future in futures:
            future.result()
