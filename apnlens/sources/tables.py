"""Named Parquet tables in a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All rows and columns of the named Parquet table; filters and projections applied
    later are pushed into the scan."""
    return spark.read.parquet(table_path(folder, name))
