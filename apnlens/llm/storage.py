"""Intermediate tables that outlive the executors which wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from apnlens.session import run_dir


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` as a Parquet table in the session's shared folder, read back.

    It cuts the lineage like a checkpoint does, but later reads take only the columns they need.
    The folder belongs to the shared working folder and is left to that folder's retention,
    since the returned DataFrame stays lazy.
    """
    folder = run_dir(df.sparkSession, name)
    df.write.options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to clash with no column of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
