"""Small tables that are joined to large ones without moving the large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apnlens.session import shared_dir

#: Rows of a few hundred bytes that every executor can hold.
MOST_ROWS = 200_000


def lookup(df: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """``df``, computed now and kept in the shared folder, for joins with a larger table.

    Up to ``most_rows`` rows go to every executor, so the larger table is joined where it lies.
    Beyond that Spark chooses the join, which may move both sides.
    """
    shared_dir(df.sparkSession)
    rows = df.checkpoint()
    return F.broadcast(rows) if rows.count() <= most_rows else rows
