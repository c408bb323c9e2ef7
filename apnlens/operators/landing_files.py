"""Per-file facts of a landing folder given as numbered lines, and delivery order.

Deliveries are ordered by modification time cut to whole seconds, then by path (code-point
order, which is Spark's binary string order). The newest file is the last in that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def modified_second(column: str = "modified_at") -> Column:
    return F.date_trunc("second", F.col(column))


def landing_files(lines: DataFrame) -> DataFrame:
    """path, modified_at, modified_second, line_count (blank lines included)."""
    return (lines.groupBy("path")
            .agg(F.max("modified_at").alias("modified_at"),
                 F.count(F.lit(1)).alias("line_count"))
            .withColumn("modified_second", modified_second()))


def newest_file(files: DataFrame) -> DataFrame:
    """The single newest file (a top-1, planned as TakeOrderedAndProject)."""
    return files.orderBy(F.col("modified_second").desc(), F.col("path").desc()).limit(1)

