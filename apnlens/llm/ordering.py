"""Row positions and running totals over a whole sorted table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: ``monotonically_increasing_id`` keeps the partition above these bits and the row below them.
ROW_BITS = 33


def in_order(df: DataFrame, key: str) -> DataFrame:
    """``df`` sorted by ``key`` across the whole table, with each row's ``place``; write it at once.

    ``place`` grows with the order; its upper bits name the partition, its lower bits count the
    partition's rows. Nulls come first. Rows with equal keys are spread over partitions too, so
    one key may hold any share of the table. Places hold for one run of the plan only, so they
    have to be written before they are used.
    """
    return df.withColumn("place", F.monotonically_increasing_id()) \
        .repartitionByRange(key, "place").sortWithinPartitions(key, "place") \
        .withColumn("place", F.monotonically_increasing_id())


def part_of(place: Column) -> Column:
    """The partition that a place lies in."""
    return F.shiftright(place, ROW_BITS)


def part_totals(placed: DataFrame, size: str) -> DataFrame:
    """``part, part_size, rows_before, size_before``: what lies before each partition of a table
    from ``in_order``. One row per partition, so the running sums are over a small table."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(part_of(F.col("place")).alias("part")).agg(
        F.count("*").alias("part_rows"), F.sum(size).alias("part_size"))
    return totals.select("part", "part_size",
                         F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
                         F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("size_before"))


def size_before(placed: DataFrame, size: str, totals: DataFrame) -> DataFrame:
    """``place, before, rows_before``: the size of all rows before each row, and the number of rows
    before its partition, for the partitions that ``totals`` holds."""
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("place", F.col(size).alias("size"), part_of(F.col("place")).alias("part")) \
        .join(totals, "part") \
        .select("place", (F.col("size_before") + F.coalesce(F.sum("size").over(within), F.lit(0))).alias("before"),
                "rows_before")
