"""An archive of deliveries as Parquet with real column types, one dataset for each file."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apnlens.operators.column_types import all_values, column_types, typed_value
from apnlens.operators.feed import parse_feed
from apnlens.operators.lookups import lookup
from apnlens.session import run_dir
from apnlens.sources.tables import read_table

#: Names the folder of a file's dataset by the MD5 of its path, which suits every file system.
FILE = "file_md5"


def stored_names(header: list[str]) -> list[str]:
    """The names that a file's columns have in Parquet: their own, or ``_c<position>`` where a name is
    empty or, but for upper and lower case, taken."""
    taken, names = {FILE}, []
    for position, name in enumerate(header):
        names.append(name if name and name.lower() not in taken else f"_c{position}")
        taken.add(names[-1].lower())
    return names


def archive_deliveries(lines: DataFrame, archive: str) -> DataFrame:
    """Write every delivery of the numbered ``lines`` to the new folder ``archive``; returns what
    ``column_types`` says about their columns, which is kept there too.

    Files with the same columns and types are written together, so the number of jobs follows the
    kinds of files, not the files. Nulls stay null. A file without records gives an empty dataset.
    """
    spark, feed = lines.sparkSession, parse_feed(lines)
    column_types(feed).write.parquet(archive + "/columns")
    columns = spark.read.parquet(archive + "/columns")
    files = columns.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("position", "column_name", "data_type"))).alias("columns"),
        (F.max(F.col("value_count") + F.col("null_count")) == 0).alias("is_empty")) \
        .withColumn("kind", F.md5(F.to_json("columns").cast("binary")))

    parsed = run_dir(spark, "archive_records")
    feed.surviving.join(lookup(files.select("path", "kind")), "path") \
        .select("kind", F.md5(F.col("path").cast("binary")).alias(FILE), all_values().alias("cells")) \
        .write.partitionBy("kind").parquet(parsed)

    def typed(rows: DataFrame, layout: list) -> DataFrame:
        names = stored_names([column["column_name"] for column in layout])
        return rows.select(FILE, *[typed_value(F.get("cells", F.lit(i)), column["data_type"]).alias(name)
                                   for i, (name, column) in enumerate(zip(names, layout))])

    schema = f"{FILE} string, cells array<string>"
    for kind in files.where("NOT is_empty").select("kind", "columns").distinct().collect():
        rows = spark.read.schema(schema).parquet(f"{parsed}/kind={kind['kind']}")
        typed(rows, kind["columns"]).write.mode("append").partitionBy(FILE).parquet(archive + "/files")
    for file in files.where("is_empty").collect():
        typed(spark.createDataFrame([], schema), file["columns"]).drop(FILE).write.parquet(archived_file(archive, file["path"]))
    return columns


def archived_file(archive: str, path: str) -> str:
    """The folder that holds the dataset of the delivery ``path``."""
    return f"{archive}/files/{FILE}={hashlib.md5(path.encode()).hexdigest()}"


def feed_typed_archive_job(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """Archive every delivery with inferred types; returns each column's type and lost zeros."""
    return archive_deliveries(read_table(spark, tables_dir, "feed_lines"), archive or run_dir(spark, "feed_archive"))
