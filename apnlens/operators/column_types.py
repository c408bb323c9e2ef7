"""Types of the columns that text files hold, inferred from all their values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apnlens.functions.csv_fields import clean_value
from apnlens.operators.feed import ParsedFeed

INTEGER = r"^ *[+-]?[0-9]+ *\z"
NUMBER = r"^ *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
PADDED = r"^ *[+-]?0[0-9]"
BOOLEANS = ("true", "True", "TRUE", "false", "False", "FALSE")


def all_values() -> Column:
    """The record's values for all columns of its file's header, null beyond a short record."""
    return F.transform(F.sequence(F.lit(0), F.col("header_count") - 1), lambda i: clean_value(F.get("raw", i)))


def typed_value(value: Column, data_type: str) -> Column:
    """A text value as the type that ``column_types`` found for its column."""
    return value if data_type == "string" else F.trim(value).cast(data_type)


def column_types(feed: ParsedFeed) -> DataFrame:
    """``path, position, column_name, data_type, value_count, null_count, zeros_lost``: every column of
    every file, from the surviving records.

    The type is the first of bigint, double and boolean that fits all values, else string, which is
    also the type of a column without values or with an integer of more than 64 bits. Values such as
    0042 are numbers, and ``zeros_lost`` counts them. All values are added up where they are read, so
    only one row for each file column and task is moved.
    """
    value = F.col("value")
    integer = value.rlike(INTEGER)
    counts = (feed.surviving.select("path", F.posexplode(all_values()).alias("position", "value"))
              .groupBy("path", "position").agg(
                  F.count("value").alias("value_count"), F.count_if(value.isNull()).alias("null_count"),
                  F.count_if(integer).alias("integers"), F.count_if(value.rlike(NUMBER)).alias("numbers"),
                  F.count_if(integer & F.trim(value).try_cast("bigint").isNull()).alias("too_long"),
                  F.count_if(value.isin(*BOOLEANS)).alias("booleans"), F.count_if(value.rlike(PADDED)).alias("padded")))
    values, is_text = F.col("value_count"), F.coalesce(F.col("value_count"), F.lit(0)) == 0
    data_type = (F.when(is_text | (F.col("too_long") > 0), "string").when(F.col("integers") == values, "bigint")
                 .when(F.col("numbers") == values, "double").when(F.col("booleans") == values, "boolean").otherwise("string"))
    return (feed.headers.select("path", F.posexplode("header").alias("position", "column_name"))
            .join(counts, ["path", "position"], "left").withColumn("data_type", data_type)
            .select("path", "position", "column_name", "data_type",
                    *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("value_count", "null_count")],
                    F.when(F.col("data_type").isin("bigint", "double"), F.col("padded")).otherwise(0).alias("zeros_lost")))
