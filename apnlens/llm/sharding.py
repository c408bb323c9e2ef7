"""Contiguous shards of equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apnlens.llm.ordering import ROW_BITS, in_order, part_of, part_totals, size_before
from apnlens.llm.storage import written


def balanced_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, text, size, shard, slot``: documents in key order, cut into shards of equal size.

    A document's size is the UTF-8 length of its text plus one (one for a null text). With T the
    size of everything and B the size of all documents before it, a document goes to shard
    floor(B * shards / T), so shard sizes differ by less than two documents. ``slot`` counts a
    shard's documents from 0. Null keys come first, repeated rows stay, an empty table gives an
    empty result, and a document larger than a target may leave a shard empty.

    Sizes are summed per partition; only the partitions in which a shard begins are looked
    through row by row.
    """
    sized = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                        (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + 1).cast("long").alias("size"))
    placed = written(in_order(sized, "key"), "sorted_documents")
    totals = written(part_totals(placed, "size"), "part_totals")
    whole = totals.agg(F.sum("part_size")).first()[0] or 1

    def shard_at(before: Column) -> Column:
        return F.call_function("div", before.cast("decimal(30,0)") * shards, F.lit(whole)).cast("int")

    first, last = shard_at(F.col("size_before")), shard_at(F.col("size_before") + F.col("part_size") - 1)
    cut_parts = size_before(placed, "size", totals.where(first != last)) \
        .select(shard_at(F.col("before")).alias("shard"), "place", "rows_before")
    whole_parts = totals.where(first == last).select(
        first.alias("shard"), F.shiftleft("part", ROW_BITS).alias("place"), "rows_before")
    starts = cut_parts.unionByName(whole_parts).groupBy("shard") \
        .agg(F.min_by(F.struct("place", "rows_before"), "place").alias("at")).orderBy("shard").collect()

    def row_number(place: Column, rows_before: Column) -> Column:
        return rows_before + place.bitwiseAND(F.lit((1 << ROW_BITS) - 1))

    begun = F.array(*[F.struct(F.lit(row["shard"]).alias("shard"), F.lit(row["at"]["place"]).alias("place"),
                               row_number(F.lit(row["at"]["place"]), F.lit(row["at"]["rows_before"])).alias("row"))
                      for row in starts] or [F.struct(F.lit(0).alias("shard"), F.lit(0).alias("place"),
                                                      F.lit(0).alias("row"))])
    own = F.element_at(F.filter(begun, lambda s: s["place"] <= F.col("place")), -1)
    return placed.withColumn("part", part_of(F.col("place"))) \
        .join(totals.select("part", "rows_before"), "part").withColumn("own", own) \
        .select(F.col("key").alias(key), F.col("text").alias(text), "size", F.col("own.shard").alias("shard"),
                (row_number(F.col("place"), F.col("rows_before")) - F.col("own.row")).cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard of ``balanced_shards`` to its own folder ``shard=N``, in slot order.

    Rows are dealt out by ranges of (shard, slot), so a shard may fill several files.
    """
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)
