"""Log file arrivals in the landing folder and whether each became the load target.

A file becomes the target when its (modification second, path) is greater than that of every
file that arrived before it; files arriving at the same instant count in path order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from apnlens.sinks.committed import read_entry_before, read_log
from apnlens.streaming.triggers import BatchSink, apply_trigger

ARRIVAL_SCHEMA = "path string, arrived_at timestamp, modified_second timestamp, became_target boolean"

#: Each batch also stores the greatest (modified_second, path) so far, for the next batch to start from.
LOG_SCHEMA = ARRIVAL_SCHEMA + ", target struct<modified_second: timestamp, path: string>"


def _key() -> F.Column:
    return F.struct(F.col("modified_second"), F.col("path"))


def mark_targets(arrivals: DataFrame, before) -> DataFrame:
    """Arrivals (path, arrived_at, modified_at) with ``became_target``; ``before`` is the
    greatest (modified_second, path) of earlier arrivals, or None.

    The running maximum is computed per arrival day, with the maxima of earlier days (one row
    per day) carried in, so no single task sees every arrival.
    """
    rows = arrivals.select("path", "arrived_at",
                           F.date_trunc("second", "modified_at").alias("modified_second"),
                           F.to_date("arrived_at").alias("day"))
    in_day = Window.partitionBy("day").orderBy("arrived_at", "path").rowsBetween(
        Window.unboundedPreceding, -1)
    days = rows.groupBy("day").agg(F.max(_key()).alias("day_max"))
    earlier_days = days.select("day", F.max("day_max").over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("days_max"))
    prior = (F.struct(F.lit(before[0]).cast("timestamp").alias("modified_second"),
                      F.lit(before[1]).alias("path")) if before else None)
    marked = rows.withColumn("day_prior", F.max(_key()).over(in_day)).join(earlier_days, "day")
    candidates = [F.col("day_prior"), F.col("days_max")] + ([prior] if prior is not None else [])
    best = F.greatest(*candidates)
    return marked.select("path", "arrived_at", "modified_second",
                         (best.isNull() | (_key() > best)).alias("became_target"))


def start_arrival_log(arrivals: DataFrame, sink_log: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """``arrivals`` is a stream of (path, arrived_at, modified_at), one row per new file."""
    spark = arrivals.sparkSession
    schema = StructType.fromDDL(LOG_SCHEMA)
    sink = BatchSink(spark, sink_log, checkpoint, schema)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        last = read_entry_before(spark, sink_log, "b", sink.key(batch_id), schema).select("target").first()
        before = tuple(last["target"]) if last else None
        newest = batch.select(F.date_trunc("second", "modified_at").alias("modified_second"), "path") \
            .agg(F.max(_key())).first()[0]
        target = max(filter(None, (before, tuple(newest))))
        sink.write(mark_targets(batch, before).withColumn("target", F.struct(
            F.lit(target[0]).cast("timestamp").alias("modified_second"), F.lit(target[1]).alias("path"))), batch_id)

    writer = arrivals.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def read_arrival_log(spark: SparkSession, sink_log: str) -> DataFrame:
    return read_log(spark, sink_log, "b", StructType.fromDDL(LOG_SCHEMA)).drop("target")
