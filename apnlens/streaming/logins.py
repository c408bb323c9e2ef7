"""Login streams: flag each attempt as it arrives, and watch for bursts of failures.

Late rows are accepted however late they are. Both streams only append, without any state:
re-logged attempts are identical rows, so readers count each ``attempt_id`` once. Spark's Parquet
file sink commits every micro-batch exactly once in its own metadata log, and compacts that log
as it grows. Use one sink path per checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apnlens.functions.time import utc_day
from apnlens.operators.credentials import distinct_attempts, failed_bursts, flag_attempts
from apnlens.streaming.triggers import apply_trigger

AUDIT_SCHEMA = "attempt_id bigint, attempted_at timestamp, user_name string, matched boolean"


def start_login_audit(attempts: DataFrame, credentials: DataFrame, sink_path: str,
                      checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Flag every attempt against the directory as it arrives; see ``read_login_audit``."""
    flagged = flag_attempts(attempts, credentials)
    writer = (flagged.select("attempt_id", "attempted_at", "user_name", "matched")
              .writeStream.format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint))
    return apply_trigger(writer, trigger).start()


def read_login_audit(spark: SparkSession, sink_path: str) -> DataFrame:
    """Every committed attempt once (files of unfinished batches are ignored)."""
    return distinct_attempts(spark.read.schema(AUDIT_SCHEMA).parquet(sink_path))


def start_failed_bursts(attempts: DataFrame, credentials: DataFrame, sink_path: str,
                        checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep failed attempts in a folder for each UTC day; see ``read_failed_bursts``."""
    failed = flag_attempts(attempts, credentials).where(~F.col("matched"))
    writer = (failed.select("attempt_id", "attempted_at", "user_name", "matched",
                            utc_day(F.col("attempted_at")).alias("day"))
              .writeStream.format("parquet").outputMode("append").partitionBy("day")
              .option("path", sink_path).option("checkpointLocation", checkpoint))
    return apply_trigger(writer, trigger).start()


def read_failed_bursts(spark: SparkSession, sink_path: str, window: str = "10 minutes",
                       threshold: int = 5, since: str | None = None) -> DataFrame:
    """Users with at least ``threshold`` distinct failed attempts in one tumbling window, as of
    now. With ``since`` (a date), only the folders of that day and later ones are read."""
    failed = spark.read.schema(AUDIT_SCHEMA + ", day date").parquet(sink_path)
    if since is not None:
        failed = failed.where(F.col("day") >= F.lit(since).cast("date"))
    return failed_bursts(failed, window, threshold)
