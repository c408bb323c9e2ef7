"""Give each logged report request its outcome as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from apnlens.functions.criteria import REPORT_KEYS
from apnlens.operators.access import CODE, granted_codes
from apnlens.operators.request_matching import APN, collapsed, request_outcomes, search_keys
from apnlens.sinks.committed import read_log
from apnlens.streaming.triggers import BatchSink, apply_trigger

STATUS_SCHEMA = "request_id bigint, user_name string, status string"


def start_request_status(requests: DataFrame, reports: DataFrame, gate: DataFrame,
                         entitlements: DataFrame, sink_log: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Outcomes per micro-batch, under the same rules as the batch job.

    The report tables are static for the life of the query, so their counts per search key
    and the grants are computed once and checkpointed to the shared folder; each micro-batch
    counts only the keys that its own requests ask for.
    """
    keys = collapsed(search_keys(reports, gate), *REPORT_KEYS).checkpoint()
    apn_codes = collapsed(keys, APN, CODE).checkpoint()
    grants = granted_codes(entitlements).checkpoint()
    sink = BatchSink(requests.sparkSession, sink_log, checkpoint, StructType.fromDDL(STATUS_SCHEMA))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        out = request_outcomes(batch, keys, apn_codes, grants).select(
            "request_id", "user_name", "status")
        sink.write(out, batch_id)

    writer = (requests.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    return apply_trigger(writer, trigger).start()


def read_request_status(spark: SparkSession, sink_log: str) -> DataFrame:
    return read_log(spark, sink_log, "b", StructType.fromDDL(STATUS_SCHEMA))
