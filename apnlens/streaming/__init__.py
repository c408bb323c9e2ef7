"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame (any source: files, Kafka, a table) plus
static inputs, and starts a query whose progress lives in ``checkpoint``. Append-only results
use Spark's exactly-once Parquet file sink; results that need per-batch logic go through
``foreachBatch`` into write-once logs (``apnlens.sinks.committed``) keyed by checkpoint and
micro-batch id, so a batch replayed after a failure is written at most once. ``read_*``
functions return the current result.
"""
