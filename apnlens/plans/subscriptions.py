"""Jobs that bring subscribers and the report table together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apnlens.operators.feed import latest_per_subscriber, parse_feed
from apnlens.operators.subscriptions import kit_periods, ownership, usage_by_subscriber, with_owner
from apnlens.plans.feed import history
from apnlens.session import run_dir
from apnlens.sinks.committed import replace_table
from apnlens.sources.tables import read_table


def phone_kit_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which SIM kit each phone used and when, so that swapped and borrowed cards stand out."""
    return kit_periods(read_table(spark, tables_dir, "apn_reports"))


def subscriber_usage_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current subscribers beside their use: dormant subscribers and unregistered phones both show."""
    subscribers = latest_per_subscriber(history(read_table(spark, tables_dir, "feed_lines")))
    return usage_by_subscriber(subscribers, read_table(spark, tables_dir, "apn_reports"))


def report_owner_attribution_job(spark: SparkSession, tables_dir: str, attributed_table: str | None = None) -> DataFrame:
    """Write a copy of the report table that names the company each subscriber belonged to on the day,
    so that access can follow company moves; returns the copy."""
    owners = ownership(parse_feed(read_table(spark, tables_dir, "transfer_feed_lines")))
    rows = with_owner(read_table(spark, tables_dir, "apn_reports"), owners)
    return spark.read.parquet(replace_table(rows, attributed_table or run_dir(spark, "attributed_reports")))
