"""Login jobs: attempt audits, directory hygiene and daily monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apnlens.operators import credentials as cred
from apnlens.sources.tables import read_table


def credential_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged attempt (repeats kept) flagged as the login check decides it."""
    attempts = read_table(spark, tables_dir, "login_attempts")
    directory = read_table(spark, tables_dir, "credentials")
    return cred.flag_attempts(attempts, directory).select(
        "attempt_id", "attempted_at", "user_name", "matched")


def credential_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose credential rows are ambiguous: several rows or a missing digest."""
    return cred.ambiguous_credentials(read_table(spark, tables_dir, "credentials"))


def entitlements_without_credentials_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grants of user names no login can use, because the directory lacks them."""
    return cred.grants_without_credentials(read_table(spark, tables_dir, "entitlements"),
                                           read_table(spark, tables_dir, "credentials"))


def login_success_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts per UTC day, matched and unmatched, with distinct users."""
    flagged = cred.flag_attempts(read_table(spark, tables_dir, "login_attempts"),
                                 read_table(spark, tables_dir, "credentials"))
    return cred.daily_login_summary(flagged)


def failed_login_bursts_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with at least five failed attempts in one 10-minute window, over the whole log."""
    flagged = cred.flag_attempts(read_table(spark, tables_dir, "login_attempts"),
                                 read_table(spark, tables_dir, "credentials"))
    return cred.failed_bursts(flagged)


def request_login_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the user of each logged report request had logged in before it."""
    flagged = cred.flag_attempts(read_table(spark, tables_dir, "login_attempts"),
                                 read_table(spark, tables_dir, "credentials"))
    return cred.last_logins(read_table(spark, tables_dir, "report_requests"), flagged)
