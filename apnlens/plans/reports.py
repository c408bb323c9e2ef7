"""Report jobs: entitlements, access-checked searches and exports, request outcomes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apnlens.functions.time import utc_day
from apnlens.operators import access, report_quality
from apnlens.operators.lookups import lookup
from apnlens.operators.request_matching import (
    APN, collapsed, entitled_request_rows, grant_usage, match_estimates, missing_grants, request_outcomes, search_keys,
)
from apnlens.session import run_dir
from apnlens.sinks.csv_export import write_bom_csv, write_bom_headers
from apnlens.sources.tables import read_table

# Search used when a job is run without parameters: the operations user looking at the
# general internet access point.
DEFAULT_USER = "ebr.ops"
DEFAULT_CRITERIA: Mapping[str, str] = {"actual_apn_v": "internet"}

def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# Entitlements -----------------------------------------------------------------------------

def user_granted_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's granted codes once each (null grants dropped, names kept as stored)."""
    (ent,) = _tables(spark, tables_dir, "entitlements")
    return access.granted_codes(ent)


def code_entitled_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report code: its rows and the users entitled to see them."""
    reports, ent = _tables(spark, tables_dir, "apn_reports", "entitlements")
    return report_quality.code_users(reports, ent)


def user_entitled_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user with grants: codes, report rows and distinct phones covered."""
    reports, ent = _tables(spark, tables_dir, "apn_reports", "entitlements")
    return report_quality.user_coverage(reports, ent)


def company_usage_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data volume and sessions per day of every company that a user may see."""
    reports, ent = _tables(spark, tables_dir, "apn_reports", "entitlements")
    return report_quality.company_usage(reports, ent)


# Report table quality -----------------------------------------------------------------------

def report_duplicate_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated report rows and their number of copies."""
    (reports,) = _tables(spark, tables_dir, "apn_reports")
    return report_quality.duplicate_rows(reports)


def gate_report_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row values whose copy counts differ between the report table and the gate copy."""
    reports, gate = _tables(spark, tables_dir, "apn_reports", "gate_reports")
    return report_quality.copy_drift(reports, gate)


def approx_distinct_subscribers_per_code_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct phones per company code, for capacity and licence sizing."""
    (reports,) = _tables(spark, tables_dir, "apn_reports")
    return report_quality.distinct_phones_per_code(reports)


# One user's search --------------------------------------------------------------------------

def report_status_check_job(spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER,
                            criteria: Mapping[str, str | None] = DEFAULT_CRITERIA) -> DataFrame:
    """The outcome message of one search: found, no record, or insufficient permission."""
    reports, gate, ent = _tables(spark, tables_dir, "apn_reports", "gate_reports", "entitlements")
    return access.report_status(spark, reports, gate, ent, user, criteria)


def entitled_report_export_job(spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER,
                               criteria: Mapping[str, str | None] = DEFAULT_CRITERIA,
                               dest: str | None = None) -> DataFrame:
    """Export the matching rows whose code the user holds as BOM-prefixed CSV; returns them."""
    reports, ent = _tables(spark, tables_dir, "apn_reports", "entitlements")
    rows = access.entitled_rows(reports, ent, user, criteria)
    write_bom_csv(rows, dest or run_dir(spark, "entitled_report_export"))
    return rows


def gated_report_export_job(spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER,
                            criteria: Mapping[str, str | None] = DEFAULT_CRITERIA,
                            dest: str | None = None) -> DataFrame:
    """Export every matching row once the gate opens for the user - including rows of codes
    the user holds no grant for, as the web report's check does; returns them."""
    reports, gate, ent = _tables(spark, tables_dir, "apn_reports", "gate_reports", "entitlements")
    rows = access.gated_rows(reports, gate, ent, user, criteria)
    write_bom_csv(rows, dest or run_dir(spark, "gated_report_export"))
    return rows


def per_user_entitled_export_job(spark: SparkSession, tables_dir: str,
                                 dest: str | None = None) -> DataFrame:
    """One CSV folder per user with all report rows under the user's codes; returns the rows."""
    rows = report_quality.user_export_rows(*_tables(spark, tables_dir, "apn_reports", "entitlements"))
    write_bom_csv(rows, dest or run_dir(spark, "per_user_entitled_export"), partition_by=("user_name",))
    return rows


# Logged requests ------------------------------------------------------------------------------

def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, reports, gate, ent = _tables(
        spark, tables_dir, "report_requests", "apn_reports", "gate_reports", "entitlements")
    keys = search_keys(reports, gate)
    return request_outcomes(requests, keys, collapsed(keys, APN, access.CODE), access.granted_codes(ent))


def request_batch_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged request's outcome: found, no_record, denied or invalid."""
    return _outcomes(spark, tables_dir).select("request_id", "user_name", "status")


def request_result_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: rows matched, rows the user may see, gate rows carrying the user's codes."""
    return _outcomes(spark, tables_dir).select(
        "request_id", "matched_rows", "entitled_rows", "gate_entitled_rows")


def request_outcomes_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC day and outcome, with distinct users."""
    return (_outcomes(spark, tables_dir)
            .groupBy(utc_day(F.col("requested_at")).alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.countDistinct("user_name").alias("users")))


def gate_exposure_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Released requests whose released rows include codes the user holds no grant for."""
    out = _outcomes(spark, tables_dir).where(F.col("status") == "found")
    exposed = F.col("matched_rows") - F.col("entitled_rows")
    return out.where(exposed > 0).select(
        "request_id", "user_name", F.col("matched_rows").alias("released_rows"),
        exposed.alias("exposed_rows"))


def approx_request_match_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview of result sizes for every usable request.

    The matching runs on counts per distinct search key rather than on report rows, which is
    what makes it quick; the figure it returns is exact and so within any error bound.
    """
    requests, reports = _tables(spark, tables_dir, "report_requests", "apn_reports")
    return match_estimates(requests, reports).select(
        "request_id", F.col("matched").cast("double").alias("match_estimate"))


def grant_usage_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and when requests last used each grant, so that unused ones can be withdrawn."""
    return grant_usage(*_tables(spark, tables_dir, "report_requests", "apn_reports", "entitlements"))


def missing_grant_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes whose grant would have lifted denials, so that missing grants can be added."""
    return missing_grants(*_tables(spark, tables_dir, "report_requests", "gate_reports", "entitlements"))


def request_entitled_exports_job(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """One CSV folder per found request with the matching rows that its user may see; returns the rows.

    Rows are range-partitioned on (request, row id), so a request's folder gets few files and a
    request with very many rows is written by several tasks. The folder of a request without such
    rows holds a header alone.
    """
    requests, reports, ent = _tables(spark, tables_dir, "report_requests", "apn_reports", "entitlements")
    found = lookup(_outcomes(spark, tables_dir).where("status = 'found'").select("request_id"))
    rows = entitled_request_rows(requests.join(found, "request_id", "left_semi"), reports, access.granted_codes(ent))
    folder = dest or run_dir(spark, "request_entitled_exports")
    spread = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange("request_id", "_row").drop("_row")
    write_bom_csv(spread, folder, partition_by=("request_id",))
    write_bom_headers(found.join(rows, "request_id", "left_anti"), reports.columns, folder)
    return rows
