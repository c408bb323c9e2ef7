"""Physical plans: pushed filters, pruned columns, no Python in the hot path."""

import os

import pytest

from apnlens.operators import access
from apnlens.plans import elements, feed, logins, reports
from apnlens.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job", [
    reports.user_entitled_row_counts_job, reports.code_entitled_users_job,
    reports.gate_report_drift_job, reports.request_batch_status_job,
    reports.approx_distinct_subscribers_per_code_job, logins.login_success_daily_job,
    logins.credential_audit_job, elements.element_attribute_conflicts_job,
    feed.feed_records_all_job, feed.feed_header_check_job, feed.feed_null_token_profile_job,
])
def test_no_python_in_plans(spark, tables_dir, job):
    plan = plan_of(job(spark, tables_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_search_filters_reach_the_scan(spark, tables_dir):
    reports_df = read_table(spark, tables_dir, "apn_reports")
    ent = read_table(spark, tables_dir, "entitlements")
    plan = plan_of(access.entitled_rows(reports_df, ent, "ebr.ops",
                                        {"actual_apn_v": "internet", "economic_code_n": "40999917"}))
    assert "EqualTo(actual_apn_v,internet)" in plan
    assert "EqualTo(economic_code_n,40999917)" in plan
    assert "EqualTo(user_name,ebr.ops)" in plan


def test_request_matching_reads_each_report_table_twice(spark, tables_dir):
    df = reports.request_batch_status_job(spark, tables_dir)
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    for table in ("apn_reports", "gate_reports"):
        assert 1 <= sum("FileScan" in line and table in line for line in final.splitlines()) <= 2


def test_newest_delivery_is_read_alone(spark, tables_dir):
    lines = feed.feed_lines(spark, tables_dir)
    plan = plan_of(feed.snapshot_rows(lines))
    assert "EqualTo(path,landing/" in plan


def test_single_line_records_are_parsed_where_they_lie(spark, tables_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(feed.feed_records_all_job(spark, tables_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moved) == 1 and "record_no" in moved[0]      # only lines of records that span several


def test_projection_is_pruned(spark, tables_dir):
    plan = plan_of(reports.approx_distinct_subscribers_per_code_job(spark, tables_dir))
    assert "ReadSchema: struct<msisdn_nsk:bigint,economic_code_n:bigint>" in plan
