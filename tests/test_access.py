"""Criteria, entitlements, the gate and report status on small hand-made tables."""

import pytest
from apnlens.operators import access

REPORTS = [(1, "corp", 10, "K1"), (1, "corp", 10, "K1"), (2, "corp", 20, "K2"),
           (3, "iot", 20, "K3"), (4, "corp", None, "K4"), (5, None, 10, "K5")]
GRANTS = [("u1", 10), ("u1", 10), ("u2", 20), ("u2", None)]
SCHEMA = "msisdn_nsk bigint, actual_apn_v string, economic_code_n bigint, kit_number_v string"


@pytest.fixture(scope="module")
def tables(spark):
    reports = spark.createDataFrame(REPORTS, SCHEMA)
    grants = spark.createDataFrame(GRANTS, "user_name string, economic_code_n bigint")
    return reports, grants


@pytest.mark.parametrize("user, criteria, filtered, entitled, status", [
    ("u1", {"actual_apn_v": "corp"}, 4, 2, "found"),
    ("u2", {"actual_apn_v": "corp"}, 4, 1, "found"),
    ("u1", {"actual_apn_v": "corp", "economic_code_n": "10"}, 2, 2, "found"),
    ("u1", {"actual_apn_v": "iot"}, 1, 0, "denied"),
    ("u1", {"kit_number_v": "K9"}, 0, 0, "denied"),
    ("u9", {"msisdn_nsk": "1"}, 2, 0, "denied"),
    ("u1", {"msisdn_nsk": " 1 ", "actual_apn_v": ""}, 2, 2, "found"),
    ("u1", {"kit_number_v": "x' OR '1'='1"}, 0, 0, "denied"),   # made-up injection attempt
    ("u1", {"actual_apn_v": "corp "}, 0, 0, "denied"),
])
def test_search(spark, tables, user, criteria, filtered, entitled, status):
    reports, grants = tables
    assert access.filter_criteria(reports, criteria).count() == filtered
    assert access.entitled_rows(reports, grants, user, criteria).count() == entitled
    gated = access.gated_rows(reports, reports, grants, user, criteria).count()
    assert gated == (filtered if entitled else 0)
    row = access.report_status(spark, reports, reports, grants, user, criteria).first()
    assert row["status"] == status
    assert row["message"] == access.STATUS_MESSAGES[status]


def test_no_record_needs_a_separate_gate(spark, tables):
    reports, grants = tables
    gate = spark.createDataFrame([(9, "corp", 10, "K9")], SCHEMA)
    row = access.report_status(spark, reports, gate, grants, "u1", {"kit_number_v": "K9"}).first()
    assert row["status"] == "no_record"


def test_entitled_rows_keep_columns_and_repeats(spark, tables):
    reports, grants = tables
    out = access.entitled_rows(reports, grants, "u1", {"actual_apn_v": "corp"})
    assert out.columns == reports.columns
    assert sorted(tuple(r) for r in out.collect()) == [(1, "corp", 10, "K1")] * 2


def test_optional_collation_loosens_text_only(spark, tables):
    reports, _ = tables
    loose = access.filter_criteria(reports, {"actual_apn_v": "CORP  "}, collation="UTF8_LCASE_RTRIM")
    assert loose.count() == 4
    assert access.filter_criteria(reports, {"actual_apn_v": "CORP  "}).count() == 0
    both = access.filter_criteria(reports, {"actual_apn_v": "Corp", "msisdn_nsk": "1"},
                                  collation="UTF8_LCASE_RTRIM")
    assert both.count() == 2


TRICKY = ["", " ", "0", "007", " 42 ", "+5", "-3", "x12", "1.0", "1e3", "12 3", "9223372036854775807",
          "9223372036854775808", "-9223372036854775808", "\t7", "12345678901234567890", "1\n"]


def test_utc_day_ignores_the_session_time_zone(spark):
    import datetime

    from apnlens.functions.time import utc_day
    late = datetime.datetime(2026, 6, 1, 23, 30, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(late,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tehran")
    try:
        assert df.select(utc_day(df["t"]).alias("d")).first()["d"] == datetime.date(2026, 6, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
