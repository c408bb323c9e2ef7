"""Estimates stay within their stated error of the exact figures."""

import os

import pytest

from apnlens.plans import reports
from apnlens.plans.reference_sql import reference_sql
from tests.compare import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_phones_per_code(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    exact = dict(duck(tables_dir).execute(
        "SELECT economic_code_n, COUNT(DISTINCT msisdn_nsk) FROM apn_reports "
        "WHERE economic_code_n IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in reports.approx_distinct_subscribers_per_code_job(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_request_match_estimates(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    sql = reference_sql()["request_result_counts"]
    exact = {r[0]: r[1] for r in duck(tables_dir).execute(sql).fetchall() if r[1] is not None}
    got = {r[0]: r[1] for r in reports.approx_request_match_counts_job(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= max(0.05 * exact[k], 50) for k in exact)
