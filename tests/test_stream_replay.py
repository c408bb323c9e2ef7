"""Each log stream repeats its last micro-batch after a stop and still gives every row once."""

import os
from datetime import datetime, timedelta

import pytest

from apnlens.streaming import arrivals, logins, requests

ONCE = {"availableNow": True}
START = datetime(2026, 8, 1)


def _run_with_crash(start, source, first, second, checkpoint):
    """Run over ``first``, lose the note that its batch was finished, then run over ``second`` too."""
    spark = first.sparkSession
    for rows in (first, second):
        rows.coalesce(1).write.mode("append").parquet(source)
        start(spark.readStream.schema(first.schema).parquet(source)).awaitTermination()
        commits = os.path.join(checkpoint, "commits")
        last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
        for name in (last, f".{last}.crc"):
            os.remove(os.path.join(commits, name))
    start(spark.readStream.schema(first.schema).parquet(source)).awaitTermination()


@pytest.fixture()
def folders(scratch):
    return [os.path.join(scratch, name) for name in ("source", "out", "checkpoint")]


def _attempts(spark, ids):
    # Made-up logins, a minute apart, all with a wrong digest but the first.
    return spark.createDataFrame([(i, START + timedelta(minutes=i), "u", "right" if i == 0 else "wrong") for i in ids],
                                 "attempt_id long, attempted_at timestamp, user_name string, secret_digest string")


def test_login_audit(spark, folders):
    source, out, checkpoint = folders
    known = spark.createDataFrame([("u", "right")], "user_name string, secret_digest string")
    _run_with_crash(lambda s: logins.start_login_audit(s, known, out, checkpoint, ONCE), source,
                    _attempts(spark, [0, 1, 1, 2]), _attempts(spark, [2, 3]), checkpoint)
    rows = logins.read_login_audit(spark, out).collect()
    assert sorted((r["attempt_id"], r["matched"]) for r in rows) == [(0, True), (1, False), (2, False), (3, False)]


def test_failed_bursts(spark, folders):
    source, out, checkpoint = folders
    known = spark.createDataFrame([("u", "right")], "user_name string, secret_digest string")
    _run_with_crash(lambda s: logins.start_failed_bursts(s, known, out, checkpoint, ONCE), source,
                    _attempts(spark, [0, 1, 2, 3, 3]), _attempts(spark, [3, 4, 5, 11, 12]), checkpoint)
    assert [r["failed"] for r in logins.read_failed_bursts(spark, out).collect()] == [5]
    assert logins.read_failed_bursts(spark, out, since="2026-08-02").count() == 0


def test_arrivals(spark, folders):
    source, out, checkpoint = folders

    def files(rows):
        return spark.createDataFrame([(p, START + timedelta(hours=a), START + timedelta(hours=m)) for p, a, m in rows],
                                     "path string, arrived_at timestamp, modified_at timestamp")
    _run_with_crash(lambda s: arrivals.start_arrival_log(s, out, checkpoint, ONCE), source,
                    files([("a", 1, 1), ("b", 2, 5)]), files([("c", 3, 4), ("d", 4, 6)]), checkpoint)
    rows = arrivals.read_arrival_log(spark, out).collect()
    assert sorted((r["path"], r["became_target"]) for r in rows) == \
        [("a", True), ("b", True), ("c", False), ("d", True)]


def test_request_status(spark, folders):
    source, out, checkpoint = folders
    reports = spark.createDataFrame([(1, "internet", 7, "k")], "msisdn_nsk long, actual_apn_v string, "
                                    "economic_code_n long, kit_number_v string")
    grants = spark.createDataFrame([("u", 7)], "user_name string, economic_code_n long")

    def asked(ids):
        return spark.createDataFrame([(i, START, "u", str(i), "", "", "") for i in ids],
                                     "request_id long, requested_at timestamp, user_name string, msisdn_nsk string, "
                                     "actual_apn_v string, economic_code_n string, kit_number_v string")
    _run_with_crash(lambda s: requests.start_request_status(s, reports, reports, grants, out, checkpoint, ONCE),
                    source, asked([1, 2]), asked([3]), checkpoint)
    rows = requests.read_request_status(spark, out).collect()
    assert sorted(r["request_id"] for r in rows) == [1, 2, 3]
    assert len({r["status"] for r in rows if r["request_id"] > 1}) == 1
