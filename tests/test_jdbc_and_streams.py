"""JDBC reads and reloads against an in-process Derby database, and arrival targets."""

import datetime
import uuid

import pytest
from apnlens.operators.feed import FeedHeaderError
from apnlens.plans.feed import snapshot_rows
from apnlens.streaming.arrivals import mark_targets


def _url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"


def test_arrival_targets_with_ties_and_carry(spark):
    t = lambda s: datetime.datetime(2026, 8, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(seconds=s)
    arrivals = spark.createDataFrame([
        ("b", t(10), t(5)), ("a", t(10), t(5)),        # same instant: a then b
        ("c", t(20), t(1)),                            # late file, older mtime
        ("d", t(86400 * 3), t(5.5)),                   # same second as a/b, greater path
    ], "path string, arrived_at timestamp, modified_at timestamp")
    got = {r["path"]: r["became_target"] for r in mark_targets(arrivals, None).collect()}
    assert got == {"a": True, "b": True, "c": False, "d": True}
    carried = {r["path"]: r["became_target"]
               for r in mark_targets(arrivals, (t(6), "z")).collect()}
    assert carried == {"a": False, "b": False, "c": False, "d": False}


def test_command_line_export(spark, data_root, scratch):
    import glob
    import os

    from apnlens.__main__ import main
    dest = os.path.join(scratch, "export")
    assert main(["export", "--tables", os.path.join(data_root, "sf0.001"), "--user", "ebr.ops",
                 "--actual_apn_v", "internet", "--dest", dest]) == 0
    data = b"".join(open(p, "rb").read() for p in glob.glob(os.path.join(dest, "part-*.csv")))
    assert data.startswith(b"\xef\xbb\xbfmsisdn_nsk,")
    with pytest.raises(ValueError):
        main(["export", "--tables", os.path.join(data_root, "sf0.001"), "--user", "ebr.ops",
              "--dest", os.path.join(scratch, "none")])


def test_command_line_status(data_root, capsys):
    import os

    from apnlens.__main__ import main
    assert main(["status", "--tables", os.path.join(data_root, "sf0.001"), "--user", "nobody",
                 "--actual_apn_v", "internet"]) == 0
    assert capsys.readouterr().out.strip().split("\t")[0] == "denied"
