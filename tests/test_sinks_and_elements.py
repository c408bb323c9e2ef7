"""Export bytes, versioned tables, write-once logs and NOT IN inserts."""

import glob
import os

import pytest

from apnlens.operators.elements import new_elements, upsert_elements
from apnlens.plans import elements as plans


def _csv_bytes(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*.csv")))
    return [open(p, "rb").read() for p in parts]


REG = "net_name string, name string, city_name string, type_name string, neid bigint, " \
      "ne_type string, ne_factory string, o_prefix string, last_file string, " \
      "last_try timestamp, last_modified timestamp"
INC = "net_name string, name string, city_name string, type_name string, neid bigint, " \
      "ne_factory string, o_prefix string"


def _registry(spark, ids):
    return spark.createDataFrame([("n", f"r{i}", "c", "t", i, "x", "f", "0", None, None, None)
                                  for i in ids], REG)


@pytest.mark.parametrize("target, inserted", [([1], [2, 2]), ([1, None], []),
                                              ([], [1, 2, 2, None])])
def test_not_in_insert(spark, target, inserted):
    incoming = spark.createDataFrame([("n", f"i{i}", "c", "t", i, "f", "0") for i in (1, 2, 2, None)], INC)
    out = new_elements(_registry(spark, target), incoming)
    assert out.columns == _registry(spark, []).columns
    got = sorted((r["neid"] for r in out.collect()), key=lambda v: (v is None, v))
    assert got == inserted
    assert all(r["ne_type"] is None and r["last_try"] is None for r in out.collect())


def test_upsert_updates_known_and_inserts_new(spark):
    registry = _registry(spark, [1, 2])
    incoming = spark.createDataFrame([("n2", "new1", None, "t", 1, "f", "0"),
                                      ("n", "new3", "c", "t", 3, "f", "0"),
                                      ("n", "lost", "c", "t", None, "f", "0")], INC)
    out = {r["neid"]: r for r in upsert_elements(registry, incoming).collect()}
    assert sorted(out) == [1, 2, 3]
    assert (out[1]["net_name"], out[1]["name"], out[1]["city_name"], out[1]["ne_type"]) == \
        ("n2", "new1", "c", "x")
    assert out[2]["name"] == "r2" and out[3]["ne_type"] is None


def test_elements_that_arrive_during_an_insert_wait_for_the_next(spark, scratch, monkeypatch):
    registry, incoming = os.path.join(scratch, "registry"), os.path.join(scratch, "incoming")

    def arrive(*ids):
        plans.add_elements(spark.createDataFrame([("n", f"e{i}", "c", "t", i, "f", "0") for i in ids], INC), incoming)

    plans.add_elements(_registry(spark, [1, 2]), registry)
    arrive(2, 3)
    arrive(4)
    first = os.listdir(registry)
    monkeypatch.setattr(plans.elements, "new_elements", lambda *tables: (arrive(5), new_elements(*tables))[1])
    grown = plans.register_new_elements(spark, registry, incoming)
    assert sorted(r["neid"] for r in grown.collect()) == [1, 2, 3, 4]
    assert [r["neid"] for r in plans.read_incoming(spark, incoming).collect()] == [5]
    assert set(first) < set(os.listdir(registry))       # the older rows weren't written again
    monkeypatch.undo()
    assert plans.register_new_elements(spark, registry, incoming).count() == 5
    assert plans.read_incoming(spark, incoming).isEmpty()
    assert plans.register_new_elements(spark, registry, incoming).count() == 5


def test_unknown_user_export_is_the_header(spark, data_root, scratch):
    from apnlens.plans import reports
    dest = os.path.join(scratch, "export")
    rows = reports.entitled_report_export_job(spark, os.path.join(data_root, "sf0.001"),
                                              user="nobody", dest=dest)
    assert rows.count() == 0
    (data,) = _csv_bytes(dest)
    assert data == ("﻿" + ",".join(rows.columns) + "\n").encode()


def test_per_user_export_round_trip(spark, data_root, scratch):
    from collections import Counter

    from apnlens.plans import reports
    dest = os.path.join(scratch, "per_user")
    rows = reports.per_user_entitled_export_job(spark, os.path.join(data_root, "sf0.001"), dest=dest)
    data_schema = rows.drop("user_name").schema
    back = (spark.read.schema(data_schema).option("header", "true").option("multiLine", "true")
            .option("escape", '"').csv(dest))
    for path in glob.glob(os.path.join(dest, "user_name=*", "part-*.csv")):
        assert open(path, "rb").read(3) == b"\xef\xbb\xbf"

    def canon(row):
        return tuple(None if v == "" else v for v in row)

    got = Counter(canon(r) for r in back.select("user_name", *data_schema.fieldNames()).collect())
    assert got == Counter(canon(r) for r in rows.collect())
