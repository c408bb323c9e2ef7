"""Subscribers beside reports, and typed archives, against plain Python over the same deliveries."""

import glob
import os
import random
import re
from collections import defaultdict
from datetime import date, timedelta
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from apnlens.functions.feed_schema import BOM
from apnlens.operators.subscriptions import kit_periods
from apnlens.plans import archive, reports, subscriptions
from apnlens.sources.tables import read_table
from tests.compare import multiset
from tests.feed_brute_force import history, read_files
from tests.lines import lines_df

SCALES = ["sf0.001", "sf0.01", "odd"]


def phone_of(msisdn):
    return int("999" + msisdn[1:]) if re.fullmatch("0[0-9]{9}", msisdn or "") else None


@pytest.fixture(scope="module", params=SCALES)
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def report_rows(tables_dir):
    return pq.read_table(f"{tables_dir}/apn_reports.parquet").to_pylist()


def test_usage_reconciliation(spark, tables_dir):
    newest = {}
    for row in history(read_files(tables_dir)):
        place = (row["second"], row["path"], row["line_no"])
        newest[row["msisdn"]] = max(newest.get(row["msisdn"], (place, row)), (place, row), key=lambda x: x[0])
    expected = {phone_of(m): [True, r["mvpn_status"], r["economic_code_"], set(), 0.0, 0] for m, (_, r) in newest.items() if phone_of(m)}
    for row in report_rows(tables_dir):
        phone = expected.setdefault(row["msisdn_nsk"], [False, None, None, set(), 0.0, 0])
        phone[3].add(row["usage_day"])
        phone[4] += row["data_volume_mb"] or 0
        phone[5] += row["session_count"] or 0
    got = {r[0]: tuple(r)[1:] for r in subscriptions.subscriber_usage_reconciliation_job(spark, tables_dir).collect()}
    assert got.keys() == expected.keys()
    for phone, (registered, status, code, days, volume, sessions) in expected.items():
        assert got[phone][:4] == (registered, status, code, len(days))
        assert got[phone][4] == pytest.approx(volume) and got[phone][5:] == (sessions, max(days, default=None))


def test_owner_attribution(spark, tables_dir):
    owners = defaultdict(list)
    for file in read_files(tables_dir, "transfer_feed_lines"):  # oldest first
        codes = {}
        for _, values in file.kept if file.loadable else []:
            phone, code = phone_of(file.value(values, "msisdn")), (file.value(values, "economic_code_") or "").strip(" ")
            if phone and re.fullmatch("[0-9]{1,18}", code):
                codes[phone] = int(code)
        for phone, code in codes.items():
            owners[phone].append((file.modified_at.date(), code))
    expected = []
    for row in report_rows(tables_dir):
        earlier = [code for day, code in owners[row["msisdn_nsk"]] if day <= row["usage_day"]]
        expected.append((*row.values(), earlier[-1] if earlier else None))
    assert any(row[-1] for row in expected)
    assert multiset(subscriptions.report_owner_attribution_job(spark, tables_dir).collect()) == multiset(expected)


def kit_periods_of(rows):
    """For each phone and kit, the unbroken runs of the phone's reported days with that kit."""
    used = defaultdict(lambda: defaultdict(set))
    for phone, day, kit in rows:
        if None not in (phone, day, kit):
            used[phone][day].add(kit)
    periods = []
    for phone, kits_on in used.items():
        for kit in set().union(*kits_on.values()):
            for has_kit, run in groupby(sorted(kits_on), key=lambda day: kit in kits_on[day]):
                if has_kit:
                    days = list(run)
                    periods.append((phone, kit, days[0], days[-1], len(days)))
    return sorted(periods)


def shuffled_rows(plan):
    """The rows that each shuffle of a finished plan has written."""
    name, children = plan.nodeName(), plan.children()
    inner = [plan.executedPlan()] if name == "AdaptiveSparkPlan" else [plan.plan()] if name.endswith("QueryStage") else []
    steps = [] if name == "ReusedExchange" else inner + [children.apply(i) for i in range(children.size())]
    own = [plan.metrics().apply("shuffleRecordsWritten").value()] if name == "Exchange" else []
    return own + [rows for step in steps for rows in shuffled_rows(step)]


def test_kit_periods(spark):
    picked = random.Random(4)
    days = [None, *(date(2026, 1, 1) + timedelta(i) for i in range(0, 60, 2))]
    rows = [(picked.choice([1, 2, 3, None]), picked.choice(days), picked.choice(["K"] * 6 + ["k", "K ", "", None])) for _ in range(300)]
    rows += [(9, day, f"kit {i}") for day in days[1:9] for i in range(0, 40, day.day % 3 + 1)] + rows[:50]
    reports = spark.createDataFrame(rows, "msisdn_nsk bigint, usage_day date, kit_number_v string")
    periods = kit_periods(reports)
    assert sorted(map(tuple, periods.collect())) == kit_periods_of(rows)
    assert kit_periods(reports.limit(0)).isEmpty()


def test_kit_periods_move_every_report_only_twice(spark):
    """Once to its phone and day, once, as one row for each day, to its phone; the rest are stretches."""
    rows = [(phone, date(2026, 1, 1) + timedelta(i), "K") for phone in range(20) for i in range(100)]
    periods = kit_periods(spark.createDataFrame(rows, "msisdn_nsk bigint, usage_day date, kit_number_v string"))
    assert periods.count() == 20
    periods.collect()
    assert sum(n >= len(rows) for n in shuffled_rows(periods._jdf.queryExecution().executedPlan())) == 2


def type_of(values):
    if not values:
        return "string"
    if all(re.fullmatch(" *[+-]?[0-9]+ *", v) for v in values):
        return "bigint" if all(-2**63 <= int(v) < 2**63 for v in values) else "string"
    if all(re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", v) for v in values):
        return "double" if all(-2**63 <= int(v) < 2**63 for v in values if re.fullmatch(" *[+-]?[0-9]+ *", v)) else "string"
    return "boolean" if {v.lower() for v in values} <= {"true", "false"} else "string"


def test_typed_archive(spark, tables_dir, scratch):
    files, expected = read_files(tables_dir), []
    for file in files:
        for i, name in enumerate(file.header):
            cells = [values[i] if i < len(values) else None for _, values in file.kept]
            values = [cell for cell in cells if cell is not None]
            kind = type_of(values)
            padded = sum(bool(re.match(" *[+-]?0[0-9]", v)) for v in values) if kind in ("bigint", "double") else 0
            expected.append((file.path, i, name, kind, len(values), len(cells) - len(values), padded))
    folder = os.path.join(scratch, "archive")
    got = archive.feed_typed_archive_job(spark, tables_dir, folder)
    assert multiset(got.collect()) == multiset(expected)
    for file in files:
        stored = spark.read.parquet(archive.archived_file(folder, file.path))
        assert stored.dtypes == [(name, kind) for path, _, name, kind, *_ in expected if path == file.path]
        assert stored.count() == len(file.kept)


def test_types_and_names_of_odd_columns(spark, scratch):
    # Made-up files: one column for each rule, repeated and empty names, and a file without records.
    header = "n,N,,d,b,big,mixed,none,file_md5"
    text = f"{header}\n007,-1,x,1e3,True,9223372036854775808,1,NA,a\n +5,2,y,.5,FALSE,1,true,,b\n"
    folder = os.path.join(scratch, "archive")
    columns = archive.archive_deliveries(lines_df(spark, {"a.csv": (text, 1), "b.csv": (f"{BOM}n\n", 2)}), folder)
    types = [r["data_type"] for r in columns.where("path = 'a.csv'").orderBy("position").collect()]
    assert types == ["bigint", "bigint", "string", "double", "boolean", "string", "string", "string", "string"]
    assert columns.agg(F.sum("zeros_lost")).first()[0] == 1
    stored = spark.read.parquet(archive.archived_file(folder, "a.csv"))
    assert stored.columns == ["n", "_c1", "_c2", "d", "b", "big", "mixed", "none", "_c8"]
    assert multiset(stored.collect()) == multiset([(7, -1, "x", 1000.0, True, "9223372036854775808", "1", None, "a"),
                                                   (5, 2, "y", 0.5, False, "1", "true", None, "b")])
    empty = spark.read.parquet(archive.archived_file(folder, "b.csv"))
    assert empty.dtypes == [("n", "string")] and empty.isEmpty()


def test_one_export_for_each_found_request(spark, data_root, scratch):
    tables_dir, folder = os.path.join(data_root, "sf0.01"), os.path.join(scratch, "exports")
    rows = reports.request_entitled_exports_job(spark, tables_dir, folder)
    found = {r["request_id"] for r in reports.request_batch_status_job(spark, tables_dir).where("status = 'found'").collect()}
    lines = defaultdict(int)
    header = BOM + ",".join(read_table(spark, tables_dir, "apn_reports").columns)
    for path in glob.glob(f"{folder}/request_id=*/*.csv"):
        with open(path, encoding="utf-8", newline="") as file:
            content = file.read().split("\n")
        assert content[0] == header
        lines[int(path.split("request_id=")[1].split("/")[0])] += len(content) - 2
    assert lines.keys() == found
    assert {k: n for k, n in lines.items() if n} == {r["request_id"]: r["count"] for r in rows.groupBy("request_id").count().collect()}
