"""Feed jobs against a brute-force csv-module reading of the same deliveries."""

import os
from collections import Counter

import pytest

from apnlens.functions.feed_schema import DEFAULT_LABEL, FEED_COLUMNS, NULL_TOKENS, STAGING_COLUMNS
from apnlens.plans import feed
from tests.compare import multiset
from tests.feed_brute_force import history, label_of, read_files, staging_rows

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    return tables_dir, read_files(tables_dir)


def test_records_all(spark, case):
    tables_dir, files = case
    expected = multiset((f.path, ln, *[f.value(v, c) for c in FEED_COLUMNS])
                        for f in files for ln, v in f.kept)
    assert multiset(feed.feed_records_all_job(spark, tables_dir).collect()) == expected


def test_bad_lines(spark, case):
    tables_dir, files = case
    expected = multiset((f.path, ln, n, len(f.header), raw) for f in files for ln, n, raw in f.dropped)
    assert multiset(feed.feed_bad_lines_job(spark, tables_dir).collect()) == expected


def test_header_check(spark, case):
    tables_dir, files = case
    expected = multiset(
        (f.path, f.has_bom, len(f.header), [c for c in FEED_COLUMNS if c not in f.header],
         [h for h in f.header if h not in FEED_COLUMNS], len(f.kept), f.loadable)
        for f in files)
    assert multiset(feed.feed_header_check_job(spark, tables_dir).collect()) == expected


def test_null_token_profile(spark, case):
    tables_dir, files = case
    expected = multiset(
        (f.path, c, len(f.kept), sum(f.value(v, c) is None for _, v in f.kept))
        for f in files for c in FEED_COLUMNS if c in f.header)
    assert multiset(feed.feed_null_token_profile_job(spark, tables_dir).collect()) == expected


def test_latest_file_and_snapshot_load(spark, case):
    tables_dir, files = case
    newest = files[-1]
    latest = feed.latest_feed_file_job(spark, tables_dir).collect()
    assert [r["path"] for r in latest] == [newest.path]
    assert latest[0]["line_count"] == newest.line_count
    if not newest.loadable:
        with pytest.raises(ValueError):
            feed.staging_snapshot_load_job(spark, tables_dir)
        return
    got = feed.staging_snapshot_load_job(spark, tables_dir)
    assert got.columns == list(STAGING_COLUMNS)
    assert multiset(got.collect()) == multiset(staging_rows(newest, DEFAULT_LABEL))


def test_csv_to_parquet(spark, case):
    tables_dir, files = case
    newest = files[-1]
    got = feed.feed_csv_to_parquet_job(spark, tables_dir)
    assert got.columns == newest.header
    expected = multiset(tuple(v[i] if i < len(v) else None for i in range(len(newest.header)))
                        for _, v in newest.kept)
    assert multiset(got.collect()) == expected


def test_history_append_is_idempotent(spark, case, scratch):
    tables_dir, files = case
    log = os.path.join(scratch, "history")
    lines = feed.feed_lines(spark, tables_dir)
    appended, skipped = feed.append_history(lines, log)
    assert skipped == [f.path for f in files if not f.loadable]
    assert appended == [f.path for f in files if f.loadable]
    again, _ = feed.append_history(lines, log)
    assert again == []
    expected = multiset((r["path"], *[r[c] for c in FEED_COLUMNS], r["FileDate"]) for r in history(files))
    assert multiset(feed.read_history(spark, log).collect()) == expected
    assert all(label_of(f.path) for f in files)


def test_delivery_diff(spark, case):
    tables_dir, files = case
    valid = [f for f in files if f.loadable]
    rows = history(valid[-2:])
    new = {r["msisdn"] for r in rows if r["path"] == valid[-1].path}
    old = {r["msisdn"] for r in rows if r["path"] == valid[-2].path}
    expected = Counter([(m, "added") for m in new - old] + [(m, "removed") for m in old - new])
    assert multiset(feed.feed_delivery_diff_job(spark, tables_dir).collect()) == expected


def test_latest_upsert_and_status_history(spark, case, scratch):
    tables_dir, files = case
    rows = history(files)
    best = {}
    for r in rows:
        key = (r["second"], r["path"], r["line_no"])
        if r["msisdn"] not in best or key > best[r["msisdn"]][0]:
            best[r["msisdn"]] = (key, r)
    expected = multiset(tuple(r[c] for c in STAGING_COLUMNS) for _, r in best.values())
    got = feed.subscriber_latest_upsert_job(spark, tables_dir, os.path.join(scratch, "subs"))
    assert multiset(got.collect()) == expected

    per_delivery = {}
    for r in rows:
        k = (r["msisdn"], r["second"], r["path"])
        if k not in per_delivery or r["line_no"] > per_delivery[k][0]:
            per_delivery[k] = (r["line_no"], r["mvpn_status"])
    changes = []
    last = {}
    for (msisdn, second, path), (_, status) in sorted(per_delivery.items()):
        if msisdn not in last or last[msisdn] != status:
            changes.append((msisdn, path, second, status, last.get(msisdn)))
        last[msisdn] = status
    status_log = os.path.join(scratch, "statuses")
    got = feed.subscriber_status_history_job(spark, tables_dir, status_log)
    assert multiset(got.collect()) == multiset(changes)
    assert feed.append_delivery_statuses(feed.feed_lines(spark, tables_dir), status_log) == []
    assert multiset(feed.read_status_changes(spark, status_log).collect()) == multiset(changes)


@pytest.mark.parametrize("scale", SCALES)
def test_company_moves(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    moves, last = [], {}
    for f in read_files(tables_dir, "transfer_feed_lines"):  # oldest first
        codes = {}
        for _, values in f.kept if f.loadable else []:
            msisdn, code = f.value(values, "msisdn"), (f.value(values, "economic_code_") or "").strip(" ")
            if msisdn and code and code not in NULL_TOKENS:
                codes[msisdn] = code
        moves += [(m, f.path, f.second, last[m], c) for m, c in codes.items() if last.get(m, c) != c]
        last |= codes
    assert moves
    assert multiset(feed.subscriber_company_moves_job(spark, tables_dir).collect()) == multiset(moves)


def test_late_delivery_lands_in_order(spark, scratch):
    # Made-up deliveries: b is newer than a but is applied first.
    header = ",".join(FEED_COLUMNS)

    def row(msisdn, status):
        values = {c: "x" for c in FEED_COLUMNS}
        values.update(msisdn=msisdn, mvpn_status=status)
        return ",".join(values[c] for c in FEED_COLUMNS)

    from tests.lines import lines_df
    a = {"d/f_20260101_20260102.csv": (f"{header}\n{row('1', 'ACTIVE')}\n", 1_700_000_000)}
    b = {"d/f_20260102_20260103.csv": (f"{header}\n{row('1', 'SUSPENDED')}\n", 1_700_086_400)}
    log = os.path.join(scratch, "statuses")
    feed.append_delivery_statuses(lines_df(spark, b), log)
    feed.append_delivery_statuses(lines_df(spark, {**a, **b}), log)
    got = sorted((r["path"], r["mvpn_status"], r["previous_status"])
                 for r in feed.read_status_changes(spark, log).collect())
    assert got == [("d/f_20260101_20260102.csv", "ACTIVE", None),
                   ("d/f_20260102_20260103.csv", "SUSPENDED", "ACTIVE")]
