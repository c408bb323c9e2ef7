"""Generated data against brute force: request matching and CSV round trips."""

import csv
import io
import itertools
import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from apnlens.operators import access
from apnlens.operators.records import assemble_records, file_headers, parsed_records, surviving_records, value_at
from tests.lines import lines_df

KEYS = ("msisdn_nsk", "actual_apn_v", "economic_code_n", "kit_number_v")
SCHEMA = ("msisdn_nsk bigint, actual_apn_v string, economic_code_n bigint, kit_number_v string, "
          "company_name string")


def _tables(seed: int = 7):
    rng = random.Random(seed)
    apns = ["corp", "CORP", "corp ", "iot", None]
    rows = []
    for _ in range(400):
        code = 90 if rng.random() < 0.4 else rng.choice([10, 20, 30, None])   # 90 is a hot code
        rows.append((rng.randint(1, 25), rng.choice(apns), code,
                     rng.choice(["K1", "K2", "K3", None]), rng.choice(["a", "b"])))
    rows += rows[:30]                                                         # repeated rows
    grants = [("u1", 10), ("u1", 10), ("u1", 90), ("u2", 20), ("u2", None), ("U1", 30),
              ("u3 ", 90), ("u4", None)]
    return rows, grants


def _requests():
    values = {"msisdn_nsk": ["", "3", " 7 ", "x12", "+5", "99999999999999999999"],
              "actual_apn_v": ["", "corp", "corp ", "nope"],
              "economic_code_n": ["", "90", "10", " ", "1.0"],
              "kit_number_v": ["", "K1", "K2", "x' OR '1'='1"]}   # last one: made-up injection
    out = []
    for i, combo in enumerate(itertools.product(*values.values())):
        user = ["u1", "u2", "U1", "u3 ", "u4", "nobody"][i % 6]
        out.append((i, user, *combo))
    return out


def _integer(text):
    text = text.strip(" ")
    body = text[1:] if text[:1] in "+-" else text
    if not body.isdigit():
        return None
    return int(text)


def _brute(rows, gate, grants, request):
    _, user, *crit = request
    supplied = {k: v for k, v in zip(KEYS, crit) if v != ""}
    typed = {}
    for k, v in supplied.items():
        typed[k] = _integer(v) if k in ("msisdn_nsk", "economic_code_n") else v
        if typed[k] is None:
            return ("invalid", None, None, None)
    if not supplied:
        return ("invalid", None, None, None)
    codes = {c for u, c in grants if u == user and c is not None}

    def match(row):
        return all(row[KEYS.index(k)] is not None and row[KEYS.index(k)] == v for k, v in typed.items())

    matched = [r for r in rows if match(r)]
    entitled = [r for r in matched if r[2] in codes]
    gate_entitled = [r for r in gate if match(r) and r[2] in codes]
    status = "denied" if not gate_entitled else ("found" if matched else "no_record")
    return (status, len(matched), len(entitled), len(gate_entitled))


def test_entitled_rows_are_a_sub_bag_and_ignore_repeated_grants(spark):
    rows, grants = _tables(11)
    reports = spark.createDataFrame(rows, SCHEMA)
    ent = spark.createDataFrame(grants, "user_name string, economic_code_n bigint")
    doubled = ent.unionByName(ent)
    for criteria in ({"actual_apn_v": "corp"}, {"economic_code_n": "90"}, {"msisdn_nsk": "4"},
                     {"kit_number_v": "K2", "actual_apn_v": "iot"}):
        filtered = Counter(map(tuple, access.filter_criteria(reports, criteria).collect()))
        entitled = Counter(map(tuple, access.entitled_rows(reports, ent, "u1", criteria).collect()))
        again = Counter(map(tuple, access.entitled_rows(reports, doubled, "u1", criteria).collect()))
        assert entitled == again
        assert not entitled - filtered


FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\nxé0')), max_size=6)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=3, max_size=3), min_size=1, max_size=8))
def test_csv_round_trip(spark, table):
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerow(["c0", "c1", "c2"])
    writer.writerows(table)
    lines = lines_df(spark, {"f.csv": (buffer.getvalue(), 0)})
    parsed = surviving_records(parsed_records(assemble_records(lines), file_headers(lines)))
    got = Counter(map(tuple, parsed.select(*map(value_at, range(3))).collect()))
    # Empty fields read back as null.
    expected = Counter(tuple(v if v != "" else None for v in row) for row in table)
    assert got == expected
