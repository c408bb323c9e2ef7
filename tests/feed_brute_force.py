"""Brute-force reading of a landing folder kept as numbered lines, with Python's csv module.

Used only to check the Spark feed jobs: every file is rebuilt as text (lines in line_no order,
each ending in a newline) and parsed sequentially.
"""

from __future__ import annotations

import csv
import datetime
import re
from dataclasses import dataclass, field

import pyarrow.parquet as pq

from apnlens.functions.feed_schema import FEED_COLUMNS, NULL_TOKENS

BOM = "﻿"


@dataclass
class ParsedFile:
    path: str
    modified_at: datetime.datetime
    line_count: int
    has_bom: bool = False
    header: list = field(default_factory=list)
    kept: list = field(default_factory=list)     # (line_no, values)
    dropped: list = field(default_factory=list)  # (line_no, field_count, raw record)

    @property
    def second(self):
        return self.modified_at.replace(microsecond=0)

    @property
    def loadable(self):
        return all(c in self.header for c in FEED_COLUMNS)

    def value(self, values, name):
        if name not in self.header:
            return None
        i = self.header.index(name)
        return values[i] if i < len(values) else None


def _null(v):
    return None if v == "" or v in NULL_TOKENS else v


def read_files(tables_dir: str, folder: str = "feed_lines") -> list[ParsedFile]:
    table = pq.read_table(f"{tables_dir}/{folder}.parquet").to_pylist()
    by_path: dict[str, list] = {}
    for row in table:
        by_path.setdefault(row["path"], []).append(row)
    files = []
    for path, rows in by_path.items():
        rows.sort(key=lambda r: r["line_no"])
        lines = [r["line"] for r in rows]
        pf = ParsedFile(path, max(r["modified_at"] for r in rows), len(rows))
        pf.has_bom = lines[0].startswith(BOM)
        reader = csv.reader([ln + "\n" for ln in lines])
        start = 0
        first = True
        for rec in reader:
            end = reader.line_num
            if first:
                rec[0] = rec[0][1:] if rec and rec[0].startswith(BOM) else (rec[0] if rec else "")
                pf.header = rec
                first = False
            elif rec:
                if len(rec) > len(pf.header):
                    pf.dropped.append((start, len(rec), "\n".join(lines[start:end])))
                else:
                    pf.kept.append((start, [_null(v) for v in rec]))
            start = end
        files.append(pf)
    files.sort(key=lambda f: (f.second, f.path))
    return files


def fill(name, value):
    if value is None:
        return "" if name == "mesg_date_d" else "0"
    return value


def label_of(path):
    m = re.search(r"(\d{8})_(\d{8})", path.rsplit("/", 1)[-1])
    return m.group(0) if m else None


def staging_rows(f: ParsedFile, label):
    return [tuple(fill(c, f.value(v, c)) for c in FEED_COLUMNS) + (label,) for _, v in f.kept]


def history(files):
    out = []
    for f in files:
        if not f.loadable:
            continue
        for line_no, v in f.kept:
            row = {c: fill(c, f.value(v, c)) for c in FEED_COLUMNS}
            row.update(path=f.path, line_no=line_no, second=f.second, FileDate=label_of(f.path))
            out.append(row)
    return out
