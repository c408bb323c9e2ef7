"""The draw of documents that resemble a target, against plain counting and sorting."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from apnlens.llm.importance import draw_like, ranked

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> list[int]:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return [crc32(run.encode()) % 10000 for run in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_draw(rows, target, percent):
    own = [features(text) for _, text in rows]
    source, wanted = Counter(b for f in own for b in f), Counter(b for text in target for b in features(text))
    s, t = source.total() + 10000, wanted.total() + 10000
    result = []
    for (key, _), found in zip(rows, own):
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        drawn = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        luck = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        result.append([key, len(found), weight, None if key is None else weight + luck, None])
    able = sorted((r for r in result if r[0] is not None and r[1] >= 39), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return result


def test_draw_equals_plain_sorting(spark):
    picked = random.Random(8)
    words = ["the", "of", "Zoo", "x1", "É", "straße", "日本", "a-b", "it's", "\x00", "9"] + [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(picked.choices(words, k=picked.randint(0, 80)))) for i in range(700)]
    rows += [(2000, None), (2001, ""), (None, "the of " * 30), (2002, "w1 " * 100000)]
    target = [" ".join(picked.choices(words[:60], k=40)) for _ in range(30)] + [None]
    docs = spark.createDataFrame([(*row, 5, "r") for row in rows], "doc_id long, text string, score int, rank string").repartition(6)
    found = draw_like(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=25)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(repr, map(list, found.collect()))) == sorted(map(repr, plain_draw(rows, target, 25)))
    assert draw_like(docs.limit(0), docs.limit(0), percent=25).isEmpty()


@pytest.mark.parametrize("count", [0, 1, 5, 3000])
def test_ranks_with_equal_scores(spark, count):
    picked = random.Random(count)
    rows = [(i, picked.choice([0, 0, 0, 1, -5])) for i in range(count)] * 2
    found = ranked(spark.createDataFrame(rows, "k long, s long").repartition(7), "s", "k").orderBy("rank").collect()
    assert [(r["k"], r["s"]) for r in found] == sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [r["rank"] for r in found] == list(range(1, len(rows) + 1))
