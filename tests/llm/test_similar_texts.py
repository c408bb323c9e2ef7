"""Groups of similar texts against a comparison of all pairs."""

from __future__ import annotations

import random

from apnlens.llm import minhash
from apnlens.llm.minhash import shingle_hashes, similar_text_groups

SCHEMA = "doc_id long, text string, class string, size int, bucket long"


def table(spark, rows):
    return spark.createDataFrame([(key, text, "x", 1, 2) for key, text in rows], SCHEMA)


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(zip(*(words[i:] for i in range(width)))) if len(words) >= width else frozenset([tuple(words)] if words else [])


def groups(rows, width: int, percent: int) -> list:
    """The smallest key that each row reaches over similar rows."""
    sets = [shingles(text, width) for _, text in rows]
    near = [[j for j, other in enumerate(sets) if own and 100 * len(own & other) >= percent * len(own | other)] or [i]
            for i, own in enumerate(sets)]
    least = [key for key, _ in rows]
    while True:
        known = [[least[j] for j in near[i] + [i] if least[j] is not None] for i in range(len(rows))]
        new = [min(keys) if keys else None for keys in known]
        if new == least:
            return new
        least = new


def made_up_copies(picked: random.Random) -> list[tuple[int, str]]:
    """Texts of one source with few or many words replaced, chains of small steps, and others."""
    words = [f"w{i}" for i in range(3000)]
    source = picked.choices(words, k=120)
    texts = []
    for changes in [*range(25)] * 8:
        copy = source[:]
        for at in picked.sample(range(120), changes):
            copy[at] = picked.choice(words)
        texts.append(" ".join(copy))
    step = picked.choices(words, k=80)
    for _ in range(40):
        step = step[2:] + picked.choices(words, k=2)
        texts.append(" ".join(step))
    texts += [" ".join(picked.choices(words, k=picked.randint(1, 60))) for _ in range(100)]
    picked.shuffle(texts)
    return list(enumerate(texts, 10))


def test_groups_equal_all_pairs(spark):
    rows = made_up_copies(random.Random(5))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (5, "ONE"), (None, "one"), (None, "nothing like it"), (None, None),
             (6, "two words"), (7, "long " * 50000), (8, "long long")]
    for width, percent in ((2, 80), (5, 80)):
        found = similar_text_groups(table(spark, rows), shingle=width, percent=percent).collect()
        wanted = [(key, len(shingles(text, width)), group) for (key, text), group in zip(rows, groups(rows, width, percent))]
        assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, wanted))


def test_repeated_rows_and_keys(spark):
    """Made-up copies, some of them as whole rows again, under no key, or under another text's key."""
    rows = made_up_copies(random.Random(6))[:150]
    rows += rows[:40] * 3 + [(None, text) for _, text in rows[20:60]] + [(rows[0][0], text) for _, text in rows[60:80]]
    found = similar_text_groups(table(spark, rows), shingle=2).collect()
    wanted = [(key, len(shingles(text, 2)), group) for (key, text), group in zip(rows, groups(rows, 2, 80))]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, wanted))


def test_whole_sets_are_made_after_unique_texts_are_left_out(spark, monkeypatch):
    plans, written = {}, minhash.written

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return written(df, name)
    monkeypatch.setattr(minhash, "written", noted)
    similar_text_groups(table(spark, [(1, "a b c"), (2, "a b c d")]), shingle=2)
    plan = plans["candidate_sets"]      # the last step comes first
    assert plan.index("ArrowEvalPython") < plan.index("Join LeftSemi")


def test_empty_table(spark):
    assert similar_text_groups(table(spark, [])).isEmpty()
    assert similar_text_groups(table(spark, [(1, None)])).collect()[0]["component_id"] == 1


def test_shingles_are_lower_case_and_distinct():
    assert len(shingle_hashes("A b a B A é".encode(), 2)) == 3
    assert len(shingle_hashes(b"a", 2)) == 1 and len(shingle_hashes(b" ", 2)) == 0
