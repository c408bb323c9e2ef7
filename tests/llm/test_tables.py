"""Operators over small tables with nulls, repeated rows, empty texts and clashing columns."""

from __future__ import annotations

import hashlib
import math
import os
import random
from urllib.parse import urljoin

import numpy as np
import pytest
from pyspark.sql import functions as F

from apnlens.llm.components import connected_components
from apnlens.llm.jobs import piece_round_trip, quality_votes, tokenizer_file
from apnlens.llm.licences import licence
from apnlens.llm.quality import quality_score
from apnlens.llm.sharding import balanced_shards, write_shards
from apnlens.llm.simhash import first_of_each_group, near_copy_groups
from apnlens.llm.tiling import benchmark_leaks, without_leaks
from apnlens.llm.token_counts import piece_scores, token_count
from apnlens.llm.token_files import read_token_files, write_token_files
from apnlens.llm.url_filter import judge_pages, page_links
from apnlens.llm.vantage import nearest_neighbours

#: Columns that share names with what the operators return or use inside.
SCHEMA = "doc_id long, text string, lang string, place long, row int, fingerprint string, score double, shard int"

LONG = " ".join(f"word{i % 977} w{i}" for i in range(20000))
ITEM = "a passage of the benchmark that no document should ever hold in whole or in part"


def documents(spark, rows):
    return spark.createDataFrame([(key, text, "en", 1, 2, "x", 0.5, 9) for key, text in rows], SCHEMA)


ROWS = [(1, "one two three four five six"), (2, "One  two\nthree four five SIX"), (2, "One  two\nthree four five SIX"),
        (3, None), (4, ""), (None, "no key here at all"), (None, None), (5, LONG), (6, LONG + " end"), (7, f"x {ITEM} y"),
        (8, f"x {ITEM} y"), (9, "word")]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS)


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, [])


def test_connected_components(spark):
    picked = random.Random(3)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(160, 100), (7, 7), (None, 5), (200, 201)]
    edges = [e if picked.random() < 0.5 else e[::-1] for e in edges] * 2
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 161), 100), 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a string, b string"), "a", "b").isEmpty()


def test_near_copy_groups(docs, empty):
    found = near_copy_groups(docs).collect()
    assert len(found) == len(ROWS)
    group = {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None}
    assert group == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7, 8: 7, 9: 9}
    assert sorted(r["component_id"] or 0 for r in found if r["doc_id"] is None) == [0, 3]
    assert near_copy_groups(empty).isEmpty()


def test_first_of_each_group(docs, empty):
    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3, 5, 7, 9]
    assert first_of_each_group(documents(docs.sparkSession, [(2, "a b")] * 3)).count() == 1
    assert first_of_each_group(empty).isEmpty()


def test_balanced_shards(spark, docs, empty, tmp_path):
    rows = [(i % 50 or None, "x" * (i * 37 % 91)) for i in range(400)] + [(17, None)] * 200
    sharded = balanced_shards(documents(spark, rows).repartition(5), 7)
    found = sharded.orderBy("shard", "slot").collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in found) == sorted((k or 0, t or "") for k, t in rows)
    assert [r["doc_id"] or 0 for r in found] == sorted(k or 0 for k, _ in rows)
    sizes = {}
    for r in found:
        own = sizes.setdefault(r["shard"], [])
        assert r["slot"] == len(own) and r["size"] == len(r["text"] or "") + 1
        own.append(r["size"])
    totals = [sum(own) for own in sizes.values()]
    assert list(sizes) == list(range(7)) and max(totals) - min(totals) < 2 * 92
    write_shards(sharded, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)
    assert balanced_shards(empty, 7).isEmpty()
    assert balanced_shards(docs, 3).count() == len(ROWS)


def test_shards_equal_plain_sums(spark):
    picked = random.Random(6)
    sizes = [picked.choice([0, 1, 50, 9000, 400000]) for _ in range(230)] + [0]
    docs = spark.range(len(sizes)).select(F.col("id").alias("doc_id"), F.repeat(
        F.lit("x"), F.lit(sizes)[F.col("id").cast("int")]).alias("text")).repartition(9)
    total, before, wanted, slots = sum(sizes) + len(sizes), 0, [], {}
    assert total > 16 << 20
    for key, size in enumerate(sizes):
        shard = before * 8 // total
        wanted.append((key, shard, slots.setdefault(shard, 0)))
        slots[shard] += 1
        before += size + 1
    found = balanced_shards(docs, 8).select("doc_id", "shard", "slot").orderBy("doc_id").collect()
    assert list(map(tuple, found)) == wanted and max(slots) == 7


def test_token_files(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    definition = tokenizer_file("byte_bpe_50k.json", None)
    library = Tokenizer.from_str(definition.decode())
    write_token_files(docs, str(tmp_path / "files"), definition)
    found = read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert [r["key"] or 0 for r in found] == sorted(key or 0 for key, _ in ROWS)
    texts, start = {key: text for key, text in ROWS if key is not None}, 0
    for r in found:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == start and r["n_tokens"] == len(ids)
        if r["key"] is not None:
            assert ids == library.encode(texts[r["key"]] or "", add_special_tokens=False).ids + [0]
        start += len(ids)
    write_token_files(empty, str(tmp_path / "none"), definition)
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()


def test_benchmark_leaks(spark, docs, empty):
    items = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, None), (None, ITEM), (3, "short"), (4, LONG)], "item_id long, text string")
    wanted = [(5, 4), (6, 4), (7, 1), (8, 1)]
    for block in (1 << 20, 1000):
        assert sorted((r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, items, block_bytes=block * 300).collect()) == wanted
    clean = without_leaks(docs, items)
    assert clean.columns == docs.columns and clean.count() == len(ROWS) - 4
    assert benchmark_leaks(empty, items).isEmpty() and benchmark_leaks(docs, items.limit(0)).isEmpty()
    assert without_leaks(docs, items.limit(0)).count() == len(ROWS)


def test_columns_of_texts(docs, empty):
    model = tokenizer_file("piece_bpe_32k.model", None)
    row = docs.withColumn("n", token_count(F.col("text"), model, piece_scores(docs, model))).withColumn("found", licence(F.col("text")))
    counts = {r["doc_id"]: r["n"] for r in row.collect()}
    assert counts[3] == counts[4] == 0 and counts[1] >= 6 and counts[5] >= 40000
    assert piece_round_trip(docs, model).count() == len(ROWS)
    assert piece_round_trip(empty, model).isEmpty()


def test_round_trip_encodes_each_text_once(docs):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model", None)
    library = SentencePieceProcessor(model_proto=model)
    found = piece_round_trip(docs, model)
    assert found._jdf.queryExecution().executedPlan().toString().count("(text#") == 1
    texts = {key: text or "" for key, text in ROWS if key is not None}
    for r in found.where("doc_id IS NOT NULL").collect():
        ids = library.encode(texts[r["doc_id"]])
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_white_space_and_long_words_are_counted(spark, empty):
    model = tokenizer_file("piece_bpe_32k.model", None)
    # Made-up rows: plain words, indented code, one long word and one long run of a letter.
    texts = ["if x", "if x:\n        y", "x" * 1_000_000, "q9" * 500_000, " " * 64, "", None, *["if x"] * 9]
    docs = documents(spark, list(enumerate(texts)))
    scores = piece_scores(docs, model)
    assert abs(sum(math.exp(score) for score in scores) - 1) < 1e-9
    counts = {r["doc_id"]: r["n"] for r in docs.select("doc_id", token_count(F.col("text"), model, scores).alias("n")).collect()}
    # A colon, the line break's byte, seven spaces as one piece, and the last word.
    assert counts[0] == 2 and counts[1] == counts[0] + 4
    assert 60_000 <= counts[2] <= 1_000_001 and counts[3] >= 500_000
    assert 4 <= counts[4] <= 8 and counts[5] == counts[6] == 0
    assert len(set(piece_scores(empty, model))) == 1


def test_quality_of_held_out_texts(spark):
    picked = random.Random(11)
    words = ["".join(picked.choices("aeinrst", k=picked.randint(2, 8))) for _ in range(400)]
    # Made-up documents: plain prose is good, shouted lists are bad.
    rows = [(i, " ".join(picked.choices(words, k=60)) if i % 4 else " ".join(w.upper() + "!!" for w in picked.choices(words, k=60)))
            for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in rows] + [(None, 1), (5, None), (9999, 0)], "doc_id long, quality int")
    docs = documents(spark, [*rows, (1000, None), (1001, "")])
    votes = quality_votes(docs, labels)
    found = {r["doc_id"]: r["q"] for r in docs.withColumn("q", quality_score(F.col("text"), votes)).collect()}
    assert all(0 <= q <= 1 for q in found.values()) and found[1000] == found[1001]
    assert np.mean([(found[i] >= 0.5) == (i % 4 > 0) for i, _ in rows]) > 0.98
    assert quality_votes(docs, labels.limit(0)) is None
    assert docs.select(quality_score(F.col("text"), None).alias("q")).first()["q"] == 0.5


# Made-up addresses and pages.
PAGES = [(1, "http://Shop.Example.COM/en/a?x#y", None), (2, None, None), (3, "no scheme", ""), (4, "https://bad.net/es/1", "<p>"),
         (5, "https://other.org/copy", '<link rel="canonical" href="https://bad.net/es/1">'),
         (6, "https://third.org/old", "<META http-equiv='refresh' content='0; url=https://other.org/copy'>"),
         (7, "https://www.example.com/en/x", '<link href="https://bad.net/es/1" rel=canonical>'),
         (8, "https://www.clean.org/a/?utm_source=f", "<p>"), (8, "https://www.clean.org/a/?utm_source=f", "<p>"),
         (9, "http://example.com", '<link rel="stylesheet" href="https://bad.net/es/1">')]


def test_url_rules(spark):
    pages = spark.createDataFrame([(*page, "r", "v") for page in PAGES], "page_id long, url string, html string, rule string, verdict string")
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("block", "net/es/")]
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_pages(pages, rules).collect()}
    assert found == {
        1: ("shop.example.com", "/en/a", "example.com/en/", "block"), 2: ("", "", None, "allow"), 3: ("", "", None, "allow"),
        4: ("bad.net", "/es/1", "net/es/", "block"), 5: ("other.org", "/copy", None, "block"),
        6: ("third.org", "/old", None, "block"), 7: ("www.example.com", "/en/x", "example.com/en/", "block"),
        8: ("www.clean.org", "/a/", None, "allow"), 9: ("example.com", "", None, "allow")}
    assert judge_pages(pages, rules).count() == len(PAGES) and judge_pages(pages.limit(0), rules).isEmpty()
    freed = judge_pages(pages, [*rules, ("allow", "www.example.com/en/")]).where("page_id in (5, 7)").collect()
    assert {r["verdict"] for r in freed} == {"allow"}


def test_addresses_without_scheme_are_not_linked(spark):
    # Made-up pages; the first names a blocked address as its own.
    pages = [(1, "notes.txt", '<link rel="canonical" href="https://bad.net/es/1">'), (2, "mailto:a@b.c", None), (3, "other", ""), (4, "", "")]
    found = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), [("block", "net/es/")])
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {1: "block", 2: "allow", 3: "allow", 4: "allow"}


def test_verdicts_follow_links_as_a_plain_search_does(spark):
    picked = random.Random(12)
    # Made-up sites: one in eight is blocked by a rule, one in eight allowed.
    urls = [f"https://{picked.choice(['bad', 'good', *'abcdef'])}.org/p{i}" for i in range(300)]
    links = {url: picked.choice(urls) for url in picked.sample(urls, 190)}
    pages = [(i, url, f'<link rel="canonical" href="{links[url]}">' if url in links else None) for i, url in enumerate(urls)]
    found = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"),
                        [("block", "bad.org/"), ("allow", "good.org/")])
    near = {url: {links.get(url, url)} | {source for source, target in links.items() if target == url} for url in urls}
    for row in found.collect():
        reached, to_do = set(), [urls[row["page_id"]]]
        while to_do:
            url = to_do.pop()
            if url not in reached:
                reached.add(url)
                to_do.extend(near[url])
        blocked, allowed = (any(f"/{name}.org" in url for url in reached) for name in ("bad", "good"))
        own = urls[row["page_id"]]
        assert row["verdict"] == ("block" if "/bad.org" in own or blocked and not allowed else "allow")


def test_relative_links(spark):
    # Made-up pages; targets as Python's urljoin gives them.
    links = ["page.html", "../es/x", "../../../x", "./", "..", "a/./b/../c?d=../e#f", "?q=1", "#top", "/a/../b", "//cdn.org/y", "http://z.org/../k",
             "x?to=http://z.org/", "mailto:a@b.c"]
    pages = [f"https://site.org{path}" for path in ("", "/", "/en/a/page?x=/1/2#/3", "/en/a/")]
    rows = [(page, f'<link rel="canonical" href="{link}">') for page in pages for link in links]
    found = {tuple(r) for r in page_links(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert found == {(page, link if "://z.org/.." in link else urljoin(page, link))
                     for page in pages for link in links[:-1]}
    based = [("https://site.org/a/b", '<base href="/c/d/"><meta http-equiv="refresh" content="0; url=../e">')]
    assert page_links(spark.createDataFrame(based, "url string, html string")).first()["target"] == "https://site.org/c/e"
    blocked = judge_pages(spark.createDataFrame([(1, "https://site.org/en/a", '<link rel="canonical" href="../es/x">')],
                                                "page_id long, url string, html string"), [("block", "site.org/es/")])
    assert blocked.first()["verdict"] == "block"


@pytest.mark.parametrize("factor", [1.0, 1.15])
def test_nearest_neighbours(spark, factor):
    picked = np.random.default_rng(2)
    centres = picked.normal(size=(12, 16))
    vectors = [(i, (centres[i % 12] + picked.normal(size=16) * 0.4).astype(np.float32).tolist()) for i in range(1500)]
    vectors += [(i, vectors[3][1]) for i in range(1500, 1700)] + [vectors[20]] * 5
    odd = [(5001, None), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [None] * 16), (5005, [float("inf")] * 16),
           (None, [1.0] * 16), (5006, [1.0, 2.0]), (5020, [2.0, 2.0]), (5007, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, factor=factor, shard_rows=400, block_rows=30).collect()
    usable = dict(vectors)
    ids, points = np.array(list(usable)), np.array(list(usable.values()), np.float64)
    hits = total = 0
    for query in (i for i in usable if i % 20 == 0):
        scores = points @ points[ids == query][0]
        order = [int(ids[i]) for i in np.lexsort((ids, -np.round(scores, 9))) if ids[i] != query][:20]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [rank for rank, *_ in own] == list(range(1, 21))
        assert np.allclose([s for *_, s in own], [scores[ids == i][0] for _, i, _ in own])
        hits, total = hits + len({i for _, i, _ in own} & set(order)), total + 20
    assert hits == total if factor == 1 else hits >= 0.9 * total
    assert [(r["vec_id"], r["score"]) for r in found if r["query_id"] == 5020] == [(5006, 6.0)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).isEmpty()


def test_neighbours_of_equal_score_are_the_smallest_ids(spark):
    picked = np.random.default_rng(9)
    points = np.unique(picked.integers(-2, 3, (1500, 6)), axis=0)
    points = picked.permutation(points[np.any(points != 0, axis=1)])
    table = spark.createDataFrame([(i, own) for i, own in enumerate(points.astype(float).tolist())], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, shard_rows=300, block_rows=30).collect()
    for query in range(0, len(points), 20):
        scores = points @ points[query]
        order = [i for i in np.lexsort((np.arange(len(points)), -scores)).tolist() if i != query][:20]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == order
