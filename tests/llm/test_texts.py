"""Encoders, counts, fingerprints and tilings of single texts against the plain way to get them."""

from __future__ import annotations

import os
import random
import time
import tracemalloc
from collections.abc import Callable
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from apnlens.llm.licence_texts import BSD_DISCLAIMER, TEXTS
from apnlens.llm.licences import TEMPLATES, Templates, word_pairs
from apnlens.llm.piece_bpe import Pieces
from apnlens.llm.simhash import bucket_links, sorted_links, text_fingerprint
from apnlens.llm.tiling import Items, greedy_tiles
from apnlens.llm.token_counts import ForwardTrie
from apnlens.llm.token_files import ByteTokenizer, pack, unpack
from apnlens.llm.words import WordTable, slices

# Made-up texts that are hard to cut: odd spaces, long runs, other scripts, markers as plain text.
ODD = ["", " ", "  ", "   a", "a  ", "a   b ", "▁", "▁ x▁▁y", "\n\n", "\t x", "\n a", " \n", "=" * 700, "a" * 900, " " * 300 + "x",
       "日本語のテキスト", "😀😀👍🏽", "<s> </s> <0x0A>", "a<|endoftext|> b", "\x00a\x01", "é é", "  　x", "the's 'll"]


def definition(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def mixed(parts: list[str], count: int, longest: int) -> list[str]:
    picked = random.Random(7)
    return ["".join(picked.choices(parts, k=picked.randint(1, longest))) for _ in range(count)]


def test_items_of_one_word_and_without_spaces():
    items = Items.of([(1, "Xylophone"), (2, "水は百度で沸騰する"), (3, "水は")], 5)
    assert [leak["item_id"] for leak in items.leaks("a xylophone, then", 0.8)] == [1]
    assert sorted(leak["item_id"] for leak in items.leaks("それは水は百度で沸騰するから", 0.8)) == [2, 3]
    assert items.leaks("xylophones 水 は", 1.1) == [] and [leak["item_id"] for leak in items.leaks("水 は", 0.8)] == [3]


def test_pieces_equal_the_library():
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=definition("piece_bpe_32k.model"))
    own = Pieces(definition("piece_bpe_32k.model"))
    texts = ODD + mixed([" ", "a", "e", "th", "ing", "  ", "\n", "=", "-", "é", "0", "12", "▁", "中", "<"], 5000, 60) \
        + mixed(list("abct=  "), 5000, 80)
    for text, ids in zip(texts, own.encode(pa.array(texts))):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text), text
        assert own.decode(ids) == library.decode(library.encode(text)), text


def test_byte_tokens_equal_the_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition("byte_bpe_50k.json").decode())
    texts = ODD + mixed([" ", "a", "the", "\n", "\t", " ", " ", "1", "23", "!", "'s", "é", "中", "<|endoftext|>",
                         "\x1c", "\x85", "​", "_"], 10000, 12)
    for text, ids in zip(texts, ByteTokenizer(definition("byte_bpe_50k.json")).encode(pa.array(texts))):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_new_words_take_less_time_than_the_library_needs():
    from tokenizers import Tokenizer

    # Made-up words, nearly all different, so that no table of known words helps.
    texts = pa.array([" ".join(mixed(["on", "the", "re", "and", "ing", "ble", "sh", "wh", "er", "ü"], 30000, 9))])

    def seconds(encode: Callable[[], object]) -> float:
        start = time.process_time()
        encode()
        return time.process_time() - start

    library = Tokenizer.from_str(definition("byte_bpe_50k.json").decode())
    ours = min(seconds(partial(ByteTokenizer(definition("byte_bpe_50k.json")).encode, texts)) for _ in range(3))
    assert ours < min(seconds(lambda: library.encode(texts[0].as_py(), add_special_tokens=False).ids) for _ in range(3))


@pytest.mark.parametrize("values", [[], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], list(range(1000))])
def test_packed_ranks_come_back(values):
    control, data = pack(np.array(values, np.uint32))
    assert len(control) == -(-len(values) // 4)
    assert unpack(control, data, len(values)).tolist() == values


def test_forward_scores_equal_all_cuts():
    scores = {"a": -1.0, "b": -1.5, "ab": -2.0, "ba": -2.2, "aba": -2.9, "bb": -2.9}
    trie = ForwardTrie(scores, -20.0)

    def brute(word: str) -> int:
        cuts = []
        for marks in product([0, 1], repeat=len(word) - 1):
            bounds = [0, *(i + 1 for i, mark in enumerate(marks) if mark), len(word)]
            parts = [word[a:b] for a, b in zip(bounds, bounds[1:])]
            if all(part in scores or len(part) == 1 for part in parts):
                spelt = [len(part.encode()) if part not in scores else 0 for part in parts]
                cuts.append((sum(scores.get(part, -20.0 * n) for part, n in zip(parts, spelt)),
                             -sum(n or 1 for n in spelt)))
        return -max((round(score, 9), tokens) for score, tokens in cuts)[1]

    words = ["a", "é", *mixed(["a", "b", "é"], 300, 9)]
    assert trie.tokens(words) == [brute(word) for word in words]
    long = mixed(["a", "b", "é", "ab"], 20, 900)
    assert trie.tokens([*long, "ab"]) == [*trie._shared(long), 1] == [*map(trie._alone, long), 1]
    assert trie.tokens([]) == [] and trie.tokens(["", "ab", "", "a" * 5000]) == [0, 1, 0, 5000]


def test_word_table_forgets_without_changing_results():
    table = WordTable(lambda words: [word.encode() for word in words], limit=2)
    for texts in (["a b c", "", "b"], ["d", "a a"]):
        lists = pa.array([text.split() for text in texts], pa.list_(pa.string()))
        assert table.joined(lists) == ["".join(text.split()).encode() for text in texts]


def test_slices_keep_every_text():
    texts = pa.array(["abc", None, "x" * 50, "", "d"])
    assert [t for run in slices(texts, 4) for t in run.to_pylist()] == ["abc", "", "x" * 50, "", "d"]


def plain_fingerprint(text: str) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split() if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in ODD + mixed(["A ", "b ", "É", "\x0b", " c", " "], 300, 40):
        assert text_fingerprint(text, 4) == plain_fingerprint(text), text


def groups(pairs, values) -> set[frozenset]:
    group = {value: {value} for value in values}
    for a, b in pairs:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for value in group[b]:
                group[value] = group[a]
    return {frozenset(g) for g in group.values()}


def test_bucket_links_connect_what_all_pairs_connect():
    picked = np.random.default_rng(5)
    near = np.uint64(0b1011) ^ (np.uint64(1) << picked.integers(0, 12, 60).astype(np.uint64)) ^ (np.uint64(1) << picked.integers(0, 60, 60).astype(np.uint64))
    values = np.unique(np.concatenate((near, picked.integers(0, 2**63, 40, dtype=np.uint64))))
    wanted = groups([(a, b) for a in values.tolist() for b in values.tolist() if (a ^ b).bit_count() <= 3], values.tolist())
    left, right = bucket_links(values, 3)
    assert len(left) < len(values)
    assert groups(zip(left.tolist(), right.tolist()), values.tolist()) == wanted
    for size in (1, 2, 7, 8, 9):
        some = values[:size]
        links = sorted_links(np.zeros(size, int), np.zeros(size, int), some, 3)
        pairs = [(a % 2**64, b % 2**64) for a, b in zip(*links.to_pydict().values())]
        assert groups(pairs, some.tolist()) == groups([(a, b) for a in some.tolist() for b in some.tolist() if (a ^ b).bit_count() <= 3], some.tolist())


ITEM = "one two three four five six seven eight nine ten. eleven twelve thirteen fourteen fifteen sixteen"


def plain_tiles(text: list[int], item: list[int], shortest: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling by trying every pair of places again for each tile."""
    text, item, tiles = list(text), list(item), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for t in range(len(text)):
                n = 0
                while i + n < len(item) and t + n < len(text) and item[i + n] == text[t + n]:
                    n += 1
                best = min(best, (-n, i, t))
        length, i, t = -best[0], *best[1:]
        if length < shortest:
            return tiles
        tiles.append((t, i, length))
        text[t:t + length], item[i:i + length] = [-1] * length, [-2] * length


def test_tiles_equal_plain_tiling():
    picked = random.Random(3)
    for _ in range(200):
        text, item = ([picked.randint(1, picked.choice([1, 2, 5])) for _ in range(picked.randint(1, 18))] for _ in range(2))
        shortest = picked.randint(1, 5)
        assert greedy_tiles(np.array(text), np.array(item), shortest) == plain_tiles(text, item, shortest)


def test_repetitive_texts_are_tiled_quickly():
    items = Items.of([(1, "0 " * 200), (2, "0 1 " * 90)], 5)
    start = time.process_time()
    tracemalloc.start()
    assert [(leak["item_id"], leak["coverage"]) for leak in items.leaks("0 " * 500_000, 0.8)] == [(1, 1.0)]
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()
    assert [leak["item_id"] for leak in items.leaks("0 1 " * 250_000, 0.8)] == [2]
    assert time.process_time() - start < 10


def test_tiling_finds_moved_sentences():
    items = Items.of([(3, ITEM), (4, "too short"), (5, "")], 5)
    first, second = ITEM.split(". ")
    moved, = items.leaks(f"Before. {second.upper()}, and between {first}!", 0.8)
    assert (moved["item_id"], moved["coverage"]) == (3, 1.0)
    assert [(t["item_word"], t["words"]) for t in moved["tiles"]] == [(10, 6), (0, 10)]
    assert items.leaks(first, 0.8) == [] and items.leaks(first, 0.6)[0]["coverage"] == 10 / 16
    assert items.leaks("", 0.8) == items.leaks("too", 0.8) == items.leaks("a b c d e f", 0.8) == []
    assert items.leaks("far too short", 0.8) == [{"item_id": 4, "coverage": 1.0, "tiles": [{"doc_word": 1, "item_word": 0, "words": 2}]}]
    assert Items.of([], 5).leaks(ITEM, 0.8) == []


def test_tiles_never_cover_a_word_twice():
    items = Items.of([(1, "a b a b a b a b a b c")], 3)
    leak, = items.leaks("a b a b a b c a b a b a b a b", 0.1)
    used = [w for t in leak["tiles"] for w in range(t["item_word"], t["item_word"] + t["words"])]
    assert len(used) == len(set(used)) and leak["coverage"] == len(used) / 11


def test_licences():
    known = Templates(TEMPLATES, 0.8)
    assert known.find("Some text.\nlicensed under the APACHE license, version 2.0")["licence"] == "Apache-2.0"
    assert known.find("Licensed under CC BY-NC 4.0.") == {"licence": "CC-BY-NC-4.0", "likeness": 1.0}
    wrapped = TEMPLATES[4][1].replace(", ", ",\n")
    assert known.find(f"Preface\n\n{wrapped}\n\nCode") == {"licence": "MIT", "likeness": 1.0}
    assert known.find("") is None and known.find("A licensed work under review by the version control team") is None


def test_licence_text_in_paragraphs():
    known = Templates(TEMPLATES, 0.8)
    text = TEMPLATES[4][1].replace("conditions: The", "conditions:\n\nThe").replace("Software. THE", "Software.\n\nTHE")
    assert text.count("\n\n") == 2
    assert known.find(f"MIT License\n\nCopyright (c) 2024 Jane Doe\n\n{text}\n") == {"licence": "MIT", "likeness": 1.0}
    assert known.find(f"{ITEM}\n\n{text}\n\n{ITEM}") == {"licence": "MIT", "likeness": 1.0}
    assert known.find(text.split("\n\n")[2]) is None


@pytest.mark.parametrize("text, name", [
    ("Copyright 2024 Jane Doe. Licensed under CC BY 4.0.", "CC-BY-4.0"),
    ("Released under the MIT License. See LICENSE for details.", "MIT"),
    (f"{ITEM}. Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    (f"{ITEM}, licensed under the Apache License,\nVersion 2.0; {ITEM}", "Apache-2.0"),
    ("This project is licensed under the terms of its owner.", None),
    ("This work is licensed under the GNU General Public License, version 7.", None)])
def test_licence_notices_within_sentences(text, name):
    found = Templates(TEMPLATES, 0.8).find(text)
    assert (found and found["licence"]) == name


@pytest.mark.parametrize("text, name", [
    ("Released under the BSD License.", "BSD-3-Clause"),
    ("Released under the 2-clause BSD license.", "BSD-2-Clause"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
     "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
     "the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice, this list of "
     f"conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n\n{BSD_DISCLAIMER}",
     "BSD-2-Clause"),
    ("You may copy this under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
     "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.", "LGPL-2.1"),
    ("Licensed under CC0 1.0", "CC0-1.0"), ("Licensed under CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"), ("Licensed under CC BY 3.0", "CC-BY-3.0"),
    ("Released under the Unlicense.", "Unlicense"), ("# SPDX-License-Identifier: GPL-2.0-or-later\n", "GPL-2.0"),
    ("This project is licensed under the Acme License.", None)])
def test_common_licences(text, name):
    found = Templates(TEMPLATES, 0.8).find(text)
    assert (found and found["licence"]) == name


def test_licence_texts_in_a_row():
    known = Templates(TEMPLATES, 0.8)
    text = dict(TEXTS)["BSD-3-Clause"].replace("copyright holder nor", "Example Institute for Made-up Studies in the Far North nor")
    assert known.find(text)["licence"] == known.find(f"{text}\n\n{text}")["licence"] == "BSD-3-Clause"


def test_licence_is_the_best_of_all_runs():
    picked = random.Random(5)
    templates = (("A", "red blue red green blue red"), ("B", "green green blue white red blue white"))
    known = Templates(templates, 0.6)
    for _ in range(1000):
        words = picked.choices(["red", "blue", "green", "white", "grey"], k=picked.randint(0, 25))
        best = 0
        for start, end in product(range(len(words)), range(2, len(words) + 1)):
            run = words[start:end]
            for _, text in templates:
                own, other = word_pairs(" ".join(run)), word_pairs(text)
                if len(run) > 1 and set(text.split()) <= set(run) and {tuple(run[:2]), tuple(run[-2:])} <= set(other):
                    best = max(best, 2 * (own & other).total() / (own.total() + other.total()))
        found = known.find(" ".join(words))
        assert (found["likeness"] if found else 0) == (best if best >= 0.6 else 0), words
