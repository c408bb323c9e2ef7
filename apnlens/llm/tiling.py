"""Benchmark leaks found by greedy string tiling."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters of scripts that put no spaces between words; each counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003134f"
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

LEAKS = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("coverage", T.DoubleType()),
    T.StructField("tiles", T.ArrayType(T.StructType([
        T.StructField("doc_word", T.IntegerType()), T.StructField("item_word", T.IntegerType()),
        T.StructField("words", T.IntegerType())])))]))


def run_hashes(numbers: np.ndarray, widths: list[int]) -> list[np.ndarray]:
    """Karp-Rabin hashes of every run of each of the ``widths``, all from one running sum."""
    factors = np.array([[BASE], [INVERSE]], np.uint64).repeat(len(numbers) + 1, axis=1)
    factors[:, 0] = 1
    powers, back = np.cumprod(factors, axis=1, dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(numbers.astype(np.uint64) * powers[:-1])))
    return [(sums[width:] - sums[:len(sums) - width]) * back[:len(sums) - width] if width <= len(numbers)
            else np.zeros(0, np.uint64) for width in widths]


def equal_runs(text: np.ndarray, item: np.ndarray, text_free: np.ndarray, item_free: np.ndarray,
               width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``width`` free words begin that the text and the item share (by their hashes)."""
    (of_text,), (of_item,) = run_hashes(text, [width]), run_hashes(item, [width])
    taken = (np.concatenate(([0], np.cumsum(~free))) for free in (text_free, item_free))
    text_at, item_at = (np.flatnonzero(before[width:] == before[:-width]) for before in taken)
    item_at = item_at[np.argsort(of_item[item_at], kind="stable")]
    low, high = (np.searchsorted(of_item[item_at], of_text[text_at], side) for side in ("left", "right"))
    times = high - low
    seed = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
    return np.repeat(text_at, times), item_at[seed]


def greedy_tiles(text: np.ndarray, item: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """The tiles that cover an item with passages of a text: (text word, item word, words).

    Again and again, the longest match whose words are all free is marked in both; ties go to the
    earlier item word, then to the earlier text word. Matches are looked for from long runs to short
    ones of ``shortest`` words, each time half as long, among the words that are still free. So a
    repetitive text, where short runs match nearly everywhere, is covered before those are tried.
    """
    text_free, item_free = np.ones(len(text), bool), np.ones(len(item), bool)
    width = min(len(text), len(item))
    tiles = []
    while width >= shortest:
        text_at, item_at = equal_runs(text, item, text_free, item_free, width)
        order = np.lexsort((item_at, text_at - item_at))
        text_at, item_at = text_at[order], item_at[order]
        while len(item_at):
            opens = np.flatnonzero((np.diff(item_at, prepend=-2) != 1) | (np.diff(text_at, prepend=-2) != 1))
            runs = np.diff(np.append(opens, len(item_at)))
            longest = opens[runs == runs.max()]
            best = longest[np.lexsort((text_at[longest], item_at[longest]))[0]]
            t, i, length = int(text_at[best]), int(item_at[best]), int(runs.max()) + width - 1
            differ = np.flatnonzero(text[t:t + length] != item[i:i + length])
            if len(differ):  # different runs with one hash
                kept = (text_at - item_at != t - i) | (item_at > i + differ[0]) | (item_at + width <= i + differ[0])
            else:
                tiles.append((t, i, length))
                text_free[t:t + length] = item_free[i:i + length] = False
                kept = ((text_at >= t + length) | (text_at + width <= t)) & ((item_at >= i + length) | (item_at + width <= i))
            text_at, item_at = text_at[kept], item_at[kept]
        if width == shortest or not item_free.any():
            break
        width = max(shortest, width // 2)
    return tiles


@dataclass(frozen=True)
class Items:
    """Benchmark items with the hashes of their word runs, sorted.

    Items of fewer words than such a run are kept in ``shorter``, by their own length each.
    """

    vocabulary: dict[str, int]
    words: list[np.ndarray]
    ids: list[int]
    hashes: np.ndarray
    item: np.ndarray
    shortest: int
    shorter: list[Items]

    @classmethod
    def of(cls, texts: list[tuple[int, str]], shortest: int) -> Items:
        by_length: dict[int, list[tuple[int, str]]] = {}
        for item, text in texts:
            by_length.setdefault(min(len(WORD.findall(text.lower())), shortest), []).append((item, text))
        texts = by_length.get(shortest, [])
        shorter = [cls.of(by_length[length], length) for length in range(1, shortest) if length in by_length]
        vocabulary: dict[str, int] = {}
        words = [np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in WORD.findall(text.lower())], np.int64)
                 for _, text in texts]
        hashes = [run_hashes(own, [shortest])[0] for own in words]
        flat = np.concatenate([np.zeros(0, np.uint64), *hashes])
        item = np.repeat(np.arange(len(words)), list(map(len, hashes))) if words else np.zeros(0, np.int64)
        order = np.argsort(flat, kind="stable")
        return cls(vocabulary, words, [i for i, _ in texts], flat[order], item[order], shortest, shorter)

    def leaks(self, text: str, coverage: float) -> list[dict]:
        """The items of which tiles cover at least the share ``coverage``."""
        return sum((items.leaks(text, coverage) for items in self.shorter), self._own_leaks(text, coverage))

    def _own_leaks(self, text: str, coverage: float) -> list[dict]:
        if not len(self.hashes):
            return []
        words = np.fromiter(map(self.vocabulary.get, WORD.findall(text.lower()), repeat(0)), np.int64)
        hashes, = run_hashes(words, [self.shortest])
        low, high = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        at = np.flatnonzero(high > low)
        found = []
        for i, own in self._seeds(hashes[at], at, low[at], high[at]):
            # Only the text from the first to the last run that the item may share can hold it.
            first, last = int(own[0]), int(own[-1]) + self.shortest
            item = self.words[i]
            if len(own) * self.shortest < coverage * len(item):
                continue  # too few runs to cover enough of it
            tiles = greedy_tiles(words[first:last], item, self.shortest)
            share = sum(length for *_, length in tiles) / len(item)
            if tiles and share >= coverage:
                found.append({"item_id": self.ids[i], "coverage": share, "tiles": [
                    {"doc_word": first + a, "item_word": b, "words": n} for a, b, n in sorted(tiles)]})
        return found

    def _seeds(self, hashes: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each item that may share runs with a text, and where those begin in the text."""
        different, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        times = high[first] - low[first]
        entry = np.repeat(low[first] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, run = self.item[entry], np.repeat(np.arange(len(different)), times)
        for i in np.unique(item).tolist():
            shared = np.zeros(len(different), bool)
            shared[run[item == i]] = True
            yield i, at[shared[number]]


def leaked_items(text: Column, items: Items, coverage: float) -> Column:
    """For each text, the items it holds: id, share covered, and tiles. Empty for null."""
    @F.arrow_udf(LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        from pyspark.sql.pandas.types import to_arrow_type
        return pa.array([items.leaks(t or "", coverage) for t in texts.to_pylist()], to_arrow_type(LEAKS))
    return leaks(text)


def item_blocks(benchmark: DataFrame, item: str, text: str, shortest: int, block_bytes: int) -> list[Items]:
    """The benchmark in blocks of about ``block_bytes``, so that a block always fits a task.

    Null ids and texts are left out, repeated rows count once.
    """
    rows = benchmark.select(F.col(item).alias("id"), F.col(text).alias("text")).dropna().distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    return [Items.of([(r["id"], r["text"]) for r in
                      rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b).orderBy("id", "text").collect()],
                     shortest) for b in range(blocks)]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                    item: str = "item_id", item_text: str = "text", shortest: int = 5, coverage: float = 0.8,
                    block_bytes: int = 8 << 20) -> DataFrame:
    """``key, item_id, coverage, tiles``: the benchmark items that each document holds.

    Words are compared without case and punctuation. A document holds an item if greedy string
    tiling covers at least ``coverage`` of the item's words with matches of ``shortest`` or more
    words; their order doesn't matter, so passages with moved sentences are found. Items shorter
    than ``shortest`` words have to occur as a whole. In scripts without spaces, such as Chinese,
    each character counts as a word. Null and empty texts hold nothing. Repeated documents
    each give their rows. The documents are read once for each ``block_bytes`` of benchmark text.
    """
    found = None
    for items in item_blocks(benchmark, item, item_text, shortest, block_bytes):
        part = docs.select(F.col(key).alias(key), F.explode(leaked_items(F.col(text), items, coverage)).alias("leak")) \
            .select(key, "leak.*")
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", shortest: int = 5, coverage: float = 0.8,
                  block_bytes: int = 8 << 20) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, as ``benchmark_leaks`` finds them."""
    for items in item_blocks(benchmark, item, item_text, shortest, block_bytes):
        docs = docs.where(F.size(leaked_items(F.col(text), items, coverage)) == 0)
    return docs
