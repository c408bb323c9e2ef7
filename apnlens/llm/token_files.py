"""Token ids in files: frequent ids take one byte, and lengths are kept apart from values."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apnlens.llm.ordering import in_order, part_totals, size_before
from apnlens.llm.storage import written
from apnlens.llm.words import WordTable, slices

#: What byte-level tokenizers take for one sign, a kind of character each, and white space.
KINDS = "a1!"
WHITE = len(KINDS) + 1

#: English endings that make a token run of their own with the apostrophe before them.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

#: The character that stands for each byte in the vocabulary: its own if that is visible.
VISIBLE = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])
SIGNS = np.where(VISIBLE, np.arange(256), 255 + np.cumsum(~VISIBLE)).astype("<u2")

#: For each control byte, the bytes after the first that each of its four values has.
MORE = np.array([[control >> shift & 3 for shift in (0, 2, 4, 6)] for control in range(256)], np.uint8)

#: Which of its four bytes a value with so many bytes after the first takes: a one in each.
USED = np.tri(4, dtype=np.uint8).view(np.uint32).ravel()


class ByteTokenizer:
    """Encodes texts with a byte-level tokenizer of the tokenizers library, each token run once.

    Such tokenizers cut texts into runs of letters, of digits, of other signs and of white space, and
    merge the bytes of every run by themselves. Here whole batches are cut at once, by the kinds that
    the library gives to their characters, and its model encodes the runs that are new. Texts that
    hold an added token, which is found before texts are cut, are left to the library as a whole.
    """

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals out the cores
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition.decode())
        self._model, self._cutter = self._tokenizer.model, self._tokenizer.pre_tokenizer
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._kinds = np.zeros(0x110000, np.uint8)
        self._ids = WordTable(self._encoded, limit=600_000)

    def _encoded(self, runs: list[bytes]) -> list[bytes]:
        """The ids of each run. No text holds the byte 255, so it parts them."""
        signs = SIGNS[np.frombuffer(b"\xff".join(runs), np.uint8)].tobytes().decode("utf-16-le").split("\xff")
        ids = [[token.id for token in self._model.tokenize(run)] for run in signs]
        ends = accumulate((4 * len(own) for own in ids), initial=0)
        data = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        return [data[a:b] for a, b in pairwise(ends)]

    def _kind(self, char: str) -> int:
        """The number of the sign that ``char`` makes one run with, from 1; else it is white space."""
        return next((kind for kind, sign in enumerate(KINDS, 1)
                     if len(self._cutter.pre_tokenize_str(sign + char)) == 1), WHITE)

    def _kinds_of(self, chars: np.ndarray) -> np.ndarray:
        kinds = self._kinds[chars]
        new = np.unique(chars[kinds == 0])
        if len(new):
            self._kinds[new] = [self._kind(chr(char)) for char in new.tolist()]
            kinds = self._kinds[chars]
        return kinds

    def _run_starts(self, chars: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Whether a run starts at each character; ``first`` marks the first one of each text."""
        kinds, start = self._kinds_of(chars), first.copy()
        white = kinds == WHITE
        # A run takes one space before it; the white space before that is a run of its own.
        start[1:] |= (kinds[1:] != kinds[:-1]) & (white[1:] | (chars[:-1] != ord(" ")))
        start[:-1] |= white[:-1] & ~white[1:] & ~first[1:]
        quotes = np.flatnonzero(start & (chars == ord("'")))
        for ending in ENDINGS:
            at = quotes[quotes + len(ending) < len(chars)]
            for place, letter in enumerate(ending, 1):
                at = at[(chars[at + place] == ord(letter)) & ~first[at + place]]
            start[at + 1] = False
            after = at + len(ending) + 1
            start[after[after < len(chars)]] = True
        return start

    def _joined_runs(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text that holds no added token."""
        texts = texts.cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if ends[0] == ends[-1]:
            return [b""] * len(texts)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        leading = data & 0xC0 != 0x80
        marks = np.zeros(len(data), bool)
        marks[ends[:-1][ends[:-1] < len(data)]] = True
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        marks[leading] = self._run_starts(chars, marks[leading])
        starts = np.flatnonzero(marks)
        runs = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)])
        ids, numbers = self._ids.of(runs)
        found = pa.array(ids, pa.large_binary()).take(pa.array(numbers))
        bounds = np.frombuffer(found.buffers()[1], np.int64)[np.searchsorted(starts, ends)].tolist()
        joined = found.buffers()[2].to_pybytes()
        return [joined[a:b] for a, b in zip(bounds, bounds[1:])]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        encoded = []
        for some in slices(texts, 4_000_000):
            whole = np.zeros(len(some), bool)
            for token in self._added:
                whole |= pc.match_substring(some, token).to_numpy(zero_copy_only=False)
            own = self._joined_runs(pc.if_else(pa.array(whole), "", some))
            for place in np.flatnonzero(whole).tolist():
                ids = self._tokenizer.encode(some[place].as_py(), add_special_tokens=False).ids
                own[place] = np.array(ids, "<u4").tobytes()
            encoded += own
        return encoded


@lru_cache(maxsize=2)
def byte_tokenizer(definition: bytes) -> ByteTokenizer:
    """The tokenizer, made once in each Python worker."""
    return ByteTokenizer(definition)


def token_ids(text: Column, definition: bytes, end: int = 0) -> Column:
    """The ids of each text and ``end`` after them, as the ``low`` and the ``high`` halves of unsigned
    32-bit integers. Apart they compress well, since most vocabularies need only the low ones."""
    @F.arrow_udf("struct<low: binary, high: binary>")
    def ids(texts: pa.Array) -> pa.Array:
        closing = np.array([end], "<u4").tobytes()
        halves = [np.frombuffer(own + closing, "<u2") for own in byte_tokenizer(definition).encode(texts)]
        return pa.StructArray.from_arrays([pa.array([own[half::2].tobytes() for own in halves], pa.binary())
                                           for half in (0, 1)], ["low", "high"])
    return ids(text)


def whole_ids(low: bytes, high: bytes) -> np.ndarray:
    """The ids whose halves ``token_ids`` gives."""
    return np.stack([np.frombuffer(low, "<u2"), np.frombuffer(high, "<u2")], axis=1).view("<u4").ravel()


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data of unsigned 32-bit integers.

    A value takes as few bytes as hold it, one at least. Each control byte has the lengths, less
    one, of four values in two bits each, the first in the lowest bits.
    """
    ranks = ranks.astype("<u4", copy=False)
    more = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    for most in (0xFF, 0xFFFF, 0xFFFFFF):
        more[:len(ranks)] += ranks > most
    data = ranks.view(np.uint8)[USED[more[:len(ranks)]].view(bool)]
    return (more[::4] | more[1::4] << 2 | more[2::4] << 4 | more[3::4] << 6).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` integers that ``pack`` wrote."""
    more = MORE[np.frombuffer(control, np.uint8)].ravel()[:count]
    values = np.zeros(4 * count, np.uint8)
    values[USED[more].view(bool)] = np.frombuffer(data, np.uint8)
    return values.view("<u4")


def ids_by_frequency(ids: DataFrame) -> np.ndarray:
    """All ids that occur, the most frequent first and equally frequent ones in ascending order.

    ``ids`` has the columns ``low`` and ``high``. Counts are added up in each task first; what reaches
    the Spark driver is one row for each id of the vocabulary.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            own = whole_ids(*(b"".join(half.to_pylist()) for half in batch.columns))
            for start in range(0, len(own), 1 << 20):
                counts = np.bincount(own[start:start + (1 << 20)], minlength=len(total))
                counts[:len(total)] += total
                total = counts
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(used, pa.int64()), "times": pa.array(total[used], pa.int64())})

    counts = ids.select("low", "high").mapInArrow(count, "id long, times long")
    rows = counts.groupBy("id").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "id").select("id").toPandas()
    return rows["id"].to_numpy(np.uint32)


def write_token_files(docs: DataFrame, path: str, definition: bytes, key: str = "doc_id", text: str = "text",
                      end: int = 0) -> None:
    """Encode every document and write the ids to ``path`` in ascending order of ``key``.

    ``path/documents`` has ``key, place, n_tokens, control, data``: the ids' frequency ranks as
    ``pack`` writes them, one row for each document, in order over the files. ``path/ids`` has the
    id of each rank. Null texts count as empty, null keys come first, repeated rows stay.
    """
    encoded = docs.select(F.col(key).alias("key"), token_ids(F.col(text), definition, end).alias("ids"))
    staged = written(encoded.select("key", "ids.*"), "token_ids", compression="zstd")
    by_rank = ids_by_frequency(staged)
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))

    @F.arrow_udf("struct<n_tokens: long, control: binary, data: binary>")
    def packed(low: pa.Array, high: pa.Array) -> pa.Array:
        ids = list(map(whole_ids, low.to_pylist(), high.to_pylist()))
        control, data = zip(*(pack(ranks[own]) for own in ids)) if ids else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(map(len, ids), pa.int64()), pa.array(control, pa.binary()), pa.array(data, pa.binary())],
            ["n_tokens", "control", "data"])

    # Packed after the sort, since finding the bounds of its ranges computes every column once more.
    in_order(staged, "key").select("key", "place", packed("low", "high").alias("row")).select("key", "place", "row.*") \
        .write.option("compression", "zstd").parquet(f"{path}/documents")
    docs.sparkSession.createDataFrame([(rank, int(i)) for rank, i in enumerate(by_rank.tolist())], "rank long, id long") \
        .coalesce(1).write.parquet(f"{path}/ids")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``key, start, n_tokens, ids`` of every document that ``write_token_files`` wrote.

    ``start`` is the number of ids before the document; ``ids`` are little-endian unsigned 32-bit
    integers.
    """
    by_rank = spark.read.parquet(f"{path}/ids").orderBy("rank").toPandas()["id"].to_numpy("<u4")
    files = spark.read.parquet(f"{path}/documents")

    @F.arrow_udf("binary")
    def unpacked(count: pa.Array, control: pa.Array, data: pa.Array) -> pa.Array:
        return pa.array([by_rank[unpack(c, d, n)].tobytes() for n, c, d in
                         zip(count.to_pylist(), control.to_pylist(), data.to_pylist())], pa.binary())

    starts = size_before(files, "n_tokens", part_totals(files, "n_tokens"))
    return files.join(starts.select("place", F.col("before").alias("start")), "place") \
        .select("key", "start", "n_tokens", unpacked("n_tokens", "control", "data").alias("ids"))
