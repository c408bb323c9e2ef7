"""Byte-pair encoding by the pieces of a SentencePiece model, merged in vectorised rounds."""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from apnlens.llm.words import WordTable, slices, split_at_spaces

SPACE = "▁"
#: Symbols are piece ids, or this plus the code point for characters that are no piece.
CHARACTER = 1 << 24
NEVER = np.iinfo(np.int64).max

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class Pieces:
    """The pieces of a byte-pair model and the table of pairs that merge.

    The model has to escape spaces, put one before the text and leave the text as it is otherwise.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        if vocabulary.normalize(" a  Éﬁ\n ") != SPACE * 2 + "a" + SPACE * 2 + "Éﬁ\n" + SPACE:
            raise ValueError("the model changes texts before it cuts them, which is not supported")
        ids = range(vocabulary.get_piece_size())
        names = [vocabulary.id_to_piece(i) for i in ids]
        special = {i for i in ids if vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i)}
        self.unknown = vocabulary.unk_id()
        self.ids = {names[i]: i for i in ids if i not in special}
        if any(a != SPACE and b == SPACE for name in self.ids for a, b in zip(name, name[1:])):
            raise ValueError("the model has pieces that run over the end of a word")
        self.bytes = {int(names[i][3:-1], 16): i for i in ids if vocabulary.is_byte(i)}
        values = {i: bytes([b]) for b, i in self.bytes.items()}
        surfaces = [values.get(i, b"") if i in special else names[i].replace(SPACE, " ").encode() for i in ids]
        surfaces[self.unknown] = " ⁇ ".encode()
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.digits = pa.array([f"{i},".encode() for i in ids], pa.large_binary())
        self._pairs(vocabulary)
        self.words = WordTable(self.encode_words)

    def _pairs(self, vocabulary) -> None:
        """Sorted keys of the pairs that merge, with the piece and its rank (0 merges first)."""
        ranks = {score: rank for rank, score in enumerate(sorted({vocabulary.get_score(i) for i in self.ids.values()}, reverse=True))}
        pairs = []
        for piece, merged in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((self.key(left, right), merged, ranks[vocabulary.get_score(merged)]))
        pairs.sort()
        self.keys, self.merged, self.ranks = (np.array(x, dtype=np.int64) for x in zip(*pairs))
        self.first = np.arange(0x110000, dtype=np.int32) + CHARACTER
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.first[ord(piece)] = i

    def _symbol(self, text: str) -> int | None:
        return self.ids.get(text, CHARACTER + ord(text) if len(text) == 1 else None)

    @staticmethod
    def key(left, right):
        return left * (1 << 26) + right

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair (``NEVER`` if it doesn't merge) and the piece it merges to."""
        key = self.key(left, right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = self.keys[at] == key
        return np.where(known, self.ranks[at], NEVER), self.merged[at]

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words, which lie one after another in a flat array.

        Each round finds the smallest pair rank of every word and merges the pairs of that rank
        at once, from the left where they overlap. Words in which a merge opens a pair of no
        higher rank merge only the leftmost, as one merge after another would. Words leave the
        array when nothing in them merges. Returns the symbols and their word numbers.
        """
        word = np.repeat(np.arange(len(sizes)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank, piece = np.full(len(symbols), NEVER), np.zeros(len(symbols), np.int64)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner], piece[inner] = self.look_up(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            counts = np.diff(np.append(starts, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, starts), counts)
            going = best != NEVER
            if not going.all():
                done.append((symbols[~going], word[~going]))
                symbols, word, rank, piece, best = (x[going] for x in (symbols, word, rank, piece, best))
                if not len(symbols):
                    break
            hits = self._leftmost(np.flatnonzero(rank == best), symbols, word, piece, best)
            symbols[hits] = piece[hits]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            changed = (np.cumsum(keep) - 1)[hits]
            symbols, word, rank, piece = symbols[keep], word[keep], rank[keep], piece[keep]
            changed = np.concatenate((changed, changed[changed > 0] - 1))
            rank[changed] = NEVER
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed], piece[changed] = self.look_up(symbols[changed], symbols[changed + 1])
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _leftmost(self, hits: np.ndarray, symbols: np.ndarray, word: np.ndarray, piece: np.ndarray,
                  best: np.ndarray) -> np.ndarray:
        """The pairs of ``hits`` to merge in this round."""
        number = np.arange(len(hits))
        opens = np.concatenate(([True], hits[1:] != hits[:-1] + 1))
        hits = hits[(number - np.maximum.accumulate(np.where(opens, number, 0))) % 2 == 0]
        later = np.concatenate(([False], word[hits[1:]] == word[hits[:-1]]))
        if not later.any():
            return hits
        several = later | np.append(later[1:], False)
        own, end = hits[several], len(word) - 1
        before, after = np.maximum(own - 1, 0), np.minimum(own + 2, end)
        left = symbols[before].copy()
        touching = np.concatenate(([False], own[1:] == own[:-1] + 2))
        left[touching] = piece[own[:-1]][touching[1:]]
        low = (self.look_up(left, piece[own])[0] <= best[own]) & (own > 0) & (word[before] == word[own])
        low |= (self.look_up(piece[own], symbols[after])[0] <= best[own]) & (own + 2 <= end) & (word[after] == word[own])
        return hits[~(later & np.isin(word[hits], word[own[low]]))] if low.any() else hits

    def encode_words(self, words: list[str]) -> Iterable[bytes]:
        """The ids of each word with a space put before it, as little-endian 32-bit integers.

        Words are merged some thousands at a time, so that their arrays stay in the processor's
        cache.
        """
        return [ids for i in range(0, len(words), 4096) for ids in self._encode_some(words[i:i + 4096])]

    def _encode_some(self, words: list[str]) -> list[bytes]:
        text = "".join([SPACE + word for word in words]).replace(" ", SPACE)
        symbols = self.first[np.frombuffer(text.encode("utf-32-le"), np.uint32)].astype(np.int64)
        ids, word = self.merge(symbols, np.fromiter(map(len, words), np.int64, len(words)) + 1)
        other = np.flatnonzero(ids >= CHARACTER)
        if len(other):
            spelt = [[self.bytes.get(b, self.unknown) for b in chr(s - CHARACTER).encode()] if self.bytes
                     else [self.unknown] for s in ids[other].tolist()]
            times = np.ones(len(ids), np.int64)
            times[other] = list(map(len, spelt))
            ids, word, other = np.repeat(ids, times), np.repeat(word, times), np.repeat(ids >= CHARACTER, times)
            ids[other] = np.concatenate(spelt)
        data = ids.astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(word, minlength=len(words))) * 4).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, word by word: no piece runs from one word into the next."""
        return [ids for run in slices(texts) for ids in self.words.joined(words_of(run))]

    def decode(self, ids: bytes) -> str:
        """The text of ids, without the space that encoding puts first."""
        return entries(self.surfaces, ids).removeprefix(b" ").decode("utf-8", "each_byte")

    def digest(self, ids: bytes) -> str:
        """SHA-256 of the decimal ids joined by commas."""
        return hashlib.sha256(entries(self.digits, ids)[:-1]).hexdigest()


def entries(table: pa.LargeBinaryArray, ids: bytes) -> bytes:
    """The entries of ids in a table, joined."""
    return (table.take(pa.array(np.frombuffer(ids, "<u4"))).buffers()[2] or pa.py_buffer(b"")).to_pybytes()


def words_of(texts: pa.Array) -> pa.ListArray:
    """The words of each text, which together hold every character of it: each stands for itself with
    a space put before it."""
    return split_at_spaces(texts, f"^ |  | $|^$|{SPACE}", _split)


def _split(text: str) -> list[str]:
    """A text cut at its spaces; further spaces are put before the word that follows them."""
    if not text:
        return []
    parts = text.replace(SPACE, " ").split(" ")
    if "" not in parts:
        return parts
    words, spaces = [], 0
    for part in parts:
        if part:
            words.append(" " * spaces + part)
            spaces = 0
        else:
            spaces += 1
    return [*words, " " * (spaces - 1)] if spaces else words


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    """The tables of a model, made once in each Python worker."""
    return Pieces(model)


def encode_pieces(text: Column, model: bytes) -> Column:
    """The ids of each text as little-endian unsigned 32-bit integers; nothing for null or empty."""
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(pieces(model).encode(texts), pa.binary())
    return encode(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text of ids from ``encode_pieces``; empty for null."""
    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        own = pieces(model)
        return pa.array([own.decode(x or b"") for x in batch.to_pylist()], pa.string())
    return decode(ids)


def round_trip_pieces(text: Column, model: bytes) -> Column:
    """``ids`` and ``decoded`` of each text, as ``encode_pieces`` and ``decode_pieces`` give them, and
    ``ids_sha256``, the SHA-256 of the decimal ids joined by commas, in lower-case hex.

    Each text is encoded once. Spark would encode it again for every function called on its ids.
    """
    @F.arrow_udf("struct<ids: binary, ids_sha256: string, decoded: string>")
    def round_trip(texts: pa.Array) -> pa.Array:
        own = pieces(model)
        ids = own.encode(texts)
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.binary()), pa.array(map(own.digest, ids), pa.string()),
             pa.array(map(own.decode, ids), pa.string())], ["ids", "ids_sha256", "decoded"])
    return round_trip(text)
