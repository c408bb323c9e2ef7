"""Work on the distinct words of a text stream, kept for as long as a Python worker lives."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordTable(dict):
    """What ``compute`` gives for each word, computed once for all new words of a call.

    Natural text repeats its words, so most look-ups are answered from the table. It is emptied
    when it holds more than ``limit`` words; that costs time, never a result.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 600_000):
        super().__init__()
        self._compute = compute
        self._limit = limit

    def of(self, words: pa.Array) -> tuple[list, np.ndarray]:
        """The results of the different words, and for each word the number of its result."""
        coded = words.dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self.get, different))
        new = [word for word, known in zip(different, results) if known is None]
        if new:
            if len(self) > self._limit:
                self.clear()
                new = different
            self.update(zip(new, self._compute(new)))
            results = list(map(self.__getitem__, different))
        return results, coded.indices.to_numpy()

    def joined(self, words: pa.ListArray) -> list[bytes]:
        """For each list of words, their results joined."""
        results, numbers = self.of(words.flatten())
        parts = pa.array(results, pa.large_binary()).take(pa.array(numbers))
        ends = np.append(0, np.cumsum(pc.binary_length(parts)))[words.offsets.to_numpy()].tolist()
        return cut(parts, ends)


def cut(parts: pa.LargeBinaryArray, ends: list[int]) -> list[bytes]:
    """The bytes of all parts, which lie one after another, cut at the given places."""
    data = memoryview(parts.buffers()[2] or b"")
    return [data[a:b].tobytes() for a, b in zip(ends, ends[1:])]


def slices(texts: pa.Array, size: int = 8_000_000) -> Iterator[pa.Array]:
    """Runs of texts of about ``size`` bytes together, nulls as empty texts, so that memory follows
    neither the batch size nor the row count. A single longer text makes a run of its own."""
    texts = pc.fill_null(texts, "")
    run = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(start, end - start)


def split_at_spaces(texts: pa.Array, special: str, split: Callable[[str], list[str]]) -> pa.ListArray:
    """Each text cut at its spaces, or by ``split`` where it matches the pattern ``special``."""
    odd = pc.match_substring_regex(texts, special).to_numpy(zero_copy_only=False)
    if not odd.any():
        return pc.split_pattern(texts, " ")
    plain = pc.split_pattern(texts.filter(pa.array(~odd)), " ")
    careful = pa.array([split(text) for text in texts.filter(pa.array(odd)).to_pylist()], plain.type)
    order = np.argsort(np.argsort(odd, kind="stable"), kind="stable")
    return pa.concat_arrays([plain, careful]).take(pa.array(order))
