"""Token counts by a unigram model, with scores shared by all words that begin alike."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apnlens.llm.piece_bpe import SPACE, pieces, words_of
from apnlens.llm.words import WordTable, slices

#: More than any character's code, to number a state and a character together.
CHARACTERS = 0x110000

#: Longer words, in characters, are cut up first, since each further level of the trie has its cost.
LONG = 200


class ForwardTrie:
    """Counts the pieces of words in a trie, whose nodes hold the best score of their prefix.

    ``scores`` gives the logarithmic probability of each piece. A character that no piece covers
    counts one token for each of its UTF-8 bytes, at ``unknown`` each. Of equally good cuts the
    one with fewer tokens counts.
    """

    def __init__(self, scores: dict[str, float], unknown: float):
        self._unknown = unknown
        steps, ends, inside = {}, [-np.inf], set()
        for piece, score in scores.items():
            state = 0
            for character in piece:
                state = steps.setdefault(state * CHARACTERS + ord(character), len(ends))
                if state == len(ends):
                    ends.append(-np.inf)
            ends[state] = score
            inside.update(ord(a) * CHARACTERS + ord(b) for a, b in zip(piece, piece[1:]))
        self._inside = np.array(sorted(inside), np.int64)
        self._next, self._ends = steps, ends
        self._steps = np.array(sorted(steps), np.int64)
        self._states = np.array([steps[step] for step in sorted(steps)], np.int64)
        self._scores = np.array(ends)

    def tokens(self, words: list[str]) -> list[int]:
        """The tokens of each word.

        Long words are cut wherever no piece has the two characters side by side. That changes no
        result, and the parts share the trie with the other words.
        """
        long = [i for i, word in enumerate(words) if len(word) > LONG]
        if not long:
            return self._shared(words)
        parts = {i: self._apart(words[i]) for i in long}
        different = list({part for cut in parts.values() for part in cut})
        short = [part for part in different if len(part) <= LONG]
        known = dict(zip(short, self._shared(short)))
        known.update((part, self._alone(part)) for part in different if len(part) > LONG)
        counts = self._shared(["" if i in parts else word for i, word in enumerate(words)])
        for i, cut in parts.items():
            counts[i] = sum(map(known.__getitem__, cut))
        return counts

    def _apart(self, word: str) -> list[str]:
        """A word cut where no piece can run across."""
        codes = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        cuts = np.flatnonzero(~np.isin(codes[:-1] * CHARACTERS + codes[1:], self._inside)) + 1
        return [word[a:b] for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(word)])]

    def _alone(self, word: str) -> int:
        """The tokens of one word, scored character by character."""
        best, fewest, begun = 0.0, 0, []
        for character in word:
            code, spelt = ord(character), len(character.encode("utf-8", "surrogatepass"))
            begun.append((0, best, fewest))
            best, fewest = best + spelt * self._unknown, fewest + spelt
            going = []
            for state, score, tokens in begun:
                state = self._next.get(state * CHARACTERS + code)
                if state is not None:
                    going.append((state, score, tokens))
                    total = score + self._ends[state]
                    if total > best or (total == best and tokens + 1 < fewest):
                        best, fewest = total, tokens + 1
            begun = going
        return fewest

    def _shared(self, words: list[str]) -> list[int]:
        """The tokens of each word.

        Sorted words put those with a common prefix side by side, so the trie is built and scored
        level by level, one node for each different prefix. Every node keeps the pieces that are
        begun but not finished there, with the score and tokens before them.
        """
        order = sorted(range(len(words)), key=words.__getitem__)
        text = "".join([words[i] for i in order]).encode("utf-32-le", "surrogatepass")
        characters = np.frombuffer(text, "<u4")
        lengths = np.array([len(words[i]) for i in order], np.int64)
        starts = np.cumsum(lengths) - lengths
        counts = np.zeros(len(words), np.int64)
        longer = np.flatnonzero(lengths)
        node = np.zeros(len(longer), np.int64)
        best, fewest = np.zeros(1), np.zeros(1, np.int64)
        begun, bounds = (np.zeros(1, np.int64), best, fewest), np.array([0, 1])
        depth = 0
        while len(longer):
            character = characters[starts[longer] + depth].astype(np.int64)
            fresh = np.concatenate(([True], (node[1:] != node[:-1]) | (character[1:] != character[:-1])))
            parent, character, node = node[fresh], character[fresh], np.cumsum(fresh) - 1
            best, fewest, begun, bounds = self._level(parent, character, best, fewest, begun, bounds)
            depth += 1
            ended = lengths[longer] == depth
            counts[longer[ended]] = fewest[node[ended]]
            longer, node = longer[~ended], node[~ended]
        result = np.empty_like(counts)
        result[order] = counts
        return result.tolist()

    def _level(self, parent: np.ndarray, character: np.ndarray, best: np.ndarray, fewest: np.ndarray,
               begun: tuple[np.ndarray, ...], bounds: np.ndarray) -> tuple:
        """Scores, tokens and begun pieces of the nodes that add ``character`` to ``parent``."""
        number = bounds[parent + 1] - bounds[parent]
        owner = np.repeat(np.arange(len(parent)), number)
        entry = np.arange(len(owner)) + np.repeat(bounds[parent] - np.cumsum(number) + number, number)
        step = begun[0][entry] * CHARACTERS + character[owner]
        at = np.searchsorted(self._steps, step) % max(len(self._steps), 1)
        fits = self._steps[at] == step if len(self._steps) else np.zeros(len(step), bool)
        owner, entry, state = owner[fits], entry[fits], self._states[at[fits]]
        score, tokens = begun[1][entry], begun[2][entry]

        spelt = 1 + (character > 0x7F) + (character > 0x7FF) + (character > 0xFFFF)
        by_bytes = best[parent] + spelt * self._unknown
        best = by_bytes.copy()
        total = score + self._scores[state]
        np.maximum.at(best, owner, total)
        fewest = np.where(best > by_bytes, np.iinfo(np.int64).max, fewest[parent] + spelt)
        equal = total == best[owner]
        np.minimum.at(fewest, owner[equal], tokens[equal] + 1)

        owner = np.concatenate((owner, np.arange(len(parent))))
        by_owner = np.argsort(owner, kind="stable")
        begun = tuple(np.concatenate(pair)[by_owner] for pair in
                      ((state, np.zeros(len(parent), np.int64)), (score, best), (tokens, fewest)))
        return best, fewest, begun, np.concatenate(([0], np.cumsum(np.bincount(owner))))


@lru_cache(maxsize=2)
def word_counts(model: bytes, scores: bytes) -> WordTable:
    """Token counts of words, kept in each Python worker; see ``token_count``."""
    ids, scores = pieces(model).ids, np.frombuffer(scores)
    trie = ForwardTrie({piece: float(scores[i]) for piece, i in ids.items()}, float(scores.min()) - 10)
    return WordTable(lambda words: trie.tokens([(SPACE + word).replace(" ", SPACE) for word in words]))


def piece_scores(docs: DataFrame, model: bytes, text: str = "text") -> np.ndarray:
    """The logarithmic probability of each piece of a SentencePiece model, in the order of its ids.

    Byte-pair models state no probabilities, so they are learnt from all texts of ``docs``: a piece's
    share of the pieces that the texts are encoded to, where each piece counts once more than it
    occurs. Each task adds up its own counts, and only one row for each piece reaches the Spark driver.
    Without texts all pieces are equally likely.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pieces(model)
        total = np.zeros(len(own.surfaces), np.int64)
        for batch in batches:
            for run in slices(batch.column(0)):
                ids, numbers = own.words.of(words_of(run).flatten())
                times = np.repeat(np.bincount(numbers, minlength=len(ids)), [len(x) // 4 for x in ids])
                np.add.at(total, np.frombuffer(b"".join(ids), "<u4"), times)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["piece", "times"])

    found = docs.select(F.col(text).cast("string")).mapInArrow(counts, "piece long, times long") \
        .groupBy("piece").agg(F.sum("times").alias("times")).collect()
    times = np.ones(len(pieces(model).surfaces))
    for row in found:
        times[row["piece"]] += row["times"]
    return np.log(times / times.sum())


def token_count(text: Column, model: bytes, scores: np.ndarray) -> Column:
    """How many pieces the most likely cut of each text has; 0 for null and empty texts.

    ``scores`` comes from ``piece_scores``. White space counts like other characters: a run of spaces
    is cut into the pieces that the model has for such runs, and a line break without a piece of its
    own counts as one byte.
    """
    learnt = scores.astype(float).tobytes()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        table, totals = word_counts(model, learnt), [np.zeros(0, np.int64)]
        for run in slices(texts):
            words = words_of(run)
            results, numbers = table.of(words.flatten())
            before = np.concatenate(([0], np.cumsum(np.array(results, np.int64)[numbers])))
            totals.append(np.diff(before[words.offsets.to_numpy()]))
        return pa.array(np.concatenate(totals))
    return count(text)
