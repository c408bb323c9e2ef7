"""Licence texts and notices found by their likeness to templates."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from apnlens.llm.licence_texts import common_templates

WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")

#: Templates of at most so many word pairs are notices of a sentence.
NOTICE = 20

#: Words of notices that don't tell which licence is meant; a match has to hold all others.
COMMON = frozenset("""a an and available code distributed document documentation file in international is it
licence license licensed made of or program project published released software source terms the this to under unported v
version work""".split())

#: Licence notices and short licence texts by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    *common_templates(),
)


def word_pairs(text: str) -> Counter:
    """How often each pair of neighbouring words occurs, without case and punctuation."""
    words = WORD.findall(text.lower())
    return Counter(zip(words, words[1:]))


class Templates:
    """Finds the run of words that is most like a licence template, wherever it begins and ends.

    The run begins and ends with word pairs of the template. For a notice, it also holds all words
    that tell which licence is meant, so 'licensed under the terms of its owner' is none.
    """

    def __init__(self, templates: tuple[tuple[str, str], ...], least: float):
        known = [word_pairs(text) for _, text in templates]
        self._least = least
        self._names = [name for name, _ in templates]
        self._sizes = [pairs.total() for pairs in known]
        self._telling = [set(WORD.findall(text.lower())) - COMMON if size <= NOTICE else set()
                         for (_, text), size in zip(templates, self._sizes)]
        self._pairs = {pair: i for i, pair in enumerate(dict.fromkeys(p for pairs in known for p in pairs))}
        self._times = np.zeros((len(self._pairs), len(known)), np.int16)
        for t, pairs in enumerate(known):
            self._times[[self._pairs[pair] for pair in pairs], t] = list(pairs.values())
        self._shared = np.array([max(1, fewest_shared(size, least)) for size in self._sizes])
        # Longer texts begin and end as the template does, so that the end of one and the start of the next are none.
        self._opens, self._closes = (np.tile(np.array(self._sizes) <= NOTICE, (len(self._pairs), 1)) for _ in range(2))
        for t, (_, text) in enumerate(templates):
            words = WORD.findall(text.lower())
            order = [self._pairs[pair] for pair in zip(words, words[1:])]
            self._opens[order[:len(order) - self._shared[t] + 1], t] = True
            self._closes[order[self._shared[t] - 1:], t] = True

    def find(self, text: str) -> dict | None:
        """The best match in the text; equal ones go to the earlier run of words, then to the longer template."""
        words = WORD.findall(text.lower())
        pairs = np.fromiter(map(self._pairs.get, zip(words, words[1:]), repeat(-1)), np.int64)
        at = np.flatnonzero(pairs >= 0)
        if not len(at):
            return None
        pairs = pairs[at]
        known, counts = np.unique(pairs, return_counts=True)
        shared = np.minimum(self._times[known], counts[:, None]).sum(axis=0)
        best = None
        for t in np.flatnonzero(shared >= self._shared).tolist():
            found = self._closest(words, at, pairs, t, best[0] if best else self._least)
            if found and (best is None or (found[0], -found[1], self._sizes[t]) > best[:3]):
                best = (found[0], -found[1], self._sizes[t], self._names[t])
        return best and {"licence": best[3], "likeness": best[0]}

    def _closest(self, words: list[str], at: np.ndarray, pairs: np.ndarray, t: int, least: float) -> tuple[float, int] | None:
        """The likeness and first word of the run most like template ``t``, if at least ``least``."""
        size, own = self._sizes[t], self._times[pairs, t]
        at, pairs, own = at[own > 0], pairs[own > 0], own[own > 0]
        shared = fewest_shared(size, least)
        longest = math.floor(size * (2 - least) / least + 1e-9)
        # The best run begins and ends with shared pairs.
        opens, closes = self._opens[pairs, t], self._closes[pairs, t]
        starts = np.flatnonzero((at[shared - 1:] - at[:max(0, len(at) - shared + 1)] < longest) & opens[:max(0, len(at) - shared + 1)])
        if not len(starts):
            return None
        # A pair counts as often as in the template: not where the run holds that many earlier ones.
        order = np.argsort(pairs, kind="stable")
        earlier = np.arange(len(at)) - own[order]
        full = np.full(len(at), -1)
        full[order] = np.where((earlier >= 0) & (pairs[order[earlier]] == pairs[order]), order[earlier], -1)
        # From each start, the run has to reach the next place of every telling word.
        reach = at[starts]
        for word in self._telling[t]:
            places = np.array([i for i, w in enumerate(words) if w == word] + [len(words)])
            reach = np.maximum(reach, places[np.searchsorted(places, at[starts])])
        best = None
        for i, needed in zip(starts.tolist(), reach.tolist()):
            begin, end = np.searchsorted(at, (needed - 1, at[i] + longest))
            begin = max(begin, i)
            if begin >= end:
                continue
            alike = 2 * np.cumsum(full[i:end] < i) / (at[i:end] - at[i] + 1 + size) * closes[i:end]
            top = float(alike[begin - i:].max())
            if top >= least and (best is None or top > best[0]):
                best = (top, int(at[i]))
                if top == 1:
                    break
        return best


def fewest_shared(size: int, least: float) -> int:
    """How many of a template's ``size`` pairs a run shares at least if its Dice coefficient is ``least``."""
    return math.ceil(size * least / (2 - least) - 1e-9)


def licence(text: Column, least: float = 0.8, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> Column:
    """The licence that each text states: ``licence, likeness``.

    Each template is compared with runs of words of any place and length, so notices within a
    sentence and texts over several paragraphs are found. ``likeness`` is the Dice coefficient over
    word pairs, at least ``least``; equal ones go to the earlier run. Null where no template is that
    similar, and for null texts.
    """
    known = Templates(templates, least)

    @F.arrow_udf("struct<licence: string, likeness: double>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([known.find(t or "") for t in texts.to_pylist()],
                        pa.struct([("licence", pa.string()), ("likeness", pa.float64())]))
    return scan(text)
