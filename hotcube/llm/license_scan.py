"""License notices in texts, by templates with optional and replaceable wording.

A template is the notice's wording with two kinds of markup, as license lists publish it::

    Licensed under the Apache License<<beginOptional>>, Version 2.0<<endOptional>>
    Copyright <<var;name=holder;words=1-12>> All rights reserved

Optional regions may be left out and may be nested.  A replaceable region stands for any
words, as many as ``words=`` says (0 to 12 without it).  All other wording is mandatory and
has to match word by word; punctuation, white space and the case of A to Z do not matter.
The templates become one automaton over words, whose states are built as texts need them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm.text_arrays import ALPHANUMERIC, LOWER
from hotcube.sources.tables import read_table

# Names of licenses; each occurrence in a text counts.
LICENSE_NAMES = {
    "gpl": ["GNU General Public License"],
    "apache": ["Apache License"],
    "cc-by": ["CC BY"],
    "mit": ["MIT License"],
}

# The wording of the BSD license with two, three or four conditions, from the first sentence to the last.
BSD_NOTICE = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
<<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer.
<<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution.
<<beginOptional>><<beginOptional>>3.<<endOptional>> All advertising materials mentioning features or use of
this software must display the following acknowledgement: This product includes software developed by
<<var;name=organization;words=1-20>>.<<endOptional>>
<<beginOptional>><<beginOptional>>3.<<endOptional>><<beginOptional>>4.<<endOptional>> Neither the name of
<<var;name=holder;words=1-20>> may be used to endorse or promote products derived from this software without
specific prior written permission.<<endOptional>>
THIS SOFTWARE IS PROVIDED BY <<var;name=provider;words=1-20>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL <<var;name=liable;words=1-20>> BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

# The wording of the MIT license after its title and copyright line.
MIT_NOTICE = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this
<<var;name=work;words=1-8>> to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)
<<endOptional>>shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
<<var;name=liable;words=1-20>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE.
"""

# Notices that say which version of a license holds for the text.
LICENSE_NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License<<beginOptional>>, Version<<endOptional>> 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [BSD_NOTICE],
    "cc-by-4.0": ["licensed under <<beginOptional>>a<<endOptional>> CC BY 4.0"],
    "cc-by-nc-4.0": ["licensed under <<beginOptional>>a<<endOptional>> CC BY-NC 4.0"],
    "gpl-2.0": [
        "GNU General Public License <<beginOptional>>as published by the Free Software Foundation; "
        "<<beginOptional>>either<<endOptional>><<endOptional>> version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ],
    "gpl-3.0": [
        "GNU General Public License <<beginOptional>>as published by the Free Software Foundation; "
        "<<beginOptional>>either<<endOptional>><<endOptional>> version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "mit-notice": [
        "Released under the MIT License",
        MIT_NOTICE,
        "SPDX-License-Identifier: MIT",
    ],
    "all-rights-reserved": ["Copyright <<var;name=holder;words=1-12>> All rights reserved"],
}

_WORD_BYTES = bytes(int(LOWER[b]) if ALPHANUMERIC[LOWER[b]] else 0x20 for b in range(256))
_MARKUP = re.compile(r"<<(.*?)>>", re.S)

MATCHES = "struct<n_words:bigint,matches:array<struct<label:string,start:int,end:int,mandatory:int>>>"


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of digits, letters and characters outside ASCII."""
    return text.translate(_WORD_BYTES).split()


class TemplateAutomaton:
    """All templates as one automaton over words.

    Each state holds its arcs by word, its arc for any word, and its free moves.  Sets of
    states that occur together are numbered when a text first reaches them.
    """

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        self.arcs: list[dict[bytes, int]] = []
        self.any_arc: list[int | None] = []
        self.free: list[list[int]] = []
        self.accepts: dict[int, tuple[str, int]] = {}
        roots = []
        for label, notices in templates.items():
            for notice in notices:
                root = self._state()
                last, mandatory = self._compile(notice, root)
                if not mandatory:
                    raise ValueError(f"a template of {label!r} has no mandatory wording")
                self.accepts[last] = (label, mandatory)
                roots.append(root)
        self.sets: dict[frozenset[int], int] = {}
        self.members: list[frozenset[int]] = []
        # By word, with None for any word that no arc names; a step not taken yet has no state.
        self.steps: list[dict[bytes | None, int | None]] = []
        self.ends: list[tuple[tuple[str, int], ...]] = []
        self.dead = self._number(frozenset())
        self.start = self._number(self._closure(roots))
        if self._after(self.start, None) != self.dead:
            raise ValueError("a template must begin with fixed wording")

    def _state(self) -> int:
        self.arcs.append({})
        self.any_arc.append(None)
        self.free.append([])
        return len(self.arcs) - 1

    def _compile(self, notice: str, state: int) -> tuple[int, int]:
        """Adds a template from ``state`` on; its last state and its number of mandatory words."""
        open_regions: list[int] = []
        mandatory = 0
        for k, piece in enumerate(_MARKUP.split(notice)):
            if k % 2 == 0:
                for word in words_of(piece.encode()):
                    after = self._state()
                    self.arcs[state][word] = after
                    state = after
                    mandatory += not open_regions
            elif piece == "beginOptional":
                before, state = state, self._state()
                self.free[before].append(state)
                open_regions.append(before)
            elif piece == "endOptional":
                if not open_regions:
                    raise ValueError(f"endOptional without beginOptional: {notice!r}")
                after = self._state()
                self.free[state].append(after)
                self.free[open_regions.pop()].append(after)
                state = after
            elif piece.startswith("var"):
                bounds = re.search(r"words=(\d+)-(\d+)", piece)
                low, high = map(int, bounds.groups()) if bounds else (0, 12)
                after = self._state()
                for n in range(high):
                    if n >= low:
                        self.free[state].append(after)
                    step = self._state()
                    self.any_arc[state] = step
                    state = step
                self.free[state].append(after)
                state = after
            else:
                raise ValueError(f"unknown markup <<{piece}>>")
        if open_regions:
            raise ValueError(f"beginOptional without endOptional: {notice!r}")
        return state, mandatory

    def _closure(self, states: Sequence[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for nxt in self.free[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return frozenset(seen)

    def _number(self, states: frozenset[int]) -> int:
        if states not in self.sets:
            self.sets[states] = k = len(self.members)
            self.members.append(states)
            self.steps.append(dict.fromkeys([None, *(w for s in states for w in self.arcs[s])]))
            self.ends.append(tuple(sorted(self.accepts[s] for s in states if s in self.accepts)))
        return self.sets[states]

    def _after(self, k: int, word: bytes | None) -> int:
        """The number of the set of states that ``word`` leads to."""
        steps = self.steps[k]
        if word not in steps:
            word = None
        if steps[word] is None:
            after = [self.any_arc[s] for s in self.members[k] if self.any_arc[s] is not None]
            after += [self.arcs[s][word] for s in self.members[k] if word in self.arcs[s]]
            steps[word] = self._number(self._closure(after))
        return steps[word]

    def matches(self, words: list[bytes]) -> list[tuple[str, int, int, int]]:
        """``(label, start, end, mandatory words)`` of every place where a template matches.

        Of the matches of one label at one start, the longest counts.
        """
        found = []
        first, ends, dead = self.steps[self.start], self.ends, self.dead
        for start in [i for i, word in enumerate(words) if word in first]:
            state, best = self._after(self.start, words[start]), {}
            for at in range(start + 1, len(words) + 1):
                for label, mandatory in ends[state]:
                    best[label] = (at, mandatory)
                if at == len(words) or state == dead:
                    break
                state = self._after(state, words[at])
            found += [(label, start, end, mandatory) for label, (end, mandatory) in sorted(best.items())]
        return found


def license_matches(text: Column, templates: Mapping[str, Sequence[str]]) -> Column:
    """The number of words of a text and every place where a template matches.

    ``matches`` holds the label, the first word, the word after the last, and how many
    mandatory words the template has.  A missing or empty text has no words and no matches.
    """
    templates = {label: list(notices) for label, notices in templates.items()}

    @F.arrow_udf(MATCHES)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = TemplateAutomaton(templates)
        for batch in batches:
            n_words, counts, found = [], [], []
            for value in batch:
                words = words_of(value.as_py() or b"")
                places = automaton.matches(words)
                n_words.append(len(words))
                counts.append(len(places))
                found += places
            labels, starts, ends, mandatory = zip(*found, strict=True) if found else ((), (), (), ())
            places = pa.StructArray.from_arrays(
                [pa.array(labels, pa.string()), *(pa.array(x, pa.int32()) for x in (starts, ends, mandatory))],
                ["label", "start", "end", "mandatory"],
            )
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            yield pa.StructArray.from_arrays(
                [pa.array(n_words, pa.int64()), pa.ListArray.from_arrays(offsets, places)], ["n_words", "matches"]
            )

    return scan(text.cast("binary"))


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names, where, and which notices it carries.

    ``score`` grows with the longest mandatory wording found: 0 without any, over 0.5 from
    three words on.
    """
    documents = read_table(spark, folder, "documents")
    found = documents.select("doc_id", license_matches(F.col("text"), LICENSE_NAMES | LICENSE_NOTICES).alias("found"))
    named = F.filter("found.matches", lambda m: m["label"].isin(*LICENSE_NAMES))
    longest = F.coalesce(F.array_max("found.matches.mandatory"), F.lit(0))
    return found.withColumn("named", named).select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        F.size("named").cast("bigint").alias("n_base"),
        F.array_min("named.start").cast("bigint").alias("first_word"),
        F.array_max("named.start").cast("bigint").alias("last_word"),
        _joined(F.col("named.label")).alias("base_labels"),
        _joined(F.col("found.matches.label")).alias("labels"),
        (longest / (longest + 2.0)).alias("score"),
    )
