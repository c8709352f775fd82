"""Find license mentions: fixed phrases, and notices that match a template with optional and replaceable parts.

A template is plain wording with two kinds of markup: ``[...]`` may be missing, and ``<n>`` stands for up to n words of
any kind. It is compiled to an automaton over words. A notice is accepted only where all mandatory wording matches
exactly and in order; case and punctuation do not count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.words import NOT_ALNUM, Words, find_words, slices

#: Phrases that name a license wherever their words stand together.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

_GPL_REST = (
    "[this <3> is distributed in the hope that it will be useful but without any warranty without even the implied warranty "
    "of merchantability or fitness for a particular purpose see the gnu general public license for more details] "
    "[you should have received a copy of the gnu general public license along with this <3> "
    "[if not see [http] [https] [www] gnu org licenses] [if not write to the free software foundation [inc]]]")

#: Notices by label. A license that is granted by its own text has that text whole; the others are named by a notice.
TEMPLATES = [
    ("mit", "[released] [licensed] [distributed] under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation the "
            "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
            "persons to whom the software is furnished to do so subject to the following conditions <1> the above copyright "
            "notice and this permission notice [including the next paragraph] shall be included in all copies or substantial "
            "portions of the software <1> the software is provided as is without warranty of any kind express or implied "
            "including but not limited to the warranties of merchantability fitness for a particular purpose and "
            "noninfringement in no event shall <15> be liable for any claim damages or other liability whether in an action "
            "of contract tort or otherwise arising from out of or in connection with the software or the use or other "
            "dealings in the software"),
    ("apache-2", "licensed under the apache license version 2 0 [the license] [you may not use this <3> except in "
                 "compliance with the license [you may obtain a copy of the license at <2> apache org licenses license 2 0] "
                 "[unless required by applicable law or agreed to in writing software distributed under the license is "
                 "distributed on an as is basis without warranties or conditions of any kind either express or implied "
                 "see the license for the specific language governing permissions and limitations under the license]]"),
    ("cc-by-nc", "[this <3> is] licensed under [a] [the] [creative commons] cc by nc [2 0] [3 0] [4 0]"),
    *(("cc-by-nc", f"[this <3> is] licensed under [a] [the] creative commons attribution {name} [1 0] [2 0] [2 5] [3 0] [4 0] "
                   "[generic] [unported] [international] [public] license") for name in ("noncommercial", "non commercial")),
    *((f"gpl-{v}", f"[this <3> is] licensed under the gnu general public license version {v} [or [at your option] any later "
                   "version]") for v in (1, 2, 3)),
    *((f"gpl-{v}", "[this <3> is free software] [you can] [you may] redistribute it and or modify it under the terms of the gnu "
                   f"general public license {named} [of the license] [or at your option any later version] {_GPL_REST}")
      for v in (1, 2, 3) for named in (f"as published by the free software foundation [either] version {v}",
                                       f"version {v} [as published by the free software foundation]")),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met <1> redistributions of source code must retain the above copyright notice this "
            "list of conditions and the following disclaimer <1> redistributions in binary form must reproduce the above "
            "copyright notice this list of conditions and the following disclaimer in the documentation and or other materials "
            "provided with the distribution [<1> all advertising materials mentioning features or use of this software must "
            "display the following acknowledgement this product includes software developed by <20>] "
            "[<1> neither the <1> of <20> may be used to endorse or promote products derived from this software without "
            "specific prior written permission] [<1> the name of <15> may not be used to endorse or promote products derived "
            "from this software without specific prior written permission] this software is provided by <15> as is and any "
            "express or implied warranties including but not limited to the implied warranties of merchantability and fitness "
            "for a particular purpose are disclaimed in no event shall <15> be liable for any direct indirect incidental "
            "special exemplary or consequential damages including but not limited to procurement of substitute goods or "
            "services loss of use data or profits or business interruption however caused and on any theory of liability "
            "whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use "
            "of this software even if advised of the possibility of such damage"),
    ("all-rights-reserved", "[copyright <8>] all rights reserved"),
]


class TokenAutomaton:
    """A template's automaton. State k waits for part k; ``accept`` is the state after the last one."""

    def __init__(self, label: str, template: str):
        self.label, self.parts, runs, run = label, [], [], []
        optional: list[int] = []
        for mark in re.findall(r"\[|\]|<\d+>|[^\s\[\]<>]+", template):
            if mark == "[":
                optional.append(len(self.parts))
                self.parts.append(("skip", 0))
            elif mark == "]":
                start = optional.pop()
                self.parts[start] = "skip", len(self.parts)
            elif mark[0] == "<":
                self.parts.append(("any", int(mark[1:-1])))
            else:
                self.parts.append(("word", word_hash(mark)))
                if not optional:
                    run.append(self.parts[-1][1])
                    continue
            runs.append(run)
            run = []
        self.accept = len(self.parts)
        #: The longest run of mandatory words: without it there is no match.
        self.core = max([*runs, run], key=len)
        self.initial = self._closed({(0, 0)})
        self.first = {self.parts[s][1] for s, _ in self.initial if s < self.accept and self.parts[s][0] == "word"}

    def _closed(self, states: set[tuple[int, int]]) -> set[tuple[int, int]]:
        """Add the states reachable without a word; a state is (part, words its gap has taken)."""
        todo, out = list(states), set()
        while todo:
            state = todo.pop()
            if state in out:
                continue
            out.add(state)
            if state[0] < self.accept:
                kind, value = self.parts[state[0]]
                if kind != "word":
                    todo.append((state[0] + 1, 0))
                if kind == "skip":
                    todo.append((value, 0))
        return out

    def match(self, words: list[int], at: int) -> int | None:
        """The end of the longest accepted run of words from ``at``, or None."""
        states, end = self.initial, None
        while states:
            if any(s == self.accept for s, _ in states):
                end = at
            if at == len(words):
                break
            after = set()
            for s, taken in states:
                if s < self.accept:
                    kind, value = self.parts[s]
                    if kind == "word" and value == words[at]:
                        after.add((s + 1, 0))
                    elif kind == "any" and taken < value:
                        after.add((s, taken + 1))
            states, at = self._closed(after), at + 1
        return end


@cache
def word_hash(word: str) -> int:
    return int(find_words(pa.array([word]), NOT_ALNUM, lower=True).hashes[0])


@cache
def _quoted() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the templates' words with typographic quotes around them, ascending, and the hashes without."""
    plain = sorted({w for _, t in TEMPLATES for w in re.sub(r"<\d+>|[\[\]]", " ", t).split()})
    forms = [(a + w + b, w) for w in plain for a in ("", "“", "‘") for b in ("", "”", "’") if a or b]
    hashes, bare = (find_words(pa.array(x), NOT_ALNUM).hashes for x in zip(*forms))
    order = np.argsort(hashes)
    return hashes[order], bare[order]


def _unquote(words: Words) -> Words:
    """The same words, where typographic quotes do not count. ASCII quotes already end a word."""
    quoted, bare = _quoted()
    own = np.flatnonzero(words.data[words.starts] == 0xE2)  # the first byte of all these quotes
    own = np.union1d(own, np.flatnonzero(words.data[np.maximum(words.ends - 3, words.starts)] == 0xE2))
    at = np.minimum(np.searchsorted(quoted, words.hashes[own]), len(quoted) - 1)
    known = quoted[at] == words.hashes[own]
    hashes = words.hashes.copy()
    hashes[own[known]] = bare[at[known]]
    return replace(words, hashes=hashes)


def _runs(words: Words, run: list[int]) -> np.ndarray:
    """Word indexes where the hashes of ``run`` stand one after another in one text."""
    at = np.flatnonzero(words.hashes[:len(words.hashes) - len(run) + 1] == np.uint64(run[0])) if len(words.hashes) >= len(run) else np.empty(0, int)
    for k, value in enumerate(run[1:], 1):
        at = at[words.hashes[at + k] == np.uint64(value)]
    owner = np.searchsorted(words.first, at, side="right")
    return at[at + len(run) <= words.first[owner]] if len(at) else at


FOUND = ("n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, "
         "notices array<struct<label:string,start:int,end:int>>")


def with_licenses(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (text and others) with what it says about its license.

    ``n_base``, ``first_word`` and ``last_word`` tell how many fixed phrases there are and where the first and last
    start (counted in words from 0, else NULL); ``notices`` has the matched templates with their first word and the
    word after them. A NULL or empty text has none. Earlier columns of these names are replaced.
    """
    names = [f.split()[0] for f in re.sub("<.*?>>?", "", FOUND).split(", ")]
    docs = docs.drop(*names)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", " + FOUND
    notice = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = [([word_hash(w) for w in p.split()], label) for p, label in PHRASES.items()]
        automata = [TokenAutomaton(*t) for t in TEMPLATES]
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), NOT_ALNUM, lower=True)
                places: dict[int, list[tuple[int, str]]] = {}
                for hashes, label in phrases:
                    for at in _runs(words, hashes).tolist():
                        doc = int(np.searchsorted(words.first, at, side="right")) - 1
                        places.setdefault(doc, []).append((at - int(words.first[doc]), label))
                words, notices = _unquote(words), {}
                for automaton in automata:
                    cores = np.searchsorted(words.first, _runs(words, automaton.core), side="right") - 1
                    for doc in np.unique(cores).tolist():
                        own = words.hashes[words.first[doc]:words.first[doc + 1]].tolist()
                        at = 0
                        while at < len(own):
                            end = automaton.match(own, at) if own[at] in automaton.first else None
                            if end is not None:
                                notices.setdefault(doc, []).append({"label": automaton.label, "start": at, "end": end})
                            at = end or at + 1
                every = range(part.num_rows)
                starts = [[p for p, _ in places.get(d, [])] for d in every]
                base = [sorted({x for _, x in places.get(d, [])}) for d in every]
                labels = [sorted({*base[d], *(x["label"] for x in notices.get(d, []))}) for d in every]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(words.counts, pa.int64()), pa.array([len(s) for s in starts], pa.int64()),
                     pa.array([min(s, default=None) for s in starts], pa.int64()),
                     pa.array([max(s, default=None) for s in starts], pa.int64()), pa.array(base, pa.list_(pa.string())),
                     pa.array(labels, pa.list_(pa.string())), pa.array([notices.get(d, []) for d in every], notice)],
                    [*part.schema.names, *names])

    return docs.mapInArrow(run, schema)


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License mentions of every row of the ``documents`` table; the score is 1 for a whole notice, 0.5 for a phrase."""
    found = with_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    score = F.when(F.size("notices") > 0, 1.0).when(F.col("n_base") > 0, 0.5).otherwise(0.0)
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
                        score.alias("score"))
