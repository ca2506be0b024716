"""Licence texts in documents, by matching statistics on a suffix automaton.

One automaton holds every run of words of all licence templates and names. A
document's words stream through it; after each word the state tells the longest
run ending there that stands in some template. Names are found where their
words end such a run. Long runs are chained in template order, and the words
they cover tell how much of a template a document holds.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.buffers import column_batch, distinct, lower_ascii, text_slices, words

# Label of each licence name.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Passages of the published licence texts and notices.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required
        by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
        the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer.""",
}
MIN_RUN = 8  # words of a match that counts as copied from a template
MAX_GAP = 20  # words between two matches of one chain
MIN_COVERED = 0.5  # share of a template that labels a document

WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])  # in lower-cased text


class Automaton:
    """Suffix automaton of several word lists; the first are names, the others templates."""

    def __init__(self, lists: list[list[int]], n_names: int):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # for each template: one place where the state's runs end
        for number, tokens in enumerate(lists):
            last = 0
            for i, token in enumerate(tokens):
                last = self._extend(last, token)
                if number >= n_names:
                    self.ends[last].setdefault(number, i + 1)
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            for template, end in self.ends[state].items():
                self.ends[self.link[state]].setdefault(template, end)
        own: list = [[] for _ in self.link]
        for number, tokens in enumerate(lists[:n_names]):
            state = 0
            for token in tokens:
                state = self.next[state][token]
            own[state].append((number, len(tokens)))
        self.names = [()] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.names[state] = (*own[state], *self.names[self.link[state]])

    def _add(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.link) - 1

    def _split(self, state: int, token: int) -> int:
        """The state that `token` leads to from `state`, holding no run longer than that."""
        target = self.next[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.ends[clone] = dict(self.ends[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, token: int) -> int:
        if token in self.next[last]:
            return self._split(last, token)
        new = self._add(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and token not in self.next[state]:
            self.next[state][token] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, token)
        return new

    def matches(self, tokens: list[int], min_run: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """(names, runs): (start, name) of every name, and (end, words, state) of the longest runs of min_run words or more."""
        nexts, link, length, named = self.next, self.link, self.length, self.names
        names, runs, state, n = [], [], 0, 0
        for i, token in enumerate(tokens):
            after = nexts[state].get(token)
            if after is None:
                if n >= min_run:
                    runs.append((i, n, state))
                while after is None and state:
                    state = link[state]
                    n = length[state]
                    after = nexts[state].get(token)
                if after is None:
                    continue
            state, n = after, n + 1
            for name, size in named[state]:
                if size <= n:
                    names.append((i + 1 - size, name))
        if n >= min_run:
            runs.append((len(tokens), n, state))
        return names, runs


def chains(runs: list[tuple[int, int, int]], ends: list[dict[int, int]], max_gap: int) -> list[tuple[int, int, int, int]]:
    """(template, start, end, covered) of runs chained in document and template order, with limited gaps."""
    open_: dict[int, list[int]] = {}  # template: start, end, covered, place in the template
    found = []
    for end, n, state in runs:
        for template, place in ends[state].items():
            chain = open_.get(template)
            if chain and place > chain[3] and end - n - chain[1] <= max_gap:
                chain[2] += min(n, end - chain[1], place - chain[3])
                chain[1], chain[3] = end, place
            else:
                if chain:
                    found.append((template, *chain[:3]))
                open_[template] = [end - n, end, n, place]
    return found + [(t, *c[:3]) for t, c in open_.items()]


def scan_licenses(docs: DataFrame, names: dict[str, str] = NAMES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Licence names and template passages in every row of `docs` (doc_id, text).

    Returns doc_id; n_words; names: (label, start) of every place where the words of a
    name stand side by side; spans: (label, start, end, covered) of passages
    that hold at least half of a template. Positions count words from 0. Words
    are runs of ASCII letters, digits and all non-ASCII characters, A-Z in lower
    case. Null and empty texts have neither. Rows that repeat come back each for
    itself; null identifiers stay null.
    """
    lists = [re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", t.lower()) for t in (*names, *templates.values())]
    vocabulary = {w.encode(): i for i, w in enumerate(dict.fromkeys(w for t in lists for w in t))}
    coded = [[vocabulary[w.encode()] for w in t] for t in lists]
    labels, sizes = [*names.values(), *templates], [len(t) for t in lists]
    shortest = min([MIN_RUN, *sizes[: len(names)]])

    def run(batches):
        automaton = Automaton(coded, len(names))
        for rows, text, offsets in text_slices(batches):
            text = lower_ascii(text)
            starts, ends, first = words(text, offsets, WORD)
            values, codes = distinct(text, starts, ends)
            tokens = np.array([vocabulary.get(v, -1) for v in values] + [-1])[codes]
            # Only runs of as many known words as the shortest name can hold anything.
            known = tokens >= 0
            begins = np.zeros(len(tokens) + 1, bool)
            begins[first] = True
            opening = np.flatnonzero(known & ~np.concatenate([[False], known[:-1] & ~begins[1:-1]]))
            closing = np.flatnonzero(known & ~np.concatenate([known[1:] & ~begins[1:-1], [False]])) + 1
            long = closing - opening >= shortest
            docs_of = np.searchsorted(first, opening[long], "right") - 1
            found_names: list = [[] for _ in range(len(rows))]
            found_runs: list = [[] for _ in range(len(rows))]
            for a, b, d in zip(opening[long].tolist(), closing[long].tolist(), docs_of.tolist()):
                at = a - int(first[d])
                named, runs = automaton.matches(tokens[a:b].tolist(), MIN_RUN)
                found_names[d] += [{"label": labels[n], "start": at + s} for s, n in named]
                found_runs[d] += [(at + e, n, s) for e, n, s in runs]
            spans = [
                [{"label": labels[t], "start": s, "end": e, "covered": min(1.0, c / sizes[t])}
                 for t, s, e, c in chains(r, automaton.ends, MAX_GAP) if c >= MIN_COVERED * sizes[t]]
                for r in found_runs
            ]
            place = [("label", pa.string()), ("start", pa.int64())]
            passage = [*place, ("end", pa.int64()), ("covered", pa.float64())]
            yield column_batch(
                doc_id=rows.column(0), n_words=np.diff(first), names=pa.array(found_names, pa.list_(pa.struct(place))), spans=pa.array(spans, pa.list_(pa.struct(passage))),
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run,
        "doc_id long, n_words long, names array<struct<label: string, start: long>>, "
        "spans array<struct<label: string, start: long, end: long, covered: double>>",
    )
