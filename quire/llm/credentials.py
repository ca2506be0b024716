"""Secrets in texts, found through a trigram index.

Each rule is a regular expression. From its parsed form follow strings of which
a match must hold one, and from those the trigrams a text must have. A task
builds posting lists of these trigrams over the texts at hand, intersects them
as each rule asks, and runs the expression over the texts that remain. A rule
that demands no trigram is run over every text.
"""

from __future__ import annotations

import re
from re import _constants as sre
from re import _parser as sre_parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.buffers import column_batch, lower_ascii, text_slices

MOST_STRINGS = 64  # alternatives a rule's analysis follows before it settles for less


class Rule(NamedTuple):
    """A kind of secret: its expression, and the least length of a group of the match."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = [
    Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
]
# Published formats of service tokens and key files.
MORE_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
]
RULES = BASE_RULES + MORE_RULES


def needed_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings: a match holds at least one string of every set."""
    needed: list[set[str]] = []

    def close(open_: set[str]) -> None:
        if open_ and min(map(len, open_)) >= 3:
            needed.append(open_)

    def exact(tree) -> set[str] | None:
        """All strings the tree matches, if they are few."""
        found = {""}
        for op, value in tree:
            one = exact_item(op, value)
            if one is None or len(one) * len(found) > MOST_STRINGS:
                return None
            found = {a + b for a in found for b in one}
        return found

    def exact_item(op, value) -> set[str] | None:
        if op is sre.LITERAL:
            return {chr(value).lower()}
        if op is sre.SUBPATTERN:
            return exact(value[3])
        if op is sre.BRANCH:
            parts = [exact(t) for t in value[1]]
            return None if None in parts else set().union(*parts)
        if op is sre.IN and all(o is sre.LITERAL for o, _ in value):
            return {chr(v).lower() for _, v in value}
        if op is sre.MAX_REPEAT and value[1] <= 2:
            # Each time may match another of the strings.
            times = [exact([item for _ in range(n) for item in value[2]]) for n in range(value[0], value[1] + 1)]
            return None if None in times else set().union(*times)
        return None

    open_ = {""}
    for op, value in sre_parser.parse(pattern):
        one = exact_item(op, value)
        joined = None if one is None else {a + b for a in open_ for b in one}
        if joined is None or len(joined) > MOST_STRINGS or min(map(len, one)) == 0 and min(map(len, open_)) >= 3:
            close(open_)  # what may be absent ends a string that is long enough
            joined = {""}
        open_ = joined
    close(open_)
    return needed


class TrigramIndex:
    """Posting lists over texts for the trigrams that a list of rules asks for."""

    def __init__(self, rules: list[Rule]):
        self.rules = [(r, re.compile(r.pattern), needed_strings(r.pattern)) for r in rules]
        grams = sorted({g for _, _, sets in self.rules for s in sets for x in s for g in self.grams(x)})
        self.number = {g: i for i, g in enumerate(grams)}
        self.table = np.zeros(1 << 16, bool)
        self.slots = np.array([int(self.slot(*(np.array([b], np.uint16) for b in g))[0]) for g in grams], np.int64)
        self.table[self.slots] = True

    @staticmethod
    def grams(text: str) -> list[bytes]:
        data = text.encode()
        return [data[i : i + 3] for i in range(len(data) - 2)]

    @staticmethod
    def slot(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
        """A 16-bit hash of a trigram; a clash only sends more texts to the expression."""
        return a * np.uint16(961) ^ b * np.uint16(31 << 5) ^ c

    def candidates(self, text: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """For each rule the texts that hold the trigrams it needs."""
        n = len(offsets) - 1
        low = lower_ascii(text).astype(np.uint16)
        slots = self.slot(low[:-2], low[1:-1], low[2:])
        hits = np.flatnonzero(self.table[slots])
        docs = np.searchsorted(offsets, hits, "right") - 1
        postings = np.zeros((len(self.number), n), bool)
        for i, s in enumerate(self.slots):
            postings[i, docs[slots[hits] == s]] = True
        out = []
        for _, _, sets in self.rules:
            ok = np.ones(n, bool)
            for strings in sets:
                ok &= np.any([postings[[self.number[g] for g in self.grams(s)]].all(0) for s in sorted(strings)], 0)
            out.append(np.flatnonzero(ok))
        return out

    def search(self, texts: list[str], text: np.ndarray, offsets: np.ndarray) -> list[list[tuple[int, int, int]]]:
        """Per text its matches as (start, rule number, end), in that order."""
        found: list = [[] for _ in texts]
        for i, ((rule, expression, _), docs) in enumerate(zip(self.rules, self.candidates(text, offsets))):
            for d in docs:
                for m in expression.finditer(texts[d]):
                    if len(m[rule.group]) >= rule.least:
                        found[d].append((m.start(), i, m.end()))
        return [sorted(f) for f in found]


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """doc_id and spans (kind, start, end in characters) of every row of `docs` (doc_id, text).

    Spans are ordered by start, then by the order of the rules; matches of one
    rule do not overlap. Null and empty texts have none. Rows that repeat come
    back each for itself; null identifiers stay null.
    """

    def run(batches):
        index, kinds = TrigramIndex(rules), [r.kind for r in rules]
        for rows, text, offsets in text_slices(batches):
            found = index.search(rows.column(1).fill_null("").to_pylist(), text, offsets)
            spans = [[{"kind": kinds[k], "start": s, "end": e} for s, k, e in f] for f in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield column_batch(doc_id=rows.column(0), spans=pa.array(spans, kind))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    )


def mask_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """`docs` with every secret in its string column text replaced by the kind's name in brackets."""

    def run(batches):
        index = TrigramIndex(rules)
        for rows, text, offsets in text_slices(batches):
            at = rows.schema.get_field_index("text")
            texts = rows.column(at).to_pylist()
            for d, spans in enumerate(index.search([t or "" for t in texts], text, offsets)):
                parts, done = [], 0
                for start, kind, end in spans:
                    if end > done:  # overlapping spans are masked as one
                        if start >= done:
                            parts += [texts[d][done:start], f"[{rules[kind].kind}]"]
                        done = end
                if spans:
                    texts[d] = "".join(parts) + texts[d][done:]
            yield rows.set_column(at, rows.schema.field(at), pa.array(texts, rows.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
