"""Byte-pair encoding with a pair occurrence index, and its decoding.

A task keeps the distinct words of its texts as chains of symbols. An index
maps every mergeable pair, by its rank, to all the positions where it stands.
Ranks are taken in ascending order; all positions of a pair are merged at once
and the index gains the pairs that the merged symbols form with their
neighbours. A merge never forms a pair of lower rank, so one ascending pass
yields what merging word by word yields.
"""

from __future__ import annotations

import heapq
import json
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.buffers import binary_array, column_batch, ranges, text_slices
from quire.llm.tokens import PieceEncoder, kept_in_worker

PLAIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[!-/:-@\\[-`{-~]+")
PLAIN_TEXT = re.compile("[ -~]*").fullmatch


class PairIndex:
    """The merge rules of one tokenizer file, applied to many words at once."""

    def __init__(self, vocab: dict[str, int], merges: list, end_of_word: str):
        self.vocab = vocab
        self.end_of_word = end_of_word
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.left, self.right = left, right
        suffix = [vocab[a + b] for a, b in pairs]
        self.merged = np.array(suffix, np.int64)
        key = left << 32 | right
        order = np.argsort(key)
        self.keys, self.ranks = key[order], order

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, -1 where it has none."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], -1)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, lengths) of words spelled in the file's byte alphabet."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1)  # each word is closed by a symbol that merges with nothing
        letters = self.vocab
        symbol = np.full(int(ends[-1]) if len(words) else 0, -1, np.int64)
        body = ranges(ends - lengths - 1, lengths)
        symbol[body] = np.fromiter((letters[c] for w in words for c in w), np.int64, len(body))
        if self.end_of_word:
            symbol[ends - 2] = np.fromiter((letters[w[-1] + self.end_of_word] for w in words), np.int64, len(words))
        n = len(symbol)
        after = np.arange(1, n + 2)
        before = np.arange(-1, n)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(at: np.ndarray) -> None:
            """Add the pairs that start at these positions to the index."""
            at = at[(at >= 0) & (after[at] < n)]
            ranks = self.rank(symbol[at], symbol[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            firsts = np.flatnonzero(np.diff(ranks, prepend=-1))
            for r, positions in zip(ranks[firsts].tolist(), np.split(at, firsts[1:])):
                if r not in index:
                    index[r] = []
                    heapq.heappush(active, r)
                index[r].append(positions)

        note(np.arange(n - 1))
        while active:
            r = heapq.heappop(active)
            found = index.pop(r)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            a, b = self.left[r], self.right[r]
            at = at[(symbol[at] == a) & (symbol[np.minimum(after[at], n - 1)] == b)]
            if a == b and len(at) > 1:  # of overlapping places, the leftmost go first
                at = every_other(at, after)
            if not len(at):
                continue
            gone = after[at]
            symbol[at] = self.merged[r]
            symbol[gone] = -2
            after[at] = after[gone]
            before[after[at]] = at
            note(np.union1d(before[at], at))
        kept = np.flatnonzero(symbol >= 0)
        first = np.searchsorted(kept, np.concatenate([[0], ends]))
        return symbol[kept].astype(np.uint32), np.diff(first)


def every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of each run of positions where one follows the other, the first, third, fifth and so on."""
    linked = np.concatenate([[False], after[at[:-1]] == at[1:]])
    run_start = np.maximum.accumulate(np.where(linked, 0, np.arange(len(at))))
    return at[(np.arange(len(at)) - run_start) % 2 == 0]


def pair_encoder(tokenizer_json: str) -> tuple[PieceEncoder, list[bytes]]:
    """The encoder of a tokenizer file, and each id's text.

    The file's own first steps (normalizing, splitting into words) are run by
    the tokenizers library, except for plain ASCII text, where a pattern does.
    """
    from tokenizers import Tokenizer

    model = json.loads(tokenizer_json)["model"]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    index = PairIndex(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    names = {i: t for t, i in (model["vocab"] | special).items()}
    texts = [names.get(i, "").encode() for i in range(max(names) + 1)]
    apart = re.compile("(" + "|".join(map(re.escape, special)) + ")")

    def spell(text: str) -> list:
        if PLAIN_TEXT(text):
            return PLAIN_WORDS.findall(text.lower())
        return [w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        number: dict = {}
        found, counts = [], []
        for p in pieces:
            if "<" in p and apart.search(p):
                own = [w for part in apart.split(p) if part for w in ([special[part]] if part in special else spell(part))]
            else:
                own = spell(p)
            found += [number.setdefault(w, len(number)) for w in own]
            counts.append(len(own))
        words = [w for w in number if isinstance(w, str)]
        ids, lengths = index.encode(words)
        starts = np.cumsum(lengths) - lengths
        table = np.zeros((len(number), 2), np.int64)
        ordinary = np.fromiter((isinstance(w, str) for w in number), bool, len(number))
        table[ordinary] = np.stack([starts, lengths], 1)
        if not ordinary.all():  # special tokens stand for themselves
            marks = np.array([w for w in number if not isinstance(w, str)], np.uint32)
            table[~ordinary] = np.stack([len(ids) + np.arange(len(marks)), np.ones(len(marks), np.int64)], 1)
            ids = np.concatenate([ids, marks])
        start, length = table[np.array(found, np.int64)].T if found else (np.zeros(0, np.int64),) * 2
        before = np.concatenate([[0], np.cumsum(length)])
        return ids[ranges(start, length)], np.diff(before[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])])

    return PieceEncoder(encode, tuple(m.encode() for m in special)), texts


def decode(ids: np.ndarray, first: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of the documents' tokens, joined by single spaces."""
    table = np.frombuffer(b"".join(t + b" " for t in texts), np.uint8)
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    own = lengths[ids]
    data = table[ranges((np.cumsum(lengths) - lengths)[ids], own)]
    offsets = np.concatenate([[0], np.cumsum(own)])[first]
    keep = np.ones(len(data), bool)
    keep[offsets[1:][np.diff(offsets) > 0] - 1] = False  # no space after a document's last token
    return data[keep], offsets - np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_tokens, ids (little-endian unsigned 32-bit) and decoded text of every row of `docs`.

    For tokenizer files of the byte-pair kind without a decoder of their own:
    decoding joins the tokens with spaces, special ones included. Null and empty
    texts have no ids and an empty decoded text. Rows that repeat come back each
    for itself; null identifiers stay null; other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()

    def run(batches):
        encode, texts = kept_in_worker(pair_encoder, tokenizer)
        for rows, text, offsets in text_slices(batches):
            ids, first = encode(text, offsets)
            yield column_batch(
                doc_id=rows.column(0), n_tokens=np.diff(first),
                ids=binary_array(np.ascontiguousarray(ids, "<u4").view(np.uint8), first * 4).cast("binary"),
                decoded=binary_array(*decode(ids, first, texts)).cast("binary").cast("string"),
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, decoded string"
    )
