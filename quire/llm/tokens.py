"""Token ids of whole texts, encoding each distinct piece of text once.

Byte-pair tokenizers split a text into words first and never merge across
them, so a text can be cut at any single space between two visible characters
and its pieces encoded apart. Natural text repeats its words: a task encodes
each distinct piece once and gathers the ids of the rest.
"""

from __future__ import annotations

from itertools import chain
from operator import attrgetter

import numpy as np

from quire.llm.buffers import distinct, ranges

KEPT_PIECES = 300_000  # distinct pieces a worker remembers before it starts anew
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"  # letters, all of them

# 1 letter, 2 digit, 3 other visible mark but the apostrophe, 0 anything else.
KINDS = np.array([0 if b <= 32 or b >= 127 or b == 39 else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(256)], np.uint8)


def piece_starts(text: np.ndarray, offsets: np.ndarray, marks: tuple[bytes, ...] = ()) -> np.ndarray:
    """Starts of the pieces that tile all texts; no word of a tokenizer crosses one.

    Cuts lie at document starts, at single spaces between two visible
    characters, and between an ASCII letter, digit or other mark and a visible
    ASCII character of another of these kinds. Apostrophes are left alone, as
    they begin endings such as 's. ASCII, two-byte characters from U+00C0 on and
    longer ones outside the blocks that hold white space count as visible; other
    neighbours only make a piece longer. `marks` are strings never cut within.
    """
    n = len(text)
    cut = np.zeros(n + 1, bool)
    if n > 2:
        kind = KINDS[text]
        visible = (text > 32) & (text < 127)
        after = visible | ((text >= 0xC3) & ~((text >= 0xE1) & (text <= 0xE3)))
        before = visible.copy()
        before[1:] |= (text[:-1] >= 0xC3) & (text[:-1] <= 0xDF)
        cut[1 : n - 1] = (text[1:-1] == 32) & before[:-2] & after[2:]
        cut[1:n] |= (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
        whole = text.tobytes()
        for mark in marks:
            at = whole.find(mark)
            while at >= 0:
                cut[at + 1 : at + len(mark)] = False
                at = whole.find(mark, at + 1)
    cut[offsets[:-1]] = True
    return np.flatnonzero(cut[:n])


class PieceEncoder:
    """Encodes the texts of one task.

    `encode` takes a list of strings and returns their ids end to end and the
    number of ids of each; `marks` are strings it treats as one symbol. More than
    `kept` distinct pieces are forgotten.
    """

    def __init__(self, encode, marks: tuple[bytes, ...] = (), kept: int = KEPT_PIECES):
        self.encode = encode
        self.marks = marks
        self.kept = kept
        self.clear()

    def clear(self) -> None:
        self.number: dict[bytes, int] = {}
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def remember(self, pieces: list[bytes]) -> None:
        """Encode the pieces not seen before."""
        new = [p for p in pieces if p not in self.number]
        if not new:
            return
        ids, lengths = self.encode([p.decode("utf-8") for p in new])
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])

    def __call__(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first): the ids of all texts end to end; document d holds ids[first[d]:first[d + 1]]."""
        starts = piece_starts(text, offsets, self.marks)
        pieces, codes = distinct(text, starts, np.append(starts[1:], len(text)))
        if len(self.number) > self.kept or len(self.ids) > 8 * self.kept:  # pieces of scripts without spaces are long
            self.clear()
        self.remember(pieces)
        at = np.fromiter(map(self.number.__getitem__, pieces), np.int64, len(pieces))[codes]
        lengths = self.lengths[at]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[ranges(self.starts[at], lengths)], before[np.searchsorted(starts, offsets)]


def kept_in_worker(make, *args):
    """make(*args), made once in each Python worker process and used by all its tasks.

    Functions reach workers by value, so their modules' variables last for one
    task only. A module entry of its own lasts as long as the process. It holds
    the latest value alone.
    """
    import sys
    from types import ModuleType

    store = sys.modules.setdefault("quire_worker_values", ModuleType("quire_worker_values"))
    key = (make.__module__, make.__qualname__, *args)
    if getattr(store, "key", None) != key:
        store.key, store.value = None, None  # the old value goes before the new one is made
        store.value = make(*args)
        store.key = key
    return store.value


def library_encoder(tokenizer_json: str, kept: int = KEPT_PIECES) -> PieceEncoder:
    """A PieceEncoder that runs the tokenizers library on each distinct piece.

    Pieces of plain letters are single words, so they go straight to the
    library's merge model, spelled as its own first steps would spell them. All
    others take the library's whole path.
    """
    import os
    import re

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model, spelled = tokenizer.model, tokenizer.pre_tokenizer.pre_tokenize_str
    lowers = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("Aa") == "aa"
    letters = LATIN if tokenizer.normalizer is None else "A-Za-z"
    plain = re.compile(f" ?[{letters}]+").fullmatch
    spelling = {ord(c): spelled(c)[0][0] for c in map(chr, range(0x250)) if re.fullmatch(f"[{letters}]", c)}
    spelling[ord(" ")] = spelled(" a")[0][0][:-1]

    def spell(word: str) -> str:
        return (word.lower() if lowers else word).translate(spelling)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        is_plain = np.fromiter((plain(t) is not None for t in texts), bool, len(texts))
        words = [model.tokenize(spell(texts[i])) for i in np.flatnonzero(is_plain).tolist()]
        others = [e.ids for e in tokenizer.encode_batch_fast([texts[i] for i in np.flatnonzero(~is_plain).tolist()], add_special_tokens=False)]
        own = np.fromiter(map(len, chain(words, others)), np.int64, len(texts))
        ids = np.fromiter(chain(map(attrgetter("id"), chain.from_iterable(words)), chain.from_iterable(others)), np.uint32, int(own.sum()))
        # Words come first in `ids`; put every text's ids back in its place.
        place = np.argsort(np.concatenate([np.flatnonzero(is_plain), np.flatnonzero(~is_plain)]))
        lengths = own[place]
        return ids[ranges((np.cumsum(own) - own)[place], lengths)], lengths

    return PieceEncoder(encode, tuple(t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()), kept)
