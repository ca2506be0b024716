"""Packs tokenized documents into training sequences of one window length.

Documents are cut only where that fills a window. Whole windows come off long
documents first. The lengths left over form a histogram; combinations of two,
then of three lengths that fill a window exactly are enumerated, non-negative
least squares finds how often to repeat each so that together they use up the
histogram, and the rounded counts are taken from the stock. What remains is
laid end to end, longest first, and cut at window ends. A task packs its own
documents in groups, so nothing is shuffled; its last, partly filled window is
cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.buffers import column_batch, ranges, text_slices
from quire.llm.tokens import kept_in_worker, library_encoder

WINDOW = 4096
GROUP_TOKENS = 2_000_000  # ids packed together in a task
ROUNDS = 60

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def exact_fills(stock: np.ndarray, window: int, depth: int) -> np.ndarray:
    """Rows of `depth` ascending lengths in stock that add up to the window."""
    have = np.flatnonzero(stock)
    if depth == 2:
        a = have[(have <= window - have) & (stock[window - have] > 0)]
        return np.stack([a, window - a], 1)
    i, j = np.triu_indices(len(have))
    a, b = have[i], have[j]
    c = window - a - b
    ok = c >= b
    a, b, c = a[ok], b[ok], c[ok]
    ok = stock[c] > 0
    return np.stack([a[ok], b[ok], c[ok]], 1)


def repeat_counts(fills: np.ndarray, stock: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Non-negative x that brings the lengths used by x[i] times fills[i] close to the stock.

    Least squares by multiplicative steps, which keep x non-negative and never
    raise the error.
    """
    x = np.ones(len(fills))
    wanted = stock[fills].sum(1)
    for _ in range(rounds):
        used = np.bincount(fills.ravel(), np.repeat(x, fills.shape[1]), len(stock))
        x *= wanted / np.maximum(used[fills].sum(1), 1e-12)
    return x


def plan_fills(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequences, rest): piece numbers by row of each exact fill, padded with -1, and those left over."""
    order = np.argsort(lengths, kind="stable")
    stock = np.bincount(lengths, minlength=window + 1)
    next_piece = np.cumsum(stock) - stock
    left = stock.copy()
    taken = []
    for depth in (2, 3):
        fills = exact_fills(left, window, depth)
        if not len(fills):
            continue
        x = repeat_counts(fills, left.astype(float))
        for i in np.argsort(-x, kind="stable"):
            for _ in range(int(np.ceil(x[i] - 1e-9))):
                used = np.bincount(fills[i], minlength=window + 1)[fills[i]]
                if (left[fills[i]] < used).any():
                    break
                row = []
                for n in fills[i]:
                    row.append(order[next_piece[n]])
                    next_piece[n] += 1
                    left[n] -= 1
                taken.append(row + [-1] * (3 - depth))
    rest = order[ranges(next_piece, left)][::-1]
    return np.array(taken, np.int64).reshape(-1, 3), rest


def powers_of_two(n: int) -> list[int]:
    """The powers of two that add up to n, largest first."""
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


class Packer:
    """Packs the documents of one task; rows go to `out` as they are placed."""

    def __init__(self, window: int, first_sequence: int):
        self.window = window
        self.sequence = first_sequence
        self.clear()

    def clear(self) -> None:
        """Empty the stock: per piece doc_id, start, length, doc_tokens, and its ids in order."""
        self.pieces: list[np.ndarray] = []
        self.ids: list[np.ndarray] = []
        self.held = 0

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, first: np.ndarray) -> None:
        """Put documents in stock, cut into whole windows and a rest."""
        tokens = np.diff(first)
        n = -(-tokens // self.window)
        doc = np.repeat(np.arange(len(tokens)), n)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)) * self.window
        length = np.minimum(tokens[doc] - start, self.window)
        self.pieces.append(np.stack([doc_ids[doc], start, length, tokens[doc]], 1))
        self.ids.append(ids)
        self.held += len(ids)

    def pack(self, last: bool):
        """A record batch of the pieces placed; unless `last`, a partly filled window stays in stock."""
        if not self.pieces:
            return None
        pieces, ids = np.concatenate(self.pieces), np.concatenate(self.ids)
        at = np.cumsum(pieces[:, 2]) - pieces[:, 2]
        whole = np.flatnonzero(pieces[:, 2] == self.window)
        short = np.flatnonzero(pieces[:, 2] < self.window)
        fills, rest = plan_fills(pieces[short, 2], self.window)
        rest = short[rest]
        # Exact sequences: one piece, or the two or three of a fill.
        rows = np.concatenate([np.stack([whole, whole * 0 - 1, whole * 0 - 1], 1), np.where(fills >= 0, short[fills], -1)])
        used = rows >= 0
        number = np.repeat(np.arange(len(rows)), used.sum(1))
        piece = rows[used]
        placed = np.stack([piece, 0 * piece, pieces[piece, 2], number], 1)
        # The rest: end to end, cut at window ends, and in its last window at powers of two.
        ends = np.cumsum(pieces[rest, 2])
        total = int(ends[-1]) if len(rest) else 0
        full = total // self.window
        cuts = np.arange(1, full + 1) * self.window
        cuts = np.concatenate([cuts, full * self.window + np.cumsum(powers_of_two(total - full * self.window), dtype=np.int64)]).astype(np.int64)
        stops = np.union1d(ends, cuts)
        starts = np.concatenate([[0], stops[:-1]]).astype(np.int64)[: len(stops)]
        owner = np.searchsorted(ends, starts, "right")
        inner = starts - (ends - pieces[rest, 2])[owner] if len(rest) else starts
        cut = np.stack([rest[owner], inner, stops - starts, len(rows) + np.searchsorted(cuts, starts, "right")], 1)
        self.clear()
        if not last:
            stay = starts >= full * self.window
            kept, cut = cut[stay], cut[~stay]
            self.keep(pieces, ids, at, kept)
        table = np.concatenate([placed, cut]).astype(np.int64)
        piece, inner, length, number = table.T
        before = np.cumsum(length) - length
        first_of = np.flatnonzero(np.diff(number, prepend=-1))
        offset = before - np.repeat(before[first_of], np.diff(np.append(first_of, len(number))))
        sequence = self.sequence + number
        self.sequence += int(number[-1]) + 1 if len(number) else 0
        starts = at[piece] + inner
        data = np.ascontiguousarray(ids, "<u4")
        return column_batch(
            doc_id=pieces[piece, 0], start=pieces[piece, 1] + inner, length=length,
            ids=[data[s : s + n].tobytes() for s, n in zip(starts, length)],
            doc_tokens=pieces[piece, 3], sequence_id=sequence, offset=offset,
        )

    def keep(self, pieces: np.ndarray, ids: np.ndarray, at: np.ndarray, cut: np.ndarray) -> None:
        """Put the pieces of a partly filled window back in stock, joined where only a power of two cut them."""
        for p in np.unique(cut[:, 0]):
            own = cut[cut[:, 0] == p]
            inner, n = int(own[:, 1].min()), int(own[:, 2].sum())
            self.pieces.append(np.array([[pieces[p, 0], pieces[p, 1] + inner, n, pieces[p, 3]]]))
            self.ids.append(ids[at[p] + inner : at[p] + inner + n])
            self.held += n


def with_end(ids: np.ndarray, first: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all documents with end_id after each one, and their new offsets."""
    out = np.full(len(ids) + len(first) - 1, end_id, np.uint32)
    out[np.arange(len(ids)) + np.repeat(np.arange(len(first) - 1), np.diff(first))] = ids
    return out, first + np.arange(len(first))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Every token of `docs` (doc_id, text) in sequences of at most `window` ids.

    Returns one row per piece: doc_id, start and length in the document's ids,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset
    there. A document's ids end with end_id; null and empty texts hold only
    that. Sequences hold `window` ids or a power of two. Rows that repeat are
    packed each for itself; null identifiers and other columns of `docs` are
    allowed, the former come back as -1. No documents give no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()

    def pack(batches):
        from pyspark import TaskContext

        encode = kept_in_worker(library_encoder, tokenizer)
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        for rows, text, offsets in text_slices(batches):
            ids, first = with_end(*encode(text, offsets), end_id)
            packer.add(rows.column(0).fill_null(-1).to_numpy(zero_copy_only=False), ids, first)
            if packer.held >= GROUP_TOKENS:
                yield packer.pack(last=False)
        if (rest := packer.pack(last=True)) is not None:
            yield rest

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)
