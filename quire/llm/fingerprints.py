"""SimHash near-duplicates: fingerprints, and groups linked within a few bits.

Equal fingerprints are one entry. Fingerprints that differ in at most d bits
agree on all of some d + 1 ... d + 2 blocks of their bits, so entries are dealt
out by the bits of every choice of blocks; entries far apart rarely meet. Where
too many meet, the bits they may still differ in are cut into blocks again, so
that many close fingerprints spread over many tasks. Those that meet are
searched with an index over their Gray-code order, in which neighbours differ in
few bits: consecutive entries form a leaf, and a node keeps the bits that all
its entries share. Two nodes are at least as far apart as the shared bits that
differ, which prunes whole groups at once; nodes whose entries are close enough
by their shared bits alone are linked by one link.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.buffers import SPACES, byte_class, column_batch, lower_ascii, ranges, text_slices, words
from quire.operators.components import connected_components
from quire.session import checkpoint_dir

FANOUT = 8
BUCKET = 8192  # fingerprints searched together, at most
PAIRS = 1 << 15  # node pairs opened at once
LINKS = 1 << 19  # links held before they are reduced to spanning ones
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_hashes(text: np.ndarray, offsets: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): XXH64 of every run of `length` words, joined by single spaces, per document.

    A-Z count as a-z; fewer words than `length` form one run.
    """
    from xxhash import xxh64_intdigest

    starts, ends, first = words(text, offsets, ~byte_class(SPACES))
    # Words end to end, each followed by one space.
    sizes = ends - starts + 1
    packed = lower_ascii(text)[np.minimum(ranges(starts, sizes), len(text) - 1)] if len(starts) else text
    stops = np.cumsum(sizes)
    packed[stops - 1] = 32
    n_words = np.diff(first)
    n = np.where(n_words > 0, np.maximum(n_words - length + 1, 1), 0)
    begin = ranges(first[:-1], n)
    last = np.minimum(begin + length, np.repeat(first[1:], n)) - 1
    data = packed.tobytes()
    lo, hi = (stops - sizes)[begin].tolist(), (stops - 1)[last].tolist()
    hashes = np.fromiter((xxh64_intdigest(data[a:b], seed) for a, b in zip(lo, hi)), np.uint64, len(lo))
    return hashes, np.concatenate([[0], np.cumsum(n)])


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per document the 64 bits that are set in over half of its hashes; 0 without hashes."""
    out = np.zeros(len(first) - 1, np.uint64)
    full = np.flatnonzero(np.diff(first))
    if not len(full):
        return out
    n = np.diff(first)[full]
    for byte in range(8):
        part = ((hashes >> np.uint64(8 * byte)) & np.uint64(255)).astype(np.uint8)
        spread = SPREAD[part]
        # Eight counters of 8 bits in one word hold at most 255 hashes, so add up in blocks of 128.
        blocks = -(-n // 128)
        at = np.repeat(first[full], blocks) + 128 * (np.arange(int(blocks.sum())) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        sums = np.add.reduceat(spread, at)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), np.cumsum(blocks) - blocks)
        bits = np.packbits(2 * counts > n[:, None], axis=1, bitorder="little")[:, 0]
        out[full] |= bits.astype(np.uint64) << np.uint64(8 * byte)
    return out


# The eight bits of a byte, each in a byte of its own.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").copy().view(np.uint64)[:, 0]


def fingerprints(docs: DataFrame, shingle_words: int, seed: int = 42) -> DataFrame:
    """doc_id, fingerprint (long) of every row of `docs`; texts without words have fingerprint 0."""

    def run(batches):
        for rows, text, offsets in text_slices(batches):
            hashes, first = shingle_hashes(text, offsets, shingle_words, seed)
            yield column_batch(doc_id=rows.column(0), fingerprint=majority_bits(hashes, first).view(np.int64))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence."""
    out = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        out ^= out >> np.uint64(shift)
    return out


class GrayIndex:
    """Nodes over codes in Gray order, leaves first; a node covers FANOUT nodes below it."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes), kind="stable")]
        bits, shared = self.codes, np.full(len(codes), ALL)
        self.levels = [(bits, shared)]
        while len(bits) > 1:
            at = np.arange(0, len(bits), FANOUT)
            some = np.bitwise_or.reduceat(bits | ~shared, at)
            every = np.bitwise_and.reduceat(bits & shared, at)
            bits, shared = every, ~(some ^ every)
            self.levels.append((bits, shared))

    def links(self, most: int) -> np.ndarray:
        """Pairs of codes at most `most` bits apart that connect all such codes.

        Of two nodes whose entries are all that close, one pair stands for all.
        """
        found, held = [np.zeros((0, 2), np.int64)], 0
        root = np.zeros(1 if len(self.codes) else 0, np.int64)
        waiting = [(len(self.levels) - 1, root, root)]
        while waiting:
            depth, a, b = waiting.pop()
            if len(a) > PAIRS:
                waiting += [(depth, a[i : i + PAIRS], b[i : i + PAIRS]) for i in range(0, len(a), PAIRS)]
                continue
            bits, shared = self.levels[depth]
            least = np.bitwise_count((bits[a] ^ bits[b]) & shared[a] & shared[b])
            near = least <= most
            a, b, least = a[near], b[near], least[near]
            width = FANOUT**depth
            furthest = least + np.bitwise_count(~(shared[a] & shared[b]))
            close = furthest <= most
            if depth == 0:
                found.append(np.stack([a, b], 1)[a < b])
                held += len(found[-1])
            else:
                # All entries of both nodes are linked: tie each to the first entry of a.
                for x in (a[close], b[close]):
                    n = np.minimum(width, len(self.codes) - x * width)
                    found.append(np.stack([np.repeat(a[close] * width, n), ranges(x * width, n)], 1))
                    held += len(found[-1])
                a, b = a[~close], b[~close]
                below = len(self.levels[depth - 1][0])
                i = (a[:, None, None] * FANOUT + np.arange(FANOUT)[:, None] + np.zeros(FANOUT, np.int64)).ravel()
                j = (b[:, None, None] * FANOUT + np.arange(FANOUT) + np.zeros((FANOUT, 1), np.int64)).ravel()
                ok = (i <= j) & (j < below)
                if ok.any():
                    waiting.append((depth - 1, i[ok], j[ok]))
            if held > LINKS:
                found, held = [spanning(np.concatenate(found))], 0
        pairs = np.concatenate(found)
        return self.codes[pairs[pairs[:, 0] != pairs[:, 1]]]


def spanning(pairs: np.ndarray) -> np.ndarray:
    """Pairs that connect the same codes as `pairs`, one for each code but the smallest of a group."""
    nodes, at = np.unique(pairs, return_inverse=True)
    a, b = at.reshape(-1, 2).T
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    other = label != np.arange(len(nodes))
    return np.stack([nodes[label[other]], nodes[other]], 1)


def block_masks(most: int, extra: int = 2, agreed: int = 0) -> list[int]:
    """Bit masks of which two codes at most `most` bits apart agree on at least one.

    Each mask holds the bits of `agreed`, on which the codes agree already.
    """
    free = [1 << i for i in range(64) if not agreed >> i & 1]
    n = most + extra
    edges = [len(free) * i // n for i in range(n + 1)]
    blocks = [sum(free[lo:hi]) for lo, hi in zip(edges, edges[1:])]
    return [agreed | sum(c) for c in combinations(blocks, extra)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def in_buckets(codes: DataFrame, most: int) -> DataFrame:
    """fingerprint, bucket: every two distinct codes at most `most` bits apart share a bucket.

    Codes of a bucket above BUCKET are dealt out again by one more block of
    their other bits, until they are few enough or can only be close.
    """
    dealt = codes.select("fingerprint", F.explode(F.array(*[F.lit(signed(m)) for m in block_masks(most)])).alias("mask"))
    small = []
    while True:
        dealt = dealt.select("fingerprint", "mask", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket"))
        large = dealt.groupBy("mask", "bucket").count().where(F.col("count") > BUCKET).select("mask", "bucket").checkpoint()
        masks = [r.mask % (1 << 64) for r in large.select("mask").distinct().collect()]
        finer = {m: block_masks(most, 1, m) for m in masks if 64 - m.bit_count() > most}
        if not finer:
            break
        large = F.broadcast(large.where(F.col("mask").isin([signed(m) for m in finer])))
        small.append(dealt.join(large, ["mask", "bucket"], "left_anti"))
        into = F.create_map(*[x for m, fine in finer.items() for x in (F.lit(signed(m)), F.array(*[F.lit(signed(f)) for f in fine]))])
        dealt = dealt.join(large, ["mask", "bucket"], "left_semi").select("fingerprint", F.explode(into[F.col("mask")]).alias("mask"))
    for part in small:
        dealt = dealt.unionByName(part)
    return dealt.select("fingerprint", "bucket")


def fingerprint_links(codes: DataFrame, most: int) -> DataFrame:
    """a, b: links that connect all distinct `fingerprint`s at most `most` bits apart."""
    checkpoint_dir(codes.sparkSession)

    def search(batches):
        rest = None
        for batch in batches:
            own = np.stack([batch.column(i).to_numpy() for i in (1, 0)], 1)
            own = own if rest is None else np.concatenate([rest, own])
            last = np.searchsorted(own[:, 0], own[-1, 0]) if len(own) else 0
            rest = own[last:]  # a bucket may go on in the next batch
            yield links_within(own[:last], most)
        if rest is not None:
            yield links_within(rest, most)

    sorted_buckets = in_buckets(codes, most).repartition("bucket").sortWithinPartitions("bucket")
    return sorted_buckets.mapInArrow(search, "a long, b long").distinct()


def links_within(rows: np.ndarray, most: int):
    """A record batch of the links inside each bucket of (bucket, code) rows in bucket order."""
    starts = np.flatnonzero(np.diff(rows[:, 0], prepend=rows[0, 0] - 1)) if len(rows) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(rows)))
    codes = np.ascontiguousarray(rows[:, 1]).view(np.uint64)
    found = [np.zeros((0, 2), np.uint64)]
    twos = starts[sizes == 2]
    pairs = np.stack([codes[twos], codes[np.minimum(twos + 1, len(rows) - 1)]], 1) if len(twos) else found[0]
    found.append(pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= most])
    for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
        found.append(spanning(GrayIndex(codes[s : s + n]).links(most)))
    links = np.ascontiguousarray(np.concatenate(found)).view(np.int64)
    return column_batch(a=links[:, 0], b=links[:, 1])


def simhash_groups(docs: DataFrame, shingle_words: int, most: int, seed: int = 42) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every row of `docs` (doc_id, text).

    component_id is the smallest doc_id reached by links between fingerprints at
    most `most` bits apart, itself included. Null and empty texts have
    fingerprint 0, which links like any other. Rows that repeat come back each
    for itself; a null doc_id is never the smallest unless a group has no other.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words, seed).checkpoint()
    codes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    groups = connected_components(fingerprint_links(codes, most).checkpoint()).withColumnRenamed("node", "fingerprint")
    classes = codes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = classes.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
