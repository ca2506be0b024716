"""Token-id files: documents' ids in grammar-compressed shards with random access.

Documents are dealt out in ascending order, and each task cuts its documents
into shards. A shard's ids are compressed by repeatedly replacing its frequent
pairs by new symbols: a rule holds the two symbols it stands for, and the
number of ids it expands to lets a reader find any id without decoding what
lies before it. Files are Parquet, so any storage that Spark reaches can hold
them; a shard is one row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.buffers import binary_array, column_batch, text_slices
from quire.llm.packing import with_end
from quire.llm.tokens import kept_in_worker, library_encoder

FEWEST = 3  # a rule holds two symbols, so a pair found only twice saves nothing
SHARE = 8  # each round asks for pairs 1/SHARE as frequent as the round before
SLOT_BITS = 20  # most bits of a hash slot
SHARD_BYTES = 4 << 20  # text in a shard, about
KEPT_PIECES = 1_000_000  # distinct pieces of text a worker remembers; takes some 100 MB

SHARD_SCHEMA = (
    "part int, shard int, start long, n_ids long, doc_ids array<long>, n_tokens array<long>, "
    "first_rule long, rules binary, expands binary, symbols binary"
)


def _frequent(keys: np.ndarray, fewest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(values, at, number): the keys found at least `fewest` times, commonest first, and
    every place that holds one of them, with the number of its value.

    A key in each hash slot is counted exactly; keys that share its slot wait for
    another turn with another hash.
    """
    rest, salt, known = np.arange(len(keys)), 0x9E3779B97F4A7C15, 0
    values, counts, places, numbers = [], [], [], []
    while len(rest) >= fewest:
        bits = min(SLOT_BITS, len(rest).bit_length() + 1)
        slots = (keys * np.uint64(salt) >> np.uint64(64 - bits)).view(np.int64)
        # A key is at most as frequent as its slot.
        full = np.flatnonzero((np.bincount(slots, minlength=1 << bits) >= fewest)[slots])
        rest, keys, slots = rest[full], keys[full], slots[full]
        owner = np.empty(1 << bits, np.uint64)
        owner[slots] = keys
        own = owner[slots] == keys
        count = np.bincount(slots[own], minlength=1 << bits)
        found = np.flatnonzero(count >= fewest)
        number = np.full(1 << bits, -1, np.int32)
        number[found] = np.arange(known, known + len(found), dtype=np.int32)
        number = np.where(own, number[slots], -1)
        hits = np.flatnonzero(number >= 0)
        values.append(owner[found])
        counts.append(count[found])
        places.append(rest[hits])
        numbers.append(number[hits])
        known += len(found)
        others = np.flatnonzero(~own)
        rest, keys, salt = rest[others], keys[others], salt * 0xD1342543DE82EF95 % (1 << 64)
    if not known:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(-np.concatenate(counts), kind="stable")
    rank = np.empty(known, np.int64)
    rank[order] = np.arange(known)
    at, number = np.concatenate(places), rank[np.concatenate(numbers)]
    if len(places) > 1:
        ascending = np.argsort(at, kind="stable")
        at, number = at[ascending], number[ascending]
    return np.concatenate(values)[order], at, number


def _apart(hits: np.ndarray, rule: np.ndarray) -> np.ndarray:
    """Which of the pairs that start at `hits` to replace, as neighbours overlap in one symbol.

    The commoner of two overlapping pairs is chosen, and in a run of one symbol
    every other pair.
    """
    none = np.iinfo(rule.dtype).max
    overlaps = np.diff(hits) == 1
    before = np.concatenate([[none], np.where(overlaps, rule[:-1], none)])
    after = np.append(np.where(overlaps, rule[1:], none), none)
    number = np.arange(len(hits))
    even = (number - np.maximum.accumulate(np.where(rule != before, number, 0))) % 2 == 0
    return (rule <= before) & (rule <= after) & even


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """(first_rule, rules, expands, symbols): a grammar whose symbols expand to ids.

    Symbol first_rule + i stands for the pair rules[i] and for expands[i] ids.
    A round counts all pairs once and replaces the frequent ones. New frequent
    pairs can only stand beside a replaced place, so the round goes on with those
    places alone until none is left. The last rounds ask for pairs found FEWEST times.
    """
    seq = ids.astype(np.uint32)
    first = int(seq.max()) + 1 if len(seq) else 1
    rules, n_rules, fewest, replaced = [np.zeros((0, 2), np.uint32)], 0, len(seq) // 100, True
    while replaced or fewest > FEWEST:
        fewest, replaced = max(FEWEST, fewest // SHARE), False
        at = np.arange(len(seq) - 1)
        while len(at):
            keys, hits, rule = _frequent(seq[at].astype(np.uint64) << np.uint64(32) | seq[at + 1], fewest)
            if not len(keys):
                break
            hits = at[hits]
            one = _apart(hits, rule)
            chosen = hits[one]
            seq[chosen] = first + n_rules + rule[one]
            seq = np.delete(seq, chosen + 1)
            rules.append(np.stack([keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
            n_rules, replaced = n_rules + len(keys), True
            now = chosen - np.arange(len(chosen))
            at = np.stack([now - 1, now], 1).ravel()
            at = at[np.concatenate([[True], at[1:] != at[:-1]]) & (at >= 0) & (at < len(seq) - 1)]
    expands = np.ones(first + n_rules, np.uint32)
    done = first
    for pairs in rules:  # a rule only names symbols of earlier passes
        expands[done : done + len(pairs)] = expands[pairs].sum(1)
        done += len(pairs)
    return first, np.concatenate(rules), expands[first:], seq


def expand(first: int, rules: np.ndarray, expands: np.ndarray, symbols: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from start to stop of a compressed shard, decoding only the symbols that hold them."""
    sizes = np.concatenate([np.ones(first, np.uint32), expands])
    ends = np.cumsum(sizes[symbols], dtype=np.int64)
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    if stop <= start:
        return np.zeros(0, np.uint32)
    lo, hi = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    begin = int(ends[lo - 1]) if lo else 0
    symbols = symbols[lo:hi]
    at = ends[lo:hi] - sizes[symbols] - begin
    out = np.empty(int(ends[hi - 1]) - begin, np.uint32)
    while len(symbols):  # a symbol's pair takes its place, the second behind the ids of the first
        plain = symbols < first
        out[at[plain]] = symbols[plain]
        pairs, at = rules[symbols[~plain] - np.uint32(first)], at[~plain]
        symbols, at = pairs.ravel(), np.stack([at, at + sizes[pairs[:, 0]]], 1).ravel()
    return out[start - begin : stop - begin]


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Write the ids of every text of `docs` (doc_id, text) to `path`, in ascending doc_id order.

    Each document's ids are followed by end_id; null and empty texts hold only
    that. Rows that repeat are written each for itself, null identifiers first;
    other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()

    def shards(batches):
        from pyspark import TaskContext

        encode, start = kept_in_worker(library_encoder, tokenizer, KEPT_PIECES), 0
        for number, (rows, text, offsets) in enumerate(text_slices(batches, most=SHARD_BYTES)):
            ids, first = with_end(*encode(text, offsets), end_id)
            first_rule, rules, expands, symbols = compress(ids)
            yield column_batch(
                part=np.array([TaskContext.get().partitionId()], np.int32), shard=np.array([number], np.int32), start=[start], n_ids=[len(ids)],
                doc_ids=[rows.column(0).to_pylist()], n_tokens=[np.diff(first)], first_rule=[first_rule],
                rules=[rules.tobytes()], expands=[expands.tobytes()], symbols=[symbols.tobytes()],
            )
            start += len(ids)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of every document in `path`."""
    files = spark.read.parquet(path)
    # One row for each task that wrote: the ids in the parts before it.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def documents(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = {k: batch.column(k)[i] for k in batch.schema.names}
                view = lambda k: np.frombuffer(row[k].as_buffer(), np.uint32)
                n = row["n_tokens"].values.to_numpy()
                first = np.concatenate([[0], np.cumsum(n)])
                ids = expand(row["first_rule"].as_py(), view("rules").reshape(-1, 2), view("expands"), view("symbols"))
                yield column_batch(
                    doc_id=row["doc_ids"].values, start=row["before"].as_py() + row["start"].as_py() + first[:-1], n_tokens=n,
                    ids=binary_array(np.ascontiguousarray(ids, "<u4").view(np.uint8), first * 4).cast("binary"),
                )

    return files.join(F.broadcast(parts), "part").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
