"""Exact duplicates found with compressed radix tries.

Texts are compared with each run of white space as one space. A task first
inserts the texts it reads into a trie, so a text with many copies travels once
for each piece of input read, not once a copy. Those texts are dealt out by
length and content hash and sorted by them; every (length, hash) is one subtree
at the top of the partition's trie. Spark's sort spills what exceeds memory, so
only the subtree at hand is held, and full byte strings decide equality there.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.buffers import SPACES, byte_class, column_batch, text_slices

NO_ID = (1 << 63) - 1  # stands for a null doc_id: larger than any other


class RadixTrie:
    """Byte strings on compressed edges; a terminal keeps [smallest identifier, number of copies]."""

    def __init__(self):
        self.root: list = [b"", {}, None]  # edge label, children by first byte, terminal

    def insert(self, key: bytes, identifier: int, copies: int = 1) -> list:
        """Add a string and return its terminal, which later inserts keep up to date."""
        node, at = self.root, 0
        while at < len(key):
            child = node[1].get(key[at])
            if child is None:
                child = [key[at:], {}, None]
                node[1][key[at]] = child
            elif not key.startswith(child[0], at):
                same = shared_length(child[0], key, at)
                upper = [child[0][:same], {child[0][same]: child}, None]
                child[0] = child[0][same:]
                node[1][key[at]] = child = upper
            node, at = child, at + len(child[0])
        if node[2] is None:
            node[2] = [identifier, 0]
        node[2][0] = min(node[2][0], identifier)
        node[2][1] += copies
        return node[2]


def shared_length(label: bytes, key: bytes, at: int) -> int:
    """How many first bytes of label stand in key from `at` on."""
    low, high = 0, min(len(label), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if key.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


def one_space(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) with each run of white space as one space."""
    space = byte_class(SPACES)[text]
    again = np.zeros(len(text), bool)
    again[1:] = space[1:] & space[:-1]
    again[offsets[:-1][offsets[:-1] < len(text)]] = False
    dropped = np.concatenate([[0], np.cumsum(again)])
    return np.where(space, 32, text).astype(np.uint8)[~again], offsets - dropped[offsets]


def local_copies(docs: DataFrame) -> DataFrame:
    """Every row's hash and local text number; one row of each local text also carries the text."""
    schema = "doc_id long, text_sha256 string, local long, length long, hash long, least long, copies long, content binary"

    def run(batches):
        from pyspark import TaskContext
        from xxhash import xxh64_intdigest

        number = TaskContext.get().partitionId() << 33
        for rows, text, offsets in text_slices(batches):
            text, offsets = one_space(text, offsets)
            data, trie, found = text.tobytes(), RadixTrie(), []
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                doc = rows.column(0)[i].as_py()
                terminal = trie.insert(data[a:b], NO_ID if doc is None else doc)
                if len(terminal) == 2:  # first met
                    content = data[a:b]
                    terminal += [number, hashlib.sha256(content).hexdigest(), content]
                    number += 1
                    found.append((doc, terminal, True))
                else:
                    found.append((doc, terminal, False))
            hashed = [xxh64_intdigest(t[4]) - (1 << 63) if first else None for _, t, first in found]
            yield column_batch(
                doc_id=rows.column(0), text_sha256=[t[3] for _, t, _ in found], local=[t[2] for _, t, _ in found],
                length=[len(t[4]) for _, t, _ in found], hash=hashed, least=[t[0] for _, t, _ in found],
                copies=[t[1] for _, t, _ in found], content=[t[4] if first else None for _, t, first in found],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def merge_copies(texts: DataFrame) -> DataFrame:
    """local, keep_id, group_size of each local text, over all tasks."""

    def run(batches):
        key, trie, subtree = None, RadixTrie(), []
        for batch in batches:
            done: list = []
            columns = [batch.column(n).to_pylist() for n in ("length", "hash", "local", "least", "copies", "content")]
            for length, hashed, local, least, copies, content in zip(*columns):
                if (length, hashed) != key:
                    done += subtree
                    key, trie, subtree = (length, hashed), RadixTrie(), []
                subtree.append((local, trie.insert(content, least, copies)))
            yield resolved(done)
        yield resolved(subtree)

    def resolved(rows):
        return column_batch(
            local=np.array([x for x, _ in rows], np.int64), keep_id=np.array([t[0] for _, t in rows], np.int64),
            group_size=np.array([t[1] for _, t in rows], np.int64),
        )

    dealt = texts.select("length", "hash", "local", "least", "copies", "content").where(F.col("content").isNotNull())
    dealt = dealt.repartition("length", "hash").sortWithinPartitions("length", "hash")
    return dealt.mapInArrow(run, "local long, keep_id long, group_size long")


def exact_copies(docs: DataFrame, scratch: str) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row of `docs` (doc_id, text).

    Of equal texts the smallest doc_id stays. Null texts count as empty. Rows
    that repeat an identifier count each for itself, and all that bear keep_id
    are kept; null identifiers come last. `scratch` is a new path on storage that
    all executors share; the texts are kept there once.
    """
    local_copies(docs).write.parquet(scratch)
    marked = docs.sparkSession.read.parquet(scratch)
    found = marked.select("doc_id", "local", "text_sha256").join(merge_copies(marked), "local")
    keep_id = F.nullif("keep_id", F.lit(NO_ID))
    return found.select("doc_id", keep_id.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
