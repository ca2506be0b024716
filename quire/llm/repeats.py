"""Byte strings that repeat across documents, found with merged suffix arrays.

Every window of the given length belongs to the smallest hash among its short
grams. Neighbouring windows with the same one form a segment, and segments are
dealt out by it: equal windows, wherever they stand, meet in one bucket. There
they arrive in batches. A batch gets a suffix array of its windows and joins a
family of levels in which each is larger than all after it: levels of like size
are merged, and the scan of a merged array finds windows that stand in several
documents. What smaller documents hold entirely leaves the index, so a passage
with many copies is held once. Segments that repeat within one task's input
are settled before anything is shuffled, so a passage that a large share of all
documents holds costs its bucket little more than one segment for each task.

Most text is unique, so a first pass deals out only the grams' hashes. Segments
are cut for the grams that some other document has too. It also counts the different
segments of each gram: a frequent phrase with other text around it each time
would fill one bucket, so the windows of such grams are dealt out by all their
bytes instead.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.buffers import column_batch, ranges, text_slices

GRAM = 16  # bytes
PIECE_BYTES = 2 << 20  # text cut into segments at once
BATCH_BYTES = 2 << 20  # segments that get a suffix array together
BUCKETS = 16  # for each partition of the input
CROWD = 1 << 18  # different segments of one gram that may meet in one bucket, about
SENT_BYTES = 16 << 20  # different segments that a task remembers having sent
NO_ID = (1 << 63) - 1  # stands for a null doc_id: larger than any other

MIX = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Runs of windows with their text end to end."""

    doc: np.ndarray
    version: np.ndarray  # tells the texts of one doc_id apart
    place: np.ndarray  # of the first window in its document
    windows: np.ndarray
    anchor: np.ndarray  # where the shared gram stands in the first window
    text: np.ndarray

    def sizes(self, length: int) -> np.ndarray:
        return self.windows.astype(np.int64) + length - 1

    def packed(self) -> bytes:
        head = np.array([len(self.doc)], "<i8").tobytes()
        return head + b"".join(np.ascontiguousarray(a, t).tobytes() for a, t in zip(self, FIELDS))

    @classmethod
    def unpacked(cls, data: bytes) -> Segments:
        n, at, found = int(np.frombuffer(data, "<i8", 1)[0]), 8, []
        for t in FIELDS[:-1]:
            found.append(np.frombuffer(data, t, n, at))
            at += n * np.dtype(t).itemsize
        return cls(*found, np.frombuffer(data, np.uint8, offset=at))


FIELDS = ("<i8", "<i8", "<u4", "<u4", "u1", "u1")


def words_at(text: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes at every position as one number, without a copy."""
    return np.ndarray((max(len(text) - 7, 0),), order + "u8", np.ascontiguousarray(text), strides=(1,))


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the gram at every position."""
    word = words_at(text).astype(np.uint64)
    found = (word[:-8] * MIX) ^ (word[8:] + (word[:-8] >> np.uint64(29)))
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ found >> np.uint64(32)


def cut_segments(text: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(starts, windows, anchor, gram hash) of all segments."""
    windows = np.maximum(np.diff(offsets) - length + 1, 0)
    if not windows.any():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = gram_hashes(text)
    low, width, wanted = hashes, 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    change = np.ones(len(text) + 1, bool)
    change[1 : len(low)] = low[1:] != low[:-1]
    change[offsets] = True
    change[(offsets[:-1] + windows)[windows > 0]] = True  # where a document's last windows end
    bounds = np.flatnonzero(change)
    inside = np.zeros(len(text) + 1, bool)
    inside[ranges(offsets[:-1], windows)] = True
    ok = inside[bounds[:-1]]
    starts, count = bounds[:-1][ok], np.diff(bounds)[ok]
    anchor = (hashes[starts[:, None] + np.arange(wanted)] == low[starts][:, None]).argmax(1)
    return starts, count, anchor, low[starts]


def window_hashes(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of all bytes of the windows that start at `at`."""
    word, found = words_at(text), np.zeros(len(at), np.uint64)
    for k in (*range(0, length - 8, 8), length - 8):
        found = (found ^ word[at + k]) * MIX
        found ^= found >> np.uint64(29)
    return found


def cut_crowded(text: np.ndarray, length: int, crowded: np.ndarray, starts: np.ndarray, windows: np.ndarray, anchor: np.ndarray, gram: np.ndarray):
    """(starts, windows, anchor, key) with the `crowded` segments cut into runs of equal windows.

    Their key is a hash of the whole window, that of the others their gram's.
    """
    size = windows[crowded]
    at, owner = ranges(starts[crowded], size), np.repeat(np.flatnonzero(crowded), size)
    keys = window_hashes(text, at, length)
    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])])[: len(at)])
    at, count, keys, owner = at[first], np.diff(np.append(first, len(at))), keys[first], owner[first]
    # The gram may stand several times in a segment: take its first place in each window.
    place, hashes = np.zeros(len(at), np.int64), gram_hashes(text)
    for a in range(0, len(at), PIECE_BYTES // length):
        own = slice(a, a + PIECE_BYTES // length)
        place[own] = (hashes[at[own, None] + np.arange(length - GRAM + 1)] == gram[owner[own], None]).argmax(1)
    parts = zip((starts, windows, anchor, gram), (at, count, place, keys))
    order = np.argsort(np.concatenate([starts[~crowded], at]), kind="stable")
    return tuple(np.concatenate([x[~crowded], y])[order] for x, y in parts)


def joined(starts: np.ndarray, ends: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """(doc, start, end) rows of one document's overlapping or touching spans made one; spans come in order."""
    if not len(starts):
        return np.zeros((0, 3), np.int64)
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (starts[1:] > ends[:-1])])
    first = np.flatnonzero(new)
    return np.stack([doc[first], starts[first], np.maximum.reduceat(ends, first)], 1).astype(np.int64)


def of_rows(spans: np.ndarray, doc: np.ndarray, version: np.ndarray) -> np.ndarray:
    """(doc, version, start, end) of spans that name their row by its number."""
    return np.column_stack([doc[spans[:, 0]], version[spans[:, 0]], spans[:, 1:]])


def equal_windows(text: np.ndarray, at: np.ndarray, keys: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, firsts): the windows that equal another, group by group, and where the groups start.

    Windows with equal keys are sorted as suffixes, by as many bytes at a time
    as fit beside the group number. What stands alone is dropped after each
    step, and a group that agrees to the end needs no more sorting.
    """
    word = words_at(text, ">")
    own, group, skip = np.arange(len(at)), keys.astype(np.uint64), 0
    done, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(own) and skip < length:
        step = (64 - int(group.max()).bit_length()) // 8
        over = max(skip - (length - 8), 0)  # read no byte after the window
        part = word[at[own] + skip - over].astype(np.uint64) << np.uint64(8 * over)
        key = group << np.uint64(8 * step) | part >> np.uint64(64 - 8 * step)
        order = np.argsort(key)
        own, key = own[order], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        several = ~(new & np.append(new[1:], True))
        own, firsts = own[several], np.flatnonzero(new[several])
        skip += step
        if not len(own):
            break
        sizes = np.diff(np.append(firsts, len(own)))
        place, model = at[own], np.repeat(at[own[firsts]], sizes)
        same = np.ones(len(own), bool)
        for k in (*range(0, length - 8, 8), length - 8):
            same &= word[place + k] == word[model + k]
        uniform = np.logical_and.reduceat(same, firsts)
        ended = np.repeat(uniform, sizes)
        done.append(own[ended])
        counts.append(sizes[uniform])
        own, group = own[~ended], np.repeat(np.arange(len(sizes)), sizes)[~ended].astype(np.uint64)
    sizes = np.concatenate(counts)
    return np.concatenate(done), np.cumsum(sizes) - sizes


class Levels:
    """The logarithmic family of one bucket; `found` gathers spans that smaller documents hold."""

    def __init__(self, length: int):
        self.length = length
        self.levels: list[Segments] = []
        self.found: list[np.ndarray] = []

    def add(self, batch: Segments) -> None:
        """Index a new batch and merge the levels that it has caught up with."""
        level = self.scan([batch])
        while self.levels and len(self.levels[-1].text) <= 2 * len(level.text):
            level = self.scan([self.levels.pop(), level])
        self.levels.append(level)

    def spans(self) -> np.ndarray:
        """(doc, version, start, end) of all that stands in a smaller document too."""
        while len(self.levels) > 1:
            self.levels.append(self.scan([self.levels.pop(), self.levels.pop()]))
        return np.concatenate([np.zeros((0, 4), np.int64), *self.found])

    def scan(self, parts: list[Segments]) -> Segments:
        """Merge levels, note what repeats, and keep the segments that no smaller documents hold."""
        all_ = Segments(*(np.concatenate(x) for x in zip(*parts)))
        sizes = all_.sizes(self.length)
        begin = np.cumsum(sizes) - sizes
        word, gram = words_at(all_.text), begin + all_.anchor
        key = word[gram].astype(np.uint64) * MIX ^ word[gram + 8]
        _, group, count = np.unique(key, return_inverse=True, return_counts=True)
        many = np.flatnonzero(count[group] > 1)
        n = all_.windows[many].astype(np.int64)
        at = ranges(begin[many], n)
        owner = np.repeat(many, n)
        same, firsts = equal_windows(all_.text, at, group[owner], self.length)
        if not len(same):
            return all_
        doc = all_.doc[owner[same]]
        least = np.minimum.reduceat(doc, firsts)
        covered = np.sort(same[doc > np.repeat(least, np.diff(np.append(firsts, len(same))))])
        held = np.bincount(owner[covered], minlength=len(sizes))
        start = at[covered] - begin[owner[covered]] + all_.place[owner[covered]]
        # Windows of one segment in order; a segment's number keeps its spans apart from the next one's.
        self.found.append(of_rows(joined(start, start + self.length, owner[covered]), all_.doc, all_.version))
        stay = held < all_.windows
        text = all_.text if stay.all() else all_.text[np.repeat(stay, sizes)]
        return Segments(*(x[stay] for x in all_[:-1]), text)


def buckets_of(grams: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each gram hash."""
    return ((grams * MIX >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def planes(values: np.ndarray, width: int) -> bytes:
    """The low `width` bytes of 64-bit numbers, all first bytes first; high bytes that agree compress well."""
    return np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def from_planes(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view("<i8")[:, 0]


def in_several(grams: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which (gram, document) pairs have a gram that another document has too."""
    _, at = np.unique(grams, return_inverse=True)
    least, most = np.full(at.max(initial=-1) + 1, NO_ID), np.full(at.max(initial=-1) + 1, -NO_ID)
    np.minimum.at(least, at, docs)
    np.maximum.at(most, at, docs)
    return (least < most)[at]


def shared_grams(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """doc_id, version, grams and crowded: hashes of the segments' grams that stand in another document too.

    `crowded` are those with more than CROWD different segments.
    """

    def deal(batches):
        import zstandard

        pack = zstandard.ZstdCompressor(level=1).compress
        for rows, text, offsets in text_slices(batches, most=PIECE_BYTES):
            starts, windows, _, grams = cut_segments(text, offsets, length)
            owner = np.searchsorted(offsets, starts, "right") - 1
            doc, version = (rows.column(i).to_numpy()[owner] for i in (0, 1))
            known = in_several(grams, owner)
            settled = planes(doc[known], 8) + planes(version[known], 8) + planes(grams[known].view(np.int64), 5) + planes(np.zeros(int(known.sum()), np.int64), 4)
            # Segments count as different by their first and last window.
            ends = window_hashes(text, starts, length) ^ window_hashes(text, starts + windows - 1, length) * MIX if len(starts) else grams
            _, different = np.unique(grams ^ ends * MIX, return_index=True)
            # One document stands for all that share a gram here.
            _, first, number = np.unique(grams, return_index=True, return_inverse=True)
            segments = np.zeros(len(grams), np.int64)
            segments[first] = np.bincount(number[different], minlength=len(first))
            first = np.sort(first)
            bucket = buckets_of(grams[first], buckets)
            order = np.argsort(bucket, kind="stable")
            parts = [o for o in np.split(first[order], np.flatnonzero(np.diff(bucket[order])) + 1) if len(o)]
            pairs = [pack(planes(doc[o], 8) + planes(version[o], 8) + planes(grams[o].view(np.int64), 5) + planes(segments[o], 4)) for o in parts]
            yield column_batch(
                bucket=np.append(np.unique(bucket), len(text) % buckets), settled=[False] * len(pairs) + [True], pairs=pa.array([*pairs, pack(settled)], pa.binary())
            )

    def meet(batches):
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        bucket, waiting = None, []

        def pairs(data):
            data = unpack(data)
            n = len(data) // 25
            ends = zip((0, 8, 16, 21), (8, 8, 5, 4))
            return np.stack([from_planes(data[a * n : (a + width) * n], width) for a, width in ends], 1)

        def rows(found):
            return column_batch(doc_id=found[:, 0], version=found[:, 1], gram=found[:, 2].astype(np.int32), segments=found[:, 3])

        def met():
            found = np.concatenate([np.zeros((0, 4), np.int64), *waiting])
            return rows(found[in_several(found[:, 2], found[:, 0])])

        for batch in batches:
            for own, settled, data in zip(*(c.to_pylist() for c in batch.columns)):
                if settled:
                    yield rows(pairs(data))
                    continue
                if own != bucket:
                    yield met()
                    bucket, waiting = own, []
                waiting.append(pairs(data))
        yield met()

    dealt = docs.mapInArrow(deal, "bucket long, settled boolean, pairs binary").repartition("bucket").sortWithinPartitions("bucket")
    shared = dealt.mapInArrow(meet, "doc_id long, version long, gram int, segments long")
    crowded = shared.where("segments > 0").groupBy("gram").agg(F.sum("segments").alias("n")).where(F.col("n") > CROWD).select("gram", F.col("gram").alias("crowded"))
    marked = shared.select("doc_id", "version", "gram").join(F.broadcast(crowded), "gram", "left")
    return marked.groupBy("doc_id", "version").agg(F.collect_list("gram").alias("grams"), F.collect_list("crowded").alias("crowded"))


def dealt_segments(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """bucket and packed segments that may repeat, or spans (doc_id, version, start, end) that repeat for sure."""

    def cut(batches):
        import zstandard

        pack = zstandard.ZstdCompressor(level=1).compress
        sent, size = {}, 0  # the smallest document sent with each segment
        for rows, text, offsets in text_slices(batches, most=PIECE_BYTES):
            ids, versions = (rows.column(i).to_numpy() for i in (0, 1))
            starts, windows, anchor, gram = cut_segments(text, offsets, length)
            shared = np.unique(rows.column(3).flatten().to_numpy())
            some = np.isin(gram.astype(np.uint32).view(np.int32), shared)
            starts, windows, anchor, gram = starts[some], windows[some], anchor[some], gram[some]
            crowded = np.isin(gram.astype(np.uint32).view(np.int32), np.unique(rows.column(4).flatten().to_numpy()))
            if crowded.any():
                starts, windows, anchor, gram = cut_crowded(text, length, crowded, starts, windows, anchor, gram)
            owner = np.searchsorted(offsets, starts, "right") - 1
            doc, data = ids[owner], text.tobytes()
            pieces = [data[a:b] for a, b in zip(starts.tolist(), (starts + windows + length - 1).tolist())]
            values = pa.array(pieces, pa.binary()).dictionary_encode()
            coded, values = values.indices.to_numpy(), values.dictionary.to_pylist()
            if size > SENT_BYTES:
                sent, size = {}, 0
            least = np.fromiter((sent.get(v, NO_ID) for v in values), np.int64, len(values))
            np.minimum.at(least, coded, doc)
            size += sum(map(len, values))
            sent.update(zip(values, least.tolist()))
            known = doc > least[coded]
            place = starts - offsets[owner]
            spans = of_rows(joined(place[known], (place + windows + length - 1)[known], owner[known]), ids, versions)
            bucket = buckets_of(gram, buckets)
            order = np.flatnonzero(~known)
            order = order[np.argsort(bucket[order], kind="stable")]
            firsts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            packed = [
                pack(Segments(doc[o], versions[owner[o]], place[o], windows[o], anchor[o], np.frombuffer(b"".join([pieces[i] for i in o.tolist()]), np.uint8)).packed())
                for o in np.split(order, firsts[1:])
                if len(o)
            ]
            yield column_batch(
                bucket=np.append(bucket[order[firsts]], len(data) % buckets),
                segments=pa.array([*packed, None], pa.binary()), spans=pa.array([*[None] * len(packed), spans.tobytes()], pa.binary()),
            )

    marked = docs.join(shared_grams(docs, length, buckets), ["doc_id", "version"], "left")
    return marked.mapInArrow(cut, "bucket long, segments binary, spans binary")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, version, start, end of the bytes of `docs` covered by `length` bytes that also start in a smaller doc_id."""

    def search(batches):
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        bucket, levels, waiting, size = None, Levels(length), [], 0

        def index():
            if waiting:
                levels.add(Segments(*(np.concatenate(x) for x in zip(*waiting))))

        def rows(spans):
            return column_batch(doc_id=spans[:, 0], version=spans[:, 1], start=spans[:, 2], end=spans[:, 3])

        for batch in batches:
            for own, segments, spans in zip(*(batch.column(i) for i in range(3))):
                if spans.is_valid:
                    yield rows(np.frombuffer(spans.as_py(), np.int64).reshape(-1, 4))
                    continue
                if own.as_py() != bucket:
                    index()
                    yield rows(levels.spans())
                    bucket, levels, waiting, size = own.as_py(), Levels(length), [], 0
                waiting.append(Segments.unpacked(unpack(segments.as_py())))
                size += len(waiting[-1].text)
                if size >= BATCH_BYTES:
                    index()
                    waiting, size = [], 0
        index()
        yield rows(levels.spans())

    pieces = dealt_segments(docs, length, BUCKETS * max(docs.rdd.getNumPartitions(), 1))
    return pieces.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(search, "doc_id long, version long, start long, end long")


def with_versions(docs: DataFrame) -> DataFrame:
    """doc_id, version, text: rows that share a doc_id differ in version where they differ in text.

    A null doc_id becomes NO_ID. Where identifiers are unique, version is zero: it costs nothing to shuffle.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string"))
    unnamed = F.col("doc_id") == NO_ID
    most = rows.where(~unnamed).groupBy("doc_id").count().agg(F.max("count")).first()[0]
    own = F.xxhash64("text")
    return rows.select("doc_id", (own if (most or 0) > 1 else F.when(unnamed, own).otherwise(0)).alias("version"), "text")


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """The bytes that stay of every text of `docs` (doc_id, text), as UTF-8.

    A byte goes if `length` bytes that cover it also start in a document with a
    smaller doc_id; all documents are judged as they came. Returns doc_id,
    n_bytes, spans (start, end of each removed run) and kept (binary). Null texts
    count as empty; a null doc_id is larger than any other. Rows that share a
    doc_id, or have none, lose nothing to each other; each is cut for itself.
    """
    rows = with_versions(docs)
    spans = repeated_spans(rows, length).groupBy("doc_id", "version").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def cut(batches):
        for rows, text, offsets in text_slices(batches):
            kept, removed = [], []
            for d, found in enumerate(rows.column(3)):
                own = text[offsets[d] : offsets[d + 1]]
                found = found.values
                if found is None or not len(found):
                    removed.append([])
                    kept.append(own.tobytes())
                    continue
                start, end = (found.field(i).to_numpy() for i in (0, 1))
                runs = joined(start, np.maximum.accumulate(end), np.zeros(len(start), np.int64))[:, 1:]
                gone = np.zeros(len(own), bool)
                gone[ranges(runs[:, 0], runs[:, 1] - runs[:, 0])] = True
                removed.append([{"start": a, "end": b} for a, b in runs.tolist()])
                kept.append(own[~gone].tobytes())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield column_batch(doc_id=rows.column(0), n_bytes=np.diff(offsets), spans=pa.array(removed, kind), kept=pa.array(kept, pa.binary()))

    found = rows.join(spans, ["doc_id", "version"], "left").mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
