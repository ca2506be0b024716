"""Removed repeats against all windows of all documents."""

import random
from collections import Counter

import pytest
import zstandard

from quire.llm import repeats
from quire.llm.repeats import remove_repeats


def plain(rows, length):
    first = {}
    for i, t in rows:
        b = (t or "").encode()
        for k in range(len(b) - length + 1):
            w = b[k : k + length]
            first[w] = min(first.get(w, i), i)
    out = {}
    for i, t in rows:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if first[b[k : k + length]] < i:
                gone[k : k + length] = b"\1" * length
        out[i] = (bytes(x for x, g in zip(b, gone) if not g), sum(gone), sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1])))
    return out


@pytest.mark.parametrize("batch, crowd", [(2 << 20, 1 << 18), (3000, 1 << 18), (3000, 3), (3000, 0)])
def test_same_as_all_windows(spark, monkeypatch, batch, crowd):
    monkeypatch.setattr(repeats, "BATCH_BYTES", batch)
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "PIECE_BYTES", 20_000)
    r = random.Random(6)
    word = lambda: "".join(r.choice("abé ") for _ in range(r.randrange(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(n) for n in (9, 12, 15, 40, 100)]
    texts = ["", None, "short", "x" * 49, "x" * 50, "x" * 51, "xy" * 400, "yx" * 300, "x" * 5000]
    texts += ["".join(r.choice([text(r.randrange(30)), r.choice(shared)]) for _ in range(r.randrange(6))) for _ in range(250)]
    texts += texts[40:60]
    rows = list(enumerate(texts))
    r.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string").repartition(4)
    got = {x.doc_id: (bytes(x.kept), sum(s.end - s.start for s in x.spans), len(x.spans)) for x in remove_repeats(docs).collect()}
    assert got == plain(rows, 50)


def test_null_identifier_and_no_documents(spark):
    docs = spark.createDataFrame([(None, "ab" * 40), (3, "ab" * 40)], "doc_id long, text string")
    assert {x.doc_id: len(x.kept) for x in remove_repeats(docs).collect()} == {None: 0, 3: 80}
    assert remove_repeats(docs.limit(0)).collect() == []


@pytest.mark.parametrize("batch", [2 << 20, 3000])
def test_rows_that_share_an_identifier_or_have_none(spark, monkeypatch, batch):
    monkeypatch.setattr(repeats, "BATCH_BYTES", batch)
    monkeypatch.setattr(repeats, "PIECE_BYTES", 5_000)
    r = random.Random(9)
    passages = ["".join(r.choice("abcdefgh ") for _ in range(r.randrange(40, 200))) for _ in range(12)]
    rows = [(r.choice([None, None, *range(20)]), "".join(r.choice(passages) for _ in range(r.randrange(5)))) for _ in range(200)]
    rows += [(None, "a" * 60), (None, "b" * 900 + "a" * 60), (7, None), (7, "b" * 70)]
    first = {}
    order = lambda i: repeats.NO_ID if i is None else i
    windows = lambda t: [(t or "")[k : k + 50] for k in range(len(t or "") - 49)]
    for i, t in rows:
        for w in windows(t):
            first[w] = min(first.get(w, order(i)), order(i))

    def kept(i, t):
        gone = {k + j for k, w in enumerate(windows(t)) if first[w] < order(i) for j in range(50)}
        return "".join(c for k, c in enumerate(t or "") if k not in gone)

    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = Counter((x.doc_id, x.n_bytes, bytes(x.kept).decode()) for x in remove_repeats(docs).collect())
    assert got == Counter((i, len(t or ""), kept(i, t)) for i, t in rows)
    alone = docs.where("doc_id is null")
    assert sum(len(x.kept) for x in remove_repeats(alone).collect()) == sum(len(t or "") for i, t in rows if i is None)


def test_frequent_phrase_is_spread_over_buckets(spark, monkeypatch):
    r = random.Random(8)
    other = lambda: "".join(r.choice("abcdefghijklmnop") for _ in range(200))
    docs = spark.createDataFrame([(i, other() + "A phrase of many documents, never the same." + other()) for i in range(600)], "doc_id long, text string").repartition(4)

    def largest(crowd):
        monkeypatch.setattr(repeats, "CROWD", crowd)
        sizes = Counter()
        for x in repeats.dealt_segments(repeats.with_versions(docs), 50, 64).where("segments is not null").collect():
            sizes[x.bucket] += int(repeats.Segments.unpacked(zstandard.ZstdDecompressor().decompress(bytes(x.segments))).windows.sum())
        return max(sizes.values())

    assert largest(100) < largest(1 << 18) / 4


def test_common_passage_is_sent_about_once_a_task(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PIECE_BYTES", 2000)
    r = random.Random(10)
    other = lambda: "".join(r.choice("abcdefghijklmnop") for _ in range(200))
    passage = "A passage that every document holds in full, from its first to its last word, without any change."
    docs = spark.createDataFrame([(i, other() + passage + other()) for i in range(2000)], "doc_id long, text string").repartition(4)
    dealt = repeats.dealt_segments(repeats.with_versions(docs), 50, 64).where("segments is not null").collect()
    texts = [bytes(repeats.Segments.unpacked(zstandard.ZstdDecompressor().decompress(bytes(x.segments))).text) for x in dealt]
    assert sum(t.count(passage[20:70].encode()) for t in texts) < 200
