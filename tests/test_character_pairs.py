"""The index of scripts written without spaces against a plain scan of the lines."""

import os

import regex
from pyspark.sql import functions as F

from quire.operators.character_pairs import character_pair_index, find_unspaced_words
from tests.test_several_words import SCHEMA

RUN = regex.compile(r"[\p{Script=Han}\p{Script=Hiragana}\p{Script=Katakana}\p{Script=Thai}\p{Script=Lao}\p{Script=Khmer}\p{Script=Myanmar}ー]+")


def brute(lines):
    out = {}
    for path, no, name, text in lines:
        for m in RUN.finditer(text):
            for i in range(max(1, len(m[0]) - 1)):
                out.setdefault((m[0][i : i + 2], path, no, name), []).append(m.start() + i)
    return out


def found(postings):
    rows = postings.collect()
    assert all(r.freq == len(r.positions) for r in rows)
    return {(r.term, r.doc_path, r.line_no, r.doc_name): r.positions for r in rows}


def test_words_from_the_stored_index(spark, scratch):
    texts = ["山水画 a 山\n𠀀𠀁𠀀 x", "カーテン、水画水画\nภาษาไทย ไทย", "latin only", "山" * 50_000 + "水"]
    docs = spark.createDataFrame([(f"/c/a/f/{i}", str(i), t) for i, t in enumerate(texts)], SCHEMA)
    index = character_pair_index(docs)
    lines = [(f"/c/a/f/{i}", no, str(i), line) for i, t in enumerate(texts) for no, line in enumerate(t.split("\n"), 1)]
    assert found(index) == brute(lines)
    index.write.parquet(f"{scratch}/pairs")
    words = ["山", "水画", "画水画", "ー", "𠀀", "𠀁𠀀", "ไทย", "山水画", "latin", "水山", "山山山水"]
    got = {(r.word, r.doc_name, r.line_no): r.starts for r in find_unspaced_words(spark.createDataFrame([(w,) for w in words], "word string"), spark.read.parquet(f"{scratch}/pairs")).collect()}
    want = {(w, name, no): at for w in words if RUN.fullmatch(w) for _, no, name, line in lines if (at := [m.start() for m in regex.finditer(w, line, overlapped=True)])}
    assert got == want and len({w for w, _, _ in want}) == 9
