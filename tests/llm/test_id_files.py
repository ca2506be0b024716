"""Token-id files give back the ids that were written, whole or in part."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from quire.llm.id_files import compress, expand, read_token_files, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("ids", [[], [5], [7] * 1000, [1, 2] * 500 + [3], list(np.random.default_rng(1).zipf(1.3, 20000) % 50)])
def test_compressed_ids_expand_to_themselves(ids):
    ids = np.array(ids, np.uint32)
    shard = compress(ids)
    assert expand(*shard).tolist() == ids.tolist()
    for start, stop in ((0, 1), (3, 17), (len(ids) // 2, len(ids))):
        assert expand(*shard, start, min(stop, len(ids))).tolist() == ids[start:stop].tolist()
    if len(ids) >= 1000 and len(set(ids.tolist())) < 4:  # repetitive ids shrink
        assert len(shard[3]) < len(ids) / 2


def test_rare_pairs_of_a_long_shard_get_rules():
    ids = np.arange(200_000, dtype=np.uint32)
    ids[[10, 50_000, 90_000, 150_000]], ids[[11, 50_001, 90_001, 150_001]] = 7, 8
    first, rules, expands, symbols = compress(ids)
    assert rules.tolist() == [[7, 8]] and len(symbols) == len(ids) - 5  # the four and the one in order
    assert expand(first, rules, expands, symbols).tolist() == ids.tolist()


def test_round_trip(spark, scratch):
    texts = ["", None, "one  two\n", "word " * 9000, "été <|endoftext|> x"] + [f"line {i} of many " * (i % 90) for i in range(200)]
    docs = spark.createDataFrame([(1000 - i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    write_token_files(docs, FILE, scratch + "/ids")
    rows = sorted(read_token_files(spark, scratch + "/ids").collect(), key=lambda r: r.start)
    t, start = Tokenizer.from_file(FILE), 0
    assert [r.doc_id for r in rows] == sorted(1000 - i for i in range(len(texts)))
    for r in rows:
        ids = t.encode(texts[1000 - r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert r.start == start and r.n_tokens == len(ids) and np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)


def test_no_documents(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), FILE, scratch + "/none")
    assert read_token_files(spark, scratch + "/none").collect() == []
