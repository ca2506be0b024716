"""The pair occurrence index gives the ids and texts that the tokenizers library gives."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from quire.llm.pair_index import encode_and_decode

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    r = random.Random(7)
    made = ["".join(r.choice("aaabcdehilnorst ,.'’é<|>0159\n\t") for _ in range(r.randrange(200))) for _ in range(300)]
    return made + ["", None, " ", "aaaaaaa", "I'll don't 's", "<|endoftext|> a<|startoftext|>B", "日本語 ß ſ K İ é", "\x1c\x00a", "THE " * 5000, "x" * 20000]


def test_same_as_the_library(spark):
    t = Tokenizer.from_file(FILE)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, x, i) for i, x in enumerate(texts)], "doc_id long, text string, ids long")
    for row in encode_and_decode(docs, FILE).collect():
        ids = t.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == t.decode(ids, skip_special_tokens=False)


def test_no_documents(spark):
    assert encode_and_decode(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []
