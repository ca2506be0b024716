"""Exact copies against a plain grouping of the normalised texts."""

import hashlib
import random
import re
from collections import defaultdict

from quire.llm.radix_tries import RadixTrie, exact_copies


def test_copies(spark, scratch):
    r = random.Random(1)
    texts = ["", None, " ", "\t\n ", "a b", "a\x0b\n b", "a b ", "ab", "é\xa0x", "é x", "long " * 50000, "long\t" * 50000]
    texts += [r.choice(["x", "x y", "x  y", "x yz", "w"]) for _ in range(400)]
    rows = [(i * 7 % 997, t, "c") for i, t in enumerate(texts)]
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", t or "")].append(i)
    want = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string").repartition(5)
    assert {tuple(x) for x in exact_copies(docs, scratch + "/copies").collect()} == want


def test_null_identifiers_and_no_documents(spark, scratch):
    docs = spark.createDataFrame([(None, "a"), (5, "a"), (None, "b")], "doc_id long, text string")
    got = {(x.doc_id, x.keep_id, x.group_size, x.kept) for x in exact_copies(docs, scratch + "/nulls").collect()}
    assert got == {(None, 5, 2, False), (5, 5, 2, True), (None, None, 1, True)}
    assert exact_copies(docs.limit(0), scratch + "/none").collect() == []


def test_trie_keeps_strings_apart():
    r, trie, want = random.Random(2), RadixTrie(), defaultdict(list)
    terminals = {}
    for i in range(3000):
        key = bytes(r.choice(b"ab") for _ in range(r.randrange(9)))
        want[key].append(3000 - i)
        terminals[key] = trie.insert(key, 3000 - i)
    assert {k: (min(v), len(v)) for k, v in want.items()} == {k: tuple(t) for k, t in terminals.items()}
