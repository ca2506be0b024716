"""Source divergence against a plain count over all terms."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quire.llm.divergence import block_runs, merge_runs, source_divergence

SCHEMA = "lang string, source string, text string"


def brute(rows, fewest, top):
    tokens = [(l or "", s or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for l, s, t in rows]
    out = []
    for lang in {l for l, _, _ in tokens}:
        df, counts = Counter(), defaultdict(Counter)
        for l, s, t in tokens:
            if l == lang:
                df.update(set(t))
                counts[s].update(t)
                counts[None].update(t)
        kept = sorted(t for t in df if df[t] >= fewest)
        p = {}
        for s in counts:
            total = sum(counts[s][t] for t in kept)
            p[s] = {t: 1 + 1_000_000_000 * (counts[s][t] + 2) // (total + 2 * len(kept)) for t in kept}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in counts.keys() - {None}:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in counts if o not in (None, s)]
            terms = [(-f(p[s][t], p[None][t]), t.encode()) for t in kept if counts[s][t] and p[s][t] > p[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, i.decode(), -v, r + 1) for r, (v, i) in enumerate(items)]
    return sorted(out)


def found(docs, *args):
    return sorted(map(tuple, source_divergence(docs, *args).collect()))


def test_counts_of_real_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    rows = [tuple(r) for r in docs.select("lang", "source", "text").collect()]
    want = brute(rows, 5, 10)
    assert found(docs, 5, 10) == want and {r[2] for r in want} == {"pair", "term"}


def test_odd_rows(spark):
    texts = [None, "", "...", "The the THE cat", "the Dog", "été İx the été", "cat dog", "the cat", "a-b_c"]
    rows = [(l, s, t) for i, t in enumerate(texts * 3) for l, s in [((None, "", "en", "fr")[i % 4], ("x", None, "y")[i % 3])]] * 2
    rows += [("quiet", "a", "1 2"), ("quiet", "b", None), ("alone", "only", "word")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("term", F.lit("clash")).withColumn("item", F.lit(1))
    want = brute(rows, 2, 3)
    assert found(docs, 2, 3) == want and ("quiet", "a", "pair", "b", 0, 1) in want
    assert found(docs.limit(0)) == []


def test_blocks_merge_to_the_same_counts():
    docs = [("en", f"s{i % 3}", "the cat and the dog sat " * (i % 4) + f"w{chr(97 + i % 5)}") for i in range(40)]

    def run(part):
        rows = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], ["lang", "source", "text"])
        data = [t.encode() for _, _, t in part]
        return block_runs(rows, np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), 1)

    merged = [merge_runs(pa.Table.from_batches([run(docs[i : i + n]) for i in range(0, 40, n)]), 3).to_pylist() for n in (1, 7, 40)]
    assert merged[0] == merged[1] == merged[2] and any(r["term"] == "cat" for r in merged[0])
