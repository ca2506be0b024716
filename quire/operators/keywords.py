"""TextRank keywords: the central words of each document's word-adjacency graph."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import lower_letter_runs, trim_white_space
from quire.operators.counts import stop_list

# Ship this module's functions to Python workers by value, so executors need
# only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAMPING = 0.85
TOLERANCE = 1e-12  # change of the scores, against the highest, at which they are final


def textrank_scores(words: list[str]) -> dict[str, float]:
    """Fixed point of s(v) = 0.15 + 0.85 * sum_u s(u) w(u, v) / W(u) over one word sequence.

    w(u, v) counts adjacent occurrences in either order (u != v). Words with no
    neighbour score 0.15.
    """
    vocab = sorted(set(words))
    if not vocab:
        return {}
    ix = {w: i for i, w in enumerate(vocab)}
    n = len(vocab)
    seq = np.fromiter((ix[w] for w in words), dtype=np.int64, count=len(words))
    a, b = seq[:-1], seq[1:]
    keep = a != b
    a, b = a[keep], b[keep]
    src = np.concatenate([a, b])
    dst = np.concatenate([b, a])
    total = np.bincount(src, minlength=n).astype(float)
    s = np.full(n, 1.0 - DAMPING)
    # Each pass shrinks the error by the damping factor, so this ends.
    while True:
        contrib = np.bincount(dst, weights=s[src] / total[src], minlength=n)
        nxt = (1.0 - DAMPING) + DAMPING * contrib
        done = np.max(np.abs(nxt - s)) < TOLERANCE * np.max(nxt)
        s = nxt
        if done:
            return dict(zip(vocab, s.tolist()))


def _rank_batches(batches, k: int):
    for pdf in batches:
        out = []
        for path, words in zip(pdf["doc_path"], pdf["words"]):
            scores = textrank_scores(list(words))
            best = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
            out.extend((path, r + 1, t, s) for r, (t, s) in enumerate(best))
        yield pd.DataFrame(out, columns=["doc_path", "rank", "term", "score"]).astype({"rank": "int32"})


def textrank_keywords(docs: DataFrame, stop_words: DataFrame, list_name: str = "long", k: int = 5) -> DataFrame:
    """doc_path, rank, term, score: each document's k highest-scoring words.

    Spark tokenizes and removes stop words on the JVM. Each document's graph
    is then solved with numpy in the task that holds its words.
    """
    stops = stop_list(stop_words, list_name, lambda w: F.lower(trim_white_space(w)))
    tokens = docs.select("doc_path", F.posexplode_outer(lower_letter_runs("text")).alias("pos", "word"))
    kept = tokens.where(F.col("word").isNotNull()).join(stops, "word", "left_anti")
    in_order = kept.groupBy("doc_path").agg(F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("w"))
    words = in_order.select("doc_path", F.col("w.word").alias("words"))
    return words.mapInPandas(lambda it: _rank_batches(it, k), "doc_path string, rank int, term string, score double")
