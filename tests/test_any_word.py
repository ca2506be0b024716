"""Searches for any word and with OR and NOT against plain Python."""

import os
import re

import pytest

from quire.operators import boolean, terms
from tests.test_analysis import corpus
from tests.test_several_words import SCHEMA, asked


def held_terms(scores):
    held = {}
    for r in scores.collect():
        held.setdefault(r.doc_path, {})[r.term] = r.tfidf
    return held


def pages(held, queries, size):
    """words -> its pages of (doc_path, n_words, score), the best first."""
    out = {}
    for q in queries:
        if words := sorted(set(re.findall("[a-z]+", q.lower()))):
            found = [(sum(t[w] for w in words if w in t), p, sum(w in t for w in words)) for p, t in held.items() if any(w in t for w in words)]
            found.sort(key=lambda f: (-round(f[0], 11), f[1]))
            out[" ".join(words)] = [found[i : i + size] for i in range(0, len(found), size)]
    return out


def check(found, want, page, size):
    got = {}
    for r in found.collect():
        got.setdefault(r.words, []).append((r["rank"], r.doc_path, r.n_words, pytest.approx(r.score, abs=1e-12)))
    expected = {w: [((page - 1) * size + i + 1, p, n, s) for i, (s, p, n) in enumerate(ps[page - 1])] for w, ps in want.items() if len(ps) >= page}
    assert {w: sorted(v, key=lambda x: x[0]) for w, v in got.items()} == expected and expected


def brute_boolean(held, queries, k=10):
    out = {}
    for q in queries:
        words = re.findall("[a-z]+", q.lower())
        if not {"or", "not"} & set(words):
            continue
        parts, negate = [(set(), set())], False
        for w in words:
            if w == "or":
                parts.append((set(), set()))
                negate = False
            elif w == "not":
                negate = True
            else:
                parts[-1][negate].add(w)
                negate = False
        wanted = set().union(*(r for r, _ in parts))
        found = [p for p, t in held.items() if any(r and r <= t.keys() and not x & t.keys() for r, x in parts)]
        found.sort(key=lambda p: (-round(sum(held[p].get(w, 0) for w in wanted), 11), p))
        if found:
            out[" ".join(words)] = [(i + 1, p, len(found)) for i, p in enumerate(found[:k])]
    return out


def test_boolean_search(spark):
    docs = spark.createDataFrame(corpus(n=40, length=5), SCHEMA)
    scores = terms.tfidf_scores(docs)
    queries = ["alpha or beta", "Alpha NOT beta", "alpha not not beta gamma", "alpha beta or or not mu", "not alpha", "alpha not alpha", "or", "not not", "mu or mu not eta",
               "alpha not", "nothing or alpha", "alpha gamma", "not beta alpha or eta", "alpha not beta or beta not alpha"]
    got = {}
    for r in boolean.boolean_search(asked(spark, *queries, None), scores, k=5).collect():
        got.setdefault(r.words, []).append((r["rank"], r.doc_path, r.n_matches))
    want = brute_boolean(held_terms(scores), queries, k=5)
    assert {k: sorted(v) for k, v in got.items()} == want and len(want) >= 8 and "alpha not alpha" not in want
