"""Near copies, TextRank and approximate summaries against brute-force versions."""

import itertools
import random
import re

import pytest

from quire.operators import approx, keywords, terms

SCHEMA = "doc_path string, doc_name string, text string"
WORDS = ["alpha", "beta", "gamma", "delta", "eps", "zeta", "eta", "theta", "iota", "kappa", "lam", "mu"]


def corpus(seed=3, n=14, length=60):
    rnd = random.Random(seed)
    base = [" ".join(rnd.choice(WORDS) for _ in range(length)) for _ in range(4)]
    docs = []
    for i in range(n):
        words = base[i % 4].split()
        for _ in range(i % 3):
            words[rnd.randrange(len(words))] = rnd.choice(WORDS)
        docs.append((f"/c/a/f/{i:02d}.txt", f"{i:02d}.txt", " ".join(words)))
    docs.append(("/c/a/f/short.txt", "short.txt", "only four words here"))
    docs.append(("/c/a/f/copy.txt", "copy.txt", docs[0][2]))
    return docs


def brute_shingles(text):
    t = [w.lower() for w in re.findall("[a-zA-Z]+", text)]
    return {" ".join(t[i:i + 5]) for i in range(len(t) - 4)}


def brute_jaccard(docs):
    sets = {p: brute_shingles(t) for p, _, t in docs}
    out = {}
    for a, b in itertools.combinations(sorted(p for p in sets if sets[p]), 2):
        out[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    return out


def brute_groups(docs, t=0.8):
    jac = brute_jaccard(docs)
    parent = {p: p for p, _, _ in docs}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), j in jac.items():
        if j >= t:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    return {p: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for p in g}


def brute_textrank(words):
    vocab = sorted(set(words))
    w = {u: {} for u in vocab}
    for a, b in zip(words, words[1:]):
        if a != b:
            w[a][b] = w[a].get(b, 0) + 1
            w[b][a] = w[b].get(a, 0) + 1
    s = {v: 0.15 for v in vocab}
    for _ in range(2000):
        s = {v: 0.15 + 0.85 * sum(s[u] * w[u][v] / sum(w[u].values()) for u in w[v]) for v in vocab}
    return s


def test_textrank_matches_power_iteration(spark):
    text = "the cat sat on the mat and the cat ran to the dog while a dog sat"
    docs = spark.createDataFrame([("/c/a/f/t.txt", "t.txt", text), ("/c/a/f/e.txt", "e.txt", "The the")], SCHEMA)
    stops = spark.createDataFrame([(1, "long", " The "), (2, "long", "a"), (3, "short", "cat")],
                                  "word_id long, list_name string, word string")
    got = keywords.textrank_keywords(docs, stops).collect()
    words = [w for w in re.findall("[a-z]+", text.lower()) if w not in {"the", "a"}]
    ref = brute_textrank(words)
    best = sorted(ref.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    rows = sorted((r.rank, r.term, r.score) for r in got if r.doc_path == "/c/a/f/t.txt")
    assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
    for (rank, term, score), (t2, s2) in zip(rows, best):
        assert score == pytest.approx(s2, rel=1e-6)
        assert ref[term] == pytest.approx(score, rel=1e-6)  # equal scores may stand in either order
    assert len({r[1] for r in rows}) == 5
    assert not [r for r in got if r.doc_path == "/c/a/f/e.txt"]


def test_isolated_word_scores_base(spark):
    assert keywords.textrank_scores(["solo"]) == {"solo": pytest.approx(0.15)}
    assert keywords.textrank_scores([]) == {}


def test_approx_distinct_terms_within_two_percent(spark):
    rnd = random.Random(5)
    vocab = ["".join(rnd.choice("abcdefghijklmnopqrstuvwxyzABC") for _ in range(8)) for _ in range(3000)]
    docs = [(f"/c/a/f/{i}.txt", f"{i}.txt", " ".join(rnd.choice(vocab) for _ in range(400))) for i in range(40)]
    df = spark.createDataFrame(docs, SCHEMA)
    cased = {w for _, _, t in docs for w in re.findall("[a-zA-Z]+", t)}
    lower = {w.lower() for w in cased}
    r = approx.approx_distinct_terms(df).first()
    assert abs(r.est_terms_cased - len(cased)) <= 0.02 * len(cased)
    assert abs(r.est_terms_lower - len(lower)) <= 0.02 * len(lower)


def test_approx_top_terms(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    dfreq = terms.document_frequency(terms.term_counts(docs))
    exact = {r.term: r.df for r in dfreq.collect()}
    got = {r.term: r.est_df for r in approx.approx_top_terms_by_df(dfreq, k=5).collect()}
    assert len(got) == 5 and all(got[t] == exact[t] for t in got)
    fifth = sorted(exact.values(), reverse=True)[4]
    assert all(t in got for t, d in exact.items() if d >= 1.01 * fifth)
