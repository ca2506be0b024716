"""Did-you-mean and approximate latency quantiles against brute-force versions."""

import math
import random

from quire.operators import suggest


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_did_you_mean_matches_all_pairs(spark):
    terms = [("cat", 5), ("cart", 9), ("dog", 3), ("dogs", 3), ("the", 40), ("theme", 2), ("a", 50)]
    queries = ["Cta", "carts", "dgo", "The", "zzzzzz", "xy", "thme", "doggo"]
    dfreq = spark.createDataFrame(terms, "term string, df long")
    unmatched = spark.createDataFrame([(q,) for q in queries], "query string")
    got = {r.query: (r.suggestion, r.distance, r.df) for r in suggest.did_you_mean(unmatched, dfreq).collect()}
    want = {}
    for q in {q.lower() for q in queries if len(q) >= 3}:
        best = min(((lev(q, t), -d, t) for t, d in terms))
        if best[0] <= 2:
            want[q] = (best[2], best[0], -best[1])
    assert got == want


def test_did_you_mean_finds_every_edit_of_words_of_any_length(spark):
    rnd = random.Random(5)
    terms, queries = {}, set()
    for n in [*range(1, 20), 60, 200]:
        for _ in range(4):
            term = "".join(rnd.choices("abcd", k=n))
            terms[term] = rnd.randint(1, 9)
            edited = list(term)
            for _ in range(rnd.randint(0, 3)):
                at = rnd.randint(0, len(edited))
                edited[at : at + rnd.randint(0, 1)] = rnd.choice(["", "a", "d"])
            queries.add("".join(edited))
    dfreq = spark.createDataFrame(list(terms.items()), "term string, df long")
    unmatched = spark.createDataFrame([(q,) for q in queries], "query string")
    got = {r.query: (r.distance, -r.df, r.suggestion) for r in suggest.did_you_mean(unmatched, dfreq).collect()}
    best = {q: min((lev(q, t), -d, t) for t, d in terms.items() if abs(len(q) - len(t)) <= 3) for q in queries if len(q) >= 3}
    assert got == {q: b for q, b in best.items() if b[0] <= 2}


def test_deletion_variants(spark):
    df = spark.createDataFrame([("abc",)], "w string")
    got = set(df.select(suggest.deletion_variants(df["w"]).alias("v")).first().v)
    assert got == {"abc", "bc", "ac", "ab", "a", "b", "c"}
