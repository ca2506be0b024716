"""Search on a small hand-made corpus: ranks, snippets, matches and highlighting."""

from quire.operators import ranking, terms

GOLDEN = [
    ("/c/a/f/1.txt", "1.txt", "The cat sat.\nThe cat, the CAT!\nA dog's day\n"),
    ("/c/a/f/2.txt", "2.txt", "Concatenate the files\n\nthe cat-dog 42\nthe end"),
    ("/c/a/f/3.txt", "3.txt", "the null\nthe dog"),
]


def golden(spark):
    return spark.createDataFrame(GOLDEN, "doc_path string, doc_name string, text string")


def queries(spark, qs):
    return spark.createDataFrame([(q,) for q in qs], "query string")


def test_ranked_scores(spark):
    r = {(x.term, x.doc_name): x for x in ranking.ranked_index(golden(spark)).collect()}
    assert r[("cat", "1.txt")].rank == 1 and abs(r[("cat", "1.txt")].tfidf - 0.048024889) < 1e-9
    assert r[("cat", "2.txt")].rank == 2 and abs(r[("cat", "2.txt")].tfidf - 0.022011407) < 1e-9
    assert [r[("dog", n)].rank for n in ("3.txt", "2.txt", "1.txt")] == [1, 2, 3]
    assert r[("dog", "1.txt")].tfidf == 0.0
    assert abs(r[("null", "3.txt")].tfidf - 0.119280314) < 1e-9


def test_terms_are_counted_within_their_document(spark):
    docs = spark.createDataFrame([("1", "1.txt", "b a B, c\nb"), ("2", "2.txt", "42"), ("3", "3.txt", "a")], golden(spark).schema)
    counts = terms.term_counts(docs)
    assert sorted((r.doc_path, r.term, r.n, r.doc_len) for r in counts.collect()) == [
        ("1", "a", 1, 5), ("1", "b", 3, 5), ("1", "c", 1, 5), ("3", "a", 1, 1)
    ]
    # An aggregate would hold the terms of all documents of a task in memory.
    assert "Aggregate" not in counts._jdf.queryExecution().executedPlan().toString()
