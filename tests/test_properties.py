"""Laws of the statistics jobs on generated corpora (Hypothesis)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quire.operators import ranking, terms

SCHEMA = "doc_path string, doc_name string, text string"
alphabet = st.sampled_from(list("abcAB \n\r\t.-é") + ["İ", " "])
texts = st.text(alphabet, min_size=1, max_size=60)
corpora = st.lists(texts, min_size=1, max_size=6)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, corpus, partitions=1):
    rows = [(f"/c/a/f/{i}.txt", f"{i}.txt", t) for i, t in enumerate(corpus)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


@SETTINGS
@given(corpora)
def test_tfidf_laws(spark, corpus):
    docs = frame(spark, corpus)
    scores = terms.tfidf_scores(docs).collect()
    n_docs = len(corpus)
    by_doc = {}
    for r in scores:
        assert 1 <= r.df <= n_docs and r.tfidf >= 0
        by_doc[r.doc_path] = by_doc.get(r.doc_path, 0) + r.tf
    for path, total in by_doc.items():
        assert abs(total - 1) < 1e-9
    ranked = ranking.ranked_index(docs).collect()
    per_term = {}
    for r in ranked:
        per_term.setdefault(r.term, []).append(r.rank)
    dfs = {r.term: r.df for r in scores}
    assert all(sorted(v) == list(range(1, dfs[t] + 1)) for t, v in per_term.items())


@SETTINGS
@given(corpora)
def test_partition_count_does_not_change_results(spark, corpus):
    one = sorted(tuple(r) for r in ranking.ranked_index(frame(spark, corpus, 1)).collect())
    many = sorted(tuple(r) for r in ranking.ranked_index(frame(spark, corpus, 5)).collect())
    assert one == many
