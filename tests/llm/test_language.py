"""Language identification: accuracy on documents that were not learned from."""

import os

import numpy as np
from pyspark.sql import functions as F

from quire.llm import jobs
from quire.llm.language import fit, gram_slots, hashed_grams, hits, keep_identified, predict


def test_held_out_accuracy(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(tables + "/documents.parquet").select("doc_id", "lang")
    found = jobs.language_id(spark, tables).join(truth, "doc_id").where("held_out and lang is not null")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.97


def test_odd_texts_and_unlearned_filters(spark):
    docs = spark.createDataFrame(
        [(1, "the cat and the dog and the cat and the dog", "en", 1), (2, "le chat et le chien et le chat et le chien", "fr", 1), (3, None, "en", 1), (4, "12 … 3!", None, 1), (5, "", None, 1), (6, "et le chien", None, 1)],
        "doc_id long, text string, lang string, score int",
    )
    filters = fit(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict(docs, filters).collect()}
    assert {k: v[0] for k, v in got.items()} == {1: "en", 2: "fr", 3: "und", 4: "und", 5: "und", 6: "fr"}
    assert all(0 <= s <= 1 for _, s in got.values())
    assert {r.lang_pred for r in predict(docs, fit(docs.limit(0))).collect()} == {"und"}
    assert predict(docs.limit(0), filters).collect() == []


def test_filters_never_miss_a_learned_gram(spark):
    docs = spark.createDataFrame([(i, "alpha beta gamma", lang) for i in range(4) for lang in ("a", "b")], "doc_id long, text string, lang string")
    filters = fit(docs)
    hashes, first = hashed_grams([b"alpha", b"beta"])
    assert (hits(filters, hashes, first) == np.diff(first)[:, None]).all() and len(gram_slots(hashes)) == 2


def test_texts_stay_when_no_language_was_learned(spark):
    docs = spark.createDataFrame([(1, "the cat", None), (2, None, None), (3, "12 … 3!", None), (4, "", None), (5, "éß", None)], "doc_id long, text string, lang string")
    assert sorted(x.doc_id for x in keep_identified(docs, fit(docs)).collect()) == [1, 5]
