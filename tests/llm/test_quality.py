"""The quality classifier: held-out accuracy, the class prior and odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from quire.llm import jobs
from quire.llm.quality import estimate_prior, features, fit, score


def test_held_out_accuracy(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = spark.read.parquet(tables + "/labels.parquet").select("doc_id", "quality")
    found = jobs.quality_scores(spark, tables).where("held_out").join(truth, "doc_id")
    right, n = found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")), F.count("*")).first()
    assert n > 1000 and right > 0.97


def test_prior_of_a_known_mixture():
    rnd = np.random.default_rng(2)
    one = lambda n: np.ones((n, 1))
    good = np.concatenate([rnd.normal(2, 1, (4000, 3)), one(4000)], 1)
    mixed = np.concatenate([np.concatenate([rnd.normal(2, 1, (2800, 3)), rnd.normal(-2, 1, (1200, 3))]), one(4000)], 1)
    rnd.shuffle(mixed)
    assert abs(estimate_prior(good, mixed) - 0.7) < 0.06


def test_odd_texts(spark):
    texts = [None, "", " \n", "é", "Good words stand in this text. " * 3, "x" * 3_000_000, "WIN!! $$$ " * 50]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)] * 2, "doc_id long, text string, score string")
    model = fit(docs, F.col("doc_id") == 4)
    got = sorted(map(tuple, score(docs, model).collect()))
    assert [i for i, _ in got] == [i for i in range(len(texts)) for _ in "ab"] and all(0 <= s <= 1 for _, s in got)
    assert fit(docs, F.col("doc_id") == 99) is None and fit(docs.limit(0), F.lit(True)) is None
    assert {s for _, s in score(docs, None).collect()} == {0.5} and score(docs.limit(0), model).collect() == []


def test_repetition_and_shape_are_features():
    text = b"a a a b" + b"A!b"
    x = features(np.frombuffer(text, np.uint8), np.array([0, 7, 7, 10]))
    assert x[1].any() == False and np.isclose(x[0, -4] ** 2, 2 / 4) and np.isclose(x[0, -3], 2 / 4) and x[2, -3] == 1
