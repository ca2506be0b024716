"""Searches for several words, reformulations, snippets and near-copy pairs against plain Python."""

import datetime as dt
import itertools
import random
import re

from quire.operators import  ranking

SCHEMA = "doc_path string, doc_name string, text string"


def asked(spark, *queries):
    return spark.createDataFrame([(q,) for q in queries], "query string")


# Requests made up for the tests.
LOG = [(1, 0, "c1", "zzz"), (2, 30, "c1", "cat"), (3, 61, "c1", "cat"), (4, 0, "c2", "zzz"), (5, 31, "c2", "cat"), (6, 32, "c2", " "),
       (7, 33, "c2", "yyy"), (7, 33, "c2", "yyy"), (8, 33, "c2", "cat"), (9, 40, "c3", "zzz"), (10, 41, "c3", "cat")]


def test_top_terms_with_nearly_equal_scores(spark):
    rows = [("d", 0.3, 1, "b"), ("d", 0.3 * (1 - 1e-13), 3, "c"), ("d", 0.2, 9, "a")]
    df = spark.createDataFrame(rows, "doc_path string, s double, n long, term string")
    assert {r.term: r.tie for r in ranking.tie_groups(df, "doc_path", "s", "tie").collect()} == {"b": 0, "c": 0, "a": 1}
