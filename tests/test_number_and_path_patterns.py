"""Patterns that must match a whole value, and the daily client estimate."""

import datetime

from pyspark.sql import functions as F

from quire.functions.text import finite_decimal
from quire.sources.corpus import TOP_LEVEL_PATH


def test_number_with_a_trailing_break_is_text(spark):
    rows = spark.createDataFrame([("0.25",), ("0.25\r",), ("1e-3\n",), ("1.0E-4",)], "t string")
    assert [r[0] for r in rows.select(finite_decimal("t")).collect()] == [0.25, None, None, 1e-4]


def test_only_corpus_paths_are_top_level(spark):
    rows = spark.createDataFrame([("/corpus/a/b/c",), ("/other/a/b/c",), ("/corpus/a/b/old/c",)], "p string")
    assert [r[0] for r in rows.select(F.col("p").rlike(TOP_LEVEL_PATH)).collect()] == [True, False, False]
