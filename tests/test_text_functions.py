"""Tokenizers, line splitting and query cleaning on small hand-made inputs."""

import pytest
from pyspark.sql import functions as F

from quire.functions import text as T


def one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(expr(F.col("t")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value, cased, stripped, standard",
    [
        ("Don't re-use 3.14", ["Don", "t", "re", "use"], ["dont", "reuse", "314"], ["don't", "re", "use", "3.14"]),
        ("Café Straße", ["Caf", "Stra", "e"], ["café", "straße"], ["café", "straße"]),
        ("a_b $5", ["a", "b"], ["ab", "5"], ["a_b", "5"]),
        ("a.txt 12.txt", ["a", "txt", "txt"], ["atxt", "12txt"], ["a.txt", "12", "txt"]),
    ],
)
def test_tokenizers(spark, value, cased, stripped, standard):
    assert one(spark, T.letter_runs, value) == cased
    assert one(spark, T.lower_letter_runs, value) == [c.lower() for c in cased]
    assert one(spark, T.word_count_tokens, value) == stripped
    assert one(spark, T.standard_words, value) == standard


def test_no_break_space_does_not_split_word_count(spark):
    assert one(spark, T.word_count_tokens, "a b") == ["a b"]


def test_dotted_capital_i_lowers_to_i_and_combining_dot(spark):
    assert one(spark, T.word_count_tokens, "İx") == ["i̇x"]


@pytest.mark.parametrize(
    "value, lines",
    [
        ("", []),
        (None, []),
        ("\n", [""]),
        ("a\n", ["a"]),
        ("a\n\n", ["a", ""]),
        ("a\r\nb\rc", ["a", "b", "c"]),
        ("a\r\n", ["a"]),
        ("x\t y ", ["x\t y "]),
    ],
)
def test_split_lines(spark, value, lines):
    assert one(spark, T.split_lines, value) == lines


@pytest.mark.parametrize(
    "value, cleaned, reason",
    [
        (" cat\t", "cat", None),
        ("Cat", "Cat", None),
        ("the cat", "the cat", None),
        ("　the\n", "the", None),
        ("", None, "empty"),
        (" \t ", None, "empty"),
        (None, None, "missing"),
        ("a" * 200, "a" * 200, None),
        ("a" * 201, None, "too_long"),
    ],
)
def test_query_cleaning(spark, value, cleaned, reason):
    assert one(spark, T.clean_query, value) == cleaned
    assert one(spark, T.query_rejection, value) == reason


@pytest.mark.parametrize(
    "value, number",
    [("0.25", 0.25), ("1.0E-4", 1e-4), ("3.500e-05", 3.5e-5), ("-0.0", 0.0),
     ("Infinity", None), ("NaN", None), ("abc", None), ("", None), ("1e999", None)],
)
def test_finite_decimal(spark, value, number):
    assert one(spark, T.finite_decimal, value) == number


def test_strip_bom_removes_one(spark):
    assert one(spark, T.strip_bom, "﻿﻿a") == "﻿a"
