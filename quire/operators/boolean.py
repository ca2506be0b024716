"""Queries that combine words with OR and NOT.

A query with OR or NOT may match most documents, so one row for each match would
grow with the number of queries times that of documents. Instead, documents are
dealt out in blocks with their postings. Each block tests all queries and gives
for each only its number of matches and those that can be among the best.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import clean_query, lower_letter_runs
from quire.operators.ranking import EQUAL
from quire.operators.several_words import best_matches
from quire.session import as_table as materialize

# Ship this module's functions to Python workers by value, so executors need
# only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 1 << 19  # postings that a task tests queries against at once, about
SHARE = 1 << 15  # queries that a block is tested for at once, about

OR = r"(?:^| )or(?= |$)"
# NOT, repeated or not, and the word it leaves out.
NOT = r"\bnot(?: not)* (?!not\b)([a-z]+)"


def alternatives(words: Column) -> Column:
    """array<struct<required, excluded>>: what a document must and must not hold, for each part between ORs."""
    required = lambda part: F.array_remove(F.array_distinct(F.regexp_extract_all(F.regexp_replace(part, NOT, ""), F.lit("[a-z]+"), 0)), "not")
    return F.transform(
        F.split(words, OR, -1), lambda part: F.struct(required(part).alias("required"), F.regexp_extract_all(part, F.lit(NOT), 1).alias("excluded"))
    )


def _best(found: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Those of the documents found, which are in path order, that can be among the k best."""
    if len(found) <= k:
        return found
    held = scores[found]
    least = np.partition(held, len(held) - k)[len(held) - k]
    above = held > least * (1 + EQUAL)
    equal = ~above & (held >= least * (1 - EQUAL))
    return np.concatenate([found[above], found[equal][:k]])


def _test_block(postings: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """words, doc_path, doc_name, score, n_found: each query's best matches in a block, the first with their number."""
    docs, paths = pd.factorize(postings["doc_path"], sort=True)
    names = np.empty(len(paths), object)
    names[docs] = postings["doc_name"]
    tfidf = postings["tfidf"].to_numpy()
    holders = postings.groupby("term").indices
    nowhere = np.empty(0, np.int64)
    out = []
    for words, parts in zip(queries["words"], queries["parts"]):
        matches = np.zeros(len(paths), bool)
        for part in parts:
            meets = np.ones(len(paths), bool)
            for term in part["required"]:
                holds = np.zeros(len(paths), bool)
                holds[docs[holders.get(term, nowhere)]] = True
                meets &= holds
            for term in part["excluded"]:
                meets[docs[holders.get(term, nowhere)]] = False
            matches |= meets
        found = np.flatnonzero(matches)
        if len(found):
            scores = np.zeros(len(paths))
            for term in sorted({t for part in parts for t in part["required"]}):
                rows = holders.get(term, nowhere)
                scores[docs[rows]] += tfidf[rows]
            for i, doc in enumerate(_best(found, scores, k)):
                out.append((words, paths[doc], names[doc], scores[doc], 0 if i else len(found)))
    return pd.DataFrame(out, columns=["words", "doc_path", "doc_name", "score", "n_found"])


def boolean_search(requests: DataFrame, scores: DataFrame, k: int = 10) -> DataFrame:
    """words, rank, doc_path, doc_name, score, n_matches: the k best documents for queries with OR or NOT.

    Words are a query's letter runs in lower case, in order. Each `or` begins an
    alternative; in it `not` leaves out documents with the next word, and all
    other words are required. A document matches by any alternative that
    requires a word. Its score sums the tfidf of the words it holds that some
    alternative requires; n_matches counts all documents that match.
    """
    runs = lower_letter_runs(clean_query("query"))
    queries = requests.select(runs.alias("w")).where(F.arrays_overlap("w", F.array(F.lit("or"), F.lit("not")))).select(F.array_join("w", " ").alias("words"))
    queries = materialize(queries.distinct().withColumn("parts", F.filter(alternatives(F.col("words")), lambda p: F.size(p["required"]) > 0)))
    terms = queries.select(F.explode(F.flatten(F.transform("parts", lambda p: F.concat(p["required"], p["excluded"])))).alias("term")).distinct()
    postings = materialize(scores.join(terms, "term", "left_semi").select("term", "doc_path", "doc_name", "tfidf"))
    n_blocks, n_shares = postings.count() // BLOCK + 1, queries.count() // SHARE + 1
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    blocks = postings.withColumn("block", deal("doc_path", n_blocks)).withColumn("share", each(n_shares))
    shares = queries.withColumn("share", deal("words", n_shares)).withColumn("block", each(n_blocks))
    found = materialize(
        blocks.groupBy("block", "share").cogroup(shares.groupBy("block", "share")).applyInPandas(
            lambda p, q: _test_block(p, q, k), "words string, doc_path string, doc_name string, score double, n_found long"
        )
    )
    totals = found.groupBy("words").agg(F.sum("n_found").alias("n_matches"))
    best = best_matches(found.drop("n_found"), k)
    return best.join(totals, "words").select("words", "rank", "doc_path", "doc_name", "score", "n_matches")
