"""Term counts, document lengths, document frequency, IDF and TF-IDF.

Terms are lower-cased ASCII letter runs. Every document is tokenized once, in
the task that holds it (explode_outer plus a null filter keeps the optimizer
from inferring a size filter on the token array and pushing a second
tokenization down into the scan): document length is the size of its token array, so no
window over documents is needed, and terms are counted within their document,
without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import code_points, lower_letter_runs, split_lines


def doc_tokens(docs: DataFrame) -> DataFrame:
    """doc_path, doc_name, tokens (lower-cased letter runs), doc_len."""
    return docs.select(
        "doc_path", "doc_name", lower_letter_runs("text").alias("tokens")
    ).withColumn("doc_len", F.size("tokens").cast("bigint"))


def term_counts(docs: DataFrame) -> DataFrame:
    """term, doc_path, doc_name, n, doc_len: occurrences of each term per document.

    `docs` has one row per document. Its sorted tokens hold each term as one
    run, so a task counts document by document, and needs memory for one only.
    """
    toks = doc_tokens(docs).withColumn("tokens", F.sort_array("tokens"))
    placed = F.transform("tokens", lambda t, i: F.struct(t.alias("term"), i.alias("at")))
    starts = F.filter(placed, lambda s: ~s["term"].eqNullSafe(F.get("tokens", s["at"] - 1)))
    runs = F.transform(
        "starts",
        lambda s, i: F.struct(
            s["term"].alias("term"), (F.coalesce(F.get("starts", i + 1)["at"], F.size("tokens")) - s["at"]).cast("bigint").alias("n")
        ),
    )
    return (
        toks.withColumn("starts", starts)
        .select("doc_path", "doc_name", "doc_len", F.explode_outer(runs).alias("t"))
        .where(F.col("t").isNotNull())
        .select("doc_path", "doc_name", "doc_len", "t.term", "t.n")
    )


def n_documents(docs: DataFrame):
    """Number of current documents as a scalar-subquery Column (letterless ones count)."""
    return docs.select(F.count("*")).scalar()


def document_frequency(counts: DataFrame) -> DataFrame:
    """term, df: documents holding each term; partial counts are combined map-side."""
    return counts.groupBy("term").agg(F.count("*").alias("df"))


def inverse_doc_frequency(docs: DataFrame) -> DataFrame:
    """term, df, n_docs, idf = log10(n_docs / df), unsmoothed."""
    dfreq = document_frequency(term_counts(docs))
    n = n_documents(docs)
    return dfreq.select(
        "term",
        "df",
        n.cast("bigint").alias("n_docs"),
        F.log10(n / F.col("df")).alias("idf"),
    )


def tfidf_scores(docs: DataFrame) -> DataFrame:
    """term, doc_path, doc_name, n, tf, df, tfidf for each term of each document."""
    return score_counts(term_counts(docs), n_documents(docs))


def score_counts(counts: DataFrame, n: Column) -> DataFrame:
    """tfidf_scores from term counts and the number of documents.

    tf = n / doc_len, tfidf = tf * log10(n_docs / df). The df side is one row
    per term; the join against it is planned by adaptive execution, which
    broadcasts it when its measured size allows and otherwise splits a hot
    term's partition of the large side across tasks (skew join).
    """
    scored = counts.join(document_frequency(counts), "term")
    tf = F.col("n") / F.col("doc_len")
    return scored.select(
        "term",
        "doc_path",
        "doc_name",
        "n",
        tf.alias("tf"),
        "df",
        (tf * F.log10(n / F.col("df"))).alias("tfidf"),
    )


def term_statistics(docs: DataFrame) -> DataFrame:
    """term, cf, df, max_n, share = cf / all tokens."""
    counts = term_counts(docs)
    total = doc_tokens(docs).select(F.sum("doc_len")).scalar()
    return counts.groupBy("term").agg(
        F.sum("n").alias("cf"), F.count("*").alias("df"), F.max("n").alias("max_n")
    ).withColumn("share", F.col("cf") / total)


def doc_lengths(docs: DataFrame) -> DataFrame:
    """doc_path, doc_len (letter tokens), n_lines, n_chars, per document, no shuffle."""
    return docs.select(
        "doc_path",
        F.size(F.regexp_extract_all("text", F.lit("[a-zA-Z]+"), 0)).cast("bigint").alias("doc_len"),
        F.size(split_lines("text")).cast("bigint").alias("n_lines"),
        code_points("text").alias("n_chars"),
    )
