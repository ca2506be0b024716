"""Ranked index, per-document top terms and sparse document vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.ranges import number_within
from quire.operators.terms import n_documents, score_counts, term_counts, tfidf_scores
from quire.session import as_table

RANKED_COLUMNS = ["term", "rank", "doc_path", "doc_name", "tf", "tfidf"]
COMMON = 1_000_000  # documents of one term that a task ranks at most
EQUAL = 1e-12  # scores that differ by no more than this share count as equal


def rank_scores(scores: DataFrame) -> DataFrame:
    """Add rank within each term: tfidf desc, then tf desc, then doc_path.

    Zero scores stay and are ranked, so each term's ranks run 1..df. The
    documents of most terms fit one task; those of terms in more than
    COMMON documents are dealt out in ranges.
    """
    order = [F.desc("tfidf"), F.desc("tf"), F.asc("doc_path")]
    number = F.row_number().over(Window.partitionBy("term").orderBy(*order)).cast("bigint")
    common = number_within(scores.where(F.col("df") > COMMON), ["term"], order)
    return scores.where(F.col("df") <= COMMON).withColumn("rank", number).unionByName(common)


def ranked_index(docs: DataFrame) -> DataFrame:
    """term, rank, doc_path, doc_name, tf, tfidf: the index that searches read.

    Term counts are computed once, since document frequency, scores and the
    ranges of the ranking all read them.
    """
    return rank_scores(score_counts(as_table(term_counts(docs)), n_documents(docs))).select(*RANKED_COLUMNS)


def top_documents(scores: DataFrame) -> DataFrame:
    """term, doc_path: the document that rank_scores puts first, found without ranking the others."""
    order = F.struct(-F.col("tfidf"), -F.col("tf"), "doc_path")
    return scores.groupBy("term").agg(F.min_by("doc_path", order).alias("doc_path"))


def store_ranked_index(ranked: DataFrame, path: str) -> None:
    """Store the ranked index sorted by term, then rank.

    Range partitioning on term keeps each term in few files, and sorting within
    files gives tight Parquet min/max statistics, so a lookup of one term reads
    only the row groups that can hold it.
    """
    (
        ranked.repartitionByRange("term", "rank")
        .sortWithinPartitions("term", "rank")
        .write.mode("overwrite")
        .parquet(path)
    )


def tie_groups(df: DataFrame, key: str, score: str, out: str) -> DataFrame:
    """Add `out`: 0, 1, ... per key from the highest score down, the same for scores that count as equal."""
    falling = Window.partitionBy(key).orderBy(F.desc(score))
    lower = F.col(score) < F.lag(score).over(falling) * (1 - EQUAL)
    # Rows with the very same score are peers of the frame and get one sum.
    return df.withColumn("_lower", F.coalesce(lower.cast("int"), F.lit(0))).withColumn(out, F.sum("_lower").over(falling)).drop("_lower")


def doc_top_terms(docs: DataFrame, k: int = 10) -> DataFrame:
    """doc_path, term_rank 1..k, term, tfidf: each document's most characteristic terms.

    Of terms with equal scores the more frequent comes first, then the smaller.
    """
    scores = tie_groups(tfidf_scores(docs).where(F.col("tfidf") > 0), "doc_path", "tfidf", "_tie")
    w = Window.partitionBy("doc_path").orderBy("_tie", F.desc("n"), F.asc("term"))
    return (
        scores.withColumn("term_rank", F.row_number().over(w))
        .where(F.col("term_rank") <= k)
        .select("doc_path", "term_rank", "term", "tfidf")
    )


def document_vectors(docs: DataFrame) -> DataFrame:
    """doc_path, n_terms, norm, vector: each document as a sorted sparse TF-IDF vector.

    Documents without letters give no row.
    """
    scores = tfidf_scores(docs)
    return scores.groupBy("doc_path").agg(
        F.count("*").alias("n_terms"),
        F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm"),
        F.sort_array(F.collect_list(F.struct("term", "tfidf"))).alias("vector"),
    )
