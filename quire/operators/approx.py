"""Approximate corpus summaries with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import letter_runs


def approx_distinct_terms(docs: DataFrame, rsd: float = 0.008) -> DataFrame:
    """est_terms_cased, est_terms_lower: HyperLogLog++ vocabulary sizes.

    Each task keeps a fixed-size sketch, so no term is shuffled. At rsd 0.008
    (2^15 registers, standard error about 0.6 percent) 2 percent is over
    three standard errors.
    """
    runs = docs.select(F.explode_outer(letter_runs("text")).alias("t")).where(F.col("t").isNotNull())
    return runs.agg(
        F.approx_count_distinct("t", rsd).cast("double").alias("est_terms_cased"),
        F.approx_count_distinct(F.lower("t"), rsd).cast("double").alias("est_terms_lower"),
    )


def approx_top_terms_by_df(dfreq: DataFrame, k: int = 100) -> DataFrame:
    """term, est_df for the k terms found in the most documents.

    Document frequencies come from the map-side-combined count of distinct
    (document, term) pairs, which is exact; the top k is taken with a bounded
    per-task heap (TakeOrderedAndProject), never a global sort.
    """
    return dfreq.orderBy(F.desc("df"), "term").limit(k).select("term", F.col("df").cast("double").alias("est_df"))
