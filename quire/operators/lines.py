"""Numbered lines of documents, and jobs that read lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import split_lines, trim_white_space


def number_lines(docs: DataFrame) -> DataFrame:
    """doc_path, line_no, line: every line of every document, numbered from 1.

    Blank lines count; one final break adds no line. Each document is split in
    the task that holds it, so no shuffle is needed.
    """
    return docs.select(
        "doc_path", F.posexplode_outer(split_lines("text")).alias("pos", "line")
    ).where(F.col("pos").isNotNull()).select("doc_path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def grep_lines(docs: DataFrame, pattern: str = "e-?mail") -> DataFrame:
    """Lines holding a match of a Java regular expression, ignoring case.

    (?iu) makes case-insensitivity follow Unicode rules. Regex characters keep
    their meaning, so 'c++' is not a literal.
    """
    regex = F.lit("(?iu)" + pattern)
    return number_lines(docs).where(F.regexp_like("line", regex))


def boilerplate_lines(docs: DataFrame, min_docs: int = 5) -> DataFrame:
    """Trimmed line values found in at least `min_docs` distinct documents.

    Lines are first counted per (value, document) inside each task, so a header
    repeated a million times per file ships one row per file.
    """
    lines = number_lines(docs).select("doc_path", trim_white_space("line").alias("line"))
    per_doc = lines.where(F.col("line") != "").groupBy("line", "doc_path").agg(F.count("*").alias("n"))
    return (
        per_doc.groupBy("line")
        .agg(F.count("*").alias("n_docs"), F.sum("n").alias("n_occurrences"))
        .where(F.col("n_docs") >= min_docs)
    )
