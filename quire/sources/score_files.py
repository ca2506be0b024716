"""Exported score files ('term doc_name score') and ranked files ('term/doc_name/score').

Both arrive as one row per text line; parsing keeps the file and line number
so a bad line can be traced, and rank comes from the score (score files) or
from line order (ranked files, which are written in rank order). Ranks are
numbered in ranges, so one term filling most of a file is still numbered by
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import finite_decimal
from quire.operators.ranges import number_within

LINE_COLUMNS = ["file_name", "line_no", "raw_line"]
PARSED_COLUMNS = ["file_name", "line_no", "term", "doc_name", "score", "rank"]


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """file_name, line_no, raw_line of text files in a folder (line numbers from 1).

    Each file is read whole by one task so its lines are numbered exactly.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.substring_index(F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))), "/", -1).alias("file_name"),
        F.col("value"),
    )
    lines = files.select("file_name", F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)).alias("pos", "raw_line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "raw_line")


def _score_fields(score_lines: DataFrame) -> DataFrame:
    stripped = F.regexp_replace("raw_line", r"^[ \t]+|[ \t]+\z", "")
    fields = F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, "[ \t]+", -1))
    return score_lines.select(*LINE_COLUMNS, fields.alias("f"))


def parse_score_lines(score_lines: DataFrame) -> DataFrame:
    """Valid score lines ranked per file and term: score desc, doc_name, line_no."""
    f = _score_fields(score_lines)
    score = finite_decimal(F.get("f", 2))
    valid = f.where((F.size("f") == 3) & score.isNotNull()).select(
        "file_name", "line_no", F.get("f", 0).alias("term"), F.get("f", 1).alias("doc_name"), score.alias("score")
    )
    ranked = number_within(valid, ["file_name", "term"], [F.desc("score"), F.asc("doc_name"), F.asc("line_no")])
    return ranked.select(*PARSED_COLUMNS)


def invalid_score_lines(score_lines: DataFrame) -> DataFrame:
    f = _score_fields(score_lines)
    ok = (F.size("f") == 3) & finite_decimal(F.get("f", 2)).isNotNull()
    return f.where(~ok).select(*LINE_COLUMNS)


def _ranked_fields(ranked_lines: DataFrame) -> DataFrame:
    line = F.regexp_replace("raw_line", r"\r\z", "")
    return ranked_lines.select(*LINE_COLUMNS, F.split(line, "/", -1).alias("f"))


def _ranked_ok():
    return (F.size("f") == 3) & (F.get("f", 0) != "") & finite_decimal(F.get("f", 2)).isNotNull()


def parse_ranked_lines(ranked_lines: DataFrame) -> DataFrame:
    """Valid ranked-file lines with rank recovered from line order per file and term."""
    f = _ranked_fields(ranked_lines)
    valid = f.where(_ranked_ok()).select(
        "file_name",
        "line_no",
        F.get("f", 0).alias("term"),
        F.get("f", 1).alias("doc_name"),
        finite_decimal(F.get("f", 2)).alias("score"),
    )
    ranked = number_within(valid, ["file_name", "term"], [F.asc("line_no")])
    return ranked.select(*PARSED_COLUMNS)


def invalid_ranked_lines(ranked_lines: DataFrame) -> DataFrame:
    return _ranked_fields(ranked_lines).where(~_ranked_ok()).select(*LINE_COLUMNS)


def lookup_in_ranked_file(queries: DataFrame, ranked: DataFrame) -> DataFrame:
    """query, file_name, rank, doc_name, score for ranked rows whose term equals a query."""
    hits = ranked.join(queries, ranked["term"] == queries["query"])
    return hits.select("query", "file_name", "rank", "doc_name", "score")
