"""Catalog manifests: lines of 'name TAB path' parsed into typed entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import trim_white_space


def _parsed(manifest_lines: DataFrame) -> DataFrame:
    line = F.regexp_replace("raw_line", r"\r\z", "")
    tab = F.instr(line, "\t")
    name = trim_white_space(F.substring_index(line, "\t", 1))
    path = trim_white_space(F.expr("substring(l, instr(l, '\t') + 1)"))
    base = manifest_lines.select("manifest_name", "line_no", "raw_line", line.alias("l"))
    skipped = (trim_white_space("l") == "") | F.col("l").startswith("#")
    return base.select(
        "manifest_name",
        "line_no",
        "raw_line",
        skipped.alias("skipped"),
        F.when(tab > 0, name).alias("doc_name"),
        F.when(tab > 0, path).alias("doc_path"),
    ).withColumn("doc_name", F.when(F.col("doc_path").isNotNull(), F.col("doc_name")))


def catalog_entries(manifest_lines: DataFrame) -> DataFrame:
    """manifest_name, line_no, doc_name, doc_path of every valid manifest line.

    Blank and '#' lines are skipped; the rest split at the first tab, both
    sides trimmed. Repeats stay; paths are not resolved.
    """
    p = _parsed(manifest_lines)
    ok = ~F.col("skipped") & (F.col("doc_name") != "") & (F.col("doc_path") != "")
    return p.where(ok).select("manifest_name", "line_no", "doc_name", "doc_path")


def invalid_manifest_lines(manifest_lines: DataFrame) -> DataFrame:
    """manifest_name, line_no, raw_line of lines that are neither skipped nor valid."""
    p = _parsed(manifest_lines)
    bad = ~F.col("skipped") & (
        F.col("doc_path").isNull() | (F.col("doc_name") == "") | (F.col("doc_path") == "")
    )
    return p.where(bad).select("manifest_name", "line_no", "raw_line")
