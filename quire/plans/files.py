"""Catalog manifests and exported score and ranked files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import catalog as ops
from quire.operators.search import distinct_queries
from quire.plans.corpus import documents
from quire.sources import manifests, score_files, sinks
from quire.sources.tables import load


def read_catalog_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """manifest_name, line_no, doc_name, doc_path of valid manifest lines."""
    return manifests.catalog_entries(load(spark, tables_dir, "manifest_lines"))


def duplicate_manifest_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths listed by more than one manifest entry."""
    return ops.duplicate_manifest_entries(read_catalog_manifest(spark, tables_dir))


def catalog_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current documents the manifests name, with how many manifests list each."""
    return ops.catalog_documents(read_catalog_manifest(spark, tables_dir), documents(spark, tables_dir))


def catalog_missing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest entries without a current document, 'skipped' or 'absent'."""
    return ops.catalog_missing_files(
        read_catalog_manifest(spark, tables_dir), documents(spark, tables_dir), load(spark, tables_dir, "corpus_files")
    )


def rank_score_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid score-file lines ranked per file and term."""
    return score_files.parse_score_lines(load(spark, tables_dir, "score_lines"))


def parse_ranked_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ranked-file lines with rank from line order."""
    return score_files.parse_ranked_lines(load(spark, tables_dir, "ranked_lines"))


def lookup_in_ranked_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged queries answered from imported ranked files."""
    queries = distinct_queries(load(spark, tables_dir, "search_requests"))
    return score_files.lookup_in_ranked_file(queries, parse_ranked_file(spark, tables_dir))


def export_manifest_quarantine(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write malformed manifest lines for follow-up."""
    sinks.write_table(manifests.invalid_manifest_lines(load(spark, tables_dir, "manifest_lines")), out_dir)


def export_ranked_score_files(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write each score file's rows as a slash-separated ranked file; quarantine bad lines."""
    lines = load(spark, tables_dir, "score_lines")
    sinks.write_slash_files_per_file(score_files.parse_score_lines(lines), f"{out_dir}/ranked")
    sinks.write_table(score_files.invalid_score_lines(lines), f"{out_dir}/quarantine")


def export_ranked_file_quarantine(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write malformed ranked-file lines for follow-up."""
    sinks.write_table(score_files.invalid_ranked_lines(load(spark, tables_dir, "ranked_lines")), out_dir)
