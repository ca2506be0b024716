"""Jobs joining catalog manifests with the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_manifest_entries(entries: DataFrame) -> DataFrame:
    """doc_path, n_entries, n_manifests, n_names for paths listed more than once."""
    return (
        entries.groupBy("doc_path")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct("manifest_name").alias("n_manifests"),
            F.count_distinct("doc_name").alias("n_names"),
        )
        .where(F.col("n_entries") >= 2)
    )


def catalog_documents(entries: DataFrame, docs: DataFrame) -> DataFrame:
    """doc_path, doc_name, text, n_manifests of current documents a manifest lists."""
    listed = entries.groupBy("doc_path").agg(F.count_distinct("manifest_name").alias("n_manifests"))
    return docs.join(listed, "doc_path").select("doc_path", "doc_name", "text", "n_manifests")


def catalog_missing_files(entries: DataFrame, docs: DataFrame, corpus_files: DataFrame) -> DataFrame:
    """Entries naming no current document, with reason 'skipped' or 'absent'."""
    missing = entries.join(docs.select("doc_path"), "doc_path", "left_anti")
    seen = corpus_files.select("doc_path").distinct().withColumn("seen", F.lit(True))
    return missing.join(seen, "doc_path", "left").select(
        "manifest_name",
        "line_no",
        "doc_name",
        "doc_path",
        F.when(F.col("seen"), "skipped").otherwise("absent").alias("reason"),
    )
