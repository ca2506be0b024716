"""Corpus folders on storage: documents and the file catalog read straight from files.

Each file is one document, identified by its path; its base name is the
doc_name. Files are read whole (one task per file) so line numbers are exact.
Spark's file sources skip empty files and names starting with '.' or '_', and
a top-level read does not descend into subfolders, which matches the rules
for current documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import strip_bom
from quire.sources.score_files import read_line_files


def _decoded(path_col):
    """File paths in _metadata are URL-encoded; '+' must survive the decoding."""
    return F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """doc_path, doc_name, text, n_bytes, modified_at of every file in a folder."""
    raw = spark.read.text(folder, wholetext=True)
    path = F.regexp_replace(_decoded(F.col("_metadata.file_path")), "^file:", "")
    docs = raw.select(
        path.alias("doc_path"),
        F.col("value").alias("raw"),
        F.col("_metadata.file_size").alias("n_bytes"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    return docs.select(
        "doc_path",
        F.substring_index("doc_path", "/", -1).alias("doc_name"),
        strip_bom("raw").alias("text"),
        "n_bytes",
        "modified_at",
    )


def doc_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """doc_name, doc_path of the files of a folder, without reading their content.

    The binaryFile source lists files; selecting only the path prunes the
    content column, so no file body is read.
    """
    files = spark.read.format("binaryFile").load(folder).select(
        F.regexp_replace(F.col("path"), "^file:", "").alias("doc_path")
    )
    return files.select(F.substring_index("doc_path", "/", -1).alias("doc_name"), "doc_path")


def read_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """manifest_name, line_no, raw_line of the 'name TAB path' manifests in a folder."""
    return read_line_files(spark, folder).withColumnRenamed("file_name", "manifest_name")
