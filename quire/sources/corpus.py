"""From raw folder deliveries to the current document table.

`corpus_files` has one row per file seen in an hourly delivery of the corpus
folder. Paths are delivered many times: redelivered unchanged, updated, or
late with an older version. The current document table keeps, per path, the
newest version, and only when that version is a readable, visible, top-level
file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import strip_bom

DOC_COLUMNS = ["doc_path", "doc_name", "text", "n_bytes", "modified_at"]
# Order in which a version beats another version of the same path.
VERSION_ORDER = ["modified_at", "arrived_at", "batch_id"]
# A top-level corpus file: /corpus/<collection>/<folder>/<name>.
TOP_LEVEL_PATH = r"^/corpus/[^/]+/[^/]+/[^/]+\z"


def version_key() -> Column:
    return F.struct(*[F.col(c) for c in VERSION_ORDER])


def latest_versions(corpus_files: DataFrame) -> DataFrame:
    """One row per doc_path: its winning version, whatever it holds.

    max_by is an ordinary aggregate, so each task keeps only its own winner per
    path before the shuffle: a path delivered millions of times costs one row
    per task on the wire, not a hot partition. Identical redeliveries tie and
    any of them wins, which is the same row.
    """
    cols = ["doc_name", "text", "n_bytes", "modified_at", "arrived_at", "batch_id"]
    win = F.max_by(F.struct(*[F.col(c) for c in cols]), version_key()).alias("v")
    return corpus_files.groupBy("doc_path").agg(win).select("doc_path", "v.*")


def is_document(doc_path: Column, doc_name: Column, text: Column) -> Column:
    """Whether a winning version is a current document."""
    hidden = doc_name.startswith(".") | doc_name.startswith("_")
    return (~hidden) & doc_path.rlike(TOP_LEVEL_PATH) & text.isNotNull() & (text != "")


def current_documents(corpus_files: DataFrame) -> DataFrame:
    """doc_path, doc_name, text, n_bytes, modified_at of every current document.

    The winner per path must itself qualify: an older readable version never
    stands in for a newer unreadable, hidden or nested one. One leading
    byte-order mark is removed; line breaks, case and spacing are kept.
    """
    latest = latest_versions(corpus_files)
    docs = latest.where(is_document(F.col("doc_path"), F.col("doc_name"), F.col("text")))
    return docs.select("doc_path", "doc_name", strip_bom("text").alias("text"), "n_bytes", "modified_at")


def delivered_documents(corpus_files: DataFrame) -> DataFrame:
    """Current documents with their text exactly as delivered (byte-order mark kept)."""
    latest = latest_versions(corpus_files)
    return latest.where(is_document(F.col("doc_path"), F.col("doc_name"), F.col("text"))).select(*DOC_COLUMNS)


def quarantined_paths(corpus_files: DataFrame) -> DataFrame:
    """Paths whose winning version could not be read (null text), for follow-up."""
    latest = latest_versions(corpus_files)
    return latest.where(F.col("text").isNull()).select(
        "doc_path", "doc_name", "n_bytes", "modified_at", "arrived_at", "batch_id"
    )


def spread(docs: DataFrame, partitions: int) -> DataFrame:
    """Hash-partition a document table by doc_path into `partitions` tasks.

    For document tables stored in few large files (one row group per file is
    one scan task), so that tokenizing runs in parallel. Per-document
    aggregates (term counts per doc_path) then reuse this partitioning
    without another shuffle. Tables already spread over many files or coming
    out of current_documents (which shuffles by doc_path) do not need it.
    """
    return docs.repartition(partitions, "doc_path")


def from_documents_table(documents: DataFrame, prefix: str = "/documents/", partitions: int | None = None) -> DataFrame:
    """Adapt a keyed document table (doc_id, text) to the current-document shape.

    doc_name is '<doc_id>.txt' and doc_path is prefix + doc_name. With
    `partitions`, the result is spread by doc_path (see spread).
    """
    name = F.concat(F.col("doc_id").cast("string"), F.lit(".txt"))
    docs = documents.select(
        F.concat(F.lit(prefix), name).alias("doc_path"),
        name.alias("doc_name"),
        strip_bom("text").alias("text"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.lit(None).cast("timestamp").alias("modified_at"),
    ).where(F.col("text").isNotNull() & (F.col("text") != ""))
    return spread(docs, partitions) if partitions else docs
