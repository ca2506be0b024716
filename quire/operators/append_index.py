"""A line index grown delivery by delivery, storing each path once.

Each append takes one delivery's rows, picks each path's winner within the
delivery, keeps the paths that are documents and were not stored by an
earlier append, and stores their lines and field postings. Lines and postings
are partitioned by batch_id and written with dynamic partition overwrite, so
retrying a half-done append replaces exactly that batch's partitions; the
batch is then recorded, and a restart resumes after the last recorded batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quire.functions.text import strip_bom
from quire.operators.index import full_text_line_index, line_store
from quire.sources.corpus import is_document

STORE_COLUMNS = ["doc_path", "line_no", "name", "content", "batch_id"]


def _documents_by_batch(rows: DataFrame) -> DataFrame:
    """Per (batch_id, doc_path): the delivery's winner, when it is a document."""
    cols = ["doc_name", "text", "n_bytes", "modified_at", "arrived_at"]
    win = F.max_by(F.struct(*cols), F.struct("modified_at", "arrived_at")).alias("v")
    w = rows.groupBy("batch_id", "doc_path").agg(win).select("batch_id", "doc_path", "v.*")
    docs = w.where(is_document(F.col("doc_path"), F.col("doc_name"), F.col("text")))
    return docs.select("batch_id", "doc_path", "doc_name", strip_bom("text").alias("text"))


def appended_lines(corpus_files: DataFrame) -> DataFrame:
    """The line store after appending every delivery in batch_id order.

    A path is stored from the first delivery in which it is a document.
    """
    docs = _documents_by_batch(corpus_files)
    first = docs.groupBy("doc_path").agg(F.min_by(F.struct("batch_id", "doc_name", "text"), "batch_id").alias("d"))
    chosen = first.select("doc_path", "d.*")
    return line_store(chosen).join(chosen.select("doc_path", "batch_id"), "doc_path").select(*STORE_COLUMNS)


class LineIndexAppender:
    """Appends deliveries to a line store and its field postings under `store`."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store.rstrip("/")

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.store}/{name}")
        except AnalysisException:
            return None

    def last_batch(self) -> int | None:
        log = self._read("_appended")
        if log is None:
            return None
        return log.agg(F.max("batch_id")).first()[0]

    def lines(self) -> DataFrame:
        return self._read("lines").where(F.col("doc_path").isNotNull())

    def postings(self) -> DataFrame:
        return self._read("field_postings").where(F.col("doc_path").isNotNull())

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Append one delivery; returns False when it was appended before."""
        done = self.last_batch()
        if done is not None and batch_id <= done:
            return False
        docs = _documents_by_batch(rows.where(F.col("batch_id") == batch_id)).drop("batch_id")
        stored = self._read("lines")
        if stored is not None:
            known = stored.where((F.col("batch_id") < batch_id) & F.col("doc_path").isNotNull()).select("doc_path").distinct()
            docs = docs.join(known, "doc_path", "left_anti")
        docs = docs.checkpoint(eager=True)
        lines = line_store(docs).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        postings = full_text_line_index(docs).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        for name, df in (("lines", lines), ("field_postings", postings)):
            # One all-null row marks the batch, so a retry replaces the batch's
            # partition even when the batch stores nothing.
            marker = self.spark.range(1).select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields if f.name != "batch_id"],
                F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
            (
                df.unionByName(marker).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(f"{self.store}/{name}")
            )
        log = self.spark.createDataFrame([(batch_id,)], "batch_id bigint")
        log.write.mode("overwrite").parquet(f"{self.store}/_appended/b={batch_id}")
        return True


