"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote. All but the last return
documents with their columns as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import credentials, fingerprints, jobs, language, packing, radix_tries
from quire.sources.tables import load


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose text is in some language, learned from the labelled ones."""
    return language.keep_identified(docs, language.fit(docs.where(~jobs.held_out("doc_id"))))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of the documents with equal texts."""
    found = radix_tries.exact_copies(docs, jobs.scratch_path(spark, "exact-copies"))
    return _only(docs, found.where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group with close SimHash fingerprints."""
    found = fingerprints.simhash_groups(docs, shingle_words=3, most=3)
    return _only(docs, found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each secret in its place; every document stays."""
    masked = credentials.mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    n_chars = F.coalesce(F.length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of one window length, ready for training."""
    return packing.pack_documents(docs, jobs.tokenizer_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's output is written to shared storage and read again."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = jobs.scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is among `kept`; null counts as a value."""
    ids = kept.select(F.col("doc_id").alias("kept_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")
