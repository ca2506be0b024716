"""The operators applied to a folder of tables, with digests of their outputs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (
    centroids, credentials, divergence, fingerprints, hamming_tables, id_files, language, licenses, packing, pair_index, quality, radix_tries, repeats,
)
from quire.session import checkpoint_dir
from quire.sources.tables import load


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    pieces = packing.pack_documents(load(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = pair_index.encode_and_decode(load(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path for a new table in the folder that all executors share."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, number and checksum of every document's ids, as read back from the token-id files."""
    path = scratch_path(spark, "token-files")
    id_files.write_token_files(load(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), path)
    return id_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document of its near-duplicate group."""
    groups = fingerprints.simhash_groups(load(spark, tables_dir, "documents"), shingle_words=3, most=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for every document, by equality of whole texts up to white space."""
    return radix_tries.exact_copies(load(spark, tables_dir, "documents"), scratch_path(spark, "exact-copies"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = credentials.find_secrets(load(spark, tables_dir, "documents"))
    base = [r.kind for r in credentials.BASE_RULES]
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(places(of(*base)), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"),
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and labels of every document, and how sure they are."""
    found = licenses.scan_licenses(load(spark, tables_dir, "documents"))
    starts = F.col("names.start")
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*map(F.col, columns)))), ",")
    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("names.label").alias("base_labels"), labels("names.label", "spans.label").alias("labels"),
        F.when(F.size("names") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.covered"), F.lit(0.0))).alias("score"),
    )


def held_out(doc_id: str) -> Column:
    """True for the third of all documents that a classifier never learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from labelled documents that are not held out."""
    docs = load(spark, tables_dir, "documents")
    filters = language.fit(docs.where(~held_out("doc_id")))
    return language.predict(docs, filters).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of near copies and smallest near copy of every embedding with the same label."""
    return hamming_tables.embedding_links(load(spark, tables_dir, "embeddings"), least=0.93)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What of every document smaller ones hold too, in strings of 50 bytes, and a digest of the rest."""
    found = repeats.remove_repeats(load(spark, tables_dir, "documents"), length=50)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each source of a language differs from the others, and its ten most typical terms."""
    found = divergence.source_divergence(load(spark, tables_dir, "documents"), fewest=10, top=10)
    return found.select("lang", "source", "part", "item", "value", "rank")


def centroid_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, distance and centroid digest of every embedding with 64 finite components."""
    found = centroids.centroid_clusters(load(spark, tables_dir, "embeddings"), k=8, rounds=10, dims=64, scale=1024, seed=3)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from good documents that are not held out and from unlabelled text."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    labels = load(spark, tables_dir, "labels").where(F.col("quality") == 1).select("doc_id").distinct().withColumn("good", F.lit(True))
    model = quality.fit(docs.where(~held_out("doc_id")).join(labels, "doc_id", "left"), F.col("good"))
    scored = quality.score(docs, model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
