"""Delivery history of corpus files and per-document layout checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import BOM, split_lines, strip_bom
from quire.operators.ranges import max_before


def file_version_history(corpus_files: DataFrame) -> DataFrame:
    """Per path: rows, versions, redeliveries, time range and stale arrivals.

    Rows are first reduced to one per distinct delivery (map-side), then to one
    per version with its earliest and latest arrival, so a path redelivered a
    million times costs a handful of rows by the time the per-path running
    maximum runs; a path with very many versions is split across tasks.
    stale_arrival: some version arrived after a newer version's first arrival.
    """
    # A digest stands for the text, null for null, so that no text is shuffled.
    light = corpus_files.withColumn("text", F.sha2("text", 256))
    distinct_rows = light.groupBy(*light.columns).agg(F.count("*").alias("copies"))
    per_version = distinct_rows.groupBy("doc_path", "modified_at").agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    keyed = per_version.withColumn("_o", F.unix_micros("modified_at"))
    flagged = max_before(keyed,["doc_path"], "_o", "last_arrival", "older_last_arrival")
    return flagged.groupBy("doc_path").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.count("*").alias("n_versions"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("n_redelivered"),
        F.min("modified_at").alias("first_modified"),
        F.max("modified_at").alias("last_modified"),
        F.coalesce(F.max(F.col("older_last_arrival") > F.col("first_arrival")), F.lit(False)).alias("stale_arrival"),
    )


def late_file_versions(corpus_files: DataFrame) -> DataFrame:
    """Deliveries already outdated on arrival: a newer version of the path landed earlier.

    newer_modified_at is the newest version among those that arrived strictly
    before the late row.
    """
    keys = ["doc_path", "modified_at", "arrived_at", "batch_id"]
    rows = corpus_files.select(*keys).distinct().withColumn("_o", F.unix_micros("arrived_at"))
    newest_before = max_before(rows,["doc_path"], "_o", "modified_at", "newer_modified_at")
    return newest_before.where(F.col("newer_modified_at") > F.col("modified_at")).select(*keys, "newer_modified_at")


def text_anomaly_report(raw_docs: DataFrame) -> DataFrame:
    """Encoding and layout flags of each document, on its text as delivered."""
    t = F.col("text")
    body = strip_bom(t)
    crlf = F.regexp_count(t, F.lit(r"\r\n"))
    cr = F.regexp_count(t, F.lit(r"\r(?!\n)"))
    lf = F.regexp_count(t, F.lit(r"(?<!\r)\n"))
    kinds = (crlf > 0).cast("int") + (cr > 0).cast("int") + (lf > 0).cast("int")
    breaks = (
        F.when(kinds == 0, "none")
        .when(kinds > 1, "mixed")
        .when(crlf > 0, "crlf")
        .when(cr > 0, "cr")
        .otherwise("lf")
    )
    longest = F.aggregate(
        split_lines(body), F.lit(0).cast("bigint"), lambda acc, x: F.greatest(acc, F.length(x).cast("bigint"))
    )
    return raw_docs.select(
        "doc_path",
        t.startswith(BOM).alias("has_bom"),
        breaks.alias("line_breaks"),
        (t.endswith("\n") | t.endswith("\r")).alias("final_break"),
        t.contains("\t").alias("has_tab"),
        t.contains("\u00a0").alias("has_nbsp"),
        body.rlike(r"[^\x00-\x7F]").alias("non_ascii"),
        t.rlike("[a-zA-Z]").alias("has_letters"),
        longest.alias("longest_line"),
    )


def colliding_file_names(docs: DataFrame) -> DataFrame:
    """doc_name, n_docs, n_collections for names shared by several documents."""
    collection = F.split("doc_path", "/").getItem(2)
    return (
        docs.groupBy("doc_name")
        .agg(F.count("*").alias("n_docs"), F.count_distinct(collection).alias("n_collections"))
        .where(F.col("n_docs") >= 2)
    )


def exact_duplicate_documents(docs: DataFrame) -> DataFrame:
    """doc_path, group_id, group_size for documents whose text equals another's.

    Texts are grouped by (SHA-256, length) rather than by the text itself, so
    only 40 bytes per document cross the shuffle. The group summary is joined
    back; adaptive execution splits a hot group's partition if one copy set
    holds a large share of the corpus.
    """
    keyed = docs.select("doc_path", F.sha2("text", 256).alias("h"), F.length("text").alias("len"))
    groups = (
        keyed.groupBy("h", "len")
        .agg(F.count("*").alias("group_size"), F.min("doc_path").alias("group_id"))
        .where(F.col("group_size") >= 2)
    )
    return keyed.join(groups, ["h", "len"]).select("doc_path", "group_id", "group_size")
