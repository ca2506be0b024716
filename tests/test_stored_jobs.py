"""Jobs that write exports and tables: what lands equals what the queries return, in order."""

import pytest
from pyspark.sql import functions as F

from quire.operators import ranking
from quire.plans import corpus, files, logs
from quire.sources import corpus as corpus_source
from quire.sources import manifests, score_files, search_log
from quire.sources.tables import load
from tests.compare import spark_rows
from tests.conftest import tables
from tests.test_exports import read_parts

TABLES = "sf0.001"


def rows_of(df):
    columns = sorted(df.columns)
    return sorted(spark_rows(df, columns), key=repr)


def assert_stored(spark, path, want):
    got = spark.read.parquet(path)
    assert sorted(got.columns) == sorted(want.columns)
    assert rows_of(got) == rows_of(want)


def test_word_count(spark, scratch):
    corpus.export_word_count(spark, tables(TABLES), f"{scratch}/out")
    want = {r.term: r.n for r in corpus.corpus_word_count(spark, tables(TABLES)).collect()}
    assert read_parts(f"{scratch}/out") == [f"{t}\t{want[t]}" for t in sorted(want)]


def test_catalog_and_map_index(spark, scratch):
    corpus.export_catalog_and_map_index(spark, tables(TABLES), f"{scratch}/out")
    docs = corpus.documents(spark, tables(TABLES)).select("doc_name", "doc_path").collect()
    assert read_parts(f"{scratch}/out/catalog") == [f"{n}\t{p}" for n, p in sorted(map(tuple, docs))]
    want = {r.term: r.entry for r in corpus.catalog_and_map_index(spark, tables(TABLES)).collect()}
    assert read_parts(f"{scratch}/out/index") == [f"{t}\t{want[t]}" for t in sorted(want)]


def test_documents_and_their_quarantine(spark, scratch):
    corpus.store_documents(spark, tables(TABLES), f"{scratch}/out")
    assert_stored(spark, f"{scratch}/out/documents", corpus.documents(spark, tables(TABLES)))
    unreadable = corpus_source.quarantined_paths(load(spark, tables(TABLES), "corpus_files"))
    assert_stored(spark, f"{scratch}/out/quarantine", unreadable)


def test_ranked_index_and_its_text(spark, scratch):
    corpus.store_ranked_index(spark, tables(TABLES), f"{scratch}/out")
    ranked = ranking.ranked_index(corpus.documents(spark, tables(TABLES)))
    assert_stored(spark, f"{scratch}/out/ranked", ranked)
    want = sorted((r.term, r["rank"], r.doc_name) for r in ranked.collect())
    assert [line.rsplit("/", 1)[0] for line in read_parts(f"{scratch}/out/ranked_text")] == [f"{t}/{n}" for t, _, n in want]


def test_quarantines_of_manifests_and_ranked_files(spark, scratch):
    files.export_manifest_quarantine(spark, tables(TABLES), f"{scratch}/manifests")
    lines = load(spark, tables(TABLES), "manifest_lines")
    assert_stored(spark, f"{scratch}/manifests", manifests.invalid_manifest_lines(lines))
    files.export_ranked_file_quarantine(spark, tables(TABLES), f"{scratch}/ranked")
    lines = load(spark, tables(TABLES), "ranked_lines")
    assert_stored(spark, f"{scratch}/ranked", score_files.invalid_ranked_lines(lines))


def test_ranked_score_files(spark, scratch):
    files.export_ranked_score_files(spark, tables(TABLES), f"{scratch}/out")
    got = spark.read.text(f"{scratch}/out/ranked").groupBy("file_name").agg(F.count("*").alias("n"))
    want = files.rank_score_file(spark, tables(TABLES)).groupBy("file_name").agg(F.count("*").alias("n"))
    assert rows_of(got) == rows_of(want)
    bad = score_files.invalid_score_lines(load(spark, tables(TABLES), "score_lines"))
    assert_stored(spark, f"{scratch}/out/quarantine", bad)


def test_search_log_and_its_rejects(spark, scratch):
    logs.store_search_log(spark, tables(TABLES), f"{scratch}/out")
    requests = load(spark, tables(TABLES), "search_requests")
    assert_stored(spark, f"{scratch}/out/requests", search_log.dedupe_search_log(requests))
    assert_stored(spark, f"{scratch}/out/rejected", search_log.rejected_requests(requests))
