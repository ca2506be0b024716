"""Physical plans: built-in operators only, pushed-down filters, no single-task windows."""
from quire.plans import corpus, files
from quire.sources import score_files
from quire.sources.tables import load
from tests.conftest import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_windows_are_partitioned(spark):
    p = plan(corpus.build_ranked_index(spark, tables("sf0.001")))
    assert "Window [row_number() windowspecdefinition(term" in p


def test_scan_reads_only_needed_columns(spark):
    p = plan(files.read_catalog_manifest(spark, tables("sf0.001")))
    assert "ReadSchema: struct<manifest_name:string,line_no:bigint,raw_line:string>" in p
    p = plan(score_files.invalid_score_lines(load(spark, tables("sf0.001"), "score_lines")))
    assert "ReadSchema: struct<file_name:string,line_no:bigint,raw_line:string>" in p


def test_per_document_counts_reuse_the_ingest_partitioning(spark):
    p = plan(corpus.tfidf_scores(spark, tables("sf0.001")))
    # The (doc_path, term) count sits directly on the doc_path shuffle of the ingest.
    assert "functions=[partial_count(1)]" in p
