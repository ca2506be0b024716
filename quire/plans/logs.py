"""Search-log jobs over the request table and the ranked index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import logs as ops
from quire.operators import search as search_ops
from quire.operators import suggest, terms, visits
from quire.plans.corpus import documents
from quire.sources import search_log, sinks
from quire.sources.tables import load


def _requests(spark, tables_dir):
    return load(spark, tables_dir, "search_requests")


def _terms(spark, tables_dir):
    return terms.document_frequency(terms.term_counts(documents(spark, tables_dir))).select("term")


def dedupe_search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request: its earliest-logged line."""
    return search_log.dedupe_search_log(_requests(spark, tables_dir))


def invalid_queries_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """reason, n_requests for requests the search form rejects."""
    return search_log.invalid_queries_report(_requests(spark, tables_dir))


def top_queries_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most requested queries per UTC day."""
    return ops.top_queries_daily(_requests(spark, tables_dir))


def zero_result_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: requests, valid, unanswered and their share."""
    return ops.zero_result_rate_daily(_requests(spark, tables_dir), _terms(spark, tables_dir))


def search_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact daily nearest-rank latency percentiles."""
    return ops.search_latency_percentiles(_requests(spark, tables_dir))


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily latency percentiles from a bounded-error summary."""
    return ops.approx_latency_quantiles(_requests(spark, tables_dir))


def client_search_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: volume, distinct queries, unanswered, invalid, active period."""
    return ops.client_search_summary(_requests(spark, tables_dir), _terms(spark, tables_dir))


def query_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per query: requests, clients and documents answering it."""
    dfreq = terms.document_frequency(terms.term_counts(documents(spark, tables_dir)))
    return ops.query_hit_counts(_requests(spark, tables_dir), dfreq)


def query_reformulations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What clients searched next, and found, after a search that found nothing."""
    return ops.query_reformulations(_requests(spark, tables_dir), _terms(spark, tables_dir))


def approx_daily_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: exact distinct requests and estimated distinct clients."""
    return ops.approx_daily_distinct_clients(_requests(spark, tables_dir))


def query_did_you_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closest indexed term (distance 1 or 2, or 0 after lower-casing) per unanswered query."""
    docs = documents(spark, tables_dir)
    dfreq = terms.document_frequency(terms.term_counts(docs))
    unmatched = search_ops.unmatched_queries(_requests(spark, tables_dir), dfreq)
    return suggest.did_you_mean(unmatched, dfreq)


def search_log_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, queries and mean latency by day, client and outcome, at every level."""
    return ops.search_log_totals(_requests(spark, tables_dir), _terms(spark, tables_dir))


def search_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's visits, and whether they ended with an answer."""
    return visits.search_sessions(_requests(spark, tables_dir), _terms(spark, tables_dir))


def search_load_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most searches and most clients at work at once, per day."""
    return visits.search_load_daily(_requests(spark, tables_dir))


def search_time_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version of its best document that each answered search could reach when it ran."""
    files = load(spark, tables_dir, "corpus_files")
    return visits.search_time_versions(_requests(spark, tables_dir), terms.tfidf_scores(documents(spark, tables_dir)), files)


def store_search_log(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the deduplicated log and the quarantine of rejected requests."""
    reqs = _requests(spark, tables_dir)
    sinks.write_table(search_log.dedupe_search_log(reqs), f"{out_dir}/requests")
    sinks.write_table(search_log.rejected_requests(reqs), f"{out_dir}/rejected")
