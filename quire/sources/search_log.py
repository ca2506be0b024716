"""The search request log: deduplication and the search form's validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import clean_query, query_rejection, utc_date

LOG_COLUMNS = ["request_id", "received_at", "logged_at", "client_id", "query", "elapsed_ms"]


def dedupe_search_log(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest-logged row, values unaltered.

    Lines logged at the same earliest instant are told apart deterministically:
    one that recorded a query beats one that did not, then the smaller query,
    then the earlier received_at and client, then a measured latency
    over none, then the smaller latency. min_by is combined per
    task before the shuffle, so a request logged many times ships one row per
    task.
    """
    row = F.struct(*[F.col(c) for c in LOG_COLUMNS if c != "request_id"])
    order = F.struct(
        "logged_at", F.col("query").isNull(), "query", "received_at", "client_id",
        F.col("elapsed_ms").isNull(), "elapsed_ms",
    )
    return requests.groupBy("request_id").agg(F.min_by(row, order).alias("r")).select("request_id", "r.*")


def with_clean_query(requests: DataFrame) -> DataFrame:
    """Adds day (UTC date of received_at), clean (valid query or null) and reason."""
    return requests.select(
        "*",
        utc_date("received_at").alias("day"),
        clean_query("query").alias("clean"),
        query_rejection("query").alias("reason"),
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Deduplicated requests whose query the search form rejects, with the reason."""
    return with_clean_query(dedupe_search_log(requests)).where(F.col("reason").isNotNull()).select(
        *LOG_COLUMNS, "reason"
    )


def invalid_queries_report(requests: DataFrame) -> DataFrame:
    """reason, n_requests for rejected requests."""
    return rejected_requests(requests).groupBy("reason").agg(F.count("*").alias("n_requests"))
