"""Sessions, load, totals and versions of searches against plain Python over the whole log."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quire.operators import terms
from quire.operators.ranges import as_of
from quire.plans.corpus import build_ranked_index
from quire.sources.search_log import with_clean_query
from tests.conftest import data_root

START = dt.datetime(2026, 1, 5, 23)
MINUTES = lambda m: START + dt.timedelta(minutes=m)


def once(rows):
    """The log line that counts for each request, in the order of received_at."""
    order = lambda r: (r.logged_at, r.query is None, r.query or "", r.received_at, r.client_id, r.elapsed_ms is None, r.elapsed_ms or 0)
    best = {}
    for r in rows:
        if r.request_id not in best or order(r) < order(best[r.request_id]):
            best[r.request_id] = r
    return sorted(best.values(), key=lambda r: (r.received_at, r.request_id))


def brute_sessions(rows, indexed, minutes=30):
    clients = defaultdict(list)
    for r in rows:
        own = clients[r.client_id]
        if not own or r.received_at - own[-1][-1].received_at > dt.timedelta(minutes=minutes):
            own.append([])
        own[-1].append(r)
    return sorted(
        (c, s[0].received_at, s[-1].received_at, len(s), len({r.clean for r in s} - {None}), sum(r.clean in indexed for r in s), s[-1].clean in indexed)
        for c, own in clients.items() for s in own
    )


def brute_runs(rows, indexed, least=3):
    clients = defaultdict(lambda: [[]])
    for r in rows:
        if r.clean in indexed:
            clients[r.client_id].append([])
        else:
            clients[r.client_id][-1].append(r)
    return sorted(
        (c, s[0].request_id, s[0].received_at, s[least - 1].received_at, s[-1].received_at, len(s)) for c, own in clients.items() for s in own if len(s) >= least
    )


def brute_totals(rows, indexed):
    levels = defaultdict(list)
    for r in rows:
        outcome = "invalid" if r.clean is None else "answered" if r.clean in indexed else "unanswered"
        for day in (None, r.received_at.date()):
            for client in (None, r.client_id):
                for o in (None, outcome):
                    levels[day, client, o].append(r)
    mean = lambda v: sum(v) / len(v) if v else None
    return {
        k: (len(v), len({r.clean for r in v} - {None}), mean([r.elapsed_ms for r in v if r.elapsed_ms is not None and r.elapsed_ms == r.elapsed_ms])) for k, v in levels.items()
    }


def brute_load(rows, minutes=30):
    """The number at work after each change, cut at midnight."""
    spans = [("searches", r.received_at, r.received_at + dt.timedelta(microseconds=round(r.elapsed_ms * 1000))) for r in rows if r.elapsed_ms]
    for c in {r.client_id for r in rows}:
        merged = []
        for r in rows:
            if r.client_id == c:
                if merged and r.received_at <= merged[-1][1]:
                    merged[-1][1] = r.received_at + dt.timedelta(minutes=minutes)
                else:
                    merged.append([r.received_at, r.received_at + dt.timedelta(minutes=minutes)])
        spans += [("clients", a, b) for a, b in merged]
    cut = defaultdict(list)
    for kind, a, b in spans:
        while a < b:
            midnight = dt.datetime.combine(a.date(), dt.time()) + dt.timedelta(days=1)
            cut[a.date(), kind].append((a, min(b, midnight)))
            a = min(b, midnight)
    out = {}
    for key, own in cut.items():
        changes, n, peak = sorted([(a, 1) for a, _ in own] + [(b, -1) for _, b in own]), 0, (0, None)
        for i, (at, by) in enumerate(changes):
            n += by
            if (i + 1 == len(changes) or changes[i + 1][0] != at) and n > peak[0]:
                peak = (n, at)
        out[key] = (*peak, round(sum((b - a).total_seconds() for a, b in own) / 86400, 9))
    return out


def brute_versions(rows, best, files):
    out, history = [], defaultdict(list)
    for f in files:
        history[f.doc_path].append((f.arrived_at, (f.modified_at, f.arrived_at, f.batch_id)))
    for r in rows:
        if r.clean in best:
            versions = history[best[r.clean]]
            there = [v for at, v in versions if at <= r.received_at]
            now = max(there) if there else None
            status = "missing" if not there else "latest" if now == max(v for _, v in versions) else "outdated"
            out.append((r.request_id, r.clean, r.received_at, best[r.clean], now and now[0], status))
    return sorted(out)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, request):
    d = os.path.join(data_root(), request.param)
    rows = with_clean_query(spark.read.parquet(f"{d}/search_requests.parquet")).collect()
    best = {r.term: r.doc_path for r in build_ranked_index(spark, d).where(F.col("rank") == 1).collect()}
    return d, once(rows), best


# Requests made up for the tests: (request_id, minute received, client, query, latency).
LOG = [(1, 0, "a", "cat", 1.0), (2, 30, "a", "zz", None), (3, 60.00001, "a", "zz", 60_000.0), (4, 60.00001, "a", None, -1.0), (5, 61, "a", "cat", float("nan")),
       (6, 50, "b", "zz", float("inf")), (6, 50, "b", "zz", 5.0), (7, 70, "b", "yy", 1.2e6), (8, 75, "b", " ", 0.0), (9, 75, "b", "xx", 600_000.0), (10, 500, "b", "cat", 1.0)]


def test_as_of_over_ranges(spark):
    rows = spark.createDataFrame([("k", i) for i in range(200)] + [("other", 5)], "k string, at int")
    events = spark.createDataFrame([("k", 10, 7), ("k", 50, 3), ("k", 120, 9), ("k", 120, 8)], "k string, at int, v int")
    found = {(r.k, r.at): r.v for r in as_of(rows, events, ["k"], "at", "v").collect()}
    assert found == {("k", i): None if i < 10 else 7 if i < 120 else 9 for i in range(200)} | {("other", 5): None}
