"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = [
    "corpus_files", "search_requests", "manifest_lines", "score_lines", "ranked_lines", "stop_words",
]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(sql: str, tables_dir: str, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def diff(df, sql, tables_dir):
    cols = df.columns
    a = Counter(spark_rows(df, cols))
    b = Counter(duck_rows(sql, tables_dir, cols))
    return a - b, b - a, sum(a.values()), sum(b.values())


def assert_same(df, sql, tables_dir):
    only_spark, only_duck, na, nb = diff(df, sql, tables_dir)
    msg = f"spark rows {na}, duckdb rows {nb}; only spark {list(only_spark.items())[:3]}; only duckdb {list(only_duck.items())[:3]}"
    assert not only_spark and not only_duck, msg
