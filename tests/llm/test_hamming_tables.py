"""Embedding links against all cosines."""

import numpy as np
import pytest

from quire.llm import hamming_tables as op


def plain(rows, least):
    usable = {}
    for i, v, label in rows:
        if v is not None and label is not None and None not in v and np.isfinite(v).all() and np.any(v):
            usable[i] = (np.array(v, float) / np.linalg.norm(np.array(v, float)), label)
    links = {i: set() for i, _, _ in rows}
    for i, (v, a) in usable.items():
        links[i] = {j for j, (w, b) in usable.items() if j != i and a == b and len(v) == len(w) and v @ w >= least}
    return links


def component(links, i):
    seen, todo = {i}, [i]
    while todo:
        for j in links[todo.pop()] - seen:
            seen.add(j)
            todo.append(j)
    return min(seen)


def made_up(near):
    r = np.random.default_rng(4)
    rows = [(0, None, 1), (1, [0.0] * 64, 1), (2, [float("nan")] * 64, 1), (3, [None] + [1.0] * 63, 1), (4, [1.0] * 64, None), (5, [1.0, 2.0], 1), (6, [1.0, 2.0], 1), (7, [], 1)]
    for _ in range(40):
        base = r.normal(size=64)
        for _ in range(r.integers(1, 30)):
            v = base + near * r.normal(size=64)
            rows += [(len(rows) + k, v.astype(np.float32).tolist(), int(r.integers(2))) for k in range(r.integers(1, 3))]
    return rows


@pytest.mark.parametrize("block", [1024, 16])
def test_same_links_as_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(op, "BLOCK", block)
    rows = made_up(0.15)
    links = plain(rows, 0.93)
    docs = spark.createDataFrame([(*x, "extra") for x in rows], "vec_id long, embedding array<float>, label int, keys string")
    got = {x.vec_id: x for x in op.embedding_links(docs, 0.93).collect()}
    assert {i: x.n_links for i, x in got.items()} == {i: len(v) for i, v in links.items()}
    assert {i: x.component_id for i, x in got.items()} == {i: component(links, i) for i in links}
    assert all(x.kept == (x.component_id == i) for i, x in got.items())


def test_recall_at_the_threshold(spark):
    rows = made_up(0.27)  # cosines on both sides of 0.93
    links = plain(rows, 0.93)
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {x.vec_id: x.n_links for x in op.embedding_links(docs, 0.93).collect()}
    assert all(got[i] <= len(v) for i, v in links.items())
    assert sum(got.values()) >= 0.9 * sum(map(len, links.values())) > 0


def test_longer_vectors_outside_the_sample(spark, monkeypatch):
    monkeypatch.setattr(op, "SAMPLE", 10)
    r = np.random.default_rng(9)
    rows = [(i, r.normal(size=8).tolist(), 1) for i in range(400)]
    long = r.normal(size=80)
    rows += [(400 + i, (long * (i + 1)).tolist(), 1) for i in range(40)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {x.vec_id: (x.n_links, x.component_id) for x in op.embedding_links(docs, 0.999).collect()}
    assert {got[i] for i in range(400, 440)} == {(39, 400)}


def test_no_vectors(spark):
    assert op.embedding_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 0.93).collect() == []
