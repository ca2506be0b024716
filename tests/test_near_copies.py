"""Near-copy groups with several copies of a text, and long chains of links."""

import random

import pytest
from quire.operators.components import connected_components


def _word(r):
    return "".join(r.choice("abcdefghijklmnop") for _ in range(7))


def test_components_of_a_long_chain_a_star_and_a_self_link(spark):
    order = list(range(130))
    random.Random(1).shuffle(order)
    edges = list(zip(order, order[1:])) + [(1000, 1000 + i) for i in range(1, 300)] + [(2000, 2000), (None, 3)]
    got = {x.node: x.component for x in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 0 for i in range(130)} | {1000 + i: 1000 for i in range(300)} | {2000: 2000}
    assert got == want


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
