"""Connected components of a link table, for grouping near copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component: the smallest node each node of `edges` (a, b) reaches.

    Alternates two contractions until the links stop changing: every node hands
    its larger neighbours to its smallest one, then its smaller neighbours to
    the smallest of those. Each pass keeps all groups connected and at least
    halves long chains, so the passes grow with the logarithm of the longest
    chain. Links end as stars around each group's smallest node. Self-links
    keep a node in the result; null ends are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b").dropna()
    links = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    state = _fingerprint(links)
    while state[0]:
        links = _hand_smaller(_hand_larger(links)).checkpoint()
        before, state = state, _fingerprint(links)
        if state == before:
            break
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node"))
    roots = nodes.select("node", F.col("node").alias("component"))
    return stars.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and an order-free checksum of them."""
    h = F.xxhash64("u", "v")
    return tuple(links.agg(F.count("*"), F.sum(h.bitwiseAND(0xFFFFFFFF)), F.bit_xor(h)).first())


def _hand_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _hand_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of those."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
