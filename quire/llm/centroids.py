"""k-means in whole numbers, with distance bounds that outlast many rounds.

Every vector keeps its last distance to each centroid and the round it was
taken in. Since then the centroid has moved from one place to another, however
long its way, so the distance changed by no more than the norm of that total
displacement. Bounds from it settle most vectors without a look at their
components; the others measure again exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.buffers import column_batch
from quire.session import materialize

LIMIT = 1 << 27  # components below it give squared distances that fit 64 bits, for up to 128 components
SLACK = 1e-9  # share by which rounded bounds are widened

STATE = "vec_id long, v array<int>, cluster int, distances array<double>, rounds array<int>"


def whole_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """vec_id, v: the vectors with `dims` finite components, each turned into floor(scale * x)."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT)
    whole = vectors.where(F.size("embedding") == dims).select(F.col("vec_id").cast("long"), scaled.alias("v")).where(F.forall("v", fits))
    return whole.select("vec_id", F.transform("v", lambda x: F.floor(x).cast("int")).alias("v"))


def _matrix(column: pa.Array, kind=None) -> np.ndarray:
    """A list column with lists of one length as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return np.array(values.reshape(len(column), -1), kind)


def squared(v: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole vectors to a centroid, or to one each."""
    away = v - centroid
    return np.einsum("ij,ij->i", away, away)


def assign(v: np.ndarray, cluster: np.ndarray, distances: np.ndarray, rounds: np.ndarray, history: np.ndarray) -> None:
    """Move every vector to its nearest centroid of the last round in `history`, in place; of equally near ones to the first."""
    now, k = len(history) - 1, history.shape[1]
    moved = np.sqrt(((history[now] - history).astype(float) ** 2).sum(2))[rounds, np.arange(k)]
    rows = np.arange(len(v))
    least = (distances - moved) * (1 - SLACK) - SLACK
    least[rows, cluster] = np.inf
    most = (distances + moved)[rows, cluster] * (1 + SLACK) + SLACK
    open_ = np.flatnonzero(least.min(1) <= most)
    own = squared(v[open_], history[now, cluster[open_]])
    distances[open_, cluster[open_]], rounds[open_, cluster[open_]] = np.sqrt(own), now
    again = least[open_].min(1) <= np.sqrt(own) * (1 + SLACK)
    open_, own = open_[again], own[again]
    best, at = own.copy(), cluster[open_].copy()
    for j in range(k):
        near = np.flatnonzero(least[open_, j] <= np.sqrt(own) * (1 + SLACK))
        found = squared(v[open_[near]], history[now, j])
        distances[open_[near], j], rounds[open_[near], j] = np.sqrt(found), now
        better = (found < best[near]) | (found == best[near]) & (j < at[near])
        best[near[better]], at[near[better]] = found[better], j
    cluster[open_] = at


def assigned(state: DataFrame, history: np.ndarray) -> DataFrame:
    """The vectors of `state` with their clusters and bounds as of the last round in `history`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            v, distances = _matrix(batch.column(1), np.int64), _matrix(batch.column(3), float)
            cluster, rounds = np.array(batch.column(2)), _matrix(batch.column(4), np.int32)
            assign(v, cluster, distances, rounds, history)
            yield column_batch(
                vec_id=batch.column(0), v=batch.column(1), cluster=cluster,
                distances=pa.FixedSizeListArray.from_arrays(distances.ravel(), distances.shape[1]).cast(pa.list_(pa.float64())),
                rounds=pa.FixedSizeListArray.from_arrays(rounds.ravel(), rounds.shape[1]).cast(pa.list_(pa.int32())),
            )

    return state.mapInArrow(run, STATE)


def means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; empty clusters keep their centroid."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            v, cluster = _matrix(batch.column(1), np.int64), np.array(batch.column(0))
            here = np.unique(cluster)
            sums = np.stack([v[cluster == c].sum(0) for c in here])
            yield column_batch(
                cluster=np.repeat(here, v.shape[1]), place=np.tile(np.arange(v.shape[1], dtype=np.int32), len(here)), total=sums.ravel(),
                n=np.repeat(np.bincount(cluster)[here], v.shape[1]),
            )

    sums = state.select("cluster", "v").mapInArrow(add, "cluster int, place int, total long, n long").groupBy("cluster", "place")
    out = centroids.copy()
    for r in sums.agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("n").alias("n")).collect():
        out[r.cluster, r.place] = int(Decimal(r.total)) // r.n
    return out


def centroid_clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia, centroid of every vector (vec_id, embedding).

    Components are turned into floor(scale * x), and all distances are squared,
    in whole numbers. The first centroids are the k vectors with the smallest
    SHA-256 of '<seed>:<vec_id>'. Each round assigns every vector to the nearest
    centroid, the first of equally near ones, and replaces each centroid by
    the floor of its vectors' mean; one without vectors stays. At the end
    vectors are assigned once more. Inertias sum the distances over the cluster
    and over all.

    Vectors that are null, have another length, or hold null, non-finite or
    huge components (2^27 or more when scaled) are left out. With fewer than k
    vectors there are as many clusters; an empty table gives no rows. Rows
    that repeat come back each for itself.
    """
    whole = materialize(whole_vectors(vectors, dims, scale))
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(mark.asc_nulls_last(), "v").limit(k).collect()
    history = np.array([r.v for r in first], np.int64).reshape(1, -1, dims)
    k = len(first)
    # Before the first round nothing is known: no distance is a lower bound above zero.
    state = whole.select("vec_id", "v", F.lit(0).alias("cluster"), F.array_repeat(F.lit(0.0), k).alias("distances"), F.array_repeat(F.lit(0), k).alias("rounds"))
    if k:
        state = materialize(assigned(state, history))
        for _ in range(rounds):
            history = np.concatenate([history, means(state, history[-1])[None]])
            state = materialize(assigned(state, history))
    final = history[-1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cluster = np.array(batch.column(2))
                yield column_batch(vec_id=batch.column(0), cluster=cluster, distance=squared(_matrix(batch.column(1), np.int64), final[cluster]))

    found = state.select("vec_id", "v", "cluster").mapInArrow(measure, "vec_id long, cluster int, distance long")
    spark = vectors.sparkSession
    centroids = spark.createDataFrame([(j, c.tolist()) for j, c in enumerate(final)], "cluster int, centroid array<long>")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    per_cluster = sums.join(centroids, "cluster").withColumn("inertia", sums.select(F.sum("cluster_inertia")).scalar())
    return found.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
