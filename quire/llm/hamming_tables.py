"""Near-duplicate embeddings: learned binary codes, Hamming tables, exact reranking.

Iterative quantisation turns the principal axes of a sample so that the signs
of the turned coordinates lose least of the vectors. Several such turns give
several codes, each cut into short keys; a table for each key puts vectors with
equal keys in one bucket. Vectors that share a bucket are compared by their
cosine in double precision. Equal vectors are one entry, and large buckets are
cut into blocks that are compared two by two in different tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.buffers import column_batch
from quire.llm.fingerprints import spanning
from quire.operators.components import connected_components
from quire.session import checkpoint_dir

SAMPLE = 10_000  # vectors the turns are learned from, about
TURNS = 4
KEYS = 4  # tables for each turn
KEY_BITS = 14
STEPS = 30
BLOCK = 1024  # entries of a bucket compared in one piece


class Codes(NamedTuple):
    mean: np.ndarray
    turns: list[np.ndarray]  # each turns a centred vector to KEYS * KEY_BITS coordinates


def learn_codes(sample: np.ndarray, turns: int = TURNS, seed: int = 7) -> Codes:
    """Fit the turns to unit vectors (rows); with fewer dimensions than bits, random mixtures fill up."""
    width, bits = sample.shape[1], KEYS * KEY_BITS
    mean = sample.mean(0) if len(sample) else np.zeros(width)
    centred, r = sample - mean, np.random.default_rng(seed)
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :bits]
    if width < bits:
        axes = np.concatenate([axes, r.normal(size=(width, bits - width)) / np.sqrt(width)], 1)
    found = []
    for _ in range(turns):
        turn = np.linalg.qr(r.normal(size=(bits, bits)))[0]
        projected = centred @ axes
        for _ in range(STEPS if len(sample) else 0):
            u, _, v = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
            turn = (u @ v).T
        found.append(axes @ turn)
    return Codes(mean, found)


def table_keys(vectors: np.ndarray, codes: Codes) -> np.ndarray:
    """A key for each vector (row) and table (column)."""
    place = 1 << np.arange(KEY_BITS)
    signs = [((vectors - codes.mean) @ t > 0).reshape(len(vectors), KEYS, KEY_BITS) @ place for t in codes.turns]
    return np.concatenate(signs, 1).astype(np.int32)


def unit_vectors(column: pa.Array, width: int | None = None) -> np.ndarray:
    """A list column as rows of length 1 in double precision, padded with zeros to `width`."""
    sizes = np.diff(column.offsets.to_numpy())
    width = width or int(sizes.max(initial=1))
    out = np.zeros((len(column), width))
    inside = np.arange(width) < sizes[:, None]
    out[inside] = np.asarray(column.flatten().to_numpy(zero_copy_only=False), float)
    out /= np.abs(out).max(1, keepdims=True, initial=1e-300)  # squares stay finite
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """label, embedding, entry (smallest vec_id) and copies of the comparable vectors."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("entry"), F.count("*").alias("copies"))


def in_buckets(entries: DataFrame, codes: Codes) -> DataFrame:
    """Every entry once for each table and pair of blocks it is compared in."""
    width = len(codes.mean)

    def keyed(batches):
        for batch in batches:
            keys = table_keys(unit_vectors(batch.column("embedding"), width)[:, :width], codes)
            yield batch.append_column("keys", pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), keys.shape[1]).cast(pa.list_(pa.int32())))

    schema = "label string, embedding array<double>, entry long, copies long, keys array<int>"
    rows = entries.select(F.col("label").cast("string"), F.col("embedding").cast("array<double>"), "entry", "copies").mapInArrow(keyed, schema)
    rows = rows.select("*", F.size("embedding").alias("width"), F.posexplode("keys").alias("table", "key"))
    bucket = ["label", "width", "table", "key"]
    large = rows.groupBy(*bucket).count().where(F.col("count") > BLOCK)
    rows = rows.join(large, bucket, "left").withColumn("blocks", F.ceil(F.coalesce("count", F.lit(1)) / BLOCK).cast("int"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("entry"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.select(*bucket, "block", "entry", "copies", "embedding", "keys", other.alias("other"))
    return rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")


def compare(vectors: np.ndarray, copies: np.ndarray, entries: np.ndarray, keys: np.ndarray, blocks: np.ndarray, table: int, cross: bool, least: float):
    """(entry, links, tied) for the linked entries of one bucket piece.

    A pair counts in the first table that brings it together; `tied` connects
    the entries that are linked here.
    """
    a, b = np.nonzero(np.triu(vectors @ vectors.T >= least, 1))
    if cross:
        ok = blocks[a] != blocks[b]
        a, b = a[ok], b[ok]
    new = ~(keys[a, :table] == keys[b, :table]).any(1)
    links = np.bincount(a[new], copies[b[new]], len(entries)) + np.bincount(b[new], copies[a[new]], len(entries))
    tied = np.arange(len(entries))
    roots = spanning(np.stack([a, b], 1))
    tied[roots[:, 1]] = roots[:, 0]
    own = np.flatnonzero((links > 0) | (tied != np.arange(len(entries))))
    return np.stack([entries[own], links[own].astype(np.int64), entries[tied[own]]], 1)


def linked_entries(rows: DataFrame, least: float) -> DataFrame:
    """entry, links and tied of all bucket pieces, still one row for each piece."""
    piece = ["label", "width", "table", "key", "low", "high"]

    def run(batches):
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            starts = piece_starts(rows)
            rest = rows.slice(starts[-1]) if len(starts) else rows  # a piece may go on in the next batch
            yield from links_of(rows, starts)
        if rest is not None:
            yield from links_of(rest, np.array([0, len(rest)]))

    def piece_starts(rows):
        change = np.zeros(len(rows), bool)
        change[:1] = True
        for name in piece:
            values = rows.column(name).combine_chunks()
            values = values.dictionary_encode().indices if name == "label" else values
            change[1:] |= np.diff(values.to_numpy()) != 0
        return np.flatnonzero(change)

    def links_of(rows, starts):
        rows = rows.combine_chunks()
        column = lambda n: rows.column(n).chunk(0) if rows.column(n).num_chunks else rows.column(n).combine_chunks()
        table, low, high = (column(n).to_numpy() for n in ("table", "low", "high"))
        entries, copies, blocks = (column(n).to_numpy() for n in ("entry", "copies", "block"))
        keys = column("keys").flatten().to_numpy().reshape(len(rows), -1) if len(rows) else None
        found = [np.zeros((0, 3), np.int64)]
        for s, e in zip(starts[:-1], starts[1:]):
            if e - s > 1:
                own = slice(int(s), int(e))
                vectors = unit_vectors(column("embedding").slice(int(s), int(e - s)))
                found.append(compare(vectors, copies[own], entries[own], keys[own], blocks[own], int(table[s]), low[s] != high[s], least))
        links = np.concatenate(found)
        yield column_batch(entry=links[:, 0], links=links[:, 1], tied=links[:, 2])

    return rows.repartition(*piece).sortWithinPartitions(*piece).mapInArrow(run, "entry long, links long, tied long")


def embedding_links(vectors: DataFrame, least: float) -> DataFrame:
    """n_links, component_id and kept of every row of `vectors` (vec_id, embedding, label).

    Vectors link when their labels are equal and not null, their lengths are
    equal and their cosine is at least `least`. n_links counts the other vectors
    linked directly; component_id is the smallest vec_id reached, and rows that
    bear it are kept. Vectors that are null, empty or zero or hold null or
    non-finite components link with nothing. Pairs that share no key in any
    table are missed: see the recall test.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    vectors = vectors.select("vec_id", "embedding", "label")
    entries = distinct_vectors(vectors).checkpoint()
    # Every length has the same share of the sample, and the codes are as wide as the longest vector of all.
    lengths = entries.groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("n")).checkpoint()
    several, width = lengths.agg(F.count("*"), F.max("width")).first()
    share = F.lit(SAMPLE / max(several, 1)) / F.col("n") * (1 << 20)
    chosen = entries.join(F.broadcast(lengths), F.size("embedding") == F.col("width")).where(F.pmod(F.xxhash64("entry"), F.lit(1 << 20)) < share)
    sample = chosen.select(F.col("embedding").cast("array<double>")).toArrow().column(0).combine_chunks()
    codes = learn_codes(unit_vectors(sample, width))
    pieces = linked_entries(in_buckets(entries, codes), least)
    pieces = pieces.groupBy("entry", "tied").agg(F.sum("links").alias("links")).checkpoint()
    components = connected_components(pieces.select(F.col("entry").alias("a"), F.col("tied").alias("b")))
    links = pieces.groupBy("entry").agg(F.sum("links").alias("links"))
    found = entries.join(links, "entry", "left").join(components.withColumnRenamed("node", "entry"), "entry", "left")
    found = found.select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "entry").alias("component_id")
    )
    out = vectors.join(found, ["label", "embedding"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
