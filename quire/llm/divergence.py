"""How far the sources of a language differ in their use of words.

Word counts come from a single pass over the texts. Each task indexes as many
documents as fit its memory at once, and hands the block on as runs in term
order, one for each hash shard. A shard merges its runs with a heap, which
gives every term's totals. Sources are then compared in pairs. Most terms are
missing from most sources, so a pair starts from what it would be if both had
none of the terms, and the terms found add corrections.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.buffers import column_batch, distinct, lower_ascii, text_slices, words
from quire.session import materialize

BLOCK_BYTES = 16 << 20  # text that is indexed at once in a task
UNIT = 1_000_000_000  # shares are whole numbers of billionths

# Letters and everything beyond ASCII, in lower-cased text.
TERM = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])

RUN = "shard int, langs array<string>, sources array<string>, terms array<string>, sizes array<int>, groups array<int>, n array<long>, docs array<long>"
CELL = "lang string, term string, source string, n long, n_lang long"


def _lists(values, ends: np.ndarray) -> pa.Array:
    """`values` cut into lists that end at `ends`."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values))


def block_runs(rows: pa.RecordBatch, text: np.ndarray, offsets: np.ndarray, shards: int) -> pa.RecordBatch | None:
    """The postings of a block of documents (lang, source, text): a run in term order for each hash shard."""
    text = lower_ascii(text)
    starts, ends, first = words(text, offsets, TERM)
    if not len(starts):
        return None
    values, codes = distinct(text, starts, ends)
    values = np.array([v.decode() for v in values], object)
    shard = (pd.util.hash_array(values, categorize=False) % np.uint64(shards)).astype(np.int64)
    in_order = np.array(sorted(range(len(values)), key=values.__getitem__))
    in_order = in_order[np.argsort(shard[in_order], kind="stable")]
    place = np.empty(len(values), np.int64)
    place[in_order] = np.arange(len(values))
    values, shard = values[in_order], shard[in_order]

    n_docs = len(rows)
    names = pd.MultiIndex.from_arrays([rows.column(0).to_pylist(), rows.column(1).to_pylist()])
    group, names = names.factorize()
    found, times = np.unique(place[codes] * n_docs + np.repeat(np.arange(n_docs), np.diff(first)), return_counts=True)
    posting, at = np.unique(found // n_docs * len(names) + group[found % n_docs], return_inverse=True)
    n, docs = (np.bincount(at, w).astype(np.int64) for w in (times, None))
    term, group = posting // len(names), posting % len(names)

    # Each run names only the groups it holds.
    present, run_of_term = np.unique(shard, return_inverse=True)
    run = run_of_term[term]
    named, local = np.unique(run * len(names) + group, return_inverse=True)
    name_ends, term_ends, posting_ends = (np.searchsorted(r, np.arange(len(present)), "right") for r in (named // len(names), run_of_term, run))
    langs, sources = (names.get_level_values(i).to_numpy(object)[named % len(names)] for i in (0, 1))
    local -= np.concatenate([[0], name_ends[:-1]])[run]
    return column_batch(
        shard=pa.array(present, pa.int32()), langs=_lists(langs, name_ends), sources=_lists(sources, name_ends), terms=_lists(values, term_ends),
        sizes=_lists(np.bincount(term).astype(np.int32), term_ends), groups=_lists(local.astype(np.int32), posting_ends),
        n=_lists(n, posting_ends), docs=_lists(docs, posting_ends),
    )


def merge_runs(runs: pa.Table, fewest: int) -> pa.Table:
    """The counts of a shard's terms for each language and source, where at least `fewest` documents of the language hold the term."""
    lists = {c: runs.column(c).combine_chunks() for c in runs.column_names[1:]}
    ends = {c: np.cumsum(v.value_lengths().to_numpy(zero_copy_only=False)).tolist() for c, v in lists.items()}
    flat = {c: v.flatten() for c, v in lists.items()}
    terms = flat["terms"].to_pylist()
    streams = [zip(terms[lo:hi], range(lo, hi)) for lo, hi in zip([0, *ends["terms"]], ends["terms"])]
    number, merged = [0] * len(terms), []
    for term, at in heapq.merge(*streams):
        if not merged or term != merged[-1]:
            merged.append(term)
        number[at] = len(merged) - 1

    size = np.diff([0, *ends["groups"]])
    group = flat["groups"].to_numpy() + np.repeat([0, *ends["langs"][:-1]], size)
    lang, source = flat["langs"].dictionary_encode(), flat["sources"].dictionary_encode()
    by_lang = np.repeat(np.array(number), flat["sizes"].to_numpy()) * len(lang.dictionary) + lang.indices.to_numpy()[group]
    cells, at = np.unique(by_lang * len(source.dictionary) + source.indices.to_numpy()[group], return_inverse=True)
    n, docs = (np.zeros(len(cells), np.int64) for _ in range(2))
    np.add.at(n, at, flat["n"].to_numpy())
    np.add.at(docs, at, flat["docs"].to_numpy())
    ids, at = np.unique(cells // len(source.dictionary), return_inverse=True)
    n_lang, df = (np.zeros(len(ids), np.int64) for _ in range(2))
    np.add.at(n_lang, at, n)
    np.add.at(df, at, docs)
    kept = df[at] >= fewest
    ids, cells = ids[at][kept], cells[kept]
    return pa.table({
        "lang": lang.dictionary.take(pa.array(ids % len(lang.dictionary))), "term": pa.array(merged, pa.string()).take(pa.array(ids // len(lang.dictionary))),
        "source": source.dictionary.take(pa.array(cells % len(source.dictionary))), "n": n[kept], "n_lang": n_lang[at][kept],
    })


def term_cells(docs: DataFrame, fewest: int) -> DataFrame:
    """lang, term, source, n (occurrences there) and n_lang (in the whole language) of the terms in enough documents of a language."""
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text, offsets in text_slices(batches, most=BLOCK_BYTES):
            if runs := block_runs(rows, text, offsets, shards):
                yield runs

    return docs.select("lang", "source", "text").mapInArrow(index, RUN).groupBy("shard").applyInArrow(lambda t: merge_runs(t, fewest), CELL)


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """1 + floor(UNIT * (n + 2) / (total + 2 * n_terms)), exact for any counts; null without terms."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.when(n_terms > 0, F.call_function("div", wide(n + 2) * wide(F.lit(UNIT)), wide(total + 2 * n_terms)) + 1)


def gap(p, q):
    """floor((p - q)^2 / (p + q)) of columns."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def shared_term_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over terms (lang, cells of source, p, none) of what a term adds to a pair of sources that both hold it."""
    gap = lambda p, q: (p - q) * (p - q) // (p + q)
    for batch in batches:
        cells = batch.column(1)
        size = cells.value_lengths().to_numpy(zero_copy_only=False)
        if not len(size):
            continue
        source, p, none = cells.flatten().flatten()
        source, lang = source.dictionary_encode(), batch.column(0).dictionary_encode()
        p, none, code = p.to_numpy(), none.to_numpy(), source.indices.to_numpy()
        of = np.repeat(lang.indices.to_numpy(), size)
        left = np.repeat(np.cumsum(size), size) - np.arange(len(p))  # cells from here to the end of the term
        for step in range(1, int(size.max())):
            i = np.flatnonzero(left > step)
            j = i + step
            value = gap(p[i], p[j]) - gap(p[i], none[j]) - gap(none[i], p[j]) + gap(none[i], none[j])
            pairs, at = np.unique((of[i] * len(source.dictionary) + code[i]) * len(source.dictionary) + code[j], return_inverse=True)
            sums = np.zeros(len(pairs), np.int64)
            np.add.at(sums, at, value)
            name = lambda k: source.dictionary.take(pa.array(k % len(source.dictionary)))
            yield column_batch(
                lang=lang.dictionary.take(pa.array(pairs // len(source.dictionary) ** 2)), source=name(pairs // len(source.dictionary)), item=name(pairs), value=sums
            )


def source_divergence(docs: DataFrame, fewest: int = 10, top: int = 10) -> DataFrame:
    """lang, source, part, item, value, rank: how each source of a language differs from the others, and by which terms.

    `docs` has text, lang and source; null counts as an empty string in each,
    and repeated rows count each for itself. A term is a run of letters and
    characters beyond ASCII, with A-Z in lower case; a language keeps those
    in at least `fewest` of its documents. A source uses a kept term with a
    share p of its words, smoothed by two occurrences and counted in whole
    billionths. Two shares p and q differ by floor((p - q)^2 / (p + q)).

    Part `pair` has every other source of the language and the sum over all kept
    terms. Part `term` has the `top` terms that the source uses more than the
    language as a whole, by that difference. A language without kept terms has
    pairs of value 0 and no terms; an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    cells = materialize(term_cells(docs, fewest))
    vocabulary = cells.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(vocabulary, "lang", "left").fillna(0)
    n_terms = F.col("n_terms")
    groups = materialize(groups.withColumn("none", share(F.lit(0), F.col("total"), n_terms)))

    used = cells.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), n_terms))
    others = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("none_there"))
    pairs = groups.join(others, "lang").where(F.col("source") != F.col("item"))
    without = pairs.select("lang", "source", "item", F.coalesce(n_terms * gap(F.col("none"), F.col("none_there")), F.lit(0)).alias("value"))
    # Terms with the same share differ alike from a source without them.
    alike = used.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("m"))
    change = gap(F.col("p"), F.col("none_there")) - gap(F.col("none"), F.col("none_there"))
    one_sided = alike.join(others, "lang").where(F.col("source") != F.col("item")).groupBy("lang", "source", "item").agg(F.sum(F.col("m") * change).alias("value"))
    held = used.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p", "none"))).alias("cells"))
    both = held.select("lang", "cells").mapInArrow(shared_term_corrections, "lang string, source string, item string, value long")
    turned = lambda df: df.unionByName(df.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    sums = without.unionByName(turned(one_sided)).unionByName(turned(both)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    in_lang = groups.groupBy("lang").agg(F.sum("total").alias("total_lang"))
    usual = share(F.col("n_lang"), F.col("total_lang"), n_terms)
    typical = used.join(in_lang, "lang").withColumn("q", usual).where(F.col("p") > F.col("q"))
    typical = typical.select("lang", "source", F.col("term").alias("item"), gap(F.col("p"), F.col("q")).alias("value"))
    number = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", number.alias("rank"))
    return ranked(sums, "pair").unionByName(ranked(typical, "term").where(F.col("rank") <= top))
