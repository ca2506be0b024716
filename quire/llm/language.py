"""Language identification with n-gram filters that answer for all languages at once.

A filter is a table of bit rows, one bit for each language. An n-gram sets its
languages' bits in the rows its hashes name; looking it up takes the bits that
all those rows share, as in a Bloom filter for each language, read side by
side. Of a text's n-grams the hits are counted for each language, corrected for
the share of n-grams that a filter of that density admits by chance, and the
language with the most decides.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.buffers import column_batch, distinct, lower_ascii, ranges, text_slices, words

SAMPLE_DOCS = 2000  # labelled documents a language is learned from, about
SIZES = (2, 3, 4)  # bytes in an n-gram, word ends included
SLOTS = 1 << 18
HASHES = 2
FEWEST = 3  # an n-gram met less often in the sample says nothing
TYPICAL = 0.5  # a language has the n-grams at least this share as frequent in it as in any other

WORD = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])  # in lower-cased text


class Filters(NamedTuple):
    languages: list[str]
    rows: np.ndarray  # SLOTS x bytes: a bit for each language
    chance: np.ndarray  # share of unknown n-grams that each language's filter admits


def hashed_grams(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): a 64-bit hash of every n-gram of each word between two blanks."""
    data = np.frombuffer(b"".join(b" " + v + b" " for v in values), np.uint8).astype(np.uint64)
    sizes = np.fromiter((len(v) + 2 for v in values), np.int64, len(values))
    starts = np.cumsum(sizes) - sizes
    counts = np.stack([np.maximum(sizes - n + 1, 0) for n in SIZES], 1)
    first = np.concatenate([[0], np.cumsum(counts.sum(1))])
    out = np.zeros(int(first[-1]), np.uint64)
    for i, n in enumerate(SIZES):
        at = ranges(starts, counts[:, i])
        gram = np.full(len(at), n, np.uint64)
        for k in range(n):
            gram = gram << np.uint64(8) | data[at + k]
        gram *= np.uint64(0x9E3779B97F4A7C15)
        out[ranges(first[:-1] + counts[:, :i].sum(1), counts[:, i])] = gram ^ gram >> np.uint64(32)
    return out, first


def gram_slots(hashes: np.ndarray) -> list[np.ndarray]:
    """The rows that each n-gram's hashes name."""
    return [(hashes >> np.uint64(20 * k) & np.uint64(SLOTS - 1)).astype(np.int64) for k in range(HASHES)]


def word_codes(text: np.ndarray, offsets: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """(distinct words, codes, first) of the texts in lower case."""
    text = lower_ascii(text)
    starts, ends, first = words(text, offsets, WORD)
    return *distinct(text, starts, ends), first


def fit(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Filters:
    """Learn filters from `docs` (doc_id, text, lang); rows without text or lang are left out.

    About sample_docs documents of each language are read, chosen by a hash of
    doc_id; that bounds what reaches the driver.
    """
    labelled = docs.select(F.col("doc_id").cast("string").alias("id"), F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return Filters([], np.zeros((SLOTS, 1), np.uint8), np.zeros(0))
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_docs / totals[k]))]), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).select("text", "lang")

    def count(batches):
        from collections import Counter

        found: dict[str, Counter] = {}
        for rows, text, offsets in text_slices(batches):
            values, codes, first = word_codes(text, offsets)
            lang = np.array(rows.column(1).to_pylist(), object)
            of = np.repeat(lang, np.diff(first)) if len(lang) else lang
            hashes, grams = hashed_grams(values)
            for name in set(lang):
                n = np.bincount(codes[of == name], minlength=len(values))
                own, at = np.unique(hashes, return_inverse=True)
                sums = np.bincount(at, np.repeat(n, np.diff(grams)), len(own))
                kept = sums > 0
                found.setdefault(name, Counter()).update(dict(zip(own[kept].tolist(), sums[kept].tolist())))
        for name, grams in found.items():
            yield column_batch(lang=[name] * len(grams), gram=np.fromiter(grams, np.uint64, len(grams)).view(np.int64), n=np.fromiter(grams.values(), float, len(grams)))

    counts = sample.mapInArrow(count, "lang string, gram long, n double").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.where(F.col("n") >= FEWEST).toPandas()
    number = counts["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy(np.int64)
    share_in = counts["n"].to_numpy() / np.maximum(np.bincount(number, counts["n"], len(languages)), 1)[number]
    grams, at = np.unique(counts["gram"].to_numpy(np.int64), return_inverse=True)
    most = np.zeros(len(grams))
    np.maximum.at(most, at, share_in)
    typical = share_in >= TYPICAL * most[at]
    bits = np.zeros((SLOTS, len(languages)), bool)
    for slot in gram_slots(counts["gram"].to_numpy(np.int64)[typical].view(np.uint64)):
        bits[slot, number[typical]] = True
    return Filters(languages, np.packbits(bits, axis=1, bitorder="little"), bits.mean(0) ** HASHES)


def hits(filters: Filters, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word the number of its n-grams that each language has."""
    found = np.bitwise_and.reduce([filters.rows[s] for s in gram_slots(hashes)])
    bits = np.unpackbits(found, axis=1, bitorder="little")[:, : len(filters.languages)]
    return np.add.reduceat(bits, first[:-1], axis=0, dtype=np.int64) if len(first) > 1 else np.zeros((0, len(filters.languages)), np.int64)


def lettered(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts hold a letter."""
    letters = np.concatenate([[0], np.cumsum(WORD[lower_ascii(text)] & (text < 128))])
    found = np.diff(letters[offsets]) > 0
    # Bytes beyond ASCII need not be letters: look again at texts without an ASCII one.
    for d in np.flatnonzero(~found):
        found[d] = any(map(str.isalpha, text[offsets[d] : offsets[d + 1]].tobytes().decode()))
    return found


def judge(filters: Filters, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the language, score) of each text; the number after the last language stands for none."""
    n, none = len(offsets) - 1, len(filters.languages)
    score = np.zeros((n, none + 1))
    values, codes, first = word_codes(text, offsets)
    if len(codes) and none:
        hashes, grams = hashed_grams(values)
        table = np.concatenate([hits(filters, hashes, grams), np.diff(grams)[:, None]], 1)
        full = np.flatnonzero(np.diff(first))
        for k in range(none + 1):
            score[full, k] = np.add.reduceat(table[codes, k], first[full])
        score[:, :-1] = (score[:, :-1] / np.maximum(score[:, -1:], 1) - filters.chance) / (1 - filters.chance)
    score[:, -1] = -1
    best = score.argmax(1)
    best[~lettered(text, offsets)] = none
    return best, np.clip(score[np.arange(n), best], 0, 1)


def predict(docs: DataFrame, filters: Filters) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of `docs`, from its text alone.

    The score is the share of the text's n-grams that the language has beyond
    chance. Texts that are null or hold no letter are `und` with score 0, as are
    all texts when nothing was learned. Of equal languages the first by name
    wins. Rows that repeat come back each for itself.
    """

    def run(batches):
        names = np.array([*filters.languages, "und"], object)
        for rows, text, offsets in text_slices(batches):
            best, score = judge(filters, text, offsets)
            yield column_batch(doc_id=rows.column(0), lang_pred=pa.array(names[best].tolist(), pa.string()), score=score)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, filters: Filters) -> DataFrame:
    """The rows of `docs`, with all their columns, whose string column text is in some language.

    When no language was learned, these are all texts that hold a letter.
    """

    def run(batches):
        for rows, text, offsets in text_slices(batches):
            known = judge(filters, text, offsets)[0] < len(filters.languages) if filters.languages else lettered(text, offsets)
            yield rows.filter(pa.array(known))

    return docs.mapInArrow(run, docs.schema)
