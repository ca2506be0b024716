"""A text quality classifier learned from good examples and unlabelled text.

No bad example is needed. Unlabelled text is a mixture of good and bad, so the
loss on bad text is the loss on all text less what its good share adds. That
share, the class prior, is estimated first. On a finite sample the difference
can fall below zero, which no loss can; it is then pushed back up instead of
down (non-negative risk).

Features describe form, not topic: how kinds of characters follow each other,
how often words repeat, and hashed words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.buffers import byte_class, column_batch, distinct, lower_ascii, text_slices, words

SAMPLE_DOCS = 4000  # good documents, and as many of all documents, that the classifier is fitted on, about
STEPS = 200
RATE = 0.03
DECAY = 1e-3

# Kinds of bytes; 0 is for letters in lower case and everything beyond ASCII.
KINDS = [b"", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r\x0b\x0c", b".", b",", b"!?", b"'\"`", b"()[]{}<>", b"|", b"-_", b":;", b"/\\", b"#$%&*+=@^~"]
KIND_OF = np.sum([i * byte_class(k) for i, k in enumerate(KINDS)], 0).astype(np.int64)
SPACE_FREE = ~byte_class(b"\x20\x09\x0a\x0b\x0c\x0d")
WORD_SLOTS = 256
N_PAIRS = len(KINDS) ** 2
N_FEATURES = N_PAIRS + WORD_SLOTS + 4


class Model(NamedTuple):
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float  # estimated share of good documents


def features(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of N_FEATURES for each text; all zero for an empty one."""
    n, size = len(offsets) - 1, np.diff(offsets)
    out = np.zeros((n, N_FEATURES), np.float32)
    if not len(text):
        return out
    kind, doc = KIND_OF[text], np.repeat(np.arange(n), size)
    pairs = doc[1:] * N_PAIRS + kind[:-1] * len(KINDS) + kind[1:]
    pairs = np.bincount(pairs[doc[1:] == doc[:-1]], minlength=n * N_PAIRS).reshape(n, N_PAIRS)
    out[:, :N_PAIRS] = np.sqrt(pairs / np.maximum(size - 1, 1)[:, None])

    starts, ends, first = words(text, offsets, SPACE_FREE)
    if not len(starts):
        return out
    values, codes = distinct(lower_ascii(text), starts, ends)
    slots = np.fromiter((hash_word(v) for v in values), np.int64, len(values))
    n_words = np.diff(first)
    doc = np.repeat(np.arange(n), n_words)
    hashed = np.bincount(doc * WORD_SLOTS + slots[codes], minlength=n * WORD_SLOTS).reshape(n, WORD_SLOTS)
    each = np.maximum(n_words, 1)
    out[:, N_PAIRS : N_PAIRS + WORD_SLOTS] = np.sqrt(hashed / each[:, None])
    again = (codes[1:] == codes[:-1]) & (doc[1:] == doc[:-1])
    kinds = np.bincount(np.unique(doc * len(values) + codes) // len(values), minlength=n)
    out[:, -4:] = np.stack([np.sqrt(np.bincount(doc[1:][again], minlength=n) / each), kinds / each, np.log1p(n_words), np.log1p(size / each)], 1)
    return out


def hash_word(word: bytes) -> int:
    from zlib import crc32

    return crc32(word) % WORD_SLOTS


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(z / 2))


def descend(gradient, n_weights: int) -> np.ndarray:
    """Weights after STEPS of Adam on gradient(weights)."""
    w, mean, spread = (np.zeros(n_weights, np.float32) for _ in range(3))
    for t in range(1, STEPS + 1):
        g = gradient(w)
        mean, spread = 0.9 * mean + 0.1 * g, 0.999 * spread + 0.001 * g * g
        w = w - np.float32(RATE) * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.999**t)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of good rows in `mixed`.

    One half of the rows trains a scorer that tells good rows from mixed ones; on
    the other half, the good rows of any score range are at most all the mixed
    ones there. The range of best scores, where bad rows are rarest, gives
    the tightest bound.
    """
    learn = lambda w: good[::2].T @ (sigmoid(good[::2] @ w) - 1) / len(good[::2]) + mixed[::2].T @ sigmoid(mixed[::2] @ w) / len(mixed[::2]) + DECAY * w
    w = descend(learn, good.shape[1])
    good, mixed = np.sort(good[1::2] @ w), np.sort(mixed[1::2] @ w)
    if not len(good) or not len(mixed):
        return 0.5
    cuts = np.quantile(good, np.linspace(0, 0.7, 36))
    share = lambda s: 1 - np.searchsorted(s, cuts) / len(s)
    return float(np.clip((share(mixed) / share(good)).min(), 0.01, 0.99))


def fit_rows(good: np.ndarray, mixed: np.ndarray) -> Model:
    """Minimise the non-negative risk over rows of features, with logistic loss."""
    center, scale = mixed.mean(0), mixed.std(0) + 1e-3
    scaled = lambda x: np.concatenate([(x - center) / scale, np.ones((len(x), 1))], 1).astype(np.float32)
    good, mixed = scaled(good), scaled(mixed)
    prior = estimate_prior(good, mixed)

    def gradient(w):
        of_good, of_mixed = good @ w, mixed @ w
        as_bad = np.logaddexp(0, of_mixed).mean() - prior * np.logaddexp(0, of_good).mean()
        slope = mixed.T @ sigmoid(of_mixed) / len(mixed) - prior * good.T @ sigmoid(of_good) / len(good)
        if as_bad < 0:
            return -slope
        return slope + prior * good.T @ (sigmoid(of_good) - 1) / len(good) + DECAY * w

    w = descend(gradient, good.shape[1])
    return Model(center, scale, w[:-1], float(w[-1]), prior)


def fit(docs: DataFrame, good: Column, sample_docs: int = SAMPLE_DOCS) -> Model | None:
    """Learn from `docs` (doc_id, text) and the condition `good`; None without a good document.

    About sample_docs good documents, and as many of all documents whatever
    their label, are read, chosen by a hash of doc_id; that bounds what
    reaches the driver.
    """
    rows = docs.select(F.col("text").cast("string"), F.coalesce(good, F.lit(False)).alias("good"), F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 20)).alias("at"))
    n, n_good = rows.agg(F.count("*"), F.count_if("good")).first()
    if not n_good:
        return None
    below = lambda total: F.col("at") < min(1.0, sample_docs / total) * (1 << 20)
    # This condition needs doc_id alone, so it is met before `docs` joins or moves any text.
    sample = rows.where(below(n_good)).select("text", (F.col("good") & below(n_good)).alias("good"), below(n).alias("mixed")).where(F.col("good") | F.col("mixed"))

    def run(batches):
        for part, text, offsets in text_slices(batches):
            x = features(text, offsets)
            yield column_batch(good=part.column(1), mixed=part.column(2), x=[r.tobytes() for r in x])

    found = sample.mapInArrow(run, "good boolean, mixed boolean, x binary").toPandas()
    x = np.frombuffer(b"".join(found["x"]), np.float32).reshape(-1, N_FEATURES)
    return fit_rows(x[found["good"].to_numpy(bool)], x[found["mixed"].to_numpy(bool)])


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id, score (0 to 1, higher for better text) of every row of `docs`, from its whole text alone.

    Null counts as an empty text, which gets a score like any other. Without
    a model every score is 0.5. Rows that repeat come back each for itself.
    """

    def run(batches):
        for rows, text, offsets in text_slices(batches):
            z = np.zeros(len(rows)) if model is None else (features(text, offsets) - model.center) / model.scale @ model.weights + model.bias
            yield column_batch(doc_id=rows.column(0), score=pa.array(sigmoid(z), pa.float64()))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
