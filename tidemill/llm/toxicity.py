"""Toxicity: logistic regression by FTRL-proximal over hashed word n-grams and skip-grams.

Each coordinate has its own learning rate, and L1 regularisation leaves few weights other than
zero, so the model is small enough to send to every executor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.words import alnum_words

BITS = 20
STEM_BYTES = 6
# Rows to learn from at most; chosen by a hash of the id, so that the same rows are taken again.
MAX_EXAMPLES = 12000


class Weights(NamedTuple):
    buckets: np.ndarray  # sorted, of the weights other than zero
    values: np.ndarray
    bias: float


class Rates(NamedTuple):
    """Learning rate (alpha, beta), L1, L2, passes, and texts that must share a feature."""
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0
    epochs: int = 12
    min_texts: int = 3


def features(text: str | None) -> np.ndarray:
    """Distinct buckets of a text's words, pairs of neighbours, and pairs with one word between.

    Word beginnings count too, once more when they come twice and when they come three times:
    inflected and compound forms of a word then learn together.
    """
    words = alnum_words(text)
    one = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)
    pairs = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
    skips = one[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + one[2:]
    stems, times = np.unique(
        np.fromiter((crc32(w[:STEM_BYTES]) for w in words if len(w) >= STEM_BYTES), np.uint64),
        return_counts=True)
    again = [(stems[times >= k] + np.uint64(k << 33)) for k in (1, 2, 3)]
    mixed = np.concatenate([one, pairs, skips, *again]) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed >> np.uint64(64 - BITS))


def sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-35.0, min(35.0, x))))


def train(examples: list[tuple[np.ndarray, int]], rates: Rates = Rates()) -> Weights:
    """FTRL-proximal over (features, label) examples, in the order given."""
    size = 1 << BITS
    seen = np.zeros(size, np.int32)
    for x, _ in examples:
        seen[x] += 1
    examples = [(x[seen[x] >= rates.min_texts], y) for x, y in examples]
    z, n = np.zeros(size), np.zeros(size)
    bias_z = bias_n = 0.0

    def weights(z, n):
        raw = -(z - np.sign(z) * rates.l1) / ((rates.beta + np.sqrt(n)) / rates.alpha + rates.l2)
        return np.where(np.abs(z) <= rates.l1, 0.0, raw)

    def bias() -> float:
        return -bias_z / ((rates.beta + math.sqrt(bias_n)) / rates.alpha)

    for _ in range(rates.epochs):
        for x, y in examples:
            zx, nx = z[x], n[x]
            w = weights(zx, nx)
            b = bias()
            g = sigmoid(w.sum() + b) - y
            z[x] = zx + g - (np.sqrt(nx + g * g) - np.sqrt(nx)) / rates.alpha * w
            n[x] = nx + g * g
            bias_z += g - (math.sqrt(bias_n + g * g) - math.sqrt(bias_n)) / rates.alpha * b
            bias_n += g * g
    w = weights(z, n)
    kept = np.flatnonzero(w)
    return Weights(kept.astype(np.uint64), w[kept], bias())


def score(text: str | None, model: Weights) -> float:
    """Probability that a text is toxic; a text without words gets that of the bias alone."""
    if not len(model.buckets):
        return sigmoid(model.bias)
    x = features(text)
    at = np.minimum(np.searchsorted(model.buckets, x), len(model.buckets) - 1)
    return sigmoid(float(model.values[at[model.buckets[at] == x]].sum()) + model.bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rates: Rates = Rates(),
                 max_examples: int = MAX_EXAMPLES, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> Weights:
    """Learn from texts with a label of 0 or 1, at most ``max_examples`` of them.

    Rows with a null id or label are left out. One task trains on the hashed features; only the
    weights reach the driver. Without any labelled text every score is one half.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "label").limit(max_examples))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(crc32(str(i).encode()), i, y, features(t).astype(np.uint32))
                for b in batches for i, t, y in zip(b["id"], b["text"], b["label"])]
        rows.sort(key=lambda r: r[:3])
        model = train([(x, y) for _, _, y, x in rows], rates)
        yield pd.DataFrame({"buckets": [model.buckets.astype(np.int64)],
                            "weights": [model.values], "bias": [model.bias]})

    found = (texts.join(F.broadcast(chosen), "id").repartition(1)
             .mapInPandas(learn, "buckets array<long>, weights array<double>, bias double")
             .first())
    if found is None:
        return Weights(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    return Weights(np.array(found["buckets"], np.uint64), np.array(found["weights"]),
                   found["bias"])


def toxicity(text: Column, model: Weights) -> Column:
    """Score from 0 to 1 of each text; null counts as empty."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([score(t, model) for t in texts], dtype="float64")

    return scored(text)
