"""Sparse logistic models over hashed words, trained follow-the-regularised-leader.

A feature is the 32-bit hash of a word or of a word pair.  Training needs only
a bounded sample of labelled texts; a model is two short arrays, as the L1
penalty leaves most weights at zero, and scoring a text is a sparse dot product.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from stridelake.llm.common import map_texts, store

MOST_BYTES = 256 << 20  # of training features that the driver takes


class WordCodes(dict):
    """Memo from a white-space separated word to the hashes of its tokens, as bytes."""

    def __init__(self, tokens: Callable[[str], list[str]], limit: int = 500_000):
        super().__init__()
        self.tokens = tokens
        self.limit = limit

    def __missing__(self, word: str) -> bytes:
        self[word] = codes = b"".join([zlib.crc32(t.encode()).to_bytes(4, "little") for t in self.tokens(word)])
        return codes

    def of(self, text: str) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), "<u4")


class SparseModel(NamedTuple):
    """Weights of the features (sorted) that have one, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray, values: np.ndarray) -> float:
        """Probability of label 1."""
        total = self.bias
        if len(self.features):
            at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
            total += float(self.weights[at] @ (values * (self.features[at] == features)))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], l1: float = 1.0, l2: float = 1.0,
          alpha: float = 0.3, epochs: int = 4, twins: list[tuple[np.ndarray, np.ndarray] | None] | None = None,
          twin_weight: float = 0.0) -> SparseModel:
    """Fit a model to (features, values) rows, one FTRL-proximal update a row and epoch.

    ``twins`` holds for some rows a variant that should score the same; the
    squared difference of both log-odds, times ``twin_weight``, is added to the
    loss.  Without rows the model scores 0.5 everywhere.
    """
    known = np.unique(np.concatenate([np.zeros(0, "<u4"), *(f for f, _ in rows), *(t[0] for t in twins or () if t)]))
    places = [np.searchsorted(known, f) for f, _ in rows]
    twin_places = [np.searchsorted(known, t[0]) if t else None for t in twins or [None] * len(rows)]
    z, n = np.zeros(len(known) + 1), np.zeros(len(known) + 1)  # the last is the bias, which has no penalty
    penalty = np.append(np.full(len(known), l1), 0.0)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / alpha + l2)

    def update(at: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> None:
        grown = n[at] + gradient ** 2
        z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * weight
        n[at] = grown

    order = np.random.default_rng(17)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = np.append(places[i], len(known)), np.append(rows[i][1], 1.0)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[i]
            update(at, error * x, w)
            if twin_places[i] is not None:
                gap = weights(places[i]) @ rows[i][1] - weights(twin_places[i]) @ twins[i][1]
                # Only what the twin lacks moves; its own words answer for themselves.
                moved = ~np.isin(places[i], twin_places[i])
                at = places[i][moved]
                update(at, 2 * twin_weight * gap * rows[i][1][moved], weights(at))
    final = weights(np.arange(len(known) + 1))
    used = np.flatnonzero(final[:-1])
    return SparseModel(known[used], final[:-1][used], float(final[-1]))


def collect_features(rows: DataFrame, most_bytes: int = MOST_BYTES) -> list[Row]:
    """Training rows (doc_id, label and binary columns), in order of doc_id, with at most ``most_bytes`` in all.

    Beyond that, documents are left out by the hash of their id.
    """
    stored = store(rows, "training-features")
    size = sum((F.coalesce(F.length(f.name), F.lit(0)) for f in rows.schema if f.dataType.typeName() == "binary"), F.lit(0))
    # A row a document of the sample, whose size is bounded.
    sizes = stored.groupBy("doc_id").agg(F.sum(size).alias("size"))
    total = F.sum("size").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    kept = sizes.withColumn("total", total).where(F.col("total") <= most_bytes)
    return sorted(stored.join(kept, "doc_id", "left_semi").collect(), key=lambda row: [(v is not None, v) for v in row])


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept out of training: a fifth of them, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` documents open for training with a 0/1 label, as doc_id, text and label.

    The choice is by hash of the id, so it is the same in every run.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & ~held_out()).select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def scored(docs: DataFrame, score: Callable[[list[str]], list[float]], threshold: float) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 from ``threshold`` on)."""
    out = map_texts(docs, "score double", lambda texts: (score(texts),))
    return out.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
