"""A quality classifier: hashed word n-gram logistic regression."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from stridelake.llm.common import documents, map_texts, worker_state
from stridelake.llm.hashed_model import SparseModel, WordCodes, collect_features, labelled_sample, scored, train
from stridelake.sources.tables import read_table

TRAINING_ROWS = 4000
KEEP_FROM = 0.3  # score from which a document is predicted to be good
TOKENS = re.compile(r"\w+|[^\w\s]+")
AGAIN = np.uint32(1)  # the pair feature of a token that repeats the one before


def tokens(word: str) -> list[str]:
    """A word without case, its marks apart, and a sign for capitals."""
    found = TOKENS.findall(word.lower())
    return found if len(word) < 2 or not word.isupper() else [*found, "<capitals>"]


def counts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct tokens and pairs of neighbours with their counts."""
    left, right = codes[:-1], codes[1:]
    pairs = np.where(left == right, AGAIN, left * np.uint32(0x9E3779B1) ^ right + np.uint32(0x7F4A7C15))
    return np.unique(np.concatenate([codes, pairs]), return_counts=True)


def scaled(found: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features with their counts scaled to unit length."""
    return found, n / max(1.0, float(np.sqrt(np.sum(n.astype(np.int64) ** 2))))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SparseModel:
    """Learn ``labels.quality`` from at most ``rows`` labelled documents outside the held-out fifth."""
    def work(texts: list[str]) -> tuple:
        counted = [counts(WordCodes(tokens).of(text)) for text in texts]
        return [found.tobytes() for found, _ in counted], [n.astype("<u4").tobytes() for _, n in counted]

    sample = labelled_sample(docs, labels, "quality", rows).selectExpr("struct(doc_id, label) AS doc_id", "text")
    found = collect_features(map_texts(sample, "features binary, counts binary", work).select("doc_id.*", "features", "counts"))
    return train([scaled(np.frombuffer(r.features, "<u4"), np.frombuffer(r.counts, "<u4")) for r in found],
                 [r.label for r in found], l1=0.05)


def quality_scores(docs: DataFrame, model: SparseModel) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher is better) and predicted.

    Only the text is scored.  A null or empty text gets the score that the
    model gives to no words; repeated rows are scored each.
    """
    def score(texts: list[str]) -> list[float]:
        codes = worker_state(("quality_words",), lambda: WordCodes(tokens))
        return [model.score(*scaled(*counts(codes.of(t)))) for t in texts]

    return scored(docs, score, KEEP_FROM)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Train on the labels under ``root`` and score every document there."""
    docs = documents(spark, root)
    return quality_scores(docs, fit_quality(docs, read_table(spark, root, "labels")))
