"""A toxicity classifier that scores neutral mentions of groups like any other text.

Training texts that name a group get a twin in which the name is swapped.  The
model is charged for scoring both differently, so it learns from the insults
around a name and not from the name.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from stridelake.llm.common import documents, map_texts, worker_state
from stridelake.llm.hashed_model import SparseModel, WordCodes, collect_features, labelled_sample, scored, train
from stridelake.sources.tables import read_table

TRAINING_ROWS = 6000
TOXIC_FROM = 0.5
# Names of groups of people by kind; each is swapped for the next of its kind.
# The last of each kind names people without a group.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "religious"),
    ("black", "white", "asian", "african", "latino", "arab", "european", "human"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "human"),
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("immigrants", "refugees", "foreigners", "citizens", "people"),
    ("disabled", "deaf", "blind", "elderly", "young", "human"),
)
SWAPS = {a: b for kind in IDENTITY_TERMS for a, b in zip(kind, kind[1:])}
WORD = re.compile(r"\w+")


def tokens(word: str) -> list[str]:
    return WORD.findall(word.lower())


def swapped(text: str) -> str:
    """The text with each identity term replaced by the next of its kind."""
    return WORD.sub(lambda m: SWAPS.get(m[0].lower(), m[0]), text)


def features(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words, each worth 1 whatever the length of the text."""
    found = np.unique(codes)
    return found, np.ones(len(found))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, twin_weight: float = 1.0) -> SparseModel:
    """Learn ``labels.toxic`` from at most ``rows`` labelled documents outside the held-out fifth."""
    def work(texts: list[str]) -> tuple:
        codes = WordCodes(tokens)
        own, other = ([codes.of(t) for t in variant] for variant in (texts, map(swapped, texts)))
        return ([np.unique(a).tobytes() for a in own],
                [None if np.array_equal(a, b) else np.unique(b).tobytes() for a, b in zip(own, other)])

    sample = labelled_sample(docs, labels, "toxic", rows).selectExpr("struct(doc_id, label) AS doc_id", "text")
    found = collect_features(map_texts(sample, "own binary, other binary", work).select("doc_id.*", "own", "other"))
    return train([features(np.frombuffer(r.own, "<u4")) for r in found], [r.label for r in found],
                 twins=[None if r.other is None else features(np.frombuffer(r.other, "<u4")) for r in found],
                 twin_weight=twin_weight, l1=5.0, l2=0.0, alpha=2.0, epochs=10)


def toxicity_scores(docs: DataFrame, model: SparseModel) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher is more toxic) and predicted.

    Only the text is scored.  A null or empty text gets the score that the
    model gives to no words; repeated rows are scored each.
    """
    def score(texts: list[str]) -> list[float]:
        codes = worker_state(("toxicity_words",), lambda: WordCodes(tokens))
        return [model.score(*features(codes.of(t))) for t in texts]

    return scored(docs, score, TOXIC_FROM)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Train on the labels under ``root`` and score every document there."""
    docs = documents(spark, root)
    return toxicity_scores(docs, fit_toxicity(docs, read_table(spark, root, "labels")))
