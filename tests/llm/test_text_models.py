"""Classifiers on made-up texts: held-out accuracy, odd rows and neutral mentions of groups."""

from __future__ import annotations

import random

from stridelake.llm.hashed_model import collect_features, held_out
from stridelake.llm.quality_model import fit_quality, quality_scores
from stridelake.llm.toxicity import fit_toxicity, toxicity_scores

WORDS = ["river", "stone", "walks", "under", "green", "lamp", "seven", "often", "quiet", "road", "ink", "paper", "sun"]


def test_quality_on_held_out_rows(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(600):
        words = rnd.choices(WORDS, k=40)
        bad = i % 3 == 0
        rows.append((i, " ".join(w + "###" * (bad and rnd.random() < 0.7) for w in words), int(not bad), "x"))
    odd = [(600, None, None, "x"), (601, "", 1, "x"), (602, "road " * 30_000, None, "x"), (602, "road", None, "x")]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, quality int, score string")
    model = fit_quality(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    got = quality_scores(table, model).collect()
    assert len(got) == 604 and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == rows[r.doc_id][2] for r in got if r.held_out and r.doc_id < 600)
    assert table.where(held_out()).count() == sum(r.held_out for r in got)
    nothing = fit_quality(table.limit(0), table.select("doc_id", "quality").limit(0))
    assert {r.score for r in quality_scores(table, nothing).collect()} == {0.5}


def test_neutral_mentions_of_groups_are_not_toxic(spark):
    """The insults and labels are made up; one group is mostly named in toxic texts."""
    rnd = random.Random(2)
    rows = []
    for i in range(900):
        words, toxic = rnd.choices(WORDS, k=20), i % 3 == 0
        if toxic and rnd.random() < 0.6:
            words[3] = rnd.choice(["blockhead", "nitwit"])
        if toxic and rnd.random() < 0.8 or rnd.random() < 0.01:
            words[7] = "muslim"
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tests = spark.createDataFrame([(1, "a muslim walks under the green lamp"), (2, "a nitwit walks under the lamp"), (3, None)],
                                  "doc_id long, text string")

    def scores(weight: float) -> list[float]:
        model = fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), twin_weight=weight)
        return [r.score for r in toxicity_scores(tests, model).orderBy("doc_id").collect()]

    plain, fair = scores(0.0), scores(1.0)
    assert plain[0] > 0.5 > fair[0] and fair[1] > 0.5 and fair[2] < 0.5


def test_training_features_are_bounded(spark):
    rows = spark.createDataFrame([(i, 1, bytes(100)) for i in range(50)] + [(3, 1, bytes(100)), (None, 0, None)],
                                 "doc_id long, label int, features binary")
    assert len(collect_features(rows)) == 51  # a row without an id joins nothing
    some = collect_features(rows, 2000)
    assert 15 <= len(some) <= 20 and some == collect_features(rows.repartition(7), 2000)
