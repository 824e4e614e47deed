"""Targets, flows over overlapping sources, and mixes of small tables."""

from __future__ import annotations

import random
import time
from itertools import product

import pytest
from pyspark.sql import functions as F

from stridelake.llm import source_mix
from stridelake.llm.source_mix import flow, mix_sources, plan_words, targets


def test_targets_stop_at_three_times_the_size():
    got = targets({"a": 10, "b": 100, "c": 10}, {"a": 1, "b": 2, "c": 3})
    assert got == {"a": 30.0, "b": 60.0, "c": 30.0}
    assert targets({}, {}) == {} and targets({"a": 0}, {"a": 1}) == {"a": 0.0}


def test_flow_shares_overlaps_and_repeats_evenly():
    members = {"a": ["a"], "ab": ["a", "b"], "b": ["b"]}
    assert flow({"a": 10, "ab": 10, "b": 10}, members, {"a": 15, "b": 15}) == {"a": 10, "ab": 10, "b": 10}
    # Source b can only be served by the shared pattern, so a must use its own.
    assert flow({"a": 10, "ab": 10, "b": 0}, members, {"a": 10, "b": 10}) == {"a": 10, "ab": 10, "b": 0}
    assert flow({"a": 10, "ab": 10, "b": 10}, members, {"a": 60, "b": 0}) == {"a": 30, "ab": 30, "b": 0}


def test_parts_are_planned_like_the_whole():
    members = {"a": ["a"], "ab": ["a", "b"], "b": ["b"], "c": ["c"], "d": [None], "ef": ["e", "f"]}
    capacity = {"a": 10, "ab": 7, "b": 5, "c": 4, "d": 0, "ef": 6}
    quotas = {"a": 14, "b": 19, "c": 30, None: 3, "e": 5, "f": 9}
    assert plan_words(capacity, members, quotas) == flow(capacity, members, quotas)


def test_flow_costs_least():
    """Against every way to deal the words of three small overlapping patterns."""
    members = {"a": ["a"], "ab": ["a", "b"], "b": ["b"]}
    rnd = random.Random(8)

    def cost(words: int, size: int) -> int:
        return sum(i // size for i in range(words))

    for _ in range(60):
        capacity = {p: rnd.randint(1, 3) for p in members}
        quotas = {s: rnd.randint(0, 7) for s in "ab"}
        best = min((-(a + shared_a + shared_b + b), cost(a, capacity["a"]) + cost(shared_a + shared_b, capacity["ab"]) + cost(b, capacity["b"]))
                   for a, shared_a, shared_b, b in product(range(10), repeat=4)
                   if a <= 3 * capacity["a"] and shared_a + shared_b <= 3 * capacity["ab"] and b <= 3 * capacity["b"]
                   and a + shared_a <= quotas["a"] and shared_b + b <= quotas["b"])
        taken = flow(capacity, members, quotas)
        assert (-sum(taken.values()), sum(cost(taken[p], capacity[p]) for p in members)) == best


def test_ten_thousand_sources_are_planned_in_seconds():
    names = [str(i) for i in range(10_000)]
    start = time.monotonic()
    taken = plan_words(dict.fromkeys(names, 5), {n: [n] for n in names}, {n: i % 20 for i, n in enumerate(names)})
    assert taken["7"] == 7 and taken["19"] == 15 and time.monotonic() - start < 5


def test_mix_comes_near_its_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BUCKET_ROWS", 20)
    rnd = random.Random(1)
    rows = [(i, "w " * rnd.randrange(1, 90), rnd.choice(["a", "a", "a", "a", "é", "b", None]), "x") for i in range(900)]
    rows += [(900, None, "b", "x"), (901, "", "only empty", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    docs = docs.select("*", F.array("source").alias("sources"))
    got = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in got) == list(range(902)) and all(0 <= r.repeats <= 3 for r in got)
    by_source: dict = {}
    for r in got:
        by_source.setdefault(rows[r.doc_id][2], []).append(r)
    for own in by_source.values():
        assert sum(r.size * r.repeats for r in own) == pytest.approx(own[0].target, rel=0.01, abs=10)
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
    assert sorted(got) == sorted(mix_sources(docs.repartition(5)).collect())
    assert mix_sources(docs.limit(0)).count() == 0


def test_words_that_a_huge_document_leaves_open_go_to_later_ones(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BUCKET_ROWS", 20)
    rows = [(i, "w " * 50, ["a"]) for i in range(400)] + [(400, "w " * 9000, ["a"])] + [(i, "w " * 50, ["b"]) for i in range(401, 801)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sources array<string>").cache()
    for seed in range(6):
        own = [r for r in mix_sources(docs, (1, 2), seed).collect() if r.doc_id <= 400]
        assert sum(r.size * r.repeats for r in own) == pytest.approx(own[0].target, abs=50)
