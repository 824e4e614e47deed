"""The search against a full ranking, with ties, gaps and unusable vectors."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from stridelake.llm import vector_search
from stridelake.llm.vector_search import top_k, whole_weights


def test_search_against_full_ranking(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES", 60)
    monkeypatch.setattr(vector_search, "QUERIES", 5)
    rnd = random.Random(3)
    rows = [(i, [rnd.choice([0.0, 0.0, 0.5, -0.25, rnd.random()]) for _ in range(4)], "x") for i in range(300)]
    rows += [(300, None, "x"), (301, [1.0, None, 1.0, 1.0], "x"), (302, [1.0, math.inf, 0.0, 0.0], "x"), (303, [math.nan] * 4, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, weights string")
    vectors = whole_weights(table)
    whole = {i: [math.floor(v * 256) for v in map(float, r)] for i, r in
             ((r.vec_id, r.embedding) for r in table.where("vec_id < 300").collect())}
    want = set()
    for q in range(0, 300, 20):
        best = sorted((-sum(a * b for a, b in zip(whole[q], whole[c])), c) for c in whole if c != q)[:5]
        want |= {(q, n + 1, c, -s) for n, (s, c) in enumerate(best)}
    queries = vectors.where(F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in top_k(queries, vectors).collect()} == want
    assert top_k(queries.limit(0), vectors).count() == 0
    few = vectors.where("vec_id < 3")
    assert top_k(few, few).count() == 6


def test_repeated_ids_count_once(spark):
    rows = [(i, [i % 7, i]) for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, weights array<long>")
    repeated = table.union(table.where("vec_id % 3 = 0")).union(spark.createDataFrame([(6, [90, 90]), (39, [90, 90])], table.schema))
    want = sorted(top_k(table.where("vec_id < 10"), table).collect())
    assert sorted(top_k(repeated.where("vec_id < 10"), repeated).collect()) == want and len(want) == 50
