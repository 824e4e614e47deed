"""Fingerprints against a plain count of bits, and groups against all pairs."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from stridelake.llm import near_duplicates as nd
from stridelake.llm.components import connected_components


def plain(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values: dict[int, int], bits: int) -> dict[int, int]:
    low = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            least = min(low[b] for b in values if (values[a] ^ values[b]).bit_count() <= bits)
            changed |= least < low[a]
            low[a] = least
    return low


def test_documents_with_copies(spark):
    rnd = random.Random(2)
    words = ["Alpha", "beta", "é", "GAMMA", "x", "\x0b", "one", "two", "\xa0three"]
    texts = [None, "", " \n", "one", "One two", *(" ".join(rnd.choices(words, k=rnd.randrange(60))) for _ in range(80))]
    texts += [texts[-1], texts[-1] + " ", "word " * 9000, "Word " * 8000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    values = {i: plain(t) for i, t in enumerate(texts)}
    low = groups(values, 2)
    assert {tuple(r) for r in nd.near_duplicates(docs).collect()} == {(i, f"{values[i]:016x}", low[i]) for i in values}
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_every_link_is_found(spark, monkeypatch):
    """Over many shards and leaves, with clusters, chains and scattered points."""
    monkeypatch.setattr(nd, "SHARD", 100)
    monkeypatch.setattr(nd, "LEAF", 16)
    rnd = random.Random(4)
    points = {rnd.getrandbits(64) for _ in range(500)}
    for start in rnd.sample(sorted(points), 40):
        for _ in range(30):
            start ^= 1 << rnd.randrange(64) | 1 << rnd.randrange(64)
            points.add(start)
    values = dict(enumerate(rnd.sample(sorted(points), len(points))))
    table = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v, i) for i, v in values.items()], "fingerprint long, node long")
    links = connected_components(nd.near_links(table, 2))
    low = groups(values, 2)
    in_group = {i for i in low if low[i] != i} | {low[i] for i in low if low[i] != i}
    assert {tuple(r) for r in links.collect()} == {(i, low[i]) for i in in_group}


def test_shards_are_planned_from_a_small_sample(spark, monkeypatch):
    monkeypatch.setattr(nd, "SHARD", 100)
    sizes, plant = [], nd.plant
    monkeypatch.setattr(nd, "plant", lambda points, depth, *at: sizes.append(len(points)) or plant(points, depth, *at))
    rnd = random.Random(5)
    table = spark.createDataFrame([(rnd.getrandbits(63), i) for i in range(3000)], "fingerprint long, node long")
    nd.near_links(table, 2)
    assert 50 < sizes[0] < 400


def test_long_chain(spark):
    links = spark.range(1, 600).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v"))
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(600)}
