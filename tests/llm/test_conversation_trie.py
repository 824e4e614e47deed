"""The trie of forked conversations against one built turn by turn."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stridelake.llm import conversation_trie as ct


def brute_trie(rows: list[tuple], forks: dict[int, tuple]) -> tuple[set, dict]:
    """Nodes as (depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_chars), and each conversation's end."""
    turns: dict[int, list] = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns.setdefault(conv, []).append((role or "", text or ""))
    whole = {}
    for conv, own in turns.items():
        base, head = forks.get(conv, (None, 0))
        whole[conv] = tuple(turns.get(base, [])[:head] + own[head:])
    members: dict[tuple, list] = {}
    for conv, path in whole.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    found = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        found.add((len(prefix), min(convs), min(members[prefix[:-1]]) if prefix else None, len(convs), len(children), len(leaves), saved))
    ends = {conv: (len(path), min(members[path])) for conv, path in whole.items()}
    return found, ends


def check(spark, rows: list[tuple], forks: dict[int, tuple]) -> None:
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, node string")
    table = spark.createDataFrame([(c, *f) for c, f in forks.items()], "conv_id long, base_id long, head long")
    trie = ct.build_trie(turns, table)
    nodes = trie.nodes.drop("node", "parent").collect()
    expected, ends = brute_trie([r for r in rows if r[0] is not None], forks)
    assert len(nodes) == len(expected) and {tuple(r) for r in nodes} == expected
    keys = trie.nodes.select("node", "depth", F.col("conv_id").alias("first"))
    assert {r.conv_id: (r.depth, r["first"]) for r in trie.ends.join(keys, "node").collect()} == ends


def made_up_conversations(seed: int) -> tuple[list[tuple], dict[int, tuple]]:
    """Chat turns made up for the test, of few different texts, so that conversations share beginnings."""
    rnd = random.Random(seed)
    rows = [(conv, rnd.choice([None, *range(9)]), rnd.choice(["user", "system", None]), rnd.choice(["hi", "é" * 40, "", None]))
            for conv in range(60) for _ in range(rnd.choice([1, 2, 4, 9]))]
    rows += rows[:20] + [(None, 1, "user", "hi")]
    forks = {conv: (rnd.choice([conv, conv % 7, 99, None]), rnd.choice([0, 1, 3, 12, None])) for conv in range(50)}
    return rows, {c: (b, h) for c, (b, h) in forks.items()}


def test_same_trie_as_brute_force(spark):
    rows, forks = made_up_conversations(1)
    check(spark, rows, {c: (b, h or 0) for c, (b, h) in forks.items()})


def test_long_conversation_and_collisions(spark, monkeypatch):
    """A conversation over several parts of the table, and a field so small that some seeds give unequal turns one map."""
    monkeypatch.setattr(ct, "PRIME", 101)
    monkeypatch.setattr(ct, "BLOCK", 7)
    rows = [(c, i, "user", "ab"[(i + c) // 30 % 2]) for c in range(2) for i in range(90)] + [(5, 0, "user", "a")]
    check(spark, rows, {1: (0, 40), 5: (1, 1)})


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    forks = spark.createDataFrame([], "conv_id long, base_id long, head long")
    trie = ct.build_trie(turns, forks)
    assert trie.nodes.count() == trie.ends.count() == 0
