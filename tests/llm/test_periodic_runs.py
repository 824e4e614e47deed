"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random
from fractions import Fraction

from stridelake.llm.periodic_runs import collapse_runs, collapse_texts


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)  # the smallest period comes first
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def brute_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts() -> list[list[str]]:
    """Texts made up for the test: few different words, and repeats of passages of many lengths."""
    rnd = random.Random(3)
    texts = [["a"] * n for n in (0, 1, 5, 6, 7, 40)]
    for _ in range(400):
        words: list[str] = []
        for _ in range(rnd.randint(1, 4)):
            passage = rnd.choices("abcd"[:rnd.randint(1, 4)], k=rnd.randint(1, 12))
            words += (passage * 8)[:rnd.randint(1, 8 * len(passage))]
        texts.append(words)
    # A period whose short sequences all come twice: only long sequences tell it from half of it.
    half = rnd.choices("ab", k=40)
    texts.append((half + half[:-1] + ["c"]) * 5)
    return texts


def test_same_runs_as_brute_force():
    texts = made_up_texts()
    runs, most, collapsed = collapse_texts(["  ".join(words) for words in texts])
    assert sum(map(len, runs)) > 400
    for words, found, best, kept in zip(texts, runs, most, collapsed, strict=True):
        expected = brute_runs(words)
        assert found == expected
        assert kept == brute_collapse(words, expected)
        assert best == min(expected, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "no\tno\nno no  no no\x0bno yes", None), (3, "no\tno\nno no  no no\x0bno yes", None),
            (None, "été \u00a0 " * 8, "x"), (4, "w " * 300_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    out = {(r.doc_id, r.collapsed, tuple(map(tuple, r.runs))) for r in collapse_runs(docs).collect()}
    assert collapse_runs(docs).count() == 6
    assert out == {(1, "", ()), (2, "", ()), (3, "no yes", ((0, 7, 1),)), (None, "été \u00a0", ((0, 16, 2),)),
                   (4, "w", ((0, 300_000, 1),))}
    assert collapse_runs(docs.where("false")).count() == 0
