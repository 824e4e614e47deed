"""Passages of test items in texts against a search of every window at every place."""

from __future__ import annotations

import hashlib
import random
import re

from stridelake.llm import decontamination as dc
from tests.conftest import data_dir


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_passages(text: str | None, items: list[tuple], window: int) -> tuple[int, list[int], list]:
    words = words_of(text)
    windows: dict[tuple, set] = {}
    for item, item_text in items:
        parts = words_of(item_text)
        size = min(window, len(parts))
        for i in range(len(parts) - size + 1) if parts else ():
            windows.setdefault(tuple(parts[i:i + size]), set()).add(item)
    hit, found = set(), set()
    for size in {len(w) for w in windows}:
        for i in range(len(words) - size + 1):
            owners = windows.get(tuple(words[i:i + size]))
            if owners:
                hit.update(range(i, i + size))
                found |= owners
    return len(words), sorted(hit), sorted(found - {None})


def made_up(rnd: random.Random, most: int) -> str:
    """A text made up for the test from three words, so that passages often recur."""
    return " ".join(rnd.choices(["a", "B,", "ü-1"], k=rnd.randint(0, most)))


def test_same_passages_as_brute_force(spark, monkeypatch):
    rnd = random.Random(11)
    items = [(i % 40, made_up(rnd, 9)) for i in range(60)] + [(None, "b b b b a"), (7, None), (8, "?!"), (9, "")]
    texts = [made_up(rnd, 40) for _ in range(150)] + [None, "", "a " * 200_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(1, texts[1], "x")],
                                 "doc_id long, text string, items string")
    table = spark.createDataFrame(items, "item_id long, text string")
    for words in (1000, 60):  # one automaton, and several
        monkeypatch.setattr(dc, "BLOCK_WORDS", words)
        found = dc.find_passages(docs, table, 5).collect()
        assert len(found) == len(texts) + 1
        for row in found:
            assert (row.n_words, row.hit_words, row["items"]) == brute_passages(row.text, items, 5)


def test_removed_passages(spark):
    item = "one two three four five six"
    docs = spark.createDataFrame([(1, f"Keep this: {item.upper()}! And that, and (more) of it."), (2, f"Only {item}."), (3, None),
                                  (4, "Clean.")], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = {r.doc_id: r.text for r in dc.remove_passages(docs, items, 4).collect()}
    assert kept == {1: "Keep this: ! And that, and (more) of it.", 3: None, 4: "Clean."}
    assert dc.find_passages(docs, items.where("false")).where("size(hit_words) > 0 OR size(items) > 0").count() == 0
    assert dc.find_passages(docs.where("false"), items).count() == 0


def test_documents_of_a_folder(spark):
    root = data_dir("sf0.001")
    items = [tuple(r) for r in spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = dc.document_contamination(spark, root).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows:
        n_words, hit, found = brute_passages(texts[r.doc_id], items, 10)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert tuple(r)[1:] == (n_words, len(hit), len(found), digest, bool(hit))
