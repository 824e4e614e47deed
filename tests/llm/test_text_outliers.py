"""Counts against a plain version; outliers in small tables built here."""

from __future__ import annotations

import random
import re
from collections import Counter

from stridelake.llm.text_outliers import text_outliers

LETTERS = ["alpha", "beta", "gamma", "#x", "é", "100%", "\n", "\n\n", "\t", "\x0b", "\xa0", "one", "two", "line one two\n"]


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_counts_against_a_plain_version(spark):
    rnd = random.Random(1)
    texts = [None, "", " \n ", "word " * 9000, "a b c d e f g h\n" * 3]
    for _ in range(300):
        words = rnd.choices(LETTERS, k=rnd.randrange(80))
        texts.append(" ".join(words + words[: rnd.randrange(20)] * rnd.randrange(2)))
    docs = spark.createDataFrame([(i, t, rnd.choice(["en", None]), rnd.choice(["s", None]), i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_words long")
    assert {r.doc_id: tuple(r)[1:7] for r in text_outliers(docs).collect()} == {i: plain(t) for i, t in enumerate(texts)}
    assert text_outliers(docs.limit(0)).count() == 0


def test_outliers_go_and_usual_texts_stay(spark):
    rnd = random.Random(2)
    texts = [" ".join("".join(rnd.choices("aeinst", k=rnd.randrange(1, 12))) for _ in range(rnd.randrange(30, 300))) for _ in range(300)]
    odd = [re.sub(" ", "### ", t) for t in texts[:20]] + [re.sub(" ", "", t[:90]) + " " + t for t in texts[20:22]]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts + odd)], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in text_outliers(docs).where("kept").collect()}
    assert kept == set(range(300)) | {320, 321}


def test_small_sources_are_judged_by_their_whole_language(spark):
    rnd = random.Random(4)

    def text(mark: str = "") -> str:
        return " ".join("".join(rnd.choices("aeinst", k=rnd.randrange(1, 12))) + mark for _ in range(rnd.randrange(30, 300)))

    # Texts full of symbols, made up for this test, are all that some small sources have.
    rows = [(text(), "en", source) for source in ("large", "larger", None) for _ in range(150)]
    rows += [(text("###"), "en", "three") for _ in range(3)] + [(text("###"), "de", "forty") for _ in range(40)]
    rows += [(text(), "de", "large") for _ in range(200)] + [(text(), "de", None) for _ in range(5)] + [(text(), "en", "few") for _ in range(2)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in text_outliers(docs).where("kept").collect()}
    assert kept == {i for i, r in enumerate(rows) if r[2] not in ("three", "forty")}
