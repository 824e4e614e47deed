"""Token counts equal the vocabulary library's own, on real words and on odd texts."""

from __future__ import annotations

import random

import sentencepiece

from stridelake.llm.common import vocabulary
from stridelake.llm.token_counts import CountTransducer, token_counts

ODD = ["", " ", "  ", "a  b ", " a", "▁a ▁", "x▁▁ y", "a\tb\n c\n\n  d", "<s> hi </s>", "é中\U0001f600 z",
       "a" * 3000, "ab" * 999 + " " * 77, "\x00", "the there therefore", "aaaa" * 5 + "b", "<0x0A>", "!!! ??? ...", "1" * 40]


def test_counts_equal_the_library():
    path = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rnd = random.Random(5)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    texts = ODD + ["".join(rnd.choices(pieces, k=rnd.randrange(1, 40))) for _ in range(3000)]
    texts += ["".join(rnd.choices("aeinst hor\n.é", k=rnd.randrange(1, 60))) for _ in range(3000)]
    ours = CountTransducer.from_file(path).counts(texts)
    assert [(t, int(n)) for t, n in zip(texts, ours)] == [(t, len(library.encode(t))) for t in texts]


def test_table_of_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "one two " * 4000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    out = {tuple(r) for r in token_counts(docs, vocabulary("piece_bpe_32k.model")).collect()}
    assert out == {(1, 0, 0, False), (2, 0, 0, False), (3, 32000, 8001, True)}
    assert token_counts(docs.limit(0), vocabulary("piece_bpe_32k.model")).count() == 0
