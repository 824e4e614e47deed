"""Encoding equals the rank file's own library; decoding gives the text back."""

from __future__ import annotations

import random

import numpy as np
import tiktoken

from stridelake.llm.byte_bpe import PATTERN, PairMerger, PieceEncoder, decode, encode, read_ranks
from stridelake.llm.chunk_memo import ChunkMemo
from stridelake.llm.common import vocabulary

ODD = ["", " ", "  ", " a", "a ", "a  b", "a\n b", "a\n  b\t\t c ", "x \n\ny", "<|endoftext|> z", "it's we'll 's", "\x00",
       "é中\U0001f600 z", "a" * 3000, "  b   c", "x\x1c y", "x \x1c  y", "12 3 ½ Ⅻ", "ab" * 90 + " !?" * 50, "́a"]


def test_encoding_equals_the_library():
    ranks = read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(5)
    texts = ODD + ["".join(rnd.choices("aeinsthor   \n\t.é'1中", k=rnd.randrange(1, 80))) for _ in range(5000)]
    ours = ChunkMemo(PieceEncoder(ranks)).encode(texts)
    assert [(t, np.frombuffer(i, "<u4").tolist()) for t, i in zip(texts, ours)] == [(t, library.encode_ordinary(t)) for t in texts]


def test_rows_and_single_trees_agree():
    merger = PairMerger(read_ranks(vocabulary("byte_bpe_50k.tiktoken")))
    rnd = random.Random(6)
    pieces = [bytes(rnd.choices(b"aeinsthor ", k=n)) for n in range(2, 65) for _ in range(9)]
    rows = [next(iter(merger.merge_rows([p], 64))) for p in pieces]
    assert [np.frombuffer(r, "<u4").tolist() for r in rows] == [merger.merge_long(p) for p in pieces]


def test_table_round_trip(spark):
    path = vocabulary("byte_bpe_50k.tiktoken")
    texts = [None, *ODD, "same", "same"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids long")
    out = {r.doc_id: bytes(r.bytes).decode() for r in decode(encode(docs, path), path).collect()}
    assert out == {i: t or "" for i, t in enumerate(texts)}
    assert encode(docs.limit(0), path).count() == 0
