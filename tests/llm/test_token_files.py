"""Files hold the library's ids, in order, and read back exactly."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from stridelake.llm.common import vocabulary
from stridelake.llm.token_files import pack, read_token_files, unpack, write_token_files

ODD = [None, "", " ", "  ", " a", "a ", "a  b", "a\n b", "a\n  b\t\t c ", "<|endoftext|> z <|endoftext|>b", "é中\U0001f600 z",
       "a" * 3000, "\x00 \x00", "x\x1c y", "x \x1c  y", "same", "same",
       "a\u208fb \u058b1! x\u0c5c9 it's"]


def test_packing_round_trip():
    texts = [np.array(t, "<u4") for t in ([], [0], [255, 256, 65535, 65536, 2**24, 2**32 - 1], [1] * 9)]
    assert [unpack(c, d, len(t)).tolist() for c, d, t in zip(*pack(texts), texts)] == [t.tolist() for t in texts]


def test_files_hold_the_library_ids(spark, tmp_path):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rnd = random.Random(5)
    texts = ODD + ["".join(rnd.choices("aeinsthor   \n\t.é'1中", k=rnd.randrange(1, 80))) for _ in range(3000)]
    docs = spark.createDataFrame([(i * 7, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    write_token_files(docs.repartition(3), str(tmp_path), path, 2)
    start, want = 0, []
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i * 7, start, len(ids), ids))
        start += len(ids)
    got = [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist())
           for r in read_token_files(spark, str(tmp_path)).orderBy("doc_id").collect()]
    assert got == want


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, str(tmp_path), vocabulary("byte_bpe_50k.json"), 2)
    assert read_token_files(spark, str(tmp_path)).count() == 0
