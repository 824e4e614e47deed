"""Helpers shared by the corpus operators: text batches, worker memos, run tables."""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.session import run_folder
from stridelake.sources.tables import read_table

# Texts are worked on in slices of about this many characters, which bounds a
# Python worker's memory whatever the size of an Arrow batch.
SLICE_CHARS = 4_000_000


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def store(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and read it back.

    Later steps read the stored table, so nothing is computed twice and a lost
    executor costs no more than the tasks it was running.
    """
    path = run_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def worker_state(key: tuple, build: Callable[[], object]) -> object:
    """One object per Python worker process, built on first use.

    Functions of this package reach the workers by value, so their module
    globals do not outlive a task; a loaded vocabulary or a memo kept here does.
    """
    kept = sys.modules.setdefault("_stridelake_llm_state", types.ModuleType("_stridelake_llm_state"))
    if key not in vars(kept):
        vars(kept)[key] = build()
    return vars(kept)[key]


def slices(texts: list[str], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Consecutive runs of texts, each of about ``chars`` characters (or one longer text)."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > chars:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def map_texts(docs: DataFrame, columns: str, work: Callable[[list[str]], Sequence[Sequence]],
              id_column: str = "doc_id", text_column: str = "text", slice_chars: int = SLICE_CHARS) -> DataFrame:
    """``id_column`` and new ``columns`` (a DDL string) that ``work`` computes from lists of texts.

    Each list has about ``slice_chars`` characters (or is one longer text).  A null text counts as empty.  Other columns are not read.
    """
    schema = StructType([docs.schema[id_column], *StructType.fromDDL(columns)])
    types_ = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1).to_pylist(), slice_chars):
                ids = batch.column(0).slice(at, len(texts)).cast(types_.types[0])
                at += len(texts)
                made = [pa.array(c, t) for c, t in zip(work(texts), types_.types[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([ids, *made], names=types_.names)

    source = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias(text_column))
    return source.mapInArrow(run, schema)


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
