"""From raw documents to token ids for training: five stages over one table.

Each stage gets what its predecessor kept, written as Parquet in between, and
acts on the whole of it.  Stages keep the columns of ``documents``; the last
gives token ids.  Rows that repeat a doc_id are kept or dropped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm import byte_bpe, near_duplicates, quality_model, source_mix, text_outliers
from stridelake.llm.common import documents, store, vocabulary
from stridelake.sources.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among the rejected."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, trained on the labels under ``root``, finds good."""
    model = quality_model.fit_quality(docs, read_table(spark, root, "labels"))
    return without(docs, quality_model.quality_scores(docs, model).where("predicted = 0"))


def drop_outliers(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the fixed rules and are usual for their language and source."""
    return without(docs, text_outliers.text_outliers(docs).where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group."""
    return without(docs, near_duplicates.near_duplicates(docs).where("component_id != doc_id"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, a row for each time."""
    taken = source_mix.mix_sources(docs.select("doc_id", "text", F.array("source").alias("sources")))
    rows = docs.join(taken.where("repeats > 0").select("doc_id", "repeats").distinct(), "doc_id")
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit integers) and their number."""
    ids = byte_bpe.encode(docs, vocabulary("byte_bpe_50k.tiktoken"))
    return ids.withColumn("n_tokens", (F.length("ids") / 4).cast("bigint"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_outliers),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
