"""The pipeline drops junk and copies and keeps clean documents, odd rows included."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_over_small_tables(spark, tmp_path):
    rnd = random.Random(3)

    def text(mark: str = "") -> str:
        words = ("".join(rnd.choices("aeinstr", k=rnd.randrange(2, 9))) + mark for _ in range(rnd.randrange(60, 200)))
        return " ".join(words) + "."

    clean = [text() for _ in range(400)]
    junk = [text("###") for _ in range(100)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(clean + junk + clean[:50])]
    rows += [(550, None, None, None, None), (551, "", "en", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 400), 0) for i in range(500)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
        assert kept.schema == docs.schema, name
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(range(400))
    out = corpus_pipeline.run(spark, str(tmp_path))
    most = out.groupBy("doc_id").count().agg(F.max("count"), F.max("doc_id")).first()
    assert most[0] <= 3 and most[1] < 400 and out.where("n_tokens < 60").count() == 0
