"""The whole chain from raw documents to packed sequences, on small made-up tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_chain_keeps_one_copy_and_takes_odd_rows(spark, scratch_dir):
    rng = random.Random(21)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(2000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 200))) for _ in range(30)]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    rows += [rows[4], rows[4], (40, texts[7], None, None, None), (41, None, None, None, None), (42, "", "en", "s", 0)]
    docs = spark.createDataFrame(rows, COLUMNS).withColumn("spans", F.lit(1)).withColumn("row", F.lit("clash"))
    docs.write.parquet(f"{scratch_dir}/some/documents.parquet")
    docs.where("false").write.parquet(f"{scratch_dir}/none/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for folder in ("some", "none"):
        labels.write.parquet(f"{scratch_dir}/{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, f"{scratch_dir}/some")
    assert [r.doc_id for r in packed.where("piece = 0").orderBy("doc_id").collect()] == list(range(30))
    assert packed.where("doc_id in (4, 7)").agg(F.min("length")).first()[0] > 50
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").count() == 0
