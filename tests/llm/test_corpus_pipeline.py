"""The corpus pipeline: every stage keeps the columns, and its decisions take effect."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    start = docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = docs.toPandas()
        if name != "tokens":
            assert docs.columns == start.columns
    texts = start.toPandas().text
    assert 0.6 * len(texts) < len(kept["quality"]) < len(texts)
    assert kept["near_duplicates"].text.is_unique and len(kept["near_duplicates"]) < len(kept["quality"])
    assert len(kept["personal_data"]) == len(kept["near_duplicates"])
    assert texts.str.contains("@mail").any() and not kept["personal_data"].text.str.contains(re.compile(r"\w@mail\d")).any()
    assert kept["source_mix"].doc_id.value_counts().max() <= 3
    assert len(kept["tokens"]) == len(kept["source_mix"]) and kept["tokens"].ids.map(len).min() > 0
    assert sorted(bytes(text).decode() for text in kept["tokens"].decoded) == sorted(kept["source_mix"].text)


def test_repeated_and_missing_ids(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    good = corpus_pipeline.keep_good_text(spark, docs.unionByName(nameless), folder).toPandas()
    assert 0 < good.doc_id.isna().sum() < docs.count()
    assert sorted(good.text[good.doc_id.isna()]) == sorted(good.text[good.doc_id.notna()])
    once = corpus_pipeline.keep_one_of_each_group(spark, docs, folder).toPandas()
    again = docs.unionByName(docs).unionByName(nameless)
    kept = corpus_pipeline.keep_one_of_each_group(spark, again, folder).toPandas()
    assert sorted(kept.doc_id) == sorted(once.doc_id)


def test_empty_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
