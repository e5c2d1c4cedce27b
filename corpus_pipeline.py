"""A training corpus from raw documents: filter, de-duplicate, redact, mix and tokenise.

Every stage takes ``(spark, docs, data_dir)`` and works on all that the stage before
it kept.  ``run`` stores each result in the shared folder and reads it back, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.llm import byte_bpe, personal_data, quality, simhash_dedup, source_mix
from genoframe.session import job_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.filter(quality.text_score(F.col("text"), quality.labelled_model(spark, data_dir, docs)) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id.

    Ids may be repeated or null, so rows are told apart by a number of their own.  It is
    stored with them, because a second read could number them in another way.
    """
    path = job_folder(spark, "corpus-numbered")
    docs.withColumn("row_number", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash_dedup.near_duplicates(rows, shingle=3, distance=2, id_col="row_number")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_number")
    first = (groups.join(rows.select("row_number", "doc_id"), "row_number")
             .groupBy("component_id").agg(F.min(order)["row_number"].alias("row_number")))
    return rows.join(first, "row_number", "left_semi").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    clean = personal_data.redact(docs, personal_data.trained_detector())
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's target asks for."""
    return source_mix.training_order(source_mix.mix(docs, carry=True))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the bytes that they decode to."""
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    return byte_bpe.decode(byte_bpe.encode(docs, path), path)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids and decoded bytes of the training corpus made from the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = job_folder(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
