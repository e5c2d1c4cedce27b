"""Stored variant tables: the typed cohort table, delivery merges and exon overlaps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import folder_key
from ..operators import vcf
from ..operators.intervals import point_in_interval
from ..session import job_folder
from ..streaming import ingest
from .gene_models import load_features
from .variants import consensus_df, site, vcf_inputs

GENOTYPE_COLUMNS = ["gt", "ad_ref", "ad_alt", "ar", "dp"]


def typed_effect_rows(inputs: DataFrame) -> DataFrame:
    """Effect rows with typed INFO, tumor and normal genotype, and annotation columns."""
    recs = vcf.parse_records(
        inputs, *site("chrom", "pos", "id", "ref", "alt"), *vcf.info_columns(),
        vcf.genotype_struct(0).alias("normal"), vcf.genotype_struct(1).alias("tumor"),
        vcf.ann_array().alias("ann"))
    recs = vcf.attach_sample(recs, vcf.sample_dimension(inputs))
    names = [f"{side}_{c}" for side in ("tumor", "normal") for c in GENOTYPE_COLUMNS]
    flat = [F.col(f"{n.split('_', 1)[0]}.{n.split('_', 1)[1]}").alias(n) for n in names]
    keep = [c for c in recs.columns if c not in ("normal", "tumor", "ann")]
    return recs.select(*keep, *flat, F.posexplode_outer("ann").alias("ann_index", "a")) \
        .select(*keep, *names, F.col("ann_index").cast("int"),
                *[F.col("a")[c].alias(c) for c in vcf.ANN_FIELDS])


def write_variant_table(rows: DataFrame, target: str, mode: str = "append") -> None:
    """Store typed effect rows in a folder per sample, with the sample id in the rows.

    Rows are rebalanced by sample first, so each task writes the folders of
    few samples (about one file per sample instead of one per task and
    sample); adaptive execution splits a sample too large for one task and
    merges small ones.
    """
    (rows.withColumn("sample_folder", folder_key("sample_id")).hint("rebalance", "sample_folder")
     .write.mode(mode).partitionBy("sample_folder").parquet(target))


def read_variant_table(spark: SparkSession, target: str, schema) -> DataFrame:
    """Read the stored table with its declared schema."""
    return spark.read.schema(schema).parquet(target)


def cohort_variant_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed variant-effect table by sample; report files, records and rows per sample."""
    rows = typed_effect_rows(vcf_inputs(spark, data_dir))
    target = job_folder(spark, "variant_table")
    write_variant_table(rows, target)
    stored = read_variant_table(spark, target, rows.schema)
    return stored.groupBy("sample_id").agg(
        F.count_distinct("source_file").alias("n_files"),
        F.count_distinct("source_file", "line_no").alias("n_records"),
        F.count(F.lit(1)).alias("n_effect_rows"))


def merge_deliveries(lines: DataFrame, store: str, batch_id: str | None = None) -> DataFrame:
    """Merge landed VCF lines into the variant store; the records of each sample's latest delivery.

    Without a batch id every merge adds a batch of its own.  Rerunning with the same
    input and batch id rewrites that batch and yields the same rows; deliveries merged in
    any order give the same result.
    """
    ingest.write_batch(lines, batch_id or f"merge-{uuid.uuid4().hex}", store)
    return ingest.current_records(lines.sparkSession, store)


def sample_redelivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's records from its latest delivered file only."""
    from .variants import VCF_TABLE
    from ..sources.lines import read_line_table, table_path
    lines = read_line_table(spark, table_path(data_dir, VCF_TABLE))
    return merge_deliveries(lines, job_folder(spark, "variant_store"))


def variants_in_exons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consensus variants located inside exons of every gene-model file (interval join)."""
    recs = consensus_df(spark, data_dir, pick=None).select("source_file", "line_no", "chrom", "pos")
    exons = load_features(spark, data_dir).filter(F.col("REGION") == "exon").select(
        F.col("source_file").alias("gtf_file"), F.col("line_no").alias("gtf_line_no"),
        "SEQNAME", "START", "END",
        F.col("ATTRIBUTES")["gene_id"].alias("gene_id"),
        F.col("ATTRIBUTES")["transcript_id"].alias("transcript_id"), "exon_number")
    pairs = point_in_interval(recs, exons)
    return pairs.select("source_file", "line_no", "gtf_file", "gtf_line_no", "gene_id",
                        "transcript_id", "exon_number")
