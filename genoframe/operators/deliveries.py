"""Deliveries: every input file is one delivery of a sample, and later ones correct earlier ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import vcf
from .joins import broadcast_if_small

VARIANT = ["chrom", "pos", "ref", "alt"]


def deliveries(inputs: DataFrame) -> DataFrame:
    """``source_file, landed_at, sample_key`` of every input file, header-only files included.

    The key is the sample id of the file's first id line, or the file's name if it has none.
    """
    files = vcf.file_listing(inputs).select("source_file", "landed_at")
    key = F.coalesce("sample_id_first", "source_file")
    return files.join(vcf.sample_ids(inputs).select("source_file", key.alias("sample_key")), "source_file")


def in_order(files: DataFrame) -> DataFrame:
    """Deliveries with the one before (``previous_file``) and after (``next_file``) of the same sample."""
    order = Window.partitionBy("sample_key").orderBy("landed_at", "source_file")
    return (files.withColumn("previous_file", F.lag("source_file").over(order))
            .withColumn("next_file", F.lead("source_file").over(order)))


def latest(inputs: DataFrame) -> DataFrame:
    """``sample_key, source_file`` of each sample's latest delivery."""
    return in_order(deliveries(inputs)).filter(F.col("next_file").isNull()).select("sample_key", "source_file")


def current_records(inputs: DataFrame, *columns: Column) -> DataFrame:
    """Records of each sample's latest delivery: ``sample_key, source_file, line_no`` and ``columns``."""
    return vcf.parse_records(inputs, *columns).join(broadcast_if_small(latest(inputs)), "source_file")


def changes(inputs: DataFrame) -> DataFrame:
    """What each later delivery changed against the one before it: one row per variant that differs.

    A file's variants count as new for its own delivery and as old for the next one, so both
    sides meet in one aggregation, in which missing values equal each other.
    """
    files = in_order(deliveries(inputs)).filter(F.col("previous_file").isNotNull() | F.col("next_file").isNotNull())
    files = broadcast_if_small(files.drop("landed_at"))
    sites = [vcf.site_column(name) for name in VARIANT]
    found = vcf.parse_records(inputs, *sites, vcf.callers_count()).join(files, "source_file")
    old = F.struct(F.col("next_file").alias("later"), F.col("source_file").alias("earlier"), F.lit(False).alias("is_new"))
    new = F.struct(F.col("source_file").alias("later"), F.col("previous_file").alias("earlier"), F.lit(True).alias("is_new"))
    sides = (found.select("sample_key", *VARIANT, "callers_count", F.explode(F.array(old, new)).alias("side"))
             .filter(F.col("side.later").isNotNull() & F.col("side.earlier").isNotNull()))
    is_new = F.col("side.is_new")
    both = sides.groupBy("sample_key", F.col("side.later").alias("source_file"), F.col("side.earlier").alias("previous_file"), *VARIANT).agg(
        F.max(F.when(~is_new, F.col("callers_count"))).alias("old_callers_count"),
        F.max(F.when(is_new, F.col("callers_count"))).alias("new_callers_count"),
        F.max(~is_new).alias("_before"), F.max(is_new).alias("_after"))
    change = (F.when(~F.col("_before"), "added").when(~F.col("_after"), "removed")
              .when(~F.col("old_callers_count").eqNullSafe(F.col("new_callers_count")), "recounted"))
    return (both.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("sample_key", "source_file", "previous_file", *VARIANT, "change", "old_callers_count", "new_callers_count"))
