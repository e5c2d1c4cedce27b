"""How many distinct variant sites each gene gathers month by month, kept up to date as files land.

Each batch adds one small sketch per gene and month to ``<store>/site_sketches/batch=<id>``.
Sketches of the same sites merge without counting any twice, so earlier records are never
read again, and repeated rows, the order of arrival and batch borders don't matter.  A
replayed batch overwrites its own sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..operators import vcf

# 2**15 buckets: a standard error of about 0.6 %.  Sketches of few sites are small and exact.
SKETCH_BITS = 15


def site_sketches(inputs: DataFrame) -> DataFrame:
    """``gene, month, sketch``: the distinct sites of every annotated gene by month of landing."""
    records = vcf.parse_records(inputs, *[vcf.site_column(c) for c in ("chrom", "pos", "ref", "alt")],
                                F.trunc(utc_date("landed_at"), "month").alias("month"), vcf.ann_array(["gene"]).alias("ann"))
    # A missing REF or ALT is written '.', as in the file, where it is no other value.
    site = F.concat_ws("\t", "chrom", "pos", F.coalesce("ref", F.lit(".")), F.coalesce("alt", F.lit(".")))
    genes = F.array_distinct(F.transform("ann", lambda a: a["gene"]))
    return (records.filter(F.col("pos").isNotNull()).select("month", site.alias("site"), F.explode(genes).alias("gene"))
            .filter(F.col("gene").isNotNull()).groupBy("gene", "month").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch")))


def write_sketches(lines: DataFrame, batch_id: int | str, store: str, directory: str = "vcf/", suffix: str = ".vcf") -> None:
    """Add the sketches of one batch of landed lines to the store."""
    sketches = site_sketches(vcf.input_lines(lines, directory, suffix))
    sketches.write.mode("overwrite").parquet(f"{store}/site_sketches/batch={batch_id}")


def gene_site_growth(spark: SparkSession, store: str) -> DataFrame:
    """``gene, month, sites_in_month, sites_to_date`` from the stored sketches; both numbers are estimates."""
    monthly = (spark.read.parquet(f"{store}/site_sketches").groupBy("gene", "month")
               .agg(F.hll_union_agg("sketch").alias("sketch")))
    so_far = F.hll_union_agg("sketch").over(Window.partitionBy("gene").orderBy("month"))
    return monthly.withColumn("so_far", so_far).select(
        "gene", "month", F.hll_sketch_estimate("sketch").cast("double").alias("sites_in_month"),
        F.hll_sketch_estimate("so_far").cast("double").alias("sites_to_date"))
