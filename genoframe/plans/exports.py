"""Clean VCF files made from the variant collection, and a check of its annotations against the gene models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import deliveries, vcf
from ..operators.joins import broadcast_if_small, materialize
from ..operators.ordering import ordinal_by_chunk
from ..session import job_folder
from ..sources.files import write_text_files
from .gene_models import FEATURE_VIEW_SQL, load_features
from .mutations import CURRENT_SQL
from .variants import VCF_ANNOTATIONS_SQL, VCF_LINE_QUARANTINE_SQL, VCF_RECORDS_SQL, record_fault, records, site, vcf_inputs

# The usual order of chromosomes; all others follow in text order.
CHROMOSOMES = [str(n) for n in range(1, 23)] + ["X", "Y", "MT"]
# Positions sorted by one task: 2**22.
CHUNK_BITS = 22


def chromosome_rank(chrom: str = "chrom") -> Column:
    """Place of a chromosome in the usual order; all others share the last place."""
    place = F.array_position(F.array(*map(F.lit, CHROMOSOMES)), F.col(chrom)).cast("int")
    return F.when(place > 0, place).otherwise(len(CHROMOSOMES) + 1)


def export_records(inputs: DataFrame) -> DataFrame:
    """The current records of each sample in file order: ``sample_key, source_file, record_no, value``.

    Lines that cannot be parsed are left out, and of equal lines only the first is kept.
    """
    rows = deliveries.current_records(inputs, *site("chrom", "pos", "n_fields"), F.col("value"))
    rows = (rows.filter(record_fault().isNull()).withColumn("_place", chromosome_rank())
            .withColumn("_stretch", F.shiftright("pos", CHUNK_BITS)))
    chunk = ["_place", "chrom", "_stretch"]
    # Equal lines have equal positions, so they meet in the task that numbers them.
    once = (rows.repartition("sample_key", *chunk).groupBy("sample_key", *chunk, "source_file", "pos", "value")
            .agg(F.min("line_no").alias("line_no")))
    return ordinal_by_chunk(once, ["sample_key"], chunk, ["pos", "line_no"], "record_no").select(
        "sample_key", "source_file", "record_no", "value")


def write_sample_files(inputs: DataFrame, exported: DataFrame, target: str) -> None:
    """One VCF file per sample in ``target``: the delivery's header lines, then the exported records."""
    files = broadcast_if_small(deliveries.latest(inputs))
    header = vcf.header_lines(inputs).join(files, "source_file").select("sample_key", F.lit(0).alias("part"), "line_no", "value")
    body = exported.select("sample_key", F.lit(1).alias("part"), F.col("record_no").alias("line_no"), "value")
    lines = header.unionByName(body)
    # Records come after any header line.
    write_text_files(lines.select(F.concat(F.url_encode("sample_key"), F.lit(".vcf")).alias("source_file"),
                                  (F.shiftleft(F.col("part").cast("bigint"), 48) + F.col("line_no")).alias("line_no"), "value"), target)


def sample_vcf_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each sample's current records as a sorted VCF file and return the exported lines."""
    inputs = vcf_inputs(spark, data_dir)
    exported = materialize(export_records(inputs))
    write_sample_files(inputs, exported, job_folder(spark, "sample_vcf"))
    return exported.select("sample_key", "record_no", "value")


def annotation_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotated transcript: whether the gene models know it, under which gene and where."""
    a = F.col("ATTRIBUTES")
    feats = load_features(spark, data_dir).select(a["transcript_id"].alias("feature_id"), a["gene_id"].alias("gene_id"),
                                                  F.col("source_file").alias("gtf_file"), "SEQNAME", "START", "END")
    spans = (feats.filter(F.col("feature_id").isNotNull()).groupBy("feature_id", "gtf_file", "SEQNAME")
             .agg(F.least(F.min("START"), F.min("END")).alias("first"), F.greatest(F.max("START"), F.max("END")).alias("last"),
                  F.collect_set("gene_id").alias("genes")))
    # A transcript has few files, chromosomes and genes, so its model is one small row.
    known = spans.groupBy("feature_id").agg(
        F.count_distinct("gtf_file").alias("n_files"), F.flatten(F.collect_list("genes")).alias("genes"),
        F.collect_set(F.struct("SEQNAME", "first", "last")).alias("spans"))
    found = records(spark, data_dir, *site("chrom", "pos"), vcf.ann_array(["gene_id", "feature_type", "feature_id"]).alias("ann"), pick=None)
    rows = (found.select("chrom", "pos", F.explode("ann").alias("a")).select("chrom", "pos", "a.*")
            .filter((F.col("feature_type") == "transcript") & F.col("feature_id").isNotNull())
            .groupBy("feature_id", "gene_id", "chrom", "pos").agg(F.count(F.lit(1)).alias("n")))
    inside = F.exists("spans", lambda s: (s["SEQNAME"] == F.col("chrom")) & F.col("pos").between(s["first"], s["last"]))
    rows = rows.join(broadcast_if_small(known), "feature_id", "left")

    def count_unless(fits: Column) -> Column:
        return F.sum(F.when(F.col("n_files").isNotNull(), F.when(F.coalesce(fits, F.lit(False)), 0).otherwise(F.col("n"))))

    return rows.groupBy("feature_id").agg(
        F.sum("n").alias("n_annotations"), F.coalesce(F.max("n_files"), F.lit(0)).cast("bigint").alias("n_files"),
        count_unless(F.array_contains("genes", F.col("gene_id"))).alias("n_other_gene"), count_unless(inside).alias("n_outside"))


# Reference SQL (DuckDB, tables registered as views by name).
SAMPLE_VCF_EXPORT_SQL = CURRENT_SQL + f""",
l AS (
  SELECT sample_key, r.source_file, r.line_no, r.chrom, r.pos, CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS value
  FROM r JOIN o USING (source_file) JOIN (SELECT DISTINCT source_file, line_no, value FROM vcf_lines) USING (source_file, line_no)
  WHERE next_file IS NULL AND (r.source_file, r.line_no) NOT IN (SELECT (source_file, line_no) FROM ({VCF_LINE_QUARANTINE_SQL}))),
u AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY source_file, value ORDER BY line_no) = 1)
SELECT sample_key, row_number() OVER (PARTITION BY sample_key ORDER BY coalesce(list_position({CHROMOSOMES}, chrom), 99), chrom, pos, line_no)
         AS record_no, value
FROM u
"""

ANNOTATION_MODEL_CHECK_SQL = f"""
WITH a AS (
  SELECT row_number() OVER () AS i, feature_id, gene_id, chrom, pos
  FROM ({VCF_ANNOTATIONS_SQL}) JOIN ({VCF_RECORDS_SQL}) USING (source_file, line_no)
  WHERE feature_type = 'transcript' AND feature_id IS NOT NULL),
m AS (SELECT source_file AS gtf_file, transcript_id AS feature_id, gene_id, SEQNAME, "START", "END"
      FROM ({FEATURE_VIEW_SQL} SELECT * FROM g) WHERE transcript_id IS NOT NULL),
s AS (SELECT gtf_file, feature_id, SEQNAME, least(min("START"), min("END")) AS lo, greatest(max("START"), max("END")) AS hi FROM m GROUP BY ALL),
f AS (SELECT feature_id, count(DISTINCT gtf_file) AS n_files FROM m GROUP BY ALL),
gene AS (SELECT DISTINCT i FROM a JOIN m USING (feature_id, gene_id)),
place AS (SELECT DISTINCT i FROM a JOIN s ON s.feature_id = a.feature_id AND SEQNAME = chrom AND pos BETWEEN lo AND hi)
SELECT feature_id, count(*) AS n_annotations, coalesce(any_value(n_files), 0) AS n_files,
       CASE WHEN any_value(n_files) IS NOT NULL THEN count(*) - count(gene.i) END AS n_other_gene,
       CASE WHEN any_value(n_files) IS NOT NULL THEN count(*) - count(place.i) END AS n_outside
FROM a LEFT JOIN f USING (feature_id) LEFT JOIN gene ON gene.i = a.i LEFT JOIN place ON place.i = a.i GROUP BY feature_id
"""
