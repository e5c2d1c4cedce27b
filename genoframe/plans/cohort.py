"""Cohort analyses over the ``vcf_lines`` table: gene, sample, site and mutation-class summaries.

Counts that end per sample are first reduced per file (a file has one sample
id) and only the small per-file results meet the sample table.  Distinct
counts use Spark's two-level distinct aggregation, so a hot gene or a
hypermutated sample is reduced map-side before its final group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import cohort, vcf
from .variants import (EFFECT_ENTRY_VIEW_SQL, LOF_ENTRY_VIEW_SQL, RECORD_VIEW_SQL, TUMOR_DEPTHS_VIEW_SQL,
                       consensus_df, effect_rows_df, first_effect_columns, info_flag_sql, info_int_sql,
                       info_double_sql, info_value_sql, records, samples, site, text_double_sql,
                       vcf_inputs)

CONSENSUS = 2


def _consensus_flag():
    return F.coalesce(F.col("callers_count") >= CONSENSUS, F.lit(False))


# ---------------------------------------------------------------- effects and genes

def synonymous_splice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect rows whose effect combines a synonymous change with a splice term.

    Record lines whose text mentions neither term are dropped before parsing.
    """
    inputs = vcf_inputs(spark, data_dir).filter(
        F.col("value").contains("synonymous_variant") & F.col("value").contains("splice_"))
    dim = samples(spark, data_dir)
    recs = vcf.parse_records(inputs, *site("chrom", "pos", "ref", "alt"), vcf.callers_count(),
                             vcf.ann_array(["effect", "gene"]).alias("ann"))
    rows = recs.select("source_file", "line_no", "chrom", "pos", "ref", "alt", "callers_count",
                       F.posexplode("ann").alias("ann_index", "a"))
    rows = rows.select("*", F.col("a.effect").alias("effect"), F.col("a.gene").alias("gene")) \
        .filter(cohort.is_synonymous_splice("effect")).drop("a")
    return vcf.attach_sample(rows, dim).select(
        "source_file", "line_no", F.col("ann_index").cast("int"), "sample_id", "chrom", "pos",
        "ref", "alt", "gene", "effect", "callers_count")


def synonymous_splice_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synonymous splice-site annotations across the cohort (no caller filter)."""
    return synonymous_splice_rows(spark, data_dir)


def splice_synonymous_by_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes ranked by samples carrying a synonymous splice-site variant in them."""
    rows = synonymous_splice_rows(spark, data_dir).filter(F.col("gene").isNotNull())
    return rows.groupBy("gene").agg(
        F.count_distinct("sample_id").alias("n_samples"),
        F.count_distinct("source_file").alias("n_files"),
        F.count_distinct("source_file", "line_no").alias("n_variants"))


def top_mutated_genes(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` genes hit by the most consensus variants (first annotation)."""
    recs = consensus_df(spark, data_dir, *first_effect_columns()).filter(F.col("gene").isNotNull())
    per_gene = recs.groupBy("gene").agg(F.count(F.lit(1)).alias("n_variants"),
                                        F.count_distinct("sample_id").alias("n_samples"))
    top = per_gene.orderBy(F.desc("n_variants"), F.asc("gene")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_variants"), F.asc("gene")))
    return top.select(rank.cast("int").alias("rank"), "gene", "n_variants", "n_samples")


def cohort_gene_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene: samples with a consensus variant annotated to it, and their share of the cohort."""
    inputs = vcf_inputs(spark, data_dir)
    dim = vcf.sample_dimension(inputs)
    recs = vcf.parse_records(inputs, vcf.callers_count(), vcf.ann_array(["gene"]).alias("ann"))
    files_with_records = recs.select("source_file").distinct()
    cohort_size = (vcf.attach_sample(files_with_records, dim)
                   .agg(F.count_distinct("sample_id")).scalar())
    genes = (recs.filter(F.col("callers_count") >= CONSENSUS)
             .select("source_file", F.explode("ann.gene").alias("gene"))
             .filter(F.col("gene").isNotNull()).distinct())
    carried = vcf.attach_sample(genes, dim).filter(F.col("sample_id").isNotNull())
    return (carried.groupBy("gene").agg(F.count_distinct("sample_id").alias("n_samples"))
            .withColumn("frequency", F.col("n_samples") / cohort_size))


def impact_counts_by_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotations, records and samples per (gene, impact)."""
    rows = effect_rows_df(spark, data_dir, ["gene", "impact"]).filter(
        F.col("gene").isNotNull() & F.col("impact").isNotNull())
    return rows.groupBy("gene", "impact").agg(
        F.count(F.lit(1)).alias("n_effect_rows"),
        F.count_distinct("source_file", "line_no").alias("n_records"),
        F.count_distinct("sample_id").alias("n_samples"))


def effect_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each sequence-ontology term once combined effects are split."""
    rows = effect_rows_df(spark, data_dir, ["effect"]).filter(F.col("effect").isNotNull())
    terms = rows.select("source_file", "line_no", "sample_id",
                        F.explode(cohort.effect_terms("effect")).alias("term"))
    return terms.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_effect_rows"),
        F.count_distinct("source_file", "line_no").alias("n_records"),
        F.count_distinct("sample_id").alias("n_samples"))


# ---------------------------------------------------------------- samples

def sample_mutation_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample: files, records, consensus records and high-impact consensus records."""
    inputs = vcf_inputs(spark, data_dir)
    high = F.exists(vcf.ann_array(["impact"]), lambda a: a["impact"] == "HIGH")
    recs = vcf.parse_records(inputs, vcf.callers_count(), F.coalesce(high, F.lit(False)).alias("high"))
    per_file = recs.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(_consensus_flag()).alias("n_consensus"),
        F.count_if(_consensus_flag() & F.col("high")).alias("n_high"))
    per_file = vcf.attach_sample(per_file, vcf.sample_dimension(inputs))
    return per_file.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_records").alias("n_records"),
        F.sum("n_consensus").alias("n_consensus"), F.sum("n_high").alias("n_high"))


def known_variant_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample: share of records already in population or cancer variant databases."""
    inputs = vcf_inputs(spark, data_dir)
    recs = vcf.parse_records(inputs, *vcf.info_columns())
    per_file = recs.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("db") | F.col("in_1000g")).alias("n_known"),
        F.count_if(F.col("cosmic_c") | F.col("cosmic_nc")).alias("n_cosmic"))
    per_sample = vcf.attach_sample(per_file, vcf.sample_dimension(inputs)).groupBy("sample_id").agg(
        F.sum("n_records").alias("n_records"), F.sum("n_known").alias("n_known"),
        F.sum("n_cosmic").alias("n_cosmic"))
    return per_sample.withColumn("known_fraction", F.col("n_known") / F.col("n_records"))


def caller_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per combination of caller flags, with missing and disagreeing caller counts."""
    recs = records(spark, data_dir, *vcf.info_columns(), pick=None)
    n_true = sum(F.col(c).cast("int") for c in ("seurat", "mutect", "strelka"))
    return recs.groupBy("seurat", "mutect", "strelka").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("callers_count").isNull()).alias("n_count_missing"),
        F.count_if(F.col("callers_count").isNotNull() & (F.col("callers_count") != n_true))
        .alias("n_count_differs"))


def chromosome_variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chromosome: records, consensus records and samples."""
    inputs = vcf_inputs(spark, data_dir)
    recs = vcf.parse_records(inputs, *site("chrom"), vcf.callers_count())
    per_file = recs.groupBy("chrom", "source_file").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(_consensus_flag()).alias("n_consensus"))
    per_file = vcf.attach_sample(per_file, vcf.sample_dimension(inputs))
    return per_file.groupBy("chrom").agg(
        F.sum("n_records").alias("n_records"), F.sum("n_consensus").alias("n_consensus"),
        F.count_distinct("sample_id").alias("n_samples"))


def sample_gene_pairs_df(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = consensus_df(spark, data_dir, *first_effect_columns()).filter(
        F.col("gene").isNotNull() & F.col("sample_id").isNotNull())
    return recs.groupBy("sample_id", "gene").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.count_if(F.col("impact") == "HIGH").alias("n_high"))


def sample_gene_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample x gene table of consensus variant counts (first annotation)."""
    return sample_gene_pairs_df(spark, data_dir)


def recurrent_sites(spark: SparkSession, data_dir: str, min_samples: int = 3) -> DataFrame:
    """Consensus variant sites seen in at least ``min_samples`` samples."""
    recs = consensus_df(spark, data_dir).filter(F.col("pos").isNotNull())
    return (recs.groupBy("chrom", "pos", "ref", "alt")
            .agg(F.count_distinct("sample_id").alias("n_samples"), F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_samples") >= min_samples))


# ---------------------------------------------------------------- allele fractions and RNA

def tumor_vaf_df(spark: SparkSession, data_dir: str, *extra, pick="first") -> DataFrame:
    g = vcf.genotype_struct(1)
    recs = records(spark, data_dir, g["ad_ref"].alias("ad_ref"), g["ad_alt"].alias("ad_alt"),
                   g["dp"].alias("dp"), *extra, pick=pick)
    return recs.withColumn("vaf", cohort.allele_fraction())


def tumor_allele_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's tumor variant allele fraction from the tumor allele depths."""
    return tumor_vaf_df(spark, data_dir).select(
        "source_file", "line_no", "sample_id", "ad_ref", "ad_alt", "dp", "vaf")


def vaf_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of consensus records' tumor allele fractions per sample."""
    recs = tumor_vaf_df(spark, data_dir, vcf.callers_count()).filter(
        (F.col("callers_count") >= CONSENSUS) & F.col("vaf").isNotNull())
    return recs.groupBy("sample_id", cohort.vaf_bin().alias("bin")).agg(
        F.count(F.lit(1)).alias("n_records"))


def rna_supported_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consensus variants also seen in RNA reads, with RNA counts and first-annotation gene."""
    first = first_effect_columns()[2]
    recs = consensus_df(spark, data_dir, *vcf.info_columns()[1:], first)
    return recs.filter(F.col("rna_alt_count") >= 1).select(
        "source_file", "line_no", "sample_id", "chrom", "pos", "ref", "alt",
        "rna_ref_count", "rna_alt_count", "rna_alt_freq", "gene")


# ---------------------------------------------------------------- loss of function and damage

def lof_gene_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loss-of-function gene id: name, records, samples and mean affected fraction."""
    recs = records(spark, data_dir, vcf.lof_array().alias("lof"))
    rows = recs.select("source_file", "line_no", "sample_id", F.explode("lof").alias("l")) \
        .select("source_file", "line_no", "sample_id", "l.*").filter(F.col("lof_gene_id").isNotNull())
    return rows.groupBy("lof_gene_id").agg(
        F.min("lof_gene").alias("lof_gene"),
        F.count_distinct("source_file", "line_no").alias("n_records"),
        F.count_distinct("sample_id").alias("n_samples"),
        F.avg("fraction").alias("mean_fraction"))


def damaging_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consensus records that both ensemble predictors call damaging ('D') for some transcript."""
    recs = consensus_df(spark, data_dir, vcf.damage_column("MetaSVM_pred"),
                        vcf.damage_column("MetaLR_pred"), first_effect_columns()[2])

    def n_d(col):
        return F.size(F.filter(F.col(col), lambda x: x == "D"))
    return (recs.filter(F.array_contains("dbnsfp_metasvm_pred", "D") & F.array_contains("dbnsfp_metalr_pred", "D"))
            .select("source_file", "line_no", "sample_id", "gene",
                    n_d("dbnsfp_metasvm_pred").alias("n_svm_d"), n_d("dbnsfp_metalr_pred").alias("n_lr_d")))


# ---------------------------------------------------------------- substitutions

def substitution_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = consensus_df(spark, data_dir).filter(cohort.is_snv())
    return recs.withColumn("substitution", cohort.substitution_class())


def substitution_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample: consensus single-base substitutions in the six pyrimidine classes."""
    return substitution_rows(spark, data_dir).groupBy("sample_id", "substitution").agg(
        F.count(F.lit(1)).alias("n_records"))


def transition_transversion_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample: transitions, transversions and their ratio."""
    spec = substitution_spectrum(spark, data_dir)
    ti = F.col("substitution").isin(cohort.TRANSITIONS)
    out = spec.groupBy("sample_id").agg(
        F.coalesce(F.sum(F.when(ti, F.col("n_records"))), F.lit(0)).cast("bigint").alias("n_transitions"),
        F.coalesce(F.sum(F.when(~ti, F.col("n_records"))), F.lit(0)).cast("bigint").alias("n_transversions"))
    return out.withColumn("ti_tv", F.when(F.col("n_transversions") != 0,
                                          F.col("n_transitions") / F.col("n_transversions")))


# ---------------------------------------------------------------- sketches

def approx_distinct_sites_per_gene(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sites per annotated gene (mergeable, fixed memory)."""
    rows = effect_rows_df(spark, data_dir, ["gene"], pick=None).filter(
        F.col("gene").isNotNull() & F.col("pos").isNotNull())
    return rows.groupBy("gene").agg(
        F.approx_count_distinct(F.struct("chrom", "pos", "ref", "alt"), rsd).cast("double").alias("approx_sites"))


def approx_cohort_distinct_sites(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct variant sites in the whole cohort."""
    recs = records(spark, data_dir, *site("chrom", "pos", "ref", "alt"), pick=None) \
        .filter(F.col("pos").isNotNull())
    return recs.agg(F.approx_count_distinct(F.struct("chrom", "pos", "ref", "alt"), rsd)
                    .cast("double").alias("approx_sites"))


def gene_comutation_components(spark: SparkSession, data_dir: str, min_shared: int = 3) -> DataFrame:
    """Connected components of genes linked when ``min_shared`` samples carry consensus variants in both."""
    from ..operators.graph import shared_group_components
    pairs = sample_gene_pairs_df(spark, data_dir).filter(F.col("gene") != "").select("sample_id", "gene")
    return shared_group_components(pairs, min_shared)


# Reference SQL (DuckDB, tables registered as views by name) for some of the
# queries above, used by the test suite as an independent check.
CHROMOSOME_VARIANT_COUNTS_SQL = RECORD_VIEW_SQL + r"""
SELECT chrom, CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(*) FILTER (WHERE callers_count >= 2) AS BIGINT) AS n_consensus,
       CAST(count(DISTINCT sample_id) AS BIGINT) AS n_samples
FROM t GROUP BY chrom
"""

TOP_MUTATED_GENES_SQL = RECORD_VIEW_SQL + r""",
g AS (
  SELECT gene, CAST(count(*) AS BIGINT) AS n_variants, CAST(count(DISTINCT sample_id) AS BIGINT) AS n_samples
  FROM t WHERE callers_count >= 2 AND gene IS NOT NULL GROUP BY gene)
SELECT CAST(row_number() OVER (ORDER BY n_variants DESC, gene) AS INTEGER) AS rank, gene, n_variants, n_samples
FROM g ORDER BY n_variants DESC, gene LIMIT 25
"""

RECURRENT_SITES_SQL = RECORD_VIEW_SQL + r"""
SELECT chrom, pos, ref, alt, CAST(count(DISTINCT sample_id) AS BIGINT) AS n_samples,
       CAST(count(*) AS BIGINT) AS n_records
FROM t WHERE callers_count >= 2 AND pos IS NOT NULL
GROUP BY chrom, pos, ref, alt HAVING count(DISTINCT sample_id) >= 3
"""

SAMPLE_MUTATION_BURDEN_SQL = RECORD_VIEW_SQL + r""",
b AS (
  SELECT *, coalesce(len(list_filter(ann, lambda a: string_split(a, '|')[3] = 'HIGH')) > 0, false) AS high FROM t)
SELECT sample_id, CAST(count(DISTINCT source_file) AS BIGINT) AS n_files, CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(*) FILTER (WHERE callers_count >= 2) AS BIGINT) AS n_consensus,
       CAST(count(*) FILTER (WHERE callers_count >= 2 AND high) AS BIGINT) AS n_high
FROM b GROUP BY sample_id
"""


COHORT_GENE_FREQUENCY_SQL = RECORD_VIEW_SQL + r""",
n AS (SELECT count(DISTINCT sample_id) AS n FROM t),
g AS (
  SELECT DISTINCT t.sample_id, nullif(string_split(x, '|')[4], '') AS gene
  FROM t, unnest(t.ann) AS u(x) WHERE t.callers_count >= 2 AND t.sample_id IS NOT NULL)
SELECT gene, count(DISTINCT sample_id) AS n_samples, count(DISTINCT sample_id) / any_value(n.n) AS frequency
FROM g, n WHERE gene IS NOT NULL GROUP BY gene
"""

IMPACT_COUNTS_BY_GENE_SQL = EFFECT_ENTRY_VIEW_SQL + r"""
SELECT nullif(parts[4], '') AS gene, nullif(parts[3], '') AS impact, count(*) AS n_effect_rows,
       count(DISTINCT {'f': source_file, 'l': line_no}) AS n_records, count(DISTINCT sample_id) AS n_samples
FROM e WHERE nullif(parts[4], '') IS NOT NULL AND nullif(parts[3], '') IS NOT NULL
GROUP BY nullif(parts[4], ''), nullif(parts[3], '')
"""

KNOWN_VARIANT_RATE_SQL = RECORD_VIEW_SQL + f""",
f AS (
  SELECT sample_id, {info_flag_sql('DB')} OR {info_flag_sql('1000G')} AS known,
         {info_flag_sql('COSMIC_C')} OR {info_flag_sql('COSMIC_NC')} AS cosmic
  FROM t)
SELECT sample_id, count(*) AS n_records, count(*) FILTER (WHERE known) AS n_known,
       count(*) FILTER (WHERE cosmic) AS n_cosmic,
       count(*) FILTER (WHERE known) / count(*) AS known_fraction
FROM f GROUP BY sample_id
"""

CALLER_COMBINATIONS_SQL = RECORD_VIEW_SQL + f""",
f AS (
  SELECT callers_count, {info_flag_sql('SEURAT')} AS seurat, {info_flag_sql('MUTECT')} AS mutect,
         {info_flag_sql('STRELKA')} AS strelka
  FROM t)
SELECT seurat, mutect, strelka, count(*) AS n_records,
       count(*) FILTER (WHERE callers_count IS NULL) AS n_count_missing,
       count(*) FILTER (WHERE callers_count IS NOT NULL
                        AND callers_count <> CAST(seurat AS INTEGER) + CAST(mutect AS INTEGER)
                                             + CAST(strelka AS INTEGER)) AS n_count_differs
FROM f GROUP BY seurat, mutect, strelka
"""


EFFECT_TERM_COUNTS_SQL = EFFECT_ENTRY_VIEW_SQL + r""",
x AS (
  SELECT source_file, line_no, sample_id, u.term
  FROM e, unnest(list_distinct(string_split(nullif(parts[2], ''), '&'))) AS u(term)
  WHERE nullif(parts[2], '') IS NOT NULL)
SELECT term, count(*) AS n_effect_rows, count(DISTINCT {'f': source_file, 'l': line_no}) AS n_records,
       count(DISTINCT sample_id) AS n_samples
FROM x GROUP BY term
"""

# Consensus single-base substitutions folded to the pyrimidine reference.
_SUBSTITUTIONS_SQL = RECORD_VIEW_SQL + r""",
sub AS (
  SELECT sample_id,
         CASE WHEN ref IN ('A', 'G') THEN translate(ref, 'ACGT', 'TGCA') ELSE ref END || '>' ||
         CASE WHEN ref IN ('A', 'G') THEN translate(alt, 'ACGT', 'TGCA') ELSE alt END AS substitution
  FROM t
  WHERE callers_count >= 2 AND ref IN ('A', 'C', 'G', 'T') AND alt IN ('A', 'C', 'G', 'T'))
"""

SUBSTITUTION_SPECTRUM_SQL = _SUBSTITUTIONS_SQL + r"""
SELECT sample_id, substitution, count(*) AS n_records FROM sub GROUP BY sample_id, substitution
"""

TRANSITION_TRANSVERSION_RATIO_SQL = _SUBSTITUTIONS_SQL + r""",
c AS (
  SELECT sample_id, count(*) FILTER (WHERE substitution IN ('C>T', 'T>C')) AS n_transitions,
         count(*) FILTER (WHERE substitution NOT IN ('C>T', 'T>C')) AS n_transversions
  FROM sub GROUP BY sample_id)
SELECT sample_id, n_transitions, n_transversions,
       CASE WHEN n_transversions <> 0 THEN n_transitions / n_transversions END AS ti_tv
FROM c
"""

# Effect rows whose effect has a 'synonymous_variant' term and a 'splice_*' term.
_SYNONYMOUS_SPLICE_SQL = EFFECT_ENTRY_VIEW_SQL + r""",
ss AS (
  SELECT *, nullif(parts[4], '') AS ann_gene, nullif(parts[2], '') AS ann_effect FROM e
  WHERE list_contains(string_split(nullif(parts[2], ''), '&'), 'synonymous_variant')
    AND len(list_filter(string_split(nullif(parts[2], ''), '&'), lambda x: starts_with(x, 'splice_'))) > 0)
"""

SYNONYMOUS_SPLICE_VARIANTS_SQL = _SYNONYMOUS_SPLICE_SQL + r"""
SELECT source_file, line_no, ann_index, sample_id, chrom, pos, ref, alt, ann_gene AS gene, ann_effect AS effect,
       callers_count
FROM ss
"""

SPLICE_SYNONYMOUS_BY_GENE_SQL = _SYNONYMOUS_SPLICE_SQL + r"""
SELECT ann_gene AS gene, count(DISTINCT sample_id) AS n_samples, count(DISTINCT source_file) AS n_files,
       count(DISTINCT {'f': source_file, 'l': line_no}) AS n_variants
FROM ss WHERE ann_gene IS NOT NULL GROUP BY ann_gene
"""

SAMPLE_GENE_PAIRS_SQL = RECORD_VIEW_SQL + r"""
SELECT sample_id, gene, count(*) AS n_variants, count(*) FILTER (WHERE impact = 'HIGH') AS n_high
FROM t WHERE callers_count >= 2 AND gene IS NOT NULL AND sample_id IS NOT NULL
GROUP BY sample_id, gene
"""


TUMOR_ALLELE_FRACTION_SQL = TUMOR_DEPTHS_VIEW_SQL + r"""
SELECT source_file, line_no, sample_id, ad_ref, ad_alt, dp, vaf FROM tv
"""

VAF_HISTOGRAM_SQL = TUMOR_DEPTHS_VIEW_SQL + r"""
SELECT sample_id, CAST(least(floor(vaf * 10), 9) AS INTEGER) AS bin, count(*) AS n_records
FROM tv WHERE callers_count >= 2 AND vaf IS NOT NULL
GROUP BY sample_id, CAST(least(floor(vaf * 10), 9) AS INTEGER)
"""

RNA_SUPPORTED_VARIANTS_SQL = RECORD_VIEW_SQL + f""",
rs AS (
  SELECT *, {info_int_sql('RNA_REF_COUNT')} AS rna_ref_count, {info_int_sql('RNA_ALT_COUNT')} AS rna_alt_count,
         {info_double_sql('RNA_ALT_FREQ')} AS rna_alt_freq
  FROM t)
SELECT source_file, line_no, sample_id, chrom, pos, ref, alt, rna_ref_count, rna_alt_count, rna_alt_freq, gene
FROM rs WHERE callers_count >= 2 AND rna_alt_count >= 1
"""

LOF_GENE_SUMMARY_SQL = LOF_ENTRY_VIEW_SQL + f""",
y AS (
  SELECT source_file, line_no, sample_id, nullif(parts[1], '') AS lof_gene, nullif(parts[2], '') AS lof_gene_id,
         {text_double_sql('parts[4]')} AS fraction
  FROM x)
SELECT lof_gene_id, min(lof_gene) AS lof_gene, count(DISTINCT {{'f': source_file, 'l': line_no}}) AS n_records,
       count(DISTINCT sample_id) AS n_samples, avg(fraction) AS mean_fraction
FROM y WHERE lof_gene_id IS NOT NULL GROUP BY lof_gene_id
"""

DAMAGING_CONSENSUS_SQL = RECORD_VIEW_SQL + r""",
d AS (
  SELECT *, list_transform(string_split(""" + info_value_sql("dbNSFP_MetaSVM_pred") + r""", ','),
                           lambda x: nullif(nullif(x, '.'), '')) AS svm,
         list_transform(string_split(""" + info_value_sql("dbNSFP_MetaLR_pred") + r""", ','),
                        lambda x: nullif(nullif(x, '.'), '')) AS lr
  FROM t WHERE callers_count >= 2)
SELECT source_file, line_no, sample_id, gene,
       CAST(len(list_filter(svm, lambda x: x = 'D')) AS INTEGER) AS n_svm_d,
       CAST(len(list_filter(lr, lambda x: x = 'D')) AS INTEGER) AS n_lr_d
FROM d WHERE list_contains(svm, 'D') AND list_contains(lr, 'D')
"""
