"""Cohort analyses over each sample's current variants: exported alleles, clusters, rates, changes and look-alikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import deliveries, gtf, mutations, similarity, vcf
from ..operators.intervals import nearest_interval, point_in_interval
from ..session import job_folder
from .gene_models import FEATURE_VIEW_SQL, GENE_SPANS_SQL, MERGED_EXON_REGIONS_SQL, load_features
from .variants import (RECORD_VIEW_SQL, TUMOR_DEPTHS_SQL, VCF_ANNOTATIONS_SQL, VCF_FILE_LISTING_SQL, VCF_SAMPLE_IDS_SQL,
                       consensus_df, int_sql, site, vcf_inputs)

# Plain tab-separated text: no quotes, and missing values are empty fields.
TABBED = {"sep": "\t", "header": True, "nullValue": "", "quote": "", "escape": "",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
BASES = ["A", "C", "G", "T"]
MUTATION_COLUMNS = ["source_file", "line_no", "allele_index", "Hugo_Symbol", "Chromosome", "Start_Position", "End_Position",
                    "Variant_Type", "Reference_Allele", "Tumor_Seq_Allele2", "Tumor_Sample_Barcode", "Consequence", "HGVSp",
                    "t_depth", "t_ref_count", "t_alt_count"]


def current_consensus(spark: SparkSession, data_dir: str, *columns, min_callers: int = 2) -> DataFrame:
    """Consensus records with a position from each sample's latest delivery."""
    found = deliveries.current_records(vcf_inputs(spark, data_dir), *site(*deliveries.VARIANT), vcf.callers_count(), *columns)
    return found.filter((F.col("callers_count") >= min_callers) & F.col("pos").isNotNull())


def distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct ``(sample_key, chrom, pos, ref, alt)`` of the current consensus records."""
    return current_consensus(spark, data_dir).select("sample_key", *deliveries.VARIANT).distinct()


def write_mutation_table(rows: DataFrame, target: str, mode: str = "errorifexists") -> None:
    """Write tab-separated text with a header row; missing values are empty fields."""
    rows.write.mode(mode).csv(target, emptyValue="", **TABBED)


def mutation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per alternative allele of the current consensus variants, with its most severe annotation."""
    fields = ["allele", "effect", "impact", "gene", "hgvs_p"]
    rows = current_consensus(spark, data_dir, vcf.ann_array(fields).alias("ann"), vcf.genotype_struct(1).alias("tumor"),
                             vcf.genotype_value(1, "AD").alias("depths"))
    rows = mutations.trim_alleles(mutations.alleles(rows.filter(F.col("ref").isNotNull() & F.col("alt").isNotNull())))
    rows = rows.withColumn("top", mutations.most_severe(F.col("ann"), F.col("allele")))
    named = {"Hugo_Symbol": "top.gene", "Chromosome": "chrom", "Tumor_Sample_Barcode": "sample_key", "Consequence": "top.effect",
             "HGVSp": "top.hgvs_p", "t_depth": "tumor.dp", "t_ref_count": "tumor.ad_ref"}
    rows = rows.select("*", *[F.col(source).alias(name) for name, source in named.items()],
                       mutations.allele_depth(F.col("depths")).alias("t_alt_count"))
    return rows.select(*MUTATION_COLUMNS)


def cohort_mutation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current consensus variants as tab-separated text and return the exported rows."""
    rows, target = mutation_rows(spark, data_dir), job_folder(spark, "mutation_table")
    write_mutation_table(rows, target)
    return spark.read.schema(rows.schema).csv(target, **TABBED)


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants that each corrected delivery of a sample added, removed or recounted."""
    return deliveries.changes(vcf_inputs(spark, data_dir))


def mutation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Showers of closely spaced substitutions along each tumor's chromosomes."""
    rows = current_consensus(spark, data_dir).filter(F.col("ref").isin(BASES) & F.col("alt").isin(BASES))
    return mutations.position_clusters(rows, ["sample_key", "chrom"])


def gene_exonic_mutation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current consensus variants per exonic base of every gene of every gene-model file."""
    feats = load_features(spark, data_dir)
    gene = ["gtf_file", "gene_id"]
    spans = gtf.gene_spans(feats).select("source_file", "gene_id", "seqname")
    regions = (gtf.merged_exon_regions(feats).join(spans, ["source_file", "gene_id"])
               .select(F.col("source_file").alias("gtf_file"), "gene_id", "seqname", "region_start", "region_end"))
    bases = F.col("region_end").cast("bigint") - F.col("region_start") + 1
    sizes = regions.groupBy(*gene).agg(F.sum(bases).alias("exonic_bases"))
    # Regions of a gene are disjoint, so a variant meets each gene once at most.
    hits = point_in_interval(distinct_sites(spark, data_dir), regions, chrom="seqname", start="region_start", end="region_end")
    counts = (hits.groupBy(*gene, "sample_key").agg(F.count(F.lit(1)).alias("n")).groupBy(*gene)
              .agg(F.sum("n").alias("n_variants"), F.count(F.lit(1)).alias("n_samples")))
    none = F.lit(0).cast("bigint")
    return (sizes.join(counts, gene, "left")
            .select(*gene, "exonic_bases", F.coalesce("n_variants", none).alias("n_variants"),
                    F.coalesce("n_samples", none).alias("n_samples"))
            .withColumn("variants_per_mb", F.col("n_variants") * 1_000_000 / F.col("exonic_bases")))


def sample_nearest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every sample the one whose variants are most like its own: swapped, mixed or doubly registered tumors."""
    sites = distinct_sites(spark, data_dir).select("sample_key", F.struct(*deliveries.VARIANT).alias("site"))
    return similarity.nearest_sets(sites, "sample_key", "site").select(
        "sample_key", F.col("size").alias("n_sites"), "match_key", "n_shared", "similarity")


def variant_nearest_exon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest exon of each consensus variant that lies in none."""
    records = consensus_df(spark, data_dir, pick=None).filter(F.col("pos").isNotNull()).select("source_file", "line_no", "chrom", "pos")
    exons = load_features(spark, data_dir).filter((F.col("REGION") == "exon") & (F.col("START") <= F.col("END"))).select(
        "SEQNAME", "START", "END", F.struct(F.col("source_file").alias("gtf_file"), F.col("line_no").alias("gtf_line_no"),
                                            F.col("ATTRIBUTES")["gene_id"].alias("gene_id")).alias("exon"))
    found = nearest_interval(records.select("chrom", "pos").distinct(), exons, name="exon")
    return records.join(found, ["chrom", "pos"]).select("source_file", "line_no", "distance", "side", "exon.*")


# Reference SQL (DuckDB, tables registered as views by name).  ``o`` holds the deliveries of each
# sample in order, and ``c`` the consensus records of the latest ones.
CURRENT_SQL = f"""
WITH r AS MATERIALIZED ({RECORD_VIEW_SQL} SELECT * FROM t),
d AS (
  SELECT source_file, landed_at, coalesce(sample_id_first, source_file) AS sample_key
  FROM ({VCF_FILE_LISTING_SQL}) JOIN ({VCF_SAMPLE_IDS_SQL}) USING (source_file)),
o AS (
  SELECT *, lag(source_file) OVER s AS previous_file, lead(source_file) OVER s AS next_file
  FROM d WINDOW s AS (PARTITION BY sample_key ORDER BY landed_at, source_file)),
c AS MATERIALIZED (
  SELECT r.*, sample_key FROM r JOIN o USING (source_file)
  WHERE next_file IS NULL AND callers_count >= 2 AND pos IS NOT NULL)
"""

COHORT_MUTATION_TABLE_SQL = CURRENT_SQL + f""",
a AS (
  SELECT c.*, CAST(i AS INTEGER) AS allele_index, string_split(alt, ',')[i] AS allele
  FROM c, generate_series(1, len(string_split(alt, ','))) AS g(i) WHERE ref IS NOT NULL AND alt IS NOT NULL),
n AS (
  SELECT *, CASE WHEN ref = allele THEN 0 ELSE (
    SELECT max(k) FROM generate_series(0, least(len(ref), len(allele))) AS s(k) WHERE ref[1:k] = allele[1:k]) END AS shared
  FROM a),
m AS (
  SELECT *, ref[shared + 1:] AS x, allele[shared + 1:] AS y, len(ref) - shared AS r, len(allele) - shared AS l, pos + shared AS p
  FROM n),
t AS (
  SELECT source_file, line_no, allele, arg_min(struct_pack(gene := gene, effect := effect, hgvs_p := hgvs_p),
         (coalesce(list_position(['HIGH', 'MODERATE', 'LOW', 'MODIFIER'], impact), 5), ann_index)) AS top
  FROM ({VCF_ANNOTATIONS_SQL}) GROUP BY ALL)
SELECT m.source_file, m.line_no, allele_index, top.gene AS Hugo_Symbol, chrom AS Chromosome,
       CASE WHEN r = 0 THEN p - 1 ELSE p END AS Start_Position, CASE WHEN r = 0 THEN p ELSE p + r - 1 END AS End_Position,
       CASE WHEN r < l THEN 'INS' WHEN r > l THEN 'DEL' WHEN r = 1 THEN 'SNP' WHEN r = 2 THEN 'DNP' WHEN r = 3 THEN 'TNP'
            ELSE 'ONP' END AS Variant_Type,
       CASE WHEN r = 0 THEN '-' ELSE x END AS Reference_Allele, CASE WHEN l = 0 THEN '-' ELSE y END AS Tumor_Seq_Allele2,
       sample_key AS Tumor_Sample_Barcode, top.effect AS Consequence, top.hgvs_p AS HGVSp, dp AS t_depth,
       {int_sql('depths[1]')} AS t_ref_count, {int_sql('depths[allele_index + 1]')} AS t_alt_count
FROM m JOIN ({TUMOR_DEPTHS_SQL}) USING (source_file, line_no) LEFT JOIN t USING (source_file, line_no, allele)
"""

MUTATION_CLUSTERS_SQL = CURRENT_SQL + """,
p AS (SELECT DISTINCT sample_key, chrom, pos FROM c WHERE ref IN ('A', 'C', 'G', 'T') AND alt IN ('A', 'C', 'G', 'T')),
s AS (SELECT *, coalesce(pos - lag(pos) OVER w > 1000, true) AS opens FROM p WINDOW w AS (PARTITION BY sample_key, chrom ORDER BY pos)),
k AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY sample_key, chrom ORDER BY pos) AS cluster FROM s)
SELECT sample_key, chrom, min(pos) AS cluster_start, max(pos) AS cluster_end, count(*) AS n_positions
FROM k GROUP BY sample_key, chrom, cluster HAVING count(*) >= 6
"""

REDELIVERY_CHANGES_SQL = CURRENT_SQL + """,
v AS (SELECT source_file, chrom, pos, ref, alt, max(callers_count) AS n FROM r GROUP BY ALL),
later AS (SELECT o.*, chrom, pos, ref, alt, n FROM o JOIN v USING (source_file) WHERE previous_file IS NOT NULL),
earlier AS (SELECT o.*, chrom, pos, ref, alt, n FROM o JOIN v ON v.source_file = o.previous_file),
b AS (
  SELECT coalesce(l.sample_key, e.sample_key) AS sample_key, coalesce(l.source_file, e.source_file) AS source_file,
         coalesce(l.previous_file, e.previous_file) AS previous_file, coalesce(l.chrom, e.chrom) AS chrom,
         coalesce(l.pos, e.pos) AS pos, coalesce(l.ref, e.ref) AS ref, coalesce(l.alt, e.alt) AS alt,
         CASE WHEN e.source_file IS NULL THEN 'added' WHEN l.source_file IS NULL THEN 'removed'
              WHEN e.n IS DISTINCT FROM l.n THEN 'recounted' END AS change, e.n AS old_callers_count, l.n AS new_callers_count
  FROM later l FULL JOIN earlier e ON l.source_file = e.source_file AND l.chrom = e.chrom AND l.pos IS NOT DISTINCT FROM e.pos
    AND l.ref IS NOT DISTINCT FROM e.ref AND l.alt IS NOT DISTINCT FROM e.alt)
SELECT * FROM b WHERE change IS NOT NULL
"""

GENE_EXONIC_MUTATION_RATE_SQL = CURRENT_SQL + f""",
v AS (SELECT DISTINCT sample_key, chrom, pos, ref, alt FROM c),
g AS (SELECT source_file AS gtf_file, gene_id, seqname, region_start, region_end
      FROM ({MERGED_EXON_REGIONS_SQL}) JOIN ({GENE_SPANS_SQL}) USING (source_file, gene_id)),
z AS (SELECT gtf_file, gene_id, CAST(sum(CAST(region_end AS BIGINT) - region_start + 1) AS BIGINT) AS exonic_bases FROM g GROUP BY ALL),
h AS (SELECT gtf_file, gene_id, count(*) AS n_variants, count(DISTINCT sample_key) AS n_samples
      FROM g JOIN v ON chrom = seqname AND pos BETWEEN region_start AND region_end GROUP BY ALL)
SELECT gtf_file, gene_id, exonic_bases, coalesce(n_variants, 0) AS n_variants, coalesce(n_samples, 0) AS n_samples,
       coalesce(n_variants, 0) * 1000000 / exonic_bases AS variants_per_mb
FROM z LEFT JOIN h USING (gtf_file, gene_id)
"""

SAMPLE_NEAREST_MATCH_SQL = CURRENT_SQL + """,
v AS (SELECT DISTINCT sample_key, {'c': chrom, 'p': pos, 'r': ref, 'a': alt} AS site FROM c),
n AS (SELECT sample_key, count(*) AS n_sites FROM v GROUP BY ALL),
p AS (SELECT a.sample_key, b.sample_key AS match_key, count(*) AS n_shared
      FROM v a JOIN v b ON a.site IS NOT DISTINCT FROM b.site AND a.sample_key <> b.sample_key GROUP BY ALL),
s AS (SELECT p.*, n_shared / (a.n_sites + b.n_sites - n_shared) AS similarity
      FROM p JOIN n a USING (sample_key) JOIN n b ON b.sample_key = match_key),
k AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY sample_key ORDER BY similarity DESC, match_key) = 1)
SELECT sample_key, n_sites, match_key, coalesce(n_shared, 0) AS n_shared, coalesce(similarity, 0) AS similarity
FROM n LEFT JOIN k USING (sample_key)
"""

VARIANT_NEAREST_EXON_SQL = f"""
WITH r AS MATERIALIZED ({RECORD_VIEW_SQL} SELECT source_file, line_no, chrom, pos FROM t WHERE callers_count >= 2 AND pos IS NOT NULL),
x AS MATERIALIZED (
  SELECT source_file AS gtf_file, line_no AS gtf_line_no, gene_id, SEQNAME, CAST("START" AS BIGINT) AS s, CAST("END" AS BIGINT) AS e
  FROM ({FEATURE_VIEW_SQL} SELECT * FROM g) WHERE REGION = 'exon' AND "START" <= "END"),
p AS (
  SELECT r.*, greatest(s - pos, pos - e) AS distance, CASE WHEN s > pos THEN 'above' ELSE 'below' END AS side, gtf_file, gtf_line_no, gene_id
  FROM r LEFT JOIN x ON SEQNAME = chrom),
b AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY distance, gtf_file, gtf_line_no) = 1)
SELECT source_file, line_no, distance, CASE WHEN distance IS NOT NULL THEN side END AS side, gtf_file, gtf_line_no, gene_id
FROM b WHERE distance IS NULL OR distance > 0
"""
