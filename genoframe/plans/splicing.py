"""Splicing damage: variants at the splice sites of the gene models, and what skipping an exon would do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import transcripts, vcf
from ..operators.joins import materialize
from .gene_models import FEATURE_VIEW_SQL, load_features
from .variants import RECORD_VIEW_SQL, consensus_df


def _has_term(matches) -> "F.Column":
    """Whether any annotation of the record has an effect term for which ``matches`` holds."""
    effects = F.transform("ann", lambda a: F.coalesce(a["effect"], F.lit("")))
    return F.coalesce(F.exists(effects, lambda effect: F.exists(F.split(effect, "&"), matches)), F.lit(False))


def site_hits(spark: SparkSession, data_dir: str, feats: DataFrame, pick: str | None = None) -> DataFrame:
    """Consensus variants at splice sites, with the site's transcript, intron and touching block."""
    variants = consensus_df(spark, data_dir, vcf.ann_array(["effect"]).alias("ann"), pick=pick)
    variants = (variants.withColumn("is_synonymous", _has_term(lambda term: term == "synonymous_variant"))
                .withColumn("is_splice", _has_term(lambda term: term.startswith("splice_"))).drop("ann", "callers_count"))
    sites = transcripts.splice_sites(transcripts.with_introns(transcripts.blocks(transcripts.region_rows(feats))))
    return transcripts.variants_at_sites(variants, sites)


def splice_site_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consensus variants within three exonic or eight intronic bases of an intron's end.

    The sites come from the gene models, so a change that its annotation calls merely
    synonymous is found too.
    """
    return site_hits(spark, data_dir, load_features(spark, data_dir)).select(
        "source_file", "line_no", "gtf_file", "transcript_id", F.col("STRAND").alias("strand"), "intron_start", "site",
        "offset", "is_synonymous", "is_splice")


def exon_skip_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exons with mutated splice sites, and whether leaving one out would shift the reading frame."""
    feats = load_features(spark, data_dir)
    block = transcripts.TRANSCRIPT + ["block_start", "block_end", "terminal"]
    # One row per exon, change and sample: a change that many files report is counted once.
    change = block + ["pos", "ref", "alt"]
    hits = materialize(site_hits(spark, data_dir, feats, pick="first").groupBy(*change, "sample_id")
                       .agg(F.max("is_synonymous").alias("is_synonymous")))
    changes = (hits.groupBy(*change).agg(F.max("is_synonymous").alias("is_synonymous")).groupBy(*block)
               .agg(F.count(F.lit(1)).alias("n_variants"), F.count_if("is_synonymous").alias("n_synonymous")))
    samples = hits.groupBy(*block).agg(F.count_distinct("sample_id").alias("n_samples"))
    coding = transcripts.coding_bases(changes.join(samples, block), feats)
    effect = (F.when(F.col("terminal"), "terminal").when(F.col("coding_bases") == 0, "noncoding")
              .when(F.col("coding_bases") % 3 == 0, "in_frame").otherwise("frameshift"))
    return coding.select("gtf_file", "transcript_id", F.col("SEQNAME").alias("chrom"), F.col("STRAND").alias("strand"),
                         F.col("block_start").cast("int"), F.col("block_end").cast("int"), "coding_bases", effect.alias("skip_effect"),
                         "n_variants", "n_synonymous", "n_samples")


def retained_introns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Introns that other transcripts of the same gene retain: known retention, not news about a tumor."""
    return transcripts.retained_introns(load_features(spark, data_dir)).select(
        "gtf_file", "gene_id", F.col("SEQNAME").alias("chrom"), F.col("STRAND").alias("strand"),
        F.col("intron_start").cast("int"), F.col("intron_end").cast("int"), "n_spliced", "n_retaining")


# Reference SQL (DuckDB, tables registered as views by name).  An intron starts after an exon
# end whose next position no exon of the transcript covers, and ends before the next exon.
def _exons_sql(region: str = "exon") -> str:
    return f"""
SELECT DISTINCT source_file AS gtf_file, gene_id, transcript_id, SEQNAME, STRAND,
       CAST("START" AS BIGINT) AS s, CAST("END" AS BIGINT) AS e
FROM ({FEATURE_VIEW_SQL} SELECT * FROM g) WHERE REGION = '{region}' AND transcript_id IS NOT NULL
  AND STRAND IN ('+', '-') AND "START" <= "END" """


_INTRONS_SQL = f"""
x AS ({_exons_sql()}),
i AS (
  SELECT a.gtf_file, a.gene_id, a.transcript_id, a.SEQNAME, a.STRAND, a.e + 1 AS s, min(b.s) - 1 AS e
  FROM x a JOIN x b USING (gtf_file, transcript_id, SEQNAME, STRAND)
  WHERE b.s > a.e + 1 AND NOT EXISTS (
    SELECT 1 FROM x c WHERE c.gtf_file = a.gtf_file AND c.transcript_id = a.transcript_id AND c.SEQNAME = a.SEQNAME
      AND c.STRAND = a.STRAND AND c.s <= a.e + 1 AND c.e > a.e)
  GROUP BY ALL)"""

_SITE_HITS_SQL = f"""
WITH {_INTRONS_SQL},
ends AS (
  SELECT DISTINCT i.* EXCLUDE (gene_id), lower, CASE WHEN lower = (STRAND = '+') THEN 'donor' ELSE 'acceptor' END AS site
  FROM i, (VALUES (true), (false)) AS v(lower)),
r AS (
  SELECT *, list_transform(coalesce(ann, []), lambda a: string_split(coalesce(string_split(a, '|')[2], ''), '&')) AS terms
  FROM ({RECORD_VIEW_SQL} SELECT * FROM t) WHERE callers_count >= 2),
h AS (
  SELECT r.*, ends.*, CASE WHEN lower THEN pos - s ELSE e - pos END AS inward
  FROM r JOIN ends ON r.chrom = ends.SEQNAME AND pos BETWEEN s - 3 AND e + 3),
hits AS (
  SELECT *, CAST(CASE WHEN inward >= 0 THEN inward + 1 ELSE inward END AS INTEGER) AS "offset",
         list_contains(flatten(terms), 'synonymous_variant') AS is_synonymous,
         len(list_filter(flatten(terms), lambda x: starts_with(x, 'splice_'))) > 0 AS is_splice
  FROM h WHERE inward BETWEEN -3 AND 7 AND (inward < 0 OR pos BETWEEN s AND e))
"""

SPLICE_SITE_VARIANTS_SQL = _SITE_HITS_SQL + """
SELECT source_file, line_no, gtf_file, transcript_id, STRAND AS strand, s AS intron_start, site, "offset",
       is_synonymous, is_splice
FROM hits
"""

# A transcript retains an intron if it covers the position before it and no block of it ends up to the intron's end.
# Positions are listed one by one here: a block is a run of covered positions without a gap.
EXON_SKIP_EFFECTS_SQL = _SITE_HITS_SQL + f""",
p AS (
  SELECT DISTINCT gtf_file, transcript_id, SEQNAME, STRAND, unnest(generate_series(s, e)) AS spot FROM x
  WHERE (gtf_file, transcript_id, SEQNAME, STRAND) IN (SELECT (gtf_file, transcript_id, SEQNAME, STRAND) FROM hits)),
n AS (SELECT *, spot - row_number() OVER (PARTITION BY gtf_file, transcript_id, SEQNAME, STRAND ORDER BY spot) AS island FROM p),
c AS (SELECT DISTINCT gtf_file, transcript_id, SEQNAME, STRAND, unnest(generate_series(s, e)) AS spot, 1 AS coding
      FROM ({_exons_sql('CDS')})),
b AS (
  SELECT gtf_file, transcript_id, SEQNAME, STRAND, min(n.spot) AS block_start, max(n.spot) AS block_end, count(coding) AS coding_bases
  FROM n LEFT JOIN c USING (gtf_file, transcript_id, SEQNAME, STRAND, spot)
  GROUP BY gtf_file, transcript_id, SEQNAME, STRAND, island),
w AS (
  SELECT *, block_start = min(block_start) OVER t OR block_end = max(block_end) OVER t AS terminal
  FROM b WINDOW t AS (PARTITION BY gtf_file, transcript_id, SEQNAME, STRAND))
SELECT gtf_file, transcript_id, SEQNAME AS chrom, STRAND AS strand, CAST(block_start AS INTEGER) AS block_start,
       CAST(block_end AS INTEGER) AS block_end, coding_bases,
       CASE WHEN terminal THEN 'terminal' WHEN coding_bases = 0 THEN 'noncoding' WHEN coding_bases % 3 = 0 THEN 'in_frame'
            ELSE 'frameshift' END AS skip_effect,
       count(DISTINCT {{'p': pos, 'r': ref, 'a': alt}}) AS n_variants,
       count(DISTINCT {{'p': pos, 'r': ref, 'a': alt}}) FILTER (WHERE is_synonymous) AS n_synonymous,
       count(DISTINCT sample_id) AS n_samples
FROM w JOIN hits USING (gtf_file, transcript_id, SEQNAME, STRAND)
WHERE (lower AND block_end = s - 1) OR (NOT lower AND block_start = e + 1)
GROUP BY ALL
"""

RETAINED_INTRONS_SQL = f"""
WITH {_INTRONS_SQL.replace("USING (", "USING (gene_id, ").replace("WHERE c.gtf_file", "WHERE c.gene_id = a.gene_id AND c.gtf_file")},
d AS (SELECT gtf_file, gene_id, SEQNAME, STRAND, s, e, count(DISTINCT transcript_id) AS n_spliced FROM i GROUP BY ALL),
stops AS (
  SELECT * FROM x a WHERE NOT EXISTS (
    SELECT 1 FROM x c WHERE c.gene_id = a.gene_id AND c.gtf_file = a.gtf_file AND c.transcript_id = a.transcript_id
      AND c.SEQNAME = a.SEQNAME AND c.STRAND = a.STRAND AND c.s <= a.e + 1 AND c.e > a.e)),
k AS (
  SELECT DISTINCT d.*, x.transcript_id FROM d JOIN x USING (gtf_file, gene_id, SEQNAME, STRAND)
  WHERE d.s - 1 BETWEEN x.s AND x.e)
SELECT gtf_file, gene_id, SEQNAME AS chrom, STRAND AS strand, CAST(s AS INTEGER) AS intron_start, CAST(e AS INTEGER) AS intron_end,
       n_spliced, count(*) AS n_retaining
FROM k WHERE NOT EXISTS (
  SELECT 1 FROM stops WHERE stops.gtf_file = k.gtf_file AND stops.gene_id = k.gene_id AND stops.SEQNAME = k.SEQNAME
    AND stops.STRAND = k.STRAND AND stops.transcript_id = k.transcript_id AND stops.e BETWEEN k.s - 1 AND k.e)
GROUP BY ALL
"""
