"""Gene-model jobs over the ``gtf_lines`` table of a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; the heavy
lifting lives in :mod:`genoframe.operators.gtf`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import gtf
from ..operators.quality import repeated_texts, write_quarantine
from ..session import job_folder
from ..sources.lines import read_line_table, table_path

GTF_TABLE = "gtf_lines"


def gtf_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(data_dir, GTF_TABLE))


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return gtf.features(gtf_lines(spark, data_dir))


def gtf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feature rows with the attribute map and integer exon number."""
    return load_features(spark, data_dir)


def gtf_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feature and attribute key after repeated keys are resolved."""
    return gtf.attributes(load_features(spark, data_dir))


def feature_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """``LENGTH = END - START`` for every feature row."""
    return gtf.with_length(load_features(spark, data_dir)).select(
        "source_file", "line_no", "FEATURE", "REGION", "START", "END", "LENGTH")


def short_coding_rows(spark: SparkSession, data_dir: str, region: str | None = None) -> DataFrame:
    return gtf.short_coding(load_features(spark, data_dir), region=region).select(
        "source_file", "line_no", "REGION", "START", "END", "LENGTH")


def short_coding_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protein-coding features shorter than 400 bases, any region."""
    return short_coding_rows(spark, data_dir)


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 short protein-coding features by (source_file, line_no)."""
    return gtf.preview(short_coding_rows(spark, data_dir), 20)


def length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of short protein-coding lengths."""
    return gtf.length_summary(short_coding_rows(spark, data_dir))


def length_median_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and mode of short protein-coding lengths."""
    return gtf.length_median_mode(short_coding_rows(spark, data_dir))


def exon_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length summary restricted to exon rows."""
    return gtf.length_summary(short_coding_rows(spark, data_dir, region="exon"))


def length_by_biotype_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length statistics for every (biotype, region) pair."""
    return gtf.length_by_biotype_region(gtf.with_length(load_features(spark, data_dir)))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and upper percentiles of short protein-coding lengths."""
    return gtf.approx_quantiles(short_coding_rows(spark, data_dir))


def gene_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and gene: chromosome, name, span, transcripts and exon rows."""
    return gtf.gene_spans(load_features(spark, data_dir))


def transcript_exon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and transcript: exon rows and exonic bases."""
    return gtf.transcript_exon_counts(load_features(spark, data_dir))


def merged_exon_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disjoint exonic regions per file and gene."""
    return gtf.merged_exon_regions(load_features(spark, data_dir))


def gene_model_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene across releases: files present, distinct spans, first and last file."""
    return gtf.release_diff(gene_spans(spark, data_dir))


def gtf_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature lines repeated within a gene-model file."""
    rows = gtf.features(gtf_lines(spark, data_dir), keep_text=True) \
        .select("source_file", "line_no", "value", "REGION", "START")
    return repeated_texts(rows, extra=("REGION", "START")).select(
        "source_file", "first_line_no", "n_copies", "REGION", "START")


def quarantine_gtf_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write bad feature lines with a reason to ``quarantine_path``; return the good feature rows."""
    classified = gtf.classify_lines(lines)
    bad = classified.filter(F.col("reason").isNotNull()) \
        .select("source_file", "line_no", "reason", "value")
    write_quarantine(bad, quarantine_path)
    return gtf.features(classified.filter(~F.col("skipped") & F.col("reason").isNull()))


def gtf_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad GTF feature lines with their reason, as written to the quarantine table."""
    path = job_folder(spark, "gtf_quarantine")
    quarantine_gtf_lines(gtf_lines(spark, data_dir), path)
    return spark.read.parquet(path)


def import_features(lines: DataFrame, target: str, fmt: str = "parquet", mode: str = "append") -> DataFrame:
    """Write parsed features to ``target`` and return per-file import counts.

    Comment and blank lines are skipped; bad coordinates become NULL rather
    than failing the import.  Counts: lines, skipped, features written and
    features with a NULL coordinate.  Law: n_lines = n_skipped + n_features.
    """
    gtf.features(lines).write.format(fmt).mode(mode).save(target)
    c = gtf.classify_lines(lines)
    return c.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("skipped")).alias("n_skipped"),
        F.count_if(~F.col("skipped")).alias("n_features"),
        F.count_if(F.coalesce(F.col("bad_coordinates"), F.lit(False))).alias("n_bad_coordinates"))


def read_features(spark: SparkSession, source: str, fmt: str = "parquet", **options) -> DataFrame:
    """Load a stored features table (any Spark format; a connector may be named)."""
    return spark.read.format(fmt).options(**options).load(source)


def gtf_feature_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the gene-model files into a features table; per-file counts."""
    return import_features(gtf_lines(spark, data_dir), job_folder(spark, "features"))


def exon_length_report(spark: SparkSession, data_dir: str, preview_rows: int = 20,
                       show: bool = True) -> DataFrame:
    """The exon-length analysis on the stored features table: preview and five statistics."""
    target = job_folder(spark, "features")
    import_features(gtf_lines(spark, data_dir), target)
    stored = read_features(spark, target)
    short = gtf.short_coding(stored).select("source_file", "line_no", "REGION", "START", "END", "LENGTH")
    if show:
        gtf.preview(short, preview_rows).show(preview_rows, truncate=False)
    return gtf.length_summary(short)


# Reference SQL (DuckDB, tables registered as views by name) stating what some
# of the queries above return, used by the test suite as an independent check.
_FEATURES_SQL = r"""
WITH l AS (
  SELECT source_file, line_no,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS v
  FROM gtf_lines),
f AS (
  SELECT source_file, line_no, string_split(v, chr(9)) AS p
  FROM l WHERE v <> '' AND NOT starts_with(v, '#')),
t AS (
  SELECT source_file, line_no, p[2] AS FEATURE, p[3] AS REGION,
         CASE WHEN regexp_full_match(p[4], '[0-9]+') THEN TRY_CAST(p[4] AS INTEGER) END AS "START",
         CASE WHEN regexp_full_match(p[5], '[0-9]+') THEN TRY_CAST(p[5] AS INTEGER) END AS "END"
  FROM f)
"""

FEATURE_LENGTHS_SQL = _FEATURES_SQL + r"""
SELECT source_file, line_no, FEATURE, REGION, "START", "END", "END" - "START" AS LENGTH FROM t
"""

_SHORT_SQL = _FEATURES_SQL + r""",
s AS (SELECT source_file, line_no, REGION, "END" - "START" AS LENGTH FROM t
      WHERE FEATURE = 'protein_coding' AND "END" - "START" < 400)
"""

LENGTH_SUMMARY_SQL = _SHORT_SQL + r"""
SELECT CAST(count(LENGTH) AS BIGINT) AS n, avg(LENGTH) AS mean_length,
       stddev_samp(LENGTH) AS stddev_length, min(LENGTH) AS min_length, max(LENGTH) AS max_length
FROM s
"""

EXON_LENGTH_SUMMARY_SQL = _SHORT_SQL + r"""
SELECT CAST(count(LENGTH) AS BIGINT) AS n, avg(LENGTH) AS mean_length,
       stddev_samp(LENGTH) AS stddev_length, min(LENGTH) AS min_length, max(LENGTH) AS max_length
FROM s WHERE REGION = 'exon'
"""

LENGTH_MEDIAN_MODE_SQL = _SHORT_SQL + r"""
SELECT CAST(quantile_cont(LENGTH, 0.5) AS DOUBLE) AS median_length,
       (SELECT LENGTH FROM s GROUP BY LENGTH ORDER BY count(*) DESC, LENGTH LIMIT 1) AS mode_length
FROM s
"""

# Feature rows with the attribute keys ``ak`` and values ``av`` of each row.
FEATURE_VIEW_SQL = r"""
WITH l AS (
  SELECT source_file, line_no,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS v
  FROM gtf_lines),
f AS (
  SELECT source_file, line_no, string_split(v, chr(9)) AS p
  FROM l WHERE v <> '' AND NOT starts_with(v, '#')),
a AS (
  SELECT source_file, line_no, p[1] AS SEQNAME, p[3] AS REGION, p[7] AS STRAND,
         CASE WHEN regexp_full_match(p[4], '[0-9]+') THEN TRY_CAST(p[4] AS INTEGER) END AS "START",
         CASE WHEN regexp_full_match(p[5], '[0-9]+') THEN TRY_CAST(p[5] AS INTEGER) END AS "END",
         regexp_extract_all(p[9], '([A-Za-z0-9_]+)\s+"([^"]*)"', 1) AS ak,
         regexp_extract_all(p[9], '([A-Za-z0-9_]+)\s+"([^"]*)"', 2) AS av
  FROM f),
g AS (
  SELECT *,
         av[len(ak) + 1 - list_position(list_reverse(ak), 'gene_id')] AS gene_id,
         av[len(ak) + 1 - list_position(list_reverse(ak), 'gene_name')] AS gene_name,
         av[len(ak) + 1 - list_position(list_reverse(ak), 'transcript_id')] AS transcript_id
  FROM a)
"""

GENE_SPANS_SQL = FEATURE_VIEW_SQL + r"""
SELECT source_file, gene_id, arg_min_null(SEQNAME, line_no) AS seqname,
       arg_min_null(gene_name, line_no) AS gene_name, min("START") AS gene_start, max("END") AS gene_end,
       CAST(count(DISTINCT transcript_id) AS BIGINT) AS n_transcripts,
       CAST(count(*) FILTER (WHERE REGION = 'exon') AS BIGINT) AS n_exons
FROM g WHERE gene_id IS NOT NULL GROUP BY source_file, gene_id
"""

TRANSCRIPT_EXON_COUNTS_SQL = FEATURE_VIEW_SQL + r"""
SELECT source_file, transcript_id, arg_min_null(gene_id, line_no) AS gene_id,
       CAST(count(*) AS BIGINT) AS n_exons,
       CAST(coalesce(sum(CASE WHEN "START" <= "END" THEN CAST("END" AS BIGINT) - "START" + 1 END), 0) AS BIGINT)
         AS exon_bases
FROM g WHERE REGION = 'exon' AND transcript_id IS NOT NULL GROUP BY source_file, transcript_id
"""

SHORT_CODING_FEATURES_SQL = _FEATURES_SQL + r"""
SELECT source_file, line_no, REGION, "START", "END", "END" - "START" AS LENGTH
FROM t WHERE FEATURE = 'protein_coding' AND "END" - "START" < 400
"""

LENGTH_BY_BIOTYPE_REGION_SQL = _FEATURES_SQL + r""",
n AS (SELECT *, "END" - "START" AS LENGTH FROM t)
SELECT FEATURE, REGION, count(*) AS n_features, count(LENGTH) AS n_lengths, avg(LENGTH) AS mean_length,
       min(LENGTH) AS min_length, max(LENGTH) AS max_length,
       CAST(quantile_cont(LENGTH, 0.5) AS DOUBLE) AS median_length
FROM n GROUP BY FEATURE, REGION
"""

GTF_ATTRIBUTES_SQL = FEATURE_VIEW_SQL + r"""
SELECT DISTINCT source_file, line_no, k AS attr_key, av[len(ak) + 1 - list_position(list_reverse(ak), k)] AS attr_value
FROM g, unnest(ak) AS u(k)
"""

GTF_DUPLICATE_LINES_SQL = r"""
WITH l AS (
  SELECT source_file, line_no,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS v
  FROM gtf_lines),
f AS (
  SELECT source_file, line_no, v, string_split(v, chr(9)) AS p
  FROM l WHERE v <> '' AND NOT starts_with(v, '#'))
SELECT source_file, min(line_no) AS first_line_no, count(*) AS n_copies,
       arg_min_null(p[3], line_no) AS REGION,
       arg_min_null(CASE WHEN regexp_full_match(p[4], '[0-9]+') THEN TRY_CAST(p[4] AS INTEGER) END, line_no)
         AS "START"
FROM f GROUP BY source_file, v HAVING count(*) >= 2
"""

FEATURE_PREVIEW_SQL = SHORT_CODING_FEATURES_SQL + r"""
ORDER BY source_file, line_no LIMIT 20
"""

MERGED_EXON_REGIONS_SQL = FEATURE_VIEW_SQL + r""",
ex AS (
  SELECT source_file, gene_id, "START" AS s, "END" AS e FROM g
  WHERE REGION = 'exon' AND gene_id IS NOT NULL AND "START" IS NOT NULL AND "END" IS NOT NULL
    AND "START" <= "END"),
w AS (
  SELECT *, max(e) OVER (PARTITION BY source_file, gene_id ORDER BY s, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM ex),
grp AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR s > CAST(prev_end AS BIGINT) + 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY source_file, gene_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS rid
  FROM w)
SELECT source_file, gene_id, min(s) AS region_start, max(e) AS region_end, count(*) AS n_exons
FROM grp GROUP BY source_file, gene_id, rid
"""

GENE_MODEL_RELEASE_DIFF_SQL = FEATURE_VIEW_SQL + r""",
sp AS (
  SELECT source_file, gene_id, arg_min_null(SEQNAME, line_no) AS seqname, min("START") AS gene_start,
         max("END") AS gene_end
  FROM g WHERE gene_id IS NOT NULL GROUP BY source_file, gene_id)
SELECT gene_id, count(DISTINCT source_file) AS n_files,
       count(DISTINCT {'s': seqname, 'a': gene_start, 'b': gene_end}) AS n_spans,
       min(source_file) AS first_file, max(source_file) AS last_file
FROM sp GROUP BY gene_id
"""

# The exon-length report returns the length summary of the stored features,
# which hold the same rows as the parsed lines.
EXON_LENGTH_REPORT_SQL = LENGTH_SUMMARY_SQL

GTF_LINE_QUARANTINE_SQL = r"""
WITH l AS (
  SELECT source_file, line_no,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS v
  FROM gtf_lines),
f AS (
  SELECT source_file, line_no, v, string_split(v, chr(9)) AS p,
         CASE WHEN regexp_full_match(string_split(v, chr(9))[4], '[0-9]+')
              THEN TRY_CAST(string_split(v, chr(9))[4] AS INTEGER) END AS s,
         CASE WHEN regexp_full_match(string_split(v, chr(9))[5], '[0-9]+')
              THEN TRY_CAST(string_split(v, chr(9))[5] AS INTEGER) END AS e
  FROM l WHERE v <> '' AND NOT starts_with(v, '#')),
r AS (
  SELECT source_file, line_no, v,
         CASE WHEN len(p) < 9 THEN 'few_fields' WHEN s IS NULL OR e IS NULL THEN 'bad_coordinate'
              WHEN s > e THEN 'reversed' END AS reason
  FROM f)
SELECT source_file, line_no, reason, v AS value FROM r WHERE reason IS NOT NULL
"""
