"""Variant jobs over the ``vcf_lines`` table of a data folder: parsing and record-level views.

Input files are the names ending in '.vcf' directly inside the landing
directory ``vcf/`` of the table; each function takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import vcf
from ..operators.ordering import ordinal_within
from ..operators.quality import repeated_texts, write_quarantine
from ..functions.time import utc_date
from ..session import job_folder
from ..sources.lines import read_line_table, table_path

VCF_TABLE = "vcf_lines"
# Landing directory of the VCF files inside the line table, and the input suffix.
VCF_DIR = "vcf/"
VCF_SUFFIX = ".vcf"

ANN_NARROW = ["effect", "impact", "gene", "gene_id", "feature_id", "biotype", "hgvs_c", "hgvs_p"]


def vcf_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the input VCF files (carriage returns removed)."""
    return vcf.input_lines(read_line_table(spark, table_path(data_dir, VCF_TABLE)), VCF_DIR, VCF_SUFFIX)


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The materialised per-file sample table (broadcast when small)."""
    return vcf.sample_dimension(vcf_inputs(spark, data_dir))


def records(spark: SparkSession, data_dir: str, *columns, pick: str | None = "first") -> DataFrame:
    """Parsed records with ``columns``, tagged with the file's sample id unless ``pick`` is None."""
    inputs = vcf_inputs(spark, data_dir)
    recs = vcf.parse_records(inputs, *columns)
    if pick is None:
        return recs
    return vcf.attach_sample(recs, vcf.sample_dimension(inputs), pick)


SITE = ["chrom", "pos", "ref", "alt"]


def site(*names):
    """Site columns by name (see :func:`genoframe.operators.vcf.site_column`)."""
    return [vcf.site_column(n) for n in names]


# ---------------------------------------------------------------- files and headers

def vcf_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input files with their line counts and arrival times."""
    return vcf.file_listing(vcf_inputs(spark, data_dir))


def vcf_sample_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample id of each input file under the first-line and last-line choices."""
    return vcf.sample_ids(vcf_inputs(spark, data_dir))


def vcf_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header lines of each input file."""
    return vcf.header_lines(vcf_inputs(spark, data_dir))


# ---------------------------------------------------------------- record views

def vcf_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed site rows of every record line, with the file's sample id."""
    return records(spark, data_dir, *vcf.site_columns()).select(
        "source_file", "line_no", "sample_id", "chrom", "pos", "id", "ref", "alt", "info", "n_fields")


def vcf_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller, known-variant and RNA values of INFO as typed columns."""
    return records(spark, data_dir, *vcf.info_columns(), pick=None)


def vcf_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allele depths, allele ratio and depth of the normal (0) and tumor (1) columns."""
    recs = records(spark, data_dir, vcf.genotype_struct(0).alias("g0"),
                   vcf.genotype_struct(1).alias("g1"), pick=None)
    pair = F.array(F.struct(F.lit(0).alias("sample_index"), F.col("g0.*")),
                   F.struct(F.lit(1).alias("sample_index"), F.col("g1.*")))
    return recs.select("source_file", "line_no", F.inline(pair))


def vcf_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per ANN entry with its 19 fields."""
    recs = records(spark, data_dir, vcf.ann_array().alias("ann"), pick=None)
    return recs.select("source_file", "line_no", F.posexplode("ann").alias("ann_index", "a")) \
        .select("source_file", "line_no", F.col("ann_index").cast("int"), "a.*")


def vcf_lof(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per loss-of-function entry."""
    recs = records(spark, data_dir, vcf.lof_array().alias("lof"), pick=None)
    return recs.select("source_file", "line_no", F.posexplode("lof").alias("lof_index", "l")) \
        .select("source_file", "line_no", F.col("lof_index").cast("int"), "l.*")


def vcf_damage_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 per-transcript damage-prediction lists as typed arrays."""
    return records(spark, data_dir, *vcf.damage_columns(), pick=None)


def effect_rows_df(spark: SparkSession, data_dir: str, ann_fields=None, pick: str | None = "first") -> DataFrame:
    """One row per annotation (records without ANN kept once, with NULL annotation).

    Rows are tagged with the file's sample id unless ``pick`` is None.
    """
    ann_fields = ann_fields or ANN_NARROW
    recs = records(spark, data_dir, *site("chrom", "pos", "ref", "alt"), vcf.callers_count(),
                   vcf.ann_array(ann_fields).alias("ann"), pick=pick)
    keep = [c for c in recs.columns if c != "ann"]
    return recs.select(*keep, F.posexplode_outer("ann").alias("ann_index", "a")) \
        .select(*keep, F.col("ann_index").cast("int"), *[F.col("a")[f].alias(f) for f in ann_fields])


def effect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records exploded into one row per annotation, keeping records without one."""
    return effect_rows_df(spark, data_dir).select(
        "source_file", "line_no", "ann_index", "sample_id", "chrom", "pos", "ref", "alt",
        "callers_count", *ANN_NARROW)


def first_effect_columns():
    first = vcf.first_ann(["effect", "impact", "gene", "gene_id"])
    first_lof = vcf.lof_struct(F.get(F.col("lof"), 0))
    return [first["effect"].alias("effect"), first["impact"].alias("impact"),
            first["gene"].alias("gene"), first["gene_id"].alias("gene_id"),
            first_lof["lof_gene_id"].alias("lof_gene_id")]


def first_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record with its first annotation's gene and effect and first LOF gene id."""
    return records(spark, data_dir, *site("chrom", "pos", "ref", "alt"), *first_effect_columns()) \
        .select("source_file", "line_no", "sample_id", "chrom", "pos", "ref", "alt",
                "effect", "impact", "gene", "gene_id", "lof_gene_id")


def skip_records(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Records except the ``n`` first of each file in line order."""
    recs = records(spark, data_dir, *site("pos"), pick=None)
    if n <= 0:
        return recs
    return ordinal_within(recs, ["source_file"], "line_no", "_ordinal") \
        .filter(F.col("_ordinal") > n).select("source_file", "line_no", "pos")


def consensus_df(spark: SparkSession, data_dir: str, *extra, min_callers: int = 2,
                 pick: str | None = "first") -> DataFrame:
    recs = records(spark, data_dir, *site("chrom", "pos", "ref", "alt"), vcf.callers_count(),
                   *extra, pick=pick)
    return recs.filter(F.col("callers_count") >= min_callers)


def caller_consensus(spark: SparkSession, data_dir: str, min_callers: int = 2) -> DataFrame:
    """Records called by at least ``min_callers`` callers (whole caller count)."""
    return consensus_df(spark, data_dir, min_callers=min_callers).select(
        "source_file", "line_no", "sample_id", "chrom", "pos", "ref", "alt", "callers_count")


# ---------------------------------------------------------------- data quality

def record_fault() -> Column:
    """Why a record line with ``pos`` and ``n_fields`` cannot be parsed, or NULL.

    It is bad with 'few_fields' below 8 tab-separated fields, else 'bad_pos' when POS is
    not a positive whole number.
    """
    return (F.when(F.col("n_fields") < 8, "few_fields")
            .when(F.col("pos").isNull() | (F.col("pos") == 0), "bad_pos"))


def quarantine_vcf_records(inputs: DataFrame, quarantine_path: str) -> DataFrame:
    """Write unparseable record lines with a reason; return the good records' keys and text."""
    recs = vcf.parse_records(inputs, F.col("value"), *site("pos", "n_fields"))
    tagged = recs.withColumn("reason", record_fault())
    write_quarantine(tagged.filter(F.col("reason").isNotNull())
                     .select("source_file", "line_no", "reason", "value"), quarantine_path)
    return tagged.filter(F.col("reason").isNull()).drop("reason")


def vcf_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad record lines with their reason, as written to the quarantine table."""
    path = job_folder(spark, "vcf_quarantine")
    quarantine_vcf_records(vcf_inputs(spark, data_dir), path)
    return spark.read.parquet(path)


def duplicate_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record lines repeated within a file (copies of a file listed twice do not count)."""
    recs = vcf.parse_records(vcf_inputs(spark, data_dir), F.col("value"), *site("chrom", "pos"))
    return repeated_texts(recs, extra=("chrom", "pos")).select(
        "source_file", "first_line_no", "n_copies", "chrom", "pos")


def sample_file_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ids claimed by more than one input file."""
    ids = vcf.sample_ids(vcf_inputs(spark, data_dir)).filter(F.col("sample_id_first").isNotNull())
    return (ids.groupBy(F.col("sample_id_first").alias("sample_id"))
            .agg(F.count(F.lit(1)).alias("n_files"), F.array_sort(F.collect_list("source_file")).alias("files"))
            .filter(F.col("n_files") >= 2))


def late_deliveries(spark: SparkSession, data_dir: str, max_lag_days: int = 30) -> DataFrame:
    """Files that landed more than ``max_lag_days`` after the date in their header."""
    inputs = vcf_inputs(spark, data_dir)
    listing = vcf.file_listing(inputs).select("source_file", "landed_at")
    dated = (vcf.header_lines(inputs).filter(F.col("value").startswith("##fileDate="))
             .groupBy("source_file").agg(F.min_by("value", "line_no").alias("v"))
             .select("source_file", F.try_to_date(
                 F.regexp_extract("v", r"^##fileDate=([0-9]{8})", 1), "yyyyMMdd").alias("file_date")))
    lag = F.datediff(utc_date("landed_at"), F.col("file_date"))
    return (listing.join(dated, "source_file")
            .select("source_file", "file_date", "landed_at", lag.cast("int").alias("lag_days"))
            .filter(F.col("lag_days") > max_lag_days))


# Reference SQL (DuckDB, tables registered as views by name) for some of the
# queries above, used by the test suite as an independent check.
_INPUTS_SQL = r"""
WITH i AS (
  SELECT DISTINCT source_file, line_no, landed_at,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS v
  FROM vcf_lines
  WHERE starts_with(source_file, 'vcf/') AND suffix(source_file, '.vcf')
    AND strpos(substr(source_file, 5), '/') = 0)
"""

_SAMPLE_ID_SQL = r"""
h AS (
  SELECT source_file, line_no, string_split(v, ' ') AS toks FROM i
  WHERE starts_with(v, '#') AND strpos(v, 'SnpEffCmd=') > 0),
s AS (
  SELECT source_file, line_no,
         CASE WHEN len(toks) >= 2 AND len(string_split(toks[len(toks) - 1], '-')) >= 2
              THEN array_to_string(string_split(string_split(toks[len(toks) - 1], '-')[2], '_')[1:4], '_')
         END AS sid
  FROM h),
a AS (
  SELECT source_file, arg_min_null(sid, line_no) AS sample_id_first,
         arg_max_null(sid, line_no) AS sample_id_last, count(*) AS n_id_lines
  FROM s GROUP BY source_file)
"""

VCF_FILE_LISTING_SQL = _INPUTS_SQL + r"""
SELECT source_file, CAST(count(DISTINCT line_no) AS BIGINT) AS n_lines, min(landed_at) AS landed_at
FROM i GROUP BY source_file
"""

VCF_SAMPLE_IDS_SQL = _INPUTS_SQL + "," + _SAMPLE_ID_SQL + r"""
SELECT f.source_file, a.sample_id_first, a.sample_id_last,
       CAST(coalesce(a.n_id_lines, 0) AS BIGINT) AS n_id_lines
FROM (SELECT DISTINCT source_file FROM i) f LEFT JOIN a USING (source_file)
"""

# Records with the file's sample ids: ``k`` has the tab fields ``p`` and the
# INFO entries ``kv`` of each record line.
_RECORDS_SQL = _INPUTS_SQL + "," + _SAMPLE_ID_SQL + r""",
ids AS (
  SELECT f.source_file, a.sample_id_first AS sample_id, a.sample_id_last
  FROM (SELECT DISTINCT source_file FROM i) f LEFT JOIN a USING (source_file)),
r AS (
  SELECT source_file, line_no, string_split(v, chr(9)) AS p FROM i
  WHERE v <> '' AND NOT starts_with(v, '#')),
k AS (
  SELECT r.*, ids.sample_id, ids.sample_id_last, string_split(p[8], ';') AS kv
  FROM r LEFT JOIN ids USING (source_file))
"""


def _info_sql(key: str) -> str:
    """DuckDB expression: last value of INFO key ``key`` in ``kv`` (NULL when absent or a flag)."""
    hits = f"list_filter(kv, lambda x: split_part(x, '=', 1) = '{key}')"
    last = f"{hits}[-1]"
    return f"(CASE WHEN len({hits}) > 0 AND strpos({last}, '=') > 0 THEN substr({last}, strpos({last}, '=') + 1) END)"


def info_flag_sql(key: str) -> str:
    return f"coalesce(len(list_filter(kv, lambda x: split_part(x, '=', 1) = '{key}')) > 0, false)"


def int_sql(x: str, pattern: str = "[+-]?[0-9]+", kind: str = "INTEGER") -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{pattern}') THEN TRY_CAST({x} AS {kind}) END)"


def _double_sql(x: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({x}, '{pattern}') THEN TRY_CAST({x} AS DOUBLE) END)"



def info_value_sql(key: str) -> str:
    """DuckDB expression: last text value of INFO key ``key`` of a record row with ``kv``."""
    return _info_sql(key)


def info_int_sql(key: str) -> str:
    """DuckDB expression: INFO key ``key`` as a 32-bit integer (NULL when not a whole number)."""
    return int_sql(_info_sql(key))


def info_double_sql(key: str) -> str:
    """DuckDB expression: INFO key ``key`` as a double (NULL when not a plain number)."""
    return _double_sql(_info_sql(key))


def text_double_sql(x: str) -> str:
    """DuckDB expression: text ``x`` as a double (NULL when not a plain number)."""
    return _double_sql(x)

_CALLERS_SQL = int_sql(_info_sql("CALLERS_COUNT"))
_POS_SQL = int_sql("p[2]", "[0-9]+", "BIGINT")
_FIRST_ANN_SQL = f"string_split(string_split({_info_sql('ANN')}, ',')[1], '|')"
_FIRST_LOF_SQL = (f"string_split(string_split(replace(replace({_info_sql('LOF')}, '(', ''), ')', ''), ',')[1], '|')")

# Typed record view used by several reference queries.
RECORD_VIEW_SQL = _RECORDS_SQL + f""",
t AS (
  SELECT source_file, line_no, sample_id, sample_id_last, p[1] AS chrom, {_POS_SQL} AS pos,
         nullif(p[3], '.') AS id, nullif(p[4], '.') AS ref, nullif(p[5], '.') AS alt,
         nullif(p[8], '.') AS info, CAST(len(p) AS INTEGER) AS n_fields,
         {_CALLERS_SQL} AS callers_count, kv,
         nullif({_FIRST_ANN_SQL}[2], '') AS effect, nullif({_FIRST_ANN_SQL}[3], '') AS impact,
         nullif({_FIRST_ANN_SQL}[4], '') AS gene, nullif({_FIRST_ANN_SQL}[5], '') AS gene_id,
         nullif({_FIRST_LOF_SQL}[2], '') AS lof_gene_id,
         string_split({_info_sql('ANN')}, ',') AS ann
  FROM k)
"""

VCF_RECORDS_SQL = RECORD_VIEW_SQL + r"""
SELECT source_file, line_no, sample_id, chrom, pos, id, ref, alt, info, n_fields FROM t
"""

VCF_INFO_SQL = _RECORDS_SQL + f"""
SELECT source_file, line_no, {_CALLERS_SQL} AS callers_count,
       {info_flag_sql('SEURAT')} AS seurat, {info_flag_sql('MUTECT')} AS mutect, {info_flag_sql('STRELKA')} AS strelka,
       {info_flag_sql('1000G')} AS in_1000g, {info_flag_sql('COSMIC_C')} AS cosmic_c,
       {info_flag_sql('COSMIC_NC')} AS cosmic_nc, {info_flag_sql('DB')} AS db, {info_flag_sql('NHLBI')} AS nhlbi,
       {int_sql(_info_sql('RNA_REF_COUNT'))} AS rna_ref_count,
       {int_sql(_info_sql('RNA_ALT_COUNT'))} AS rna_alt_count,
       {_double_sql(_info_sql('RNA_ALT_FREQ'))} AS rna_alt_freq
FROM k
"""

FIRST_EFFECT_SQL = RECORD_VIEW_SQL + r"""
SELECT source_file, line_no, sample_id, chrom, pos, ref, alt, effect, impact, gene, gene_id, lof_gene_id FROM t
"""

CALLER_CONSENSUS_SQL = RECORD_VIEW_SQL + r"""
SELECT source_file, line_no, sample_id, chrom, pos, ref, alt, callers_count FROM t WHERE callers_count >= 2
"""

# One row per ANN entry (``ann_index`` from 0, ``parts`` its '|' fields) and one
# row with NULL ``ann_index`` and ``parts`` for each record without ANN.
EFFECT_ENTRY_VIEW_SQL = RECORD_VIEW_SQL + r""",
e AS (
  SELECT t.*, CAST(g.i - 1 AS INTEGER) AS ann_index, string_split(t.ann[g.i], '|') AS parts
  FROM t, generate_series(1, len(t.ann)) AS g(i)
  UNION ALL
  SELECT t.*, CAST(NULL AS INTEGER) AS ann_index, CAST(NULL AS VARCHAR[]) AS parts
  FROM t WHERE t.ann IS NULL)
"""


def _part_sql(i: int) -> str:
    return f"nullif(parts[{i}], '')"


def _half_sql(i: int, j: int) -> str:
    return int_sql(f"string_split({_part_sql(i)}, '/')[{j}]")


EFFECT_ROWS_SQL = EFFECT_ENTRY_VIEW_SQL + f"""
SELECT source_file, line_no, ann_index, sample_id, chrom, pos, ref, alt, callers_count,
       {_part_sql(2)} AS effect, {_part_sql(3)} AS impact, {_part_sql(4)} AS gene,
       {_part_sql(5)} AS gene_id, {_part_sql(7)} AS feature_id, {_part_sql(8)} AS biotype,
       {_part_sql(10)} AS hgvs_c, {_part_sql(11)} AS hgvs_p
FROM e
"""

VCF_ANNOTATIONS_SQL = EFFECT_ENTRY_VIEW_SQL + f"""
SELECT source_file, line_no, ann_index,
       {_part_sql(1)} AS allele, {_part_sql(2)} AS effect, {_part_sql(3)} AS impact,
       {_part_sql(4)} AS gene, {_part_sql(5)} AS gene_id, {_part_sql(6)} AS feature_type,
       {_part_sql(7)} AS feature_id, {_part_sql(8)} AS biotype, {_half_sql(9, 1)} AS rank,
       {_part_sql(10)} AS hgvs_c, {_part_sql(11)} AS hgvs_p,
       {_half_sql(12, 1)} AS cdna_pos, {_half_sql(12, 2)} AS cdna_len,
       {_half_sql(13, 1)} AS cds_pos, {_half_sql(13, 2)} AS cds_len,
       {_half_sql(14, 1)} AS aa_pos, {_half_sql(14, 2)} AS aa_len,
       {int_sql(_part_sql(15))} AS distance, {_part_sql(16)} AS errors
FROM e WHERE ann_index IS NOT NULL
"""


def _format_value_sql(key: str) -> str:
    """DuckDB expression: value of FORMAT key ``key`` (last repeat) in sample values ``fv``."""
    return f"fv[len(fk) + 1 - list_position(list_reverse(fk), '{key}')]"


_SAMPLE_VALUES_SQL = _RECORDS_SQL + """,
g AS (
  SELECT source_file, line_no, CAST(s.i AS INTEGER) AS sample_index, string_split(p[9], ':') AS fk,
         string_split(p[10 + s.i], ':') AS fv
  FROM k, (VALUES (0), (1)) AS s(i))
"""

# Read depth and the depths of all alleles in the tumor sample.
TUMOR_DEPTHS_SQL = _SAMPLE_VALUES_SQL + f"""
SELECT source_file, line_no, {int_sql(_format_value_sql('DP'))} AS dp, string_split({_format_value_sql('AD')}, ',') AS depths
FROM g WHERE sample_index = 1
"""

VCF_GENOTYPES_SQL = _SAMPLE_VALUES_SQL + f"""
SELECT source_file, line_no, sample_index,
       CASE WHEN {_format_value_sql('GT')} IN ('.', '') THEN NULL ELSE {_format_value_sql('GT')} END AS gt,
       {int_sql(f"string_split({_format_value_sql('AD')}, ',')[1]")} AS ad_ref,
       {int_sql(f"string_split({_format_value_sql('AD')}, ',')[2]")} AS ad_alt,
       {_double_sql(_format_value_sql('AR'))} AS ar, {int_sql(_format_value_sql('DP'))} AS dp
FROM g
"""

# LOF entries ``x`` (``lof_index`` from 0, ``parts`` split on '|') with the record's sample id.
LOF_ENTRY_VIEW_SQL = _RECORDS_SQL + f""",
l AS (
  SELECT source_file, line_no, sample_id,
         string_split(replace(replace({_info_sql('LOF')}, '(', ''), ')', ''), ',') AS lof
  FROM k),
x AS (
  SELECT source_file, line_no, sample_id, CAST(g.i - 1 AS INTEGER) AS lof_index,
         string_split(lof[g.i], '|') AS parts
  FROM l, generate_series(1, len(l.lof)) AS g(i))
"""

VCF_LOF_SQL = LOF_ENTRY_VIEW_SQL + f"""
SELECT source_file, line_no, lof_index, nullif(parts[1], '') AS lof_gene, nullif(parts[2], '') AS lof_gene_id,
       {int_sql('parts[3]')} AS num_transcripts, {_double_sql('parts[4]')} AS fraction
FROM x
"""

SKIP_RECORDS_SQL = RECORD_VIEW_SQL + r""",
d AS (SELECT DISTINCT source_file, line_no, pos FROM t)
SELECT source_file, line_no, pos
FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS r FROM d)
WHERE r > 2
"""

VCF_HEADER_LINES_SQL = _INPUTS_SQL + r"""
SELECT DISTINCT source_file, line_no, v AS value FROM i WHERE starts_with(v, '#')
"""

DUPLICATE_RECORD_LINES_SQL = _INPUTS_SQL + r""",
d AS (SELECT DISTINCT source_file, line_no, v FROM i WHERE v <> '' AND NOT starts_with(v, '#'))
SELECT source_file, min(line_no) AS first_line_no, count(*) AS n_copies,
       arg_min_null(string_split(v, chr(9))[1], line_no) AS chrom,
       arg_min_null(CASE WHEN regexp_full_match(string_split(v, chr(9))[2], '[0-9]+')
                         THEN TRY_CAST(string_split(v, chr(9))[2] AS BIGINT) END, line_no) AS pos
FROM d GROUP BY source_file, v HAVING count(*) >= 2
"""


# Tumor allele depths ``ad_ref``, ``ad_alt`` and ``dp`` of every record.
TUMOR_DEPTHS_VIEW_SQL = RECORD_VIEW_SQL + f""",
td AS (
  SELECT t.*, {int_sql(f"string_split({_format_value_sql('AD')}, ',')[1]")} AS ad_ref,
         {int_sql(f"string_split({_format_value_sql('AD')}, ',')[2]")} AS ad_alt,
         {int_sql(_format_value_sql('DP'))} AS dp
  FROM t JOIN (SELECT source_file, line_no, string_split(p[9], ':') AS fk, string_split(p[11], ':') AS fv FROM k)
       USING (source_file, line_no)),
tv AS (
  SELECT *, CASE WHEN CAST(ad_ref AS DOUBLE) + CAST(ad_alt AS DOUBLE) <> 0
                 THEN CAST(ad_alt AS DOUBLE) / (CAST(ad_ref AS DOUBLE) + CAST(ad_alt AS DOUBLE)) END AS vaf
  FROM td)
"""

SAMPLE_FILE_CONFLICTS_SQL = _INPUTS_SQL + "," + _SAMPLE_ID_SQL + r"""
SELECT sample_id_first AS sample_id, count(*) AS n_files, list_sort(list(source_file)) AS files
FROM a WHERE sample_id_first IS NOT NULL GROUP BY sample_id_first HAVING count(*) >= 2
"""


def _damage_list_sql(key: str) -> str:
    """DuckDB expression: one dbNSFP list split on ',' ('.' and, for numbers, non-numbers are NULL)."""
    element = "CASE WHEN x = '.' THEN NULL ELSE x END" if key in vcf.TEXT_DAMAGE_KEYS else _double_sql("x")
    return f"list_transform(string_split({_info_sql('dbNSFP_' + key)}, ','), lambda x: {element})"


VCF_DAMAGE_PREDICTIONS_SQL = _RECORDS_SQL + "SELECT source_file, line_no, " + ", ".join(
    f"{_damage_list_sql(key)} AS dbnsfp_{key.lower()}" for key in vcf.DAMAGE_KEYS) + " FROM k\n"

LATE_DELIVERIES_SQL = _INPUTS_SQL + r""",
lst AS (SELECT source_file, min(landed_at) AS landed_at FROM i GROUP BY source_file),
dt AS (
  SELECT source_file,
         CAST(try_strptime(regexp_extract(arg_min(v, line_no), '^##fileDate=([0-9]{8})', 1), '%Y%m%d') AS DATE)
           AS file_date
  FROM i WHERE starts_with(v, '##fileDate=') GROUP BY source_file),
lag AS (
  SELECT lst.source_file, file_date, landed_at,
         CAST(datediff('day', file_date, CAST(landed_at AS DATE)) AS INTEGER) AS lag_days
  FROM lst JOIN dt USING (source_file))
SELECT source_file, file_date, landed_at, lag_days FROM lag WHERE lag_days > 30
"""

VCF_LINE_QUARANTINE_SQL = _INPUTS_SQL + f""",
q AS (
  SELECT DISTINCT source_file, line_no, v, string_split(v, chr(9)) AS p
  FROM i WHERE v <> '' AND NOT starts_with(v, '#')),
r AS (
  SELECT source_file, line_no, v,
         CASE WHEN len(p) < 8 THEN 'few_fields'
              WHEN {_POS_SQL} IS NULL OR {_POS_SQL} = 0 THEN 'bad_pos' END AS reason
  FROM q)
SELECT source_file, line_no, reason, v AS value FROM r WHERE reason IS NOT NULL
"""
