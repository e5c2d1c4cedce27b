"""Annotated tumor VCF files: input selection, headers, sample ids and record parsing.

Input is a line table (``source_file, line_no, landed_at, value``).  A row that
repeats another's ``(source_file, line_no)`` is a copy of it (a file listed
twice).  Files with copies are found from these two columns, and only their lines are
shuffled to drop the copies; all other lines are parsed where they are read.

Column builders (``site_columns``, ``info_columns`` ...) return expressions over
the ``fields`` array (the record split on tabs) and the ``info`` key/value
entries, so each query computes only what it selects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.kv import has_key, kv_keys, kv_values, last_wins_map, lookup, padded_values
from ..functions.text import (digits_long, null_if_dot, null_if_empty, split_literal,
                              strip_cr, to_double, to_int)
from .joins import broadcast_if_small

# The 21 dbNSFP damage-prediction INFO keys (without the 'dbNSFP_' prefix), in
# extraction order; the *_pred keys and Interpro_domain hold text, the rest numbers.
DAMAGE_KEYS = [
    "GERP___RS", "LRT_score", "MutationAssessor_score", "FATHMM_score", "GERP___NR",
    "CADD_raw", "MutationTaster_score", "CADD_raw_rankscore", "CADD_phred",
    "MetaSVM_score", "MetaSVM_rankscore", "MetaSVM_pred", "MetaLR_score",
    "MetaLR_rankscore", "MetaLR_pred", "Reliability_index", "Interpro_domain",
    "Polyphen2_HDIV_score", "SIFT_score", "Polyphen2_HVAR_score", "Polyphen2_HVAR_pred",
]
TEXT_DAMAGE_KEYS = {"MetaSVM_pred", "MetaLR_pred", "Interpro_domain", "Polyphen2_HVAR_pred"}

# INFO flags reported as booleans: output column -> INFO key.
INFO_FLAGS = {
    "seurat": "SEURAT", "mutect": "MUTECT", "strelka": "STRELKA", "in_1000g": "1000G",
    "cosmic_c": "COSMIC_C", "cosmic_nc": "COSMIC_NC", "db": "DB", "nhlbi": "NHLBI",
}

# The 19 annotation fields surfaced from the 16 '|'-separated ANN parts.
ANN_FIELDS = ["allele", "effect", "impact", "gene", "gene_id", "feature_type", "feature_id",
              "biotype", "rank", "hgvs_c", "hgvs_p", "cdna_pos", "cdna_len", "cds_pos",
              "cds_len", "aa_pos", "aa_len", "distance", "errors"]

SAMPLE_LINE_MARK = "SnpEffCmd="


# ---------------------------------------------------------------- input files

def input_file_filter(directory: str = "vcf/", suffix: str = ".vcf") -> Column:
    """Files directly inside ``directory`` whose name ends in ``suffix`` (case-sensitive)."""
    sf = F.col("source_file")
    name = F.substring(sf, len(directory) + 1, 1 << 30)
    return sf.startswith(directory) & sf.endswith(suffix) & ~name.contains("/")


def input_lines(lines: DataFrame, directory: str = "vcf/", suffix: str = ".vcf") -> DataFrame:
    """Lines of input files with one trailing carriage return removed."""
    return lines.filter(input_file_filter(directory, suffix)).withColumn("value", strip_cr("value"))


def is_header(value="value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.startswith("#")


def is_record(value="value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return (v != "") & ~v.startswith("#")


def file_listing(inputs: DataFrame) -> DataFrame:
    """One row per input file: distinct line numbers and earliest arrival time."""
    return inputs.groupBy("source_file").agg(
        F.count_distinct("line_no").alias("n_lines"), F.min("landed_at").alias("landed_at"))


def header_lines(inputs: DataFrame) -> DataFrame:
    """Header lines (starting with '#') of the input files, each line once."""
    return inputs.filter(is_header()).select("source_file", "line_no", "value").distinct()


# ---------------------------------------------------------------- sample ids

def sample_id_of(value="value") -> Column:
    """Sample id from an annotation-command header line.

    The second-to-last space-separated token is ``<normal>-<tumor>``; the id is
    the first four '_' pieces of the part after the first '-'.  NULL when there
    is no such token or no '-'.
    """
    v = F.col(value) if isinstance(value, str) else value
    token = F.try_element_at(split_literal(v, " "), F.lit(-2))
    tumor = F.get(split_literal(token, "-"), 1)
    return F.array_join(F.slice(split_literal(tumor, "_"), 1, 4), "_")


def sample_ids(inputs: DataFrame) -> DataFrame:
    """Per input file: sample id of the first and last id line, and the number of id lines."""
    files = inputs.select("source_file").distinct()
    id_lines = (inputs.filter(is_header() & F.col("value").contains(SAMPLE_LINE_MARK))
                .select("source_file", "line_no", sample_id_of().alias("sid")).distinct())
    ids = id_lines.groupBy("source_file").agg(
        F.min_by("sid", "line_no").alias("sample_id_first"),
        F.max_by("sid", "line_no").alias("sample_id_last"),
        F.count(F.lit(1)).alias("n_id_lines"))
    return (files.join(ids, "source_file", "left")
            .select("source_file", "sample_id_first", "sample_id_last",
                    F.coalesce("n_id_lines", F.lit(0)).alias("n_id_lines")))


def sample_dimension(inputs: DataFrame, strict: bool = False) -> DataFrame:
    """The per-file sample table, materialised and broadcast when its size allows.

    A file without a sample-id line keeps a NULL id; with ``strict`` building
    the table fails instead, naming the first such file.
    """
    ids = sample_ids(inputs)
    if strict:
        message = F.concat(F.lit("no sample id line in "), F.col("source_file"))
        ids = ids.withColumn("n_id_lines", F.when(F.col("n_id_lines") == 0, F.raise_error(message))
                             .otherwise(F.col("n_id_lines")))
    return broadcast_if_small(ids)


def attach_sample(df: DataFrame, samples: DataFrame, pick: str = "first",
                  name: str = "sample_id") -> DataFrame:
    """Tag rows with their file's sample id (``pick`` = 'first' or 'last' id line)."""
    col = "sample_id_first" if pick == "first" else "sample_id_last"
    return df.join(samples.select("source_file", F.col(col).alias(name)), "source_file", "left")


# ---------------------------------------------------------------- records

def single_lines(inputs: DataFrame) -> DataFrame:
    """``inputs`` with each line once; only lines of files that repeat some are shuffled.

    A file repeats lines if some stretch of it has more rows than different line numbers.
    Bitmaps count these, so one small row per stretch of 32,768 lines is shuffled.
    """
    lines = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("line_no")))
    counts = (inputs.groupBy("source_file", F.bitmap_bucket_number("line_no").alias("_bucket"))
              .agg((F.count(F.lit(1)) > lines).alias("_repeats")))
    repeating = broadcast_if_small(counts.filter("_repeats").select("source_file").distinct())
    once = inputs.join(repeating, "source_file", "left_anti")
    copies = inputs.join(repeating, "source_file", "left_semi")
    return once.unionByName(copies.dropDuplicates(["source_file", "line_no"]))


def record_lines(inputs: DataFrame, *keep: str) -> DataFrame:
    """Record lines with their tab-split ``fields``: not empty, not a header.  Columns ``keep`` stay."""
    return (inputs.filter(is_record())
            .select("source_file", "line_no", "landed_at", "value", *keep,
                    F.split("value", "\t").alias("fields")))


def fld(i: int) -> Column:
    """Field ``i`` (0-based) of the record, NULL when absent."""
    return F.get(F.col("fields"), i)


def parsed_records(inputs: DataFrame, *keep: str) -> DataFrame:
    """Record lines with their parts decoded once, in separate projections.

    ``fields`` (tab split), ``info`` (INFO map, last repeat wins), ``g0``/``g1``
    (FORMAT key -> value of the normal and tumor columns), ``ann`` (each ANN
    entry split on '|') and ``lof`` (each LOF entry split on '|').  Later
    expressions only index these, and columns a query does not use are pruned
    by the optimizer.  Columns ``keep`` of ``inputs`` stay.
    """
    recs = record_lines(inputs, *keep)
    fmt = split_literal(fld(8), ":")
    recs = recs.select(
        "*", kv_keys(fld(7)).alias("_ik"), kv_values(fld(7)).alias("_iv"),
        fmt.alias("_fk"), padded_values(fmt, split_literal(fld(9), ":")).alias("_g0"),
        padded_values(fmt, split_literal(fld(10), ":")).alias("_g1"))
    recs = recs.select(
        "source_file", "line_no", "landed_at", "value", *keep, "fields",
        last_wins_map("_ik", "_iv").alias("info"),
        last_wins_map("_fk", "_g0").alias("g0"), last_wins_map("_fk", "_g1").alias("g1"))
    ann = split_literal(lookup("info", "ANN"), ",")
    lof = split_literal(F.translate(lookup("info", "LOF"), "()", ""), ",")
    return recs.select(
        "*", F.transform(ann, lambda e: split_literal(e, "|")).alias("ann"),
        F.transform(lof, lambda e: split_literal(e, "|")).alias("lof"))


def site_columns() -> list[Column]:
    """chrom, pos (64-bit digits), id/ref/alt/info ('.' is NULL) and the field count."""
    return [fld(0).alias("chrom"), digits_long(fld(1)).alias("pos"),
            _dot_null(fld(2)).alias("id"), _dot_null(fld(3)).alias("ref"),
            _dot_null(fld(4)).alias("alt"), _dot_null(fld(7)).alias("info"),
            F.size("fields").alias("n_fields")]


def site_column(name: str) -> Column:
    """One of the site columns of :func:`site_columns` by name."""
    return {c: e for c, e in zip(["chrom", "pos", "id", "ref", "alt", "info", "n_fields"],
                                  site_columns())}[name]


def _dot_null(c: Column) -> Column:
    return F.when(c == ".", F.lit(None).cast("string")).otherwise(c)


def info_value(key: str) -> Column:
    """The last value of INFO key ``key`` (NULL when absent or a flag)."""
    return lookup("info", key)


def callers_count() -> Column:
    return to_int(info_value("CALLERS_COUNT")).alias("callers_count")


def info_columns() -> list[Column]:
    """Typed caller, known-variant and RNA values."""
    cols = [callers_count()]
    cols += [has_key("info", key).alias(name) for name, key in INFO_FLAGS.items()]
    cols += [to_int(info_value("RNA_REF_COUNT")).alias("rna_ref_count"),
             to_int(info_value("RNA_ALT_COUNT")).alias("rna_alt_count"),
             to_double(info_value("RNA_ALT_FREQ")).alias("rna_alt_freq")]
    return cols


def genotype_value(sample_index: int, key: str) -> Column:
    """Value of FORMAT key ``key`` in sample column ``sample_index`` (0 normal, 1 tumor)."""
    return lookup(f"g{sample_index}", key)


def genotype_struct(sample_index: int) -> Column:
    """gt, ad_ref, ad_alt, ar, dp of one sample column (key order of FORMAT is irrelevant)."""
    ad = split_literal(genotype_value(sample_index, "AD"), ",")
    return F.struct(
        null_if_dot(genotype_value(sample_index, "GT")).alias("gt"),
        to_int(F.get(ad, 0)).alias("ad_ref"), to_int(F.get(ad, 1)).alias("ad_alt"),
        to_double(genotype_value(sample_index, "AR")).alias("ar"),
        to_int(genotype_value(sample_index, "DP")).alias("dp"))


def ann_struct(parts: Column, fields: list[str] | None = None) -> Column:
    """Typed annotation fields of one ANN entry given as its '|' parts (empty parts are NULL)."""
    def p(i):
        return null_if_empty(F.get(parts, i))

    def half(i, j):
        return to_int(F.get(split_literal(p(i), "/"), j))

    exprs = {
        "allele": lambda: p(0), "effect": lambda: p(1), "impact": lambda: p(2),
        "gene": lambda: p(3), "gene_id": lambda: p(4), "feature_type": lambda: p(5),
        "feature_id": lambda: p(6), "biotype": lambda: p(7), "rank": lambda: half(8, 0),
        "hgvs_c": lambda: p(9), "hgvs_p": lambda: p(10), "cdna_pos": lambda: half(11, 0),
        "cdna_len": lambda: half(11, 1), "cds_pos": lambda: half(12, 0),
        "cds_len": lambda: half(12, 1), "aa_pos": lambda: half(13, 0),
        "aa_len": lambda: half(13, 1), "distance": lambda: to_int(p(14)), "errors": lambda: p(15),
    }
    return F.struct(*[exprs[f]().alias(f) for f in (fields or ANN_FIELDS)])


def ann_entries() -> Column:
    """The record's ANN entries, each as its '|' parts (NULL when it has no ANN)."""
    return F.col("ann")


def ann_array(fields: list[str] | None = None) -> Column:
    """``array<struct>`` of typed annotations, optionally narrowed to ``fields``."""
    return F.transform(ann_entries(), lambda e: ann_struct(e, fields))


def first_ann(fields: list[str] | None = None) -> Column:
    """Typed fields of the first annotation (NULLs when the record has none)."""
    return ann_struct(F.get(ann_entries(), 0), fields)


def lof_struct(parts: Column) -> Column:
    return F.struct(null_if_empty(F.get(parts, 0)).alias("lof_gene"),
                    null_if_empty(F.get(parts, 1)).alias("lof_gene_id"),
                    to_int(F.get(parts, 2)).alias("num_transcripts"),
                    to_double(F.get(parts, 3)).alias("fraction"))


def lof_array() -> Column:
    """``array<struct<lof_gene, lof_gene_id, num_transcripts, fraction>>`` from the LOF value."""
    return F.transform(F.col("lof"), lof_struct)


def damage_column(key: str) -> Column:
    """One dbNSFP list as a typed array named ``dbnsfp_<key in lower case>``.

    Split on ',' in order; '.' (and, for numbers, any non-number) is a NULL element.
    """
    pieces = split_literal(info_value("dbNSFP_" + key), ",")
    if key in TEXT_DAMAGE_KEYS:
        arr = F.transform(pieces, lambda x: _dot_null(x))
    else:
        arr = F.transform(pieces, lambda x: to_double(x))
    return arr.alias("dbnsfp_" + key.lower())


def damage_columns() -> list[Column]:
    """The 21 dbNSFP lists as typed arrays."""
    return [damage_column(k) for k in DAMAGE_KEYS]


def parse_records(inputs: DataFrame, *columns: Column) -> DataFrame:
    """Record rows with ``source_file, line_no`` plus ``columns``, each line once.

    ``columns`` may use the decoded parts of :func:`parsed_records`.
    """
    return parsed_records(single_lines(inputs)).select("source_file", "line_no", *columns)
