"""GTF gene models: parsing, attributes, lengths and per-gene/-transcript rollups.

Column 2 of a GTF line holds the biotype and is named ``FEATURE``; column 3 is
the ``REGION`` (exon, CDS, start_codon, ...).  Coordinates are 1-based and
inclusive, but the length analysis defines ``LENGTH = END - START``; helpers
that need base counts add the 1 explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.kv import last_wins_map
from ..functions.text import digits_int, strip_cr, to_int

# A key of word characters, white space, then a double-quoted value (possibly
# empty, possibly containing ';').  Unquoted values never match.
ATTRIBUTE_PAIR = r'([A-Za-z0-9_]+)\s+"([^"]*)"'

FEATURE_COLUMNS = ["SEQNAME", "FEATURE", "REGION", "START", "END", "SCORE",
                   "STRAND", "FRAME", "ATTRIBUTES", "exon_number"]


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines with one trailing carriage return removed."""
    return lines.withColumn("value", strip_cr("value"))


def is_feature_line(value="value"):
    v = F.col(value) if isinstance(value, str) else value
    return (v != "") & ~v.startswith("#")


def attribute_keys(text) -> "F.Column":
    """Keys of the quoted ``key "value"`` pairs, in order."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(text, F.lit(ATTRIBUTE_PAIR), 1)


def attribute_values(text) -> "F.Column":
    """Values of the quoted ``key "value"`` pairs, in order."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(text, F.lit(ATTRIBUTE_PAIR), 2)


def split_features(lines: DataFrame) -> DataFrame:
    """Feature lines split on tabs: ``source_file, line_no, value, fields``."""
    return (clean_lines(lines).filter(is_feature_line())
            .select("source_file", "line_no", "value", F.split("value", "\t").alias("fields")))


def _coordinate(text: Column, name: str, strict: bool) -> Column:
    """Integer coordinate; with ``strict`` a present but malformed value fails the job."""
    value = digits_int(text)
    if not strict:
        return value
    message = F.concat(F.lit(f"malformed {name} '"), text, F.lit("' in "), F.col("source_file"),
                       F.lit(" line "), F.col("line_no").cast("string"))
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value)


def features(lines: DataFrame, keep_text: bool = False, strict: bool = False) -> DataFrame:
    """Parse GTF lines into feature rows.

    Comment (``#``) and blank lines are skipped; every other line is a row.
    ``START``/``END`` are integers only when made of digits that fit (else NULL,
    or with ``strict`` the job fails naming the file and line);
    ``ATTRIBUTES`` is the quoted-pair map and ``exon_number`` its integer value.
    """
    f = F.col("fields")
    out = split_features(lines).select(
        "source_file", "line_no", "value", F.size(f).alias("n_fields"),
        F.get(f, 0).alias("SEQNAME"), F.get(f, 1).alias("FEATURE"), F.get(f, 2).alias("REGION"),
        _coordinate(F.get(f, 3), "START", strict).alias("START"),
        _coordinate(F.get(f, 4), "END", strict).alias("END"),
        F.get(f, 5).alias("SCORE"), F.get(f, 6).alias("STRAND"), F.get(f, 7).alias("FRAME"),
        attribute_keys(F.get(f, 8)).alias("_ak"), attribute_values(F.get(f, 8)).alias("_av"),
    ).withColumn("ATTRIBUTES", last_wins_map("_ak", "_av")).drop("_ak", "_av") \
        .withColumn("exon_number", to_int(F.try_element_at("ATTRIBUTES", F.lit("exon_number"))))
    cols = ["source_file", "line_no"] + FEATURE_COLUMNS
    if keep_text:
        cols += ["value", "n_fields"]
    return out.select(*cols)


def attributes(feats: DataFrame) -> DataFrame:
    """One row per feature row and attribute key: ``attr_key, attr_value``."""
    return feats.select("source_file", "line_no",
                        F.explode("ATTRIBUTES").alias("attr_key", "attr_value"))


def with_length(feats: DataFrame, inclusive: bool = False) -> DataFrame:
    """``LENGTH = END - START`` (``+ 1`` when ``inclusive``); NULL when either end is NULL."""
    length = F.col("END") - F.col("START")
    if inclusive:
        length = length + 1
    return feats.withColumn("LENGTH", length)


def filter_biotype(feats: DataFrame, biotype: str = "protein_coding", region: str | None = None) -> DataFrame:
    """Rows whose ``FEATURE`` (biotype) equals ``biotype``; optionally also ``REGION``."""
    cond = F.col("FEATURE") == biotype
    if region is not None:
        cond = cond & (F.col("REGION") == region)
    return feats.filter(cond)


def filter_length(feats: DataFrame, below: int = 400) -> DataFrame:
    """Strict upper bound on ``LENGTH``; there is no lower bound."""
    return feats.filter(F.col("LENGTH") < below)


def short_coding(feats: DataFrame, below: int = 400, region: str | None = None) -> DataFrame:
    """The exon-length analysis filter: protein-coding rows with ``LENGTH < below``."""
    return filter_length(filter_biotype(with_length(feats), region=region), below)


def preview(df: DataFrame, n: int = 20, order_by=("source_file", "line_no")) -> DataFrame:
    """First ``n`` rows in a repeatable order (a per-partition top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def length_summary(df: DataFrame, column: str = "LENGTH") -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of ``column``."""
    c = F.col(column)
    return df.agg(F.count(c).alias("n"), F.avg(c).alias("mean_length"),
                  F.stddev_samp(c).alias("stddev_length"),
                  F.min(c).alias("min_length"), F.max(c).alias("max_length"))


def length_median_mode(df: DataFrame, column: str = "LENGTH") -> DataFrame:
    """Exact median (mean of the two middle values on an even count) and mode (lowest on a tie).

    Both aggregates keep a histogram of distinct values, which for feature
    lengths is bounded by the largest gene size, and merge partial histograms.
    """
    c = F.col(column)
    return df.agg(F.median(c).cast("double").alias("median_length"),
                  F.mode(c, deterministic=True).alias("mode_length"))


def length_by_biotype_region(lengths: DataFrame) -> DataFrame:
    """Length statistics per (FEATURE, REGION), NULLs forming their own groups."""
    c = F.col("LENGTH")
    return lengths.groupBy("FEATURE", "REGION").agg(
        F.count(F.lit(1)).alias("n_features"), F.count(c).alias("n_lengths"),
        F.avg(c).alias("mean_length"), F.min(c).alias("min_length"), F.max(c).alias("max_length"),
        F.median(c).cast("double").alias("median_length"))


def approx_quantiles(df: DataFrame, probabilities=(0.25, 0.5, 0.75, 0.9, 0.99),
                     column: str = "LENGTH", accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error about ``1/accuracy`` of the count), one row per q.

    ``percentile_approx`` merges fixed-size summaries, so its memory does not
    grow with the data.  No input rows give no output rows.
    """
    qs = F.array(*[F.lit(float(q)) for q in probabilities])
    est = F.percentile_approx(F.col(column), qs, accuracy)
    return (df.agg(est.alias("est"))
            .filter(F.col("est").isNotNull())
            .select(F.posexplode("est").alias("i", "approx_length"))
            .select(qs[F.col("i")].alias("q"), "approx_length"))


def gene_spans(feats: DataFrame) -> DataFrame:
    """Per (source_file, gene_id): chromosome and name from the first row, span, transcripts, exons."""
    a = F.col("ATTRIBUTES")
    rows = feats.select("source_file", "line_no", "SEQNAME", "REGION", "START", "END",
                        a["gene_id"].alias("gene_id"), a["gene_name"].alias("gene_name"),
                        a["transcript_id"].alias("transcript_id")).filter(F.col("gene_id").isNotNull())
    return rows.groupBy("source_file", "gene_id").agg(
        F.min_by("SEQNAME", "line_no").alias("seqname"),
        F.min_by("gene_name", "line_no").alias("gene_name"),
        F.min("START").alias("gene_start"), F.max("END").alias("gene_end"),
        F.count_distinct("transcript_id").alias("n_transcripts"),
        F.count_if(F.col("REGION") == "exon").alias("n_exons"))


def transcript_exon_counts(feats: DataFrame) -> DataFrame:
    """Exon rows and exonic bases (inclusive ends) per (source_file, transcript_id)."""
    a = F.col("ATTRIBUTES")
    exons = feats.filter(F.col("REGION") == "exon").select(
        "source_file", "line_no", "START", "END",
        a["transcript_id"].alias("transcript_id"), a["gene_id"].alias("gene_id"),
    ).filter(F.col("transcript_id").isNotNull())
    bases = F.when(F.col("START") <= F.col("END"),
                   F.col("END").cast("bigint") - F.col("START").cast("bigint") + 1)
    return exons.groupBy("source_file", "transcript_id").agg(
        F.min_by("gene_id", "line_no").alias("gene_id"),
        F.count(F.lit(1)).alias("n_exons"),
        F.coalesce(F.sum(bases), F.lit(0).cast("bigint")).alias("exon_bases"))


def merged_exon_regions(feats: DataFrame) -> DataFrame:
    """Merge each gene's overlapping or touching exons into disjoint regions.

    Sorted by start within (source_file, gene_id), an exon opens a new region
    when it starts after the largest end seen so far plus one; a running sum of
    those openings numbers the regions.  A window partition is one gene of one
    file, which stays small however many files there are.
    """
    exons = feats.filter((F.col("REGION") == "exon") & F.col("START").isNotNull()
                         & F.col("END").isNotNull() & (F.col("START") <= F.col("END"))) \
        .select("source_file", "line_no", "START", "END",
                F.col("ATTRIBUTES")["gene_id"].alias("gene_id")) \
        .filter(F.col("gene_id").isNotNull())
    order = Window.partitionBy("source_file", "gene_id").orderBy("START", "END", "line_no")
    prev_end = F.max(F.col("END").cast("bigint")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(prev_end.isNull() | (F.col("START").cast("bigint") > prev_end + 1), 1).otherwise(0)
    tagged = exons.withColumn("opens", opens) \
        .withColumn("region", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return tagged.groupBy("source_file", "gene_id", "region").agg(
        F.min("START").alias("region_start"), F.max("END").alias("region_end"),
        F.count(F.lit(1)).alias("n_exons")).drop("region")


def release_diff(spans: DataFrame) -> DataFrame:
    """Per gene across gene-model files: files present, distinct spans, first and last file."""
    return spans.groupBy("gene_id").agg(
        F.count_distinct("source_file").alias("n_files"),
        F.count_distinct(F.struct("seqname", "gene_start", "gene_end")).alias("n_spans"),
        F.min("source_file").alias("first_file"), F.max("source_file").alias("last_file"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its kind: 'skipped' (blank/comment) or a feature with a quality reason.

    ``reason`` is NULL for a good feature row, else 'few_fields' (< 9 fields),
    'bad_coordinate' (START or END NULL) or 'reversed' (START > END).
    """
    v = strip_cr("value")
    f = F.split(v, "\t")
    start, end = digits_int(F.get(f, 3)), digits_int(F.get(f, 4))
    reason = (F.when(F.size(f) < 9, "few_fields")
              .when(start.isNull() | end.isNull(), "bad_coordinate")
              .when(start > end, "reversed"))
    return lines.select("source_file", "line_no", v.alias("value"),
                        (~is_feature_line(v)).alias("skipped"),
                        F.when(is_feature_line(v), reason).alias("reason"),
                        F.when(is_feature_line(v), start.isNull() | end.isNull()).alias("bad_coordinates"))
