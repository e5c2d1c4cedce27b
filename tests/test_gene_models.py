"""Gene-model parsing and the length analysis on a small hand-written GTF."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from genoframe.operators import gtf

from helpers import lines_df

T = "\t"
# Made-up gene-model lines for the test, including a comment, a repeated key,
# an empty value, a value with ';', an unquoted value and a reversed/odd row.
GTF = "\n".join([
    "#!genome-build test",
    T.join(["1", "protein_coding", "exon", "101", "200", ".", "+", ".",
            'gene_id "ENSG01"; transcript_id "ENST01"; exon_number "1"; gene_name "GENEA";']),
    T.join(["1", "protein_coding", "CDS", "101", "200", ".", "+", "0",
            'gene_id "ENSG01"; transcript_id "ENST01"; exon_number "1"; gene_name "GENEA";']),
    T.join(["1", "protein_coding", "start_codon", "101", "103", ".", "+", "0",
            'gene_id "ENSG01"; transcript_id "ENST01"; exon_number "1"; gene_name "GENEA";']),
    T.join(["1", "protein_coding", "exon", "1001", "1400", ".", "+", ".",
            'gene_id "ENSG01"; transcript_id "ENST01"; exon_number "2"; gene_name "GENEA";']),
    T.join(["1", "protein_coding", "exon", "2001", "2401", ".", "+", ".",
            'gene_id "ENSG01"; exon_number "3"; tag "basic"; tag "CCDS";']),
    T.join(["2", "lincRNA", "exon", "501", "550", ".", "-", ".",
            'gene_id "ENSG02"; note ""; gene_name "AC1.2"; remark "a; b"; level 2;']) + "\r",
    "",
])


@pytest.fixture(scope="module")
def feats(spark):
    return gtf.features(lines_df(spark, {"gtf/genes.gtf": GTF})).cache()


def test_rows_and_attributes(feats):
    rows = feats.orderBy("line_no").collect()
    assert len(rows) == 6
    assert rows[4]["ATTRIBUTES"]["tag"] == "CCDS"
    assert rows[5]["ATTRIBUTES"] == {"gene_id": "ENSG02", "note": "", "gene_name": "AC1.2", "remark": "a; b"}
    assert [r["exon_number"] for r in rows] == [1, 1, 1, 2, 3, None]


def test_lengths_and_filters(feats):
    lengths = [r["LENGTH"] for r in gtf.with_length(feats).orderBy("line_no").collect()]
    assert lengths == [99, 99, 2, 399, 400, 49]
    short = gtf.short_coding(feats).orderBy("line_no").collect()
    assert [r["line_no"] for r in short] == [2, 3, 4, 5]


def test_summary(feats):
    s = gtf.length_summary(gtf.short_coding(feats)).first()
    assert (s["n"], s["min_length"], s["max_length"]) == (4, 2, 399)
    assert s["mean_length"] == pytest.approx(149.75)
    assert s["stddev_length"] == pytest.approx(172.3434, abs=1e-4)
    m = gtf.length_median_mode(gtf.short_coding(feats)).first()
    assert (m["median_length"], m["mode_length"]) == (99.0, 99)
    e = gtf.length_summary(gtf.short_coding(feats, region="exon")).first()
    assert (e["n"], e["min_length"], e["max_length"]) == (2, 99, 399)
    assert e["stddev_length"] == pytest.approx(212.1320, abs=1e-4)


def test_quantile_estimates_stay_within_their_rank_error(spark):
    lengths = spark.range(100_000).select(F.col("id").cast("int").alias("LENGTH"))
    for r in gtf.approx_quantiles(lengths, accuracy=1000).collect():
        assert abs(r["approx_length"] - r["q"] * 100_000) <= 100


def test_empty_and_single_summary(spark, feats):
    none = gtf.length_summary(feats.filter(F.lit(False)).withColumn("LENGTH", F.lit(1))).first()
    assert none["n"] == 0 and none["mean_length"] is None
    one = gtf.length_summary(gtf.with_length(feats).filter(F.col("line_no") == 2)).first()
    assert one["n"] == 1 and one["stddev_length"] is None


def test_merged_regions_cover_union(spark):
    # Made-up exons of one gene: two overlapping, one touching, one apart.
    text = "\n".join(T.join(["1", "protein_coding", "exon", s, e, ".", "+", ".", 'gene_id "G";'])
                     for s, e in [("10", "20"), ("15", "30"), ("31", "40"), ("50", "60")])
    regions = gtf.merged_exon_regions(gtf.features(lines_df(spark, {"gtf/x.gtf": text})))
    got = sorted((r["region_start"], r["region_end"], r["n_exons"]) for r in regions.collect())
    assert got == [(10, 40, 3), (50, 60, 1)]


def test_quarantine_reasons(spark):
    text = "\n".join(["#c", "", T.join(["1", "x", "exon", "5"]),
                      T.join(["1", "x", "exon", ".", "9", ".", "+", ".", "a"]),
                      T.join(["1", "x", "exon", "9", "5", ".", "+", ".", "a"]),
                      T.join(["1", "x", "exon", "5", "9", ".", "+", ".", "a"])])
    c = gtf.classify_lines(lines_df(spark, {"gtf/q.gtf": text})).orderBy("line_no").collect()
    assert [r["reason"] for r in c] == [None, None, "few_fields", "bad_coordinate", "reversed", None]
    assert [r["skipped"] for r in c] == [True, True, False, False, False, False]


def test_strict_coordinates_fail_on_malformed_numbers(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError
    # Made-up GTF lines: the second has a non-numeric end.
    text = "\n".join([
        "\t".join(["1", "pc", "exon", "1", "10", ".", "+", ".", 'gene_id "E1";']),
        "\t".join(["1", "pc", "exon", "5", "x9", ".", "+", ".", 'gene_id "E2";']),
    ])
    lines = lines_df(spark, {"a.gtf": text})
    loose = gtf.features(lines).orderBy("line_no").collect()
    assert [(r["START"], r["END"]) for r in loose] == [(1, 10), (5, None)]
    with pytest.raises((PySparkException, Py4JJavaError), match="malformed END 'x9' in a.gtf line 2"):
        gtf.features(lines, strict=True).collect()
    good = lines_df(spark, {"a.gtf": text.split("\n")[0]})
    assert gtf.features(good, strict=True).count() == 1
