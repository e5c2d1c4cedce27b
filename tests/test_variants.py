"""VCF parsing, rollups and documents on small hand-written VCF files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from genoframe.operators import  vcf

from helpers import lines_df

T = "\t"
HEADER = T.join(["#CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO", "FORMAT", "NORMAL", "TUMOR"])


def cmd(normal, tumor):
    return f'##SnpEffCmd="SnpEff  GRCh37.74 /data/{normal}-{tumor}.vcf "'


def rec(*parts):
    return T.join(parts)


A100 = "G|missense_variant|MODERATE|GENEA|ENSG01|transcript|ENST01|protein_coding|2/5|c.10A>G|p.Lys4Glu|60/900|10/600|4/199||"
A200 = "T|synonymous_variant|LOW|GENEA|ENSG01|transcript|ENST01|protein_coding|2/5|c.111C>T|p.Gly37Gly|161/900|111/600|37/199||"
A300 = ("A|splice_region_variant&synonymous_variant|LOW|GENEA|ENSG01|transcript|ENST01|protein_coding|3/5|c.210G>A|p.Gln70Gln|260/900|210/600|70/199||,"
        "A|upstream_gene_variant|MODIFIER|AC1.2|ENSG02|transcript|ENST02|lincRNA||n.-1500G>A|||||1500|")
A400 = "A|stop_gained|HIGH|AC12|ENSG03|transcript|ENST03|protein_coding|1/2|c.9C>A|p.Tyr3*|9/300|9/240|3/79||"

# Made-up VCF files for the test: a dbNSFP list, reordered FORMAT, RNA counts,
# a LOF entry, a caller count of 12 with truncated sample columns, a file with
# two id lines, a header-only file and decoys that are not inputs.
S1 = "\n".join([
    "##fileformat=VCFv4.1",
    cmd("STUDY_0001_1_PB_Whole_C1", "STUDY_0001_1_BM_Sorted_T1.merged"),
    HEADER,
    rec("1", "100", ".", "A", "G", ".", "PASS", "CALLERS_COUNT=3;SEURAT;MUTECT;STRELKA;dbNSFP_SIFT_score=0.01,0.20;ANN=" + A100,
        "GT:AD:AR:DP", "0/0:30,0:0.0:30", "0/1:20,10:0.333:30"),
    rec("1", "200", "rs1", "C", "T", ".", "PASS", "CALLERS_COUNT=1;DB;1000G;MUTECT;ANN=" + A200,
        "GT:AD:AR:DP", "0/0:40,0:0.0:40", "0/1:30,10:0.25:40"),
    rec("1", "300", ".", "G", "A", ".", "PASS",
        "CALLERS_COUNT=2;SEURAT;MUTECT;RNA_REF_COUNT=6;RNA_ALT_COUNT=2;RNA_ALT_FREQ=0.25;ANN=" + A300,
        "GT:DP:AD:AR", "0/0:25:25,0:0.0", "0/1:24:12,12:0.5"),
    rec("2", "400", ".", "C", "A", ".", "PASS",
        "CALLERS_COUNT=2;COSMIC_C;MUTECT;STRELKA;ANN=" + A400 + ";LOF=(AC12|ENSG03|4|0.75)",
        "GT:AD:AR:DP", "0/0:50,0:0.0:50", "0/1:40,10:0.2:50"),
    rec("2", "500", ".", "T", "C", ".", "PASS", "CALLERS_COUNT=12", "GT:AD:AR:DP", "0/0", "0/1:5,5"),
])
S2 = "\n".join([
    cmd("STUDY_0002_1_PB_Whole_C1", "STUDY_0002_1_BM_Sorted_T1"),
    cmd("STUDY_0002_1_PB_Whole_C1", "STUDY_0002_2_BM_Sorted_T2"),
    HEADER,
    rec("1", "100", ".", "A", "G", ".", "PASS", "MUTECT;ANN=" + A100, "GT:AD:AR:DP",
        "0/0:30,0:0.0:30", "0/1:20,10:0.333:30"),
])
S3 = "\n".join([cmd("STUDY_0003_1_PB_Whole_C1", "STUDY_0003_1_BM_Sorted_T1"), HEADER])
FILES = {"vcf/s1.vcf": S1, "vcf/s2.vcf": S2, "vcf/s3.vcf": S3,
         "vcf/notes.txt": "not a vcf", "vcf/UPPER.VCF": S1, "vcf/sub/x.vcf": S1}


@pytest.fixture(scope="module")
def inputs(spark):
    lines = lines_df(spark, FILES)
    # The first file is listed twice, as a landing directory may do.
    twice = lines.unionByName(lines.filter(F.col("source_file") == "vcf/s1.vcf"))
    return vcf.input_lines(twice).cache()


def by_file(df, col="pos"):
    out = {}
    for r in df.collect():
        out.setdefault(r["source_file"], []).append(r[col])
    return {k: sorted(v, key=repr) for k, v in out.items()}


def test_files_and_sample_ids(inputs):
    ids = {r["source_file"]: r for r in vcf.sample_ids(inputs).collect()}
    assert sorted(ids) == ["vcf/s1.vcf", "vcf/s2.vcf", "vcf/s3.vcf"]
    assert [ids[f]["sample_id_first"] for f in sorted(ids)] == ["STUDY_0001_1_BM", "STUDY_0002_1_BM", "STUDY_0003_1_BM"]
    assert ids["vcf/s2.vcf"]["sample_id_last"] == "STUDY_0002_2_BM"
    assert ids["vcf/s2.vcf"]["n_id_lines"] == 2


def test_genotypes_annotations_lof(inputs):
    recs = {r["pos"]: r for r in vcf.parse_records(
        inputs, vcf.site_column("pos"), vcf.genotype_struct(0).alias("g0"), vcf.genotype_struct(1).alias("g1"),
        vcf.ann_array().alias("ann"), vcf.lof_array().alias("lof")).filter("source_file = 'vcf/s1.vcf'").collect()}
    g = recs[300]["g1"]
    assert (g["ad_ref"], g["ad_alt"], g["ar"], g["dp"]) == (12, 12, 0.5, 24)
    g0, g1 = recs[500]["g0"], recs[500]["g1"]
    assert (g0["ad_ref"], g0["ad_alt"], g0["ar"], g0["dp"]) == (None, None, None, None)
    assert (g1["ad_ref"], g1["ad_alt"], g1["ar"], g1["dp"]) == (5, 5, None, None)
    a = recs[100]["ann"][0]
    assert (a["rank"], a["cdna_pos"], a["cdna_len"], a["cds_pos"], a["cds_len"], a["aa_pos"], a["aa_len"], a["distance"]) \
        == (2, 60, 900, 10, 600, 4, 199, None)
    lof = recs[400]["lof"][0]
    assert (lof["lof_gene"], lof["lof_gene_id"], lof["num_transcripts"], lof["fraction"]) == ("AC12", "ENSG03", 4, 0.75)
    assert recs[500]["ann"] is None


def test_strict_sample_dimension_fails_on_file_without_id(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError
    # Made-up VCF texts: b.vcf has no annotation-command line.
    with_id = '##SnpEffCmd="SnpEff x /d/N_1-S_0003_1_BM_T1.vcf "\n1\t5\t.\tA\tC\t.\tPASS\tCALLERS_COUNT=2'
    without = "##fileformat=VCFv4.1\n1\t6\t.\tA\tG\t.\tPASS\tCALLERS_COUNT=2"
    inputs = vcf.input_lines(lines_df(spark, {"vcf/a.vcf": with_id, "vcf/b.vcf": without}))
    loose = {r["source_file"]: r["sample_id_first"] for r in vcf.sample_dimension(inputs).collect()}
    assert loose == {"vcf/a.vcf": "S_0003_1_BM", "vcf/b.vcf": None}
    with pytest.raises((PySparkException, Py4JJavaError), match="no sample id line in vcf/b.vcf"):
        vcf.sample_dimension(inputs, strict=True).collect()
    only_a = vcf.input_lines(lines_df(spark, {"vcf/a.vcf": with_id}))
    assert vcf.sample_dimension(only_a, strict=True).count() == 1
