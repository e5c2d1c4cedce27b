"""Whole jobs on small hand-written tables, with their results worked out by hand."""

from __future__ import annotations

import pytest

from genoframe.operators.joins import broadcast_if_small
from genoframe.plans import cohort, gene_models, stores

from helpers import lines_df, rows_of, write_table


def tabbed(*parts) -> str:
    return "\t".join(str(p) for p in parts)


def exon(start, end, exon_id: int) -> str:
    return tabbed("1", "protein_coding", "exon", start, end, ".", "+", ".",
                  f'gene_id "E{exon_id}"; transcript_id "T{exon_id}"; exon_number "{exon_id}";')


def record(chrom, position, ref, alt, info) -> str:
    return tabbed(chrom, position, ".", ref, alt, ".", "PASS", info, "GT:AD", "0/0:9,0", "0/1:5,4")


def ann(*genes: str) -> str:
    return "ANN=" + ",".join(f"T|stop_gained|HIGH|{g}|id-{g}" for g in genes)


HEAD = '##SnpEffCmd="SnpEff db /data/N-{}_T1 out"'

# Made-up tables: two samples, one of them in two files of which one is listed twice;
# two gene-model releases that differ in one exon; two extracts with different headers.
VCF = {
    "vcf/a.vcf": "\n".join([HEAD.format("A_1_1_B"),
                            record("1", 100, "C", "A", "CALLERS_COUNT=2;" + ann("G1", "G.2")),
                            record("1", 200, "C", "T", "CALLERS_COUNT=3;" + ann("G1")),
                            record("1", 201, "T", "C", "CALLERS_COUNT=2"),
                            record("2", 150, "T", "G", "CALLERS_COUNT=2;" + ann("G2")),
                            record("1", 150, "T", "G", "CALLERS_COUNT=1;" + ann("G2"))]),
    "vcf/b.vcf": "\n".join([HEAD.format("A_1_1_B"), record("1", 99, "C", "A", "CALLERS_COUNT=2;" + ann("G1"))]),
    "vcf/c.vcf": "\n".join([HEAD.format("C_1_1_B"), record("1", 99, "G", "A", "CALLERS_COUNT=2;" + ann("G1"))]),
}
GTF = {"gtf/r1.gtf": "\n".join(["#!release 1", "", exon(100, 200, 1), exon(".", 300, 2)]),
       "gtf/r2.gtf": "\n".join([exon(100, 199, 1), exon(200, 200, 2)])}
EXTRACTS = {"extract/X_1_1_B_T1.csv": "\n".join([
                tabbed("POS", "ANN[*].GENE", "ANN[*].GENEID", "ANN[*].EFFECT"),
                tabbed(5, "G.1", "i1", "stop"), "", tabbed(6, "G1", "i2", "start"), tabbed(7, "G2", "i3", "stop")]),
            "extract/Y_1_1_B_T1.csv": tabbed("ANN[*]EFFECT", "ANN[*]GENE", "ANN[*]GENEID")}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    lines = lines_df(spark, VCF)
    write_table(lines.unionByName(lines.filter("source_file = 'vcf/a.vcf'")), folder, "vcf_lines")
    write_table(lines_df(spark, GTF).drop("landed_at"), folder, "gtf_lines")
    write_table(lines_df(spark, EXTRACTS).drop("landed_at"), folder, "extract_lines")
    return str(folder)


def test_both_ends_of_an_exon_count(spark, tables):
    found = stores.variants_in_exons(spark, tables).select("source_file", "line_no", "gtf_file", "gtf_line_no")
    assert rows_of(found) == [("vcf/a.vcf", 2, "gtf/r1.gtf", 3), ("vcf/a.vcf", 2, "gtf/r2.gtf", 1),
                              ("vcf/a.vcf", 3, "gtf/r1.gtf", 3), ("vcf/a.vcf", 3, "gtf/r2.gtf", 2)]


def test_feature_import_counts(spark, tables):
    counts = gene_models.gtf_feature_import(spark, tables)
    assert counts.columns == ["source_file", "n_lines", "n_skipped", "n_features", "n_bad_coordinates"]
    assert rows_of(counts) == [("gtf/r1.gtf", 4, 2, 2, 1), ("gtf/r2.gtf", 2, 0, 2, 0)]


def test_good_feature_lines_pass_the_quarantine(spark, tables, tmp_path):
    good = gene_models.quarantine_gtf_lines(gene_models.gtf_lines(spark, tables), str(tmp_path / "bad"))
    assert rows_of(good.select("source_file", "line_no", "exon_number")) \
        == [("gtf/r1.gtf", 3, 1), ("gtf/r2.gtf", 1, 1), ("gtf/r2.gtf", 2, 2)]
    assert [r["reason"] for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == ["bad_coordinate"]


def test_typed_table_by_sample(spark, tables):
    assert rows_of(stores.cohort_variant_table(spark, tables)) == [("A_1_1_B", 2, 6, 7), ("C_1_1_B", 1, 1, 1)]


def test_estimates_are_exact_on_few_sites(spark, tables):
    assert rows_of(cohort.approx_distinct_sites_per_gene(spark, tables)) == [("G.2", 1.0), ("G1", 4.0), ("G2", 2.0)]
    assert rows_of(cohort.approx_cohort_distinct_sites(spark, tables)) == [(7.0,)]


def test_broadcast_is_bound_by_bytes(spark):
    table = spark.createDataFrame([("x" * 1000,)], "name string")
    hinted = [broadcast_if_small(table, size)._jdf.queryExecution().logical().toString() for size in (500, 5000)]
    assert ["ResolvedHint" in h or "UnresolvedHint" in h for h in hinted] == [False, True]
