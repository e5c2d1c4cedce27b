"""Merged, nearest and clustered positions and most similar sets equal plain searches over all rows."""

from __future__ import annotations

import random

from helpers import lines_df, rows_of, write_table

from genoframe.operators import mutations, transcripts
from genoframe.operators.intervals import nearest_interval
from genoframe.operators.similarity import nearest_sets
from genoframe.plans import splicing


def test_nearest_interval_across_stretches(spark):
    draw = random.Random(1)
    # Stretches of 16 positions: most nearest intervals start or end in another stretch.
    intervals = [(c, s, s + draw.choice([0, 3, 40]), f"i{n % 7}{n}") for n, (c, s) in
                 enumerate((draw.choice("ab"), draw.randrange(0, 4000, 5)) for _ in range(60))]
    points = sorted({(draw.choice("abc"), draw.randrange(4100)) for _ in range(400)})
    want = []
    for chrom, pos in points:
        near = [(max(s - pos, pos - e), name, "above" if s > pos else "below") for c, s, e, name in intervals if c == chrom]
        distance, name, side = min(near, default=(None, None, None))
        if distance is None or distance > 0:
            want.append((chrom, pos, distance, side, name))
    found = nearest_interval(spark.createDataFrame(points, "chrom string, pos long"),
                             spark.createDataFrame(intervals, "SEQNAME string, START int, END int, name string"), "name", bits=4)
    assert rows_of(found) == sorted(want, key=repr) and len(want) > 200


def test_clusters_go_on_across_stretches(spark):
    edge = 1 << mutations.STRETCH_BITS
    places = {"long": range(edge - 5000, 3 * edge, 1000), "gap": [edge - 1001, edge - 1000, edge - 999, edge + 2, edge + 3, edge + 4],
              "six": [edge - 2, edge - 1, edge, edge, edge + 1, edge + 2, edge + 1002], "five": [1, 2, 3, 4, 5]}
    rows = spark.createDataFrame([(s, p) for s, some in places.items() for p in some], "sample string, pos long")
    found = mutations.position_clusters(rows, ["sample"])
    assert rows_of(found) == [("long", edge - 5000, places["long"][-1], len(places["long"])), ("six", edge - 2, edge + 1002, 6)]


def most_similar(sets: dict[str, set]) -> list[tuple]:
    found = []
    for key, own in sets.items():
        best = min(((-len(own & other) / len(own | other), name) for name, other in sets.items() if name != key and own & other),
                   default=(0, None))
        shared = len(own & sets[best[1]]) if best[1] else 0
        found.append((key, len(own), best[1], shared, round(-best[0], 6) + 0.0))
    return sorted(found, key=repr)


def test_most_similar_sets(spark):
    draw = random.Random(2)
    for common in (3, 1000):
        # Every set holds item 0, many hold 1 to 4, and some share rarer ones or nothing else.
        sets = {f"s{i:02}": {0} | {draw.randrange(5) for _ in range(3)} | {draw.randrange(10, 10 + 20 * (i % 9 + 1)) for _ in range(i % 12)}
                for i in range(70)} | {"alone": {-1}, "twin": {-2, -3}, "other twin": {-2, -3}}
        rows = spark.createDataFrame([(key, item) for key, items in sets.items() for item in items], "key string, item int")
        assert rows_of(nearest_sets(rows, "key", "item", common)) == most_similar(sets)


def test_an_item_that_all_sets_hold_links_each_to_the_smallest(spark):
    rows = spark.range(3000).selectExpr("id key", "explode(array(-1L, id, -2 - id % 7)) item").distinct()
    # The seven groups are common too; sets are otherwise unlike.
    found = nearest_sets(rows.selectExpr("cast(key as string) key", "item"), "key", "item")
    assert found.filter("n_shared != 2").count() == 0 and found.select("match_key").distinct().count() == 14


def exon(transcript: str, start: int, end: int, strand: str, region: str = "exon", gene: str = "g") -> str:
    return f'1\tprotein_coding\t{region}\t{start}\t{end}\t.\t{strand}\t.\tgene_id "{gene}"; transcript_id "{transcript}";'


def variant(pos: int, effects: str, callers: int = 2) -> str:
    return f"1\t{pos}\t.\tA\tT\t.\tPASS\tCALLERS_COUNT={callers};ANN=" + ",".join(f"T|{e}|LOW|G" for e in effects.split(","))


def test_splice_sites_on_both_strands(spark, tmp_path):
    # Exons 101-110 (given twice and in two overlapping parts), 121-130 and 133-140: introns 111-120 and 131-132.
    parts = [(101, 108), (101, 108), (105, 110), (121, 130), (133, 140)]
    gtf = "\n".join([exon(t, s, e, strand) for t, strand in (("T+", "+"), ("T-", "-")) for s, e in parts]
                    + [exon("T+", 123, 130, "+", "CDS"), exon("T+", 125, 126, "+", "CDS"), exon("T+", 133, 134, "+", "CDS"),
                       exon("T.", 1, 500, "."), exon("R", 100, 200, "+")])
    write_table(lines_df(spark, {"gtf/a.gtf": gtf}).drop("landed_at"), tmp_path, "gtf_lines")
    positions = [107, 108, 110, 111, 112, 118, 119, 120, 123, 124, 131]
    vcf = "\n".join(['##SnpEffCmd="SnpEff db /data/N-A_1_1_B_T1 out"'] + [variant(p, "synonymous_variant" if p == 110 else
                    "missense_variant,intron_variant&splice_region_variant") for p in positions] + [variant(111, "x", 1)])
    write_table(lines_df(spark, {"vcf/a.vcf": vcf}), tmp_path, "vcf_lines")
    found = [(positions[r["line_no"] - 2], r["strand"], r["intron_start"], r["site"], r["offset"], r["is_synonymous"], r["is_splice"])
             for r in splicing.splice_site_variants(spark, str(tmp_path)).collect()]
    want = []
    for strand, lower, upper in (("+", "donor", "acceptor"), ("-", "acceptor", "donor")):
        for pos in positions:
            for start, end in ((111, 120), (131, 132)):
                for site, inward in ((lower, pos - start), (upper, end - pos)):
                    if -3 <= inward < 8 and (inward < 0 or start <= pos <= end):
                        want.append((pos, strand, start, site, inward + (inward >= 0), pos == 110, pos != 110))
    assert sorted(found) == sorted(want)
    skipped = rows_of(splicing.exon_skip_effects(spark, str(tmp_path)).filter("strand = '+'").select(
        "block_start", "block_end", "coding_bases", "skip_effect", "n_variants", "n_synonymous", "n_samples"))
    # The first exon is hit at 108 to 118, the second at 113 to 123 and 128 to 132, the third at 131 to 135.
    assert skipped == [(101, 110, 0, "terminal", 5, 1, 1), (121, 130, 8, "frameshift", 5, 0, 1), (133, 140, 2, "terminal", 1, 0, 1)]
    kept = rows_of(splicing.retained_introns(spark, str(tmp_path)))
    assert kept == [("gtf/a.gtf", "g", "1", "+", 111, 120, 1, 1), ("gtf/a.gtf", "g", "1", "+", 131, 132, 1, 1)]


def test_allele_trimming(spark):
    cases = {("A", "T"): ("SNP", 10, 10, "A", "T"), ("A", "AT"): ("INS", 10, 11, "-", "T"), ("ACG", "A"): ("DEL", 11, 12, "CG", "-"),
             ("ACG", "ATT"): ("DNP", 11, 12, "CG", "TT"), ("ACGT", "CGTA"): ("ONP", 10, 13, "ACGT", "CGTA"), ("A", "A"): ("SNP", 10, 10, "A", "A"),
             ("AAT", "AAAT"): ("INS", 12, 12, "T", "AT"), ("AC", ""): ("DEL", 10, 11, "AC", "-"), ("ACG", "TCG"): ("TNP", 10, 12, "ACG", "TCG")}
    rows = spark.createDataFrame([(ref, allele, 10) for ref, allele in cases], "ref string, allele string, pos long")
    found = {(r["ref"], r["allele"]): (r["Variant_Type"], r["Start_Position"], r["End_Position"], r["Reference_Allele"], r["Tumor_Seq_Allele2"])
             for r in mutations.trim_alleles(rows).collect()}
    assert found == cases


def test_blocks_join_touching_rows(spark):
    rows = spark.createDataFrame([("f", "t", "1", "+", s, e) for s, e in ((5, 9), (1, 4), (2, 3), (11, 12))],
                                 "gtf_file string, transcript_id string, SEQNAME string, STRAND string, START long, END long")
    assert [tuple(r)[-2:] for r in rows_of(transcripts.blocks(rows))] == [(1, 9), (11, 12)]
