"""Transcript structure from gene-model exons: covered blocks, introns, splice sites and retained introns.

A transcript's exons may repeat, overlap or touch.  Its *blocks* are the maximal runs of
positions that they cover, and its *introns* the gaps between blocks.  Everything here works
on windows of one transcript, which stay small however many gene-model files there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .intervals import point_in_interval

TRANSCRIPT = ["gtf_file", "transcript_id", "SEQNAME", "STRAND"]
# Positions next to an intron's end that count as its splice site: in the exon and in the intron.
EXON_SIDE, INTRON_SIDE = 3, 8


def region_rows(feats: DataFrame, region: str = "exon") -> DataFrame:
    """Rows of one region that belong to a transcript on a known strand, with usable coordinates."""
    a = F.col("ATTRIBUTES")
    return (feats.filter((F.col("REGION") == region) & F.col("STRAND").isin("+", "-") & (F.col("START") <= F.col("END")))
            .select(F.col("source_file").alias("gtf_file"), a["transcript_id"].alias("transcript_id"), "SEQNAME", "STRAND",
                    a["gene_id"].alias("gene_id"), F.col("START").cast("bigint").alias("START"),
                    F.col("END").cast("bigint").alias("END")).filter(F.col("transcript_id").isNotNull()))


def blocks(rows: DataFrame, keys: list[str] = TRANSCRIPT) -> DataFrame:
    """``keys, block_start, block_end`` of each maximal run of positions that the rows of a group cover."""
    order = Window.partitionBy(*keys).orderBy("START", "END")
    reached = F.max("END").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("START") <= reached + 1, 0).otherwise(1)
    return (rows.select(*keys, "START", "END").withColumn("_opens", opens)
            .withColumn("_block", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_block").agg(F.min("START").alias("block_start"), F.max("END").alias("block_end")).drop("_block"))


def with_introns(found: DataFrame, keys: list[str] = TRANSCRIPT) -> DataFrame:
    """Blocks with the end of the block before them and the start of the one after, NULL at the transcript's ends."""
    order = Window.partitionBy(*keys).orderBy("block_start")
    return (found.withColumn("end_before", F.lag("block_end").over(order))
            .withColumn("start_after", F.lead("block_start").over(order)))


def splice_sites(found: DataFrame) -> DataFrame:
    """One row per intron end, from blocks with introns: the site, its window of positions and the block it touches.

    ``lower`` tells whether the site is at the intron's lower end.  That end is the donor on
    the '+' strand and the acceptor on the '-' strand.
    """
    def site(lower: bool, start, end) -> "F.Column":
        return F.struct(F.lit(lower).alias("lower"), start.alias("intron_start"), end.alias("intron_end"))

    after = site(True, F.col("block_end") + 1, F.col("start_after") - 1)
    before = site(False, F.col("end_before") + 1, F.col("block_start") - 1)
    terminal = F.col("end_before").isNull() | F.col("start_after").isNull()
    sites = (found.select(*TRANSCRIPT, "block_start", "block_end", terminal.alias("terminal"),
                          F.explode(F.array(after, before)).alias("s"))
             .select("*", "s.*").drop("s").filter(F.col("intron_start") <= F.col("intron_end")))
    start, end = F.col("intron_start"), F.col("intron_end")
    return (sites.withColumn("site", F.when(F.col("lower") == (F.col("STRAND") == "+"), "donor").otherwise("acceptor"))
            .withColumn("site_from", F.when(F.col("lower"), start - EXON_SIDE).otherwise(F.greatest(start, end - INTRON_SIDE + 1)))
            .withColumn("site_to", F.when(F.col("lower"), F.least(end, start + INTRON_SIDE - 1)).otherwise(end + EXON_SIDE)))


def variants_at_sites(variants: DataFrame, sites: DataFrame) -> DataFrame:
    """Pairs of variants and splice sites, with ``offset``: 1, 2 ... into the intron and -1, -2 ... away from it."""
    hits = point_in_interval(variants, sites, start="site_from", end="site_to", bin_size=64)
    inward = F.when(F.col("lower"), F.col("pos") - F.col("intron_start")).otherwise(F.col("intron_end") - F.col("pos"))
    return hits.withColumn("offset", F.when(inward >= 0, inward + 1).otherwise(inward).cast("int"))


def coding_bases(hit: DataFrame, feats: DataFrame) -> DataFrame:
    """The blocks ``hit`` with ``coding_bases``: their positions inside coding rows of the transcript, each once."""
    coding = blocks(region_rows(feats, "CDS")).select(
        *TRANSCRIPT, F.col("block_start").alias("_from"), F.col("block_end").alias("_to"))
    shared = F.when(F.col("_from").isNotNull(), F.least("block_end", "_to") - F.greatest("block_start", "_from") + 1)
    return (hit.join(coding, TRANSCRIPT, "left").groupBy(*hit.columns)
            .agg(F.coalesce(F.sum(F.when(shared > 0, shared)), F.lit(0)).cast("bigint").alias("coding_bases")))


def retained_introns(feats: DataFrame) -> DataFrame:
    """Introns that other transcripts of the gene retain, with the transcripts that splice and that retain them.

    A transcript retains an intron if one of its blocks covers it and both positions next to
    it.  At most one block of a transcript covers a position, so an intron meets each
    transcript of its gene at most once.
    """
    gene = ["gtf_file", "gene_id", "SEQNAME", "STRAND"]
    keys = gene + ["transcript_id"]
    found = with_introns(blocks(region_rows(feats).filter(F.col("gene_id").isNotNull()), keys), keys)
    introns = (found.filter(F.col("start_after").isNotNull())
               .groupBy(*gene, (F.col("block_end") + 1).alias("intron_start"), (F.col("start_after") - 1).alias("intron_end"))
               .agg(F.count(F.lit(1)).alias("n_spliced")))
    points = introns.select(F.struct(*gene).alias("gene"), "intron_start", "intron_end", "n_spliced",
                            (F.col("intron_start") - 1).alias("pos"))
    covering = found.select(F.struct(*gene).alias("in_gene"), "block_start", "block_end")
    retained = (point_in_interval(points, covering, point_chrom="gene", chrom="in_gene", start="block_start", end="block_end")
                .filter(F.col("block_end") > F.col("intron_end")))
    return (retained.groupBy("gene", "intron_start", "intron_end", "n_spliced").agg(F.count(F.lit(1)).alias("n_retaining"))
            .select("gene.*", "intron_start", "intron_end", "n_spliced", "n_retaining"))
