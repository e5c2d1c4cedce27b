"""Alternative alleles in the mutation annotation format, and clusters of neighbouring mutations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import split_literal, to_int

# Severity of an annotation's impact; anything else ranks last.
IMPACTS = ["HIGH", "MODERATE", "LOW", "MODIFIER"]
# Names of changes that keep the length, by length; longer ones are 'ONP'.
EQUAL_LENGTH_TYPES = ["SNP", "DNP", "TNP"]
# A cluster's positions are first joined within stretches of this many bits.
STRETCH_BITS = 20


def trim_alleles(alleles: DataFrame) -> DataFrame:
    """Remove the longest common prefix of ``ref`` and ``allele``, unless they are equal.

    Adds the bases left of each (``'-'`` for none), the change's first and last position and its type.
    """
    ref, allele = F.col("ref"), F.col("allele")
    same = F.zip_with(F.split(ref, ""), F.split(allele, ""), lambda a, b: a.eqNullSafe(b))
    prefix = F.when(ref == allele, 0).otherwise(F.array_position(same, False) - 1)
    rows = alleles.withColumn("_prefix", prefix.cast("int"))
    rest = F.col("_prefix") + 1
    rows = (rows.withColumn("_ref", F.substring(ref, rest, F.length(ref))).withColumn("_alt", F.substring(allele, rest, F.length(allele)))
            .withColumn("_r", F.length("_ref")).withColumn("_a", F.length("_alt")).withColumn("_p", F.col("pos") + F.col("_prefix")))
    kind = F.when(F.col("_r") < F.col("_a"), "INS").when(F.col("_r") > F.col("_a"), "DEL")
    for length, name in enumerate(EQUAL_LENGTH_TYPES, 1):
        kind = kind.when(F.col("_r") == length, name)
    between = F.col("_r") == 0          # an insertion lies between two bases
    return (rows.withColumn("Variant_Type", kind.otherwise("ONP"))
            .withColumn("Start_Position", F.when(between, F.col("_p") - 1).otherwise(F.col("_p")))
            .withColumn("End_Position", F.when(between, F.col("_p")).otherwise(F.col("_p") + F.col("_r") - 1))
            .withColumn("Reference_Allele", F.when(between, "-").otherwise(F.col("_ref")))
            .withColumn("Tumor_Seq_Allele2", F.when(F.col("_a") == 0, "-").otherwise(F.col("_alt")))
            .drop("_prefix", "_ref", "_alt", "_r", "_a", "_p"))


def most_severe(annotations: Column, allele: Column) -> Column:
    """The allele's annotation of greatest impact, the first of equal ones; NULL if it has none."""
    def ranked(a: Column, at: Column) -> Column:
        severity = F.array_position(F.array(*map(F.lit, IMPACTS)), F.coalesce(a["impact"], F.lit("")))
        return F.struct(F.when(severity > 0, severity).otherwise(len(IMPACTS) + 1).alias("severity"), at.alias("at"), a.alias("a"))

    own = F.filter(F.transform(annotations, ranked), lambda x: x["a"]["allele"] == allele)
    return F.array_min(own)["a"]


def alleles(records: DataFrame) -> DataFrame:
    """One row per alternative allele of the records, with ``allele_index`` from 1."""
    return (records.select("*", F.posexplode(split_literal("alt", ",")).alias("_at", "allele"))
            .withColumn("allele_index", (F.col("_at") + 1).cast("int")).drop("_at"))


def allele_depth(depths: Column) -> Column:
    """The reads of allele ``allele_index`` in a list of depths that starts with the reference's."""
    return to_int(F.get(split_literal(depths, ","), F.col("allele_index")))


def position_clusters(rows: DataFrame, group: list[str], pos: str = "pos", gap: int = 1000, least: int = 6) -> DataFrame:
    """``group, cluster_start, cluster_end, n_positions`` of runs of distinct positions at most ``gap`` apart.

    Positions are first joined within fixed stretches of the chromosome, so no task sorts all
    positions of a sample.  Only the first and the last cluster of a stretch can go on
    in the next one; these few are then joined across stretches.
    """
    stretch = group + ["_stretch"]
    places = (rows.select(*group, F.col(pos).alias("_pos")).distinct()
              .withColumn("_stretch", F.shiftright("_pos", STRETCH_BITS)))
    order = Window.partitionBy(*stretch).orderBy("_pos")
    opens = F.when(F.col("_pos") - F.lag("_pos").over(order) <= gap, 0).otherwise(1)
    parts = (places.withColumn("_opens", opens).withColumn("_part", F.sum("_opens").over(order)).groupBy(*stretch, "_part")
             .agg(F.min("_pos").alias("cluster_start"), F.max("_pos").alias("cluster_end"), F.count(F.lit(1)).alias("n_positions"))
             .withColumn("_last", F.max("_part").over(Window.partitionBy(*stretch))))
    open_ended = (F.col("_part") == 1) | (F.col("_part") == F.col("_last"))
    along = Window.partitionBy(*group).orderBy("cluster_start")
    goes_on = F.col("cluster_start") - F.lag("cluster_end").over(along) <= gap
    joined = (parts.filter(open_ended).withColumn("_opens", F.when(goes_on, 0).otherwise(1))
              .withColumn("_cluster", F.sum("_opens").over(along)).groupBy(*group, "_cluster")
              .agg(F.min("cluster_start").alias("cluster_start"), F.max("cluster_end").alias("cluster_end"),
                   F.sum("n_positions").alias("n_positions")))
    columns = group + ["cluster_start", "cluster_end", "n_positions"]
    return parts.filter(~open_ended).select(columns).unionByName(joined.select(columns)).filter(F.col("n_positions") >= least)
