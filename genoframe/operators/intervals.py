"""Point-in-interval joins on genomic coordinates.

Spark has no range join, and a plain join on chromosome with a BETWEEN
condition would pair every variant with every exon of its chromosome.  Both
sides are keyed by fixed-size genomic bins instead: a point falls in one bin,
an interval is replicated into each bin it touches (bounded by its length
divided by the bin size), and the equi-join on (chromosome, bin) is followed by
the exact containment test.  Each interval-point pair meets in exactly one bin,
so no duplicates arise.  Hot loci are split by adaptive execution's skew-join
handling, or avoided entirely when the interval side is broadcast after its
size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import broadcast_if_small

DEFAULT_BIN = 100_000


def point_in_interval(points: DataFrame, intervals: DataFrame, *,
                      point_chrom: str = "chrom", point_pos: str = "pos",
                      chrom: str = "SEQNAME", start: str = "START", end: str = "END",
                      bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Pairs of points and closed intervals [start, end] on the same chromosome that contain them.

    Points need non-NULL ``point_pos``; intervals need ``start <= end``.  Output
    has every column of both sides (names must not clash).
    """
    pts = points.filter(F.col(point_pos).isNotNull()).withColumn(
        "_bin", F.floor(F.col(point_pos) / bin_size).cast("bigint"))
    ivs = intervals.filter(F.col(start).isNotNull() & F.col(end).isNotNull()
                           & (F.col(start) <= F.col(end)))
    ivs = ivs.withColumn("_bin", F.explode(F.sequence(
        F.floor(F.col(start) / bin_size).cast("bigint"), F.floor(F.col(end) / bin_size).cast("bigint"))))
    ivs = broadcast_if_small(ivs)
    joined = pts.join(ivs, (pts[point_chrom] == ivs[chrom]) & (pts["_bin"] == ivs["_bin"]))
    return joined.filter((F.col(point_pos) >= F.col(start)) & (F.col(point_pos) <= F.col(end))) \
        .drop(pts["_bin"]).drop(ivs["_bin"])


def nearest_interval(points: DataFrame, intervals: DataFrame, name: str, *, point_chrom: str = "chrom", point_pos: str = "pos",
                     chrom: str = "SEQNAME", start: str = "START", end: str = "END", bits: int = 20) -> DataFrame:
    """For each distinct point that no closed interval contains: ``distance``, ``side`` and the nearest interval's ``name``.

    Points and interval starts are merged in sorted order.  The furthest end reached so far
    tells whether a point is covered, and otherwise where the nearest interval below it ends.
    The merge runs per stretch of ``2**bits`` positions.  What intervals of other stretches
    add follows from one row per stretch, so no task sorts a whole chromosome.

    ``side`` is 'above' or 'below' the point.  Ties go to the smallest ``name``.  A point
    on a chromosome without intervals has NULLs.
    """
    place = ["_chrom", "_stretch"]
    at = F.col("_at")
    pts = points.select(F.col(point_chrom).alias("_chrom"), F.col(point_pos).cast("bigint").alias("_at"), F.lit(True).alias("_asked"))
    ivs = intervals.select(F.col(chrom).alias("_chrom"), F.col(start).cast("bigint").alias("_at"), F.lit(False).alias("_asked"),
                           F.col(end).cast("bigint").alias("_end"), F.col(name))
    events = (pts.unionByName(ivs.drop(name), allowMissingColumns=True).withColumn("_stretch", F.shiftright("_at", bits)))
    opened = F.when(~F.col("_asked"), at)

    along = Window.partitionBy("_chrom").orderBy("_stretch")
    others = (events.groupBy(*place).agg(F.max("_end").alias("_furthest"), F.min(opened).alias("_first"))
              .select(*place, F.max("_furthest").over(along.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
                      F.min("_first").over(along.rowsBetween(1, Window.unboundedFollowing)).alias("_after")))
    # An interval that starts at the point comes before it.
    within = Window.partitionBy(*place).orderBy("_at", "_asked")
    merged = (events.withColumn("_reached", F.max("_end").over(within.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_next", F.min(opened).over(within.rowsBetween(1, Window.unboundedFollowing)))
              .filter("_asked").join(others, place)
              .select("_chrom", "_at", F.greatest("_reached", "_before").alias("_below"), F.least("_next", "_after").alias("_above")))
    outside = merged.filter(F.col("_below").isNull() | (F.col("_below") < at)) \
        .withColumn("distance", F.least(at - F.col("_below"), F.col("_above") - at))
    # The interval on each side counts only if it is as near as the other.
    outside = (outside.withColumn("_below", F.when(at - F.col("_below") == F.col("distance"), F.col("_below")))
               .withColumn("_above", F.when(F.col("_above") - at == F.col("distance"), F.col("_above"))))
    by_end = ivs.groupBy("_chrom", F.col("_end").alias("_below")).agg(F.min(name).alias("_lower"))
    by_start = ivs.groupBy("_chrom", F.col("_at").alias("_above")).agg(F.min(name).alias("_upper"))
    found = outside.join(broadcast_if_small(by_end), ["_chrom", "_below"], "left").join(broadcast_if_small(by_start), ["_chrom", "_above"], "left")
    nearest = F.least("_lower", "_upper")
    return found.select(F.col("_chrom").alias(point_chrom), at.alias(point_pos), "distance",
                        F.when(nearest == F.col("_lower"), "below").when(nearest == F.col("_upper"), "above").alias("side"),
                        nearest.alias(name))
