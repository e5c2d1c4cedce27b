"""Data-quality checks shared by the VCF and GTF jobs: repeated lines and quarantine splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import broadcast_if_small


def repeated_texts(df: DataFrame, group: str = "source_file", text: str = "value",
                   order: str = "line_no", extra=()) -> DataFrame:
    """Groups of rows with identical ``text`` within ``group`` that occur at least twice.

    A first pass counts a 64-bit hash of the text per group, which shuffles
    only (group, hash) pairs with map-side combining.  Only rows whose hash
    repeats are re-read and grouped by the exact text, so the full text of
    unique lines never crosses the network.  The candidate table is tiny for
    clean data; it is broadcast after a size check.
    Returns ``group, first_<order>, n_copies`` plus ``extra`` columns taken from
    the first row of each group.
    """
    hashed = df.withColumn("_h", F.xxhash64(F.col(text)))
    candidates = (hashed.groupBy(group, "_h").agg(F.count(F.lit(1)).alias("_n"))
                  .filter(F.col("_n") >= 2).select(group, "_h"))
    candidates = broadcast_if_small(candidates)
    rows = hashed.join(candidates, [group, "_h"], "left_semi")
    aggs = [F.min(order).alias(f"first_{order}"), F.count(F.lit(1)).alias("n_copies")]
    aggs += [F.min_by(c, order).alias(c) for c in extra]
    return (rows.groupBy(group, "_h", text).agg(*aggs)
            .filter(F.col("n_copies") >= 2).drop("_h", text))


def write_quarantine(bad: DataFrame, path: str, mode: str = "append") -> None:
    """Write rejected lines with their reason to a quarantine table."""
    bad.write.mode(mode).parquet(path)
