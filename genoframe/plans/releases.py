"""Monthly releases of the variant store, and what compaction leaves as it was."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..operators import vcf
from ..operators.joins import broadcast_if_small, materialize
from ..session import job_folder
from ..streaming.releases import VersionedStore
from .mutations import CURRENT_SQL
from .variants import vcf_inputs


def build_monthly(spark: SparkSession, data_dir: str, path: str) -> VersionedStore:
    """A store to which each month's deliveries are added as one batch, in month order."""
    inputs, store = vcf_inputs(spark, data_dir), VersionedStore(spark, path)
    month = F.trunc(utc_date("landed_at"), "month")
    # A file lands as a whole; its month is that of its first line to land.
    files = broadcast_if_small(vcf.file_listing(inputs).select("source_file", month.alias("release")))
    for row in files.select("release").distinct().orderBy("release").collect():     # one row per month
        batch = inputs.join(files.filter(F.col("release") == row["release"]), "source_file", "left_semi")
        store.add(batch, F.lit(row["release"]))
    return store


def variant_store_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every monthly release as read before, during and after the store's compaction."""
    store = build_monthly(spark, data_dir, job_folder(spark, "variant-releases"))

    def seen(stage: str) -> DataFrame:
        return materialize(store.summary().select(F.lit(stage).alias("stage"), F.col("release").alias("release_month"),
                                                  "sample_key", "source_file", "n_records", "n_consensus"))

    stages = [seen("before")]
    store.rewrite()             # an attempt that stops before its files take effect
    stages.append(seen("interrupted"))
    store.compact()
    stages.append(seen("after"))
    return reduce(DataFrame.unionByName, stages)


# Reference SQL (DuckDB, tables registered as views by name): all stages hold the same.
VARIANT_STORE_RELEASES_SQL = CURRENT_SQL + """,
m AS (SELECT *, CAST(date_trunc('month', landed_at) AS DATE) AS month FROM d),
k AS (
  SELECT r.month AS release_month, m.* EXCLUDE (month) FROM m JOIN (SELECT DISTINCT month FROM m) r ON m.month <= r.month
  QUALIFY row_number() OVER (PARTITION BY r.month, sample_key ORDER BY landed_at DESC, source_file DESC) = 1),
n AS (SELECT source_file, count(*) AS n, count(*) FILTER (WHERE callers_count >= 2) AS c FROM r GROUP BY ALL)
SELECT stage, release_month, sample_key, source_file, coalesce(n, 0) AS n_records, coalesce(c, 0) AS n_consensus
FROM k LEFT JOIN n USING (source_file), (VALUES ('before'), ('interrupted'), ('after')) AS s(stage)
"""
