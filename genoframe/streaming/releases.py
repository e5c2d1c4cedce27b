"""A versioned store of VCF deliveries: every release stays readable, and small files can be compacted.

Deliveries are added in batches.  A batch appends data files and never changes old ones:

* ``<store>/data/<set>/`` - records by delivery, in folders of their own for each batch;
* ``<store>/files/<set>/`` - one row per delivery: its sample and landing time;
* ``<store>/log/<version>/`` - which sets the store consists of from this version on.

A reader takes the newest complete log entry and reads only the sets that it names.  A
release is named by a label that its deliveries carry, so it holds those of its own and of
all earlier labels.  Compaction writes all sets anew as one and then adds a log entry.  Until
that entry is complete, readers use the old sets, so a compaction that stops half-way changes
nothing and can be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import deliveries, vcf

RECORDS = "source_file string, line_no bigint, chrom string, pos bigint, ref string, alt string, callers_count int"
FILES = "source_file string, landed_at timestamp, sample_key string, release date"


class VersionedStore:
    """Deliveries in releases, below the folder ``path``.  One writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._hadoop = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Complete log entries, oldest first."""
        log = self._hadoop(f"{self.path}/log")
        names = [entry.getPath().getName() for entry in self._files.listStatus(log)] if self._files.exists(log) else []
        return sorted(int(name) for name in names if self._files.exists(self._hadoop(f"{self.path}/log/{name}/_SUCCESS")))

    def sets(self) -> list[str]:
        """The data sets that make up the store now."""
        versions = self.versions()
        if not versions:
            return []
        return sorted(row["name"] for row in self.spark.read.parquet(f"{self.path}/log/{versions[-1]}").collect())

    def commit(self, sets: list[str]) -> None:
        """Make ``sets`` the store's content.  An entry without its success mark counts for nothing."""
        version = max(self.versions(), default=0) + 1
        rows = self.spark.createDataFrame([(name,) for name in sets], "name string")
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/log/{version}")

    def _read(self, kind: str, schema: str) -> DataFrame:
        paths = [f"{self.path}/{kind}/{name}" for name in self.sets()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def add(self, inputs: DataFrame, release) -> None:
        """Add the deliveries of ``inputs`` (VCF lines) under the label ``release``, a date column."""
        name = uuid.uuid4().hex
        columns = [vcf.site_column(c) for c in deliveries.VARIANT]
        vcf.parse_records(inputs, *columns, vcf.callers_count()).write.parquet(f"{self.path}/data/{name}")
        (deliveries.deliveries(inputs).withColumn("release", release).select("source_file", "landed_at", "sample_key", "release")
         .write.parquet(f"{self.path}/files/{name}"))
        self.commit(self.sets() + [name])

    def rewrite(self) -> str:
        """Write the store's content as one new set, which is not in effect yet; its name."""
        name = uuid.uuid4().hex
        self._read("data", RECORDS).hint("rebalance").write.parquet(f"{self.path}/data/{name}")
        self._read("files", FILES).coalesce(1).write.parquet(f"{self.path}/files/{name}")
        return name

    def compact(self) -> None:
        """Replace the store's many small files by few, without changing what any release holds."""
        self.commit([self.rewrite()])

    def data_files(self) -> int:
        """The number of data files that readers open now."""
        return len(self._read("data", RECORDS).inputFiles())

    def current(self) -> DataFrame:
        """``release, sample_key, source_file``: the latest delivery of each sample in every release."""
        files = self._read("files", FILES)
        labels = [F.lit(row["release"]) for row in files.select("release").distinct().collect()]     # one row per release
        if not labels:
            return files.select("release", "sample_key", "source_file")
        seen = files.withColumn("as_of", F.explode(F.filter(F.array(*labels), lambda label: label >= F.col("release"))))
        order = Window.partitionBy("as_of", "sample_key").orderBy(F.desc("landed_at"), F.desc("source_file"))
        return (seen.withColumn("_r", F.row_number().over(order)).filter("_r = 1")
                .select(F.col("as_of").alias("release"), "sample_key", "source_file"))

    def read(self, release: str | None = None) -> DataFrame:
        """The records of each sample's latest delivery in one release (default: the last)."""
        chosen = self.current()
        wanted = F.lit(release).cast("date") if release else F.max("release").over(Window.partitionBy())
        chosen = chosen.withColumn("_wanted", wanted).filter(F.col("release") == F.col("_wanted")).select("sample_key", "source_file")
        return self._read("data", RECORDS).join(chosen, "source_file")

    def summary(self, min_callers: int = 2) -> DataFrame:
        """Per release and sample: its delivery, with the records and consensus records that the store holds."""
        counts = self._read("data", RECORDS).groupBy("source_file").agg(
            F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("callers_count") >= min_callers).alias("n_consensus"))
        return (self.current().join(counts, "source_file", "left").na.fill(0, ["n_records", "n_consensus"])
                .select("release", "sample_key", "source_file", "n_records", "n_consensus"))
