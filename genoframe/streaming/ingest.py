"""Incremental VCF ingest into a variant store that holds each sample's latest delivery.

Lines arrive in batches (a Structured Streaming micro-batch, or one batch
job run).  A batch may hold part of a file; a file's header, which names its
sample, may arrive after its records; rows may repeat.  Each batch is therefore
reduced to narrow, de-duplicated tables and written under
``<store>/<table>/batch=<id>``:

* ``records``   - one row per record line: site, caller count, the effect and gene of
  its annotations and the line's landing time;
* ``id_lines``  - the sample id derived from each annotation-command header line;
* ``deliveries`` - earliest landing time per file.

Two tables follow from this log and are brought up to date by every batch, for the
files that it touches:

* ``current/source_file=<name>`` - the records of each sample's latest delivery.  When a
  sample is delivered again, its older file's rows are overwritten by a lone marker row;
* ``file_counts/batch=<id>`` - records and consensus records of the batch's files so far.

Writing a batch again (same batch id from the checkpoint, after a restart) leaves the
store as it was.  The result is the same whatever the batch boundaries, order or
restarts.  Batches are written one after another, as a stream does.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import utc_date
from ..operators import vcf
from ..operators.joins import broadcast_if_small, materialize

RECORD_KEY = ["source_file", "line_no"]
CURRENT_SCHEMA = ("sample_key string, line_no bigint, chrom string, pos bigint, ref string, alt string, "
                  "callers_count int, source_file string")


def batch_tables(lines: DataFrame, directory: str = "vcf/", suffix: str = ".vcf") -> dict[str, DataFrame]:
    """The store tables of one batch of landed lines."""
    inputs = vcf.input_lines(lines, directory, suffix)
    records = vcf.parse_records(
        inputs, *[vcf.site_column(c) for c in ("chrom", "pos", "ref", "alt")], vcf.callers_count(),
        vcf.ann_array(["effect", "gene"]).alias("ann"), F.col("landed_at"))
    id_lines = (inputs.filter(vcf.is_header() & F.col("value").contains(vcf.SAMPLE_LINE_MARK))
                .select("source_file", "line_no", vcf.sample_id_of().alias("sid")).distinct())
    deliveries = inputs.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    return {"records": records, "id_lines": id_lines, "deliveries": deliveries}


def write_batch(lines: DataFrame, batch_id: int | str, store: str,
                directory: str = "vcf/", suffix: str = ".vcf", min_callers: int = 2) -> None:
    """Write one batch's tables into the store and update what follows from them."""
    for name, df in batch_tables(lines, directory, suffix).items():
        df.write.mode("overwrite").parquet(f"{store}/{name}/batch={batch_id}")
    spark = lines.sparkSession
    landed = materialize(spark.read.parquet(f"{store}/deliveries/batch={batch_id}").select("source_file"))
    update_current(spark, store, landed)
    consensus = F.coalesce(F.col("callers_count") >= min_callers, F.lit(False))
    counts = records_of(spark, store, landed).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(consensus).alias("n_consensus"))
    counts.write.mode("overwrite").parquet(f"{store}/file_counts/batch={batch_id}")


def records_of(spark: SparkSession, store: str, files: DataFrame) -> DataFrame:
    """All logged records of ``files``, each once, read from the batches that brought some of them."""
    batches = spark.read.parquet(f"{store}/deliveries").select("batch", "source_file").join(files, "source_file")
    return (spark.read.parquet(f"{store}/records").join(broadcast_if_small(batches), ["batch", "source_file"])
            .drop("batch").dropDuplicates(RECORD_KEY))


def update_current(spark: SparkSession, store: str, landed: DataFrame) -> None:
    """Rewrite the current table for the ``landed`` files and all files of the samples they belong to.

    A file's sample can change when an earlier header line arrives late, so every sample
    that one of its header lines names counts as touched.
    """
    samples = with_sample_key(store_samples(spark, store))
    named = read_table(spark, store, "id_lines").join(landed, "source_file", "left_semi")
    touched = named.select(F.col("sid").alias("sample_key")).union(landed).distinct()
    winners = current_deliveries(samples).withColumn("is_current", F.lit(True))
    files = materialize(samples.join(touched, "sample_key", "left_semi").select("sample_key", "source_file")
                        .join(winners, ["sample_key", "source_file"], "left"))
    rows = records_of(spark, store, files.filter("is_current").select("source_file", "sample_key"))
    markers = files.select("source_file", "sample_key")
    columns = [c.split()[0] for c in CURRENT_SCHEMA.split(", ")]
    (rows.unionByName(markers, allowMissingColumns=True).select(columns).hint("rebalance", "source_file")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").parquet(f"{store}/current"))


def run_stream(stream: DataFrame, store: str, checkpoint: str, directory: str = "vcf/", suffix: str = ".vcf",
               available_now: bool = True, write=write_batch) -> StreamingQuery:
    """Start the incremental ingest of a streaming line DataFrame into ``store``.

    Progress is tracked in ``checkpoint``: a restarted query resumes after the
    last committed batch, and a batch that was being written is replayed under
    the same id, which overwrites its partial output.  The id starts with a digest
    of the checkpoint's path, so another checkpoint, which counts from 0 again,
    adds to the store and replaces nothing.  ``write`` stores one batch.
    """
    source = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write(batch, f"stream-{source}-{batch_id}", store, directory, suffix)

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---------------------------------------------------------------- views

def read_table(spark: SparkSession, store: str, name: str, key: list[str] | None = None) -> DataFrame:
    """One store table across all batches, each row once (rows that share a ``key`` are copies)."""
    return spark.read.parquet(f"{store}/{name}").drop("batch").dropDuplicates(key)


def store_samples(spark: SparkSession, store: str) -> DataFrame:
    """Per delivered file: first and last id-line sample id and the earliest landing time."""
    ids = read_table(spark, store, "id_lines").groupBy("source_file").agg(
        F.min_by("sid", "line_no").alias("sample_id_first"),
        F.max_by("sid", "line_no").alias("sample_id_last"))
    files = read_table(spark, store, "deliveries").groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"))
    return files.join(ids, "source_file", "left")


def effect_rows(spark: SparkSession, store: str) -> DataFrame:
    """Effect rows of every ingested record, tagged with its file's sample id."""
    samples = store_samples(spark, store).select("source_file", F.col("sample_id_first").alias("sample_id"))
    rows = read_table(spark, store, "records", RECORD_KEY).select(
        "source_file", "line_no", "chrom", "pos", F.posexplode_outer("ann").alias("ann_index", "a"))
    return rows.join(broadcast_if_small(samples), "source_file", "left").select(
        "source_file", "line_no", F.col("ann_index").cast("int"), "sample_id", "chrom", "pos", "a.effect", "a.gene")


def with_sample_key(samples: DataFrame) -> DataFrame:
    """Add ``sample_key``: the file's first id-line sample id, or the file name when it has none."""
    return samples.withColumn("sample_key", F.coalesce("sample_id_first", "source_file"))


def current_deliveries(samples: DataFrame) -> DataFrame:
    """Per sample key, the delivered file with the latest landing time (ties: greatest name).

    A maximum over all deliveries seen does not depend on the order in which they arrived.
    """
    return samples.groupBy("sample_key").agg(
        F.max_by("source_file", F.struct("landed_at", "source_file")).alias("source_file"))


def current_records(spark: SparkSession, store: str) -> DataFrame:
    """The stored records of each sample's latest delivery."""
    stored = spark.read.schema(CURRENT_SCHEMA).parquet(f"{store}/current").filter(F.col("line_no").isNotNull())
    return stored.select("sample_key", "source_file", "line_no", "chrom", "pos", "ref", "alt", "callers_count")


def sample_record_counts(spark: SparkSession, store: str) -> DataFrame:
    """Per-sample counts of records and consensus records over everything ingested.

    Each batch has stored the counts of its files so far.  They only ever grow, so the
    largest is the latest.
    """
    per_file = spark.read.parquet(f"{store}/file_counts").groupBy("source_file").agg(
        F.max("n_records").alias("n_records"), F.max("n_consensus").alias("n_consensus"))
    samples = store_samples(spark, store).select("source_file", F.col("sample_id_first").alias("sample_id"))
    per_file = per_file.join(broadcast_if_small(samples), "source_file", "left")
    return per_file.groupBy("sample_id").agg(F.sum("n_records").alias("n_records"),
                                             F.sum("n_consensus").alias("n_consensus"))


def daily_gene_counts(spark: SparkSession, store: str, min_callers: int = 2) -> DataFrame:
    """Consensus records per UTC landing day and first-annotation gene ('' when none).

    Every ingested row counts, however late its file landed.
    """
    recs = read_table(spark, store, "records", RECORD_KEY).filter(F.col("callers_count") >= min_callers)
    return recs.groupBy(utc_date("landed_at").alias("day"),
                        F.coalesce(F.get("ann", 0)["gene"], F.lit("")).alias("gene")).agg(
        F.count(F.lit(1)).alias("n_records"))
