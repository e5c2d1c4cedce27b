"""Line tables: the raw form every ingest job starts from.

A line table has one row per text line: ``source_file``, ``line_no`` (increasing
down the file), optionally ``landed_at`` (arrival time of the file) and
``value`` (the text without its newline).  Parsers take such a DataFrame, so a
table of landed lines and a directory of text files share one code path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import job_folder

LINE_COLUMNS = ("source_file", "line_no", "landed_at", "value")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored line table (Parquet)."""
    return spark.read.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_text_files(spark: SparkSession, directory: str, pattern: str = "*",
                    recursive: bool = False) -> DataFrame:
    """Read text files into a line table with dense, 1-based line numbers.

    The text reader gives no line number, and a large file is read as several
    splits by different tasks.  Within a split rows keep file order, and
    ``monotonically_increasing_id`` is contiguous for one split inside its task.
    A small per-split table (file, split start, first id, row count) with a
    running sum per file gives each split its line offset; it is joined back by
    broadcast when its size is within bounds.  Where the splits lie depends on
    the session and the cores at hand, so the files are read only once, into the
    shared folder, and both steps use that copy.  ``landed_at`` is the file's
    modification time.
    """
    reader = spark.read.option("pathGlobFilter", pattern).option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = (reader.text(directory)
           .select(F.col("_metadata.file_path").alias("source_file"),
                   F.col("_metadata.file_block_start").alias("split_start"),
                   F.col("_metadata.file_modification_time").alias("landed_at"),
                   F.monotonically_increasing_id().alias("row_id"),
                   F.col("value")))
    copy = job_folder(spark, "text-lines")
    raw.write.parquet(copy)
    raw = spark.read.schema(raw.schema).parquet(copy)
    splits = (raw.groupBy("source_file", "split_start")
              .agg(F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n_rows")))
    before = Window.partitionBy("source_file").orderBy("split_start") \
        .rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n_rows").over(before), F.lit(0)))
    splits = broadcast_if_small(splits.select("source_file", "split_start", "first_id", "offset"))
    return (raw.join(splits, ["source_file", "split_start"])
            .select("source_file",
                    (F.col("offset") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
                    "landed_at", "value"))
