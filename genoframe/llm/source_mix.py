"""Mixing sources to target weights along a time-varying curriculum, in DataFrame operations only.

Each source gets a share of all words by its weight, but never more than a few times
its own size; what is over goes to the other sources by weight.  Its share changes
over the training run: the weight of a source rises or falls in a straight line, and
the integral of that line is the number of its words used up to any time.  Solving
this for the time gives every document its training position, repeats included.  The
documents are then range-sorted by position.

The order within a source is a hash of the document id.  Running word counts are
kept per chunk of that order, so a source with most of the documents is still worked
on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import materialize

WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BITS = 10


def _cycle(values: tuple[float, ...], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (number % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], ramps: tuple[float, ...], most: int) -> DataFrame:
    """``(key, source_size, target, ramp)`` from ``(key, source_size)``, one row per source.

    All targets are ``level * weight``, cut at ``most`` times the size.  With the sources
    ordered by the level at which they are cut, the level that uses up all words follows
    from running sums.
    """
    by_name = Window.orderBy((F.col("key") == "").asc(), "key")
    ranked = (sizes.withColumn("number", F.row_number().over(by_name) - 1)
              .withColumn("weight", _cycle(weights, F.col("number")).cast("double"))
              .withColumn("ramp", _cycle(ramps, F.col("number")).cast("double"))
              .withColumn("full", most * F.col("source_size") / F.col("weight")))
    everything = Window.partitionBy()
    below = Window.orderBy("full", "number").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(below), F.lit(0))
    open_weight = F.sum("weight").over(Window.orderBy("full", "number").rowsBetween(0, Window.unboundedFollowing))
    level = F.max(F.when(F.col("level") <= F.col("full"), F.col("level"))).over(everything)
    return (ranked.withColumn("level", left / open_weight)
            .withColumn("target", F.least(F.col("weight") * level, (most * F.col("source_size")).cast("double")))
            .select("key", "source_size", "target", "ramp"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), ramps: tuple[float, ...] = (0.5, 0.0, -0.5),
        most: int = 3, seed: int = 17, id_col: str = "doc_id", source_col: str = "source",
        text_col: str = "text", carry: bool = False) -> DataFrame:
    """One row per document: ``id_col, size, source_size, target, uses`` and, with ``carry``, ``document``.

    Sources are ordered by code point, null last, and take ``weights`` and ``ramps`` in
    turn; a ramp of 0.5 starts at one and a half times the mean weight and ends at half of it.
    ``uses`` lists ``(position, words)`` for every time the document is taken: its place in
    the run between 0 and 1, and the words taken from its start.  Only the last document
    of a source may be taken in part.  ``document`` holds all input columns.

    Words are runs without ASCII white space.  Null and empty texts have no words and are
    never taken.  The same rows always give the same mix.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("key"),
        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id_col), F.lit(seed)).alias("draw"),
        *([F.struct(*(docs[c] for c in docs.columns)).alias("document")] if carry else []),
    ).withColumn("chunk", F.shiftrightunsigned("draw", 64 - CHUNK_BITS))
    chunks = materialize(rows.groupBy("key", "chunk").agg(F.sum("size").alias("words")))
    targets = source_targets(chunks.groupBy("key").agg(F.sum("words").alias("source_size")), weights, ramps, most)
    before = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (chunks.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
              .join(targets, "key").drop("words"))

    within = Window.partitionBy("key", "chunk").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.join(chunks, ["key", "chunk"])
              .withColumn("start", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))))

    def use(turn: Column) -> Column:
        start = F.col("start") + turn * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start))
        done, ramp = F.least(F.lit(1.0), F.coalesce(F.try_divide(start, F.col("target")), F.lit(0.0))), F.col("ramp")
        # Share used by time t is t + ramp * t * (1 - t); this is its inverse.
        position = 2 * done / (1 + ramp + F.sqrt(F.greatest(F.lit(0.0), (1 + ramp) * (1 + ramp) - 4 * ramp * done)))
        return F.struct(position.alias("position"), words.alias("words"))

    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), use), lambda u: u["words"] > 0)
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target", uses.alias("uses"),
                         *(["document"] if carry else []))


def training_order(mixed: DataFrame) -> DataFrame:
    """The documents of a mix made with ``carry``, once per use, in training order, with their own columns.

    No text is cut: a document taken in part is used whole if at least half of it was
    taken and left out otherwise, whichever ends nearer to its source's target.
    """
    used = (mixed.select("document", "size", F.explode("uses").alias("use"))
            .filter(2 * F.col("use.words") >= F.col("size")))
    return used.orderBy("use.position", F.xxhash64("document")).select("document.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed by weight, in order of first use."""
    mixed = mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda total, use: total + use["words"])
    first = F.try_element_at("uses", F.lit(1))["position"]
    return (mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), first.alias("first_position"))
            .orderBy(F.col("first_position").asc_nulls_last(), "doc_id"))
