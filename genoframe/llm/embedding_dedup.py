"""Near-duplicate embeddings: random-hyperplane hashing, exact cosine checks, connected components.

The sign of a vector's product with a random hyperplane is one hash bit.  A table
joins several bits into a bucket, and vectors are compared if they share a bucket
in any table.  The number of bits follows the logarithm of the row count, so that
buckets stay small, and the number of tables follows the bits, so that a pair at
the threshold is missed with the same small probability at every size.

Equal vectors are merged first and count by their number, so a large group of copies is
compared as one vector.  Large buckets are compared tile by tile with matrix products.  A tile returns one
row per linked vector, with its number of links and a link to the smallest vector
of its group in the tile, so a large group of copies never becomes a list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small, materialize
from .blocks import BOTH, tiles, whole_runs
from .components import connected_components
from .vectors import matrices, unit


def hash_plan(rows: int, threshold: float, miss: float) -> tuple[int, int]:
    """Bits per table and number of tables, so that a pair at ``threshold`` is missed with chance ``miss``."""
    bits = min(30, max(4, round(math.log2(max(rows, 1) / 50))))
    same_bit = 1 - math.acos(min(1.0, threshold)) / math.pi
    hit = min(same_bit ** bits, 1 - 1e-9)
    return bits, max(1, math.ceil(math.log(miss) / math.log1p(-hit)))


def _linked_groups(linked: np.ndarray) -> np.ndarray:
    """Smallest position that each row of a symmetric link matrix reaches."""
    n = len(linked)
    group = np.arange(n)
    while True:
        reached = np.where(linked, group[None, :], n).min(axis=1, initial=n)
        new = np.minimum(group, reached)
        new = new[new]
        if (new == group).all():
            return group
        group = new


def _compare(ids: np.ndarray, vectors: np.ndarray, buckets: np.ndarray, side: np.ndarray,
             copies: np.ndarray, table: int, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of one tile: ids, their link counts, and the smallest id of their group in the tile."""
    order = np.argsort(ids, kind="stable")
    ids, vectors, buckets, side, copies = ids[order], vectors[order], buckets[order], side[order], copies[order]
    linked = vectors @ vectors.T >= threshold
    np.fill_diagonal(linked, False)
    linked &= (side[:, None] != side[None, :]) | (side == BOTH)[:, None]
    for earlier in range(table):        # a pair belongs to the first table that brings it together
        linked &= buckets[:, None, earlier] != buckets[None, :, earlier]
    count = linked @ copies
    some = np.flatnonzero(count)
    group = _linked_groups(linked[np.ix_(some, some)])
    return ids[some], count[some], ids[some][group]


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str | None = "label",
                    miss: float = 1e-5, block: int = 1024, seed: int = 11) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for every row.

    Two vectors are linked if their labels are equal and not null (with ``label_col``)
    and their cosine is at least ``threshold``.  ``n_links`` counts the linked vectors,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the one
    vector that stays of each component.  Vectors that are null, empty, zero or hold
    null or non-finite components, and vectors of different lengths, are never linked.
    Ids must be distinct longs.
    """
    label = F.lit(0) if label_col is None else F.col(label_col)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                          F.xxhash64(label).alias("label"), label.isNull().alias("no_label"))
    # Equal vectors have equal 128-bit keys (two hashes of different seeds), by which copies find their result.
    key = ["label", "key_a", "key_b"]
    keyed = (rows.filter("not no_label and id is not null and vector is not null")
             .withColumn("key_a", F.xxhash64(F.lit(1), "vector")).withColumn("key_b", F.xxhash64(F.lit(2), "vector")))
    distinct = materialize(keyed.groupBy(*key).agg(F.min_by("vector", "id").alias("vector"), F.min("id").alias("id"),
                                                   F.count(F.lit(1)).alias("copies")))
    bits, tables = hash_plan(distinct.count(), threshold, miss)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, matrix in matrices(batch.column("vector")):
                planes = np.random.default_rng(seed).standard_normal((matrix.shape[1], tables * bits))
                signs = (unit(matrix) @ planes > 0).reshape(-1, tables, bits) @ (1 << np.arange(bits))
                picked = batch.take(pa.array(own))
                yield pa.RecordBatch.from_arrays(
                    [*(picked.column(name) for name in ("id", "label", "copies", "vector")),
                     pa.array(np.full(len(own), matrix.shape[1]), pa.int32()), pa.array(list(signs.astype(np.int32)), pa.list_(pa.int32()))],
                    ["id", "label", "copies", "vector", "size", "buckets"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, edges in whole_runs(batches):
            ids, side = part.column("id").to_numpy(), part.column("side").to_numpy()
            table = part.column("table").to_numpy()
            sizes, copies = part.column("size").to_numpy(), part.column("copies").to_numpy()
            found = []
            vector = part.column("vector").combine_chunks()
            buckets = np.asarray(part.column("buckets").combine_chunks().flatten()).reshape(-1, tables)
            for a, b in zip(edges, edges[1:]):
                own = unit(np.asarray(vector.slice(a, b - a).flatten()).astype(np.float64).reshape(-1, sizes[a]))
                found.append(_compare(ids[a:b], own, buckets[a:b], side[a:b], copies[a:b], table[a], threshold))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["id", "links", "first"])

    kind = rows.schema["vector"].dataType.simpleString()
    spread = (distinct.select("id", "label", "copies", "vector")
              .mapInArrow(hashed, f"id long, label long, copies long, vector {kind}, size int, buckets array<int>")
              .select("*", F.posexplode("buckets").alias("table", "bucket")))
    dealt = tiles(spread, ["label", "size", "table", "bucket"], "id", block)
    links = materialize(dealt.select("tile", "side", "id", "size", "copies", "table", "vector", "buckets")
                        .mapInArrow(compared, "id long, links long, first long"))
    groups = connected_components(links, "id", "first").withColumnRenamed("node", "id")
    counts = links.groupBy("id").agg(F.sum("links").alias("others"))
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    # Each distinct vector's result, which then goes to all its copies.
    result = (distinct.withColumn("usable", usable).join(counts, "id", "left").join(groups, "id", "left")
              .select(*key, F.when(F.col("usable"), F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.when(F.col("usable"), F.coalesce("component", "id")).alias("component")))
    found = keyed.select("id", *key).join(broadcast_if_small(result), key).select("id", "n_links", "component")
    rest = rows.filter("no_label or id is null or vector is null").select("id", F.lit(None).cast("long").alias("n_links"),
                                                                         F.lit(None).cast("long").alias("component"))
    component = F.coalesce("component", "id")
    return found.unionByName(rest).select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                          component.alias("component_id"), (F.col("id") == component).alias("kept"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link counts and duplicate groups of all vectors of equal label with a cosine of 0.98 or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
