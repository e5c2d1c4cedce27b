"""Exact nearest neighbours by a block matrix join with quantised products.

Queries and candidates are dealt into blocks, and every pair of blocks is one small
task.  It first multiplies the vectors rounded to 8-bit integers.  The rounding
error of each vector bounds the error of each product, so a pair is out for certain
if its best possible cosine is below the k-th best guaranteed one.  Only the pairs
left are computed in double precision.  Heaps then merge the winners of all blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .vectors import matrices, unit

_FOUND = "query_id long, vec_id long, score double"


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the step of each row and the length of its rounding error, for unit vectors."""
    step = np.abs(vectors).max(axis=1, keepdims=True) / 127
    whole = np.rint(vectors / step).astype(np.int8)
    return whole, step[:, 0], np.linalg.norm(vectors - whole * step, axis=1)


def _tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of each query in one tile, exactly."""
    (a, a_step, a_error), (b, b_step, b_error) = quantised(queries), quantised(vectors)
    # Sums of 8-bit products stay whole numbers in double precision at any vector length.
    kind = np.float32 if queries.shape[1] <= 1024 else np.float64
    close = (a.astype(kind) @ b.astype(kind).T) * a_step[:, None] * b_step
    error = a_error[:, None] + (1 + a_error[:, None]) * b_error + 1e-6
    own = query_ids[:, None] == ids
    least = np.where(own, -np.inf, close - error)
    if k < len(ids):
        bar = np.partition(least, len(ids) - k, axis=1)[:, len(ids) - k]
    else:
        bar = np.full(len(query_ids), -np.inf)
    row, col = np.nonzero((close + error >= bar[:, None]) & ~own)
    score = np.concatenate([np.einsum("ij,ij->i", queries[row[i:i + 65536]], vectors[col[i:i + 65536]])
                            for i in range(0, max(1, len(row)), 65536)])
    order = np.lexsort((ids[col], -score, row))
    row, col, score = row[order], col[order], score[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return query_ids[row[best]], ids[col[best]], score[best]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding", block: int = 8192) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows nearest to each query row by cosine.

    Every other row is a candidate; ties go to the smaller id, and a query with fewer
    candidates returns them all.  Vectors that are null, empty, zero or hold null or
    non-finite components take no part, and only vectors of equal length are compared.
    Ids must be distinct longs.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asked")).filter("id is not null and vector is not null")
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    across, down = -(-total // block) or 1, -(-asked // block) or 1

    def dealt(part: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (part.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)))
                .withColumn(other, F.explode(F.expr(f"sequence(0L, {m - 1}L)")))
                .select("across", "down", "id", "vector").groupBy("across", "down"))

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if queries.num_rows and candidates.num_rows:
            ids, query_ids = candidates.column("id").to_numpy(), queries.column("id").to_numpy()
            by_size = {m.shape[1]: (ids[own], unit(m)) for own, m in matrices(candidates.column("vector").combine_chunks())}
            for own, matrix in matrices(queries.column("vector").combine_chunks()):
                for at in range(0, len(own) if matrix.shape[1] in by_size else 0, 512):
                    some = slice(at, at + 512)
                    found.append(_tile(query_ids[own[some]], unit(matrix[some]), *by_size[matrix.shape[1]], k))
        return pa.table([np.concatenate(x) for x in zip(*found)], ["query_id", "vec_id", "score"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, other, score in zip(*(column.to_pylist() for column in batch.columns)):
                heap = heaps.setdefault(query, [])
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -other))
        best = [(query, rank, -other, score) for query, heap in heaps.items()
                for rank, (score, other) in enumerate(sorted(heap, reverse=True), 1)]
        if best:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*best), (pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
                ["query_id", "rank", "vec_id", "score"])

    tiles = dealt(rows.filter("asked"), "down", down, "across", across).cogroup(dealt(rows, "across", across, "down", down))
    return (tiles.applyInArrow(compare, _FOUND).repartition("query_id")
            .mapInArrow(merge, "query_id long, rank int, vec_id long, score double"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
