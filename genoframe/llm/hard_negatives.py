"""Hard negatives by the threshold algorithm over lists sorted by single dimensions.

A hard negative of an anchor and one of its positives is a row of another label that is
nearly, but not quite, as near to the anchor as the positive is.  The rows are dealt into
blocks.  Each block sorts its rows once along every dimension.  An anchor reads these lists
from their best end: the top where its own component is positive, the bottom where it is
negative.  Every row met is scored in full at once.  The scores that the ends of the lists
read so far would give together bound all rows not met yet, so the search stops as soon as
that bound lies strictly below the last score still wanted.

Scores are inner products of whole numbers, so equal scores are equal exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import materialize

# Components below 2**24 keep sums of their products within 64 bits for vectors of up to 32,768 dimensions.
_LARGEST = 1 << 24
_NO_LIMIT = (1 << 63) - 1


class SortedLists:
    """Rows of one block with their order along every dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(vectors, axis=0)
        self.ranked = np.take_along_axis(vectors, self.order, axis=0)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray,
               k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """``(rows, scores)`` of the ``k`` best allowed rows within each window ``low[i] <= score <= high[i]``."""
        size = len(self.ids)
        used = np.flatnonzero(anchor) if anchor.any() else np.arange(len(anchor))
        top, bottom = used[anchor[used] > 0], used[anchor[used] <= 0]
        met = np.zeros(size, bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0, self.vectors.dtype)
        depth, step, best = 0, 16, []
        while depth < size:
            to = min(size, depth + step)
            fresh = np.zeros(size, bool)
            fresh[self.order[size - to:size - depth, top]] = True
            fresh[self.order[depth:to, bottom]] = True
            new = np.flatnonzero(fresh & ~met & allowed)
            met |= fresh
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, self.vectors[new] @ anchor])
            bound = self.ranked[size - to, top] @ anchor[top] + self.ranked[to - 1, bottom] @ anchor[bottom]
            best = [self._leading(rows, scores, *window, k) for window in zip(low, high)]
            bars = [found[1][-1] if len(found[0]) == k else lowest for found, lowest, highest in zip(best, low, high)
                    if lowest <= highest]
            if not bars or bound < min(bars):
                break
            depth, step = to, step * 2
        return best

    def _leading(self, rows: np.ndarray, scores: np.ndarray, low: int, high: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        if len(inside) > k:
            cut = np.partition(scores[inside], len(inside) - k)[len(inside) - k]
            inside = inside[scores[inside] >= cut]
        first = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))[:k]]
        return rows[first], scores[first]


def _vectors(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per vector length: the rows of that length and their vectors."""
    column = table.column("vector").combine_chunks()
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    found = {int(size): np.flatnonzero(lengths == size) for size in np.unique(lengths)}
    return {size: (rows, column.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)) for size, rows in found.items()}


def _search_blocks(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int, across: int, down: int) -> DataFrame:
    """The ``k`` best rows of every anchor, window and block.  Anchors bring ``low`` and ``high`` of their windows."""
    def dealt(part: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (part.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)))
                .withColumn(other, F.explode(F.expr(f"sequence(0L, {m - 1}L)"))).groupBy("across", "down"))

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4]
        theirs = _vectors(block) if asked.num_rows and block.num_rows else {}
        for size, (own, vectors) in (_vectors(asked) if theirs else {}).items():
            if size not in theirs:
                continue
            at, others = theirs[size]
            # Sums below 2**53 are exact in double precision, which multiplies much faster.
            largest = float(np.abs(vectors).max()) * float(np.abs(others).max()) * size
            kind = np.float64 if largest < 2 ** 53 else np.int64
            lists = SortedLists(block.column("id").to_numpy()[at], block.column("label").to_numpy()[at], others.astype(kind))
            for row, vector in zip(own.tolist(), vectors.astype(kind)):
                anchor, label = asked.column("id")[row].as_py(), asked.column("label")[row].as_py()
                allowed = (lists.labels == label) == same_label
                allowed &= lists.ids != anchor
                low, high = (np.array(asked.column(name)[row].as_py(), np.int64) for name in ("low", "high"))
                for window, (rows_found, scores) in enumerate(lists.search(vector, allowed, low, high, k)):
                    n = len(rows_found)
                    found.append((np.full(n, anchor), np.full(n, window), lists.ids[rows_found], scores.astype(np.int64)))
        return pa.table([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)], ["anchor_id", "window", "vec_id", "score"])

    asked = dealt(anchors.select("id", "label", "vector", "low", "high"), "down", down, "across", across)
    return asked.cogroup(dealt(rows, "across", across, "down", down)).applyInArrow(
        search, "anchor_id long, window long, vec_id long, score long")


def _first(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each anchor and window over all blocks, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, margin: int = 80,
                   scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                   block: int = 8192) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Components are scaled and rounded down to whole numbers; a score is the inner product
    with the anchor, and equal scores go to the smaller id.  The positives of an anchor are
    its ``positives`` best other rows of the same label.  For each, the ``negatives`` best rows
    of other labels count whose score is at least ``margin`` per cent of the positive's and
    not above it.  Fewer are returned where there are fewer.

    Rows with a null id, label or vector, an empty vector, or a component that is null, not
    finite or too large for 64-bit scores (``2**24`` after scaling) take no part.  Only vectors
    of equal length are compared.  Ids must be distinct longs; labels are whole numbers.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < _LARGEST))
    rows = (vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & fits)
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                    whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asked")))
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    across, down = -(-total // block) or 1, -(-asked // block) or 1
    anchors, rows = rows.filter("asked").drop("asked"), rows.drop("asked")

    everything = anchors.withColumn("low", F.array(F.lit(-_NO_LIMIT))).withColumn("high", F.array(F.lit(_NO_LIMIT)))
    nearest = _first(_search_blocks(everything, rows, True, positives, across, down), positives)
    # The first positive is the best one, so a window's number is its place in this list.
    pairs = F.array_sort(F.collect_list(F.struct("rank", F.col("vec_id").alias("positive_id"), "score")))
    windows = nearest.groupBy(F.col("anchor_id").alias("id")).agg(pairs.alias("pairs"))
    # The least whole score of at least margin per cent of the positive's.  Below zero it lies above
    # the positive's own score, so that window is empty, as it should be.
    low = F.expr(f"transform(pairs, p -> ({margin} * p.score + 99) div 100)")
    # Stored, because the search and the result below both read it.
    bounded = materialize(anchors.join(windows, "id").withColumn("low", low)
                          .withColumn("high", F.transform("pairs", lambda p: p["score"])))
    found = _first(_search_blocks(bounded, rows, False, negatives, across, down), negatives)
    positive = F.get("pairs", F.col("window").cast("int"))
    return (found.join(bounded.select(F.col("id").alias("anchor_id"), "pairs"), "anchor_id")
            .select("anchor_id", positive["positive_id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                    positive["score"].alias("positive_score"), F.col("score").alias("negative_score")))
