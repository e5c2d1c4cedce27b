"""Removing passages that occur more than once, by a depth-limited radix sort of text windows.

Every stretch of ``length`` bytes is a window.  Sorting all of them from the most
significant byte down to depth ``length`` puts equal windows next to each other, and
equal groups are exactly the repeated passages.  Most windows are unique, so the
first pass sorts by a digit that settles whole runs of neighbours at once:

1. Of the short byte strings in a window, the one with the smallest hash is its
   anchor.  Equal windows have equal anchors, and neighbours mostly share one.  A run
   of windows with one anchor is one row; an anchor found once makes its run unique.
2. Runs that are equal as a whole are repeated as a whole.
3. Only runs that share an anchor but differ somewhere, as at the ends of a shared
   passage, are fetched as text.  Their windows are sorted by eight bytes at a time,
   and after each digit the windows that stand alone are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import materialize
from ..session import job_folder
from .blocks import deal, gather, whole_runs
from .texts import byte_slices, flat_bytes, ragged, text_slices

_BASE = 0x9E3779B97F4A7C15
_STEP = 1 << 18                         # window starts handled at once
_PLACE = np.uint64((1 << 20) - 1)       # low bits that hold a position, so that ties go to the left


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def window_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(text, start, windows, anchor, run)`` of the runs of windows with one anchor.

    ``start`` is the byte where the first window begins in its text; ``anchor`` and ``run``
    are hashes of the anchor and of all bytes that the run covers.
    """
    size = max(1, length // 8)
    places = length - size + 1
    up, down = _powers(_BASE, _STEP + length), _powers(pow(_BASE, -1, 1 << 64), _STEP + length)
    place = np.arange(_STEP + length, dtype=np.uint64)
    for low in range(0, len(data) - length + 1, _STEP):
        part = data[low:low + _STEP + length - 1]
        n = len(part) - length + 1
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * up[:len(part)], out=total[1:])
        hashes = _mix((total[size:] - total[:-size]) * down[:len(part) - size + 1])
        least, wide = (hashes & ~_PLACE) | place[:len(hashes)], 1
        while wide < places:
            step = min(wide, places - wide)
            least, wide = np.minimum(least[:-step], least[step:]), wide + step
        anchor = (least & _PLACE).astype(np.int64)
        first, last = np.searchsorted(bounds[:-1], [low, low + n])
        start = np.unique(np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, bounds[first:last] - low]))
        text = np.searchsorted(bounds[:-1], start + low, "right") - 1
        end = np.minimum(np.append(start[1:], n), bounds[text + 1] - length - low + 1)
        real = end > start
        start, end, text = start[real], end[real], text[real]
        covered = (total[end + length - 1] - total[start]) * down[start] + (end - start).astype(np.uint64) * np.uint64(_BASE)
        yield text, start + low - bounds[text], end - start, hashes[anchor[start]].view(np.int64), _mix(covered).view(np.int64)


def repeated_windows(data: np.ndarray, start: np.ndarray, group: np.ndarray, weight: np.ndarray, length: int) -> np.ndarray:
    """Positions in ``start`` of the windows that occur more than once within their group.

    ``weight`` is the number of places that a window stands for.
    """
    padded = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, np.uint8)), 8)
    left = np.arange(len(start))
    for depth in [*range(0, length - 7, 8), *([max(0, length - 8)] if length % 8 else [])]:
        digit = padded[start[left] + depth].copy().view(">u8")[:, 0].astype(np.uint64)
        if length < 8:
            digit >>= np.uint64(8 * (8 - length))
        order = np.lexsort((digit, group))
        left, group, digit = left[order], group[order], digit[order]
        new = np.ones(len(left), bool)
        new[1:] = (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])
        group = np.cumsum(new) - 1
        often = np.bincount(group, weight[left])[group] > 1 if len(left) else new
        left, group = left[often], group[often]
    return left


def repeated_spans(docs: DataFrame, length: int = 200, block: int = 4096) -> DataFrame:
    """``(id, spans)``: the bytes of each text covered by windows that also start elsewhere, unmerged.

    ``docs`` has ``id`` (long) and ``text``.
    """
    spark = docs.sparkSession

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            ids = part.column("id").to_numpy()
            for text, start, windows, anchor, run in window_runs(*flat_bytes(part.column("text")), length):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[text]), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)),
                     pa.array(anchor), pa.array(run)], ["id", "start", "windows", "anchor", "run"])

    def store(df: DataFrame, name: str) -> DataFrame:
        path = job_folder(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    found = store(docs.mapInArrow(runs, "id long, start int, windows int, anchor long, run long"), "window-runs")
    shared = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("run").alias("a"), F.max("run").alias("b"))
    shared = store(found.join(shared.filter("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("differ")), "anchor"),
                   "shared-runs")
    differ = shared.filter("differ")
    distinct = materialize(differ.groupBy("anchor", "run")
                           .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "start", "windows")).alias("one"))
                           .select("anchor", "run", "n", "one.*"))
    equal = shared.filter("not differ").unionByName(
        differ.join(distinct.filter("n > 1").select("anchor", "run"), ["anchor", "run"], "left_semi"))

    wanted = (deal(distinct, ["anchor"], "run", block).groupBy("id")
              .agg(F.collect_list(F.struct("start", "windows", "tile", "n")).alias("runs")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            data, bounds = flat_bytes(part.column("text"))
            own = part.column("runs")
            picked = own.flatten()
            if len(picked) == 0:
                continue
            counts = np.fromiter((0 if n is None else n for n in pa.compute.list_value_length(own).to_pylist()), np.int64, len(own))
            text = np.repeat(np.arange(len(own)), counts)
            start, windows, tile, n = (picked.field(i).to_numpy() for i in range(4))
            first = bounds[text] + start
            yield pa.RecordBatch.from_arrays(
                [pa.array(tile), pa.array(part.column("id").to_numpy()[text]), pa.array(start), pa.array(windows), pa.array(n),
                 byte_slices(data, first, first + windows + length - 1)], ["tile", "id", "start", "windows", "n", "bytes"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, edges in whole_runs(batches):
            data, bounds = flat_bytes(part.column("bytes").combine_chunks())
            windows, n = part.column("windows").to_numpy(), part.column("n").to_numpy()
            place, _ = ragged(bounds[:-1], windows)
            run = np.repeat(np.arange(len(windows)), windows)
            tile = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
            again = np.sort(repeated_windows(data, place, tile[run], n[run], length))
            again = again[n[run[again]] == 1]               # runs with equals are repeated as a whole anyway
            if len(again) == 0:
                continue
            cut = np.flatnonzero((np.diff(again) != 1) | (np.diff(run[again]) != 0)) + 1
            first, last = again[np.append(0, cut)], again[np.append(cut, len(again)) - 1]
            own = run[first]
            start = part.column("start").to_numpy()[own] - bounds[own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.column("id").to_numpy()[own]), pa.array((start + place[first]).astype(np.int64)),
                 pa.array((start + place[last] + length).astype(np.int64))], ["id", "start", "end"])

    fetched = docs.join(wanted, "id", "left").mapInArrow(
        fetch, "tile long, id long, start int, windows int, n long, bytes binary")
    partly = gather(fetched).mapInArrow(sort, "id long, start long, end long")
    whole = equal.select("id", F.col("start").cast("long"), (F.col("start") + F.col("windows") + (length - 1)).cast("long").alias("end"))
    return whole.unionByName(partly).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text",
                    block: int = 4096) -> DataFrame:
    """``(id_col, n_bytes, n_removed, n_spans, kept binary)`` of every document.

    Every byte covered by a ``length``-byte string that also starts anywhere else, in the
    same or another document, is removed, first occurrences included.  Matches never cross
    documents.  ``n_spans`` counts the removed stretches, and ``kept`` joins what is left.
    A null text is empty.  Ids must be distinct longs, except that whole rows may repeat.
    """
    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
                         F.col(text_col).cast("string").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            data, bounds = flat_bytes(part.column("text"))
            own, spans = part.column("spans"), part.column("spans").flatten()
            counts = pa.compute.fill_null(pa.compute.list_value_length(own), 0).to_numpy(zero_copy_only=False)
            base = np.repeat(bounds[:-1], counts)
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, base + spans.field(0).to_numpy(), 1)
            np.add.at(change, base + spans.field(1).to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = bounds[:-1][bounds[:-1] < len(data)]
            begins[inner] = gone[inner]
            removed, started = (np.append(0, np.cumsum(x))[bounds] for x in (gone, begins))
            edges = bounds - removed
            kept = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(np.diff(x).astype(np.int64)) for x in (bounds, removed, started)), kept],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = repeated_spans(source, length, block)
    result = source.join(spans, "id", "left").mapInArrow(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.withColumn("id", F.expr("nullif(id, -9223372036854775807L - 1)")).withColumnRenamed("id", id_col)


def passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte passages that occur more than once."""
    kept = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
