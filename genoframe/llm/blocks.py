"""Comparing rows that share a key, in blocks of bounded size, whatever a key's share of all rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A row's part in a tile: compared with all rows of the tile, or only with those of the other side.
BOTH, LEFT, RIGHT = 0, 1, 2


def deal(rows: DataFrame, keys: list[str], spread_by: str, block: int) -> DataFrame:
    """Give rows a ``tile`` so that every two rows with equal keys meet in exactly one tile.

    Keys with a single row are left out.  A key with more than ``block`` rows is cut
    into blocks, and each pair of blocks becomes a tile of its own, so no task holds a
    whole hot key.  Adds ``tile`` and the row's ``side`` in it.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    cut = rows.join(sizes, keys).withColumn("_blocks", F.ceil(F.col("_n") / block).cast("int"))
    cut = cut.withColumn("_own", F.pmod(F.xxhash64(spread_by), F.col("_blocks")).cast("int"))
    cut = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    tile = F.xxhash64(*keys, F.least("_own", "_other"), F.greatest("_own", "_other"))
    side = F.when(F.col("_own") == F.col("_other"), BOTH).when(F.col("_own") < F.col("_other"), LEFT).otherwise(RIGHT)
    return (cut.withColumn("tile", tile).withColumn("side", side)
            .drop("_n", "_blocks", "_own", "_other"))


def gather(dealt: DataFrame) -> DataFrame:
    """Bring the rows of each tile together, one tile after another."""
    return dealt.repartition("tile").sortWithinPartitions("tile")


def tiles(rows: DataFrame, keys: list[str], spread_by: str, block: int) -> DataFrame:
    """``deal`` and ``gather`` in one."""
    return gather(deal(rows, keys, spread_by, block))


def whole_runs(batches: Iterable[pa.RecordBatch], column: str = "tile") -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold every run of equal values in whole, with the edges of the runs.

    The input must be sorted by ``column``; at most one run and one batch are held.
    """
    held: list[pa.RecordBatch] = []

    def given() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        value = table.column(column).to_numpy()
        return table, np.concatenate([[0], np.flatnonzero(value[1:] != value[:-1]) + 1, [len(value)]])

    for batch in batches:
        if batch.num_rows == 0:
            continue
        value = batch.column(column).to_numpy(zero_copy_only=False)
        change = np.flatnonzero(value != value[-1])
        cut = int(change[-1]) + 1 if len(change) else 0
        if cut:
            held.append(batch.slice(0, cut))
        if held and (cut or held[-1].column(column)[-1].as_py() != value[-1]):
            yield given()
            held.clear()
        held.append(batch.slice(cut))
    if held:
        yield given()
