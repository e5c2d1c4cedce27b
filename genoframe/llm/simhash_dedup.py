"""Near-duplicate texts: SimHash fingerprints searched in BK-trees.

A fingerprint has one bit per majority among the hashes of a text's word
shingles, so that similar texts differ in few bits.  If two fingerprints differ
in at most ``distance`` bits and are cut into ``distance + 1`` bands, one band is
equal.  Each band value therefore is a shard with a small BK-tree of its own: the
children of a node are keyed by their number of differing bits, and a search
follows only edges within the radius.  A shard with very many fingerprints is cut
into blocks, and the tree of each block is shipped to the searches of the others.

Equal fingerprints are merged before the search, and a shard returns links to one
member of each group instead of pairs, so groups of copies stay cheap at any size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import materialize
from .blocks import BOTH, RIGHT, tiles, whole_runs
from .components import connected_components
from .texts import text_slices

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_AT_ONCE = 1 << 16  # shingles whose bits are counted together


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text; texts without words have fingerprint 0.

    Words are runs without ASCII white space, with A-Z in lower case.  Every window of
    ``shingle`` words is hashed with XXH64 (seed 42), repeats included; a shorter text
    is one shingle.  A bit is set if more than half of the hashes have it.
    """
    words = _WORD.findall(text.translate(_LOWER))
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
    ends = (ends[size - 1:] - 1).tolist()
    hashed, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), _AT_ONCE):
        some = np.array([hashed(line[a:b], 42) for a, b in
                         zip(starts[at:at + _AT_ONCE], ends[at:at + _AT_ONCE])], np.uint64)
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.uint64)[0])


class BKTree:
    """A tree of integers whose children are keyed by their bit distance to the parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        node = 0
        while self.values:
            step = (self.values[node] ^ value).bit_count()
            below = self.children[node].get(step)
            if below is None:
                self.children[node][step] = len(self.values)
                break
            node = below
        self.values.append(value)
        self.children.append({})

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Positions, in order of insertion, of the values at most ``radius`` bits away."""
        todo = [0] if self.values else []
        while todo:
            node = todo.pop()
            away = (self.values[node] ^ value).bit_count()
            if away <= radius:
                yield node
            children = self.children[node]
            if len(children) <= 2 * radius + 1:
                todo += [below for step, below in children.items() if -radius <= step - away <= radius]
            else:
                todo += [children[step] for step in range(away - radius, away + radius + 1) if step in children]


def _links(ids: list[int], prints: list[int], side: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join all members of a shard that are connected within it."""
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    tree, planted = BKTree(), []
    for i, value in enumerate(prints):
        if side[i] != RIGHT:
            if side[i] == BOTH:
                for j in tree.within(value, radius):
                    root[find(i)] = find(planted[j])
            tree.add(value)
            planted.append(i)
    for i, value in enumerate(prints):
        if side[i] == RIGHT:
            for j in tree.within(value, radius):
                root[find(i)] = find(planted[j])
    return [(ids[i], ids[find(i)]) for i in range(len(ids)) if find(i) != i]


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, simhash long)`` of every whole text; a null text has fingerprint 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            prints = [fingerprint(text or b"", shingle) for text in part.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "simhash"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, "id long, simhash long").withColumnRenamed("id", id_col)


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text", block: int = 4096) -> DataFrame:
    """``(id_col, simhash, component_id)`` of every document.

    Fingerprints that differ in at most ``distance`` bits are linked, those of empty
    texts included; ``component_id`` is the smallest id reachable by links.  Ids must be
    distinct longs; a row with a null id gets a null component.
    """
    printed = materialize(fingerprints(docs, shingle, id_col, text_col).withColumnRenamed(id_col, "id"))
    distinct = printed.groupBy("simhash").agg(F.min("id").alias("first")).filter("first is not null")
    edges = [64 * i // (distance + 1) for i in range(distance + 2)]
    bands = F.array(*(F.shiftrightunsigned("simhash", low).bitwiseAND(F.lit((1 << high - low) - 1))
                      for low, high in zip(edges, edges[1:])))
    shards = tiles(distinct.select("simhash", "first", F.posexplode(bands).alias("band", "value")),
                   ["band", "value"], "simhash", block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, runs in whole_runs(batches):
            ids, side = part.column("first").to_pylist(), part.column("side").to_pylist()
            prints = part.column("print").to_numpy().view(np.uint64).tolist()
            found = [link for a, b in zip(runs, runs[1:]) for link in _links(ids[a:b], prints[a:b], side[a:b], distance)]
            yield pa.RecordBatch.from_pydict({"a": [a for a, _ in found], "b": [b for _, b in found]},
                                             pa.schema({"a": pa.int64(), "b": pa.int64()}))

    links = (shards.select("tile", "side", "first", F.col("simhash").alias("print"))
             .mapInArrow(search, "a long, b long"))
    groups = connected_components(links).withColumnRenamed("node", "first")
    named = distinct.join(groups, "first", "left").select("simhash", F.coalesce("component", "first").alias("component_id"))
    return (printed.join(named, "simhash", "left")
            .select(F.col("id").alias(id_col), "simhash", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and duplicate group of every document, for three-word shingles and two bits."""
    groups = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
