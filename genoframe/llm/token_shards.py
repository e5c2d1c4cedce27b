"""Token-id shards: raw id payloads in document order with a minimal perfect hash index.

A shard file holds, one after another,

* the ids of its documents as raw little-endian integers, two bytes each if the
  vocabulary allows and else four, every document closed by an end id;
* the index: a minimal perfect hash from document keys to slots.  A slot holds a
  fingerprint of its key and the row of the document; rows point into the payload;
* the byte position of the index, in the last eight bytes.

A lookup hashes the key, checks the fingerprint and reads one stretch of payload,
however many documents the shard holds.  Shards are written by range of document
id, one per task and under a name of its own, and only those that a finished task
reports enter the manifest, so a repeated task leaves no trace in it.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import job_folder
from .texts import PieceCodes, flat_bytes, text_slices

_NULL_KEY = -(1 << 63)  # stands for a missing document id


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes; distinct keys stay distinct."""
    h = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash: ``n`` distinct keys to the slots ``0 .. n - 1``.

    Each level has twice as many places as it has keys left.  A key that has a place
    to itself is settled there; the others go on to the next level.
    """

    def __init__(self, sizes: np.ndarray, taken: np.ndarray):
        self.sizes, self.taken = sizes, taken
        self.rank = np.cumsum(taken) - taken

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = max(8, 2 * len(keys))
            place = (_mix(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(np.array(sizes, np.int64), np.concatenate([*levels, np.zeros(0, bool)]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 where no level has one.  A key outside the set may get any slot."""
        slot, start = np.full(len(keys), -1, np.int64), 0
        for level, size in enumerate(self.sizes):
            open_ = np.flatnonzero(slot < 0)
            place = start + (_mix(keys[open_], level) % np.uint64(size)).astype(np.int64)
            slot[open_] = np.where(self.taken[place], self.rank[place], -1)
            start += size
        return slot


class TokenShard:
    """Keyed access to one shard file."""

    def __init__(self, path: str):
        fs, name = pafs.FileSystem.from_uri(path)
        self.file = fs.open_input_file(name)
        end = self.file.size() - 8
        start = int.from_bytes(self.file.read_at(8, end), "little")
        index = np.load(io.BytesIO(self.file.read_at(end - start, start)))
        self.hash = PerfectHash(index["sizes"], index["taken"])
        self.prints, self.rows, self.keys, self.edges = (index[k] for k in ("prints", "rows", "keys", "edges"))
        self.kind = np.dtype(str(index["kind"]))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of the first document with each key, -1 for keys the shard does not hold."""
        if not len(self.rows):
            return np.full(len(keys), -1, np.int64)
        slot = self.hash.slots(keys)
        known = (slot >= 0) & (self.prints[slot] == _mix(keys, -1).astype(np.uint32))
        return np.where(known, self.rows[slot], -1)

    def read(self, first: int, last: int) -> np.ndarray:
        """Ids of the rows ``first .. last - 1`` in one piece."""
        a, b = int(self.edges[first]), int(self.edges[last])
        return np.frombuffer(self.file.read_at((b - a) * self.kind.itemsize, a * self.kind.itemsize), self.kind)

    def tokens(self, key: int) -> np.ndarray | None:
        """Ids of the document ``key``, or None."""
        row = int(self.find(np.array([key], np.int64))[0])
        return None if row < 0 else self.read(row, row + 1)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> tuple[PieceCodes, int]:
    """Encoder and vocabulary size; a worker process keeps them, with the runs it has seen, for its next tasks."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return PieceCodes(lambda runs: [x.ids for x in tokenizer.encode_batch_fast(
        [run.decode("utf-8", "replace") for run in runs], add_special_tokens=False)], 1_200_000), tokenizer.get_vocab_size()


def write_shards(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text into shards below ``folder``; returns the manifest.

    Texts are encoded without special tokens, and ``end_id`` closes each document, so an
    empty or null text holds only that.  Documents are stored in ascending order of their
    long id, a null id first.  Documents with equal ids are all stored, next to each other;
    a keyed lookup finds the first.  The manifest has one row per shard: ``file``, ``first``
    (its smallest id), ``documents``, ``tokens`` and ``start``, the ids in all shards before it.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, vocabulary = _encoder(tokenizer_json)
        kind = np.dtype("<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4")
        fs, root = pafs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        name, out, keys, lengths = f"{uuid.uuid4().hex}.ids", None, [], []
        for part in text_slices(batches, "text"):
            out = out or fs.open_output_stream(f"{root}/{name}")
            ids, edges = codes(*flat_bytes(part.column("text")))
            out.write(np.insert(ids, edges[1:], end_id).astype(kind).tobytes())
            keys.append(part.column("id").to_numpy())
            lengths.append(np.diff(edges) + 1)
        if out is None:
            return
        keys, edges = np.concatenate(keys), np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
        distinct, first = np.unique(keys, return_index=True)
        index = PerfectHash.build(distinct)
        slots, rows, prints = index.slots(distinct), np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.uint32)
        rows[slots], prints[slots] = first, _mix(distinct, -1).astype(np.uint32)
        at = out.tell()
        packed = io.BytesIO()
        np.savez(packed, sizes=index.sizes, taken=index.taken, prints=prints, rows=rows, keys=keys, edges=edges, kind=kind.str)
        out.write(packed.getvalue() + at.to_bytes(8, "little"))
        out.close()
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "first": [int(keys[0])],
                                          "documents": [len(keys)], "tokens": [int(edges[-1])]})

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NULL_KEY)).alias("id"),
                       F.col(text_col).cast("string").alias("text"))
    written = (rows.repartitionByRange("id").sortWithinPartitions("id")
               .mapInArrow(write, "file string, first long, documents long, tokens long"))
    manifest = f"{folder}/manifest.parquet"
    written.write.parquet(manifest)
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)  # one short row per shard
    return docs.sparkSession.read.parquet(manifest).withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_shards(manifest: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, start, n_tokens, ids)`` of all stored documents, each found through the index.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                shard = TokenShard(file)
                keys, edges = shard.keys, shard.edges
                row = shard.find(keys)
                repeat = np.arange(len(keys)) - np.searchsorted(keys, keys)     # documents with an equal id follow the first
                if (row < 0).any() or (keys[row] != keys).any() or (row + repeat != np.arange(len(keys))).any():
                    raise ValueError(f"the index of {file} does not match its documents")
                at = 0
                while at < len(keys):
                    stop = max(at + 1, int(np.searchsorted(edges, edges[at] + (1 << 21), "right")) - 1)
                    ids = shard.read(at, stop).astype("<u4")
                    own = 4 * (edges[at:stop + 1] - edges[at])
                    packed = pa.Array.from_buffers(pa.binary(), stop - at, [None, pa.py_buffer(own.astype(np.int32)), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[at:stop], mask=keys[at:stop] == _NULL_KEY), pa.array(start + edges[at:stop]),
                         pa.array(np.diff(edges[at:stop + 1])), packed], ["id", "start", "n_tokens", "ids"])
                    at = stop

    shards = manifest.select("file", "start")
    return (shards.repartition(max(1, shards.count()))      # short rows, but a whole file of work each
            .mapInArrow(read, "id long, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col))


def shard_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Store the token ids of all documents and return place, length and checksum of each, as read back."""
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    folder = job_folder(spark, "token-shards")
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    manifest = write_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer)
    return read_shards(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
