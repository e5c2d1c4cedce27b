"""Byte-level BPE: texts to token ids with a segment tree of pair ranks, and ids back to bytes.

A piece of text starts as single bytes.  Its next merge is always the leftmost
pair with the smallest rank.  A segment tree over the byte positions holds that
minimum at its root: each leaf carries the rank of the pair starting there, and
one merge changes only three leaves, the merged pair and its live neighbours, so
it costs a logarithmic number of steps even in a piece of a million bytes.

Words repeat, so each task encodes a distinct run of text once and gathers the
ids of whole documents from those codes.  Short pieces are merged thousands at a
time, with one tree per array row; long ones take the same steps one by one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import PieceCodes, flat_bytes, list_column, ragged, text_slices

# The split pattern that belongs to the public rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = 1 << 62  # rank of a pair that cannot merge


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (a line is the base64 bytes and the rank)."""
    fs, name = pafs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path))
    with fs.open_input_stream(name) as source:
        lines = source.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece of text."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    after, before = list(range(1, n + 2)), list(range(-1, n))
    rank_of = ranks.get
    # A leaf holds the pair's rank with its position below it, so that ties go to the left.
    level = [_NONE if (rank := rank_of(piece[i:i + 2])) is None else rank * size + i for i in range(n - 1)]
    level += [_NONE] * (size - n + 1)
    tree = level
    while len(level) > 1:
        level = list(map(min, level[::2], level[1::2]))
        tree = level + tree
    tree = [_NONE] + tree                               # node k has the children 2k and 2k + 1
    while (least := tree[1]) != _NONE:
        i = least % size
        gone = after[i]
        end = after[i] = after[gone]
        before[end] = i
        changed = [(gone, _NONE), (i, _NONE)]
        if end < n and (rank := rank_of(piece[i:after[end]])) is not None:
            changed[1] = (i, rank * size + i)
        if i:
            left = before[i]
            rank = rank_of(piece[left:end])
            changed.append((left, _NONE if rank is None else rank * size + left))
        for node, value in changed:
            node += size
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class ShortPieces:
    """The same merges for many short pieces at once: one segment tree per row of an array."""

    WIDEST = 64

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted((ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
                       for token, rank in ranks.items() for cut in range(1, len(token))
                       if token[:cut] in ranks and token[cut:] in ranks)
        self.keys, self.values = np.array([*pairs, (_NONE, _NONE)], np.int64).T.copy()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, ``_NONE`` where it cannot merge or an id is -1."""
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where((left >= 0) & (right >= 0) & (self.keys[at] == key), self.values[at], _NONE)

    def _merge(self, pieces: list[bytes], size: int) -> list[list[int]]:
        m = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, m)
        text = np.frombuffer(b"".join(piece.ljust(size, b"\0") for piece in pieces), np.uint8).reshape(m, size)
        ids = np.full((m, size + 2), -1, np.int64)      # -1: no token starts here
        ids[:, :size] = np.where(np.arange(size) < lengths[:, None], self.byte_ids[text], -1)
        after = np.tile(np.minimum(np.arange(1, size + 3), size + 1), (m, 1))
        before = np.tile(np.arange(-1, size + 1), (m, 1))
        tree = np.full((m, 2 * size), _NONE)
        rank = self._rank(ids[:, :size], ids[:, 1:size + 1])
        tree[:, size:] = np.where(rank == _NONE, _NONE, rank * size + np.arange(size))
        for node in range(size - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

        def update(row: np.ndarray, i: np.ndarray, rank: np.ndarray | int) -> None:
            value = np.where(rank == _NONE, _NONE, rank * size + i)
            node = i + size
            tree[row, node] = value
            for _ in range(size.bit_length() - 1):
                value = np.minimum(value, tree[row, node ^ 1])
                node = node >> 1
                tree[row, node] = value

        row = np.arange(m)
        while len(row := row[tree[row, 1] != _NONE]):
            merged, i = np.divmod(tree[row, 1], size)
            gone = after[row, i]
            end = after[row, gone]
            ids[row, i], ids[row, gone] = merged, -1
            after[row, i], before[row, end] = end, i
            update(row, gone, np.full(len(row), _NONE))
            update(row, i, self._rank(merged, ids[row, end]))
            inner = i > 0
            inner_row, left = row[inner], before[row[inner], i[inner]]
            update(inner_row, left, self._rank(ids[inner_row, left], merged[inner]))
        kept = ids >= 0
        flat, edges = ids[kept].tolist(), [0, *np.cumsum(kept.sum(axis=1)).tolist()]
        return [flat[a:b] for a, b in zip(edges, edges[1:])]

    def __call__(self, pieces: list[bytes]) -> dict[bytes, list[int]]:
        """Token ids of each distinct piece."""
        coded, by_size = {}, {}
        for piece in set(pieces):
            if piece in self.ranks or len(piece) > self.WIDEST:
                coded[piece] = merge_piece(piece, self.ranks)
            else:
                by_size.setdefault(1 << (len(piece) - 1).bit_length(), []).append(piece)
        for size, group in by_size.items():
            for start in range(0, len(group), 1 << 12):
                some = group[start:start + (1 << 12)]
                coded.update(zip(some, self._merge(some, size)))
        return coded


def run_encoder(ranks: dict[bytes, int], pattern: str) -> PieceCodes:
    """An encoder of whole texts that splits and merges each distinct run of text once."""
    split, merge = regex.compile(pattern), ShortPieces(ranks)

    def encode_runs(runs: list[bytes]) -> list[list[int]]:
        pieces = [[piece.encode() for piece in split.findall(run.decode("utf-8", "replace"))] for run in runs]
        coded = merge([piece for own in pieces for piece in own])
        return [coded[own[0]] if len(own) == 1 else [i for piece in own for i in coded[piece]] for own in pieces]

    return PieceCodes(encode_runs)


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids array<int>)`` of every whole text; a null or empty text has no ids.

    Ids equal those of the merge rules applied to each match of ``pattern``, without
    special tokens.  Repeated rows stay repeated; other columns are left out.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = run_encoder(ranks.value, pattern)
        for part in text_slices(batches, "text"):
            ids, edges = codes(*flat_bytes(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("id"), list_column(ids, edges, pa.int32())], ["id", "ids"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def list_slices(lists: pa.ListArray, most: int = 1 << 18) -> Iterator[pa.ListArray]:
    """Cut an array of lists so that each slice holds at most ``most`` values, or one longer list."""
    ends, start = lists.offsets.to_numpy(), 0
    while start < len(lists) or start == 0:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
        yield lists.slice(start, stop - start)
        start = stop


def decoded_texts(ids: pa.ListArray, text: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of each id list; id ``i`` stands for ``text[edges[i]:edges[i + 1]]``."""
    codes = ids.flatten().to_numpy(zero_copy_only=False)
    if len(codes) and (codes.min() < 0 or codes.max() >= len(edges) - 1 or (edges[codes + 1] == edges[codes]).any()):
        raise ValueError("an id is not in the vocabulary")
    take, ends = ragged(edges[codes], edges[codes + 1] - edges[codes])
    counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    bounds = ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
    found = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(text[take])])
    return pc.if_else(ids.is_valid(), found, pa.scalar(None, pa.binary()))


def decode(coded: DataFrame, ranks_path: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """Add ``out_col``: the bytes that the ids stand for.  Null ids give null; an unknown id fails the job."""
    tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
    ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    shared = coded.sparkSession.sparkContext.broadcast(
        (b"".join(ordered), np.cumsum([0, *map(len, ordered)])))

    @F.arrow_udf("binary")
    def to_bytes(ids: pa.Array) -> pa.Array:
        text, edges = shared.value
        text = np.frombuffer(text, np.uint8)
        return pa.concat_arrays([decoded_texts(part, text, edges) for part in list_slices(ids)])

    return coded.withColumn(out_col, to_bytes(F.col(ids_col)))


def round_trip_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    coded = encode(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return decode(coded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
