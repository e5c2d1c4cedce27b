"""Text columns as flat byte buffers, so that whole batches of documents are handled by array code.

An Arrow string column already stores its texts one after another in a single
buffer.  The helpers here expose that buffer, cut batches into slices of bounded
size, and turn repeated work per word into work per *distinct* word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once inside a task.
SLICE_BYTES = 4 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, bounds)``: all texts as one byte array; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``.

    A null text is empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def byte_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray | None = None) -> pa.Array:
    """Parts of ``data`` as an Arrow binary array; without ``ends`` each part runs up to the next."""
    if ends is None:
        edges = np.append(starts, len(data)).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data)])
    take, edges = ragged(starts, ends - starts)
    return pa.Array.from_buffers(pa.binary(), len(starts),
                                 [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data[take])])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions that gather runs ``starts[i] .. starts[i] + lengths[i]`` one after another, and their edges."""
    edges = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return np.repeat(starts - edges[:-1], lengths) + np.arange(edges[-1]), edges


def list_column(values: np.ndarray, edges: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column whose entry ``i`` is ``values[edges[i]:edges[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(values, kind))


# Byte kinds for finding places where the byte-level split pattern always cuts.
_KIND = np.full(256, 3, np.uint8)           # 3: other printable ASCII
_KIND[:33] = 0                              # 0: white space and control characters
_KIND[127:] = 0                             # multi-byte characters are judged by their lead byte
for _low, _high in (("A", "Z"), ("a", "z")):
    _KIND[ord(_low):ord(_high) + 1] = 1     # 1: ASCII letters
_KIND[ord("0"):ord("9") + 1] = 2            # 2: ASCII digits


def piece_runs(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Starts of runs that the byte-level BPE split pattern never joins with their neighbours.

    Encoding each run alone gives the same ids as encoding the whole text.  Runs
    are cut only where this is certain: before white space that follows a visible
    character, before the single space that a word takes along, after a lone line
    feed, and between a letter and ASCII punctuation.  Elsewhere a run holds
    several pieces, which costs time but never changes an id.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64)
    kind = _KIND[data]
    visible = kind > 0
    latin = (data >= 0xC3) & (data <= 0xDF)             # lead byte of a visible two-byte character
    starts_visible = visible | latin | (data >= 0xE4)
    ends_visible = visible.copy()
    ends_visible[1:] |= latin[:-1]
    letter = kind == 1
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    space, feed = data == 32, data == 10
    first = np.zeros(n, bool)                           # a text's first byte says nothing about the text before it
    first[bounds[:-1][bounds[:-1] < n]] = True
    cut = first.copy()
    cut[1:] |= (space | feed)[1:] & ends_visible[:-1]
    cut[:-1] |= space[:-1] & starts_visible[1:] & ~first[1:]
    cut[2:] |= feed[1:-1] & ends_visible[:-2] & starts_visible[2:] & ~first[1:-1]
    cut[1:] |= (kind[1:] == 3) & letter[:-1]
    return np.flatnonzero(cut)


class RunRows:
    """Row numbers of byte strings, in order of first sight, kept up to ``limit`` strings or ``most_bytes`` of them.

    ``added`` is called with each list of new strings and the number of rows before them;
    row numbers start again from 0 once a limit is passed.
    """

    def __init__(self, added: Callable[[list[bytes], int], None], limit: int = 500_000, most_bytes: int = 16 << 20):
        self.added, self.limit, self.most_bytes = added, limit, most_bytes
        self.row: dict[bytes, int] = {}
        self.held = 0

    def __call__(self, runs: pa.Array) -> np.ndarray:
        coded = runs.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        if len(self.row) > self.limit or self.held > self.most_bytes:
            self.row.clear()
            self.held = 0
        row = np.fromiter((self.row.get(run, -1) for run in distinct), np.int64, len(distinct))
        new = np.flatnonzero(row < 0)
        if len(new):
            before, some = len(self.row), distinct[new].tolist()
            row[new] = np.arange(before, before + len(new))
            self.added(some, before)
            self.held += sum(map(len, some))
            self.row.update(zip(some, range(before, before + len(new))))
        return row[coded.indices.to_numpy()]


class PieceCodes:
    """Token ids of whole texts, computed once per distinct run of text.

    ``encode`` maps a list of byte strings to a list of id sequences; ``limit`` bounds the runs kept.
    """

    def __init__(self, encode: Callable[[list[bytes]], list], limit: int = 500_000):
        self.encode, self.rows = encode, RunRows(self._add, limit)
        self.flat, self.edges = np.zeros(1 << 16, np.int32), np.zeros(1 << 14, np.int64)

    def _add(self, runs: list[bytes], old: int) -> None:
        codes = self.encode(runs)
        new = old + len(runs)
        if new + 1 > len(self.edges):
            self.edges = np.concatenate([self.edges, np.zeros(new + 1, np.int64)])
        self.edges[old + 1:new + 1] = self.edges[old] + np.cumsum(np.fromiter(map(len, codes), np.int64, len(codes)))
        if self.edges[new] > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros(int(self.edges[new]), np.int32)])
        self.flat[self.edges[old]:self.edges[new]] = [i for code in codes for i in code]

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, edges)`` of the texts in a flat buffer; text ``i`` has ``ids[edges[i]:edges[i + 1]]``."""
        starts = piece_runs(data, bounds)
        if len(starts) == 0:
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        row = self.rows(byte_slices(data, starts))
        take, edges = ragged(self.edges[row], self.edges[row + 1] - self.edges[row])
        return self.flat[take], edges[np.searchsorted(starts, bounds)]
