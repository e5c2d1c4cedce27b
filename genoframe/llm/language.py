"""Language identification by unigram models over all segmentations of each word.

Every language has a probability for each piece of a fixed public vocabulary.  A word
can be cut into pieces in many ways; its probability is the sum over all of them,
which the forward algorithm adds up from left to right.  A text scores the sum of the
logarithms of its words.

The piece probabilities are fitted by expectation maximisation on the words of a
bounded sample of labelled documents: the forward and backward sums give the expected
number of times that each piece is used.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_bpe import read_ranks
from .quality import fold
from .texts import RunRows, byte_slices, flat_bytes, text_slices

UNKNOWN = "und"
# Words up to this many bytes are scored together and remembered; longer ones, as in scripts
# without spaces, are scored one by one.  Both sum over all segmentations.
LONGEST_WORD = 32


class PieceLattice:
    """All pieces of the vocabulary inside words, as arrays over words of equal length."""

    def __init__(self, pieces: Iterable[bytes]):
        self.number = {piece: i for i, piece in enumerate(pieces)}
        self.missing = len(self.number)
        self.longest = max(map(len, self.number), default=1)
        self.beginnings = {piece[:size] for piece in self.number for size in range(1, len(piece) + 1)}

    def by_length(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(rows, pieces)``; ``pieces[w, start, size - 1]`` is the piece number or ``missing``.

        The last axis ends with the longest piece found in these words.
        """
        groups = defaultdict(list)
        for row, word in enumerate(words):
            groups[len(word)].append(row)
        number, missing = self.number.get, self.missing
        for n, rows in groups.items():
            spans = [(a, a + size) for a in range(n) for size in range(1, min(n - a, self.longest) + 1)]
            start, end = np.array(spans).T
            found = np.array([number(word[a:b], missing) for word in map(words.__getitem__, rows) for a, b in spans],
                             np.int32).reshape(len(rows), len(spans))
            size = end - start
            pieces = np.full((len(rows), n, size[(found != missing).any(axis=0)].max(initial=1)), missing, np.int32)
            short = size <= pieces.shape[2]
            pieces[:, start[short], size[short] - 1] = found[:, short]
            yield np.array(rows), pieces

    @staticmethod
    def forward(pieces: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """``sums[w, end, language]``: probability of the first ``end`` bytes over all segmentations."""
        m, n, longest = pieces.shape
        sums = np.zeros((m, n + 1, chance.shape[1]))
        sums[:, 0] = 1
        for end in range(1, n + 1):
            for size in range(1, min(end, longest) + 1):
                sums[:, end] += sums[:, end - size] * chance[pieces[:, end - size, size - 1]]
        return sums

    def forward_log(self, word: bytes, chance: np.ndarray) -> np.ndarray:
        """Logarithm of the whole sum per language for a word of any length.

        A sum is passed on to every place that a piece reaches, so only as many sums as the
        longest piece has bytes are held.  They are scaled up as they shrink.
        """
        ring = np.zeros((self.longest + 1, chance.shape[1]))
        ring[0], scale = 1, np.zeros(chance.shape[1])
        for start in range(len(word)):
            here = ring[start % len(ring)].copy()
            ring[start % len(ring)] = 0
            for end in range(start + 1, min(len(word), start + self.longest) + 1):
                piece = word[start:end]
                if piece not in self.beginnings:
                    break
                if piece in self.number:
                    ring[end % len(ring)] += here * chance[self.number[piece]]
            if start % 16 == 15:
                top = np.maximum(ring.max(axis=0), 1e-290)
                ring /= top
                scale += np.log(top)
        return scale + np.log(np.maximum(ring[len(word) % len(ring)], 1e-290))

    def expected(self, pieces: np.ndarray, chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, for ``counts[w, language]`` occurrences of the words."""
        m, n, longest = pieces.shape
        before, after = self.forward(pieces, chance), np.zeros((m, n + 1, chance.shape[1]))
        after[:, n] = counts / np.maximum(before[:, n], 1e-290)
        used = np.zeros_like(chance)
        for start in range(n - 1, -1, -1):
            for size in range(1, min(n - start, longest) + 1):
                piece = pieces[:, start, size - 1]
                share = chance[piece] * after[:, start + size]
                after[:, start] += share
                np.add.at(used, piece, share * before[:, start])
        return used


class LanguageModel:
    """Piece probabilities of each language, ready to score texts."""

    def __init__(self, languages: list[str], pieces: list[bytes], chance: np.ndarray):
        self.languages, self.pieces, self.chance = languages, pieces, chance

    @classmethod
    def fit(cls, counts: dict[bytes, dict[str, int]], pieces: list[bytes], rounds: int = 3) -> LanguageModel:
        languages = sorted({lang for own in counts.values() for lang in own})
        lattice, words = PieceLattice(pieces), list(counts)
        table = np.array([[counts[word].get(lang, 0) for lang in languages] for word in words], float)
        groups = list(lattice.by_length(words))
        chance = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
        for _ in range(rounds):
            chance[-1] = 0
            used = sum(lattice.expected(group, chance, table[rows]) for rows, group in groups)[:-1] + 0.01
            chance = np.vstack([used / used.sum(axis=0), np.zeros(len(languages))])
        return cls(languages, pieces, chance)

    @cached_property
    def score(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """A function from a string array to ``(best language number, its probability)`` per text.

        It keeps the scores of the words it has seen.
        """
        lattice, known = PieceLattice(self.pieces), np.zeros((0, len(self.languages)))

        def add(words: list[bytes], before: int) -> None:
            nonlocal known
            if before + len(words) > len(known):
                known = np.vstack([known[:before], np.zeros((len(words) + before, len(self.languages)))])
            for rows, group in lattice.by_length([_marked(word) for word in words]):
                for at in range(0, len(rows), 8192):
                    total = lattice.forward(group[at:at + 8192], self.chance)[:, -1]
                    known[before + rows[at:at + 8192]] = np.log(np.maximum(total, 1e-290))

        table = RunRows(add)

        def score(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            starts, ends, data, bounds = word_edges(texts)
            total = np.zeros((len(texts) + 1, len(self.languages)))
            if len(starts):
                each, long = np.zeros((len(starts), len(self.languages))), ends - starts > LONGEST_WORD
                if not long.all():
                    row = table(byte_slices(data, starts[~long], ends[~long]))
                    each[~long] = known[row]
                for i in np.flatnonzero(long).tolist():
                    each[i] = lattice.forward_log(_marked(data[starts[i]:ends[i]].tobytes()), self.chance)
                running = np.vstack([np.zeros(len(self.languages)), np.cumsum(each, axis=0)])
                total = running[np.searchsorted(starts, bounds)]
            total = np.diff(total, axis=0)
            best = total.argmax(axis=1)
            return best, 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)

        return score


def _marked(word: bytes) -> bytes:
    """Pieces of the vocabulary that begin a word begin with a space."""
    return b" " + word


def word_edges(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, data, bounds)`` of the lower-case words: runs of letters, and of all non-ASCII characters."""
    data, bounds = flat_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    letter = np.append(((data >= 97) & (data <= 122)) | (data >= 128), False)
    begin = letter.copy()
    begin[1:] &= ~letter[:-1]
    inner = bounds[:-1]
    begin[inner] = letter[inner]
    starts = np.flatnonzero(begin)
    stop = np.flatnonzero(~letter)
    ends = np.minimum(stop[np.searchsorted(stop, starts)], np.append(starts[1:], len(data)))
    return starts, ends, data, bounds


def word_parts(starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words cut between characters into parts of about ``LONGEST_WORD`` bytes, which is enough to fit a model on."""
    parts = np.maximum(1, -(-(ends - starts) // LONGEST_WORD))
    at = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(starts, parts) + at * LONGEST_WORD
    for _ in range(3):              # a character has at most three bytes after its first
        begin -= (at > 0) & ((data[begin] & 0xC0) == 0x80) if len(begin) else 0
    last = np.append(at[1:] == 0, True)[:len(at)]
    return begin, np.where(last, np.repeat(ends, parts), np.append(begin[1:], 0)[:len(begin)])


def learn(docs: DataFrame, pieces: list[bytes], sample: int = 300, text_col: str = "text",
          lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel | None:
    """Fit on about ``sample`` documents of each language, drawn by a hash of their ids.

    Rows with a null text or language are not used.  Without any words there is no model.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.col(lang_col).cast("string").alias("lang")).dropna()
    sizes = rows.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("id", F.lit(9)), F.lit(1 << 30)) / (1 << 30)
    drawn = rows.join(F.broadcast(sizes), "lang").filter(draw < sample / F.col("count"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            starts, ends, data, bounds = word_edges(part.column("text"))
            starts, ends = word_parts(starts, ends, data)
            text = np.searchsorted(bounds, starts, "right") - 1
            yield pa.RecordBatch.from_arrays([part.column("lang").take(pa.array(text)), byte_slices(data, starts, ends)], ["lang", "word"])

    counts: dict[bytes, dict[str, int]] = defaultdict(dict)
    for row in (drawn.select("text", "lang").mapInArrow(words, "lang string, word binary")
                .groupBy("lang", "word").count().toLocalIterator()):
        counts[_marked(bytes(row["word"]))][row["lang"]] = row["count"]
    return LanguageModel.fit(counts, pieces) if counts else None


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score)`` of every whole text.

    ``score`` is the probability of the predicted language among the known ones.  Null texts
    and texts without letters are ``und`` with score 0, as are all texts without a model.
    """
    # A worker process keeps a broadcast model, and so the words scored, for its next tasks.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in text_slices(batches, "text", 4 << 20):
            text = part.column("text")
            if model is None:
                lang, chance = pa.array([UNKNOWN] * len(text)), pa.array(np.zeros(len(text)))
            else:
                best, chance = model.score(text)
                known = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False)
                lang = pc.if_else(known, pa.array(model.languages).take(pa.array(best)), UNKNOWN)
                chance = pc.if_else(known, pa.array(chance), 0.0)
            yield pa.RecordBatch.from_arrays([part.column("id"), lang, chance], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def vocabulary(ranks_path: str) -> list[bytes]:
    """Pieces of a rank file that can occur in a lower-case word with a space before it, single bytes included."""
    word = re.compile(rb" ?[a-z\x80-\xff]+")
    return sorted(token for token in read_ranks(ranks_path) if len(token) == 1 or word.fullmatch(token))


def document_languages(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Language of every document, learned from four of five folds of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out: Column = fold(5) == 0
    pieces = vocabulary(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return identify(docs, learn(docs.filter(~held_out), pieces)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
