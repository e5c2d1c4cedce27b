"""Text quality by positive-unlabelled learning.

Only documents known to be good serve as labels; all other text is unlabelled, a
mixture of good and bad.  The share of good text in it (the class prior) is estimated
first: a plain classifier tells known-good from unlabelled text, and since at least
the good part of the mixture scores like known-good text, the smallest ratio of the
two score distributions bounds that share.  The model then minimises the non-negative
unbiased risk: the errors on known-good text plus those on unlabelled text, less what
its good part must contribute, never below zero.

A text is described by how its kinds of characters follow each other and how often a
word is said twice, so the model sees whole texts of any length and language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import flat_bytes, text_slices

# Kinds of bytes: other, lower case, upper case, digit, blank, line end, sentence mark, symbol, pipe, multi-byte.
_KINDS = 10
_KIND = np.zeros(256, np.int64)
_KIND[33:127] = 7
for _number, _bytes in ((1, b"abcdefghijklmnopqrstuvwxyz"), (2, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (3, b"0123456789"),
                        (4, b" \t"), (5, b"\n\r"), (6, b".,;:'"), (8, b"|"), (9, bytes(range(128, 256)))):
    _KIND[list(_bytes)] = _number


_SPREAD = np.random.default_rng(3).integers(1, 1 << 40, 64)  # factors by place in a word


def repeats(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Share of each text's words that equal the word before them, letter case and a mark at the end aside."""
    gap = np.append(data <= 32, True)
    gap[:-1] |= _KIND[data] == 6
    start = np.flatnonzero(~gap[:-1] & np.append(True, gap[:-2])) if len(data) else np.zeros(0, np.int64)
    start = np.union1d(start, bounds[:-1][~gap[bounds[:-1]]])
    text = np.searchsorted(bounds, start, "right") - 1
    if len(start) == 0:
        return np.zeros(len(bounds) - 1)
    place = np.arange(len(data)) - np.repeat(np.append(0, start), np.diff(np.concatenate([[0], start, [len(data)]])))
    code = np.where(gap[:-1], 0, (data | 32).astype(np.int64) * _SPREAD[place % 64])
    word = np.add.reduceat(code, start)
    same = (word[1:] == word[:-1]) & (text[1:] == text[:-1])
    texts = len(bounds) - 1
    return np.bincount(text[1:], same, texts) / np.maximum(1, np.bincount(text, minlength=texts))


def features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per text: roots of the shares of all pairs of neighbouring kinds, the length, and repeated words."""
    texts, size = len(bounds) - 1, _KINDS * _KINDS
    kind = _KIND[data]
    pair = kind[:-1] * _KINDS + kind[1:]
    text = np.repeat(np.arange(texts), np.diff(bounds))[:-1]
    inside = np.ones(len(pair), bool)
    ends = bounds[1:-1]
    inside[ends[(ends > 0) & (ends < len(data))] - 1] = False
    counts = np.bincount((text * size + pair)[inside], minlength=texts * size)[:texts * size].reshape(texts, size)
    length = np.log1p(np.diff(bounds))[:, None] / 10
    return np.hstack([np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True))), length,
                      np.sqrt(repeats(data, bounds))[:, None]])


class LinearScore:
    """A linear model on standardised features, trained by gradient steps."""

    def __init__(self, rows: np.ndarray):
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 0.02
        self.weights = np.zeros(rows.shape[1] + 1)

    def prepared(self, rows: np.ndarray) -> np.ndarray:
        return np.hstack([np.clip((rows - self.mean) / self.scale, -8, 8), np.ones((len(rows), 1))])

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.prepared(rows) @ self.weights, -30, 30)))

    def fit(self, gradient, steps: int = 400, rate: float = 0.03, decay: float = 1e-3) -> LinearScore:
        """Adam steps along ``gradient(weights)``."""
        first, second = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, steps + 1):
            g = gradient(self.weights) + decay * self.weights
            first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
            self.weights -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        return self


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives in ``unlabelled``, from the scores of a classifier that tells the two sets apart."""
    cuts = np.quantile(positive, np.linspace(0, 0.9, 46))
    p = np.array([(positive >= cut).mean() for cut in cuts])
    u = np.array([(unlabelled >= cut).mean() for cut in cuts])
    slack = 1 / np.sqrt(len(positive)) + 1 / np.sqrt(len(unlabelled))
    return float(np.clip(((u + slack / 2) / p).min(), 0.05, 0.98))


def fit(positive: np.ndarray, unlabelled: np.ndarray) -> LinearScore:
    """A model of good text from features of known-good and of unlabelled texts."""
    both = np.vstack([positive, unlabelled])
    plain = LinearScore(both)
    p, u = plain.prepared(positive), plain.prepared(unlabelled)
    plain.fit(lambda w: u.T @ _sigmoid(u @ w) / len(u) - p.T @ (1 - _sigmoid(p @ w)) / len(p))
    prior = class_prior(plain(positive), plain(unlabelled))
    model = LinearScore(both)

    def gradient(w: np.ndarray) -> np.ndarray:
        """Of the non-negative risk with the logistic loss."""
        zp, zu = p @ w, u @ w
        good = -prior * (p.T @ (1 - _sigmoid(zp))) / len(p)
        bad = u.T @ _sigmoid(zu) / len(u) - prior * (p.T @ _sigmoid(zp)) / len(p)
        risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        return good + bad if risk >= 0 else -bad

    return model.fit(gradient)


def _featured(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 1 << 20):
            rows = features(*flat_bytes(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("good"), pa.array(list(rows))], ["good", "features"])

    return docs.select("text", "good").mapInArrow(run, "good boolean, features array<double>")


def learn(docs: DataFrame, good: DataFrame, may_learn: Column, sample: int = 8000,
          id_col: str = "doc_id", text_col: str = "text") -> LinearScore | None:
    """Fit on at most about ``sample`` known-good and ``sample`` unlabelled documents, drawn by a hash of their ids.

    ``good`` lists the ids of known-good documents.  Only rows of ``docs`` with ``may_learn``
    are used.  Without any known-good text there is no model.
    """
    rows = docs.filter(may_learn).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    good = good.select(F.col(good.columns[0]).alias("id")).distinct()
    draw = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1 << 30)) / (1 << 30)
    known = good.filter(draw < sample / max(1, good.count()))
    other = rows.filter(draw < sample / max(1, rows.count())).withColumn("good", F.lit(False))
    found = _featured(rows.join(known, "id", "left_semi").withColumn("good", F.lit(True)).unionByName(other)).toPandas()
    matrix, is_good = np.array(found["features"].tolist()), found["good"].to_numpy(bool)
    return fit(matrix[is_good], matrix[~is_good]) if is_good.any() and not is_good.all() else None


def _values(model: LinearScore | None, part: pa.RecordBatch) -> np.ndarray:
    return np.full(part.num_rows, 0.5) if model is None else model(features(*flat_bytes(part.column("text"))))


def text_score(text: Column, model: LinearScore | None) -> Column:
    """The score of each text as a column, with the same values as ``score``."""
    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.zeros(0), *(_values(model, part) for part in text_slices([batch], "text", 1 << 20))]))

    return run(text.cast("string"))


def score(docs: DataFrame, model: LinearScore | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` of every whole text, higher for better text.

    A null text scores like an empty one.  Without a model all texts score 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 1 << 20):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(_values(model, part))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def fold(folds: int, id_col: str = "doc_id") -> Column:
    """The fold of a document, fixed by its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def labelled_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> LinearScore | None:
    """A model of good text, learned from two of three folds of the labels."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return learn(docs, labels.filter((F.col("quality") == 1) & (fold(3) != 1)).select("doc_id"), fold(3) != 1)


def labelled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two of three folds of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score(docs, labelled_model(spark, data_dir, docs)).select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
