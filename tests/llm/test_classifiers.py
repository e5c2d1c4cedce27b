"""Quality and language models: held-out accuracy and defined results for odd rows."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from genoframe.llm import language, quality


def test_quality_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality.labelled_quality(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    assert (good.predicted == 1).mean() > 0.97 and (bad.predicted == 0).mean() > 0.9


def test_language_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, folder).filter("held_out").join(docs, "doc_id").toPandas()
    assert len(rows) > 100 and (rows.lang == rows.lang_pred).mean() > 0.98


def test_forward_sum_covers_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba"]
    chance = np.array([[0.3], [0.2], [0.2], [0.2], [0.1], [0.0]])
    lattice = language.PieceLattice(pieces)
    word = b"ababab"
    want = 0.0
    for cuts in itertools.product([0, 1], repeat=5):
        edges = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), 6]
        parts = [word[a:b] for a, b in zip(edges, edges[1:])]
        want += math.prod(chance[pieces.index(p), 0] if p in pieces else 0 for p in parts)
    (_, group), = lattice.by_length([word])
    assert lattice.forward(group, chance)[0, -1, 0] == pytest.approx(want)


def test_long_pieces_count():
    pieces = language.vocabulary(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken")
    word = b" government"
    chance = np.zeros((len(pieces) + 1, 1))
    chance[pieces.index(word)] = 0.25
    lattice = language.PieceLattice(pieces)
    (_, group), = lattice.by_length([word])
    assert lattice.forward(group, chance)[0, -1, 0] == 0.25
    assert lattice.expected(group, chance, np.array([[3.0]]))[pieces.index(word), 0] == pytest.approx(3)


def test_long_words_are_summed_whole():
    draw = np.random.default_rng(2)
    pieces = [b"a", b"b", b"ab", b"ba", b"aba", b"bbab"]
    chance = np.vstack([draw.random((6, 2)) / 4, np.zeros(2)])
    lattice = language.PieceLattice(pieces)
    for size in (1, 3, 15, 16, 17, 100):
        word = bytes(draw.choice([97, 98], size).tolist())
        (_, group), = lattice.by_length([word])
        assert lattice.forward_log(word, chance) == pytest.approx(np.log(lattice.forward(group, chance)[0, -1]))
    # Twice the sum's logarithm for twice the text, though the sum itself is far too small for a number.
    once, twice = (lattice.forward_log(b"ab" * n, chance) for n in (5000, 10_000))
    assert (once < -2000).all() and twice == pytest.approx(2 * once, rel=1e-3)


def test_words_are_parted_between_characters():
    text = "né" * 40 + " 漢字" * 2 + "漢" * 30
    starts, ends, data, _ = language.word_edges(pa.array([text]))
    parts = [data[a:b].tobytes().decode() for a, b in zip(*language.word_parts(starts, ends, data))]
    assert "".join(parts) == text.replace(" ", "") and max(len(part.encode()) for part in parts) <= 35


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "en", 1.0), (2, "", None, 1.0), (3, "123 !!", "en", 1.0), (4, "the end", "en", 1.0),
                                  (5, "l'été " * 20000, "fr", 1.0), (6, "é" * 5000, "fr", 1.0), (None, "the", "en", 1.0)],
                                 "doc_id long, text string, lang string, score double")
    model = language.learn(docs, language.vocabulary(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken"))
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(docs, model).collect()}
    assert [got[i][0] for i in (1, 2, 3, 4, 5, 6)] == ["und", "und", "und", "en", "fr", "fr"]
    assert all(0 <= s <= 1 for _, s in got.values())
    learned = quality.learn(docs, docs.filter("doc_id in (4, 5)").select("doc_id"), F.lit(True))
    scores = quality.score(docs, learned).collect()
    assert len(scores) == 7 and all(0 <= r["score"] <= 1 for r in scores)
    empty = docs.limit(0)
    assert language.learn(empty, [b"a"]) is None and language.identify(empty, None).collect() == []
    assert quality.learn(empty, empty.select("doc_id"), F.lit(True)) is None and quality.score(empty, None).collect() == []
