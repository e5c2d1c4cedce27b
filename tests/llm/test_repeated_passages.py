"""Repeated passages against a plain search for every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from genoframe.llm.repeated_passages import without_repeats


def plain(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[s:s + length] for _, t in texts for s in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = [False] * len(t)
        for s in range(len(t) - length + 1):
            if seen[t[s:s + length]] > 1:
                gone[s:s + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("length,block", [(200, 4096), (40, 3), (61, 4096)])
def test_matches_plain_search(spark, length, block):
    rng = random.Random(length)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(60) for _ in range(4)]
    rows = [(i, text(rng.randint(0, 80)) + rng.choice(shared)[rng.randint(0, 20):] + text(rng.randint(0, 40))) for i in range(60)]
    rows += [(100 + i, rows[i][1]) for i in range(5)]
    rows += [(200, None), (201, ""), (202, "x" * length), (203, "y" * (length + 1)), (204, "z" * 3000), (205, "ab" * 700), (206, shared[0] * 3)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string").repartition(3)
    assert sorted(tuple(map(lambda v: bytes(v) if isinstance(v, bytearray) else v, r))
                  for r in without_repeats(df, length, block=block).collect()) == plain(rows, length)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
