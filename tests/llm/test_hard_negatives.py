"""Hard negatives equal a plain search over all rows, ties, odd rows and several blocks included."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from genoframe.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain_search(rows: list[tuple], step: int) -> set[tuple]:
    used = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
            if v and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, vector, label in used:
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in used
                        if i != anchor and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, i) for s, i, other in scored if other != label and 80 * -score <= 100 * -s <= 100 * -score][:5]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(near, 1)}
    return found


def test_equals_a_search_over_all_rows(spark):
    draw = np.random.default_rng(5)
    # Few distinct values, so that many scores are equal; a third of the rows share one vector.
    vectors = draw.integers(-2, 5, (300, 4)) / 4
    vectors[::3] = [0.5, 0.25, 0.75, 0.5]
    rows = [(i, [float(x) for x in v], int(draw.integers(0, 3)), "clash") for i, v in enumerate(vectors)]
    rows += [(1000, None, 1, None), (1010, [], 1, None), (1020, [0.5, None, 0.5, 0.5], 1, None),
             (1030, [0.5, float("nan"), 0.5, 0.5], 1, None), (1040, [0.5, float("inf"), 0.5, 0.5], 1, None),
             (1050, [0.5, 0.5, 0.5, 0.5], None, None), (1060, [0.0] * 4, 1, None), (1070, [1.0, 1.0], 1, None),
             (1080, [1.0, 0.9], 1, None), (1090, [1.0, 0.8], 2, None), (1100, [-0.5, -0.5, 0.0, 0.0], 9, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    want = plain_search(rows, 10)
    assert len(want) > 200
    for block in (64, 8192):
        found = [tuple(row) for row in hard_negatives(table, F.col("vec_id") % 10 == 0, block=block).collect()]
        assert len(found) == len(want) and set(found) == want


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, [0.5], 1, "x")], SCHEMA)
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives(table, F.lit(True)).count() == 0
