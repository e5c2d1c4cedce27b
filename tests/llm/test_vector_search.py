"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from genoframe.llm.vector_search import nearest


@pytest.mark.parametrize("block", [8192, 50])
def test_nearest(spark, block):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=24).tolist()) for i in range(300)]
    rows += [(i, rows[i % 7 * 10][1]) for i in range(300, 330)]        # ties
    rows += [(400, None), (410, [0.0] * 24), (420, [float("nan")] * 24), (430, []), (440, [1.0, 2.0]), (441, [2.0, 1.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, down int")
    got = {}
    for r in nearest(df, F.col("vec_id") % 10 == 0, block=block).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 10)))
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if v and np.isfinite(v).all() and np.any(v)}
    want = {}
    for q, v in units.items():
        if q % 10 == 0:
            scores = [(-round(float(v @ w), 10), i) for i, w in units.items() if i != q and len(w) == len(v)]
            want[q] = [(i, -s) for s, i in sorted(scores)[:5]]
    assert got == want


def test_empty_table(spark):
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).collect() == []
