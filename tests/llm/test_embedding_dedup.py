"""Embedding near-duplicates and connected components against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from genoframe.llm.components import connected_components
from genoframe.llm.embedding_dedup import near_duplicates


def brute_force(rows, threshold=0.98):
    ids = [r[0] for r in rows]
    links = {i: set() for i in ids}
    usable = [(i, np.array(v, float), lab) for i, v, lab in rows
              if lab is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    for i, v, lab in usable:
        for j, w, other in usable:
            if i != j and lab == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= threshold:
                links[i].add(j)
    out = []
    for i in ids:
        seen, todo = {i}, [i]
        while todo:
            todo += [j for j in links[todo.pop()] if j not in seen and not seen.add(j)]
        out.append((i, len(links[i]), min(seen), min(seen) == i))
    return sorted(out)


@pytest.mark.parametrize("block", [1024, 16])
def test_links_and_groups(spark, block):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    rows = [(i, (base[i % 40 if i % 3 else 0] + rng.normal(0, 0.05, 16)).tolist(), i % 2) for i in range(240)]
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] + [1.0] * 15, 0), (303, [None] + [1.0] * 15, 0),
             (304, rows[0][1], None), (305, rows[0][1], 0), (306, [2 * x for x in rows[0][1]], 0), (307, [], 0),
             (308, [1.0, 2.0], 0), (309, [1.0, 2.0], 0), (310, [float("inf")] + [1.0] * 15, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted(tuple(r) for r in near_duplicates(df.withColumnRenamed("label", "tile"), label_col="tile", block=block).collect())
    assert got == brute_force(rows)


def test_copies_count_without_being_compared(spark):
    # 30,000 copies of one vector would be 450 million pairs.
    rows = spark.range(30_002).selectExpr("id vec_id", "if(id < 30000, array(1f, 2f), if(id = 30000, array(1f, 2.01f), array(2f, 1f))) embedding", "1 label")
    found = near_duplicates(rows).groupBy("n_links", "component_id").count().collect()
    assert sorted(map(tuple, found)) == [(0, 30_001, 1), (30_000, 0, 30_001)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_components_of_chains_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(60, 59), (5, 5), (None, 3)]
    edges += [(200, 201), (201, 202), (202, 200), (200, 201)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(20, 61)}, 200: 200, 201: 200, 202: 200}
