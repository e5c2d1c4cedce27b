"""Targets and word counts of the source mix against a plain calculation."""

from __future__ import annotations

import random
from collections import defaultdict

from genoframe.llm.source_mix import mix, training_order


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, free = {}, sum(sizes.values()), set(names)
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 3 * sizes[s] for s in over}
        left, free = sum(sizes.values()) - sum(target.values()), free - over


def test_mix(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["a", "a", "a", "b", "é", "Z", "z", None])) for i in range(900)]
    rows += [(1000, None, "a"), (1001, "\t\n", "only blank"), (1002, "x\x0by  z ", "tiny"), (1002, "x\x0by  z ", "tiny")]
    df = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, source string, size double")
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    want, taken = plain_targets(sizes), defaultdict(int)
    mixed = mix(df, carry=True)
    for r in mixed.collect():
        source, used = r["document"]["source"], sum(u["words"] for u in r["uses"])
        assert used <= 3 * r["size"] and r["size"] == len((r["document"]["text"] or "").split())
        assert r["source_size"] == sizes[source] and abs(r["target"] - want[source]) < 1e-6
        assert all(0 <= u["position"] <= 1 for u in r["uses"])
        taken[source] += used
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in want)
    ordered = training_order(mixed)
    assert ordered.columns == df.columns
    words, whole, last = defaultdict(int), {r[1] for r in rows}, defaultdict(int)
    for r in ordered.collect():
        assert r["text"] in whole
        words[r["source"]] += len(r["text"].split())
    for r in mixed.collect():
        for use in r["uses"]:
            if use["words"] < r["size"]:        # the one document that its source's target ends in
                assert r["document"]["source"] not in last
                last[r["document"]["source"]] = r["size"] - use["words"] if 2 * use["words"] >= r["size"] else -use["words"]
    assert last and all(words[s] == taken[s] + last[s] for s in want)


def test_long_documents_stay_whole(spark):
    docs = spark.createDataFrame([(1, "a b c " * 1000, "x"), (2, "d e " * 500, "y"), (3, "f " * 3000, "z")], "doc_id long, text string, source string")
    texts = {r["text"] for r in docs.collect()}
    mixed = mix(docs, carry=True)
    assert any(0 < u["words"] < r["size"] for r in mixed.collect() for u in r["uses"])
    assert {r["text"] for r in training_order(mixed).collect()} <= texts


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
