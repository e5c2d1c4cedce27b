"""Gene links by shared samples and their components agree with a brute-force count."""

from __future__ import annotations

import itertools
import random

from genoframe.operators.graph import candidates_between, connected_components, hub_candidates, shared_group_components, verified_links


def brute(pairs, k):
    by_gene = {}
    for s, g in pairs:
        by_gene.setdefault(g, set()).add(s)
    genes = sorted(by_gene)
    edges = {(a, b) for a, b in itertools.combinations(genes, 2) if len(by_gene[a] & by_gene[b]) >= k}
    parent = {g: g for g in genes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {g: find(g) for g in genes}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    return edges, {g: (c, size[c]) for g, c in comp.items()}


def test_links_and_components_match_brute_force(spark):
    rng = random.Random(5)
    # Made-up cohort: one hypermutated sample carrying every gene, a chain of
    # genes sharing exactly three samples, pairs sharing only two, repeats.
    genes = [f"G{i:02d}" for i in range(30)]
    pairs = [("HYPER", g) for g in genes]
    pairs += [(f"S{j}", "G00") for j in range(3)] + [(f"S{j}", "G01") for j in range(3)]
    pairs += [(f"T{j}", "G01") for j in range(3)] + [(f"T{j}", "G02") for j in range(3)]
    pairs += [("U0", "G05"), ("U1", "G05"), ("U0", "G06"), ("U1", "G06")]
    for _ in range(200):
        pairs.append((f"R{rng.randrange(12)}", rng.choice(genes)))
    pairs += pairs[:20]
    df = spark.createDataFrame(pairs, "sample_id string, gene string")
    want_comp = brute(pairs, 3)[1]
    comps = shared_group_components(df, 3).collect()
    assert {r["gene"]: (r["component"], r["component_size"]) for r in comps} == want_comp


def test_few_candidates_in_a_large_cohort(spark):
    rng = random.Random(6)
    pairs = [(f"S{s:03d}", f"G{g:03d}") for s in range(150) for g in rng.sample(range(200), 60)]
    pairs += [(f"S{s:03d}", "LONELY" + str(s % 50)) for s in range(150)]
    df = spark.createDataFrame(pairs, "sample_id string, gene string")
    names = (3, "gene", "sample_id")
    hubs = hub_candidates(df, *names)
    found = connected_components(df.select("gene"), verified_links(hubs, df, *names), "gene")
    assert hubs.count() + candidates_between(df, found, *names).count() < len(pairs) * 2
    comps = shared_group_components(df, 3).collect()
    assert {r["gene"]: (r["component"], r["component_size"]) for r in comps} == brute(pairs, 3)[1]
