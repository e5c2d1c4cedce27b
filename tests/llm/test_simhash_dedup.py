"""SimHash fingerprints and groups against plain definitions."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from genoframe.llm.simhash_dedup import near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force(rows):
    prints = {i: plain_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return sorted((i, prints[i], group[i]) for i in prints)


@pytest.mark.parametrize("block", [4096, 8])
def test_groups(spark, block):
    rng = random.Random(5)
    words = ["w%d" % i for i in range(300)]
    base = [rng.choices(words, k=300) for _ in range(12)]
    rows = []
    for i in range(150):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2])):
            text[rng.randrange(300)] = rng.choice(words)
        rows.append((i, " ".join(text)))
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "one"), (204, "ONE "), (205, "É one two\x0bthree"),
             (206, "é one two three"), (207, "a b c d"), (208, "x " * 70000)]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, tile int")
    got = sorted((r[0], r[1] % (1 << 64), r[2]) for r in near_duplicates(df, block=block).collect())
    assert got == brute_force(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
