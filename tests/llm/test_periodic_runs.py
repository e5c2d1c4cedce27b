"""Periodic runs equal those found by trying every period, and repeats collapse to one."""

from __future__ import annotations

import random

from genoframe.llm.periodic_runs import lyndon_lengths, periodic_runs, run_digests, runs_of


def plain_lyndon(words: list[int], start: int) -> int:
    """Length of the longest prefix that is smaller than all its own proper suffixes."""
    return max(end - start for end in range(start + 1, len(words) + 1)
               if all(words[start:end] < words[k:end] for k in range(start + 1, end)))


def plain_runs(words: list, least: int, exponent: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            smaller = any(all(a == b for a, b in zip(run, run[p:])) for p in range(1, period))
            if len(run) >= max(least, exponent * period) and not smaller:
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found)


def test_lyndon_lengths():
    draw = random.Random(3)
    for _ in range(400):
        words = [draw.randrange(3) for _ in range(draw.randrange(12))]
        assert lyndon_lengths(words) == [plain_lyndon(words, i) for i in range(len(words))]


def test_all_runs_are_found():
    draw = random.Random(4)
    for _ in range(800):
        words: list[bytes] = []
        while len(words) < draw.randrange(200):
            words += [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randrange(1, 14))] * draw.randrange(1, 9)
        for least, exponent in ((24, 3), (3, 3), (10, 4)):
            assert runs_of(words, least, exponent) == plain_runs(words, least, exponent)


def test_documents_collapse_to_one_period(spark):
    chant, tail = " ".join(["row your boat"] * 10), "gently down the stream"
    rows = [(1, f"{chant}\n{tail}", "clash"), (2, tail, None), (3, None, None), (4, "", None), (None, f"é\x85 {chant}", None),
            (1, f"{chant}\n{tail}", "clash"), (5, "la " * 30_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(((r["doc_id"] or 0, [tuple(run) for run in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect()))
    once = f"row your boat {tail}"
    assert found == [(0, [(1, 30, 3)], "é\x85 row your boat"), (1, [(0, 30, 3)], once), (1, [(0, 30, 3)], once), (2, [], tail),
                     (3, [], ""), (4, [], ""), (5, [(0, 30_000, 1)], "la")]
    assert periodic_runs(docs.limit(0)).count() == 0
    digests = {r["doc_id"]: r for r in run_digests(docs).collect()}
    assert tuple(digests[5])[1:6] == (1, 0, 30_000, 1, 30_000_000) and tuple(digests[2])[1:6] == (0, None, None, None, None)
    # The SHA-256 of an empty text.
    assert digests[3]["runs_sha256"] == digests[3]["collapsed_sha256"] \
        == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
