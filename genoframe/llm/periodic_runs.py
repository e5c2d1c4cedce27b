"""Periodic runs: stretches of text that say the same words over and over.

A run is a stretch of words with a smallest period that no neighbouring word extends.
Every run holds a Lyndon root: its least rotation, which is also the longest Lyndon word
starting at its place, under one order of the words or under the opposite one.  The lengths
of these longest Lyndon words follow from Baier's grouping, the first phase of his suffix
sorter.  It takes the groups of suffixes from the greatest down and joins each suffix to the
nearest smaller one on its left, whose Lyndon word thereby grows.  In a run of three periods
or more a root is followed by another of its length.  It is extended to both sides, as far
as words one period apart agree.

All words of a run lie in repeated windows of words, so only stretches of these go through
the grouping.  Most texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import text_slices

RUNS = "array<struct<start: long, length: long, period: long>>"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def lyndon_lengths(words: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place, by grouping suffixes from the greatest down."""
    size, places = len(words), {}
    for place, word in enumerate(words):
        places.setdefault(word, []).append(place)
    members = [places[word] for word in sorted(places)]
    length = [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    group = [0] * size
    for number, some in enumerate(members):
        for place in some:
            group[place] = number
    left, right = list(range(-1, size)), list(range(1, size + 1))
    found = [0] * size
    current = len(members) - 1
    while current >= 0:
        reach, joined = length[current], {}
        for place in members[current]:
            if group[place] == current:
                found[place] = reach
                before, after = left[place], right[place]
                left[after] = before
                if before >= 0:
                    right[before] = after
                    joined[before] = joined.get(before, 0) + 1
        grown = {}
        for place, times in joined.items():
            grown.setdefault((times, group[place]), []).append(place)
        # Suffixes that grew rank right above those of their old group, the most grown highest.
        for times, old in sorted(grown, reverse=True):
            new, higher = len(members), above[old]
            members.append(grown[times, old])
            length.append(length[old] + times * reach)
            below.append(old)
            above.append(higher)
            above[old] = below[higher] = new
            for place in members[new]:
                group[place] = new
        current = below[current]
    return found


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of ``a`` and ``b`` agree."""
    done, step = 0, 32
    while True:
        x, y = a[done:done + step], b[done:done + step]
        size = min(len(x), len(y))
        other = x[:size] != y[:size]
        if other.any():
            return done + int(other.argmax())
        done += size
        if size < step:
            return done
        step *= 2


def runs_within(words: np.ndarray, least: int, exponent: int) -> set[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of at least ``least`` words and ``exponent`` periods."""
    found, size = set(), len(words)
    for order in (words, -words):
        length = np.array(lyndon_lengths(order.tolist()))
        place = np.arange(size)
        following = np.minimum(place + length, size - 1)
        root = (place + 2 * length <= size) & (length[following] == length) & (words[following] == words)
        earlier = np.maximum(place - length, 0)
        first = root & ~((place >= length) & root[earlier] & (length[earlier] == length))
        for at in np.flatnonzero(first).tolist():
            period = int(length[at])
            while at < size and root[at] and length[at] == period:
                after = common_length(words[at:], words[at + period:])
                if after >= period:
                    before = common_length(words[:at][::-1], words[:at + period][::-1])
                    whole = before + period + after
                    if whole >= max(least, exponent * period):
                        found.add((at - before, whole, period))
                at += (after // period + 1) * period        # the first root that differs from the one before it
    return found


def repeated_stretches(words: np.ndarray, width: int) -> list[tuple[int, int]]:
    """``(start, end)`` of the stretches covered by windows of ``width`` words that occur more than once."""
    count = len(words) - width + 1
    code = np.zeros(max(0, count), np.uint64)
    for i in range(width if count > 1 else 0):
        code = code * _FACTOR + words[i:i + count].astype(np.uint64) + np.uint64(1)
    ordered = np.sort(code)
    often = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(often) == 0:
        return []
    edge = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(code, often))
    edge[starts] += 1
    edge[starts + width] -= 1
    covered = np.concatenate([[0], np.cumsum(edge) > 0]).astype(np.int8)
    change = np.flatnonzero(np.diff(covered))
    return list(zip(change[::2].tolist(), change[1::2].tolist()))


def runs_of(words: list[bytes], least: int = 24, exponent: int = 3) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs of a text, by start and then period."""
    if len(words) < least:
        return []
    number: dict[bytes, int] = {}
    codes = np.array([number.setdefault(word, len(number)) for word in words], np.int64)
    # Words one period apart agree over at least this many places of a run, so each of its words is in a repeated window.
    width = max(1, least - least // exponent)
    return sorted((start + at, length, period) for start, end in repeated_stretches(codes, width)
                  for at, length, period in runs_within(codes[start:end], least, exponent))


def periodic_runs(docs: DataFrame, least: int = 24, exponent: int = 3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id_col, runs, strongest, collapsed)`` of every document.

    ``runs`` lists ``(start, length, period)`` in words for every run of at least ``least``
    words and ``exponent`` periods (at least 3), by start and then period.  ``strongest`` is the
    run with most periods, or null (ties: smallest start, then period).  ``collapsed`` is the
    text with only the first period of each run, its words joined by single spaces.

    Words are runs without ASCII white space.  A null or empty text has no runs and collapses
    to an empty one.  Repeated rows and null ids give a row each; other columns are ignored.
    """
    def collapse(text: bytes) -> tuple[list[tuple[int, int, int]], bytes]:
        words = text.split()            # bytes are split at exactly the ASCII white space
        runs = runs_of(words, least, exponent)
        if runs:
            kept = np.ones(len(words), bool)
            for start, length, period in runs:
                kept[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(kept).tolist()]
        return runs, b" ".join(words)

    def named(run: tuple[int, int, int]) -> dict[str, int]:
        return dict(zip(("start", "length", "period"), run))

    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = [collapse(text or b"") for text in part.column("text").cast(pa.large_binary()).to_pylist()]
            best = [min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None) for runs, _ in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([[named(run) for run in runs] for runs, _ in found], pa.list_(run_type)),
                 pa.array([run and named(run) for run in best], run_type),
                 pa.array([text for _, text in found], pa.binary()).cast(pa.string())],
                ["id", "runs", "strongest", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    one = RUNS[len("array<"):-1]
    return (rows.mapInArrow(find, f"id {kind}, runs {RUNS}, strongest {one}, collapsed string")
            .withColumnRenamed("id", id_col))


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs, id_col=id_col, text_col=text_col)
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
