"""Finding and redacting personal data: generous candidates, judged by boosted trees.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone numbers in
their usual form, and these are always reported.  They miss data that touches other
digits, such as a phone number followed by a card number, and data written in another
way, such as ``(415) 555-0132`` or ``jane [at] example [dot] com``.  So loose patterns
propose more spans, which may overlap, and boosted trees judge each by its format and by
the characters around it.

The trees learn from made-up sentences, in which it is known what is personal data and
what only looks like it.  So a text gets the same spans whatever other texts stand beside
it.  For each kind, the threshold is the lowest one of at least a half that reaches the
wanted precision on sentences kept out of the fit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import private_examples
from .boosting import BoostedTrees
from .texts import text_slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # number of the kind, start, end

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_STRICT = {1: re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), 2: re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
           3: re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")}
_LOOSE = {
    0: re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}(?:@| ?[\[(] ?at ?[\])] ?)[A-Za-z0-9-]{1,63}"
                  r"(?:(?:\.| ?[\[(] ?dot ?[\])] ?)[A-Za-z0-9-]{1,63})+"),
    1: re.compile(r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"),
    2: re.compile(r"(?<![0-9])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?:\1[0-9]{1,3})?(?![0-9])"),
    3: re.compile(r"(?<![0-9])\+?(?:[0-9]{1,3}[\x20.-]?)?\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])"),
}


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether a number ends in the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _valid(kind: int, found: str) -> bool:
    if kind == 1:
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found.split(".") if part.strip("0"))
    digits = _digits(found)
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 8 <= len(digits) <= 15


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, by kind and start; per kind leftmost first and without overlaps."""
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and _LOCAL_PART.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append((0, start, last := domain.end()))
        elif start < at:
            last = max(last, start)
        at = text.find("@", max(at + 1, last))
    for kind, pattern in _STRICT.items():
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m.group())]
    return spans


def loose_spans(text: str) -> list[Span]:
    """Candidates of the loose patterns; they may overlap."""
    return [(kind, *m.span()) for kind, pattern in _LOOSE.items() for m in pattern.finditer(text)]


def describe(text: str, span: Span) -> list[float]:
    """Format and surroundings of a candidate."""
    kind, start, end = span
    found, before, after = text[start:end], text[max(0, start - 12):start], text[end:end + 12]
    digits = _digits(found)
    return [kind, len(found), len(digits), luhn(digits) if digits else 0, len(set(digits)), found.count("."), found.count("-"),
            found.count(" "), found.startswith("+"), "(" in found, "@" in found,
            max([int(p) for p in re.findall(r"[0-9]{1,4}", found)] or [0]),
            before[-1:].isalnum() or before[-1:] in ("_", "=", "#", "/"), after[:1].isalnum() or after[:1] == "_",
            before[-1:].isdigit() or before[-2:-1].isdigit(), after[:2].strip()[:1].isdigit(), found[-2:].isalpha(),
            all(int(p) < 256 for p in re.findall(r"[0-9]{1,4}", found)),
            int(digits[-10:-9] or 0), int(digits[-7:-6] or 0), int(digits[:1] or 0)]


class Detector:
    """Strict spans plus the loose candidates that the trees accept."""

    def __init__(self, trees: BoostedTrees, thresholds: np.ndarray):
        self.trees, self.thresholds = trees, thresholds

    def __call__(self, text: str) -> tuple[list[Span], list[Span]]:
        """``(strict, all)`` spans of a text, by kind and start."""
        strict = strict_spans(text)
        extra = [span for span in loose_spans(text) if not any(a < span[2] and span[1] < b for _, a, b in strict)]
        if not extra:
            return strict, strict
        score = self.trees(np.array([describe(text, span) for span in extra], float))
        kept = list(strict)
        for i in np.argsort(-score, kind="stable"):
            kind, start, end = extra[i]
            if score[i] >= self.thresholds[kind] and not any(a < end and start < b for _, a, b in kept):
                kept.append(extra[i])
        return strict, sorted(kept)


def labelled_candidates(number: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of all judged candidates of made-up sentences, and whether each is exactly some personal data."""
    rows, real = [], []
    for text, true in private_examples.sentences(number, seed):
        strict = strict_spans(text)
        for span in loose_spans(text):
            # Strict spans are learned from too: their forms occur next to what spoils the strict pattern.
            if span in strict or not any(a < span[2] and span[1] < b for _, a, b in strict):
                rows.append(describe(text, span))
                real.append(span in true)
    return np.array(rows, float), np.array(real)


@cache
def trained_detector(number: int = 4000, precision: float = 0.99, seed: int = 1) -> Detector:
    """A detector fitted on ``number`` made-up sentences and calibrated on half as many others.

    The same arguments always give the same detector.  A kind that never reaches the wanted
    precision gets no threshold, so only its strict spans count.
    """
    trees = BoostedTrees(rounds=40, depth=4).fit(*(x.astype(float) for x in labelled_candidates(number, seed)))
    rows, real = labelled_candidates(number // 2, seed + 1)
    score, thresholds = trees(rows), np.full(len(KINDS), np.inf)
    for kind in range(len(KINDS)):
        own = rows[:, 0] == kind
        ranked = np.argsort(-score[own], kind="stable")
        right = np.cumsum(real[own][ranked]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= precision)
        if len(good):
            below = score[own][ranked][good[-1] + 1:good[-1] + 2]      # the first candidate that must stay out
            thresholds[kind] = max([0.5, *np.nextafter(below, 1)])
    return Detector(trees, thresholds)


def _may_hold(text: str) -> bool:
    """Whether a text has any character that all patterns need."""
    return "@" in text or re.search(r"[0-9]|[\[(] ?at ?[\])]", text) is not None


def find(docs: DataFrame, detector: Detector, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, strict, spans)`` of every whole text: arrays of ``(kind, start, end)``.

    ``spans`` holds all reported spans, the strict ones included, in the order of ``KINDS``
    and then of start; positions count characters.  A null text has no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(detector)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = [shared.value(text) if text and _may_hold(text) else ([], []) for text in part.column("text").to_pylist()]
            named = ([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in own[i]] for own in found] for i in (0, 1))
            yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(x, spans) for x in named)], ["id", "strict", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = "array<struct<kind:string,start:int,end:int>>"
    return (rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, strict {kind}, spans {kind}")
            .withColumnRenamed("id", id_col))


def redact(docs: DataFrame, detector: Detector, text_col: str = "text") -> DataFrame:
    """The documents with every reported span replaced by its kind in brackets, such as ``[EMAIL]``."""
    shared = docs.sparkSession.sparkContext.broadcast(detector)

    @F.pandas_udf("string")
    def clean(texts):
        def one(text):
            if not text or not _may_hold(text):
                return text
            parts, last = [], 0
            for kind, start, end in sorted(shared.value(text)[1], key=lambda s: (s[1], -s[2])):
                if start >= last:           # a span that overlaps the one before it is covered by that one's mark
                    parts += [text[last:start], f"[{KINDS[kind].upper()}]"]
                last = max(last, end)
            return "".join([*parts, text[last:]])
        return texts.map(one)

    return docs.withColumn(text_col, clean(F.col(text_col).cast("string")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict spans, and all spans found."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find(docs, trained_detector())

    def joined(column: str):
        return F.concat_ws(",", F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str):
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("strict").cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))
