"""Personal data against the plain patterns.  All addresses and numbers here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from genoframe.llm.personal_data import KINDS, document_personal_data, find, labelled_candidates, luhn, redact, strict_spans, trained_detector


def plain(text):
    """The definition of the strict spans, by direct pattern search."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)]
    return [(k, *m.span()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m.group())]


def test_strict_spans_match_the_patterns():
    rng = random.Random(8)
    alphabet = "ab1234567890..@@+- ()_é" + "0" * 4
    for _ in range(30000):
        text = "".join(rng.choices(alphabet, k=rng.randint(0, 40)))
        assert strict_spans(text) == plain(text), text
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    strict_spans("a" * 300_000 + "1" * 300_000 + "." * 300_000)     # stays fast on long runs


def test_learned_spans_and_redaction(spark):
    rng = random.Random(2)
    def number():
        body = "4" + "".join(rng.choices("0123456789", k=14))
        return next(body + d for d in "0123456789" if luhn(body + d))
    phone = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(0, 9999):04d}"
    rows = [(i, f"words {phone()} more {number()} and x.{i}@mail.example.com from 10.2.3.{i % 250} id=\"{rng.randint(10**15, 10**16)}a\"")
            for i in range(400)]
    rows += [(1000, f"call {phone()} {number()} now"), (1001, None), (1002, ""), (1003, "no data"), (None, "me@b.cd")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, spans int")
    detector = trained_detector()
    found = {r["doc_id"]: r for r in find(docs, detector).collect()}
    assert len(found[7]["strict"]) == 4 and found[7]["spans"] == found[7]["strict"]
    assert found[1000]["strict"] == [] and [s["kind"] for s in found[1000]["spans"]] == ["card", "phone"]
    assert found[1001]["spans"] == found[1002]["spans"] == found[1003]["spans"] == []
    clean = {r["doc_id"]: r["text"] for r in redact(docs, detector).collect()}
    assert clean[1000] == "call [PHONE] [CARD] now" and clean[1001] is None and clean[None] == "[EMAIL]"
    empty = docs.limit(0)
    assert find(empty, detector).collect() == []


def test_other_ways_of_writing(spark):
    """They are found however many of them the texts hold, and similar text is left alone."""
    rng = random.Random(5)
    phone = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(0, 9999):04d}"
    rows = [f"words +1 {phone()} and x.{i}@mail.example.com from 10.2.3.{i % 250} on" for i in range(300)]
    rows += [f"words {phone()} and jane.{i} [at] example [dot] com on" for i in range(600)]
    cases = {"call (415) 555-0132 now": "call [PHONE] now", "call 415-555-0132.": "call [PHONE].",
             "or 415.555.0132 or 1 415 555 0132, 4155550132": "or [PHONE] or [PHONE], [PHONE]",
             "to jane [at] example [dot] com, joe(at)example.org": "to [EMAIL], [EMAIL]",
             "at 1712345678 id=4155550132 ab4155550132cd 300.1.2.999": None, "sold 5 (at) 3.20 each": None,
             "no 4111111111111112 here": None}
    docs = spark.createDataFrame(list(enumerate([*rows, *cases])), "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in redact(docs, trained_detector()).collect()}
    for i, (text, want) in enumerate(cases.items(), len(rows)):
        assert clean[i] == (want or text)
    assert all(clean[i] == "words [PHONE] and [EMAIL] on" for i in range(300, 900))


def test_precision_and_recall_on_other_sentences():
    """On made-up sentences that neither the fit nor the thresholds have seen."""
    detector = trained_detector()
    rows, real = labelled_candidates(2000, 77)
    taken = detector.trees(rows) >= detector.thresholds[rows[:, 0].astype(int)]
    for kind in range(4):
        own = rows[:, 0] == kind
        assert real[own & taken].mean() > 0.97 and taken[own & real].mean() > 0.9, KINDS[kind]


def test_counts_and_digest_of_each_document(spark, tmp_path):
    texts = ["a@b.cd, then 10.0.0.1 and +1 (555) 010-0199", "card 4111 1111 1111 1111, x@y.org x@z.org", "", None, "none"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        want = plain(text or "")
        joined = ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in want)
        assert [found[i][f"n_{kind}"] for kind in KINDS] == [sum(k == n for k, *_ in want) for n in range(4)]
        assert found[i]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest() and found[i]["spans"] == joined
