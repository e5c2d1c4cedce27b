"""Line-first cleaning: measures equal a plain count, faulty lines go, clean documents stay."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from genoframe.llm.line_cleaning import clean_lines

WORD = re.compile("[^\x20\x09-\x0D]+")
GOOD = "\n".join(f"Thing{i} meets plan{i} near place{i} before dusk{i} falls{i}." for i in range(12))
# Made-up texts: odd white space, signs of several bytes, repeats, and one very long text.
TEXTS = [None, "", " \t\n\r\n ", "word", "a b c a b c", "a a a a", "\n\na b\na b\r\na b\nÿé ÿé ÿé\n", "a\x0bb\x0cc\x85d",
         "x " * 60, "👍🏽 #*$%&|<> 👍🏽", GOOD, GOOD + "\n" + GOOD, " ".join(f"w{i % 40009}" for i in range(120_000))]


def plain_measures(text: str | None) -> tuple:
    words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
    phrases = list(zip(words, words[1:], words[2:]))
    often = Counter(phrases)
    repeated = {i + k for i, phrase in enumerate(phrases) if often[phrase] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_measures_equal_a_plain_count(spark):
    rows = [(i, text, "clash", 0) for i, text in enumerate(TEXTS)] + [(10, GOOD, "clash", 0), (None, GOOD, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string, n_words int")
    found = clean_lines(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    want = [(i, *plain_measures(text)) for i, text, *_ in rows]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert clean_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("line, fault", [
    ("BUY NOW AND SAVE!", "shouting"), ("some### words*** with&&& signs$$$.", "symbols"),
    ("Home > News > Sport > Results of the season that has ended.", "navigation"),
    ("All rights reserved.", "boilerplate"), ("Latest posts", "unfinished"),
    ("He said: \"stop.\"", None), ("", None), ("这是一个很长的句子。", None)])
def test_each_fault_removes_its_line(spark, line, fault):
    docs = spark.createDataFrame([(1, f"{GOOD}\n{line}")], "doc_id long, text string")
    row = clean_lines(docs).first()
    assert row["faults"] == [None] * 12 + [fault]
    assert row["clean_text"] == (GOOD if fault else f"{GOOD}\n{line}")
    assert row["kept"] and row["n_lost_words"] == (len(line.split()) if fault else 0)


def test_a_document_that_loses_most_of_its_lines_is_rejected(spark):
    menu = "\n".join(f"Item {i} | Page {i} | Part {i} | Shop {i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"{GOOD}\n{menu}"), (2, GOOD)], "doc_id long, text string")
    found = {row["doc_id"]: (row["base_failed"], row["kept"]) for row in clean_lines(docs).collect()}
    assert found == {1: (False, False), 2: (False, True)}
