"""Line-first cleaning of texts, in DataFrame operations only.

Every line of a text is judged by itself: by its punctuation, by signs of navigation and
by phrases that belong to a page and not to its text.  Lines that fail are removed.  A
document is then rejected if it lost too many of its words, if it is short, or if most of
its words stand in phrases that it repeats.

All measures of a text are arrays inside its own row, so nothing is shuffled and a source
with most of the documents is no harder than many small ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
# A mark that ends a sentence or a clause, with closing quotes and brackets after it.
SENTENCE_END = r"""[.!?:;,…。！？、؟।]["'’”»)\]]*[\x20\x09-\x0D]*$"""
# Signs that stand alone between the items of a menu, a trail of links or a table.
SEPARATOR = r"[|•·»›>/](?<=(?:^|[\x20\x09-\x0D]).)(?![^\x20\x09-\x0D])"
# Phrases of page furniture and notices, in lower case.
FURNITURE = ["all rights reserved", "click here", "cookie policy", "enable javascript", "lorem ipsum", "privacy policy",
             "read more", "sign up", "subscribe to", "terms of service", "terms of use", "use of cookies", "uses cookies"]


def judged_lines(lines: str, short: int = 30, notice: int = 25) -> Column:
    """``(line, words, fault)`` of each line: the fault is why the line is removed, or null.

    Faults are 'shouting' (no lower-case letter), 'symbols', 'navigation', 'boilerplate' and
    'unfinished'.  A line without words has none.  Page furniture counts only in lines of
    fewer than ``notice`` words, and a missing mark at the end only in lines of fewer than
    ``short`` characters, such as headings and menu items, since some scripts use no such marks.
    """
    def measure(line: Column) -> Column:
        return F.struct(line.alias("line"), F.regexp_count(line, F.lit(WORD)).alias("words"), F.lower(line).alias("lower"))

    def judge(measured: Column) -> Column:
        line, words, lower = measured["line"], measured["words"], measured["lower"]
        furniture = reduce(lambda found, phrase: found | lower.contains(phrase), FURNITURE, F.lit(False))
        fault = (F.when(words == 0, F.lit(None).cast("string"))
                 .when((words > 1) & (lower != line) & ~line.rlike(r"\p{Ll}"), "shouting")
                 .when(3 * F.regexp_count(line, F.lit(SYMBOL)) > words, "symbols")
                 .when(F.regexp_count(line, F.lit(SEPARATOR)) >= 3, "navigation")
                 .when((words < notice) & furniture, "boilerplate")
                 .when((F.length(line) < short) & ~line.rlike(SENTENCE_END), "unfinished"))
        return F.struct(line.alias("line"), words.alias("words"), fault.alias("fault"))

    return F.transform(F.transform(lines, measure), judge)


def _repeated_words(phrases: Column, width: int) -> Column:
    """Words inside repeated phrases, from ``(phrase, place)`` pairs in sorted order: equal phrases are neighbours."""
    def again(pair: Column, at: Column) -> Column:
        return (pair["phrase"] == F.get(phrases, at - 1)["phrase"]) | (pair["phrase"] == F.get(phrases, at + 1)["phrase"])

    places = F.transform(F.filter(phrases, again), lambda pair: pair["place"])
    covered = F.flatten(F.transform(places, lambda place: F.array(*(place + i for i in range(width)))))
    return F.size(F.array_distinct(covered))


def clean_lines(docs: DataFrame, min_words: int = 50, most_repeated: float = 0.5, most_lost: float = 0.3,
                phrase: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its cleaned text, its measures and whether it is worth keeping.

    Columns: ``id_col``; ``clean_text``, the text without its failed lines; ``faults``, the
    reason for each line or null; ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_lost_words`` of the whole text; ``base_failed``, true for fewer than
    ``min_words`` words or more than the share ``most_repeated`` of words in phrases of
    ``phrase`` words that occur at least twice; ``kept``, true if it did not fail and lost at
    most the share ``most_lost`` of its words with its lines.

    A null text counts as empty and is never kept.  Repeated rows, repeated ids and null ids
    give a row each; other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.select("id", "text", F.array_remove(F.split("text", SPACES), "").alias("words"),
                       F.split("text", "\n").alias("lines"))
    starts = F.slice("words", F.lit(1), F.greatest(F.size("words") - phrase + 1, F.lit(0)))

    def phrase_at(word: Column, at: Column) -> Column:
        return F.struct(F.concat_ws(" ", word, *(F.get("words", at + i) for i in range(1, phrase))).alias("phrase"),
                        at.alias("place"))

    rows = rows.select("*", F.sort_array(F.transform(starts, phrase_at)).alias("phrases"),
                       F.filter("lines", lambda line: line.rlike(WORD)).alias("worded"),
                       judged_lines("lines").alias("judged"))
    left = F.filter("judged", lambda line: line["fault"].isNull())
    lost = F.filter("judged", lambda line: line["fault"].isNotNull())
    rows = rows.select(
        "id", F.array_join(F.transform(left, lambda line: line["line"]), "\n").alias("clean_text"),
        F.transform("judged", lambda line: line["fault"]).alias("faults"), F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("phrases"), phrase).cast("long").alias("n_repeat_words"),
        F.aggregate(lost, F.lit(0), lambda total, line: total + line["words"]).cast("long").alias("n_lost_words"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return rows.select(
        F.col("id").alias(id_col), "clean_text", "faults", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "n_lost_words", failed.alias("base_failed"),
        (~failed & (F.col("n_lost_words") <= most_lost * F.col("n_words"))).alias("kept"))


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept after line-first cleaning."""
    return clean_lines(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_words")
