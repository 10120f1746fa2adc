"""Clean texts line by line, then reject documents that lose too much.

Everything runs as DataFrame operations on one row per document, without a
shuffle. A line that holds a word is removed when it reads like

* navigation: many separators such as ``|`` or ``»`` between few words,
* noise: runs of marks such as ``!!`` or ``***`` after many of its words,
* boilerplate: it holds a stock phrase of licences, cookie notices and menus, or
* text without punctuation: long, yet not ending like a sentence or a list entry.

A document is rejected when the removed lines held more than a given share of
its characters, or when plain counts rule it out: too few words, or too many
words in repeated passages. A passage counts as repeated when its window of
eight words occurs again anywhere in the text.

Words are runs between characters of ``[\\x20\\x09-\\x0D]``. A missing or empty
text has no words and is rejected. Each row is judged by itself, so repeated
rows get equal results; columns other than the id and the text are not read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.sources.tables import read_table

SPACES = " \t\n\x0b\x0c\r"
#: Stock phrases in lower case.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "click here",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "sign up for our newsletter",
    "skip to content",
    "terms of service",
    "terms of use",
)
_GAPS = "[ \\t-\\r]+"
_SYMBOL = "[#*$%&|<>]"
_SEPARATOR = "[|»›•·>]"
_NOISE = "[!?*#$%&~=_^][!?*#$%&~=_^]+"
_SENTENCE_END = "[.!?:;,…。！？：；]['\")\\]»”’]*$"


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def split_words(text: Column) -> Column:
    """The words of a text that is not null."""
    return F.filter(F.split(text, _GAPS), lambda word: word != "")


def count_matches(text: Column, pattern: str) -> Column:
    """How often a pattern occurs in a text."""
    return (F.size(F.split(text, pattern, -1)) - 1).cast("long")


def repeated_words(words: Column, window: int = 8) -> Column:
    """The number of words inside windows of ``window`` words that occur twice or more, the first included."""

    def covered(starts: Column) -> Column:
        none = F.struct(F.lit(-window).alias("last"), F.lit(0).cast("long").alias("n"))
        step = lambda seen, at: F.struct(at.alias("last"), (seen["n"] + F.least(F.lit(window), at - seen["last"])).alias("n"))
        return F.aggregate(starts, none, step, lambda seen: seen["n"])

    def repeated_starts(ordered: Column) -> Column:
        again = lambda x, i: (
            x["h"].eqNullSafe(F.get(ordered, i - 1)["h"]) | x["h"].eqNullSafe(F.get(ordered, i + 1)["h"])
        )
        return F.sort_array(F.transform(F.filter(ordered, again), lambda x: x["at"]))

    def among(hashes: Column) -> Column:
        windows = F.slice(hashes, 1, F.greatest(F.size(hashes) - window + 1, F.lit(0)))
        ordered = lambda found: F.sort_array(F.transform(found, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        return _bind(windows, lambda found: F.when(
            F.size(F.array_distinct(found)) < F.size(found), covered(_bind(ordered(found), repeated_starts))
        ).otherwise(F.lit(0).cast("long")))

    hashes, width = F.transform(words, lambda word: F.xxhash64(word)), 1
    while width < window:  # two shorter windows, which may overlap, make a longer one
        step = min(width, window - width)
        hashes, width = _bind(hashes, _joined(step)), width + step
    return _bind(hashes, among)


def _joined(step: int) -> Callable[[Column], Column]:
    return lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def line_fault(line: Column, boilerplate: tuple[str, ...] = BOILERPLATE, long_line: int = 12) -> Column:
    """Why a line is removed: navigation, noise, boilerplate or punctuation; null if it stays."""

    def judge(bare: Column, lower: Column, n_words: Column) -> Column:
        phrase = F.lit(False)
        for stock in boilerplate:
            phrase = phrase | F.contains(lower, F.lit(stock))
        return (
            F.when(bare == "", None)
            .when(_bind(count_matches(bare, _SEPARATOR), lambda n: (n >= 3) & (4 * n >= n_words)), "navigation")
            .when(4 * count_matches(bare, _NOISE) >= n_words, "noise")
            .when(phrase, "boilerplate")
            .when((n_words >= long_line) & ~F.rlike(F.right(bare, F.lit(8)), F.lit(_SENTENCE_END)), "punctuation")
        )

    return _bind(F.btrim(line, F.lit(SPACES)), lambda bare: _bind(
        F.struct(F.lower(bare).alias("lower"), F.size(F.split(bare, _GAPS)).alias("n")), lambda x: judge(bare, x["lower"], x["n"])
    ))


def judge_documents(
    docs: DataFrame, least_words: int = 20, most_repeated_percent: int = 30, most_lost: float = 0.5,
    boilerplate: tuple[str, ...] = BOILERPLATE,
) -> DataFrame:
    """Word statistics, the cleaned text and a verdict for every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, word_chars (characters in words), n_symbols
    (characters of ``#*$%&|<>``), n_dup_lines (lines with a word that equal an
    earlier line), n_repeat_words, base_failed (the counts alone rule it out),
    faults (per line the reason for its removal, or null), clean_text (the lines
    that stay, joined), lost_share (of all characters in lines) and kept.
    """
    body = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = body.select("doc_id", "text", split_words(F.col("text")).alias("words"), F.split("text", "\n", -1).alias("lines"))
    with_words = F.filter("lines", lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = parts.select(
        "doc_id", "text", "lines",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_matches(F.col("text"), _SYMBOL).alias("n_symbols"),
        _bind(with_words, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.transform("lines", lambda line: line_fault(line, boilerplate)).alias("faults"),
    )
    stays = F.filter("lines", lambda _, i: F.get(F.col("faults"), i).isNull())
    cleaned = counted.withColumn("clean_text", F.when(F.exists("faults", lambda f: f.isNotNull()), F.array_join(stays, "\n")).otherwise(F.col("text")))
    length = F.greatest(F.char_length("text"), F.lit(1))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    judged = cleaned.withColumn("base_failed", failed).withColumn("lost_share", 1 - F.char_length("clean_text") / length)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "faults", "clean_text",
        "lost_share", (~F.col("base_failed") & (F.col("lost_share") <= most_lost)).alias("kept"),
    )


def document_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document of the corpus."""
    judged = judge_documents(read_table(spark, root, "documents"))
    return judged.drop("faults", "clean_text")
