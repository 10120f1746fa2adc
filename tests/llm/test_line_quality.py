"""Line cleaning: counts against plain Python, verdicts on made-up lines."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.texts import SCHEMA, corpus
from tunelake.llm.line_quality import document_verdicts, judge_documents, line_fault, repeated_words
from tunelake.sources.tables import read_table

_PROSE = "The river rose in the night, and by morning the lower road was under water."


def plain_counts(text: str | None, window: int = 8) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(window)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed
    )


def _counts(row) -> tuple:
    return row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed


def test_counts_of_odd_texts(spark):
    again = " ".join(f"w{i}" for i in range(12))
    texts = ["a " * 9, again + " " + again, f"{again}\n{again}\n x\n{again} ", "|#|\x0b<é😀>\t\t", "\x85 \xa0 a\x1fb", "\n\n \n"]
    rows = corpus() + [(100 + i, t, None, None, 0, None) for i, t in enumerate(texts)]
    got = judge_documents(spark.createDataFrame(rows, SCHEMA).withColumn("words", F.lit("another column"))).collect()
    assert Counter((r.doc_id, *_counts(r)) for r in got) == Counter((r[0], *plain_counts(r[1])) for r in rows)
    assert not any(r.kept for r in got if r.base_failed)


def test_counts_of_tables(spark, odd):
    texts = {r.doc_id: r.text for r in read_table(spark, odd, "documents").collect()}
    got = document_verdicts(spark, odd).collect()
    assert len(got) == len(texts)
    for row in got:
        assert _counts(row) == plain_counts(texts[row.doc_id])


def test_windows_of_other_sizes(spark):
    text = "a b c a b c d a b x y z a"
    frame = spark.createDataFrame([(text.split(),)], "words array<string>")
    for window in (1, 2, 3, 5):
        got = frame.select(repeated_words(F.col("words"), window)).first()[0]
        assert got == plain_counts(text, window)[4]


def test_faults_of_lines(spark):
    # Made-up lines of the kinds that pages carry around their text.
    lines = {
        _PROSE: None, "": None, " \t": None, "Chapter one": None, "“It was,” she said, “quite late when the last of them finally went home.”": None,
        "Home | News | Sport | Contact": "navigation", "BUY!! NOW!! today": "noise", "© 2020. All rights reserved.": "boilerplate",
        "one two three four five six seven eight nine ten eleven twelve": "punctuation",
    }
    frame = spark.createDataFrame([(line,) for line in lines], "line string").select("line", line_fault(F.col("line")).alias("fault"))
    assert {r.line: r.fault for r in frame.collect()} == lines


def test_documents_losing_too_much_are_rejected(spark):
    menu = "Home | News | Sport | Contact | Shop"
    other = "Nobody had expected the bridge to hold, but it did, and the carts went over one by one."
    docs = [(1, f"{menu}\n{_PROSE}\n{other}"), (2, "\n".join([f"Page {i} | Part {i} | Next | {i}" for i in range(9)] + [_PROSE])), (3, _PROSE + " " + other)]
    got = {r.doc_id: r for r in judge_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[1].kept and got[1].clean_text == f"{_PROSE}\n{other}" and got[1].faults == ["navigation", None, None]
    assert not got[2].kept and not got[2].base_failed
    assert got[3].kept and got[3].lost_share == 0


def test_verdicts_agree_with_labels(spark, sf001):
    judged = document_verdicts(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.9 and kept[0] < 0.1


def test_no_documents(spark):
    assert judge_documents(spark.createDataFrame([], SCHEMA)).collect() == []
