"""Landed text is parsed once per row, however many filters and columns use the result."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunelake.plans.incremental import incoming_activity
from tunelake.schemas import ACTIVITY_SCHEMA
from tunelake.sources.quarantine import classify_log_lines
from tunelake.sources.tables import landing_log_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_filters_do_not_repeat_the_parse(spark, sf0001):
    lines = landing_log_lines(spark, sf0001)
    plays = incoming_activity(lines).where((F.col("page") == "NextSong") & F.col("ts").isNotNull() & (F.col("userId") != ""))
    assert _plan(plays).count("from_json") == 1
    rejects = classify_log_lines(lines, ACTIVITY_SCHEMA).where("reason is not null")
    assert _plan(rejects).lower().count("parse_json") == _plan(classify_log_lines(lines, ACTIVITY_SCHEMA)).lower().count("parse_json") <= 4


def test_parsed_rows_may_be_null(spark):
    lines = spark.createDataFrame([("a", "{"), ("b", '{"ts": 1}'), ("c", " ")], "path string, text string")
    assert sorted((r.path, r.ts) for r in incoming_activity(lines).collect()) == [("a", None), ("b", 1)]
