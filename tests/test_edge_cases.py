"""Hand-built rows for the rules that are easy to get wrong.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tunelake.functions.time import calendar_parts, utc_time_text
from tunelake.plans.star import dim_artists, dim_time, dim_users, fact_songplays, songplay_ids_with_separator
from tunelake.schemas import ACTIVITY_SCHEMA, CATALOG_SCHEMA
from tunelake.sources.jsonio import json_scan, json_scan_inferred, json_scan_multiline, json_sink

# (ts, start_time, hour, day, week, month, year, weekday), UTC
CALENDAR_CASES = [
    (0, "1970-01-01 00:00:00.000", 0, 1, 1, 1, 1970, 5),
    (5, "1970-01-01 00:00:00.005", 0, 1, 1, 1, 1970, 5),
    (-1, "1969-12-31 23:59:59.999", 23, 31, 1, 12, 1969, 4),
    (1609459200000, "2021-01-01 00:00:00.000", 0, 1, 53, 1, 2021, 6),
    (1704067207005, "2024-01-01 00:00:07.005", 0, 1, 1, 1, 2024, 2),
    (1704628800000, "2024-01-07 12:00:00.000", 12, 7, 1, 1, 2024, 1),
    (1709251199999, "2024-02-29 23:59:59.999", 23, 29, 9, 2, 2024, 5),
    (1735516800000, "2024-12-30 00:00:00.000", 0, 30, 1, 12, 2024, 2),
    (None, None, None, None, None, None, None, None),
]


def _activity(spark, rows):
    cols = [f.name for f in ACTIVITY_SCHEMA.fields]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, ACTIVITY_SCHEMA)


def _catalog(spark, rows):
    cols = [f.name for f in CATALOG_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], CATALOG_SCHEMA)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_calendar_parts_are_utc_whatever_the_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in CALENDAR_CASES], "ts bigint")
        parts = calendar_parts("ts")
        got = df.select("ts", utc_time_text("ts").alias("s"), *[v.alias(k) for k, v in parts.items()]).collect()
        assert sorted((tuple(r) for r in got), key=str) == sorted(CALENDAR_CASES, key=str)
        legacy = df.select(calendar_parts("ts", hour_from_date=True)["hour"].alias("h")).collect()
        assert sorted((r["h"] for r in legacy), key=str) == sorted([0] * 8 + [None], key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_songplay_ids_collide_without_separator_and_null_part_gives_null(spark):
    plays = _activity(spark, [
        dict(userId="1", sessionId=23, itemInSession=4, song="s", artist="a", length=1.0, page="NextSong", ts=0),
        dict(userId="12", sessionId=3, itemInSession=4, song="s", artist="a", length=1.0, page="NextSong", ts=0),
        dict(userId=None, sessionId=3, itemInSession=4, song="s", artist="a", length=1.0, page="NextSong", ts=0),
    ])
    catalog = _catalog(spark, [dict(song_id="S1", title="s", artist_name="a", duration=1.0, artist_id="A")])
    ids = sorted((r["songplay_id"] or "") for r in fact_songplays(plays, catalog).collect())
    assert ids == ["", "1234", "1234"]
    sep = sorted((r["songplay_id"] or "") for r in songplay_ids_with_separator(plays, catalog).collect())
    assert sep == ["", "1-23-4", "12-3-4"]


def test_user_keeps_latest_level_and_facts_keep_their_own(spark):
    rows = [
        dict(userId="7", firstName="F", level="free", ts=100, page="NextSong", song="s", artist="a", length=1.0),
        dict(userId="7", firstName="F", level="paid", ts=200, page="NextSong", song="s", artist="a", length=1.0),
        dict(userId="7", firstName="F", level="free", ts=None, page="NextSong", song="s", artist="a", length=1.0),
        dict(userId="8", firstName="G", level="free", ts=5, page="Home"),
    ]
    plays = _activity(spark, rows)
    users = dim_users(plays.where(F.col("page") == "NextSong")).collect()
    assert [(u["user_id"], u["level"]) for u in users] == [("7", "paid")]
    catalog = _catalog(spark, [dict(song_id="S", title="s", artist_name="a", duration=1.0)])
    levels = sorted(r["level"] for r in fact_songplays(plays.where(F.col("page") == "NextSong"), catalog).collect())
    assert levels == ["free", "free", "paid"]


def test_artist_keeps_smallest_row_with_nulls_last(spark):
    catalog = _catalog(spark, [
        dict(artist_id="AR1", artist_name="N", artist_location="B"),
        dict(artist_id="AR1", artist_name="N", artist_location=None),
        dict(artist_id="AR1", artist_name="N", artist_location="A", artist_latitude=1.0),
        dict(artist_id=None, artist_name="X"),
        dict(artist_id=None, artist_name="X"),
    ])
    rows = {r["artist_id"]: r for r in dim_artists(catalog).collect()}
    assert rows["AR1"]["location"] == "A" and rows["AR1"]["latitude"] == 1.0
    assert len(rows) == 2


def test_join_is_exact_and_duplicates_multiply(spark):
    plays = _activity(spark, [
        dict(userId="1", song="Song", artist="A", length=0.30000000000000004, page="NextSong", ts=1),
        dict(userId="1", song="song", artist="A", length=0.3, page="NextSong", ts=2),
        dict(userId="1", song=None, artist="A", length=0.3, page="NextSong", ts=3),
        dict(userId="1", song="Twice", artist="A", length=2.0, page="NextSong", ts=4),
    ])
    catalog = _catalog(spark, [
        dict(song_id="S1", title="Song", artist_name="A", duration=0.3),
        dict(song_id="S2", title="Twice", artist_name="A", duration=2.0),
        dict(song_id="S2", title="Twice", artist_name="A", duration=2.0),
        dict(song_id="S3", title=None, artist_name="A", duration=0.3),
    ])
    facts = fact_songplays(plays, catalog).collect()
    assert sorted(r["song_id"] for r in facts) == ["S2", "S2"]


def test_time_dimension_has_only_play_instants_and_a_null_row(spark):
    plays = _activity(spark, [
        dict(userId="1", ts=5, page="NextSong"),
        dict(userId="1", ts=5, page="NextSong"),
        dict(userId="1", ts=None, page="NextSong"),
        dict(userId="2", ts=9, page="Home"),
    ])
    rows = dim_time(plays.where(F.col("page") == "NextSong")).collect()
    assert sorted((r["start_time"] or "") for r in rows) == ["", "1970-01-01 00:00:00.005"]


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_permissive_reads_broken_mistyped_and_blank_lines(spark, scratch_dir):
    # Made-up log lines: one broken, one with text in an int field, one blank.
    _write(f"{scratch_dir}/log_data/2025/03/a.json",
           '{"userId": "1", "ts": 5}\nnot json\n{"userId": "2", "itemInSession": "x"}\n\n')
    df = json_scan(spark, f"{scratch_dir}/log_data/*/*/*.json", ACTIVITY_SCHEMA)
    rows = sorted(df.select("userId", "itemInSession", "ts").collect(), key=str)
    assert [tuple(r) for r in rows] == sorted([("1", None, 5), (None, None, None), ("2", None, None)], key=str)


def test_declared_schema_keeps_all_null_column_that_inference_loses(spark, scratch_dir):
    rows = spark.createDataFrame([("S1", None), ("S2", None)], "song_id string, artist_latitude double")
    json_sink(rows, f"{scratch_dir}/bronze")
    declared = json_scan(spark, f"{scratch_dir}/bronze", CATALOG_SCHEMA)
    assert "artist_latitude" in declared.columns
    assert "artist_latitude" not in json_scan_inferred(spark, f"{scratch_dir}/bronze").columns


def test_multiline_scan_reads_one_pretty_printed_object(spark, scratch_dir):
    _write(f"{scratch_dir}/song_data/A/B/C/x.json", '{\n  "song_id": "S1",\n  "year": 1999\n}\n')
    rows = json_scan_multiline(spark, f"{scratch_dir}/song_data/*/*/*/*.json", CATALOG_SCHEMA).collect()
    assert [(r["song_id"], r["year"]) for r in rows] == [("S1", 1999)]
