"""The whole job on a small made-up landing zone: layout, reruns and failures.

Every record here is made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tunelake.plans.incremental import  upsert_songs_table
from tunelake.schemas import ACTIVITY_SCHEMA, SONGS_SCHEMA
from tunelake.sources.versions import publish_version, read_version

JAN = 1735689600000  # 2025-01-01 00:00:00 UTC
FEB = 1738368000000  # 2025-02-01 00:00:00 UTC


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _event(user, ts, level, song="Tide", artist="Band", length=200.0, page="NextSong", item=0):
    return json.dumps({
        "userId": user, "ts": ts, "level": level, "song": song, "artist": artist, "length": length,
        "page": page, "sessionId": 1, "itemInSession": item, "firstName": "A", "lastName": "B",
        "gender": "F", "location": "Here", "userAgent": "agent",
    })


def _landing(root):
    _write(f"{root}/log_data/2025/01/2025-01-01-events.json", "\n".join([
        _event("1", JAN + 5, "free"), _event("2", JAN + 9, "paid", item=1), "not json",
        _event("3", JAN + 11, "free", page="Home"),
    ]) + "\n")
    _write(f"{root}/log_data/2025/02/2025-02-01-events.json", "\n".join([
        _event("1", FEB + 7, "paid"), _event("9", FEB + 8, "free", song="Unknown"),
    ]) + "\n")
    _write(f"{root}/song_data/A/B/C/one.json", json.dumps({
        "song_id": "S1", "title": "Tide", "year": 2001, "duration": 200.0,
        "artist_id": "AR1", "artist_name": "Band", "artist_location": "X",
    }, indent=2))
    _write(f"{root}/song_data/A/B/D/two.json", json.dumps({
        "song_id": "S2", "title": "Other", "year": 0, "duration": 10.0, "artist_id": "AR1",
        "artist_name": "Band",
    }))


def _files(root):
    return {os.path.join(folder, f) for folder, _, files in os.walk(root) for f in files if f.endswith(".parquet")}


def test_song_upsert_is_idempotent(spark, scratch_dir):
    path = f"{scratch_dir}/songs"
    base = spark.createDataFrame([("S1", "Old", 1999, 1.0, "AR1"), ("S2", "Keep", 0, 2.0, "AR2")], SONGS_SCHEMA)
    publish_version(base, path)
    updates = spark.createDataFrame(
        [("S1", "New", None, 1.5, "AR1", None, None, None, None), ("S3", "Added", 2020, 3.0, "AR3", None, None, None, None)],
        "song_id string, title string, year int, duration double, artist_id string, "
        "artist_name string, artist_location string, artist_latitude double, artist_longitude double",
    )
    once = sorted(tuple(r) for r in upsert_songs_table(spark, path, updates).collect())
    twice = sorted(tuple(r) for r in upsert_songs_table(spark, path, updates).collect())
    assert once == twice == [("S1", "New", None, 1.5, "AR1"), ("S2", "Keep", 0, 2.0, "AR2"), ("S3", "Added", 2020, 3.0, "AR3")]
    assert read_version(spark, path).columns == SONGS_SCHEMA.fieldNames()
    broken = updates.withColumn("title", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(PySparkException):
        upsert_songs_table(spark, path, broken)
    assert sorted(tuple(r) for r in read_version(spark, path).collect()) == once


def _activity(spark, *events):
    lines = spark.createDataFrame([(e,) for e in events], "line string")
    return lines.select(F.from_json("line", ACTIVITY_SCHEMA).alias("event")).select("event.*")
