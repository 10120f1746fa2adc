"""The listening star schema: four dimensions and one fact table.

``plays`` are activity rows whose page is exactly ``NextSong``. The fact table
joins every play to every catalog row with the same title, artist name and
duration; the dimensions keep one deterministic row per key. Everything here
is lazy: :func:`build_star` returns five DataFrames and nothing runs until
they are written or collected.

Each ``*_at(spark, root)`` function reads the lake tables under ``root`` and
returns the same DataFrame as the pure function next to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.keys import composite_key
from tunelake.functions.time import calendar_parts, utc_time_text
from tunelake.operators.dedup import dedup_by_key, desc_nulls_last
from tunelake.operators.filters import filter_events, project_rename
from tunelake.operators.join import lookup_join
from tunelake.schemas import (
    ARTISTS_MAPPING,
    PLAY_PAGE,
    SONGPLAYS_COLUMNS,
    SONGS_MAPPING,
    TIME_COLUMNS,
    USERS_MAPPING,
)
from tunelake.sources.tables import listen_events, song_catalog

# Join keys of a play against the catalog: (activity column, catalog column).
PLAY_CATALOG_KEYS = [("song", "title"), ("artist", "artist_name"), ("length", "duration")]


def plays(activity: DataFrame) -> DataFrame:
    """Activity rows that are song plays (page exactly 'NextSong')."""
    return filter_events(activity, "page", PLAY_PAGE)


def dim_artists(catalog: DataFrame) -> DataFrame:
    """One row per artist_id; null is a key. Keeps the row smallest by name,
    location, latitude, longitude (nulls last), values unchanged."""
    artists = project_rename(catalog, ARTISTS_MAPPING)
    return dedup_by_key(artists, ["artist_id"])


def dim_songs(catalog: DataFrame) -> DataFrame:
    """One row per song_id; null is a key. Keeps the row smallest by title,
    year, duration, artist_id (nulls last). A year of 0 stays 0."""
    songs = project_rename(catalog, SONGS_MAPPING)
    return dedup_by_key(songs, ["song_id"])


def dim_users(play_rows: DataFrame) -> DataFrame:
    """One row per userId among plays ('' and null are keys), with the profile
    and level of the latest play; ties by the other columns ascending."""
    users = play_rows.select(*USERS_MAPPING.keys(), "ts")
    latest = dedup_by_key(users, ["userId"], order_by=desc_nulls_last("ts"))
    return project_rename(latest, USERS_MAPPING)


def time_rows(ms_col: str, df: DataFrame, hour_from_date: bool = False) -> DataFrame:
    """start_time and calendar parts for each row's epoch-millisecond column."""
    parts = calendar_parts(ms_col, hour_from_date=hour_from_date)
    return df.select(utc_time_text(ms_col).alias("start_time"), *[v.alias(k) for k, v in parts.items()])


def dim_time(play_rows: DataFrame, hour_from_date: bool = False) -> DataFrame:
    """One row per distinct play instant with its UTC calendar parts.

    Distinct start times are distinct ``ts`` values, so the shuffle carries one
    long per row and the text and parts are derived after it.
    """
    instants = play_rows.select("ts").distinct()
    return time_rows("ts", instants, hour_from_date=hour_from_date).select(*TIME_COLUMNS)


def dim_time_legacy_hour(play_rows: DataFrame) -> DataFrame:
    """dim_time with the legacy hour taken from the date (0 for every instant)."""
    return dim_time(play_rows, hour_from_date=True)


def songplay_rows(play_rows: DataFrame, catalog: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Plays joined to matching catalog rows, keeping the columns the fact needs and those of ``keep``."""
    events = play_rows.select(
        "level", "location", "userAgent", "sessionId", "itemInSession", "userId",
        "ts", "song", "artist", "length", *keep,
    )
    songs = catalog.select("title", "artist_name", "duration", "song_id", "artist_id")
    return lookup_join(events, songs, PLAY_CATALOG_KEYS)


def fact_songplays(play_rows: DataFrame, catalog: DataFrame, sep: str = "", keep: Sequence[str] = ()) -> DataFrame:
    """One row per play and matching raw catalog row, with further columns of the play in ``keep``.

    songplay_id concatenates userId, sessionId and itemInSession (no separator
    by default, so ids can collide; any null part gives null). level and
    location come from the play; year and month are the play's UTC ones.
    """
    joined = songplay_rows(play_rows, catalog, keep)
    parts = calendar_parts("ts")
    return joined.select(
        composite_key(["userId", "sessionId", "itemInSession"], sep=sep).alias("songplay_id"),
        F.col("level"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
        F.col("sessionId").alias("session_id"),
        F.col("userId").alias("user_id"),
        F.col("song_id"),
        F.col("artist_id"),
        utc_time_text("ts").alias("start_time"),
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        *keep,
    ).select(*SONGPLAYS_COLUMNS, *keep)


def songplay_ids_with_separator(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact keys built with '-' between parts, so distinct triples never collide."""
    joined = songplay_rows(play_rows, catalog)
    return joined.select(
        composite_key(["userId", "sessionId", "itemInSession"], sep="-").alias("songplay_id"),
        F.col("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
    )


def build_star(activity: DataFrame, catalog: DataFrame, hour_from_date: bool = False) -> dict[str, DataFrame]:
    """All five tables, lazily, from the raw activity log and catalog."""
    play_rows = plays(activity)
    return {
        "artists": dim_artists(catalog),
        "songs": dim_songs(catalog),
        "users": dim_users(play_rows),
        "time": dim_time(play_rows, hour_from_date=hour_from_date),
        "songplays": fact_songplays(play_rows, catalog),
    }


def dim_artists_at(spark: SparkSession, root: str) -> DataFrame:
    """dim_artists over the lake's song_catalog."""
    return dim_artists(song_catalog(spark, root))


def dim_songs_at(spark: SparkSession, root: str) -> DataFrame:
    """dim_songs over the lake's song_catalog."""
    return dim_songs(song_catalog(spark, root))


def dim_users_at(spark: SparkSession, root: str) -> DataFrame:
    """dim_users over the lake's listen_events."""
    return dim_users(plays(listen_events(spark, root)))


def dim_time_at(spark: SparkSession, root: str) -> DataFrame:
    """dim_time over the lake's listen_events."""
    return dim_time(plays(listen_events(spark, root)))


def dim_time_legacy_hour_at(spark: SparkSession, root: str) -> DataFrame:
    """dim_time in legacy-hour mode over the lake's listen_events."""
    return dim_time_legacy_hour(plays(listen_events(spark, root)))


def fact_songplays_at(spark: SparkSession, root: str) -> DataFrame:
    """fact_songplays over the lake's listen_events and song_catalog."""
    return fact_songplays(plays(listen_events(spark, root)), song_catalog(spark, root))


def songplay_ids_with_separator_at(spark: SparkSession, root: str) -> DataFrame:
    """Separator-built fact keys over the lake's listen_events and song_catalog."""
    return songplay_ids_with_separator(plays(listen_events(spark, root)), song_catalog(spark, root))


# DuckDB SQL stating each star table, over views named like the lake tables; tests compare the queries with it.

_TIME_PARTS_SQL = """
    strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S.%g') AS start_time,
    CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour,
    CAST(day(epoch_ms(ts)) AS INTEGER) AS day,
    CAST(weekofyear(epoch_ms(ts)) AS INTEGER) AS week,
    CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
    CAST(year(epoch_ms(ts)) AS INTEGER) AS year,
    CAST(dayofweek(epoch_ms(ts)) + 1 AS INTEGER) AS weekday"""

DIM_ARTISTS_SQL = """
SELECT artist_id, name, location, latitude, longitude FROM (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude,
         row_number() OVER (PARTITION BY artist_id ORDER BY
           artist_name ASC NULLS LAST, artist_location ASC NULLS LAST,
           artist_latitude ASC NULLS LAST, artist_longitude ASC NULLS LAST) AS rn
  FROM song_catalog)
WHERE rn = 1
"""

DIM_SONGS_SQL = """
SELECT song_id, title, year, duration, artist_id FROM (
  SELECT song_id, title, year, duration, artist_id,
         row_number() OVER (PARTITION BY song_id ORDER BY
           title ASC NULLS LAST, year ASC NULLS LAST,
           duration ASC NULLS LAST, artist_id ASC NULLS LAST) AS rn
  FROM song_catalog)
WHERE rn = 1
"""

DIM_USERS_SQL = """
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST,
           firstName ASC NULLS LAST, lastName ASC NULLS LAST,
           gender ASC NULLS LAST, level ASC NULLS LAST) AS rn
  FROM listen_events WHERE page = 'NextSong')
WHERE rn = 1
"""

DIM_TIME_SQL = f"""
SELECT DISTINCT {_TIME_PARTS_SQL}
FROM listen_events WHERE page = 'NextSong'
"""

DIM_TIME_LEGACY_HOUR_SQL = f"""
SELECT start_time, CASE WHEN start_time IS NULL THEN NULL ELSE 0 END::INTEGER AS hour,
       day, week, month, year, weekday
FROM (SELECT DISTINCT {_TIME_PARTS_SQL} FROM listen_events WHERE page = 'NextSong')
"""

FACT_SONGPLAYS_SQL = """
SELECT p.userId || CAST(p.sessionId AS VARCHAR) || CAST(p.itemInSession AS VARCHAR) AS songplay_id,
       p.level, p.location, p.userAgent AS user_agent, p.sessionId AS session_id,
       p.userId AS user_id, c.song_id, c.artist_id,
       strftime(epoch_ms(p.ts), '%Y-%m-%d %H:%M:%S.%g') AS start_time,
       CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year,
       CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month
FROM listen_events p
JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
WHERE p.page = 'NextSong'
"""

SONGPLAY_IDS_WITH_SEPARATOR_SQL = """
SELECT p.userId || '-' || CAST(p.sessionId AS VARCHAR) || '-' || CAST(p.itemInSession AS VARCHAR) AS songplay_id,
       p.userId AS user_id, p.sessionId AS session_id, p.itemInSession AS item_in_session
FROM listen_events p
JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
WHERE p.page = 'NextSong'
"""
