"""Dashboard metrics computed with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.time import utc_date
from tunelake.operators.filters import has_text
from tunelake.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from tunelake.plans.star import plays
from tunelake.sources.tables import listen_events


def approx_daily_listeners(activity: DataFrame) -> DataFrame:
    """Estimated distinct listeners per UTC date (within 3%)."""
    rows = plays(activity).where(F.col("ts").isNotNull() & has_text("userId"))
    dated = rows.select(utc_date("ts").alias("event_date"), "userId")
    return approx_distinct(dated, ["event_date"], "userId", "listeners_est")


def approx_distinct_listeners_per_artist(activity: DataFrame) -> DataFrame:
    """Estimated distinct listeners per artist name (within 5%)."""
    rows = plays(activity).where(F.col("artist").isNotNull() & has_text("userId"))
    return approx_distinct(rows, ["artist"], "userId", "listeners_est")


def approx_heavy_hitter_songs(activity: DataFrame, min_share: float = 0.001) -> DataFrame:
    """(song, artist) pairs taking at least ``min_share`` of plays, with counts."""
    rows = plays(activity).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    return heavy_hitters(rows.select("song", "artist"), ["song", "artist"], min_share, "plays_est")


def approx_session_length_quantiles(activity: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of plays per session, by session level
    ('paid' if any play of the session is paid)."""
    rows = plays(activity).where(has_text("userId") & F.col("sessionId").isNotNull())
    sessions = rows.groupBy("userId", "sessionId").agg(
        F.count("*").alias("plays"),
        F.max(F.when(F.col("level") == "paid", 1).otherwise(0)).alias("paid"),
    ).select(F.when(F.col("paid") == 1, "paid").otherwise("free").alias("level"), "plays")
    out = approx_quantiles(sessions, ["level"], "plays", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return out.select("level", F.col("_n").alias("sessions"), "p50", "p90", "p99")


def approx_daily_listeners_at(spark: SparkSession, root: str) -> DataFrame:
    """approx_daily_listeners over the lake's listen_events."""
    return approx_daily_listeners(listen_events(spark, root))


def approx_distinct_listeners_per_artist_at(spark: SparkSession, root: str) -> DataFrame:
    """approx_distinct_listeners_per_artist over the lake's listen_events."""
    return approx_distinct_listeners_per_artist(listen_events(spark, root))


def approx_heavy_hitter_songs_at(spark: SparkSession, root: str) -> DataFrame:
    """approx_heavy_hitter_songs over the lake's listen_events."""
    return approx_heavy_hitter_songs(listen_events(spark, root))


def approx_session_length_quantiles_at(spark: SparkSession, root: str) -> DataFrame:
    """approx_session_length_quantiles over the lake's listen_events."""
    return approx_session_length_quantiles(listen_events(spark, root))


# Exact DuckDB SQL the estimates are checked against in tests (not an oracle
# for equality: estimates may differ within the stated tolerance).

EXACT_DAILY_LISTENERS_SQL = """
SELECT CAST(epoch_ms(ts) AS DATE) AS event_date, count(DISTINCT userId) AS listeners
FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> '' GROUP BY 1
"""

EXACT_LISTENERS_PER_ARTIST_SQL = """
SELECT artist, count(DISTINCT userId) AS listeners
FROM listen_events WHERE page = 'NextSong' AND artist IS NOT NULL AND userId <> '' GROUP BY 1
"""

EXACT_SONG_PLAYS_SQL = """
SELECT song, artist, count(*) AS plays, sum(count(*)) OVER () AS total
FROM listen_events WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2
"""

EXACT_SESSION_PLAYS_SQL = """
SELECT CASE WHEN bool_or(level = 'paid') THEN 'paid' ELSE 'free' END AS level, count(*) AS plays
FROM listen_events WHERE page = 'NextSong' AND userId <> '' AND sessionId IS NOT NULL
GROUP BY userId, sessionId
"""
