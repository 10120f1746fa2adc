"""Songplays for reporting: every play counts once and has at most one song.

The plain fact table repeats a play for each copy of its log line and of its
catalog row, and leaves out plays of songs the catalog does not hold. Statements
about money or listeners need one row per play instead, with the best song the
catalog offers. Reports that build on such rows are here as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.functions.text import name_key
from tunelake.functions.time import calendar_parts, utc_time_text
from tunelake.operators.filters import has_text
from tunelake.plans.matching import NEAR_DURATION_S
from tunelake.plans.star import plays
from tunelake.schemas import ACTIVITY_COLUMNS
from tunelake.sources.parquet import overwrite_partitions, read_table_back
from tunelake.sources.scratch import scratch_folder
from tunelake.sources.tables import listen_events, song_catalog

#: Times from 0 up to this one were logged in seconds instead of milliseconds.
LAST_TIME_IN_SECONDS = 99_999_999_999

TRUSTED_SONGPLAYS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("item_in_session", T.IntegerType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("song", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("match_type", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])


def time_in_ms(ts: str = "ts") -> Column:
    """Event time in epoch milliseconds, also where it was logged in seconds."""
    return F.when(F.col(ts).between(0, LAST_TIME_IN_SECONDS), F.col(ts) * 1000).otherwise(F.col(ts))


def best_songs(played: DataFrame, catalog: DataFrame) -> DataFrame:
    """The best catalog song of each distinct (song, artist, length), with ``match_type``.

    Names match by name key and durations within 0.01 s. Durations are dealt into
    slots of twice that width and a play looks into three of them, so a title
    that fills much of the catalog does not meet every play of that title.
    """
    slot = lambda seconds: F.rint(F.col(seconds) / (2 * NEAR_DURATION_S))
    wanted = (
        played.where(F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("length").isNotNull())
        .select("song", "artist", "length").distinct()
        .withColumn("_title", name_key("song")).withColumn("_name", name_key("artist"))
        .withColumn("_slot", F.explode(F.array(slot("length") - 1, slot("length"), slot("length") + 1)))
    )
    songs = (
        catalog.where(F.col("song_id").isNotNull() & F.col("duration").isNotNull())
        .select("song_id", "artist_id", "title", "artist_name", "duration").distinct()
        .withColumn("_title", name_key("title")).withColumn("_name", name_key("artist_name"))
        .withColumn("_slot", slot("duration"))
    )
    gap = F.abs(F.col("duration") - F.col("length"))
    same_length = F.col("duration") == F.col("length")
    exact = same_length & (F.col("title") == F.col("song")) & (F.col("artist_name") == F.col("artist"))
    rank = F.struct(
        (~exact).alias("near"), F.when(same_length, 0.0).otherwise(gap).alias("gap"), "song_id",
        F.col("artist_id").isNull().alias("no_artist"), "artist_id",
    )
    best = wanted.join(songs, ["_title", "_name", "_slot"]).where(same_length | (gap <= NEAR_DURATION_S))
    return best.groupBy("song", "artist", "length").agg(F.min(rank).alias("best")).select(
        "song", "artist", "length", "best.song_id", "best.artist_id",
        F.when(F.col("best.near"), "near").otherwise("exact").alias("match_type"),
    )


def trusted_songplays(activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per play, with its best catalog song or none.

    Log rows that agree in every declared field are one play. ``match_type`` is
    'exact', 'near', or 'none' for songs that the catalog does not hold.
    """
    once = plays(activity).select(*ACTIVITY_COLUMNS).withColumn("ts", time_in_ms()).distinct()
    songs = best_songs(plays(activity), catalog)
    parts = calendar_parts("ts")
    return once.join(songs, ["song", "artist", "length"], "left").select(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        "level", "location", F.col("userAgent").alias("user_agent"), "song", "artist", "length", "song_id", "artist_id",
        F.coalesce("match_type", F.lit("none")).alias("match_type"), utc_time_text("ts").alias("start_time"),
        parts["year"].alias("year"), parts["month"].alias("month"),
    )


def monthly_artist_payouts(trusted: DataFrame) -> DataFrame:
    """What each artist earns per month when every subscriber brings in 1.

    ``pro_rata`` shares the month's money by all plays; ``user_centric`` shares
    each subscriber's money by what this subscriber played. Plays of unknown songs
    are a row without an artist, so both columns add up to the month's subscribers.
    """
    paid = trusted.where((F.col("level") == "paid") & has_text("user_id") & F.col("start_time").isNotNull())
    month = ["year", "month"]
    per_artist = paid.groupBy(*month, "user_id", "artist_id").agg(F.count("*").alias("n"))
    per_user = paid.groupBy(*month, "user_id").agg(F.count("*").alias("user_plays"))
    totals = per_user.groupBy(*month).agg(F.count("*").alias("subscribers"), F.sum("user_plays").alias("all_plays"))
    earned = per_artist.join(per_user, [*month, "user_id"]).groupBy(*month, "artist_id").agg(
        F.sum("n").alias("plays"), F.count("*").alias("listeners"), F.sum(F.col("n") / F.col("user_plays")).alias("user_centric"),
    )
    return earned.join(totals, month).select(
        *month, "artist_id", "plays", "listeners",
        (F.col("subscribers") * F.col("plays") / F.col("all_plays")).alias("pro_rata"), "user_centric",
    )


def trusted_songplays_at(spark: SparkSession, root: str) -> DataFrame:
    """Write the lake's trusted songplays by year and month, and read them back."""
    path = scratch_folder(spark, "trusted-songplays")
    overwrite_partitions(trusted_songplays(listen_events(spark, root), song_catalog(spark, root)), path, ["year", "month"])
    return read_table_back(spark, path, TRUSTED_SONGPLAYS_SCHEMA)


def monthly_artist_payouts_at(spark: SparkSession, root: str) -> DataFrame:
    """monthly_artist_payouts over the lake's log and catalog."""
    return monthly_artist_payouts(trusted_songplays(listen_events(spark, root), song_catalog(spark, root)))


# DuckDB SQL stating each result, over views named like the lake tables; tests compare the queries with it.

TIME_IN_MS_SQL = "CASE WHEN ts BETWEEN 0 AND 99999999999 THEN ts * 1000 ELSE ts END"
_KEY = "lower(trim(nfc_normalize({})))"

TRUSTED_SONGPLAYS_SQL = f"""
WITH p AS (
  SELECT DISTINCT level, location, userAgent, sessionId, itemInSession, userId, firstName, lastName, gender,
         {TIME_IN_MS_SQL} AS ts, song, artist, length
  FROM listen_events WHERE page = 'NextSong'),
m AS (
  SELECT s.song, s.artist, s.length, c.song_id, c.artist_id,
         c.title = s.song AND c.artist_name = s.artist AND c.duration = s.length AS exact, abs(c.duration - s.length) AS gap
  FROM (SELECT DISTINCT song, artist, length FROM p) s JOIN song_catalog c
    ON {_KEY.format('c.title')} = {_KEY.format('s.song')} AND {_KEY.format('c.artist_name')} = {_KEY.format('s.artist')}
   AND abs(c.duration - s.length) <= 0.01
  WHERE c.song_id IS NOT NULL),
b AS (
  SELECT * FROM m
  QUALIFY row_number() OVER (PARTITION BY song, artist, length ORDER BY exact DESC, gap, song_id, artist_id NULLS LAST) = 1)
SELECT p.userId AS user_id, p.sessionId AS session_id, p.itemInSession AS item_in_session, p.level, p.location,
       p.userAgent AS user_agent, p.song, p.artist, p.length, b.song_id, b.artist_id,
       CASE WHEN b.song_id IS NULL THEN 'none' WHEN b.exact THEN 'exact' ELSE 'near' END AS match_type,
       strftime(epoch_ms(p.ts), '%Y-%m-%d %H:%M:%S.%g') AS start_time,
       CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month
FROM p LEFT JOIN b ON p.song = b.song AND p.artist = b.artist AND p.length = b.length
"""

MONTHLY_ARTIST_PAYOUTS_SQL = f"""
WITH t AS (
  SELECT *, count(*) OVER (PARTITION BY year, month, user_id) AS user_plays, count(*) OVER (PARTITION BY year, month) AS all_plays
  FROM ({TRUSTED_SONGPLAYS_SQL}) WHERE level = 'paid' AND user_id <> '' AND start_time IS NOT NULL),
s AS (SELECT year, month, count(DISTINCT user_id) AS subscribers FROM t GROUP BY year, month)
SELECT year, month, artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       any_value(subscribers) * count(*) / any_value(all_plays) AS pro_rata, sum(1 / user_plays) AS user_centric
FROM t JOIN s USING (year, month) GROUP BY year, month, artist_id
"""
