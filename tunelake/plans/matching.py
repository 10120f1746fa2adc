"""How plays resolve against the catalog, and reports built on the fact join.

The exact join matches title, artist name and duration exactly. Plays it
misses can be resolved by a looser key: Unicode NFC form, trimmed and
lower-cased names, and a duration within 0.01 s. Name keys are computed on
distinct names only, so the Python UDF's work grows with the vocabulary,
not with the number of plays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.text import name_key
from tunelake.operators.filters import has_text
from tunelake.operators.join import exists_match
from tunelake.functions.time import utc_date
from tunelake.plans.star import (
    PLAY_CATALOG_KEYS,
    build_star,
    fact_songplays,
    plays,
    songplay_rows,
)
from tunelake.plans import star as star_sql
from tunelake.sources.tables import listen_events, song_catalog

NEAR_DURATION_S = 0.01


def catalog_match_rate_daily(activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC date: plays, plays with at least one exact catalog match, and
    their ratio."""
    rows = plays(activity).where(F.col("ts").isNotNull()).select("ts", "song", "artist", "length")
    flagged = exists_match(rows, catalog, PLAY_CATALOG_KEYS)
    out = flagged.groupBy(utc_date("ts").alias("event_date")).agg(
        F.count("*").alias("plays"), F.count(F.when(F.col("matched"), 1)).alias("matched")
    )
    return out.withColumn("match_rate", F.col("matched") / F.col("plays"))


def _catalog_keys(catalog: DataFrame) -> DataFrame:
    return catalog.select("title", "artist_name", "duration").where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()
    ).distinct()


def _unmatched(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    keys = _catalog_keys(catalog)
    cond = reduce(lambda a, b: a & b, [play_rows[p] == keys[c] for p, c in PLAY_CATALOG_KEYS])
    return play_rows.join(keys, cond, "left_anti")


def unmatched_plays(activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (song, artist, length) the catalog cannot resolve: plays and users.

    A left anti join against the distinct catalog keys; plays with a null
    key part never match and form their own groups.
    """
    rows = plays(activity).select("song", "artist", "length", "userId")
    missed = _unmatched(rows, catalog)
    per_user = missed.groupBy(
        "song", "artist", "length", F.when(has_text("userId"), F.col("userId")).alias("user")
    ).agg(F.count("*").alias("n"))
    return per_user.groupBy("song", "artist", "length").agg(
        F.sum("n").cast("long").alias("plays"), F.count("user").alias("users")
    )


def near_match_plays(activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unmatched plays resolved by name keys and a duration within 0.01 s.

    Unmatched plays are first reduced to distinct (song, artist, length) with
    their counts, and the catalog to distinct (song_id, title, artist, duration)
    rows; only those reduced rows get name keys and meet in an equi-join on
    the keys, followed by the duration check.
    """
    rows = plays(activity).where(
        F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("length").isNotNull()
    ).select("song", "artist", "length")
    missed = _unmatched(rows, catalog).groupBy("song", "artist", "length").agg(F.count("*").alias("plays"))
    missed = missed.withColumn("_t", name_key("song")).withColumn("_a", name_key("artist"))
    cands = (
        catalog.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_name", "duration").distinct()
        .withColumn("_t", name_key("title")).withColumn("_a", name_key("artist_name"))
    )
    pairs = missed.join(cands, ["_t", "_a"]).where(
        F.abs(F.col("duration") - F.col("length")) <= F.lit(NEAR_DURATION_S)
    )
    return pairs.select("song", "artist", "length", "song_id", "plays").distinct()


def artist_name_variants(activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw artist names whose name key is shared with another raw name, with
    their catalog rows and plays."""
    in_catalog = catalog.where(F.col("artist_name").isNotNull()).groupBy(
        F.col("artist_name").alias("raw_name")
    ).agg(F.count("*").alias("catalog_rows"))
    in_plays = plays(activity).where(F.col("artist").isNotNull()).groupBy(
        F.col("artist").alias("raw_name")
    ).agg(F.count("*").alias("plays"))
    names = in_catalog.join(in_plays, "raw_name", "full").select(
        "raw_name",
        F.coalesce("catalog_rows", F.lit(0)).alias("catalog_rows"),
        F.coalesce("plays", F.lit(0)).alias("plays"),
    ).withColumn("name_key", name_key("raw_name"))
    shared = names.groupBy("name_key").agg(F.count("*").alias("spellings")).where(F.col("spellings") >= 2)
    return names.join(shared.select("name_key"), "name_key").select(
        "name_key", "raw_name", "catalog_rows", "plays"
    )


def artist_monthly_listeners(activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (artist_id, year, month) of the fact table: distinct listeners and rows."""
    fact = fact_songplays(plays(activity), catalog)
    per_user = fact.groupBy(
        "artist_id", "year", "month", F.when(has_text("user_id"), F.col("user_id")).alias("user")
    ).agg(F.count("*").alias("n"))
    return per_user.groupBy("artist_id", "year", "month").agg(
        F.count("user").alias("listeners"), F.sum("n").cast("long").alias("plays")
    )


def user_song_counts(activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Implicit feedback: fact rows per (user_id, song_id) and the last play time."""
    fact = fact_songplays(plays(activity), catalog).where(has_text("user_id") & F.col("song_id").isNotNull())
    return fact.groupBy("user_id", "song_id").agg(
        F.count("*").alias("plays"), F.max("start_time").alias("last_played")
    )


def songplays_flat(activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every fact row with the attributes of its song, artist, user and time.

    Hour and weekday are read off ``start_time``, which saves joining the time
    dimension; the other attributes are looked up by key, and a null key finds
    nothing. Spark broadcasts the dimensions that are small enough.
    """
    star = build_star(activity, catalog)
    users = star["users"].select("user_id", "gender", F.col("level").alias("current_level"))
    songs = star["songs"].select("song_id", "title", F.col("year").alias("song_year"))
    artists = star["artists"].select("artist_id", F.col("name").alias("artist_name"), F.col("location").alias("artist_location"))
    return star["songplays"].join(users, "user_id", "left").join(songs, "song_id", "left").join(artists, "artist_id", "left").select(
        "songplay_id", "start_time", "year", "month",
        F.substring("start_time", -12, 2).cast("int").alias("hour"),
        F.dayofweek(F.substring_index("start_time", " ", 1).cast("date")).alias("weekday"),
        "level", "user_id", "gender", "current_level", "song_id", "title", "song_year",
        "artist_id", "artist_name", "artist_location",
    )


def songplay_id_collisions(activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Separator-less fact ids that stand for two or more (user, session, item)."""
    joined = songplay_rows(plays(activity), catalog)
    ids = joined.select(
        F.concat(
            F.col("userId"), F.col("sessionId").cast("string"), F.col("itemInSession").cast("string")
        ).alias("songplay_id"),
        "userId", "sessionId", "itemInSession",
    ).where(F.col("songplay_id").isNotNull())
    triples = ids.groupBy("songplay_id", "userId", "sessionId", "itemInSession").agg(F.count("*").alias("n"))
    out = triples.groupBy("songplay_id").agg(
        F.count("*").alias("triples"), F.sum("n").cast("long").alias("fact_rows")
    )
    return out.where(F.col("triples") >= 2)


def star_snapshot_checksums(activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Row count and null-first-column count of each star table, for
    reconciling runs and reruns."""
    star = build_star(activity, catalog)
    names = {
        "dim_artists": "artists", "dim_songs": "songs", "dim_users": "users",
        "dim_time": "time", "fact_songplays": "songplays",
    }
    parts = []
    for label, table in names.items():
        df = star[table]
        key = df.columns[0]
        parts.append(df.agg(
            F.lit(label).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count(F.when(F.col(key).isNull(), 1)).alias("null_keys"),
        ))
    return reduce(DataFrame.unionByName, parts)


def catalog_match_rate_daily_at(spark: SparkSession, root: str) -> DataFrame:
    """catalog_match_rate_daily over the lake's tables."""
    return catalog_match_rate_daily(listen_events(spark, root), song_catalog(spark, root))


def unmatched_plays_at(spark: SparkSession, root: str) -> DataFrame:
    """unmatched_plays over the lake's tables."""
    return unmatched_plays(listen_events(spark, root), song_catalog(spark, root))


def near_match_plays_at(spark: SparkSession, root: str) -> DataFrame:
    """near_match_plays over the lake's tables."""
    return near_match_plays(listen_events(spark, root), song_catalog(spark, root))


def artist_name_variants_at(spark: SparkSession, root: str) -> DataFrame:
    """artist_name_variants over the lake's tables."""
    return artist_name_variants(listen_events(spark, root), song_catalog(spark, root))


def artist_monthly_listeners_at(spark: SparkSession, root: str) -> DataFrame:
    """artist_monthly_listeners over the lake's tables."""
    return artist_monthly_listeners(listen_events(spark, root), song_catalog(spark, root))


def user_song_counts_at(spark: SparkSession, root: str) -> DataFrame:
    """user_song_counts over the lake's tables."""
    return user_song_counts(listen_events(spark, root), song_catalog(spark, root))


def songplay_id_collisions_at(spark: SparkSession, root: str) -> DataFrame:
    """songplay_id_collisions over the lake's tables."""
    return songplay_id_collisions(listen_events(spark, root), song_catalog(spark, root))


def star_snapshot_checksums_at(spark: SparkSession, root: str) -> DataFrame:
    """star_snapshot_checksums over the lake's tables."""
    return star_snapshot_checksums(listen_events(spark, root), song_catalog(spark, root))


def songplays_flat_at(spark: SparkSession, root: str) -> DataFrame:
    """songplays_flat over the lake's tables."""
    return songplays_flat(listen_events(spark, root), song_catalog(spark, root))


# DuckDB SQL stating each result, over views named like the lake tables; tests compare the queries with it.

_MATCH = """EXISTS (SELECT 1 FROM song_catalog c
                    WHERE c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length)"""

_FACT = """
SELECT p.userId || CAST(p.sessionId AS VARCHAR) || CAST(p.itemInSession AS VARCHAR) AS songplay_id,
       p.userId AS user_id, p.sessionId AS session_id, p.itemInSession AS item_in_session,
       c.song_id, c.artist_id, strftime(epoch_ms(p.ts), '%Y-%m-%d %H:%M:%S.%g') AS start_time,
       CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month
FROM listen_events p
JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
WHERE p.page = 'NextSong'
"""

_NAME_KEY = "lower(trim(nfc_normalize({})))"

CATALOG_MATCH_RATE_DAILY_SQL = f"""
SELECT CAST(epoch_ms(ts) AS DATE) AS event_date, count(*) AS plays,
       count(*) FILTER (WHERE {_MATCH}) AS matched,
       (count(*) FILTER (WHERE {_MATCH})) / count(*) AS match_rate
FROM listen_events p WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY 1
"""

UNMATCHED_PLAYS_SQL = f"""
SELECT song, artist, length, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users
FROM listen_events p WHERE page = 'NextSong' AND NOT {_MATCH}
GROUP BY song, artist, length
"""

NEAR_MATCH_PLAYS_SQL = f"""
WITH u AS (
  SELECT song, artist, length, count(*) AS plays FROM listen_events p
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
    AND NOT {_MATCH}
  GROUP BY 1, 2, 3)
SELECT DISTINCT u.song, u.artist, u.length, c.song_id, u.plays
FROM u JOIN song_catalog c
  ON {_NAME_KEY.format('c.title')} = {_NAME_KEY.format('u.song')}
 AND {_NAME_KEY.format('c.artist_name')} = {_NAME_KEY.format('u.artist')}
 AND abs(c.duration - u.length) <= 0.01
WHERE c.song_id IS NOT NULL
"""

ARTIST_NAME_VARIANTS_SQL = f"""
WITH c AS (SELECT artist_name AS raw_name, count(*) AS catalog_rows FROM song_catalog
           WHERE artist_name IS NOT NULL GROUP BY 1),
p AS (SELECT artist AS raw_name, count(*) AS plays FROM listen_events
      WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY 1),
n AS (SELECT raw_name, coalesce(c.catalog_rows, 0) AS catalog_rows, coalesce(p.plays, 0) AS plays,
             {_NAME_KEY.format('raw_name')} AS name_key
      FROM c FULL JOIN p USING (raw_name))
SELECT name_key, raw_name, catalog_rows, plays FROM n
WHERE name_key IN (SELECT name_key FROM n GROUP BY 1 HAVING count(*) >= 2)
"""

ARTIST_MONTHLY_LISTENERS_SQL = f"""
SELECT artist_id, year, month, count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS listeners,
       count(*) AS plays
FROM ({_FACT}) GROUP BY 1, 2, 3
"""

USER_SONG_COUNTS_SQL = f"""
SELECT user_id, song_id, count(*) AS plays, max(start_time) AS last_played
FROM ({_FACT}) WHERE user_id <> '' AND song_id IS NOT NULL GROUP BY 1, 2
"""

SONGPLAY_ID_COLLISIONS_SQL = f"""
SELECT songplay_id, count(DISTINCT (user_id, session_id, item_in_session)) AS triples, count(*) AS fact_rows
FROM ({_FACT}) WHERE songplay_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT (user_id, session_id, item_in_session)) >= 2
"""

STAR_SNAPSHOT_CHECKSUMS_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE {key} IS NULL) AS null_keys "
    f"FROM ({sql})"
    for label, key, sql in [
        ("dim_artists", "artist_id", star_sql.DIM_ARTISTS_SQL),
        ("dim_songs", "song_id", star_sql.DIM_SONGS_SQL),
        ("dim_users", "user_id", star_sql.DIM_USERS_SQL),
        ("dim_time", "start_time", star_sql.DIM_TIME_SQL),
        ("fact_songplays", "songplay_id", star_sql.FACT_SONGPLAYS_SQL),
    ]
)

SONGPLAYS_FLAT_SQL = f"""
SELECT f.songplay_id, f.start_time, f.year, f.month, t.hour, t.weekday, f.level, f.user_id, u.gender,
       u.level AS current_level, f.song_id, s.title, s.year AS song_year, f.artist_id,
       a.name AS artist_name, a.location AS artist_location
FROM ({star_sql.FACT_SONGPLAYS_SQL}) f
LEFT JOIN ({star_sql.DIM_TIME_SQL}) t ON f.start_time = t.start_time
LEFT JOIN ({star_sql.DIM_USERS_SQL}) u ON f.user_id = u.user_id
LEFT JOIN ({star_sql.DIM_SONGS_SQL}) s ON f.song_id = s.song_id
LEFT JOIN ({star_sql.DIM_ARTISTS_SQL}) a ON f.artist_id = a.artist_id
"""
