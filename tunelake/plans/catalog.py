"""Data checks and profiles of the song catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators.dedup import asc_nulls_last
from tunelake.operators.filters import project_rename
from tunelake.plans.star import DIM_ARTISTS_SQL, dim_songs
from tunelake.schemas import ARTISTS_MAPPING
from tunelake.sources.tables import song_catalog

VERSION_COLUMNS = [
    "title", "year", "duration", "artist_id", "artist_name",
    "artist_location", "artist_latitude", "artist_longitude",
]


def catalog_conflicting_songs(catalog: DataFrame) -> DataFrame:
    """song_ids delivered with two or more different value tuples.

    Grouping by (song_id, values) first collapses identical re-sends map-side;
    nulls group with nulls.
    """
    rows = catalog.where(F.col("song_id").isNotNull())
    versions = rows.groupBy("song_id", *VERSION_COLUMNS).agg(F.count("*").alias("n"))
    out = versions.groupBy("song_id").agg(
        F.count("*").alias("versions"), F.sum("n").cast("long").alias("files")
    )
    return out.where(F.col("versions") >= 2)


def artist_attribute_conflicts(catalog: DataFrame) -> DataFrame:
    """Artists whose repeated attributes (name, location, coordinates)
    disagree between their songs; null counts as a value."""
    rows = catalog.where(F.col("artist_id").isNotNull())
    out = rows.groupBy("artist_id").agg(
        F.count_distinct(F.struct("artist_name")).alias("names"),
        F.count_distinct(F.struct("artist_location")).alias("locations"),
        F.count_distinct(F.struct("artist_latitude", "artist_longitude")).alias("coordinates"),
        F.count("*").alias("rows"),
    )
    return out.where((F.col("names") > 1) | (F.col("locations") > 1) | (F.col("coordinates") > 1))


def songs_per_artist(catalog: DataFrame) -> DataFrame:
    """Distinct songs, titles and songs of known year per artist_id."""
    rows = catalog.where(F.col("artist_id").isNotNull())
    return rows.groupBy("artist_id").agg(
        F.count_distinct("song_id").alias("songs"),
        F.count_distinct("title").alias("titles"),
        F.count_distinct(F.when(F.col("year") > 0, F.col("song_id"))).alias("known_year_songs"),
    )


def songs_by_release_year(catalog: DataFrame) -> DataFrame:
    """Songs of the song dimension per release year (0 = unknown, null apart)."""
    songs = dim_songs(catalog).where(F.col("song_id").isNotNull())
    return songs.groupBy("year").agg(
        F.count("*").alias("songs"), F.avg("duration").alias("avg_duration")
    )


def artist_dim_conflict_resolution(catalog: DataFrame) -> DataFrame:
    """The artist dimension with conflicting attributes settled by a vote.

    Each distinct combination of name, location and coordinates gets one vote
    per distinct song delivered with it; the artist keeps the combination with
    most votes, of equals the one ``dim_artists`` would keep. ``differs`` tells
    where the two dimensions disagree. Both choices are partial aggregates over
    the candidates, so an artist of very many songs is reduced map-side.
    """
    artists = project_rename(catalog, {**ARTISTS_MAPPING, "song_id": "song_id"})
    values = [c for c in artists.columns if c not in ("artist_id", "song_id")]
    candidates = artists.groupBy("artist_id", *values).agg(F.count_distinct("song_id").alias("votes"))
    in_order = [field for c in values for field in asc_nulls_last(c)]
    kept = F.struct(*values)
    chosen = candidates.groupBy("artist_id").agg(
        F.min_by(F.struct(kept.alias("kept"), "votes"), F.struct(-F.col("votes"), *in_order)).alias("voted"),
        F.min_by(kept, F.struct(*in_order)).alias("plain"),
    )
    return chosen.select(
        "artist_id", "voted.kept.*", "voted.votes", (~F.col("voted.kept").eqNullSafe(F.col("plain"))).alias("differs")
    )


def catalog_conflicting_songs_at(spark: SparkSession, root: str) -> DataFrame:
    """catalog_conflicting_songs over the lake's song_catalog."""
    return catalog_conflicting_songs(song_catalog(spark, root))


def artist_attribute_conflicts_at(spark: SparkSession, root: str) -> DataFrame:
    """artist_attribute_conflicts over the lake's song_catalog."""
    return artist_attribute_conflicts(song_catalog(spark, root))


def songs_per_artist_at(spark: SparkSession, root: str) -> DataFrame:
    """songs_per_artist over the lake's song_catalog."""
    return songs_per_artist(song_catalog(spark, root))


def songs_by_release_year_at(spark: SparkSession, root: str) -> DataFrame:
    """songs_by_release_year over the lake's song_catalog."""
    return songs_by_release_year(song_catalog(spark, root))


def artist_dim_conflict_resolution_at(spark: SparkSession, root: str) -> DataFrame:
    """artist_dim_conflict_resolution over the lake's song_catalog."""
    return artist_dim_conflict_resolution(song_catalog(spark, root))


# DuckDB SQL stating each result, over views named like the lake tables; tests compare the queries with it.

CATALOG_CONFLICTING_SONGS_SQL = """
SELECT song_id, count(DISTINCT (title, year, duration, artist_id, artist_name, artist_location,
                                artist_latitude, artist_longitude)) AS versions,
       count(*) AS files
FROM song_catalog WHERE song_id IS NOT NULL
GROUP BY song_id
HAVING count(DISTINCT (title, year, duration, artist_id, artist_name, artist_location,
                       artist_latitude, artist_longitude)) >= 2
"""

ARTIST_ATTRIBUTE_CONFLICTS_SQL = """
SELECT artist_id, count(DISTINCT {'v': artist_name}) AS names,
       count(DISTINCT {'v': artist_location}) AS locations,
       count(DISTINCT {'a': artist_latitude, 'b': artist_longitude}) AS coordinates,
       count(*) AS rows
FROM song_catalog WHERE artist_id IS NOT NULL
GROUP BY artist_id
HAVING count(DISTINCT {'v': artist_name}) > 1 OR count(DISTINCT {'v': artist_location}) > 1
    OR count(DISTINCT {'a': artist_latitude, 'b': artist_longitude}) > 1
"""

SONGS_PER_ARTIST_SQL = """
SELECT artist_id, count(DISTINCT song_id) AS songs, count(DISTINCT title) AS titles,
       count(DISTINCT CASE WHEN year > 0 THEN song_id END) AS known_year_songs
FROM song_catalog WHERE artist_id IS NOT NULL GROUP BY artist_id
"""

SONGS_BY_RELEASE_YEAR_SQL = """
WITH s AS (
  SELECT song_id, year, duration, row_number() OVER (PARTITION BY song_id ORDER BY
           title ASC NULLS LAST, year ASC NULLS LAST, duration ASC NULLS LAST, artist_id ASC NULLS LAST) AS rn
  FROM song_catalog)
SELECT year, count(*) AS songs, avg(duration) AS avg_duration
FROM s WHERE rn = 1 AND song_id IS NOT NULL GROUP BY year
"""

ARTIST_DIM_CONFLICT_RESOLUTION_SQL = f"""
WITH c AS (
  SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
         artist_longitude AS longitude, count(DISTINCT song_id) AS votes
  FROM song_catalog GROUP BY ALL),
v AS (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY votes DESC, name ASC NULLS LAST,
              location ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
  FROM c)
SELECT v.artist_id, v.name, v.location, v.latitude, v.longitude, v.votes,
       v.name IS DISTINCT FROM d.name OR v.location IS DISTINCT FROM d.location
       OR v.latitude IS DISTINCT FROM d.latitude OR v.longitude IS DISTINCT FROM d.longitude AS differs
FROM v JOIN ({DIM_ARTISTS_SQL}) d ON v.artist_id IS NOT DISTINCT FROM d.artist_id
WHERE v.rn = 1
"""
