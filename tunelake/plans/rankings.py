"""Top-k charts over plays (page exactly 'NextSong'; repeated rows count).

Counting is a partial aggregation; the top-k step then keeps k rows per map
task before the final merge, so neither step gathers the data in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.time import utc_date
from tunelake.operators.filters import has_text
from tunelake.operators.topk import top_k, top_k_per_group
from tunelake.plans.star import plays
from tunelake.sources.tables import listen_events


def top_songs(activity: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most played (song, artist) pairs, exact text."""
    rows = plays(activity).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    counts = rows.groupBy("song", "artist").agg(F.count("*").alias("plays"))
    return top_k(counts, k, [F.col("plays").desc(), F.col("song"), F.col("artist")])


def top_artists_by_listeners(activity: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` artists with most distinct listeners, then most plays."""
    rows = plays(activity).where(F.col("artist").isNotNull() & has_text("userId"))
    per_user = rows.groupBy("artist", "userId").agg(F.count("*").alias("n"))
    counts = per_user.groupBy("artist").agg(
        F.count("*").alias("listeners"), F.sum("n").cast("long").alias("plays")
    )
    return top_k(counts, k, [F.col("listeners").desc(), F.col("plays").desc(), F.col("artist")])


def top_songs_per_month(activity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played (song, artist) pairs in each UTC month."""
    rows = plays(activity).where(
        F.col("ts").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull()
    )
    day = utc_date("ts")
    counts = rows.groupBy(
        F.year(day).alias("year"), F.month(day).alias("month"), "song", "artist"
    ).agg(F.count("*").alias("plays"))
    ranked = top_k_per_group(
        counts, k, ["year", "month"], [F.col("plays").desc(), F.col("song"), F.col("artist")]
    )
    return ranked.select("year", "month", "rank", "song", "artist", "plays")


def top_songs_at(spark: SparkSession, root: str) -> DataFrame:
    """top_songs over the lake's listen_events."""
    return top_songs(listen_events(spark, root))


def top_artists_by_listeners_at(spark: SparkSession, root: str) -> DataFrame:
    """top_artists_by_listeners over the lake's listen_events."""
    return top_artists_by_listeners(listen_events(spark, root))


def top_songs_per_month_at(spark: SparkSession, root: str) -> DataFrame:
    """top_songs_per_month over the lake's listen_events."""
    return top_songs_per_month(listen_events(spark, root))


# DuckDB SQL stating each result, over views named like the lake tables; tests compare the queries with it.

TOP_SONGS_SQL = """
WITH c AS (
  SELECT song, artist, count(*) AS plays FROM listen_events
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song, artist) AS INTEGER) AS rank, song, artist, plays
FROM c ORDER BY plays DESC, song, artist LIMIT 20
"""

TOP_ARTISTS_BY_LISTENERS_SQL = """
WITH c AS (
  SELECT artist, count(DISTINCT userId) AS listeners, count(*) AS plays FROM listen_events
  WHERE page = 'NextSong' AND artist IS NOT NULL AND userId <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY listeners DESC, plays DESC, artist) AS INTEGER) AS rank,
       artist, listeners, plays
FROM c ORDER BY listeners DESC, plays DESC, artist LIMIT 20
"""

TOP_SONGS_PER_MONTH_SQL = """
WITH c AS (
  SELECT CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
         song, artist, count(*) AS plays FROM listen_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
  GROUP BY 1, 2, 3, 4),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, song, artist) AS INTEGER) AS rank
  FROM c)
SELECT year, month, rank, song, artist, plays FROM r WHERE rank <= 10
"""
