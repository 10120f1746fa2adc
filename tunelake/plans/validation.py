"""Validation of the landed batch: load what parses, quarantine the rest, and account for every line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.plans.incremental import ACTIVITY_KINDS, CATALOG_KINDS
from tunelake.plans.lake_load import ALL_SONGS_SQL, incoming, landed_tables
from tunelake.plans.job import SONG_GLOB
from tunelake.plans.star import PLAY_CATALOG_KEYS, PLAY_PAGE
from tunelake.schemas import ACTIVITY_SCHEMA, CATALOG_SCHEMA
from tunelake.sources.jsonio import parse_json_column
from tunelake.sources.quarantine import is_blank, quarantine_log_lines, quarantine_song_files
from tunelake.sources.scratch import scratch_folder
from tunelake.sources.tables import landing_log_lines, landing_song_files, song_catalog


def reconcile_log_load(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Account for every line of every log file: what it is, and how many songplays it gives.

    ``lines`` holds (path, text) and ``catalog`` every catalog row, copies
    included. Each line counts as exactly one of ``blank``, ``broken``,
    ``other_pages``, ``matched_plays`` and ``unmatched_plays``. Lines that agree in
    file, kind and song are counted before they meet the catalog, whose copies are
    counted as well, so neither a hot song nor a repeated row multiplies anything.
    """
    keys = [event for event, _ in PLAY_CATALOG_KEYS]
    blank = is_blank(F.col("text"))
    blanks = lines.where(blank).groupBy("path").agg(F.count("*").alias("n")).withColumn("kind", F.lit("blank"))
    parsed = parse_json_column(lines.where(~blank), "text", ACTIVITY_SCHEMA, keep=["path"], state="state")
    is_play = F.coalesce(F.col("page") == PLAY_PAGE, F.lit(False))
    kind = F.when(F.col("state") == "broken", "broken").when(is_play, "play").otherwise("other")
    counted = parsed.select("path", "state", kind.alias("kind"), *[F.when(is_play, F.col(k)).alias(k) for k in keys]).groupBy(
        "path", "kind", *keys
    ).agg(F.count("*").alias("n"), F.count_if(F.col("state") == "mistyped").alias("mistyped"))
    songs = catalog.groupBy(*[F.col(theirs).alias(ours) for ours, theirs in PLAY_CATALOG_KEYS]).agg(F.count("*").alias("songs"))
    found = counted.join(songs, keys, "left").unionByName(blanks, allowMissingColumns=True)
    total = lambda n, when=None: F.coalesce(F.sum(n if when is None else F.when(when, n)), F.lit(0))
    n, play, matched = F.col("n"), F.col("kind") == "play", F.col("songs").isNotNull()
    return found.groupBy("path").agg(
        total(n).alias("lines"), total(n, F.col("kind") == "blank").alias("blank"), total(n, F.col("kind") == "broken").alias("broken"),
        total(n, F.col("kind") == "other").alias("other_pages"), total(n, play & matched).alias("matched_plays"),
        total(n, play & ~matched).alias("unmatched_plays"), total(n * F.col("songs"), play).alias("songplays_rows"),
        total(F.col("mistyped")).alias("mistyped"),
    )


def reconcile_log_load_at(spark: SparkSession, root: str) -> DataFrame:
    """reconcile_log_load over the landed log lines, with the loaded and the landed songs."""
    lines, files = landed_tables(spark, root)
    columns = [theirs for _, theirs in PLAY_CATALOG_KEYS]
    landed = incoming(files, SONG_GLOB, CATALOG_SCHEMA).select(*columns)
    return reconcile_log_load(lines, song_catalog(spark, root).select(*columns).unionByName(landed))


def quarantine_log_lines_at(spark: SparkSession, root: str) -> DataFrame:
    """Write the loadable landed log lines to bronze and the rest, with their
    reason, to a quarantine table; returns the quarantined lines."""
    folder = scratch_folder(spark, "log-validation")
    lines = landing_log_lines(spark, root)
    return quarantine_log_lines(lines, ACTIVITY_SCHEMA, f"{folder}/bronze", f"{folder}/quarantine")


def quarantine_song_files_at(spark: SparkSession, root: str) -> DataFrame:
    """Write the accepted landed song files to bronze and the rejected ones,
    with their reason, to a quarantine table; returns the rejected files."""
    folder = scratch_folder(spark, "song-validation")
    files = landing_song_files(spark, root)
    return quarantine_song_files(files, CATALOG_SCHEMA, f"{folder}/bronze", f"{folder}/quarantine")


# DuckDB SQL stating each result, over views named like the lake tables; tests compare the queries with it.

_OK_TYPES = {
    "string": "('VARCHAR', 'NULL')",
    "bigint": "('BIGINT', 'UBIGINT', 'NULL')",
    "int": "('BIGINT', 'UBIGINT', 'NULL')",
    "double": "('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')",
}


def _mismatch_sql(doc: str, kinds) -> str:
    return " OR ".join(
        f"coalesce(json_type({doc}, '$.{n}') NOT IN {_OK_TYPES[k]}, false)" for n, k in kinds
    )


def _is_object_sql(text: str) -> str:
    return f"coalesce(json_type(CASE WHEN json_valid({text}) THEN {text} END) = 'OBJECT', false)"


QUARANTINE_LOG_LINES_SQL = f"""
WITH l AS (SELECT DISTINCT path, line_no, text FROM landing_log_lines WHERE NOT regexp_matches(text, '^\\s*$')),
c AS (SELECT path, line_no, text, {_is_object_sql('text')} AS obj FROM l)
SELECT path, line_no, text, 'malformed' AS reason FROM c WHERE NOT obj
UNION ALL
SELECT path, line_no, text, 'type_mismatch' FROM (SELECT * FROM c WHERE obj)
WHERE {_mismatch_sql('text', ACTIVITY_KINDS)}
"""

QUARANTINE_SONG_FILES_SQL = f"""
WITH f AS (SELECT path, body FROM landing_song_files WHERE path LIKE '%.json'),
c AS (SELECT path, body, regexp_matches(body, '^\\s*$') AS empty, {_is_object_sql('body')} AS obj FROM f)
SELECT path, 'empty' AS reason FROM c WHERE empty
UNION ALL SELECT path, 'malformed' FROM c WHERE NOT empty AND NOT obj
UNION ALL SELECT path, CASE WHEN {_mismatch_sql('body', CATALOG_KINDS)} THEN 'type_mismatch' ELSE 'missing_key' END
FROM (SELECT * FROM c WHERE obj)
WHERE ({_mismatch_sql('body', CATALOG_KINDS)})
   OR json_type(body, '$.song_id') IS NULL OR json_type(body, '$.song_id') = 'NULL'
"""

RECONCILE_LOG_LOAD_SQL = f"""
WITH c AS (
  SELECT path, line_no, text, regexp_matches(text, '^\\s*$') AS blank, {_is_object_sql('text')} AS obj FROM landing_log_lines),
k AS (
  SELECT title, artist_name, duration, count(*) AS songs FROM ({ALL_SONGS_SQL})
  WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL GROUP BY ALL),
o AS (SELECT path, line_no, CAST(text AS JSON) AS doc FROM c WHERE obj),
f AS (
  SELECT path, line_no, {_mismatch_sql('doc', ACTIVITY_KINDS)} AS mistyped, coalesce(doc ->> '$.page' = 'NextSong', false) AS play,
         CASE WHEN json_type(doc, '$.song') = 'VARCHAR' THEN doc ->> '$.song' END AS song,
         CASE WHEN json_type(doc, '$.artist') = 'VARCHAR' THEN doc ->> '$.artist' END AS artist,
         CASE WHEN json_type(doc, '$.length') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(doc ->> '$.length' AS DOUBLE) END AS length
  FROM o)
SELECT c.path, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank, count(*) FILTER (WHERE NOT blank AND NOT obj) AS broken,
       count(*) FILTER (WHERE obj AND NOT play) AS other_pages, count(*) FILTER (WHERE play AND songs IS NOT NULL) AS matched_plays,
       count(*) FILTER (WHERE play AND songs IS NULL) AS unmatched_plays,
       CAST(coalesce(sum(songs) FILTER (WHERE play), 0) AS BIGINT) AS songplays_rows, count(*) FILTER (WHERE mistyped) AS mistyped
FROM c LEFT JOIN f ON c.path = f.path AND c.line_no = f.line_no
LEFT JOIN k ON f.song = k.title AND f.artist = k.artist_name AND f.length = k.duration
GROUP BY c.path
"""
