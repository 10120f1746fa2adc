"""Incremental loads: apply a landed batch to tables that are already written.

The landed batch is ``landing_log_lines`` (one row per line of a landed log
file) and ``landing_song_files`` (one row per landed song file). Lines are
parsed exactly as the compaction parses files: blank lines give no record,
broken lines an all-null record, mistyped fields null.

Merges need no table format. A table that is replaced whole gets a new version,
so a merge that stops halfway leaves the old one in place. Of a partitioned
table only the touched partitions are rewritten: their new content is
checkpointed to the shared checkpoint folder, which cuts the lineage back to
the files being replaced, and written with dynamic partition overwrite.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.functions.time import utc_date, utc_hour
from tunelake.operators.dedup import asc_nulls_last, desc_nulls_last
from tunelake.operators.filters import has_text
from tunelake.operators.sequences import previous_values
from tunelake.plans import star as _star
from tunelake.plans.star import dim_songs, dim_time, dim_users, fact_songplays, plays
from tunelake.schemas import ACTIVITY_SCHEMA, CATALOG_SCHEMA, SONGPLAYS_SCHEMA, SONGS_SCHEMA, TIME_SCHEMA
from tunelake.sources.jsonio import json_object, parse_json_column
from tunelake.sources.parquet import overwrite_partitions, read_table_back
from tunelake.sources.quarantine import is_blank
from tunelake.sources.scratch import checkpoint_root, scratch_folder
from tunelake.sources.tables import landing_log_lines, landing_song_files, listen_events, song_catalog
from tunelake.sources.versions import publish_version, read_version

SONG_VALUES = ["title", "year", "duration", "artist_id"]


def incoming_activity(lines: DataFrame) -> DataFrame:
    """Landed log lines parsed with the declared activity schema, with ``path``."""
    return parse_json_column(lines.where(~is_blank(F.col("text"))), "text", ACTIVITY_SCHEMA, keep=["path"])


def usable_song_files(files: DataFrame) -> DataFrame:
    """Landed '.json' files at any depth, parsed with the declared catalog schema.

    Empty bodies, bodies that are not an object and those without a song_id are ignored.
    """
    json_files = files.where(F.col("path").endswith(".json") & ~is_blank(F.col("body")))
    parsed = parse_json_column(json_files, "body", CATALOG_SCHEMA, keep=["path", "modified"])
    return parsed.where(F.col("song_id").isNotNull())


def song_updates(files: DataFrame) -> DataFrame:
    """The newest usable landed version of each song.

    Per song_id the file with the latest ``modified`` wins, ties going to the
    greatest path; it is chosen with a partial aggregate, so a song landed many
    times is reduced map-side.
    """
    newest = usable_song_files(files).groupBy("song_id").agg(
        F.max(F.struct("modified", "path", *[F.col(c) for c in CATALOG_SCHEMA.fieldNames() if c != "song_id"])).alias("u")
    )
    return newest.select(
        "song_id", *[F.col(f"u.{c}").alias(c) for c in CATALOG_SCHEMA.fieldNames() if c != "song_id"]
    )


def merge_songs(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Songs after applying updates by song_id: an update replaces all four
    value columns (nulls included); other base rows stay; new songs are added."""
    upd = updates.select("song_id", *SONG_VALUES)
    kept = base.join(upd.select("song_id"), base["song_id"].eqNullSafe(upd["song_id"]), "left_anti")
    return kept.select("song_id", *SONG_VALUES).unionByName(upd)


def upsert_songs_table(spark: SparkSession, path: str, updates: DataFrame) -> DataFrame:
    """Merge updates into the versioned songs table at ``path`` by song_id.

    Merging the same updates again gives the same table.
    """
    publish_version(merge_songs(read_version(spark, path), updates).select(*SONGS_SCHEMA.fieldNames()), path)
    return read_version(spark, path)


def _user_key(ts: str = "ts") -> F.Column:
    """Ordering of a user's plays: latest ts first (null last), then profile
    columns ascending with nulls last; the smallest key wins."""
    fields = desc_nulls_last(ts)
    for c in ["firstName", "lastName", "gender", "level"]:
        fields += asc_nulls_last(c)
    return F.struct(*[f.alias(f"k{i}") for i, f in enumerate(fields)],
                    *[F.col(c) for c in ["firstName", "lastName", "gender", "level"]])


def user_state(play_rows: DataFrame) -> DataFrame:
    """Per userId the ordering key and profile of the play that decides the
    user row: the state an incremental user merge needs."""
    return play_rows.groupBy("userId").agg(F.min(_user_key()).alias("best"))


def merge_user_state(state: DataFrame, incoming_plays: DataFrame) -> DataFrame:
    """Combine stored user state with a batch of plays: the smaller key wins,
    so a late play older than the stored latest play changes nothing."""
    batch = user_state(incoming_plays)
    both = state.unionByName(batch)
    return both.groupBy("userId").agg(F.min("best").alias("best"))


def users_from_state(state: DataFrame) -> DataFrame:
    """The user dimension rows of a user state."""
    return state.select(
        F.col("userId").alias("user_id"), F.col("best.firstName").alias("first_name"),
        F.col("best.lastName").alias("last_name"), F.col("best.gender").alias("gender"),
        F.col("best.level").alias("level"),
    )


def upsert_users(spark: SparkSession, state_path: str, users_path: str, incoming_plays: DataFrame) -> DataFrame:
    """Merge a batch of plays into the versioned user state and user table."""
    publish_version(merge_user_state(read_version(spark, state_path), incoming_plays), state_path)
    publish_version(users_from_state(read_version(spark, state_path)), users_path)
    return read_version(spark, users_path)


def rows_of_touched_partitions(current: DataFrame, rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows of ``current`` in partitions that ``rows`` touch.

    Plain equality lets Spark prune partitions at run time; partitions of null
    values are matched apart.
    """
    touched = rows.select(*by).distinct()
    without_value = lambda df: reduce(lambda a, b: a | b, [df[c].isNull() for c in by])
    same = reduce(lambda a, b: a & b, [current[c].eqNullSafe(touched[c]) for c in by])
    return current.join(touched, by, "left_semi").select(*current.columns).union(
        current.where(without_value(current)).join(touched.where(without_value(touched)), same, "left_semi")
    )


def add_to_partitions(spark: SparkSession, path: str, schema: T.StructType, rows: DataFrame,
                      by: list[str], distinct: bool = False) -> None:
    """Add rows to a partitioned table, rewriting only the partitions they touch.

    With ``distinct``, a row that the table already holds is not added again.
    Files of other partitions are never opened or rewritten.
    """
    checkpoint_root(spark)
    rows = rows.select(*schema.fieldNames())
    content = rows_of_touched_partitions(read_table_back(spark, path, schema), rows, by).unionByName(rows)
    content = content.distinct() if distinct else content
    overwrite_partitions(content.checkpoint(eager=True), path, by)


def write_play_tables(activity: DataFrame, catalog: DataFrame, silver: str) -> None:
    """Write the tables under ``silver`` that log batches are later loaded into:
    songplays and time by month, and users with the state that merges need."""
    rows = plays(activity)
    overwrite_partitions(fact_songplays(rows, catalog), f"{silver}/songplays", ["year", "month"])
    overwrite_partitions(dim_time(rows), f"{silver}/time", ["year", "month"])
    publish_version(user_state(rows), f"{silver}/user_state")
    publish_version(users_from_state(read_version(activity.sparkSession, f"{silver}/user_state")), f"{silver}/users")


def load_log_batch(spark: SparkSession, silver: str, catalog: DataFrame, incoming: DataFrame) -> DataFrame:
    """Load a parsed batch of activity rows into the play tables under ``silver``.

    Of songplays and time only the months that receive rows are rewritten. Time
    and users give the same result when a batch is loaded twice; songplays
    does not and so comes last, so that a load that failed can be run again.
    """
    rows = plays(incoming)
    add_to_partitions(spark, f"{silver}/time", TIME_SCHEMA, dim_time(rows), ["year", "month"], distinct=True)
    upsert_users(spark, f"{silver}/user_state", f"{silver}/users", rows)
    add_to_partitions(spark, f"{silver}/songplays", SONGPLAYS_SCHEMA, fact_songplays(rows, catalog), ["year", "month"])
    return read_table_back(spark, f"{silver}/songplays", SONGPLAYS_SCHEMA)


def batch_partitions_touched(lines: DataFrame) -> DataFrame:
    """Per UTC (year, month) of incoming plays: plays, late plays (dated
    before their file's date) and contributing files."""
    rows = plays(incoming_activity(lines)).where(F.col("ts").isNotNull())
    file_date = F.to_date(F.regexp_extract("path", r"(\d{4}-\d{2}-\d{2})-events", 1), "yyyy-MM-dd")
    day = utc_date("ts")
    return rows.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.count("*").alias("plays"),
        F.count(F.when(day < file_date, 1)).alias("late_plays"),
        F.count_distinct("path").alias("files"),
    )


def new_song_first_plays(lines: DataFrame, files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Landed new songs (not in the catalog) already played in the landed logs."""
    updates = song_updates(files)
    known = catalog.select("song_id").where(F.col("song_id").isNotNull()).distinct()
    new = updates.join(known, "song_id", "left_anti").select("song_id", "title", "artist_name", "duration")
    batch = plays(incoming_activity(lines)).select("song", "artist", "length", "ts", "userId")
    matched = batch.join(
        new, (batch["song"] == new["title"]) & (batch["artist"] == new["artist_name"]) & (batch["length"] == new["duration"])
    )
    return matched.groupBy("song_id").agg(
        F.min("ts").alias("first_play_ts"),
        F.count("*").alias("plays"),
        F.count_distinct(F.when(has_text("userId"), F.col("userId"))).alias("listeners"),
    )


def users_changed(old: DataFrame, new: DataFrame) -> DataFrame:
    """User rows a batch adds or changes, with old and new level."""
    cols = ["first_name", "last_name", "gender", "level"]
    o = old.select("user_id", *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("o_seen"))
    joined = new.join(o, new["user_id"].eqNullSafe(o["user_id"]), "left").drop(o["user_id"])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"o_{c}")) for c in cols])
    is_new = F.col("o_seen").isNull()
    return joined.where(is_new | ~same).select(
        "user_id", F.col("o_level").alias("old_level"), F.col("level").alias("new_level"),
        is_new.alias("is_new"),
    )


def ingest_lag_by_hour(lines: DataFrame) -> DataFrame:
    """How long landed events waited: per UTC landing date and hour of their
    file, events with a timestamp, mean and largest minutes between the event
    and its file's landing, and events that waited more than a day."""
    rows = parse_json_column(lines.where(~is_blank(F.col("text"))), "text", ACTIVITY_SCHEMA, keep=["modified"]).where(F.col("ts").isNotNull())
    landed_ms = F.unix_millis(F.col("modified"))
    lag = ((landed_ms - F.col("ts")) / F.lit(60_000.0)).alias("lag")
    timed = rows.select(utc_date(landed_ms).alias("landing_date"), utc_hour(landed_ms).alias("landing_hour"), lag)
    return timed.groupBy("landing_date", "landing_hour").agg(
        F.count("*").alias("events"),
        F.avg("lag").alias("avg_lag_minutes"),
        F.max("lag").alias("max_lag_minutes"),
        F.count(F.when(F.col("lag") > 24 * 60, 1)).alias("late_events"),
    )


def song_catalog_history(songs: DataFrame, files: DataFrame) -> DataFrame:
    """Every song's title, year and duration over time: one row per period in which they stayed the same.

    The first version is the song's row in ``songs``; each landed file is a
    further one, in order of ``modified``, of equal ones the greatest path.
    Periods are found with the bucketed sequence operator, once forwards for
    their starts and once backwards for their ends.
    """
    values = ["title", "year", "duration"]
    landed = usable_song_files(files).groupBy("song_id", "modified").agg(F.max(F.struct("path", *values)).alias("u"))
    versions = songs.select("song_id", F.lit(None).cast("timestamp").alias("modified"), *values).union(
        landed.select("song_id", "modified", *[f"u.{c}" for c in values])
    ).select("song_id", F.coalesce(F.unix_micros("modified"), F.lit(-(1 << 62))).alias("at"), "modified", F.struct(*values).alias("v"))
    day = 86_400_000_000  # times are in microseconds here
    with_last = previous_values(versions, ["song_id"], ["at"], ["v"], bucket_ms=day)
    starts = with_last.where(~F.col("v").eqNullSafe(F.col("prev_v"))).select("song_id", "modified", "v", (-F.col("at")).alias("back"))
    return previous_values(starts, ["song_id"], ["back"], ["modified"], bucket_ms=day).select(
        "song_id", "v.*", F.col("modified").alias("valid_from"), F.col("prev_modified").alias("valid_to"),
        F.col("prev_modified").isNull().alias("is_current"),
    )


def redelivered_log_lines(lines: DataFrame, activity: DataFrame) -> DataFrame:
    """Per landed log file its valid lines and those whose event ``activity`` already holds.

    Events are equal when all declared fields are, nulls included. Parsed events
    are many times larger than the compressed files from which Spark estimates
    them, so both sides are shuffled and neither is broadcast.
    """
    record = F.struct(*ACTIVITY_SCHEMA.fieldNames()).alias("record")
    valid = incoming_activity(lines.where(json_object(F.col("text")).isNotNull()))
    landed = valid.groupBy("path", record).agg(F.count("*").alias("n"))
    loaded = activity.select(record).join(landed.select("record").hint("merge"), "record", "left_semi").distinct().withColumn("seen", F.lit(True))
    return landed.join(loaded.hint("merge"), "record", "left").groupBy("path").agg(
        F.sum("n").alias("lines"), F.sum(F.when(F.col("seen"), F.col("n")).otherwise(0)).alias("already_loaded")
    )


def song_catalog_history_at(spark: SparkSession, root: str) -> DataFrame:
    """song_catalog_history of the lake's song dimension and landed song files."""
    return song_catalog_history(dim_songs(song_catalog(spark, root)), landing_song_files(spark, root))


def redelivered_log_lines_at(spark: SparkSession, root: str) -> DataFrame:
    """redelivered_log_lines over the lake's landed log lines and listen_events."""
    return redelivered_log_lines(landing_log_lines(spark, root), listen_events(spark, root))


def ingest_lag_by_hour_at(spark: SparkSession, root: str) -> DataFrame:
    """ingest_lag_by_hour over the lake's landed log lines."""
    return ingest_lag_by_hour(landing_log_lines(spark, root))


def upsert_song_catalog_at(spark: SparkSession, root: str) -> DataFrame:
    """Store dim_songs, merge the landed song files into it, return the table."""
    path = scratch_folder(spark, "songs")
    publish_version(dim_songs(song_catalog(spark, root)), path)
    return upsert_songs_table(spark, path, song_updates(landing_song_files(spark, root)))


def upsert_users_dim_at(spark: SparkSession, root: str) -> DataFrame:
    """Store the user state of listen_events, merge the landed plays, return users."""
    folder = scratch_folder(spark, "users")
    state_path, users_path = f"{folder}/state", f"{folder}/users"
    publish_version(user_state(plays(listen_events(spark, root))), state_path)
    incoming = plays(incoming_activity(landing_log_lines(spark, root)))
    return upsert_users(spark, state_path, users_path, incoming)


def users_changed_by_batch_at(spark: SparkSession, root: str) -> DataFrame:
    """User rows the landed batch changes."""
    old = dim_users(plays(listen_events(spark, root)))
    return users_changed(old, upsert_users_dim_at(spark, root))


def incremental_log_load_at(spark: SparkSession, root: str) -> DataFrame:
    """Write the play tables from listen_events, load the landed log lines into them, return songplays."""
    silver = scratch_folder(spark, "play-tables")
    catalog = song_catalog(spark, root)
    write_play_tables(listen_events(spark, root), catalog, silver)
    return load_log_batch(spark, silver, catalog, incoming_activity(landing_log_lines(spark, root)))


def batch_partitions_touched_at(spark: SparkSession, root: str) -> DataFrame:
    """batch_partitions_touched over the lake's landed log lines."""
    return batch_partitions_touched(landing_log_lines(spark, root))


def new_song_first_plays_at(spark: SparkSession, root: str) -> DataFrame:
    """new_song_first_plays over the lake's landed files and catalog."""
    return new_song_first_plays(landing_log_lines(spark, root), landing_song_files(spark, root), song_catalog(spark, root))


# DuckDB SQL stating each result, over views named like the lake tables; tests compare the queries with it.

def _typed_sql(doc: str, name: str, kind: str) -> str:
    t = f"json_type({doc}, '$.{name}')"
    v = f"json_extract({doc}, '$.{name}')"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({doc}, '$.{name}') END AS {name}"
    if kind == "bigint":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({v} AS BIGINT) END AS {name}"
    if kind == "int":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({v} AS INTEGER) END AS {name}"
    return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({v} AS DOUBLE) END AS {name}"


ACTIVITY_KINDS = [
    ("level", "string"), ("location", "string"), ("userAgent", "string"), ("sessionId", "bigint"),
    ("itemInSession", "int"), ("userId", "string"), ("firstName", "string"), ("lastName", "string"),
    ("gender", "string"), ("ts", "bigint"), ("song", "string"), ("artist", "string"),
    ("length", "double"), ("page", "string"),
]
CATALOG_KINDS = [
    ("song_id", "string"), ("title", "string"), ("year", "int"), ("duration", "double"),
    ("artist_id", "string"), ("artist_name", "string"), ("artist_location", "string"),
    ("artist_latitude", "double"), ("artist_longitude", "double"),
]


def parsed_json_sql(source: str, text: str, kinds, keep: str = "path") -> str:
    """DuckDB SQL parsing JSON text like a declared-schema read: a non-object
    gives all nulls, a value of the wrong JSON type nulls that field."""
    fields = ",\n       ".join(_typed_sql("doc", n, k) for n, k in kinds)
    nulls = ", ".join(f"NULL AS {n}" for n, _ in kinds)
    return f"""
WITH s AS ({source}),
ok AS (SELECT {keep}, CAST({text} AS JSON) AS doc FROM s WHERE json_valid({text})),
obj AS (SELECT * FROM ok WHERE json_type(doc) = 'OBJECT')
SELECT {keep},
       {fields}
FROM obj
UNION ALL
SELECT {keep}, {nulls} FROM s WHERE NOT json_valid({text}) OR json_type(CASE WHEN json_valid({text}) THEN {text} END) <> 'OBJECT'
"""




INCOMING_ACTIVITY_SQL = parsed_json_sql(
    "SELECT DISTINCT path, line_no, text FROM landing_log_lines WHERE NOT regexp_matches(text, '^\\s*$')",
    "text", ACTIVITY_KINDS,
)

SONG_UPDATES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY modified DESC, path DESC) AS rn
  FROM ({parsed_json_sql(
      "SELECT path, modified, body FROM landing_song_files "
      "WHERE path LIKE '%.json' AND NOT regexp_matches(body, '^\\s*$')",
      "body", CATALOG_KINDS, keep="path, modified")})
  WHERE song_id IS NOT NULL)
WHERE rn = 1
"""

_ACTIVITY_COLS = ", ".join(n for n, _ in ACTIVITY_KINDS)

ALL_ACTIVITY_SQL = f"""
SELECT {_ACTIVITY_COLS} FROM listen_events
UNION ALL SELECT {_ACTIVITY_COLS} FROM ({INCOMING_ACTIVITY_SQL})
"""

BATCH_PARTITIONS_TOUCHED_SQL = f"""
SELECT CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
       count(*) AS plays,
       count(*) FILTER (WHERE CAST(epoch_ms(ts) AS DATE)
                        < CAST(regexp_extract(path, '(\\d{{4}}-\\d{{2}}-\\d{{2}})-events', 1) AS DATE)) AS late_plays,
       count(DISTINCT path) AS files
FROM ({INCOMING_ACTIVITY_SQL}) WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY 1, 2
"""

UPSERT_SONG_CATALOG_SQL = f"""
WITH u AS ({SONG_UPDATES_SQL}),
b AS ({_star.DIM_SONGS_SQL})
SELECT song_id, title, year, duration, artist_id FROM b
WHERE song_id IS NULL OR song_id NOT IN (SELECT song_id FROM u)
UNION ALL SELECT song_id, title, year, duration, artist_id FROM u
"""

UPSERT_USERS_DIM_SQL = _star.DIM_USERS_SQL.replace("FROM listen_events", f"FROM ({ALL_ACTIVITY_SQL})")

USERS_CHANGED_BY_BATCH_SQL = f"""
WITH o AS ({_star.DIM_USERS_SQL}), n AS ({UPSERT_USERS_DIM_SQL})
SELECT n.user_id, o.level AS old_level, n.level AS new_level, o_seen IS NULL AS is_new
FROM n LEFT JOIN (SELECT *, true AS o_seen FROM o) o ON n.user_id IS NOT DISTINCT FROM o.user_id
WHERE o_seen IS NULL OR n.first_name IS DISTINCT FROM o.first_name OR n.last_name IS DISTINCT FROM o.last_name
   OR n.gender IS DISTINCT FROM o.gender OR n.level IS DISTINCT FROM o.level
"""

INCREMENTAL_LOG_LOAD_SQL = _star.FACT_SONGPLAYS_SQL.replace("FROM listen_events p", f"FROM ({ALL_ACTIVITY_SQL}) p")

NEW_SONG_FIRST_PLAYS_SQL = f"""
WITH u AS ({SONG_UPDATES_SQL}),
n AS (SELECT * FROM u WHERE song_id NOT IN (SELECT song_id FROM song_catalog WHERE song_id IS NOT NULL)),
i AS ({INCOMING_ACTIVITY_SQL})
SELECT n.song_id, min(i.ts) AS first_play_ts, count(*) AS plays,
       count(DISTINCT CASE WHEN i.userId <> '' THEN i.userId END) AS listeners
FROM i JOIN n ON i.song = n.title AND i.artist = n.artist_name AND i.length = n.duration
WHERE i.page = 'NextSong'
GROUP BY n.song_id
"""

INGEST_LAG_BY_HOUR_SQL = f"""
WITH l AS (
  SELECT DISTINCT path, line_no, modified, text FROM landing_log_lines WHERE NOT regexp_matches(text, '^\\s*$')),
p AS (
  SELECT epoch_us(modified) // 1000 AS landed,
         CASE WHEN json_valid(text) AND json_type(text, '$.ts') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(text, '$.ts') AS BIGINT) END AS ts
  FROM l)
SELECT CAST(epoch_ms(landed) AS DATE) AS landing_date, CAST(hour(epoch_ms(landed)) AS INTEGER) AS landing_hour,
       count(*) AS events, avg((landed - ts) / 60000.0) AS avg_lag_minutes,
       max((landed - ts) / 60000.0) AS max_lag_minutes,
       count(*) FILTER (WHERE (landed - ts) / 60000.0 > 1440) AS late_events
FROM p WHERE ts IS NOT NULL GROUP BY 1, 2
"""

SONG_CATALOG_HISTORY_SQL = f"""
WITH f AS ({parsed_json_sql(
    "SELECT path, modified, body FROM landing_song_files WHERE path LIKE '%.json' AND NOT regexp_matches(body, '^\\s*$')",
    "body", CATALOG_KINDS, keep="path, modified")}),
u AS (
  SELECT * FROM f WHERE song_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY song_id, modified ORDER BY path DESC) = 1),
v AS (
  SELECT song_id, title, year, duration, NULL AS modified FROM ({_star.DIM_SONGS_SQL})
  UNION ALL SELECT song_id, title, year, duration, modified FROM u),
l AS (
  SELECT *, lag((title, year, duration)) OVER w AS last, row_number() OVER w AS rn FROM v
  WINDOW w AS (PARTITION BY song_id ORDER BY modified NULLS FIRST)),
s AS (SELECT * FROM l WHERE rn = 1 OR (title, year, duration) IS DISTINCT FROM last)
SELECT song_id, title, year, duration, modified AS valid_from, lead(modified) OVER w AS valid_to,
       lead(modified) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY song_id ORDER BY modified NULLS FIRST)
"""

REDELIVERED_LOG_LINES_SQL = f"""
WITH i AS ({parsed_json_sql(
    "SELECT path, text FROM landing_log_lines WHERE json_valid(text) AND json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT'",
    "text", ACTIVITY_KINDS)})
SELECT path, count(*) AS lines, count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM listen_events e WHERE {" AND ".join(f"e.{n} IS NOT DISTINCT FROM i.{n}" for n, _ in ACTIVITY_KINDS)})) AS already_loaded
FROM i GROUP BY path
"""
