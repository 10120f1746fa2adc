"""How user accounts are used over time: parallel listening, and weekly states."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.functions.time import MS_PER_DAY, utc_day_number
from tunelake.operators.filters import has_text
from tunelake.operators.sequences import previous_values, running_sum
from tunelake.plans.star import plays
from tunelake.plans.trusted import TIME_IN_MS_SQL, time_in_ms
from tunelake.sources.parquet import overwrite_partitions, read_table_back
from tunelake.sources.scratch import scratch_folder
from tunelake.sources.tables import listen_events

#: No play sounds for longer than this, which keeps the end of a mistyped length within a long.
LONGEST_PLAY_MS = 1e18

FIRST_SNAPSHOT, LAST_SNAPSHOT = dt.date(2024, 10, 7), dt.date(2025, 3, 31)

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("plays_7d", T.LongType()),
    T.StructField("plays_total", T.LongType()),
    T.StructField("active_days_28d", T.IntegerType()),
    T.StructField("days_since_play", T.IntegerType()),
    T.StructField("cancelled", T.BooleanType()),
])


def sounding_spans(activity: DataFrame) -> DataFrame:
    """When music plays in each client session: (userId, sessionId, ts, until), without overlaps in a session.

    A play sounds for its length, or until the session's next play if that
    comes first. Plays without a finite length above 0 end others but are silent.
    """
    session = ["userId", "sessionId"]
    rows = plays(activity).where(has_text("userId") & F.col("sessionId").isNotNull() & F.col("ts").isNotNull())
    length = F.col("length")
    sounds = (length > 0) & (length < float("inf"))
    lasts = F.floor(F.least(length * 1000, F.lit(LONGEST_PLAY_MS)))
    times = rows.groupBy(*session, "ts").agg(F.max(F.when(sounds, lasts)).alias("lasts")).withColumn("back", -F.col("ts"))
    later = previous_values(times, session, ["back"], ["ts"])
    return later.where("lasts > 0").select(*session, "ts", F.least(F.col("ts") + F.col("lasts"), "prev_ts").alias("until"))


def simultaneous_streams(activity: DataFrame) -> DataFrame:
    """Users with music in two or more sessions at one moment: the most sessions, when first, and for how long.

    The number of sounding sessions changes where a span begins or ends; a
    running sum over these changes, kept in time buckets, gives it in between.
    """
    steps = F.array(
        F.struct(F.col("ts"), F.lit(1).alias("step")), F.struct(F.col("until").alias("ts"), F.lit(-1).alias("step"))
    )
    changes = sounding_spans(activity).select("userId", F.inline(steps)).groupBy("userId", "ts").agg(F.sum("step").alias("step"))
    level = running_sum(changes, ["userId"], ["ts"], "step", "sessions")
    since = previous_values(level, ["userId"], ["ts"], ["ts", "sessions"])
    lasted = F.col("ts") - F.col("prev_ts")
    return since.groupBy(F.col("userId").alias("user_id")).agg(
        F.max(F.struct("sessions", (-F.col("ts")).alias("earlier"))).alias("top"),
        F.coalesce(F.sum(F.when(F.col("prev_sessions") >= 2, lasted)), F.lit(0)).alias("overlap_ms"),
        F.coalesce(F.sum(F.when(F.col("prev_sessions") >= 1, lasted)), F.lit(0)).alias("listening_ms"),
    ).where(F.col("top.sessions") >= 2).select(
        "user_id", F.col("top.sessions").alias("peak_sessions"), (-F.col("top.earlier")).alias("peak_ts"), "overlap_ms", "listening_ms",
    )


def weekly_user_snapshot(activity: DataFrame, first: dt.date = FIRST_SNAPSHOT, last: dt.date = LAST_SNAPSHOT) -> DataFrame:
    """Each user's state at 00:00 UTC of ``first`` and every seventh day up to ``last``, quiet weeks included.

    Events are reduced to one row per user and day, then to one per user and
    week. A snapshot is a row of its own among a user's weeks and looks back over
    them, so events are never copied to each snapshot and later ones can't reach it.
    """
    start, count = (first - dt.date(1970, 1, 1)).days, (last - first).days // 7 + 1
    rows = activity.where(has_text("userId") & F.col("ts").isNotNull()).select("userId", "level", "page", time_in_ms().alias("ts"))
    play, unpaid = F.col("page") == "NextSong", F.coalesce(F.col("level") != "paid", F.lit(True))
    state = F.struct((-F.col("ts")).alias("back"), unpaid.alias("unpaid"), F.col("level").isNull().alias("unknown"), "level")
    days = rows.where(F.col("ts") < (start + 7 * (count - 1)) * MS_PER_DAY).groupBy("userId", utc_day_number("ts").alias("day")).agg(
        F.min(state).alias("latest"), F.count_if(play).alias("plays"), F.max(F.when(play, F.col("ts"))).alias("last_play"),
        F.coalesce(F.max(F.col("page") == "Cancellation Confirmation"), F.lit(False)).alias("cancelled"),
    )
    weeks = days.groupBy("userId", F.floor((F.col("day") - start) / 7).alias("week")).agg(
        F.min("latest").alias("latest"), F.sum("plays").alias("plays"), F.max("last_play").alias("last_play"),
        F.max("cancelled").alias("cancelled"), F.count("*").alias("days"),
    ).withColumn("snapshot", F.lit(False))
    since = weeks.groupBy("userId").agg(F.greatest(F.min("week") + 1, F.lit(0)).alias("first"))
    shots = since.select("userId", F.explode(F.sequence("first", F.lit(count - 1).cast("long"))).alias("week"), F.lit(True).alias("snapshot"))
    by_week = Window.partitionBy("userId").orderBy("week")
    before = by_week.rangeBetween(Window.unboundedPreceding, -1)
    at = (F.lit(start) + 7 * F.col("week")).cast("int")
    return weeks.unionByName(shots, allowMissingColumns=True).select(
        "snapshot", F.date_from_unix_date(at).alias("snapshot_date"), F.col("userId").alias("user_id"),
        F.min("latest").over(before).getField("level").alias("level"),
        F.coalesce(F.sum("plays").over(by_week.rangeBetween(-1, -1)), F.lit(0)).alias("plays_7d"),
        F.sum("plays").over(before).alias("plays_total"),
        F.coalesce(F.sum("days").over(by_week.rangeBetween(-4, -1)), F.lit(0)).cast("int").alias("active_days_28d"),
        F.floor((at.cast("long") * MS_PER_DAY - F.max("last_play").over(before)) / MS_PER_DAY).cast("int").alias("days_since_play"),
        F.max("cancelled").over(before).alias("cancelled"),
    ).where("snapshot").drop("snapshot")


def simultaneous_streams_at(spark: SparkSession, root: str) -> DataFrame:
    """simultaneous_streams over the lake's listen_events."""
    return simultaneous_streams(listen_events(spark, root))


def weekly_user_snapshot_at(spark: SparkSession, root: str) -> DataFrame:
    """Write the lake's weekly user snapshots by date, and read them back."""
    path = scratch_folder(spark, "user-snapshots")
    overwrite_partitions(weekly_user_snapshot(listen_events(spark, root)), path, ["snapshot_date"])
    return read_table_back(spark, path, SNAPSHOT_SCHEMA)


# DuckDB SQL stating each result, over views named like the lake tables; tests compare the queries with it.

SIMULTANEOUS_STREAMS_SQL = """
WITH p AS (
  SELECT userId, sessionId, ts,
         max(CASE WHEN length > 0 AND length < 'inf'::DOUBLE THEN CAST(floor(least(length * 1000, 1e18)) AS BIGINT) END) AS lasts
  FROM listen_events
  WHERE page = 'NextSong' AND userId <> '' AND sessionId IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
s AS (
  SELECT *, least(ts + lasts, lead(ts) OVER (PARTITION BY userId, sessionId ORDER BY ts)) AS until FROM p),
c AS (
  SELECT userId, ts, sum(step) AS step FROM (
    SELECT userId, ts, 1 AS step FROM s WHERE lasts > 0 UNION ALL SELECT userId, until, -1 FROM s WHERE lasts > 0)
  GROUP BY ALL),
o AS (
  SELECT userId, ts, sum(step) OVER w AS sessions, lead(ts) OVER w - ts AS ms FROM c WINDOW w AS (PARTITION BY userId ORDER BY ts))
SELECT userId AS user_id, CAST(max(sessions) AS BIGINT) AS peak_sessions, first(ts ORDER BY sessions DESC, ts) AS peak_ts,
       CAST(sum(ms) FILTER (WHERE sessions >= 2) AS BIGINT) AS overlap_ms,
       CAST(sum(ms) FILTER (WHERE sessions >= 1) AS BIGINT) AS listening_ms
FROM o GROUP BY userId HAVING max(sessions) >= 2
"""

WEEKLY_USER_SNAPSHOT_SQL = f"""
WITH e AS (
  SELECT userId, level, page, {TIME_IN_MS_SQL} AS ts FROM listen_events WHERE userId <> '' AND ts IS NOT NULL),
s AS (
  SELECT CAST(d AS DATE) AS snapshot_date, epoch_ms(d) AS cutoff
  FROM range(TIMESTAMP '2024-10-07', TIMESTAMP '2025-04-01', INTERVAL 7 DAY) r(d))
SELECT snapshot_date, userId AS user_id, first(level ORDER BY ts DESC, level IS DISTINCT FROM 'paid', level NULLS LAST) AS level,
       count(*) FILTER (WHERE page = 'NextSong' AND ts >= cutoff - 7 * 86400000) AS plays_7d,
       count(*) FILTER (WHERE page = 'NextSong') AS plays_total,
       CAST(count(DISTINCT ts // 86400000) FILTER (WHERE ts >= cutoff - 2419200000) AS INTEGER) AS active_days_28d,
       CAST((any_value(cutoff) - max(ts) FILTER (WHERE page = 'NextSong')) // 86400000 AS INTEGER) AS days_since_play,
       coalesce(bool_or(page = 'Cancellation Confirmation'), false) AS cancelled
FROM s JOIN e ON e.ts < s.cutoff GROUP BY snapshot_date, userId
"""
