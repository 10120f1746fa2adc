"""Per-user reports: activity profiles, plan changes, cancellations, retention.

A *user* is a non-empty, non-null ``userId`` compared as exact text, and a
*play* a row whose page is exactly ``NextSong``. Dates are UTC.

Orderings inside one user's history use the bucketed sequence operators, so
a user with a large share of all rows never lands in a single task. Reports
that only need per-user totals are plain aggregations, reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.functions.time import MS_PER_DAY, utc_date
from tunelake.operators.dedup import desc_nulls_last
from tunelake.operators.filters import has_text
from tunelake.operators.sequences import previous_values
from tunelake.sources.tables import listen_events

def _is_play():
    return F.col("page") == F.lit("NextSong")


def _user_rows(activity: DataFrame) -> DataFrame:
    return activity.where(has_text("userId"))


def user_activity_summary(activity: DataFrame) -> DataFrame:
    """One profile row per user over the whole log.

    Totals, distinct active days and distinct songs are three aggregations by
    user (each reduced map-side) joined on ``userId``; all three come out
    hash-partitioned by user, so the joins add no shuffle.
    """
    rows = _user_rows(activity)
    level_rank = (
        F.when(F.col("level") == "paid", 0).when(F.col("level") == "free", 1)
        .when(F.col("level").isNotNull(), 2).otherwise(3)
    )
    latest = F.struct(*desc_nulls_last("ts"), level_rank, F.col("level"))
    totals = rows.groupBy("userId").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("events"),
        F.count(F.when(_is_play(), 1)).alias("plays"),
        F.count(F.when(F.col("page") == "Thumbs Up", 1)).alias("thumbs_up"),
        F.count(F.when(F.col("page") == "Thumbs Down", 1)).alias("thumbs_down"),
        F.min(F.when(F.col("ts").isNotNull(), latest)).getField("level").alias("last_level"),
    )
    days = (
        rows.where(F.col("ts").isNotNull())
        .select("userId", utc_date("ts").alias("d")).distinct()
        .groupBy("userId").agg(F.count("*").alias("active_days"))
    )
    songs = (
        rows.where(_is_play() & F.col("song").isNotNull() & F.col("artist").isNotNull())
        .select("userId", "song", "artist").distinct()
        .groupBy("userId").agg(F.count("*").alias("distinct_songs"))
    )
    out = totals.join(days, "userId", "left").join(songs, "userId", "left")
    return out.select(
        F.col("userId").alias("user_id"), "first_ts", "last_ts",
        F.coalesce("active_days", F.lit(0)).alias("active_days"), "events", "plays",
        F.coalesce("distinct_songs", F.lit(0)).alias("distinct_songs"),
        "thumbs_up", "thumbs_down", "last_level",
    )


def cancelled_users(activity: DataFrame) -> DataFrame:
    """Users with a 'Cancellation Confirmation', their level then, and their
    plays and active days before it."""
    rows = _user_rows(activity)
    cancel = (
        rows.where((F.col("page") == "Cancellation Confirmation") & F.col("ts").isNotNull())
        .groupBy("userId")
        .agg(F.min(F.struct("ts", F.col("level").isNull().alias("n"), "level")).alias("c"))
        .select("userId", F.col("c.ts").alias("cancel_ts"), F.col("c.level").alias("level_at_cancel"))
    )
    history = rows.select("userId", "ts", "page").join(cancel, "userId")
    before = history.groupBy("userId", "cancel_ts", "level_at_cancel").agg(
        F.count(F.when(_is_play() & (F.col("ts") < F.col("cancel_ts")), 1)).alias("plays_before"),
        F.count_distinct(F.when(F.col("ts") <= F.col("cancel_ts"), utc_date("ts"))).alias("days_active"),
    )
    return before.select(
        F.col("userId").alias("user_id"), "cancel_ts", "level_at_cancel", "plays_before", "days_active"
    )


def _level_rows(activity: DataFrame) -> DataFrame:
    """Rows with a user, ts and level, with null-last sort helpers for the
    (ts, sessionId, itemInSession) order."""
    return activity.where(has_text("userId") & F.col("ts").isNotNull() & F.col("level").isNotNull()).select(
        "userId", "ts", "level",
        F.col("sessionId").isNull().alias("_sn"), F.coalesce("sessionId", F.lit(0)).alias("_s"),
        F.col("itemInSession").isNull().alias("_in"), F.coalesce("itemInSession", F.lit(0)).alias("_i"),
    )


_LEVEL_ORDER = ["ts", "_sn", "_s", "_in", "_i", "level"]


def level_run_starts(activity: DataFrame) -> DataFrame:
    """Rows where a user's level differs from their previous row's level
    (including each user's first row): the starts of maximal level runs."""
    rows = _level_rows(activity)
    with_prev = previous_values(rows, ["userId"], _LEVEL_ORDER, ["level"])
    return with_prev.where(
        F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level"))
    )


def users_level_history(activity: DataFrame) -> DataFrame:
    """Slowly changing history of each user's level: one row per run.

    Only run starts survive the bucketed lag, and a user changes plan rarely,
    so the per-user window that finds each run's end is small.
    """
    starts = level_run_starts(activity)
    w = Window.partitionBy("userId").orderBy(*_LEVEL_ORDER)
    nxt = F.lead("ts").over(w)
    return starts.select(
        F.col("userId").alias("user_id"), "level", F.col("ts").alias("valid_from"),
        nxt.alias("valid_to"), nxt.isNull().alias("is_current"),
    )


def free_to_paid_conversions(activity: DataFrame) -> DataFrame:
    """Users with a 'paid' row right after a 'free' row, with the first such time."""
    levels = activity.where(F.col("level").isin("free", "paid"))
    rows = _level_rows(levels)
    with_prev = previous_values(rows, ["userId"], _LEVEL_ORDER, ["level"])
    conv = (F.col("level") == "paid") & (F.col("prev_level") == "free")
    per_user = with_prev.groupBy("userId").agg(
        F.min("ts").alias("first_seen_ts"),
        F.min(F.when(conv, F.col("ts"))).alias("first_conversion_ts"),
        F.count(F.when(conv, 1)).alias("conversions"),
    )
    return per_user.where(F.col("conversions") > 0).select(
        F.col("userId").alias("user_id"), "first_seen_ts", "first_conversion_ts",
        ((F.col("first_conversion_ts") - F.col("first_seen_ts")) / F.lit(MS_PER_DAY)).alias("days_to_convert"),
        "conversions",
    )


def upgrade_funnel(activity: DataFrame) -> DataFrame:
    """Per UTC month: users who opened 'Upgrade', and those who submitted an
    upgrade later in the same session and month.

    A session submits when its first 'Upgrade' that month precedes its last
    'Submit Upgrade' that month, so one aggregation per (user, session, month)
    answers it without ordering rows.
    """
    rows = activity.where(has_text("userId") & F.col("ts").isNotNull() & F.col("page").isin("Upgrade", "Submit Upgrade"))
    day = utc_date("ts")
    per_session = rows.groupBy(
        F.year(day).alias("year"), F.month(day).alias("month"), "userId", "sessionId"
    ).agg(
        F.min(F.when(F.col("page") == "Upgrade", F.col("ts"))).alias("opened"),
        F.max(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("submitted"),
    )
    per_user = per_session.where(F.col("opened").isNotNull()).groupBy("year", "month", "userId").agg(
        F.max(F.when(F.col("submitted") > F.col("opened"), 1).otherwise(0)).alias("did_submit")
    )
    return per_user.groupBy("year", "month").agg(
        F.count("*").alias("viewed"), F.sum("did_submit").cast("long").alias("submitted")
    ).withColumn("rate", F.col("submitted") / F.col("viewed"))


def listening_streaks(activity: DataFrame) -> DataFrame:
    """Each user's longest run of consecutive play dates.

    Rows are first reduced to distinct (user, date), which is bounded by the
    calendar, then numbered: date minus row number is constant along a run.
    """
    days = (
        activity.where(_is_play() & has_text("userId") & F.col("ts").isNotNull())
        .select("userId", utc_date("ts").alias("d")).distinct()
    )
    w = Window.partitionBy("userId").orderBy("d")
    islands = days.withColumn("grp", F.date_sub("d", F.row_number().over(w).cast("int")))
    runs = islands.groupBy("userId", "grp").agg(F.min("d").alias("start"), F.count("*").alias("n"))
    best = runs.groupBy("userId").agg(
        F.min(F.struct((F.lit(0) - F.col("n")).alias("neg"), F.col("start"))).alias("b"),
        F.sum("n").alias("play_days"),
    )
    return best.select(
        F.col("userId").alias("user_id"), (F.lit(0) - F.col("b.neg")).cast("int").alias("longest_days"),
        F.col("b.start").alias("streak_start"), F.col("play_days").cast("int").alias("play_days"),
    )


def weekly_retention_cohorts(activity: DataFrame) -> DataFrame:
    """Users per first-play week (Mondays, UTC) still playing k weeks later."""
    rows = activity.where(_is_play() & has_text("userId") & F.col("ts").isNotNull())
    day = utc_date("ts")
    monday = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    weeks = rows.select("userId", monday.alias("wk")).distinct()
    first = weeks.groupBy("userId").agg(F.min("wk").alias("cohort_week"))
    active = weeks.join(first, "userId").select(
        "cohort_week", (F.datediff("wk", "cohort_week") / 7).cast("int").alias("week_offset"), "userId"
    )
    sizes = first.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    counts = active.groupBy("cohort_week", "week_offset").agg(F.count("*").alias("active_users"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def repeat_listen_share(activity: DataFrame) -> DataFrame:
    """How often each user replays a (song, artist) they already played.

    In a group of n plays of one song by one user exactly n - 1 are repeats,
    whatever their order, so the answer is an aggregation per (user, song,
    artist) and needs no ordering of rows.
    """
    rows = activity.where(
        _is_play() & has_text("userId") & F.col("ts").isNotNull()
        & F.col("song").isNotNull() & F.col("artist").isNotNull()
    )
    per_song = rows.groupBy("userId", "song", "artist").agg(F.count("*").alias("n"))
    per_user = per_song.groupBy("userId").agg(
        F.sum("n").cast("long").alias("plays"), F.sum(F.col("n") - 1).cast("long").alias("repeats")
    )
    return per_user.select(
        F.col("userId").alias("user_id"), "plays", "repeats",
        (F.col("repeats") / F.col("plays")).alias("repeat_share"),
    )


def user_activity_summary_at(spark: SparkSession, root: str) -> DataFrame:
    """user_activity_summary over the lake's listen_events."""
    return user_activity_summary(listen_events(spark, root))


def cancelled_users_at(spark: SparkSession, root: str) -> DataFrame:
    """cancelled_users over the lake's listen_events."""
    return cancelled_users(listen_events(spark, root))


def users_level_history_at(spark: SparkSession, root: str) -> DataFrame:
    """users_level_history over the lake's listen_events."""
    return users_level_history(listen_events(spark, root))


def free_to_paid_conversions_at(spark: SparkSession, root: str) -> DataFrame:
    """free_to_paid_conversions over the lake's listen_events."""
    return free_to_paid_conversions(listen_events(spark, root))


def upgrade_funnel_at(spark: SparkSession, root: str) -> DataFrame:
    """upgrade_funnel over the lake's listen_events."""
    return upgrade_funnel(listen_events(spark, root))


def listening_streaks_at(spark: SparkSession, root: str) -> DataFrame:
    """listening_streaks over the lake's listen_events."""
    return listening_streaks(listen_events(spark, root))


def weekly_retention_cohorts_at(spark: SparkSession, root: str) -> DataFrame:
    """weekly_retention_cohorts over the lake's listen_events."""
    return weekly_retention_cohorts(listen_events(spark, root))


def repeat_listen_share_at(spark: SparkSession, root: str) -> DataFrame:
    """repeat_listen_share over the lake's listen_events."""
    return repeat_listen_share(listen_events(spark, root))


# DuckDB SQL stating each result, over views named like the lake tables; tests compare the queries with it.

_DATE = "CAST(epoch_ms(ts) AS DATE)"

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH last AS (
  SELECT userId, level AS last_level FROM (
    SELECT userId, level, row_number() OVER (PARTITION BY userId ORDER BY ts DESC,
             CASE WHEN level = 'paid' THEN 0 WHEN level = 'free' THEN 1
                  WHEN level IS NOT NULL THEN 2 ELSE 3 END, level) AS rn
    FROM listen_events WHERE userId <> '' AND ts IS NOT NULL)
  WHERE rn = 1)
SELECT userId AS user_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT {_DATE}) AS active_days, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
                           THEN (song, artist) END) AS distinct_songs,
       count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
       any_value(last.last_level) AS last_level
FROM listen_events LEFT JOIN last USING (userId)
WHERE userId <> ''
GROUP BY userId
"""

CANCELLED_USERS_SQL = f"""
WITH c AS (
  SELECT userId, ts AS cancel_ts, level AS level_at_cancel FROM (
    SELECT userId, ts, level, row_number() OVER (PARTITION BY userId ORDER BY ts, level ASC NULLS LAST) rn
    FROM listen_events
    WHERE userId <> '' AND page = 'Cancellation Confirmation' AND ts IS NOT NULL)
  WHERE rn = 1)
SELECT c.userId AS user_id, c.cancel_ts, c.level_at_cancel,
       count(*) FILTER (WHERE e.page = 'NextSong' AND e.ts < c.cancel_ts) AS plays_before,
       count(DISTINCT CASE WHEN e.ts <= c.cancel_ts THEN CAST(epoch_ms(e.ts) AS DATE) END) AS days_active
FROM c JOIN listen_events e ON e.userId = c.userId
GROUP BY 1, 2, 3
"""

USERS_LEVEL_HISTORY_SQL = """
WITH r AS (
  SELECT userId, ts, level,
         lag(level) OVER w AS prev_level
  FROM listen_events
  WHERE userId <> '' AND ts IS NOT NULL AND level IS NOT NULL
  WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId NULLS LAST, itemInSession NULLS LAST, level)),
s AS (SELECT * FROM r WHERE prev_level IS NULL OR prev_level <> level)
SELECT userId AS user_id, level, ts AS valid_from,
       lead(ts) OVER (PARTITION BY userId ORDER BY ts) AS valid_to,
       lead(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL AS is_current
FROM s
"""

FREE_TO_PAID_CONVERSIONS_SQL = """
WITH r AS (
  SELECT userId, ts, level,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId NULLS LAST,
                          itemInSession NULLS LAST, level) AS prev_level
  FROM listen_events
  WHERE userId <> '' AND ts IS NOT NULL AND level IN ('free', 'paid'))
SELECT userId AS user_id, min(ts) AS first_seen_ts,
       min(ts) FILTER (WHERE level = 'paid' AND prev_level = 'free') AS first_conversion_ts,
       (min(ts) FILTER (WHERE level = 'paid' AND prev_level = 'free') - min(ts)) / 86400000.0 AS days_to_convert,
       count(*) FILTER (WHERE level = 'paid' AND prev_level = 'free') AS conversions
FROM r GROUP BY userId
HAVING count(*) FILTER (WHERE level = 'paid' AND prev_level = 'free') > 0
"""

UPGRADE_FUNNEL_SQL = f"""
WITH e AS (
  SELECT userId, sessionId, ts, page, CAST(year({_DATE}) AS INTEGER) AS year,
         CAST(month({_DATE}) AS INTEGER) AS month
  FROM listen_events WHERE userId <> '' AND ts IS NOT NULL),
v AS (SELECT DISTINCT year, month, userId FROM e WHERE page = 'Upgrade'),
s AS (
  SELECT DISTINCT u.year, u.month, u.userId FROM e u JOIN e s
    ON u.userId = s.userId AND u.sessionId = s.sessionId AND u.year = s.year AND u.month = s.month
   AND s.ts > u.ts
  WHERE u.page = 'Upgrade' AND s.page = 'Submit Upgrade')
SELECT v.year, v.month, count(*) AS viewed, count(s.userId) AS submitted,
       count(s.userId) / count(*) AS rate
FROM v LEFT JOIN s USING (year, month, userId)
GROUP BY 1, 2
"""

LISTENING_STREAKS_SQL = f"""
WITH d AS (
  SELECT DISTINCT userId, {_DATE} AS d FROM listen_events
  WHERE page = 'NextSong' AND userId <> '' AND ts IS NOT NULL),
g AS (SELECT userId, d, d - CAST(row_number() OVER (PARTITION BY userId ORDER BY d) AS INTEGER) AS grp FROM d),
runs AS (SELECT userId, grp, min(d) AS start, count(*) AS n FROM g GROUP BY 1, 2)
SELECT userId AS user_id, CAST(max(n) AS INTEGER) AS longest_days,
       arg_min(start, (-n, start)) AS streak_start, CAST(sum(n) AS INTEGER) AS play_days
FROM runs GROUP BY userId
"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH w AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', {_DATE}) AS DATE) AS wk FROM listen_events
  WHERE page = 'NextSong' AND userId <> '' AND ts IS NOT NULL),
f AS (SELECT userId, min(wk) AS cohort_week FROM w GROUP BY userId),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_week, CAST((w.wk - f.cohort_week) / 7 AS INTEGER) AS week_offset,
       sz.cohort_size, count(*) AS active_users, count(*) / sz.cohort_size AS retention
FROM w JOIN f USING (userId) JOIN sz USING (cohort_week)
GROUP BY 1, 2, 3
"""

REPEAT_LISTEN_SHARE_SQL = """
WITH p AS (
  SELECT userId, row_number() OVER (PARTITION BY userId, song, artist ORDER BY ts, sessionId, itemInSession) AS k
  FROM listen_events
  WHERE page = 'NextSong' AND userId <> '' AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL)
SELECT userId AS user_id, count(*) AS plays, count(*) FILTER (WHERE k > 1) AS repeats,
       (count(*) FILTER (WHERE k > 1)) / count(*) AS repeat_share
FROM p GROUP BY userId
"""
