"""Listening sessions: client sessions, gap-based sessions and what is played
together inside them.

A client session is a ``(userId, sessionId)`` pair with a user (non-empty,
non-null ``userId``), so a session id reused by two users gives two
sessions. Windows partitioned by a client session hold one session's rows,
which stay small even for the busiest user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.functions.time import MS_PER_HOUR, utc_date
from tunelake.operators.filters import has_text
from tunelake.operators.sequences import forward_fill, previous_values
from tunelake.operators.topk import top_k
from tunelake.sources.tables import listen_events

def _is_play():
    return F.col("page") == F.lit("NextSong")
SESSION_GAP_MS = 1_800_000
# Item numbers per bucket when finding the previous play of a session.
ITEMS_PER_BUCKET = 1_000


def session_summary(activity: DataFrame) -> DataFrame:
    """One row per client session: events, plays, first and last ts, span."""
    rows = activity.where(has_text("userId") & F.col("sessionId").isNotNull())
    out = rows.groupBy("userId", "sessionId").agg(
        F.count("*").alias("events"),
        F.count(F.when(_is_play(), 1)).alias("plays"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return out.select(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        "events", "plays", "first_ts", "last_ts",
        ((F.col("last_ts") - F.col("first_ts")) / F.lit(1000.0)).alias("duration_s"),
    )


def session_length_histogram(activity: DataFrame) -> DataFrame:
    """Number of client sessions per play count (0 included), with shares."""
    sessions = session_summary(activity)
    hist = sessions.groupBy("plays").agg(F.count("*").alias("sessions"))
    total = sessions.select(F.count("*")).scalar()
    return hist.withColumn("share", F.col("sessions") / total)


def shared_session_ids(activity: DataFrame) -> DataFrame:
    """Session ids used by two or more distinct users."""
    rows = activity.where(has_text("userId") & F.col("sessionId").isNotNull())
    per_user = rows.groupBy("sessionId", "userId").agg(F.count("*").alias("n"))
    out = per_user.groupBy("sessionId").agg(
        F.count("*").alias("users"), F.sum("n").cast("long").alias("events")
    )
    return out.where(F.col("users") >= 2).select(F.col("sessionId").alias("session_id"), "users", "events")


def sessionize_by_gap(activity: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions rebuilt from inactivity gaps, independent of client session ids.

    A session starts at a user's first row and wherever ts exceeds the
    previous row's ts by more than ``gap_ms``. Both the previous-row lookup and
    the carry of each session's start use the bucketed sequence operators, so a
    very active user is spread over many tasks.
    """
    rows = activity.where(has_text("userId") & F.col("ts").isNotNull()).select("userId", "ts", "sessionId")
    with_prev = previous_values(rows, ["userId"], ["ts"], ["ts"])
    starts = with_prev.withColumn(
        "_start",
        F.when(F.col("prev_ts").isNull() | ((F.col("ts") - F.col("prev_ts")) > F.lit(gap_ms)), F.col("ts")),
    ).drop("prev_ts")
    assigned = forward_fill(starts, ["userId"], ["ts"], "_start", "session_start")
    sessions = assigned.groupBy("userId", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count("*").alias("events"),
        F.count_distinct("sessionId").alias("client_sessions"),
    )
    w = Window.partitionBy("userId").orderBy("session_start")
    return sessions.select(
        F.col("userId").alias("user_id"), F.row_number().over(w).cast("int").alias("session_no"),
        "session_start", "session_end", "events", "client_sessions",
    )


def peak_concurrent_listeners(activity: DataFrame) -> DataFrame:
    """Per UTC date the most sessions open at one millisecond, and the first such millisecond.

    Gap-based sessions are cut at full hours, so each hour's running count of
    open sessions stands by itself and a busy day is spread over many tasks.
    """
    sessions = sessionize_by_gap(activity).select("session_start", "session_end")
    hours = F.sequence(F.floor(F.col("session_start") / MS_PER_HOUR), F.floor(F.col("session_end") / MS_PER_HOUR))
    begin = F.col("hour") * MS_PER_HOUR
    pieces = sessions.withColumn("hour", F.explode(hours)).select(
        "hour", F.greatest("session_start", begin).alias("opens"),
        F.least(F.col("session_end") + 1, begin + MS_PER_HOUR).alias("closes"),
    )
    steps = F.array(
        F.struct(F.col("opens").alias("ts"), F.lit(1).alias("step")), F.struct(F.col("closes").alias("ts"), F.lit(-1).alias("step"))
    )
    changes = pieces.select("hour", F.inline(steps)).groupBy("hour", "ts").agg(F.sum("step").alias("step"))
    open_now = F.sum("step").over(Window.partitionBy("hour").orderBy("ts"))
    return (
        changes.select("hour", "ts", open_now.alias("open"))
        .groupBy(utc_date(begin).alias("event_date"))
        .agg(F.max(F.struct("open", (-F.col("ts")).alias("earlier"))).alias("top"))
        .select("event_date", F.col("top.open").alias("peak"), (-F.col("top.earlier")).alias("peak_ts"))
    )


def song_skip_rate(activity: DataFrame) -> DataFrame:
    """Per (song, artist) the plays that the next play of the client session cut short.

    The next play is the session's first one at a later time; a session's last
    plays have none and do not count. Next times are found among the session's
    distinct times with the bucketed sequence operator, in reverse order.
    """
    session = ["userId", "sessionId", "ts"]
    rows = activity.where(
        _is_play() & has_text("userId") & F.col("sessionId").isNotNull() & F.col("ts").isNotNull()
    ).select(*session, "song", "artist", "length")
    times = rows.select(*session, (-F.col("ts")).alias("back")).distinct()
    later = previous_values(times, ["userId", "sessionId"], ["back"], ["ts"]).where(F.col("prev_ts").isNotNull())
    counted = rows.where(F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("length").isNotNull())
    skipped = (F.col("prev_ts") - F.col("ts")) / F.lit(1000.0) < F.col("length")
    return (
        counted.join(later.select(*session, "prev_ts"), session)
        .groupBy("song", "artist").agg(F.count("*").alias("plays"), F.count_if(skipped).alias("skipped"))
        .withColumn("skip_rate", F.col("skipped") / F.col("plays"))
    )


def transitions(activity: DataFrame) -> DataFrame:
    """(from_song, to_song) for each play and the next play in its client session.

    Plays are ordered by itemInSession, then ts; other pages are ignored and
    repeated rows stay in the order. The previous play is found with the
    bucketed sequence operator (buckets of item numbers), so even a session
    holding a large share of all plays is spread over many tasks.
    """
    rows = activity.where(
        _is_play() & has_text("userId") & F.col("sessionId").isNotNull()
        & F.col("itemInSession").isNotNull() & F.col("song").isNotNull()
    ).select("userId", "sessionId", "itemInSession", "ts", "song")
    ordered = rows.select(
        "userId", "sessionId", "itemInSession", F.col("ts").isNull().alias("_tn"),
        F.coalesce("ts", F.lit(0)).alias("_t"), "song",
    )
    with_prev = previous_values(
        ordered, ["userId", "sessionId"], ["itemInSession", "_tn", "_t", "song"], ["song"],
        bucket_ms=ITEMS_PER_BUCKET,
    )
    return with_prev.where(F.col("prev_song").isNotNull()).select(
        F.col("prev_song").alias("from_song"), F.col("song").alias("to_song")
    )


def song_transitions_top(activity: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most common (song, next song) pairs within sessions."""
    counts = transitions(activity).groupBy("from_song", "to_song").agg(F.count("*").alias("transitions"))
    return top_k(counts, k, [F.col("transitions").desc(), F.col("from_song"), F.col("to_song")])


def _session_songs(activity: DataFrame) -> DataFrame:
    return (
        activity.where(_is_play() & has_text("userId") & F.col("sessionId").isNotNull() & F.col("song").isNotNull())
        .select("userId", "sessionId", "song").distinct()
    )


def _pair_counts(session_songs: DataFrame) -> DataFrame:
    a = session_songs.select("userId", "sessionId", F.col("song").alias("song_a"))
    b = session_songs.select("userId", "sessionId", F.col("song").alias("song_b"))
    pairs = a.join(b, ["userId", "sessionId"]).where(F.col("song_a") < F.col("song_b"))
    return pairs.groupBy("song_a", "song_b").agg(F.count("*").alias("sessions"))


def session_song_pairs(activity: DataFrame, k: int = 100, first_candidates: int = 500) -> DataFrame:
    """The ``k`` pairs of different songs heard in the most sessions together.

    Pairs are only formed among *candidate* songs, never among all songs of a
    session. A pair's count is at most the session count of either song, so
    once ``k`` pairs with at least T sessions are known, songs heard in fewer
    than T sessions cannot enter the answer. Starting from the most-heard
    songs, the candidate set grows to every song with at least T sessions
    until that bound holds, which makes the result exact.
    """
    songs = _session_songs(activity)
    reach = songs.groupBy("song").agg(F.count("*").alias("n"))
    order = [F.col("sessions").desc(), F.col("song_a"), F.col("song_b")]

    candidates = reach.orderBy(F.col("n").desc(), F.col("song")).limit(first_candidates)
    while True:
        chosen = songs.join(candidates.select("song"), "song", "left_semi")
        best = top_k(_pair_counts(chosen), k, order)
        kth = best.where(F.col("rank") == k).select("sessions").collect()
        threshold = kth[0][0] if kth else 1
        size = candidates.count()
        needed = reach.where(F.col("n") >= threshold).count()
        if needed <= size:
            return best.select("rank", "song_a", "song_b", "sessions")
        candidates = reach.where(F.col("n") >= threshold)


def session_summary_at(spark: SparkSession, root: str) -> DataFrame:
    """session_summary over the lake's listen_events."""
    return session_summary(listen_events(spark, root))


def session_length_histogram_at(spark: SparkSession, root: str) -> DataFrame:
    """session_length_histogram over the lake's listen_events."""
    return session_length_histogram(listen_events(spark, root))


def shared_session_ids_at(spark: SparkSession, root: str) -> DataFrame:
    """shared_session_ids over the lake's listen_events."""
    return shared_session_ids(listen_events(spark, root))


def sessionize_by_gap_at(spark: SparkSession, root: str) -> DataFrame:
    """sessionize_by_gap over the lake's listen_events."""
    return sessionize_by_gap(listen_events(spark, root))


def song_transitions_top_at(spark: SparkSession, root: str) -> DataFrame:
    """song_transitions_top over the lake's listen_events."""
    return song_transitions_top(listen_events(spark, root))


def session_song_pairs_at(spark: SparkSession, root: str) -> DataFrame:
    """session_song_pairs over the lake's listen_events."""
    return session_song_pairs(listen_events(spark, root))


def peak_concurrent_listeners_at(spark: SparkSession, root: str) -> DataFrame:
    """peak_concurrent_listeners over the lake's listen_events."""
    return peak_concurrent_listeners(listen_events(spark, root))


def song_skip_rate_at(spark: SparkSession, root: str) -> DataFrame:
    """song_skip_rate over the lake's listen_events."""
    return song_skip_rate(listen_events(spark, root))


# DuckDB SQL stating each result, over views named like the lake tables; tests compare the queries with it.

SESSION_SUMMARY_SQL = """
SELECT userId AS user_id, sessionId AS session_id, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays, min(ts) AS first_ts, max(ts) AS last_ts,
       (max(ts) - min(ts)) / 1000.0 AS duration_s
FROM listen_events WHERE userId <> '' AND sessionId IS NOT NULL
GROUP BY userId, sessionId
"""

SESSION_LENGTH_HISTOGRAM_SQL = f"""
WITH s AS ({SESSION_SUMMARY_SQL})
SELECT plays, count(*) AS sessions, count(*) / (SELECT count(*) FROM s) AS share
FROM s GROUP BY plays
"""

SHARED_SESSION_IDS_SQL = """
SELECT sessionId AS session_id, count(DISTINCT userId) AS users, count(*) AS events
FROM listen_events WHERE userId <> '' AND sessionId IS NOT NULL
GROUP BY sessionId HAVING count(DISTINCT userId) >= 2
"""

SESSIONIZE_BY_GAP_SQL = """
WITH r AS (
  SELECT userId, ts, sessionId, lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS prev_ts
  FROM listen_events WHERE userId <> '' AND ts IS NOT NULL),
s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session_no
  FROM r)
SELECT userId AS user_id, CAST(session_no AS INTEGER) AS session_no, min(ts) AS session_start,
       max(ts) AS session_end, count(*) AS events, count(DISTINCT sessionId) AS client_sessions
FROM s GROUP BY userId, session_no
"""

SONG_TRANSITIONS_TOP_SQL = """
WITH p AS (
  SELECT song AS from_song,
         lead(song) OVER (PARTITION BY userId, sessionId ORDER BY itemInSession, ts, song) AS to_song
  FROM listen_events
  WHERE page = 'NextSong' AND userId <> '' AND sessionId IS NOT NULL
    AND itemInSession IS NOT NULL AND song IS NOT NULL),
c AS (SELECT from_song, to_song, count(*) AS transitions FROM p WHERE to_song IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY transitions DESC, from_song, to_song) AS INTEGER) AS rank,
       from_song, to_song, transitions
FROM c ORDER BY transitions DESC, from_song, to_song LIMIT 50
"""

SESSION_SONG_PAIRS_SQL = """
WITH s AS (
  SELECT DISTINCT userId, sessionId, song FROM listen_events
  WHERE page = 'NextSong' AND userId <> '' AND sessionId IS NOT NULL AND song IS NOT NULL),
c AS (
  SELECT a.song AS song_a, b.song AS song_b, count(*) AS sessions
  FROM s a JOIN s b ON a.userId = b.userId AND a.sessionId = b.sessionId AND a.song < b.song
  GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, song_a, song_b) AS INTEGER) AS rank,
       song_a, song_b, sessions
FROM c ORDER BY sessions DESC, song_a, song_b LIMIT 100
"""

PEAK_CONCURRENT_LISTENERS_SQL = f"""
WITH s AS (
  SELECT session_start, session_end, CAST(floor(session_start / 86400000.0) AS BIGINT) AS first_day,
         CAST(floor(session_end / 86400000.0) AS BIGINT) AS last_day
  FROM ({SESSIONIZE_BY_GAP_SQL})),
d AS (SELECT *, unnest(generate_series(first_day, last_day)) AS day FROM s),
t AS (SELECT DISTINCT day, greatest(session_start, day * 86400000) AS ts FROM d),
n AS (
  SELECT t.day, t.ts, count(*) AS open FROM t JOIN d ON t.day = d.day AND t.ts BETWEEN d.session_start AND d.session_end
  GROUP BY ALL)
SELECT CAST(epoch_ms(day * 86400000) AS DATE) AS event_date, open AS peak, ts AS peak_ts
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY open DESC, ts) AS rn FROM n) WHERE rn = 1
"""

SONG_SKIP_RATE_SQL = """
WITH p AS (
  SELECT song, artist, length, ts, min(ts) OVER (PARTITION BY userId, sessionId ORDER BY ts
           RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ts
  FROM listen_events WHERE page = 'NextSong' AND userId <> '' AND sessionId IS NOT NULL AND ts IS NOT NULL)
SELECT song, artist, count(*) AS plays, count(*) FILTER (WHERE (next_ts - ts) / 1000.0 < length) AS skipped,
       count(*) FILTER (WHERE (next_ts - ts) / 1000.0 < length) / count(*) AS skip_rate
FROM p WHERE next_ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
GROUP BY song, artist
"""
