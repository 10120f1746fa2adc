"""Engagement reports over the activity log: who is active, where, on what.

Conventions shared by every report here:

* a *play* is a row whose page is exactly ``NextSong``; repeated rows count;
* a *user* is a non-empty, non-null ``userId`` compared as exact text;
* dates and hours are UTC, from ``ts`` in epoch milliseconds.

Distinct-user counts that share a grouping are computed in two aggregation
steps, first per (group, user) and then per group. The first step is a
partial aggregate, so even a user holding a large share of the rows is
reduced map-side before any shuffle, and no ``Expand`` of the input is needed
for several distinct counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.time import utc_date, utc_hour
from tunelake.operators.filters import has_text
from tunelake.plans.star import plays
from tunelake.sources.tables import listen_events




def user_or_null(column: str = "userId") -> F.Column:
    """The user key, or null for logged-out rows ('' or null userId)."""
    return F.when(has_text(column), F.col(column))


def is_play() -> F.Column:
    """1 for a play, else 0 (null pages are not plays)."""
    return F.when(F.col("page") == F.lit("NextSong"), 1).otherwise(0)


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Per UTC date: distinct active users, distinct listeners and all plays."""
    rows = activity.where(F.col("ts").isNotNull()).select(
        utc_date("ts").alias("event_date"), user_or_null().alias("user"), is_play().alias("play")
    )
    per_user = rows.groupBy("event_date", "user").agg(F.sum("play").alias("plays"))
    return (
        per_user.groupBy("event_date")
        .agg(
            F.count("user").alias("active_users"),
            F.count(F.when(F.col("plays") > 0, F.col("user"))).alias("listeners"),
            F.sum("plays").cast("long").alias("plays"),
        )
        .where(F.col("active_users") > 0)
    )


def monthly_active_users(activity: DataFrame) -> DataFrame:
    """Per UTC (year, month): listeners, and listeners at each level."""
    rows = plays(activity).where(F.col("ts").isNotNull() & has_text("userId"))
    day = utc_date("ts")
    per_user = rows.groupBy(
        F.year(day).alias("year"), F.month(day).alias("month"), F.col("userId")
    ).agg(
        F.max(F.when(F.col("level") == "paid", 1).otherwise(0)).alias("paid"),
        F.max(F.when(F.col("level") == "free", 1).otherwise(0)).alias("free"),
    )
    return per_user.groupBy("year", "month").agg(
        F.count("*").alias("listeners"),
        F.sum("paid").cast("long").alias("paid_listeners"),
        F.sum("free").cast("long").alias("free_listeners"),
    )


def level_mix_daily(activity: DataFrame) -> DataFrame:
    """Per UTC date: plays, plays at each level, and the paid share."""
    rows = plays(activity).where(F.col("ts").isNotNull())
    out = rows.groupBy(utc_date("ts").alias("event_date")).agg(
        F.count("*").alias("plays"),
        F.count(F.when(F.col("level") == "paid", 1)).alias("paid_plays"),
        F.count(F.when(F.col("level") == "free", 1)).alias("free_plays"),
    )
    return out.withColumn("paid_share", F.col("paid_plays") / F.col("plays"))


def plays_by_location(activity: DataFrame) -> DataFrame:
    """Per listener location (null is a group): plays and distinct listeners."""
    rows = plays(activity).select("location", user_or_null().alias("user"))
    per_user = rows.groupBy("location", "user").agg(F.count("*").alias("plays"))
    return per_user.groupBy("location").agg(
        F.sum("plays").cast("long").alias("plays"), F.count("user").alias("listeners")
    )


def user_agent_share(activity: DataFrame) -> DataFrame:
    """Per client string (null is a group): users, plays and share of all plays."""
    play_rows = plays(activity)
    rows = play_rows.select(F.col("userAgent").alias("user_agent"), user_or_null().alias("user"))
    per_user = rows.groupBy("user_agent", "user").agg(F.count("*").alias("plays"))
    total = play_rows.select(F.count("*")).scalar()
    return (
        per_user.groupBy("user_agent")
        .agg(F.count("user").alias("users"), F.sum("plays").cast("long").alias("plays"))
        .withColumn("play_share", F.col("plays") / total)
    )


def plays_rollup_gender_level(activity: DataFrame) -> DataFrame:
    """Plays and users per (gender, level), per gender, and in total.

    Rows are first reduced to one per (gender, level, user), then rolled up;
    the distinct count over that reduced input keeps a user who played at both
    levels from counting twice in the gender subtotal.
    """
    rows = plays(activity).select("gender", "level", user_or_null().alias("user"))
    reduced = rows.groupBy("gender", "level", "user").agg(F.count("*").alias("plays"))
    return reduced.rollup("gender", "level").agg(
        (F.grouping("gender") == 1).alias("gender_total"),
        (F.grouping("level") == 1).alias("level_total"),
        F.sum("plays").cast("long").alias("plays"),
        F.count_distinct("user").alias("users"),
    ).select("gender", "level", "gender_total", "level_total", "plays", "users")


def daily_plays_rolling_7d(activity: DataFrame) -> DataFrame:
    """Plays per UTC date with a trailing seven-date mean, gaps filled with 0.

    The mean is computed without a global window: every daily row is copied to
    the seven dates it contributes to and summed per target date, so the work
    stays spread over the cluster. Dates before the first play are absent, so
    the divisor is min(7, days since the first date + 1).
    """
    rows = plays(activity).where(F.col("ts").isNotNull()).select(utc_date("ts").alias("event_date"))
    daily = rows.groupBy("event_date").agg(F.count("*").alias("plays"))
    first_day = daily.select(F.min("event_date")).scalar()
    last_day = daily.select(F.max("event_date")).scalar()
    calendar = daily.agg(
        F.explode(F.sequence(F.min("event_date"), F.max("event_date"), F.expr("INTERVAL 1 DAY"))).alias("event_date")
    )
    filled = calendar.join(daily, "event_date", "left").select(
        "event_date", F.coalesce("plays", F.lit(0)).alias("plays")
    )
    spread = filled.select(
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("k"), "event_date", "plays"
    ).select(F.date_add("event_date", F.col("k")).alias("target"), "k", "plays")
    sums = (
        spread.where(F.col("target") <= last_day)
        .groupBy(F.col("target").alias("event_date"))
        .agg(
            F.sum(F.when(F.col("k") == 0, F.col("plays"))).cast("long").alias("plays"),
            F.sum("plays").alias("window_plays"),
        )
    )
    days_in = F.least(F.lit(7), F.datediff("event_date", first_day) + 1)
    return sums.select("event_date", "plays", (F.col("window_plays") / days_in).alias("avg_7d"))


def error_rate_by_agent(activity: DataFrame) -> DataFrame:
    """Per client string: all events, error-page events and their ratio."""
    out = activity.groupBy(F.col("userAgent").alias("user_agent")).agg(
        F.count("*").alias("events"),
        F.count(F.when(F.col("page") == "Error", 1)).alias("errors"),
    )
    return out.withColumn("error_rate", F.col("errors") / F.col("events"))


def plays_by_hour_weekday(activity: DataFrame) -> DataFrame:
    """Listening heat map: plays per (weekday 1 = Sunday, UTC hour) and share."""
    rows = plays(activity).where(F.col("ts").isNotNull())
    out = rows.groupBy(
        F.dayofweek(utc_date("ts")).alias("weekday"), utc_hour("ts").alias("hour")
    ).agg(F.count("*").alias("plays"))
    total = rows.select(F.count("*")).scalar()
    return out.withColumn("share", F.col("plays") / total)


def late_arrival_report(activity: DataFrame) -> DataFrame:
    """Rows per number of days between an event's UTC date and its file's date.

    The file date is the ``YYYY-MM-DD`` before ``-events`` in the file name.
    Only positive delays are reported; ts in seconds reads as 1970 and so
    shows up as very late.
    """
    file_date = F.to_date(F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})-events", 1), "yyyy-MM-dd")
    rows = activity.where(F.col("ts").isNotNull()).select(
        F.datediff(file_date, utc_date("ts")).alias("days_late")
    )
    return rows.where(F.col("days_late") > 0).groupBy("days_late").agg(F.count("*").alias("events"))


def dedup_listen_events(activity: DataFrame, task_rows: int = 500_000) -> DataFrame:
    """Distinct rows over every column, so lines written twice load once.

    Few rows repeat, so a task keeps nearly all that it reads in memory. Rows are
    spread by their values first, about ``task_rows`` to a task at any size of the log.
    """
    least = int(activity.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(least, math.ceil(activity.count() / task_rows))
    return activity.repartition(tasks, *activity.columns).distinct()


def daily_active_users_at(spark: SparkSession, root: str) -> DataFrame:
    """daily_active_users over the lake's listen_events."""
    return daily_active_users(listen_events(spark, root))


def monthly_active_users_at(spark: SparkSession, root: str) -> DataFrame:
    """monthly_active_users over the lake's listen_events."""
    return monthly_active_users(listen_events(spark, root))


def level_mix_daily_at(spark: SparkSession, root: str) -> DataFrame:
    """level_mix_daily over the lake's listen_events."""
    return level_mix_daily(listen_events(spark, root))


def plays_by_location_at(spark: SparkSession, root: str) -> DataFrame:
    """plays_by_location over the lake's listen_events."""
    return plays_by_location(listen_events(spark, root))


def user_agent_share_at(spark: SparkSession, root: str) -> DataFrame:
    """user_agent_share over the lake's listen_events."""
    return user_agent_share(listen_events(spark, root))


def plays_rollup_gender_level_at(spark: SparkSession, root: str) -> DataFrame:
    """plays_rollup_gender_level over the lake's listen_events."""
    return plays_rollup_gender_level(listen_events(spark, root))


def daily_plays_rolling_7d_at(spark: SparkSession, root: str) -> DataFrame:
    """daily_plays_rolling_7d over the lake's listen_events."""
    return daily_plays_rolling_7d(listen_events(spark, root))


def error_rate_by_agent_at(spark: SparkSession, root: str) -> DataFrame:
    """error_rate_by_agent over the lake's listen_events."""
    return error_rate_by_agent(listen_events(spark, root))


def plays_by_hour_weekday_at(spark: SparkSession, root: str) -> DataFrame:
    """plays_by_hour_weekday over the lake's listen_events."""
    return plays_by_hour_weekday(listen_events(spark, root))


def late_arrival_report_at(spark: SparkSession, root: str) -> DataFrame:
    """late_arrival_report over the lake's listen_events."""
    return late_arrival_report(listen_events(spark, root))


def dedup_listen_events_at(spark: SparkSession, root: str) -> DataFrame:
    """dedup_listen_events over the lake's listen_events."""
    return dedup_listen_events(listen_events(spark, root))


# DuckDB SQL stating each result, over views named like the lake tables; tests compare the queries with it.

_USER = "CASE WHEN userId <> '' THEN userId END"
_DATE = "CAST(epoch_ms(ts) AS DATE)"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DATE} AS event_date,
       count(DISTINCT {_USER}) AS active_users,
       count(DISTINCT {_USER}) FILTER (WHERE page = 'NextSong') AS listeners,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM listen_events WHERE ts IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT {_USER}) > 0
"""

MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(year({_DATE}) AS INTEGER) AS year, CAST(month({_DATE}) AS INTEGER) AS month,
       count(DISTINCT userId) AS listeners,
       count(DISTINCT userId) FILTER (WHERE level = 'paid') AS paid_listeners,
       count(DISTINCT userId) FILTER (WHERE level = 'free') AS free_listeners
FROM listen_events
WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> ''
GROUP BY 1, 2
"""

LEVEL_MIX_DAILY_SQL = f"""
SELECT {_DATE} AS event_date, count(*) AS plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       count(*) FILTER (WHERE level = 'free') AS free_plays,
       (count(*) FILTER (WHERE level = 'paid')) / count(*) AS paid_share
FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY 1
"""

PLAYS_BY_LOCATION_SQL = f"""
SELECT location, count(*) AS plays, count(DISTINCT {_USER}) AS listeners
FROM listen_events WHERE page = 'NextSong' GROUP BY location
"""

USER_AGENT_SHARE_SQL = f"""
SELECT userAgent AS user_agent, count(DISTINCT {_USER}) AS users, count(*) AS plays,
       count(*) / (SELECT count(*) FROM listen_events WHERE page = 'NextSong') AS play_share
FROM listen_events WHERE page = 'NextSong' GROUP BY userAgent
"""

PLAYS_ROLLUP_GENDER_LEVEL_SQL = f"""
SELECT gender, level, grouping(gender) = 1 AS gender_total, grouping(level) = 1 AS level_total,
       count(*) AS plays, count(DISTINCT {_USER}) AS users
FROM listen_events WHERE page = 'NextSong'
GROUP BY ROLLUP (gender, level)
"""

DAILY_PLAYS_ROLLING_7D_SQL = f"""
WITH daily AS (
  SELECT {_DATE} AS d, count(*) AS plays FROM listen_events
  WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1),
cal AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM daily),
filled AS (SELECT cal.d, coalesce(daily.plays, 0) AS plays FROM cal LEFT JOIN daily USING (d))
SELECT d AS event_date, plays,
       avg(plays) OVER (ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM filled
"""

ERROR_RATE_BY_AGENT_SQL = """
SELECT userAgent AS user_agent, count(*) AS events,
       count(*) FILTER (WHERE page = 'Error') AS errors,
       (count(*) FILTER (WHERE page = 'Error')) / count(*) AS error_rate
FROM listen_events GROUP BY userAgent
"""

PLAYS_BY_HOUR_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek({_DATE}) + 1 AS INTEGER) AS weekday, CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour,
       count(*) AS plays,
       count(*) / (SELECT count(*) FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL) AS share
FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT days_late, count(*) AS events FROM (
  SELECT CAST(CAST(regexp_extract(src_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})-events', 1) AS DATE) - {_DATE} AS INTEGER) AS days_late
  FROM listen_events WHERE ts IS NOT NULL)
WHERE days_late > 0 GROUP BY days_late
"""

DEDUP_LISTEN_EVENTS_SQL = "SELECT DISTINCT * FROM listen_events"
