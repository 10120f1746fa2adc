"""UTC calendar expressions over epoch-millisecond columns.

Everything is computed with integer arithmetic on the epoch value and Spark
DATE functions, so results do not depend on ``spark.sql.session.timeZone``:
a session left in a daylight-saving zone still gets UTC days, hours and
start-time keys. All expressions stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_number(ms: Column | str) -> Column:
    """Days since 1970-01-01 (floor), as int; null stays null."""
    ms = _col(ms)
    return ((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("int")


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(utc_day_number(ms))


def _ms_of_day(ms: Column | str) -> Column:
    return F.pmod(_col(ms), F.lit(MS_PER_DAY))


def utc_hour(ms: Column | str) -> Column:
    """UTC hour of day, 0 to 23, as int."""
    return F.floor(_ms_of_day(ms) / F.lit(MS_PER_HOUR)).cast("int")


def utc_timestamp(ms: Column | str) -> Column:
    """The instant as a Spark TIMESTAMP."""
    return F.timestamp_millis(_col(ms))


def utc_time_text(ms: Column | str) -> Column:
    """Render epoch milliseconds as UTC text ``yyyy-MM-dd HH:mm:ss.SSS``.

    This is the key that links the fact table to the time dimension. Negative
    and small values format correctly (5 gives ``1970-01-01 00:00:00.005``);
    null gives null.
    """
    ms = _col(ms)
    of_day = _ms_of_day(ms)

    def two(v: Column) -> Column:
        return F.lpad(v.cast("int").cast("string"), 2, "0")

    hours = F.floor(of_day / F.lit(MS_PER_HOUR))
    minutes = F.floor(F.pmod(of_day, F.lit(MS_PER_HOUR)) / F.lit(MS_PER_MINUTE))
    seconds = F.floor(F.pmod(of_day, F.lit(MS_PER_MINUTE)) / F.lit(MS_PER_SECOND))
    millis = F.pmod(of_day, F.lit(MS_PER_SECOND))
    return F.concat(
        utc_date(ms).cast("string"), F.lit(" "),
        two(hours), F.lit(":"), two(minutes), F.lit(":"), two(seconds), F.lit("."),
        F.lpad(millis.cast("int").cast("string"), 3, "0"),
    )


def calendar_parts(ms: Column | str, hour_from_date: bool = False) -> dict[str, Column]:
    """Calendar columns of the UTC instant: hour, day, week, month, year, weekday.

    ``week`` is the ISO-8601 week while ``year`` is the calendar year, so
    2021-01-01 is week 53 of year 2021. ``weekday`` runs from 1 = Sunday to
    7 = Saturday. With ``hour_from_date`` the hour is taken from the date, as
    legacy builds did, and is 0 for every non-null instant.
    """
    day = utc_date(ms)
    hour = (F.when(_col(ms).isNotNull(), F.lit(0)) if hour_from_date else utc_hour(ms))
    return {
        "hour": hour.cast("int"),
        "day": F.dayofmonth(day),
        "week": F.weekofyear(day),
        "month": F.month(day),
        "year": F.year(day),
        "weekday": F.dayofweek(day),
    }


def with_time_key(df, ms_col: str, name: str = "start_time"):
    """Add the UTC ``yyyy-MM-dd HH:mm:ss.SSS`` text of an epoch-millisecond column."""
    return df.withColumn(name, utc_time_text(ms_col))


def with_calendar(df, ms_col: str, parts=None, hour_from_date: bool = False):
    """Add UTC calendar columns (all of hour, day, week, month, year, weekday,
    or the names in ``parts``) of an epoch-millisecond column."""
    cols = calendar_parts(ms_col, hour_from_date=hour_from_date)
    chosen = {k: v for k, v in cols.items() if parts is None or k in parts}
    return df.withColumns(chosen)
