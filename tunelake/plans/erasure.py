"""Erase what a lake holds about users who cancelled: their log lines, profile and plays.

The lake's tables are the activity log and the star tables ``users``, ``time``
and ``songplays``. Only months that hold an erased row are written again, all
tables change in one release, and the folders they leave are emptied, so that no
data file keeps an erased row. A run that stops halfway can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.functions.time import calendar_parts
from tunelake.operators.filters import has_text
from tunelake.plans import star
from tunelake.schemas import OUTPUT_SCHEMAS
from tunelake.sources.jsonio import relative_path
from tunelake.sources.releases import Part, months, publish, publish_erasure, read_parts, read_release, write_months, write_whole

CANCELLED_PAGE = "Cancellation Confirmation"
_REPORTED = ("logs", "users", "time", "songplays")


def create_log_lake(spark: SparkSession, lake: str, activity: DataFrame, catalog: DataFrame) -> int:
    """Store an activity log by month of the event, and the tables built from it, as the first release."""
    rows, parts = star.plays(activity), calendar_parts("ts")
    return publish(spark, lake, [
        *write_months(activity.withColumns({"year": parts["year"], "month": parts["month"]}), lake, "logs", 0),
        *write_whole(star.dim_users(rows), lake, "users", 0),
        *write_months(star.dim_time(rows), lake, "time", 0),
        *write_months(star.fact_songplays(rows, catalog), lake, "songplays", 0),
    ])


def erase_cancelled_users(spark: SparkSession, lake: str, log_schema: T.StructType) -> DataFrame:
    """Erase every user with a cancellation in the log; returns rows before and after.

    Returns (table_name, year, month, rows_before, rows_after) with a row for
    each month that ``time`` and ``songplays`` held before. Rows without a user
    id stay, and so does an instant at which someone else played too.
    """
    last, parts = read_release(spark, lake)
    of = lambda table: [p for p in parts if p.table_name == table]
    log = read_parts(spark, lake, of("logs"), log_schema)
    gone = log.where((F.col("page") == CANCELLED_PAGE) & has_text("userId")).select(F.col("userId").alias("gone")).distinct()
    plays = star.plays(log)
    remaining = star.dim_time(plays.join(gone, F.col("userId") == F.col("gone"), "left_anti")).select(F.col("start_time").alias("_other"))
    instants = star.dim_time(plays.join(gone, F.col("userId") == F.col("gone"), "left_semi")).select(F.col("start_time").alias("gone")).join(
        remaining, F.col("gone").eqNullSafe(F.col("_other")), "left_anti"
    )
    users = {name: (gone, F.col(key) == F.col("gone")) for name, key in (("logs", "userId"), ("users", "user_id"), ("songplays", "user_id"))}
    after = [p for p in parts if p.table_name not in _REPORTED]
    for name, (rows, same) in (users | {"time": (instants, F.col("start_time").eqNullSafe(F.col("gone")))}).items():
        schema = log_schema if name == "logs" else OUTPUT_SCHEMAS[name]
        touched = _folders_holding(spark, lake, of(name), schema, rows, same)
        after += [p for p in of(name) if p.folder not in touched]
        for part in (p for p in of(name) if p.folder in touched):
            kept = read_parts(spark, lake, [part], schema).join(rows, same, "left_anti")
            if name == "users":
                after += write_whole(kept, lake, name, last + 1)
            else:
                month = {"year": F.lit(part.year).cast("int"), "month": F.lit(part.month).cast("int")}
                after += write_months(kept.withColumns(month), lake, name, last + 1)
    publish_erasure(spark, lake, after)
    return _report(spark, parts, after)


def _folders_holding(spark, lake: str, parts: list[Part], schema: T.StructType, rows: DataFrame, same) -> set[str]:
    """The folders with a row that matches one of ``rows``."""
    if not parts:
        return set()
    files = spark.read.schema(schema).option("basePath", f"{lake}/{parts[0].table_name}").parquet(*[f"{lake}/{p.folder}" for p in parts])
    held = files.withColumn("_file", F.col("_metadata.file_path")).join(rows, same, "left_semi").select("_file").distinct()
    return {r[0] for r in held.select(F.regexp_extract(relative_path(F.col("_file"), lake), "^(.*)/[^/]*$", 1)).distinct().collect()}


def _report(spark: SparkSession, before: list[Part], after: list[Part]) -> DataFrame:
    out = []
    for name in _REPORTED:
        held, now = months(before, name), months(after, name)
        keys = held if name in ("time", "songplays") else [None]
        for key in keys:
            old, new = ([p for own in t.values() for p in own] if key is None else t.get(key, []) for t in (held, now))
            out.append((name, *(key or (None, None)), sum(p.row_count for p in old), sum(p.row_count for p in new)))
    return spark.createDataFrame(out, "table_name string, year int, month int, rows_before long, rows_after long")


# DuckDB SQL stating the result, over views named like the lake tables; tests compare the job with it.

_KEPT = f"""(SELECT * FROM listen_events WHERE userId IS NULL OR userId = '' OR userId NOT IN (
  SELECT userId FROM listen_events WHERE page = '{CANCELLED_PAGE}' AND userId IS NOT NULL))"""


def _months_sql(name: str, table: str) -> str:
    count = lambda rows: f"(SELECT year, month, count(*) AS n FROM ({rows}) GROUP BY year, month)"
    return f"""
SELECT '{name}' AS table_name, b.year, b.month, b.n AS rows_before, coalesce(a.n, 0) AS rows_after
FROM {count(table)} b LEFT JOIN {count(table.replace("listen_events", _KEPT))} a
  ON a.year IS NOT DISTINCT FROM b.year AND a.month IS NOT DISTINCT FROM b.month
"""


ERASE_CANCELLED_USERS_SQL = f"""
SELECT 'logs' AS table_name, NULL AS year, NULL AS month, (SELECT count(*) FROM listen_events) AS rows_before,
       (SELECT count(*) FROM {_KEPT}) AS rows_after
UNION ALL SELECT 'users', NULL, NULL, (SELECT count(*) FROM ({star.DIM_USERS_SQL})),
       (SELECT count(*) FROM ({star.DIM_USERS_SQL.replace("listen_events", _KEPT)}))
UNION ALL {_months_sql("time", star.DIM_TIME_SQL)}
UNION ALL {_months_sql("songplays", star.FACT_SONGPLAYS_SQL)}
"""
