"""Access to the lake's Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Parquet scans push filters and prune columns, so callers select only
    what they use and Catalyst narrows the read.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def listen_events(spark: SparkSession, root: str) -> DataFrame:
    """The loaded activity log: one row per line of a loaded log file."""
    return read_table(spark, root, "listen_events")


def song_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The song catalog: one row per song file."""
    return read_table(spark, root, "song_catalog")


def landing_song_files(spark: SparkSession, root: str) -> DataFrame:
    """Song files landed since the last load: path, modified, body."""
    return read_table(spark, root, "landing_song_files")


def landing_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of log files landed since the last load: path, line_no, modified, text."""
    return read_table(spark, root, "landing_log_lines")
