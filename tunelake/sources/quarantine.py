"""Validation of landed JSON: load what parses, set aside what cannot, with a reason.

Validation runs inside Spark: ``json_object`` tells whether text is one
JSON object and ``schema_of_variant`` gives each declared field's JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.sources.jsonio import json_object, json_validation, parse_json_column, parsed_once


def is_blank(text: Column) -> Column:
    """Empty or white space only (null counts as blank)."""
    return F.coalesce(text.rlike(r"^\s*$"), F.lit(True))


def classify_log_lines(lines: DataFrame, schema: T.StructType, text: str = "text") -> DataFrame:
    """Add ``reason`` to non-blank lines: null when the line loads,
    'malformed' when it is not one JSON object, else 'type_mismatch' when a
    declared field holds a value of the wrong JSON type. Blank lines are dropped."""
    parsed = lines.where(~is_blank(F.col(text)))
    parsed = parsed_once(parsed, json_object(F.col(text)), "_doc")
    is_object, mismatch = json_validation(F.col("_doc"), schema)
    reason = F.when(~is_object, "malformed").when(mismatch, "type_mismatch")
    return parsed_once(parsed, reason, "reason").drop("_doc")


def classify_song_files(files: DataFrame, schema: T.StructType, key: str = "song_id",
                        body: str = "body") -> DataFrame:
    """Add ``reason`` to each file: the first of 'empty', 'malformed',
    'type_mismatch', 'missing_key' (``key`` absent or null) that applies, else null."""
    parsed = parsed_once(files, json_object(F.col(body)), "_doc")
    is_object, mismatch = json_validation(F.col("_doc"), schema)
    key_value = F.try_variant_get(F.col("_doc"), f"$.{key}", "string")
    reason = (
        F.when(is_blank(F.col(body)), "empty")
        .when(~is_object, "malformed")
        .when(mismatch, "type_mismatch")
        .when(key_value.isNull(), "missing_key")
    )
    return parsed_once(parsed, reason, "reason").drop("_doc")


def quarantine_log_lines(lines: DataFrame, schema: T.StructType, bronze: str | None = None,
                         quarantine: str | None = None) -> DataFrame:
    """Split landed log lines into loadable records and rejects.

    With paths given, loadable lines are parsed with the declared schema and
    written to ``bronze`` as JSON Lines, and rejects with their reason to
    ``quarantine`` as Parquet. Returns the rejects: path, line_no, text, reason.
    """
    classified = classify_log_lines(lines, schema)
    rejects = classified.where(F.col("reason").isNotNull()).select("path", "line_no", "text", "reason")
    if bronze is not None:
        good = classified.where(F.col("reason").isNull())
        parse_json_column(good, "text", schema, keep=["path"]).write.mode("overwrite").json(bronze)
    if quarantine is not None:
        rejects.write.mode("overwrite").parquet(quarantine)
        return rejects.sparkSession.read.parquet(quarantine)
    return rejects


def quarantine_song_files(files: DataFrame, schema: T.StructType, bronze: str | None = None,
                          quarantine: str | None = None) -> DataFrame:
    """Split landed song files (path, body) ending in '.json' into accepted
    and rejected; write them as for :func:`quarantine_log_lines`. Returns
    the rejects: path, reason."""
    json_files = files.where(F.col("path").endswith(".json"))
    classified = classify_song_files(json_files, schema)
    rejects = classified.where(F.col("reason").isNotNull()).select("path", "reason")
    if bronze is not None:
        good = classified.where(F.col("reason").isNull())
        parse_json_column(good, "body", schema, keep=["path"]).write.mode("overwrite").json(bronze)
    if quarantine is not None:
        rejects.write.mode("overwrite").parquet(quarantine)
        return rejects.sparkSession.read.parquet(quarantine)
    return rejects
