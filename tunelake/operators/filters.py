"""Row filters and column projections."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_events(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` exactly.

    Case-sensitive; a null value is dropped. Written as a plain predicate so
    Catalyst pushes it into the scan.
    """
    return df.where(F.col(column) == F.lit(value))


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick, order and rename columns in one ``select``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def has_text(column: str) -> F.Column:
    """Predicate: the column is neither null nor the empty string."""
    return F.col(column).isNotNull() & (F.col(column) != F.lit(""))
