"""Lookup joins of events against a reference table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(
    events: DataFrame,
    catalog: DataFrame,
    on: Sequence[tuple[str, str]],
    how: str = "inner",
) -> DataFrame:
    """Equi-join ``events`` to ``catalog`` on ``(event_column, catalog_column)`` pairs.

    Matching is exact: case-sensitive, untrimmed, exact double equality, and a
    null key matches nothing. Duplicate catalog rows multiply events. No join
    strategy is forced: Spark broadcasts the catalog only when its measured
    size is under ``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks it at
    runtime) and otherwise shuffles both sides, splitting hot keys with AQE's
    skew-join handling.
    """
    cond: Column | None = None
    for left, right in on:
        term = events[left] == catalog[right]
        cond = term if cond is None else cond & term
    return events.join(catalog, cond, how)


def exists_match(
    events: DataFrame,
    catalog: DataFrame,
    on: Sequence[tuple[str, str]],
    flag: str = "matched",
) -> DataFrame:
    """Add a boolean ``flag``: does at least one catalog row match the event?

    The catalog keys are deduplicated first, so an event is counted once however
    many catalog rows match, and the event side keeps every row (repeats too).
    """
    right_cols = [r for _, r in on]
    keys = (
        catalog.select(*right_cols)
        .where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in right_cols]))
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    aliased = [(left, f"_m{i}") for i, (left, _) in enumerate(on)]
    keys = keys.select(*[F.col(r).alias(a) for (_, r), (_, a) in zip(on, aliased)], flag)
    cond = None
    for left, alias in aliased:
        term = events[left] == keys[alias]
        cond = term if cond is None else cond & term
    joined = events.join(keys, cond, "left")
    return joined.select(
        *[events[c] for c in events.columns],
        F.coalesce(keys[flag], F.lit(False)).alias(flag),
    )
