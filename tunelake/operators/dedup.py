"""Keyed deduplication that keeps a deterministic row.

A window with ``row_number`` would sort every row of a key in one task, so
a key holding a third of the data would land on one executor. Instead the
kept row is chosen with ``min`` over a struct: ``min`` is a partial
aggregate, so each map task reduces its own rows to one per key before the
shuffle, and a hot key costs one row per map task downstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_nulls_last(c: Column | str) -> list[Column]:
    """Struct fields that sort ``c`` ascending with nulls last."""
    c = _col(c)
    return [c.isNull(), c]


def desc_nulls_last(c: Column | str) -> list[Column]:
    """Struct fields that sort a numeric ``c`` descending with nulls last."""
    c = _col(c)
    return [c.isNull(), F.lit(0) - c]


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Keep one row per key; null is a key like any other.

    With no keys it is a whole-row distinct. With ``order_by`` (struct
    fields built by :func:`asc_nulls_last` / :func:`desc_nulls_last`), the row
    that is smallest in that order is kept, and remaining ties are broken by
    every other column ascending with nulls last, so the result does not
    depend on input order or partitioning. Without ``order_by`` all non-key
    columns break ties in order.
    """
    if not keys:
        return df.distinct()
    others = [c for c in df.columns if c not in keys]
    sort_fields: list[Column] = list(order_by or [])
    for c in others:
        sort_fields.extend(asc_nulls_last(c))
    names = [f"_k{i}" for i in range(len(sort_fields))]
    packed = F.struct(
        *[f.alias(n) for f, n in zip(sort_fields, names)],
        F.struct(*[F.col(c) for c in others]).alias("_row"),
    )
    return (
        df.groupBy(*keys)
        .agg(F.min(packed).alias("_best"))
        .select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in others])
        .select(*df.columns)
    )
