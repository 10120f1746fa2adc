"""Ranked top-k, globally or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, with a 1-based ``rank`` column first.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its own
    k best rows and only those reach the final merge. The rank is numbered on
    those k rows alone.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *df.columns)


def top_k_per_group(
    df: DataFrame,
    k: int,
    group: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with a 1-based rank.

    ``row_number() <= k`` over a partitioned window lets Spark add a
    WindowGroupLimit on both sides of the shuffle, so each map task forwards
    at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k)
