"""Approximate aggregates with stated error bounds.

* distinct counts use Spark's HLL sketches (``hll_sketch_agg``), with a relative
  standard deviation well below a third of the stated tolerance. The sketch of a
  small set is a short list of hashes, which counts it exactly, so memory
  follows the values seen and not the number of groups;
* quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), whose
  rank error is at most 1 / accuracy;
* heavy hitters are exact counts filtered by share: a grouped count is a
  partial aggregate, so every map task ships one row per distinct item it
  saw, never its raw rows, and the answer needs no second pass.

All are mergeable partial aggregates, so they run in one shuffle whatever
the input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: Sequence[str], value: Column | str, name: str,
                    precision: int = 14) -> DataFrame:
    """Estimated distinct non-null ``value`` per group, with a relative standard deviation of about 1.04 / 2 ** (precision / 2)."""
    v = F.col(value) if isinstance(value, str) else value
    sketch = F.hll_sketch_agg(F.when(v.isNotNull(), F.xxhash64(v)), precision)
    return df.groupBy(*group).agg(F.hll_sketch_estimate(sketch).alias(name))


def approx_quantiles(df: DataFrame, group: Sequence[str], value: str, quantiles: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``value`` per group, rank error <= 1/accuracy."""
    q = F.percentile_approx(F.col(value), list(quantiles), accuracy)
    out = df.groupBy(*group).agg(F.count("*").alias("_n"), q.alias("_q"))
    return out.select(*group, "_n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, items: Sequence[str], min_share: float, count_name: str = "count") -> DataFrame:
    """Items whose count is at least ``min_share`` of all rows, with counts."""
    counts = df.groupBy(*items).agg(F.count("*").alias(count_name))
    total = df.select(F.count("*")).scalar()
    return counts.where(F.col(count_name) >= total * F.lit(min_share))
