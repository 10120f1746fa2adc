"""The most frequent keys of a count table, bounded in number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, at_most: int, n: str = "n") -> DataFrame:
    """Rows whose count reaches the least power of two that leaves at most ``at_most`` rows."""
    by_power = counts.groupBy(F.floor(F.log2(n)).alias("power")).agg(F.count("*").alias("rows")).collect()
    total, least = 0, None
    for row in sorted(by_power, key=lambda r: -r.power):
        total += row.rows
        if total > at_most:
            break
        least = row.power
    return counts.where(F.col(n) >= 2**least) if least is not None else counts.limit(0)
