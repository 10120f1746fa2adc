"""Ordered per-key sequence operators that survive a hot key.

A window ``partitionBy(key).orderBy(ts)`` puts every row of a key into one
task. When one user or device holds a large share of all rows, that task
holds it too. The operators here split each key's timeline into time
buckets, run the window inside each (key, bucket), and stitch the bucket
edges with a second, much smaller window over one summary row per bucket.
The summary rows are built with partial aggregates, so a hot key is reduced
map-side before the shuffle. Results equal those of the plain window.

Every function takes ``order``: a list of column names that totally orders
the rows of a key (duplicates of whole rows may tie), whose first column is
the epoch-millisecond time used for bucketing, and which must be non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 3_600_000


def _bucket(order: Sequence[str], bucket_ms: int) -> Column:
    return F.floor(F.col(order[0]) / F.lit(bucket_ms))


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add ``prev_<v>`` for each value: the value on the previous row of the key.

    Equivalent to ``lag(v) over (partition by keys order by order)``. The first
    row of each bucket takes the last row of the key's previous non-empty
    bucket, found with a window over one summary row per bucket.
    """
    bucket = "_bucket"
    rows = df.withColumn(bucket, _bucket(order, bucket_ms))
    packed = F.struct(*[F.col(c) for c in order], *[F.col(v).alias(f"_v_{v}") for v in values])
    local_w = Window.partitionBy(*keys, bucket).orderBy(*order)
    rows = rows.withColumn("_prev_local", F.lag(packed).over(local_w))

    last_in_bucket = rows.groupBy(*keys, bucket).agg(F.max(packed).alias("_last"))
    edge_w = Window.partitionBy(*keys).orderBy(bucket)
    edges = last_in_bucket.select(
        *keys, bucket, F.lag("_last").over(edge_w).alias("_prev_bucket")
    )
    joined = rows.join(edges, [*keys, bucket], "left")
    prev = F.coalesce(F.col("_prev_local"), F.col("_prev_bucket"))
    return joined.select(
        *df.columns, *[prev.getField(f"_v_{v}").alias(f"{prefix}{v}") for v in values]
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row of the key.

    Equivalent to ``last(value, ignorenulls) over (partition by keys order by
    order range between unbounded preceding and current row)``: rows with equal
    order share their value, so the result does not depend on how such rows are
    sorted. Rows before the first non-null value of their bucket take the carry
    from earlier buckets.
    """
    bucket = "_bucket"
    rows = df.withColumn(bucket, _bucket(order, bucket_ms))
    local_w = (
        Window.partitionBy(*keys, bucket).orderBy(*order)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = rows.withColumn("_ff_local", F.last(F.col(value), ignorenulls=True).over(local_w))

    packed = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    per_bucket = rows.groupBy(*keys, bucket).agg(
        F.max(F.when(F.col(value).isNotNull(), packed)).getField("_v").alias("_bucket_last")
    )
    # A bucket without any non-null value carries on the nearest earlier one.
    carry_w = (
        Window.partitionBy(*keys).orderBy(bucket)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    all_carries = per_bucket.select(
        *keys, bucket, F.last("_bucket_last", ignorenulls=True).over(carry_w).alias("_carry")
    )
    joined = rows.join(all_carries, [*keys, bucket], "left")
    return joined.select(*df.columns, F.coalesce("_ff_local", "_carry").alias(out))


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to each row.

    Equivalent to ``sum(value) over (partition by keys order by order)``, where
    rows with equal order share their sum. A bucket starts from the sum of the
    key's earlier buckets. A sum of nulls alone is 0.
    """
    bucket = "_bucket"
    rows = df.withColumn(bucket, _bucket(order, bucket_ms))
    totals = rows.groupBy(*keys, bucket).agg(F.sum(value).alias("_total"))
    earlier_w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(*keys, bucket, F.sum("_total").over(earlier_w).alias("_earlier"))
    here = F.sum(value).over(Window.partitionBy(*keys, bucket).orderBy(*order))
    joined = rows.withColumn("_here", here).join(earlier, [*keys, bucket], "left")
    return joined.select(*df.columns, (F.coalesce("_here", F.lit(0)) + F.coalesce("_earlier", F.lit(0))).alias(out))
