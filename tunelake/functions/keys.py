"""Composite keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_key(cols: Sequence[Column | str], sep: str = "") -> Column:
    """Concatenate the text of ``cols``, with ``sep`` between parts.

    Any null part makes the key null (``concat_ws`` would skip it instead).
    Without a separator different tuples can collide, for example
    ('1', 23, 4) and ('12', 3, 4) both give ``1234``.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i and sep:
            parts.append(F.lit(sep))
        parts.append((F.col(c) if isinstance(c, str) else c).cast("string"))
    return F.concat(*parts)


def with_composite_key(df, cols: Sequence[str], name: str, sep: str = ""):
    """Add ``name``: the composite key of ``cols`` (see :func:`composite_key`)."""
    return df.withColumn(name, composite_key(cols, sep=sep))
