"""Column expressions built from Spark's built-in functions only."""

from tunelake.functions.keys import composite_key, with_composite_key
from tunelake.functions.time import (
    calendar_parts,
    utc_date,
    utc_hour,
    utc_time_text,
    utc_timestamp,
    with_calendar,
    with_time_key,
)

__all__ = [
    "calendar_parts",
    "composite_key",
    "utc_date",
    "utc_hour",
    "utc_time_text",
    "utc_timestamp",
    "with_calendar",
    "with_composite_key",
    "with_time_key",
]
