"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

LAKE_TABLES = ["listen_events", "song_catalog", "landing_song_files", "landing_log_lines"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LAKE_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (int, str)):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return str(v)


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, "", 0.0))
        elif isinstance(v, float):
            out.append((1, f"{v:.5g}", v))
        else:
            out.append((2, repr(v), 0.0))
    return out


def _same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def normalised_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def rows_of_spark(df) -> list[tuple]:
    return normalised_rows(df.collect())


def rows_of_sql(root: str, sql: str) -> list[tuple]:
    return normalised_rows(duck(root).execute(sql).fetchall())


def same_rows(got: list[tuple], want: list[tuple]) -> bool:
    if len(got) != len(want):
        return False
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_same_value(a, b) for a, b in zip(g, w)):
            return False
    return True


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    if not same_rows(got, want):
        gc, wc = Counter(got), Counter(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; "
            f"missing {list((wc - gc).items())[:5]}; extra {list((gc - wc).items())[:5]}"
        )


def assert_same(df, root: str, sql: str) -> None:
    assert_same_rows(rows_of_spark(df), rows_of_sql(root, sql))
