"""Sketch-based queries stay within their stated error against exact counts."""

from __future__ import annotations

import pytest

from tests.conftest import scale_dir
from tests.oracle import duck
from tunelake.operators.sketches import approx_distinct
from tunelake.plans import approximate as ap

SCALES = ["sf0.001", "sf0.01", "odd"]


def _within(est: int, exact: int, rel: float) -> bool:
    if exact < 20:
        return abs(est - exact) <= 1
    return abs(est - exact) <= rel * exact


@pytest.mark.parametrize("scale", SCALES)
def test_daily_listeners(spark, scale):
    root = scale_dir(scale)
    got = {r["event_date"]: r["listeners_est"] for r in ap.approx_daily_listeners_at(spark, root).collect()}
    want = dict(duck(root).execute(ap.EXACT_DAILY_LISTENERS_SQL).fetchall())
    assert set(got) == set(want)
    assert all(_within(got[k], want[k], 0.03) for k in want)


@pytest.mark.parametrize("scale", SCALES)
def test_listeners_per_artist(spark, scale):
    root = scale_dir(scale)
    got = {r["artist"]: r["listeners_est"] for r in ap.approx_distinct_listeners_per_artist_at(spark, root).collect()}
    want = dict(duck(root).execute(ap.EXACT_LISTENERS_PER_ARTIST_SQL).fetchall())
    assert set(got) == set(want)
    assert all(_within(got[k], want[k], 0.05) for k in want)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters(spark, scale):
    root = scale_dir(scale)
    got = {(r["song"], r["artist"]): r["plays_est"] for r in ap.approx_heavy_hitter_songs_at(spark, root).collect()}
    exact = duck(root).execute(ap.EXACT_SONG_PLAYS_SQL).fetchall()
    n = exact[0][3] if exact else 0
    for song, artist, count, _ in exact:
        if count >= 0.001 * n:
            assert (song, artist) in got
        if count < 0.0008 * n:
            assert (song, artist) not in got
        if (song, artist) in got:
            assert count <= got[(song, artist)] <= count + 0.0002 * n


@pytest.mark.parametrize("scale", SCALES)
def test_session_length_quantiles(spark, scale):
    root = scale_dir(scale)
    rows = ap.approx_session_length_quantiles_at(spark, root).collect()
    sessions = duck(root).execute(ap.EXACT_SESSION_PLAYS_SQL).fetchall()
    by_level: dict[str, list[int]] = {}
    for level, plays in sessions:
        by_level.setdefault(level, []).append(plays)
    assert {r["level"] for r in rows} == set(by_level)
    for r in rows:
        values = sorted(by_level[r["level"]])
        n = len(values)
        assert r["sessions"] == n
        for q, est in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            lo = sum(1 for v in values if v < est)
            hi = sum(1 for v in values if v <= est)
            assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n


def test_sketches_of_small_groups_are_small(spark):
    """20,000 groups of one or two values, one of them null or empty text."""
    rows = spark.range(40_000).selectExpr("id % 20000 AS g", "CASE WHEN id < 20000 THEN 'a' WHEN id % 2 = 0 THEN '' END AS v")
    found = approx_distinct(rows, ["g"], "v", "n")
    assert {(r["g"] % 2, r["n"]) for r in found.collect()} == {(0, 2), (1, 1)}
    # Spark's other estimate keeps 13 kB per group from the first value on.
    assert "hyperloglogplusplus" not in found._jdf.queryExecution().toString().lower()
