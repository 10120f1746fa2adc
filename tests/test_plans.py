"""Physical plans: filters and column pruning reach the scans, partition
filters prune directories, and hot-key work avoids single-key windows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunelake.plans import engagement, star
from tunelake.plans.incremental import redelivered_log_lines
from tunelake.schemas import ACTIVITY_SCHEMA
from tunelake.sources.tables import listen_events, song_catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_filter_and_pruning_reach_the_parquet_scan(spark, sf0001):
    plan = _plan(star.fact_songplays_at(spark, sf0001))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan
    scan = [line for line in plan.splitlines() if "listen_events" in line and "ReadSchema" in line][0]
    assert "auth" not in scan and "registration" not in scan and "src_file" not in scan


def test_dimension_dedup_is_a_partial_aggregate_not_a_window(spark, sf0001):
    plan = _plan(star.dim_users_at(spark, sf0001))
    assert "partial_min" in plan or "HashAggregate" in plan or "SortAggregate" in plan
    assert "Window" not in plan


def test_distinct_counts_need_no_expand(spark, sf0001):
    plan = _plan(engagement.daily_active_users_at(spark, sf0001))
    assert "Expand" not in plan


def test_fact_join_has_no_forced_broadcast_hint(spark, sf0001):
    df = star.fact_songplays(star.plays(listen_events(spark, sf0001)), song_catalog(spark, sf0001))
    assert "broadcast" not in df._jdf.queryExecution().logical().toString().lower()


def test_redelivered_events_are_not_broadcast(spark):
    # Made-up log lines: one that is loaded, written twice, and one that is new.
    lines = [("a.json", n, '{"userId": "%s", "ts": %d}' % (user, ts)) for n, (user, ts) in enumerate([("1", 5), ("1", 5), ("2", 6)])]
    landed = spark.createDataFrame(lines, "path string, line_no long, text string")
    loaded = spark.createDataFrame([("1", 5)], "userId string, ts long")
    activity = loaded.select(*[
        (F.col(f.name) if f.name in loaded.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in ACTIVITY_SCHEMA.fields
    ])
    found = redelivered_log_lines(landed, activity)
    assert [tuple(r) for r in found.collect()] == [("a.json", 3, 2)]
    assert "Broadcast" not in _plan(found)


def test_deduplication_bounds_the_rows_of_a_task(spark):
    rows = spark.range(4_000).selectExpr("id % 2000 AS a", "CASE WHEN id % 2 = 0 THEN 0.5 END AS b")
    found = engagement.dedup_listen_events(rows, task_rows=100)
    assert found.count() == 2_000
    held = found.rdd.glom().map(len).collect()
    assert len(held) == 40 and max(held) < 100
