"""Properties over generated rows: results do not depend on input order or
partitioning, and the bucketed sequence operators equal plain windows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tunelake.operators.dedup import dedup_by_key
from tunelake.operators.sequences import forward_fill, previous_values, running_sum

KEYS = st.sampled_from(["a", "b", "c", None])
TEXT = st.one_of(st.none(), st.sampled_from(["", "x", "X", "é", "é", " y"]))
NUM = st.one_of(st.none(), st.floats(allow_nan=False, width=32), st.sampled_from([0.0, -0.0, 1.5]))

ROWS = st.lists(st.tuples(KEYS, TEXT, TEXT, NUM), max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=5))
def test_dedup_ignores_order_and_partitioning(spark, rows, parts):
    schema = "k string, a string, b string, c double"
    df = spark.createDataFrame(rows, schema)
    once = sorted(map(tuple, dedup_by_key(df, ["k"]).collect()), key=repr)
    shuffled = spark.createDataFrame(list(reversed(rows)), schema).repartition(parts)
    again = sorted(map(tuple, dedup_by_key(shuffled, ["k"]).collect()), key=repr)
    assert once == again
    assert len(once) == len({r[0] for r in rows})


EVENTS = st.lists(
    st.tuples(st.sampled_from(["u1", "u2"]), st.integers(min_value=0, max_value=4 * 3_600_000),
              st.one_of(st.none(), st.sampled_from(["free", "paid"]))),
    max_size=40,
)


@SETTINGS
@given(rows=EVENTS)
def test_bucketed_lag_equals_window_lag(spark, rows):
    data = [(u, ts, i, v) for i, (u, ts, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "u string, ts long, i int, v string")
    got = previous_values(df, ["u"], ["ts", "i"], ["v"], bucket_ms=3_600_000)
    want = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("u").orderBy("ts", "i")))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


@SETTINGS
@given(rows=EVENTS)
def test_bucketed_forward_fill_equals_window_last(spark, rows):
    data = [(u, ts, i, v) for i, (u, ts, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "u string, ts long, i int, v string")
    got = forward_fill(df, ["u"], ["ts", "i"], "v", "f", bucket_ms=3_600_000)
    w = Window.partitionBy("u").orderBy("ts", "i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("f", F.last("v", ignorenulls=True).over(w))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


@SETTINGS
@given(rows=EVENTS)
def test_bucketed_running_sum_equals_window_sum(spark, rows):
    df = spark.createDataFrame([(u, ts // 1000 * 1000, len(v or "")) for u, ts, v in rows], "u string, ts long, n int")
    got = running_sum(df, ["u"], ["ts"], "n", "s", bucket_ms=3_600_000)
    want = df.withColumn("s", F.sum("n").over(Window.partitionBy("u").orderBy("ts")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
