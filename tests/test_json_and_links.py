"""One strict JSON rule for every reader, components of long chains, and destination checks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

from tunelake.operators.graph import components_of_edges
from tunelake.operators.sequences import forward_fill
from tunelake.sources.jsonio import parse_json_column, parse_json_lines

FIELDS = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.LongType()), T.StructField("x", T.DoubleType())])

# Deliberately broken JSON, made up for the test, with the fields it should give.
CASES = [
    ('{"a": "t", "n": 1, "x": 2}', ("t", 1, 2.0)),
    (' {"n": 1,\r "a": "t"} ', ("t", 1, None)),
    ('{"a": 12, "n": 1}', (None, 1, None)),
    ('{"a": "t", "n": "1", "x": "NaN"}', ("t", None, None)),
    ('{"a": "t", "n": 1.5}', ("t", None, None)),
    ('{"a": "t"} junk', (None, None, None)),
    ('{"a": "t"}{"a": "u"}', (None, None, None)),
    ('{"a": "t"}, {"a": "u"}', (None, None, None)),
    ('{"a": "t", "a": "u"}', (None, None, None)),
    ('[{"a": "t"}]', (None, None, None)),
    ('{"a": "t"', (None, None, None)),
    ('{"other": 1}', (None, None, None)),
]


def test_fields_of_valid_and_broken_text(spark):
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "i int, text string")
    got = {r.i: (r.a, r.n, r.x) for r in parse_json_column(rows, "text", FIELDS, keep=["i"]).collect()}
    assert got == {i: want for i, (_, want) in enumerate(CASES)}


def test_only_line_feeds_end_a_line(spark, scratch_dir):
    with open(f"{scratch_dir}/made-up.json", "wb") as f:
        f.write(b'{"a": "t",\r "n": 1}\r\n\r\n{"a": "u"}\n')
    got = parse_json_lines(spark, scratch_dir, "*.json", FIELDS).collect()
    assert {r.a: r.n for r in got} == {"t": 1, "u": None}


def test_components_of_a_long_chain(spark):
    order = list(range(4000))
    random.Random(1).shuffle(order)
    edges = list(zip(order, order[1:])) + [(5000, 5000), (6001, 6000), (6001, 6001)]
    found = components_of_edges(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == 4003
    assert {r.node: r.component for r in found} == {**{i: 0 for i in order}, 5000: 5000, 6000: 6000, 6001: 6000}


def test_rows_with_equal_order_share_the_filled_value(spark):
    rows = spark.createDataFrame([("u", 1, 7), ("u", 1, None), ("u", 2, None), ("u", 2, None)], "k string, ts long, v int")
    assert {r.filled for r in forward_fill(rows, ["k"], ["ts"], "v", "filled").collect()} == {7}
