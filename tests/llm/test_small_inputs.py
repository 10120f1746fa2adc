"""Operators on tables with hardly any rows, or very large values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import SCHEMA, corpus
from tunelake.llm.language_model import score_texts
from tunelake.llm.neighbours import nearest


@pytest.mark.parametrize("n", [0, 1, 3])
def test_language_model_of_few_documents(spark, n):
    got = score_texts(spark.createDataFrame(corpus()[3 : 3 + n], SCHEMA)).collect()
    assert len(got) == n and all(r.score is not None for r in got)


def test_cosines_of_very_large_and_small_vectors(spark):
    rows = [(1, [1e200, 1e200]), (2, [1e200, 0.0]), (3, [1e-200, 1e-200])]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 1).collect()
    assert [r.vec_id for r in got] == [3, 2] and got[0].score == pytest.approx(1) and got[1].score == pytest.approx(0.5**0.5)
