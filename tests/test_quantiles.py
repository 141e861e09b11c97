"""Exact percentiles against Spark's own, over values that are nearly all distinct and over few heavy ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.quantiles import exact_percentiles

FRACTIONS = [0.0, 0.05, 0.5, 0.95, 0.99999, 1.0]
VALUES = {
    "distinct": "pow(rand(3), 9) * 1e6 - 5",
    "few": "floor(rand(3) * 7) / 10",
    "one heavy value": "if(rand(3) < 0.6, 20.5, rand(4) * 40)",
    "with nulls": "if(id % 3 = 0, null, id * 0.1)",
}


@pytest.mark.parametrize("kind", VALUES)
def test_percentiles_equal_the_builtin(spark, kind):
    rows = spark.range(200_000).select(F.expr(VALUES[kind]).cast("double").alias("x")).cache()
    expected = rows.agg(F.count("x"), F.percentile("x", FRACTIONS)).first()
    assert exact_percentiles(rows, "x", FRACTIONS, few=20) == (expected[0], pytest.approx(expected[1], rel=1e-15))
    rows.unpersist()


def test_small_and_empty_columns(spark):
    rows = spark.createDataFrame([(3.0,), (1.0,), (None,)], "x double")
    assert exact_percentiles(rows, "x", [0.25, 1.0]) == (2, [1.5, 3.0])
    assert exact_percentiles(rows.where("x is null"), "x", [0.5]) == (0, [None])
