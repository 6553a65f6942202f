"""Exact percentiles against Spark's own aggregate, with ranges narrowed in one and in several passes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.percentiles import percentiles

PERCENTS = (0, 1, 5, 25, 50, 75, 95, 99, 100)


@pytest.mark.parametrize("most_values", [1_000_000, 100])
def test_percentiles_equal_the_aggregate_that_holds_all_values(spark, most_values):
    rng = random.Random(3)
    rows = [("spread", rng.gauss(0, 50)) for _ in range(3000)]
    rows += [("one value", 7.0 if rng.random() < 0.9 else rng.random()) for _ in range(2000)]
    rows += [("few", x) for x in (1.0, 2.0, None)] + [("single", -3.5), ("none", None)]
    rows += [("odd", x) for x in (float("nan"), float("inf"), float("-inf"), 0.0, -0.0, 1.0)]
    df = spark.createDataFrame(rows, "feature string, value double")
    plain = df.groupBy("feature").agg(F.percentile("value", F.array(*[F.lit(p / 100.0) for p in PERCENTS])).alias("p"))
    expected = {r["feature"]: repr([x + 0.0 for x in r["p"]]) for r in plain.collect() if r["p"]}
    assert {r["feature"]: repr(r["percentiles"]) for r in percentiles(df, PERCENTS, most_values).collect()} == expected


def test_no_rows_have_no_percentiles(spark):
    assert percentiles(spark.createDataFrame([], "feature string, value double"), PERCENTS).collect() == []
