"""Reused tables: what their checkpoints look like to the jobs that read them."""

from __future__ import annotations

from tidemark.workspace import materialize


def test_a_small_table_is_kept_in_few_partitions(spark):
    small = spark.range(1000).selectExpr("id % 10 AS k").groupBy("k").count()
    kept = materialize(small)
    assert kept.rdd.getNumPartitions() == 1 and kept.count() == 10
