"""Jobs that profile the training split into the frozen reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import PROFILED_NUMERIC
from tidemark.operators import profile
from tidemark.plans import context as ctx
from tidemark.sources import state


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_profile(ctx.train_rows(spark, data_dir), PROFILED_NUMERIC)


def approx_numeric_profile(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Same statistics with bounded-memory percentiles; rank error at most 1/accuracy."""
    p = profile.numeric_profile(ctx.train_rows(spark, data_dir), PROFILED_NUMERIC, approx_accuracy=accuracy)
    return p.drop("null_rate", "std")


def reference_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.reference_histogram(ctx.train_rows(spark, data_dir), PROFILED_NUMERIC)


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.categorical_profile(ctx.train_rows(spark, data_dir), "zone_id")


def build_reference_snapshot(spark: SparkSession, data_dir: str, version: str = ctx.DEFAULT_VERSION) -> DataFrame:
    """Store the snapshot under its version and make that the current one."""
    snap = profile.load_snapshot(ctx.snapshot(spark, data_dir, version))
    state.point(spark, data_dir, "reference_snapshot", version)
    return snap


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot made current last, by whichever application; fails when it lacks the target profile."""
    version = state.current(spark, data_dir, "reference_snapshot") or ctx.DEFAULT_VERSION
    return profile.load_snapshot(ctx.snapshot(spark, data_dir, version))


def reference_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctx.probabilities(spark, data_dir)
