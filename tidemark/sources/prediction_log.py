"""The append-only prediction log, partitioned by the forecast date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.config import MODEL_INPUTS
from tidemark.functions.time import floor_hour, ntz_literal

FEATURE_PREFIX = "feat_"
LOG_PARTITION = "pred_date"


def scan_prediction_log(log: DataFrame, start: str, end: str) -> DataFrame:
    """Forecasts of [start, end) with their inputs under plain names.

    The date predicate prunes `pred_date` partitions before the row filter on
    `ts`. The input columns lose their prefix and the duplicate zone input is
    dropped. Forecast hours are floored so off-hour requests still meet their
    actual.
    """
    pruned = log.where(
        (F.col(LOG_PARTITION) >= F.to_date(ntz_literal(start)))
        & (F.col(LOG_PARTITION) <= F.to_date(ntz_literal(end)))
    )
    rows = pruned.where((F.col("ts") >= ntz_literal(start)) & (F.col("ts") < ntz_literal(end)))
    inputs = [c for c in log.columns if c.startswith(FEATURE_PREFIX) and c != FEATURE_PREFIX + "zone_id"]
    return rows.select(
        F.col("zone_id").cast("bigint").alias("zone_id"),
        floor_hour(F.col("ts")).alias("ts"),
        "predicted_demand",
        "model_name",
        "model_version",
        "logged_at",
        *[F.col(c).alias(c[len(FEATURE_PREFIX):]) for c in inputs],
    )


def log_rows(scored: DataFrame, model_name: F.Column | str, logged_at: F.Column | None = None) -> DataFrame:
    """Scored rows in the log's layout: inputs as `feat_*`, a UTC `logged_at`, the forecast date."""
    name = F.lit(model_name) if isinstance(model_name, str) else model_name
    return scored.select(
        F.col("zone_id").cast("bigint").alias("zone_id"),
        F.col("hour_ts").alias("ts"),
        F.col("predicted_demand").cast("double").alias("predicted_demand"),
        name.alias("model_name"),
        F.col("model_version").cast("string").alias("model_version"),
        (logged_at if logged_at is not None else F.current_timestamp()).alias("logged_at"),
        *[F.col(c).cast("bigint" if c in ("zone_id", "hour_of_day", "day_of_week", "month", "is_weekend") else "double").alias(FEATURE_PREFIX + c) for c in MODEL_INPUTS],
        F.to_date("hour_ts").alias(LOG_PARTITION),
    )


def append_to_log(rows: DataFrame, path: str) -> None:
    """Append forecasts, one folder per forecast date. Spark splits a large date over several tasks."""
    rows.hint("rebalance", LOG_PARTITION).write.mode("append").partitionBy(LOG_PARTITION).parquet(path)
