"""Forecast accuracy over trailing windows: error, bias, calibration, variance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import MonitorConfig
from tidemark.functions.stats import sample_variance
from tidemark.functions.time import hour_at, hour_index
from tidemark.operators.drift import eval_range
from tidemark.operators.sliding import hourly_frame_sums


def _error() -> F.Column:
    return F.col("predicted_demand") - F.col("trip_count")


def rolling_error(joined: DataFrame, spark: SparkSession, cfg: MonitorConfig) -> DataFrame:
    """Pooled n, RMSE and MAE over each error window, per evaluation hour.

    The log is reduced to one row per hour of (n, Σe², Σ|e|) before the frames
    slide, so every window length reads the same small table.
    """
    first_h, last_h = eval_range(cfg)
    e = _error()
    hourly = joined.groupBy(hour_index(F.col("ts")).alias("h")).agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(e * e).alias("se"),
        F.sum(F.abs(e)).alias("ae"),
    )
    frames = {f"_{w}": (-(w - 1), 0) for w in cfg.error_windows}
    sums = hourly_frame_sums(hourly, ["n", "se", "ae"], frames, first_h, last_h, spark)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(w).cast("int").alias("window_hours"),
                    F.col(f"n_{w}").cast("bigint").alias("n"),
                    F.col(f"se_{w}").alias("se"),
                    F.col(f"ae_{w}").alias("ae"),
                )
                for w in cfg.error_windows
            ]
        )
    )
    long = sums.select("as_of_h", rows)
    return long.select(
        hour_at(F.col("as_of_h")).alias("as_of"),
        "window_hours",
        "n",
        F.when(F.col("n") > 0, F.sqrt(F.col("se") / F.col("n"))).alias("rmse"),
        F.when(F.col("n") > 0, F.col("ae") / F.col("n")).alias("mae"),
    )


def zone_bias(joined: DataFrame, cfg: MonitorConfig) -> DataFrame:
    """Relative bias of each zone's first forecast for the evaluation hour itself.

    The first forecast is the earliest logged, then the smaller value; `min`
    over a struct picks it in a grouped aggregate, combined map-side.
    """
    first_h, last_h = eval_range(cfg)
    h = hour_index(F.col("ts"))
    rows = joined.where((h >= first_h) & (h <= last_h))
    first = rows.groupBy("zone_id", "ts").agg(
        F.min(F.struct("logged_at", "predicted_demand", "trip_count")).alias("f")
    )
    kept = first.where(F.col("f.trip_count") >= cfg.bias_min_actual)
    bias = (F.col("f.predicted_demand") - F.col("f.trip_count")) / F.col("f.trip_count")
    return kept.select(
        F.col("ts").alias("as_of"),
        "zone_id",
        F.col("f.predicted_demand").alias("predicted_demand"),
        F.col("f.trip_count").alias("trip_count"),
        bias.alias("bias"),
        (F.abs(bias) > cfg.bias_threshold).alias("breached"),
    )


def bias_streak(bias: DataFrame, cfg: MonitorConfig) -> DataFrame:
    """Consecutive breaching hours per zone; a missing or calm hour resets it.

    Gaps and islands: among a zone's breaching hours, hour − row_number is
    constant along a run of consecutive hours.
    """
    h = hour_index(F.col("as_of"))
    hits = bias.where(F.col("breached")).select("zone_id", "as_of", h.alias("_h"))
    w = Window.partitionBy("zone_id").orderBy("_h")
    runs = hits.withColumn("_run", F.col("_h") - F.row_number().over(w))
    streaks = runs.withColumn("streak", F.row_number().over(Window.partitionBy("zone_id", "_run").orderBy("_h")))
    out = bias.select("as_of", "zone_id").join(streaks.select("zone_id", "as_of", "streak"), ["zone_id", "as_of"], "left")
    streak = F.coalesce(F.col("streak"), F.lit(0)).cast("int")
    return out.select("as_of", "zone_id", streak.alias("streak"), (streak >= cfg.bias_streak_alert).alias("alert"))


def calibration_error(joined: DataFrame, cfg: MonitorConfig) -> DataFrame:
    """Per zone over the calibration window: |mean forecast − mean actual| / mean actual."""
    first_h, last_h = eval_range(cfg)
    w = cfg.calibration_window
    hourly = joined.groupBy("zone_id", hour_index(F.col("ts")).alias("h")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("predicted_demand").alias("sp"),
        F.sum("trip_count").alias("sa"),
    )
    hourly = hourly.where((F.col("h") > first_h - w) & (F.col("h") <= last_h))
    zones = hourly.select("zone_id").distinct()
    spine = zones.select("zone_id", F.explode(F.sequence(F.lit(first_h), F.lit(last_h))).alias("h"))
    base = hourly.unionByName(spine.select("zone_id", "h", F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("double").alias("sp"), F.lit(None).cast("double").alias("sa")))
    frame = Window.partitionBy("zone_id").orderBy("h").rangeBetween(-(w - 1), 0)
    base = base.groupBy("zone_id", "h").agg(F.sum("n").alias("n"), F.sum("sp").alias("sp"), F.sum("sa").alias("sa"))
    slid = base.select(
        "zone_id",
        "h",
        F.sum("n").over(frame).alias("n"),
        F.sum("sp").over(frame).alias("sp"),
        F.sum("sa").over(frame).alias("sa"),
    ).where((F.col("h") >= first_h) & (F.col("n") > 0))
    mp = F.col("sp") / F.col("n")
    ma = F.col("sa") / F.col("n")
    err = F.abs(mp - ma) / ma
    return slid.where(ma >= cfg.calibration_min_actual).select(
        hour_at(F.col("h")).alias("as_of"),
        "zone_id",
        mp.alias("mean_pred"),
        ma.alias("mean_actual"),
        err.alias("error"),
        (err > cfg.calibration_threshold).alias("breached"),
    )


def variance_band(joined: DataFrame, spark: SparkSession, cfg: MonitorConfig) -> DataFrame:
    """Sample variance of recent forecasts against the band [v/2, 2v] of the longer run.

    Values are centred on their overall mean before summing squares, so the
    variance does not lose precision to large magnitudes.
    """
    first_h, last_h = eval_range(cfg)
    shift = joined.select(F.avg("predicted_demand")).scalar()
    d = F.col("predicted_demand") - shift
    hourly = joined.groupBy(hour_index(F.col("ts")).alias("h")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(d).alias("s1"), F.sum(d * d).alias("s2")
    )
    cur, lb = cfg.variance_current, cfg.variance_lookback
    frames = {"_c": (-(cur - 1), 0), "_b": (-(lb - 1), -cur)}
    s = hourly_frame_sums(hourly, ["n", "s1", "s2"], frames, first_h, last_h, spark)
    cv = sample_variance(F.col("n_c"), F.col("s1_c"), F.col("s2_c"))
    bv = sample_variance(F.col("n_b"), F.col("s1_b"), F.col("s2_b"))
    m = cfg.variance_multiplier
    out = s.select(
        "as_of_h",
        F.col("n_c").cast("bigint").alias("n_current"),
        F.col("n_b").cast("bigint").alias("n_baseline"),
        F.when(cv < 0, 0.0).otherwise(cv).alias("current_var"),
        F.when(bv < 0, 0.0).otherwise(bv).alias("baseline_var"),
    )
    breached = (
        F.when((F.col("n_current") == 0) | (F.col("n_baseline") == 0), F.lit(False))
        .when(F.col("current_var").isNull() | F.col("baseline_var").isNull(), F.lit(True))
        .otherwise((F.col("current_var") < F.col("baseline_var") / m) | (F.col("current_var") > F.col("baseline_var") * m))
    )
    return out.select(hour_at(F.col("as_of_h")).alias("as_of"), "n_current", "n_baseline", "current_var", "baseline_var", breached.alias("breached"))


def version_error(joined: DataFrame) -> DataFrame:
    e = _error()
    return joined.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae")
    )


def zone_rmse_spread(joined: DataFrame) -> DataFrame:
    """Worst and median per-zone RMSE for each model version."""
    e = _error()
    per_zone = joined.groupBy("model_version", "zone_id").agg(F.sqrt(F.avg(e * e)).alias("rmse"))
    return per_zone.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n_zones"),
        F.max("rmse").alias("worst_zone_rmse"),
        F.percentile("rmse", 0.5).alias("median_zone_rmse"),
        F.min(F.struct(-F.col("rmse"), F.col("zone_id"))).getField("zone_id").alias("worst_zone_id"),
    )
