"""Monitoring jobs over the prediction log: drift, accuracy and alerts per hour.

All evaluation hours are computed by one plan: the log is reduced to hourly
partials once and the windows slide over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import MonitorConfig
from tidemark.functions.time import hour_at, hour_index, ntz_literal
from tidemark.operators import alerts
from tidemark.operators.correlation import correlation_stability as stability
from tidemark.operators.correlation import long_pairs, spearman
from tidemark.operators.drift import eval_range
from tidemark.operators.performance import version_error as version_error_op
from tidemark.operators.performance import zone_rmse_spread as zone_rmse_spread_op
from tidemark.operators.sliding import trailing_counts
from tidemark.plans import context as ctx
from tidemark.sources import actuals, prediction_log
from tidemark.workspace import memoized, new_folder

MONITOR = MonitorConfig()


# ------------------------------------------------------------------ sources


def scan_prediction_log(spark: SparkSession, data_dir: str, start: str = "2024-07-01 00:00:00", end: str = "2024-10-01 00:00:00") -> DataFrame:
    return prediction_log.scan_prediction_log(ctx.raw(spark, data_dir, "prediction_log"), start, end)


def load_actual_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole feed into a fresh store folder; null counts are quarantined."""
    feed = ctx.raw(spark, data_dir, "actual_feed")
    folder = new_folder(spark, "actual_store")
    actuals.quarantined_feed(feed).write.mode("overwrite").parquet(folder + "/quarantine")
    actuals.merge_into_store(spark, feed, folder + "/store")
    return actuals.read_store(spark, folder + "/store")


def scan_actuals(spark: SparkSession, data_dir: str, start: str = "2024-07-01 00:00:00", end: str = "2024-10-01 00:00:00") -> DataFrame:
    return actuals.scan_actuals(ctx.store(spark, data_dir), start, end)


def known_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return actuals.known_zones(ctx.store(spark, data_dir)).orderBy("zone_id")


def pending_hours(spark: SparkSession, data_dir: str, start: str = "2024-07-01 00:00:00", end: str = "2024-10-01 00:00:00") -> DataFrame:
    return actuals.pending_hours(ctx.store(spark, data_dir), start, end)


JOINED_COLUMNS = (
    "zone_id",
    "ts",
    "predicted_demand",
    "model_version",
    "logged_at",
    "hour_of_day",
    "lag_1h",
    "lag_24h",
    "lag_168h",
    "rolling_mean_3h",
    "rolling_mean_24h",
    "temperature_2m",
    "precipitation",
    "windspeed_10m",
    "trip_count",
)


def join_predictions_actuals(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    """Forecasts joined to settled actuals; the pending count is written beside them."""
    log = prediction_log.scan_prediction_log(ctx.raw(spark, data_dir, "prediction_log"), cfg.log_start, cfg.log_end)
    settled = actuals.scan_actuals(ctx.store(spark, data_dir), cfg.log_start, cfg.log_end)
    pending = log.join(settled, ["zone_id", "ts"], "left_anti").agg(F.count(F.lit(1)).alias("pending"))
    pending.write.mode("overwrite").parquet(new_folder(spark, "pending_forecasts"))
    return ctx.monitored_log(spark, data_dir, cfg).select(*JOINED_COLUMNS)


# ------------------------------------------------------------------- drift


def trailing_slice(spark: SparkSession, data_dir: str, window: int = 720, cfg: MonitorConfig = MONITOR) -> DataFrame:
    """Rows, distinct zones and first and last hour in each evaluation hour's window.

    Distinct zones are not additive, so presence per (zone, hour) is slid per
    zone and the zones with a non-empty window are counted.
    """
    j = ctx.monitored_log(spark, data_dir, cfg)
    first_h, last_h = eval_range(cfg)
    h = hour_index(F.col("ts"))
    per_zone = j.groupBy("zone_id", h.alias("h")).agg(F.lit(1).cast("bigint").alias("present"))
    zones = trailing_counts(per_zone, ["zone_id"], ["present"], window, first_h, last_h)
    n_zones = zones.where(F.col("present") > 0).groupBy("as_of_h").agg(F.count(F.lit(1)).alias("n_zones"))
    hourly = j.groupBy(h.alias("h")).agg(F.count(F.lit(1)).alias("n"))
    spine = spark.range(first_h, last_h + 1).select(F.col("id").alias("h"))
    base = hourly.where((F.col("h") > first_h - window) & (F.col("h") <= last_h)).unionByName(spine.select("h", F.lit(None).cast("bigint").alias("n")))
    base = base.groupBy("h").agg(F.sum("n").alias("n"))
    frame = Window.orderBy("h").rangeBetween(-(window - 1), 0)
    has = F.when(F.col("n") > 0, F.col("h"))
    slid = base.select(
        "h",
        F.coalesce(F.sum("n").over(frame), F.lit(0)).alias("n_rows"),
        F.min(has).over(frame).alias("first_h"),
        F.max(has).over(frame).alias("last_h"),
    ).where(F.col("h") >= first_h)
    out = slid.join(n_zones, slid["h"] == n_zones["as_of_h"], "left")
    return out.select(
        hour_at(F.col("h")).alias("as_of"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.coalesce(F.col("n_zones"), F.lit(0)).cast("bigint").alias("n_zones"),
        hour_at(F.col("first_h")).alias("first_ts"),
        hour_at(F.col("last_h")).alias("last_ts"),
    )


def bucket_current(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    return ctx.shares(spark, data_dir, cfg).where(F.col("feature").isin(list(cfg.features)))


def feature_psi(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    return ctx.psi(spark, data_dir, cfg)


def label_kl(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    return ctx.kl(spark, data_dir, cfg)


def null_rate_drift(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    return ctx.null_rates(spark, data_dir, cfg)


def spearman_by_feature(
    spark: SparkSession, data_dir: str, start: str = "2024-07-08 00:00:00", end: str = "2024-10-01 00:00:00", cfg: MonitorConfig = MONITOR
) -> DataFrame:
    j = ctx.monitored_log(spark, data_dir, cfg).where((F.col("ts") >= ntz_literal(start)) & (F.col("ts") < ntz_literal(end)))
    return spearman(long_pairs(j, cfg.numeric_features), ["feature"], cfg.correlation_min_pairs)


def correlation_baseline(spark: SparkSession, data_dir: str, version: str = ctx.DEFAULT_VERSION, cfg: MonitorConfig = MONITOR) -> DataFrame:
    """Baseline correlations stored per version; an existing version is never overwritten."""
    return ctx.correlation_baseline(spark, data_dir, cfg, version)


def correlation_stability(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    current = ctx.sliding_rho(spark, data_dir, cfg)
    base = ctx.correlation_baseline(spark, data_dir, cfg)
    return stability(current, base, cfg.correlation_threshold, cfg.correlation_min_abs)


def sampled_correlation_stability(
    spark: SparkSession, data_dir: str, stride: int = 6, rate: float = 0.1, cfg: MonitorConfig = MONITOR
) -> DataFrame:
    """Correlation stability every `stride` hours on a fixed hash sample of rows."""
    current = ctx.sliding_rho(spark, data_dir, cfg, stride=stride, sample_rate=rate)
    base = ctx.correlation_baseline(spark, data_dir, cfg)
    return stability(current, base, cfg.correlation_threshold, cfg.correlation_min_abs).select(
        "as_of", "feature", "current_rho", "drop", "breached"
    )


# ----------------------------------------------------------------- accuracy


def rolling_error(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    return ctx.errors(spark, data_dir, cfg)


def zone_bias(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    return ctx.zone_biases(spark, data_dir, cfg)


def bias_streak(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    return ctx.streaks(spark, data_dir, cfg)


def calibration_error(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    return ctx.calibration(spark, data_dir, cfg)


def variance_band(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    return ctx.variance(spark, data_dir, cfg)


def version_error(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    return version_error_op(ctx.monitored_log(spark, data_dir, cfg))


def zone_rmse_spread(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    return zone_rmse_spread_op(ctx.monitored_log(spark, data_dir, cfg))


# ------------------------------------------------------------------- alerts


def alert_table(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    def build() -> DataFrame:
        corr = correlation_stability(spark, data_dir, cfg)
        return alerts.alert_rollup(
            ctx.evaluated_hours(spark, data_dir, cfg),
            ctx.psi(spark, data_dir, cfg),
            ctx.null_rates(spark, data_dir, cfg),
            corr,
            ctx.kl(spark, data_dir, cfg),
            ctx.streaks(spark, data_dir, cfg),
            ctx.calibration(spark, data_dir, cfg),
            ctx.variance(spark, data_dir, cfg),
            cfg,
        )

    return memoized(spark, ("alerts", data_dir, cfg), build)


def alert_rollup(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    return alert_table(spark, data_dir, cfg)
