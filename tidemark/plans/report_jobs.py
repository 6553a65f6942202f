"""Monitoring runs, their persisted history and the reports built on them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import MonitorConfig
from tidemark.functions.time import ntz_literal
from tidemark.operators import reports
from tidemark.plans import context as ctx
from tidemark.plans import monitoring_jobs as mon
from tidemark.sources import actuals, sinks
from tidemark.workspace import memoized, new_folder

MONITOR = MonitorConfig()

ALERT_SCHEMA = (
    "as_of timestamp_ntz, drift_breached boolean, performance_degraded boolean, retrain_trigger_fired boolean, "
    "psi_breaches array<string>, psi_breaches_exempt array<string>, null_rate_breaches array<string>, "
    "correlation_breaches array<string>, label_kl_breached boolean, label_kl_value double, "
    "zone_bias_breaches array<bigint>, zone_calibration_breaches array<bigint>, variance_breached boolean"
)


def metrics_history(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    """All metrics of every evaluated hour in long form, from one plan."""

    def build() -> DataFrame:
        return reports.long_metrics(
            ctx.psi(spark, data_dir, cfg),
            ctx.null_rates(spark, data_dir, cfg),
            mon.correlation_stability(spark, data_dir, cfg),
            ctx.kl(spark, data_dir, cfg),
            ctx.errors(spark, data_dir, cfg),
            ctx.streaks(spark, data_dir, cfg),
            ctx.calibration(spark, data_dir, cfg),
            ctx.variance(spark, data_dir, cfg),
            mon.alert_table(spark, data_dir, cfg),
        )

    return memoized(spark, ("metrics_history", data_dir, cfg), build)


def monitor_history(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    """Backtest every hour of the logged period: metrics upserted and alerts appended."""
    folder = new_folder(spark, "monitor_history")
    history = sinks.upsert_metrics(spark, metrics_history(spark, data_dir, cfg), folder + "/metrics")
    sinks.append_alerts(mon.alert_table(spark, data_dir, cfg).orderBy("as_of"), folder + "/alerts")
    return history


def monitor_hour(spark: SparkSession, data_dir: str, as_of: str = "2024-09-01 00:00:00", cfg: MonitorConfig = MONITOR) -> DataFrame:
    """Metrics and alert of one hour, from the history its windows reach; an hour without joined rows writes nothing."""
    hour = datetime.fromisoformat(as_of)
    rows, lines = evaluate_hours(spark, data_dir, hour, hour, cfg)
    if rows.isEmpty():
        return rows
    folder = new_folder(spark, "monitor_hour")
    sinks.upsert_metrics(spark, rows, folder + "/metrics")
    sinks.append_alerts(lines, folder + "/alerts")
    return rows


def evaluate_hours(spark: SparkSession, data_dir: str, first: datetime, last: datetime, cfg: MonitorConfig = MONITOR) -> tuple[DataFrame, DataFrame]:
    """Metrics and alerts of the hours from first to last, both included."""
    own = cfg.for_hours(first, last)
    asked = F.col("as_of") >= ntz_literal(first)
    return metrics_history(spark, data_dir, own).where(asked), mon.alert_table(spark, data_dir, own).where(asked)


UPSERT_START = "2024-09-01 00:00:00"
UPSERT_END = "2024-09-02 00:00:00"

_RUNS: dict[tuple, tuple[DataFrame, str]] = {}


def hourly_runs(spark: SparkSession, data_dir: str, start: str = UPSERT_START, end: str = UPSERT_END, runs: int = 2, cfg: MonitorConfig = MONITOR) -> tuple[DataFrame, str]:
    """Run the hourly monitor for [start, end) `runs` times into one history and one alert log.

    Each run upserts its metric rows by as_of and appends one alert line per
    hour, as the scheduled monitor does. Returns the history and the alert
    log folder; built once per application.
    """
    key = (spark.sparkContext.applicationId, data_dir, start, end, runs, cfg)
    if key not in _RUNS:
        hours = (F.col("as_of") >= ntz_literal(start)) & (F.col("as_of") < ntz_literal(end))
        rows = metrics_history(spark, data_dir, cfg).where(hours)
        lines = mon.alert_table(spark, data_dir, cfg).where(hours).orderBy("as_of")
        folder = new_folder(spark, "hourly_runs")
        history = None
        for _ in range(runs):
            history = sinks.upsert_metrics(spark, rows, folder + "/metrics")
            sinks.append_alerts(lines, folder + "/alerts")
        _RUNS[key] = (history, folder + "/alerts")
    return _RUNS[key]


def upsert_metrics(spark: SparkSession, data_dir: str, start: str = UPSERT_START, end: str = UPSERT_END, cfg: MonitorConfig = MONITOR) -> DataFrame:
    """The history after the hourly monitor wrote [start, end) twice; the second run replaces the first."""
    return hourly_runs(spark, data_dir, start, end, 2, cfg)[0]


def metric_samples(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    """Gauge samples of the metrics history written by the hourly runs."""
    return reports.metric_samples(upsert_metrics(spark, data_dir, cfg=cfg))


def latest_metrics(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    """Samples of the newest hour, with the alert flags of the last appended alert line."""
    _, alert_path = hourly_runs(spark, data_dir, cfg=cfg)
    log = sinks.read_alerts(spark, alert_path, ALERT_SCHEMA)
    last = log.select(F.max_by(F.struct("drift_breached", "performance_degraded", "retrain_trigger_fired"), F.struct("appended_at", "append_seq")).alias("a"))
    flags = last.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("family"), F.col(f"a.{c}").cast("double").alias("flag")) for c in ("drift_breached", "performance_degraded", "retrain_trigger_fired")]
            )
        )
    )
    samples = metric_samples(spark, data_dir, cfg)
    newest = samples.select(F.max("epoch_s")).scalar()
    latest = samples.where(F.col("epoch_s") == newest).join(flags, "family", "left")
    return latest.select("family", "labels", F.coalesce(F.col("flag"), F.col("value")).alias("value"), "epoch_s")


def breach_summary(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    return reports.breach_summary(mon.alert_table(spark, data_dir, cfg))


def trigger_trend(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    return reports.trigger_trend(mon.alert_table(spark, data_dir, cfg))


def monthly_psi(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    return reports.monthly_psi(ctx.psi(spark, data_dir, cfg))


def rank_features_by_psi(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    return reports.rank_features_by_psi(ctx.psi(spark, data_dir, cfg))


PERIODS = {
    "before": ("2024-07-08 00:00:00", "2024-08-20 00:00:00"),
    "after": ("2024-08-20 00:00:00", "2024-10-01 00:00:00"),
}


def period_comparison(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    return reports.period_comparison(ctx.monitored_log(spark, data_dir, cfg), ctx.snapshot(spark, data_dir), PERIODS, cfg.numeric_features)


def noisy_zones(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    settled = actuals.scan_actuals(ctx.store(spark, data_dir), cfg.log_start, cfg.log_end)
    return reports.noisy_zones(ctx.streaks(spark, data_dir, cfg), ctx.calibration(spark, data_dir, cfg), settled)


def export_openmetrics(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    """Metric samples and retrain-event samples as one OpenMetrics text file, LF line endings."""
    from tidemark.plans.retraining_jobs import retrain_event_samples

    samples = metric_samples(spark, data_dir, cfg)
    extra = retrain_event_samples(spark, data_dir).select("family", F.create_map().cast("map<string,string>").alias("labels"), "value", "epoch_s")
    lines = reports.openmetrics_lines(samples.unionByName(extra))
    numbered = sinks.consecutive_line_numbers(lines, [F.col(c) for c in ("is_eof", "family", "kind", "label_text", "epoch_s")])
    out = numbered.select("line_no", "line")
    folder = new_folder(spark, "openmetrics")
    # One file is the import format; its lines are hours × metrics, not raw rows.
    out.orderBy("line_no").select("line").coalesce(1).write.option("lineSep", "\n").text(folder)
    return out
