"""Monitoring judged by the references of the champion in force, and how monitoring answered a known drift."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import MonitorConfig, RetrainConfig, TrainConfig
from tidemark.functions.time import hour_at, hour_index, instant_hours, ntz_literal
from tidemark.plans import context as ctx
from tidemark.plans import monitoring_jobs as mon
from tidemark.plans.retraining_jobs import alerts_with_reference, champion_references
from tidemark.sources import registry
from tidemark.workspace import memoized

MONITOR = MonitorConfig()
RETRAIN = RetrainConfig()
ONE_HOUR = timedelta(hours=1)


def tenure_hours(spark: SparkSession, data_dir: str, model_name: str = TrainConfig.model_name) -> list[tuple[datetime, str]]:
    """The hour in which each champion tenure began, as naive UTC, with its version. One entry per promotion."""
    timeline = registry.champion_timeline(ctx.raw(spark, data_dir, "registry_events")).where(F.col("model_name") == model_name)
    rows = timeline.orderBy("valid_from").select(hour_at(instant_hours(F.col("valid_from"))).alias("began"), "version").collect()
    return [(r["began"], r["version"]) for r in rows]


def tenure_alerts(spark: SparkSession, data_dir: str, began: datetime, version: str, until: datetime, cfg: MonitorConfig, retrain: RetrainConfig) -> DataFrame:
    """Alerts after a promotion, against the rows its model was trained on and the correlations it started with.

    Evaluation begins after the promotion, so no bias streak reaches back across it; other windows do.
    """
    joined = ctx.monitored_log(spark, data_dir, cfg)
    snap, baseline = champion_references(spark, data_dir, version, began, cfg, retrain)
    own = replace(cfg, eval_start=str(began + ONE_HOUR), eval_end=str(until + ONE_HOUR))
    return alerts_with_reference(spark, joined, snap, baseline, own)


def monitor_by_champion(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR, retrain: RetrainConfig = RETRAIN) -> DataFrame:
    """One alert per evaluation hour, each by the references of the latest champion promoted before it."""

    def build() -> DataFrame:
        opening, closing = datetime.fromisoformat(cfg.eval_start), datetime.fromisoformat(cfg.eval_end) - ONE_HOUR
        start = ctx.monitored_log(spark, data_dir, cfg).select(F.min("ts")).first()[0]
        tenures = tenure_hours(spark, data_dir)
        table, out = mon.alert_table(spark, data_dir, cfg), None
        for i, (began, version) in enumerate([(datetime.min, None), *tenures]):
            until = min(tenures[i][0], closing) if i < len(tenures) else closing
            if until <= began or until < opening:
                continue
            if start is None or began < start:
                part = table.where(F.col("as_of") <= ntz_literal(until))
                part = part if version is None else part.where(F.col("as_of") > ntz_literal(began))
            else:
                part = tenure_alerts(spark, data_dir, began, version, until, cfg, retrain)
            part = part.select("as_of", F.lit(version).cast("string").alias("champion_version"), *[c for c in part.columns if c != "as_of"])
            out = part if out is None else out.unionByName(part)
        return out

    return memoized(spark, ("by_champion", data_dir, cfg, retrain), build)


def drift_response(spark: SparkSession, data_dir: str, drift_start: str = "2024-08-20 00:00:00", cfg: MonitorConfig = MONITOR) -> DataFrame:
    """Alert rates before a known drift, until the next champion, and after it, with the time to the first trigger."""
    drift = datetime.fromisoformat(drift_start)
    promoted = next((began for began, _ in tenure_hours(spark, data_dir) if began >= drift), None)
    hour = F.col("as_of")
    recovered = F.lit(False) if promoted is None else hour > ntz_literal(promoted)
    phase = F.when(hour < ntz_literal(drift), "healthy").when(recovered, "recovered").otherwise("drifted")
    rate = lambda flag: F.avg(F.col(flag).cast("double"))
    phases = monitor_by_champion(spark, data_dir, cfg).groupBy(phase.alias("phase")).agg(
        F.min("as_of").alias("first_hour"),
        F.max("as_of").alias("last_hour"),
        F.count(F.lit(1)).alias("n_hours"),
        rate("drift_breached").alias("drift_rate"),
        rate("performance_degraded").alias("degraded_rate"),
        rate("retrain_trigger_fired").alias("trigger_rate"),
        F.min(F.when(F.col("retrain_trigger_fired"), hour)).alias("first_trigger"),
    )
    hours = lambda a, b: (hour_index(F.col(b)) - hour_index(F.col(a))).cast("bigint")
    return phases.withColumns({"hours_to_trigger": hours("first_hour", "first_trigger"), "hours_from_trigger": hours("first_trigger", "last_hour")})
