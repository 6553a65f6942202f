"""Streaming jobs over the input tables read as file streams.

Each job drains its input with an available-now trigger and returns the
table its sink holds afterwards, which equals the batch job's result.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.config import MonitorConfig
from tidemark.functions.time import floor_hour, hour_at, ntz_literal
from tidemark.plans import context as ctx
from tidemark.plans import report_jobs as reports
from tidemark.plans import serving_jobs as serving
from tidemark.operators import features
from tidemark.sources import actuals, prediction_log, registry, sinks
from tidemark.sources.weather import weather_cache
from tidemark.streaming import jobs
from tidemark.streaming.sources import drain, table_stream
from tidemark.workspace import new_folder

MONITOR = MonitorConfig()
EPOCH = datetime(1970, 1, 1)


def stream_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_folder(spark, "stream_actuals")
    jobs.upsert_actuals_stream(table_stream(spark, data_dir, "actual_feed"), folder + "/store", folder + "/quarantine", folder + "/checkpoint")
    return actuals.read_store(spark, folder + "/store")


def stream_hourly_trips(spark: SparkSession, data_dir: str, lateness_hours: int = 48) -> DataFrame:
    """Hourly clean trip counts from the trip stream; rows that come too late are dropped and counted."""
    folder = new_folder(spark, "stream_hourly_trips")
    jobs.hourly_trip_counts_stream(table_stream(spark, data_dir, "trips"), folder, folder + "/checkpoint", lateness_hours)
    return jobs.streamed_counts(spark, folder)


def _log_stream(spark: SparkSession, data_dir: str, cfg: MonitorConfig) -> DataFrame:
    log = table_stream(spark, data_dir, "prediction_log")
    return log.where((F.col("ts") >= ntz_literal(cfg.log_start)) & (F.col("ts") < ntz_literal(cfg.log_end)))


def stream_joined_log(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    folder = new_folder(spark, "stream_joined_log")
    jobs.joined_log_stream(_log_stream(spark, data_dir, cfg), table_stream(spark, data_dir, "actual_feed"), folder, folder + "/checkpoint")
    return spark.read.parquet(folder + "/joined").drop("batch_id")


def stream_bias_streak(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    """Bias streaks from the log stream joined to the settled store, with per-zone state."""
    folder = new_folder(spark, "stream_bias_streak")
    settled = actuals.scan_actuals(ctx.store(spark, data_dir), cfg.log_start, cfg.log_end)
    log = _log_stream(spark, data_dir, cfg).select(
        F.col("zone_id").cast("bigint").alias("zone_id"), floor_hour(F.col("ts")).alias("ts"), "logged_at", "predicted_demand"
    )
    joined = log.join(settled, ["zone_id", "ts"], "inner")
    jobs.bias_streak_stream(joined, folder, folder + "/checkpoint", cfg)
    return jobs.streamed_streaks(spark, folder)


def stream_scoring(spark: SparkSession, data_dir: str, model_name: str = serving.TRAIN.model_name) -> DataFrame:
    """Score requests as they arrive; the champion is resolved again for every micro-batch."""
    folder = new_folder(spark, "stream_scoring")

    def score(batch: DataFrame, batch_id: int) -> None:
        # Read anew for each batch, so that forecasts use the history at hand by then.
        store = actuals.actual_store(ctx.raw(spark, data_dir, "actual_feed"))
        weather = weather_cache(ctx.raw(spark, data_dir, "weather_payloads"))
        timeline = registry.champion_timeline(ctx.raw(spark, data_dir, "registry_events"))
        pairs = features.request_pairs(batch, store)
        inputs = features.point_in_time_inputs(pairs, store, weather)
        versioned = registry.version_at(inputs, "received_at", timeline, model_name)
        scored = serving.saved_forecasts(spark, data_dir, versioned, model_name).persist()
        rows = prediction_log.log_rows(scored.where(F.col("predicted_demand").isNotNull()), model_name)
        rows.write.mode("overwrite").partitionBy(prediction_log.LOG_PARTITION).parquet(f"{folder}/prediction_log/batch_id={batch_id}")
        scored.select("request_id", "zone_id", "hour_ts", "predicted_demand", "model_version").write.mode("overwrite").parquet(f"{folder}/scored/batch_id={batch_id}")
        scored.unpersist()

    requests = table_stream(spark, data_dir, "score_requests")
    q = requests.writeStream.foreachBatch(score).option("checkpointLocation", folder + "/checkpoint").trigger(availableNow=True).start()
    drain(q)
    return spark.read.parquet(folder + "/scored").select("request_id", "zone_id", "hour_ts", "predicted_demand", "model_version")


def incremental_monitor(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    """Evaluate each hour once its forecasts and actuals have arrived, resuming after the last evaluated hour."""
    folder = new_folder(spark, "incremental_monitor")
    monitor_stream(spark, data_dir, table_stream(spark, data_dir, "prediction_log"), table_stream(spark, data_dir, "actual_feed"), folder, cfg)
    return sinks.read_metrics(spark, folder + "/metrics")


def hours_to_evaluate(changed: list[int], done: int | None, first: int, last: int, baseline_end: int | None, reach: int) -> list[tuple[int, int]]:
    """Ranges of hours whose metrics a batch may alter: those not done yet, and those whose windows hold a changed hour.

    All numbers count hours. A change before `baseline_end` alters the correlation baseline, and so every hour.
    """
    start = first if done is None else done + 1
    if changed and baseline_end is not None and min(changed) < baseline_end:
        start = first
    spans = sorted([(start, last), *((h, h + reach - 1) for h in changed)])
    ranges: list[tuple[int, int]] = []
    for low, high in ((max(a, first), min(b, last)) for a, b in spans):
        if low > high:
            continue
        if ranges and low <= ranges[-1][1] + 1:
            ranges[-1] = (ranges[-1][0], max(ranges[-1][1], high))
        else:
            ranges.append((low, high))
    return ranges


def _count_hours(ts: datetime) -> int:
    return int((ts - EPOCH).total_seconds() // 3600)


def monitor_stream(spark: SparkSession, data_dir: str, log: DataFrame, feed: DataFrame, folder: str, cfg: MonitorConfig = MONITOR) -> None:
    """Land the log and the feed in `folder` as they come, and evaluate the hours that they complete or alter.

    Forecasts lie in one folder per batch, and counts are upserted into an actuals store. What changed is told by
    comparing with the store as it was before the batch, so a replayed batch does the same again. Late forecasts and
    corrections evaluate the hours that can see them once more; metrics and alert lines are upserted by hour.
    """
    tables = {"prediction_log": log, "actual_feed": feed}
    empty = {name: F.lit(None).cast(df.schema.simpleString()) for name, df in tables.items()}
    rows = [df.select(*[F.struct("*").alias(n) if n == name else empty[n].alias(n) for n in tables]) for name, df in tables.items()]
    key = (F.col("zone_id").cast("bigint").alias("zone_id"), floor_hour(F.col("ts")).alias("ts"))
    settled = lambda store: store.where("is_actual = 1").select("zone_id", "ts", "trip_count")

    def evaluate(batch: DataFrame, batch_id: int) -> None:
        arrived = {n: batch.where(F.col(n).isNotNull()).select(f"{n}.*") for n in tables}
        arrived["prediction_log"].write.mode("overwrite").parquet(f"{folder}/prediction_log/batch_id={batch_id}")
        forecasts = spark.read.schema(StructType([*log.schema, StructField("batch_id", LongType())])).parquet(f"{folder}/prediction_log")
        actuals.merge_into_store(spark, arrived["actual_feed"], f"{folder}/store", f"b{batch_id}")
        try:
            store = actuals.read_store(spark, f"{folder}/store")
        except FileNotFoundError:
            return
        before = actuals.store_before(spark, f"{folder}/store", f"b{batch_id}")
        same = settled(before).withColumnRenamed("trip_count", "earlier")
        compared = settled(store).join(same, ["zone_id", "ts"], "full").where(~F.col("trip_count").eqNullSafe(F.col("earlier")))
        logged, new = forecasts.select(*key), forecasts.where(F.col("batch_id") == batch_id).select(*key)
        touched = compared.select("zone_id", "ts").join(logged, ["zone_id", "ts"], "left_semi").union(new.join(settled(store), ["zone_id", "ts"], "left_semi"))
        monitored = (F.col("ts") >= ntz_literal(cfg.log_start)) & (F.col("ts") < ntz_literal(cfg.log_end))
        # One number per hour of the period, however many rows changed.
        changed = [_count_hours(r[0]) for r in touched.where(monitored).select("ts").distinct().collect()]
        both = logged.where(monitored).join(settled(store), ["zone_id", "ts"], "left_semi")
        newest = [logged.select(F.max("ts")).first()[0], settled(store).select(F.max("ts")).first()[0]]
        if None in newest:
            return
        earliest = both.select(F.min("ts")).first()[0]
        try:
            done = sinks.read_metrics(spark, folder + "/metrics").select(F.max("as_of")).first()[0]
        except FileNotFoundError:
            done = None
        first, end = (_count_hours(datetime.fromisoformat(t)) for t in (cfg.eval_start, cfg.eval_end))
        baseline_end = None if earliest is None else _count_hours(earliest) + cfg.baseline_hours
        last = min(_count_hours(min(newest)), end - 1)
        view = ctx.with_tables(data_dir, f"{folder}@{batch_id}", {"prediction_log": forecasts.drop("batch_id"), "actual_feed": store})
        for low, high in hours_to_evaluate(changed, None if done is None else _count_hours(done), first, last, baseline_end, cfg.reach):
            metrics, alerts = reports.evaluate_hours(spark, view, EPOCH + timedelta(hours=low), EPOCH + timedelta(hours=high), cfg)
            evaluated = spark.range(low, high + 1).select(hour_at(F.col("id")).alias("as_of"))
            sinks.upsert_alerts(spark, alerts, folder + "/alerts", evaluated)
            sinks.upsert_metrics(spark, metrics, folder + "/metrics", evaluated)
        ctx.release(view)

    q = rows[0].unionByName(rows[1]).writeStream.foreachBatch(evaluate).option("checkpointLocation", folder + "/checkpoint").trigger(availableNow=True).start()
    drain(q)
