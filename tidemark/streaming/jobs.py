"""Structured Streaming versions of the hourly jobs.

Every query runs with a checkpoint folder, so a stopped query restarts where
it left off, and every sink write is keyed by its micro-batch so a replayed
batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import MonitorConfig
from tidemark.functions.time import floor_hour, hour_at, hour_index, instant_hours, ntz_as_utc
from tidemark.operators.drift import eval_range
from tidemark.operators.performance import bias_streak, zone_bias
from tidemark.sources import actuals
from tidemark.sources.trips import keep_condition
from tidemark.sources.versioned import read_current, replace_rows
from tidemark.streaming.sources import drain
from tidemark.workspace import materialize


def upsert_actuals_stream(feed: DataFrame, store_path: str, quarantine_path: str, checkpoint: str):
    """Merge each micro-batch of the feed into the keyed store, zero counts included.

    The merge keeps the largest sequence number per key, so the order of
    arrival does not matter and a replayed batch is a no-op. Null-count rows
    go to a quarantine folder per batch id, written once.
    """
    spark = feed.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        actuals.quarantined_feed(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        actuals.merge_into_store(spark, batch, store_path, tag=f"b{batch_id}")

    q = feed.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    return drain(q)


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What the batches before this one wrote; each batch has its own folder."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id int").parquet(path).where(F.col("batch_id") < batch_id).drop("batch_id")


PROGRESS = "newest timestamp, dropped_late bigint"


def hourly_trip_counts_stream(trips: DataFrame, sink_path: str, checkpoint: str, lateness_hours: int = 48):
    """Clean trips per zone and hour, without rows too much older than the newest of earlier batches.

    Event time is the pickup read as UTC. Late rows are dropped and counted one by one before the aggregation. Each
    batch writes its counts and its progress to its own folders, which a replay overwrites with the same content.
    """
    clean = trips.where(keep_condition()).select(
        F.col("pu_location_id").cast("bigint").alias("zone_id"), ntz_as_utc(F.col("pickup_datetime")).alias("event_time")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        newest = _earlier(batch.sparkSession, f"{sink_path}/progress", PROGRESS, batch_id).select(F.max("newest")).first()[0]
        late = F.lit(False) if newest is None else F.col("event_time") < F.lit(newest) - F.expr(f"INTERVAL {lateness_hours} HOURS")
        marked = batch.withColumn("late", late)
        counts = marked.where(~F.col("late")).groupBy("zone_id", F.date_trunc("hour", "event_time").alias("window_start"))
        counts.agg(F.count(F.lit(1)).alias("trip_count")).write.mode("overwrite").parquet(f"{sink_path}/counts/batch_id={batch_id}")
        progress = marked.agg(F.max("event_time").alias("newest"), F.count_if("late").alias("dropped_late"))
        progress.write.mode("overwrite").parquet(f"{sink_path}/progress/batch_id={batch_id}")

    q = clean.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    return drain(q)


def streamed_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """The trip count of every (zone, hour) over all batches."""
    total = spark.read.parquet(f"{sink_path}/counts").groupBy("zone_id", "window_start").agg(F.sum("trip_count").alias("trip_count"))
    return total.select("zone_id", hour_at(instant_hours(F.col("window_start"))).alias("hour_ts"), "trip_count")


def dropped_late(spark: SparkSession, sink_path: str) -> int:
    return spark.read.parquet(f"{sink_path}/progress").select(F.sum("dropped_late")).first()[0] or 0


FORECASTS = "zone_id bigint, ts timestamp_ntz, predicted_demand double, model_version string"
SETTLED = "zone_id bigint, ts timestamp_ntz, trip_count double"


def joined_log_stream(log: DataFrame, feed: DataFrame, sink_path: str, checkpoint: str):
    """Forecasts joined to their zone-hour's first settled actual as both arrive, however long that takes.

    Both inputs form one stream. Each batch joins its forecasts to all actuals so far, and the keys that it settles for
    the first time to all earlier forecasts. What waits lies in tables, so no state expires; a replayed batch
    overwrites its own folders with the same content.
    """
    hour = lambda: floor_hour(F.col("ts")).alias("ts")
    zone = lambda: F.col("zone_id").cast("bigint").alias("zone_id")
    forecasts = log.select(F.lit(None).cast("bigint").alias("feed_seq"), zone(), hour(), "predicted_demand", "model_version", F.lit(None).cast("double").alias("trip_count"))
    settled = feed.where((F.col("is_actual") == 1) & F.col("trip_count").isNotNull()).select(
        F.col("feed_seq").cast("bigint").alias("feed_seq"), zone(), hour(), F.lit(None).cast("double").alias("predicted_demand"), F.lit(None).cast("string").alias("model_version"), F.col("trip_count").cast("double").alias("trip_count")
    )

    def join(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def kept(name: str, rows: DataFrame) -> DataFrame:
            path = f"{sink_path}/{name}/batch_id={batch_id}"
            rows.write.mode("overwrite").parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        old_forecasts = _earlier(spark, f"{sink_path}/forecasts", FORECASTS, batch_id)
        old_settled = _earlier(spark, f"{sink_path}/settled", SETTLED, batch_id)
        arrived = batch.where(F.col("trip_count").isNotNull()).groupBy("zone_id", "ts").agg(F.min_by("trip_count", "feed_seq").alias("trip_count"))
        new_settled = kept("settled", arrived.join(old_settled, ["zone_id", "ts"], "left_anti"))
        new_forecasts = kept("forecasts", batch.where(F.col("trip_count").isNull()).select("zone_id", "ts", "predicted_demand", "model_version"))
        now = new_forecasts.join(old_settled.unionByName(new_settled), ["zone_id", "ts"])
        kept("joined", now.unionByName(old_forecasts.join(new_settled, ["zone_id", "ts"])))

    both = forecasts.unionByName(settled)
    q = both.writeStream.foreachBatch(join).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    return drain(q)


def bias_streak_stream(joined: DataFrame, sink_path: str, checkpoint: str, cfg: MonitorConfig = MonitorConfig()):
    """Each zone's streak of bias breaches, one row per zone and hour however often the hour is delivered.

    The state of a zone is its first forecast and its streak per hour, kept as tables in `sink_path`. A batch judges its
    zones again from the earliest hour that it brings, starting where the streak that reaches this hour began. So late
    rows, hours split over batches and replayed batches all lead to the streaks of the batch job.
    """
    first_h, last_h = eval_range(cfg)
    h = hour_index(F.col("ts"))
    rows = joined.where((h >= first_h) & (h <= last_h)).select("zone_id", "ts", "logged_at", "predicted_demand", "trip_count")
    first = F.min(F.struct("logged_at", "predicted_demand", "trip_count")).alias("f")

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = materialize(batch.groupBy("zone_id", "ts").agg(first).select("zone_id", "ts", "f.*").withColumn("date", F.to_date("ts")))
        if new.isEmpty():
            return
        known = read_current(spark, f"{sink_path}/forecasts", "date")
        both = new if known is None else new.unionByName(known.join(new, ["date", "zone_id", "ts"], "left_semi"))
        merged = both.groupBy("date", "zone_id", "ts").agg(first).select("zone_id", "ts", "f.*", "date")
        replace_rows(spark, merged, f"{sink_path}/forecasts", "date", new.select("date", "zone_id", "ts"), f"b{batch_id}")

        since = new.groupBy("zone_id").agg(F.min("ts").alias("since"))
        streaks = read_current(spark, f"{sink_path}/streaks", "date")
        running = F.lit(0)
        if streaks is not None:
            before = streaks.select("zone_id", F.timestamp_add("HOUR", F.lit(1), "as_of").alias("since"), "streak")
            since, running = since.join(before, ["zone_id", "since"], "left"), F.coalesce("streak", F.lit(0))
        since = since.select("zone_id", "since", F.timestamp_add("HOUR", -running, "since").alias("start"))
        forecasts = read_current(spark, f"{sink_path}/forecasts", "date").join(since, "zone_id")
        again = forecasts.where(F.col("ts") >= F.col("start"))
        judged = bias_streak(zone_bias(again.drop("since", "start"), cfg), cfg).join(since, "zone_id").where(F.col("as_of") >= F.col("since"))
        hours = forecasts.where(F.col("ts") >= F.col("since")).select("date", "zone_id", F.col("ts").alias("as_of"))
        out = judged.select("as_of", "zone_id", "streak", "alert", F.to_date("as_of").alias("date"))
        replace_rows(spark, out, f"{sink_path}/streaks", "date", hours, f"b{batch_id}")

    q = rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    return drain(q)


STREAKS = "as_of timestamp_ntz, zone_id bigint, streak int, alert boolean"


def streamed_streaks(spark: SparkSession, sink_path: str) -> DataFrame:
    """The streak of every zone and hour judged so far."""
    streaks = read_current(spark, f"{sink_path}/streaks", "date")
    return spark.createDataFrame([], STREAKS) if streaks is None else streaks.select("as_of", "zone_id", "streak", "alert")
