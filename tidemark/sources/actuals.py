"""The keyed actuals store: settled hourly counts per zone.

The feed is an upsert log. A key is (zone_id, hour); the write with the largest
`feed_seq` wins, whatever its source. The store is Parquet partitioned by the
date of the hour, and a merge rewrites only the dates it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import floor_hour, hour_index, ntz_literal
from tidemark.sources.versioned import read_current, write_version

STORE_COLUMNS = ("zone_id", "ts", "trip_count", "is_actual", "feed_seq")


def quarantined_feed(feed: DataFrame) -> DataFrame:
    """Feed rows that are not writes: a NULL count."""
    return feed.where(F.col("trip_count").isNull()).withColumn("reason", F.lit("null trip_count"))


def resolve_writes(writes: DataFrame) -> DataFrame:
    """One row per (zone, hour): the write with the largest sequence number.

    `max_by` inside a grouped aggregate combines partially before the shuffle,
    so a zone holding a large share of the feed does not overload one task.
    """
    keyed = writes.where(F.col("trip_count").isNotNull()).select(
        F.col("zone_id").cast("bigint").alias("zone_id"),
        floor_hour(F.col("ts")).alias("ts"),
        F.struct(
            F.col("feed_seq").cast("bigint").alias("feed_seq"),
            F.col("trip_count").cast("double").alias("trip_count"),
            F.col("is_actual").cast("int").alias("is_actual"),
        ).alias("w"),
    )
    won = keyed.groupBy("zone_id", "ts").agg(F.max_by("w", "w.feed_seq").alias("w"))
    return won.select("zone_id", "ts", "w.trip_count", "w.is_actual", "w.feed_seq")


def actual_store(feed: DataFrame) -> DataFrame:
    """The store implied by a whole feed."""
    return resolve_writes(feed)


def merge_into_store(spark: SparkSession, feed: DataFrame, store_path: str, tag: str | None = None) -> None:
    """Upsert a batch of feed rows into the store at `store_path`.

    Only the dates the batch touches are read back, merged and written, as a
    new version of those date partitions. Replaying a batch, or the store's
    own rows, leaves the store's content unchanged.
    """
    batch = resolve_writes(feed).select(*STORE_COLUMNS)
    current = read_current(spark, store_path, "date")
    if current is not None:
        touched = batch.select(F.to_date("ts").alias("date")).distinct()
        old = current.join(touched, "date", "left_semi").select(*STORE_COLUMNS)
        batch = resolve_writes(old.unionByName(batch)).select(*STORE_COLUMNS)
    write_version(spark, batch.withColumn("date", F.to_date("ts")), store_path, "date", tag)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    current = read_current(spark, store_path, "date")
    if current is None:
        raise FileNotFoundError(f"no actuals store at {store_path}")
    return current.select(*STORE_COLUMNS)


def store_before(spark: SparkSession, store_path: str, tag: str) -> DataFrame:
    """The store without what the upsert named `tag` wrote; no rows if that was the first."""
    current = read_current(spark, store_path, "date", without=tag)
    if current is None:
        return read_store(spark, store_path).limit(0)
    return current.select(*STORE_COLUMNS)


def scan_actuals(store: DataFrame, start: str, end: str) -> DataFrame:
    """Settled actuals of [start, end)."""
    return store.where(
        (F.col("ts") >= ntz_literal(start)) & (F.col("ts") < ntz_literal(end)) & (F.col("is_actual") == 1)
    ).select("zone_id", "ts", "trip_count")


def known_zones(store: DataFrame) -> DataFrame:
    """Zones present in the store, the default scoring population."""
    return store.select("zone_id").distinct()


def pending_hours(store: DataFrame, start: str, end: str) -> DataFrame:
    """Latest stored hour at or after `start`, and how many hours before `end` follow it."""
    last = store.where(F.col("ts") >= ntz_literal(start)).agg(F.max("ts").alias("last_hour"))
    start_h = hour_index(ntz_literal(start))
    end_h = hour_index(ntz_literal(end))
    after = F.greatest(F.coalesce(hour_index(F.col("last_hour")), start_h - 1), start_h - 1)
    return last.select(
        "last_hour",
        F.greatest(end_h - after - 1, F.lit(0)).cast("bigint").alias("n_pending"),
    )
