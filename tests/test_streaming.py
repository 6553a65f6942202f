"""Streaming jobs give the batch results, also when the input arrives in several files."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidemark.config import MonitorConfig
from tidemark.operators import performance
from tidemark.sources import actuals
from tidemark.streaming import jobs
from tidemark.streaming.sources import folder_stream

FEED = "feed_seq bigint, zone_id bigint, ts timestamp_ntz, trip_count double, is_actual int, source string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streamed_store_equals_batch_store_across_a_restart(spark):
    base = datetime(2024, 7, 1)
    rows = [(i, i % 3, base + timedelta(hours=i // 3, minutes=i % 7), float(i % 4) if i % 11 else None, 1, "settle") for i in range(200)]
    rows += [(500 + i, i % 3, base + timedelta(hours=i), 9.0, 1, "correction") for i in range(10)]
    feed = spark.createDataFrame(rows, FEED)
    root = tempfile.mkdtemp(prefix="stream-actuals-")
    feed.where("feed_seq < 100").coalesce(1).write.parquet(f"{root}/in/part1")
    ckpt = f"{root}/ckpt"
    stream = folder_stream(spark, f"{root}/in/*", feed.schema, max_files=1)
    jobs.upsert_actuals_stream(stream, f"{root}/store", f"{root}/quarantine", ckpt)
    feed.where("feed_seq >= 100").coalesce(2).write.parquet(f"{root}/in/part2")
    stream = folder_stream(spark, f"{root}/in/*", feed.schema, max_files=1)
    jobs.upsert_actuals_stream(stream, f"{root}/store", f"{root}/quarantine", ckpt)
    assert _rows(actuals.read_store(spark, f"{root}/store")) == _rows(actuals.actual_store(feed))


def test_streamed_bias_streaks_equal_the_batch_ones(spark):
    cfg = MonitorConfig(eval_start="2024-07-15 00:00:00", eval_end="2024-07-16 00:00:00")
    t0 = datetime(2024, 7, 15)
    rows = []
    # Zone 1 breaches for 4 hours, misses one hour, breaches again; zone 2 drops below the volume floor.
    for h, pred, actual in [(0, 10, 5), (1, 10, 5), (2, 10, 5), (3, 10, 5), (5, 10, 5), (6, 5, 5), (7, 10, 5)]:
        rows.append((1, t0 + timedelta(hours=h), datetime(2024, 7, 15, h, 1), float(pred), float(actual)))
        rows.append((1, t0 + timedelta(hours=h), datetime(2024, 7, 15, h, 2), 0.0, float(actual)))
    rows.append((1, t0 + timedelta(hours=1), datetime(2024, 7, 15, 0, 59), 5.0, 5.0))
    for h, actual in [(0, 6), (1, 6), (2, 4), (3, 6)]:
        rows.append((2, t0 + timedelta(hours=h), datetime(2024, 7, 15, h, 5), 20.0, float(actual)))
    joined = spark.createDataFrame(rows, "zone_id bigint, ts timestamp_ntz, logged_at timestamp_ntz, predicted_demand double, trip_count double")
    batch = performance.bias_streak(performance.zone_bias(joined, cfg), cfg)
    root = tempfile.mkdtemp(prefix="stream-streak-")
    # Hour 3 of zone 1 comes late, and hour 1 comes in two parts, the earlier forecast last.
    early = (F.hour("ts") < 4) & ~((F.hour("ts") == 3) & (F.col("zone_id") == 1)) & (F.minute("logged_at") != 59)
    joined.where(early).coalesce(1).write.parquet(f"{root}/in/a")
    jobs.bias_streak_stream(folder_stream(spark, f"{root}/in/*", joined.schema, max_files=1), f"{root}/out", f"{root}/ckpt", cfg)
    joined.where(~early).coalesce(1).write.parquet(f"{root}/in/b")
    jobs.bias_streak_stream(folder_stream(spark, f"{root}/in/*", joined.schema, max_files=1), f"{root}/out", f"{root}/ckpt", cfg)
    streamed = jobs.streamed_streaks(spark, f"{root}/out")
    assert _rows(streamed) == _rows(batch)
    z1 = {r["as_of"].hour: r["streak"] for r in batch.where("zone_id = 1").collect()}
    assert z1 == {0: 1, 1: 0, 2: 1, 3: 2, 5: 1, 6: 0, 7: 1}
    z2 = {r["as_of"].hour: r["streak"] for r in batch.where("zone_id = 2").collect()}
    assert z2 == {0: 1, 1: 2, 3: 1}


def _parts(spark, root, name, rows, schema):
    """One input file per list of rows, in order of arrival."""
    for i, part in enumerate(rows):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{root}/{name}/{i}")
    return lambda: folder_stream(spark, f"{root}/{name}/*", spark.createDataFrame([], schema).schema, max_files=1)


def test_an_actual_that_comes_after_forty_days_is_joined_once(spark):
    root = tempfile.mkdtemp(prefix="stream-joined-")
    t0, late = datetime(2024, 7, 1), datetime(2024, 8, 10)
    log = _parts(spark, root, "log", [[(1, t0, 5.0, "1"), (1, t0, 6.0, "1")], [(1, late, 7.0, "1")]], "zone_id bigint, ts timestamp_ntz, predicted_demand double, model_version string")
    feed = _parts(spark, root, "feed", [[(1, 1, late, 3.0, 1, "settle")], [(3, 1, t0, 9.0, 1, "correction"), (2, 1, t0, 4.0, 1, "settle")], [(4, 1, t0, 8.0, 1, "correction")]], FEED)
    jobs.joined_log_stream(log(), feed(), f"{root}/out", f"{root}/ckpt")
    got = _rows(spark.read.parquet(f"{root}/out/joined").select("ts", "predicted_demand", "trip_count"))
    assert got == [(t0, 5.0, 4.0), (t0, 6.0, 4.0), (late, 7.0, 3.0)]


def test_late_trips_are_dropped_and_counted_one_by_one(spark):
    root = tempfile.mkdtemp(prefix="stream-trips-")
    trip = lambda day, hour: (1, 2, datetime(2024, 7, day, hour), 1.5)
    schema = "pu_location_id bigint, do_location_id bigint, pickup_datetime timestamp_ntz, trip_distance double"
    trips = _parts(spark, root, "in", [[trip(10, 5), trip(1, 0)], [trip(8, 4)] * 7 + [trip(8, 5), trip(10, 5)]], schema)
    jobs.hourly_trip_counts_stream(trips(), f"{root}/out", f"{root}/ckpt")
    assert jobs.dropped_late(spark, f"{root}/out") == 7
    counts = {r["hour_ts"]: r["trip_count"] for r in jobs.streamed_counts(spark, f"{root}/out").collect()}
    assert counts == {datetime(2024, 7, 1, 0): 1, datetime(2024, 7, 8, 5): 1, datetime(2024, 7, 10, 5): 2}
