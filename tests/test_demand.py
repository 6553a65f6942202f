"""Demand grid, cleaning, calendar fields and training-table lags on hand-built trips."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.config import SplitConfig
from tidemark.operators import demand, features

TRIP_SCHEMA = "file_month string, pickup_datetime timestamp_ntz, pu_location_id bigint, passenger_count bigint, trip_distance double"


def _trips(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def _jan_trips(spark, extra=()):
    base = [
        ("2022-01", datetime(2022, 1, 1, 0, 15), 1, 1, 1.0),
        ("2022-01", datetime(2022, 1, 1, 0, 45), 1, 1, 2.0),
        ("2022-01", datetime(2022, 1, 1, 1, 10), 1, 1, 1.5),
        ("2022-01", datetime(2022, 1, 1, 2, 5), 1, 2, 0.3),
        ("2022-01", datetime(2022, 1, 1, 0, 20), 2, 1, 4.0),
    ]
    return _trips(spark, base + list(extra))


def test_grid_counts_and_fills_every_hour_of_the_month(spark):
    grid = demand.dense_zone_grid(_jan_trips(spark), ("2022-01",))
    per_zone = {r["zone_id"]: r["n"] for r in grid.groupBy("zone_id").agg(F.count("*").alias("n")).collect()}
    assert per_zone == {1: 744, 2: 744}
    first = {(r["zone_id"], r["hour_ts"].hour): r["trip_count"] for r in grid.where(F.col("hour_ts") < datetime(2022, 1, 1, 3)).collect()}
    assert first[(1, 0)] == 2 and first[(1, 1)] == 1 and first[(1, 2)] == 1 and first[(2, 0)] == 1 and first[(2, 1)] == 0


def test_cleaning_drops_zero_distance_and_null_keys(spark):
    odd = [("2022-01", datetime(2022, 1, 1, 3), 1, 1, 0.0), ("2022-01", None, 1, 1, 3.0), ("2022-01", datetime(2022, 1, 1, 4), None, 1, 3.0)]
    grid = demand.dense_zone_grid(_jan_trips(spark, odd), ("2022-01",))
    assert grid.agg(F.sum("trip_count")).first()[0] == 5


def test_no_clean_trip_leaves_nothing(spark):
    only_bad = _trips(spark, [("2022-01", datetime(2022, 1, 1, 3), 1, 1, 0.0)])
    assert demand.hourly_demand(only_bad, ("2022-01",)).isEmpty()


def test_volume_floor_compares_the_zone_total(spark):
    grid = demand.dense_zone_grid(_jan_trips(spark), ("2022-01",))
    assert demand.drop_low_volume_zones(grid, 10).isEmpty()
    kept = {r["zone_id"]: r["total_trips"] for r in demand.drop_low_volume_zones(grid, 2).collect()}
    assert kept == {1: 4}


def test_late_row_of_one_listed_month_counts_in_its_own_hour(spark):
    rows = [("2022-02", datetime(2022, 1, 31, 23, 30), 1, 1, 1.0), ("2022-02", datetime(2022, 2, 1, 0, 30), 1, 1, 1.0)]
    grid = demand.dense_zone_grid(_trips(spark, rows), ("2022-01", "2022-02"))
    assert grid.count() == 744 + 672
    assert grid.where(F.col("hour_ts") == datetime(2022, 1, 31, 23)).first()["trip_count"] == 1


def test_months_between_listed_months_are_not_invented(spark):
    rows = [("2022-01", datetime(2022, 1, 5), 1, 1, 1.0), ("2022-03", datetime(2022, 3, 5), 1, 1, 1.0)]
    grid = demand.dense_zone_grid(_trips(spark, rows), ("2022-01", "2022-03"))
    assert grid.count() == 744 + 744
    assert grid.where(F.month("hour_ts") == 2).isEmpty()


def test_calendar_fields(spark):
    df = spark.createDataFrame([(datetime(2022, 1, 1, 5),), (datetime(2022, 1, 3, 23),)], "hour_ts timestamp_ntz")
    out = features.add_calendar(df).orderBy("hour_ts").collect()
    assert (out[0]["is_weekend"], out[0]["day_of_week"], out[0]["hour_of_day"]) == (1, 5, 5)
    assert (out[1]["is_weekend"], out[1]["day_of_week"], out[1]["month"]) == (0, 0, 1)


def test_lags_and_means_within_zone_and_month(spark):
    rows = [(1, datetime(2022, 1, 1, h), c) for h, c in enumerate([10, 20, 30, 40])]
    rows += [(2, datetime(2022, 1, 1, h), 100 + h) for h in range(4)]
    rows += [(1, datetime(2022, 2, 1, 0), 7)]
    df = spark.createDataFrame(rows, "zone_id bigint, hour_ts timestamp_ntz, trip_count bigint")
    out = features.add_month_lags(df, (1,), (3,))
    z1 = [(r["lag_1h"], r["rolling_mean_3h"]) for r in out.where("zone_id = 1 and month(hour_ts) = 1").orderBy("hour_ts").collect()]
    assert z1 == [(None, None), (10.0, 10.0), (20.0, 15.0), (30.0, 20.0)]
    feb = out.where("zone_id = 1 and month(hour_ts) = 2").first()
    assert feb["lag_1h"] is None and feb["rolling_mean_3h"] is None
    assert out.where("zone_id = 2").orderBy("hour_ts").collect()[1]["lag_1h"] == 100.0


def test_time_split_falls_back_to_a_chronological_cut(spark):
    rows = [(1, datetime(2023, 1, 1) + (datetime(2023, 1, 1, 1) - datetime(2023, 1, 1)) * i) for i in range(721)]
    df = spark.createDataFrame(rows, "zone_id bigint, hour_ts timestamp_ntz")
    cfg = SplitConfig(train_end="2023-01-20 00:00:00", val_start="2023-01-31 00:00:00", val_end="2023-01-31 00:00:00")
    counts = {r["split"]: r["count"] for r in features.time_split(df, cfg).groupBy("split").count().collect()}
    assert counts == {"train": 576, "validation": 145}


def test_time_split_by_dates_omits_unlabelled_rows(spark):
    rows = [(1, datetime(2023, 7, 30)), (1, datetime(2023, 7, 31, 0)), (1, datetime(2023, 7, 31, 5)), (1, datetime(2023, 10, 2))]
    df = spark.createDataFrame(rows, "zone_id bigint, hour_ts timestamp_ntz")
    cfg = SplitConfig(min_val_share=0.05)
    labels = {r["hour_ts"]: r["split"] for r in features.time_split(df, cfg).collect()}
    assert labels == {datetime(2023, 7, 30): "train", datetime(2023, 7, 31): "train", datetime(2023, 10, 2): "validation"}


@pytest.mark.parametrize("target", [datetime(2024, 7, 10, 5)])
def test_point_in_time_inputs_need_full_history(spark, target):
    store_rows = [(1, datetime(2024, 7, 1) + (datetime(2024, 7, 1, 1) - datetime(2024, 7, 1)) * i, float(i % 5), 1, i) for i in range(240)]
    store = spark.createDataFrame(store_rows, "zone_id bigint, ts timestamp_ntz, trip_count double, is_actual int, feed_seq bigint")
    gap = store.where(F.col("ts") != datetime(2024, 7, 10, 3))
    weather = spark.createDataFrame([(target, 20.0, None, 5.0)], "hour_ts timestamp_ntz, temperature_2m double, precipitation double, windspeed_10m double")
    pairs = spark.createDataFrame([(1, target), (2, target)], "zone_id bigint, hour_ts timestamp_ntz")
    full = features.point_in_time_inputs(pairs, store, weather).collect()
    assert len(full) == 1
    row = full[0]
    by_hour = {r[1]: r[2] for r in store_rows}
    assert row["lag_1h"] == by_hour[datetime(2024, 7, 10, 4)]
    assert row["lag_168h"] == by_hour[datetime(2024, 7, 3, 5)]
    assert row["rolling_mean_3h"] == pytest.approx(sum(by_hour[datetime(2024, 7, 10, h)] for h in (2, 3, 4)) / 3)
    assert row["precipitation"] is None
    assert features.point_in_time_inputs(pairs, gap, weather).isEmpty()
