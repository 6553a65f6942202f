"""The stored hourly demand reads only months whose files changed, and ends up like a count over all files."""

from __future__ import annotations

from datetime import datetime

from tidemark.plans.demand_jobs import refresh_hourly_demand
from tidemark.sources import demand_store
from tidemark.workspace import new_folder

SCHEMA = "file_month string, pickup_datetime timestamp_ntz, pu_location_id bigint, trip_distance double"


def test_late_rows_and_replaced_files(spark):
    folder = new_folder(spark, "test-demand")
    july, august = datetime(2024, 7, 31, 23, 10), datetime(2024, 8, 1, 0, 5)

    def arrive(month, rows):
        trips = spark.createDataFrame([(month, at, zone, 1.0) for at, zone in rows], SCHEMA)
        trips.coalesce(1).write.mode("overwrite").parquet(f"{folder}/trips.parquet/of={month}")

    rows = lambda df: sorted(tuple(r) for r in df.collect())
    arrive("2024-07", [(july, 1), (july, 1), (july, 2)])
    assert rows(refresh_hourly_demand(spark, folder)) == [("2024-07", "2024-07", 3, 2, 0)]
    arrive("2024-08", [(august, 1), (july, 1), (july, 3)])
    assert demand_store.refresh(spark, folder) == ["2024-08"] and demand_store.refresh(spark, folder) == []
    assert rows(refresh_hourly_demand(spark, folder)) == [("2024-07", "2024-07", 3, 2, 0), ("2024-08", "2024-07", 2, 1, 1), ("2024-08", "2024-08", 1, 1, 0)]
    arrive("2024-07", [(july, 2)])
    assert demand_store.refresh(spark, folder) == ["2024-07"]
    hour = july.replace(minute=0)
    assert rows(demand_store.read_demand(spark, folder)) == [(1, hour, 1), (1, august.replace(minute=0), 1), (2, hour, 1), (3, hour, 1)]
