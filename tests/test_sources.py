"""Header CSV readers and the weather payload parser on small files written by the test."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest

from tidemark.sources import weather, zones
from tidemark.sources.tables import MissingColumnError


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write(text)
    return folder


def test_zone_csv_checks_its_header(spark):
    ok = _write("location_id,borough,zone,service_zone\n1,Eastmere,Wren Park,Boro Zone\n2,,Unknown,\n")
    rows = sorted(tuple(r) for r in zones.read_zone_csv(spark, ok).collect())
    assert rows[0] == (1, "Eastmere", "Wren Park", "Boro Zone") and rows[1][1] is None
    bad = _write("location_id,borough,zone\n1,Eastmere,Wren Park\n")
    with pytest.raises(MissingColumnError) as err:
        zones.read_zone_csv(spark, bad)
    assert err.value.column == "service_zone"


def test_weather_csv_parses_hours(spark):
    path = _write("time,temperature_2m,precipitation,windspeed_10m\n2024-07-01T00:00,20.5,,11.0\n2024-07-01T01:00,19.0,0.2,9.5\n")
    rows = sorted(tuple(r) for r in weather.read_weather_csv(spark, path).collect())
    assert rows[0] == (datetime(2024, 7, 1, 0), 20.5, None, 11.0)


def test_payloads_are_validated_and_merged(spark):
    # Made-up payloads: one archive, one forecast overlapping it, one broken and one missing a variable.
    good = '{"hourly": {"time": ["2024-07-01T00:00", "2024-07-01T01:00"], "temperature_2m": [1.0, null], "precipitation": [0.0, 0.1], "windspeed_10m": [3.0, 4.0]}}'
    fcst = '{"hourly": {"time": ["2024-07-01T01:00", "2024-07-01T02:00"], "temperature_2m": [9.0, 9.5], "precipitation": [0.0, 0.0], "windspeed_10m": [1.0, 1.0]}}'
    rows = [
        (1, "archive", "2024-07", datetime(2024, 8, 1), good),
        (1, "archive", "2024-07", datetime(2024, 8, 1), good),
        (2, "forecast", "2024-07", datetime(2024, 6, 30), fcst),
        (3, "archive", "2024-07", datetime(2024, 8, 2), '{"error": true}'),
        (4, "archive", "2024-07", datetime(2024, 8, 2), '{"hourly": {"time": ["2024-07-01T05:00"], "temperature_2m": [1.0], "precipitation": [0.0]}}'),
        (5, "archive", "2024-07", datetime(2024, 8, 2), "not json"),
    ]
    df = spark.createDataFrame(rows, "fetch_id bigint, source string, month string, fetched_at timestamp, payload string")
    parsed = weather.parse_payloads(df)
    assert sorted(r["fetch_id"] for r in weather.quarantined_payloads(parsed).collect()) == [3, 4, 5]
    merged = {r["hour_ts"].hour: (r["temperature_2m"], r["source"]) for r in weather.weather_cache(df).collect()}
    assert merged == {0: (1.0, "archive"), 1: (None, "archive"), 2: (9.5, "forecast")}
