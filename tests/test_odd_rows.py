"""Jobs run on the copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidemark.plans import demand_jobs, monitoring_jobs, profile_jobs


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize(
    "job",
    [
        demand_jobs.trip_quality_report,
        demand_jobs.build_weather_cache,
        demand_jobs.check_zone_lookup,
        demand_jobs.build_training_features,
        profile_jobs.reference_probabilities,
        monitoring_jobs.load_actual_store,
        monitoring_jobs.join_predictions_actuals,
        monitoring_jobs.feature_psi,
        monitoring_jobs.bias_streak,
    ],
)
def test_job_runs_on_odd_rows(spark, odd, job):
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables next to the data folders")
    assert job(spark, odd).count() >= 0


def test_keys_stay_unique_on_odd_rows(spark, odd):
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables next to the data folders")
    store = monitoring_jobs.load_actual_store(spark, odd)
    assert store.groupBy("zone_id", "ts").count().where("count > 1").isEmpty()
    zones = demand_jobs.check_zone_lookup(spark, odd)
    assert zones.count() == zones.select(F.count_distinct("location_id")).first()[0]
    weather = demand_jobs.build_weather_cache(spark, odd)
    assert weather.groupBy("hour_ts").count().where("count > 1").isEmpty()
