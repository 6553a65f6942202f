"""Weekly errors of saved models on a settled log, over hand-built rows."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from tidemark.config import MODEL_INPUTS
from tidemark.plans import context, replay_jobs
from tidemark.workspace import new_folder


def constant_model(value: float) -> str:
    return json.dumps({"inputs": list(MODEL_INPUTS), "base": value, "trees": []})


def test_models_are_judged_on_the_same_rows_as_the_champion(spark):
    folder = new_folder(spark, "test-replay")
    hours = [(datetime(2024, 7, 9, 1), 10.0), (datetime(2024, 7, 9, 2), 14.0), (datetime(2024, 7, 16, 1), 10.0)]
    inputs = [f"CAST(1 AS DOUBLE) AS feat_{c}" for c in MODEL_INPUTS]
    log = spark.createDataFrame([(1, t, 5.0, "demand_forecaster", "x", t.date()) for t, _ in hours], "zone_id bigint, ts timestamp_ntz, predicted_demand double, model_name string, model_version string, pred_date date")
    tables = {
        "prediction_log": log.selectExpr("*", "CAST(ts AS TIMESTAMP) AS logged_at", *inputs),
        "actual_feed": spark.createDataFrame([(i, 1, t, v, 1) for i, (t, v) in enumerate(hours)], "feed_seq bigint, zone_id bigint, ts timestamp_ntz, trip_count double, is_actual int"),
        "model_artifacts": spark.createDataFrame([(1, "demand_forecaster", "1", constant_model(12.0)), (2, "demand_forecaster", "2", constant_model(10.0))], "artifact_id bigint, model_name string, version string, artifact string"),
        "registry_events": spark.createDataFrame([(1, "demand_forecaster", "1", "alias_set", "champion", datetime(2024, 7, 1))], "event_id bigint, model_name string, version string, event_type string, alias string, event_at timestamp"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    assert context.raw(spark, folder, "prediction_log").count() == 3
    found = {(r["version"], str(r["week_start"])): r for r in replay_jobs.replay_saved_models(spark, folder).collect()}
    assert set(found) == {(v, w) for v in "12" for w in ("2024-07-08", "2024-07-15")}
    first, second = found["2", "2024-07-08"], found["2", "2024-07-15"]
    assert (first["n_rows"], first["mae"], first["champion_rmse"]) == (2, 2.0, 2.0)
    assert first["rmse"] == pytest.approx(8**0.5) and not first["beats_champion"]
    assert (second["rmse"], second["improvement"], second["beats_champion"]) == (0.0, 1.0, True)
    assert found["1", "2024-07-15"]["improvement"] == 0.0
