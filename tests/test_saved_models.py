"""Forecasts of saved tree models, and looking up the champion of an instant."""

from __future__ import annotations

import json
from datetime import datetime
from tidemark.sources import registry


def artifact(base: float) -> str:
    tree = {
        "feature": [0, 1, -1, -1, -1],
        "threshold": [None, 2.5, None, None, None],
        "zones": [[1, 2], None, None, None, None],
        "left": [1, 2, -1, -1, -1],
        "right": [4, 3, -1, -1, -1],
        "value": [None, None, 10.0, 20.0, 30.0],
    }
    return json.dumps({"inputs": ["zone_id", "lag_1h"], "base": base, "trees": [tree, tree]})


def test_every_row_stays_when_its_version_is_looked_up(spark):
    at = lambda day: datetime(2024, 1, day)
    timeline = spark.createDataFrame(
        [("m", "1", at(5), at(9)), ("m", "2", at(9), None), ("other", "7", at(1), None)],
        "model_name string, version string, valid_from timestamp, valid_to timestamp",
    )
    df = spark.createDataFrame([(at(1),), (at(5),), (at(9),), (at(30),), (None,)], "t timestamp")
    found = {r["t"]: r["model_version"] for r in registry.version_at(df, "t", timeline, "m").collect()}
    assert found == {at(1): None, at(5): "1", at(9): "2", at(30): "2", None: None}
    assert registry.version_at(df, "t", timeline.limit(0)).where("model_version IS NULL").count() == 5
