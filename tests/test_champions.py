"""Alerts by champion keep the plain alerts up to a promotion, and the drift response sums them up by phase."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tidemark.plans import champion_jobs, monitoring_jobs

PROMOTED = datetime(2024, 8, 27, 13)


def test_alerts_change_only_after_the_promotion(spark, sf001):
    table = champion_jobs.monitor_by_champion(spark, sf001)
    upto = F.col("as_of") <= F.lit(str(PROMOTED)).cast("timestamp_ntz")
    plain = monitoring_jobs.alert_rollup(spark, sf001)
    assert table.count() == plain.count()
    assert table.drop("champion_version").where(upto).exceptAll(plain.where(upto)).isEmpty()
    versions = {(r[0], r[1]) for r in table.select("champion_version", upto).distinct().collect()}
    assert versions == {("1", True), ("3", False)}

    phases = {r["phase"]: r for r in champion_jobs.drift_response(spark, sf001).collect()}
    assert phases["drifted"]["last_hour"] == PROMOTED
    assert sum(r["n_hours"] for r in phases.values()) == table.count()
    for r in phases.values():
        assert r["trigger_rate"] <= min(r["drift_rate"], r["degraded_rate"])
        assert (r["first_trigger"] is None) == (r["hours_to_trigger"] is None)
