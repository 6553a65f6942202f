"""One hour's monitor run agrees with the metric jobs; the streamed monitor equals the backtest."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tidemark.plans import monitoring_jobs, report_jobs, streaming_jobs

HOUR = datetime(2024, 9, 1, 0)


@pytest.fixture(scope="module")
def hour_rows(spark, sf001):
    rows = report_jobs.monitor_hour(spark, sf001, "2024-09-01 00:00:00").collect()
    return {(r["metric"], r["label"]): r["value"] for r in rows}


def test_monitor_hour_equals_the_metric_jobs(spark, sf001, hour_rows):
    at = F.col("as_of") == F.lit("2024-09-01 00:00:00").cast("timestamp_ntz")
    for r in monitoring_jobs.feature_psi(spark, sf001).where(at).collect():
        assert hour_rows[("psi", r["feature"])] == pytest.approx(r["psi"])
    for r in monitoring_jobs.null_rate_drift(spark, sf001).where(at).collect():
        assert hour_rows[("null_rate_ratio", r["feature"])] == pytest.approx(r["ratio"])
    for r in monitoring_jobs.rolling_error(spark, sf001).where(at).collect():
        assert hour_rows[(f"rmse_{r['window_hours']}h", "")] == pytest.approx(r["rmse"])
        assert hour_rows[(f"mae_{r['window_hours']}h", "")] == pytest.approx(r["mae"])
    alert = monitoring_jobs.alert_rollup(spark, sf001).where(at).first()
    assert hour_rows[("drift_breached", "")] == float(alert["drift_breached"])
    assert hour_rows[("n_zone_bias_alerts", "")] == len(alert["zone_bias_breaches"])
    variance = monitoring_jobs.variance_band(spark, sf001).where(at).first()
    assert hour_rows[("prediction_variance", "")] == pytest.approx(variance["current_var"])


def test_streamed_monitor_equals_the_backtest(spark, sf001):
    def rows(df):
        return sorted((r["as_of"], r["metric"], r["label"], round(r["value"], 9)) for r in df.collect())

    assert rows(streaming_jobs.incremental_monitor(spark, sf001)) == rows(report_jobs.monitor_history(spark, sf001))


def test_an_hour_after_the_usual_period_is_evaluated(spark, sf001):
    rows = report_jobs.monitor_hour(spark, sf001, "2024-10-02 00:00:00").collect()
    assert {r["as_of"] for r in rows} == {datetime(2024, 10, 2)}
    assert report_jobs.monitor_hour(spark, sf001, "2025-10-02 00:00:00").isEmpty()


def test_ranges_of_hours_that_late_rows_alter():
    ranges = streaming_jobs.hours_to_evaluate
    assert ranges([], None, 100, 120, None, 10) == [(100, 120)]
    assert ranges([118, 119], 117, 100, 120, 50, 10) == [(118, 120)]
    assert ranges([95, 119], 118, 100, 120, 50, 10) == [(100, 104), (119, 120)]
    assert ranges([60], 120, 100, 120, 50, 10) == []
    assert ranges([40], 120, 100, 120, 50, 10) == [(100, 120)]
