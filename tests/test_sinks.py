"""Round trips and reruns of the stores, the metrics history and the OpenMetrics text."""

from __future__ import annotations

import tempfile
from datetime import datetime
from tidemark.sources import actuals


def _feed(spark):
    rows = [
        (1, 10, datetime(2024, 7, 1, 0, 0), 3.0, 1, "settle"),
        (2, 10, datetime(2024, 7, 1, 0, 30), 4.0, 1, "correction"),
        (3, 10, datetime(2024, 7, 1, 1, 0), None, 1, "settle"),
        (4, 11, datetime(2024, 7, 2, 5, 0), 0.0, 0, "provisional"),
        (5, 11, datetime(2024, 7, 2, 5, 0), 0.0, 1, "settle"),
        (6, 12, datetime(2024, 7, 3, 5, 0), 2.0, 1, "settle"),
    ]
    return spark.createDataFrame(rows, "feed_seq bigint, zone_id bigint, ts timestamp_ntz, trip_count double, is_actual int, source string")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_store_upsert_is_last_write_wins_and_idempotent(spark):
    folder = tempfile.mkdtemp(prefix="store-")
    feed = _feed(spark)
    actuals.merge_into_store(spark, feed.where("feed_seq <= 3"), folder)
    actuals.merge_into_store(spark, feed.where("feed_seq > 3"), folder)
    once = _rows(actuals.read_store(spark, folder))
    assert once == _rows(actuals.actual_store(feed))
    assert (10, datetime(2024, 7, 1), 4.0, 1, 2) in once and (11, datetime(2024, 7, 2, 5), 0.0, 1, 5) in once
    actuals.merge_into_store(spark, feed, folder)
    actuals.merge_into_store(spark, actuals.read_store(spark, folder), folder)
    assert _rows(actuals.read_store(spark, folder)) == once
