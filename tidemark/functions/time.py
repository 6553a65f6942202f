"""Hour arithmetic on naive local timestamps.

Times without a zone are `TIMESTAMP_NTZ`. Every sliding computation orders by
an integer hour index, so these helpers convert between the two without going
through the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_ntz() -> Column:
    return F.expr(_EPOCH)


def hour_index(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00, floored also before the epoch."""
    return F.unix_date(ts.cast("date")).cast("bigint") * 24 + F.hour(ts)


def hour_at(index: Column) -> Column:
    """The naive timestamp of an hour index."""
    return F.timestamp_add("HOUR", index, epoch_ntz())


def floor_hour(ts: Column) -> Column:
    return hour_at(hour_index(ts))


def ntz_epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch of a naive time read as UTC."""
    return F.timestamp_diff("SECOND", epoch_ntz(), ts)


def ntz_as_utc(ts: Column) -> Column:
    """The instant of a naive time read as UTC."""
    return F.timestamp_seconds(ntz_epoch_seconds(ts))


def ntz_literal(value: str | datetime) -> Column:
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def utc_literal(value: str | datetime) -> Column:
    """The instant of a naive literal time read as UTC, whatever the session zone."""
    return ntz_as_utc(ntz_literal(value))


def instant_hours(ts: Column) -> Column:
    """Whole hours since the epoch of an instant (a zoned timestamp)."""
    return F.floor(F.unix_seconds(ts) / 3600).cast("bigint")


def week_start(ts: Column) -> Column:
    """Monday 00:00 of the week holding a naive time."""
    return F.date_sub(F.to_date(ts), F.weekday(ts)).cast("timestamp_ntz")


def hour_index_of(value: str | datetime) -> int:
    """Hour index of a literal time, computed on the driver."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    delta = value - datetime(1970, 1, 1)
    return int(delta.total_seconds() // 3600)


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Hour of day, weekday with Monday 0, month and a 0/1 weekend flag."""
    weekday = F.weekday(ts)
    return {
        "hour_of_day": F.hour(ts).cast("int"),
        "day_of_week": weekday.cast("int"),
        "month": F.month(ts).cast("int"),
        "is_weekend": F.when(weekday >= 5, 1).otherwise(0).cast("int"),
    }


def month_key(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")
