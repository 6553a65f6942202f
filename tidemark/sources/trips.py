"""Monthly trip files: landing, validation and a data-quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import floor_hour, month_key
from tidemark.sources.tables import require_columns

REQUIRED_TRIP_COLUMNS = ("pickup_datetime", "pu_location_id", "passenger_count", "trip_distance")


class EmptyMonthError(ValueError):
    """A listed month has no trip rows."""


def land_trip_months(trips: DataFrame, months: tuple[str, ...]) -> DataFrame:
    """The four columns the demand jobs use, for the rows of the listed monthly files.

    The column check reads only the schema. Rows are neither cleaned nor
    deduplicated here: cleaning belongs to the demand jobs, and repeated rows
    are real repeated records of the file.
    """
    require_columns(trips, REQUIRED_TRIP_COLUMNS, "trips")
    return trips.where(F.col("file_month").isin(list(months))).select(
        "file_month",
        F.col("pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("pu_location_id").cast("bigint").alias("zone_id"),
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
    )


def months_without_rows(landed: DataFrame, months: tuple[str, ...]) -> list[str]:
    """Listed months that have no row; one small aggregate over the file column."""
    present = {r["file_month"] for r in landed.groupBy("file_month").agg(F.count(F.lit(1))).collect()}
    return [m for m in months if m not in present]


def keep_condition(pickup: str = "pickup_datetime", zone: str = "pu_location_id", distance: str = "trip_distance"):
    """Rows the demand jobs count: known time and zone and a positive distance."""
    return F.col(pickup).isNotNull() & F.col(zone).isNotNull() & (F.col(distance) > 0)


def trip_quality_report(trips: DataFrame) -> DataFrame:
    """Per monthly file: rows read, rows kept and rows dropped by each reason."""
    kept = keep_condition()
    bad_distance = F.col("trip_distance").isNull() | ~(F.col("trip_distance") > 0)
    outside = kept & (month_key(floor_hour(F.col("pickup_datetime"))) != F.col("file_month"))
    return trips.groupBy("file_month").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("pickup_datetime").isNull()).alias("null_pickup"),
        F.count_if(F.col("pu_location_id").isNull()).alias("null_zone"),
        F.count_if(bad_distance).alias("bad_distance"),
        F.count_if(kept).alias("kept"),
        F.count_if(outside).alias("outside_month"),
    )


def approx_zone_count(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct pickup zones per file."""
    return trips.groupBy("file_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("pu_location_id", rsd).alias("n_zones"),
    )
