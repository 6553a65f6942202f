"""The zone lookup, validated and published as a dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import require_columns

REQUIRED_ZONE_COLUMNS = ("location_id", "borough", "zone", "service_zone")


def zone_dimension(zones: DataFrame) -> DataFrame:
    """One row per location id with its names exactly as stored.

    Rows with the same id are copies, so any one of them represents the id;
    `first` inside an aggregate keeps this a partial (map-side) aggregation.
    """
    require_columns(zones, REQUIRED_ZONE_COLUMNS, "zones")
    return zones.groupBy(F.col("location_id").cast("bigint").alias("location_id")).agg(
        F.first("borough").alias("borough"),
        F.first("zone").alias("zone"),
        F.first("service_zone").alias("service_zone"),
    )


def read_zone_csv(spark, path: str) -> DataFrame:
    """The zone lookup from a header CSV, checked for its required columns.

    Columns are found by name, so their order and any others don't matter.
    """
    raw = spark.read.option("header", True).csv(path)
    require_columns(raw, REQUIRED_ZONE_COLUMNS, "zones")
    return raw.select(F.col("location_id").cast("bigint"), *REQUIRED_ZONE_COLUMNS[1:])
