"""Zone-hour demand from trips: clean, count, densify, drop quiet zones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import floor_hour, month_key, ntz_literal
from tidemark.sources.trips import keep_condition
from tidemark.workspace import materialize


class NoCleanTripsError(ValueError):
    """Nothing survived cleaning."""


def clean_trips(trips: DataFrame, months: tuple[str, ...] | None = None) -> DataFrame:
    """Trips of the listed files with a time, a zone and a positive distance."""
    rows = trips if months is None else trips.where(F.col("file_month").isin(list(months)))
    return rows.where(keep_condition())


def hourly_demand(trips: DataFrame, months: tuple[str, ...] | None = None) -> DataFrame:
    """Clean trips per pickup zone and clock hour; repeated rows each count.

    The count is a grouped aggregate with map-side partial counts, so a zone
    holding a large share of all trips shuffles one row per hour and task.
    """
    return (
        clean_trips(trips, months)
        .groupBy(
            F.col("pu_location_id").cast("bigint").alias("zone_id"),
            floor_hour(F.col("pickup_datetime")).alias("hour_ts"),
        )
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def month_bounds(month: str) -> tuple[str, str]:
    """First hour of a 'YYYY-MM' month and first hour of the next."""
    y, m = (int(p) for p in month.split("-"))
    nxt = date(y + (m == 12), m % 12 + 1, 1)
    return f"{y:04d}-{m:02d}-01 00:00:00", f"{nxt.isoformat()} 00:00:00"


def month_hours(months: tuple[str, ...]) -> F.Column:
    """Array of every hour of the listed months, months between them excluded."""
    parts = []
    for m in sorted(set(months)):
        lo, hi = month_bounds(m)
        parts.append(F.sequence(ntz_literal(lo), F.timestamp_add("HOUR", F.lit(-1), ntz_literal(hi)), F.expr("INTERVAL 1 HOUR")))
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def month_counts(trips: DataFrame, months: tuple[str, ...]) -> DataFrame:
    """Hourly demand of the listed files within the listed months."""
    return hourly_demand(trips, months).where(month_key(F.col("hour_ts")).isin(list(months)))


def file_shares(trips: DataFrame) -> DataFrame:
    """What each monthly file adds to the demand of each zone and hour."""
    hour = floor_hour(F.col("pickup_datetime")).alias("hour_ts")
    return clean_trips(trips).groupBy("file_month", F.col("pu_location_id").cast("bigint").alias("zone_id"), hour).agg(F.count(F.lit(1)).alias("trip_count"))


def file_changes(shares: DataFrame) -> DataFrame:
    """Per file and month of demand: trips added, zone-hours that no earlier file had, and those whose count it raised."""
    earlier = F.row_number().over(Window.partitionBy("zone_id", "hour_ts").orderBy("file_month")) > 1
    marked = shares.withColumn("earlier", earlier).groupBy("file_month", month_key(F.col("hour_ts")).alias("demand_month"))
    return marked.agg(F.sum("trip_count").alias("n_trips"), F.count_if(~F.col("earlier")).alias("n_new"), F.count_if("earlier").alias("n_changed"))


def dense_zone_grid(trips: DataFrame, months: tuple[str, ...]) -> DataFrame:
    """Zero-filled demand for every seen zone and every hour of the listed months.

    Counts come from the listed files and are kept only for hours inside the
    listed months, so a late row of one month's file lands in its own hour.
    Each zone expands into its hours with `explode(sequence)`: the grid is
    generated where the zone row lives, without a cartesian join.
    """
    # Kept, since both the zones and the grid need them: the trips are read once.
    counts = materialize(month_counts(trips, months))
    zones = counts.select("zone_id").distinct()
    grid = zones.select("zone_id", F.explode(month_hours(months)).alias("hour_ts"))
    return (
        grid.join(counts, ["zone_id", "hour_ts"], "left")
        .select("zone_id", "hour_ts", F.coalesce(F.col("trip_count"), F.lit(0)).cast("bigint").alias("trip_count"))
    )


def zone_totals(grid: DataFrame) -> DataFrame:
    return grid.groupBy("zone_id").agg(F.sum("trip_count").cast("bigint").alias("total_trips"))


def drop_low_volume_zones(grid: DataFrame, min_total: int) -> DataFrame:
    """Zones whose total count over all grid hours reaches `min_total`."""
    return zone_totals(grid).where(F.col("total_trips") >= min_total)


def keep_zones(grid: DataFrame, zones: DataFrame) -> DataFrame:
    return grid.join(zones.select("zone_id"), "zone_id", "left_semi")
