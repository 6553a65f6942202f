"""Jobs that turn raw trips and weather payloads into demand and feature tables.

Each job takes the Spark session and the folder holding the input tables and
returns its result as a DataFrame. Jobs that publish a table write it under
the session's shared folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import PRODUCTION_MONTHS, TRAINING_MONTHS, WEATHER_COLUMNS, DemandConfig
from tidemark.operators import demand, features
from tidemark.plans import context as ctx
from tidemark.sources import demand_store
from tidemark.sources import trips as trip_source
from tidemark.sources import weather as weather_source
from tidemark.sources import zones as zone_source
from tidemark.workspace import new_folder

ALL_TRIP_MONTHS = TRAINING_MONTHS + PRODUCTION_MONTHS


def _publish(spark: SparkSession, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    path = new_folder(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def ingest_trip_months(spark: SparkSession, data_dir: str, months: tuple[str, ...] = TRAINING_MONTHS) -> DataFrame:
    """Land the four demand columns of the listed monthly files, partitioned by file."""
    trips = ctx.raw(spark, data_dir, "trips")
    landed = trip_source.land_trip_months(trips, months)
    missing = trip_source.months_without_rows(landed, months)
    if missing:
        raise trip_source.EmptyMonthError(f"no trip rows for months {missing}")
    return _publish(spark, landed, "landed_trips", "file_month")


def check_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the zone dimension after the required-column check."""
    return _publish(spark, zone_source.zone_dimension(ctx.raw(spark, data_dir, "zones")), "zone_dimension")


def build_weather_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather table from valid payloads; invalid ones are quarantined with a reason."""
    payloads = ctx.raw(spark, data_dir, "weather_payloads")
    parsed = weather_source.parse_payloads(payloads)
    folder = new_folder(spark, "weather_cache")
    weather_source.quarantined_payloads(parsed).write.mode("overwrite").parquet(folder + "/quarantine")
    merged = weather_source.merge_sources(weather_source.flatten_payloads(parsed))
    merged.write.mode("overwrite").parquet(folder + "/hourly")
    out = spark.read.parquet(folder + "/hourly")
    if out.isEmpty():
        raise weather_source.NoValidWeatherError("no weather payload could be flattened")
    return out


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_source.trip_quality_report(ctx.raw(spark, data_dir, "trips"))


def approx_zone_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_source.approx_zone_count(ctx.raw(spark, data_dir, "trips"))


def hourly_demand(spark: SparkSession, data_dir: str, months: tuple[str, ...] = ALL_TRIP_MONTHS) -> DataFrame:
    trips = ctx.raw(spark, data_dir, "trips")
    if demand.clean_trips(trips, months).isEmpty():
        raise demand.NoCleanTripsError("no trip survived cleaning")
    return demand.hourly_demand(trips, months)


def refresh_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored hourly demand up to date with the monthly trip files, and report what each file changed."""
    demand_store.refresh(spark, data_dir)
    return demand.file_changes(demand_store.read_shares(spark, data_dir))


def dense_zone_grid(spark: SparkSession, data_dir: str, months: tuple[str, ...] = PRODUCTION_MONTHS) -> DataFrame:
    return demand.dense_zone_grid(ctx.raw(spark, data_dir, "trips"), months)


def drop_low_volume_zones(spark: SparkSession, data_dir: str, months: tuple[str, ...] = PRODUCTION_MONTHS, min_total: int = 1) -> DataFrame:
    return demand.drop_low_volume_zones(demand.month_counts(ctx.raw(spark, data_dir, "trips"), months), min_total)


def build_training_features(spark: SparkSession, data_dir: str, cfg: DemandConfig = DemandConfig()) -> DataFrame:
    """Dense training table with calendar, lag, mean and weather features.

    Fails when no trip of the training months survives cleaning, records the
    weather null share of the grid beside the table, and writes the table.
    """
    trips = ctx.raw(spark, data_dir, "trips")
    if demand.clean_trips(trips, cfg.training_months).isEmpty():
        raise demand.NoCleanTripsError("no trip of the training months survived cleaning")
    folder = new_folder(spark, "training_features")
    features.null_shares(ctx.training_grid(spark, data_dir, cfg)).write.mode("overwrite").parquet(folder + "/weather_null_share")
    table = ctx.training_features(spark, data_dir, cfg)
    table.write.mode("overwrite").parquet(folder + "/features")
    return spark.read.parquet(folder + "/features").select(*features.FEATURE_COLUMNS)


def weather_null_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.null_shares(ctx.training_grid(spark, data_dir))


def build_production_demand(spark: SparkSession, data_dir: str, months: tuple[str, ...] = PRODUCTION_MONTHS) -> DataFrame:
    """Dense production demand with weather; no calendar or lag columns."""
    grid = ctx.demand_grid(spark, data_dir, months, 1)
    table = features.join_weather(grid, ctx.weather_table(spark, data_dir), months)
    return _publish(spark, table.select("zone_id", "hour_ts", "trip_count", *WEATHER_COLUMNS), "production_demand")


def production_demand(spark: SparkSession, data_dir: str, months: tuple[str, ...] = PRODUCTION_MONTHS) -> DataFrame:
    """The production demand table without publishing it."""
    grid = ctx.demand_grid(spark, data_dir, months, 1)
    return features.join_weather(grid, ctx.weather_table(spark, data_dir), months).select("zone_id", "hour_ts", "trip_count", *WEATHER_COLUMNS)


def lag_rolling_features(spark: SparkSession, data_dir: str, months: tuple[str, ...] = PRODUCTION_MONTHS) -> DataFrame:
    grid = demand.dense_zone_grid(ctx.raw(spark, data_dir, "trips"), months)
    return features.add_month_lags(grid).select(
        "zone_id", "hour_ts", "trip_count", "lag_1h", "lag_24h", "lag_168h", "rolling_mean_3h", "rolling_mean_24h"
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctx.labelled_features(spark, data_dir).select("zone_id", "hour_ts", "split")


def coverage_report(
    spark: SparkSession,
    data_dir: str,
    probe: str = "2024-08-15 12:00:00",
    zone: int = 1,
    start: str = "2024-08-01 00:00:00",
    end: str = "2024-08-08 00:00:00",
) -> DataFrame:
    """Size, span and gaps of the production demand table."""
    from tidemark.functions.time import ntz_literal

    t = production_demand(spark, data_dir)
    in_range = (F.col("zone_id") == zone) & (F.col("hour_ts") >= ntz_literal(start)) & (F.col("hour_ts") < ntz_literal(end))
    return t.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("hour_ts").alias("first_hour"),
        F.max("hour_ts").alias("last_hour"),
        F.coalesce(F.max(F.col("hour_ts") == ntz_literal(probe)), F.lit(False)).alias("probe_present"),
        F.count_if(in_range).alias("zone_rows"),
    )
