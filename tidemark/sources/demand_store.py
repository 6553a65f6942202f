"""Hourly demand as a stored table that each monthly trip file adds its share to.

Shares are partitioned by file month, so a file that arrives again replaces its own share and no other. The store
remembers the physical files behind each month; a refresh reads only months with new, changed or removed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.demand import file_shares
from tidemark.sources import state
from tidemark.sources.tables import read_table
from tidemark.sources.versioned import read_current, write_version
from tidemark.workspace import materialize

NAME = "hourly_demand"
SHARE_COLUMNS = ("file_month", "zone_id", "hour_ts", "trip_count")


def refresh(spark: SparkSession, data_dir: str) -> list[str]:
    """Count the trips of months whose files changed since the last refresh, and return these months."""
    root = state.folder(spark, data_dir, NAME)
    files = state.input_files(spark, data_dir, ("trips",))
    known = read_current(spark, f"{root}/files", "file_month")
    same = ["path", "length", "modificationTime"]
    new = files if known is None else files.join(known, same, "left_anti")
    paths = [r["path"] for r in new.collect()]
    gone = [] if known is None else [r[0] for r in known.join(files, same, "left_anti").select("file_month").distinct().collect()]
    if not paths and not gone:
        return []
    arrived = [] if not paths else [r[0] for r in spark.read.parquet(*paths).select("file_month").distinct().collect()]
    months = sorted({*arrived, *gone})
    trips = read_table(spark, data_dir, "trips").where(F.col("file_month").isin(months))
    touched = spark.createDataFrame([(m,) for m in months], "file_month string")
    write_version(spark, file_shares(trips), f"{root}/shares", "file_month", touched=touched)
    names = trips.select("file_month", F.col("_metadata.file_path").alias("path")).distinct()
    # The two readers write the same path with one or three slashes after the scheme.
    plain = lambda path: F.regexp_replace(F.url_decode(path), ":/+", ":/")
    behind = names.select("file_month", plain(F.col("path")).alias("name")).join(files.withColumn("name", plain(F.col("path"))), "name").drop("name")
    write_version(spark, materialize(behind), f"{root}/files", "file_month", touched=touched)
    return months


def read_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_month, zone_id, hour_ts, trip_count) of every file."""
    shares = read_current(spark, f"{state.folder(spark, data_dir, NAME)}/shares", "file_month")
    if shares is None:
        raise FileNotFoundError(f"no hourly demand is stored for {data_dir}")
    return shares.select(*SHARE_COLUMNS)


def read_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per zone and hour over all files."""
    return read_shares(spark, data_dir).groupBy("zone_id", "hour_ts").agg(F.sum("trip_count").alias("trip_count"))
