"""Hourly weather from fetched JSON payloads.

A payload holds parallel arrays under `hourly`. Valid payloads become one row
per array position; several sources for the same hour are merged with the
archive first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEATHER_VARIABLES = ("temperature_2m", "precipitation", "windspeed_10m")

_HOURLY = T.StructType(
    [T.StructField("time", T.ArrayType(T.StringType()))]
    + [T.StructField(v, T.ArrayType(T.DoubleType())) for v in WEATHER_VARIABLES]
)
_PAYLOAD = T.StructType([T.StructField("hourly", _HOURLY)])

# Source priority when two sources give the same hour: smaller wins.
SOURCE_PRIORITY = {"archive": 0, "forecast": 1}


class NoValidWeatherError(ValueError):
    """No payload could be flattened."""


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parsed payloads with an `invalid_reason`, NULL for a usable payload."""
    distinct = payloads.dropDuplicates()
    parsed = distinct.withColumn("parsed", F.from_json("payload", _PAYLOAD, {"mode": "PERMISSIVE"}))
    hourly = F.col("parsed.hourly")
    arrays = [hourly.getField(v) for v in ("time",) + WEATHER_VARIABLES]
    lengths_equal = F.lit(True)
    for a in arrays[1:]:
        lengths_equal = lengths_equal & (F.size(a) == F.size(arrays[0]))
    reason = (
        F.when(F.col("parsed").isNull(), F.lit("unparseable json"))
        .when(hourly.isNull(), F.lit("no hourly object"))
    )
    for name, a in zip(("time",) + WEATHER_VARIABLES, arrays):
        reason = reason.when(a.isNull(), F.lit(f"missing hourly.{name}"))
    reason = reason.when(~lengths_equal, F.lit("arrays of unequal length"))
    return parsed.withColumn("invalid_reason", reason)


def quarantined_payloads(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("invalid_reason").isNotNull()).select("fetch_id", "source", "month", F.col("invalid_reason").alias("reason"))


def flatten_payloads(parsed: DataFrame) -> DataFrame:
    """One row per array position of each valid payload."""
    valid = parsed.where(F.col("invalid_reason").isNull())
    hourly = F.col("parsed.hourly")
    zipped = F.arrays_zip(*[hourly.getField(v).alias(v) for v in ("time",) + WEATHER_VARIABLES])
    rows = valid.select("fetch_id", "source", "fetched_at", F.inline(zipped))
    return rows.select(
        F.to_timestamp_ntz(F.col("time"), F.lit("yyyy-MM-dd'T'HH:mm")).alias("hour_ts"),
        *[F.col(v).cast("double").alias(v) for v in WEATHER_VARIABLES],
        "source",
        "fetched_at",
        "fetch_id",
    )


def merge_sources(rows: DataFrame) -> DataFrame:
    """One row per hour: archive over forecast, then the latest fetch, then the larger id."""
    priority = F.coalesce(
        *[F.when(F.col("source") == s, F.lit(p)) for s, p in SOURCE_PRIORITY.items()],
        F.lit(len(SOURCE_PRIORITY)),
    )
    w = Window.partitionBy("hour_ts").orderBy(priority.asc(), F.col("fetched_at").desc(), F.col("fetch_id").desc())
    ranked = rows.where(F.col("hour_ts").isNotNull()).withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).select("hour_ts", *WEATHER_VARIABLES, "source")


def weather_cache(payloads: DataFrame) -> DataFrame:
    """The hourly weather table built from all valid payloads."""
    return merge_sources(flatten_payloads(parse_payloads(payloads)))


def read_weather_csv(spark, path: str) -> DataFrame:
    """Hourly weather from a header CSV whose `time` column becomes `hour_ts`."""
    rows = spark.read.option("header", True).csv(path)
    for column in ("time",) + WEATHER_VARIABLES:
        if column not in rows.columns:
            raise ValueError(f"weather CSV lacks required column {column!r}")
    hour = F.coalesce(F.to_timestamp_ntz("time", F.lit("yyyy-MM-dd'T'HH:mm")), F.to_timestamp_ntz("time", F.lit("yyyy-MM-dd HH:mm:ss")))
    return rows.select(hour.alias("hour_ts"), *[F.col(v).cast("double") for v in WEATHER_VARIABLES])
