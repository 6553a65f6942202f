"""Model inputs: calendar fields, lags, trailing means and weather.

Training features restart at every calendar month and allow partial means.
Serving features read the actuals store across months and need full history.
Both are windows over an integer hour index partitioned by zone, so each task
holds one zone's hours, never a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import LAGS, ROLLING_WINDOWS, WEATHER_COLUMNS, SplitConfig
from tidemark.functions.time import calendar_columns, hour_at, hour_index, month_key, ntz_literal


def add_calendar(df: DataFrame, ts: str = "hour_ts") -> DataFrame:
    return df.withColumns(calendar_columns(F.col(ts)))


def lag_name(k: int) -> str:
    return f"lag_{k}h"


def rolling_name(w: int) -> str:
    return f"rolling_mean_{w}h"


def add_month_lags(df: DataFrame, lags: tuple[int, ...] = LAGS, windows: tuple[int, ...] = ROLLING_WINDOWS) -> DataFrame:
    """Row lags and means of the preceding rows within (zone, calendar month)."""
    w = Window.partitionBy("zone_id", month_key(F.col("hour_ts"))).orderBy("hour_ts")
    cols = {lag_name(k): F.lag("trip_count", k).over(w).cast("double") for k in lags}
    cols.update({rolling_name(n): F.avg("trip_count").over(w.rowsBetween(-n, -1)).cast("double") for n in windows})
    return df.withColumns(cols)


def bounded_weather(weather: DataFrame, months: tuple[str, ...]) -> DataFrame:
    """Weather of the listed months only: at most 744 rows a month, safe to broadcast."""
    return weather.where(month_key(F.col("hour_ts")).isin(list(months))).select("hour_ts", *WEATHER_COLUMNS)


def join_weather(df: DataFrame, weather: DataFrame, months: tuple[str, ...]) -> DataFrame:
    """Left join on the hour; hours without weather keep NULLs."""
    return df.join(F.broadcast(bounded_weather(weather, months)), "hour_ts", "left")


def drop_warmup(df: DataFrame, longest_lag: int = max(LAGS)) -> DataFrame:
    return df.where(F.col(lag_name(longest_lag)).isNotNull())


FEATURE_COLUMNS = (
    "zone_id",
    "hour_ts",
    "trip_count",
    "hour_of_day",
    "day_of_week",
    "month",
    "is_weekend",
    "lag_1h",
    "lag_24h",
    "lag_168h",
    "rolling_mean_3h",
    "rolling_mean_24h",
    "temperature_2m",
    "precipitation",
    "windspeed_10m",
)


def null_shares(df: DataFrame, columns: tuple[str, ...] = WEATHER_COLUMNS) -> DataFrame:
    """Share of rows with a NULL in each column, one row per column."""
    agg = df.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in columns])
    stack = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("null_share")) for c in columns]))
    return agg.select(stack)


# ---------------------------------------------------------------- time split


def time_split(features: DataFrame, cfg: SplitConfig = SplitConfig()) -> DataFrame:
    """Label rows train or validation by date, or cut chronologically when validation is small.

    The fallback never sorts the table in one task: per-hour counts (one row
    per hour) locate the hour holding the cut, and only that hour's rows are
    numbered by zone.
    """
    ts = F.col("hour_ts")
    is_train = ts <= ntz_literal(cfg.train_end)
    is_val = (ts >= ntz_literal(cfg.val_start)) & (ts <= ntz_literal(cfg.val_end))
    counts = features.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_val).alias("n_val")).first()
    n, n_val = counts["n"], counts["n_val"]
    if n and n_val >= cfg.min_val_share * n:
        label = F.when(is_train, "train").when(is_val, "validation")
        return features.withColumn("split", label).where(F.col("split").isNotNull())
    cut = int(n * cfg.fallback_train_share)
    per_hour = features.groupBy("hour_ts").agg(F.count(F.lit(1)).alias("_n"))
    before = per_hour.withColumn(
        "_before", F.coalesce(F.sum("_n").over(Window.orderBy("hour_ts").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    rn = F.row_number().over(Window.partitionBy("hour_ts").orderBy("zone_id"))
    labelled = features.join(before.select("hour_ts", "_before"), "hour_ts").withColumn("_pos", F.col("_before") + rn)
    return labelled.withColumn("split", F.when(F.col("_pos") <= cut, "train").otherwise("validation")).drop("_before", "_pos")


# ------------------------------------------------------- point-in-time inputs


def next_hour_inputs(store: DataFrame, lags: tuple[int, ...] = LAGS, windows: tuple[int, ...] = ROLLING_WINDOWS) -> DataFrame:
    """For each stored hour t of a zone, the inputs of a forecast for hour t + 1.

    A forecast for hour H needs the stored count at H - 1, so every scorable
    (zone, H) has a store row at t = H - 1. Lags are exact lookups at H - k and
    means need every hour of [H - w, H) stored. Range frames over the hour
    index express both, one zone per window partition.
    """
    h = hour_index(F.col("ts"))
    keyed = store.select("zone_id", h.alias("_t"), "trip_count")
    w = Window.partitionBy("zone_id").orderBy("_t")
    cols = {}
    for k in lags:
        off = k - 1
        cols[lag_name(k)] = F.col("trip_count") if off == 0 else F.sum("trip_count").over(w.rangeBetween(-off, -off))
    for n in windows:
        frame = w.rangeBetween(-(n - 1), 0)
        cols[rolling_name(n)] = F.when(F.count(F.lit(1)).over(frame) == n, F.avg("trip_count").over(frame))
    out = keyed.withColumns(cols).select(
        "zone_id",
        (F.col("_t") + 1).alias("h"),
        *[F.col(lag_name(k)).cast("double").alias(lag_name(k)) for k in lags],
        *[F.col(rolling_name(n)).cast("double").alias(rolling_name(n)) for n in windows],
    )
    complete = F.lit(True)
    for c in [lag_name(k) for k in lags] + [rolling_name(n) for n in windows]:
        complete = complete & F.col(c).isNotNull()
    return out.where(complete)


def point_in_time_inputs(pairs: DataFrame, store: DataFrame, weather: DataFrame) -> DataFrame:
    """Inputs for (zone_id, hour_ts) pairs from history strictly before the hour.

    Pairs without full history or without a weather row for the hour get no
    row; NULL weather values pass.
    """
    keyed = pairs.withColumn("h", hour_index(F.col("hour_ts")))
    # Only history the requested hours can reach enters the window: a scalar
    # bound per side, so scoring a few recent hours never sorts all history.
    reach = max(max(LAGS), max(ROLLING_WINDOWS))
    lo = keyed.select(F.min("h")).scalar() - reach
    hi = keyed.select(F.max("h")).scalar()
    t = hour_index(F.col("ts"))
    hist = next_hour_inputs(store.where((t >= lo) & (t < hi)))
    joined = keyed.join(hist, ["zone_id", "h"], "inner").drop("h")
    with_weather = joined.join(weather.select("hour_ts", *WEATHER_COLUMNS), "hour_ts", "inner")
    return add_calendar(with_weather)


def request_pairs(requests: DataFrame, store: DataFrame) -> DataFrame:
    """(request_id, received_at, hour_ts, zone_id) for every distinct zone a request asks for.

    A NULL list means all known zones. A known zone can only be scored when the
    store holds its previous hour, so those requests are paired with the zones
    stored at that hour by an equi-join on the hour, not a join against every
    zone. An empty list asks for none.
    """
    h = hour_index(F.col("target_ts"))
    listed = requests.where(F.col("zone_ids").isNotNull()).select(
        "request_id", "received_at", hour_at(h).alias("hour_ts"), F.explode(F.array_distinct("zone_ids")).alias("zone_id")
    )
    everyone = requests.where(F.col("zone_ids").isNull()).select("request_id", "received_at", (h - 1).alias("_prev"))
    stored = store.select("zone_id", hour_index(F.col("ts")).alias("_prev"))
    everyone = everyone.join(stored, "_prev").select(
        "request_id", "received_at", hour_at(F.col("_prev") + 1).alias("hour_ts"), "zone_id"
    )
    return listed.unionByName(everyone).where(F.col("zone_id").isNotNull())


def requested_zone_counts(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct zones each request asks for; a NULL list counts every known zone."""
    n_known = store.select(F.count_distinct("zone_id")).scalar()
    return requests.select(
        "request_id",
        F.when(F.col("zone_ids").isNull(), n_known)
        .otherwise(F.size(F.array_compact(F.array_distinct("zone_ids"))))
        .cast("bigint")
        .alias("n_requested"),
    )
