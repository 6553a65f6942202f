"""Looking back at the settled log: other models' forecasts, and the inputs that serving should have used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import LAGS, MODEL_INPUTS, ROLLING_WINDOWS, WEATHER_COLUMNS, MonitorConfig, TrainConfig
from tidemark.functions.time import hour_index, ntz_as_utc, week_start
from tidemark.operators import saved_models
from tidemark.operators.features import lag_name, rolling_name
from tidemark.plans import context as ctx
from tidemark.sources import prediction_log, registry

MONITOR = MonitorConfig()
#: A relative gain in RMSE beyond which a model would have replaced the champion.
CLEAR_GAIN = 0.05
TOLERANCE = 1e-6


def replay_saved_models(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR, model_name: str = TrainConfig.model_name) -> DataFrame:
    """Weekly error of every saved model on the settled log, beside that of the champion of each row's hour."""
    saved = saved_models.saved_artifacts(ctx.raw(spark, data_dir, "model_artifacts"), model_name)
    inputs = {c: F.col(c) for c in MODEL_INPUTS}
    rows = ctx.monitored_log(spark, data_dir, cfg).drop("model_version").withColumn("_at", ntz_as_utc(F.col("ts")))
    rows = registry.version_at(rows, "_at", registry.champion_timeline(ctx.raw(spark, data_dir, "registry_events")), model_name)
    by_version = [F.struct(F.lit(v).alias("version"), saved_models.forecast(saved, F.lit(v), inputs).alias("forecast")) for v in sorted(saved)]
    forecasts = F.array(*by_version) if by_version else F.array().cast("array<struct<version: string, forecast: double>>")
    champion = saved_models.forecast(saved, F.col("model_version"), inputs)
    each = rows.select(F.to_date(week_start(F.col("ts"))).alias("week_start"), "trip_count", champion.alias("champion"), F.inline(forecasts))
    error, champion_error = F.col("forecast") - F.col("trip_count"), F.col("champion") - F.col("trip_count")
    weekly = each.groupBy("version", "week_start").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(champion_error * champion_error)).alias("champion_rmse"),
    )
    gain = F.when(F.col("champion_rmse") != 0, (F.col("champion_rmse") - F.col("rmse")) / F.col("champion_rmse"))
    return weekly.withColumn("improvement", gain).withColumn("beats_champion", F.coalesce(F.col("improvement") > CLEAR_GAIN, F.lit(False)))


def recomputed_inputs(keys: DataFrame, store: DataFrame) -> DataFrame:
    """Lags and trailing means of (zone_id, h) keys, each null on its own where the store lacks an hour it needs."""
    counts = store.select("zone_id", hour_index(F.col("ts")).alias("h"), "trip_count", F.lit(False).alias("asked"))
    asked = keys.select("zone_id", "h", F.lit(None).cast("double").alias("trip_count"), F.lit(True).alias("asked"))
    hours = counts.unionByName(asked).groupBy("zone_id", "h").agg(F.max("trip_count").alias("trip_count"), F.max("asked").alias("asked"))
    w = Window.partitionBy("zone_id").orderBy("h")
    lags = {lag_name(k): F.sum("trip_count").over(w.rangeBetween(-k, -k)) for k in LAGS}
    before = {n: w.rangeBetween(-n, -1) for n in ROLLING_WINDOWS}
    means = {rolling_name(n): F.when(F.count("trip_count").over(f) == n, F.avg("trip_count").over(f)) for n, f in before.items()}
    return hours.withColumns(lags | means).where("asked").drop("trip_count", "asked")


def audit_logged_inputs(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR) -> DataFrame:
    """Per day and input, how many logged forecasts used another value than settled history and weather give."""
    log = prediction_log.scan_prediction_log(ctx.raw(spark, data_dir, "prediction_log"), cfg.log_start, cfg.log_end)
    names = [lag_name(k) for k in LAGS] + [rolling_name(n) for n in ROLLING_WINDOWS] + list(WEATHER_COLUMNS)
    log = log.select("zone_id", "ts", hour_index(F.col("ts")).alias("h"), *[F.col(c).cast("double").alias(f"logged_{c}") for c in names])
    history = recomputed_inputs(log.select("zone_id", "h").distinct(), ctx.store(spark, data_dir))
    weather = ctx.weather_table(spark, data_dir).select(F.col("hour_ts").alias("ts"), *WEATHER_COLUMNS)
    both = log.join(history, ["zone_id", "h"], "left").join(weather, "ts", "left")
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"logged_{c}").alias("logged"), F.col(c).cast("double").alias("found")) for c in names]))
    gap = F.abs(F.col("logged") - F.col("found"))
    return both.select(F.to_date("ts").alias("day"), pairs).groupBy("day", "feature").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("logged").isNotNull() & F.col("found").isNull()).alias("n_only_logged"),
        F.count_if(F.col("logged").isNull() & F.col("found").isNotNull()).alias("n_only_recomputed"),
        F.count_if(gap > TOLERANCE).alias("n_different"),
        F.max(F.when(gap > TOLERANCE, gap)).alias("max_abs_diff"),
    )
