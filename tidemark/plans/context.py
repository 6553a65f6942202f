"""Shared intermediate tables of the jobs, each built once per application.

Jobs over the same input folder share the weather cache, the training table,
the reference snapshot, the actuals store and the joined log. Each is
checkpointed to the shared folder the first time it is needed, so later jobs
start from a short lineage.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DemandConfig, MonitorConfig, SplitConfig
from tidemark.functions.time import ntz_literal
from tidemark.operators import demand, drift, features, profile
from tidemark.operators.correlation import long_pairs, sliding_spearman, spearman
from tidemark.operators.performance import bias_streak, calibration_error, rolling_error, variance_band, zone_bias
from tidemark.sources import actuals, prediction_log, state, weather
from tidemark.sources.tables import read_table
from tidemark.workspace import forget, memoized

DEFAULT_VERSION = "1"


_VIEWS: dict[str, tuple[str, dict[str, DataFrame]]] = {}


def with_tables(data_dir: str, name: str, tables: dict[str, DataFrame]) -> str:
    """A name that jobs take in place of `data_dir`: the given tables replace those of the folder."""
    _VIEWS[name] = (data_dir, tables)
    return name


def release(name: str) -> None:
    """Drop such a name and all that was kept for it."""
    _VIEWS.pop(name, None)
    forget(name)


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    folder, tables = _VIEWS.get(data_dir, (data_dir, {}))
    return tables[name] if name in tables else read_table(spark, folder, name)


def _folder(data_dir: str) -> str:
    """Where the tables of training and weather lie, which no view replaces."""
    return _VIEWS.get(data_dir, (data_dir, {}))[0]


def weather_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return memoized(spark, ("weather", data_dir), lambda: weather.weather_cache(raw(spark, data_dir, "weather_payloads")))


def demand_grid(spark: SparkSession, data_dir: str, months: tuple[str, ...], min_total: int) -> DataFrame:
    """Dense grid of the listed months restricted to zones reaching `min_total`."""

    def build() -> DataFrame:
        grid = demand.dense_zone_grid(raw(spark, data_dir, "trips"), months)
        return demand.keep_zones(grid, demand.drop_low_volume_zones(grid, min_total))

    return memoized(spark, ("grid", data_dir, months, min_total), build)


def training_grid(spark: SparkSession, data_dir: str, cfg: DemandConfig = DemandConfig()) -> DataFrame:
    """Training grid with calendar, lag, mean and weather columns, warm-up rows included."""

    def build() -> DataFrame:
        grid = demand_grid(spark, data_dir, cfg.training_months, cfg.min_total)
        g = features.add_month_lags(features.add_calendar(grid), cfg.lags, cfg.rolling_windows)
        return features.join_weather(g, weather_table(spark, data_dir), cfg.training_months).select(*features.FEATURE_COLUMNS)

    return memoized(spark, ("training_grid", data_dir, cfg), build)


def training_features(spark: SparkSession, data_dir: str, cfg: DemandConfig = DemandConfig()) -> DataFrame:
    return memoized(spark, ("training_features", data_dir, cfg), lambda: features.drop_warmup(training_grid(spark, data_dir, cfg), max(cfg.lags)))


def labelled_features(spark: SparkSession, data_dir: str, split: SplitConfig = SplitConfig()) -> DataFrame:
    return memoized(spark, ("labelled", data_dir, split), lambda: features.time_split(training_features(spark, data_dir), split))


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_features(spark, data_dir).where(F.col("split") == "train")


def kept(spark: SparkSession, data_dir: str, name: str, key: object, tables: tuple[str, ...], build: Callable[[], DataFrame], may_grow: bool = False) -> DataFrame:
    """What an earlier application stored, or `build()`, which is then stored; tables of a view are built anew."""
    return build() if data_dir in _VIEWS else state.kept(spark, data_dir, name, key, tables, build, may_grow)


def snapshot(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """The profile of the training rows, stored per version and built again only for new trips or weather."""
    data_dir = _folder(data_dir)
    key, tables = (version, SplitConfig(), DemandConfig()), ("trips", "weather_payloads")
    build = lambda: profile.reference_snapshot(train_rows(spark, data_dir), version)
    return memoized(spark, ("snapshot", data_dir, version), lambda: kept(spark, data_dir, "reference_snapshot", key, tables, build))


def probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    data_dir = _folder(data_dir)
    return memoized(spark, ("probs", data_dir), lambda: profile.reference_probabilities(snapshot(spark, data_dir)))


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    return memoized(spark, ("store", data_dir), lambda: actuals.actual_store(raw(spark, data_dir, "actual_feed")))


def joined_log(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    """Logged forecasts of [start, end) joined to settled actuals of the same range."""
    return memoized(spark, ("joined", data_dir, start, end), lambda: join_log(spark, data_dir, start, end))


def join_log(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    log = prediction_log.scan_prediction_log(raw(spark, data_dir, "prediction_log"), start, end)
    settled = actuals.scan_actuals(store(spark, data_dir), start, end)
    return log.join(settled, ["zone_id", "ts"], "inner")


def monitored_log(spark: SparkSession, data_dir: str, cfg: MonitorConfig) -> DataFrame:
    return joined_log(spark, data_dir, cfg.log_start, cfg.log_end)


def window_counts(spark: SparkSession, data_dir: str, cfg: MonitorConfig) -> DataFrame:
    return memoized(
        spark,
        ("window_counts", data_dir, cfg),
        lambda: drift.window_bin_counts(monitored_log(spark, data_dir, cfg), probabilities(spark, data_dir), snapshot(spark, data_dir), cfg),
    )


def shares(spark: SparkSession, data_dir: str, cfg: MonitorConfig) -> DataFrame:
    """Window shares of every monitored input and the target."""
    feats = cfg.features + ("trip_count",)
    return memoized(spark, ("shares", data_dir, cfg), lambda: drift.bucket_current(window_counts(spark, data_dir, cfg), feats))


def psi(spark: SparkSession, data_dir: str, cfg: MonitorConfig) -> DataFrame:
    def build() -> DataFrame:
        s = shares(spark, data_dir, cfg).where(F.col("feature").isin(list(cfg.features)))
        return drift.feature_psi(s, probabilities(spark, data_dir), cfg)

    return memoized(spark, ("psi", data_dir, cfg), build)


def kl(spark: SparkSession, data_dir: str, cfg: MonitorConfig) -> DataFrame:
    return memoized(spark, ("kl", data_dir, cfg), lambda: drift.label_kl(shares(spark, data_dir, cfg), probabilities(spark, data_dir), cfg))


def null_rates(spark: SparkSession, data_dir: str, cfg: MonitorConfig) -> DataFrame:
    return memoized(spark, ("null_rates", data_dir, cfg), lambda: drift.null_rate_drift(window_counts(spark, data_dir, cfg), snapshot(spark, data_dir), cfg))


def correlation_baseline(spark: SparkSession, data_dir: str, cfg: MonitorConfig, version: str = DEFAULT_VERSION) -> DataFrame:
    """Spearman of each input with the forecast over the first `baseline_hours` joined hours.

    Once the log has all these hours, the baseline is stored for its version, and later applications reuse it.
    """
    start, end = cfg.baseline_log or (cfg.log_start, cfg.log_end)
    key = (start, end, cfg.baseline_hours, cfg.numeric_features, cfg.correlation_min_pairs, version)

    def build() -> DataFrame:
        j = join_log(spark, data_dir, start, end) if cfg.baseline_log else monitored_log(spark, data_dir, cfg)
        first, last = j.select(F.min("ts"), F.max("ts")).first()
        after = None if first is None else first + timedelta(hours=cfg.baseline_hours)
        period = j if first is None else j.where(F.col("ts") < ntz_literal(after))

        def measure() -> DataFrame:
            rho = spearman(long_pairs(period, cfg.numeric_features), ["feature"], cfg.correlation_min_pairs)
            return rho.where(F.col("rho").isNotNull()).select(F.lit(version).alias("version"), "feature", "n_pairs", "rho")

        if first is None or last < after:
            return measure()
        return kept(spark, data_dir, "correlation_baseline", key, ("prediction_log", "actual_feed"), measure, may_grow=True)

    return memoized(spark, ("corr_baseline", data_dir, key), build)


def sliding_rho(spark: SparkSession, data_dir: str, cfg: MonitorConfig, stride: int = 1, sample_rate: float | None = None) -> DataFrame:
    def build() -> DataFrame:
        from tidemark.operators.correlation import hash_sample

        j = monitored_log(spark, data_dir, cfg)
        if sample_rate is not None:
            j = hash_sample(j, sample_rate)
        first_h, last_h = drift.eval_range(cfg)
        return sliding_spearman(j, cfg.numeric_features, first_h, last_h, cfg.drift_window, stride, min_pairs=cfg.correlation_min_pairs)

    return memoized(spark, ("sliding_rho", data_dir, cfg, stride, sample_rate), build)


def zone_biases(spark: SparkSession, data_dir: str, cfg: MonitorConfig) -> DataFrame:
    return memoized(spark, ("zone_bias", data_dir, cfg), lambda: zone_bias(monitored_log(spark, data_dir, cfg), cfg))


def streaks(spark: SparkSession, data_dir: str, cfg: MonitorConfig) -> DataFrame:
    return memoized(spark, ("streaks", data_dir, cfg), lambda: bias_streak(zone_biases(spark, data_dir, cfg), cfg))


def calibration(spark: SparkSession, data_dir: str, cfg: MonitorConfig) -> DataFrame:
    return memoized(spark, ("calibration", data_dir, cfg), lambda: calibration_error(monitored_log(spark, data_dir, cfg), cfg))


def variance(spark: SparkSession, data_dir: str, cfg: MonitorConfig) -> DataFrame:
    return memoized(spark, ("variance", data_dir, cfg), lambda: variance_band(monitored_log(spark, data_dir, cfg), spark, cfg))


def errors(spark: SparkSession, data_dir: str, cfg: MonitorConfig) -> DataFrame:
    return memoized(spark, ("rolling_error", data_dir, cfg), lambda: rolling_error(monitored_log(spark, data_dir, cfg), spark, cfg))


def evaluated_hours(spark: SparkSession, data_dir: str, cfg: MonitorConfig) -> DataFrame:
    """Evaluation hours whose drift window holds at least one joined row."""
    longest = cfg.error_windows and max(cfg.error_windows)
    e = errors(spark, data_dir, cfg)
    return e.where((F.col("window_hours") == longest) & (F.col("n") > 0)).select("as_of")
