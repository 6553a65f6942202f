"""Defaults of the demand, monitoring and retraining jobs.

Every job takes these as frozen dataclasses, so a deployment can change a
threshold or a window without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

# Months of the training history and of the production period, as 'YYYY-MM'.
TRAINING_MONTHS = ("2023-01", "2023-04", "2023-07", "2023-10")
PRODUCTION_MONTHS = ("2024-07", "2024-08", "2024-09")

# Lags (hours) and trailing-mean widths (hours) of the demand features.
LAGS = (1, 24, 168)
ROLLING_WINDOWS = (3, 24)

WEATHER_COLUMNS = ("temperature_2m", "precipitation", "windspeed_10m")
TARGET = "trip_count"

# Model inputs in the order the forecaster consumes them.
MODEL_INPUTS = (
    "zone_id",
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
CATEGORICAL_INPUTS = ("zone_id",)

# Inputs watched for drift: PSI, null rate and rank correlation share this list.
MONITORED_NUMERIC = (
    "lag_1h",
    "lag_24h",
    "lag_168h",
    "rolling_mean_3h",
    "rolling_mean_24h",
    "temperature_2m",
    "precipitation",
    "windspeed_10m",
    "hour_of_day",
)
MONITORED_CATEGORICAL = ("zone_id",)
MONITORED_FEATURES = MONITORED_NUMERIC + MONITORED_CATEGORICAL

# Columns profiled as numeric in the reference snapshot: the numeric inputs and the target.
PROFILED_NUMERIC = MONITORED_NUMERIC + (TARGET,)

# Percentiles stored in a numeric profile.
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
HISTOGRAM_BINS = 20


@dataclass(frozen=True)
class DemandConfig:
    """How raw trips become the dense zone-hour demand table."""

    training_months: tuple[str, ...] = TRAINING_MONTHS
    production_months: tuple[str, ...] = PRODUCTION_MONTHS
    min_total: int = 1
    lags: tuple[int, ...] = LAGS
    rolling_windows: tuple[int, ...] = ROLLING_WINDOWS


@dataclass(frozen=True)
class SplitConfig:
    """Training and validation ranges; dates mean midnight of that day."""

    train_end: str = "2023-07-31 00:00:00"
    val_start: str = "2023-10-01 00:00:00"
    val_end: str = "2023-10-31 00:00:00"
    min_val_share: float = 0.05
    fallback_train_share: float = 0.8


@dataclass(frozen=True)
class TrainConfig:
    """Boosted-tree forecaster settings."""

    max_rounds: int = 500
    learning_rate: float = 0.05
    patience: int = 30
    max_depth: int = 6
    min_instances_per_node: int = 20
    feature_subset: str = "0.8"
    max_bins: int = 64  # raised to the number of zones and one more where that is larger
    seed: int = 42
    model_name: str = "demand_forecaster"


@dataclass(frozen=True)
class MonitorConfig:
    """Evaluation hours, windows and thresholds of drift and accuracy monitoring."""

    eval_start: str = "2024-07-15 00:00:00"
    eval_end: str = "2024-10-01 00:00:00"  # exclusive
    log_start: str = "2024-07-01 00:00:00"
    log_end: str = "2024-10-01 00:00:00"
    drift_window: int = 720
    error_windows: tuple[int, ...] = (24, 168, 720)
    baseline_hours: int = 720
    baseline_log: tuple[str, str] | None = None  # the log whose first hours give the baseline, if not the log above
    psi_threshold: float = 0.25
    psi_overrides: tuple[tuple[str, float], ...] = ()
    exempt_from_trigger: tuple[str, ...] = ("temperature_2m", "windspeed_10m")
    kl_threshold: float = 0.15
    prob_floor: float = 1e-6
    null_rate_multiplier: float = 2.0
    null_rate_floor: float = 1e-4
    correlation_threshold: float = 0.30
    correlation_min_pairs: int = 10
    correlation_min_abs: float = 1e-6
    bias_threshold: float = 0.25
    bias_min_actual: float = 5.0
    bias_streak_alert: int = 3
    calibration_window: int = 24
    calibration_threshold: float = 0.10
    calibration_min_actual: float = 5.0
    variance_current: int = 24
    variance_lookback: int = 720
    variance_multiplier: float = 2.0
    numeric_features: tuple[str, ...] = MONITORED_NUMERIC
    categorical_features: tuple[str, ...] = MONITORED_CATEGORICAL

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric_features + self.categorical_features

    @property
    def reach(self) -> int:
        """How many hours back the longest window looks, the evaluation hour included."""
        return max(self.drift_window, self.variance_lookback, self.calibration_window, *self.error_windows)

    def for_hours(self, first: datetime, last: datetime) -> MonitorConfig:
        """The same monitoring of a few hours only, with no more of the log than their windows reach.

        A bias alert needs the hours before it, so evaluation starts a few hours early where the period allows it.
        """
        early = first - timedelta(hours=self.bias_streak_alert - 1)
        opening = datetime.fromisoformat(self.eval_start)
        start = max(early, opening) if first >= opening else early
        after = str(last + timedelta(hours=1))
        return replace(
            self,
            eval_start=str(start),
            eval_end=after,
            log_start=str(start - timedelta(hours=self.reach)),
            log_end=after,
            baseline_log=self.baseline_log or (self.log_start, self.log_end),
        )


@dataclass(frozen=True)
class RetrainConfig:
    """Retraining window, promotion gate and cooldowns."""

    as_of: str = "2024-08-27 12:00:00"
    lookback_days: int = 30
    holdout_days: int = 5
    min_rows: int = 1000
    min_improvement: float = 0.05
    promotion_cooldown_days: int = 7
    attempt_cooldown_days: int = 1
