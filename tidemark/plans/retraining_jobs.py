"""Retraining jobs: when to try, how to compare, and what a promotion changes."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import MODEL_INPUTS, MonitorConfig, RetrainConfig, TrainConfig
from tidemark.functions.time import ntz_literal, utc_literal
from tidemark.operators import alerts, drift, performance, profile, retraining, saved_models
from tidemark.operators.correlation import correlation_stability, long_pairs, sliding_spearman, spearman
from tidemark.operators.model import FittedForecaster, fit_forecaster, predict
from tidemark.plans import context as ctx
from tidemark.plans import monitoring_jobs as mon
from tidemark.plans import serving_jobs as serving
from tidemark.sources import registry, state
from tidemark.sources.model_store import ModelStore
from tidemark.workspace import materialize, memoized, new_folder

RETRAIN = RetrainConfig()
MONITOR = MonitorConfig()
TRAIN = TrainConfig()

#: Attempts of a backtest that are trained at the same time.
SIDE_BY_SIDE = 8

EVENT_SCHEMA = (
    "as_of timestamp_ntz, attempted boolean, outcome string, promoted boolean, champion_rmse double, "
    "challenger_rmse double, improvement_pct double, new_version string"
)


def retrain_split(spark: SparkSession, data_dir: str, as_of: str = RETRAIN.as_of, cfg: RetrainConfig = RETRAIN) -> DataFrame:
    split = retraining.retrain_split(ctx.monitored_log(spark, data_dir, MONITOR), as_of, MODEL_INPUTS, cfg)
    return split.summary


def promotion_gate(spark: SparkSession, data_dir: str, as_of: str = RETRAIN.as_of, cfg: RetrainConfig = RETRAIN) -> DataFrame:
    """The gate on the holdout: logged forecast as champion, mean of the day and week lags as challenger."""
    split = retraining.retrain_split(ctx.monitored_log(spark, data_dir, MONITOR), as_of, MODEL_INPUTS, cfg)
    holdout = split.rows.where(F.col("split") == "holdout").withColumn("challenger", (F.col("lag_24h") + F.col("lag_168h")) / 2)
    return retraining.promotion_gate(holdout, "predicted_demand", "challenger", cfg.min_improvement)


def _promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.promotions(ctx.raw(spark, data_dir, "registry_events"))


def cooldown_gate(spark: SparkSession, data_dir: str, cfg: RetrainConfig = RETRAIN) -> DataFrame:
    """Eligibility of every evaluated hour against the registry's promotions and registrations."""
    events = ctx.raw(spark, data_dir, "registry_events")
    attempts = registry.registrations(events).select(F.col("registered_at").alias("attempted_at"))
    alerts = mon.alert_table(spark, data_dir, MONITOR)
    return retraining.cooldown_reasons(alerts, registry.promotions(events), attempts, cfg)


def retrain_schedule(spark: SparkSession, data_dir: str, cfg: RetrainConfig = RETRAIN) -> DataFrame:
    """Hours at which an attempt runs: fired, out of promotion cooldown, a day after the last attempt."""
    alerts = mon.alert_table(spark, data_dir, MONITOR)
    return retraining.schedule_attempts(alerts, _promotions(spark, data_dir), cfg)


# ---------------------------------------------------------------- the cycle


def champion_at(spark: SparkSession, data_dir: str, instant: str, model_name: str = TRAIN.model_name) -> str | None:
    timeline = serving.champion_timeline(spark, data_dir).where(F.col("model_name") == model_name)
    at = utc_literal(instant)
    row = timeline.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("version").first()
    return row["version"] if row else None


def try_challenger(
    spark: SparkSession, data_dir: str, as_of: str, store: ModelStore, champion: str | None, cfg: RetrainConfig = RETRAIN, train_cfg: TrainConfig = TRAIN, joined: DataFrame | None = None
) -> tuple[dict, FittedForecaster | None]:
    """Fit a challenger with early stopping on the holdout, and compare it with the champion in service.

    Returns the event, without a version yet, and the challenger; None where the data doesn't suffice.
    """
    joined = joined if joined is not None else ctx.monitored_log(spark, data_dir, MONITOR)
    event = {"as_of": as_of, "attempted": True, "promoted": False, "champion_rmse": None, "challenger_rmse": None, "improvement_pct": None, "new_version": None}
    try:
        split = retraining.retrain_split(joined, as_of, MODEL_INPUTS, cfg)
    except retraining.RetrainDataError:
        return event | {"outcome": "data_error"}, None
    train, holdout = (split.rows.where(F.col("split") == part) for part in ("train", "holdout"))
    challenger = fit_forecaster(train, holdout, train_cfg)
    cols = ["zone_id", "trip_count", *[c for c in MODEL_INPUTS if c != "zone_id"]]
    both = serving.version_forecasts(spark, data_dir, holdout.select(*cols), champion or "1", store, "champion_pred")
    gate = retraining.promotion_gate(predict(challenger.model, both, "challenger_pred"), "champion_pred", "challenger_pred", cfg.min_improvement).first()
    event.update(
        champion_rmse=gate["champion_rmse"],
        challenger_rmse=gate["challenger_rmse"],
        improvement_pct=gate["improvement"],
        promoted=bool(gate["promote"]),
        outcome="promoted" if gate["promote"] else "challenger_did_not_beat_champion",
    )
    return event, challenger


def register_challenger(spark: SparkSession, data_dir: str, event: dict, challenger: FittedForecaster | None, store: ModelStore, train_cfg: TrainConfig = TRAIN) -> dict:
    """Save the challenger as a new version, whatever the outcome, and name it in the event."""
    if challenger is None:
        return event
    version = store.next_version(train_cfg.model_name, taken=registered_versions(spark, data_dir))
    store.register(challenger.model, train_cfg.model_name, version, {"holdout_rmse": event["challenger_rmse"], "best_iteration": challenger.best_iteration, "features": list(MODEL_INPUTS)})
    return event | {"new_version": version}


def event_frame(spark: SparkSession, events: list[dict]) -> DataFrame:
    rows = [
        (e["as_of"], e["attempted"], e["outcome"], e["promoted"], e["champion_rmse"], e["challenger_rmse"], e["improvement_pct"], e["new_version"])
        for e in events
    ]
    raw = spark.createDataFrame(rows, EVENT_SCHEMA.replace("as_of timestamp_ntz", "as_of string"))
    return raw.withColumn("as_of", F.col("as_of").cast("timestamp_ntz"))


def registered_versions(spark: SparkSession, data_dir: str) -> list[str]:
    """Versions already in the registry history; new versions number after them."""
    events = registry.registrations(ctx.raw(spark, data_dir, "registry_events"))
    return [r["version"] for r in events.select("version").distinct().collect()]


def retrain_cycle(spark: SparkSession, data_dir: str, as_of: str = RETRAIN.as_of, cfg: RetrainConfig = RETRAIN) -> DataFrame:
    """One retrain attempt at `as_of`, logged as an event; a promotion renews the baselines."""

    def build() -> DataFrame:
        folder = new_folder(spark, "retrain_cycle")
        store = ModelStore(spark, folder + "/models")
        champion = champion_at(spark, data_dir, as_of)
        event = register_challenger(spark, data_dir, *try_challenger(spark, data_dir, as_of, store, champion, cfg), store)
        events = event_frame(spark, [event])
        events.write.mode("append").json(folder + "/retrain_events")
        if event["promoted"]:
            promote_version(spark, data_dir, store, event["new_version"], champion, as_of, retrain=cfg)
        return events

    return memoized(spark, ("retrain_cycle", data_dir, as_of, cfg), build)


def retrain_event_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidemark.operators.reports import retrain_event_samples as samples

    return samples(retrain_cycle(spark, data_dir))


def champion_references(
    spark: SparkSession, data_dir: str, version: str, began: datetime, cfg: MonitorConfig = MONITOR, retrain: RetrainConfig = RETRAIN, joined: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """What a champion in service since `began` is judged by: a profile of its training rows, and its first correlations.

    Both are stored per version and promotion, the correlations once all their hours have passed, and reused by later
    applications. References for a log given as `joined` are not stored.
    """
    log = joined if joined is not None else ctx.monitored_log(spark, data_dir, cfg)
    between = lambda a, b: log.where((F.col("ts") > ntz_literal(a)) & (F.col("ts") <= ntz_literal(b)))
    settled = began + timedelta(hours=cfg.baseline_hours)
    key = (version, str(began), retrain.lookback_days, retrain.holdout_days, cfg.baseline_hours, cfg.numeric_features, cfg.correlation_min_pairs)

    def profiled() -> DataFrame:
        trained = between(began - timedelta(days=retrain.lookback_days), began - timedelta(days=retrain.holdout_days))
        return profile.reference_snapshot(trained.withColumnRenamed("ts", "hour_ts"), version)

    def correlated() -> DataFrame:
        return spearman(long_pairs(between(began, settled), cfg.numeric_features), ["feature"], cfg.correlation_min_pairs).where(F.col("rho").isNotNull())

    if joined is not None:
        return profiled(), correlated()
    tables = ("prediction_log", "actual_feed")
    snap = ctx.kept(spark, data_dir, "champion_snapshot", key, tables, profiled, may_grow=True)
    last = log.select(F.max("ts")).first()[0]
    if last is None or last < settled:
        return snap, correlated()
    return snap, ctx.kept(spark, data_dir, "champion_correlations", key, tables, correlated, may_grow=True)


def promote_version(spark: SparkSession, data_dir: str, store: ModelStore, new_version: str, previous: str | None, promoted_at: str, cfg: MonitorConfig = MONITOR, retrain: RetrainConfig = RETRAIN) -> DataFrame:
    """Move the champion alias and renew what the champion is judged by. Returns one row per action taken.

    Metric and alert history are left untouched. Bias streaks start anew, since they count only hours after the promotion
    that the pointer names; `current_references` finds it in any application.
    """
    store.set_champion(TRAIN.model_name, new_version, previous)
    snap, baseline = champion_references(spark, data_dir, new_version, datetime.fromisoformat(promoted_at), cfg, retrain)
    state.point(spark, data_dir, "champion", f"{new_version}@{promoted_at}")
    zones = ctx.monitored_log(spark, data_dir, cfg).select("zone_id").distinct().count()
    actions = [
        ("champion_alias_moved", new_version, json.dumps({"previous": previous})),
        ("snapshot_saved", new_version, json.dumps({"rows": snap.count()})),
        ("correlation_baseline_renewed", new_version, json.dumps({"features": baseline.count()})),
        ("bias_streaks_reset", new_version, json.dumps({"zones": zones})),
    ]
    return spark.createDataFrame(actions, "action string, version string, detail string")


def current_references(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR, retrain: RetrainConfig = RETRAIN) -> tuple[str, datetime, DataFrame, DataFrame] | None:
    """Version, promotion time, profile and correlations of the champion promoted last; None before any promotion."""
    pointer = state.current(spark, data_dir, "champion")
    if pointer is None:
        return None
    version, began = pointer.split("@")
    return version, datetime.fromisoformat(began), *champion_references(spark, data_dir, version, datetime.fromisoformat(began), cfg, retrain)


def promote_and_rebaseline(spark: SparkSession, data_dir: str, promoted_at: str = "2024-08-27 13:00:00", cfg: RetrainConfig = RETRAIN) -> DataFrame:
    """Promote the training-split forecaster as a new version at `promoted_at` and renew its baselines."""
    folder = new_folder(spark, "promotion")
    store = ModelStore(spark, folder + "/models")
    fitted, report = serving.fitted_forecaster(spark, data_dir)
    previous = champion_at(spark, data_dir, promoted_at)
    version = store.next_version(TRAIN.model_name, taken=registered_versions(spark, data_dir))
    store.register(fitted.model, TRAIN.model_name, version, report)
    return promote_version(spark, data_dir, store, version, previous, promoted_at, retrain=cfg)


def rescore_after(spark: SparkSession, data_dir: str, as_of: str = "2024-08-27 13:00:00", new_version: str = "3") -> DataFrame:
    """Forecasts after `as_of` recomputed by the new champion and restamped; earlier rows unchanged."""
    joined = ctx.monitored_log(spark, data_dir, MONITOR)
    saved = saved_models.saved_artifacts(ctx.raw(spark, data_dir, "model_artifacts"), TRAIN.model_name)
    if new_version not in saved:
        raise ValueError(f"version {new_version} of {TRAIN.model_name} has no saved model")
    t = ntz_literal(as_of)
    cols = ["zone_id", "ts", "predicted_demand", "model_version", "trip_count"]
    before = joined.where(F.col("ts") <= t).select(*cols)
    later = joined.where(F.col("ts") > t)
    new = saved_models.forecast(saved, F.lit(new_version), {c: F.col(c) for c in MODEL_INPUTS})
    rescored = later.withColumn("predicted_demand", new).withColumn("model_version", F.lit(new_version))
    return before.unionByName(rescored.select(*cols))


# ------------------------------------------------------- backtest with retraining


def alerts_with_reference(spark: SparkSession, joined: DataFrame, snap: DataFrame, baseline: DataFrame, cfg: MonitorConfig = MONITOR, streaks_after: datetime | None = None) -> DataFrame:
    """The alert of every evaluation hour of `joined` against the given reference and baseline.

    Bias streaks count only hours after `streaks_after`, so a new champion starts without its predecessor's.
    """
    own = joined if streaks_after is None else joined.where(F.col("ts") > ntz_literal(streaks_after))
    probs = profile.reference_probabilities(snap)
    counts = materialize(drift.window_bin_counts(joined, probs, snap, cfg))
    shares = drift.bucket_current(counts, cfg.features + ("trip_count",))
    first_h, last_h = drift.eval_range(cfg)
    rho = sliding_spearman(joined, cfg.numeric_features, first_h, last_h, cfg.drift_window, min_pairs=cfg.correlation_min_pairs)
    errors = performance.rolling_error(joined, spark, cfg)
    hours = errors.where((F.col("window_hours") == max(cfg.error_windows)) & (F.col("n") > 0)).select("as_of")
    table = alerts.alert_rollup(
        hours,
        drift.feature_psi(shares.where(F.col("feature").isin(list(cfg.features))), probs, cfg),
        drift.null_rate_drift(counts, snap, cfg),
        correlation_stability(rho, baseline, cfg.correlation_threshold, cfg.correlation_min_abs),
        drift.label_kl(shares, probs, cfg),
        performance.bias_streak(performance.zone_bias(own, cfg), cfg),
        performance.calibration_error(joined, cfg),
        performance.variance_band(joined, spark, cfg),
        cfg,
    )
    return materialize(table)


def monitor_with_retraining(spark: SparkSession, data_dir: str, cfg: MonitorConfig = MONITOR, rcfg: RetrainConfig = RETRAIN) -> DataFrame:
    """Backtest the alerts with cooldown-gated retrain attempts and baseline swaps.

    Every hour's alert comes from one plan per champion tenure. The loop runs
    on the driver over attempts only: at each eligible fired hour a challenger
    is trained on the 30 days before it. Rejected attempts don't affect each
    other, so several are trained side by side, and those after a promotion
    are thrown away. On promotion, later
    forecasts are rescored by the new champion, its training rows become the
    reference, the correlation baseline is re-measured over the hours after
    the promotion, and the alerts after it are recomputed.
    """
    folder = new_folder(spark, "monitor_with_retraining")
    store = ModelStore(spark, folder + "/models")
    events_table = ctx.raw(spark, data_dir, "registry_events")
    start = cfg.eval_start
    promotions = [r["promoted_at"] for r in registry.promotions(events_table).where(F.col("promoted_at") <= utc_literal(start)).collect()]
    attempts = [r["registered_at"] for r in registry.registrations(events_table).where(F.col("registered_at") <= utc_literal(start)).collect()]
    champion = champion_at(spark, data_dir, start) or "1"
    joined = ctx.monitored_log(spark, data_dir, cfg)
    current = alerts_with_reference(spark, joined, ctx.snapshot(spark, data_dir), ctx.correlation_baseline(spark, data_dir, cfg), cfg)
    segments, events = [], []
    seg_start, search_after = None, None
    while True:
        prom = spark.createDataFrame([(t,) for t in promotions], "promoted_at timestamp")
        att = spark.createDataFrame([(t,) for t in attempts], "attempted_at timestamp")
        pool = current if search_after is None else current.where(F.col("as_of") > ntz_literal(search_after))
        eligible = retraining.cooldown_reasons(pool, prom, att, rcfg).where("eligible").orderBy("as_of").select("as_of")
        hours: list[datetime] = []
        for (at,) in eligible.collect():
            if len(hours) < SIDE_BY_SIDE and (not hours or at - hours[-1] >= timedelta(days=rcfg.attempt_cooldown_days)):
                hours.append(at)
        if not hours:
            break
        attempt = lambda at: try_challenger(spark, data_dir, str(at), store, champion, rcfg, joined=joined)
        with ThreadPoolExecutor(SIDE_BY_SIDE) as side_by_side:
            tried = list(side_by_side.map(inheritable_thread_target(attempt), hours))
        for nxt, made in zip(hours, tried):
            event = register_challenger(spark, data_dir, *made, store)
            events.append(event)
            instant = spark.range(1).select(utc_literal(str(nxt))).first()[0]
            attempts.append(instant)
            search_after = nxt
            if event["promoted"]:
                break
        if not event["promoted"]:
            continue
        hour = ntz_literal(nxt)
        upto = current.where(F.col("as_of") <= hour) if seg_start is None else current.where((F.col("as_of") > ntz_literal(seg_start)) & (F.col("as_of") <= hour))
        segments.append(upto.withColumn("champion_version", F.lit(champion)))
        champion = event["new_version"]
        promotions.append(instant)
        model = store.load(TRAIN.model_name, champion)
        later = joined.where(F.col("ts") > hour)
        rescored = predict(model, later.drop("predicted_demand")).withColumn("model_version", F.lit(champion))
        joined = materialize(joined.where(F.col("ts") <= hour).unionByName(rescored.select(*joined.columns)))
        snap, baseline = champion_references(spark, data_dir, champion, nxt, cfg, rcfg, joined)
        current = alerts_with_reference(spark, joined, snap, baseline, cfg, streaks_after=nxt)
        seg_start = nxt
    tail = current if seg_start is None else current.where(F.col("as_of") > ntz_literal(seg_start))
    segments.append(tail.withColumn("champion_version", F.lit(champion)))
    out = segments[0]
    for seg in segments[1:]:
        out = out.unionByName(seg)
    ev = event_frame(spark, events) if events else spark.createDataFrame([], EVENT_SCHEMA)
    ev.write.mode("append").json(folder + "/retrain_events")
    marks = ev.select("as_of", F.lit(True).alias("attempted"), "outcome", "new_version")
    return out.join(marks, "as_of", "left").select(
        "as_of",
        "champion_version",
        "drift_breached",
        "performance_degraded",
        "retrain_trigger_fired",
        F.coalesce(F.col("attempted"), F.lit(False)).alias("attempted"),
        "outcome",
        "new_version",
    )
