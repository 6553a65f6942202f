"""Distribution drift of model inputs against the training reference.

The joined log is bucketed once into the frozen reference bins and reduced to
counts per (feature, bin, hour). Trailing-window counts then give bin shares,
PSI, label KL and null rates for every evaluation hour from the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import TARGET, MonitorConfig
from tidemark.functions.stats import edge_count, kl_term, psi_term
from tidemark.functions.time import hour_at, hour_index, hour_index_of
from tidemark.operators.sliding import trailing_counts

NULL_BIN = -2
UNSEEN_BIN = -3


def eval_range(cfg: MonitorConfig) -> tuple[int, int]:
    """First and last evaluation hour index."""
    return hour_index_of(cfg.eval_start), hour_index_of(cfg.eval_end) - 1


def bin_rows(joined: DataFrame, probs: DataFrame, edges: DataFrame, numeric: tuple[str, ...], categorical: tuple[str, ...]) -> DataFrame:
    """(h, feature, bin) per joined row and feature.

    Numeric values fall in the bin of the inner edges <= value; categorical
    values as text match a reference category or count as unseen; NULLs get
    their own bin. The edges, one short list per feature, become constants of
    the plan; the categories are broadcast.
    """
    h = hour_index(F.col("ts")).alias("h")
    inner = {r["feature"]: r["bin_edges"] and r["bin_edges"][1:-1] for r in edges.where(F.col("feature").isin(list(numeric))).collect()}

    def binned(f: str) -> Column:
        value = F.col(f).cast("double")
        own = F.lit(None) if inner[f] is None else edge_count(inner[f], value)
        return F.when(value.isNull(), F.lit(NULL_BIN)).otherwise(own.cast("int")).alias(f)

    # Binned as columns first, so that the hour is worked out once per row.
    wide = joined.select(h, *[binned(f) for f in numeric if f in inner])
    found = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("bin")) for f in wide.columns[1:]]
    num = wide.select("h", F.inline(F.array(*found).cast("array<struct<feature:string,bin:int>>")))
    if not categorical:
        return num
    cats = probs.where(F.col("category").isNotNull()).select("feature", "category", F.col("bin").alias("_cbin"))
    cat = joined.select(h, F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category")) for c in categorical])))
    cat = cat.join(F.broadcast(cats), ["feature", "category"], "left").select(
        "h",
        "feature",
        F.when(F.col("category").isNull(), F.lit(NULL_BIN)).otherwise(F.coalesce(F.col("_cbin"), F.lit(UNSEEN_BIN))).alias("bin"),
    )
    return num.unionByName(cat)


def window_bin_counts(joined: DataFrame, probs: DataFrame, snapshot: DataFrame, cfg: MonitorConfig, with_target: bool = True) -> DataFrame:
    """Counts per (feature, bin, as_of_h) over each trailing drift window.

    Bins are the reference bins plus NULL_BIN and UNSEEN_BIN, all present for
    every evaluation hour.
    """
    numeric = cfg.numeric_features + ((TARGET,) if with_target else ())
    edges = snapshot.where(F.col("kind") == "numeric").select("feature", "bin_edges")
    rows = bin_rows(joined, probs, edges, numeric, cfg.categorical_features)
    partial = rows.groupBy("feature", "bin", "h").agg(F.count(F.lit(1)).alias("n"))
    features = list(numeric) + list(cfg.categorical_features)
    keys = probs.where(F.col("feature").isin(features)).select("feature", "bin")
    specials = probs.where(F.col("feature").isin(features)).select("feature").distinct()
    keys = keys.unionByName(specials.select("feature", F.lit(NULL_BIN).alias("bin"))).unionByName(
        specials.select("feature", F.lit(UNSEEN_BIN).alias("bin"))
    )
    first_h, last_h = eval_range(cfg)
    return trailing_counts(partial, ["feature", "bin"], ["n"], cfg.drift_window, first_h, last_h, key_rows=keys)


def _with_totals(counts: DataFrame) -> DataFrame:
    w = Window.partitionBy("feature", "as_of_h")
    return counts.withColumns(
        {
            "non_null": F.sum(F.when(F.col("bin") != NULL_BIN, F.col("n")).otherwise(0)).over(w),
            "nulls": F.sum(F.when(F.col("bin") == NULL_BIN, F.col("n")).otherwise(0)).over(w),
        }
    )


def bucket_current(counts: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Share of each reference bin among the window's non-null values."""
    t = _with_totals(counts.where(F.col("feature").isin(list(features))))
    shares = t.where((F.col("bin") >= 0) & (F.col("non_null") > 0))
    return shares.select(
        hour_at(F.col("as_of_h")).alias("as_of"),
        "feature",
        F.col("bin").cast("int").alias("bin"),
        (F.col("n") / F.col("non_null")).alias("share"),
    )


def feature_psi(shares: DataFrame, probs: DataFrame, cfg: MonitorConfig) -> DataFrame:
    """PSI per (as_of, feature) over all reference bins, floored, not renormalised."""
    term = psi_term(F.col("share"), F.col("prob"), cfg.prob_floor)
    psi = shares.join(F.broadcast(probs.select("feature", "bin", "prob")), ["feature", "bin"]).groupBy("as_of", "feature").agg(F.sum(term).alias("psi"))
    threshold = F.lit(cfg.psi_threshold)
    for f, t in cfg.psi_overrides:
        threshold = F.when(F.col("feature") == f, F.lit(t)).otherwise(threshold)
    return psi.select(
        "as_of",
        "feature",
        "psi",
        (F.col("psi") > threshold).alias("breached"),
        F.col("feature").isin(list(cfg.exempt_from_trigger)).alias("exempt"),
    )


def label_kl(shares: DataFrame, probs: DataFrame, cfg: MonitorConfig, target: str = TARGET) -> DataFrame:
    """KL divergence of the window's target distribution from the reference."""
    term = kl_term(F.col("share"), F.col("prob"), cfg.prob_floor)
    t = shares.where(F.col("feature") == target).join(F.broadcast(probs.where(F.col("feature") == target).select("feature", "bin", "prob")), ["feature", "bin"])
    kl = t.groupBy("as_of").agg(F.sum(term).alias("kl"))
    return kl.select("as_of", "kl", (F.col("kl") > cfg.kl_threshold).alias("breached"))


def null_rate_drift(counts: DataFrame, snapshot: DataFrame, cfg: MonitorConfig) -> DataFrame:
    """Current null share against the reference null rate, per (as_of, feature)."""
    t = _with_totals(counts.where(F.col("feature").isin(list(cfg.features))))
    per = t.where(F.col("bin") == NULL_BIN).select("feature", "as_of_h", "non_null", "nulls")
    per = per.where(F.col("non_null") + F.col("nulls") > 0)
    ref = snapshot.select("feature", F.col("null_rate").alias("reference_rate"))
    current = F.col("nulls") / (F.col("non_null") + F.col("nulls"))
    ratio = current / F.greatest(F.col("reference_rate"), F.lit(cfg.null_rate_floor))
    return per.join(F.broadcast(ref), "feature").select(
        hour_at(F.col("as_of_h")).alias("as_of"),
        "feature",
        current.alias("current_rate"),
        "reference_rate",
        ratio.alias("ratio"),
        (ratio > cfg.null_rate_multiplier).alias("breached"),
    )
