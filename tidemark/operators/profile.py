"""Frozen training profiles: the reference side of every drift comparison.

Columns are unpivoted to (feature, value) so one grouped aggregate profiles all
of them; no pass runs per feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.config import HISTOGRAM_BINS, PERCENTILES, PROFILED_NUMERIC, TARGET
from tidemark.functions.stats import inner_edge_bin
from tidemark.operators.percentiles import percentiles


def long_numeric(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(feature, value) with value as double, NULLs kept."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(F.inline(pairs))


def _pct_names() -> list[str]:
    return [f"p{p}" for p in PERCENTILES]


def numeric_profile(df: DataFrame, columns: tuple[str, ...] = PROFILED_NUMERIC, approx_accuracy: int | None = None) -> DataFrame:
    """Count, nulls, mean, sample std, min, max and percentiles per column.

    Percentiles interpolate linearly between order statistics at (m-1)·p/100.
    They are exact and take several passes; pass `approx_accuracy` for a
    single one with `percentile_approx`, whose rank error is at most
    1/accuracy of the non-null count.
    """
    v = F.col("value")
    values = long_numeric(df, columns)
    approx = [] if approx_accuracy is None else [F.percentile_approx(v, [p / 100.0 for p in PERCENTILES], approx_accuracy).alias("_pct")]
    agg = values.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v.isNull()).alias("null_count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        *approx,
    )
    if approx_accuracy is None:
        exact = percentiles(values, PERCENTILES).withColumnRenamed("percentiles", "_pct")
        # One row per feature on both sides.
        agg = agg.join(F.broadcast(exact), "feature", "left")
    return agg.select(
        "feature",
        "n_rows",
        "null_count",
        F.try_divide(F.col("null_count"), F.col("n_rows")).cast("double").alias("null_rate"),
        "mean",
        "std",
        "min",
        "max",
        *[F.col("_pct")[i].cast("double").alias(name) for i, name in enumerate(_pct_names())],
    )


def histogram_edges(lo: Column, hi: Column, bins: int = HISTOGRAM_BINS) -> Column:
    """Equal-width edges from min to max; a constant column spans value ± 0.5."""
    same = lo == hi
    a = F.when(same, lo - 0.5).otherwise(lo)
    b = F.when(same, hi + 0.5).otherwise(hi)
    step = (b - a) / bins
    return F.when(
        lo.isNotNull(),
        F.transform(F.sequence(F.lit(0), F.lit(bins)), lambda i: F.when(i == bins, b).otherwise(a + i * step)),
    )


def reference_histogram(df: DataFrame, columns: tuple[str, ...] = PROFILED_NUMERIC, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts of non-null values per equal-width bin; every bin kept, even empty."""
    values = long_numeric(df, columns).where(F.col("value").isNotNull())
    edges = values.groupBy("feature").agg(histogram_edges(F.min("value"), F.max("value"), bins).alias("edges"))
    # One row per profiled column: bounded by the column list, safe to broadcast.
    binned = values.join(F.broadcast(edges), "feature").select("feature", inner_edge_bin(F.col("edges"), F.col("value")).alias("bin"))
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = edges.select("feature", "edges", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return all_bins.join(counts, ["feature", "bin"], "left").select(
        "feature",
        F.col("bin").cast("int").alias("bin"),
        F.col("edges")[F.col("bin")].alias("lower"),
        F.col("edges")[F.col("bin") + 1].alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def categorical_profile(df: DataFrame, column: str = "zone_id") -> DataFrame:
    """Share of each value as text, NULL a category of its own."""
    text = F.col(column).cast("string")
    counts = df.groupBy(text.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    # Scalar subqueries: each is one small aggregate, evaluated once.
    total = counts.select(F.sum("n")).scalar()
    n_distinct = counts.select(F.count_if(F.col("value").isNotNull())).scalar()
    null_count = counts.select(F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))).scalar()
    return counts.select(
        F.lit(column).alias("feature"),
        "value",
        (F.col("n") / total).alias("share"),
        n_distinct.cast("bigint").alias("n_distinct"),
        null_count.cast("bigint").alias("null_count"),
        (null_count / total).alias("null_rate"),
    )


def reference_snapshot(
    train: DataFrame,
    version: str,
    numeric: tuple[str, ...] = PROFILED_NUMERIC,
    categorical: tuple[str, ...] = ("zone_id",),
    target: str = TARGET,
) -> DataFrame:
    """One profile row per column, with metadata of the training rows on each row."""
    prof = numeric_profile(train, numeric)
    hist = reference_histogram(train, numeric)
    hist_arrays = hist.groupBy("feature").agg(
        F.sort_array(F.collect_list(F.struct("bin", "lower", "upper", "count"))).alias("_bins")
    )
    hist_arrays = hist_arrays.select(
        "feature",
        F.concat(
            F.transform("_bins", lambda b: b["lower"]),
            F.array(F.element_at(F.col("_bins"), -1)["upper"]),
        ).alias("bin_edges"),
        F.transform("_bins", lambda b: b["count"]).alias("bin_counts"),
    )
    pct_map = F.map_from_arrays(F.array(*[F.lit(n) for n in _pct_names()]), F.array(*[F.col(n) for n in _pct_names()]))
    num_rows = prof.join(hist_arrays, "feature", "left").select(
        "feature",
        F.lit("numeric").alias("kind"),
        "null_count",
        "null_rate",
        "mean",
        "std",
        "min",
        "max",
        pct_map.alias("percentiles"),
        "bin_edges",
        "bin_counts",
        F.lit(None).cast("map<string,double>").alias("category_shares"),
        F.lit(None).cast("bigint").alias("n_distinct"),
    )
    cat_rows = []
    for c in categorical:
        cp = categorical_profile(train, c)
        cat_rows.append(
            cp.groupBy("feature").agg(
                F.map_from_entries(F.collect_list(F.struct(F.coalesce(F.col("value"), F.lit("null")), F.col("share")))).alias("category_shares"),
                F.first("n_distinct").alias("n_distinct"),
                F.first("null_count").alias("null_count"),
                F.first("null_rate").alias("null_rate"),
            ).select(
                "feature",
                F.lit("categorical").alias("kind"),
                "null_count",
                "null_rate",
                *[F.lit(None).cast("double").alias(n) for n in ("mean", "std", "min", "max")],
                F.lit(None).cast("map<string,double>").alias("percentiles"),
                F.lit(None).cast("array<double>").alias("bin_edges"),
                F.lit(None).cast("array<bigint>").alias("bin_counts"),
                "category_shares",
                "n_distinct",
            )
        )
    rows = num_rows
    for c in cat_rows:
        rows = rows.unionByName(c)
    return rows.select(
        F.lit(version).alias("version"),
        "feature",
        "kind",
        (F.col("feature") == target).alias("is_target"),
        F.col("null_count").cast("bigint").alias("null_count"),
        "null_rate",
        "mean",
        "std",
        "min",
        "max",
        "percentiles",
        "bin_edges",
        "bin_counts",
        "category_shares",
        "n_distinct",
        train.select(F.count(F.lit(1))).scalar().cast("bigint").alias("n_rows_total"),
        train.select(F.min("hour_ts")).scalar().alias("first_hour"),
        train.select(F.max("hour_ts")).scalar().alias("last_hour"),
        train.select(F.count_distinct("zone_id")).scalar().cast("bigint").alias("n_zones"),
    )


def reference_probabilities(snapshot: DataFrame) -> DataFrame:
    """(feature, bin, category, prob): bin shares of a numeric profile, stored
    category shares in ascending text order for a categorical one.

    A histogram whose counts sum to zero cannot serve as a reference and
    raises at execution.
    """
    num = snapshot.where(F.col("kind") == "numeric").select(
        "feature", F.posexplode("bin_counts").alias("bin", "count"), F.aggregate("bin_counts", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("_total")
    )
    num = num.select(
        "feature",
        F.col("bin").cast("int").alias("bin"),
        F.lit(None).cast("string").alias("category"),
        F.when(F.col("_total") > 0, F.col("count") / F.col("_total"))
        .otherwise(F.raise_error(F.concat(F.lit("empty reference histogram for "), F.col("feature"))))
        .cast("double")
        .alias("prob"),
    )
    cat = snapshot.where(F.col("kind") == "categorical").select(
        "feature", F.posexplode(F.array_sort(F.map_entries("category_shares"))).alias("bin", "e")
    )
    cat = cat.select("feature", F.col("bin").cast("int").alias("bin"), F.col("e.key").alias("category"), F.col("e.value").alias("prob"))
    return num.unionByName(cat)


def load_snapshot(snapshot: DataFrame, target: str = TARGET) -> DataFrame:
    """A stored snapshot, checked to hold the target profile."""
    if snapshot.where(F.col("feature") == target).isEmpty():
        raise ValueError(f"reference snapshot has no profile of the target {target!r}")
    return snapshot
