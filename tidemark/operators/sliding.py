"""Trailing windows over evaluation hours without re-reading the log per hour.

Every monitoring metric is evaluated at each hour `as_of` over the rows with
as_of − w < ts <= as_of. Rather than joining rows to every window they fall in
(a w-fold blow-up), the log is first reduced to per-hour partials, which are
then slid:

* integer counts per key are densified over hours and differenced from a
  running prefix sum: O(keys × hours) whatever w is;
* double sums use a range frame over the hour index, on tables of one row per
  hour (or per zone and hour for short windows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def evaluation_hours(spark: SparkSession, first_h: int, last_h: int, stride: int = 1) -> DataFrame:
    """Hour indices `as_of_h` from first_h to last_h inclusive."""
    return spark.range(first_h, last_h + 1, stride).select(F.col("id").alias("as_of_h"))


def trailing_counts(
    partials: DataFrame,
    keys: list[str],
    counts: list[str],
    window: int,
    first_h: int,
    last_h: int,
    key_rows: DataFrame | None = None,
    h: str = "h",
) -> DataFrame:
    """Sum integer counts per key over (as_of − window, as_of] for every as_of.

    `partials` holds (keys, h, counts); several rows per key and hour are
    added. `key_rows` lists the keys that must appear even without any count.
    Returns (keys, as_of_h, counts) for all keys and every as_of in
    [first_h, last_h]. Each key expands into its own dense hours with
    `explode(sequence)`, and one window partition holds one key's hours.
    """
    lo = first_h - window + 1
    p = (
        partials.where((F.col(h) >= lo) & (F.col(h) <= last_h))
        .groupBy(*keys, F.col(h).alias("_h"))
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
    )
    ks = key_rows.select(*keys).distinct() if key_rows is not None else p.select(*keys).distinct()
    dense = ks.select(*keys, F.explode(F.sequence(F.lit(lo), F.lit(last_h))).alias("_h"))
    filled = dense.join(p, keys + ["_h"], "left").fillna(0, subset=counts)
    w = Window.partitionBy(*keys).orderBy("_h")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = filled.select(*keys, "_h", *[F.sum(c).over(running).alias(c) for c in counts])
    out = cum.select(
        *keys,
        F.col("_h").alias("as_of_h"),
        *[(F.col(c) - F.coalesce(F.lag(c, window).over(w), F.lit(0))).cast("bigint").alias(c) for c in counts],
    )
    return out.where(F.col("as_of_h") >= first_h)


def hourly_frame_sums(
    hourly: DataFrame,
    sums: list[str],
    windows: dict[str, tuple[int, int]],
    first_h: int,
    last_h: int,
    spark: SparkSession,
    h: str = "h",
) -> DataFrame:
    """Sums over hour ranges relative to each as_of, on a table of one row per hour.

    `windows` maps a suffix to (lo, hi) offsets: the frame as_of + lo ..
    as_of + hi inclusive. An hour with no row contributes nothing. The table
    holds one row per hour, so the unpartitioned frame stays small however
    large the log is.
    """
    spine = evaluation_hours(spark, first_h, last_h).select(F.col("as_of_h").alias(h))
    base = hourly.select(h, *sums).unionByName(
        spine.select(h, *[F.lit(None).cast("double").alias(c) for c in sums])
    )
    base = base.groupBy(h).agg(*[F.sum(c).alias(c) for c in sums])
    w = Window.orderBy(h)
    cols = []
    for suffix, (lo, hi) in windows.items():
        frame = w.rangeBetween(lo, hi)
        cols += [F.coalesce(F.sum(c).over(frame), F.lit(0.0)).alias(f"{c}{suffix}") for c in sums]
    out = base.select(F.col(h).alias("as_of_h"), *cols)
    return out.where((F.col("as_of_h") >= first_h) & (F.col("as_of_h") <= last_h))
