"""Rank correlation between each input and the forecast.

Over one period, ranks come from distinct-value counts: values are grouped,
split into range buckets by approximate quantiles, and each value's rank is
its bucket's offset plus its running count inside the bucket. No task ever
sorts a whole feature.

Over sliding windows, a value's rank is its rank within a range of values,
plus the window's count in all lower ranges. Groups of one range of forecasts,
one range of inputs and one block of evaluation hours are ranked with NumPy, so
none holds a whole window. They return one row of sums per window, however many
rows and values they have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import hour_at, hour_index
from tidemark.workspace import materialize

#: Windows whose ranks are looked up together, windows that share a list of different values, and rows added up at a time.
BATCH, STRETCH, TILE_ROWS = 8, 96, 4096


def long_pairs(joined: DataFrame, features: tuple[str, ...], y: str = "predicted_demand") -> DataFrame:
    """(feature, h, x, y) for each joined row and feature where both sides are present."""
    # The hour is worked out once per row and not for each feature.
    wide = joined.select(hour_index(F.col("ts")).alias("h"), F.col(y).cast("double").alias("y"), *[F.col(f).cast("double").alias(f"_{f}") for f in features])
    rows = wide.select("h", "y", F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"_{f}").alias("x")) for f in features])))
    return rows.where(F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y"))


def average_ranks(df: DataFrame, groups: list[str], value: str, out: str, buckets: int = 64) -> DataFrame:
    """Add the average rank (ties share the mean of their positions) of `value` within `groups`; `n` counts each row.

    Values that make up more than one in `buckets` rows of a group are at most that many, so their ranks are sent to all
    tasks. Only the others are joined by a shuffle, and no task gets all rows of a common value.
    """
    d = df.groupBy(*groups, value).agg(F.sum("n").alias("_c"))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = d.groupBy(*groups).agg(F.percentile_approx(value, fractions, 10_000).alias("_bounds"))
    # One row per group (feature): bounded by the feature list.
    d = d.join(F.broadcast(bounds), groups).withColumn("_b", F.size(F.filter("_bounds", lambda b: b < F.col(value)))).drop("_bounds")
    totals = d.groupBy(*groups, "_b").agg(F.sum("_c").alias("_bc"))
    offsets = totals.select(
        *groups,
        "_b",
        F.coalesce(F.sum("_bc").over(Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_bc").over(Window.partitionBy(*groups)).alias("_all"),
    )
    d = d.join(F.broadcast(offsets), groups + ["_b"])
    within = F.coalesce(F.sum("_c").over(Window.partitionBy(*groups, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rank = F.col("_off") + within + (F.col("_c") + 1) / 2.0
    ranks = materialize(d.select(*groups, value, rank.alias(out), (F.col("_c") * buckets > F.col("_all")).alias("_common")))
    common, rare = (ranks.where(F.col("_common") == c).drop("_common") for c in (True, False))
    ranked = df.join(F.broadcast(common), groups + [value], "left")
    return ranked.where(F.col(out).isNotNull()).unionByName(ranked.where(F.col(out).isNull()).drop(out).join(rare, groups + [value]))


def _rho(n: F.Column, xy: F.Column, xx: F.Column, yy: F.Column) -> F.Column:
    """Correlation of average ranks from their sums of products; NULL where a side is constant."""
    even = n * (n + 1.0) * (n + 1.0) / 4
    spread = lambda squares: F.when(squares - even > 1e-12 * even, squares - even)
    return (xy - even) / F.sqrt(spread(xx)) / F.sqrt(spread(yy))


def spearman(pairs: DataFrame, groups: list[str], min_pairs: int = 10) -> DataFrame:
    """(groups, n_pairs, rho); rho NULL under `min_pairs` pairs or for a constant side."""
    counted = pairs.groupBy(*groups, "x", "y").agg(F.count(F.lit(1)).alias("n"))
    by_x = average_ranks(counted, groups, "y", "ry").groupBy(*groups, "x").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("ry")).alias("y"), F.sum(F.col("n") * F.col("ry") * F.col("ry")).alias("yy")
    )
    rx = F.col("rx")
    sums = average_ranks(by_x, groups, "x", "rx").groupBy(*groups).agg(
        F.sum("n").alias("n_pairs"), F.sum(rx * F.col("y")).alias("xy"), F.sum(F.col("n") * rx * rx).alias("xx"), F.sum("yy").alias("yy")
    )
    rho = _rho(*map(F.col, ("n_pairs", "xy", "xx", "yy")))
    return sums.select(*groups, "n_pairs", F.when(F.col("n_pairs") >= min_pairs, rho).alias("rho"))


def _range_bounds(rows: DataFrame, value: str, reach: float, window: int, group_rows: int) -> dict[str, list[float]]:
    """Where the ranges of each feature's values end, but for the last one.

    A feature has as many ranges as its own rows ask for, when groups cover `reach` windows: one with few values per hour
    stays whole, however many another has.
    """
    counted = rows.groupBy("feature", F.floor(F.col("h") / window)).count().groupBy("feature").agg(F.max("count"))
    # One row per feature here and below: bounded by the feature list.
    parts = {feature: 1 + int(most * reach // group_rows) for feature, most in counted.collect()}
    finest = max(parts.values(), default=1)
    if finest == 1:
        return {feature: [] for feature in parts}
    ends = rows.groupBy("feature").agg(F.percentile_approx(value, [i / finest for i in range(1, finest + 1)], 10_000)).collect()
    steps = {feature: finest // n for feature, n in parts.items()}
    return {feature: found[steps[feature] - 1 : -1 : steps[feature]] for feature, found in ends}


def _copies(rows: DataFrame, side: str, *columns: str) -> DataFrame:
    """The rows of an hour as one row of lists, copied to all ranges of `side` up to the one that they name."""
    listed = rows.groupBy("feature", "h", "y_range", "x_range").agg(*[F.collect_list(c).alias(c) for c in columns])
    return listed.withColumn(f"{side}_range", F.explode(F.sequence(F.lit(0), f"{side}_range")))


def _cell_sums(cells: DataFrame, counts: DataFrame, ends: tuple[int, int], window: int, stride: int, block: int) -> DataFrame:
    """Sums of the ranks of both sides and of their products, per window and cell of one range of y and one of x.

    Ranks count the rows of their own range only. A group has all rows in its range of y, and how often each value in its
    range of x comes per hour. So `cells` name the last range of x, and `counts` the last of y: they go to all up to it.
    """
    first_h, last_h = ends

    def flat(table: pd.DataFrame, *columns: str) -> list[np.ndarray]:
        """The hour and the columns of each listed row, in the order of the hours."""
        table = table.sort_values("h", kind="stable")
        return [np.repeat(table["h"].to_numpy(), table["w"].map(len)), *[np.concatenate(table[c].to_numpy()) for c in columns]]

    def moving_ranks(batches: list[range], hours: np.ndarray, value: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, Iterator[np.ndarray]]:
        """The different values, which of them each row has, and for each batch of windows their ranks, a column per window."""
        values, code = np.unique(value, return_inverse=True)

        def ranks() -> Iterator[np.ndarray]:
            # A rank is half of the rows up to its value, half of those below it, and a half.
            held, last = np.zeros(len(values) + 1), batches[0][0] - window
            held[0] = 0.25
            for ends in batches:
                found = np.empty((len(ends), len(values)))
                for row, end in zip(found, ends):
                    for since, until, change in ((last, end, np.add), (last - window, end - window, np.subtract)):
                        at = slice(*np.searchsorted(hours, (since, until), "right"))
                        change.at(held, code[at] + 1, weight[at] / 2)
                    last = end
                    upto = np.cumsum(held)
                    np.add(upto[1:], upto[:-1], out=row)
                yield np.ascontiguousarray(found.T)

        return values, code, ranks()

    def batch_sums(ends: range, h: np.ndarray, w: np.ndarray, codes: list[np.ndarray], ranks: tuple[np.ndarray, ...]) -> np.ndarray:
        """The sums of each window. Rows are taken a few at a time, so that the processor's cache holds them."""
        last, total = np.array(ends), np.zeros((6, len(ends)))
        start, stop = np.searchsorted(h, (ends[0] - window, ends[-1]), "right")
        for i in range(start, stop, TILE_ROWS):
            at = slice(i, min(i + TILE_ROWS, stop))
            n, hour = w[at, None], h[at, None]
            if hour[0] <= ends[-1] - window or hour[-1] > ends[0]:
                n = n * ((hour > last - window) & (hour <= last))
            x, y = (np.take(side, code[at], 0, mode="clip") for side, code in zip(ranks, codes))
            nx, ny = n * x, n * y
            total += [np.broadcast_to(n.sum(0), len(ends)), nx.sum(0), ny.sum(0), *(np.einsum("ij,ij->j", *pair) for pair in ((nx, y), (nx, x), (ny, y)))]
        return total

    def sums(key: tuple, rows: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        feature, blk, y_range, x_range = key
        start, out = first_h + int(blk) * block, [np.empty((0, 7))]
        ends = range(start + (first_h - start) % stride, min(start + block, last_h + 1), stride)
        if len(rows) and len(values) and ends:
            both = flat(rows, "own_range", "x", "y", "w"), flat(values, "x", "w")
            for i in range(0, len(ends), STRETCH):
                # Only the values that these windows hold are ranked.
                batches = [ends[k : min(k + BATCH, i + STRETCH)] for k in range(i, min(i + STRETCH, len(ends)), BATCH)]
                reach = (batches[0][0] - window, batches[-1][-1])
                (h, own_range, x, y, w), (value_h, value, counted) = ([c[slice(*np.searchsorted(side[0], reach, "right"))] for c in side] for side in both)
                own = np.flatnonzero(own_range == x_range)
                if len(own):
                    (_, y_code, by_y), (xs, _, by_x) = moving_ranks(batches, h, y, w), moving_ranks(batches, value_h, value, counted)
                    codes = [np.searchsorted(xs, x[own]), y_code[own]]
                    out += [np.column_stack([some, batch_sums(some, h[own], w[own], codes, ranks).T]) for some, *ranks in zip(batches, by_x, by_y)]
        found = pd.DataFrame(np.concatenate(out), columns=["as_of_h", "n", "x", "y", "xy", "xx", "yy"])
        found.insert(0, "feature", feature)
        return found[found["n"] > 0].astype({"as_of_h": "int64"}).assign(y_range=y_range, x_range=x_range)

    keys = ["feature", "block", "y_range", "x_range"]
    schema = "feature string, as_of_h long, n double, x double, y double, xy double, xx double, yy double, y_range int, x_range int"
    low = F.floor((F.greatest(F.col("h"), F.lit(first_h)) - first_h) / block)
    high = F.floor((F.least(F.col("h") + window - 1, F.lit(last_h)) - first_h) / block)
    # The counts come from the same rows, so their columns are named anew to tell both sides apart.
    copies = _copies(cells, "x", "own_range", "x", "y", "w"), _copies(counts.toDF(*counts.columns), "y", "x", "w")
    # A group takes far longer than its size suggests, so small partitions must not be merged, as they are without a number.
    tasks = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sides = [side.withColumn("block", F.explode(F.sequence(low, high))).repartition(tasks, *keys).groupBy(*keys) for side in copies]
    return sides[0].cogroup(sides[1]).applyInPandas(sums, schema)


def sliding_spearman(
    joined: DataFrame,
    features: tuple[str, ...],
    first_h: int,
    last_h: int,
    window: int,
    stride: int = 1,
    block: int = 720,
    min_pairs: int = 10,
    y: str = "predicted_demand",
    group_rows: int = 1_000_000,
) -> DataFrame:
    """(feature, as_of_h, n_pairs, rho) for as_of = first_h + k·stride <= last_h.

    The window of as_of holds rows with as_of − window < h <= as_of. Where the windows of `block` hours have more than
    `group_rows` rows of a feature, its values are ranked in several ranges.
    """
    useful = (F.col("h") > first_h - window) & (F.col("h") <= last_h)
    pairs = materialize(long_pairs(joined, features, y).where(useful).groupBy("feature", "h", "x", "y").agg(F.count(F.lit(1)).alias("w")))
    counts = materialize(pairs.groupBy("feature", "h", "x").agg(F.sum("w").alias("w")))

    reach = (window + block) / window
    x_ends, y_ends = (_range_bounds(rows, side, reach, window, group_rows) for rows, side in ((counts, "x"), (pairs, "y")))
    ends = F.broadcast(joined.sparkSession.createDataFrame([(f, x_ends[f], y_ends[f]) for f in x_ends], "feature string, x_ends array<double>, y_ends array<double>"))
    own = lambda side: F.size(F.filter(f"{side}_ends", lambda end: end < F.col(side)))
    last = lambda side: F.size(f"{side}_ends")
    cells = pairs.join(ends, "feature").withColumns({"own_range": own("x"), "y_range": own("y"), "x_range": last("x")})
    values = counts.join(ends, "feature").withColumns({"x_range": own("x"), "y_range": last("y")})
    sums = _cell_sums(cells, values, (first_h, last_h), window, stride, block)
    if any(x_ends.values()) or any(y_ends.values()):
        sums = materialize(sums)
        for side, other in (("y", "x"), ("x", "y")):
            # Rows in lower ranges come before all of this one.
            lower = Window.partitionBy("feature", "as_of_h").orderBy(f"{side}_range").rangeBetween(Window.unboundedPreceding, -1)
            below = F.coalesce(F.sum("n").over(lower), F.lit(0.0))
            n, own, both, squares = (F.col(c) for c in ("n", side, "xy", side * 2))
            sums = sums.withColumn("_below", below).withColumns(
                {side: own + F.col("_below") * n, "xy": both + F.col("_below") * F.col(other), side * 2: squares + 2 * F.col("_below") * own + F.col("_below") * F.col("_below") * n}
            )
    total = sums.groupBy("feature", "as_of_h").agg(F.sum("n").cast("bigint").alias("n_pairs"), *[F.sum(c).alias(c) for c in ("xy", "xx", "yy")])
    rho = _rho(*map(F.col, ("n_pairs", "xy", "xx", "yy")))
    return total.select("feature", "as_of_h", "n_pairs", F.when(F.col("n_pairs") >= min_pairs, rho).alias("rho"))


def correlation_stability(current: DataFrame, baseline: DataFrame, threshold: float, min_abs: float) -> DataFrame:
    """Relative loss of |rho| against the baseline; a sign flip alone is no loss."""
    b = baseline.select("feature", F.col("rho").alias("baseline_rho")).where(F.abs("baseline_rho") >= min_abs)
    cur = current.where(F.col("rho").isNotNull()).select("feature", "as_of_h", F.col("rho").alias("current_rho"))
    drop = (F.abs("baseline_rho") - F.abs("current_rho")) / F.abs("baseline_rho")
    return cur.join(F.broadcast(b), "feature").select(
        hour_at(F.col("as_of_h")).alias("as_of"),
        "feature",
        "baseline_rho",
        "current_rho",
        drop.alias("drop"),
        (drop > threshold).alias("breached"),
    )


def hash_sample(df: DataFrame, rate: float, columns: tuple[str, ...] = ("zone_id", "ts")) -> DataFrame:
    """Rows kept by a deterministic hash of the key, the same rows in every window."""
    bucket = F.pmod(F.xxhash64(*columns), F.lit(1_000_000))
    return df.where(bucket < int(rate * 1_000_000))
