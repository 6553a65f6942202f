"""Exact percentiles of columns with more different values than one task can hold.

Values are counted first, so a common value is one row. The order statistics that the percentiles need are then looked for
in ever narrower ranges: each pass splits a range into parts by approximate quantiles, adds up the rows of each part, and
keeps only the parts that hold a wanted position. Once every range left has few different values, each is ranked by itself.
"""

from __future__ import annotations

from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.workspace import materialize

PARTS = 64
#: A range with at most this many different values is ranked by one task.
MOST_VALUES = 1_000_000


def _narrowed(ranges: DataFrame, positions: DataFrame) -> DataFrame:
    """The same table (feature, part, before, value, n) with each part split, without the parts that hold no wanted position."""
    each = ["feature", "part"]
    bounds = ranges.groupBy(*each).agg(F.percentile_approx("value", [i / PARTS for i in range(1, PARTS)], 10_000).alias("bounds"))
    # One row per range, and a feature has at most two ranges per percentile.
    split = ranges.join(F.broadcast(bounds), each).withColumn("sub", F.size(F.filter("bounds", lambda b: b < F.col("value")))).drop("bounds")
    totals = split.groupBy(*each, "before", "sub").agg(F.sum("n").alias("rows"))
    end = F.col("before") + F.sum("rows").over(Window.partitionBy(*each).orderBy("sub"))
    placed = totals.withColumn("end", end).withColumn("start", end - F.col("rows")).join(positions, "feature")
    wanted = placed.where(F.exists("wanted", lambda k: (k >= F.col("start")) & (k < F.col("end")))).select(*each, "sub", "start")
    kept = split.join(F.broadcast(wanted), [*each, "sub"])
    return kept.select("feature", F.concat_ws(".", "part", "sub").alias("part"), F.col("start").alias("before"), "value", "n")


def _largest(ranges: DataFrame) -> int:
    return ranges.groupBy("feature", "part").count().agg(F.max("count")).first()[0] or 0


def percentiles(values: DataFrame, percents: tuple[float, ...], most_values: int = MOST_VALUES) -> DataFrame:
    """(feature, percentiles) of a table (feature, value): one number per percent, between the values next to (m-1)·p/100.

    Nulls don't count, and a feature without values has no row. NaN is larger than all numbers.
    """
    counts = materialize(values.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")))
    at = [(F.col("m") - 1) * F.lit(p / 100.0) for p in percents]
    near = F.array(*[edge(x).cast("long") for x in at for edge in (F.floor, F.ceil)])
    positions = counts.groupBy("feature").agg(F.sum("n").alias("m")).withColumn("wanted", F.array_distinct(near))
    positions = materialize(positions)
    ranges = counts.select("feature", F.lit("").alias("part"), F.lit(0).cast("long").alias("before"), "value", "n")
    most, last = _largest(ranges), inf
    while most_values < most < last:
        ranges = materialize(_narrowed(ranges, positions))
        most, last = _largest(ranges), most
    end = F.col("before") + F.sum("n").over(Window.partitionBy("feature", "part").orderBy("value"))
    ranked = ranges.withColumn("end", end).join(F.broadcast(positions), "feature")
    here = F.filter("wanted", lambda k: (k >= F.col("end") - F.col("n")) & (k < F.col("end")))
    found = ranked.select("feature", "m", "value", F.explode(here).alias("k"))
    by_place = found.groupBy("feature", "m").agg(F.map_from_entries(F.collect_list(F.struct("k", "value"))).alias("at"))
    return by_place.select("feature", F.array(*[_between(F.col("at"), x) for x in at]).alias("percentiles"))


def _between(values: Column, at: Column) -> Column:
    """The value at a position, weighted between its neighbours where it falls between two."""
    low, high = F.floor(at).cast("long"), F.ceil(at).cast("long")
    a, b = F.element_at(values, low), F.element_at(values, high)
    return F.when(a == b, a).otherwise((high - at) * a + (at - low) * b)
