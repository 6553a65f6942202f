"""Model registry history: champion tenures and the model that served a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHAMPION = "champion"


def champion_timeline(events: DataFrame, alias: str = CHAMPION) -> DataFrame:
    """One row per tenure of the alias: model_name, version, valid_from, valid_to.

    Exact repeats count once. Events with the same time apply in id order, so an
    earlier one at the same instant yields a tenure of zero length, which is
    not reported.
    """
    sets = events.dropDuplicates().where((F.col("event_type") == "alias_set") & (F.col("alias") == alias))
    w = Window.partitionBy("model_name").orderBy("event_at", "event_id")
    tenures = sets.select(
        "model_name",
        "version",
        F.col("event_at").alias("valid_from"),
        F.lead("event_at").over(w).alias("valid_to"),
    )
    return tenures.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))


def promotions(events: DataFrame) -> DataFrame:
    """Times the champion alias moved."""
    return (
        events.dropDuplicates()
        .where((F.col("event_type") == "alias_set") & (F.col("alias") == CHAMPION))
        .select("model_name", "version", F.col("event_at").alias("promoted_at"))
    )


def registrations(events: DataFrame) -> DataFrame:
    """Registered versions, each one a retraining attempt."""
    return (
        events.dropDuplicates()
        .where(F.col("event_type") == "registered")
        .select("model_name", "version", F.col("event_at").alias("registered_at"), "note")
    )


def version_at(df: DataFrame, instant_col: str, timeline: DataFrame, model_name: str | None = None) -> DataFrame:
    """Add `model_version`: the version whose tenure holds the instant, null outside all tenures.

    The timeline has one row per promotion. It reaches the rows as a single array, so no row is shuffled or lost.
    """
    tl = timeline if model_name is None else timeline.where(F.col("model_name") == model_name)
    tenures = tl.agg(F.array_sort(F.collect_list(F.struct("valid_from", "valid_to", "version")))).scalar()
    instant = F.col(instant_col)
    holds = lambda t: (instant >= t["valid_from"]) & (t["valid_to"].isNull() | (instant < t["valid_to"]))
    held = df.withColumn("_tenures", tenures)
    return held.withColumn("model_version", F.get(F.filter("_tenures", holds), F.lit(0))["version"]).drop("_tenures")
