"""Deal documents to shards of equal size so that linked documents land together: balanced label propagation.

Documents are linked when they share a key, such as a digest of their text. They start in shards dealt by hash. In each
round, every key's documents agree on the shard that holds most of them, or on several if they can't fit in one, and
documents elsewhere ask to move there. Requests are granted in proportion, such that no shard grows beyond its quota.
Rounds end when nobody asks or nothing is granted. Documents without links then fill the room that is left, so the
numbers of documents differ by one at most. Links are only cut where a group is larger than a shard, or where linked
documents leave no room for one another.

A null or empty list of keys means no links; nulls in it are ignored. Repeated rows are placed one by one, and ties are
broken by hash. An empty table stays empty. Columns named `shard` or `slot` are replaced.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.workspace import materialize, new_folder

MOST_ROUNDS = 12
SLACK = 0.03
ROWS_NUMBERED_TOGETHER = 20_000


def _fraction(*columns: Column) -> Column:
    """A number from 0 to 1 that depends on the columns only."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 20)) / float(1 << 20)


def _numbers(values: np.ndarray) -> Column:
    return F.array(*[F.lit(v) for v in values.tolist()])


def granted(asked: np.ndarray, load: np.ndarray, quota: float) -> np.ndarray:
    """The share of each (from, to) flow that may move so that no shard grows beyond the quota.

    Fewer arrivals here mean fewer departures elsewhere, so the fullest shard's arrivals are cut in turn until all fit.
    """
    flow = asked.astype(float)
    while True:
        arriving = flow.sum(0)
        over = load + arriving - flow.sum(1) - np.maximum(quota, load)
        worst = over.argmax()
        if over[worst] < 0.5:
            break
        flow[:, worst] *= 1 - over[worst] / arriving[worst]
    return np.divide(flow, asked, out=np.zeros_like(flow), where=asked > 0)


def propagate(linked: DataFrame, n_shards: int, capacity: float, most_rounds: int = MOST_ROUNDS) -> DataFrame:
    """Move the rows of (row, keys, shard) towards their neighbours' shards."""
    quota = capacity * (1 + SLACK)
    for turn in range(most_rounds):
        load = np.zeros(n_shards)
        for shard, n in linked.groupBy("shard").count().collect():
            load[shard] = n
        room = _numbers(np.maximum(quota - load, 0))
        votes = linked.select(F.explode("keys").alias("key"), "shard").groupBy("key", "shard").agg(F.count(F.lit(1)).alias("n"))
        held = votes.groupBy("key").agg(F.sum("n").alias("all"), F.collect_list(F.struct("shard", "n")).alias("held"))
        # Shards with room for the whole group, or to be filled by it, come first; then those that hold most of it.
        order = lambda h: F.struct(
            (h["n"] + room[h["shard"]] < F.least(F.col("all"), F.lit(capacity))).alias("full"), (-h["n"]).alias("most"), F.xxhash64("key", h["shard"]).alias("tie"), h["n"].alias("n"), h["shard"].alias("shard")
        )
        ranked = F.array_sort(F.transform("held", order))
        aims = held.select("key", F.slice(ranked, 1, F.least(F.ceil(F.col("all") / capacity), F.size("held")).cast("int")).alias("aims"))
        own = F.filter("aims", lambda a: a["shard"] == F.col("shard"))
        dealt = F.get("aims", F.floor(_fraction(F.col("row"), F.lit(-turn)) * F.size("aims")).cast("int"))
        aim = F.coalesce(F.get(own, F.lit(0)), dealt)
        asking = linked.select("*", F.explode("keys").alias("key")).join(aims, "key")
        wishes = asking.groupBy("row", "keys", "shard").agg(F.max(F.struct(aim["n"].alias("n"), aim["shard"].alias("shard"))).alias("wish"))
        wishes = materialize(wishes.select("row", "keys", "shard", F.col("wish.shard").alias("wish")))
        asked = np.zeros((n_shards, n_shards))
        for here, there, n in wishes.where("shard != wish").groupBy("shard", "wish").count().collect():
            asked[here, there] = n
        share = granted(asked, load, quota)
        if (share * asked).sum() < 1:
            break
        moves = _fraction(F.col("row"), F.lit(turn)) < _numbers(share.ravel())[F.col("shard") * n_shards + F.col("wish")]
        linked = wishes.select("row", "keys", F.when(moves, F.col("wish")).otherwise(F.col("shard")).alias("shard"))
    return linked


def _numbered(rows: DataFrame, group: str, size: int) -> DataFrame:
    """Add `number`, gapless from 0 in each group, without sorting a group in one task."""
    parts = max(1, size // ROWS_NUMBERED_TOGETHER)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(group, "part").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select(group, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy(group, "part").orderBy("row"))
    return rows.withColumn("place", place).join(offsets, [group, "part"]).withColumn("number", F.col("offset") + F.col("place") - 1).drop("part", "place", "offset")


def deal_to_shards(docs: DataFrame, keys: Column, n_shards: int = 40) -> DataFrame:
    """Add each document's `shard`, from 0, and its `slot` there, gapless from 0; `keys` lists what links it to others."""
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "shards")
    named = docs.select(F.struct("*").alias("document"), F.array_distinct(F.array_compact(keys)).alias("keys"))
    named.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    total = rows.count()
    shared = rows.select(F.explode("keys").alias("key")).groupBy("key").count().where("count > 1").select("key")
    linked = rows.select("row", F.explode("keys").alias("key")).join(shared, "key").groupBy("row").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    dealt = linked.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(n_shards)).cast("int"))
    settled = materialize(propagate(materialize(dealt), n_shards, max(total / n_shards, 1)).select("row", "shard"))

    load = np.zeros(n_shards, int)
    for shard, n in settled.groupBy("shard").count().collect():
        load[shard] = n
    quota = np.full(n_shards, total // n_shards)
    quota[np.argsort(-load, kind="stable")[: total % n_shards]] += 1
    kept = _numbered(settled, "shard", total // n_shards).where(F.col("number") < _numbers(quota)[F.col("shard")])
    placed = materialize(kept.select("row", "shard", F.col("number").alias("slot")))
    free = quota - np.minimum(load, quota)
    ends = np.cumsum(free)
    rooms = F.array(*[F.struct(F.lit(s).alias("shard"), F.lit(int(e)).alias("end"), F.lit(int(q)).alias("quota")) for s, (e, q) in enumerate(zip(ends, quota))])
    others = rows.select("row").join(placed, "row", "left_anti").withColumn("all", F.lit(0))
    room = F.get(F.filter(rooms, lambda r: r["end"] > F.col("number")), F.lit(0))
    filled = _numbered(others, "all", total).withColumn("room", room)
    filled = filled.select("row", F.col("room.shard").alias("shard"), (F.col("room.quota") - F.col("room.end") + F.col("number")).alias("slot"))
    result = rows.join(placed.unionByName(filled), "row")
    return result.select(*[f"document.`{c}`" for c in docs.columns if c not in ("shard", "slot")], "shard", F.col("slot").cast("long").alias("slot"))
