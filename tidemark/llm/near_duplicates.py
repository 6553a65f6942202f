"""Near-duplicate detection by SimHash fingerprints and vantage-point trees.

1. `fingerprints`: a 64-bit SimHash of each text's word shingles.
2. `links`: all pairs of different fingerprints within a few bits of each other. The 64 bits are cut into bands. Of a
   close pair, some group of bands differs in no bit, so for each group a vantage-point tree is grown over those bits
   alone: its levels split the fingerprints by their Hamming distance to a vantage point. By the triangle inequality,
   two fingerprints whose distances to any vantage point differ by more than the group's own radius (zero) can't be
   neighbours there, so each fingerprint has one branch per tree and no shard needs a copy of its neighbour's border.
3. `components`: linked fingerprints are gathered into groups by rounds of joins.

Copies of a text share a fingerprint and count once in steps 2 and 3, however many there are. A shard returns enough
links to connect its groups, not all pairs. Null texts, empty texts and texts without words have the fingerprint zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.workspace import materialize

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SEED = 42
BANDS = 6
#: One vantage point per tree level, as 64-bit patterns of which a tree uses its own bands.
VANTAGE_POINTS = [int.from_bytes(np.random.default_rng(7).bytes(8 * 12)[8 * i : 8 * i + 8], "little", signed=True) for i in range(12)]


def simhash(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit number; A-Z count as a-z."""
    words = WORD.findall((text or "").encode().lower())
    if not words:
        return 0
    joined, n = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    cut = zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist())
    ones, count = np.zeros(64, np.int64), len(words) - n + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in cut), np.uint64, count)
    for at in range(0, count, 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _shards(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint in its leaf of every tree: the path is its distances to the tree's vantage points."""
    edges = [64 * i // BANDS for i in range(BANDS + 1)]
    bits = [sum(1 << b for b in range(edges[i], edges[i + 1])) for i in range(BANDS)]
    trees = []
    for kept in combinations(range(BANDS), BANDS - max_bits):
        mask = sum(bits[i] for i in kept)
        mask -= (mask >> 63) << 64
        path = [F.bit_count(F.col("print").bitwiseXOR(F.lit(v)).bitwiseAND(F.lit(mask))) for v in VANTAGE_POINTS]
        trees.append(F.struct(F.lit(len(trees)).alias("tree"), F.xxhash64(*path).alias("leaf")))
    return prints.select("print", F.explode(F.array(*trees)).alias("at")).select("at.tree", "at.leaf", "print")


def connect(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same groups as all pairs within `max_bits` do, one per fingerprint at most.

    Walks from a fingerprint to all that are close to it and not reached yet. Each is reached once, so a tight group
    is finished after a few comparisons with everything.
    """
    rest, found_a, found_b = np.unique(prints), [], []
    queue: list[np.uint64] = []
    while len(rest):
        if not queue:
            queue.append(rest[0])
            rest = rest[1:]
        at = queue.pop()
        near = np.bitwise_count(rest ^ at) <= max_bits
        if near.any():
            new = rest[near]
            found_a.append(np.full(len(new), at))
            found_b.append(new)
            queue.extend(new)
            rest = rest[~near]
    none = np.empty(0, prints.dtype)
    return np.concatenate([none, *found_a]), np.concatenate([none, *found_b])


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) between different fingerprints, enough to connect every pair within `max_bits`."""
    if not 0 <= max_bits < BANDS:
        raise ValueError(f"max_bits must be between 0 and {BANDS - 1}")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [connect(np.array(x, np.int64).view(np.uint64), max_bits) for x in batch["prints"]]
            if found:
                yield pd.DataFrame({k: np.concatenate([x[i] for x in found]).view(np.int64) for i, k in enumerate("ab")})

    leaves = _shards(prints.distinct(), max_bits).groupBy("tree", "leaf").agg(F.collect_list("print").alias("prints"))
    return leaves.where(F.size("prints") > 1).select("prints").mapInPandas(search, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b) but the roots: a path of links leads from each node to its root.

    Each round links all neighbours of a node to the smallest among them, first the larger ones, then the smaller
    ones, until nothing changes. Paths shrink by more than half each round, so rounds grow with the log of the input.
    """
    pairs = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        after = materialize(small.where("a != b").distinct())
        same = after.count() == pairs.count() and after.join(pairs, ["a", "b"], "left_anti").isEmpty()
        pairs = after
        if same:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _groups(each: DataFrame, max_bits: int) -> DataFrame:
    """(print, root): fingerprints of the same group have equal roots."""
    prints = each.select("print").distinct()
    roots = components(links(prints, max_bits))
    return prints.join(roots, prints["print"] == roots["node"], "left").select("print", F.coalesce("root", "print").alias("root"))


def group_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """(id, fingerprint, component_id): the smallest id that close fingerprints lead to, one row per document.

    A row without an id takes part like any other and gets its group's smallest id; if its group has none, null.
    """
    each = materialize(documents.select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("print")))
    first = each.groupBy("print").agg(F.min("doc_id").alias("first"))
    placed = materialize(first.join(_groups(each, max_bits), "print"))
    lowest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = placed.join(lowest, "root").select("print", "component_id")
    return each.join(groups, "print").select(
        F.col("doc_id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """The documents with one of each group of near duplicates left: that with the smallest id, nulls first.

    All columns stay as they are. Of rows with the same id and text one is kept.
    """
    here = documents.select(F.struct("*").alias("document"))
    name = F.xxhash64(F.col(f"document.{id_column}").isNull(), f"document.{id_column}", f"document.{text}")
    each = here.select(
        F.struct(F.col(f"document.{id_column}").alias("id"), name.alias("name")).alias("which"),
        fingerprint(F.col(f"document.{text}"), shingle_words).alias("print"),
    )
    each = materialize(each)
    first = each.groupBy("print").agg(F.min("which").alias("which"))
    kept = first.join(_groups(each, max_bits), "print").groupBy("root").agg(F.min("which").alias("which")).select("which.name")
    return here.withColumn("name", name).join(kept, "name", "left_semi").dropDuplicates(["name"]).select("document.*")
