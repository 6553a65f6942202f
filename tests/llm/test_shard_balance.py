"""Shards are even, slots are gapless, and linked documents share a shard wherever they fit."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import queries, shard_balance


def kept_links(rows) -> float:
    """The share of linked pairs that have one shard."""
    groups = defaultdict(Counter)
    for r in rows:
        for key in set(r["keys"] or []):
            groups[key][r["shard"]] += 1
    pairs = lambda n: n * (n - 1) / 2
    whole = sum(pairs(sum(g.values())) for g in groups.values())
    return sum(pairs(n) for g in groups.values() for n in g.values()) / whole


def check_even(rows, n_shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(slots[s]) for s in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(rows)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_groups_stay_whole_beside_unlinked_documents(frame):
    rows = [(i, [f"g{i % 97}"] if i < 700 else [f"own{i}"]) for i in range(2000)]
    out = shard_balance.deal_to_shards(frame(rows, "doc_id long, keys array<string>"), F.col("keys"), 8).collect()
    assert sorted(r.doc_id for r in out) == list(range(2000))
    check_even(out, 8)
    assert kept_links(out) == 1.0


def test_a_group_larger_than_a_shard_fills_few(frame):
    rows = [(i, ["hot"] if i % 3 == 0 else [f"few{i // 60}"] if i % 2 else None) for i in range(3000)]
    out = shard_balance.deal_to_shards(frame(rows, "doc_id long, keys array<string>"), F.col("keys"), 10).collect()
    check_even(out, 10)
    hot = Counter(r.shard for r in out if r["keys"] == ["hot"])
    assert sum(n for _, n in hot.most_common(4)) >= 0.9 * 1000


def test_documents_with_several_links_and_no_room_to_spare(frame):
    rng = random.Random(5)
    topics = [rng.randrange(60) for _ in range(3000)]
    rows = [(i, [f"t{t}", f"u{t}-{rng.randrange(4)}"]) for i, t in enumerate(topics)]
    out = shard_balance.deal_to_shards(frame(rows, "doc_id long, keys array<string>"), F.col("keys"), 6).collect()
    check_even(out, 6)
    assert kept_links(out) > 0.8


def test_odd_rows(frame):
    schema = "doc_id long, keys array<string>, shard string, row int"
    rows = [(1, None, "x", 1), (1, None, "x", 1), (None, [None], None, None), (2, [], "y", 2), (3, ["a", "a"], "z", 3), (4, ["a"], "z", 3)]
    out = shard_balance.deal_to_shards(frame(rows, schema), F.col("keys"), 3)
    assert out.columns == ["doc_id", "keys", "row", "shard", "slot"]
    found = out.collect()
    check_even(found, 3)
    assert len({r.shard for r in found if r.doc_id in (3, 4)}) == 1
    assert shard_balance.deal_to_shards(frame([], schema), F.col("keys"), 3).count() == 0


def test_grants_never_overfill():
    rng = np.random.default_rng(1)
    asked = rng.integers(0, 50, (7, 7)) * (1 - np.eye(7, dtype=int))
    load = np.full(7, 200)
    flow = shard_balance.granted(asked, load, 210) * asked
    assert (load + flow.sum(0) - flow.sum(1) <= 210.5).all() and flow.sum() > 0


def test_registered_columns(spark, sf001, documents):
    out = queries.sharded_documents(spark, sf001).collect()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    check_even(out, 40)
    assert {r.doc_id: r["size"] for r in out} == {d: len(t.encode()) + 16 for d, t in texts.items()}
    shards = defaultdict(set)
    for r in out:
        shards[texts[r.doc_id]].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())
