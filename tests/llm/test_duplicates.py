"""Near duplicates, repeated passages and benchmark passages against brute force."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, near_duplicates, repeated_text

from brute import ODD, benchmark_hits, near_duplicates as all_pairs, simhash, without_repeats


def pairs(df):
    return [(r["doc_id"], r["text"]) for r in df.collect()]


def test_groups_equal_all_pairs(documents, frame):
    for df in (documents, frame(ODD), frame([])):
        got = sorted(map(tuple, near_duplicates.group_near_duplicates(df).collect()), key=str)
        assert got == all_pairs(pairs(df))


def test_links_connect_every_close_pair(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(150)]
    for p in list(prints):
        prints.append(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    signed = [(p - (p >> 63 << 64),) for p in prints]
    edges = near_duplicates.links(spark.createDataFrame(signed, "print long"))
    root = {r["node"]: r["root"] for r in near_duplicates.components(edges).collect()}
    for i, (a,) in enumerate(signed):
        for (b,) in signed[:i]:
            if a != b and ((a ^ b) % 2**64).bit_count() <= 4:
                assert root.get(a, a) == root.get(b, b)


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = near_duplicates.components(edges).collect()
    assert {r["root"] for r in found} == {0} and len(found) >= 200


def test_one_document_of_each_group_stays(frame):
    text = " ".join(f"word{i}" for i in range(300))
    df = frame([(3, text), (2, text), (2, text), (9, "something else"), (None, "x"), (5, None), (6, "")]).withColumn("print", F.lit("own"))
    kept = near_duplicates.keep_one_per_group(df)
    assert kept.columns == df.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted([2, 5, 9, None], key=str)


def test_fingerprint_of_a_text_longer_than_one_block():
    text = " ".join(str(i % 977) for i in range(70_000))
    assert near_duplicates.simhash(text, 4) % 2**64 == simhash(text)


def removed(df):
    rows = repeated_text.remove_repeats(df).select("doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans", F.sha2("kept.rest", 256))
    return sorted(map(tuple, rows.collect()), key=str)


def test_repeats_equal_a_search_for_every_string(documents, frame, monkeypatch):
    assert removed(documents) == without_repeats(pairs(documents))
    rng = random.Random(4)
    passage = "".join(rng.choice("abc ") for _ in range(400))
    cuts = [(i, "x" * rng.randint(0, 9) + passage[rng.randint(0, 200) : rng.randint(200, 400)] + str(i)) for i in range(60)]
    runs = [(100 + i, "ab" * rng.randint(20, 80)) for i in range(20)]
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 1000)
    for rows in (cuts + runs, ODD, [(7, "one id " * 20), (7, "two texts " * 20), (8, "one id two texts " * 9)], []):
        assert removed(frame(rows)) == without_repeats(rows)


def test_a_passage_of_very_many_documents_needs_little_memory(monkeypatch):
    monkeypatch.setattr(repeated_text, "SLICE_BYTES", 1 << 20)
    passage = " ".join(str(i * i) for i in range(100))
    docs = pd.DataFrame({"id": range(20_000), "mark": 0, "text": passage})
    blobs = [blob for part in repeated_text._parse(1)(iter([docs])) for blob in part["packed"]]
    tracemalloc.start()
    found = sum(len(part) for part in repeated_text.repeated_strings(blobs))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found >= 19_999
    assert peak < 150 << 20


def test_chunks_of_a_slice_give_the_same_phrases(monkeypatch):
    rng = np.random.default_rng(1)
    data, ends = rng.integers(97, 101, 5000).astype(np.uint8), np.array([700, 760, 3000, 5000])
    whole = repeated_text.phrases(data, ends)
    monkeypatch.setattr(repeated_text, "CHUNK_BYTES", 500)
    for a, b in zip(whole, repeated_text._phrases_in_chunks(data, ends)):
        assert np.array_equal(a, b)


def marked(df, items):
    rows = decontaminate.mark_contaminated(df, items).select("doc_id", "found.n_words", "found.n_hit", "found.items").collect()
    return sorted(((r[0], r[1], r[2], tuple(sorted(r[3]))) for r in rows), key=str)


def test_benchmark_matches_equal_a_window_search(spark, sf001, documents, frame, monkeypatch):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    listed = [(r["item_id"], r["text"]) for r in items.collect()]
    assert marked(documents, items) == benchmark_hits(pairs(documents), listed)
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 200)
    monkeypatch.setattr(decontaminate, "SHARD_BYTES", 100)
    small = [(1, "Word the same"), (2, None), (3, "!!"), (4, "the the the the"), (5, " ".join(map(str, range(40)))), (5, "again")]
    rows = [*ODD, (10, "a word, the SAME; the the the the the word"), (11, " ".join(map(str, range(3, 39)))), (12, "again again")]
    table = spark.createDataFrame(small, "item_id long, text string")
    assert marked(frame(rows), table) == benchmark_hits(rows, small)
    assert marked(frame(rows), table.limit(0)) == benchmark_hits(rows, [])
    assert marked(frame([]), table) == []


def test_scattered_words_of_an_item_are_near_but_no_match(spark, frame):
    items = spark.createDataFrame([(1, "alpha beta gamma delta epsilon zeta")], "item_id long, text string")
    far = " filler" * 40
    df = frame([(1, "epsilon x alpha y gamma beta z delta zeta"), (2, f"alpha{far} beta{far} gamma{far} delta{far} epsilon{far} zeta")])
    found = {r["doc_id"]: r["found"] for r in decontaminate.mark_contaminated(df, items).collect()}
    assert found[1]["near_items"] == [1] and found[1]["items"] == [] and not found[1]["contaminated"]
    assert found[2]["near_items"] == []


def near_items(df, items):
    return {r["doc_id"]: sorted(r["found"]["near_items"]) for r in decontaminate.mark_contaminated(df, items).collect()}


def test_near_matches_of_short_items_do_not_depend_on_other_documents(spark, frame):
    rows = [(1, "alpha beta gamma delta epsilon zeta"), (2, "red green blue"), (3, "echo echo echo"), (4, None), (5, "!")]
    items = spark.createDataFrame(rows, "item_id long, text string")
    alone = [(1, "blue x green y red"), (2, "blue x green y rot"), (3, "beta epsilon x delta gamma"), (4, "echo"), (5, "blue" + " x" * 7 + " green red")]
    others = [(10 + i, " ".join(["alpha beta zeta red"] * i)) for i in range(1, 9)]
    expected = {1: [2], 2: [], 3: [1], 4: [], 5: []}
    assert near_items(frame(alone), items) == expected
    assert {k: v for k, v in near_items(frame([*others, *alone]).coalesce(1), items).items() if k < 10} == expected
    assert near_items(frame(alone[:1]), items) == {1: [2]}
