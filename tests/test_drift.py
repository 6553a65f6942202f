"""Profiles, bucketing, PSI, KL, null rates and correlation on hand-built inputs."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.config import MonitorConfig
from tidemark.functions.stats import edge_count, inner_edge_bin, kl_term, psi_term
from tidemark.functions.time import hour_index
from tidemark.operators import correlation, drift, performance, profile, sliding


def _sum_terms(spark, pairs, term):
    df = spark.createDataFrame(pairs, "c double, r double")
    return df.agg(F.sum(term(F.col("c"), F.col("r"), 1e-6))).first()[0]


def test_psi_and_kl_identities(spark):
    ref = [0.4, 0.3, 0.2, 0.1]
    cur = list(reversed(ref))
    assert _sum_terms(spark, list(zip(cur, ref)), psi_term) == pytest.approx(0.912870, abs=1e-6)
    assert _sum_terms(spark, list(zip(cur, ref)), kl_term) == pytest.approx(0.456435, abs=1e-6)
    assert _sum_terms(spark, list(zip(ref, ref)), psi_term) == pytest.approx(0.0, abs=1e-12)
    assert _sum_terms(spark, [(0.5, 0.0), (0.5, 0.5), (0.0, 0.5)], psi_term) == pytest.approx(13.122337, abs=1e-6)
    third = 1 / 3
    assert _sum_terms(spark, [(1.0, third), (0.0, third), (0.0, third)], psi_term) == pytest.approx(9.210315, abs=1e-6)


def test_bins_compare_with_stored_edges(spark):
    df = spark.createDataFrame([(v,) for v in (0.5, 0.5, 1.5, 2.5, 2.9, -5.0, 100.0, 1.0)], "x double")
    edges = F.array(*[F.lit(e) for e in (0.0, 1.0, 2.0, 3.0)])
    bins = [r["b"] for r in df.select(inner_edge_bin(edges, F.col("x")).alias("b")).collect()]
    assert bins == [0, 0, 1, 2, 2, 0, 2, 1]


def test_known_edges_give_the_same_bins(spark):
    inner = [1.0, 2.0, 2.0, 3.5, 7.0]
    values = [-math.inf, 0.5, 1.0, 1.5, 2.0, 3.4, 3.5, 7.0, 8.0, math.inf, math.nan]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    stored = F.array(*[F.lit(e) for e in (0.0, *inner, 9.0)])
    rows = df.select(edge_count(inner, F.col("x")).alias("known"), inner_edge_bin(stored, F.col("x")).alias("stored")).collect()
    assert [r["known"] for r in rows] == [r["stored"] for r in rows] == [0, 0, 1, 1, 3, 3, 4, 5, 5, 5, 5]


def test_hours_do_not_depend_on_the_session_zone(spark):
    times = spark.createDataFrame([("1960-04-24 02:40:00",), ("1969-12-31 23:59:59",), ("1970-01-01 01:00:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = [r["h"] for r in times.select(hour_index(F.col("t").cast("timestamp_ntz")).alias("h")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert hours == [-84934, -1, 1]


def test_numeric_inputs_are_binned_without_a_join(spark):
    rows = [(datetime(2024, 7, 1), 0.5, None), (datetime(2024, 7, 1), None, 2.0), (datetime(2024, 7, 1), 2.5, 1.0)]
    joined = spark.createDataFrame(rows, "ts timestamp_ntz, a double, b double")
    edges = spark.createDataFrame([("a", [0.0, 1.0, 2.0, 3.0]), ("b", None)], "feature string, bin_edges array<double>")
    binned = drift.bin_rows(joined, None, edges, ("a", "b", "c"), ())
    assert sorted((r["feature"], str(r["bin"])) for r in binned.collect()) == [("a", "-2"), ("a", "0"), ("a", "2"), ("b", "-2"), ("b", "None"), ("b", "None")]
    plan = binned._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "lambda" not in plan


def test_numeric_profile_counts_nulls(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,), (None,), (5.0,)], "lag_1h double")
    row = profile.numeric_profile(df, ("lag_1h",)).first()
    assert (row["n_rows"], row["null_count"], row["null_rate"], row["mean"]) == (5, 2, 0.4, 3.0)
    assert row["p50"] == 3.0 and row["p25"] == 2.0 and row["std"] == pytest.approx(2.0)


def test_histogram_keeps_empty_bins_and_widens_constants(spark):
    df = spark.createDataFrame([(float(v), 7.0) for v in [0, 0, 1, 10, 10]], "a double, b double")
    hist = profile.reference_histogram(df, ("a", "b")).orderBy("feature", "bin").collect()
    a = [r for r in hist if r["feature"] == "a"]
    b = [r for r in hist if r["feature"] == "b"]
    assert len(a) == 20 and len(b) == 20
    assert [r["count"] for r in a if r["count"]] == [2, 1, 2]
    assert a[-1]["count"] == 2 and a[-1]["upper"] == 10.0
    assert b[0]["lower"] == 6.5 and b[-1]["upper"] == 7.5 and sum(r["count"] for r in b) == 5


def test_categorical_profile_counts_null_as_a_category(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "zone_id string")
    rows = {r["value"]: r for r in profile.categorical_profile(df).collect()}
    assert rows["a"]["share"] == pytest.approx(0.4) and rows[None]["share"] == pytest.approx(0.2)
    assert rows["a"]["n_distinct"] == 3 and rows["a"]["null_count"] == 1


def _snapshot(spark):
    rows = [(float(i % 10), str(i % 3), float(i % 7), datetime(2023, 1, 1) + timedelta(hours=i)) for i in range(300)]
    train = spark.createDataFrame(rows, "lag_1h double, zone_id string, trip_count double, hour_ts timestamp_ntz")
    return profile.reference_snapshot(train, "t", numeric=("lag_1h", "trip_count"), categorical=("zone_id",))


def test_reference_probabilities_sum_to_one(spark):
    probs = profile.reference_probabilities(_snapshot(spark))
    sums = {r["feature"]: r["s"] for r in probs.groupBy("feature").agg(F.sum("prob").alias("s")).collect()}
    assert all(v == pytest.approx(1.0) for v in sums.values())
    cats = [r["category"] for r in probs.where("feature = 'zone_id'").orderBy("bin").collect()]
    assert cats == sorted(cats)


def test_sliding_counts_match_brute_force(spark):
    random.seed(3)
    rows = [("k", random.randint(0, 2), h) for h in range(0, 200) for _ in range(random.randint(0, 3))]
    df = spark.createDataFrame(rows, "feature string, bin int, h long").withColumn("n", F.lit(1))
    keys = spark.createDataFrame([("k", b) for b in range(3)], "feature string, bin int")
    out = sliding.trailing_counts(df, ["feature", "bin"], ["n"], 24, 50, 199, key_rows=keys)
    got = {(r["bin"], r["as_of_h"]): r["n"] for r in out.collect()}
    for a in range(50, 200):
        for b in range(3):
            want = sum(1 for (_, bb, h) in rows if bb == b and a - 24 < h <= a)
            assert got[(b, a)] == want


def _brute_spearman(x, y):
    if len(x) < 10:
        return None
    rx = pd.Series(x).rank(method="average")
    ry = pd.Series(y).rank(method="average")
    if rx.std() == 0 or ry.std() == 0:
        return None
    return float(np.corrcoef(rx, ry)[0, 1])


def test_spearman_ranks_ties_by_average(spark):
    random.seed(5)
    rows = []
    for f in ("a", "b"):
        for i in range(400):
            x = float(random.randint(0, 6))
            rows.append((f, i, x, x * 0.5 + random.random() if f == "a" else float(random.randint(0, 3))))
    rows += [("common", i, 0.0 if i % 10 else random.random(), 0.0 if i % 9 else random.random()) for i in range(400)]
    rows += [("const", i, 1.0, float(i)) for i in range(50)]
    rows += [("few", i, float(i), float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "feature string, h long, x double, y double")
    got = {r["feature"]: (r["n_pairs"], r["rho"]) for r in correlation.spearman(df, ["feature"]).collect()}
    for f in ("a", "b", "common"):
        xs = [r[2] for r in rows if r[0] == f]
        ys = [r[3] for r in rows if r[0] == f]
        assert got[f][1] == pytest.approx(_brute_spearman(xs, ys), abs=1e-9)
    assert got["const"][1] is None and got["few"] == (5, None)


def test_rows_are_copied_to_the_ranges_by_the_hour(spark, monkeypatch):
    value = lambda seed: (F.abs(F.hash("id", F.lit(seed))) % 1000).cast("double")
    hour = F.timestamp_add("HOUR", (F.col("id") % 150).cast("int"), F.lit("2024-07-01 00:00:00").cast("timestamp_ntz"))
    df = spark.range(6000).select(hour.alias("ts"), value(1).alias("a"), (value(1) + value(2)).alias("predicted_demand"))
    h0 = df.select(F.min(hour_index(F.col("ts")))).first()[0]
    copied, copies = [], correlation._copies
    monkeypatch.setattr(correlation, "_copies", lambda *args: copied.append(copies(*args).count()) or copies(*args))
    found = [
        {(r.as_of_h, r.n_pairs): r.rho for r in correlation.sliding_spearman(df, ("a",), h0 + 20, h0 + 149, 20, block=block, group_rows=rows).collect()}
        for block, rows in ((130, 3000), (7, 1_000_000))
    ]
    assert len(found[0]) == 130 and found[0] == pytest.approx(found[1])
    assert all(150 < n <= 150 * 3 * 3 for n in copied[:2]) and all(n <= 150 for n in copied[2:])


@pytest.mark.parametrize("group_rows", [30_000, 12])
def test_sliding_spearman_matches_each_window(spark, group_rows):
    random.seed(9)
    base = datetime(2024, 7, 1)
    rows = []
    for h in range(120):
        for _ in range(3):
            x = float(random.randint(0, 4))
            rows.append((base + timedelta(hours=h), x, None if random.random() < 0.2 else random.random(), 0.5 if random.random() < 0.4 else random.random() + h % 3))
    df = spark.createDataFrame(rows, "ts timestamp_ntz, a double, b double, predicted_demand double")
    h0 = int((base - datetime(1970, 1, 1)).total_seconds() // 3600)
    out = correlation.sliding_spearman(df, ("a", "b"), h0 + 40, h0 + 119, 30, stride=1, block=7, group_rows=group_rows)
    got = {(r["feature"], r["as_of_h"] - h0): (r["n_pairs"], r["rho"]) for r in out.collect()}
    assert sorted(k for (f, k) in got if f == "a") == list(range(40, 120))
    for f, col in (("a", 1), ("b", 2)):
        for a in (40, 41, 77, 119):
            w = [(r[col], r[3]) for r in rows if a - 30 < (r[0] - base).total_seconds() // 3600 <= a and r[col] is not None]
            assert got[(f, a)][0] == len(w)
            assert got[(f, a)][1] == pytest.approx(_brute_spearman([p[0] for p in w], [p[1] for p in w]), abs=1e-9)


def test_a_feature_with_few_values_is_not_split_for_one_with_many(spark):
    rows = [("many", h, float(h * 10 + i)) for h in range(20) for i in range(10)] + [("few", h, 1.0) for h in range(20)]
    values = spark.createDataFrame(rows, "feature string, h long, x double")
    ends = correlation._range_bounds(values, "x", 2, 10, 50)
    assert ends["few"] == [] and len(ends["many"]) == 4
    assert ends["many"] == pytest.approx([40, 80, 120, 160], abs=2)


def test_ranked_groups_return_one_row_per_window(spark):
    rows = [("a", h, float(h * 10 + i), float(-i), 1) for h in range(10) for i in range(10)]
    pairs = spark.createDataFrame(rows, "feature string, h long, x double, y double, w long")
    cells = pairs.withColumns({"own_range": F.lit(0), "y_range": F.lit(0), "x_range": F.lit(0)})
    counts = pairs.drop("y").withColumns({"y_range": F.lit(0), "x_range": F.lit(0)})
    got = correlation._cell_sums(cells, counts, (4, 9), 5, 1, 3).orderBy("as_of_h").collect()
    assert [(r["as_of_h"], r["n"]) for r in got] == [(h, 50.0) for h in range(4, 10)]


def test_a_variance_of_one_row_is_missing_and_counts_as_a_breach(spark):
    cfg = MonitorConfig(eval_start="2024-07-15 00:00:00", eval_end="2024-07-15 03:00:00")
    rows = [(datetime(2024, 7, 13), 4.0), (datetime(2024, 7, 15, 1), 5.0), (datetime(2024, 7, 15, 2), 7.0)]
    found = performance.variance_band(spark.createDataFrame(rows, "ts timestamp_ntz, predicted_demand double"), spark, cfg)
    got = [tuple(r)[1:] for r in found.withColumn("current_var", F.round("current_var", 9)).orderBy("as_of").collect()]
    assert got == [(0, 1, None, None, False), (1, 1, None, None, True), (2, 1, 2.0, None, True)]
