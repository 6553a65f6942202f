"""What one application stores, the next one uses, until its input changes."""

from __future__ import annotations
from tidemark.sources import state
from tidemark.workspace import new_folder


def _numbers(df):
    return sorted(r[0] for r in df.collect())


def test_entries_are_reused_until_their_files_change(spark):
    folder, built = new_folder(spark, "test-state"), []

    def build(n):
        return lambda: built.append(n) or spark.range(n)

    kept = lambda n, grow=False: _numbers(state.kept(spark, folder, "numbers", "v1", ("t",), build(n), grow))
    spark.range(3).coalesce(1).write.parquet(f"{folder}/t.parquet")
    assert kept(2) == [0, 1] == kept(5)
    spark.range(3).coalesce(1).write.mode("append").parquet(f"{folder}/t.parquet")
    assert kept(7, grow=True) == [0, 1]
    assert kept(3) == [0, 1, 2] and built == [2, 3]
    spark.range(4).coalesce(1).write.mode("overwrite").parquet(f"{folder}/t.parquet")
    assert kept(4, grow=True) == [0, 1, 2, 3] and built == [2, 3, 4]
    assert state.current(spark, folder, "numbers") is None
    for version in ("1", "2"):
        state.point(spark, folder, "numbers", version)
    assert state.current(spark, folder, "numbers") == "2"
