"""Quality measures and licence notices against plain counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.llm import license_scan, quality_rules

from brute import ALPHANUMERIC, ODD, lower, quality_counts

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(df):
    rows = quality_rules.measure_text(df).select("text", *[f"measures.{c}" for c in COUNTS]).collect()
    return [(r["text"], tuple(r[c] for c in COUNTS)) for r in rows]


def test_measures_equal_plain_counts(documents, frame):
    tricky = [(1, "a b c a b c a"), (2, "a b c d\na b c d\n\n \n"), (3, "x x x x"), (4, "ab c d a bc d"), (5, "#a *b\x0b<c>")]
    for df in (documents, frame(ODD), frame(tricky), frame([])):
        for text, counts in measured(df):
            assert counts == quality_counts(text), text and text[:80]


def test_repeated_windows_compare_whole_hashes(spark):
    count = lambda *hashes: spark.range(1).select(quality_rules._repeated_words(F.array(*[F.lit(h).cast("long") for h in hashes]))).first()[0]
    assert count(1, 2, 1 + (1 << 62), 3) == 0
    assert count(1, 2, 1 + (1 << 62), 3, 1) == 6
    assert count(7, 7, 7) == 5


def test_rules_bound_both_sides_and_leave_open_ends(frame):
    df = quality_rules.measure_text(frame([(1, "one two three"), (2, "one"), (3, None)]))
    rules = (quality_rules.Rule("n_words", at_least=1, at_most=2),)
    assert {r["doc_id"] for r in df.where(quality_rules.passes(rules)).collect()} == {2}
    assert df.where(quality_rules.passes(())).count() == 3


def places(text):
    words = ALPHANUMERIC.findall(lower(text))
    base = [t for t in license_scan.TEMPLATES if t.base]
    return len(words), sorted((i, t.label) for t in base for i in range(len(words)) if words[i : i + len(t.words)] == t.words)


def test_license_places_equal_a_plain_search(documents, frame):
    tricky = [
        (1, "MIT License, then the mit-license; Apache\nLicense. CC BY CC BY-NC"),
        (2, "license mit gnu general public licence GNU General Public License"),
        (3, "Permission is hereby granted, free of charge, to any person obtaining a copy"),
        (4, "Redistribution and use in source forms"),
    ]
    for df in (documents, frame(tricky), frame(ODD)):
        weights = license_scan.word_weights(df)
        for row in license_scan.scan_licenses(df, weights).collect():
            found = row["licenses"]
            base = sorted((m["start"], m["label"]) for m in found["matches"] if m["whole"] and m["base"])
            assert (found["n_words"], base) == places(row["text"])


def test_other_licenses_are_labelled_and_near_misses_only_scored(frame):
    df = frame(
        [(1, "Permission is hereby granted, free of charge, to any person obtaining a copy"), (2, "Redistribution and use in source and binary shapes")]
    )
    rows = license_scan.scan_licenses(df, license_scan.word_weights(df)).select("doc_id", F.explode("licenses.matches").alias("m")).collect()
    found = {(r["doc_id"], r["m"]["label"], r["m"]["whole"]) for r in rows}
    assert (1, "mit", True) in found
    assert not any(whole for doc, _, whole in found if doc == 2)
    assert all(0 < r["m"]["score"] <= 1 for r in rows)


def test_licenses_of_an_empty_table(frame):
    df = frame([])
    assert license_scan.scan_licenses(df, license_scan.word_weights(df)).count() == 0
