"""Finding licence notices with a positional index of the rarest licence words.

The templates are short key phrases of licences. `word_weights` counts over all documents how rare each template word
is. Every template is then filed under its rarest word: a document that holds the word proposes a start for the
template, the word's position less its offset. The template's next rarest word must propose the same start, and the words
around a start that both agree on are compared with the whole phrase. Documents without a licence word, nearly all, are
told apart by one look at their words.

Everything is one projection of built-in functions, without a shuffle. Words are runs of digits, letters and characters
beyond ASCII in the lower-cased text. Null texts have no words and no licence; repeated rows get equal results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A phrase that a notice of this licence must hold. `base` marks the names that are reported one by one."""

    label: str
    phrase: str
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.phrase.split()


TEMPLATES = (
    Template("gpl", "gnu general public license", base=True),
    Template("apache", "apache license", base=True),
    Template("cc-by", "cc by", base=True),
    Template("mit", "mit license", base=True),
    Template("agpl", "gnu affero general public license"),
    Template("lgpl", "gnu lesser general public license"),
    Template("mpl", "mozilla public license"),
    Template("bsd", "redistribution and use in source and binary forms"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose"),
    Template("unlicense", "free and unencumbered software released into the public domain"),
    Template("cc-by", "creative commons attribution"),
    Template("cc0", "cc0 1 0 universal"),
)
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def words_of(text: Column) -> Column:
    """The text's words. Lower-casing turns no separator into a word character, nor the reverse."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def word_weights(documents: DataFrame, text: str = "text", templates: tuple[Template, ...] = TEMPLATES) -> dict[str, float]:
    """The inverse document frequency of each template word over all documents."""
    known = sorted({w for t in templates for w in t.words})
    own = documents.select(F.array_intersect(words_of(F.col(text)), F.array(*map(F.lit, known))).alias("own"))
    counts = own.select(F.explode(F.array_append("own", F.lit(""))).alias("word")).groupBy("word").count()
    found = {r["word"]: r["count"] for r in counts.collect()}
    total = found.get("", 0)
    return {w: 1.0 + math.log((1 + total) / (1 + found.get(w, 0))) for w in known}


def _starts(places: Column, word: str, offset: int) -> Column:
    own = F.filter(places, lambda p: p["word"] == word)
    return F.transform(own, lambda p: p["at"] - offset)


def _matches(template: Template, weights: dict[str, float], words: Column, places: Column) -> Column:
    """Where the template's two rarest words agree on a start, with the weight share of its words that stand there."""
    phrase = template.words
    first, second = sorted(range(len(phrase)), key=lambda i: (-weights[phrase[i]], i))[:2]
    total = sum(weights[w] for w in phrase)
    agreed = F.array_intersect(_starts(places, phrase[first], first), _starts(places, phrase[second], second))

    def match(start: Column) -> Column:
        whole = F.slice(words, start + 1, len(phrase)) == F.array(*map(F.lit, phrase))
        there = [F.when(F.get(words, start + i) == w, weights[w]).otherwise(0.0) for i, w in enumerate(phrase)]
        return F.struct(
            F.lit(template.label).alias("label"),
            F.lit(template.base).alias("base"),
            start.cast("long").alias("start"),
            whole.alias("whole"),
            F.when(whole, 1.0).otherwise(F.least(F.lit(1.0), sum(there, F.lit(0.0)) / total)).alias("score"),
        )

    return F.transform(F.filter(agreed, lambda start: start >= 0), match)


def scan_licenses(
    documents: DataFrame, weights: dict[str, float], text: str = "text", into: str = "licenses", templates: tuple[Template, ...] = TEMPLATES
) -> DataFrame:
    """Add a struct: n_words and `matches`, an array of (label, base, start, whole, score); whole ones are verified."""
    rarest = sorted({w for t in templates for w in sorted(t.words, key=lambda w: -weights[w])[:2]})
    found = documents.withColumn(into, F.struct(words_of(F.col(text)).alias("words")))
    words = F.col(f"{into}.words")
    placed = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda p: p["word"].isin(rarest))
    some = F.arrays_overlap(words, F.array(*map(F.lit, rarest)))
    found = found.withColumn(into, F.struct(f"{into}.*", F.when(some, placed).alias("places")))
    places = F.col(f"{into}.places")
    matches = F.concat(*[_matches(t, weights, words, places) for t in templates])
    none = F.slice(F.array(F.struct(F.lit("").alias("label"), F.lit(False).alias("base"), F.lit(0).cast("long").alias("start"), F.lit(False).alias("whole"), F.lit(0.0).alias("score"))), 1, 0)
    return found.withColumn(
        into,
        F.struct(F.size(words).cast("long").alias("n_words"), F.when(F.size(places) > 0, matches).otherwise(none).alias("matches")),
    )
