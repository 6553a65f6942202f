"""Rule-based quality filter: one table of thresholds, compiled into one Spark projection.

Each rule names a measure of the text and the range a good text stays in. `measure_text` computes every measure with
built-in functions, and `passes` turns the rule table into a single boolean expression, so a filter runs inside one
scan without a shuffle, whatever the number of rules.

A text without words (null, empty or only white space) has zero for every count and ratio, and fails. Repeated rows are
judged alike and each keeps its own result. Other columns pass through, so result names must not clash with them:
`measure_text` returns one struct column under a name the caller picks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: the blank and the control characters tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on was be with as by at from this are or an which not have "
    "der die das und in zu den von ist mit im für auf nicht ein eine als auch es sich "
    "le la les de des et en un une du est que pour dans qui sur au par ce pas plus avec ne se "
    "el los las y del una por con para no su al lo como más pero sus"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes when the measure lies between both bounds; a missing bound is open."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None


#: Every text must pass these two, whatever else a caller asks for.
BASE_RULES = (
    Rule("n_words", at_least=50),
    Rule("repeat_ratio", at_most=0.5),
)

#: The production table: length, symbol, stop-word and line ratios.
QUALITY_RULES = (
    Rule("mean_word_chars", at_least=2.0, at_most=15.0),
    Rule("symbol_ratio", at_most=0.05),
    Rule("stop_word_ratio", at_least=0.02),
    Rule("dup_line_ratio", at_most=0.5),
)


def _each_window(words: Column) -> Column:
    """A hash for each window of three consecutive words."""
    n = F.size(words)
    tail = lambda k: F.slice(words, k + 1, F.greatest(n - 2, F.lit(0)))
    return F.transform(F.arrays_zip(tail(0), tail(1), tail(2)), lambda window: F.xxhash64(window))


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in windows that occur at least twice, given the hash of each window.

    A sort by hash and position brings equal windows together. Every start of a repeated window then adds the words that
    the start before it has not covered: three at most.
    """
    keys = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    pairs = lambda keys: F.zip_with(
        F.slice(keys, 1, F.size(keys) - 1),
        F.slice(keys, 2, F.size(keys) - 1),
        lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])),
    )
    starts = lambda keys: F.sort_array(F.array_distinct(F.flatten(F.filter(pairs(keys), lambda x: x.isNotNull()))))
    gained = lambda p: F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    total = lambda p: F.aggregate(gained(p), F.lit(0).cast("long"), lambda a, x: a + x)
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
        _let(keys, lambda keys: _let(starts(keys), total))
    )


def _let(value: Column, then) -> Column:
    """`then` of a value that is computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def measure_text(documents: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """Add a struct column with the counts and ratios that rules may name."""
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    part = lambda name: F.col(f"{into}.{name}")
    stop = [x for w in STOP_WORDS for x in dict.fromkeys((w, w.capitalize(), w.upper()))]
    step = documents.withColumn(into, F.struct(words.alias("words"), lines.alias("lines")))
    step = step.withColumn(into, F.struct(f"{into}.*", _each_window(part("words")).alias("windows")))
    step = step.withColumn(
        into,
        F.struct(
            F.size(part("words")).cast("long").alias("n_words"),
            F.length(F.array_join(part("words"), "")).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
            F.size(part("lines")).cast("long").alias("n_lines"),
            (F.size(part("lines")) - F.size(F.array_distinct(part("lines")))).cast("long").alias("n_dup_lines"),
            _repeated_words(part("windows")).alias("n_repeat_words"),
            F.size(F.filter(part("words"), lambda w: w.isin(stop))).cast("long").alias("n_stop_words"),
        ),
    )
    share = lambda a, b: F.when(part(b) > 0, part(a) / part(b)).otherwise(0.0)
    return step.withColumn(
        into,
        F.struct(
            f"{into}.*",
            share("word_chars", "n_words").alias("mean_word_chars"),
            share("n_symbols", "word_chars").alias("symbol_ratio"),
            share("n_stop_words", "n_words").alias("stop_word_ratio"),
            share("n_dup_lines", "n_lines").alias("dup_line_ratio"),
            share("n_repeat_words", "n_words").alias("repeat_ratio"),
        ),
    )


def passes(rules: tuple[Rule, ...], measures: str = "measures") -> Column:
    """The rule table as one boolean expression over the measures."""
    verdict = F.lit(True)
    for rule in rules:
        value = F.col(f"{measures}.{rule.measure}")
        if rule.at_least is not None:
            verdict &= value >= rule.at_least
        if rule.at_most is not None:
            verdict &= value <= rule.at_most
    return verdict
