"""Finding benchmark passages in training documents with a positional inverted index.

Each task indexes the documents it reads, a shard at a time: for every word that the benchmark uses, the sorted list of
places where the shard has it. A benchmark phrase is then looked up from its rarest word: that word's places, shifted
back by its offset in the phrase, are the candidate starts, and each further word, next rarest first, keeps the starts
that its own shifted list holds too. What is left after the last word are exact matches.

Proximity matches use an item's rarest words, those that the fewest benchmark items have: five, or all if it has fewer.
Four fifths of them, rounded up, must stand near each other in a document. Near is at most 30 words away, and for short
items at most twice their length. Items of one repeated word only match exactly. Which words are rare is a matter of the
benchmark alone, so a document's matches never depend on the documents around it.

No text and no posting is shuffled. The benchmark goes to all tasks in blocks of bounded size; each further block is
one more pass over the documents. Words are runs of digits, letters a-z and characters beyond ASCII, after A-Z became
a-z. Null texts have no words and match nothing, items without words match nothing, repeated rows are treated alike.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WINDOW_WORDS = 13
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 8 << 20
NEAR_TERMS, NEAR_SHARE, NEAR_WORDS = 5, 0.8, 30


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


@dataclass
class Phrases:
    """Windows of benchmark items over a numbered vocabulary. Number 0 is any other word."""

    terms: dict[bytes, int]
    by_length: dict[int, np.ndarray]
    owners: dict[int, list[list[int]]]
    items: list
    rare_terms: list[np.ndarray]
    reach: list[int]

    @classmethod
    def of(cls, items: list[tuple[object, list[bytes], list[bytes]]], window: int) -> Phrases:
        terms: dict[bytes, int] = {}
        found: dict[int, dict[tuple[int, ...], list[int]]] = {}
        for k, (_, ws, _) in enumerate(items):
            ids = [terms.setdefault(w, len(terms) + 1) for w in ws]
            n = min(window, len(ids))
            for i in range(len(ids) - n + 1 if n else 0):
                owners = found.setdefault(n, {}).setdefault(tuple(ids[i : i + n]), [])
                if not owners or owners[-1] != k:
                    owners.append(k)
        return cls(
            terms,
            {n: np.array(list(x), np.int64) for n, x in found.items()},
            {n: list(x.values()) for n, x in found.items()},
            [i for i, _, _ in items],
            [np.array([terms[w] for w in rare], np.int64) for _, _, rare in items],
            [min(NEAR_WORDS, 2 * len(ws)) for _, ws, _ in items],
        )


class Shard:
    """The positional index of a few documents, kept only for the words of the benchmark."""

    def __init__(self, texts: list[list[bytes]], phrases: Phrases):
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(self.lengths + 1)
        get = phrases.terms.get
        numbers = (get(w, 0) for t in texts for w in (*t, b""))
        self.term_at = np.fromiter(numbers, np.int32, int(self.ends[-1]) if len(texts) else 0)
        known = np.flatnonzero(self.term_at)
        self.places = known[np.argsort(self.term_at[known], kind="stable")]
        self.count = np.bincount(self.term_at[known], minlength=len(phrases.terms) + 2)
        self.first = np.cumsum(self.count) - self.count
        self.entries = self._entry(self.term_at[self.places], self.places)
        self.phrases = phrases

    @staticmethod
    def _entry(term: np.ndarray, place: np.ndarray) -> np.ndarray:
        """A posting as one number; in this order the lists of all terms follow each other."""
        return (term.astype(np.int64) << 32) | place

    def listed(self, term: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Whether each term's list holds the place."""
        wanted = self._entry(term, place)
        return self.entries[np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)] == wanted

    def postings(self, term: int) -> np.ndarray:
        return self.places[self.first[term] : self.first[term] + self.count[term]]

    def exact(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, start) of every place where a phrase of n words stands."""
        phrases = self.phrases.by_length[n]
        order = np.argsort(self.count[phrases], axis=1, kind="stable")
        rarest = np.take_along_axis(phrases, order[:, :1], 1)[:, 0]
        copies = self.count[rarest]
        which = np.repeat(np.arange(len(phrases)), copies)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(copies) - copies, copies)
        start = self.places[self.first[rarest][which] + nth] - order[which, 0]
        inside = (start >= 0) & (start + n <= len(self.term_at))
        which, start = which[inside], start[inside]
        for k in range(1, n):
            if len(which):
                offset = order[which, k]
                kept = self.listed(phrases[which, offset], start + offset)
                which, start = which[kept], start[kept]
        return which, start

    def near(self, terms: np.ndarray, reach: int) -> np.ndarray:
        """Documents where the asked share of an item's rare terms stands close to one of them."""
        least = ceil(NEAR_SHARE * len(terms))
        if len(terms) < 2 or np.count_nonzero(self.count[terms]) < least:
            return np.empty(0, np.int64)
        terms = terms[np.argsort(self.count[terms], kind="stable")]
        found = []
        for anchor in terms[: len(terms) - least + 1]:
            at = self.postings(anchor)
            doc = np.searchsorted(self.ends, at, "right")
            low = np.maximum(at - reach, self.ends[doc] - self.lengths[doc] - 1)
            high = np.minimum(at + reach, self.ends[doc] - 1)
            close = np.zeros(len(at), np.int64)
            for term in terms:
                own = self.postings(term)
                close += np.searchsorted(own, low) < np.searchsorted(own, high, "right")
            found.append(doc[close >= least])
        return np.unique(np.concatenate(found))


def search(texts: list[str | None], phrases: Phrases) -> pd.DataFrame:
    """One row per text: its words, the spans of words that matches cover, the items matched and those only near."""
    split = [words(t) for t in texts]
    shard = Shard(split, phrases)
    spans, items, near = ([set() for _ in texts] for _ in range(3))
    for n in phrases.by_length:
        which, start = shard.exact(n)
        doc = np.searchsorted(shard.ends, start, "right")
        inner = start - (shard.ends[doc] - shard.lengths[doc] - 1)
        for w, d, i in zip(which.tolist(), doc.tolist(), inner.tolist()):
            spans[d].add((i, i + n))
            items[d].update(phrases.owners[n][w])
    for k, (terms, reach) in enumerate(zip(phrases.rare_terms, phrases.reach)):
        for d in shard.near(terms, reach).tolist():
            if k not in items[d]:
                near[d].add(k)
    named = lambda found: [[phrases.items[k] for k in sorted(x)] for x in found]
    return pd.DataFrame(
        {"n_words": shard.lengths, "spans": [merged(s) for s in spans], "items": named(items), "near_items": named(near)}
    )


def merged(spans: set[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping and touching spans joined."""
    out: list[dict[str, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]["start_word"] + out[-1]["length"]:
            out[-1]["length"] = max(out[-1]["length"], b - out[-1]["start_word"])
        else:
            out.append({"start_word": a, "length": b - a})
    return out


def _shards(texts: pd.Series) -> Iterator[list[str | None]]:
    shard, held = [], 0
    for text in texts:
        shard.append(text)
        held += len(text or "")
        if held >= SHARD_BYTES:
            yield shard
            shard, held = [], 0
    if shard:
        yield shard


def _with_rare_words(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """(i, t, rare): different items with those of their words that the fewest items have, ties by the word."""
    each = items.select(F.struct(F.col(item_id).alias("i"), F.col(text).alias("t")).alias("item")).distinct()
    lower = F.translate("item.t", string.ascii_uppercase, string.ascii_lowercase)
    found = F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    words = each.select("item", F.explode_outer(F.array_distinct(found)).alias("word"))
    count = words.groupBy("word").agg(F.count("*").alias("n"))
    ranked = F.sort_array(F.collect_list(F.when(F.col("word").isNotNull(), F.struct("n", "word"))))
    return words.join(count, "word", "left").groupBy("item").agg(F.slice(ranked, 1, NEAR_TERMS)["word"].alias("rare")).select("item.*", "rare")


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[object, list[bytes], list[bytes]]]]:
    """The benchmark in blocks that fit every task, fetched one partition at a time."""
    block, held = [], 0
    for row in _with_rare_words(items, item_id, text).toLocalIterator():
        block.append((row["i"], words(row["t"]), [w.encode() for w in row["rare"]]))
        held += len(row["t"] or "")
        if held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
    yield block


def benchmark_matches(text: Column, items: DataFrame, item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> Column:
    """An array with one result of `search` per benchmark block, for the text column of any table."""
    kind = dict(items.dtypes)[item_id]
    schema = f"n_words long, spans array<struct<start_word: long, length: long>>, items array<{kind}>, near_items array<{kind}>"

    def matcher(phrases: Phrases) -> Column:
        @F.pandas_udf(schema)
        def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                parts = [search(shard, phrases) for shard in _shards(batch)]
                yield pd.concat(parts, ignore_index=True) if parts else search([], phrases)

        return of(text)

    return F.array(*[matcher(Phrases.of(block, window)) for block in _blocks(items, item_id, item_text)])


def mark_contaminated(documents: DataFrame, items: DataFrame, text: str = "text", into: str = "found", window: int = WINDOW_WORDS) -> DataFrame:
    """Add a struct: n_words, n_hit (words inside any match), items, near_items, contaminated (a twentieth or more is hit)."""
    blocks = F.col(into)
    every = lambda name: F.flatten(F.transform(blocks, lambda b: b[name]))
    covered = F.aggregate(
        F.array_sort(every("spans")),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["start_word"] + s["length"]).alias("end"),
            (a["hit"] + F.greatest(F.lit(0), s["start_word"] + s["length"] - F.greatest(a["end"], s["start_word"]))).alias("hit"),
        ),
    )
    found = documents.withColumn(into, benchmark_matches(F.col(text), items, window=window))
    found = found.withColumn(
        into,
        F.struct(
            F.get(blocks, F.lit(0))["n_words"].alias("n_words"),
            covered["hit"].alias("n_hit"),
            F.array_distinct(every("items")).alias("items"),
            F.array_except(every("near_items"), every("items")).alias("near_items"),
        ),
    )
    hit, n = F.col(f"{into}.n_hit"), F.col(f"{into}.n_words")
    return found.withColumn(into, F.struct(f"{into}.*", ((hit > 0) & (20 * hit >= n)).alias("contaminated")))
