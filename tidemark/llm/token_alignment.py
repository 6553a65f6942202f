"""Which tokens of two tokenizers cover the same bytes, and how often two ids meet over a corpus.

Both tokenizers encode the same text. A dictionary from each token's cumulative end to its index is built for either
side; the ends that both know, found by intersecting the keys, cut the two id lists into groups. Every token of a group
is linked to every token on its other side.

No token of the vocabularies goes on after a word with a blank, so a text is cut before each blank that follows a word,
and each of these units is encoded and aligned alone. Units repeat a lot; a worker keeps a bounded number of them.

The first tokenizer is a byte-level BPE file and is given a blank before the text; the second is a SentencePiece BPE
model, which adds that blank itself. The texts of special tokens are ordinary text. A text that is null or empty, or that
one side doesn't give back byte for byte, has no tokens: no groups, no links, and null in `groups`. Repeated rows are
aligned and counted one by one. Other columns of the documents are not read, so their names can't clash.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.byte_pairs import token_texts
from tidemark.workspace import new_folder

UNIT_END = re.compile(r"(?<=\S) ")
GOES_ON = re.compile(r"\S ")
MOST_UNITS = 160_000
LONGEST_KEPT = 200
SLICE_CHARS = 1 << 21
#: Above so many different id pairs, their counts are joined by a shuffle and not sent to every executor.
MOST_SENT = 3_000_000

LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64())])
ALIGNED = "n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, times: long>>"


def slices(ends_a: list[int], ends_b: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """The groups as index ranges (from, to) of either id list, given the tokens' cumulative ends."""
    at_a = {end: i for i, end in enumerate(ends_a, 1)}
    at_b = {end: i for i, end in enumerate(ends_b, 1)}
    i = k = 0
    for end in sorted(at_a.keys() & at_b.keys()):
        yield i, at_a[end], k, at_b[end]
        i, k = at_a[end], at_b[end]


def linked(a: list[int], b: list[int]) -> list[int]:
    """Every different pair of ids of one group, each followed by its number of links."""
    if len(a) * len(b) <= 16:
        return [n for x in a for y in b for n in (x << 32 | y, 1)]
    right = Counter(b).items()
    return [n for x, i in Counter(a).items() for y, k in right for n in (x << 32 | y, i * k)]


class Aligner:
    """Two vocabularies, and the units of text that this worker has aligned lately."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(byte_path, encoding="utf-8") as f:
            self.a = Tokenizer.from_str(json.dumps(json.load(f) | {"truncation": None, "padding": None}))
        self.a.encode_special_tokens = True
        self.bytes_a = token_texts(byte_path)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        piece = lambda i: bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
        self.bytes_b = {i: piece(i) for i in range(self.b.get_piece_size())}
        self.blank_b = [self.b.piece_to_id("▁")]
        self.in_units = not any(GOES_ON.search(t.decode(errors="replace")) for t in chain(self.bytes_a.values(), self.bytes_b.values()))
        self.known: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    def align(self, units: list[str]) -> Iterator[tuple[str, tuple | None]]:
        """Each unit's numbers of tokens and groups, the groups as text, and (pair, times) as packed integers.

        The units are encoded in one piece; if either side doesn't give it back, halves are tried down to the one unit.
        """
        text = f" {' '.join(units)}"
        a = self.a.encode(text, add_special_tokens=False).ids
        b = self.b.encode(text[1:]) or self.blank_b
        tokens_a, tokens_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if b"".join(tokens_a) != text.encode() or b"".join(tokens_b) != text.encode():
            half = len(units) // 2
            yield from chain(self.align(units[:half]), self.align(units[half:])) if half else [(units[0], None)]
            return
        parts = [*slices([*accumulate(map(len, tokens_a))], [*accumulate(map(len, tokens_b))])]
        at = stop_a = stop_b = end = 0
        lengths = [*accumulate(map(len, tokens_a), initial=0)]
        for unit in units:
            end += len(unit.encode()) + 1
            first, from_a, from_b, groups, links = at, stop_a, stop_b, [], []
            while at < len(parts) and lengths[parts[at][1]] <= end:
                i, stop_a, k, stop_b = parts[at]
                if stop_a - i == 1 == stop_b - k:
                    groups.append(f"{a[i]}|{b[k]}")
                    links += a[i] << 32 | b[k], 1
                else:
                    groups.append(f"{','.join(map(str, a[i:stop_a]))}|{','.join(map(str, b[k:stop_b]))}")
                    links += linked(a[i:stop_a], b[k:stop_b])
                at += 1
            yield unit, (stop_a - from_a, stop_b - from_b, at - first, ";".join(groups), array("q", links).tobytes())

    def text(self, text: str | None) -> tuple[int, int, int, str | None, np.ndarray, np.ndarray]:
        """The whole text's numbers and groups, and its different id pairs with their numbers of links."""
        nothing = np.empty(0, np.int64)
        listed = (UNIT_END.split(text) if self.in_units else [text]) if text else []
        units = Counter(listed)
        found = {u: self.known.get(u) or self.older.get(u) for u in units}
        new = [u for u, known in found.items() if not known]
        # A last unit that ends in a blank would not be cut from the one behind it.
        alone = [[u] for u in new if not u or u[-1].isspace()]
        together = [u for u in new if u and not u[-1].isspace()]
        found.update(chain.from_iterable(map(self.align, [*alone, *(together[i : i + 1000] for i in range(0, len(together), 1000))])))
        if len(self.known) + len(found) > MOST_UNITS:
            self.older, self.known = self.known, {}
        self.known.update(islice(((u, e) for u, e in found.items() if len(u) <= LONGEST_KEPT), MOST_UNITS))
        parts = list(found.values())
        if not parts or None in parts:
            return 0, 0, 0, None, nothing, nothing
        times = np.fromiter(units.values(), np.int64, len(units))
        totals = [int((np.fromiter((p[c] for p in parts), np.int64, len(parts)) * times).sum()) for c in range(3)]
        links = np.frombuffer(b"".join([p[4] for p in parts]), np.int64).reshape(-1, 2)
        number = links[:, 1] * np.repeat(times, [len(p[4]) // 16 for p in parts])
        order = np.argsort(links[:, 0], kind="stable")
        pairs = links[order, 0]
        first = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
        return *totals, ";".join([found[u][3] for u in listed]), pairs[first], np.add.reduceat(number[order], first)


@lru_cache(maxsize=2)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One copy of the vocabularies per worker process."""
    return Aligner(byte_path, piece_path)


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups, links) of every document.

    `groups` lists the ids as a1,a2|b1;a3|b2,b3. `links` has each different pair of linked ids and its number of links.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_path, piece_path)
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            start, size, rows = 0, 0, []
            for at, text in enumerate(texts, 1):
                rows.append(both.text(text.as_py()))
                size += len(text.as_py() or "")
                if size >= SLICE_CHARS or at == len(texts):
                    *numbers, groups, pairs, times = zip(*rows)
                    ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                    pairs, times = np.concatenate(pairs), np.concatenate(times)
                    fields = [pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(times)]
                    links = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, fields=list(LINK)))
                    columns = [ids.slice(start, at - start), *[pa.array(n, pa.int64()) for n in numbers], pa.array(groups, pa.string()), links]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])
                    start, size, rows = at, 0, []

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, {ALIGNED}")


def pair_counts(links: DataFrame) -> DataFrame:
    """(a, b, n_docs, best): how many documents hold each pair, and whether no other pair of that `a` is in more."""
    counts = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_docs"))
    highest = counts.groupBy("a").agg(F.max("n_docs").alias("highest"))
    return counts.join(highest, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best"))


def rate_links(aligned: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """Replace `links` by their number, the number of those to the id's commonest partner, and the sum of their counts.

    The aligned documents and the counts are written to the shared folder once, since both are read twice.
    """
    spark, folder = aligned.sparkSession, new_folder(aligned.sparkSession, "token_alignment")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")
    links = documents.select("row", F.inline("links"))
    pair_counts(links).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    known = F.broadcast(pairs) if pairs.count() <= most_sent else pairs
    rated = links.join(known, ["a", "b"]).groupBy("row")
    sums = rated.agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"),
    )
    rows = documents.drop("links").join(sums, "row", "left").drop("row")
    return rows.fillna(0, ["n_links", "n_best", "count_sum"])
