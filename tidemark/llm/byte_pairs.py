"""Byte-level BPE encoding and decoding with splits at forced boundaries.

A pair of neighbouring bytes that occurs inside no token of the vocabulary can never end up in one token, so the text
may be cut between them for certain. `encode` cuts every text there, besides the cuts that the vocabulary's own split
pattern asks for, encodes the fragments one by one and joins the results. Fragments repeat a lot, so each worker keeps
the ids of those it has met; what it keeps is bounded.

Ids travel as packed little-endian 32-bit integers in a binary column. A null text counts as an empty one and gives no
ids. The text of a special token becomes that token's id.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A blank between two other characters always starts a new piece, so long texts can be worked off in blocks.
BLOCK_END = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")
BLOCK_CHARS = 1 << 20
MOST_KEPT = 250_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class BytePairs:
    """The vocabulary of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        letters, vocab = _byte_letters(), file["model"]["vocab"]
        as_bytes = lambda token: bytes(letters[c] for c in token)
        merges = (m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"])
        order = dict.fromkeys(chain(letters, ("".join(m) for m in merges)))
        self.ids = np.array([vocab[t] for t in order], "<u4")
        ranks = {as_bytes(t): rank for rank, t in enumerate(order)}
        self.merger = tiktoken.Encoding("fragments", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.special = {t["content"]: int(t["id"]) for t in file["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.inside = np.zeros((256, 256), bool)
        for token in ranks:
            pairs = np.frombuffer(token, np.uint8)
            self.inside[pairs[:-1], pairs[1:]] = True
        self.known: dict[str, bytes] = {}

    def fragments(self, pieces: list[str]) -> Iterator[list[str]]:
        """Each piece cut at its forced boundaries that don't split a character."""
        joined = "".join(pieces).encode()
        data = np.frombuffer(joined, np.uint8)
        cut = np.flatnonzero(~self.inside[data[:-1], data[1:]] & (data[1:] & 0xC0 != 0x80)) + 1
        end = np.cumsum([len(p.encode()) for p in pieces])
        low, high = np.searchsorted(cut, end - [len(p.encode()) for p in pieces], "right"), np.searchsorted(cut, end)
        for piece, stop, i, k in zip(pieces, end.tolist(), low.tolist(), high.tolist()):
            if i == k:
                yield [piece]
            else:
                edges = [stop - len(piece.encode()), *cut[i:k].tolist(), stop]
                yield [joined[a:b].decode() for a, b in zip(edges, edges[1:])]

    def learn(self, pieces: set[str]) -> None:
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > MOST_KEPT:
            self.known, new = {}, list(pieces)
        if new:
            merge = self.merger.encode_ordinary
            found = [list(chain.from_iterable(map(merge, parts))) for parts in self.fragments(new)]
            packed = self.ids[np.fromiter(chain.from_iterable(found), np.int64)].tobytes()
            ends = np.cumsum([4 * len(x) for x in found]).tolist()
            self.known.update(zip(new, (packed[a:b] for a, b in zip([0, *ends], ends))))

    def encode(self, text: str) -> bytes:
        out = []
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            at = 0
            while at < len(part):
                end = BLOCK_END.search(part, at + BLOCK_CHARS) if len(part) - at > BLOCK_CHARS else None
                pieces = SPLIT.findall(part, at, end.start() if end else len(part))
                self.learn(set(pieces))
                out.append(b"".join(map(self.known.__getitem__, pieces)))
                at = end.start() if end else len(part)
        return b"".join(out)


@lru_cache(maxsize=4)
def vocabulary(path: str) -> BytePairs:
    """One copy of a vocabulary per worker process."""
    return BytePairs(path)


@lru_cache(maxsize=4)
def token_texts(path: str) -> dict[int, bytes]:
    """The bytes of each id; all that decoding needs."""
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    letters = _byte_letters()
    plain = {i: bytes(letters[c] for c in t) for t, i in file["model"]["vocab"].items()}
    return plain | {t["id"]: t["content"].encode() for t in file["added_tokens"]}


def decode_ids(ids: bytes, texts: dict[int, bytes]) -> str:
    return b"".join(map(texts.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _each(values: Iterable[pd.Series], work) -> Iterator[pd.Series]:
    for batch in values:
        yield pd.Series([work(v) for v in batch], dtype=object)


def encode(text: Column, vocabulary_path: str) -> Column:
    """The ids of a text column, packed into a binary value."""

    @F.pandas_udf("binary")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from _each(batches, lambda t: vocabulary(vocabulary_path).encode(t or ""))

    return of(text)


def decode(ids: Column, vocabulary_path: str) -> Column:
    """The text that packed ids stand for; null counts as no ids."""

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from _each(batches, lambda i: decode_ids(i or b"", token_texts(vocabulary_path)))

    return of(ids)


def round_trip(text: Column, vocabulary_path: str) -> Column:
    """A struct of the packed ids and the text decoded from them, with one worker for both."""

    @F.pandas_udf("ids binary, text string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs, texts = vocabulary(vocabulary_path), token_texts(vocabulary_path)
        for batch in batches:
            ids = [pairs.encode(t or "") for t in batch]
            yield pd.DataFrame({"ids": ids, "text": [decode_ids(i, texts) for i in ids]})

    return of(text)
