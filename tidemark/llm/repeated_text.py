"""Removing long passages that an earlier document already has, byte for byte.

A passage counts as repeated when it holds `span` bytes in a row that also start in a document with a smaller id.

1. Rolling hashes parse every text into phrases: among the short strings inside each `span`-byte string, the one with
   the smallest hash is the trigger, and neighbouring strings with the same trigger form one phrase. The parse depends
   on content alone, so equal strings get equal triggers, wherever they stand.
2. Phrases are dealt out by trigger, so all copies of a string meet in one bucket. Each slice of documents sends a phrase
   once, with the smallest document that has it, beside the parse: the list of places where each phrase stands. The
   bucket joins the slices' phrases into one dictionary and leaves the parse packed.
3. The dictionary's suffixes are sorted by their first `span` bytes (by a 64-bit hash of these, since only equality
   matters). Joined with the parse, each run of equal suffixes gives the smallest document that has the string.

Texts are compared as UTF-8 bytes, never across documents. Null texts count as empty. Rows with the same id don't
count as earlier than each other; a row without an id is left whole and is no source for others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.workspace import materialize

SPAN = 50
TRIGGER = 12
#: Texts hashed at once, and texts dealt out together.
CHUNK_BYTES = 1 << 20
SLICE_BYTES = 16 << 20
#: Text that a bucket gets of the corpus; with the overlap of phrases it holds about three and a half times as much.
BUCKET_BYTES = 1 << 20
#: The table of removed spans is broadcast up to this many rows, and joined by a shuffle beyond.
BROADCAST_ROWS = 200_000
FACTOR = 0x9E3779B97F4A7C15


def rolling(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each `width`-byte string, put together from strings of half the width."""
    part = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    part ^= part >> np.uint64(32)
    out, done, size, power = None, 0, 1, FACTOR
    while True:
        if width & size:
            n = len(data) - done - size + 1
            out = part.copy() if out is None else out[:n] * np.uint64(power) + part[done : done + n]
            done += size
        if done == width:
            return out
        part = part[:-size] * np.uint64(power) + part[size:]
        power, size = power * power % 2**64, size * 2


def rolling_in_chunks(data: np.ndarray, width: int) -> np.ndarray:
    """The same hashes with little memory besides the result."""
    chunks = range(0, len(data) - width + 1, CHUNK_BYTES)
    return np.concatenate([rolling(data[a : a + CHUNK_BYTES + width - 1], width) for a in chunks])


def mixed(hashes: np.ndarray) -> np.ndarray:
    out = hashes ^ (hashes >> np.uint64(31))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    out, size = values, 1
    while 2 * size <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    rest = width - size
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def phrases(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, number of strings, trigger) of each phrase in the joined texts that stop at `ends`."""
    trigger = least_in_window(mixed(rolling(data, TRIGGER)), SPAN - TRIGGER + 1)
    first = np.zeros(len(trigger), bool)
    first[0] = True
    np.not_equal(trigger[1:], trigger[:-1], out=first[1:])
    inside = np.ones(len(trigger) + 1, bool)
    for end in ends.tolist():
        inside[max(0, end - SPAN + 1) : end] = False
        if end < len(first):
            first[end] = True
    inside[len(trigger)] = False
    after = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    start = np.flatnonzero(first & inside[:-1])
    stop = np.append(start[1:], len(trigger))
    stop = np.minimum(stop, after[np.searchsorted(after, start, "right")]) if len(start) else stop[:0]
    return start, stop - start, trigger[start]


def _phrases_in_chunks(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The phrases of many texts, worked off in groups of whole texts."""
    last = np.append(np.flatnonzero(np.diff(ends // CHUNK_BYTES)), len(ends) - 1)
    found, at, doc = [], 0, 0
    for i in np.unique(last).tolist():
        start, count, trigger = phrases(data[at : ends[i]], ends[doc : i + 1] - at)
        found.append((start + at, count, trigger))
        at, doc = int(ends[i]), i + 1
    return tuple(np.concatenate(x) for x in zip(*found))


def _planes(values: np.ndarray) -> bytes:
    """The numbers' bytes by place value, which compresses well."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _pack(raw: bytes, start: np.ndarray, count: np.ndarray, docs: np.ndarray, marks: np.ndarray, at: np.ndarray) -> bytes:
    """The different phrases with the smallest document of each, and for every place which phrase stands there."""
    seen: dict[bytes, int] = {}
    entry = np.array([seen.setdefault(raw[a:b], len(seen)) for a, b in zip(start.tolist(), (start + count + SPAN - 1).tolist())], np.int64)
    least = np.full(len(seen), np.iinfo(np.int64).max)
    np.minimum.at(least, entry, docs)
    size = np.fromiter(map(len, seen), np.int64, len(seen))
    head = np.array([len(seen), len(start)], "<i8").tobytes()
    return zstandard.compress(b"".join((head, *map(_planes, (size, least, entry, docs, marks, at)), *seen)), 3)


def _unpack(blob: bytes) -> tuple[list[np.ndarray], list[np.ndarray], bytes]:
    """(size, smallest document) of the phrases, (phrase, document, mark, position) of the places, and the phrases' text."""
    raw = zstandard.decompress(blob)
    n, places = np.frombuffer(raw, "<i8", 2).tolist()
    read = lambda k, rows, at: [np.ascontiguousarray(x.T).view("<i8")[:, 0] for x in np.frombuffer(raw, np.uint8, 8 * k * rows, at).reshape(k, 8, rows)]
    return read(2, n, 16), read(4, places, 16 + 16 * n), raw[16 + 16 * n + 32 * places :]


def _parse(buckets: int):
    """Deal out the phrases of each slice of documents as one packed value per bucket."""

    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, rows = 0, []
            for row in zip(batch["id"].tolist(), batch["mark"].tolist(), batch["text"]):
                data = row[2].encode()
                if len(data) >= SPAN:
                    rows.append((row[0], row[1], data))
                    held += len(data)
                if held >= SLICE_BYTES:
                    yield rows
                    held, rows = 0, []
            if rows:
                yield rows

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in slices(batches):
            raw, ends = b"".join(r[2] for r in rows), np.cumsum([len(r[2]) for r in rows])
            start, count, trigger = _phrases_in_chunks(np.frombuffer(raw, np.uint8), ends)
            doc = np.searchsorted(ends, start, "right")
            bucket = (mixed(trigger) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            ids, marks = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64)
            at = start - (ends - [len(r[2]) for r in rows])[doc]
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            parts = [(b, order[edges[b] : edges[b + 1]]) for b in np.flatnonzero(np.diff(edges)).tolist()]
            for k in range(0, len(parts), 64):
                some = parts[k : k + 64]
                packed = [_pack(raw, start[o], count[o], ids[doc[o]], marks[doc[o]], at[o]) for _, o in some]
                yield pd.DataFrame({"bucket": [b for b, _ in some], "packed": packed})

    return of


def repeated_strings(blobs: list[bytes]) -> Iterator[pd.DataFrame]:
    """Spans of one bucket's phrases that an earlier document has: (id, mark, start, stop).

    Only the different phrases are held together; their places are unpacked for one slice of documents at a time.
    """
    # The dictionary: each phrase once. `numbers` has the place in it of each slice's phrases.
    seen: dict[bytes, int] = {}
    numbers, earliest = [], np.empty(0, np.int64)
    for blob in blobs:
        (size, least), _, text = _unpack(blob)
        stop = np.cumsum(size)
        own = np.array([seen.setdefault(text[a:b], len(seen)) for a, b in zip((stop - size).tolist(), stop.tolist())], np.int64)
        earliest = np.append(earliest, np.full(len(seen) - len(earliest), np.iinfo(np.int64).max))
        earliest[own] = np.minimum(earliest[own], least)
        numbers.append(own)
    length = np.fromiter(map(len, seen), np.int64, len(seen))
    dictionary = np.frombuffer(b"".join(seen), np.uint8)
    del seen
    strings = length - SPAN + 1
    owner = np.repeat(np.arange(len(length), dtype=np.int32), strings)
    place = np.arange(len(owner)) + np.repeat(np.cumsum(length) - length - (np.cumsum(strings) - strings), strings)
    suffix = rolling_in_chunks(dictionary, SPAN)[place]
    order = np.argsort(suffix)
    ranked = suffix[order]
    head = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    least = np.minimum.reduceat(earliest[owner[order]], head)
    first_doc = np.empty(len(owner), np.int64)
    first_doc[order] = np.repeat(least, np.diff(np.append(head, len(order))))
    del dictionary, owner, place, suffix, order, ranked, head, least
    base = np.cumsum(strings) - strings
    lowest = np.minimum.reduceat(first_doc, base)
    held, n_strings = [], 0
    for blob, own in zip(blobs, numbers):
        _, (entry, docs, marks, at), _ = _unpack(blob)
        entry = own[entry]
        rows = np.flatnonzero(docs > lowest[entry])
        # Places are worked off in groups of about CHUNK_BYTES strings.
        group = np.cumsum(strings[entry[rows]]) // CHUNK_BYTES
        for some in np.split(rows, np.flatnonzero(np.diff(group)) + 1):
            held.append((entry[some], docs[some], marks[some], at[some]))
            n_strings += int(strings[entry[some]].sum())
            if n_strings >= CHUNK_BYTES:
                yield _covered(*map(np.concatenate, zip(*held)), strings, base, first_doc)
                held, n_strings = [], 0
    if n_strings:
        yield _covered(*map(np.concatenate, zip(*held)), strings, base, first_doc)


def _covered(entry, docs, marks, at, strings, base, first_doc) -> pd.DataFrame:
    """Each place of a phrase is covered where its strings have an earlier document than its own."""
    n = strings[entry]
    which = np.repeat(np.arange(len(entry)), n)
    inner = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
    hit = first_doc[base[entry[which]] + inner] < docs[which]
    which, inner = which[hit], inner[hit]
    new = np.append(True, (which[1:] != which[:-1]) | (inner[1:] != inner[:-1] + 1)) if len(which) else np.empty(0, bool)
    opens = np.flatnonzero(new)
    closes = np.append(opens[1:], len(which)) - 1 if len(which) else opens
    row = which[opens]
    return pd.DataFrame({"id": docs[row], "mark": marks[row], "start": at[row] + inner[opens], "stop": at[row] + inner[closes] + SPAN})


def joined(spans: np.ndarray) -> np.ndarray:
    """Sorted (start, stop) spans with those that overlap or touch made one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    stop = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > stop[:-1])
    return np.column_stack((spans[new, 0], stop[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]))


def repeated_spans(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, mark, spans): packed byte spans to remove, for each document that repeats an earlier one.

    `mark` tells rows with the same id and other texts apart.
    """
    rows = documents.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), _mark(text).alias("mark"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // BUCKET_BYTES) + 1
    packed = rows.mapInPandas(_parse(buckets), "bucket long, packed binary")

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from repeated_strings([blob for part in parts for blob in part["packed"]])

    found = packed.groupBy("bucket").applyInPandas(search, "id long, mark long, start long, stop long")

    def merge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for starts, stops in batches:
            yield pd.Series([joined(np.column_stack(x)).astype("<i8").tobytes() for x in zip(starts, stops)], dtype=object)

    lists = found.groupBy("id", "mark").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    return lists.select("id", "mark", F.pandas_udf(merge, "binary")("starts", "stops").alias("spans"))


def _mark(text: str):
    return F.pmod(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), F.lit(1 << 16)).cast("long")


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text: str = "text", into: str = "kept") -> DataFrame:
    """Add a struct: n_bytes, n_removed, n_spans and `rest`, the bytes that are left of each text."""
    spans = materialize(repeated_spans(documents, id_column, text))
    if spans.count() <= BROADCAST_ROWS:
        spans = F.broadcast(spans)

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, rest binary")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        out = []
        for body, packed in zip(texts, removed):
            data = (body or "").encode()
            gaps = np.frombuffer(packed or b"", "<i8").reshape(-1, 2).tolist()
            edges = [0, *(x for gap in gaps for x in gap), len(data)]
            rest = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((len(data), len(data) - len(rest), len(gaps), rest))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "rest"])

    here = documents.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("id"), _mark(text).alias("mark"))
    return here.join(spans, ["id", "mark"], "left").select("row.*", cut(F.col(f"row.{text}"), F.col("spans")).alias(into))
