"""Web pages in WARC archives, found again by a two-level capture index.

`write` stores each page as one compressed WARC record. Pages with equal payloads are stored once: the one with the
largest id is the response, the others are revisits that refer to it and keep only the headers.

The capture index is sorted by URL with the host reversed, so that pages of a domain lie together, and then by page id.
Each task writes its range of keys as one file of compressed blocks, followed by a sparse directory with the first key of
each block. `read` deals the wanted captures out in the same order; a binary search over the files' first keys, one over
a file's directory and one inside a block lead to a record, and only that directory, block and record are read.

Archives and index files go to a folder that the whole cluster shares, under names that no other attempt uses; what a
lost or repeated task wrote is never referred to. Null pages have an empty payload. Rows with the same page id and payload
are all responses or all revisits alike.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.workspace import materialize

ARCHIVE_BYTES = 1 << 30
BLOCK_LINES = 500
OPEN_FILES = 32
CAPTURE = "key string, archive string, start long, length long"


def sort_key(url: Column, page_id: Column) -> Column:
    """Reversed host, path and page id: https://www.example.com/a of page 7 gives `com,example,www)/a 0…07`."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(rest, r"^[^/?#]*", 0), r":\d*$", ""))
    path = F.regexp_replace(F.regexp_replace(rest, r"^[^/?#]*", ""), r"[\s]+", "%20")
    number = F.coalesce(F.lpad(page_id.cast("string"), 20, "0"), F.lit("-"))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path, F.lit(" "), number)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record of an archive. A revisit keeps the HTTP headers, with the length of the payload it leaves out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(body)),
    }
    lines = [f"{k}: {v}" for k, v in head.items() if v is not None]
    return gzip.compress("\r\n".join(["WARC/1.1", *lines, "\r\n"]).encode() + body + b"\r\n\r\n", 3, mtime=0)


def parse(data: bytes) -> dict:
    """What a record says of its page, with the payload of a response checked against its digest."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(re.search(rb"Content-Length: (\d+)", http)[1])
    if fields["WARC-Type"] == "response" and (len(payload), _digest(payload)) != (size, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    return {
        "page_id": number("WARC-Record-ID"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
    }


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


@dataclass(frozen=True)
class Archive:
    """An archive's shared folder and its index files, each with the first key it holds."""

    folder: str
    index: list[tuple[str, str]]


def write(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> Archive:
    """Store pages (page_id, url, html) and build the capture index."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("sha"))
    shared = keyed.groupBy("sha").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    other = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    rows = keyed.join(shared, "sha", "left").select(sort_key(F.col("url"), F.col("page_id")).alias("key"), "page_id", "url", "html", other.alias("refers_to"))

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        name, out, at = "", None, 0
        for batch in batches:
            found = []
            numbers = (batch[c].astype("Int64") for c in ("page_id", "refers_to"))
            for key, url, html, page, source in zip(batch["key"], batch["url"], batch["html"], *numbers):
                if out is None or at >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                data = record(None if page is pd.NA else page, url, html.encode(), None if source is pd.NA else source, date)
                out.write(data)
                found.append((key, name, at, len(data)))
                at += len(data)
            yield pd.DataFrame(found, columns=["key", "archive", "start", "length"])
        if out:
            out.close()

    captures = materialize(rows.mapInPandas(archive, CAPTURE))
    ordered = captures.repartitionByRange("key").sortWithinPartitions("key")
    files = materialize(ordered.mapInPandas(lambda b: _index_file(folder, b), "first string, name string"))
    return Archive(folder, sorted((r["first"], r["name"]) for r in files.collect()))


def _index_file(folder: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Write sorted captures as compressed blocks, their directory, and the directory's length in the last 8 bytes."""
    store, path = _store(folder)
    name, out, at, directory, lines = f"{uuid.uuid4().hex}.index", None, 0, [], []

    def flush() -> None:
        nonlocal at, lines
        data = zlib.compress(json.dumps(lines).encode())
        out.write(data)
        directory.append((lines[0][0], at, len(data)))
        at, lines = at + len(data), []

    for batch in batches:
        for line in batch.itertuples(index=False, name=None):
            out = out or store.open_output_stream(f"{path}/{name}", compression=None)
            lines.append(line)
            if len(lines) == BLOCK_LINES:
                flush()
    if out:
        if lines:
            flush()
        data = zlib.compress(json.dumps(directory).encode())
        out.write(data + struct.pack("<q", len(data)))
        out.close()
        yield pd.DataFrame({"first": [directory[0][0]], "name": [name]})


class Reader:
    """Range reads of one archive folder, with the last used files, directory and block at hand."""

    def __init__(self, archive: Archive):
        self.store, self.path = _store(archive.folder)
        self.index = archive.index
        self.files: dict[str, object] = {}
        self.directories: dict[str, list] = {}
        self.block: tuple[tuple[str, int] | None, list] = (None, [])

    def bytes(self, name: str, start: int, length: int) -> bytes:
        if name not in self.files:
            if len(self.files) == OPEN_FILES:
                self.files.pop(next(iter(self.files))).close()
            self.files[name] = self.store.open_input_file(f"{self.path}/{name}")
        return self.files[name].read_at(length, start)

    def directory(self, name: str) -> list:
        if name not in self.directories:
            size = self.store.get_file_info(f"{self.path}/{name}").size
            length = struct.unpack("<q", self.bytes(name, size - 8, 8))[0]
            self.directories = {name: json.loads(zlib.decompress(self.bytes(name, size - 8 - length, length)))}
        return self.directories[name]

    def lines(self, name: str, start: int, length: int) -> list:
        if self.block[0] != (name, start):
            self.block = ((name, start), json.loads(zlib.decompress(self.bytes(name, start, length))))
        return self.block[1]

    def find(self, key: str) -> Iterator[tuple[str, int, int]]:
        """(archive, start, length) of each capture with this key. Equal keys may run on into the next blocks."""
        for at in range(max(0, bisect.bisect_left(self.index, (key, "")) - 1), len(self.index)):
            if self.index[at][0] > key:
                return
            name = self.index[at][1]
            blocks = self.directory(name)
            for first, start, length in blocks[max(0, bisect.bisect_left(blocks, key, key=lambda b: b[0]) - 1) :]:
                if first > key:
                    break
                lines = self.lines(name, start, length)
                for line in lines[bisect.bisect_left(lines, key, key=lambda x: x[0]) :]:
                    if line[0] != key:
                        break
                    yield tuple(line[1:])


def read(archive: Archive, wanted: DataFrame) -> DataFrame:
    """The records of the wanted (url, page_id) captures. Each is found through the index, once for each time it was stored."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(archive)
        for batch in batches:
            rows = [parse(reader.bytes(*place)) for key in batch["key"] for place in reader.find(key)]
            columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    keys = wanted.select(sort_key(F.col("url"), F.col("page_id")).alias("key")).distinct()
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return keys.repartitionByRange("key").sortWithinPartitions("key").mapInPandas(fetch, schema)
