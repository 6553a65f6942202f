"""Plain computations of what the corpus operators return, and rows that are hard on them."""

from __future__ import annotations

import hashlib
import re

import xxhash

BLANK_SEPARATED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Null, empty, blank, repeated and very long texts that every operator must take.
ODD = [
    (None, "a row without an id"),
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "the same text of a repeated row, long enough to hold a span of fifty bytes"),
    (4, "the same text of a repeated row, long enough to hold a span of fifty bytes"),
    (5, "the same text of a repeated row, long enough to hold a span of fifty bytes"),
    (6, "word " * 50_000),
    (7, "ünï \x00 \U0001f642 x"),
]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def quality_counts(text):
    words = BLANK_SEPARATED.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = {}
    for w in windows:
        count[w] = count.get(w, 0) + 1
    covered = {k for i, w in enumerate(windows) if count[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if BLANK_SEPARATED.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def simhash(text):
    words = BLANK_SEPARATED.findall(lower(text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_duplicates(rows):
    """{(id, fingerprint, smallest id reachable)} over all pairs of fingerprints."""
    prints = [(i, simhash(t)) for i, t in rows]
    root = {p: p for _, p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    distinct = sorted(root)
    for k, a in enumerate(distinct):
        for b in distinct[:k]:
            if (a ^ b).bit_count() <= 4:
                root[find(a)] = find(b)
    least = {}
    for i, p in prints:
        if i is not None:
            least[find(p)] = min(i, least.get(find(p), i))
    return sorted(((i, f"{p:016x}", least.get(find(p))) for i, p in prints), key=str)


def without_repeats(rows, span=50):
    """(id, bytes, removed bytes, spans, digest of the rest) by looking at every string of `span` bytes."""
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - span + 1) if i is not None else ():
            key = data[k : k + span]
            first[key] = min(i, first.get(key, i))
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - span + 1) if i is not None else ():
            if first[data[k : k + span]] < i:
                gone[k : k + span] = b"\1" * span
        rest = bytes(b for b, g in zip(data, gone) if not g)
        out.append((i, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(rest).hexdigest()))
    return sorted(out, key=str)


def benchmark_hits(rows, items, window=13):
    """(id, words, words inside matches, items matched) by looking up every window of every document."""
    known = {}
    for item, text in items:
        words = ALPHANUMERIC.findall(lower(text))
        n = min(window, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            known.setdefault(n, {}).setdefault(tuple(words[k : k + n]), set()).add(item)
    out = []
    for i, text in rows:
        words, hit, found = ALPHANUMERIC.findall(lower(text)), set(), set()
        for n, windows in known.items():
            for k in range(len(words) - n + 1):
                if owners := windows.get(tuple(words[k : k + n])):
                    hit |= set(range(k, k + n))
                    found |= owners
        out.append((i, len(words), len(hit), tuple(sorted(found))))
    return sorted(out, key=str)
