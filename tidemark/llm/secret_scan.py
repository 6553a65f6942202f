"""Finding credentials in text: exact patterns, and a character network for what they miss.

Three patterns find assignments to names like `password`, cloud access keys and long hexadecimal keys. Other runs of six
or more key-like characters are candidates: a small convolutional network reads each with the text around it and gives
the probability that it is a secret. A run under 20 characters that is spelt like a plain word is a candidate only as the
value of an assignment.

The network is trained with numpy. What a pattern confirms is a secret; each such finding is also shown in disguise, with
another name, alphabet and length, so that the network learns what keys look like and not what the patterns look for.
What no pattern confirms is unlabelled: it is a counterexample only if networks that never saw it find it unlike a
secret. Scores are calibrated on findings held back from training, and the threshold is the highest that still finds the
asked share of the secrets there.

The same generated keys and plain strings join the findings of every table, so that there is a network however few
secrets or other strings a table has. Spans are code points of the text, the end exclusive. A null text has none.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.workspace import materialize

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{6,}")
PLAIN_WORD = re.compile(r"[A-Za-z]?[a-z]+|[A-Z]+")
LONG = 20
KINDS = ("assign", "access", "hex")
LEARNED = "learned"

BEFORE, WIDTH, FILTERS, KERNEL = 24, 80, 24, 5
LEAST_FINDINGS = 20
#: Random keys, and as many plain strings, that join the findings of every table.
GENERATED = 200
#: Disguised copies of each confirmed finding, and the alphabets of their keys.
DISGUISES = 3
ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/_-",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
)
SIGNS = ("=", " = ", ": ", " ")
SPANS = "array<struct<kind: string, start: long, stop: long, score: double>>"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, stop) of each match, in order."""
    found = []
    low = text.lower()
    if any(name in low for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if _has_long_word(text):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _has_long_word(text: str) -> bool:
    return max(map(len, text.split()), default=0) >= 20


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in CANDIDATE.finditer(text) if m.end() - m.start() >= LONG or not PLAIN_WORD.fullmatch(m[0]) or _assigned(text, m.start())]


def _assigned(text: str, start: int) -> bool:
    return text[max(0, start - 4) : start].rstrip(" \"'").endswith((":", "="))


def disguised(text: str, start: int, stop: int, rng: random.Random) -> tuple[str, int]:
    """The surroundings of a pattern's match with another key in its place, and where that key starts.

    The key is drawn anew from some alphabet, at most as long as the old one. A made-up name stands before it, or none.
    """
    named = ASSIGN.match(text, start)
    size = len(named[2]) if named else stop - start
    short = min(6, size)
    key = rng.choices(rng.choice(ALPHABETS), k=round(short * (size / short) ** rng.random()))
    name = rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)) + [rng.choice(SIGNS)] if rng.random() < 0.5 else []
    before = text[max(0, start - BEFORE) : start] + "".join(name)
    return before + "".join(key) + text[stop : stop + WIDTH].lstrip("\"'"), len(before)


def windows(text: str, start: int, stop: int) -> list[np.ndarray]:
    """The characters of a candidate and around it, as one window or, if it is long, as several that cover it."""
    out = []
    for at in range(start, stop, WIDTH - 2 * BEFORE):
        part = text[max(0, at - BEFORE) : at - BEFORE + WIDTH]
        points = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
        place = np.arange(len(points)) + max(0, at - BEFORE)
        codes = np.zeros(WIDTH, np.uint8)
        codes[: len(points)] = np.where(points < 127, points, 127) + np.where((place >= start) & (place < stop), 128, 0)
        out.append(codes)
    return out


@dataclass
class Network:
    """Convolution over characters, the maximum over places, and a logistic output."""

    kernel: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 1.0

    def _layers(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = WIDTH - KERNEL + 1
        pre = sum(self.kernel[k][codes[:, k : k + n]] for k in range(KERNEL)) + self.bias
        at = pre.argmax(1)
        top = np.maximum(np.take_along_axis(pre, at[:, None], 1)[:, 0], 0)
        return at, top, top @ self.out[:-1] + self.out[-1]

    def probability(self, codes: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scale[0] * self._layers(codes)[2] + self.scale[1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(codes: np.ndarray, secret: np.ndarray, recall: float = 0.98, epochs: int = 30, seed: int = 5) -> Network | None:
    """Train on four fifths of the findings; calibrate and set the threshold on the rest."""
    if min(secret.sum(), (~secret).sum()) < LEAST_FINDINGS:
        return None
    rng = np.random.default_rng(seed)
    order = np.concatenate([rng.permutation(np.flatnonzero(secret == s)) for s in (True, False)])
    held = np.arange(len(order)) % 5 == 0
    train, check = order[~held], order[held]
    net = Network(rng.normal(0, 0.1, (KERNEL, 256, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.1, FILTERS + 1))
    weight = np.where(secret, len(secret) / (2 * secret.sum()), len(secret) / (2 * (~secret).sum()))
    squares = [np.full_like(p, 1e-4) for p in (net.kernel, net.bias, net.out)]
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(train), max(1, len(train) // 64)):
            x = codes[part]
            at, top, logit = net._layers(x)
            error = (_sigmoid(logit) - secret[part]) * weight[part] / len(part)
            back = error[:, None] * net.out[:-1] * (top > 0)
            grads = [np.zeros_like(net.kernel), back.sum(0), np.append(top.T @ error, error.sum())]
            for k in range(KERNEL):
                np.add.at(grads[0][k], (np.take_along_axis(x, at + k, 1), np.arange(FILTERS)), back)
            for value, square, grad in zip((net.kernel, net.bias, net.out), squares, grads):
                square *= 0.95
                square += 0.05 * grad**2
                value -= 0.01 * grad / np.sqrt(square + 1e-8)
    net.scale = _calibrated(net._layers(codes[check])[2], secret[check])
    hits = np.sort(net.probability(codes[check])[secret[check]])
    net.threshold = float(hits[int((1 - recall) * len(hits))])
    return net


def _calibrated(logit: np.ndarray, secret: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn outputs into probabilities, with targets drawn in a little for small samples."""
    target = np.where(secret, (secret.sum() + 1) / (secret.sum() + 2), 1 / ((~secret).sum() + 2))
    slope, offset = 1.0, 0.0
    for _ in range(500):
        error = _sigmoid(slope * logit + offset) - target
        slope, offset = max(1e-3, slope - 0.05 * float((error * logit).mean())), offset - 0.5 * float(error.mean())
    return slope, offset


def generated(n: int = GENERATED, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """(codes, secret): windows of n random keys and of n strings that are none, such as dates, numbers and compounds."""
    rng = random.Random(seed)
    syllable = lambda: rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou") + rng.choice(["", "n", "r", "s", "t", "ng"])
    word = lambda: "".join(syllable() for _ in range(rng.randint(2, 4)))
    digits = lambda k: "".join(rng.choices(string.digits, k=k))
    key = lambda: "".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(12, 48)))
    plain = (
        lambda: f"{word()}-{word()}",
        lambda: f"{word()}/{word()}/{word()}",
        lambda: f"{word()}_{word()}".upper(),
        lambda: f"20{digits(2)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}",
        lambda: f"{digits(3)}-{digits(4)}",
        lambda: digits(rng.randint(6, 16)),
    )
    rows = []
    for i in range(2 * n):
        before = f"{word()} {word()} " + (word()[:8] + rng.choice(SIGNS) if rng.random() < 0.5 else "")
        found = key() if i % 2 else rng.choice(plain)()
        rows += [(codes, i % 2 == 1) for codes in windows(f"{before}{found} {word()} {word()}", len(before), len(before) + len(found))]
    return np.array([codes for codes, _ in rows]), np.array([secret for _, secret in rows])


def fit_confirmed(codes: np.ndarray, confirmed: np.ndarray) -> Network | None:
    """Train on confirmed secrets and on those unlabelled findings that a network trained on the other half finds unlike them.

    Those networks learn briefly: long enough to tell keys from words, too short to learn unlabelled keys by their names.
    """
    half = np.random.default_rng(7).permutation(len(codes)) % 2 == 0
    kept = confirmed.copy()
    for part in (half, ~half):
        other = fit(codes[~part], confirmed[~part], epochs=3)
        if other is None:
            return None
        kept[part] |= other.probability(codes[part]) < other.threshold
    return fit(codes[kept], confirmed[kept])


def findings(documents: DataFrame, text: str = "text") -> DataFrame:
    """(codes, confirmed, disguised): windows of all candidates, and of disguised copies of those that a pattern confirms."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for body in batch["text"]:
                spans = candidates(body or "")
                sure = pattern_spans(body) if spans else []
                for start, stop in spans:
                    match = next(((a, b) for a, _, b in sure if a < stop and start < b), None)
                    rows += [(codes.tobytes(), match is not None, False) for codes in windows(body, start, stop)]
                    if match:
                        rng = random.Random(zlib.crc32(body[match[0] : match[1]].encode()))
                        for copy, key in (disguised(body, *match, rng) for _ in range(DISGUISES)):
                            own = [(a, b) for a, b in candidates(copy) if a <= key < b]
                            rows += [(codes.tobytes(), True, True) for span in own for codes in windows(copy, *span)]
            yield pd.DataFrame(rows, columns=["codes", "confirmed", "disguised"])

    return documents.select(F.col(text).alias("text")).mapInPandas(of, "codes binary, confirmed boolean, disguised boolean")


def train(documents: DataFrame, text: str = "text", sample_texts: int = 40_000, most_findings: int = 20_000) -> Network:
    """Fit on the findings of about `sample_texts` texts that a hash of the text picks; small tables are used whole.

    Of the confirmed and of the unlabelled findings, half of `most_findings` are used at most, picked by a hash too.
    """
    share = min(1.0, sample_texts / max(1, documents.count()))
    part = F.pmod(F.xxhash64(text, F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20))
    every = materialize(findings(documents.where(part), text).distinct())
    some = [every.where(kind).orderBy(F.xxhash64("codes"), "codes").limit(most_findings // 2).toPandas() for kind in ("confirmed", "not confirmed")]
    found = pd.concat(some, ignore_index=True)
    codes = np.array([np.frombuffer(c, np.uint8) for c in found["codes"]], np.uint8).reshape(-1, WIDTH)
    more, secret = generated()
    return fit_confirmed(np.concatenate([codes, more]), np.concatenate([found["confirmed"].to_numpy(bool), secret]))


def scan(texts: list[str | None], net: Network | None) -> list[list[dict]]:
    """All spans of each text in order. Patterns have score 1; the network adds candidates that no pattern touches."""
    out, owners, codes = [], [], []
    for i, text in enumerate(texts):
        sure = pattern_spans(text or "")
        out.append([(a, k, b, 1.0) for a, k, b in sure])
        if net:
            for a, b in candidates(text or ""):
                if not any(x < b and a < y for x, _, y in sure):
                    own = windows(text, a, b)
                    owners += [(i, a, b)] * len(own)
                    codes += own
    best: dict[tuple[int, int, int], float] = {}
    for at in range(0, len(codes), 1024):
        for owner, p in zip(owners[at : at + 1024], net.probability(np.array(codes[at : at + 1024])).tolist()):
            best[owner] = max(p, best.get(owner, 0.0))
    for (i, a, b), p in best.items():
        if p >= net.threshold:
            out[i].append((a, len(KINDS), b, p))
    kinds = (*KINDS, LEARNED)
    return [[{"kind": kinds[k], "start": a, "stop": b, "score": p} for a, k, b, p in sorted(x)] for x in out]


def secrets(text: Column, net: Network | None) -> Column:
    """The spans of secrets in a text column."""

    @F.pandas_udf(SPANS)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(scan(batch.tolist(), net), dtype=object)

    return of(text)


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each span replaced by the mask; overlapping spans get one."""
    state = lambda done, at: F.struct(done.alias("done"), at.cast("long").alias("at"))
    cut = F.aggregate(
        spans,
        state(F.lit(""), F.lit(0)),
        lambda a, s: F.when(s["start"] >= a["at"], state(F.concat(a["done"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mask)), s["stop"])).otherwise(
            state(a["done"], F.greatest(a["at"], s["stop"]))
        ),
    )
    return F.when(F.size(spans) > 0, F.concat(cut["done"], F.substring(text, cut["at"] + 1, F.length(text)))).otherwise(text)
