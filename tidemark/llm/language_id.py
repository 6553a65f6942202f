"""Language identification with string kernels.

Two texts are alike when they share many of their character n-grams: the kernel counts the n-grams (one to three
characters) that both contain, however often, over the geometric mean of how many each has. Classes are told apart by
one-versus-rest kernel ridge regression. Nyström landmarks, a few hundred of the training texts, stand in for the full
kernel matrix; as the kernel is a product of n-gram presences, a batch of texts is scored by one matrix product.

Training uses a bounded sample of different texts of every language, so that rare languages are learned too. Texts that are null or have no letter are `und` with score 0. Rows
without a label teach nothing, and with no labelled row at all every text is `und`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAMS = (1, 2, 3)
SLOTS = 1 << 15
BATCH = 64
UNKNOWN = "und"
#: Texts of each language that training uses at least, as far as there are so many.
LEAST_TEXTS = 10


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(text: str | None) -> np.ndarray:
    """Slots of the text's n-grams: letters in lower case, anything between words as one blank."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.int64)
    points = np.where(letter, points, 32).astype(np.uint64)
    points = np.concatenate(([32], points[letter | np.append(True, letter[:-1])], [32])).astype(np.uint64)
    found, code = [], np.zeros(len(points), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        code = (code[: len(points) - n + 1] + points[n - 1 :] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
        if n in GRAMS:
            found.append(code >> np.uint64(64 - 15))
    present = np.zeros(SLOTS, bool)
    present[np.concatenate(found).astype(np.int64)] = True
    return np.flatnonzero(present)


def presence(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One row per text with a 1 for each n-gram it has, scaled to length one, and whether it has any letter."""
    out, some = np.zeros((len(texts), SLOTS), np.float32), np.zeros(len(texts), bool)
    for i, text in enumerate(texts):
        own = grams(text)
        if len(own):
            out[i, own], some[i] = len(own) ** -0.5, True
    return out, some


@dataclass
class LanguageModel:
    classes: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        names, scores = [], []
        for at in range(0, len(texts), BATCH):
            rows, some = presence(texts[at : at + BATCH])
            if not self.classes:
                some[:] = False
                margins = np.zeros((len(rows), 1), np.float32)
            else:
                margins = rows @ self.weights
            best = margins.argmax(1)
            sure = np.clip((margins[np.arange(len(rows)), best] + 1) / 2, 0, 1)
            names += [self.classes[b] if s else UNKNOWN for b, s in zip(best.tolist(), some.tolist())]
            scores += np.where(some, sure, 0).astype(float).tolist()
        return names, scores


def fit(texts: list[str], labels: list[str], landmarks: int = 300, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression on landmarks spread evenly over the classes' texts."""
    rows, some = presence(texts)
    rows, labels = rows[some], [x for x, s in zip(labels, some) if s]
    classes = sorted(set(labels))
    if not classes:
        return LanguageModel([], np.zeros((SLOTS, 1), np.float32))
    kind = np.array([classes.index(x) for x in labels])
    turn = np.empty(len(kind), np.int64)
    for c in range(len(classes)):
        turn[kind == c] = np.arange((kind == c).sum())
    chosen = rows[np.argsort(turn, kind="stable")[:landmarks]]
    near, among = (rows @ chosen.T).astype(np.float64), (chosen @ chosen.T).astype(np.float64)
    targets = np.where(kind[:, None] == np.arange(len(classes)), 1.0, -1.0)
    weigh = (1 / np.bincount(kind))[kind][:, None] * len(kind) / len(classes)
    left = near.T @ (weigh * near) + ridge * len(kind) * (among + 1e-6 * np.eye(len(among)))
    dual = np.linalg.solve(left, near.T @ (weigh * targets))
    return LanguageModel(classes, (chosen.T @ dual).astype(np.float32))


def train(labelled: DataFrame, text: str = "text", label: str = "lang", sample_rows: int = 1500) -> LanguageModel:
    """Fit on up to `sample_rows` texts, shared evenly among the languages, or `LEAST_TEXTS` of each if that is more."""
    known = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(label).alias("label"))
    order = F.xxhash64("text", F.lit("sample"))
    sizes = known.groupBy("label").agg(F.approx_count_distinct(order).alias("n")).collect()
    if not sizes:
        return fit([], [])
    each = max(LEAST_TEXTS, sample_rows // len(sizes))
    # A hash picks about three times as many texts as needed; the first of these are used.
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["label"], min(1 << 20, 1 + (3 * each << 20) // max(1, r["n"])))])
    some = known.where(F.pmod(order, F.lit(1 << 20)) < share[F.col("label")]).distinct()
    place = F.row_number().over(Window.partitionBy("label").orderBy(order, "text"))
    rows = some.withColumn("place", place).where(F.col("place") <= each).orderBy("place", "label").collect()
    return fit([r["text"] for r in rows], [r["label"] for r in rows])


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct (lang, score) for a text column."""

    @F.pandas_udf("lang string, score double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = model.predict(batch.tolist())
            yield pd.DataFrame({"lang": names, "score": scores})

    return of(text)
