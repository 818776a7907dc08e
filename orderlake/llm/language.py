"""Language identification with averaged subword embeddings and a linear softmax.

Every run of two to four bytes of a text is hashed to an embedding; their mean
goes through a linear softmax.  Stochastic gradient descent in numpy fits both
on a bounded sample of labelled slices.  A part of the sample is held back to
calibrate the scores and to choose the score below which a prediction is
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.pieces import LOWER, text_batches

BUCKETS, SIZE, ORDERS = 1 << 15, 16, (2, 3, 4)


def subwords(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """The embedding of each run of ``order`` bytes, by its first byte; 0 where a run would leave its text."""
    padded = np.concatenate([LOWER[data], np.zeros(order, np.uint8)]).astype(np.uint32)
    packed = np.full(len(data), order, np.uint32)
    for k in range(order):
        packed = packed * np.uint32(0x01000193) ^ padded[k:k + len(data)]
    found = (packed * np.uint32(0x9E3779B1) >> np.uint32(32 - 15)).astype(np.int32)
    for k in range(1, order):
        found[np.maximum(offsets[1:] - k, offsets[:-1])[np.diff(offsets) > 0]] = 0
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # what each subword adds to the score of each language
    bias: np.ndarray
    sharpness: float = 1.0
    accept: float = 0.0

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sums, filled = np.zeros((len(offsets) - 1, len(self.languages)), np.float64), np.diff(offsets) > 0
        if filled.any():
            for order in ORDERS:
                sums[filled] += np.add.reduceat(self.table[subwords(data, offsets, order)], offsets[:-1][filled], dtype=np.float64)
        return sums / np.maximum(len(ORDERS) * np.diff(offsets), 1)[:, None] + self.bias

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return softmax(self.sharpness * self.logits(data, offsets))


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [text.encode() for text in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])


def fit(texts: list[str], languages: list[str], epochs: int = 4, batch: int = 32, rate: float = 1.0, precision: float = 0.98) -> LanguageModel:
    """Train on four fifths of the slices, calibrate on the rest."""
    names, label = np.unique(languages, return_inverse=True)
    random = np.random.default_rng(0)
    embeddings = random.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    weights, bias = np.zeros((SIZE, len(names)), np.float32), np.zeros(len(names), np.float32)
    order = random.permutation(len(texts))
    held, train = order[:len(order) // 5], order[len(order) // 5:]
    steps = epochs * -(-len(train) // batch)
    for step in range(steps):
        rows = random.choice(train, batch)
        data, offsets = joined([texts[i] for i in rows])
        index = np.stack([subwords(data, offsets, n) for n in ORDERS])
        lengths = np.diff(offsets)
        mean = np.add.reduceat(embeddings[index].sum(0), offsets[:-1]) / (len(ORDERS) * lengths)[:, None]
        error = softmax(mean @ weights + bias)
        error[np.arange(batch), label[rows]] -= 1
        pace = rate * (1 - step / steps)
        change = (error @ weights.T / (len(ORDERS) * lengths)[:, None]).astype(np.float32)
        weights -= pace / batch * mean.T @ error
        bias -= pace / batch * error.sum(0)
        np.subtract.at(embeddings, index.ravel(), np.tile(pace * np.repeat(change, lengths, 0), (len(ORDERS), 1)))
    model = LanguageModel(names.tolist(), embeddings @ weights, bias)
    if len(held):
        logits, truth = model.logits(*joined([texts[i] for i in held])), label[held]
        fits = {s: -np.log(softmax(s * logits)[np.arange(len(held)), truth] + 1e-12).mean() for s in np.geomspace(0.25, 16, 25)}
        model.sharpness = float(min(fits, key=fits.get))
        scores, right = softmax(model.sharpness * logits).max(1), logits.argmax(1) == truth
        best = np.argsort(-scores)
        sure = np.flatnonzero(np.cumsum(right[best]) / np.arange(1, len(best) + 1) >= precision)
        model.accept = float(scores[best[sure[-1]]]) if len(sure) else 1.0
    return model


def training_slices(docs: DataFrame, per_language: int = 3000, slice_chars: int = 300) -> tuple[list[str], list[str]]:
    """(slices, languages): at most ``per_language`` slices of ``slice_chars`` characters for each non-null ``lang``.

    Rows are chosen by a hash of their id and sliced at a hashed place, so the
    sample is the same each time and its size is bounded.
    """
    place = F.xxhash64("doc_id")
    known = docs.where("lang is not null and text rlike '\\\\p{L}'")
    counts = {r.lang: r["count"] for r in docs.where("lang is not null").groupBy("lang").count().collect()}
    wanted = F.lit(False)
    for lang, count in counts.items():
        wanted = wanted | ((F.col("lang") == lang) & (F.pmod(place, F.lit(1 << 30)) < int(min(1, per_language / count) * (1 << 30))))
    start = F.pmod(F.xxhash64(place), F.greatest(F.length("text") - slice_chars, F.lit(0)) + 1) + 1
    rows = known.where(wanted).select("lang", F.substring("text", start.cast("int"), F.lit(slice_chars)).alias("slice")).limit(2 * per_language * len(counts)).collect()
    rows = sorted(r for r in rows if r.slice)
    return [r.slice for r in rows], [r.lang for r in rows]


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and accepted for every row, over its whole ``text``.

    A null text and one without a letter are ``und`` with score 0 and are not
    accepted; so is everything if the model knows no language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_batches(batches, "text"):
            chances = model.probabilities(data, offsets)
            scores = chances.max(1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "lang_pred": [model.languages[i] for i in chances.argmax(1)],
                "score": scores, "accepted": scores >= model.accept, "letters": rows.column("letters"),
            })

    given = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if model.languages:
        found = given.mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean, letters boolean")
    else:
        found = given.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"), F.lit(False).alias("letters"))
    return found.select(
        "doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"), (F.col("letters") & F.col("accepted")).alias("accepted"),
    )


def train(docs: DataFrame, per_language: int = 3000, slice_chars: int = 300) -> LanguageModel:
    """A model of every non-null ``lang`` in ``docs``; without labelled text it knows no language."""
    texts, languages = training_slices(docs, per_language, slice_chars)
    return fit(texts, languages) if texts else LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
