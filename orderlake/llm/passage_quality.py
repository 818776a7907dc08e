"""Quality of a document from its passages, weighted by learned gated attention.

A text is a bag of passages.  Each passage is described by which kinds of
characters follow each other in it and by how much it repeats itself, and goes
through a small encoder.  A gated attention layer decides how much each passage counts, and the weighted mean of
the encoded passages gives the score.  Only whole documents carry labels; the
weights of the passages are learned from these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.pieces import text_batches

PASSAGE_BYTES, KINDS = 512, 16
PAIRS, RUNS = KINDS * KINDS, 512
FEATURES, HIDDEN, GATE = PAIRS + 1, 24, 12
#: Characters of one kind; all others count as kind 0.
GROUPS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "0123456789", " ", "\n", "\t\r\v\f", ".", ",;:", "!?", "'\"()-", "#*$%&", "|<>[]{}\\/_=+~^`@")


def _kinds() -> np.ndarray:
    kinds = np.zeros(256, np.int64)
    for kind, group in enumerate(GROUPS, 1):
        kinds[list(group.encode())] = kind
    kinds[0x80:] = KINDS - 1
    return kinds


KIND = _kinds()


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(a row of features for each passage, where each text's passages start and end); an empty text is one empty passage."""
    lengths = np.diff(offsets)
    ends = np.concatenate([[0], np.cumsum(np.maximum(-(-lengths // PASSAGE_BYTES), 1))])
    place = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    passage = np.repeat(ends[:-1], lengths) + place // PASSAGE_BYTES
    kinds = KIND[data]
    before = np.where(place % PASSAGE_BYTES > 0, np.append(0, kinds[:-1])[:len(kinds)], 0)
    counts = np.bincount(passage * PAIRS + before * KINDS + kinds, minlength=ends[-1] * PAIRS).reshape(-1, PAIRS)
    sizes = np.maximum(counts.sum(1, keepdims=True), 1)
    padded = np.append(data, np.zeros(3, np.uint8)).astype(np.int64)
    run = (padded[:-3] * 31 + padded[1:-2] * 977 + padded[2:-1] * 7919 + padded[3:] * 104729) % RUNS
    runs = np.bincount(passage * RUNS + run, minlength=ends[-1] * RUNS).reshape(-1, RUNS)
    repeated = np.sqrt(np.einsum("ij,ij->i", runs, runs))[:, None] / sizes
    return np.hstack([np.sqrt(counts / sizes), 4 * repeated]).astype(np.float32), ends


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class PassageModel:
    """``weights``: encoder and its bias, two attention layers, attention vector, output vector and its bias."""

    weights: list[np.ndarray]

    def forward(self, x: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        encode, bias, content, gate, attend, out, offset = self.weights
        hidden = np.tanh(x @ encode + bias)
        shown, open_ = np.tanh(hidden @ content), sigmoid(hidden @ gate)
        energy = (shown * open_) @ attend
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, ends[:-1]), np.diff(ends)))
        share = energy / np.repeat(np.add.reduceat(energy, ends[:-1]), np.diff(ends))
        document = np.add.reduceat(share[:, None] * hidden, ends[:-1])
        return hidden, shown, open_, share, document, sigmoid(document @ out + offset)

    def score(self, x: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.forward(x, ends)[-1]

    def gradients(self, x: np.ndarray, ends: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss, in the order of ``weights``."""
        _, _, content, gate, attend, out, _ = self.weights
        hidden, shown, open_, share, document, score = self.forward(x, ends)
        sizes, error = np.diff(ends), (score - labels) / len(labels)
        to_document = np.repeat(error[:, None] * out, sizes, 0)
        to_share = (to_document * hidden).sum(1)
        to_energy = share * (to_share - np.repeat(np.add.reduceat(share * to_share, ends[:-1]), sizes))
        to_shown = to_energy[:, None] * attend * open_ * (1 - shown**2)
        to_open = to_energy[:, None] * attend * shown * open_ * (1 - open_)
        to_hidden = (share[:, None] * to_document + to_shown @ content.T + to_open @ gate.T) * (1 - hidden**2)
        return [x.T @ to_hidden, to_hidden.sum(0), hidden.T @ to_shown, hidden.T @ to_open, (shown * open_).T @ to_energy, document.T @ error, error.sum()]


def fit(x: np.ndarray, ends: np.ndarray, labels: np.ndarray, epochs: int = 20, batch: int = 64, rate: float = 0.01, decay: float = 1e-4) -> PassageModel:
    """Learn from bags of passages with one label each, by Adam steps over shuffled batches."""
    random = np.random.default_rng(0)
    shapes = [(FEATURES, HIDDEN), (HIDDEN,), (HIDDEN, GATE), (HIDDEN, GATE), (GATE,), (HIDDEN,), ()]
    model = PassageModel([random.standard_normal(s) * (len(s) > 0) / np.sqrt(max(1, s[0] if s else 1)) for s in shapes])
    mean, spread = ([np.zeros(s) for s in shapes] for _ in range(2))
    steps = epochs * -(-len(labels) // batch)
    for step in range(1, steps + 1):
        if (step - 1) * batch % len(labels) < batch:
            order = random.permutation(len(labels))
        bags = np.take(order, np.arange(step * batch, step * batch + min(batch, len(labels))), mode="wrap")
        sizes = ends[bags + 1] - ends[bags]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        rows = np.arange(bounds[-1]) + np.repeat(ends[bags] - bounds[:-1], sizes)
        for i, change in enumerate(model.gradients(x[rows], bounds, labels[bags])):
            change = change + decay * model.weights[i]
            mean[i] = 0.9 * mean[i] + 0.1 * change
            spread[i] = 0.999 * spread[i] + 0.001 * change**2
            pace = rate * (1 - step / (steps + 1))
            model.weights[i] = model.weights[i] - pace * mean[i] / (1 - 0.9**step) / (np.sqrt(spread[i] / (1 - 0.999**step)) + 1e-8)
    return model


def training_bags(docs: DataFrame, labels: DataFrame, rows: int, most_passages: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, where each document's passages end, quality) of about ``rows`` labelled documents, chosen by a hash of their id.

    Of a training document longer than ``most_passages``, that many passages are taken, evenly spaced.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_batches(batches, "text"):
            x, ends = passages(data, offsets)
            taken = [np.unique(np.linspace(a, b - 1, min(b - a, most_passages)).astype(int)) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "quality": batch.column("quality"),
                "passages": pa.array([x[rows].astype(np.float16).tobytes() for rows in taken], pa.binary()),
            })

    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    share = int(min(1, rows / max(1, marks.count())) * (1 << 30))
    chosen = F.broadcast(marks.where(place < share).limit(2 * rows))  # two numbers a row
    known = docs.select("doc_id", "text").join(chosen, "doc_id").select(F.xxhash64("doc_id", "text").alias("id"), "quality", "text")
    found = sorted(known.mapInArrow(describe, "id long, quality double, passages binary").collect())
    x = np.frombuffer(b"".join(bytes(r.passages) for r in found), np.float16).reshape(-1, FEATURES).astype(np.float32)
    ends = np.cumsum([0, *(len(r.passages) // (2 * FEATURES) for r in found)])
    return x, ends, np.array([r.quality for r in found], float)


def train(docs: DataFrame, labels: DataFrame, rows: int = 5000, most_passages: int = 64) -> PassageModel | None:
    """A model of ``quality`` (0 or 1); None without labelled documents."""
    x, ends, quality = training_bags(docs, labels, rows, most_passages)
    return fit(x, ends, quality) if len(quality) else None


def score(docs: DataFrame, model: PassageModel | None, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (0 or 1) for every row, over its whole ``text``.

    Null and empty texts get the score of one empty passage; without a model
    every row scores 0.5.  Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_batches(batches, "text"):
            scores = model.score(*passages(data, offsets)) if model else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": scores})

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
    return found.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
