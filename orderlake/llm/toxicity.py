"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: look-alike letters of other scripts and digits that
stand for letters become plain letters, and everything between words becomes
one kind of gap.  The lexicon holds word beginnings; their weights are learned
from labelled documents.  Exception phrases cancel the entry that starts where
they start.  The weights found are summed, set against the length of the text
and turned into a chance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.pieces import text_batches
from orderlake.llm.storage import saved

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = str.maketrans("авеикмнорстухіјѕԁɡαβεικνορτυχ", "abeukmhopctyxijsdgabeikvoptux")
#: Digits and signs that stand for letters.
STAND_INS = str.maketrans("0134578@$", "oieastbas")
FOREIGN = re.compile("[ɐ-ԯ！-～]")
GAPS = str.maketrans({c: " " for c in "\t\n\v\f\r!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~"})
#: Harmless phrases that begin with a word of abuse.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "clownfish", "scumble", "stupid simple")
PREFIXES = (4, 5, 6, 7, 8, 10, 12)


def fold(text: str) -> str:
    """Lower-case text with a gap before each word, in plain letters where others stand for them."""
    text = text.lower()
    if FOREIGN.search(text):
        wide = {c: c - 0xFEE0 for c in range(0xFF01, 0xFF5F)}
        text = text.translate(wide).translate(LOOK_ALIKES)
    return " " + text.translate(STAND_INS).translate(GAPS)


@dataclass
class ToxicityModel:
    """``weights`` by word beginning; the score is 1 / (1 + exp(-(slope * density + offset)))."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = -2.0
    automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"automaton": None}

    def found(self, text: str) -> float:
        """The weights of all entries in a folded text; of entries that start together, the heaviest counts."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for word, weight in self.weights.items():
                self.automaton.add_word(" " + word, (len(word), weight))
            for phrase in self.exceptions:
                self.automaton.add_word(" " + phrase, (len(phrase), -1.0))
            self.automaton.make_automaton()
        if not len(self.automaton):
            return 0.0
        at: dict[int, list[float]] = {}
        for end, (length, weight) in self.automaton.iter(text):
            at.setdefault(end - length, []).append(weight)
        return sum(max(weights) for weights in at.values() if min(weights) > 0)

    def density(self, text: str) -> float:
        """The weight found for the length of the text, on a log scale; a lone hit in a long text still shows."""
        folded = fold(text)
        return float(np.log1p(1000 * self.found(folded) / np.sqrt(1 + folded.count(" "))))

    def score(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * density + self.offset, -50, 50)))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` labelled documents, chosen by a hash of their id: text, toxic and half (0 or 1)."""
    marks = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = int(min(1, rows / max(1, marks.count())) * (1 << 30))
    chosen = F.broadcast(marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share).limit(2 * rows))  # two numbers a row
    return docs.where("text is not null").join(chosen, "doc_id").select("text", "toxic", F.pmod(F.xxhash64(F.xxhash64("doc_id")), F.lit(2)).alias("half"))


def varied(sample: DataFrame, starts: set[str], least: int) -> set[str]:
    """Those ``starts`` that follow at least ``least`` different words: copies of one text repeat its phrases."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = set()
            for text in batch.column("text").to_pylist():
                words = fold(text).split()
                pairs.update((w[:n], before) for before, w in zip(["", *words], words) for n in PREFIXES if w[:n] in starts)
            yield pa.RecordBatch.from_pydict({"start": pa.array([a for a, _ in pairs], pa.string()), "before": pa.array([b for _, b in pairs], pa.string())})

    pairs = sample.select("text").mapInArrow(follow, "start string, before string").distinct()
    return {r.start for r in pairs.groupBy("start").count().where(F.col("count") >= least).collect()}


def learn_lexicon(sample: DataFrame, least_docs: int = 8, purity: float = 0.95, certainty: float = 3.0, size: int = 5000) -> dict[str, float]:
    """Word beginnings that toxic texts have far more often, with their log odds.

    Counts documents, not repeats.  An entry needs ``least_docs`` toxic
    documents, ``purity`` of all documents that have it and log odds of
    ``certainty`` standard errors; longer beginnings of a chosen one are left
    out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = set(fold(text).split(" ")) - {""}
                counts.update((start, toxic) for start in {w[:n] for w in words for n in PREFIXES if len(w) >= min(n, 4)})
            yield pa.RecordBatch.from_pydict({
                "start": [s for s, _ in counts], "toxic": pa.array([t for _, t in counts], pa.int64()), "docs": pa.array(counts.values(), pa.int64()),
            })

    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    counted = sample.select("text", F.col("toxic").cast("long").alias("toxic")).mapInArrow(count, "start string, toxic long, docs long")
    counted = counted.groupBy("start").agg(F.sum(F.expr("if(toxic = 1, docs, 0)")).alias("bad"), F.sum(F.expr("if(toxic = 1, 0, docs)")).alias("good"))
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    odds = F.log(bad / (totals.get(1, 0) + 1)) - F.log(good / (totals.get(0, 0) + 1))
    sure = counted.where(F.col("bad") >= least_docs).withColumn("odds", odds).where((F.col("bad") >= purity * (F.col("bad") + F.col("good"))) & (F.col("odds") / F.sqrt(1 / bad + 1 / good) >= certainty))
    likely = sure.orderBy(F.desc("bad"), "start").limit(size).collect()
    spread = varied(sample.where("toxic = 1"), {r.start for r in likely}, least_docs)
    lexicon: dict[str, float] = {}
    for row in sorted(likely, key=lambda r: (len(r.start), r.start)):
        if row.start in spread and not any(row.start[:n] in lexicon for n in PREFIXES):
            lexicon[row.start] = row.odds
    return lexicon


def fit_scale(density: np.ndarray, toxic: np.ndarray, steps: int = 50, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of a logistic regression, by Newton's method."""
    x, beta = np.stack([density, np.ones_like(density)], 1), np.zeros(2)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = x.T @ (x * (chance * (1 - chance))[:, None]) / len(x) + ridge * np.eye(2)
        beta += np.linalg.solve(curve, x.T @ (toxic - chance) / len(x) - ridge * beta)
    return float(beta[0]), float(beta[1])


def densities(docs: DataFrame, model: ToxicityModel, kept: str, kind: str) -> DataFrame:
    """``kept`` (of SQL type ``kind``) and ``density`` of every row; a null text has density 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_batches(batches, "text"):
            found = [model.density(text) if text else 0.0 for text in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({kept: rows.column(kept), "density": pa.array(found, pa.float64())})

    return docs.select(F.col(kept).cast(kind).alias(kept), "text").mapInArrow(run, f"{kept} {kind}, density double")


def train(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> ToxicityModel:
    """Learn the lexicon from a sample of about ``rows`` labelled documents and fit the scale on half of it."""
    sample = saved(labelled_sample(docs, labels, rows))
    model = ToxicityModel(learn_lexicon(sample))
    known = densities(sample.where("half = 1"), model, "toxic", "long").toPandas()
    if known.toxic.nunique() == 2:
        model.slope, model.offset = fit_scale(known.density.to_numpy(), known.toxic.to_numpy(float))
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted for every row; empty and null texts get the score of a text without hits."""
    found = densities(docs, model, "doc_id", "long")
    chance = 1 / (1 + F.exp(-(F.col("density") * model.slope + model.offset)))
    return found.select("doc_id", chance.alias("score"), (chance >= 0.5).cast("int").alias("predicted"))
