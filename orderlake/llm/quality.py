"""A quality rule whose cutoffs keep false rejections rare, by test on labelled documents.

Symbols and repeated lines add up to one noise score, and a document is
rejected when it is above a cutoff.  For every stratum (language) the cutoff is
the lowest one for which an exact binomial test shows that at most the allowed
share of good documents lies above it.  Cutoffs are tested from the highest
down and the search stops at the first failure, so nested cutoffs need no
correction; strata share the error probability between them.  One score needs
about half the labels that a rule for each ratio would.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.pieces import CLASSES, SPACE, text_batches
from orderlake.llm.storage import saved

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MIN_WORDS, MAX_REPEATED = 50, 0.5
TOP = 1000  # scores count in thousandths, up to one
WORD_CHARS, LINE_WORDS = 5, 10  # of a usual word and line, to add up symbols and lines by the word


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of three words that the text has at least twice."""
    if len(words) < 4:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(codes) + ids[1:]
    if len(codes) > 1 << 20:
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, place, counts = np.unique(pairs[:-1] * len(codes) + ids[2:], return_inverse=True, return_counts=True)
    twice = counts[place] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:shift + len(twice)] |= twice
    return int(inside.sum())


def word_statistics(docs: DataFrame) -> DataFrame:
    """Counts over every whole text: words, their characters, symbols, repeated lines and repeated words.

    Words are divided by ASCII white space.  A null text has none.  ``lang`` is
    kept as the stratum and a column ``row``, if there is one, as it is.
    """
    kept = [c for c in docs.columns if c in ("doc_id", "lang", "row")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_batches(batches, "text"):
            marks = np.stack([(data & 0xC0 != 0x80) & (CLASSES[data] != SPACE), SYMBOLS[data]])
            sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(marks, 1, dtype=np.int64)], 1)[:, offsets]
            raw, ends, counts = data.tobytes(), offsets.tolist(), []
            for a, b in zip(ends, ends[1:]):
                words, lines = raw[a:b].split(), [x for x in raw[a:b].split(b"\n") if x and not x.isspace()]
                counts.append((len(words), len(lines) - len(set(lines)), repeated_words(words)))
            n_words, n_dup_lines, n_repeat_words = np.array(counts, np.int64).T
            yield pa.RecordBatch.from_pydict({
                **{c: rows.column(c) for c in kept}, "n_words": n_words, "word_chars": np.diff(sums[0]),
                "n_symbols": np.diff(sums[1]), "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words,
            })

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    schema = ", ".join([*(f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept), counts])
    return docs.select(*kept, "text").mapInArrow(run, schema)


def base_failed() -> Column:
    """Too short to judge, or mostly repetition."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def noise_score() -> Column:
    """The share of noise in thousandths, from 0 to ``TOP``: symbols and words of repeated lines for each word, as x / (1 + x)."""
    symbols = F.col("n_symbols") * WORD_CHARS / F.greatest("word_chars", F.lit(1))
    noise = symbols + F.col("n_dup_lines") * LINE_WORDS / F.greatest("n_words", F.lit(1))
    return F.floor(noise / (noise + 1) * TOP).cast("int")


def at_most_chance(count: int, trials: int, rate: float) -> float:
    """The chance of at most ``count`` successes in ``trials`` with probability ``rate`` each."""
    k = np.arange(count + 1)
    steps = np.log((trials - k[:-1]) / (k[:-1] + 1)) + math.log(rate / (1 - rate))
    return float(np.exp(trials * math.log1p(-rate) + np.concatenate([[0], np.cumsum(steps)])).sum())


def lowest_cutoff(good: dict[int, int], bad: dict[int, int], allowed: float, error: float) -> int:
    """The lowest useful cutoff proven to reject at most ``allowed`` of the good documents; ``TOP`` rejects none.

    ``good`` and ``bad`` count documents by score.  A cutoff that is lower
    without rejecting more of the bad ones is of no use.
    """
    total, rejected, cutoff = sum(good.values()), 0, TOP
    while cutoff > 0:
        rejected += good.get(cutoff, 0)  # what a cutoff one lower rejects
        if rejected > allowed * total or at_most_chance(rejected, total, allowed) > error:
            break
        cutoff -= 1
    return min((score - 1 for score in bad if score > cutoff), default=TOP)


def controlled_cutoffs(statistics: DataFrame, labels: DataFrame, allowed: float = 0.02, error: float = 0.05) -> dict[str | None, int]:
    """A cutoff for every stratum seen among labelled documents.

    With probability 1 - ``error``, no stratum loses more than ``allowed`` of
    its good documents to its cutoff.  All labels count; repeated
    labels of a document count once (the worse one), null labels not at all.
    """
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    judged = statistics.where(~base_failed()).join(marks, "doc_id")
    counts = defaultdict(lambda: ({}, {}))
    for row in judged.groupBy("lang", "quality", noise_score().alias("score")).count().toLocalIterator():
        counts[row.lang][row.quality][row.score] = row["count"]
    return {lang: lowest_cutoff(good, bad, allowed, error / len(counts)) for lang, (bad, good) in counts.items()}


def kept_by(cutoffs: dict[str | None, int]) -> Column:
    """Whether neither the base rules nor the cutoffs reject a row of statistics."""
    above = (F.col("lang").eqNullSafe(lang) & (noise_score() > cutoff) for lang, cutoff in cutoffs.items() if cutoff < TOP)
    return ~base_failed() & ~reduce(or_, above, F.lit(False))


def judge(docs: DataFrame, labels: DataFrame, allowed: float = 0.02, error: float = 0.05) -> DataFrame:
    """The counts of every document with ``base_failed`` and ``kept``.

    A stratum with too few labelled good documents to prove a cutoff is judged
    by the base rules alone.  Repeated and null ids keep their rows; other columns are not read.
    """
    statistics = saved(word_statistics(docs.select("doc_id", "text", "lang")))
    cutoffs = controlled_cutoffs(statistics, labels, allowed, error)
    return statistics.withColumns({"base_failed": base_failed(), "kept": kept_by(cutoffs)})


def keep_good(docs: DataFrame, labels: DataFrame, allowed: float = 0.02, error: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns and without a shuffle of the texts."""
    judged = saved(word_statistics(docs.select("doc_id", "text", "lang")))
    cutoffs = controlled_cutoffs(judged, labels, allowed, error)
    rows = word_statistics(docs.select("text", "lang", F.struct(*docs.columns).alias("row")))
    return rows.where(kept_by(cutoffs)).select("row.*")
