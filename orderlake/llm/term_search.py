"""Ranked search term by term, with a limit on new accumulators.

Every task turns a batch of documents into posting lists for the terms that
the queries ask for.  A query goes through its terms from the rarest on and
adds each posting to the accumulator of its document.  Once all remaining terms
together could not lift a new document to the k-th best partial score, no
accumulators are added; those that exist still get every remaining term, so
their scores are exact.  Term and length statistics cover all documents, so
the results of all batches merge exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from orderlake.llm.pieces import LOWER, text_batches

#: Bytes of terms: letters, digits and everything beyond ASCII.
TERM = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
BATCH_BYTES = 16 << 20


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """(all terms of all texts in order, A-Z lower-cased; how many each text has)."""
    inside = TERM[data]
    first = inside & ~np.append(False, inside[:-1])[:len(inside)]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    bounds = np.append((np.cumsum(inside) - 1)[starts], inside.sum()).astype(np.int64)
    found = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(LOWER[data[inside]])])
    return found, np.diff(np.searchsorted(starts, offsets))


def postings(data: np.ndarray, offsets: np.ndarray, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(term, text, count) of each term of ``vocabulary`` in each text, by term and text; and the texts' lengths in terms."""
    found, lengths = terms(data, offsets)
    code = pc.fill_null(pc.index_in(found, vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(lengths)), lengths)
    pairs, counts = np.unique((code * len(lengths) + text)[code >= 0], return_counts=True)
    return *np.divmod(pairs, max(len(lengths), 1)), counts, lengths


@dataclass
class Queries:
    """Queries over a shared vocabulary: the terms of each, rarest first, with their weights times repeats."""

    rows: list[Row]
    vocabulary: pa.Array
    counts: list[dict[int, int]]
    plans: list[tuple[np.ndarray, np.ndarray]] | None = None

    @classmethod
    def read(cls, rows: list[Row]) -> Queries:
        raw = [(row.text or "").encode() for row in rows]
        found, lengths = terms(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
        coded = found.dictionary_encode()
        codes, ends = coded.indices.to_numpy(zero_copy_only=False), np.cumsum([0, *lengths])
        counts = [dict(zip(*(x.tolist() for x in np.unique(codes[a:b], return_counts=True)))) for a, b in zip(ends[:-1], ends[1:])]
        return cls(rows, coded.dictionary, counts)

    def weigh(self, documents: int, frequency: dict[int, int]) -> None:
        """Set the order and weights of the terms; those that no document has are left out."""
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for t, df in frequency.items()}
        self.plans = []
        for counts in self.counts:
            order = sorted((t for t in counts if t in weight), key=lambda t: (frequency[t], t))
            self.plans.append((np.array(order, np.int64), np.array([weight[t] * counts[t] for t in order], np.int64)))


class PostingLists:
    """What each term adds to the score of each text that has it, for weight 1, in 64-bit integers."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, vocabulary: pa.Array, documents: int, total_terms: int):
        term, self.text, count, lengths = postings(data, offsets, vocabulary)
        damping = 25 + 75 * lengths * documents // max(total_terms, 1)
        self.value = 1_000_000_000 * count // (1000 * count + 8 * damping[self.text])
        self.begin = np.searchsorted(term, np.arange(len(vocabulary) + 1))
        self.most = np.zeros(len(vocabulary), np.int64)
        np.maximum.at(self.most, term, self.value)
        self.texts = len(lengths)

    def accumulate(self, order: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """(texts, scores) of all that can be among the ``k`` best; ``floor`` is a score that ``k`` others have already."""
        left = np.cumsum((weights * self.most[order])[::-1])[::-1]
        scores, at = np.zeros(self.texts, np.int64), 0
        while at < len(order) and left[at] >= floor:  # an equal score can still win by its id
            a, b = self.begin[order[at]], self.begin[order[at] + 1]
            scores[self.text[a:b]] += weights[at] * self.value[a:b]
            at += 1
            if b > a and self.texts >= k:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
        kept = np.flatnonzero(scores)
        scores = scores[kept]
        for term, weight in zip(order[at:].tolist(), weights[at:].tolist()):
            a, b = self.begin[term], self.begin[term + 1]
            if a < b and len(kept):
                place = np.minimum(np.searchsorted(self.text[a:b], kept), b - a - 1) + a
                scores += np.where(self.text[place] == kept, weight * self.value[place], 0)
        return kept, scores


def query_blocks(queries: DataFrame, most_bytes: int) -> Iterator[list[Row]]:
    """The different queries, ``most_bytes`` of text at a time; a longer one comes alone."""
    block, size = [], 0
    for row in queries.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        length = len(row.text.encode())
        if block and size + length > most_bytes:
            yield block
            block, size = [], 0
        block.append(row)
        size += length
    if block:
        yield block


def statistics(docs: DataFrame, queries: Queries) -> tuple[int, int, dict[int, int]]:
    """(documents with a term, all their terms, how many documents have each term of the queries)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, filled, total = np.zeros(len(queries.vocabulary), np.int64), 0, 0
        for _, data, offsets in text_batches(batches, "text", BATCH_BYTES):
            term, _, _, lengths = postings(data, offsets, queries.vocabulary)
            frequency += np.bincount(term, minlength=len(frequency))
            filled, total = filled + int((lengths > 0).sum()), total + int(lengths.sum())
        some = np.flatnonzero(frequency)
        yield pa.RecordBatch.from_pydict({"term": np.append(some, [-1, -2]), "docs": np.append(frequency[some], [filled, total])})

    sums = docs.select("text").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    found = {row.term: row.docs for row in sums.collect()}  # at most one row for each term of the queries
    return found.pop(-1, 0), found.pop(-2, 0), found


def top_documents(queries: DataFrame, docs: DataFrame, k: int = 10, block_bytes: int = 4 << 20) -> DataFrame:
    """item_id, rank (from 1), doc_id and score: the ``k`` best documents with a score above 0 for each query.

    ``queries`` has item_id and text, ``docs`` has doc_id and text; other columns
    are not read.  Equal scores rank by the lower doc_id.  Equal query rows are
    one query; different texts under one item_id are ranked each on their own.
    Null texts have no terms, and a document without doc_id is left out.  The
    documents are read twice for every ``block_bytes`` of queries.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    item = queries.schema["item_id"].dataType.simpleString()
    blocks = [_search(docs, Queries.read(rows), k, item, number) for number, rows in enumerate(query_blocks(queries, block_bytes))]
    found = docs.sparkSession.createDataFrame([], f"block int, query int, item_id {item}, doc_id long, score long")
    for block in blocks:
        found = found.unionAll(block)
    rank = F.row_number().over(Window.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, queries: Queries, k: int, item: str, number: int) -> DataFrame:
    documents, total, frequency = statistics(docs, queries)
    queries.weigh(documents, frequency)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries.rows)
        for rows, data, offsets in text_batches(batches, "text", BATCH_BYTES):
            lists, ids = PostingLists(data, offsets, queries.vocabulary, documents, total), rows.column("doc_id").to_numpy()
            for q, (order, weights) in enumerate(queries.plans):
                old_ids, old_scores = best[q]
                texts, scores = lists.accumulate(order, weights, k, int(old_scores[-1]) if len(old_scores) == k else 1)
                if len(texts):
                    merged, scores = np.append(old_ids, ids[texts]), np.append(old_scores, scores)
                    first = np.lexsort((merged, -scores))[:k]
                    best[q] = merged[first], scores[first]
        sizes = [len(ids) for ids, _ in best]
        yield pa.RecordBatch.from_pydict({
            "query": np.repeat(np.arange(len(best), dtype=np.int32), sizes),
            "doc_id": np.concatenate([np.empty(0, np.int64), *(ids for ids, _ in best)]),
            "score": np.concatenate([np.empty(0, np.int64), *(scores for _, scores in best)]),
        })

    found = docs.mapInArrow(search, "query int, doc_id long, score long")
    names = docs.sparkSession.createDataFrame([(q, row.item_id) for q, row in enumerate(queries.rows)], f"query int, item_id {item}")
    return found.join(F.broadcast(names), "query").select(F.lit(number).alias("block"), "query", "item_id", "doc_id", "score")
