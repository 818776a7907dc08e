"""Exact BM25 top-k search over an inverted index with block-max pruning.

The index comes in shards of bounded size, in which similar documents share a
block.  The highest weight of every frequent term in a block, and the best sum of
the rarer terms there, add up to a bound for each query and block; only blocks
whose bound reaches the query's k-th best score so far are looked into.

The search goes in rounds over more and more documents.  Each starts from the
k-th best scores of the one before, so a shard returns only documents that may
still count, and their number hardly grows with the number of shards.  Term and
length statistics cover all documents, so all results merge exactly.

The last round, with most documents, reads the texts where they are.  The queries'
weighted terms are written to the shared folder, from where every task reads them
a few hundred at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.pieces import LOWER, mapped, text_batches
from orderlake.llm.storage import saved, shared_folder
from orderlake.llm.substrings import words

K1, B = 1.2, 0.75
BLOCK_DOCS = 64
#: So many of a shard's most frequent terms are kept as rows of a matrix, which is faster than a long posting list.
MATRIX_TERMS = 1024


def term_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(different terms in order, and for each term and text that has it: term number, text, count; the texts' lengths in words)."""
    names, ends = words(mapped(LOWER, data), offsets)
    coded = pa.array(names.view(np.int64)).dictionary_encode()
    terms, texts = coded.dictionary.to_numpy(), len(ends) - 1
    order = np.argsort(terms)
    number = np.empty(len(terms), np.int64)
    number[order] = np.arange(len(terms))
    del names
    pairs = number[coded.indices.to_numpy()]  # one number for each word of the texts: changed in place
    del coded
    pairs *= texts
    pairs += np.repeat(np.arange(texts), np.diff(ends))
    pairs.sort()
    at = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
    return terms[order], *np.divmod(pairs[at], max(texts, 1)), np.diff(at, append=len(pairs)), np.diff(ends)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_batches(batches, "text"):
        terms, term, text, count, _ = term_counts(data, offsets)
        yield pa.RecordBatch.from_pydict({"query_id": rows.column("doc_id").take(pa.array(text)), "term": terms[term], "count": count})


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, offsets in text_batches(batches, "text", 16 << 20):
        terms, term, _, _, lengths = term_counts(data, offsets)
        docs = np.append(np.bincount(term, minlength=len(terms)), len(lengths))
        yield pa.RecordBatch.from_pydict({"term": pa.array(np.append(terms, 0), mask=np.arange(len(docs)) == len(terms)), "docs": docs, "words": np.append(np.zeros_like(terms), lengths.sum())})


def runs(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``first``, ``first + 1``, ... of each run of ``counts``, one run after the other."""
    return np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)


def similar_together(weights: np.ndarray, lengths: np.ndarray, groups: int = 16, rounds: int = 5) -> np.ndarray:
    """An order of the documents in which those with similar words and lengths are neighbours (k-means on the directions); changes ``weights``."""
    directions = weights[:len(lengths)]
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-9)
    centres = directions[np.linspace(0, len(directions) - 1, groups).astype(int)]
    for _ in range(rounds):
        group = (directions @ centres.T).argmax(1)
        centres = (group == np.arange(groups)[:, None]).astype(np.float32) @ directions
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return np.lexsort((lengths, group))


class Shard:
    """The inverted index of some documents, similar ones in the same block.

    Frequent terms have a matrix of weights in single precision, the others have
    posting lists.  These find the candidates, whose scores are then added up exactly
    from the documents' own lists of frequent terms.
    """

    def __init__(self, doc_ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, mean_length: float):
        self.terms, term, doc, count, lengths = term_counts(data, offsets)
        self.blocks = len(doc_ids) // BLOCK_DOCS + 1
        weight = count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[doc] / mean_length))
        often = np.zeros(len(self.terms), bool)
        often[np.argsort(-np.bincount(term, minlength=len(self.terms)), kind="stable")[:MATRIX_TERMS]] = True
        self.row = np.where(often, np.cumsum(often) - 1, -1)
        dense = often[term]
        column = self.row[term[dense]]
        order = similar_together(self._matrix(doc[dense], column, weight[dense]), lengths)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.doc_ids, doc = doc_ids[order], place[doc]
        matrix = self._matrix(doc[dense], column, weight[dense])
        self.quick = np.ascontiguousarray(matrix.reshape(self.blocks, BLOCK_DOCS, -1).transpose(0, 2, 1))
        self.highest = self.quick.max(2).T
        self.doc, self.weight = doc[~dense], weight[~dense]
        self.begin = np.searchsorted(term[~dense], np.arange(len(self.terms) + 1))
        by_doc = np.argsort(doc[dense], kind="stable")
        self.column, self.heavy = column[by_doc], weight[dense][by_doc]
        self.ends = np.searchsorted(doc[dense][by_doc], np.arange(len(doc_ids) + 1))

    def _matrix(self, doc: np.ndarray, column: np.ndarray, weight: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.blocks * BLOCK_DOCS, int(self.row.max(initial=-1)) + 1), np.float32)
        matrix[doc, column] = weight
        return matrix

    def _exact(self, asked: np.ndarray, query: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """What the frequent terms add to the score of each pair of a query and a document."""
        sizes = self.ends[doc + 1] - self.ends[doc]
        cell = runs(self.ends[doc], sizes)
        return np.bincount(np.repeat(np.arange(len(doc)), sizes), asked[np.repeat(query, sizes), self.column[cell]] * self.heavy[cell], len(doc))

    def top(self, query: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, doc_id, score) of the ``k`` best of each query; equal scores by the lower id.

        ``query``, ``terms`` and ``weights`` hold all terms of all queries.  ``least``
        is a score for each query that ``k`` other documents reach, or 0; lower ones
        are left out.
        """
        queries = len(least)
        place = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        known = self.terms[place] == terms if len(self.terms) else np.zeros(len(terms), bool)
        query, place, weights = query[known], place[known], weights[known]
        row = self.row[place]
        asked = np.zeros((queries, len(self.highest)))
        asked[query[row >= 0], row[row >= 0]] = weights[row >= 0]
        quick = asked.astype(np.float32)
        query, place, weights = query[row < 0], place[row < 0], weights[row < 0]
        sizes = self.begin[place + 1] - self.begin[place]
        posting = runs(self.begin[place], sizes)
        added = np.repeat(weights, sizes)
        added *= self.weight[posting]
        cell = self.doc[posting]
        del posting
        cell += np.repeat(query * (self.blocks * BLOCK_DOCS), sizes)
        listed = np.bincount(cell, added, queries * self.blocks * BLOCK_DOCS).reshape(queries, self.blocks, BLOCK_DOCS)
        del cell, added
        bounds = quick @ self.highest + listed.max(2)
        scores = np.zeros(listed.shape, np.float32)
        flat = scores.reshape(queries, -1)
        floor = least[:, None] * (1 - 1e-4)  # less what single precision may have taken away

        def visit(chosen: np.ndarray) -> None:
            for b in np.flatnonzero(chosen.any(0)):
                who = np.flatnonzero(chosen[:, b])
                scores[who, b] = quick[who] @ self.quick[b] + listed[who, b]

        def raised() -> np.ndarray:
            """``floor``, or what the k-th best score so far makes of it where that is higher."""
            return np.maximum(floor, np.partition(flat, -k, 1)[:, -k, None] * (1 - 1e-4)) if flat.shape[1] > k else floor

        left = (bounds > 0) & (bounds >= floor * (1 - 1e-4))
        if not least.all():
            first = left & (bounds >= np.partition(bounds, -min(2, self.blocks), 1)[:, -min(2, self.blocks), None])
            visit(first)
            floor = raised()
            left &= ~first & (bounds >= floor * (1 - 1e-4))
        visit(left)
        if not least.all():
            floor = raised()
        query, doc = np.nonzero((flat > 0) & (flat >= floor))
        exact = np.concatenate([np.empty(0), *(self._exact(asked, query[i:i + 4096], doc[i:i + 4096]) for i in range(0, len(query), 4096))])
        ids, found = self.doc_ids[doc], np.round(exact + listed.reshape(queries, -1)[query, doc], 6)
        order = np.lexsort((ids, -found, query))
        order = order[found[order] >= least[query[order]]]
        query, ids, found = query[order], ids[order], found[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[best], ids[best], found[best]


def round_limits(count: int, first: int = 4096, growth: int = 4) -> list[int]:
    """How many of ``count`` documents are searched after each round: few at first, then ``growth`` times as many."""
    limits = [count]
    while limits[0] > first:
        limits.insert(0, limits[0] // growth)
    return limits


def top_documents(queries: DataFrame, docs: DataFrame, k: int = 10, shard_bytes: int = 16 << 20, block_queries: int = 125, first_docs: int = 4096) -> DataFrame:
    """(query_id, rank, doc_id, score): the ``k`` best documents for the whole text of each query.

    ``queries`` and ``docs`` have doc_id and text.  A document may find itself.
    Queries without words, and terms that no document has, find nothing; null
    texts have no words; rows without doc_id are left out, and so are repeated
    rows of one query.  A task holds the index of ``shard_bytes`` of text and
    ``block_queries`` queries at a time.  The first round searches about ``first_docs``
    documents at most.
    """
    spark = docs.sparkSession
    docs, queries = (x.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text") for x in (docs, queries))
    counted = saved(docs.mapInArrow(_frequencies, "term long, docs long, words long").groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")))
    total = counted.where("term is null").first()
    count, length = (total.docs, max(total.words / total.docs, 1.0)) if total else (0, 1.0)
    rarity = F.log1p((count - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    asked = queries.mapInArrow(_terms, "query_id long, term long, count long").groupBy("query_id", "term").agg(F.max("count").alias("count")).join(counted, "term")
    asked = saved(asked.groupBy("query_id").agg(F.collect_list("term").alias("terms"), F.collect_list(F.col("count") * rarity).alias("weights")))
    best = spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    place, searched, limits = F.pmod(F.xxhash64("doc_id"), F.lit(max(count, 1))), 0, round_limits(count, first_docs)
    for limit in limits:
        folder = f"{shared_folder(spark)}/queries-{uuid.uuid4().hex}"
        reached = best.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
        asked.join(reached, "query_id", "left").select("query_id", "terms", "weights", F.coalesce("least", F.lit(0.0)).alias("least")).write.parquet(folder)
        some = docs.where((place >= searched) & (place < limit)) if limit < count else docs.where(place >= searched)
        if limit < count:  # few documents of each file: put them together, as every shard takes all queries
            some = some.repartition((limit - searched) // first_docs + 1)
        found = some.mapInArrow(_search(folder, length, k, shard_bytes, block_queries), "query_id long, doc_id long, score double")
        best = best.drop("rank").unionByName(found).select("query_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)
        if limit < count:
            best, searched = saved(best), limit
    return best


def _search(folder: str, mean_length: float, k: int, shard_bytes: int, block_queries: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The search of all queries in ``folder`` through batches of documents."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for rows, data, offsets in text_batches(batches, "text", shard_bytes):
            shard = Shard(rows.column("doc_id").to_numpy(), data, offsets, mean_length)
            pa.default_memory_pool().release_unused()  # what counting the words took
            for block in ds.dataset(root, filesystem=system, format="parquet").to_batches(batch_size=block_queries, batch_readahead=1, fragment_readahead=1):
                if len(block):
                    terms, weights = block.column("terms"), block.column("weights").flatten().to_numpy()
                    query = np.repeat(np.arange(len(block)), terms.value_lengths().to_numpy())
                    query, doc, score = shard.top(query, terms.flatten().to_numpy(), weights, k, block.column("least").to_numpy())
                    yield pa.RecordBatch.from_pydict({"query_id": block.column("query_id").take(pa.array(query)), "doc_id": doc, "score": score})

    return search
