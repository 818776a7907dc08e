"""Where the tokens of two tokenizers line up, and how often each pair of ids does.

Both token sequences of a text cover the same bytes.  Where a token of each ends
at one byte, the text can be cut; between two cuts lies a group of tokens that
belong together.  Cuts are found by divide and conquer: look for a common end
near the middle, split there, and go on in both halves until none is left.

Neither tokenizer has a token that goes on from a visible character into a
space, so a text falls apart there, and every different stretch is aligned once.
"""

from __future__ import annotations

import hashlib
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlake.llm.pieces import different_pieces, piece_starts, text_batches
from orderlake.llm.storage import saved

CHUNK_BYTES = 16 << 20


def shared_cuts(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """(tokens of ``a``, tokens of ``b``) up to each common end; both lists hold rising token ends and share the last."""
    cuts, open_ = [], [(0, len(a), 0, len(b))] if a else []
    while open_:
        a0, a1, b0, b1 = open_.pop()
        if a1 - a0 == 1 or b1 - b0 == 1:
            cuts.append((a1, b1))
            continue
        middle = (a0 + a1 - 1) // 2
        for step in range(a1 - a0):  # the middle, then its neighbours on both sides by turns
            i = middle + (step + 1) // 2 * (1 if step % 2 else -1)
            if a0 <= i < a1 - 1:
                j = bisect_left(b, a[i], b0, b1 - 1)
                if j < b1 - 1 and b[j] == a[i]:
                    open_ += [(i + 1, a1, j + 1, b1), (a0, i + 1, b0, j + 1)]
                    break
        else:
            cuts.append((a1, b1))
    return cuts


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(others)}


class Aligner:
    """Aligns stretches of text, and keeps nothing of them."""

    def __init__(self, byte_level_path: str, piece_path: str):
        self.first, self.second = Tokenizer.from_file(byte_level_path), SentencePieceProcessor(model_file=piece_path)
        self.first.encode_special_tokens = True  # their names inside a text are ordinary text
        single = byte_characters()
        self.first_bytes = {i: bytes(single[c] for c in token) if set(token) <= single.keys() else b"" for token, i in self.first.get_vocab().items()}
        model = self.second
        self.second_bytes = [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ]

    def part(self, text: bytes, first: list[int], second: list[int]) -> tuple[int, int, str, list[int]] | None:
        """(how many tokens both have, groups as text, ids that end together); None if the tokens do not give back the bytes."""
        a, b = list(map(self.first_bytes.__getitem__, first)), list(map(self.second_bytes.__getitem__, second))
        if b"".join(a) != text or b"".join(b) != text:
            return None
        cuts = shared_cuts(list(accumulate(map(len, a))), list(accumulate(map(len, b))))
        names, others, groups, i, j = list(map(str, first)), list(map(str, second)), [], 0, 0
        for k, m in cuts:
            groups.append(",".join(names[i:k]) + "|" + ",".join(others[j:m]))
            i, j = k, m
        return len(first), len(second), ";".join(groups), [first[k - 1] << 32 | second[m - 1] for k, m in cuts]

    def align(self, texts: pa.Array, at_once: int = 5_000) -> tuple[np.ndarray, list[str], np.ndarray]:
        """For each text (tokens of both, groups), the groups as text, and the pairs of ids that end together, one text after the other.

        All texts start with a space, which the second tokenizer puts there by
        itself.  Texts that their tokens do not give back have -1 tokens and no groups.
        """
        counts, names, pairs = np.zeros((len(texts), 3), np.int64), [], array("q")
        lone = self.second.piece_to_id("▁")  # a space alone: for an empty text the model adds none
        for at in range(0, len(texts), at_once):
            part = texts.slice(at, at_once).to_pylist()
            decoded = [t.decode() for t in part]
            first = self.first.encode_batch_fast(decoded, add_special_tokens=False)
            second = self.second.encode([t[1:] for t in decoded], num_threads=1)
            for n, (text, a, b) in enumerate(zip(part, first, second), at):
                n_a, n_b, groups, linked = self.part(text, a.ids, b if len(text) > 1 else [lone]) or (-1, -1, "", [])
                counts[n] = n_a, n_b, len(linked)
                names.append(groups)
                pairs.extend(linked)
        return counts, names, np.frombuffer(pairs, np.int64)


@lru_cache(1)
def aligner(byte_level_path: str, piece_path: str) -> Aligner:
    """One for each Python worker."""
    return Aligner(byte_level_path, piece_path)


def stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the stretches start: at each text, and at a space after a visible character."""
    starts = piece_starts(data, offsets)
    return starts[(data[starts] == 0x20) | np.isin(starts, offsets)]


def _align(batches: Iterator[pa.RecordBatch], paths: tuple[str, str], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A row for each document, and one for each chunk of documents with its different pairs and their counts."""
    align, chunk = aligner(*paths), TaskContext.get().partitionId() << 33
    for batch, data, offsets in text_batches(batches, "text", CHUNK_BYTES):
        starts = stretches(data, offsets)
        codes, different = different_pieces(data, starts)
        counts, names, linked = align.align(different)
        # each different pair of the chunk gets a number, and each different stretch the numbers of its pairs
        pairs, numbers = np.unique(linked, return_inverse=True)
        exact, sizes = counts[:, 0] >= 0, counts[:, 2]
        begins = np.concatenate([[0], np.cumsum(sizes)])
        used, rows = np.zeros(len(pairs), np.int64), []
        ends = np.searchsorted(starts, offsets)
        for doc_id, length, a, b in zip(batch.column("doc_id").to_pylist(), np.diff(offsets), ends[:-1], ends[1:]):
            mine = codes[a:b]
            if length < 2 or not exact[mine].all():  # the space alone, or tokens that do not give back the text
                rows.append((doc_id, 0, 0, 0, "", b""))
                continue
            n = sizes[mine]
            links = numbers[np.arange(n.sum()) + np.repeat(begins[mine] - np.cumsum(n) + n, n)]
            used += np.bincount(links, minlength=len(used))
            groups = ";".join([names[i] for i in mine.tolist()])
            rows.append((doc_id, *counts[mine].sum(0).tolist(), hashlib.sha256(groups.encode()).hexdigest(), links.astype("<u4").tobytes()))
        columns = dict(zip(schema.names[1:7], zip(*rows)))
        yield pa.RecordBatch.from_pydict({"chunk": [chunk] * len(rows), **columns, "pairs": [None] * len(rows), "counts": [None] * len(rows)}, schema)
        yield pa.RecordBatch.from_pydict({n: [v] for n, v in zip(schema.names, (chunk, *[None] * 6, pairs, used))}, schema)
        chunk += 1


def align(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 for every row.

    The first tokenizer reads a space and the ``text``, the second puts that
    space there itself.  ``n_links`` counts tokens of both that end together,
    ``count_sum`` adds up how often each linked pair of ids is linked in all
    documents, and ``n_best`` counts the links whose pair is the most frequent of
    its second id.  Null and empty texts, and those that the second tokenizer
    changes, have no tokens: zeros and an empty digest.  Other columns are not read.
    """
    schema = pa.schema([
        ("chunk", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
        ("groups_sha256", pa.string()), ("links", pa.binary()), ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
    ])
    spaced = docs.select(F.col("doc_id").cast("long"), F.concat(F.lit(" "), F.coalesce("text", F.lit(""))).alias("text"))
    aligned = saved(spaced.mapInArrow(
        lambda batches: _align(batches, (byte_level_path, piece_path), schema),
        "chunk long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary, pairs array<long>, counts array<long>",
    ))
    listed = aligned.where("pairs is not null").select("chunk", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "pair"))
    listed = listed.select("chunk", "place", F.col("pair.pairs").alias("pair"), F.col("pair.counts").alias("used"))
    count = listed.groupBy("pair").agg(F.sum("used").alias("count")).withColumn("second", F.expr("pair & 4294967295"))
    highest = count.groupBy("second").agg(F.max("count").alias("highest"))
    rated = count.join(highest, "second").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    rated = listed.join(rated, "pair").select(F.col("chunk").alias("of_chunk"), "place", "count", "best")

    def add_up(_: tuple, rows: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs["place"].to_numpy())
        count, best = (pairs[name].to_numpy()[order].astype(np.int64) for name in ("count", "best"))
        found = [np.frombuffer(links, "<u4") for links in rows["links"].to_pylist()]
        kept = rows.select(["doc_id", "n_a", "n_b", "n_groups"])
        for name, values in (("n_links", [len(x) for x in found]), ("n_best", [int(best[x].sum()) for x in found]), ("count_sum", [int(count[x].sum()) for x in found])):
            kept = kept.append_column(name, pa.array(values, pa.int64()))
        return kept.append_column("groups_sha256", rows["groups_sha256"])

    rows = aligned.where("pairs is null").select("chunk", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links")
    return rows.groupBy("chunk").cogroup(rated.groupBy("of_chunk")).applyInArrow(
        add_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )
