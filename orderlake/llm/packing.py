"""Fill training sequences with documents that lie close to each other.

Each document becomes a hashed word vector, projected to a few dimensions;
its place on a Hilbert curve through that space is the sort key.  A range
sort brings neighbours together, and each partition then fills sequences
along the curve.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderlake.llm.pieces import different_pieces, piece_starts, text_batches, tokenizer_ids, with_end_id
from orderlake.llm.storage import saved

DIMENSIONS, LEVELS, HASH_BITS = 4, 12, 14


def word_vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A vector of length 1 for each text: its hashed word counts under a fixed random projection."""
    projection = np.random.default_rng(7).standard_normal((1 << HASH_BITS, DIMENSIONS)).astype(np.float32)
    starts = piece_starts(data, offsets)
    codes, different = different_pieces(data, starts)
    hashed = np.fromiter((xxhash.xxh64_intdigest(word.lstrip()) >> 64 - HASH_BITS for word in different.to_pylist()), np.int64, len(different))
    vectors = np.zeros((len(offsets) - 1, DIMENSIONS), np.float32)
    first = np.searchsorted(starts, offsets[:-1])
    filled = np.diff(offsets) > 0
    if filled.any():
        vectors[filled] = np.add.reduceat(projection[hashed[codes]], first[filled])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def hilbert_keys(vectors: np.ndarray) -> np.ndarray:
    """Places of points of [-1, 1]^d on a Hilbert curve with 2^LEVELS cells a side."""
    top = 1 << (LEVELS - 1)
    axes = [np.clip((v + 1) * top, 0, 2 * top - 1).astype(np.int64) for v in vectors.T]
    side = top
    while side > 1:  # undo the turns and mirrorings of the larger cells
        inner = side - 1
        for i, axis in enumerate(axes):
            far = (axis & side) > 0
            swap = np.where(far, 0, (axes[0] ^ axis) & inner)
            axes[0] = np.where(far, axes[0] ^ inner, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
        side >>= 1
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(LEVELS - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    keys = np.zeros_like(axes[0])
    for bit in range(LEVELS - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turn) >> bit & 1)
    return keys


@F.arrow_udf(LongType())
def curve_key(texts: pa.Array) -> pa.Array:
    """Where each text lies on the curve; null and empty texts lie at the middle of the space."""
    rows = pa.RecordBatch.from_arrays([texts], ["text"])
    keys = [hilbert_keys(word_vectors(data, offsets)) for _, data, offsets in text_batches(iter([rows]), "text")]
    return pa.array(np.concatenate([np.empty(0, np.int64), *keys]))


def cut(fragments: dict[str, np.ndarray], ids: np.ndarray, lengths: np.ndarray, first_sequence: int) -> pa.RecordBatch:
    """Lay ``ids`` out in sequences of the given lengths; one row for each piece of a document in a sequence."""
    bounds, sequences = (np.concatenate([[0], np.cumsum(x)]) for x in (fragments["length"], lengths))
    cuts = np.union1d(bounds[bounds < sequences[-1]], sequences)
    begin, end = cuts[:-1], cuts[1:]
    fragment, sequence = (np.searchsorted(x, begin, "right") - 1 for x in (bounds, sequences))
    raw = ids.astype("<u4")
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(fragments["doc_id"][fragment], mask=fragments["unnamed"][fragment]),
        "start": fragments["start"][fragment] + begin - bounds[fragment], "length": end - begin,
        "ids_crc32": pa.array([zlib.crc32(raw[a:b]) for a, b in zip(begin.tolist(), end.tolist())], pa.int64()),
        "doc_tokens": fragments["doc_tokens"][fragment], "sequence_id": first_sequence + sequence, "offset": begin - sequences[sequence],
    })


def pack(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents in sequences of ``sequence_tokens`` ids, neighbours on the curve together.

    Every id of every ``text`` (and ``end_id`` after it) lies in exactly one
    piece; a null or empty text is its end id alone.  Each partition fills its
    sequences completely; what is left at its end goes to at most one sequence
    for each smaller power of two, so nothing is padded.  Documents on one spot
    of the curve (copies) are ordered and dealt out by ``doc_id``.  A repeated
    or null ``doc_id`` is packed like any other; other columns are not read.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = tokenizer_ids(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 33
        left, left_ids = None, np.empty(0, np.int32)
        for rows, data, offsets in text_batches(batches, "text"):
            ids, ends = with_end_id(*store.lookup(data, offsets), end_id)
            lengths, named = np.diff(ends), rows.column("doc_id")
            new = {"doc_id": named.fill_null(0).to_numpy(), "unnamed": named.is_null().to_numpy(zero_copy_only=False), "start": np.zeros_like(lengths), "length": lengths, "doc_tokens": lengths}
            left = {k: np.concatenate([left[k], v]) for k, v in new.items()} if left else new
            left_ids = np.concatenate([left_ids, ids])
            full = len(left_ids) // sequence_tokens
            if full:
                yield cut(left, left_ids, np.full(full, sequence_tokens), sequence)
                sequence, used = sequence + full, full * sequence_tokens
                ends = np.cumsum(left["length"])
                keep = ends > used
                gone = np.maximum(0, used - (ends - left["length"])[keep])
                left = {k: v[keep] for k, v in left.items()}
                left |= {"start": left["start"] + gone, "length": left["length"] - gone}
                left_ids = left_ids[used:]
        if len(left_ids):
            yield cut(left, left_ids, np.array([1 << b for b in range(sequence_tokens.bit_length(), -1, -1) if len(left_ids) >> b & 1]), sequence)

    keyed = saved(docs.select("doc_id", "text", curve_key("text").alias("_key")))  # else the range sort computes the keys twice
    return keyed.repartitionByRange("_key", "doc_id").sortWithinPartitions("_key", "doc_id").mapInArrow(fill, schema)
