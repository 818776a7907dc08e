"""Near-duplicates by SimHash, found with anchor points.

Fingerprints of 64 bits that differ in at most four bits differ in at most one
bit on some third of their bits.  On each third the words of a covering code
serve as anchors: the first 15 bits use the Hamming code, of which every value
is at most one bit away, the rest stand for themselves.  A fingerprint is at
home at its nearest anchor and is also sent to every anchor where a
fingerprint one bit away can be at home.  So each close pair meets at the
home of either, and only fingerprints of one anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.pieces import text_batches
from orderlake.llm.storage import saved

THIRDS = ((0, 21), (21, 21), (42, 22))  # first bit and number of bits
CODED = 15
MAX_DISTANCE = 4


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """Bit i is 1 if it is set in over half of the XXH64 values (seed 42) of the word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:n - 1] + 1]).tolist()
    stops = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and ``bits``, the SimHash as a signed integer; 0 for a text without words or a null.

    A column ``version``, if there is one, is kept to tell rows with one id apart.
    """
    kept = [c for c in docs.columns if c in ("doc_id", "version")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_batches(batches, "text"):
            raw, ends = data.tobytes(), offsets.tolist()
            bits = [simhash(raw[a:b], shingle_words) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_pydict({**{c: rows.column(c) for c in kept}, "bits": pa.array(bits, pa.int64())})

    schema = ", ".join([*(f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept), "bits long"])
    return docs.select(*kept, "text").mapInArrow(run, schema)


def _nearest_codewords() -> np.ndarray:
    """For every value of 15 bits, the word of the Hamming code at most one bit away."""
    values, syndrome = np.arange(1 << CODED), np.zeros(1 << CODED, np.int64)
    for place in range(1, CODED + 1):
        syndrome ^= np.where(values >> (place - 1) & 1, place, 0)
    return np.where(syndrome > 0, values ^ (1 << np.maximum(syndrome - 1, 0)), values)


def anchors(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(home anchor on each third, every anchor that a value is sent to, its homes included and some repeated)."""
    nearest, homes, sent = _nearest_codewords(), [], []
    for third, (first, size) in enumerate(THIRDS):
        part = (bits.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << size) - 1)
        around = part[:, None] ^ np.array([0, *(1 << np.arange(size))])
        found = nearest[around & ((1 << CODED) - 1)] | around >> CODED << CODED | third << 32
        homes.append(found[:, :1])
        sent.append(found)
    return np.concatenate(homes, 1), np.concatenate(sent, 1)


def anchor_rows(values: DataFrame) -> DataFrame:
    """(anchor, home, bits): every anchor that ``bits`` is sent to, and whether it is at home there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 10_000):
                bits = batch.column("bits").slice(at, 10_000).to_numpy()
                homes, sent = anchors(bits)
                sent.sort(1)
                once = np.diff(sent, axis=1, prepend=-1) != 0
                home = (sent[:, :, None] == homes[:, None]).any(2)
                yield pa.RecordBatch.from_pydict({"anchor": sent[once], "home": home[once], "bits": np.repeat(bits, once.sum(1))})

    return values.select("bits").mapInArrow(run, "anchor long, home boolean, bits long")


def _forest(homes: np.ndarray, others: np.ndarray, max_distance: int) -> list[np.ndarray]:
    """Links that connect all values which close pairs between ``others`` and ``homes`` connect: no more than there are values."""
    links, group = [], np.arange(len(homes))
    for at in range(0, len(others), max(1, (1 << 21) // len(homes))):
        part = others[at:at + max(1, (1 << 21) // len(homes))]
        close = (np.bitwise_count(part[:, None] ^ homes) <= max_distance) & (part[:, None] != homes)
        row, col = np.nonzero(close)
        if not len(row):
            continue
        first = np.append(True, row[1:] != row[:-1])
        links.append(np.stack([part[row[first]], homes[col[first]]]))
        lead = col[first][np.cumsum(first) - 1]
        for a, b in np.stack([lead, col])[:, group[lead] != group[col]].T:
            if group[a] != group[b]:
                links.append(np.stack([homes[[a]], homes[[b]]]))
                group[group == group[b]] = group[a]
    return links


def close_links(values: DataFrame, max_distance: int = MAX_DISTANCE, hot_homes: int = 10_000) -> DataFrame:
    """(a, b): links between different ``bits`` that connect all pairs at most ``max_distance`` (up to 4) bits apart.

    Within an anchor a dense group gives one link for each member instead of
    all its pairs.  An anchor where more than ``hot_homes`` values are at home
    is split: its homes are dealt out, its other values go to every part.
    """
    rows = anchor_rows(values)
    hot = saved(rows.where("home").groupBy("anchor").agg((F.count("*") / hot_homes).cast("int").alias("more")).where("more > 0"))
    rows = rows.withColumn("part", F.lit(0))
    if not hot.isEmpty():
        parts = F.sequence(F.lit(0), F.coalesce("more", F.lit(0)))
        dealt = F.pmod(F.xxhash64("bits"), F.coalesce("more", F.lit(0)) + 1).cast("int")
        rows = rows.drop("part").join(hot, "anchor", "left").select("anchor", "home", "bits", F.explode(parts).alias("part"), dealt.alias("own"))
        rows = rows.select("anchor", (F.col("home") & (F.col("part") == F.col("own"))).alias("home"), "bits", "part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, homes = None, np.empty(0, np.uint64)
        for batch in batches:
            anchor, home, bits, part = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("anchor", "home", "bits", "part"))
            bits, links = bits.view(np.uint64), []
            cuts = np.flatnonzero((anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(bits)]):
                if key != (anchor[a], part[a]):
                    key, homes = (anchor[a], part[a]), np.empty(0, np.uint64)
                own = bits[a:b][home[a:b]]  # those at home come first
                if len(own):
                    homes = np.concatenate([homes, own])
                if len(homes) and (b - a > 1 or len(own) < b - a or len(homes) > 1):
                    links += _forest(homes, bits[a:b], max_distance)
            if links:
                a, b = np.concatenate(links, axis=1).view(np.int64)
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    met = rows.repartition("anchor", "part").sortWithinPartitions("anchor", "part", F.desc("home"))
    return met.mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Per row of ``docs``: doc_id, version if given, bits, component_id and root.

    ``component_id`` is the least doc_id linked to the row directly or through
    others; ``root`` names the group also where ids are repeated or null.

    Texts without words (null, empty, white space) share fingerprint 0 and so
    one group with whatever is close to it.  Equal fingerprints are compared
    once, however many rows have them.  Other columns are not read.
    """
    marked = saved(fingerprints(docs, shingle_words))
    values = saved(marked.groupBy("bits").agg(F.min("doc_id").alias("first")))
    groups = connected_components(saved(close_links(values.select("bits"), max_distance)))
    named = values.join(groups, values.bits == groups.node, "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(named.join(least, "root").select("bits", "component_id", "root"), "bits").select(*marked.columns, "component_id", "root")
