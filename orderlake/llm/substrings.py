"""Removal of long passages that an earlier document already has.

Documents are parsed by recompression: runs of equal words, then in each round
pairs of neighbours, get a name that depends on their content alone.  Half of
all names may open a pair and half may close one, so equal passages get equal
symbols inside wherever they stand.  Each symbol carries its context, the
words that settled its name and its borders; any copy of these words holds the
same symbol.

A long window can only repeat elsewhere if every symbol whose context lies in
it occurs elsewhere too.  Symbols found in one document alone so rule out most
windows; the rest are verified by their whole word sequence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.pieces import CLASSES, SPACE, different_pieces, mapped, text_batches
from orderlake.llm.storage import saved

WORD = re.compile(rb"[^ \t-\r]+")
ROUNDS = 7
FAR = 1 << 40  # the context of a symbol whose name a text's border settled
ODD = np.uint64(0x9E3779B97F4A7C15)
#: Odd factors of the two window sums.
BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def mixed(x: np.ndarray) -> np.ndarray:
    """Names with well spread bits."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(a 64-bit name for each word, where each text's words start and end)."""
    visible = mapped(CLASSES, data) != SPACE
    first = visible.copy()
    first[1:] &= ~visible[:-1]
    borders = offsets[:-1][np.diff(offsets) > 0]
    first[borders] = visible[borders]
    last = visible.copy()
    last[:-1] &= ~visible[1:] | first[1:]
    at = np.flatnonzero(first)
    lengths = np.flatnonzero(last)
    lengths += 1
    lengths -= at
    starts = np.cumsum(lengths)
    starts -= lengths
    ends, data = np.searchsorted(at, offsets), data[visible]
    del visible, first, last, at, lengths  # each as large as the text or larger
    codes, different = different_pieces(data, starts)
    names = np.fromiter((xxhash.xxh64_intdigest(w.as_buffer(), 1) for w in different), np.uint64, len(different))
    return names[codes] if len(codes) else names, ends


def symbols(names: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(name, text, first word and word after the last of its context) of each symbol after all rounds."""
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    low = np.arange(len(names))
    high = low + 1

    def beside(values: np.ndarray, same: np.ndarray, step: int, border: int) -> np.ndarray:
        """The value of the neighbour before (-1) or after (1); ``border`` where the text ends."""
        out = np.full(len(values), border)
        if step > 0:
            out[:-1][same] = values[1:][same]
        else:
            out[1:][same] = values[:-1][same]
        return out

    same = text[1:] == text[:-1]
    begins = np.append(True, ~(same & (names[1:] == names[:-1])))[:len(names)]
    at = np.flatnonzero(begins)
    lengths = np.diff(np.append(at, len(names)))
    before, after = beside(low, same, -1, -FAR), beside(high, same, 1, FAR)
    names, low, high, text = names[at], before[at], after[at + lengths - 1], text[at]
    names = np.where(lengths > 1, mixed(names + ODD * lengths.astype(np.uint64)), names)
    for turn in range(ROUNDS):
        opens = mixed(names + np.uint64(turn)) >> np.uint64(63) == 1
        same = text[1:] == text[:-1]
        pair = np.append(same & opens[:-1] & ~opens[1:], False)[:len(names)]
        closed = np.append(False, pair[:-1])[:len(names)]
        right, left = beside(high, same, 1, FAR), beside(low, same, -1, -FAR)
        high = np.where(opens, np.maximum(high, right), high)
        low = np.where(~opens & ~closed, np.minimum(low, left), low)
        following = np.append(names[1:], names[:1])
        names = np.where(pair, mixed(names * ODD + mixed(following)), names)
        names, low, high, text = (x[~closed] for x in (names, low, high, text))
    return names, text, low, high


def in_text(names: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Names that also tell texts apart."""
    return mixed(names + ODD * text.astype(np.uint64))


def window_sums(names: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Two sums of each window of ``length`` words that depend on the words and their order, not on the place."""
    out, n = [], len(names)
    for base in BASES:
        powers = np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)))
        back = np.cumprod(np.append(np.uint64(1), np.full(n, pow(base, -1, 1 << 64), np.uint64)))
        total = np.append(np.uint64(0), np.cumsum(mixed(names ^ np.uint64(base)) * powers[:-1], dtype=np.uint64))
        out.append(mixed((total[length:] - total[:-length]) * back[:n - length + 1]).view(np.int64))
    return tuple(out)


def without_words(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` without the words that ``gone`` marks; all else stays as it is.

    Of the white space before and after a removed passage one stays: the one with more line breaks.
    """
    starts, ends = np.array([word.span() for word in WORD.finditer(text)]).T.tolist()
    borders = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
    parts, at = [], 0
    for first, after in zip(borders[::2], borders[1::2]):
        left = ends[first - 1] if first else 0
        until = starts[after] if after < len(starts) else len(text)
        before, behind = text[left:starts[first]], text[ends[after - 1]:until]
        parts += text[at:left], before if not first or before.count(b"\n") > behind.count(b"\n") else behind
        at = until
    return b"".join([*parts, text[at:]])


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with ``text`` rid of repeated passages, and n_words and n_removed.

    A word goes if it lies in a window of ``window`` words that a document with
    a smaller ``doc_id`` has as well.  Windows are judged on the input, so the
    order of removal does not matter.  White space between the words left stays,
    and a text that loses none is unchanged.  Null texts have no words; rows without
    ``doc_id`` keep all their words and remove none elsewhere; rows that share
    an id are not earlier than each other.  Other columns are kept as they are.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rows, data, offsets in text_batches(batches, "text"):
            names, ends = words(data, offsets)
            yield rows, data, offsets, names, ends

    def name_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _, names, ends in parse(batches):
            found, text, low, high = symbols(names, ends)
            short = high - low <= window
            text = text[short]
            ids = rows.column("doc_id").to_numpy()[text]
            yield pa.RecordBatch.from_pydict({"name": found[short].view(np.int64), "doc_id": ids, "version": rows.column("version").to_numpy()[text]})

    def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows without a symbol that only one document has."""
        for rows, _, _, names, ends in parse(batches):
            found, text, low, high = symbols(names, ends)
            shared = rows.column("shared")
            owner = np.repeat(np.arange(len(rows)), shared.value_lengths().fill_null(0).to_numpy())
            known = np.isin(in_text(found, text), in_text(shared.flatten().to_numpy().view(np.uint64), owner))
            closed = np.zeros(len(names) + 1, np.int64)
            alone = (high - low <= window) & ~known
            np.add.at(closed, np.maximum(high[alone] - window, 0), 1)  # windows that start from there to `low` hold it
            np.add.at(closed, low[alone] + 1, -1)
            copied = rows.column("copied").fill_null(False).to_numpy(zero_copy_only=False)
            unnamed = rows.column("doc_id").is_null().to_numpy(zero_copy_only=False)
            last = np.where(copied | unnamed, -1, ends[1:] - window)
            free = (np.cumsum(closed[:-1]) == 0) & (np.arange(len(names)) <= np.repeat(last, np.diff(ends)))
            starts = np.flatnonzero(free)
            if len(starts):
                one, two = window_sums(names, window)
                text = np.searchsorted(ends, starts, "right") - 1
                yield pa.RecordBatch.from_pydict({
                    "one": one[starts], "two": two[starts], "doc_id": rows.column("doc_id").take(pa.array(text)),
                    "version": rows.column("version").take(pa.array(text)), "start": starts - ends[text],
                })

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_batches(batches, "text"):
            raw, ends, starts, out = data.tobytes(), offsets.tolist(), rows.column("starts"), []
            copied, given = rows.column("copied").to_pylist(), rows.column("text").is_valid().to_pylist()
            for i, (a, b) in enumerate(zip(ends, ends[1:])):
                text = raw[a:b]
                n = len(text.split())
                covers = np.zeros(n + 1, np.int64)
                if starts[i].is_valid:
                    first = starts[i].values.to_numpy()
                    np.add.at(covers, first, 1)
                    np.add.at(covers, first + window, -1)
                gone = np.cumsum(covers[:-1]) > 0
                if copied[i] and n >= window:
                    gone[:] = True
                removed = int(gone.sum())
                out.append((n, removed, (without_words(text, gone) if removed else text) if given[i] else None))
            n, removed, text = zip(*out)
            yield pa.RecordBatch.from_pydict({"rest": rows.column("rest"), "n_words": n, "n_removed": removed, "kept": pa.array(text, pa.binary()).cast(pa.string())})

    key = ["doc_id", "version"]
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    named = texts.where("doc_id is not null").mapInArrow(name_symbols, "name long, doc_id long, version long")
    shared = named.groupBy("name").agg(F.min("version").alias("one"), F.max("version").alias("other")).where("one <> other").select("name")
    rows = texts.select(*key)
    whole = rows.groupBy("version").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = rows.join(whole, "version").where("doc_id > first").select(*key, F.lit(None).cast("long").alias("name"), F.lit(True).alias("copied"))
    lists = named.join(shared, "name").select(*key, "name", F.lit(False).alias("copied")).union(copies)
    lists = saved(lists.groupBy(*key).agg(F.collect_set("name").alias("shared"), F.max("copied").alias("copied")))
    rest = F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("rest")
    marked = docs.select("doc_id", "text", F.xxhash64("text").alias("version"), rest).join(lists, key, "left")
    windows = marked.mapInArrow(open_windows, "one long, two long, doc_id long, version long, start long")
    first = windows.groupBy("one", "two").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("one", "two", "first")
    repeats = windows.join(first, ["one", "two"]).where("doc_id > first").groupBy(*key).agg(F.collect_set("start").alias("starts"))
    given = marked.join(repeats, key, "left").select("rest", "text", "starts", "copied")
    kind = given.schema["rest"].dataType.simpleString()
    left = given.mapInArrow(keep, f"rest {kind}, n_words long, n_removed long, kept string")
    return left.select(*[F.col("kept").alias("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns], "n_words", "n_removed")
