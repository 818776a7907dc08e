"""Cut texts into short pieces that a tokenizer handles one by one.

The split patterns of byte-level and word-end BPE tokenizers always break a
text at some places: before white space that follows a visible character, and
between a letter or digit and punctuation.  Cutting there and encoding each
*different* piece once gives the ids of the whole text, at the cost of its
vocabulary instead of its length.  Wherever a rule could be in doubt
(apostrophes, combining marks, rare white space) the text is left uncut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

SPACE, LETTER, PUNCT, QUOTE, OTHER, HIGH = range(6)


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, OTHER, np.uint8)
    kinds[0x21:0x7F] = PUNCT
    kinds[[0x20, *range(0x09, 0x0E)]] = SPACE
    kinds[ord("0"):ord("9") + 1] = kinds[ord("A"):ord("Z") + 1] = kinds[ord("a"):ord("z") + 1] = LETTER
    kinds[ord("'")] = QUOTE
    kinds[0x80:] = HIGH
    return kinds


def _cut_table() -> np.ndarray:
    """Whether a piece starts at a byte of class ``b`` that follows class ``a``, at ``8 * a + b``."""
    table = np.zeros(64, bool)
    for before, after in (
        (LETTER, SPACE), (PUNCT, SPACE), (QUOTE, SPACE), (HIGH, SPACE),
        (LETTER, PUNCT), (LETTER, QUOTE), (PUNCT, LETTER),
    ):
        table[8 * before + after] = True
    return table


CLASSES, CUTS = _byte_classes(), _cut_table()
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Last bytes of the white space characters beyond ASCII, and the bytes that stand before those.
WIDE_SPACE_ENDS = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
WIDE_SPACE_LEADS = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])


def mapped(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """``table[data]`` for a table of 256 bytes, without the eight times larger copy that numpy makes of ``data`` as positions."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), np.uint8)


def text_batches(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, text bytes, row offsets) of about ``max_bytes`` of text at a time; null texts are empty.

    A single longer text still comes whole, in a batch of its own.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
            yield batch.slice(row, end - row), data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
            row = end


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which pieces start; every non-empty text starts one."""
    if not len(data):
        return np.empty(0, np.int64)
    kinds = CLASSES[data]
    latin = np.flatnonzero(data[:-1] == 0xC3)  # letters with accents, but for the signs of multiplication and division
    latin = latin[(data[latin + 1] != 0x97) & (data[latin + 1] != 0xB7)]
    kinds[latin] = kinds[latin + 1] = LETTER
    starts = np.zeros(len(data), bool)
    starts[1:] = CUTS[kinds[:-1] * 8 + kinds[1:]]
    doubtful = np.flatnonzero(starts[2:] & (kinds[1:-1] == HIGH) & (kinds[2:] == SPACE)) + 2
    starts[doubtful[WIDE_SPACE_ENDS[data[doubtful - 1]] & WIDE_SPACE_LEADS[data[doubtful - 2]]]] = False
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


def without_spaces(data: np.ndarray, starts: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text in lower case (A-Z) without the white space that leads a piece; positions moved along."""
    space = CLASSES[data] == SPACE
    led = np.zeros(len(data) + 1, np.int64)  # white space inside a piece (after rare white space) has to stay
    first = np.flatnonzero(space & ~np.append(False, space[:-1]))
    after = np.flatnonzero(space & ~np.append(space[1:], False)) + 1
    leads = np.isin(first, starts, assume_unique=True)
    led[first[leads]] += 1
    led[after[leads]] -= 1
    keep = np.cumsum(led[:-1]) == 0
    moved = np.concatenate([[0], np.cumsum(keep)])
    starts = moved[starts]
    return LOWER[data[keep]], starts[np.diff(starts, append=moved[-1]) > 0], moved[offsets]


def different_pieces(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """(index of each piece among the different ones, the different pieces as binary)."""
    ends = np.append(starts, len(data)).astype(np.int64, copy=False)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    coded = pieces.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


class PieceIds:
    """Token ids of every piece seen so far, encoded once each and kept while they fit.

    ``encode`` takes a list of bytes and returns the ids of all, one after the
    other, and how many each has.  The store
    is emptied when it holds more than ``max_pieces``, so its memory is bounded.
    ``folded`` is for tokenizers that lower-case a text and drop its white
    space: pieces then differ only where their ids can.
    """

    def __init__(self, encode, highest_id: int, folded: bool = False, max_pieces: int = 800_000):
        self.encode, self.highest_id, self.folded, self.max_pieces, self.known = encode, highest_id, folded, max_pieces, {}
        self.ids, self.ends = np.empty(1 << 16, np.int32), np.zeros(1 << 16, np.int64)

    def _add(self, pieces: list[bytes]) -> None:
        for at in range(0, len(pieces), 20_000):
            part = pieces[at:at + 20_000]
            flat, counts = self.encode(part)
            used, n = int(self.ends[len(self.known)]), len(self.known)
            while used + len(flat) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
            while n + len(part) + 1 > len(self.ends):
                self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
            self.ids[used:used + len(flat)] = flat
            self.ends[n + 1:n + len(part) + 1] = used + np.cumsum(counts)
            self.known.update(zip(part, range(n, n + len(part))))

    def lookup(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after the other, where each text's ids start and end)."""
        starts = piece_starts(data, offsets)
        if self.folded:
            data, starts, offsets = without_spaces(data, starts, offsets)
        codes, different = different_pieces(data, starts)
        different = different.to_pylist()
        new = [piece for piece in different if piece not in self.known]
        if len(self.known) + len(new) > self.max_pieces:
            self.known.clear()
            new = different
        self._add(new)
        place = np.fromiter(map(self.known.__getitem__, different), np.int64, len(different))[codes] if len(codes) else np.empty(0, np.int64)
        first = self.ends[place]
        counts = self.ends[place + 1] - first
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(ends[-1]) + np.repeat(first - ends[:-1], counts)
        return self.ids[at], ends[np.searchsorted(starts, offsets)]


def flattened(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """(all ids one after the other, how many each list has)."""
    return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids))


@lru_cache(2)
def tokenizer_ids(path: str, folded: bool = False) -> PieceIds:
    """The store of a tokenizer file of the ``tokenizers`` library, one for each Python worker."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their names inside a text are ordinary text

    def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return flattened([e.ids for e in tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)])

    def encode_joined(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same for a tokenizer that drops white space: many pieces in one text, a null character between them."""
        if any(b"\0" in piece for piece in pieces):
            return encode(pieces)
        texts = [b" \0 ".join([*pieces[at:at + 500], b""]).decode() for at in range(0, len(pieces), 500)]
        ids, _ = flattened([e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        between = ids == mark[0]
        return ids[~between], np.diff(np.flatnonzero(between), prepend=-1) - 1

    mark = tokenizer.encode("\0", add_special_tokens=False).ids
    return PieceIds(encode_joined if folded and len(mark) == 1 else encode, max(tokenizer.get_vocab().values()), folded)


def with_end_id(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    return np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
