"""Non-decreasing integers in about 2 + log2(range / count) bits each, with random access."""

from __future__ import annotations

import numpy as np

BLOCK = 64  # bytes of the upper bits that one counter covers


class EliasFano:
    """The lower bits of each value are stored as they are, the upper bits in unary.

    ``select(i)`` gives values by their place without unpacking the others.
    """

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits = count, low_bits
        self.low = np.concatenate([low, np.zeros(9, np.uint8)])
        self.high = np.concatenate([high, np.zeros(-len(high) % BLOCK, np.uint8)]).reshape(-1, BLOCK)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high).sum(1, dtype=np.int64))])

    @staticmethod
    def encode(values: np.ndarray) -> tuple[dict, bytes]:
        """(what ``decode`` needs to know, packed bits) of non-decreasing unsigned values."""
        values = values.astype(np.uint64)
        count = len(values)
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        low = np.zeros((count, low_bits), np.uint8)
        for bit in range(low_bits):
            low[:, bit] = (values >> np.uint64(bit)) & np.uint64(1)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        low, high = (np.packbits(x.ravel(), bitorder="little").tobytes() for x in (low, high))
        return {"count": count, "low_bits": low_bits, "low_bytes": len(low), "bytes": len(low) + len(high)}, low + high

    @classmethod
    def decode(cls, about: dict, packed: bytes) -> EliasFano:
        data = np.frombuffer(packed, np.uint8)
        return cls(about["count"], about["low_bits"], data[:about["low_bytes"]], data[about["low_bytes"]:about["bytes"]])

    def select(self, places: np.ndarray) -> np.ndarray:
        """The values at ``places`` (each from 0 to count - 1)."""
        out = np.empty(len(places), np.uint64)
        for at in range(0, len(places), 8192):
            part = np.asarray(places[at:at + 8192], np.int64)
            block = np.searchsorted(self.before, part, "right") - 1
            bits = np.unpackbits(self.high[block], axis=1, bitorder="little")
            inside = np.argmax(np.cumsum(bits, 1, dtype=np.int32) == (part - self.before[block] + 1)[:, None], 1)
            upper = (block * BLOCK * 8 + inside - part).astype(np.uint64)
            byte, shift = np.divmod(part * self.low_bits, 8)
            lower = np.zeros(len(part), np.uint64)
            if self.low_bits:
                for k in range(8):
                    lower |= self.low[byte + k].astype(np.uint64) << np.uint64(8 * k)
                lower >>= shift.astype(np.uint64)
                last = np.where(shift > 0, self.low[byte + 8].astype(np.uint64) << (np.uint64(64) - np.maximum(shift, 1).astype(np.uint64)), np.uint64(0))
                lower = (lower | last) & np.uint64((1 << self.low_bits) - 1)
            out[at:at + 8192] = (upper << np.uint64(self.low_bits)) | lower
        return out
