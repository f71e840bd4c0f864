"""Vectorised word splitting and hashing of Arrow string batches, used inside Spark tasks.

Words are maximal runs of bytes other than space and the ASCII controls 9 to 13.  A word's
64-bit hash depends on its bytes alone, so equal words agree across tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barlens.functions.shipping import ship_by_value

CHUNK_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15 | 3


class Words(NamedTuple):
    """Words of consecutive texts: byte spans in ``data``, hashes, and each text's first word number."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
    if fold_case:
        values[65:91] = values[97:123]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (NULL as empty), and the offsets where each begins and the last ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offs = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offs[0]:offs[-1]], offs - offs[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes together; a longer text stands alone."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield lo, min(hi, n)
        lo = hi


class WordHasher:
    """Splits and hashes texts; keeps the power tables it needs between calls."""

    def __init__(self, fold_case: bool = False) -> None:
        self.values = _byte_values(fold_case)
        self.inverse_base = pow(BASE, -1, 1 << 64)
        self.up = self.down = np.zeros(0, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.up) < n:
            self.up, self.down = _powers(n + n // 8, BASE), _powers(n + n // 8, self.inverse_base)

    def prefix_sums(self, data: np.ndarray) -> np.ndarray:
        """Running hash sums: bytes ``s`` to ``e`` hash to ``(sums[e] - sums[s]) * down[s]``."""
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:len(data)], out=sums[1:])
        return sums

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte spans of all words; no word crosses a text's end."""
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = self.values[data] != 0
        begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        cuts = offsets[(offsets > 0) & (offsets < len(data))]
        joined = cuts[inside[cuts] & inside[cuts + 1]]
        begins[joined] = stops[joined] = True
        return np.flatnonzero(begins), np.flatnonzero(stops)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        starts, ends = self.spans(data, offsets)
        sums = self.prefix_sums(data)
        hashes = mix((sums[ends] - sums[starts]) * self.down[starts])
        return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def pair_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two hashed pieces in order."""
    return mix(a * np.uint64(0x9FB21C651E98DF25) + b)


ship_by_value(__name__)
