"""Words and word windows of Arrow text columns as numpy hash arrays.

A word is a run of bytes other than the blank and the control characters 0x09-0x0D.
Hashes are 64-bit polynomials of the bytes, so equal words always have equal hashes and
different ones collide with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD1342543DE82EF95
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
# The same with ASCII punctuation, for comparisons that ignore it.
IS_GAP = IS_SPACE.copy()
IS_GAP[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
# Everything in ASCII but letters and digits, for bag-of-words models.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the next slice of text."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits (a bijection)."""
    x = x ^ (x >> _U(33))
    x = x * _U(0xFF51AFD7ED558CCD)
    x = x ^ (x >> _U(33))
    x = x * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


def _spans(values: np.ndarray, base: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for each span."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(base, len(values)), out=total[1:])
    back = _powers_of(pow(base, -1, 1 << 64), len(values) + 1)
    return mix((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of several texts: byte spans, hashes, and the first word of each text."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.arange(n)
        at = at[at + size <= np.repeat(self.first[1:], self.counts)[:n]]
        return at, _spans(self.hashes, _WINDOW_BASE, at, at + size)

    def whole(self) -> np.ndarray:
        """Hash of each text's whole word sequence."""
        return _spans(self.hashes, _WINDOW_BASE, self.first[:-1], self.first[1:])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the n+1 offsets between them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte span."""
    return _spans(_BYTE_VALUES[data], _BASE, start, end)


def split_words(texts: pa.Array, fold_case: bool = False, gaps: np.ndarray = IS_SPACE) -> Words:
    """Words of every text, parted by the bytes in ``gaps``; ``fold_case`` reads A-Z as a-z."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~gaps[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (fresh | ~before))
    end = np.flatnonzero(before & (fresh | ~inside))
    values = _BYTE_VALUES[LOWER] if fold_case else _BYTE_VALUES
    hashes = _spans(values[data], _BASE, start, end)
    return Words(data, offsets, start, end, hashes, np.searchsorted(start, offsets))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, whole rows only."""
    for batch in batches:
        lengths = np.diff(text_bytes(batch.column(column))[1])
        group = np.cumsum(lengths) // size
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(lengths)]
        for a, b in zip(edges, edges[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def gather(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indexes first..first+size-1 of each span, one span after the other."""
    return np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of a per-word array over each text."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
