"""Vectorised word splitting and hashing for Arrow batches of texts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; in UTF-8 those bytes only stand for themselves, so
texts are cut without decoding them. Everything here works on whole batches
with numpy, inside Spark tasks, in slices of a few megabytes so that memory
stays bounded whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 500_000  # text handled at once; about 60 bytes of scratch per byte of text

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Letters and digits, counting every byte beyond ASCII: punctuation parts words like white space.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, size=256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of the column holding about ``max_bytes`` of text each; one long text may exceed it."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    start, n = 0, len(sizes)
    while start < n:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield start, stop
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (and the last one ends); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class SpanHasher:
    """64-bit hashes of any byte ranges of one buffer, from running sums of a polynomial.

    Equal bytes hash alike wherever they stand, in this buffer or another.
    """

    _up = _down = np.zeros(0, dtype=np.uint64)  # powers of the base and of its inverse, kept between slices

    def __init__(self, raw: np.ndarray):
        if len(self._up) <= len(raw):
            size = max(len(raw) + 1, SLICE_BYTES + 1)
            SpanHasher._up = _powers(int(_BASE), size)
            SpanHasher._down = _powers(pow(int(_BASE), -1, 2**64), size)
        self._sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[raw] * self._up[: len(raw)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mix(total ^ ((ends - starts).astype(np.uint64) * _STEP))


class Words:
    """The words of a slice of texts: byte ranges, and ``first[i]:first[i + 1]`` are those of text i.

    ``lower`` folds A-Z; ``inside`` says for each byte whether it belongs to a word.
    """

    def __init__(self, column: pa.Array, lower: bool = False, inside: np.ndarray = _IS_WORD):
        self.raw, self.offsets = text_bytes(column)
        if lower:
            self.raw = _LOWER[self.raw]
        inside = inside[self.raw]
        cut = np.zeros(len(inside) + 1, dtype=bool)
        cut[self.offsets] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | cut[1:-1]
        finishes = inside.copy()
        finishes[:-1] &= ~inside[1:] | cut[1:-1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(finishes) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.hasher = SpanHasher(self.raw)

    def text_of(self) -> np.ndarray:
        """For each word, the text it stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        return self.hasher(self.starts, self.ends)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; runs may cross texts, so callers cut them by text."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    n = len(hashes) - size + 1
    total = hashes[:n].copy()
    for k in range(1, size):
        total = total * _STEP + hashes[k : k + n]
    return mix(total)
