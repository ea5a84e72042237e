"""Rolling hashes over words and bytes of Arrow text columns, without a Python object per word.

A polynomial hash modulo 2**64 over a whole column is one running sum; the hash of any
stretch is a difference of two sums, divided by the power at its start.  Values of
letters are random 64-bit numbers, and every result is mixed, so equal hashes mean
equal stretches for all practical purposes (a chance of about 2**-62 per pair).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
#: Bytes of text handled at once; bounds the memory of every step below.
SLICE_BYTES = 1 << 20

#: ``[\x20\x09-\x0D]``, the characters between words; all others belong to a word.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII letters, ASCII digits and everything beyond ASCII belong to a word.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[:128] = [not chr(c).isalnum() for c in range(128)]

_LETTERS = np.random.default_rng(20).integers(1, _MASK, 256, dtype=np.uint64, endpoint=True)
_LETTERS_LOWER = _LETTERS.copy()
_LETTERS_LOWER[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]


_TABLES: dict[int, np.ndarray] = {}


def _powers(n: int, inverse: bool = False) -> np.ndarray:
    base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
    if len(_TABLES.get(base, ())) < n:
        table = np.full(1 << max(16, int(n).bit_length()), base, np.uint64)
        table[0] = 1
        _TABLES[base] = np.multiply.accumulate(table)
    return _TABLES[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 bits (a one-to-one map)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair; equal contents give equal hashes anywhere."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(len(values) + 1, inverse=True)[starts])


def window_hashes(values: np.ndarray, width: int, mixed: bool = True) -> np.ndarray:
    """Hash of each run of ``width`` values, by the position it starts at."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(len(values)), out=sums[1:])
    sums = sums[width:] - sums[:n]
    sums *= _powers(n, inverse=True)
    return mix(sums) if mixed else sums


@dataclass
class Text:
    """A column's UTF-8 bytes; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``; a null is empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Text:
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
        column = column.cast(pa.large_string()).fill_null("")
        if len(column) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(data[offsets[0]:offsets[-1]], offsets - offsets[0])

    def parts(self, size: int = 1 << 17) -> Iterator[tuple[int, Text]]:
        """Runs of whole texts of about ``size`` bytes, small enough for a processor's cache, and where each begins."""
        edges = np.unique(np.searchsorted(self.offsets, np.arange(0, self.offsets[-1] + size, size)))
        for a, b in zip(edges, edges[1:]):
            b = min(b, len(self.offsets) - 1)
            if a < b:
                yield int(a), Text(self.data[self.offsets[a]:self.offsets[b]], self.offsets[a:b + 1] - self.offsets[a])

    def letters(self, lower: bool = False) -> np.ndarray:
        """A random 64-bit number for each byte; with ``lower``, A-Z count as a-z."""
        return (_LETTERS_LOWER if lower else _LETTERS)[self.data]


@dataclass
class Words:
    """Words of all texts in order; text ``i`` has words ``first[i]`` up to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def words(text: Text, between: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Split every text at the bytes marked in ``between`` and hash each word."""
    starts, ends, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for row, part in text.parts():
        inside = ~between[part.data]
        edges = part.offsets[:-1][part.offsets[:-1] < part.offsets[1:]]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[edges] = inside[edges]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        closes[edges[1:] - 1] = inside[edges[1:] - 1]
        begin, end = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        hashes.append(stretch_hashes(part.letters(lower), begin, end))
        starts.append(begin + text.offsets[row])
        ends.append(end + text.offsets[row])
    found = np.concatenate(starts)
    return Words(found, np.concatenate(ends), np.searchsorted(found, text.offsets), np.concatenate(hashes))


def text_slices(batch: pa.Table | pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.Table | pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` bytes of text, one row at least."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
    filled = np.cumsum(sizes) // size
    edges = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(sizes)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)
