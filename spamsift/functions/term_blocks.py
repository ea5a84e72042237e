"""Terms of Arrow batches as numbers: hash buckets, places in a vocabulary, and counts per row.

Each distinct term of a batch is hashed or looked up once, however many rows and feature widths use it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Seed of Spark's ``HashingTF``.
HASH_SEED = 42


def _rotated(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint32(by)) | (x >> np.uint32(32 - by))


def _mixed(k: np.ndarray) -> np.ndarray:
    return _rotated(k * np.uint32(0xCC9E2D51), 15) * np.uint32(0x1B873593)


def term_hashes(terms: pa.StringArray) -> np.ndarray:
    """32-bit Murmur3 of each term's UTF-8 bytes, as ``HashingTF`` takes it."""
    binary = terms.cast(pa.large_binary())
    at = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = binary.buffers()[2]
    data = np.append(np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), np.zeros(4, np.uint8))
    size = np.diff(at)
    out = np.full(len(terms), HASH_SEED, np.uint32)
    for start in range(0, int(size.max(initial=0)), 4):
        k = np.flatnonzero(size > start)
        left = size[k] - start
        word = np.zeros(len(k), np.uint32)
        for byte in range(4):
            word |= np.where(byte < left, data[np.minimum(at[k] + start + byte, len(data) - 1)], 0).astype(np.uint32) << np.uint32(8 * byte)
        mixed = out[k] ^ _mixed(word)
        out[k] = np.where(left >= 4, _rotated(mixed, 13) * np.uint32(5) + np.uint32(0xE6546B64), mixed)
    out ^= size.astype(np.uint32)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        out = (out ^ (out >> np.uint32(shift))) * np.uint32(factor)
    return (out ^ (out >> np.uint32(16))).view(np.int32)


def hashed(widths: Sequence[int]) -> Callable[[pa.StringArray], list[np.ndarray]]:
    """Buckets of terms at each width."""
    def places(terms: pa.StringArray) -> list[np.ndarray]:
        hashes = term_hashes(terms).astype(np.int64)
        return [hashes % w for w in widths]
    return places


def in_vocabulary(vocabulary: Sequence[str]) -> Callable[[pa.StringArray], list[np.ndarray]]:
    """Places of terms in ``vocabulary``; -1 for others."""
    known = pa.array(list(vocabulary), pa.string())
    return lambda terms: [pc.index_in(terms, value_set=known).fill_null(-1).to_numpy().astype(np.int64)]


def row_counts(tokens: pa.ListArray, places: Callable[[pa.StringArray], list[np.ndarray]]) -> list[tuple]:
    """Per view of ``places``: row numbers, feature numbers and counts, by row and feature."""
    row = np.repeat(np.arange(len(tokens)), pc.list_value_length(tokens).fill_null(0).to_numpy())
    coded = tokens.flatten().dictionary_encode()
    term = coded.indices.to_numpy()
    out = []
    for place in places(coded.dictionary):
        at = place[term]
        width = int(at.max(initial=0)) + 1
        pair, n = np.unique((row * width + at)[at >= 0], return_counts=True)
        out.append((pair // width, pair % width, n))
    return out
