"""A plain MurmurHash3 (x86, 32 bits, seed 42) to check hashed features against."""

from functools import lru_cache

MASK = 0xFFFFFFFF


def _rotated(x: int, by: int) -> int:
    return (x << by | x >> (32 - by)) & MASK


@lru_cache(maxsize=None)
def term_hash(term: str) -> int:
    """The signed hash of a term's UTF-8 bytes."""
    data, h = term.encode(), 42
    for i in range(0, len(data), 4):
        word = data[i:i + 4]
        h ^= _rotated(int.from_bytes(word, "little") * 0xCC9E2D51 & MASK, 15) * 0x1B873593 & MASK
        if len(word) == 4:
            h = (_rotated(h, 13) * 5 + 0xE6546B64) & MASK
    h ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        h = (h ^ h >> shift) * factor & MASK
    return h - (1 << 32) if h >> 31 else h
