"""Suffix arrays by two-stage sorting, to a fixed depth, with numpy."""

from __future__ import annotations

import numpy as np


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them (zeros past the end)."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    out = np.zeros(len(data), np.uint64)
    for i in range(8):
        out |= padded[i:i + len(data)].astype(np.uint64) << np.uint64(56 - 8 * i)
    return out


def rises(data: np.ndarray) -> np.ndarray:
    """Whether the suffix at each position is smaller than its successor."""
    if not len(data):
        return np.zeros(0, bool)
    changes = np.flatnonzero(data[1:] != data[:-1])
    run = np.searchsorted(changes, np.arange(len(data)))
    following = np.append(data[changes + 1], 0)
    return data < following[run]


def _sorted_directly(at: np.ndarray, eight: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` bytes from each on; only ties are looked at again."""
    order = at[np.argsort(eight[at], kind="stable")]
    key = eight[order]
    new = np.ones(len(order), bool)
    new[1:] = key[1:] != key[:-1]
    for skip in range(8, depth, 8):
        group = np.cumsum(new)
        tied = ~new
        tied[:-1] |= ~new[1:]
        where = np.flatnonzero(tied)
        if not len(where):
            break
        key = eight[np.minimum(order[where] + skip, len(eight) - 1)]
        if depth - skip < 8:
            key = key >> np.uint64(8 * (8 - depth + skip))
        ranked = np.lexsort((key, group[where]))
        order[where] = order[where][ranked]
        key, group = key[ranked], group[where]
        new[where[1:]] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
    return order


def suffix_array(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Wanted positions in the order of the ``depth`` bytes that follow each.

    ``wanted`` marks positions that have ``depth`` bytes at least.  Suffixes smaller than
    their successors are sorted directly.  One scan over the 256 buckets of first bytes
    then places all others: a suffix stands in its bucket where its successor's turn comes.
    """
    small = rises(data)
    # What is induced needs its successor, up to the next suffix that is sorted directly.
    needed = wanted.copy()
    last = np.where(wanted, np.arange(len(data)), -1)
    np.maximum.accumulate(last, out=last)
    blocked = np.where(small, np.arange(len(data)), -1)
    np.maximum.accumulate(blocked, out=blocked)
    needed[1:] |= (last[:-1] >= 0) & (blocked[:-1] < last[:-1])
    if len(data):
        needed[-1] |= not small[-1]
    direct = _sorted_directly(np.flatnonzero(needed & small), eight_bytes(data), depth)
    direct_ends = np.searchsorted(data[direct], np.arange(257))
    large = needed & ~small
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if len(data) and large[-1]:
        waiting[data[-1]].append(np.array([len(data) - 1]))
    out = []
    for byte in range(256):
        wave = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        waiting[byte] = []
        bucket = []
        while len(wave):
            bucket.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[large[wave] & (data[wave] == byte)]
        bucket.append(direct[direct_ends[byte]:direct_ends[byte + 1]])
        ranked = np.concatenate(bucket)
        out.append(ranked)
        before = ranked[ranked > 0] - 1
        before = before[large[before] & (data[before] > byte)]
        first = data[before]
        before = before[np.argsort(first, kind="stable")]
        ends = np.searchsorted(np.sort(first), np.arange(257))
        for other in np.flatnonzero(np.diff(ends)):
            waiting[other].append(before[ends[other]:ends[other + 1]])
    order = np.concatenate(out)
    return order[wanted[order]]


def common_prefix_reaches(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares ``depth`` bytes with the one before it."""
    eight = eight_bytes(data)
    alike = np.zeros(len(order), bool)
    at = np.arange(1, len(order))
    for skip in range(0, depth, 8):
        unused = np.uint64(8 * max(0, 8 - depth + skip))
        at = at[eight[order[at] + skip] >> unused == eight[order[at - 1] + skip] >> unused]
    alike[at] = True
    return alike
