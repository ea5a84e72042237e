"""Terms as numbers: hashes, buckets and counts per row."""

import numpy as np
import pyarrow as pa

from murmur import term_hash
from spamsift.functions.term_blocks import hashed, in_vocabulary, row_counts, term_hashes

TERMS = ["", "a", "ab", "abc", "free", "prize", "lottery", "x" * 41, "größe", "赢取", "naïve", "🎁🎁"]


def test_hashes_are_those_of_hashed_features():
    assert term_hashes(pa.array(TERMS)).tolist() == [term_hash(t) for t in TERMS]
    assert term_hashes(pa.array(TERMS).slice(3, 5)).tolist() == [term_hash(t) for t in TERMS[3:8]]
    assert not len(term_hashes(pa.array([], pa.string())))


def test_counts_of_each_row():
    tokens = pa.array([["skip"], ["win", "cash", "win"], [], None, ["cash", "lunch"]]).slice(1)
    row, at, n = row_counts(tokens, in_vocabulary(["cash", "win"]))[0]
    assert list(zip(row.tolist(), at.tolist(), n.tolist())) == [(0, 0, 1), (0, 1, 2), (3, 0, 1)]
    for w, (row, at, n) in zip([1, 700], row_counts(tokens, hashed([1, 700]))):
        want = {}
        for i, terms in enumerate(tokens.to_pylist()):
            for t in terms or []:
                want[i, term_hash(t) % w] = want.get((i, term_hash(t) % w), 0) + 1
        assert dict(zip(zip(row.tolist(), at.tolist()), n.tolist())) == want
