"""Find out which 64-bit keys occur in more than one place, without moving the places.

Documents are dealt into batches of a few megabytes.  Each batch sends its distinct
keys, sorted and packed, to the tasks that count ranges of keys; the answer is one bit
for each key sent.  A key found in a third of all documents travels once per batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text per batch, and text whose keys one counting task compares.  Both bound a task's memory.
BATCH_BYTES = 3 << 20
RANGE_BYTES = 8 << 20


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_batches(docs: DataFrame, n_bytes: int) -> DataFrame:
    """Add ``batch``: rows dealt evenly, copies of one text included."""
    n = max(1, math.ceil(n_bytes / BATCH_BYTES))
    return docs.withColumn("batch", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int"))


def recurring_keys(batches: DataFrame, keys_of: Callable[[pa.Table], np.ndarray], n_bytes: int) -> DataFrame:
    """For each batch, bits that say which of its sorted distinct keys other batches hold too.

    ``keys_of`` gives a batch's distinct keys in ascending order; it must not depend on row order.
    """
    ranges = max(1, math.ceil(n_bytes / RANGE_BYTES))

    def ask(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        keys = keys_of(rows)
        cuts = np.searchsorted((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))
        full = np.flatnonzero(np.diff(cuts))
        return pa.table({"batch": pa.array([key[0].as_py()] * len(full), pa.int32()),
                         "range": pa.array(full, pa.int32()),
                         "keys": pa.array([keys[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary())})

    def answer(rows: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["keys"]]
        together = np.concatenate(sent)
        order = np.argsort(together, kind="stable")
        ranked = together[order]
        equal = ranked[1:] == ranked[:-1]
        twice = np.zeros(len(ranked), bool)
        twice[1:] |= equal
        twice[:-1] |= equal
        found = np.empty(len(ranked), bool)
        found[order] = twice
        bits = [np.packbits(x).tobytes() for x in np.split(found, np.cumsum([len(x) for x in sent])[:-1])]
        return pa.table({"batch": rows["batch"], "range": rows["range"],
                         "n_keys": pa.array([len(x) for x in sent], pa.int32()), "found": pa.array(bits, pa.binary())})

    return (batches.groupBy("batch").applyInArrow(ask, "batch int, range int, keys binary")
            .groupBy("range").applyInArrow(answer, "batch int, range int, n_keys int, found binary"))


def found_elsewhere(answers: pa.Table) -> np.ndarray:
    """The bits of one batch's answers, in the order of its sorted distinct keys."""
    ordered: Iterable[dict] = answers.sort_by("range").to_pylist()
    bits = [np.unpackbits(np.frombuffer(x["found"], np.uint8), count=x["n_keys"]) for x in ordered]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)
