"""Pack documents' tokens into sequences of fixed capacity by vector best-fit."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.llm.rolling import text_slices
from spamsift.llm.storage import stored
from spamsift.llm.tokens import word_ids

#: Pieces that one task packs together; at most one sequence per task ends up poorly filled.
_GROUP_PIECES = 40_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Each document's ids and a closing ``end_id``, cut into pieces of at most ``capacity``, with checksums."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in (part for whole in batches for part in text_slices(whole)):
            rows = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                packed = ids.of(text or "") + end
                rows += [(i, number, start // 4, min(4 * capacity, len(packed) - start) // 4, zlib.crc32(packed[start:start + 4 * capacity]))
                         for number, start in enumerate(range(0, len(packed), 4 * capacity))]
            columns = [np.array(c, np.int64) for c in zip(*rows)] or [np.zeros(0, np.int64)] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0])), pa.array(columns[1], pa.int32()), *map(pa.array, columns[2:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pieces, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacities: tuple[float, float, float], weights: tuple[float, float, float]) -> np.ndarray:
    """A bin for each length, longest first.

    A piece needs room for its tokens, one document and its attention cost (length squared).
    Among the bins with room for all three, the one whose weighted residual would be smallest takes it.
    """
    size = np.array(capacities, float)
    scale = (np.array(weights) / size) ** 2
    room = np.tile(size[:, None], (1, len(lengths)))
    bins, opened = np.empty(len(lengths), np.int64), 0
    live = np.zeros(0, np.int64)
    for at, i in enumerate(np.argsort(-lengths, kind="stable")):
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        if at % 512 == 0:
            # No later piece is shorter than the shortest, so fuller bins are closed.
            live = np.flatnonzero((room[0, :opened] >= lengths.min()) & (room[1, :opened] >= 1))
        rest = room[:, live] - need[:, None]
        score = np.where((rest >= 0).all(0), scale @ (rest * rest), np.inf)
        best = int(np.argmin(score)) if len(live) else -1
        if best < 0 or score[best] == np.inf:
            chosen = opened
            opened += 1
            live = np.append(live, chosen)
        else:
            chosen = int(live[best])
        room[:, chosen] -= need
        bins[i] = chosen
    return bins


def pack_sequences(docs: DataFrame, tokenizer: str, capacity: int = 2048, max_documents: int | None = None,
                   max_cost: float | None = None, weights: tuple[float, float, float] = (1.0, 0.001, 0.001)) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a word tokenizer's file, readable on every executor.  A document longer than
    a sequence is cut into full pieces and a rest; no other is cut.  ``max_documents`` and
    ``max_cost`` (sum of squared lengths) bound a sequence further; by default they never bind.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns a row per piece: ``doc_id``, ``piece``,
    ``start`` (ids of the document before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    A null or empty text is one closing token.
    """
    capacities = (capacity, max_documents or capacity, max_cost or float(capacity) ** 2)
    if capacities[2] < float(capacity) ** 2:
        capacity = int(capacities[2] ** 0.5)
    pieces = stored(token_pieces(docs, tokenizer, capacity), "token_pieces")
    groups = max(1, math.ceil(pieces.count() / _GROUP_PIECES))

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        lengths = rows["length"].to_numpy()
        bins = np.arange(len(lengths))
        open_ended = np.flatnonzero(lengths < capacity)
        bins[open_ended] = len(lengths) + best_fit(lengths[open_ended], capacities, weights)
        order = np.argsort(bins, kind="stable")
        filled = np.cumsum(lengths[order]) - lengths[order]
        heads = np.flatnonzero(np.diff(bins[order], prepend=-1))
        offsets = np.empty(len(bins), np.int64)
        offsets[order] = filled - np.repeat(filled[heads], np.diff(np.append(heads, len(bins))))
        return (rows.drop_columns("pack").append_column("sequence_id", pa.array(bins + (key[0].as_py() << 32)))
                .append_column("offset", pa.array(offsets)))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
            .groupBy("pack").applyInArrow(pack, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, "
                                                "sequence_id long, offset long"))
