"""Remove passages that stand in more than one place, found by hashes of fixed-length word windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamsift.llm.recurrence import found_elsewhere, in_batches, recurring_keys, text_bytes
from spamsift.llm.rolling import Text, Words, window_hashes, words


def _windows(text: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts (word numbers) and hashes of the windows that lie within one text."""
    ends = np.repeat(text.first[1:], np.diff(text.first))
    starts = np.flatnonzero(ends - np.arange(len(ends)) >= width)
    return starts, window_hashes(text.hashes, width)[starts]


def cut_repeated_passages(docs: DataFrame, width: int = 35, columns: list[str] | None = None) -> DataFrame:
    """Cut every word covered by a window of ``width`` words that also starts anywhere else.

    Words are runs of characters other than white space, compared as they are.  All
    occurrences go, the first included, and windows are judged on the input.  Rabin-Karp
    hashes of all windows are counted across the table; neighbouring repeated windows
    merge into maximal intervals.

    Reads ``doc_id`` and ``text``.  Returns a row per input row: ``document`` (the input's ``columns``, by default
    ``doc_id``), ``n_words``, ``n_removed``, ``removed`` (word intervals, end exclusive) and ``rest``, the text
    without these words and the white space after them.  A null text has no words.  A repeated row counts
    as another document, so both lose what they share.
    """
    docs = docs.select("doc_id", "text", F.struct(*(columns or ["doc_id"])).alias("document"))
    n_bytes = text_bytes(docs)
    batches = in_batches(docs, n_bytes)

    def keys_of(rows: pa.Table) -> np.ndarray:
        return np.unique(_windows(words(Text.of(rows["text"])), width)[1])

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        text = Text.of(rows["text"])
        split = words(text)
        starts, hashes = _windows(split, width)
        _, at, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        repeated = starts[((counts > 1) | found_elsewhere(answers))[at]]
        # Windows merge where they touch, within one text.
        doc = np.searchsorted(split.first, repeated, "right") - 1
        new = np.ones(len(repeated), bool)
        new[1:] = (repeated[1:] > repeated[:-1] + width) | (doc[1:] != doc[:-1])
        opened = repeated[new]
        closed = repeated[np.append(new[1:], True)] + width if len(repeated) else repeated
        owner = doc[new]
        runs = np.searchsorted(owner, np.arange(len(rows) + 1))
        total = np.concatenate([[0], np.cumsum(closed - opened)])
        # A cut ends where the next word begins, or with the text.
        begin = split.starts[opened]
        end = np.where(closed < split.first[owner + 1], np.append(split.starts, 0)[closed], text.offsets[owner + 1])
        edges = np.stack([begin, end], 1).ravel().tolist()
        data, rest = text.data.tobytes(), []
        for i, (a, b) in enumerate(zip(text.offsets.tolist(), text.offsets[1:].tolist())):
            kept = [a, *edges[2 * runs[i]:2 * runs[i + 1]], b]
            rest.append(b"".join(data[x:y] for x, y in zip(kept[::2], kept[1::2])))
        removed = pa.ListArray.from_arrays(pa.array(runs, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(x - split.first[owner], pa.int32()) for x in (opened, closed)], ["start", "end"]))
        return pa.table({"document": rows["document"], "n_words": pa.array(np.diff(split.first), pa.int64()),
                         "n_removed": pa.array(np.diff(total[runs]), pa.int64()),
                         "removed": removed, "rest": pa.array(rest, pa.binary()).cast(pa.string())})

    schema = (T.StructType([docs.schema["document"]]).add("n_words", "long").add("n_removed", "long")
              .add("removed", T.ArrayType(T.StructType().add("start", "integer").add("end", "integer"))).add("rest", "string"))
    return (batches.groupBy("batch").cogroup(recurring_keys(batches, keys_of, n_bytes).groupBy("batch")).applyInArrow(cut, schema))


def passage_digests(cuts: DataFrame) -> DataFrame:
    """What is left of each document, as counts and a SHA-256 digest of the words joined by one space."""
    kept = F.regexp_replace(F.btrim("rest", F.lit(" \t\n\x0b\x0c\r")), r"[\x20\x09-\x0D]+", " ")
    return cuts.select("document.doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
