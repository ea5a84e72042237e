"""Find passages of benchmark items inside documents with Wu-Manber multi-pattern search."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Benchmark text that is searched for in one pass; bounds what each task holds.
PASS_BYTES = 4 << 20
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def _plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


class WuManber:
    """All occurrences of many byte strings in a text.

    The last block of a window of the text tells how far the window may move on (shift table).
    Where it may not move, the block selects the strings that end their first ``reach`` bytes
    with it, and these are compared directly.  Strings of similar length share tables, so a short one
    does not slow the search for long ones.
    """

    def __init__(self, strings: list[bytes]) -> None:
        classes = defaultdict(list)
        for number, string in enumerate(strings):
            classes[min(6, len(string).bit_length())].append((string, number))
        self.tables = []
        for members in classes.values():
            reach = min(len(string) for string, _ in members)
            block = max(1, min(8, reach // 2))
            shift: dict[bytes, int] = {}
            buckets = defaultdict(list)
            for string, number in members:
                for end in range(block, reach + 1):
                    part = string[end - block:end]
                    shift[part] = min(shift.get(part, reach), reach - end)
                buckets[string[reach - block:reach]].append((string, number))
            self.tables.append((reach, block, shift, dict(buckets)))

    def occurrences(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Start and string number of each occurrence."""
        for reach, block, shift, buckets in self.tables:
            end, free, shift_of = reach, reach - block + 1, shift.get
            while end <= len(text):
                part = text[end - block:end]
                step = shift_of(part, free)
                if step:
                    end += step
                    continue
                for string, number in buckets[part]:
                    if text.startswith(string, end - reach):
                        yield end - reach, number
                end += 1


def _patterns(items: list[tuple[str, str]], width: int) -> dict[bytes, tuple[int, set[str]]]:
    """Each window as words between single spaces, with its number of words and the items that hold it."""
    found: dict[bytes, tuple[int, set[str]]] = {}
    for item_id, text in items:
        split = _plain_words(text)
        for i in range(max(1, len(split) - width + 1) if split else 0):
            window = split[i:i + width]
            found.setdefault(b" " + b" ".join(window) + b" ", (len(window), set()))[1].add(item_id)
    return found


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Find every window of ``width`` words of a benchmark item in the documents.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased.  An
    item of fewer words is one window.  The benchmark is searched for in passes of bounded
    size, each over whole texts and without a shuffle.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the benchmark; other columns are
    ignored.  Returns a row per document: ``doc_id``, ``n_words``, ``hits`` (word
    intervals under any window, end exclusive), ``n_hit`` (words in them) and ``item_ids`` (distinct
    strings in order).  A null or empty text has no words; an item without an id can hit but is not listed.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(n_bytes / PASS_BYTES))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.lit(b"").alias("hit"),
                       F.array().cast("array<string>").alias("items"))
    for number in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        patterns = spark.sparkContext.broadcast(_patterns([tuple(r) for r in block.collect()], width))

        def search(batches: Iterator[pa.RecordBatch], patterns=patterns) -> Iterator[pa.RecordBatch]:
            strings = list(patterns.value)
            found_in = list(patterns.value.values())
            searcher = WuManber(strings)
            for batch in batches:
                counts, hits, items = [], [], []
                for text, hit, known in zip(*(batch.column(c).to_pylist() for c in ("text", "hit", "items"))):
                    split = _plain_words(text)
                    joined = b" " + b" ".join(split) + b" "
                    places = list(searcher.occurrences(joined))
                    if places:
                        spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
                        marks = np.unpackbits(np.frombuffer(hit, np.uint8), count=len(split)) if hit else np.zeros(len(split), np.uint8)
                        for first, (start, number) in zip(np.searchsorted(spaces, [p[0] for p in places]), places):
                            marks[first:first + found_in[number][0]] = 1
                        hit = np.packbits(marks).tobytes()
                        known = sorted({*known, *(i for _, n in places for i in found_in[n][1] if i is not None)})
                    counts.append(len(split))
                    hits.append(hit)
                    items.append(known)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text"), pa.array(counts, pa.int64()), pa.array(hits, pa.binary()),
                     pa.array(items, pa.list_(pa.string()))], ["doc_id", "text", "n_words", "hit", "items"])

        rows = rows.mapInArrow(search, f"doc_id {id_type}, text string, n_words long, hit binary, items array<string>")

    def intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, sums = [], []
            for hit in batch.column("hit").to_pylist():
                edges = np.flatnonzero(np.diff(np.unpackbits(np.frombuffer(b"\0" + hit + b"\0", np.uint8)))) - 7 if hit else []
                runs.append([{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])])
                sums.append(sum(r["end"] - r["start"] for r in runs[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"),
                 pa.array(runs, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(sums, pa.int64()), batch.column("items")], ["doc_id", "n_words", "hits", "n_hit", "item_ids"])

    return rows.drop("text").mapInArrow(
        intervals, f"doc_id {id_type}, n_words long, hits array<struct<start: int, end: int>>, n_hit long, item_ids array<string>")


def contamination_report(found: DataFrame, percent: int = 5) -> DataFrame:
    """Counts and item digests per document; contaminated if ``percent`` of its words, and one at least, are hit."""
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)).alias("contaminated"))
