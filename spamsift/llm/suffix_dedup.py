"""Remove byte strings that occurred earlier in the corpus, by suffix arrays over shared stretches."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.llm.recurrence import found_elsewhere, in_batches, recurring_keys, text_bytes
from spamsift.llm.rolling import Text, mix, stretch_hashes, window_hashes
from spamsift.llm.storage import short_lived_shuffles, stored
from spamsift.llm.suffix_array import common_prefix_reaches, suffix_array

#: Bytes of an anchor, and bits that hold a position within a batch.
_ANCHOR, _PLACE = 24, 30
#: What a batch sends for each stretch, packed into one value per column.
_COLUMNS = {"anchor": np.uint64, "doc": np.int64, "row": np.int32, "start": np.int32, "windows": np.int32, "lead": np.int32}
_SENT = pa.schema([("batch", pa.int32()), ("part", pa.int32()), *((c, pa.binary()) for c in (*_COLUMNS, "stretches"))])
_SENT_TYPES = "batch int, part int, " + ", ".join(f"{c} binary" for c in (*_COLUMNS, "stretches"))
#: Bytes of stretches sorted at once, and of those that share a task.  Both bound its memory.
_BLOCK, _PART = 2 << 20, 4 << 20


def _in_order(rows: pa.Table) -> tuple[pa.Table, Text]:
    """A batch's rows by ``doc_id`` (nulls last), then by text: the same whenever it is read."""
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return rows, Text.of(rows["text"])


def _anchors(text: Text, depth: int) -> tuple[np.ndarray, ...]:
    """Give each string of ``depth`` bytes to the smallest hash of an anchor within it.

    Equal strings choose equal anchors, wherever they stand.  Returns, per anchor chosen,
    its hash, the first and last start of its strings, its text's number and its own start.
    """
    span = depth - _ANCHOR + 1
    found = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 4)]
    for row, part in text.parts():
        hashes = window_hashes(part.letters(), _ANCHOR, mixed=False)
        if len(hashes) < span:
            continue
        # The upper bits of a hash and the place it stands at: the smallest, and the first of equal ones.
        best = hashes >> np.uint64(_PLACE) << np.uint64(_PLACE)
        best |= np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < span:
            step = min(width, span - width)
            best = np.minimum(best[:-step], best[step:])
            width += step
        place = (best & np.uint64((1 << _PLACE) - 1)).astype(np.int32)
        new = np.ones(len(place), bool)
        new[1:] = place[1:] != place[:-1]
        # Strings that would cross into the next text end a stretch and are left out.
        ends = np.minimum(part.offsets[1:] - depth + 1, len(place))
        begins = part.offsets[:-1]
        new[begins[begins < len(place)]] = True
        new[np.maximum(ends, begins)[np.maximum(ends, begins) < len(place)]] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(place)) - 1
        doc = np.searchsorted(part.offsets, first, "right") - 1
        inside = first < ends[doc]
        first, last, doc = first[inside], last[inside], doc[inside]
        base = text.offsets[row]
        # Chosen hashes are small ones; mixed, they spread evenly over ranges of numbers.
        found.append((mix(hashes[place[first]]), first + base, last + base, doc + row, place[first] + base))
    return tuple(np.concatenate(x) for x in zip(*found))


def _later_copies(sums: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Marks all but the first in rank of each group of equal sums."""
    order = np.lexsort((rank, sums))
    later = np.zeros(len(sums), bool)
    later[order[1:]] = sums[order[1:]] == sums[order[:-1]]
    return later


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    before = np.cumsum(sizes) - sizes
    return data[np.arange(sizes.sum()) + np.repeat(starts - before, sizes)]


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _groups(keys: np.ndarray) -> list[np.ndarray]:
    """Positions of each distinct key, in their order."""
    order = np.argsort(keys, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(keys) else []


def _packed(batch: int, parts: int, first_part: int, text: Text, at: np.ndarray, depth: int, **columns: np.ndarray) -> list[dict]:
    """Rows that send stretches to tasks by anchor.  Of equal stretches only the first is sent; the later ones are gone already."""
    later = _later_copies(stretch_hashes(text.letters(), at, at + columns["windows"] + depth - 1), np.arange(len(at)))
    part = ((columns["anchor"] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64) + first_part
    part[later] = -1
    out = []
    for group in _groups(part):
        here = int(part[group[0]])
        out.append({"batch": batch, "part": here if here >= 0 else first_part + batch % parts,
                    **{k: columns[k][group].astype(kind).tobytes() for k, kind in _COLUMNS.items()},
                    "stretches": _gather(text.data, at[group], columns["windows"][group] + depth - 1).tobytes() if here >= 0 else None})
    return out


def _split(text: Text, lead: np.ndarray, windows: np.ndarray, depth: int, level: int) -> tuple[np.ndarray, ...]:
    """Split stretches by how far their strings start before the anchor, in ``2**level`` ranges.

    Strings of one range have more bytes in common than the anchor; the hash of these is the new anchor, and equal
    strings still share it.  Returns, per new stretch, that hash, the old stretch's number, the first string and their number.
    """
    farthest = depth - _ANCHOR
    shift = max(farthest.bit_length() - level, 0)
    low, high = lead - windows + 1 >> shift, lead >> shift
    n = high - low + 1
    old = np.repeat(np.arange(len(n)), n)
    near = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[old]) << shift
    far = np.minimum(near + (1 << shift) - 1, farthest)
    anchor = text.offsets[old] + lead[old]
    hashes = stretch_hashes(text.letters(), anchor - near, anchor - far + depth)
    most, least = np.minimum(far, lead[old]), np.maximum(near, (lead - windows + 1)[old])
    return hashes, old, lead[old] - most, most - least + 1


def _unpacked(rows: pa.Table, column: str) -> np.ndarray:
    values = np.frombuffer(b"".join(rows[column].to_pylist()), _COLUMNS[column])
    return values if column == "anchor" else values.astype(np.int64)


def _intervals(row: np.ndarray, start: np.ndarray, windows: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    return row, start, start + windows + depth - 1


def _later_strings(data: np.ndarray, windows: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where stretches, oldest first, repeat strings of older ones: stretch number, start, end.

    ``data`` holds the stretches one after the other, each with ``windows`` strings.
    """
    sizes = windows + depth - 1
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    later = _later_copies(stretch_hashes(Text(data, offsets).letters(), offsets[:-1], offsets[1:]), np.arange(len(sizes)))
    single = np.flatnonzero(~later)
    # Stretches that differ somewhere may still share strings: sort what follows each start.
    data = _gather(data, offsets[single], sizes[single])
    begins = np.cumsum(sizes[single]) - sizes[single]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[begins] += 1
    edges[begins + windows[single]] -= 1
    order = suffix_array(data, np.cumsum(edges[:-1]) > 0, depth)
    gone = np.zeros(len(data), bool)
    if len(order):
        new = ~common_prefix_reaches(data, order, depth)
        oldest = np.minimum.reduceat(order, np.flatnonzero(new))
        gone[order] = order > oldest[np.cumsum(new) - 1]
    a, b = _runs(gone)
    owner = np.searchsorted(begins, a, "right") - 1
    return (np.concatenate([np.flatnonzero(later), single[owner]]),
            np.concatenate([np.zeros(later.sum(), np.int64), a - begins[owner]]),
            np.concatenate([sizes[later], b - begins[owner] + depth - 1]))


def _split_large_parts(sent: DataFrame, n_parts: int, depth: int) -> DataFrame:
    """Deal stretches anew while too many share a task, as around a phrase that stands in a third of all documents."""
    settled = None
    for level in range(1, (depth - _ANCHOR).bit_length() + 1):
        large = stored(sent.groupBy("part").agg(F.sum(F.octet_length("stretches")).alias("size")).where(F.col("size") > _PART), "large_parts")
        size = large.agg(F.sum("size")).first()[0]
        if not size:
            break
        parts = math.ceil(2 * size / (_PART // 2))

        def split(batches: Iterator[pa.RecordBatch], level: int = level, parts: int = parts, first_part: int = n_parts) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = pa.Table.from_batches([batch.slice(i, 1)])
                    old = {c: _unpacked(row, c) for c in _COLUMNS}
                    sizes = old["windows"] + depth - 1
                    text = Text(np.frombuffer(row["stretches"][0].as_py(), np.uint8), np.concatenate([[0], np.cumsum(sizes)]))
                    anchor, at, skip, windows = _split(text, old["lead"], old["windows"], depth, level)
                    yield from pa.Table.from_pylist(_packed(
                        row["batch"][0].as_py(), parts, first_part, text, text.offsets[at] + skip, depth, anchor=anchor, doc=old["doc"][at],
                        row=old["row"][at], start=old["start"][at] + skip, windows=windows, lead=old["lead"][at] - skip), _SENT).to_batches()

        is_large = F.col("stretches").isNotNull()
        kept = sent.where(~is_large).unionByName(sent.where(is_large).join(large, "part", "left_anti").select(sent.columns))
        settled = kept if settled is None else settled.unionByName(kept)
        sent = stored(sent.where(is_large).join(large, "part", "left_semi").select(sent.columns).mapInArrow(split, _SENT_TYPES), "split_stretches")
        n_parts += parts
    return sent if settled is None else settled.unionByName(sent)


def drop_earlier_strings(docs: DataFrame, depth: int = 100) -> DataFrame:
    """Drop every byte covered by a string of ``depth`` bytes that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or earlier in the same one.
    Overlaps count, strings never cross documents, and the input decides, not what is left.

    An anchor chosen by content brings equal strings to the same task; stretches around
    anchors that occur once are never sent.  Where too many share an anchor, they are told apart by more of their bytes.
    A task builds a suffix array over its stretches by
    two-stage sorting; neighbours that share ``depth`` bytes are the repeated strings.

    Reads ``doc_id`` (an integer) and ``text``; other columns are ignored.  Returns a row per
    input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (maximal byte intervals, end
    exclusive) and ``kept`` (bytes; a cut may fall inside a character).  A null text is empty.
    Rows without ``doc_id`` come last; of equal rows, one counts as earlier.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n_bytes = text_bytes(docs)
    batches = in_batches(docs, n_bytes)
    parts = max(1, math.ceil(n_bytes / (_PART // 2)))

    def keys_of(rows: pa.Table) -> np.ndarray:
        return np.unique(_anchors(Text.of(rows["text"]), depth)[0])

    def shared(key: tuple[pa.Scalar, ...], rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows, text = _in_order(rows)
        anchors, first, last, row, place = _anchors(text, depth)
        _, at, counts = np.unique(anchors, return_inverse=True, return_counts=True)
        often = ((counts > 1) | found_elsewhere(answers))[at]
        anchors, first, last, row, place = (x[often] for x in (anchors, first, last, row, place))
        doc = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        return pa.Table.from_pylist(_packed(key[0].as_py(), parts, 0, text, first, depth, anchor=anchors, doc=doc[row], row=row,
                                            start=first - text.offsets[row], windows=last - first + 1, lead=place - first), _SENT)

    def repeated(rows: pa.Table) -> pa.Table:
        known = rows.filter(pc.is_null(rows["stretches"]))
        rows = rows.filter(pc.is_valid(rows["stretches"])).combine_chunks()
        found = [(known["batch"].to_numpy().repeat([len(x) // 4 for x in known["row"].to_pylist()]),
                  *_intervals(*(_unpacked(known, c) for c in ("row", "start", "windows")), depth))]
        anchor, doc, row, start, windows = (_unpacked(rows, c) for c in _COLUMNS if c != "lead")
        batch = rows["batch"].to_numpy().repeat([len(x) // 4 for x in rows["row"].to_pylist()])
        data = np.frombuffer(b"".join(rows["stretches"].to_pylist()), np.uint8)
        sizes = windows + depth - 1
        offsets = np.cumsum(sizes) - sizes
        order = np.lexsort((start, row, batch, doc, anchor))
        filled = np.cumsum(sizes[order]) // _BLOCK
        new = np.diff(anchor[order], prepend=anchor[order[:1]]) != 0
        # Blocks end where an anchor ends, so equal strings share a block.
        block = np.maximum.accumulate(np.where(new, filled, 0))
        for group in _groups(block):
            at = order[group]
            piece, a, b = _later_strings(_gather(data, offsets[at], sizes[at]), windows[at], depth)
            found.append((batch[at][piece], row[at][piece], start[at][piece] + a, start[at][piece] + b))
        batch, row, begin, end = (np.concatenate(x) for x in zip(*found))
        out = [{"batch": int(batch[group[0]]), **{k: v[group].astype(np.int32).tobytes() for k, v in
                                                  (("row", row), ("begin", begin), ("end", end))}} for group in _groups(batch)]
        return pa.Table.from_pylist(out, pa.schema([("batch", pa.int32()), *((c, pa.binary()) for c in ("row", "begin", "end"))]))

    def cut(rows: pa.Table, found: pa.Table) -> pa.Table:
        rows, text = _in_order(rows)
        row, begin, end = (np.frombuffer(b"".join(found[c].to_pylist()), np.int32) for c in ("row", "begin", "end"))
        order = np.lexsort((begin, row))
        row, begin = row[order], begin[order]
        reach = np.maximum.accumulate(text.offsets[row] + end[order])
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (text.offsets[row[1:]] + begin[1:] > reach[:-1])
        row, begin = row[new], begin[new].astype(np.int64)
        end = reach[np.append(np.flatnonzero(new)[1:], len(reach)) - 1] - text.offsets[row] if len(row) else begin
        runs = np.searchsorted(row, np.arange(len(rows) + 1))
        total = np.concatenate([[0], np.cumsum(end - begin)])
        cut_at = np.stack([begin + text.offsets[row], end + text.offsets[row]], 1).ravel().tolist()
        data, kept = text.data.tobytes(), []
        for i, (a, b) in enumerate(zip(text.offsets.tolist(), text.offsets[1:].tolist())):
            edges = [a, *cut_at[2 * runs[i]:2 * runs[i + 1]], b]
            kept.append(b"".join(data[x:y] for x, y in zip(edges[::2], edges[1::2])))
        removed = pa.ListArray.from_arrays(pa.array(runs, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(begin, pa.int32()), pa.array(end, pa.int32())], ["start", "end"]))
        return pa.table({"doc_id": rows["doc_id"], "n_bytes": pa.array(np.diff(text.offsets), pa.int64()),
                         "n_removed": pa.array(np.diff(total[runs]), pa.int64()),
                         "removed": removed, "kept": pa.array(kept, pa.binary())})

    answers = recurring_keys(batches, keys_of, n_bytes)
    with short_lived_shuffles(docs.sparkSession):
        sent = stored(batches.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(shared, _SENT_TYPES), "shared_stretches")
        sent = _split_large_parts(sent, parts, depth)
    found = sent.groupBy("part").applyInArrow(repeated, "batch int, row binary, begin binary, end binary")
    return batches.groupBy("batch").cogroup(found.groupBy("batch")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, removed array<struct<start: int, end: int>>, kept binary")


def string_digests(cuts: DataFrame) -> DataFrame:
    """What is left of each document, as counts and a SHA-256 digest."""
    return cuts.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
