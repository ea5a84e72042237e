"""Nearest vectors by cosine, through an inverted multi-index: cells are pairs of centroids of either half."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spamsift.llm.storage import stored

#: Vectors that centroids and search width are fitted on, about; all are indexed.
SAMPLE_VECTORS = 10_000
#: Share of the true neighbours that the search width finds on the sample.
TARGET_RECALL = 0.95
#: Most centroids of a half, and most vectors on either side of a comparison in one task.
_CENTROIDS, _BLOCK = 256, 20_000


def _unit(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of length 1 and double precision."""
    flat = (vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors).flatten().to_numpy(zero_copy_only=False)
    rows = flat.astype(np.float64).reshape(len(vectors), -1)
    # The largest component first: squares of very large or small ones would pass the range of a number.
    rows = rows / np.abs(rows).max(1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _halves(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return rows[:, :rows.shape[1] // 2], rows[:, rows.shape[1] // 2:]


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows ** 2).sum(1)[:, None] + (centroids ** 2).sum(1) - 2 * rows @ centroids.T


def _fit_centroids(rows: np.ndarray, n: int, rounds: int = 12) -> np.ndarray:
    """K-means from ``n`` of the rows."""
    centroids = rows[np.random.default_rng(5).choice(len(rows), n, replace=False)]
    for _ in range(rounds):
        nearest = _distances(rows, centroids).argmin(1)
        filled, members = np.unique(nearest, return_counts=True)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        centroids[filled] = sums[filled] / members[:, None]
    return centroids


def visit(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> Iterator[tuple[int, int]]:
    """Cells in the order of ``first[i] + second[j]``, until they hold ``wanted`` vectors.  ``sizes[i, j]`` are those of cell (i, j)."""
    rows, columns = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    heap, found = [(first[rows[0]] + second[columns[0]], 0, 0)], 0
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        found += sizes[rows[i], columns[j]]
        yield rows[i], columns[j]
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))


def _search_width(sample: np.ndarray, centroids: tuple[np.ndarray, np.ndarray], k: int) -> float:
    """The share of all vectors that holds ``TARGET_RECALL`` of the nearest ones, for up to 500 rows of the sample."""
    n = len(centroids[0])
    distances = [_distances(half, c) for half, c in zip(_halves(sample), centroids)]
    cells = distances[0].argmin(1) * n + distances[1].argmin(1)
    sizes = np.bincount(cells, minlength=n * n)
    needed = []
    for i in range(min(500, len(sample))):
        likeness = sample @ sample[i]
        likeness[i] = -np.inf
        order = np.argsort((distances[0][i][:, None] + distances[1][i]).ravel(), kind="stable")
        reached = np.empty(n * n)
        reached[order] = np.cumsum(sizes[order])
        needed += reached[cells[np.argsort(-likeness)[:min(k, len(sample) - 1)]]].tolist()
    return float(np.quantile(needed, TARGET_RECALL)) / len(sample) if needed else 1.0


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors nearest to each query by cosine, as an inverted multi-index finds them.

    Either half of a vector goes to its nearest centroid, and the pair of centroids is its cell.  A query visits cells in the
    order of its summed distance to both centroids, with a heap, and compares itself with all vectors there.  Centroids, and
    how many vectors a query must see to find 95 % of its neighbours, are fitted on about ``SAMPLE_VECTORS`` vectors.  Vectors
    without any clusters need many visits, clustered ones few.

    Both tables hold ``vec_id`` and ``embedding``; other columns are ignored.  Vectors that are null, empty or zero, or hold a null or
    non-finite component, take no part, nor do those of another length than most.  Returns ``query_id``, ``rank``, ``vec_id``, ``score``
    (the cosine in double precision); equal scores rank by ``vec_id``.  Rows with the query's own id are no candidates, and repeated
    rows count once.  Of equal vectors only those with the smallest ids can rank, so only these are kept.
    """
    sound = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = lambda df: df.select("vec_id", "embedding").where(sound & F.exists("embedding", lambda x: x != 0)).distinct()
    lengths = usable(vectors).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    of_length = F.size("embedding") == (lengths["n"] if lengths else 0)
    smallest = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    entries = stored(usable(vectors).where(of_length).withColumn("place", smallest).where(F.col("place") <= k + 1)
                     .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct_vectors")
    asked = stored(usable(queries).where(of_length), "query_vectors")
    n_entries, n_asked = entries.count(), asked.count()

    chance = F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) < int(min(1.0, SAMPLE_VECTORS / max(n_entries, 1)) * (1 << 30))
    sample = entries.where(chance).select("embedding").sort("embedding").toArrow()["embedding"]
    sample = _unit(sample) if len(sample) else np.ones((1, max(2, lengths["n"] if lengths else 2)))
    n = min(len(sample), _CENTROIDS, 1 << max(1, round(math.log2(max(n_entries, 1) ** 0.5 / 4))))
    sample = np.random.default_rng(6).permutation(sample)
    centroids = tuple(_fit_centroids(half, n) for half in _halves(sample))
    share = _search_width(sample, centroids, k)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, column = (pa.array(_distances(half, c).argmin(1), pa.int32()) for half, c in zip(_halves(_unit(batch.column("embedding"))), centroids))
                yield pa.RecordBatch.from_arrays([*batch.columns, row, column], [*batch.schema.names, "row", "column"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = stored(entries.mapInArrow(place, f"embedding {kind}, ids array<long>, row int, column int"), "placed_vectors")
    # One row for each cell, and there are at most _CENTROIDS squared.
    filled = placed.groupBy("row", "column").count().toArrow()
    sizes = np.zeros((n, n), np.int64)
    sizes[filled["row"].to_numpy(), filled["column"].to_numpy()] = filled["count"].to_numpy()
    blocks = np.maximum(1, -(-sizes.sum(1) // _BLOCK)).tolist()
    asked_blocks = max(1, math.ceil(n_asked / _BLOCK))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, out = batch.slice(at, 256), []
                distances = [_distances(half, c) for half, c in zip(_halves(_unit(part.column("embedding"))), centroids)]
                for i in range(part.num_rows):
                    cells = np.zeros((n, n), bool)
                    cells[tuple(np.array(list(visit(distances[0][i], distances[1][i], sizes, share * n_entries))).T)] = True
                    out += [(i, row, block, np.packbits(cells[row]).tobytes()) for row in np.flatnonzero(cells.any(1)).tolist() for block in range(blocks[row])]
                i, row, block, cells = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(pa.array(i)), part.column("embedding").take(pa.array(i)), pa.array(row, pa.int32()), pa.array(block, pa.int32()),
                     pa.array(cells, pa.binary())], ["vec_id", "embedding", "row", "block", "cells"])

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64()), "ids": pa.array([], pa.list_(pa.int64()))})
        if not len(asked) or not len(held):
            return empty
        held = held.sort_by("column")
        mine, theirs = _unit(asked["embedding"]), _unit(held["embedding"])
        wanted = np.unpackbits(np.frombuffer(b"".join(asked["cells"].to_pylist()), np.uint8).reshape(len(asked), -1), axis=1, count=n).astype(bool)
        columns, starts = np.unique(held["column"].to_numpy(), return_index=True)
        best = np.full((len(asked), k + 1), -np.inf)
        which = np.zeros((len(asked), k + 1), np.int64)
        for column, a, b in zip(columns, starts, [*starts[1:], len(held)]):
            visitors = np.flatnonzero(wanted[:, column])
            # So many at once that their scores take some 32 MB.
            for some in np.array_split(visitors, 1 + len(visitors) * int(b - a) // (1 << 22)):
                scores = np.concatenate([best[some], mine[some] @ theirs[a:b].T], 1)
                top = np.argpartition(-scores, k, axis=1)[:, :k + 1]
                best[some] = np.take_along_axis(scores, top, 1)
                which[some] = np.where(top <= k, np.take_along_axis(which[some], np.minimum(top, k), 1), top - k - 1 + a)
        i, j = np.nonzero(best > -np.inf)
        return pa.table({"query_id": asked["vec_id"].take(pa.array(i)), "score": best[i, j], "ids": held["ids"].take(pa.array(which[i, j]))})

    key = ["row", "block", "part"]
    of_row = F.element_at(F.array(*map(F.lit, blocks)), F.col("row") + 1)
    held = (placed.withColumn("block", F.pmod(F.xxhash64("embedding"), of_row).cast("int"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(asked_blocks - 1)))))
    plans = (asked.repartition(max(1, math.ceil(n_asked / 256))).mapInArrow(plan, f"vec_id long, embedding {kind}, row int, block int, cells binary")
             .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(asked_blocks)).cast("int")))
    found = plans.groupBy(*key).cogroup(held.groupBy(*key)).applyInArrow(compare, "query_id long, score double, ids array<long>")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
