"""Near-duplicate documents by MinHash signatures, banding and connected components."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spamsift.llm.components import connected_components
from spamsift.llm.rolling import Text, mix, text_slices, window_hashes, words, stretch_hashes
from spamsift.llm.storage import short_lived_shuffles, stored
from spamsift.session import cut_lineage

#: 40 bands of 6 minima: a pair at similarity 0.8 shares no band with a chance of 5e-6.
BANDS, ROWS = 40, 6
#: Shingles hashed at once, small enough to stay in a processor's cache.
_BLOCK = 1 << 15


def _shingle_sets(text: Text, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, one text after the other; and where each text begins.

    A text with fewer than ``width`` words has one shingle, all of its words.
    """
    split = words(text, lower=True)
    hashes = window_hashes(split.hashes, width)
    counts = np.diff(split.first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = dict(zip(short.tolist(), stretch_hashes(split.hashes, split.first[short], split.first[short + 1])))
    sets = [np.unique(hashes[a:b - width + 1]) if b - a >= width else np.array([whole[i]] if b > a else [], np.uint64)
            for i, (a, b) in enumerate(zip(split.first.tolist(), split.first[1:].tolist()))]
    return np.concatenate(sets or [np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def _minima(shingles: np.ndarray, first: np.ndarray, factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over each non-empty set."""
    out = np.empty((len(factors), len(first) - 1), np.uint32)
    ends = np.searchsorted(first, np.arange(0, first[-1] + _BLOCK, _BLOCK))
    for a, b in zip(ends, ends[1:]):
        b = min(b, len(first) - 1)
        if a >= b:
            continue
        part, at = shingles[first[a]:first[b]], first[a:b] - first[a]
        room = np.empty_like(part)
        for k in range(len(factors)):
            np.multiply(part, factors[k], out=room)
            np.add(room, terms[k], out=room)
            out[k, a:b] = np.minimum.reduceat(room, at) >> np.uint64(32)
    return out


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """Per document its number of distinct shingles, a digest of the set, band keys and a short signature."""
    draw = np.random.default_rng(8)
    factors = draw.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    terms = draw.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (x for batch in batches for x in text_slices(batch)):
            shingles, first = _shingle_sets(Text.of(rows.column("text")), width)
            counts = np.diff(first)
            full = np.flatnonzero(counts)
            at = np.append(first[full], first[-1])
            minima = _minima(shingles, at, factors, terms)
            keys = np.zeros((BANDS, len(full)), np.uint64)
            for band in range(BANDS):
                for row in range(ROWS):
                    keys[band] = mix(keys[band] + minima[band * ROWS + row] + np.uint64(band + 1))
            sums = [np.zeros(len(rows), np.uint64), np.zeros(len(rows), np.uint64)]
            if len(full):
                sums[0][full] = np.add.reduceat(mix(shingles), at[:-1])
                sums[1][full] = np.add.reduceat(mix(shingles ^ np.uint64(0x5DEECE66D)), at[:-1])
            packed = np.zeros((len(full), -(-BANDS * ROWS // 7), 8), np.uint8)
            packed[:, :, :7] = np.pad(minima.astype(np.uint8).T, ((0, 0), (0, packed.shape[1] * 7 - BANDS * ROWS))).reshape(len(full), -1, 7)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), pa.array(counts, pa.int64()),
                *(pa.array(x.view(np.int64)) for x in sums),
                pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(counts > 0) * BANDS]), pa.int32()),
                                         pa.array(keys.T.reshape(-1).view(np.int64))),
                pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(counts > 0) * packed.shape[1]]), pa.int32()),
                                         pa.array(packed.reshape(-1).view(np.int64)))], ["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        of, f"doc_id {id_type}, n_shingles long, set_a long, set_b long, bands array<long>, signature array<long>")


def _may_be_alike(x: Column, y: Column, percent: int) -> Column:
    """Whether two signatures agree in as many minima as texts at the threshold do, less four standard errors.

    A signature holds the low byte of every minimum, seven to a number.
    """
    n, share = BANDS * ROWS, percent / 100
    low = F.lit(0x007F7F7F7F7F7F7F)
    differs = lambda d: F.bit_count((d.bitwiseAND(low) + low).bitwiseOR(d).bitwiseAND(F.lit(0x0080808080808080)))
    differing = reduce(lambda a, b: a + b, (differs(x[i].bitwiseXOR(y[i])) for i in range(-(-n // 7))))
    return differing <= int(n * (1 - share + 4 * (share * (1 - share) / n) ** 0.5))


def _alike(pairs: DataFrame, signatures: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough: first by signature, then on both texts."""

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (x for batch in batches for x in text_slices(batch, "t_b")):
            (x, at_x), (y, at_y) = (_shingle_sets(Text.of(rows.column(c)), width) for c in ("t_a", "t_b"))
            both = np.array([len(np.intersect1d(x[at_x[i]:at_x[i + 1]], y[at_y[i]:at_y[i + 1]], assume_unique=True))
                             for i in range(len(rows))], np.int64)
            union = np.diff(at_x) + np.diff(at_y) - both
            yield rows.select(["a", "b"]).filter(pa.array(100 * both >= percent * union))

    side = lambda of, column, end: of.select(F.col("doc_id").alias(end), F.col(column).alias(f"{column[0]}_{end}"))
    kept = pairs.schema["a"].dataType.simpleString()
    likely = (pairs.join(side(signatures, "signature", "a"), "a").join(side(signatures, "signature", "b"), "b")
              .where(_may_be_alike(F.col("s_a"), F.col("s_b"), percent)).select("a", "b"))
    return (likely.join(side(texts, "text", "a"), "a").join(side(texts, "text", "b"), "b")
            .mapInArrow(confirmed, f"a {kept}, b {kept}"))


def _sharing_rare_shingles(docs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs from different components that share a shingle among the rarest of each.

    If two sets overlap enough, the smaller can't differ in all of its rarest ``n - 2p / (1 + p) * n + 1`` shingles, nor
    the larger in its rarest ``n - p * n + 1``, with one order of rarity for all.  So no similar pair is missed, and many
    texts that resemble each other less make few pairs.
    """

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (x for batch in batches for x in text_slices(batch)):
            found, first = _shingle_sets(Text.of(rows.column("text")), width)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), rows.column("component"),
                pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(found.view(np.int64)))], ["doc_id", "component", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = cut_lineage(docs.join(texts, "doc_id").select("doc_id", "component", "text")
                       .mapInArrow(shingles, f"doc_id {kind}, component {kind}, shingles array<long>")
                       .select("doc_id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")))
    often = sets.groupBy("shingle").agg(F.count("*").alias("texts"))
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("texts", "shingle"))
    rare = cut_lineage(sets.join(often, "shingle").withColumn("rank", rank)
                       .where((F.col("texts") > 1) & (F.col("rank") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)))
    x, y = rare.where(F.col("rank") <= F.col("n") - F.ceil(F.col("n") * 2 * percent / (100 + percent)) + 1).alias("x"), rare.alias("y")
    smaller = F.struct("x.n", "x.doc_id") < F.struct("y.n", "y.doc_id")
    # At the first shingle that two sets share, what follows it in either must hold the rest of a large enough overlap.
    left = 1 + F.least(F.col("x.n") - F.col("x.rank"), F.col("y.n") - F.col("y.rank"))
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & smaller
                   & (left * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent))
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())


def _links(members: DataFrame, signatures: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that join all similar documents which share a bucket into components.

    ``members`` has each bucket's documents.  Every round compares the members of a bucket with one of them, the hub, which is the
    document with most links so far; a text that others were copied from soon is that.  Buckets whose members have
    all met in one component are done.  When fewer than a tenth of a round's pairs turn out similar, hubs no longer
    pay: the documents left in several components are compared wherever they share a rare shingle, which all similar ones do.
    """
    like = percent / 100
    ends = lambda links: links.select("a").union(links.select(F.col("b").alias("a"))).groupBy("a").agg(F.count("*").alias("links"))
    groups = links = tested = None
    hubs_pay = True
    while True:
        placed = members.withColumns({"component": F.col("doc_id"), "links": F.lit(0).cast("long")})
        if links is not None:
            placed = (members.join(groups, F.col("doc_id") == F.col("node"), "left").join(ends(links), F.col("doc_id") == F.col("a"), "left")
                      .select("bucket", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"),
                              F.coalesce("links", F.lit(0)).alias("links")))
        hubs = (placed.groupBy("bucket").agg(F.max(F.struct("links", F.xxhash64("doc_id"), "doc_id", "n_shingles", "component")).alias("hub"),
                                             F.min("component").alias("x"), F.max("component").alias("y"))
                .where("x <> y").select("bucket", "hub"))
        unsettled = cut_lineage(placed.join(hubs, "bucket").drop("links"))
        if not hubs_pay:
            break
        near = lambda x, y: (x >= y * like) & (y >= x * like)
        pairs = (unsettled.where((F.col("component") != F.col("hub.component")) & near(F.col("n_shingles"), F.col("hub.n_shingles")))
                 .select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")).distinct())
        pairs = cut_lineage(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"))
        more = cut_lineage(_alike(pairs, signatures, texts, width, percent))
        tested = pairs if tested is None else tested.union(pairs)
        found = more.count()
        hubs_pay = found > 0 and 10 * found >= pairs.count()
        links = more if links is None else links.union(more)
        groups = connected_components(links) if found or groups is None else groups
    rest = unsettled.select("doc_id", "component").distinct()
    apart = _sharing_rare_shingles(rest, texts, width, percent).join(tested, ["a", "b"], "left_anti")
    return links.union(_alike(apart, signatures, texts, width, percent))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by ``percent`` of their union.

    Words are runs of characters other than white space, with A-Z lower-cased.  Documents with
    equal sets fold into the smallest ``doc_id`` first.  The others meet in buckets of equal bands.  No group is expanded
    into all its pairs, and every pair that shares a bucket is either compared or already in one component.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns a row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable) and ``kept``.
    A null or empty text has no shingles and is linked with nothing.  Rows without a ``doc_id``
    belong to the component of the rows that share their shingles, if any; they are kept if none has an id.
    """
    docs = docs.select("doc_id", "text")
    prints = stored(fingerprints(docs, width), "fingerprints")
    same = ["set_a", "set_b", "n_shingles"]
    first = prints.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first_id"))
    folded = stored(prints.select("doc_id", *same).join(first, same, "left")
                    .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first_id"))
                            .otherwise(F.col("doc_id")).alias("first_id")), "folded")
    single = folded.where("doc_id = first_id and n_shingles > 0").select("doc_id").distinct()
    banded = prints.join(single, "doc_id", "left_semi").select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(banded.join(shared, "bucket", "left_semi"), "buckets")
    crowd = members.select("doc_id").distinct()
    texts = stored(docs.join(crowd, "doc_id", "left_semi"), "bucket_texts")
    signatures = stored(prints.select("doc_id", "signature").join(crowd, "doc_id", "left_semi"), "bucket_signatures")
    with short_lived_shuffles(docs.sparkSession):
        groups = connected_components(_links(members, signatures, texts, width, percent))
    return (folded.join(groups, F.col("first_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))
