"""How far the sources of a language lie apart in their words, from bitmaps of terms by count."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spamsift.llm.rolling import Text, text_slices
from spamsift.llm.storage import stored

#: Shares of a group's words are whole numbers of billionths.
SCALE = 1_000_000_000
#: Bytes of text whose terms a task counts at once; bounds its memory.
_COUNTED_BYTES = 4 << 20
#: Terms that one task numbers; a word of a bitmap holds 64 of them.
_SALT_TERMS = 1 << 17

#: For each byte of a text: A-Z as a-z, other letters and all beyond ASCII as they are, the rest as a space.
_TERM_BYTES = np.array([b if chr(b).isalpha() or b > 127 else 32 for b in bytes(range(256)).lower()], np.uint8)


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``n_docs`` of every term per ``lang`` and ``source``.

    Texts without terms count as having an empty one, so that every source has a row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, size=_COUNTED_BYTES):
                text = Text.of(rows.column("text"))
                spaced = pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(text.offsets), pa.py_buffer(_TERM_BYTES[text.data]))
                split = pc.ascii_split_whitespace(spaced)
                lang, source, term = (x.dictionary_encode() for x in (rows.column("lang"), rows.column("source"), split.flatten()))
                n_sources, n_terms = len(source.dictionary), len(term.dictionary)
                code = lambda x: x.indices.to_numpy().astype(np.int64)
                in_doc, n = np.unique(pc.list_parent_indices(split).to_numpy() * n_terms + code(term), return_counts=True)
                keys = (code(lang) * n_sources + code(source))[in_doc // n_terms] * n_terms + in_doc % n_terms
                order = np.argsort(keys)
                keys, firsts, n_docs = np.unique(keys[order], return_index=True, return_counts=True)
                group = keys // n_terms
                yield pa.RecordBatch.from_arrays(
                    [lang.dictionary.take(pa.array(group // n_sources)), source.dictionary.take(pa.array(group % n_sources)),
                     term.dictionary.take(pa.array(keys % n_terms)).cast(pa.string()),
                     pa.array(np.add.reduceat(n[order], firsts)), pa.array(n_docs)], ["lang", "source", "term", "n", "n_docs"])

    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    return (docs.select("text", *named).mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))


def share(n: Column, total: Column) -> Column:
    """``1 + floor(SCALE * n / total)`` for ``n`` up to ``total``, by long division, so that no product passes 64 bits."""
    digits = F.lit(0).cast("long")
    for _ in range(3):
        n = n * 1000
        digits, n = digits * 1000 + F.call_function("div", n, total), n % total
    return digits + 1


def gap(p: str, q: str) -> Column:
    """``floor((p - q)^2 / q)``"""
    return F.call_function("div", (F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(q))


def _ranked(rows: DataFrame, part: str, top: int | None = None) -> DataFrame:
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rows = rows.withColumn("rank", F.row_number().over(by_value))
    rows = rows if top is None else rows.where(F.col("rank") <= top)
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def _pair_values(found: DataFrame, groups: DataFrame) -> DataFrame:
    """``gap`` summed over all terms, for every two sources of a language.

    ``found`` holds each source's terms with their place in a bitmap (``salt``, ``word``, ``bit``).  Terms that a source uses
    equally often share a bitmap.  Two bitmaps ANDed give the terms that one source has so often and the other so often.
    Terms that a source lacks are what remains of the other's.
    """
    bits = found.groupBy("lang", "salt", "word", "source", "n", "p").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    one, other = (bits.select("lang", "salt", "word", F.col("source").alias(s), F.col("p").alias(p), F.col("bits").alias(b))
                  for s, p, b in (("source", "p", "bits"), ("item", "q", "other")))
    both = F.bit_count(F.col("bits").bitwiseAND(F.col("other"))).cast("long")
    joint = (one.join(other, ["lang", "salt", "word"]).where((F.col("source") < F.col("item")) & (both > 0))
             .groupBy("lang", "source", "item", "p", "q").agg(F.sum(both).alias("n_terms")))

    partners = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("absent_q"))
    pairs = groups.select("lang", "source", "absent", "n_kept").join(partners, "lang").where(F.col("source") < F.col("item"))
    levels = bits.groupBy("lang", "source", "p").agg(F.sum(F.bit_count("bits")).cast("long").alias("n_terms"))
    mine = levels.join(pairs, ["lang", "source"])
    theirs = levels.select("lang", F.col("source").alias("item"), F.col("p").alias("q"), "n_terms").join(pairs, ["lang", "item"])
    cell = lambda p, q, n: F.struct(F.col(p).alias("p"), F.col(q).alias("q"), n.alias("n_terms"))
    n, kept = F.col("n_terms"), F.col("n_kept")
    # What is counted in one cell leaves the cells of absent terms.
    cells = [(joint.join(pairs, ["lang", "source", "item"]), [cell("p", "q", n), cell("p", "absent_q", -n), cell("absent", "q", -n), cell("absent", "absent_q", n)]),
             (mine, [cell("p", "absent_q", n), cell("absent", "absent_q", -n)]),
             (theirs, [cell("absent", "q", n), cell("absent", "absent_q", -n)]),
             (pairs, [cell("absent", "absent_q", kept)])]
    table = None
    for rows, parts in cells:
        rows = rows.select("lang", "source", "item", F.inline(F.array(*parts)))
        table = rows if table is None else table.unionByName(rows)
    table = table.groupBy("lang", "source", "item", "p", "q").agg(F.sum("n_terms").alias("n_terms")).where("n_terms > 0")
    sums = table.groupBy("lang", "source", "item").agg(F.sum(gap("p", "q") * n).alias("value"), F.sum(gap("q", "p") * n).alias("back"))
    # A language without kept terms has no cells; its sources are equal.
    sums = pairs.select("lang", "source", "item").join(sums, ["lang", "source", "item"], "left").fillna(0, ["value", "back"])
    return sums.select("lang", F.inline(F.array(F.struct("source", "item", "value"),
                                                F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").alias("value")))))


def source_divergence(docs: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the words of every source with those of each other source, and with its language.

    Terms are runs of ASCII letters and characters beyond ASCII, A-Z in lower case.  A language keeps terms in at least
    ``min_documents`` of its documents.  A term's share ``p`` of a source is ``1 + floor(10**9 * (n + 1) / (N + V))``: ``n``
    its occurrences there, ``N`` those of all kept terms, ``V`` the number of kept terms.  Shares ``p`` and ``q`` lie
    ``floor((p - q)**2 / q)`` apart.  All of this is whole numbers and exact, up to 9 * 10**15 words a language.

    Reads ``text``, ``lang`` and ``source``; a null counts as empty.  Returns ``lang``, ``source``, ``part``, ``item``, ``value``,
    ``rank``.  In part ``pair``, ``item`` is another source of the language and ``value`` sums over all kept terms.  In
    part ``term``, ``item`` is a term that the source uses more than the language does, down to ``top_terms``.
    Equal values rank by ``item``.  A source without terms has its pairs; a language's only source has none.
    """
    counts = stored(term_counts(docs), "source_term_counts")
    kept = (counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("n_docs").alias("n_docs"))
            .where(F.col("n_docs") >= min_documents).drop("n_docs"))
    kept = stored(kept, "kept_terms")
    # Terms used about equally often lie together, so that a word of 64 terms needs few bitmaps.
    salts = max(1, math.ceil(kept.count() / _SALT_TERMS))
    place = F.row_number().over(Window.partitionBy("lang", "salt").orderBy(F.desc("n_lang"), "term")) - 1
    kept_terms = (kept.withColumn("salt", F.pmod(F.xxhash64("term"), F.lit(salts))).withColumn("place", place)
                  .select("lang", "term", "n_lang", "salt", F.expr("place div 64").alias("word"), (F.col("place") % 64).alias("bit")))
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_kept"), F.sum("n_lang").alias("all_lang"))

    found = stored(counts.drop("n_docs").join(kept_terms, ["lang", "term"]), "placed_terms")
    sizes = found.groupBy("lang", "source").agg(F.sum("n").alias("all"))
    groups = (counts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
              .fillna(0, ["all", "n_kept", "all_lang"]))
    total = F.greatest(F.col("all") + F.col("n_kept"), F.lit(1))
    groups = stored(groups.withColumn("total", total).withColumn("absent", share(F.lit(1).cast("long"), F.col("total"))), "source_sizes")
    found = found.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n") + 1, F.col("total")))
    terms = (found.withColumn("q", share(F.col("n_lang") + 1, F.col("all_lang") + F.col("n_kept"))).where("p > q")
             .select("lang", "source", F.col("term").alias("item"), gap("p", "q").alias("value")))
    return _ranked(_pair_values(found, groups), "pair").unionByName(_ranked(terms, "term", top_terms))
