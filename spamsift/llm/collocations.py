"""Phrases whose words stand together far more often than chance, by mining a sample and then all texts."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spamsift.llm.rolling import Text, mix, text_slices, window_hashes, words
from spamsift.llm.storage import stored

#: Share of documents in the sample, and the share of the count expected there that makes a phrase worth counting.
SAMPLE, SLACK = 0.1, 0.3
#: Bits that mark frequent phrases: so many for each phrase, within these powers of two.  2**27 bits are 16 MB.  With more
#: phrases than that, marks of different phrases coincide and more is counted than needed; results stay exact.
_BITS_EACH, _LEAST_POWER, _MOST_POWER = 16, 16, 27
#: Bytes of text whose phrases a task counts at once; bounds its memory.
_COUNTED_BYTES = 3 << 20

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, 0x09]] = True
#: ``[.,;:!?\x0A-\x0D]``; no phrase reaches across one.
_STOPS = np.zeros(256, bool)
_STOPS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


class _Phrases:
    """All phrases of up to ``longest`` words in some rows, as hashes that also tell their language and length."""

    def __init__(self, rows: pa.RecordBatch, longest: int) -> None:
        self.text = Text.of(rows.column("text"))
        begins = np.append(False, _STOPS[self.text.data])
        begins[self.text.offsets] = True
        self.words = words(Text(self.text.data, np.flatnonzero(begins)), _SPACES | _STOPS, lower=True)
        first = self.words.first
        self.left = np.repeat(first[1:], np.diff(first)) - np.arange(len(self.words.starts))
        named = rows.column("lang").dictionary_encode()
        self.languages = named.dictionary.to_pylist()
        self.language = np.repeat(named.indices.to_numpy(), np.diff(np.searchsorted(self.words.starts, self.text.offsets)))
        seeds = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.languages]
        self.seed = np.array(seeds, np.uint64)[self.language]
        self.longest = longest

    def of_length(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes by first word, and where a phrase of ``n`` words stands.  The highest three bits hold ``n``."""
        hashes = window_hashes(self.words.hashes, n, mixed=False)
        hashes = mix(hashes ^ self.seed[:len(hashes)])
        return hashes >> np.uint64(3) | np.uint64(n << 61), self.left[:len(hashes)] >= n


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - int(math.log2(64 * len(bits))))
    return bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) > 0


def _marks(found: DataFrame, power: int) -> np.ndarray:
    """``2**power`` bits with one set for each ``hash``.  Their number is bounded, so the driver can hold them."""
    at = F.shiftrightunsigned("hash", 64 - power)
    rows = (found.select(F.shiftrightunsigned(at, 6).alias("word"), F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(hash, {64 - power}) & 63 AS INT))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(1 << power - 6, np.uint64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def _power(n: int) -> int:
    return min(_MOST_POWER, max(_LEAST_POWER, math.ceil(math.log2(_BITS_EACH * max(n, 1)))))


def _hash_counts(docs: DataFrame, longest: int, worth: Callable[[_Phrases], Iterator[np.ndarray]]) -> DataFrame:
    """How often each phrase chosen by ``worth`` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, size=_COUNTED_BYTES):
                hashes, n = np.unique(np.concatenate(list(worth(_Phrases(rows, longest)))), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n, pa.int64())], ["hash", "n"])

    return docs.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _every(phrases: _Phrases) -> Iterator[np.ndarray]:
    for n in range(1, phrases.longest + 1):
        hashes, stands = phrases.of_length(n)
        yield hashes[stands]


def _extensions(bits: np.ndarray, new: np.ndarray, lengths: list[int] | None) -> Callable[[_Phrases], Iterator[np.ndarray]]:
    """Phrases that, without their first word and without their last, are marked in ``bits``, and one of these in ``new``.

    ``lengths`` are those of the phrases in ``new``.  Without them, all marks are new, and all words are counted too.
    """

    def worth(phrases: _Phrases) -> Iterator[np.ndarray]:
        if lengths is None:
            yield phrases.of_length(1)[0]
        for n in lengths or range(1, phrases.longest):
            shorter, _ = phrases.of_length(n)
            longer, stands = phrases.of_length(n + 1)
            marked = _marked(new, shorter)
            at = np.flatnonzero((marked[:len(longer)] | marked[1:len(longer) + 1]) & stands)
            yield longer[at[_marked(bits, shorter[at]) & _marked(bits, shorter[at + 1])]]

    return worth


def frequent_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``min_count`` times in a language: ``lang``, ``phrase``, ``n``.

    A phrase can only be frequent if it is so without its first word and without its last.  A sample proposes
    phrases; one pass over all texts counts these and their border, the phrases that extend them by one word.  Where a phrase
    of the border turns out frequent, further passes count what extends it, until none is left: at most one for each length.
    A last pass counts frequent phrases by their words, so equal hashes change no result.  ``phrase`` is empty in one row
    per language, where ``n`` counts all words.
    """
    docs = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    proposed = stored(_hash_counts(docs.sample(SAMPLE, seed=13), longest, _every).where(
        F.col("n") >= max(2, round(SAMPLE * SLACK * min_count))), "proposed_phrases")
    power = _power(proposed.count())
    bits = new = _marks(proposed, power)
    lengths = frequent = None
    while frequent is None or lengths:
        counted = stored(_hash_counts(docs, longest, _extensions(bits, new, lengths)).where(F.col("n") >= min_count), "frequent_phrases")
        frequent = counted if frequent is None else frequent.unionByName(counted)
        length = F.shiftrightunsigned("hash", 61).cast("int")
        new = _marks(counted.where(length < longest), power) & ~bits
        bits = bits | new
        lengths = sorted(r[0] for r in counted.select(length).distinct().collect() if r[0] < longest) if new.any() else []
    chosen = _marks(frequent, _power(frequent.count()))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, size=_COUNTED_BYTES):
                phrases = _Phrases(rows, longest)
                data, starts, ends = phrases.text.data.tobytes().lower(), phrases.words.starts, phrases.words.ends
                lang, phrase = [np.arange(len(phrases.languages))], [b""] * len(phrases.languages)
                counts = [np.bincount(phrases.language, minlength=len(phrases.languages))]
                for n in range(1, longest + 1):
                    hashes, stands = phrases.of_length(n)
                    at = np.flatnonzero(stands)
                    at = at[_marked(chosen, hashes[at])]
                    _, first, times = np.unique(hashes[at], return_index=True, return_counts=True)
                    at = at[first]
                    lang.append(phrases.language[at])
                    counts.append(times)
                    phrase += [b" ".join(data[a:b].split()) for a, b in zip(starts[at].tolist(), ends[at + n - 1].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(phrases.languages, pa.string()).take(pa.array(np.concatenate(lang))), pa.array(phrase, pa.binary()).cast(pa.string()),
                     pa.array(np.concatenate(counts), pa.int64())], ["lang", "phrase", "n"])

    return (docs.mapInArrow(spell, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | (F.col("phrase") == "")))


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, contained_percent: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of two words and more of each language whose words attract each other most.

    Texts end pieces at ``.,;:!?`` and line ends; words are runs without spaces and tabs, A-Z in lower case.  A phrase that
    occurs ``a`` times, cut in two parts that occur ``l`` and ``r`` times among ``n`` words, scores ``floor(1000 * a * n / (l * r))``; its
    lowest-scoring cut counts, the first of equal ones.  A phrase is left out if a longer frequent one holds it and occurs
    at least ``contained_percent`` percent as often.

    Reads ``text`` and ``lang``; a null text is empty, a null language is ``und``.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` and ``score``, down to rank ``top``; equal scores rank by ``a``, then by phrase.
    """
    counts = stored(frequent_phrases(docs, min_count, longest), "phrase_counts")
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("n"))
    phrases = (counts.where("phrase <> ''").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
               .withColumn("size", F.size("words")).where("size > 1"))
    part = lambda start, n: F.concat_ws(" ", F.slice("words", start, n))
    cuts = (phrases.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest")))
    for side, n in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (whole("a") * whole("n")), whole("l") * whole("r"))
    best = cuts.join(totals, "lang").groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> concat_ws(' ', slice(words, i, m)))))")
    held = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = best.join(held, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < contained_percent * F.col("a"), F.lit(True)))
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (free.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(by_score).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
