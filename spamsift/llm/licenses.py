"""Find licence notices in documents by letting word k-grams vote for offset diagonals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.llm.license_notices import DECIDING, NOTICES, PHRASES
from spamsift.llm.rolling import NOT_ALPHANUMERIC, Text, Words, text_slices, window_hashes, words

#: Words of a k-gram; no phrase may be shorter.
GRAM = 3
#: Inserted or missing words that a notice may have between two matching stretches.
_SLACK = 4


#: Deciding words and the conditions they name.
_CONDITIONS = {word: condition for family in DECIDING.values() for word, condition in family.items()}


def _split(texts: Text) -> Words:
    return words(texts, NOT_ALPHANUMERIC, lower=True)


def _deciding(split: Words) -> pa.ListArray:
    """Places and conditions of the deciding words in each text."""
    known = _split(Text.of(pa.array(list(_CONDITIONS)))).hashes
    order = np.argsort(known)
    found = np.flatnonzero(np.isin(split.hashes, known))
    names = pa.array(list(_CONDITIONS.values())).take(pa.array(order[np.searchsorted(known[order], split.hashes[found])]))
    places = found - split.first[np.searchsorted(split.first, found, "right") - 1]
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(found, split.first), pa.int32()),
                                    pa.StructArray.from_arrays([pa.array(places, pa.int32()), names], ["at", "condition"]))


def _grams(split: Words, width: int) -> tuple[np.ndarray, pa.ListArray]:
    """Number of words, and the hashes of all word k-grams, of each text."""
    counts = np.diff(split.first)
    hashes = window_hashes(split.hashes, width).view(np.int64)
    ends = np.repeat(split.first[1:], counts)[:len(hashes)]
    inside = hashes[np.arange(len(hashes)) + width <= ends]
    return counts, pa.ListArray.from_arrays(pa.array(np.cumsum([0, *np.maximum(counts - width + 1, 0)]), pa.int32()), pa.array(inside))


def _template_grams(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """A row per k-gram, with the conditions that a span must name (``needed``) and those it must not (``barred``)."""
    split = _split(Text.of(pa.array([text for _, text in phrases + notices])))
    _, grams = _grams(split, GRAM)
    rows = []
    for number, ((label, text), each, named) in enumerate(zip(phrases + notices, grams.to_pylist(), _deciding(split).to_pylist())):
        family = {c for word, its in DECIDING.items() if word in text.lower().split() for c in its.values()}
        needed = {x["condition"] for x in named} & family
        # A notice without a version stands for all of them.
        barred = {c for c in family - needed if not c.isdigit()}
        rows += [(gram, number, at, label, len(each), number < len(phrases), sorted(needed), sorted(barred)) for at, gram in enumerate(each)]
    return spark.createDataFrame(rows, "gram long, template int, place int, label string, n_grams int, exact boolean, "
                                       "needed array<string>, barred array<string>")


def find_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  coverage: float = 0.7) -> DataFrame:
    """Find phrases word by word, and notices of which a few words may differ.

    All rolling k-grams of all texts are joined with the templates' k-grams.  A match votes for the diagonal
    "place in the document minus place in the template".  A phrase stands where all its k-grams vote for one
    diagonal.  For notices, neighbouring diagonals merge, and a span counts if it holds ``coverage`` of the notice's
    k-grams and agrees with it in every deciding word: it must name the conditions and version that the notice names, and no
    other condition of that family of licences.  Templates are given in full by the caller, so their k-grams are broadcast.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased.  Reads ``doc_id``
    and ``text``; other columns are ignored.  Returns a row per input row: ``doc_id``, ``n_words`` and
    ``spans``, an array of ``label``, ``start``, ``end`` (words, end exclusive), ``exact`` and ``score`` (share of
    k-grams found).  A null or empty text has no words and no spans.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (x for batch in batches for x in text_slices(batch)):
            split = _split(Text.of(rows.column("text")))
            counts, found = _grams(split, GRAM)
            yield pa.RecordBatch.from_arrays([rows.column("row"), rows.column("doc_id"), pa.array(counts, pa.int64()), found, _deciding(split)],
                                             ["row", "doc_id", "n_words", "grams", "deciding"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    of = ["row", "doc_id", "n_words"]
    rows = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
            .mapInArrow(grams, f"row long, doc_id {id_type}, n_words long, grams array<long>, deciding array<struct<at: int, condition: string>>"))
    # Each document keeps its first k-gram, matched or not, so that none is lost; its deciding words travel with that one.
    votes = (rows.select(*of, "deciding", F.posexplode_outer("grams").alias("at", "gram"))
             .withColumn("deciding", F.when(F.coalesce("at", F.lit(0)) == 0, F.col("deciding")))
             .join(F.broadcast(_template_grams(docs.sparkSession, phrases, notices)), "gram", "left")
             .where("template is not null or coalesce(at, 0) = 0"))
    template = ["template", "label", "n_grams", "exact", "needed", "barred"]
    diagonals = (votes.groupBy(*of, *template, (F.col("at") - F.col("place")).alias("diagonal"))
                 .agg(F.min("at").alias("start"), F.max("at").alias("last"), F.collect_set("place").alias("places"),
                      F.max("deciding").alias("deciding")))
    near = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(near) > _SLACK)
    spans = (diagonals.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(near))
             .groupBy(*of, *template, "span")
             .agg(F.min("start").alias("start"), (F.max("last") + GRAM).alias("end"), F.max("deciding").alias("deciding"),
                  F.min("diagonal").alias("from"), (F.max("diagonal") + F.col("n_grams") + GRAM - 1).alias("to"),
                  (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.col("n_grams")).alias("score")))
    enough = F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(coverage)
    found = spans.groupBy(*of).agg(F.max("deciding").alias("deciding"), F.array_sort(F.collect_list(F.when(
        enough, F.struct("label", "start", "end", "exact", "score", "from", "to", "needed", "barred")))).alias("found"))
    # A deciding word may be the last of a notice, so needed ones are looked for over the notice's full length.
    named = lambda a, b: F.transform(F.filter("deciding", lambda d: (d["at"] >= a) & (d["at"] < b)), lambda d: d["condition"])
    agrees = lambda s: (F.size(F.array_except(s["needed"], named(s["from"], s["to"]))) == 0) & ~F.arrays_overlap(s["barred"], named(s["start"], s["end"]))
    found = found.withColumn("found", F.transform(F.filter("found", lambda s: s["exact"] | agrees(s)), lambda s: F.struct(
        *(s[c].alias(c) for c in ("label", "start", "end", "exact", "score")))))
    # Of overlapping notices, such as two versions of one licence, the better match counts.
    beaten = lambda s: F.exists("found", lambda o: ~o["exact"] & (o["score"] > s["score"]) & (o["start"] < s["end"]) & (s["start"] < o["end"]))
    return found.select("doc_id", "n_words", F.filter("found", lambda s: s["exact"] | ~beaten(s)).alias("spans"))


def license_report(found: DataFrame) -> DataFrame:
    """Phrase counts and places, all labels and the best score of each document."""
    phrases = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(phrases, lambda s: s["start"].cast("long"))
    listed = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), listed(phrases).alias("base_labels"), listed(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"))
