"""Corpus operators: from landed lines to the clean ``(label, filtered)`` corpus.

The corpus key is the file line ``(file_name, line_no)``.  Only the latest
delivery of each line counts; a latest delivery without a tab removes the line
from the corpus and goes to quarantine instead.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.functions import text as tx
from spamsift.sources.landed import latest_delivery

CORPUS_KEY = ["file_name", "line_no"]


def remove_stop_words(df: DataFrame, stop_words: DataFrame, input_col: str = "raw",
                      output_col: str = "filtered") -> DataFrame:
    """Drop tokens exactly equal to a stop word, keeping order, repeats and empty tokens.

    The list is fixed configuration that does not grow with the lines; it runs in
    ``StopWordsRemover``, a JVM hash-set lookup per token.
    """
    words = sorted({r.word for r in stop_words.select("word").where(F.col("word").isNotNull()).collect()})
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, stopWords=words, caseSensitive=True).transform(df)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Raw label and message parts of every line, untouched, with ``is_valid``."""
    return lines.select(
        "file_name", "line_no", "landed_at",
        tx.label_part("value").alias("label_part"),
        tx.text_part("value").alias("text_part"),
        tx.has_tab("value").alias("is_valid"),
    )


def corpus_from_latest(latest: DataFrame, stop_words: DataFrame) -> DataFrame:
    """The clean corpus from latest deliveries (``file_name, line_no, landed_at, value``)."""
    cur = latest.where(tx.has_tab("value")).select(
        "file_name", "line_no", tx.encode_label(tx.label_name("value")).alias("label"),
        tx.clean_tokens(tx.normalize_text(tx.text_part("value"))).alias("raw"))
    return remove_stop_words(cur, stop_words, "raw", "filtered").select("file_name", "line_no", "label", "filtered")


def current_lines(lines: DataFrame, with_sender: bool = True) -> DataFrame:
    """Latest delivery per file line, restricted to lines with a tab, with label and text."""
    latest = latest_delivery(lines, ("value", "sender") if with_sender else ("value",))
    cols = ["file_name", "line_no", "landed_at", *(["sender"] if with_sender else []), "value"]
    return (latest.where(tx.has_tab("value"))
            .select(*cols, tx.label_name("value").alias("label_name"),
                    tx.normalize_text(tx.text_part("value")).alias("text")))


def tokenized_lines(lines: DataFrame, with_sender: bool = True) -> DataFrame:
    """Current lines with label code and cleaned tokens (column ``raw``)."""
    cur = current_lines(lines, with_sender)
    return cur.select("file_name", "line_no", "landed_at", *(["sender"] if with_sender else []),
                      tx.encode_label("label_name").alias("label"),
                      "text", tx.clean_tokens("text").alias("raw"))


class MalformedLinesError(ValueError):
    """Raised when a corpus is built with ``on_invalid='error'`` and some current line is unusable."""


def prepare_corpus(lines: DataFrame, stop_words: DataFrame, extra: list[str] | None = None,
                   on_invalid: str = "drop", drop_empty: bool = False) -> DataFrame:
    """The clean corpus: one row per current line with a tab.

    Columns: ``file_name, line_no, label, filtered`` plus any of
    ``landed_at, sender, text`` requested in ``extra``.  Labels other than ham
    and spam stay (as -1); model jobs select ``label in (0, 1)``.

    ``on_invalid='error'`` fails when a current line has no tab or an unknown
    label (checked with one count) instead of leaving it out or coding it -1;
    ``drop_empty=True`` removes empty-string tokens, which are kept by default.
    """
    if on_invalid not in ("drop", "error"):
        raise ValueError(f"unknown on_invalid {on_invalid!r}")
    if on_invalid == "error":
        bad = quarantined_lines(lines).limit(1).count()
        if bad:
            raise MalformedLinesError("landed lines without a tab or with an unknown label")
    extra = extra or []
    tok = tokenized_lines(lines, with_sender="sender" in extra)
    out = remove_stop_words(tok, stop_words, "raw", "filtered")
    if drop_empty:
        out = out.withColumn("filtered", F.filter("filtered", lambda t: t != F.lit("")))
    return out.select("file_name", "line_no", "label", "filtered", *extra)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Current lines the corpus cannot use, with the reason (``no_tab`` or ``unknown_label``)."""
    latest = latest_delivery(lines, ("value",))
    name = tx.label_name("value")
    reason = (F.when(~tx.has_tab("value"), F.lit("no_tab"))
              .when(~name.isin("ham", "spam"), F.lit("unknown_label")))
    return (latest.select("file_name", "line_no", "landed_at", "value", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def labelled(corpus: DataFrame) -> DataFrame:
    """Corpus rows a model can learn from: label 0 or 1."""
    return corpus.where(F.col("label").isin(tx.HAM, tx.SPAM))
