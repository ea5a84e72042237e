"""Quality rules: counts of words, symbols and repeats, and the distance of a text from its language.

Everything here is built-in column functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamsift.llm.storage import stored

#: Very common words of each language, for the histogram of common words.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "was"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "que"],
}
_ALL_WORDS = sorted({word for words in COMMON_WORDS.values() for word in words})
#: Jensen-Shannon distances (0 to 1) beyond which a text doesn't read like its language.
MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE = 0.3, 0.21
#: Texts with fewer words are too short for a histogram of characters.
MIN_CLASS_WORDS = 40
#: Below so many words, chance moves the histogram of common words: the square of the allowed distance grows by
#: ``WORD_NOISE`` times what 1 / words has grown.
STEADY_WORDS, WORD_NOISE = 150, 1.7

_WHITE = " \t\n\x0b\x0c\r"
_WINDOW = 8


def _combined(hashes: str, step: int) -> Column:
    """Join the hash at each place with the one ``step`` places on."""
    n = F.greatest(F.size(hashes) - step, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, step + 1, n), lambda a, b: F.xxhash64(a, b))


def _repeat_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words under any window of eight words that occurs twice or more in the text."""
    # Hashes of two, four and eight words; only texts with two equal windows go on to the sorting.
    rows = rows.withColumn("two", _combined("hashes", 1)).withColumn("four", _combined("two", 2)).withColumn("windows", _combined("four", 4))
    rows = rows.withColumn("ranked", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(
        F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    same = lambda e, i: F.coalesce(F.get("ranked", i)["hash"] == e["hash"], F.lit(False))
    rows = rows.withColumn("repeated", F.sort_array(F.filter(F.transform(
        "ranked", lambda e, i: F.when(same(e, i - 1) | same(e, i + 1), e["at"])), lambda at: at.isNotNull())))
    # Windows in order each cover what the one before leaves free.
    covered = F.aggregate("repeated", F.struct(F.lit(-_WINDOW).alias("last"), F.lit(0).cast("long").alias("n")), lambda s, at: F.struct(
        at.alias("last"), (s["n"] + F.least(at - s["last"], F.lit(_WINDOW))).alias("n")), lambda s: s["n"])
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def text_counts(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Count what the rules need, in one pass: ``document`` (the named columns), ``lang``, counts and two histograms.

    ``classes`` counts characters: upper-case letters, other letters, digits, symbols, others, white space.
    ``common`` counts each listed common word, then all other words.
    """
    trimmed = F.btrim("text", F.lit(_WHITE))
    left = lambda pattern: F.length(F.regexp_replace("text", pattern, "")).cast("long")
    number = lambda word: F.size("listed") - F.size(F.array_remove("listed", F.xxhash64(F.lit(word))))
    filled = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(_WHITE))) > 0)
    rows = (docs.select(F.struct(*columns).alias("document"), "lang", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("words", F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+"))
                        .otherwise(F.array().cast("array<string>")))
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))))
    rows = _repeat_words(rows).withColumns({
        "n_words": F.size("words").cast("long"), "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_chars": F.length("text").cast("long"), "n_symbols": left(r"[^#*$%&|<>]+"), "upper": left(r"[^\p{Lu}]+"),
        "letters": left(r"[^\p{L}]+"), "digits": left(r"[^0-9]+"), "lines": filled,
        "listed": F.filter("hashes", lambda h: h.isin([F.xxhash64(F.lit(w)) for w in _ALL_WORDS]))})
    others = F.col("word_chars") - F.col("letters") - F.col("digits") - F.col("n_symbols")
    return rows.select(
        "document", "lang", "n_words", "word_chars", "n_symbols", "n_repeat_words",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.array("upper", F.col("letters") - F.col("upper"), "digits", "n_symbols", others,
                F.col("n_chars") - F.col("word_chars")).alias("classes"),
        F.array(*(number(w).cast("long") for w in _ALL_WORDS), F.col("n_words") - F.size("listed")).alias("common"))


def jensen_shannon(counts: str, reference: str, rows: DataFrame, name: str) -> DataFrame:
    """Add the Jensen-Shannon distance (base 2, 0 to 1) of two histograms; null if either is null or empty."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    rows = rows.withColumns({f"{name}_{i}": F.nullif(total(F.col(c).cast("array<double>")), F.lit(0.0)) for i, c in enumerate((counts, reference))})
    shares = F.zip_with(F.transform(counts, lambda x: x / F.col(f"{name}_0")), F.transform(reference, lambda x: x / F.col(f"{name}_1")),
                        lambda p, q: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2)
    return rows.withColumn(name, F.sqrt(F.greatest(total(shares), F.when(F.col(f"{name}_0").isNotNull() & F.col(f"{name}_1").isNotNull(), 0.0))))


def judge_quality(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Judge every document by simple counts and by its distance from its language.

    A text fails the base rules with fewer than 20 words, or if more than 30 % of its words stand in windows
    of eight words that occur twice.  It is also refused if its histogram of character classes or of common words
    lies too far from its language's, by Jensen-Shannon distance.  Texts under 40 words are exempt from the first, and
    the fewer words a text has, the farther its common words may lie, as chance moves them more.  A language's histograms are sums over all its documents; languages without listed
    words share one.

    Reads ``text`` and ``lang``.  Returns a row per input row: ``document`` (the input's ``columns``, by default all,
    whatever their names), ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``class_distance``, ``word_distance``, ``base_failed`` and ``kept``.  A null text has no words.
    """
    language = F.when(F.col("lang").isin(list(COMMON_WORDS)), F.col("lang")).otherwise("other")
    rows = stored(text_counts(docs, columns or docs.columns).withColumn("lang", language), "text_counts")
    summed = lambda name, n: F.array(*(F.sum(F.col(name)[i]) for i in range(n))).alias(f"{name}_of_lang")
    languages = rows.groupBy("lang").agg(summed("classes", 6), summed("common", len(_ALL_WORDS) + 1))
    # One row for each listed language and one for the rest.
    rows = rows.join(F.broadcast(languages), "lang")
    rows = jensen_shannon("classes", "classes_of_lang", rows, "class_distance")
    rows = jensen_shannon("common", "common_of_lang", rows, "word_distance")
    far = lambda name, limit: F.coalesce(F.col(name) > limit, F.lit(False))
    noise = F.greatest(1 / F.greatest("n_words", F.lit(1)) - 1 / STEADY_WORDS, F.lit(0.0)) * WORD_NOISE
    rows = rows.withColumn("base_failed", (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30))
    return rows.select(
        "document", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance", "base_failed",
        (~F.col("base_failed") & ~((F.col("n_words") >= MIN_CLASS_WORDS) & far("class_distance", MAX_CLASS_DISTANCE))
         & ~far("word_distance", F.sqrt(MAX_WORD_DISTANCE ** 2 + noise))).alias("kept"))


def quality_report(judged: DataFrame) -> DataFrame:
    """Counts and verdict of each document."""
    return judged.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "class_distance", "word_distance")
