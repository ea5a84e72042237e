"""Feature jobs: term statistics, vocabularies, hashed buckets, IDF and the holdout.

"Labelled rows" are corpus rows with label 0 or 1; their terms are the
filtered tokens, the empty string included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.functions import ranges
from spamsift.operators import corpus as cp
from spamsift.operators import features as ft
from spamsift.operators.split import assign_holdout
from spamsift.plans.model_data import ModelData, load_model_data
from spamsift.plans.tables import Landing

#: Default single settings: counts (800, 8) and hashed TF-IDF (850, 10).
COUNT_SIZE, COUNT_MIN_DF = 800, 8
TFIDF_WIDTH, TFIDF_MIN_DOC_FREQ = 850, 10
#: Width used to inspect hash buckets.
INSPECT_WIDTH = 1000
#: Candidate vocabulary length listed per cut-off (the largest default size).
CANDIDATE_VOCAB = 1000


def labelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    return assign_holdout(cp.labelled(cp.prepare_corpus(land.lines(), land.stop_words())))


def _data(spark: SparkSession, folder: str) -> ModelData:
    return load_model_data(spark, folder)


def term_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and row counts per term over labelled rows, overall and per class."""
    return _data(spark, folder).stats.select("term", "tf", "df", "tf_ham", "df_ham", "tf_spam", "df_spam")


def fit_vocabulary(spark: SparkSession, folder: str, size: int = COUNT_SIZE, min_df: int = COUNT_MIN_DF) -> DataFrame:
    """The count vocabulary: ``idx, term, tf, df``."""
    return ft.ranked_terms(_data(spark, folder).stats, size, min_df).select("idx", "term", "tf", "df")


def count_features(spark: SparkSession, folder: str, size: int = COUNT_SIZE, min_df: int = COUNT_MIN_DF) -> DataFrame:
    """Long-form vocabulary counts of every labelled row."""
    md = _data(spark, folder)
    # The vocabulary is bounded by its size.
    terms = [r.term for r in ft.ranked_terms(md.stats, size, min_df).orderBy("idx").select("term").collect()]
    return ft.count_features_long(md.rows, terms)


def vocabulary_by_min_doc_freq(spark: SparkSession, folder: str) -> DataFrame:
    """The ranked candidate vocabulary (first 1000 terms) of every default cut-off."""
    vocab = ft.vocabularies(_data(spark, folder).stats, CANDIDATE_VOCAB, ranges.DEFAULT_MIN_DFS)
    return vocab.select("min_doc_freq", "idx", "term")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """The holdout flag of every labelled row (seed 11, about 10% test)."""
    return _data(spark, folder).rows.select("file_name", "line_no", "is_test")


def hashing_tf(spark: SparkSession, folder: str, width: int = INSPECT_WIDTH) -> DataFrame:
    """Long-form hashed term counts of every labelled row."""
    return ft.hashing_tf_long(_data(spark, folder).rows, width)


def _idf_table(rows: DataFrame, n_rows: int, width: int, min_doc_freq: int) -> DataFrame:
    dfs = ft.bucket_document_frequency(rows, [width])
    return dfs.select("idx", "df", ft.idf_column(n_rows, min_doc_freq).alias("idf"))


def idf_weights(spark: SparkSession, folder: str, width: int = TFIDF_WIDTH,
                min_doc_freq: int = TFIDF_MIN_DOC_FREQ) -> DataFrame:
    """IDF of every bucket; buckets in fewer than ``min_doc_freq`` rows get 0."""
    md = _data(spark, folder)
    return _idf_table(md.rows, md.n_rows, width, min_doc_freq)


def tfidf_features(spark: SparkSession, folder: str, width: int = TFIDF_WIDTH,
                   min_doc_freq: int = TFIDF_MIN_DOC_FREQ) -> DataFrame:
    """Long-form TF-IDF values (non-zero only) of every labelled row."""
    md = _data(spark, folder)
    idf = _idf_table(md.rows, md.n_rows, width, min_doc_freq).where(F.col("idf") != 0)
    counts = ft.hashing_tf_long(md.rows, width)
    # The IDF table has one row per bucket: bounded by the width.
    out = counts.join(F.broadcast(idf.select("idx", "idf")), "idx")
    return out.select("file_name", "line_no", "idx", (F.col("value") * F.col("idf")).alias("value"))


def idf_by_width(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket document frequency for every default width."""
    return ft.bucket_document_frequency(_data(spark, folder).rows, ranges.DEFAULT_SIZES)


def hash_bucket_collisions(spark: SparkSession, folder: str, width: int = INSPECT_WIDTH) -> DataFrame:
    """Buckets holding two or more distinct corpus terms, with the terms in code-point order."""
    terms = _data(spark, folder).stats.select("term", F.array("term").alias("alone"))
    b = ft.hashing_tf_long(terms, width, key=["term"], tokens="alone")
    g = b.groupBy("idx").agg(F.count(F.lit(1)).alias("n_terms"), F.sort_array(F.collect_list("term")).alias("terms"))
    return g.where(F.col("n_terms") >= 2)
