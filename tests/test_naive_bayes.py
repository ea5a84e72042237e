"""Naive Bayes: the five-document fixture, Bernoulli, and the grid kernel against Spark ML."""

import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import functions as F

from spamsift.operators import features as ft
from spamsift.operators import naive_bayes as nb

VOCAB = ["lunch", "win", "cash", "today"]
DOCS = [(1, 1, ["win", "cash", "win"]), (2, 1, ["win", "prize"]), (3, 0, ["lunch", "today"]),
        (4, 0, ["lunch", "cash"]), (5, 0, ["today", "lunch", "lunch"])]
P_SPAM = [0.968940, 0.804878, 0.086367, 0.220937, 0.025337]


def five_docs(spark):
    return spark.createDataFrame([(d, lab, f, False) for d, lab, f in DOCS],
                                 "file_name long, label int, filtered array<string>, is_test boolean")


def _group(kind="counts", lam=(1.0,)):
    s0 = np.array([4.0, 0.0, 1.0, 2.0]) if kind == "counts" else np.array([3.0, 0.0, 1.0, 2.0])
    s1 = np.array([0.0, 3.0, 1.0, 0.0]) if kind == "counts" else np.array([0.0, 2.0, 1.0, 0.0])
    return nb.ScoreGroup(kind=kind, sizes=[4], smoothing=np.array(lam), n0=3, n1=2,
                         terms=np.array(VOCAB, dtype=object), class_sums=np.stack([s0, s1]))


def test_fixture_probabilities(spark):
    df = five_docs(spark)
    out = df.select("file_name", nb.row_scorer(_group())("filtered").alias("s"))
    got = out.select("file_name", *nb.predict_columns(F.col("s"))).orderBy("file_name").collect()
    assert [round(r.p_spam, 6) for r in got] == P_SPAM
    assert [r.prediction for r in got] == [1, 1, 0, 0, 0]


def test_vocabulary_tie_break_and_idf(spark):
    stats = ft.term_statistics(five_docs(spark))
    voc = [r.term for r in ft.ranked_terms(stats, 3, 2).orderBy("idx").collect()]
    assert voc == ["lunch", "win", "cash"]
    idf = ft.idf_vector(np.array([3.0, 2.0, 2.0, 2.0]), 5, 3)
    assert np.allclose(idf, [np.log(1.5), 0, 0, 0])


def test_multinomial_table_matches_formulas(spark):
    stats = ft.term_statistics(five_docs(spark))
    vocab = ft.ranked_terms(stats, 4, 1)
    tab = {(r.label, r.idx): r.log_prob for r in nb.multinomial_table(vocab, 3, 2, 1.0).collect()}
    assert tab[(0, None)] == pytest.approx(np.log(4 / 7))
    lunch = [r.idx for r in vocab.collect() if r.term == "lunch"][0]
    assert tab[(0, lunch)] == pytest.approx(np.log(5 / 11))
    assert tab[(1, lunch)] == pytest.approx(np.log(1 / 8))


def test_bernoulli_matches_spark_ml(spark):
    df = five_docs(spark)
    vec = CountVectorizerModel.from_vocabulary(VOCAB, inputCol="filtered", outputCol="features", binary=True)
    data = vec.transform(df)
    for lam in (1.0, 2.6):
        model = NaiveBayes(modelType="bernoulli", smoothing=lam).fit(data)
        want = [r.probability[1] for r in model.transform(data).orderBy("file_name").collect()]
        g = _group("bernoulli", (lam,))
        sc = df.select("file_name", nb.row_scorer(g)("filtered").alias("s"))
        got = [r.p_spam for r in sc.select("file_name", *nb.predict_columns(F.col("s"))).orderBy("file_name").collect()]
        assert np.allclose(got, want, atol=1e-9)


def test_grid_kernel_matches_spark_ml(spark, data_root, stop_words):
    from spamsift.plans import search
    from spamsift.plans.model_data import prepare_model_data
    from spamsift.sources.landed import read_landed_lines
    lines = read_landed_lines(spark, os.path.join(data_root, "sf0.01", "sms_lines.parquet"))
    md = prepare_model_data(lines, stop_words)
    rows = search.naive_bayes_trials(md, "counts", [700, 900], [6, 12], [1.0, 3.4])
    got = {(r[2], r[3], r[6]): r[12] for r in rows}
    assert len(rows) == 8 and [r[0] for r in rows] == list(range(1, 9))
    for m, d, lam in [(700, 6, 1.0), (900, 12, 3.4)]:
        voc = [r.term for r in ft.ranked_terms(md.stats, m, d).orderBy("idx").collect()]
        data = CountVectorizerModel.from_vocabulary(voc, inputCol="filtered", outputCol="features").transform(md.rows)
        model = NaiveBayes(smoothing=lam).fit(data.where(~F.col("is_test")))
        pred = model.transform(data.where("is_test"))
        assert got[(m, d, lam)] == pred.where(F.col("prediction") == F.col("label")).count()


def test_tfidf_kernel_matches_spark_ml(spark, data_root, stop_words):
    from pyspark.ml.feature import ElementwiseProduct, HashingTF
    from pyspark.ml.linalg import Vectors

    from spamsift.plans import search
    from spamsift.plans.model_data import prepare_model_data
    from spamsift.sources.landed import read_landed_lines
    lines = read_landed_lines(spark, os.path.join(data_root, "sf0.001", "sms_lines.parquet"))
    md = prepare_model_data(lines, stop_words)
    rows = search.naive_bayes_trials(md, "tfidf", [850], [3], [1.0])
    stats = ft.bucket_statistics(md.rows, [850])
    idf = ft.idf_vector(stats[850]["df"], stats["n_rows"], 3)
    data = HashingTF(numFeatures=850, inputCol="filtered", outputCol="tf").transform(md.rows)
    data = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="tf", outputCol="features").transform(data)
    model = NaiveBayes(smoothing=1.0).fit(data.where(~F.col("is_test")))
    pred = model.transform(data.where("is_test"))
    assert rows[0][12] == pred.where(F.col("prediction") == F.col("label")).count()


def test_searches_release_their_caches(spark, data_root, stop_words):
    from spamsift.functions import ranges
    from spamsift.plans import search
    from spamsift.plans.model_data import prepare_model_data
    from spamsift.sources.landed import read_landed_lines
    lines = read_landed_lines(spark, os.path.join(data_root, "sf0.001", "sms_lines.parquet"))
    md = prepare_model_data(lines, stop_words)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    search.logistic_trials(md, "counts", [700], [5], [10], [0.0, 0.1], [0.0], [0.5])
    search.naive_bayes_trials(md, "counts", [700], [5], ranges.DEFAULT_SMOOTHINGS)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_grid_scoring_needs_the_same_memory_for_any_number_of_rows():
    terms = np.array([f"t{i}" for i in range(1000)], dtype=object)
    group = nb.ScoreGroup(kind="counts", sizes=list(range(700, 1001, 50)), smoothing=np.arange(1.0, 22.0), n0=9, n1=9,
                          terms=terms, class_sums=np.ones((2, 1000)), tag={})
    rows = pd.DataFrame({"label": 0, "filtered": [list(terms[i % 990:i % 990 + 10]) for i in range(10_000)]})
    tracemalloc.start()
    got = pd.concat(nb.grid_correct_counts([group])(iter([rows, rows[:0]])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6 and set(got["n_correct"]) == {10_000}
