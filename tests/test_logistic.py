"""Logistic regression on the five-document fixture."""

import os

import numpy as np
import pytest
from spamsift.plans import model_jobs, search, search_jobs

VOCAB = ["lunch", "win", "cash", "today"]
DOCS = [(1, 1, ["win", "cash", "win"]), (2, 1, ["win", "prize"]), (3, 0, ["lunch", "today"]),
        (4, 0, ["lunch", "cash"]), (5, 0, ["today", "lunch", "lunch"])]


def test_threshold_curve_laws(spark, data_root):
    mj = model_jobs
    folder = os.path.join(data_root, "sf0.001")
    md = mj.model_data(spark, folder)
    curve = {r.threshold: r for r in mj.threshold_accuracy_curve(spark, folder).collect()}
    assert sorted(curve) == [i / 10 for i in range(11)]
    assert curve[0.0].n_correct == md.n_test_spam and curve[1.0].n_correct == md.n_test_ham
    assert all(r.n_test == md.n_test for r in curve.values())
    pred = mj.logistic_regression_predict(spark, folder).collect()
    assert len(pred) == md.n_test
    assert all(r.prediction == (1 if r.p_spam > 0.5 else 0) for r in pred if abs(r.p_spam - 0.5) > 1e-12)


def test_word_vector_search(spark, data_root):
    md = model_jobs.model_data(spark, os.path.join(data_root, "sf0.001"))
    trials, best = search_jobs.run_logistic_search(md, "word2vec")
    rows = trials.orderBy("trial_id").collect()
    assert [r.trial_id for r in rows] == list(range(1, 163))
    assert [r.num_features for r in rows] == [w for w in (50, 100, 150) for _ in range(54)]
    assert all(r.min_doc_freq is None and r.featurizer == "word2vec" for r in rows)
    assert all(r.n_correct == md.n_test_spam for r in rows if r.threshold == 0.0 and r.reg_param > 0)
    assert best.collect() == search.best_trial(trials).collect()
