"""Doubtful labels, months to come, reasons and published models against plain Naive Bayes in Python."""

import hashlib
import math
import os
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from spamsift.plans import model_jobs, review_jobs
from spamsift.plans.model_data import load_model_data, model_data_of


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def model_data(spark, folder):
    return load_model_data(spark, folder)


def vocabulary(rows, size, min_df):
    used, documents = Counter(), Counter()
    for r in rows:
        used.update(r.filtered)
        documents.update(set(r.filtered))
    return sorted((t for t in used if documents[t] >= min_df), key=lambda t: (-used[t], t.encode()))[:size]


def log_odds(rows, terms, smoothing):
    """A function from tokens to log odds, fitted on ``rows``."""
    sums, sizes, known = (Counter(), Counter()), Counter(r.label for r in rows), set(terms)
    for r in rows:
        sums[r.label].update(t for t in r.filtered if t in known)
    total = [sum(s.values()) + smoothing * len(terms) for s in sums]
    weight = {t: math.log((sums[1][t] + smoothing) / total[1]) - math.log((sums[0][t] + smoothing) / total[0]) for t in terms}
    prior = math.log((sizes[1] + smoothing) / (sizes[0] + smoothing))
    return lambda tokens: prior + sum(weight.get(t, 0.0) for t in tokens)


def test_out_of_fold_predictions_match_separate_fits(spark, model_data):
    rows = model_data.rows.collect()
    terms = vocabulary(rows, 60, 3)
    fold = lambda r: int(hashlib.md5(f"11:{r.file_name}:{r.line_no}".encode()).hexdigest()[:8], 16) % 10000 // 1000
    models = [log_odds([r for r in rows if fold(r) != i], terms, 0.7) for i in range(10)]
    want = {(r.file_name, r.line_no): (fold(r), r.label, 1 / (1 + math.exp(-models[fold(r)](r.filtered)))) for r in rows}
    found = review_jobs.out_of_fold_predictions(model_data, 60, 3, 0.7).collect()
    assert len(found) == len(want)
    for r in found:
        assert want[r.file_name, r.line_no] == (r.fold, r.label, pytest.approx(r.p_spam, abs=1e-9))
        assert r.prediction == int(r.p_spam > 0.5)


def test_doubted_holdout_lines_are_those_predicted_wrong(spark, folder):
    doubted = review_jobs.find_mislabelled_lines(spark, folder)
    wrong = model_jobs.naive_bayes_predict(spark, folder).where("prediction <> label").collect()
    assert {(r.file_name, r.line_no): round(r.p_spam, 9) for r in doubted.where("fold = 9").collect()} == {
        (r.file_name, r.line_no): round(r.p_spam, 9) for r in wrong}
    assert all(r.value.split("\t")[0].strip() == ("ham", "spam")[r.label] for r in doubted.collect())


def test_each_month_is_judged_by_all_earlier_ones(spark, model_data):
    rows = model_data.rows.withColumn("month", F.to_date(F.regexp_replace(F.substring("file_name", 13, 7), "/", "-")))
    listed = rows.collect()
    judged, sizes = review_jobs.monthly_predictions(rows, 50, 2, 1.3)
    found = {(r.file_name, r.line_no): (r.month, r.p_spam) for r in judged.collect()}
    want = {}
    for month in sorted({r.month for r in listed})[1:]:
        earlier = [r for r in listed if r.month < month]
        model = log_odds(earlier, vocabulary(earlier, 50, 2), 1.3)
        want |= {(r.file_name, r.line_no): (month, pytest.approx(1 / (1 + math.exp(-model(r.filtered))), abs=1e-9)) for r in listed if r.month == month}
    assert found == want
    assert {r.month: r.n_ham + r.n_spam for r in sizes.collect()} == {m: sum(r.month < m for r in listed) for m in {m for m, _ in want.values()}}


def test_later_lines_change_no_earlier_month(spark, model_data):
    rows = model_data.rows.withColumn("month", F.to_date(F.regexp_replace(F.substring("file_name", 13, 7), "/", "-")))
    until = lambda df: sorted(review_jobs.monthly_predictions(df, 50, 2, 1.0)[0].where(F.col("month") <= date(2026, 3, 1)).collect())
    assert until(rows) == until(rows.where(F.col("month") <= date(2026, 3, 1)))


def test_contributions_sum_to_the_log_odds(spark, folder):
    sums = {r.msg_id: r.total for r in review_jobs.explain_inbound_spam(spark, folder).groupBy("msg_id").agg(F.sum("contribution").alias("total")).collect()}
    spam = model_jobs.score_inbound_messages(spark, folder).where("prediction = 1").collect()
    assert set(sums) == {r.msg_id for r in spam}
    assert all(sums[r.msg_id] > 0 and 1 / (1 + math.exp(-sums[r.msg_id])) == pytest.approx(r.p_spam, abs=1e-9) for r in spam)


def test_messages_without_known_terms_and_repeated_ones(spark):
    rows = [(f"f{i}", i, int(i > 2), ["win", ""] if i > 2 else ["lunch"], False) for i in range(9)]
    data = model_data_of(spark.createDataFrame(rows, "file_name string, line_no long, label int, filtered array<string>, is_test boolean"), False)
    messages = spark.createDataFrame([(1, ["win", "win", "other", ""]), (1, ["win", "win", "other", ""]), (2, []), (3, ["lunch"] * 9)], "msg_id long, filtered array<string>")
    found = {(r.msg_id, r.term): r.occurrences for r in review_jobs.explain_messages(messages, data, 10, 1, 1.0).collect()}
    assert found == {(1, None): None, (1, "win"): 2, (1, ""): 1, (2, None): None}


@pytest.mark.parametrize("labels, published", [((1, 0), "new"), ((0, 1), "old"), ((1, 1), "old")])
def test_only_a_better_model_is_published(spark, monkeypatch, labels, published):
    # Models made up for the test: "right" ones learn what words mean, wrong ones the opposite.
    schema = "file_name string, line_no long, label int, filtered array<string>, is_test boolean"
    corpus = lambda right: model_data_of(spark.createDataFrame(
        [("f", i, i % 2, ["win" if i % 2 == right else "lunch"], False) for i in range(20)], schema), False)
    test = spark.createDataFrame([("t", i, i % 2, ["win" if i % 2 else "lunch"], True) for i in range(6)], schema)
    written = []
    monkeypatch.setattr(review_jobs, "write_model", lambda weights, *setting: written.append((weights.count(), setting)))
    new, old = labels
    report = review_jobs.better_model([("old", corpus(old), 10, 1, 1.0), ("new", corpus(new), 9, 1, 2.0)], test).collect()
    assert {r.model: r.n_correct for r in report} == {"old": 6 * old, "new": 6 * new}
    assert [r.model for r in report if r.is_published] == [published]
    assert written == [(6, (9, 1, 2.0) if published == "new" else (10, 1, 1.0))]
