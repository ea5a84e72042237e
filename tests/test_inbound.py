"""Calibrated probabilities, texts to label and campaigns on small rows made up for the test."""

import math
import os

import pytest
from pyspark.sql import functions as F

from spamsift.plans import inbound_jobs as ij
from spamsift.plans import model_jobs, review_jobs
from spamsift.plans.model_data import model_data_of


def rising_shares(judged):
    """Least-squares rising values by definition: the largest over starts of the smallest mean over ends."""
    scores = sorted({s for s, _ in judged})
    at = {s: [label for t, label in judged if t == s] for s in scores}
    mean = lambda i, j: sum(sum(at[s]) for s in scores[i:j + 1]) / sum(len(at[s]) for s in scores[i:j + 1])
    return [(s, max(min(mean(i, j) for j in range(k, len(scores))) for i in range(k + 1))) for k, s in enumerate(scores)]


def test_calibration_is_the_least_squares_rising_fit(spark):
    judged = [(round(math.sin(i * 7.3) * 5 + i % 2, 1), i % 2) for i in range(60)] + [(2.5, 1), (2.5, 0), (2.5, 1)]
    curve = rising_shares(judged)
    asked = {s: v for s, v in curve} | {-99.0: curve[0][1], 99.0: curve[-1][1]}
    asked |= {(a + b) / 2: (x + y) / 2 for (a, x), (b, y) in zip(curve, curve[1:])}
    found = ij.calibrate(spark.createDataFrame([(s,) for s in asked], "score double"),
                         spark.createDataFrame(judged, "score double, label int").repartition(3))
    assert {r.score: r.p_spam for r in found.collect()} == {s: pytest.approx(v, abs=1e-9) for s, v in asked.items()}


def test_calibration_judges_each_labelled_row_once(spark):
    judged_rows = spark.sparkContext.accumulator(0)

    def judge(score):
        judged_rows.add(1)
        return score
    rows = spark.createDataFrame([(float(i % 7), i % 2) for i in range(40)], "score double, label int").repartition(3)
    judged = rows.select(F.udf(judge, "double")("score").alias("score"), "label")
    assert ij.calibrate(spark.createDataFrame([(3.0,)], "score double"), judged).count() == 1
    assert judged_rows.value == 40


def test_messages_keep_their_score_and_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = ij.calibrate_spam_probability(spark, folder).orderBy("score").collect()
    scored = {r.msg_id: r.p_spam for r in model_jobs.score_inbound_messages(spark, folder).collect()}
    assert {r.msg_id for r in found} == set(scored) and len(found) == len(scored)
    assert all(1 / (1 + math.exp(-r.score)) == pytest.approx(scored[r.msg_id], abs=1e-6) for r in found)
    assert all(a.p_spam <= b.p_spam for a, b in zip(found, found[1:]))


def test_texts_differing_in_case_or_outer_spaces_are_one_candidate(spark):
    messages = spark.createDataFrame([(3, "Win  now"), (3, "Win  now"), (2, "\twin  NOW "), (4, "win now"), (5, " \n"), (6, None), (7, "Known ")], "msg_id long, body string")
    lines = spark.createDataFrame([("f", 1, "ham\tKNOWN", 1), ("f", 2, "other\twin now", 1)], "file_name string, line_no long, value string, landed_at long")
    found = {r.body: (r.msg_id, r.n_messages) for r in ij.unlabelled_texts(messages, lines).collect()}
    assert found == {"win  now": (2, 2), "win now": (4, 1)}


def test_codes_and_amounts_do_not_split_a_template(spark):
    rows = spark.createDataFrame([(["win", "", "500", "cash", "x9z"],), (["win", "cash", "20"],), (["", "7"],), ([],)], "t array<string>")
    assert [r[0] for r in rows.select(ij.template("t")).collect()] == ["win cash", "win cash", "", ""]


def test_learning_curve_has_ten_rows_without_any_training_or_test_rows(spark):
    schema = "file_name string, line_no long, label int, filtered array<string>, is_test boolean"
    only_test = model_data_of(spark.createDataFrame([("f", 1, 1, ["win"], True), ("f", 2, 0, [], True)], schema), False)
    found = review_jobs.accuracy_by_tenths(only_test, 10, 1, 1.0).orderBy("tenths").collect()
    assert [tuple(r) for r in found] == [(k, 0, 2, 1, 1, 0, 50.0) for k in range(1, 11)]
    nothing = review_jobs.accuracy_by_tenths(model_data_of(spark.createDataFrame([], schema), False), 10, 1, 1.0).collect()
    assert sorted(tuple(r) for r in nothing) == [(k, 0, 0, 0, 0, 0, None) for k in range(1, 11)]
