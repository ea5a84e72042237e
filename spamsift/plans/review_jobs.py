"""Jobs that put labels and models to the test: doubtful labels, months to come, reasons for a verdict, and a better model.

All use vocabulary counts and multinomial Naive Bayes; the default setting is that of ``model_jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.operators import features as ft
from spamsift.operators import log_odds as lo
from spamsift.operators import naive_bayes as nb
from spamsift.operators.split import BUCKETS, DEFAULT_TEST_FRACTION, holdout_bucket, holdout_key
from spamsift.plans import search
from spamsift.plans.corpus_jobs import batch_date
from spamsift.plans.model_data import ModelData, load_model_data, model_data_of
from spamsift.plans.model_jobs import BEST_MIN_DF, BEST_SIZE, BEST_SMOOTHING, count_group, inbound_tokens, write_model
from spamsift.plans.tables import Landing, write_table
from spamsift.sources.landed import distinct_inbound, latest_delivery

FOLDS = 10


def out_of_fold_predictions(md: ModelData, size: int, min_df: int, smoothing: float) -> DataFrame:
    """Every labelled row judged by a model of the nine folds that it isn't in.

    Each model's class sums are those of all rows less those of its fold, so one pass over the rows fits all ten.
    """
    rows = md.rows.withColumn("fold", F.floor(holdout_bucket(holdout_key()) / 1000).cast("int"))
    vocabulary = ft.ranked_terms(md.stats, size, min_df).select("term", F.col("tf_ham").alias("all_ham"), F.col("tf_spam").alias("all_spam"))
    tokens = rows.select("fold", "label", F.explode("filtered").alias("term")).join(F.broadcast(vocabulary.select("term")), "term")
    every = vocabulary.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1))))
    others = (every.join(lo.class_sums(tokens, "fold", "term"), ["fold", "term"], "left").fillna(0, ["ham", "spam"])
              .select("fold", "term", (F.col("all_ham") - F.col("ham")).alias("ham"), (F.col("all_spam") - F.col("spam")).alias("spam")))
    sizes = lo.class_sums(rows, "fold").select("fold", (F.lit(md.n_train_ham + md.n_test_ham) - F.col("ham")).alias("n_ham"),
                                               (F.lit(md.n_train_spam + md.n_test_spam) - F.col("spam")).alias("n_spam"))
    return lo.score_rows(rows, "fold", lo.term_log_odds(others, "fold", smoothing), sizes, smoothing)


def find_mislabelled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled lines that a model which never saw them puts in the other class, with their text, for someone to check."""
    doubted = (out_of_fold_predictions(load_model_data(spark, folder), BEST_SIZE, BEST_MIN_DF, BEST_SMOOTHING)
               .where("prediction <> label").drop("prediction", "log_odds"))
    doubted = write_table(doubted, "doubted_labels")
    key = ["file_name", "line_no"]
    # Only lines in doubt are grouped, so the texts of all others stay where they are.
    lines = Landing(spark, folder).lines().join(doubted.select(key), key, "left_semi")
    return doubted.join(latest_delivery(lines, ("value",)), key).select(*key, "fold", "label", "p_spam", "value")


def monthly_predictions(rows: DataFrame, size: int, min_df: int, smoothing: float) -> tuple[DataFrame, DataFrame]:
    """Every row judged by a model of all earlier months, and the training rows of each month's model.

    ``rows`` holds ``month`` besides the labelled rows.  Term statistics are counted once per month; each month's model
    adds up those of the months before it.
    """
    # One entry per month of the corpus.
    months = F.array(*[F.lit(r.month) for r in rows.select("month").where("month IS NOT NULL").distinct().orderBy("month").collect()] or [F.lit(None).cast("date")])
    vocabulary, sizes = lo.growing_models(rows, "month", F.filter(months, lambda m: m > F.col("month")), size, min_df)
    return lo.score_rows(rows, "month", lo.term_log_odds(vocabulary, "month", smoothing), sizes, smoothing), sizes


def holdout_results(judged: DataFrame, by: str) -> DataFrame:
    """Rows judged by each model ``by``: all, right ones, spam missed and ham taken for spam."""
    cell = lambda label, prediction: F.count_if((F.col("label") == label) & (F.col("prediction") == prediction))
    return judged.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("label") == F.col("prediction")).alias("n_correct"),
        cell(1, 0).alias("n_missed_spam"), cell(0, 1).alias("n_false_spam"))


_RESULTS = ["n_test", "n_correct", "n_missed_spam", "n_false_spam"]


def _with_accuracy(results: DataFrame, by: str) -> DataFrame:
    return results.select(by, (F.col("n_ham") + F.col("n_spam")).alias("n_train"), *_RESULTS,
                          (F.try_divide("n_correct", "n_test") * 100).alias("accuracy"))


def backtest_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How well a model of all earlier months judges each month's lines, to see whether spam outgrows the model."""
    rows = load_model_data(spark, folder).rows.withColumn("month", F.trunc(batch_date("file_name"), "month"))
    judged, sizes = monthly_predictions(rows, BEST_SIZE, BEST_MIN_DF, BEST_SMOOTHING)
    return _with_accuracy(holdout_results(judged, "month").join(sizes, "month"), "month")


#: Parts of the training rows on the learning curve, and the holdout numbers that training rows have.
TENTHS = 10
TRAIN_BUCKETS = round(BUCKETS * (1 - DEFAULT_TEST_FRACTION))


def accuracy_by_tenths(md: ModelData, size: int, min_df: int, smoothing: float) -> DataFrame:
    """Holdout results of ten models, fitted on one tenth of the training rows, on two tenths, and so on up to all.

    A row's tenth follows from its holdout number, so a larger part holds all rows of the smaller ones.
    """
    width = TRAIN_BUCKETS // TENTHS
    train = md.train.withColumn("tenths", (F.floor(holdout_bucket(holdout_key()) / width) + 1).cast("int"))
    vocabulary, sizes = lo.growing_models(train, "tenths", F.sequence(F.col("tenths"), F.lit(TENTHS)), size, min_df)
    parts = F.sequence(F.lit(1), F.lit(TENTHS))
    # A part may be empty; its model then knows no terms and predicts ham.
    sizes = md.rows.sparkSession.range(1).select(F.explode(parts).alias("tenths")).join(sizes, "tenths", "left").fillna(0)
    test = md.test.withColumn("tenths", F.explode(parts))
    judged = lo.score_rows(test, "tenths", lo.term_log_odds(vocabulary, "tenths", smoothing), sizes, smoothing)
    return _with_accuracy(sizes.join(holdout_results(judged, "tenths"), "tenths", "left").fillna(0, _RESULTS), "tenths")


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How holdout accuracy grows with the share of training lines used, to decide whether more labelling still pays."""
    return accuracy_by_tenths(load_model_data(spark, folder), BEST_SIZE, BEST_MIN_DF, BEST_SMOOTHING)


def explain_messages(messages: DataFrame, md: ModelData, size: int, min_df: int, smoothing: float) -> DataFrame:
    """What every term of each spam message adds to its log odds: ``msg_id, term, occurrences, contribution``.

    ``messages`` holds ``msg_id`` and ``filtered`` and may repeat rows.  The class sizes' share has a null term.
    """
    group = count_group(md, size, min_df, smoothing, fit_on="all")
    score = nb.row_scorer(group)("filtered")
    spam = distinct_inbound(messages.withColumn("score", score).where("score.score_1 > score.score_0").select("msg_id", "filtered"))
    sums = ft.ranked_terms(md.stats, size, min_df).select(F.lit(0).alias("model"), "term", F.col("tf_ham").alias("ham"), F.col("tf_spam").alias("spam"))
    weights = lo.term_log_odds(sums, "model", smoothing).select("term", "weight")
    terms = spam.select("msg_id", F.explode(F.concat(F.array(F.lit(None).cast("string")), "filtered")).alias("term"))
    counted = (terms.join(F.broadcast(weights), "term", "left").where("term IS NULL OR weight IS NOT NULL")
               .groupBy("msg_id", "term", "weight").agg(F.count(F.lit(1)).alias("n")))
    prior = lo.prior_log_odds(F.lit(float(group.n0)), F.lit(float(group.n1)), smoothing)
    return counted.select("msg_id", "term", F.when(F.col("term").isNotNull(), F.col("n")).alias("occurrences"),
                          F.when(F.col("term").isNull(), prior).otherwise(F.col("n") * F.col("weight")).alias("contribution"))


def explain_inbound_spam(spark: SparkSession, folder: str) -> DataFrame:
    """For each inbound message judged as spam, how much every term spoke for or against it, to answer complaints."""
    land = Landing(spark, folder)
    messages = inbound_tokens(land.inbound().select("msg_id", "body"), land.stop_words())
    return explain_messages(messages, load_model_data(spark, folder), BEST_SIZE, BEST_MIN_DF, BEST_SMOOTHING)


#: Deliveries that the model in service was fitted on landed before this time (UTC).
IN_SERVICE_SINCE = "2026-04-01 00:00:00"


def better_model(trained: list[tuple[str, ModelData, int, int, float]], test: DataFrame) -> DataFrame:
    """Compare the model in service (first) with a new one on unseen rows, write the better one's weights, and report both.

    Each is named with its training rows and setting.  The new model is published only if it's strictly more accurate.
    """
    groups = [count_group(md, size, min_df, smoothing, basis="train") for _, md, size, min_df, smoothing in trained]
    found = {r.group_no: (r.n_rows, r.n_correct) for r in nb.grid_counts(test, groups).collect()}
    counts = [found.get(i, (0, 0)) for i in range(len(trained))]
    best = 1 if counts[1][1] > counts[0][1] else 0
    _, md, size, min_df, smoothing = trained[best]
    vocabulary = ft.ranked_terms(md.stats, size, min_df, basis="train")
    weights = (nb.multinomial_table(vocabulary, md.n_train_ham, md.n_train_spam, smoothing)
               .join(F.broadcast(vocabulary.select("idx", "term")), "idx", "left").select("label", "idx", "term", "log_prob"))
    write_model(weights, size, min_df, smoothing)
    rows = [(name, size, min_df, float(smoothing), md.n_train_ham + md.n_train_spam, n, right, search.accuracy_pct(right, n), i == best)
            for i, ((name, md, size, min_df, smoothing), (n, right)) in enumerate(zip(trained, counts))]
    return test.sparkSession.createDataFrame(rows, "model string, num_features int, min_doc_freq int, smoothing double, n_train bigint, "
                                                   "n_test bigint, n_correct bigint, accuracy double, is_published boolean")


def retrain_and_publish_model(spark: SparkSession, folder: str) -> DataFrame:
    """Search for the best setting, refit it, and publish it if it beats the model in service on unseen lines.

    A tenth of the lines is for choosing the setting and a tenth for the comparison; neither shapes what it judges.
    """
    whole = load_model_data(spark, folder)
    chosen_on = holdout_bucket(holdout_key()) >= 8000
    trials = write_table(search.default_naive_bayes_search(model_data_of(whole.train.withColumn("is_test", chosen_on)), "counts", basis="train"),
                         "validation_trials")
    winner = search.best_trial(trials).first()
    land = Landing(spark, folder)
    earlier = load_model_data(spark, folder, lines=land.lines().where(F.col("landed_at") < F.to_timestamp(F.lit(IN_SERVICE_SINCE))))
    return better_model([("current", earlier, BEST_SIZE, BEST_MIN_DF, BEST_SMOOTHING),
                         ("retrained", whole, winner.num_features, winner.min_doc_freq, winner.smoothing)], whole.test)
