"""Model jobs with one setting: fit, predict, evaluate, export and score new messages.

The default setting is vocabulary counts (size 800, cut-off 8) with
multinomial Naive Bayes, smoothing 4.2; the default logistic setting is
counts (950, 5) with regParam 0.1.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.functions import text as tx
from spamsift.operators import corpus as cp
from spamsift.operators import features as ft
from spamsift.operators import logistic as lg
from spamsift.operators import naive_bayes as nb
from spamsift.operators.split import is_test
from spamsift.plans.model_data import ModelData, load_model_data
from spamsift.plans.search import accuracy_pct
from spamsift.plans.tables import Landing, write_table
from spamsift.sources.landed import distinct_inbound

BEST_SIZE, BEST_MIN_DF, BEST_SMOOTHING = 800, 8, 4.2


def model_data(spark: SparkSession, folder: str, checkpoint: bool = True) -> ModelData:
    return load_model_data(spark, folder, checkpoint=checkpoint)


def count_group(md: ModelData, size: int, min_df: int, smoothing: float, fit_on: str = "train", basis: str = "all") -> nb.ScoreGroup:
    """A single multinomial setting on vocabulary counts, fitted on train rows or on all labelled rows.

    ``basis`` says which rows rank the vocabulary, as in ``ranked_terms``.
    """
    s0, s1 = ("tf_train_ham", "tf_train_spam") if fit_on == "train" else ("tf_ham", "tf_spam")
    vocab = ft.ranked_terms(md.stats, size, min_df, basis).select("idx", "term", s0, s1).toPandas().sort_values("idx")
    if fit_on == "train":
        n0, n1 = md.n_train_ham, md.n_train_spam
    else:
        n0, n1 = md.n_train_ham + md.n_test_ham, md.n_train_spam + md.n_test_spam
    return nb.ScoreGroup(kind="counts", sizes=[size], smoothing=np.array([float(smoothing)]), n0=n0, n1=n1,
                         terms=vocab["term"].to_numpy(dtype=object),
                         class_sums=np.stack([vocab[s0].to_numpy(dtype=float), vocab[s1].to_numpy(dtype=float)]))


def naive_bayes_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Log priors and log likelihoods of the default setting, fitted on training rows."""
    md = model_data(spark, folder)
    vocab = ft.ranked_terms(md.stats, BEST_SIZE, BEST_MIN_DF)
    return nb.multinomial_table(vocab, md.n_train_ham, md.n_train_spam, BEST_SMOOTHING)


def _predictions(md: ModelData) -> DataFrame:
    group = count_group(md, BEST_SIZE, BEST_MIN_DF, BEST_SMOOTHING)
    scored = md.test.select("file_name", "line_no", "label", nb.row_scorer(group)("filtered").alias("s"))
    return scored.select("file_name", "line_no", "label", *nb.predict_columns(F.col("s")))


def naive_bayes_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction and spam probability of every test row under the default setting."""
    return _predictions(model_data(spark, folder))


def accuracy_of(predictions: DataFrame) -> DataFrame:
    """``n_test, n_correct, accuracy`` (a percentage; null for an empty holdout)."""
    agg = predictions.agg(F.count(F.lit(1)).alias("n_test"),
                          F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"))
    acc = F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")) * F.lit(100.0)
    return agg.select("n_test", "n_correct", acc.alias("accuracy"))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout accuracy of the default setting."""
    return accuracy_of(_predictions(model_data(spark, folder)))


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Exactly four rows ``label, prediction, n``; empty cells hold 0."""
    spark = predictions.sparkSession
    cells = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "label int, prediction int")
    got = predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    # Both sides are at most four rows.
    return (cells.join(F.broadcast(got), ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def holdout_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return confusion_counts(_predictions(model_data(spark, folder)))


SEEDS = list(range(11, 21))


def holdout_seed_stability(spark: SparkSession, folder: str, seeds: list[int] = SEEDS) -> DataFrame:
    """Accuracy of the default setting under the holdouts of several split seeds.

    The vocabulary is fitted on all labelled rows, so it is shared by all
    seeds; class sums per seed come from one aggregate with a column pair per
    seed, and all seeds are scored in one pass over the rows.
    """
    md = model_data(spark, folder)
    rows = md.rows
    for s in seeds:
        rows = rows.withColumn(f"t{s}", is_test(seed=s))
    vocab = ft.ranked_terms(md.stats, BEST_SIZE, BEST_MIN_DF).select("term", "idx")
    e = rows.select("label", *[f"t{s}" for s in seeds], F.explode("filtered").alias("term"))
    e = e.join(F.broadcast(vocab), "term")
    sums = []
    for s in seeds:
        for c in (0, 1):
            sums.append(F.sum(F.when(~F.col(f"t{s}") & (F.col("label") == c), 1).otherwise(0)).alias(f"s{s}_{c}"))
    per_term = e.groupBy("term", "idx").agg(*sums).toPandas().set_index("idx")
    vocab_pd = vocab.toPandas().sort_values("idx")
    per_term = per_term.reindex(vocab_pd["idx"]).fillna(0)
    counts = rows.agg(*[F.count_if(~F.col(f"t{s}") & (F.col("label") == c)).alias(f"n{s}_{c}")
                        for s in seeds for c in (0, 1)]).first()
    groups = []
    for s in seeds:
        groups.append(nb.ScoreGroup(
            kind="counts", sizes=[BEST_SIZE], smoothing=np.array([BEST_SMOOTHING]),
            n0=counts[f"n{s}_0"], n1=counts[f"n{s}_1"], terms=vocab_pd["term"].to_numpy(dtype=object),
            class_sums=np.stack([per_term[f"s{s}_0"].to_numpy(dtype=float), per_term[f"s{s}_1"].to_numpy(dtype=float)]),
            tag={"seed": s, "mask": f"t{s}"}))
    got = {r.group_no: (r.n_rows, r.n_correct) for r in nb.grid_counts(rows, groups).collect()}
    out = []
    for g_no, s in enumerate(seeds):
        n, c = got.get(g_no, (0, 0))
        out.append((s, int(n), int(c), accuracy_pct(c, n)))
    return spark.createDataFrame(out, "seed int, n_test bigint, n_correct bigint, accuracy double")


def holdout_duplicate_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """How many test rows repeat the exact token list of a training row (same or other label)."""
    md = model_data(spark, folder, checkpoint=False)
    train = md.train.groupBy("filtered").agg(
        F.max((F.col("label") == 0).cast("int")).alias("train_ham"),
        F.max((F.col("label") == 1).cast("int")).alias("train_spam"))
    # Texts sent in bulk repeat on many lines; counted first, they reach the join as one row.
    j = md.test.groupBy("filtered", "label").agg(F.count(F.lit(1)).alias("n")).join(train, "filtered", "left")
    seen = F.col("train_ham").isNotNull()
    same = ((F.col("label") == 0) & (F.col("train_ham") == 1)) | ((F.col("label") == 1) & (F.col("train_spam") == 1))
    other = ((F.col("label") == 0) & (F.col("train_spam") == 1)) | ((F.col("label") == 1) & (F.col("train_ham") == 1))
    lines = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    return j.agg(lines(F.lit(True)).alias("n_test"), lines(seen).alias("n_seen"),
                 lines(seen & same).alias("n_seen_same_label"),
                 lines(seen & other).alias("n_seen_other_label"))


# ------------------------------------------------------------------ new messages


def inbound_tokens(messages: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Message bodies cleaned like corpus messages (null body: no tokens) in column ``filtered``."""
    m = messages.withColumn("raw", tx.message_tokens("body"))
    return cp.remove_stop_words(m, stop_words, "raw", "filtered").drop("raw")


def scored_inbound(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Distinct inbound messages: ``msg_id``, ``columns``, ``prediction`` and ``p_spam``.

    Redelivered copies are dropped after scoring, so message bodies are never shuffled.
    """
    land = Landing(spark, folder)
    md = model_data(spark, folder)
    group = count_group(md, BEST_SIZE, BEST_MIN_DF, BEST_SMOOTHING, fit_on="all")
    msgs = inbound_tokens(land.inbound().select("msg_id", *columns, "body"), land.stop_words())
    scored = msgs.withColumn("s", nb.row_scorer(group)("filtered"))
    return distinct_inbound(scored.select("msg_id", *columns, *nb.predict_columns(F.col("s"))))


def score_inbound_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Spam prediction for every distinct inbound message, model fitted on the whole labelled corpus."""
    return scored_inbound(spark, folder).select("msg_id", "prediction", "p_spam")


def inbound_spam_share_by_sender(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct inbound messages and predicted spam per sender (null senders form one group)."""
    s = scored_inbound(spark, folder, "sender")
    return s.groupBy("sender").agg(F.count(F.lit(1)).alias("n_messages"),
                                   F.sum(F.col("prediction").cast("long")).alias("n_spam"))


def inbound_spam_share_by_channel_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct inbound messages and predicted spam per channel and UTC receive date, late arrivals included."""
    s = scored_inbound(spark, folder, "channel", "received_at")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    counts = s.groupBy("channel", day.alias("receive_date")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum(F.col("prediction").cast("long")).alias("n_spam"))
    return counts.withColumn("spam_share", F.col("n_spam") / F.col("n_messages"))


def export_weights(md: ModelData, size: int, min_df: int, smoothing: float) -> DataFrame:
    """Naive Bayes weights fitted on all labelled rows: ``label, idx, term, log_prob``."""
    vocab = ft.ranked_terms(md.stats, size, min_df)
    n0 = md.n_train_ham + md.n_test_ham
    n1 = md.n_train_spam + md.n_test_spam
    table = nb.multinomial_table(vocab, n0, n1, smoothing, s0="tf_ham", s1="tf_spam")
    terms = F.broadcast(vocab.select("idx", "term"))
    return table.join(terms, "idx", "left").select("label", "idx", "term", "log_prob")


def write_model(weights: DataFrame, size: int, min_df: int, smoothing: float) -> DataFrame:
    out = weights.select("*", F.lit(size).alias("num_features"), F.lit(min_df).alias("min_doc_freq"),
                         F.lit(float(smoothing)).alias("smoothing"))
    return write_table(out, "naive_bayes_model")


# ------------------------------------------------------------------ logistic regression

#: The default logistic setting: counts (950, 5),
#: 100 iterations, regParam 0.1, elasticNetParam 0.0, threshold 0.5.
LOGISTIC_SIZE, LOGISTIC_MIN_DF = 950, 5
LOGISTIC_MAX_ITER, LOGISTIC_REG, LOGISTIC_ENP, LOGISTIC_THRESHOLD = 100, 0.1, 0.0, 0.5
#: Convergence tolerance of the default fit (Spark's default); at this
#: tolerance the coefficients agree with the exact minimizer to about 1e-6.
LOGISTIC_FIT_TOL = 1e-6


def _logistic_model(md: ModelData):
    vocab = [r.term for r in ft.ranked_terms(md.stats, LOGISTIC_SIZE, LOGISTIC_MIN_DF).orderBy("idx").collect()]
    train = lg.count_vectors(md.train, vocab).select("label", "features").cache()
    model = lg.fit(train, LOGISTIC_MAX_ITER, LOGISTIC_REG, LOGISTIC_ENP, tol=LOGISTIC_FIT_TOL)
    train.unpersist()
    return model, vocab


def logistic_regression_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients (original feature scale) and intercept of the default logistic setting."""
    model, _ = _logistic_model(model_data(spark, folder))
    return lg.coefficients_table(model, spark)


def _logistic_probabilities(md: ModelData) -> DataFrame:
    model, vocab = _logistic_model(md)
    test = lg.count_vectors(md.test, vocab)
    return lg.spam_probability(model, test).select("file_name", "line_no", "label", "p_spam", "margin")


def logistic_regression_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Spam probability of every test row and the prediction at threshold 0.5."""
    p = _logistic_probabilities(model_data(spark, folder))
    pred = F.when(lg.above_threshold(LOGISTIC_THRESHOLD), 1).otherwise(0)
    return p.select("file_name", "line_no", "label", pred.alias("prediction"), "p_spam")


#: Thresholds of the accuracy curve: 0.0, 0.1, ..., 1.0.
CURVE_THRESHOLDS = [i / 10 for i in range(11)]


def threshold_accuracy_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout accuracy of one logistic fit at each threshold (the fit does not depend on it).

    All thresholds are counted in one aggregate over the test probabilities.
    """
    p = _logistic_probabilities(model_data(spark, folder))
    n_test = p.count()
    correct = lg.threshold_correct_counts(p, CURVE_THRESHOLDS) if n_test else [0] * len(CURVE_THRESHOLDS)
    rows = [(t, n_test, c, accuracy_pct(c, n_test)) for t, c in zip(CURVE_THRESHOLDS, correct)]
    return spark.createDataFrame(rows, "threshold double, n_test bigint, n_correct bigint, accuracy double")
