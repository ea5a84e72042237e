"""Jobs that put inbound traffic to use: which texts to label next, spam probabilities to rely on, and known campaigns.

All score messages with the default model of ``model_jobs``, fitted on every labelled row.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.functions import text as tx
from spamsift.operators import corpus as cp
from spamsift.operators import naive_bayes as nb
from spamsift.plans.model_data import ModelData, load_model_data
from spamsift.plans.model_jobs import BEST_MIN_DF, BEST_SIZE, BEST_SMOOTHING, count_group, inbound_tokens
from spamsift.plans.review_jobs import out_of_fold_predictions
from spamsift.plans.tables import Landing, write_table
from spamsift.sources.landed import distinct_inbound

#: Texts handed out for labelling at a time.
TEXTS_TO_LABEL = 1000


def with_log_odds(messages: DataFrame, md: ModelData) -> DataFrame:
    """Messages (with ``filtered``) and their ``log_odds`` of being spam; they are judged as spam above 0."""
    score = nb.row_scorer(count_group(md, BEST_SIZE, BEST_MIN_DF, BEST_SMOOTHING, fit_on="all"))("filtered")
    return (messages.withColumn("score", score)
            .withColumn("log_odds", F.col("score.score_1") - F.col("score.score_0")).drop("score"))


# ------------------------------------------------------------------ texts to label


def unlabelled_texts(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct normalized texts without a labelled line: ``body``, the smallest ``msg_id`` and ``n_messages``."""
    texts = (messages.select("msg_id", tx.normalize_text("body").alias("body")).where("body <> ''")
             .groupBy("body").agg(F.min("msg_id").alias("msg_id"), F.count_distinct("msg_id").alias("n_messages")))
    labelled = (cp.current_lines(lines, with_sender=False)
                .where(tx.encode_label("label_name").isin(tx.HAM, tx.SPAM)).select(F.col("text").alias("body")).distinct())
    return texts.join(labelled, "body", "left_anti")


def choose_messages_to_label(spark: SparkSession, folder: str, n: int = TEXTS_TO_LABEL) -> DataFrame:
    """The ``n`` inbound texts that the model is least sure of, for people to label next.

    Texts that differ only in case or outer spaces are one.  Of equally doubtful texts, those sent most often come first.
    """
    land = Landing(spark, folder)
    texts = inbound_tokens(unlabelled_texts(land.inbound(), land.lines()), land.stop_words())
    order = ["margin", F.col("n_messages").desc(), "text"]
    doubtful = (with_log_odds(texts, load_model_data(spark, folder))
                .select("msg_id", F.col("body").alias("text"), "n_messages", F.round(F.abs("log_odds"), 6).alias("margin"))
                .orderBy(*order).limit(n))
    return doubtful.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "msg_id", "text", "n_messages", "margin")


# ------------------------------------------------------------------ honest probabilities


def calibrate(scores: DataFrame, judged: DataFrame) -> DataFrame:
    """Add ``p_spam`` to each ``score``: the spam share of labelled rows with such a score, never falling as scores rise.

    ``judged`` holds the ``score`` and ``label`` of rows that their model didn't learn from.  Shares are the least-squares
    fit among all that never fall; between two labelled scores they run in a straight line, beyond the last they stay.
    """
    # Equal scores meet first, so the fit sees one weighted row for each.  Fitting runs the query behind its input more
    # than once; a written table spares judging all labelled rows again.
    shares = write_table(judged.groupBy("score").agg(F.avg("label").alias("share"), F.count(F.lit(1)).cast("double").alias("n")), "spam_shares")
    fitted = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="n", predictionCol="p_spam").fit(shares)
    return fitted.transform(scores)


def calibrate_spam_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Score and calibrated spam probability of every distinct inbound message (null probability without labelled rows)."""
    land, md = Landing(spark, folder), load_model_data(spark, folder)
    score = F.round("log_odds", 6).alias("score")
    messages = inbound_tokens(land.inbound().select("msg_id", "body"), land.stop_words())
    scores = distinct_inbound(with_log_odds(messages, md).select("msg_id", score))
    if not md.n_rows:
        return scores.withColumn("p_spam", F.lit(None).cast("double"))
    judged = out_of_fold_predictions(md, BEST_SIZE, BEST_MIN_DF, BEST_SMOOTHING).select(score, "label")
    return calibrate(scores, judged)


# ------------------------------------------------------------------ campaigns


def template(tokens: str) -> Column:
    """What the copies of a bulk message share: its terms in order, without empty ones and those with a digit."""
    return F.array_join(F.filter(tokens, lambda t: (t != "") & ~t.rlike("[0-9]")), " ")


def track_spam_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Inbound copies and senders of each known spam template, and how many copies the model lets through.

    A template is known spam if more labelled lines have it as spam than as ham.
    """
    land, md = Landing(spark, folder), load_model_data(spark, folder)
    known = (md.rows.select("label", template("filtered").alias("template")).where("template <> ''").groupBy("template")
             .agg(F.count_if(F.col("label") == tx.SPAM).alias("n_labelled"), F.count_if(F.col("label") == tx.HAM).alias("n_ham"))
             .where("n_labelled > n_ham").drop("n_ham"))
    messages = (inbound_tokens(land.inbound().select("msg_id", "sender", "received_at", "body"), land.stop_words())
                .withColumn("template", template("filtered")).where("template <> ''"))
    copies = distinct_inbound(with_log_odds(messages, md).select("msg_id", "sender", "received_at", "template", "log_odds"))
    # Copies are counted before the join, so a campaign that fills the traffic reaches it as one row.
    traffic = copies.groupBy("template").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_distinct("sender").alias("n_senders"), F.count_if(F.col("log_odds") <= 0).alias("n_missed"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))
    return known.join(traffic, "template")
