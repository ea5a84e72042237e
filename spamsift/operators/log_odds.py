"""Multinomial Naive Bayes as a sum of log odds, for many models in one pass.

A row's log odds of being spam are those of the class sizes plus, for each occurrence of a vocabulary term, the term's
``ln P(term | spam) - ln P(term | ham)``.  The row is spam when they are above 0.  Models of several groups of rows (folds,
months) lie in one table of weights, bounded by vocabulary size times groups, so one join scores every row by its own model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def class_sums(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(F.count_if(F.col("label") == 0).alias("ham"), F.count_if(F.col("label") == 1).alias("spam"))


def prior_log_odds(n_ham: Column, n_spam: Column, smoothing: float) -> Column:
    return F.log(n_spam + F.lit(smoothing)) - F.log(n_ham + F.lit(smoothing))


def term_log_odds(sums: DataFrame, by: str, smoothing: float) -> DataFrame:
    """``by, term, weight`` from ``ham`` and ``spam``, the occurrences of each vocabulary term of each model ``by``."""
    model = Window.partitionBy(by)
    log_share = lambda c: F.log((F.col(c) + smoothing) / (F.sum(c).over(model) + F.count(F.lit(1)).over(model) * smoothing))
    return sums.select(by, "term", (log_share("spam") - log_share("ham")).alias("weight"))


def growing_models(rows: DataFrame, by: str, models: Column, size: int, min_df: int) -> tuple[DataFrame, DataFrame]:
    """Vocabularies with class sums, and training rows per class, of models that each learn from several parts of ``rows``.

    ``by`` names a row's part, and the array ``models`` lists the models that learn from it.  Terms are counted once per
    part; each model adds up those of its parts.  Both tables name the model in ``by``.
    """
    model = F.explode(models).alias(by)
    total = lambda *names: [F.sum(c).alias(c) for c in names]
    counts = class_sums(rows.select(by, "label", F.explode("filtered").alias("term")), by, "term")
    documents = rows.select(by, F.explode(F.array_distinct("filtered")).alias("term")).groupBy(by, "term").agg(F.count(F.lit(1)).alias("df"))
    known = (counts.join(documents, [by, "term"]).select(model, "term", "ham", "spam", "df")
             .groupBy(by, "term").agg(*total("ham", "spam", "df")).where(F.col("df") >= min_df))
    most_used = Window.partitionBy(by).orderBy((F.col("ham") + F.col("spam")).desc(), "term")
    vocabulary = known.withColumn("rank", F.row_number().over(most_used)).where(F.col("rank") <= size)
    sizes = (class_sums(rows, by).select(model, F.col("ham").alias("n_ham"), F.col("spam").alias("n_spam"))
             .groupBy(by).agg(*total("n_ham", "n_spam")))
    return vocabulary, sizes


def score_rows(rows: DataFrame, by: str, weights: DataFrame, sizes: DataFrame, smoothing: float) -> DataFrame:
    """``file_name, line_no, label``, ``by``, ``prediction``, ``p_spam`` and ``log_odds`` of each row, by the model that ``by`` names.

    ``sizes`` holds the training rows of each model (``n_ham``, ``n_spam``); rows without a model are left out.
    """
    # Terms are summed inside the task that explodes a row, so one partial sum per row is shuffled.
    tokens = rows.select("file_name", "line_no", "label", by, F.explode_outer("filtered").alias("term"))
    summed = (tokens.join(F.broadcast(weights), [by, "term"], "left").groupBy("file_name", "line_no", "label", by)
              .agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("terms")))
    odds = F.col("terms") + prior_log_odds(F.col("n_ham"), F.col("n_spam"), smoothing)
    return (summed.join(F.broadcast(sizes), by).withColumn("log_odds", odds)
            .select("file_name", "line_no", "label", by, (F.col("log_odds") > 0).cast("int").alias("prediction"),
                    (1 / (1 + F.exp(-F.col("log_odds")))).alias("p_spam"), "log_odds"))
