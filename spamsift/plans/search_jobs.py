"""Search jobs: sweeps of one stage, full searches, winners, the search log and restarts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamsift.functions import ranges
from spamsift.plans import search
from spamsift.plans.model_data import ModelData
from spamsift.plans.model_jobs import export_weights, model_data, write_model
from spamsift.plans.tables import write_table
from spamsift.session import new_table_dir

#: Naive Bayes smoothing held fixed while the featurizer is swept.
SWEEP_SMOOTHING = 1.0
#: Count features held fixed while Naive Bayes is swept.
SWEEP_SIZE, SWEEP_MIN_DF = 800, 8


def _frame(md: ModelData, rows) -> DataFrame:
    return search.trials_frame(md.rows.sparkSession, rows)


def sweep_hashing_tf(spark: SparkSession, folder: str) -> DataFrame:
    """The 77 default TF-IDF settings with Naive Bayes smoothing 1.0."""
    md = model_data(spark, folder)
    return _frame(md, search.naive_bayes_trials(md, "tfidf", ranges.DEFAULT_SIZES, ranges.DEFAULT_MIN_DFS,
                                                [SWEEP_SMOOTHING]))


def sweep_count_vectorizer(spark: SparkSession, folder: str) -> DataFrame:
    """The 77 default vocabulary-count settings with Naive Bayes smoothing 1.0."""
    md = model_data(spark, folder)
    return _frame(md, search.naive_bayes_trials(md, "counts", ranges.DEFAULT_SIZES, ranges.DEFAULT_MIN_DFS,
                                                [SWEEP_SMOOTHING]))


def sweep_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """The 21 default smoothing values on counts (800, 8)."""
    md = model_data(spark, folder)
    return _frame(md, search.naive_bayes_trials(md, "counts", [SWEEP_SIZE], [SWEEP_MIN_DF],
                                                ranges.DEFAULT_SMOOTHINGS))


def sweep_naive_bayes_bernoulli(spark: SparkSession, folder: str) -> DataFrame:
    """The 21 default smoothing values with Bernoulli Naive Bayes on binarized counts (800, 8)."""
    md = model_data(spark, folder)
    return _frame(md, search.naive_bayes_trials(md, "counts", [SWEEP_SIZE], [SWEEP_MIN_DF],
                                                ranges.DEFAULT_SMOOTHINGS, model_type="bernoulli"))


def run_naive_bayes_search(md: ModelData, featurizer: str, basis: str = "all") -> tuple[DataFrame, DataFrame]:
    """Score the default grid; write and return the trials and the best trial."""
    trials = write_table(search.default_naive_bayes_search(md, featurizer, basis),
                         f"trials_{featurizer}_naive_bayes_{basis}")
    return trials, write_table(search.best_trial(trials), f"best_trial_{featurizer}_naive_bayes_{basis}")


def search_counts_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """1,617 trials: default vocabulary-count grid x default smoothing."""
    trials, _best = run_naive_bayes_search(model_data(spark, folder), "counts")
    return trials


def search_tfidf_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """1,617 trials: default TF-IDF grid x default smoothing."""
    trials, _best = run_naive_bayes_search(model_data(spark, folder), "tfidf")
    return trials


def search_counts_naive_bayes_train_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The count x Naive Bayes search with vocabularies ranked on training rows only."""
    trials, _best = run_naive_bayes_search(model_data(spark, folder), "counts", basis="train")
    return trials


def search_tfidf_naive_bayes_train_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The TF-IDF x Naive Bayes search with IDF taken over training rows only (rows and document counts)."""
    trials, _best = run_naive_bayes_search(model_data(spark, folder), "tfidf", basis="train")
    return trials


def _count_search_trials(spark: SparkSession, folder: str) -> DataFrame:
    return search.default_naive_bayes_search(model_data(spark, folder), "counts")


def best_trial(spark: SparkSession, folder: str) -> DataFrame:
    """The winner of the count x Naive Bayes search."""
    return search.best_trial(_count_search_trials(spark, folder))


def best_trial_per_featurizer(spark: SparkSession, folder: str) -> DataFrame:
    """Per count setting, the best smoothing of the count x Naive Bayes search."""
    best = search.best_per_group(_count_search_trials(spark, folder), ["num_features", "min_doc_freq"])
    return best.select("num_features", "min_doc_freq", "trial_id", "smoothing", "n_correct", "accuracy")


def trial_leaderboard_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best trials of the count x Naive Bayes search, ranked."""
    return search.leaderboard(_count_search_trials(spark, folder), 10)


def refit_best_and_export_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the count x Naive Bayes winner on all labelled rows and write its weights."""
    md = model_data(spark, folder)
    best = search.best_trial(search.default_naive_bayes_search(md, "counts")).first()
    if best is None:
        return spark.createDataFrame([], "label int, idx int, term string, log_prob double")
    weights = export_weights(md, best.num_features, best.min_doc_freq, best.smoothing)
    model = write_model(weights, best.num_features, best.min_doc_freq, best.smoothing)
    return model.select("label", "idx", "term", "log_prob")


# ------------------------------------------------------------------ the search log


@F.pandas_udf(T.StringType())
def _shortest_decimal(x: pd.Series) -> pd.Series:
    return x.map(lambda v: "NaN" if v is None or v != v else repr(float(v)))


def _render_double(col) -> F.Column:
    """Shortest decimal that reads back as the same double, with at least one fractional digit.

    Null prints ``NaN``.  The log has one line per trial (bounded by the grid),
    so formatting runs as a small vectorized UDF.
    """
    return _shortest_decimal(F.col(col))


def _log_line(prefix: str, sep: str) -> F.Column:
    """One search-log line, in the format of the row's classifier."""
    ft = F.concat(F.when(F.col("featurizer") == "counts", F.lit("CountVectorizerFeatureTransfomer("))
                  .otherwise(F.lit("HashingTFFeatureTransfomer(")),
                  F.col("num_features").cast("string"), F.lit(","), F.col("min_doc_freq").cast("string"), F.lit(")"))
    naive_bayes = F.concat(F.lit(prefix), ft, F.lit(f"{sep}naiveBayesSmoothing="), _render_double("smoothing"),
                           F.lit(f"{sep}accuracy="), _render_double("accuracy"))
    logistic = F.concat(F.lit(prefix), ft, F.lit(" accuracy="), _render_double("accuracy"),
                        F.lit(" threshold="), _render_double("threshold"),
                        F.lit(" maxIter="), F.col("max_iter").cast("string"),
                        F.lit(" regParam="), _render_double("reg_param"),
                        F.lit("  elasticNetParam="), _render_double("elastic_net_param"))
    return F.when(F.col("classifier") == "naive_bayes", naive_bayes).otherwise(logistic)


def search_log(trials: DataFrame) -> DataFrame:
    """``trial_id, line``: one line per trial plus a closing best-result line (trial_id null).

    Naive Bayes lines read ``Calculation: <featurizer> naiveBayesSmoothing=S
    accuracy=A``; logistic lines ``Calculation: <featurizer> accuracy=A
    threshold=T maxIter=M regParam=R  elasticNetParam=E``; numbers print as the
    shortest decimal that reads back as the same double.  The closing line
    names the winner, or says that no model was identified.
    """
    per_trial = trials.select("trial_id", _log_line("Calculation: ", " ").alias("line"))
    best = search.best_trial(trials).select(F.lit(None).cast("bigint").alias("trial_id"),
                                            _log_line("Best: ", "  ").alias("line"))
    if best.limit(1).count() == 0:
        best = trials.sparkSession.createDataFrame(
            [(None, "No feature transformer and model has been identified. Acc is 0.0. Check it out.")],
            "trial_id bigint, line string")
    return per_trial.unionByName(best)


def trial_report(spark: SparkSession, folder: str) -> DataFrame:
    """The search log of the count x Naive Bayes search, written as a table."""
    return write_table(search_log(_count_search_trials(spark, folder)), "search_log")


# ------------------------------------------------------------------ restartable search


class SearchStopped(RuntimeError):
    """Raised when a search is stopped on request before its grid is complete."""


def resumable_count_search(md: ModelData, trials_path: str, stop_after_chunks: int | None = None) -> DataFrame:
    """The count x Naive Bayes search written chunk by chunk, skipping chunks already written.

    One chunk is one vocabulary cut-off (all sizes and smoothing values of it).
    Each chunk is written to its own folder with Spark's commit protocol, so a
    folder either holds a complete chunk (with ``_SUCCESS``) or is ignored and
    rewritten on restart.  The search can therefore be stopped at any point and
    started again without losing or repeating a trial.  The best trial is written
    to ``<trials_path>-best`` once the grid is complete.
    """
    spark = md.rows.sparkSession
    sizes, min_dfs, lams = ranges.DEFAULT_SIZES, ranges.DEFAULT_MIN_DFS, ranges.DEFAULT_SMOOTHINGS
    per_d = len(lams)
    per_size = len(min_dfs) * per_d
    done = 0
    for d_no, d in enumerate(min_dfs):
        chunk = f"{trials_path}/chunk={d_no:04d}"
        if _committed(spark, chunk):
            continue
        if stop_after_chunks is not None and done >= stop_after_chunks:
            raise SearchStopped(f"stopped after {done} chunks")
        rows = search.naive_bayes_trials(md, "counts", sizes, [d], lams)
        # Renumber to the trial ids of the whole grid (sizes outermost, then cut-off, then smoothing).
        fixed = []
        for r in rows:
            i = r[0] - 1
            s_no, l_no = divmod(i, per_d)
            fixed.append((s_no * per_size + d_no * per_d + l_no + 1, *r[1:]))
        search.trials_frame(spark, fixed).write.mode("overwrite").parquet(chunk)
        done += 1
    trials = spark.read.schema(search.TRIAL_SCHEMA).parquet(trials_path).select(*search.TRIAL_COLUMNS)
    if not _committed(spark, f"{trials_path}-best"):
        write_table(search.best_trial(trials), "best", f"{trials_path}-best", mode="overwrite")
    return trials


def _committed(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def resume_search_after_stop(spark: SparkSession, folder: str, stops: tuple[int, ...] = (3, 4)) -> DataFrame:
    """Run the count x Naive Bayes search with stops after some chunks, restart until complete."""
    md = model_data(spark, folder)
    path = new_table_dir(spark, "trials_resumable")
    for s in stops:
        try:
            resumable_count_search(md, path, stop_after_chunks=s)
        except SearchStopped:
            pass
    return resumable_count_search(md, path)


# ------------------------------------------------------------------ logistic searches

#: Count features held fixed while logistic regression is swept.
LOGISTIC_SWEEP_SIZE, LOGISTIC_SWEEP_MIN_DF = 950, 5


def sweep_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """The 54 default logistic settings on counts (950, 5)."""
    md = model_data(spark, folder)
    rows = search.logistic_trials(md, "counts", [LOGISTIC_SWEEP_SIZE], [LOGISTIC_SWEEP_MIN_DF],
                                  ranges.DEFAULT_MAX_ITERS, ranges.DEFAULT_REG_PARAMS,
                                  ranges.DEFAULT_ELASTIC_NET_PARAMS, ranges.DEFAULT_THRESHOLDS)
    return _frame(md, rows)


def run_logistic_search(md: ModelData, featurizer: str, basis: str = "all") -> tuple[DataFrame, DataFrame]:
    """Score the default grid; write and return the trials and the best trial."""
    trials = write_table(search.default_logistic_search(md, featurizer, basis),
                         f"trials_{featurizer}_logistic_regression_{basis}")
    return trials, write_table(search.best_trial(trials), f"best_trial_{featurizer}_logistic_regression_{basis}")


def search_counts_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """4,158 trials: default vocabulary-count grid x default logistic grid."""
    trials, _best = run_logistic_search(model_data(spark, folder), "counts")
    return trials


def search_tfidf_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """4,158 trials: default TF-IDF grid x default logistic grid."""
    trials, _best = run_logistic_search(model_data(spark, folder), "tfidf")
    return trials


def search_counts_logistic_regression_train_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary-count x logistic search with vocabularies ranked on training rows only."""
    trials, _best = run_logistic_search(model_data(spark, folder), "counts", basis="train")
    return trials


def search_word2vec_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """162 trials: averaged word vectors of three widths x default logistic grid."""
    trials, _best = run_logistic_search(model_data(spark, folder), "word2vec")
    return trials


def best_logistic_trial(spark: SparkSession, folder: str) -> DataFrame:
    """The winner of the logistic sweep on counts (950, 5): highest accuracy, earliest on ties."""
    return search.best_trial(sweep_logistic_regression(spark, folder))


def search_all_families(spark: SparkSession, folder: str) -> DataFrame:
    """All four featurizer x classifier families on one corpus and holdout, every trial together.

    Also writes the best trial per family pair and overall.
    """
    md = model_data(spark, folder)
    parts = [search.default_naive_bayes_search(md, "counts"), search.default_naive_bayes_search(md, "tfidf"),
             search.default_logistic_search(md, "counts"), search.default_logistic_search(md, "tfidf")]
    trials = parts[0]
    for p in parts[1:]:
        trials = trials.unionByName(p)
    trials = write_table(trials, "trials_all_families")
    per_family = search.best_per_group(trials, ["featurizer", "classifier"])
    overall = search.ranked(per_family).limit(1).withColumn("scope", F.lit("overall"))
    write_table(per_family.withColumn("scope", F.lit("family")).unionByName(overall), "best_trials_all_families")
    return trials


def trial_report_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """The search log of the logistic sweep on counts (950, 5), written as a table."""
    return write_table(search_log(sweep_logistic_regression(spark, folder)), "search_log_logistic")
