"""Model search: score whole grids of featurizer x classifier settings on one holdout.

Every sweep and search returns the same trial schema (``TRIAL_SCHEMA``), with
nulls for parameters that do not apply.  ``trial_id`` follows the loop order of
the grid: featurizer settings outermost (size, then cut-off), model settings
inside, each axis in the order given.

Work sharing, instead of one fit per trial:

* the corpus, holdout and term statistics are computed once (``ModelData``);
* every vocabulary of a cut-off is a prefix of the largest one, picked by a
  bounded top-k over the term statistics;
* Naive Bayes needs only class sums per feature, so all smoothing values and
  all vocabulary sizes of a cut-off are scored together in one pass over the
  test rows (``naive_bayes.grid_counts``);
* TF-IDF settings of one width differ only by an IDF mask, so bucket document
  frequencies and class counts are computed once per width;
* settings whose vocabulary or IDF vector is the same share one scoring or one
  set of fits;
* the logistic fits of a grid advance together, with one pass over the training
  rows per step (``operators.logistic_grid``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamsift.functions import ranges
from spamsift.functions.term_blocks import hashed, in_vocabulary
from spamsift.operators import features as ft
from spamsift.operators import logistic as lg
from spamsift.operators import logistic_grid as grid
from spamsift.operators import naive_bayes as nb
from spamsift.plans.model_data import ModelData

TRIAL_SCHEMA = T.StructType([
    T.StructField("trial_id", T.LongType()),
    T.StructField("featurizer", T.StringType()),
    T.StructField("num_features", T.IntegerType()),
    T.StructField("min_doc_freq", T.IntegerType()),
    T.StructField("classifier", T.StringType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("smoothing", T.DoubleType()),
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("elastic_net_param", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("n_correct", T.LongType()),
    T.StructField("accuracy", T.DoubleType()),
])
#: Feature spaces whose logistic fits run at the same time; each keeps its vectors persisted meanwhile.
OPEN_SPACES = 4
TRIAL_COLUMNS = [f.name for f in TRIAL_SCHEMA.fields]


def accuracy_pct(n_correct: int, n_test: int) -> float | None:
    """``(n_correct / n_test) * 100`` in doubles, in that order; None for an empty holdout."""
    return None if n_test == 0 else (float(n_correct) / float(n_test)) * 100.0


def trial_row(trial_id, featurizer, size, min_df, classifier, n_test, n_correct, model_type=None,
              smoothing=None, max_iter=None, reg_param=None, elastic_net_param=None, threshold=None) -> tuple:
    return (int(trial_id), featurizer, int(size), None if min_df is None else int(min_df), classifier, model_type,
            None if smoothing is None else float(smoothing),
            None if max_iter is None else int(max_iter),
            None if reg_param is None else float(reg_param),
            None if elastic_net_param is None else float(elastic_net_param),
            None if threshold is None else float(threshold),
            int(n_test), None if n_correct is None else int(n_correct), accuracy_pct(n_correct or 0, n_test))


def trials_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TRIAL_SCHEMA)


# ----------------------------------------------------------------- Naive Bayes grids


def _vocab_groups(md: ModelData, sizes: Sequence[int], min_dfs: Sequence[int], smoothings: Sequence[float],
                  model_type: str, basis: str) -> list[nb.ScoreGroup]:
    kind = "bernoulli" if model_type == "bernoulli" else "counts"
    sums = ("df_train_ham", "df_train_spam") if kind == "bernoulli" else ("tf_train_ham", "tf_train_spam")
    uniq_d = sorted(set(min_dfs))
    vocab = ft.vocabularies(md.stats, max(sizes), uniq_d, basis)
    got = ft.collect_vocabularies(vocab, list(sums))
    lam = np.asarray(smoothings, dtype=np.float64)
    groups = {}
    for d in uniq_d:
        v = got.get(d, {"term": np.zeros(0, dtype=object), sums[0]: np.zeros(0), sums[1]: np.zeros(0)})
        group = nb.ScoreGroup(kind=kind, sizes=sorted(set(sizes)), smoothing=lam,
                              n0=md.n_train_ham, n1=md.n_train_spam, terms=v["term"],
                              class_sums=np.stack([v[sums[0]], v[sums[1]]]), tag={"cut_offs": []})
        groups.setdefault(tuple(v["term"]), group).tag["cut_offs"].append(d)
    return list(groups.values())


def _tfidf_groups(md: ModelData, widths: Sequence[int], min_dfs: Sequence[int],
                  smoothings: Sequence[float], basis: str = "all") -> list[nb.ScoreGroup]:
    """One group per width and distinct IDF vector; ``basis='train'`` takes IDF over training rows only."""
    uniq_w = sorted(set(widths))
    stats = ft.bucket_statistics(md.rows, uniq_w)
    df_key, n_key = ("df", "n_rows") if basis == "all" else ("df_train", "n_train_rows")
    lam = np.asarray(smoothings, dtype=np.float64)
    groups = {}
    for w in uniq_w:
        s = stats[w]
        c = np.stack([s["train_counts"][0], s["train_counts"][1]])
        for d in sorted(set(min_dfs)):
            idf = ft.idf_vector(s[df_key], stats[n_key], d)
            group = nb.ScoreGroup(kind="tfidf", sizes=[w], smoothing=lam, n0=md.n_train_ham,
                                  n1=md.n_train_spam, idf=idf, class_sums=c, tag={"w": w, "cut_offs": []})
            groups.setdefault((w, idf.tobytes()), group).tag["cut_offs"].append(d)
    return list(groups.values())


def _score_groups(md: ModelData, groups: list[nb.ScoreGroup]) -> dict:
    """{(group_no, band, lam_no): n_correct} over the test rows."""
    if md.n_test == 0:
        return {}
    got = nb.grid_counts(md.test, groups).collect()
    return {(r.group_no, r.band, r.lam_no): r.n_correct for r in got}


def naive_bayes_trials(md: ModelData, featurizer: str, sizes: Sequence[int], min_dfs: Sequence[int],
                       smoothings: Sequence[float], model_type: str = "multinomial", basis: str = "all",
                       first_trial_id: int = 1) -> list[tuple]:
    """Trial rows for ``featurizer`` ('counts' or 'tfidf') x Naive Bayes smoothing, in loop order."""
    sizes, min_dfs, smoothings = list(sizes), list(min_dfs), list(smoothings)
    if not sizes or not min_dfs or not smoothings:
        return []
    if featurizer == "counts":
        groups = _vocab_groups(md, sizes, min_dfs, smoothings, model_type, basis)
        where = {}
        for g_no, g in enumerate(groups):
            for b, m in enumerate(g.sizes):
                where.update({(m, d): (g_no, b) for d in g.tag["cut_offs"]})
    elif featurizer == "tfidf":
        if model_type != "multinomial":
            raise ValueError("TF-IDF features are scored with multinomial Naive Bayes")
        groups = _tfidf_groups(md, sizes, min_dfs, smoothings, basis)
        where = {(g.tag["w"], d): (g_no, 0) for g_no, g in enumerate(groups) for d in g.tag["cut_offs"]}
    else:
        raise ValueError(f"unknown featurizer {featurizer!r}")
    counts = _score_groups(md, groups)
    rows, tid = [], first_trial_id
    for m in sizes:
        for d in min_dfs:
            g_no, b = where[(m, d)]
            for l_no, lam in enumerate(smoothings):
                n_correct = counts.get((g_no, b, l_no), 0)
                rows.append(trial_row(tid, featurizer, m, d, "naive_bayes", md.n_test, n_correct,
                                      model_type=model_type, smoothing=lam))
                tid += 1
    return rows


def default_naive_bayes_search(md: ModelData, featurizer: str, basis: str = "all") -> DataFrame:
    rows = naive_bayes_trials(md, featurizer, ranges.DEFAULT_SIZES, ranges.DEFAULT_MIN_DFS,
                              ranges.DEFAULT_SMOOTHINGS, basis=basis)
    return trials_frame(md.rows.sparkSession, rows)


# ----------------------------------------------------------------- picking winners


def ranked(trials: DataFrame) -> DataFrame:
    """Trials best first: accuracy descending (nulls last), earliest trial on ties."""
    return trials.orderBy(F.col("accuracy").desc_nulls_last(), F.col("trial_id").asc())


def best_trial(trials: DataFrame) -> DataFrame:
    """The winning trial; only a strictly higher accuracy replaces an earlier leader.  No trials, no row."""
    return ranked(trials).limit(1)


def best_per_group(trials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Winner per group with the same rule (a bounded window: groups are grid settings)."""
    w = Window.partitionBy(*by).orderBy(F.col("accuracy").desc_nulls_last(), F.col("trial_id").asc())
    return trials.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def leaderboard(trials: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best trials with ``rank`` 1..k (a top-k report)."""
    top = ranked(trials).limit(k)
    w = Window.orderBy(F.col("accuracy").desc_nulls_last(), F.col("trial_id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", *TRIAL_COLUMNS)


# ----------------------------------------------------------------- logistic regression grids


@dataclass(frozen=True)
class FeatureSpace:
    """Feature vectors that several featurizer settings read, each using some of the features of one view."""

    pack: Callable[[DataFrame], RDD]                  # blocks of the rows' vectors, see ``logistic_grid``
    width: int
    uses: dict[tuple[int, int | None], tuple[int, np.ndarray]]    # (size, cut-off): its view, and the features it uses


def _feature_spaces(md: ModelData, featurizer: str, sizes: Sequence[int], min_dfs: Sequence[int],
                    basis: str) -> list[FeatureSpace]:
    """The vector spaces that cover a featurizer grid.

    All vocabularies together make one view of the rows, and hashed features have a view per
    width, so that the fits of all widths share their passes.  IDF scales a feature, which
    standardized fits undo, so a cut-off matters only by the buckets whose IDF it sets to 0.
    """
    if featurizer == "counts":
        got = ft.collect_vocabularies(ft.vocabularies(md.stats, max(sizes), sorted(set(min_dfs)), basis), [])
        ranked_terms = {d: list(v["term"]) for d, v in got.items()}
        union = sorted({t for terms in ranked_terms.values() for t in terms})
        place = {t: i for i, t in enumerate(union)}
        width = max(1, len(union))
        uses = {}
        for m in sizes:
            for d in min_dfs:
                uses[m, d] = 0, np.zeros(width, dtype=bool)
                uses[m, d][1][[place[t] for t in ranked_terms.get(d, [])[:m]]] = True
        return [FeatureSpace(lambda rows: grid.pack_term_counts(rows, in_vocabulary(union)), width, uses)]
    if featurizer == "tfidf":
        widths = sorted(set(sizes))
        stats = ft.bucket_statistics(md.rows, widths)
        uses = {}
        for view, w in enumerate(widths):
            for d in min_dfs:
                kept = ft.idf_vector(stats[w]["df"], stats["n_rows"], d) != 0
                uses[w, d] = view, np.pad(kept, (0, widths[-1] - w))

        return [FeatureSpace(lambda rows: grid.pack_term_counts(rows, hashed(widths)), widths[-1], uses)]
    if featurizer == "word2vec":
        return [FeatureSpace(lambda rows, w=w: grid.pack_blocks(lg.word_vector_means(rows, md.rows, w)), w,
                             {(w, None): (0, np.ones(w, dtype=bool))}) for w in sorted(set(sizes))]
    raise ValueError(f"unknown featurizer {featurizer!r}")


def _score_space(md: ModelData, space: FeatureSpace, penalties: Sequence[tuple], max_iters: Sequence[int],
                 thresholds: Sequence[float], tol: float) -> dict[tuple, np.ndarray]:
    """{(feature set, max_iter, penalty): correct counts per threshold} of all settings of a space."""
    train, test = (space.pack(rows).persist(StorageLevel.MEMORY_AND_DISK) for rows in (md.train, md.test))
    try:
        sets = {(view, uses.tobytes()): uses for view, uses in space.uses.values()}
        models = [(key, pen) for key in sets for pen in penalties]
        fits = [grid.Fit(sets[key], *pen, view=key[0]) for key, pen in models]
        stopped = grid.fit_grid(train, space.width, fits, max_iters, tol)
        views = [fit.view for fit in fits]
        return {(key, cap, pen): hits for cap, fitted in stopped.items()
                for (key, pen), hits in zip(models, grid.correct_counts(test, *fitted, thresholds, views))}
    finally:
        train.unpersist()
        test.unpersist()


def logistic_trials(md: ModelData, featurizer: str, sizes: Sequence[int], min_dfs: Sequence[int | None],
                    max_iters: Sequence[int], reg_params: Sequence[float], elastic_net_params: Sequence[float],
                    thresholds: Sequence[float], first_trial_id: int = 1, tol: float = lg.DEFAULT_TOL,
                    basis: str = "all") -> list[tuple]:
    """Trial rows for ``featurizer`` x logistic regression, in loop order.

    ``featurizer`` is 'counts', 'tfidf' or 'word2vec' (which has no cut-offs:
    ``min_dfs=[None]``).  All fits of a feature space share their passes over the
    rows (see ``operators.logistic_grid``); equal feature sets are fitted once.
    """
    sizes, min_dfs = list(sizes), list(min_dfs)
    axes = [list(max_iters), list(reg_params), list(elastic_net_params), list(thresholds)]
    if not sizes or not min_dfs or not all(axes):
        return []
    fits = lg.distinct_fits(*axes[:3])
    penalties = sorted({(r, a) for _, r, a in fits.values()})
    spaces = _feature_spaces(md, featurizer, sizes, min_dfs, basis) if md.n_test else []
    feature_set, hits = {}, []
    with ThreadPoolExecutor(max_workers=OPEN_SPACES) as pool:
        scored = pool.map(lambda s: _score_space(md, s, penalties, axes[0], axes[3], tol), spaces)
        for no, (space, found) in enumerate(zip(spaces, scored)):
            hits.append(found)
            feature_set.update({setting: (no, (view, uses.tobytes())) for setting, (view, uses) in space.uses.items()})
    rows, tid = [], first_trial_id
    for m in sizes:
        for d in min_dfs:
            no, key = feature_set.get((m, d), (None, None))
            for mi in axes[0]:
                for r in axes[1]:
                    for a in axes[2]:
                        counts = [0] * len(axes[3]) if no is None else hits[no][key, mi, fits[mi, r, a][1:]]
                        for t, n_correct in zip(axes[3], counts):
                            rows.append(trial_row(tid, featurizer, m, d, "logistic_regression", md.n_test, n_correct,
                                                  max_iter=mi, reg_param=r, elastic_net_param=a, threshold=t))
                            tid += 1
    return rows


def default_logistic_search(md: ModelData, featurizer: str, basis: str = "all") -> DataFrame:
    sizes, min_dfs = ((ranges.WORD_VECTOR_SIZES, [None]) if featurizer == "word2vec"
                      else (ranges.DEFAULT_SIZES, ranges.DEFAULT_MIN_DFS))
    rows = logistic_trials(md, featurizer, sizes, min_dfs, ranges.DEFAULT_MAX_ITERS, ranges.DEFAULT_REG_PARAMS,
                           ranges.DEFAULT_ELASTIC_NET_PARAMS, ranges.DEFAULT_THRESHOLDS, basis=basis)
    return trials_frame(md.rows.sparkSession, rows)
