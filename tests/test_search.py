"""Winner rules, the search log and restartable searches."""

import os

from spamsift.plans import search, search_jobs
from spamsift.plans.model_data import prepare_model_data
from spamsift.plans.model_jobs import model_data
from spamsift.sources.landed import read_landed_lines


def _trials(spark, accs):
    rows = [search.trial_row(i + 1, "counts", 800, 8, "naive_bayes", 10, None if a is None else a // 10,
                             model_type="multinomial", smoothing=1.0 + i / 5) for i, a in enumerate(accs)]
    df = search.trials_frame(spark, rows)
    return df


def test_best_trial_earliest_on_ties_nulls_last(spark):
    df = _trials(spark, [80, 90, 90, 70])
    assert [r.trial_id for r in search.best_trial(df).collect()] == [2]
    assert search.best_trial(df.limit(0)).count() == 0
    top = search.leaderboard(df, 3).collect()
    assert [(r.rank, r.trial_id) for r in top] == [(1, 2), (2, 3), (3, 1)]


def test_search_log_lines(spark):
    df = _trials(spark, [80, 90])
    lines = {r.trial_id: r.line for r in search_jobs.search_log(df).collect()}
    assert lines[1] == "Calculation: CountVectorizerFeatureTransfomer(800,8) naiveBayesSmoothing=1.0 accuracy=80.0"
    assert lines[None] == "Best: CountVectorizerFeatureTransfomer(800,8)  naiveBayesSmoothing=1.2  accuracy=90.0"
    empty = search_jobs.search_log(df.limit(0)).collect()
    assert [r.line for r in empty] == ["No feature transformer and model has been identified. Acc is 0.0. Check it out."]


def test_resume_equals_uninterrupted(spark, data_root, stop_words, tmp_path):
    lines = read_landed_lines(spark, os.path.join(data_root, "sf0.001", "sms_lines.parquet"))
    md = prepare_model_data(lines, stop_words)
    path = str(tmp_path / "trials")
    for stop in (2, 0, 5):
        try:
            search_jobs.resumable_count_search(md, path, stop_after_chunks=stop)
        except search_jobs.SearchStopped:
            pass
    got = sorted(tuple(r) for r in search_jobs.resumable_count_search(md, path).collect())
    want = sorted(tuple(r) for r in search.default_naive_bayes_search(md, "counts").collect())
    assert len(got) == 1617 and got == want


def test_all_families_on_small_grids(spark, data_root, monkeypatch):
    from spamsift.functions import ranges
    monkeypatch.setattr(ranges, "DEFAULT_SIZES", [700, 800])
    monkeypatch.setattr(ranges, "DEFAULT_MIN_DFS", [5])
    monkeypatch.setattr(ranges, "DEFAULT_SMOOTHINGS", [1.0, 4.2])
    monkeypatch.setattr(ranges, "DEFAULT_MAX_ITERS", [20])
    monkeypatch.setattr(ranges, "DEFAULT_REG_PARAMS", [0.0, 0.1])
    monkeypatch.setattr(ranges, "DEFAULT_ELASTIC_NET_PARAMS", [0.0, 0.2])
    monkeypatch.setattr(ranges, "DEFAULT_THRESHOLDS", [0.0, 0.5])
    trials = search_jobs.search_all_families(spark, os.path.join(data_root, "sf0.001")).collect()
    by = {}
    for r in trials:
        by.setdefault((r.featurizer, r.classifier), []).append(r)
    assert {k: len(v) for k, v in by.items()} == {("counts", "naive_bayes"): 4, ("tfidf", "naive_bayes"): 4,
                                                  ("counts", "logistic_regression"): 16,
                                                  ("tfidf", "logistic_regression"): 16}
    assert len({r.n_test for r in trials}) == 1
    for rows in by.values():
        assert sorted(r.trial_id for r in rows) == list(range(1, len(rows) + 1))
    lr = [r for r in trials if r.classifier == "logistic_regression"]
    positives = [r for r in lr if r.threshold == 0.0]
    assert all(r.n_correct == positives[0].n_correct for r in positives)
    same_fit = {(r.featurizer, r.num_features, r.threshold, r.n_correct) for r in lr if r.reg_param == 0.0}
    assert len(same_fit) == len({(r.featurizer, r.num_features, r.threshold) for r in lr if r.reg_param == 0.0})


def test_logistic_search_log_lines(spark):
    rows = [search.trial_row(1, "tfidf", 850, 10, "logistic_regression", 10, 9, max_iter=100, reg_param=0.1,
                             elastic_net_param=0.0, threshold=0.2),
            search.trial_row(2, "tfidf", 850, 10, "logistic_regression", 10, 7, max_iter=110, reg_param=0.0,
                             elastic_net_param=0.2, threshold=0.0)]
    lines = {r.trial_id: r.line for r in search_jobs.search_log(search.trials_frame(spark, rows)).collect()}
    assert lines[2] == ("Calculation: HashingTFFeatureTransfomer(850,10) accuracy=70.0 threshold=0.0 maxIter=110 "
                        "regParam=0.0  elasticNetParam=0.2")
    assert lines[None] == ("Best: HashingTFFeatureTransfomer(850,10) accuracy=90.0 threshold=0.2 maxIter=100 "
                           "regParam=0.1  elasticNetParam=0.0")


def test_equal_feature_sets_share_their_fits(spark, data_root):
    md = model_data(spark, os.path.join(data_root, "sf0.001"))
    grid = dict(max_iters=[20], reg_params=[0.1], elastic_net_params=[0.0], thresholds=[0.3, 0.5])
    for featurizer in ("counts", "tfidf"):
        # Cut-offs 2 and 3 may differ; a size beyond all terms gives equal vocabularies.
        together = search.logistic_trials(md, featurizer, [20, 30], [2, 3, 40], **grid)
        alone = [row for m in (20, 30) for d in (2, 3, 40) for row in search.logistic_trials(md, featurizer, [m], [d], **grid)]
        assert [row[1:] for row in together] == [row[1:] for row in alone]
        together = search.naive_bayes_trials(md, featurizer, [20, 30], [2, 3, 40], [1.0, 2.0])
        alone = [row for m in (20, 30) for d in (2, 3, 40) for row in search.naive_bayes_trials(md, featurizer, [m], [d], [1.0, 2.0])]
        assert [row[1:] for row in together] == [row[1:] for row in alone]


def test_searches_write_their_best_trial(spark, data_root, tmp_path):
    md = model_data(spark, os.path.join(data_root, "sf0.001"))
    trials, best = search_jobs.run_naive_bayes_search(md, "counts")
    assert best.collect() == search.best_trial(trials).collect() and best.inputFiles()
    path = str(tmp_path / "trials")
    try:
        search_jobs.resumable_count_search(md, path, stop_after_chunks=2)
    except search_jobs.SearchStopped:
        pass
    assert not os.path.exists(f"{path}-best")
    trials = search_jobs.resumable_count_search(md, path)
    assert spark.read.parquet(f"{path}-best").collect() == search.best_trial(trials).collect()
