"""Validation and expansion of search requests."""

import os

from spamsift.plans.requests import expand_requests, rejected_requests, run_search_requests
from spamsift.sources.landed import SEARCH_REQUESTS_SCHEMA


def _req(spark, rows):
    full = []
    for rid, feat, nf, md, clf, sm, mi, rp, en, th in rows:
        full.append((rid, None, feat, nf, md, clf, sm, mi, rp, en, th))
    return spark.createDataFrame(full, SEARCH_REQUESTS_SCHEMA)


def test_expand_and_reject(spark):
    # Made-up prompt answers covering accepted, defaulted and malformed requests.
    r = _req(spark, [
        (1, "1", None, None, "0", None, None, None, None, None),
        (2, "0", ("800", "900", "100"), ("8", "8", "1"), "1", None, ("100", "100", "10"),
         (" 0.1", "0.2 ", "0.1"), ("0", "0", "0.1"), ("0.5", "0.5", "0.1")),
        (3, " 1", None, None, "0", None, None, None, None, None),
        (4, "1", ("800", "900", "0"), None, "0", None, None, None, None, None),
        (5, "1", ("800.5", "900", "50"), None, "0", None, None, None, None, None),
        (6, "1", ("700", "1000", "-100"), None, "0", ("3", "1", "-1"), None, None, None, None),
        (7, "2", None, None, "0", None, None, None, None, None),
        (8, "1", ("800", "800", "1"), ("8", "8", "1"), "0", None, ("x", "y", "z"), None, None, None),
    ])
    rej = {x.request_id: x.failing_field for x in rejected_requests(r).collect()}
    assert rej == {3: "featurizer", 4: "num_features", 5: "num_features", 7: "featurizer"}
    ex = expand_requests(r).collect()
    by = {}
    for x in ex:
        by.setdefault(x.request_id, []).append(x)
    assert len(by[1]) == 1617 and by[1][0].featurizer == "counts"
    one = sorted(by[1], key=lambda x: x.setting_no)
    assert (one[0].num_features, one[0].min_doc_freq, one[0].smoothing) == (700, 5, 1.0)
    assert (one[20].smoothing, one[21].min_doc_freq) == (5.0, 6)
    two = sorted(by[2], key=lambda x: x.setting_no)
    assert [(x.num_features, x.reg_param) for x in two] == [(800, 0.1), (800, 0.2), (900, 0.1), (900, 0.2)]
    assert all(x.featurizer == "tfidf" and x.smoothing is None and x.threshold == 0.5 for x in two)
    assert 6 not in by and len(by[8]) == 21


def test_ranges_are_exact_and_stay_within_32_bits(spark):
    # Made-up prompt answers: a step of seven decimals, a tiny step, an oversized integer, a trailing line break.
    r = _req(spark, [
        (1, "1", ("8", "8", "1"), ("8", "8", "1"), "1", None, ("9", "9", "1"), ("0.0000001", "0.0000025", "0.0000012"),
         ("0", "0", "1"), ("0", "0.0000000000002", "0.0000000000001")),
        (2, "1", ("3000000000", "3000000000", "1"), None, "0", None, None, None, None, None),
        (3, "1\n", None, None, "0", None, None, None, None, None),
        (4, "1", ("1\n", "2", "1"), None, "0", None, None, None, None, None),
    ])
    assert {x.request_id: x.failing_field for x in rejected_requests(r).collect()} == {
        2: "num_features", 3: "featurizer", 4: "num_features"}
    found = expand_requests(r).collect()
    assert sorted({x.reg_param for x in found}) == [1e-07, 1.3e-06, 2.5e-06]
    assert sorted({x.threshold for x in found}) == [0.0, 1e-13, 2e-13]


def test_each_family_pair_runs_even_without_a_vocabulary(spark, data_root, tmp_path):
    one = ("10", "10", "1")
    never, often = ("1000000", "1000000", "1"), ("2", "2", "1")
    # Made-up requests: one of each pair, and one whose cut-off no term reaches.
    rows = [(i, f, one, never if i == 5 else often, c, ("1", "1", "1"), ("5", "5", "1"), ("0.1", "0.1", "1"), ("0", "0", "1"), ("0.5", "0.5", "1"))
            for i, (f, c) in enumerate([("0", "0"), ("0", "1"), ("1", "0"), ("1", "1"), ("1", "1")], 1)]
    for name in ("sms_lines", "stop_words"):
        os.symlink(os.path.join(data_root, "sf0.001", f"{name}.parquet"), tmp_path / f"{name}.parquet")
    _req(spark, rows).write.parquet(str(tmp_path / "search_requests.parquet"))
    trials = {t.request_id: t for t in run_search_requests(spark, str(tmp_path)).collect()}
    assert sorted(trials) == [1, 2, 3, 4, 5] and all(t.n_correct <= t.n_test for t in trials.values())
