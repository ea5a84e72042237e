"""Profiles with error allowances, checked against exact answers."""

import math

import pytest

from compare import assert_same_rows, data_dir, duckdb_rows
from spamsift.operators import sketches as sk
from spamsift.plans import profile_jobs as pj
from spamsift.plans import profile_sql as ps
from spamsift.plans.corpus_sql import CURRENT_LINES_CTE
from spamsift.plans.model_sql import labelled_sql


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_top_terms_within_a_thousandth_of_all_occurrences(spark, scale):
    folder = data_dir(scale)
    _c, rows = duckdb_rows(folder, labelled_sql() + " SELECT term, tf FROM stats")
    exact, got = dict(rows), {r.term: r.approx_tf for r in pj.approx_vocabulary_topk(spark, folder).collect()}
    slack = sum(exact.values()) / 1000
    last = sorted(exact.values(), reverse=True)[:1000][-1]
    assert len(got) == min(1000, len(exact))
    assert {t for t, n in exact.items() if n > last + slack} <= set(got)
    assert all(exact[t] >= last - slack and abs(n - exact[t]) <= slack for t, n in got.items())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_heavy_senders(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(pj.approx_sender_heavy_hitters(spark, folder), folder, ps.HEAVY_SENDERS_SQL)


def test_heavy_hitters_with_nulls_and_more_values_than_counters(spark, monkeypatch):
    monkeypatch.setattr(sk, "TRACKED", 2048)
    df = spark.range(100_000).selectExpr("CASE WHEN id % 10 = 0 THEN 'bulk' WHEN id % 10 > 1 THEN string(id) END AS sender")
    (row,) = sk.heavy_hitters(df, "sender", 0.01).collect()
    assert row.sender == "bulk" and abs(row.approx_lines - 10_000) <= 200
    assert sk.heavy_hitters(df.where("false"), "sender").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_terms_within_five_percent(spark, scale):
    folder = data_dir(scale)
    _c, exact = duckdb_rows(folder, labelled_sql() + " SELECT label, count(DISTINCT term) FROM tok GROUP BY label")
    got = {r.label: r.approx_distinct for r in pj.approx_distinct_terms_by_label(spark, folder).collect()}
    assert set(got) == {lab for lab, _n in exact}
    for lab, n in exact:
        assert abs(got[lab] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_token_count_quantiles_rank_error(spark, scale):
    folder = data_dir(scale)
    _c, lengths = duckdb_rows(folder, "WITH " + CURRENT_LINES_CTE + " SELECT label, len(filtered) FROM corpus")
    by = {}
    for lab, x in lengths:
        by.setdefault(lab, []).append(x)
    got = pj.approx_token_count_quantiles(spark, folder).collect()
    assert len(got) == 3 * len(by)
    for r in got:
        xs = by[r.label]
        n = len(xs)
        assert r.value in xs
        assert sum(1 for x in xs if x < r.value) <= r.q * n + 0.01 * n
        assert sum(1 for x in xs if x <= r.value) >= r.q * n - 0.01 * n
        assert not math.isnan(r.q)
