"""Hashed TF-IDF jobs against DuckDB with the term hash registered as a function."""

import duckdb
import duckdb.sqltypes
import numpy as np
import pytest

from compare import data_dir, normalized
from murmur import term_hash
from spamsift.plans import feature_jobs as fj
from spamsift.plans import search_jobs as sj
from spamsift.plans.model_sql import LABELLED_CTE

BUCKETED = "WITH " + LABELLED_CTE.replace("{seed}", "11") + """,
occ AS (SELECT file_name, line_no, label, is_test, term, CAST(mm3(term) AS BIGINT) AS h FROM tok),
widths AS (SELECT w FROM range(700, 1001, 50) r(w)),
bdf AS (
    SELECT w, ((h % w) + w) % w AS idx, count(DISTINCT (file_name, line_no)) AS df
    FROM occ, widths GROUP BY ALL
),
n AS (SELECT count(*) AS n_rows FROM lab)
"""


def _con(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("sms_lines", "stop_words"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.create_function("mm3", term_hash, [duckdb.sqltypes.VARCHAR], duckdb.sqltypes.BIGINT,
                        side_effects=False)
    return con


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hashing_tf(spark, scale):
    folder = data_dir(scale)
    want = _con(folder).execute("WITH " + LABELLED_CTE.replace("{seed}", "11") + """
        SELECT file_name, line_no, CAST(((mm3(term) % 1000) + 1000) % 1000 AS INTEGER) AS idx,
               CAST(count(*) AS DOUBLE) AS value FROM tok GROUP BY ALL""").fetchall()
    got = [tuple(r) for r in fj.hashing_tf(spark, folder).collect()]
    assert normalized(got) == normalized(want)


def test_idf_weights_and_tfidf(spark, folder):
    con = _con(folder)
    idf = dict(con.execute(BUCKETED + """
        SELECT idx, CASE WHEN df >= 10 THEN ln((n_rows + 1.0) / (df + 1.0)) ELSE 0 END FROM bdf, n
        WHERE w = 850""").fetchall())
    got = {r.idx: (r.df, r.idf) for r in fj.idf_weights(spark, folder).collect()}
    assert len(got) == 850
    for i, (df, v) in got.items():
        assert v == pytest.approx(idf.get(i, 0.0), abs=1e-12)
        assert (df >= 10) == (v > 0) or df == 0
    counts = con.execute("WITH " + LABELLED_CTE.replace("{seed}", "11") + """
        SELECT file_name, line_no, CAST(((mm3(term) % 850) + 850) % 850 AS INTEGER) AS idx, count(*) AS c
        FROM tok GROUP BY ALL""").fetchall()
    want = [(f, l_no, i, c * idf.get(i, 0.0)) for f, l_no, i, c in counts if idf.get(i, 0.0) != 0]
    got_rows = [tuple(r) for r in fj.tfidf_features(spark, folder).collect()]
    assert normalized(got_rows) == normalized(want)


def test_idf_by_width(spark, folder):
    want = _con(folder).execute(BUCKETED + "SELECT CAST(w AS INTEGER), CAST(idx AS INTEGER), df FROM bdf").fetchall()
    got = [tuple(r) for r in fj.idf_by_width(spark, folder).collect()]
    assert len(got) == 5950
    assert normalized([r for r in got if r[2] > 0]) == normalized(want)


def test_hash_bucket_collisions(spark, folder):
    want = _con(folder).execute("WITH " + LABELLED_CTE.replace("{seed}", "11") + """,
        t AS (SELECT DISTINCT term FROM tok)
        SELECT CAST(((mm3(term) % 1000) + 1000) % 1000 AS INTEGER) AS idx, count(*) AS n_terms,
               list_sort(list(term)) AS terms FROM t GROUP BY 1 HAVING count(*) >= 2""").fetchall()
    got = [tuple(r) for r in fj.hash_bucket_collisions(spark, folder).collect()]
    assert normalized(got) == normalized(want)


def test_tfidf_sweep_matches_formulas(spark, folder):
    """Each TF-IDF x Naive Bayes trial recomputed from bucket statistics in numpy."""
    con = _con(folder)
    rows = con.execute("WITH " + LABELLED_CTE.replace("{seed}", "11") + """
        SELECT file_name, line_no, label, is_test, list(CAST(mm3(term) AS BIGINT)) FILTER (WHERE term IS NOT NULL)
        FROM lab LEFT JOIN (SELECT file_name, line_no, unnest(filtered) AS term FROM lab) USING (file_name, line_no)
        GROUP BY ALL""").fetchall()
    trials = {(r.num_features, r.min_doc_freq): r.n_correct for r in sj.sweep_hashing_tf(spark, folder).collect()}
    n_rows = len(rows)
    for w, d in [(700, 5), (850, 10), (1000, 15)]:
        buckets = [np.mod(np.asarray(h or [], dtype=np.int64), w) for *_x, h in rows]
        df = np.zeros(w)
        c = np.zeros((2, w))
        for (_f, _l, lab, test, _h), b in zip(rows, buckets):
            df[np.unique(b)] += 1
            if not test:
                np.add.at(c[lab], b, 1)
        idf = np.where(df >= d, np.log((n_rows + 1) / (df + 1)), 0.0)
        n0 = sum(1 for r in rows if not r[3] and r[2] == 0)
        n1 = sum(1 for r in rows if not r[3] and r[2] == 1)
        s = c * idf
        theta = np.log((s + 1.0) / (s.sum(axis=1, keepdims=True) + w * 1.0))
        prior = np.log((np.array([n0, n1]) + 1.0) / (n0 + n1 + 2.0))
        correct = 0
        for (_f, _l, lab, test, _h), b in zip(rows, buckets):
            if test:
                x = np.bincount(b, minlength=w) * idf
                sc = prior + theta @ x
                correct += int((1 if sc[1] > sc[0] else 0) == lab)
        assert trials[(w, d)] == correct
