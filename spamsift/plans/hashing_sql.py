"""Reference SQL (DuckDB dialect) for the hashed TF-IDF jobs, used to test them.

The term hash is MurmurHash3 x86_32 with seed 42 written out in SQL: terms
are ASCII letters and digits, so characters are bytes; 32-bit arithmetic is
done exactly in HUGEINT modulo 2^32, one mixing step per common table
expression.  Buckets are the non-negative remainder of the signed hash.
"""

from spamsift.plans.model_sql import labelled_sql

_M = "4294967296"
# MurmurHash3 x86_32 constants.
_C1, _C2, _N1, _F1, _F2 = "3432918353", "461845907", "3864292196", "2246822507", "3266489909"


def _mul(a: str, c: str) -> str:
    return f"((({a}) * {c}::HUGEINT) % {_M})"


def _rotl(x: str, r: int) -> str:
    return f"(((({x}) * {2 ** r}) % {_M}) + (({x}) // {2 ** (32 - r)}))"


def _xor(a: str, b: str) -> str:
    return f"xor(({a})::HUGEINT, ({b})::HUGEINT)"


def _mix_k(k: str) -> str:
    return _mul(_rotl(_mul(k, _C1), 15), _C2)


def _byte(i: str) -> str:
    return f"unicode(substr(term, ({i}) + 1, 1))::HUGEINT"


_BLOCK = " + ".join(f"{_byte(f'4 * i + {j}')} * {256 ** j}" for j in range(4))
_TAIL = " + ".join(
    f"CASE WHEN strlen(term) % 4 > {j} THEN {_byte(f'4 * (strlen(term) // 4) + {j}')} * {256 ** j} ELSE 0 END"
    for j in range(3))

#: term_hash(term, h): the signed hash of every distinct labelled term.
TERM_HASH_CTE = f""",
terms AS (SELECT DISTINCT term FROM tok),
mm0 AS (
    SELECT term, strlen(term) AS len,
           list_transform(range(0, strlen(term) // 4), lambda i: {_BLOCK}) AS blocks,
           ({_TAIL})::HUGEINT AS k_tail
    FROM terms
),
mm1 AS (
    SELECT term, len, k_tail,
           list_reduce(list_prepend(42::HUGEINT, list_transform(blocks, lambda k: {_mix_k('k')})),
                       lambda h, k: (({_rotl(_xor('h', 'k'), 13)}) * 5 + {_N1}) % {_M}) AS h
    FROM mm0
),
mm2 AS (SELECT term, {_xor(_xor('h', _mix_k('k_tail')), 'len')} AS h FROM mm1),
mm3 AS (SELECT term, {_mul(_xor('h', 'h // 65536'), _F1)} AS h FROM mm2),
mm4 AS (SELECT term, {_mul(_xor('h', 'h // 8192'), _F2)} AS h FROM mm3),
term_hash AS (
    SELECT term, CASE WHEN x >= 2147483648 THEN x - {_M} ELSE x END::BIGINT AS h
    FROM (SELECT term, {_xor('h', 'h // 65536')} AS x FROM mm4)
),
htok AS (SELECT t.file_name, t.line_no, t.label, t.is_test, h.h FROM tok t JOIN term_hash h USING (term)),
n_rows AS (SELECT count(*) AS n FROM lab)"""


def _bucket(w) -> str:
    return f"CAST(((h % {w}) + {w}) % {w} AS INTEGER)"


#: hashing_tf: hashed term counts at width 1000 of every labelled row.
HASHED_COUNTS_SQL = labelled_sql() + TERM_HASH_CTE + f"""
SELECT file_name, line_no, {_bucket(1000)} AS idx, CAST(count(*) AS DOUBLE) AS value FROM htok GROUP BY ALL
"""

_BUCKET_DF = f""",
widths AS (SELECT w FROM range(700, 1001, 50) r(w)),
bdf AS (
    SELECT w, CAST(((h % w) + w) % w AS INTEGER) AS idx, count(DISTINCT (file_name, line_no)) AS df
    FROM htok, widths GROUP BY ALL
),
all_buckets AS (
    SELECT w, CAST(b AS INTEGER) AS idx FROM widths, range(0, w) r(b)
),
bucket_df AS (
    SELECT a.w, a.idx, coalesce(d.df, 0) AS df FROM all_buckets a LEFT JOIN bdf d USING (w, idx)
)"""

#: idf_by_width: document frequency of every bucket of every default width.
BUCKET_DF_BY_WIDTH_SQL = labelled_sql() + TERM_HASH_CTE + _BUCKET_DF + """
SELECT CAST(w AS INTEGER) AS num_features, idx, df FROM bucket_df
"""

#: idf_weights: IDF of every bucket at width 850, zero below 10 rows.
IDF_850_10_SQL = labelled_sql() + TERM_HASH_CTE + _BUCKET_DF + """
SELECT idx, df, CASE WHEN df >= 10 THEN ln((n + 1.0) / (df + 1.0)) ELSE 0 END AS idf
FROM bucket_df, n_rows WHERE w = 850
"""

#: tfidf_features: non-zero TF-IDF values at width 850, cut-off 10.
TFIDF_850_10_SQL = labelled_sql() + TERM_HASH_CTE + _BUCKET_DF + f""",
idf AS (SELECT idx, ln((n + 1.0) / (df + 1.0)) AS idf FROM bucket_df, n_rows WHERE w = 850 AND df >= 10)
SELECT file_name, line_no, idx, count(*) * idf AS value
FROM (SELECT file_name, line_no, {_bucket(850)} AS idx FROM htok) JOIN idf USING (idx)
GROUP BY file_name, line_no, idx, idf
"""

#: hash_bucket_collisions: buckets at width 1000 holding two or more distinct terms.
BUCKET_COLLISIONS_SQL = labelled_sql() + TERM_HASH_CTE + f"""
SELECT {_bucket(1000)} AS idx, count(*) AS n_terms, list_sort(list(term)) AS terms
FROM term_hash GROUP BY 1 HAVING count(*) >= 2
"""


def tfidf_naive_bayes_grid_sql(lam_tenths: str = "range(10, 51, 2)", basis: str = "all") -> str:
    """All TF-IDF x multinomial Naive Bayes trials over the default widths and cut-offs.

    ``basis='train'`` takes document frequencies and the row count for IDF over training rows only.
    """
    bucket_df = _BUCKET_DF if basis == "all" else _BUCKET_DF.replace("FROM htok, widths GROUP BY ALL",
                                                                    "FROM htok, widths WHERE NOT is_test GROUP BY ALL")
    rows = "n_rows" if basis == "all" else "(SELECT count(*) AS n FROM lab WHERE NOT is_test)"
    return labelled_sql() + TERM_HASH_CTE + bucket_df + f""",
ds AS (SELECT d, row_number() OVER (ORDER BY d) - 1 AS id FROM range(5, 16) r(d)),
ws AS (SELECT w, row_number() OVER (ORDER BY w) - 1 AS iw FROM widths),
ls AS (SELECT CAST(t AS DOUBLE) / 10 AS lam, row_number() OVER (ORDER BY t) - 1 AS il FROM {lam_tenths} r(t)),
nl AS (SELECT count(*) AS k FROM ls),
idf AS (
    SELECT b.w, ds.d, b.idx, CASE WHEN b.df >= ds.d THEN ln((n + 1.0) / (b.df + 1.0)) ELSE 0 END AS idf
    FROM bucket_df b, ds, {rows}
),
train_counts AS (
    SELECT w, ((h % w) + w) % w AS idx, count(*) FILTER (WHERE label = 0) AS c0, count(*) FILTER (WHERE label = 1) AS c1
    FROM htok, widths WHERE NOT is_test GROUP BY ALL
),
weights AS (
    SELECT i.w, i.d, i.idx, i.idf, i.idf * coalesce(c.c0, 0) AS s0, i.idf * coalesce(c.c1, 0) AS s1
    FROM idf i LEFT JOIN train_counts c ON c.w = i.w AND c.idx = i.idx
),
totals AS (SELECT w, d, sum(s0) AS t0, sum(s1) AS t1 FROM weights GROUP BY ALL),
settings AS (
    SELECT ws.w, ds.d, ls.lam, (ws.iw * 11 + ds.id) * nl.k + ls.il + 1 AS trial_id, t.t0, t.t1
    FROM ws, ds, ls, nl, totals t WHERE t.w = ws.w AND t.d = ds.d
),
row_counts AS (
    SELECT file_name, line_no, w, ((h % w) + w) % w AS idx, count(*) AS c FROM htok, widths WHERE is_test GROUP BY ALL
),
sums AS (
    SELECT r.file_name, r.line_no, s.trial_id,
           sum(r.c * g.idf * (ln(g.s0 + s.lam) - ln(s.t0 + s.w * s.lam))) AS a0,
           sum(r.c * g.idf * (ln(g.s1 + s.lam) - ln(s.t1 + s.w * s.lam))) AS a1
    FROM row_counts r JOIN weights g ON g.w = r.w AND g.idx = r.idx JOIN settings s ON s.w = g.w AND s.d = g.d
    WHERE g.idf <> 0 GROUP BY ALL
),
scored AS (
    SELECT s.trial_id, l.label,
           ln((n0 + s.lam) / (n0 + n1 + 2 * s.lam)) + coalesce(u.a0, 0) AS sc0,
           ln((n1 + s.lam) / (n0 + n1 + 2 * s.lam)) + coalesce(u.a1, 0) AS sc1
    FROM lab l CROSS JOIN settings s CROSS JOIN class_counts
    LEFT JOIN sums u ON u.file_name = l.file_name AND u.line_no = l.line_no AND u.trial_id = s.trial_id
    WHERE l.is_test
),
correct AS (
    SELECT trial_id, count(*) FILTER (WHERE (CASE WHEN sc1 > sc0 THEN 1 ELSE 0 END) = label) AS n_correct
    FROM scored GROUP BY trial_id
),
n AS (SELECT count(*) AS n_test FROM lab WHERE is_test)
SELECT CAST(s.trial_id AS BIGINT) AS trial_id, 'tfidf' AS featurizer, CAST(s.w AS INTEGER) AS num_features,
       CAST(s.d AS INTEGER) AS min_doc_freq, 'naive_bayes' AS classifier, 'multinomial' AS model_type,
       s.lam AS smoothing, CAST(NULL AS INTEGER) AS max_iter, CAST(NULL AS DOUBLE) AS reg_param,
       CAST(NULL AS DOUBLE) AS elastic_net_param, CAST(NULL AS DOUBLE) AS threshold, n.n_test,
       coalesce(c.n_correct, 0) AS n_correct,
       CASE WHEN n.n_test > 0 THEN coalesce(c.n_correct, 0)::DOUBLE / n.n_test * 100 END AS accuracy
FROM settings s CROSS JOIN n LEFT JOIN correct c USING (trial_id)
"""


#: search_tfidf_naive_bayes: all 1,617 TF-IDF x Naive Bayes trials.
TFIDF_NAIVE_BAYES_TRIALS_SQL = tfidf_naive_bayes_grid_sql()
#: sweep_hashing_tf: the 77 TF-IDF settings at smoothing 1.0.
TFIDF_SWEEP_TRIALS_SQL = tfidf_naive_bayes_grid_sql("range(10, 11)")
#: search_tfidf_naive_bayes_train_fit: the TF-IDF search with IDF over training rows only.
TRAIN_FIT_TFIDF_TRIALS_SQL = tfidf_naive_bayes_grid_sql(basis="train")
