"""Reference SQL (DuckDB dialect) for the feature, holdout and Naive Bayes jobs, used to test them.

Builds on the corpus expressions of ``corpus_sql``.  Labelled rows carry the
md5 holdout flag; vocabularies rank terms by total occurrences, then term;
Naive Bayes is written out from its formulas (smoothed priors, multinomial
likelihoods over the vocabulary, argmax with ties to class 0).
"""

from spamsift.plans.corpus_sql import CURRENT_LINES_CTE

LABELLED_CTE = CURRENT_LINES_CTE + """,
lab AS (
    SELECT file_name, line_no, label, filtered,
           (('0x' || substr(md5('{seed}:' || file_name || ':' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT
            % 10000) >= 9000 AS is_test
    FROM corpus WHERE label IN (0, 1)
),
tok AS (
    SELECT file_name, line_no, label, is_test, unnest(filtered) AS term FROM lab
),
doc_terms AS (
    SELECT DISTINCT file_name, line_no, label, is_test, term FROM tok
),
stats AS (
    SELECT t.term, t.tf, d.df, t.tf_ham, d.df_ham, t.tf_spam, d.df_spam, t.tf_train_ham, t.tf_train_spam,
           t.tf_train, d.df_train, d.df_train_ham, d.df_train_spam
    FROM (SELECT term, count(*) AS tf,
                 count(*) FILTER (WHERE label = 0) AS tf_ham, count(*) FILTER (WHERE label = 1) AS tf_spam,
                 count(*) FILTER (WHERE NOT is_test AND label = 0) AS tf_train_ham,
                 count(*) FILTER (WHERE NOT is_test AND label = 1) AS tf_train_spam,
                 count(*) FILTER (WHERE NOT is_test) AS tf_train
          FROM tok GROUP BY term) t
    JOIN (SELECT term, count(*) AS df,
                 count(*) FILTER (WHERE label = 0) AS df_ham, count(*) FILTER (WHERE label = 1) AS df_spam,
                 count(*) FILTER (WHERE NOT is_test) AS df_train,
                 count(*) FILTER (WHERE NOT is_test AND label = 0) AS df_train_ham,
                 count(*) FILTER (WHERE NOT is_test AND label = 1) AS df_train_spam
          FROM doc_terms GROUP BY term) d USING (term)
),
class_counts AS (
    SELECT count(*) FILTER (WHERE NOT is_test AND label = 0) AS n0,
           count(*) FILTER (WHERE NOT is_test AND label = 1) AS n1,
           count(*) FILTER (WHERE label = 0) AS all0, count(*) FILTER (WHERE label = 1) AS all1
    FROM lab
)"""


def labelled_sql(seed: int = 11) -> str:
    return "WITH " + LABELLED_CTE.replace("{seed}", str(seed))


#: term_statistics: per-term counts over labelled rows.
TERM_STATISTICS_SQL = labelled_sql() + """
SELECT term, tf, df, tf_ham, df_ham, tf_spam, df_spam FROM stats
"""

#: train_test_split: the holdout flag of every labelled row.
HOLDOUT_SPLIT_SQL = labelled_sql() + """
SELECT file_name, line_no, is_test FROM lab
"""

#: fit_vocabulary: the 800 most frequent terms among those in at least 8 rows.
COUNT_VOCABULARY_SQL = labelled_sql() + """
SELECT CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS idx, term, tf, df
FROM stats WHERE df >= 8 QUALIFY idx < 800
"""

#: vocabulary_by_min_doc_freq: the first 1000 ranked terms for every cut-off 5..15.
RANKED_VOCABULARIES_SQL = labelled_sql() + """
SELECT CAST(d AS INTEGER) AS min_doc_freq,
       CAST(row_number() OVER (PARTITION BY d ORDER BY tf DESC, term) - 1 AS INTEGER) AS idx, term
FROM stats, range(5, 16) AS r(d) WHERE df >= d QUALIFY idx < 1000
"""

DEFAULT_MODEL_CTE = """,
vocab AS (
    SELECT term, tf_ham, tf_spam, tf_train_ham, tf_train_spam,
           CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS idx
    FROM stats WHERE df >= 8 QUALIFY idx < 800
),
totals AS (
    SELECT sum(tf_train_ham) AS t0, sum(tf_train_spam) AS t1, count(*) AS d FROM vocab
),
theta AS (
    SELECT v.term, v.idx, ln((tf_train_ham + 4.2) / (t0 + d * 4.2)) AS th0,
           ln((tf_train_spam + 4.2) / (t1 + d * 4.2)) AS th1
    FROM vocab v, totals
),
scores AS (
    SELECT l.file_name, l.line_no, l.label,
           ln((n0 + 4.2) / (n0 + n1 + 8.4)) + coalesce(s.a0, 0) AS sc0,
           ln((n1 + 4.2) / (n0 + n1 + 8.4)) + coalesce(s.a1, 0) AS sc1
    FROM lab l CROSS JOIN class_counts
    LEFT JOIN (SELECT t.file_name, t.line_no, sum(th0) AS a0, sum(th1) AS a1
               FROM tok t JOIN theta USING (term) WHERE t.is_test GROUP BY ALL) s
      ON l.file_name = s.file_name AND l.line_no = s.line_no
    WHERE l.is_test
),
predictions AS (
    SELECT file_name, line_no, label, CASE WHEN sc1 > sc0 THEN 1 ELSE 0 END AS prediction,
           1.0 / (1.0 + exp(sc0 - sc1)) AS p_spam
    FROM scores
)"""

#: count_features: vocabulary counts (800, 8) of every labelled row.
COUNT_FEATURES_SQL = labelled_sql() + DEFAULT_MODEL_CTE + """
SELECT file_name, line_no, idx, CAST(count(*) AS DOUBLE) AS value
FROM tok JOIN vocab USING (term) GROUP BY ALL
"""

#: naive_bayes_fit: priors and likelihoods of counts (800, 8), smoothing 4.2, on training rows.
NAIVE_BAYES_WEIGHTS_SQL = labelled_sql() + DEFAULT_MODEL_CTE + """
SELECT 0 AS label, CAST(NULL AS INTEGER) AS idx, ln((n0 + 4.2) / (n0 + n1 + 8.4)) AS log_prob FROM class_counts
UNION ALL
SELECT 1, NULL, ln((n1 + 4.2) / (n0 + n1 + 8.4)) FROM class_counts
UNION ALL SELECT 0, idx, th0 FROM theta
UNION ALL SELECT 1, idx, th1 FROM theta
"""

#: naive_bayes_predict: prediction and spam probability of every test row.
NAIVE_BAYES_PREDICTIONS_SQL = labelled_sql() + DEFAULT_MODEL_CTE + """
SELECT file_name, line_no, label, prediction, p_spam FROM predictions
"""

#: accuracy: holdout accuracy (percent) of the default setting.
HOLDOUT_ACCURACY_SQL = labelled_sql() + DEFAULT_MODEL_CTE + """
SELECT count(*) AS n_test, count(*) FILTER (WHERE prediction = label) AS n_correct,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE prediction = label))::DOUBLE / count(*) * 100 END
       AS accuracy
FROM predictions
"""

#: holdout_confusion_counts: the four confusion cells.
CONFUSION_COUNTS_SQL = labelled_sql() + DEFAULT_MODEL_CTE + """
SELECT a.label, b.prediction, count(p.label) AS n
FROM (VALUES (0), (1)) a(label) CROSS JOIN (VALUES (0), (1)) b(prediction)
LEFT JOIN predictions p ON p.label = a.label AND p.prediction = b.prediction
GROUP BY ALL
"""

#: holdout_duplicate_leakage: test rows repeating a training row's token list.
DUPLICATE_LEAKAGE_SQL = labelled_sql() + """
, train AS (
    SELECT filtered, max(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS h, max(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS s
    FROM lab WHERE NOT is_test GROUP BY filtered
)
SELECT count(*) AS n_test, count(t.h) AS n_seen,
       count(*) FILTER (WHERE (l.label = 0 AND t.h = 1) OR (l.label = 1 AND t.s = 1)) AS n_seen_same_label,
       count(*) FILTER (WHERE (l.label = 0 AND t.s = 1) OR (l.label = 1 AND t.h = 1)) AS n_seen_other_label
FROM lab l LEFT JOIN train t ON l.filtered = t.filtered
WHERE l.is_test
"""


def count_naive_bayes_grid_sql(sizes: str = "range(700, 1001, 50)", min_dfs: str = "range(5, 16)",
                               lam_tenths: str = "range(10, 51, 2)", basis: str = "all") -> str:
    """All trials of vocabulary counts x multinomial Naive Bayes, in the trial schema.

    Axes are DuckDB ``range`` expressions (smoothing in tenths); trial ids
    follow the loop order sizes, cut-offs, smoothing.  ``basis='train'`` ranks
    vocabularies with counts over training rows only.
    """
    tf, df = ("tf", "df") if basis == "all" else ("tf_train", "df_train")
    return labelled_sql() + f"""
, ms AS (SELECT m, row_number() OVER (ORDER BY m) - 1 AS im FROM {sizes} r(m)),
ds AS (SELECT d, row_number() OVER (ORDER BY d) - 1 AS id FROM {min_dfs} r(d)),
ls AS (SELECT CAST(t AS DOUBLE) / 10 AS lam, row_number() OVER (ORDER BY t) - 1 AS il FROM {lam_tenths} r(t)),
nd AS (SELECT count(*) AS k FROM ds), nl AS (SELECT count(*) AS k FROM ls),
ranked AS (
    SELECT d, term, tf_train_ham AS s0, tf_train_spam AS s1,
           row_number() OVER (PARTITION BY d ORDER BY {tf} DESC, term) - 1 AS idx
    FROM stats, ds WHERE {df} >= d
),
voc AS (SELECT m, r.* FROM ranked r, ms WHERE r.idx < m),
tot AS (SELECT m, d, sum(s0) AS t0, sum(s1) AS t1, count(*) AS dd FROM voc GROUP BY ALL),
settings AS (
    SELECT ms.m, ds.d, ls.lam, (ms.im * nd.k + ds.id) * nl.k + ls.il + 1 AS trial_id,
           coalesce(t0, 0) AS t0, coalesce(t1, 0) AS t1, coalesce(dd, 0) AS dd
    FROM ms, ds, ls, nd, nl LEFT JOIN tot ON tot.m = ms.m AND tot.d = ds.d
),
sums AS (
    SELECT t.file_name, t.line_no, v.m, v.d, ls.lam, sum(ln(v.s0 + ls.lam)) AS a0, sum(ln(v.s1 + ls.lam)) AS a1,
           count(*) AS x
    FROM tok t JOIN voc v USING (term), ls WHERE t.is_test GROUP BY ALL
),
scored AS (
    SELECT s.trial_id, l.label,
           ln((n0 + s.lam) / (n0 + n1 + 2 * s.lam)) + coalesce(a0 - x * ln(s.t0 + s.dd * s.lam), 0) AS sc0,
           ln((n1 + s.lam) / (n0 + n1 + 2 * s.lam)) + coalesce(a1 - x * ln(s.t1 + s.dd * s.lam), 0) AS sc1
    FROM lab l CROSS JOIN settings s CROSS JOIN class_counts
    LEFT JOIN sums u ON u.file_name = l.file_name AND u.line_no = l.line_no AND u.m = s.m AND u.d = s.d
                    AND u.lam = s.lam
    WHERE l.is_test
),
correct AS (
    SELECT trial_id, count(*) FILTER (WHERE (CASE WHEN sc1 > sc0 THEN 1 ELSE 0 END) = label) AS n_correct
    FROM scored GROUP BY trial_id
),
n AS (SELECT count(*) AS n_test FROM lab WHERE is_test)
SELECT CAST(s.trial_id AS BIGINT) AS trial_id, 'counts' AS featurizer, CAST(s.m AS INTEGER) AS num_features,
       CAST(s.d AS INTEGER) AS min_doc_freq, 'naive_bayes' AS classifier, 'multinomial' AS model_type,
       s.lam AS smoothing, CAST(NULL AS INTEGER) AS max_iter, CAST(NULL AS DOUBLE) AS reg_param,
       CAST(NULL AS DOUBLE) AS elastic_net_param, CAST(NULL AS DOUBLE) AS threshold, n.n_test,
       coalesce(c.n_correct, 0) AS n_correct,
       CASE WHEN n.n_test > 0 THEN coalesce(c.n_correct, 0)::DOUBLE / n.n_test * 100 END AS accuracy
FROM settings s CROSS JOIN n LEFT JOIN correct c USING (trial_id)
"""


#: search_counts_naive_bayes: all 1,617 trials.
COUNT_NAIVE_BAYES_TRIALS_SQL = count_naive_bayes_grid_sql()
#: sweep_count_vectorizer: 77 count settings at smoothing 1.0.
COUNT_SWEEP_TRIALS_SQL = count_naive_bayes_grid_sql(lam_tenths="range(10, 11)")
#: sweep_naive_bayes: 21 smoothing values on counts (800, 8).
SMOOTHING_SWEEP_TRIALS_SQL = count_naive_bayes_grid_sql(sizes="range(800, 801)", min_dfs="range(8, 9)")

#: best_trial: the winner of the 1,617 trials.
BEST_COUNT_TRIAL_SQL = ("SELECT * FROM (" + COUNT_NAIVE_BAYES_TRIALS_SQL +
                        ") ORDER BY accuracy DESC NULLS LAST, trial_id LIMIT 1")

#: best_trial_per_featurizer: best smoothing per count setting.
BEST_PER_COUNT_SETTING_SQL = ("SELECT num_features, min_doc_freq, trial_id, smoothing, n_correct, accuracy FROM (" +
                              COUNT_NAIVE_BAYES_TRIALS_SQL + ") QUALIFY row_number() OVER (PARTITION BY num_features, "
                              "min_doc_freq ORDER BY accuracy DESC NULLS LAST, trial_id) = 1")

#: trial_leaderboard_top10: the ten best trials.
TOP10_COUNT_TRIALS_SQL = ("SELECT CAST(row_number() OVER (ORDER BY accuracy DESC NULLS LAST, trial_id) AS INTEGER) "
                          "AS rank, * FROM (" + COUNT_NAIVE_BAYES_TRIALS_SQL + ") QUALIFY rank <= 10")


def _seed_accuracy_sql(seed: int) -> str:
    return ("SELECT * FROM (" + labelled_sql(seed) + DEFAULT_MODEL_CTE + f"""
SELECT {seed} AS seed, count(*) AS n_test, count(*) FILTER (WHERE prediction = label) AS n_correct,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE prediction = label))::DOUBLE / count(*) * 100 END
       AS accuracy
FROM predictions)""")


#: holdout_seed_stability: accuracy of the default setting under seeds 11..20.
SEED_ACCURACY_SQL = "\nUNION ALL\n".join(_seed_accuracy_sql(s) for s in range(11, 21))

INBOUND_SCORES_CTE = DEFAULT_MODEL_CTE + r""",
msgs AS (
    SELECT DISTINCT msg_id, sender, received_at, ingested_at, channel, body FROM inbound_messages
),
msg_tok AS (
    SELECT msg_id, unnest(list_filter(
        string_split(regexp_replace(lower(regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                                    '[^A-Za-z0-9 ]', '', 'g'), ' '),
        lambda t: NOT list_contains(sw, t))) AS term
    FROM msgs, stop_list WHERE body IS NOT NULL
),
full_theta AS (
    SELECT v.term, ln((tf_ham + 4.2) / (t0 + d * 4.2)) AS th0, ln((tf_spam + 4.2) / (t1 + d * 4.2)) AS th1
    FROM vocab v, (SELECT sum(tf_ham) AS t0, sum(tf_spam) AS t1, count(*) AS d FROM vocab)
),
msg_scores AS (
    SELECT m.msg_id, m.sender,
           ln((all0 + 4.2) / (all0 + all1 + 8.4)) + coalesce(s.a0, 0) AS sc0,
           ln((all1 + 4.2) / (all0 + all1 + 8.4)) + coalesce(s.a1, 0) AS sc1
    FROM msgs m CROSS JOIN class_counts
    LEFT JOIN (SELECT msg_id, sum(th0) AS a0, sum(th1) AS a1 FROM msg_tok JOIN full_theta USING (term)
               GROUP BY msg_id) s USING (msg_id)
)"""

#: score_inbound_messages: every distinct inbound message scored by the model fitted on all labelled rows.
INBOUND_SCORES_SQL = labelled_sql() + INBOUND_SCORES_CTE + """
SELECT msg_id, CASE WHEN sc1 > sc0 THEN 1 ELSE 0 END AS prediction, 1.0 / (1.0 + exp(sc0 - sc1)) AS p_spam
FROM msg_scores
"""

#: inbound_spam_share_by_sender: distinct messages and predicted spam per sender.
INBOUND_SPAM_BY_SENDER_SQL = labelled_sql() + INBOUND_SCORES_CTE + """
SELECT sender, count(*) AS n_messages, count(*) FILTER (WHERE sc1 > sc0) AS n_spam FROM msg_scores GROUP BY sender
"""

#: inbound_spam_share_by_channel_day: distinct messages and predicted spam per channel and receive date.
INBOUND_SPAM_BY_CHANNEL_DAY_SQL = labelled_sql() + INBOUND_SCORES_CTE + """
SELECT channel, CAST(received_at AS DATE) AS receive_date, count(*) AS n_messages,
       count(*) FILTER (WHERE sc1 > sc0) AS n_spam, count(*) FILTER (WHERE sc1 > sc0) / count(*) AS spam_share
FROM msg_scores JOIN msgs USING (msg_id) GROUP BY ALL
"""

#: search_counts_naive_bayes_train_fit: the count search with vocabularies ranked on training rows.
TRAIN_FIT_COUNT_TRIALS_SQL = count_naive_bayes_grid_sql(basis="train")

#: sweep_naive_bayes_bernoulli: 21 smoothing values, Bernoulli Naive Bayes on counts (800, 8) presence.
BERNOULLI_SWEEP_TRIALS_SQL = labelled_sql() + """
, ls AS (SELECT CAST(t AS DOUBLE) / 10 AS lam, row_number() OVER (ORDER BY t) AS trial_id FROM range(10, 51, 2) r(t)),
vocab AS (
    SELECT term, df_train_ham AS b0, df_train_spam AS b1, row_number() OVER (ORDER BY tf DESC, term) - 1 AS idx
    FROM stats WHERE df >= 8 QUALIFY idx < 800
),
weights AS (
    SELECT ls.lam, v.term,
           ln((b0 + ls.lam) / (n0 + 2 * ls.lam)) AS p0, ln(1 - (b0 + ls.lam) / (n0 + 2 * ls.lam)) AS q0,
           ln((b1 + ls.lam) / (n1 + 2 * ls.lam)) AS p1, ln(1 - (b1 + ls.lam) / (n1 + 2 * ls.lam)) AS q1
    FROM vocab v, ls, class_counts
),
base AS (
    SELECT lam, sum(q0) AS c0, sum(q1) AS c1 FROM weights GROUP BY lam
),
present AS (
    SELECT DISTINCT file_name, line_no, term FROM tok WHERE is_test
),
sums AS (
    SELECT p.file_name, p.line_no, w.lam, sum(w.p0 - w.q0) AS a0, sum(w.p1 - w.q1) AS a1
    FROM present p JOIN weights w USING (term) GROUP BY ALL
),
scored AS (
    SELECT ls.trial_id, l.label,
           ln((n0 + ls.lam) / (n0 + n1 + 2 * ls.lam)) + coalesce(b.c0, 0) + coalesce(u.a0, 0) AS sc0,
           ln((n1 + ls.lam) / (n0 + n1 + 2 * ls.lam)) + coalesce(b.c1, 0) + coalesce(u.a1, 0) AS sc1
    FROM lab l CROSS JOIN ls CROSS JOIN class_counts LEFT JOIN base b ON b.lam = ls.lam
    LEFT JOIN sums u ON u.file_name = l.file_name AND u.line_no = l.line_no AND u.lam = ls.lam
    WHERE l.is_test
),
n AS (SELECT count(*) AS n_test FROM lab WHERE is_test),
correct AS (
    SELECT trial_id, count(*) FILTER (WHERE (CASE WHEN sc1 > sc0 THEN 1 ELSE 0 END) = label) AS n_correct
    FROM scored GROUP BY trial_id
)
SELECT CAST(ls.trial_id AS BIGINT) AS trial_id, 'counts' AS featurizer, 800 AS num_features, 8 AS min_doc_freq,
       'naive_bayes' AS classifier, 'bernoulli' AS model_type, ls.lam AS smoothing, CAST(NULL AS INTEGER) AS max_iter,
       CAST(NULL AS DOUBLE) AS reg_param, CAST(NULL AS DOUBLE) AS elastic_net_param, CAST(NULL AS DOUBLE) AS threshold,
       n.n_test, coalesce(c.n_correct, 0) AS n_correct,
       CASE WHEN n.n_test > 0 THEN coalesce(c.n_correct, 0)::DOUBLE / n.n_test * 100 END AS accuracy
FROM ls CROSS JOIN n LEFT JOIN correct c USING (trial_id)
"""

#: refit_best_and_export_weights: the winner's vocabulary and Naive Bayes weights fitted on all labelled rows.
WINNER_WEIGHTS_SQL = labelled_sql() + """
, best AS (SELECT num_features AS m, min_doc_freq AS d, smoothing AS lam FROM (""" + BEST_COUNT_TRIAL_SQL + """)),
vocab AS (
    SELECT term, tf_ham, tf_spam, CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS idx
    FROM stats, best WHERE df >= best.d QUALIFY idx < (SELECT m FROM best)
),
totals AS (SELECT sum(tf_ham) AS t0, sum(tf_spam) AS t1, count(*) AS dd FROM vocab)
SELECT 0 AS label, CAST(NULL AS INTEGER) AS idx, CAST(NULL AS VARCHAR) AS term,
       ln((all0 + lam) / (all0 + all1 + 2 * lam)) AS log_prob FROM class_counts, best
UNION ALL
SELECT 1, NULL, NULL, ln((all1 + lam) / (all0 + all1 + 2 * lam)) FROM class_counts, best
UNION ALL
SELECT 0, idx, term, ln((tf_ham + lam) / (t0 + dd * lam)) FROM vocab, totals, best
UNION ALL
SELECT 1, idx, term, ln((tf_spam + lam) / (t1 + dd * lam)) FROM vocab, totals, best
"""

#: trial_report: the search log of the count search, one line per trial and the closing best line.
SEARCH_LOG_SQL = """
WITH trials AS (""" + COUNT_NAIVE_BAYES_TRIALS_SQL + """),
best AS (SELECT * FROM trials ORDER BY accuracy DESC NULLS LAST, trial_id LIMIT 1)
SELECT trial_id, 'Calculation: CountVectorizerFeatureTransfomer(' || num_features || ',' || min_doc_freq ||
       ') naiveBayesSmoothing=' || CAST(smoothing AS VARCHAR) || ' accuracy=' ||
       coalesce(CAST(accuracy AS VARCHAR), 'NaN') AS line
FROM trials
UNION ALL
SELECT CAST(NULL AS BIGINT), 'Best: CountVectorizerFeatureTransfomer(' || num_features || ',' || min_doc_freq ||
       ')  naiveBayesSmoothing=' || CAST(smoothing AS VARCHAR) || '  accuracy=' ||
       coalesce(CAST(accuracy AS VARCHAR), 'NaN')
FROM best
UNION ALL
SELECT CAST(NULL AS BIGINT), 'No feature transformer and model has been identified. Acc is 0.0. Check it out.'
WHERE NOT EXISTS (SELECT 1 FROM trials)
"""
