"""Reference SQL (DuckDB dialect) for the jobs on inbound traffic and the learning curve, used to test them."""

from spamsift.plans.model_sql import INBOUND_SCORES_CTE, labelled_sql

#: choose_messages_to_label: the 1,000 unlabelled texts with the smallest distance between both scores.
TEXTS_TO_LABEL_SQL = labelled_sql() + INBOUND_SCORES_CTE + r""",
texts AS (
    SELECT lower(regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS text, min(msg_id) AS msg_id, count(*) AS n_messages
    FROM msgs WHERE body IS NOT NULL GROUP BY 1
),
candidates AS (
    SELECT msg_id, text, n_messages, round(abs(sc1 - sc0), 6) AS margin
    FROM texts JOIN msg_scores USING (msg_id)
    WHERE text <> '' AND text NOT IN (SELECT text FROM coded WHERE label IN (0, 1))
)
SELECT CAST(row_number() OVER (ORDER BY margin, n_messages DESC, text) AS INTEGER) AS rank, msg_id, text, n_messages, margin
FROM candidates QUALIFY rank <= 1000
"""

#: track_spam_campaigns: inbound copies of each template that more labelled rows have as spam than as ham.
SPAM_CAMPAIGNS_SQL = labelled_sql() + INBOUND_SCORES_CTE + r""",
known AS (
    SELECT array_to_string(list_filter(filtered, lambda t: t <> '' AND NOT regexp_matches(t, '[0-9]')), ' ') AS template,
           count(*) FILTER (WHERE label = 1) AS n_labelled
    FROM lab GROUP BY 1 HAVING n_labelled > count(*) FILTER (WHERE label = 0)
),
message_terms AS (
    SELECT msg_id, sender, received_at, list_filter(
        string_split(regexp_replace(lower(regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                                    '[^A-Za-z0-9 ]', '', 'g'), ' '),
        lambda t: NOT list_contains(sw, t) AND t <> '' AND NOT regexp_matches(t, '[0-9]')) AS terms
    FROM msgs, stop_list WHERE body IS NOT NULL
)
SELECT template, n_labelled, count(*) AS n_messages, count(DISTINCT m.sender) AS n_senders, count(*) FILTER (WHERE sc1 <= sc0) AS n_missed,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM known JOIN message_terms m ON template = array_to_string(terms, ' ') JOIN msg_scores USING (msg_id)
WHERE template <> '' GROUP BY template, n_labelled
"""

#: learning_curve: holdout results of models fitted on one to ten tenths of the training rows.
LEARNING_CURVE_SQL = labelled_sql() + """,
numbered AS (
    SELECT file_name, line_no, label, filtered,
           ('0x' || substr(md5('11:' || file_name || ':' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT % 10000 AS number
    FROM lab
),
curve AS (SELECT CAST(k AS INTEGER) AS k FROM range(1, 11) r(k)),
terms AS (SELECT file_name, line_no, label, number, unnest(filtered) AS term FROM numbered),
counts AS (
    SELECT k, term, count(*) AS tf, count(DISTINCT (file_name, line_no)) AS df,
           count(*) FILTER (WHERE label = 0) AS s0, count(*) FILTER (WHERE label = 1) AS s1
    FROM terms JOIN curve ON number < 900 * k GROUP BY k, term
),
chosen AS (
    SELECT * FROM counts WHERE df >= 8 QUALIFY row_number() OVER (PARTITION BY k ORDER BY tf DESC, term) <= 800
),
weights AS (
    SELECT k, term, ln((s0 + 4.2) / (sum(s0) OVER w + count(*) OVER w * 4.2)) AS th0,
           ln((s1 + 4.2) / (sum(s1) OVER w + count(*) OVER w * 4.2)) AS th1
    FROM chosen WINDOW w AS (PARTITION BY k)
),
sizes AS (
    SELECT k, count(number) AS n_train, count(*) FILTER (WHERE label = 0) AS m0, count(*) FILTER (WHERE label = 1) AS m1
    FROM curve LEFT JOIN numbered ON number < 900 * k GROUP BY k
),
sums AS (
    SELECT file_name, line_no, k, sum(th0) AS a0, sum(th1) AS a1
    FROM terms JOIN weights USING (term) WHERE number >= 9000 GROUP BY ALL
),
judged AS (
    SELECT s.k, n.label, CAST(ln(m1 + 4.2) + coalesce(a1, 0) > ln(m0 + 4.2) + coalesce(a0, 0) AS INTEGER) AS prediction
    FROM numbered n CROSS JOIN sizes s
    LEFT JOIN sums u ON u.file_name = n.file_name AND u.line_no = n.line_no AND u.k = s.k
    WHERE n.number >= 9000
)
SELECT k AS tenths, n_train, count(label) AS n_test, count(*) FILTER (WHERE prediction = label) AS n_correct,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS n_missed_spam,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS n_false_spam,
       CASE WHEN count(label) > 0 THEN count(*) FILTER (WHERE prediction = label) / count(label) * 100 END AS accuracy
FROM sizes LEFT JOIN judged USING (k) GROUP BY k, n_train
"""
