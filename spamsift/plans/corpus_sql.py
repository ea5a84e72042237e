"""Reference SQL (DuckDB dialect) for the corpus jobs, used to test them.

Each constant states what a job returns over the landing tables registered as
views under their table names (``sms_lines``, ``stop_words``,
``landed_files``).  The shared common table expressions spell out the text
rules once: latest delivery per file line, first-tab split, trimming of
U+0000..U+0020, case-sensitive label codes, lower-casing, cleaning and
stop-word removal.
"""

CURRENT_LINES_CTE = r"""
latest AS (
    SELECT file_name, line_no, landed_at, value, sender
    FROM sms_lines
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no
                               ORDER BY landed_at DESC, value DESC, sender DESC NULLS LAST) = 1
),
current_lines AS (
    SELECT file_name, line_no, landed_at, sender, value,
           regexp_replace(substr(value, 1, strpos(value, chr(9)) - 1),
                          '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS label_name,
           lower(regexp_replace(substr(value, strpos(value, chr(9)) + 1),
                                '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS text
    FROM latest
    WHERE strpos(value, chr(9)) > 0
),
coded AS (
    SELECT *, CASE label_name WHEN 'ham' THEN 0 WHEN 'spam' THEN 1 ELSE -1 END AS label,
           string_split(regexp_replace(text, '[^A-Za-z0-9 ]', '', 'g'), ' ') AS raw
    FROM current_lines
),
stop_list AS (
    SELECT coalesce(list(word), []) AS sw FROM stop_words
),
corpus AS (
    SELECT file_name, line_no, label, list_filter(raw, lambda t: NOT list_contains(sw, t)) AS filtered
    FROM coded, stop_list
)
"""

#: prepare_corpus: one row per current line with a tab.
CLEAN_CORPUS_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT file_name, line_no, label, filtered FROM corpus
"""

#: encode_label: trimmed label and class code.
LABEL_CODES_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT file_name, line_no, label_name, label FROM coded
"""

#: normalize_text: trimmed, lower-cased message.
NORMALIZED_TEXT_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT file_name, line_no, text FROM current_lines
"""

#: tokenize: message pieces at single spaces.
MESSAGE_PIECES_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT file_name, line_no, string_split(text, ' ') AS pieces FROM current_lines
"""

#: clean_tokens: one row per cleaned piece.
CLEANED_TOKENS_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, raw[pos] AS token
FROM coded, range(1, len(raw) + 1) AS r(pos)
"""

#: remove_stop_words: one row per kept token.
KEPT_TOKENS_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, filtered[pos] AS token
FROM corpus, range(1, len(filtered) + 1) AS r(pos)
"""

#: quarantine_malformed_lines: current lines without a tab or with an unknown label.
QUARANTINED_LINES_SQL = r"""
WITH latest AS (
    SELECT file_name, line_no, landed_at, value FROM sms_lines
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at DESC, value DESC) = 1
), tagged AS (
    SELECT *, CASE
        WHEN strpos(value, chr(9)) = 0 THEN 'no_tab'
        WHEN regexp_replace(substr(value, 1, strpos(value, chr(9)) - 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
             NOT IN ('ham', 'spam') THEN 'unknown_label' END AS reason
    FROM latest
)
SELECT file_name, line_no, landed_at, value, reason FROM tagged WHERE reason IS NOT NULL
"""

#: parse_labeled_lines: every landed row split at its first tab.
PARSED_LINES_SQL = r"""
SELECT file_name, line_no, landed_at,
       CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, 1, strpos(value, chr(9)) - 1) END AS label_part,
       CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, strpos(value, chr(9)) + 1) END AS text_part,
       strpos(value, chr(9)) > 0 AS is_valid
FROM sms_lines
"""

#: label_counts_by_day: lines per batch date and label code.
LABEL_COUNTS_BY_DAY_SQL = "WITH " + CURRENT_LINES_CTE + r"""
SELECT CAST(strptime(regexp_extract(file_name, '(\d{4}/\d{2}/\d{2})/', 1), '%Y/%m/%d') AS DATE) AS batch_date,
       label, count(*) AS n_lines
FROM coded GROUP BY ALL
"""

#: sender_label_counts: lines and label mix per sender.
SENDER_LABEL_COUNTS_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT sender, count(*) AS n_lines, count(*) FILTER (WHERE label = 0) AS n_ham,
       count(*) FILTER (WHERE label = 1) AS n_spam, count(*) FILTER (WHERE label = -1) AS n_unknown
FROM coded GROUP BY sender
"""

#: conflicting_labels: texts labelled both ham and spam.
CONFLICTING_LABELS_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT text, count(*) FILTER (WHERE label = 0) AS n_ham, count(*) FILTER (WHERE label = 1) AS n_spam
FROM coded WHERE label IN (0, 1) GROUP BY text
HAVING count(*) FILTER (WHERE label = 0) > 0 AND count(*) FILTER (WHERE label = 1) > 0
"""

#: token_profile_by_label: token volume per label code.
TOKEN_PROFILE_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT label, count(*) AS n_rows, sum(len(filtered)) AS n_tokens,
       sum(len(list_filter(filtered, lambda t: t = ''))) AS n_empty_tokens,
       count(*) FILTER (WHERE len(filtered) = 0) AS n_rows_without_tokens,
       max(len(filtered)) AS max_tokens
FROM corpus GROUP BY label
"""

#: validate_landed_files: every delivery checked against the manifest.
DELIVERY_REPORT_SQL = """
WITH present AS (
    SELECT file_name, landed_at, count(*) AS present_lines, count(DISTINCT line_no) AS distinct_lines
    FROM sms_lines GROUP BY ALL
), declared AS (
    SELECT file_name, landed_at, max(line_count) AS declared_lines FROM landed_files GROUP BY ALL
), j AS (
    SELECT coalesce(d.file_name, p.file_name) AS file_name, coalesce(d.landed_at, p.landed_at) AS landed_at,
           d.declared_lines, coalesce(p.present_lines, 0) AS present_lines,
           coalesce(p.distinct_lines, 0) AS distinct_lines
    FROM declared d FULL OUTER JOIN present p ON d.file_name = p.file_name AND d.landed_at = p.landed_at
)
SELECT file_name, landed_at, declared_lines, present_lines, distinct_lines,
       CASE WHEN declared_lines IS NULL THEN 'missing_manifest'
            WHEN distinct_lines < present_lines THEN 'duplicated'
            WHEN distinct_lines < declared_lines THEN 'short'
            WHEN distinct_lines > declared_lines THEN 'extra' ELSE 'ok' END AS status
FROM j
"""

#: scan_text_lines: the distinct lines of every delivery.
DELIVERY_LINES_SQL = """
SELECT DISTINCT file_name, landed_at, line_no, value FROM sms_lines
"""

#: sender_spam_rate_by_day: labelled lines, spam lines and spam share per sender and batch date.
SENDER_SPAM_RATE_BY_DAY_SQL = "WITH " + CURRENT_LINES_CTE + r"""
SELECT sender, CAST(strptime(regexp_extract(file_name, '(\d{4}/\d{2}/\d{2})/', 1), '%Y/%m/%d') AS DATE) AS batch_date,
       count(*) AS n_labelled, count(*) FILTER (WHERE label = 1) AS n_spam,
       (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) AS spam_share
FROM coded WHERE label IN (0, 1) GROUP BY ALL
"""
