"""Reference SQL (DuckDB dialect) for the streaming jobs' final tables, used to test them.

A stream consumed to the end must equal these batch answers over the same rows.
"""

from spamsift.plans.model_sql import INBOUND_SCORES_CTE, labelled_sql

#: stream_inbound_dedup: one row per distinct message (copies are identical rows).
DISTINCT_INBOUND_SQL = """
SELECT DISTINCT msg_id, sender, received_at, ingested_at, channel, body FROM inbound_messages
"""

#: stream_hourly_spam_counts: per receive hour, on-time messages, predicted spam among them, late messages.
HOURLY_SPAM_COUNTS_SQL = labelled_sql() + INBOUND_SCORES_CTE + """
SELECT date_trunc('hour', m.received_at) AS window_start,
       count(*) FILTER (WHERE m.ingested_at - m.received_at <= INTERVAL 24 HOURS) AS n_messages,
       count(*) FILTER (WHERE m.ingested_at - m.received_at <= INTERVAL 24 HOURS AND s.sc1 > s.sc0) AS n_spam,
       count(*) FILTER (WHERE m.ingested_at - m.received_at > INTERVAL 24 HOURS) AS n_dropped_late
FROM msgs m JOIN msg_scores s USING (msg_id)
GROUP BY 1
"""

#: landing_hourly_counts: per landing hour, deliveries, rows, rows without a tab and rows with an unknown label.
LANDING_HOURLY_COUNTS_SQL = r"""
SELECT date_trunc('hour', landed_at) AS window_start,
       count(DISTINCT (file_name, landed_at)) AS n_deliveries, count(*) AS n_rows,
       count(*) FILTER (WHERE strpos(value, chr(9)) = 0) AS n_no_tab,
       count(*) FILTER (WHERE strpos(value, chr(9)) > 0 AND
           regexp_replace(substr(value, 1, strpos(value, chr(9)) - 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
           NOT IN ('ham', 'spam')) AS n_unknown_label
FROM sms_lines GROUP BY 1
"""
