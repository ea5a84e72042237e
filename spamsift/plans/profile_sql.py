"""Reference SQL (DuckDB dialect) for the profile jobs whose answers are exact, used to test them."""

#: approx_sender_heavy_hitters: senders with at least 1% of current lines.
HEAVY_SENDERS_SQL = """
WITH latest AS (
    SELECT file_name, line_no, sender FROM sms_lines
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at DESC, value DESC) = 1
)
SELECT sender, count(*) AS approx_lines FROM latest WHERE sender IS NOT NULL GROUP BY sender
HAVING count(*) >= 0.01 * (SELECT count(*) FROM latest)
"""
