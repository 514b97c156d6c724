-- uses: stage_web_events
WITH gaps AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY anonymous_id ORDER BY event_ts, event_id) + INTERVAL 30 MINUTE AS opens
    FROM stage_web_events WHERE anonymous_id IS NOT NULL AND event_ts IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (opens) OVER (PARTITION BY anonymous_id ORDER BY event_ts, event_id) AS session_no FROM gaps
)
SELECT event_id, anonymous_id, event_ts, session_no, row_number() OVER visit AS event_no,
       min(event_ts) OVER visit AS session_start, first_value(channel IGNORE NULLS) OVER visit AS entry_channel
FROM numbered
WINDOW visit AS (
    PARTITION BY anonymous_id, session_no ORDER BY event_ts, event_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
