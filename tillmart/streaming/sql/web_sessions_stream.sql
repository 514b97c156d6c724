-- uses: typed_web_events
WITH distinct_events AS (
    SELECT DISTINCT event_id, anonymous_id, event_ts FROM typed_web_events
    WHERE event_id IS NOT NULL AND anonymous_id IS NOT NULL AND event_ts IS NOT NULL
), gaps AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY anonymous_id ORDER BY event_ts) + INTERVAL 30 MINUTE AS opens
    FROM distinct_events
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY anonymous_id ORDER BY event_ts) AS session_no FROM gaps
)
SELECT anonymous_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events
FROM numbered GROUP BY anonymous_id, session_no
