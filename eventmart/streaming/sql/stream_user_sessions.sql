WITH marked AS (
    SELECT user_id, event_timestamp, record_id,
        event_timestamp <= lag(event_timestamp) OVER in_order + INTERVAL 30 MINUTE AS continues
    FROM {{judged_lines}}
    WHERE status = 'ok'
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_timestamp, record_id)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER in_order AS session_no
    FROM marked
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_timestamp, record_id)
)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS events
FROM numbered
GROUP BY user_id, session_no
