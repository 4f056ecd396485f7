WITH marked AS (
    SELECT *, event_timestamp <= lag(event_timestamp) OVER in_order + INTERVAL 30 MINUTE AS continues
    FROM {{star_readback}}
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_timestamp, fact_key)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER in_order AS session_no
    FROM marked
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_timestamp, fact_key)
)
SELECT user_id, session_no, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
    count(*) AS events,
    first(action_type ORDER BY event_timestamp, fact_key) AS entry_action,
    last(action_type ORDER BY event_timestamp, fact_key) AS exit_action
FROM numbered
GROUP BY ALL
