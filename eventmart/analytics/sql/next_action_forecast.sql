WITH steps AS (
    SELECT fact_key, action_key, event_timestamp < TIMESTAMP '2024-03-11' AS in_training,
        CASE WHEN event_timestamp <= lag(event_timestamp) OVER in_order + INTERVAL 30 MINUTE
            THEN lag(action_key) OVER in_order
        END AS previous_action_key
    FROM fact_user_actions
    WINDOW in_order AS (PARTITION BY user_key ORDER BY event_timestamp, fact_key)
), successors AS (
    SELECT previous_action_key, action_key AS successor
    FROM steps
    WHERE in_training
    GROUP BY previous_action_key, action_key
    QUALIFY row_number() OVER (PARTITION BY previous_action_key ORDER BY count(*) DESC, action_key) = 1
)
SELECT fact_key, previous_action_key, action_key AS actual_action_key,
    coalesce(successor, (
        SELECT action_key FROM steps WHERE in_training GROUP BY action_key ORDER BY count(*) DESC, action_key LIMIT 1
    )) AS predicted_action_key
FROM steps LEFT JOIN successors USING (previous_action_key)
WHERE NOT in_training AND previous_action_key IS NOT NULL
