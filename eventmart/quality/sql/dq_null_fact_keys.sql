WITH names (table_name) AS (VALUES ('fact_user_actions'), ('lake_facts')), facts AS (
    SELECT 'fact_user_actions' AS table_name, 1 AS present, * FROM fact_user_actions
    UNION ALL
    SELECT 'lake_facts', 1, * FROM lake_facts
)
SELECT table_name, count(present) AS total_rows,
    total_rows - count(event_timestamp) AS null_event_timestamps,
    total_rows - count(user_key) AS null_user_keys,
    total_rows - count(action_key) AS null_action_keys,
    count(present) FILTER (event_timestamp IS NULL OR user_key IS NULL OR action_key IS NULL) AS bad_rows,
    CASE WHEN bad_rows = 0 THEN 'PASSED' ELSE 'WARNING' END AS verdict
FROM names LEFT JOIN facts USING (table_name)
GROUP BY table_name
