WITH cells (table_name, column_name, key_value, whole_row) AS (
    SELECT 'lake_users', 'user_key', user_key::VARCHAR, to_json(t) FROM lake_users AS t
    UNION ALL SELECT 'lake_users', 'user_id', user_id, to_json(t) FROM lake_users AS t
    UNION ALL SELECT 'lake_actions', 'action_key', action_key::VARCHAR, to_json(t) FROM lake_actions AS t
    UNION ALL SELECT 'lake_actions', 'action_type', action_type, to_json(t) FROM lake_actions AS t
    UNION ALL SELECT 'lake_facts', 'fact_key', fact_key::VARCHAR, to_json(t) FROM lake_facts AS t
)
SELECT table_name, column_name, key_value, count(*) AS occurrences, count(DISTINCT whole_row) AS distinct_rows
FROM cells
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
