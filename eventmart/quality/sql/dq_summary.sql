WITH repeats AS {{dq_duplicate_keys}}, orphans AS {{dq_orphan_facts}},
rules (table_name, column_name, rule_name, checked_rows, counted) AS (
    SELECT 'stg_logs', unnest(['user_id', 'event_timestamp', 'action_type', 'load_ts']), 'not_null', count(*),
        count(*) - unnest([count(user_id), count(event_timestamp), count(action_type), count(load_ts)])
    FROM stg_logs
    UNION ALL
    SELECT 'lake_users', unnest(['user_key', 'user_id']), 'not_null', count(*),
        count(*) - unnest([count(user_key), count(user_id)])
    FROM lake_users
    UNION ALL
    SELECT 'lake_actions', unnest(['action_key', 'action_type']), 'not_null', count(*),
        count(*) - unnest([count(action_key), count(action_type)])
    FROM lake_actions
    UNION ALL
    SELECT 'lake_facts', unnest(['fact_key', 'user_key', 'action_key', 'event_timestamp']), 'not_null', count(*),
        count(*) - unnest([count(fact_key), count(user_key), count(action_key), count(event_timestamp)])
    FROM lake_facts
    UNION ALL SELECT 'lake_users', unnest(['user_key', 'user_id']), 'unique', count(*), NULL FROM lake_users
    UNION ALL SELECT 'lake_actions', unnest(['action_key', 'action_type']), 'unique', count(*), NULL FROM lake_actions
    UNION ALL SELECT 'lake_facts', 'fact_key', 'unique', count(*), NULL FROM lake_facts
    UNION ALL SELECT 'lake_facts', unnest(['user_key', 'action_key']), 'foreign_key', count(*), NULL FROM lake_facts
    UNION ALL
    SELECT 'lake_users', 'user_id', 'max_length', count(*), count(*) FILTER (length(user_id) > 50) FROM lake_users
    UNION ALL
    SELECT 'lake_actions', 'action_type', 'max_length', count(*), count(*) FILTER (length(action_type) > 50)
    FROM lake_actions
    UNION ALL
    SELECT 'lake_facts', unnest(['device', 'location']), 'max_length', count(*),
        unnest([count(*) FILTER (length(device) > 100), count(*) FILTER (length(location) > 100)])
    FROM lake_facts
), checked AS (
    SELECT table_name, column_name, rule_name, checked_rows,
        coalesce(CASE rule_name
            WHEN 'unique' THEN (
                SELECT sum(occurrences) FROM repeats
                WHERE repeats.table_name = rules.table_name AND repeats.column_name = rules.column_name
            )
            WHEN 'foreign_key' THEN (SELECT sum(fact_rows) FROM orphans WHERE orphans.column_name = rules.column_name)
            ELSE counted
        END, 0)::BIGINT AS violations
    FROM rules
)
SELECT *, violations = 0 AS passed FROM checked
