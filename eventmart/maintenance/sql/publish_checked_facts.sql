SELECT *,
    CASE
        WHEN fact_key IS NULL OR user_key IS NULL OR action_key IS NULL OR event_timestamp IS NULL THEN 'null_value'
        WHEN length(device) > 100 OR length(location) > 100 THEN 'too_long'
        WHEN count(*) OVER (PARTITION BY fact_key) > 1 THEN 'duplicate_key'
        WHEN user_key IN (SELECT user_key FROM lake_users) AND action_key IN (SELECT action_key FROM lake_actions)
            THEN 'published'
        ELSE 'orphan'
    END AS verdict
FROM lake_facts
