SELECT column_name, orphan_key, count(*) AS fact_rows,
    min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM (
    SELECT 'user_key' AS column_name, user_key AS orphan_key, event_timestamp
    FROM lake_facts ANTI JOIN lake_users USING (user_key)
    UNION ALL
    SELECT 'action_key', action_key, event_timestamp FROM lake_facts ANTI JOIN lake_actions USING (action_key)
)
WHERE orphan_key IS NOT NULL
GROUP BY ALL
