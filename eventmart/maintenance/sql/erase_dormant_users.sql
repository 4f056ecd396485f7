WITH held AS (
    SELECT user_id, 'member' AS kind, false AS keeps FROM dim_users
    UNION ALL
    SELECT user_id, 'fact', event_timestamp >= '2024-02-08' FROM fact_user_actions JOIN dim_users USING (user_key)
    UNION ALL
    SELECT user_id, 'staged', event_timestamp >= '2024-02-08' OR is_processed IS FALSE FROM stg_logs
    UNION ALL
    SELECT user_id, 'reject', false FROM {{judged_rejects}}
)
SELECT user_id,
    count(*) FILTER (kind = 'member') AS members_erased,
    count(*) FILTER (kind = 'fact') AS facts_erased,
    count(*) FILTER (kind = 'staged') AS staged_erased,
    count(*) FILTER (kind = 'reject') AS rejects_erased
FROM held
GROUP BY user_id
HAVING members_erased + staged_erased > 0 AND NOT bool_or(keeps)
