WITH sides AS (
    SELECT user_id, action_type, event_timestamp, device, location, 'staging' AS side
    FROM stg_logs WHERE is_processed
    UNION ALL
    SELECT user_id, action_type, event_timestamp, device, location, 'fact'
    FROM fact_user_actions LEFT JOIN dim_users USING (user_key) LEFT JOIN dim_actions USING (action_key)
), counted AS (
    SELECT * EXCLUDE (side),
        count(*) FILTER (side = 'staging') AS staged_rows, count(*) FILTER (side = 'fact') AS fact_rows
    FROM sides GROUP BY ALL
)
SELECT *, CASE WHEN staged_rows > fact_rows THEN 'missing_in_fact' ELSE 'extra_in_fact' END AS finding
FROM counted
WHERE staged_rows <> fact_rows
