WITH moments AS (
    SELECT user_id, event_timestamp AS valid_from, min(location) AS location
    FROM (
        SELECT user_id, event_timestamp, location FROM fact_user_actions JOIN dim_users USING (user_key)
        UNION ALL
        SELECT user_id, event_timestamp, location FROM {{measured_staging}} WHERE NOT is_processed AND fits
    )
    WHERE location IS NOT NULL
    GROUP BY user_id, event_timestamp
), starts AS (
    SELECT * FROM moments QUALIFY location IS DISTINCT FROM lag(location) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT user_id, row_number() OVER in_time AS version_no, location, valid_from,
    lead(valid_from) OVER in_time AS valid_to, lead(valid_from) OVER in_time IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY user_id ORDER BY valid_from)
