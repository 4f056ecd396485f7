WITH loaded AS (
    SELECT DISTINCT (user_id, action_type, event_timestamp, device, location) AS event
    FROM fact_user_actions JOIN dim_users USING (user_key) JOIN dim_actions USING (action_key)
), fates AS (
    SELECT load_ts,
        CASE
            WHEN is_processed IS NOT TRUE THEN 'unprocessed'
            WHEN max(load_ts::DATE) OVER () - load_ts::DATE <= 30 THEN 'recent'
            WHEN event IS NULL THEN 'unmatched'
            ELSE 'purged'
        END AS fate
    FROM stg_logs LEFT JOIN loaded ON event IS NOT DISTINCT FROM (user_id, action_type, event_timestamp, device, location)
)
SELECT load_ts,
    count(*) FILTER (fate = 'unprocessed') AS unprocessed_rows,
    count(*) FILTER (fate = 'recent') AS recent_rows,
    count(*) FILTER (fate = 'unmatched') AS unmatched_rows,
    count(*) FILTER (fate = 'purged') AS purged_rows,
    count(*) FILTER (fate <> 'purged') AS remaining_rows
FROM fates
GROUP BY load_ts
