SELECT load_ts, count(*) AS staged_rows,
    count(*) FILTER (is_processed) AS processed_rows,
    count(*) FILTER (NOT is_processed) AS pending_rows,
    count(*) FILTER (is_processed IS NULL) AS unflagged_rows,
    count(DISTINCT user_id) FILTER (NOT is_processed) AS pending_users,
    min(event_timestamp) FILTER (NOT is_processed) AS oldest_pending_event
FROM stg_logs
GROUP BY load_ts
